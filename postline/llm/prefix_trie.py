"""The trie of shared beginnings of conversations, for training on every shared turn only once.

A node stands for a distinct sequence of first turns, and its members are the conversations that begin with it.
Conversations are sorted by their turns, so the members of every node are neighbours. The search has three
steps:

1. Every task takes a range of the sorted conversations and joins neighbours by union-find, taking the pairs
   with the longest common beginning first. Each merge of two groups makes a branching node, and the turns
   between two branching nodes are nodes with one child.
2. Nodes on the way to a task's first or last conversation may go on in the next range. The task's forest is
   contracted to these: each keeps what its finished branches add up to.
3. The contracted forests are merged across ranges. They hold a few nodes for every range, however many
   conversations share a beginning.

A turn is known by 16 bytes: 12 of a hash of role and text, and the text's length. So a conversation is one
row of 16 bytes a turn, and texts are never gathered.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postline.llm.common import stored

TOKEN = 16
_PARTS = (
    "part int, slot long, above long, node binary, parent binary, member boolean, depth long, conv_id long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, size long"
)
_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def turn_token(role: Column, text: Column) -> Column:
    """The 16 bytes that stand for a turn; null role or text is empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))
    known = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    size = F.lpad(F.hex(F.length(text).cast("long")), 8, "0")
    return F.unhex(F.concat(F.substring(known, 1, 24), size))


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id and its turns (an array of tokens) in order of `turn`, null first; ties by role, then text.

    `conversations` has conv_id, turn, role and text. Rows with a null conv_id are left out; a turn that is
    given twice counts twice.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text)
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.row_number().over(order).alias("at"), turn_token(role, text).alias("token")).alias("turn"),
    )
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["token"].alias("turns"))


class _Range:
    """One task's sorted conversations: ids, turns (tokens end to end) and common beginnings of neighbours."""

    def __init__(self, ids: np.ndarray, length: np.ndarray, tokens: bytes):
        self.ids, self.length = ids, length
        self.tokens = tokens
        self.first = np.concatenate([[0], np.cumsum(length)])
        words = np.frombuffer(tokens, dtype=np.uint64).reshape(-1, 2)
        sizes = np.frombuffer(tokens, dtype=">u4").reshape(-1, 4)[:, 3].astype(np.int64)
        self.sizes = np.concatenate([[0], np.cumsum(sizes)])
        self.common = np.zeros(len(ids), dtype=np.int64)
        alive, depth = np.arange(1, len(ids)), 0
        while len(alive):
            alive = alive[(length[alive] > depth) & (length[alive - 1] > depth)]
            same = words[self.first[alive] + depth] == words[self.first[alive - 1] + depth]
            alive = alive[same.all(axis=1)]
            depth += 1
            self.common[alive] = depth

    def path(self, row: int) -> list[bytes]:
        """A name for each beginning of a conversation, from the empty one on."""
        names, at = [hashlib.md5(b"").digest()], self.first[row] * TOKEN
        for depth in range(self.length[row]):
            names.append(hashlib.md5(names[-1] + self.tokens[at + depth * TOKEN :][:TOKEN]).digest())
        return names


def _forest(rows: _Range) -> dict[str, np.ndarray]:
    """The branching nodes of a range and each conversation's last node, by union-find over neighbours.

    Nodes 0 to m - 1 are the conversations' own last nodes; a node whose `same` is another one was merged into
    it. Leaves and saved tokens of an open node (on the way to the first or last row) count closed branches only.
    """
    m = len(rows.ids)
    group = list(range(m))
    top = list(range(m))
    depth, least, row = rows.length.tolist(), rows.ids.tolist(), list(range(m))
    convs, children, leaves, saved = [1] * m, [0] * m, [0] * m, [0] * m
    is_open = [k in (0, m - 1) for k in range(m)]
    above, same = [-1] * m, list(range(m))
    sizes, first = rows.sizes, rows.first

    def find(k: int) -> int:
        while group[k] != k:
            group[k] = group[group[k]]
            k = group[k]
        return k

    def text_size(k: int, begin: int, end: int) -> int:
        return int(sizes[first[row[k]] + end] - sizes[first[row[k]] + begin])

    def adopt(parent: int, child: int) -> None:
        above[child] = parent
        least[parent] = min(least[parent], least[child])
        convs[parent] += convs[child]
        if is_open[child]:
            is_open[parent] = True
            return
        if not children[child]:
            leaves[child] = 1
        saved[child] += (convs[child] - 1) * text_size(child, max(depth[child] - 1, 0), depth[child])
        # The turns between parent and child are nodes with the same members.
        between = (convs[child] - 1) * text_size(child, depth[parent], max(depth[child] - 1, depth[parent]))
        children[parent] += 1
        leaves[parent] += leaves[child]
        saved[parent] += saved[child] + between

    edges = np.argsort(-rows.common[1:], kind="stable") + 1
    for edge, at in zip(edges.tolist(), rows.common[edges].tolist()):
        left, right = find(edge - 1), find(edge)
        one, other = top[left], top[right]
        if depth[one] > at:
            node = len(depth)
            for column, value in (
                (depth, at), (least, least[one]), (row, row[one]), (convs, 0), (children, 0), (leaves, 0),
                (saved, 0), (is_open, False), (above, -1), (same, node),
            ):
                column.append(value)
            adopt(node, one)
            one = node
        if depth[other] > at:
            adopt(one, other)
        else:
            # The right neighbour ends here and has no branches yet.
            same[other] = one
            least[one] = min(least[one], least[other])
            convs[one] += 1
            is_open[one] = is_open[one] or is_open[other]
        group[right] = left
        top[left] = one
    columns = dict(depth=depth, least=least, row=row, convs=convs, children=children, leaves=leaves, saved=saved)
    return {k: np.array(v, dtype=np.int64) for k, v in (columns | dict(above=above, same=same, open=is_open)).items()}


def _parts(part: int, rows: _Range) -> pa.RecordBatch:
    """All nodes and members of a range as rows of `_PARTS`."""
    f, m = _forest(rows), len(rows.ids)
    known = np.flatnonzero(f["same"] == np.arange(len(f["same"])))
    is_open = f["open"].astype(bool)
    root = f["above"] < 0
    top = np.where(root, -1, f["depth"][f["above"]])
    # Every turn between a branching node and the one above is a node too.
    span = (f["depth"] - top)[known]
    node = np.repeat(known, span)
    depth = np.repeat(f["depth"][known], span) - (np.repeat(np.cumsum(span), span) - np.arange(span.sum()) - 1)
    last, begins = depth == f["depth"][node], depth == top[node] + 1
    at = rows.first[f["row"][node]]
    end = at + np.maximum(f["depth"][node] - 1, depth - 1)
    saved = f["saved"][node] + np.where(last, 0, (f["convs"][node] - 1) * (rows.sizes[end] - rows.sizes[np.maximum(at + depth - 1, at)]))
    size = np.where(depth > 0, rows.sizes[at + depth] - rows.sizes[np.maximum(at + depth - 1, at)], 0)
    own = is_open[node]
    parent = np.where(begins, f["above"][node], node)
    waits = ~own & begins & is_open[parent]
    names = {0: rows.path(0), m - 1: rows.path(m - 1)}
    # An open node is on the way to the first row or to the last.
    to_first = set()
    k = f["same"][0]
    while k >= 0:
        to_first.add(int(k))
        k = f["above"][k]
    name, above_name = [None] * len(node), [None] * len(node)
    for k in np.flatnonzero(own).tolist():
        path = names[0 if int(node[k]) in to_first else m - 1]
        name[k] = path[depth[k]]
        above_name[k] = path[depth[k] - 1] if depth[k] else None
    # Members: the node in which each conversation ends.
    ends = f["same"][:m]
    wait_end = is_open[ends]

    def both(nodes, members, kind=pa.int64(), null=None):
        mask = None if null is None else np.concatenate(null)
        return pa.array(np.concatenate([nodes, members]), kind, mask=mask)

    none, zero = np.ones(m, dtype=bool), np.zeros(m, dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(node) + m, part), pa.int32()),
            both(node, zero, null=(~(own & last), none)),
            both(parent, ends, null=(~waits, ~wait_end)),
            pa.array(name + [None] * m, pa.binary()),
            pa.array(above_name + [None] * m, pa.binary()),
            pa.array(np.concatenate([np.zeros(len(node), bool), none])),
            both(depth, rows.length),
            both(f["least"][node], rows.ids),
            both(f["least"][parent], f["least"][ends], null=(own | waits | (parent < 0), wait_end)),
            both(f["convs"][node], zero),
            both(np.where(last, f["children"][node], np.where(own, 0, 1)), zero),
            both(np.where(own & ~last, 0, f["leaves"][node]), zero),
            both(np.where(own & ~last, 0, saved), zero),
            both(size, zero),
        ],
        names=[c.split()[0] for c in _PARTS.split(", ")],
    )


def _merged(names: list[bytes], parents: list, c: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Finished rows of the contracted forest: sums run from the deepest nodes up."""
    number = {name: k for k, name in enumerate(names)}
    above = [number[p] if p is not None else -1 for p in parents]
    saved = (c["saved_tokens"] + (c["n_convs"] - 1) * c["size"]).tolist()
    children, leaves = c["n_children"].tolist(), c["n_leaves"].tolist()
    for k in np.argsort(-c["depth"], kind="stable").tolist():
        leaves[k] = leaves[k] if children[k] else 1
        if above[k] >= 0:
            children[above[k]] += 1
            leaves[above[k]] += leaves[k]
            saved[above[k]] += saved[k]
    ids = c["conv_id"]
    parent = np.where(np.array(above) >= 0, ids[above], 0)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(names, pa.binary()),
            pa.array(ids),
            pa.array(c["depth"]),
            pa.array(parent, mask=np.array(above) < 0),
            pa.array(c["n_convs"]),
            pa.array(children, pa.int64()),
            pa.array(leaves, pa.int64()),
            pa.array(saved, pa.int64()),
        ],
        names=["node", *(n.split()[0] for n in _NODES.split(", "))],
    )


def prefix_trie(sequences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of `sequences` (conv_id, turns: an array of tokens, empty for a conversation without turns).

    The first result has a row for every node, from the empty beginning on: conv_id (the smallest member),
    depth, parent_conv_id (the parent's conv_id, null for the root), n_convs, n_children, n_leaves (nodes
    without children below it, itself included) and saved_tokens (characters that need not be trained again:
    each node's members less one, times the length of its last text, summed over the node and all below it).
    The second has a row for every conversation: conv_id, and node_conv_id and depth of the node it ends in.
    No conversations give no rows; conv_id must not be null or repeated.
    """

    def forest(batches):
        ids, length, tokens = [], [], []
        for batch in batches:
            turns = batch["turns"]
            ids.append(batch["conv_id"].to_numpy())
            length.append(np.diff(turns.offsets.to_numpy()))
            tokens.extend(turns.flatten().to_pylist())
        if sum(map(len, ids)):
            rows = _Range(np.concatenate(ids), np.concatenate(length).astype(np.int64), b"".join(tokens))
            yield _parts(TaskContext.get().partitionId(), rows)

    ordered = sequences.select(F.col("conv_id").cast("long"), "turns").repartitionByRange("turns", "conv_id")
    parts = stored(ordered.sortWithinPartitions("turns", "conv_id").mapInArrow(forest, _PARTS), "conversation-trie")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = (
        parts.where("node is not null")
        .groupBy("node", "parent", "depth", "size")
        .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums))
    )

    def merge(batches):
        table = pa.Table.from_batches(list(batches)) if batches else None
        if table is not None and table.num_rows:
            numbers = ["depth", "size", "conv_id", *sums]
            yield _merged(
                table["node"].to_pylist(), table["parent"].to_pylist(), {c: table[c].to_numpy() for c in numbers}
            )

    done = stored(shared.coalesce(1).mapInArrow(lambda b: merge(list(b)), f"node binary, {_NODES}"), "shared-beginnings")
    slots = parts.where("slot is not null").select("part", F.col("slot").alias("above"), "node")
    least = slots.join(done.select("node", F.col("conv_id").alias("_found")), "node").drop("node")
    rest = parts.where("node is null").join(least, ["part", "above"], "left")
    rest = rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_found"))
    columns = [c.split()[0] for c in _NODES.split(", ")]
    nodes = rest.where("not member").select(*columns).union(done.select(*columns))
    members = rest.where("member").select("conv_id", F.col("parent_conv_id").alias("node_conv_id"), "depth")
    return nodes, members
