"""Near-duplicate embeddings: all pairs with a cosine of at least a threshold, by dual traversal of cover trees.

On unit vectors a cosine is a distance. A tree's top level has a bounded number of centres; below it every
node is covered by centres half as far apart. Two nodes hold no link if their centres are farther apart
than both covering radii (measured, not assumed) and the threshold distance together, so the pair is
dropped with all that lies below. Pairs that survive to the last level are decided by their exact cosine
in double precision.

Trees are built in blocks of bounded size, however many vectors lie close together, and every pair of
blocks that the top level cannot drop is one piece of work. Links are counted and merged into components
where they are found; they are never listed for a whole group.

Vectors that are null, zero, or hold null or non-finite components link with nothing, and neither do
vectors of different length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.common import stored
from postline.llm.components import connected_components
from postline.llm.ranks import ranked

TOP_CENTRES = 8
SAMPLE_VECTORS = 2000
BLOCK = 4096
RADII = (0.5, 0.25)
SLACK = 1e-6


def _matrix(column) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(rows: np.ndarray) -> np.ndarray:
    # Scaling first keeps squares of very large or small components finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _nodes(units: np.ndarray) -> np.ndarray:
    """For each level, the row of the centre that covers each vector; finer levels split coarser nodes."""
    levels, above = [], [np.arange(len(units))]
    for radius in RADII:
        centre, groups = np.empty(len(units), dtype=np.int32), []
        for rest in above:
            while len(rest):
                near = _distance(units[rest] @ units[rest[0]]) <= radius
                near[0] = True
                centre[rest[near]] = rest[0]
                groups.append(rest[near])
                rest = rest[~near]
        levels.append(centre)
        above = groups
    return np.stack(levels, axis=1)


def _members(centres: np.ndarray, rows: np.ndarray):
    """(centre, members) of the nodes that the given rows form at a level."""
    order = np.argsort(centres[rows], kind="stable")
    names, first = np.unique(centres[rows][order], return_index=True)
    return names, np.split(rows[order], first[1:])


def _traverse(a, b, nodes_a, nodes_b, rows_a, rows_b, level, threshold):
    """Linked (row in a, row in b) pairs below two nodes."""
    if level == len(RADII) or len(rows_a) * len(rows_b) <= 64:
        x, y = np.nonzero(a[rows_a] @ b[rows_b].T >= threshold)
        yield rows_a[x], rows_b[y]
        return
    near = _distance(np.array(threshold)) + SLACK
    (top_a, in_a), (top_b, in_b) = _members(nodes_a[:, level], rows_a), _members(nodes_b[:, level], rows_b)
    reach_a, reach_b = (
        np.array([_distance(units[rows] @ units[top]).max() if len(rows) > 1 else 0.0 for top, rows in zip(tops, own)])
        for units, tops, own in ((a, top_a, in_a), (b, top_b, in_b))
    )
    single_a, single_b = (np.array([len(r) == 1 for r in own]) for own in (in_a, in_b))
    for at in range(0, len(top_a), 512):
        part = slice(at, at + 512)
        # Bounds on the distance, as ones on the cosine: the widest nodes' for all pairs, then each pair's own.
        cosine = a[top_a[part]] @ b[top_b].T
        widest = min(near + reach_a[part].max() + reach_b.max(), 2.0)
        x, y = np.divmod(np.flatnonzero(cosine >= 1 - widest**2 / 2), len(top_b))
        bound = np.minimum(near + reach_a[part][x] + reach_b[y], 2.0)
        close = cosine[x, y] >= 1 - bound**2 / 2
        x, y = x[close] + at, y[close]
        leaf = single_a[x] & single_b[y]
        one, other = top_a[x[leaf]], top_b[y[leaf]]
        linked = np.einsum("nd,nd->n", a[one], b[other]) >= threshold
        yield one[linked], other[linked]
        for i, j in zip(x[~leaf], y[~leaf]):
            yield from _traverse(a, b, nodes_a, nodes_b, in_a[i], in_b[j], level + 1, threshold)


def _merged(links: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """The smallest row that each row reaches by links."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[links], root[others])
        now = root.copy()
        np.minimum.at(now, links, least)
        np.minimum.at(now, others, least)
        now = now[now]
        if (now == root).all():
            return root
        root = now


def linked_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links (others linked directly) and component_id (smallest vec_id reached) of every vector.

    `vectors` has vec_id and embedding. The top level's centres come from at most `SAMPLE_VECTORS` rows;
    they only decide how vectors are grouped, never which pairs are compared in the end.
    """
    values = F.col("embedding").cast("array<double>")
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    good = (
        vectors.select(F.col("vec_id").cast("long"), values.alias("embedding"))
        .where("vec_id is not null and embedding is not null and size(embedding) > 0")
        .where(finite)
        .where("exists(embedding, x -> x != 0)")
        .withColumn("width", F.size("embedding"))
    )
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding", "width").collect()
    centres = {}
    for width in {r.width for r in sample}:
        units = _units(np.array([r.embedding for r in sample if r.width == width]))
        chosen = [0]
        while len(chosen) < min(TOP_CENTRES, len(units)):
            chosen.append(int((units @ units[chosen].T).max(axis=1).argmin()))
        centres[width] = units[chosen]

    @F.arrow_udf("long")
    def cell(embedding: pa.Array, width: pa.Array) -> pa.Array:
        width, out = width.to_numpy(), np.zeros(len(width), dtype=np.int64)
        for size in np.unique(width):
            rows, own = np.flatnonzero(width == size), centres.get(int(size))
            if own is not None:
                out[rows] = (_units(_matrix(embedding.take(pa.array(rows)))) @ own.T).argmax(axis=1)
        return pa.array(out + TOP_CENTRES * width.astype(np.int64))

    placed = ranked(good.withColumn("cell", cell("embedding", "width")), "cell", "vectors")
    placed = placed.withColumn("block", F.floor(F.col("rank") / BLOCK))

    def build(rows: pa.Table) -> pa.Table:
        nodes = _nodes(_units(_matrix(rows["embedding"])))
        top = pa.array(list(nodes), pa.list_(pa.int32()))
        order = pa.array(np.arange(len(nodes), dtype=np.int32))
        return rows.append_column("row", order).append_column("nodes", top)

    trees = placed.select("vec_id", "embedding", "width", "cell", "block").groupBy("cell", "block").applyInArrow(
        build, "vec_id long, embedding array<double>, width int, cell long, block long, row int, nodes array<int>"
    )
    # Which blocks meet: all of one width. Blocks are numbered, and every vector goes to its block's pairs.
    blocks = placed.groupBy("width", "cell", "block").count().drop("count")
    one = blocks.select("width", F.struct("cell", "block").alias("one"))
    pairs = one.join(blocks.select("width", F.struct("cell", "block").alias("other")), "width").where("one <= other")
    sides = pairs.select("one", "other", F.explode(F.expr("if(one = other, array(one), array(one, other))")).alias("own"))
    sides = sides.select("one", "other", F.col("own.cell").alias("cell"), F.col("own.block").alias("block"))

    def compare(rows: pa.Table) -> pa.Table:
        ids, units = rows["vec_id"].to_numpy(), _units(_matrix(rows["embedding"]))
        place, nodes = rows["row"].to_numpy(), np.stack(rows["nodes"].to_numpy())
        names = np.stack([rows["cell"].to_numpy(), rows["block"].to_numpy()], axis=1)
        first = (names == [rows["one"][0]["cell"].as_py(), rows["one"][0]["block"].as_py()]).all(axis=1)
        sides = [np.flatnonzero(first), np.flatnonzero(~first)]
        sides = [side[np.argsort(place[side])] for side in sides]
        a, b = sides[0], sides[1] if len(sides[1]) else sides[0]
        found = list(
            _traverse(units[a], units[b], nodes[a], nodes[b], np.arange(len(a)), np.arange(len(b)), 0, threshold)
        )
        x, y = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        x, y = a[x], b[y]
        if not len(sides[1]):
            x, y = x[x < y], y[x < y]
        links = np.bincount(x, minlength=len(ids)) + np.bincount(y, minlength=len(ids))
        root, rows = _merged(x, y, len(ids)), np.flatnonzero(links)
        return pa.table({"vec_id": ids[rows], "links": links[rows], "near": ids[root[rows]]})

    found = trees.join(sides, ["cell", "block"]).groupBy("one", "other").applyInArrow(
        compare, "vec_id long, links long, near long"
    )
    found = stored(found, "vector-links")
    components = connected_components(found.select("vec_id", "near"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    done = vectors.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left")
    return done.join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
