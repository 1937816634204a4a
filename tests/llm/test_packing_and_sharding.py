"""Packing and resharding: exact placement, gapless offsets, few sequences, few moved bytes."""

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postline.llm.packing import best_fit, pack, tokenized_pieces
from postline.llm.resharding import cheapest_moves, reshard, rewrite_shards


def gapless(places):
    """places: (group, offset, length) rows fill every group from 0 without gap or overlap."""
    groups = defaultdict(list)
    for group, offset, length in places:
        groups[group].append((offset, length))
    for parts in groups.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
    return {g: sum(length for _, length in parts) for g, parts in groups.items()}


def test_pack_is_tight(spark):
    draw = random.Random(1)
    lengths = [draw.choice([3, 3, 3, 97, 100, draw.randint(1, 100)]) for _ in range(3000)]
    rows = spark.createDataFrame([(k, n, "kept") for k, n in enumerate(lengths)], "id long, length long, offset string")
    got = pack(rows.repartition(7), 100).collect()
    filled = gapless([(r.sequence_id, r.offset, r.length) for r in got])
    assert sorted(r.id for r in got) == list(range(3000)) and max(filled.values()) <= 100
    assert len(filled) <= -(-sum(lengths) // 100) * 1.01 + 1
    assert pack(rows.limit(0), 100).collect() == []


def test_best_fit_of_halves_and_thirds():
    plan = best_fit({6: 2, 5: 3, 4: 2, 3: 1}, 10)
    assert max(target for _, _, target, _ in plan.runs) <= 3


def test_pieces_hold_the_tokenizer_output(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello,  world!\n\nÉtés\tdon't stop 123456", None, "", " \n", "word " * 50, "İstanbul ΟΔΟΣ Σ. é ́x", "x" * 300]
    texts += ["a <|ENDOFTEXT|> b", "<|EndOfText|>, <|endoftext|>"]
    got = tokenized_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, 16).collect()
    tokenizer = Tokenizer.from_file(path)
    for key, text in enumerate(texts):
        pieces = sorted((r for r in got if r.doc_id == key), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, dtype="<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.length for r in pieces[:-1]] == [16] * (len(pieces) - 1)
        assert [r.start for r in pieces] == [16 * k for k in range(len(pieces))]


def test_reshard_is_even_and_moves_little(spark):
    draw = random.Random(2)
    rows = [(k, "é" * draw.randint(0, 50), draw.choice([0, 0, 0, 1, 2, 9, None])) for k in range(500)]
    rows += [(3, "again", 1), (3, None, 1), (None, "no id", 0), (None, "no id", 0)]
    given = spark.createDataFrame(rows, "doc_id long, text string, old int").repartition(6)
    resharded, changed = reshard(given, F.col("old"), 5)
    got = rewrite_shards(resharded, changed | set(range(5))).collect()
    assert sorted(((r.doc_id, r.text, r.old) for r in got), key=repr) == sorted(rows, key=repr)
    filled = gapless([(r.shard, r.slot, 1) for r in got])
    assert sorted(filled) == list(range(5)) and max(filled.values()) - min(filled.values()) <= 1
    # Only what a shard has too much leaves it.
    stay = sum(r.shard == r.old for r in got)
    assert stay >= sum(min(sum(r[2] == s for r in rows), len(rows) // 5) for s in range(5)) - 5


def test_even_shards_stay():
    plan, changed = cheapest_moves({(0, 3): 4, (1, 5): 4}, 2)
    assert not changed and {run[2] for run in plan.runs} == {0, 1}
