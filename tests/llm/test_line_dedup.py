"""Removal of repeated lines against direct computations. All texts are made up for the test."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from postline.llm.line_dedup import LineIndex, document_lines, remove_repeated_lines
from postline.llm.queries import REPEATED_LINES_REMOVED_SQL, repeated_lines_removed

SPACE = " \t\x0b\x0c\r\n"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows):
    def key(line):
        return line.strip(SPACE).translate(UPPER)

    holders = {}
    for doc, text in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(line, []).append(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        out[doc] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_equals_direct_computation(spark):
    draw = random.Random(5)
    common = [f"{'é' * (k % 3)}A line that Many documents have, number {k}" for k in range(12)]
    common += ["x" * 19, "y" * 20, "é" * 19, "é" * 20, "", "  ", "tail " * 9 + " "]
    rows = []
    for doc in draw.sample(range(1, 5000), 150):
        lines = [draw.choice(common) if draw.random() < 0.6 else f"own line {doc} with some more words" for _ in range(draw.randint(1, 9))]
        lines = [draw.choice(["", " ", "\t\x0b"]) + (x.upper() if draw.random() < 0.2 and x.isascii() else x) + draw.choice(["", "\r"]) for x in lines]
        rows.append((doc, "\n".join(lines)))
    rows += [(9001, None), (9002, ""), (9003, "\n\n"), (9004, "z" * 3_000_000 + "\n" + common[0])]
    rows += [(9005 + k, "z" * 3_000_000) for k in range(2)]
    given = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_lines string").repartition(5)
    got = remove_repeated_lines(given).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == brute(rows)
    assert len(got) == len(rows) and got[0].asDict().keys() == {"doc_id", "text", "n_lines", "n_dropped"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_its_sql(spark, data_dir, scale):
    got = repeated_lines_removed(spark, f"{data_dir}/{scale}").collect()
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/{scale}/documents.parquet')")
    assert sorted(map(tuple, got)) == sorted(db.execute(REPEATED_LINES_REMOVED_SQL).fetchall())
    assert any(r.n_dropped for r in got)


def test_index_is_opened_again_and_stays_compact(spark, tmp_path):
    def lines(*docs):
        return spark.createDataFrame([(line, doc) for doc in docs for line in (doc % 2, 7)], "line long, doc_id long")

    for first in range(1, 18, 2):
        index = LineIndex(spark, str(tmp_path))
        index.add(lines(first, first + 1))
    assert sorted(index.runs.values()) == [2]
    got = {r.line: (r.n, r["last"]) for r in LineIndex(spark, str(tmp_path)).repeated().collect()}
    # A key that is known to be repeated is not counted any further.
    assert {k: last for k, (_, last) in got.items()} == {0: 2, 1: 1, 7: 2}
    assert 3 <= got[7][0] < 18


def test_adding_does_not_shuffle_the_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    index.add(spark.range(50).select(F.col("id").alias("line"), (F.col("id") % 5).alias("doc_id")))
    (run,) = index.runs
    batch = spark.range(9).select(F.col("id").alias("line")).groupBy("line").count()
    plan = batch.join(spark.table(run).hint("merge"), "line", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_lines(spark.createDataFrame([], schema)).collect() == []
    line = "a line that is long enough to count"
    rows = [(None, line), (None, line), (1, line), (2, line), (3, line), (3, line)]
    got = remove_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, line), (0, line), (1, ""), (2, ""), (3, line), (3, line)]
    assert document_lines(spark.createDataFrame(rows, schema)).count() == 4
