"""Raking to margins and calibrated sampling. All rows are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from postline.llm.mixing import mixed, raked, text_form


def dimensions():
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(F.col("text"))}


def test_raking_meets_all_margins(spark):
    table = np.array([[40.0, 30, 20], [35, 50, 100], [30, 80, 70]])
    cells = spark.createDataFrame([(str(i), j, float(table[i, j])) for i in range(3) for j in range(3)], "a string, b int, tokens double")
    a = spark.createDataFrame([("0", 0.2), ("1", 0.5), ("2", 0.3)], "a string, target double")
    b = spark.createDataFrame([(0, 0.3), (1, 0.3), (2, 0.4)], "b int, target double")
    got = np.zeros((3, 3))
    for r in raked(cells, {"a": a, "b": b}).collect():
        got[int(r.a), r.b] = r.weight
    np.testing.assert_allclose(got.sum(axis=1), [0.2, 0.5, 0.3], atol=1e-6)
    np.testing.assert_allclose(got.sum(axis=0), [0.3, 0.3, 0.4], atol=1e-6)
    # Raking keeps the cells' odds ratios.
    ratio = got[0, 0] * got[1, 1] / got[0, 1] / got[1, 0]
    assert np.isclose(ratio, 40 * 50 / 30 / 35)


def test_sampling_follows_the_targets(spark):
    rows = [(k, "a b c d", "big" if k % 10 else "small", "en" if k % 3 else None, "x") for k in range(4000)]
    rows += [(9000, None, None, None, "x"), (9001, "", "big", "en", "x")]
    given = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens string")
    got = mixed(given, dimensions(), power=0.5).collect()
    assert len(got) == len(rows) and all(0 < r.probability <= 1 for r in got)
    kept = [r for r in got if r.sampled]
    share = sum(r.source == "small" for r in kept) / len(kept)
    assert abs(share - 0.25) < 0.03  # sqrt(0.1) to sqrt(0.9)
    assert {9000, 9001} <= {r.doc_id for r in kept}
    again = mixed(given.repartition(9), dimensions(), power=0.5).where("sampled").count()
    assert again == len(kept)


def test_a_tiny_source_hardly_changes_the_others(spark):
    rows = [(k, "a b c d " * 50, "big" if k % 3 else "small", "en", "x") for k in range(3000)]
    tiny = [(9000, "a b c d e f g h i j", "tiny", "en", "x")]
    columns = "doc_id long, text string, source string, lang string, tokens string"
    before, after = (
        {r.doc_id: r.probability for r in mixed(spark.createDataFrame(given, columns), dimensions()).collect()}
        for given in (rows, rows + tiny)
    )
    assert after.pop(9000) == 1.0
    assert all(abs(after[k] - before[k]) < 0.01 for k in before)


def test_sparse_table_is_raked_until_its_margins_hold(spark):
    table = np.array([[90.0, 0, 1], [2, 50, 0], [0, 3, 400]])
    rows = [(str(i), j, float(table[i, j])) for i in range(3) for j in range(3)]
    cells = spark.createDataFrame(rows, "a string, b int, tokens double")
    a = spark.createDataFrame([("0", 0.5), ("1", 0.3), ("2", 0.2)], "a string, target double")
    b = spark.createDataFrame([(0, 0.45), (1, 0.33), (2, 0.22)], "b int, target double")
    got = np.zeros((3, 3))
    for r in raked(cells, {"a": a, "b": b}).collect():
        got[int(r.a), r.b] = r.weight
    np.testing.assert_allclose(got.sum(axis=1), [0.5, 0.3, 0.2], atol=2e-6)
    np.testing.assert_allclose(got.sum(axis=0), [0.45, 0.33, 0.22], atol=2e-6)


def test_targets_that_contradict_the_cells_are_reported(spark, caplog):
    cells = spark.createDataFrame([("x", 0, 5.0), ("y", 1, 5.0)], "a string, b int, tokens double")
    a = spark.createDataFrame([("x", 0.9), ("y", 0.1)], "a string, target double")
    b = spark.createDataFrame([(0, 0.5), (1, 0.5)], "b int, target double")
    assert raked(cells, {"a": a, "b": b}).count() == 2
    assert "missed by up to 0.4" in caplog.text


def test_documents_without_words_stay(spark):
    rows = [(k, text, "big", "en") for k, text in enumerate([None, "", " \n"])]
    given = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert [r.sampled for r in mixed(given, dimensions()).collect()] == [True] * 3


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert mixed(empty, dimensions()).collect() == []


def test_pipeline_moves_sources_towards_equal_shares(spark):
    # Made-up documents: nine of ten come from one source.
    given = [(i, "ten words " * 5, "small" if i % 10 == 0 else "large", "en") for i in range(1000)]
    docs = spark.createDataFrame(given, "doc_id long, text string, source string, lang string")
    kept = {r.source: r["count"] for r in corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count().collect()}
    assert kept["small"] >= 95
    # The targets are 12 and 88 percent; with one percent of slack about 787 of the 900 stay.
    assert 740 < kept["large"] < 830
