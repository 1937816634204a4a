"""Distributed ranking helpers against brute force on skewed input, and sketch tolerances."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from postline.operators import sketches as S
from postline.operators.posts import top_sources_per_language
from postline.operators.ranking import range_bucket, rank_within, running_max_before
from postline.sources.tables import read_table
from postline.functions.text import normalize_field, word_count
from tests import brute


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    # One group holds most rows; ids are unique and shuffled; values include nulls.
    rows = []
    for i in rnd.sample(range(10 * n), n):
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        v = None if rnd.random() < 0.05 else rnd.randint(0, 1000)
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id long, g string, v long"), rows


def test_rank_within_matches_brute_force(spark):
    df, rows = _skewed(spark)
    ranked = rank_within(df, ["g"], ["id"], range_bucket(df, "id", 8, 100), out="r").collect()
    want = {}
    for g in {r[1] for r in rows}:
        for n, i in enumerate(sorted(r[0] for r in rows if r[1] == g), start=1):
            want[i] = n
    assert {r.id: r.r for r in ranked} == want


def test_running_max_before_matches_brute_force(spark):
    df, rows = _skewed(spark)
    got = {r.id: r.m for r in running_max_before(df, ["g"], ["id"], "v", range_bucket(df, "id", 8, 100), out="m").collect()}
    want = {}
    for g in {r[1] for r in rows}:
        best = None
        for i, _, v in sorted((r for r in rows if r[1] == g), key=lambda r: r[0]):
            want[i] = best
            if v is not None:
                best = v if best is None else max(best, v)
    assert got == want


def test_range_bucket_is_monotone(spark):
    df, _ = _skewed(spark)
    rows = df.select("id", range_bucket(df, "id", 4, 50).alias("b")).orderBy("id").collect()
    buckets = [r.b for r in rows]
    assert buckets == sorted(buckets) and buckets[0] == 0
    sizes = {}
    for b in buckets:
        sizes[b] = sizes.get(b, 0) + 1
    # 3000 rows in 4 quantile ranges of 15 slices: every bucket stays near 50 rows.
    assert len(sizes) > 30 and max(sizes.values()) <= 150


def test_top_sources_plan_limits_each_group_before_the_shuffle(spark, data_dir):
    tweets = read_table(spark, f"{data_dir}/sf0.001", "tweets")
    plan = top_sources_per_language(tweets)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_sketches_within_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tweets = read_table(spark, folder, "tweets")
    rows = brute.rows(folder, "tweets")
    n = len(rows)

    def norm(v):
        return "Unknown" if v in (None, "") else v

    sources: dict = {}
    for r in rows:
        sources.setdefault(norm(r["language"]), set()).add(norm(r["source"]))
    for r in S.approx_distinct_sources_by_language(tweets).collect():
        exact = len(sources[r.language])
        if exact <= 100:
            assert r.sources_estimate == exact
        else:
            assert abs(r.sources_estimate - exact) <= 0.05 * exact
    texts = {r["text"] for r in rows if r["text"] is not None}
    row = S.approx_distinct_texts(tweets).first()
    assert abs(row.texts_estimate - len(texts)) <= 0.02 * len(texts) and row.rows == n
    counts: dict = {}
    for r in rows:
        counts[r["source"]] = counts.get(r["source"], 0) + 1
    got = {r.source: r.tweets_estimate for r in S.approx_top_sources(tweets).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got and abs(got[s] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert s not in got
    words: dict = {}
    for r in rows:
        if r["text"] is not None:
            words.setdefault(norm(r["language"]), []).append(len(r["text"].split()))
    for r in S.approx_word_quantiles_by_language(tweets).collect():
        ws = sorted(words[r.language])
        assert r.tweets == len(ws)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, w in enumerate(ws, start=1) if w == value]
            assert ranks and min(abs(k - q * len(ws)) for k in range(ranks[0] - 1, ranks[-1] + 1)) <= 0.01 * len(ws) + 1


def test_batch_plans_of_column_functions_have_no_python(spark, data_dir):
    tweets = read_table(spark, f"{data_dir}/sf0.001", "tweets")
    df = tweets.groupBy(normalize_field("language")).agg(F.sum(word_count("text")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def test_distinct_texts_count_the_empty_text(spark):
    for texts, n in ((["a", "b", "", "", None], 3), ([None], 0), ([""], 1), ([], 0)):
        row = S.approx_distinct_texts(spark.createDataFrame([(t,) for t in texts], "text string")).first()
        assert (row.texts_estimate, row.rows) == (n, len(texts))
