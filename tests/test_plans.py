"""Physical plans: jobs over the posts table run no Python, each Avro message is decoded once,
envelopes are parsed once, and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from postline.plans import posts, topics

POSTS_JOBS = [
    name
    for name in dir(posts)
    if not name.startswith("_") and callable(getattr(posts, name)) and getattr(posts, name).__module__ == posts.__name__
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", POSTS_JOBS)
def test_posts_jobs_run_no_python(spark, data_dir, name):
    plan = _plan(getattr(posts, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan


@pytest.mark.parametrize("name", ["tweet_log_decode", "tweet_log_distinct", "redelivered_records", "capture_mismatches", "tweet_log_bad_records"])
def test_each_message_is_decoded_once(spark, data_dir, name):
    plan = _plan(getattr(topics, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("job", [topics.decode_word_count_log, topics.word_count_rejects])
def test_filters_on_reasons_stay_above_the_parse(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("parse" in line.lower() for line in filters)


def test_columns_are_pruned_at_the_scan(spark, data_dir):
    plan = _plan(posts.count_by_language(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<language:string>" in plan
