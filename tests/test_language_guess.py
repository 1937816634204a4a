"""Language guessing: trained on known posts, judged on held-out posts."""

from __future__ import annotations

from pyspark.sql import functions as F

from postline.operators.language_guess import is_unknown_language, language_guess, train_language_guess
from postline.sources.tables import read_table


def test_held_out_accuracy_and_output(spark, data_dir):
    tweets = read_table(spark, f"{data_dir}/sf0.01", "tweets")
    fitted = train_language_guess(tweets)
    assert fitted.holdout_accuracy >= 0.8
    guesses, accuracy = language_guess(tweets)
    rows = guesses.collect()
    unknown = tweets.where(F.col("text").isNotNull() & is_unknown_language()).count()
    assert len(rows) == unknown and len({r.id for r in rows}) == unknown
    labels = set(fitted.labels.labels)
    assert all(r.guess in labels and 0.0 <= r.confidence <= 1.0 for r in rows)
    assert accuracy >= 0.8


def test_holdout_report(spark, data_dir):
    from postline.operators.language_guess import holdout_report

    tweets = read_table(spark, f"{data_dir}/sf0.001", "tweets")
    rows = holdout_report(tweets).collect()
    assert rows and all(0 <= r.correct <= r.held_out and 0.0 <= r.accuracy <= 1.0 for r in rows)
    known = tweets.where(F.col("text").isNotNull() & ~is_unknown_language())
    assert sum(r.held_out for r in rows) <= known.where(F.pmod("id", F.lit(10)) == 0).count()
