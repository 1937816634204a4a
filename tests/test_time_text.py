"""Stored time text must match its form to the very end."""

from pyspark.sql import functions as F

from postline.functions.times import parse_time


def test_trailing_line_feed_gives_null(spark):
    texts = ["2026-03-02 10:00:00+00", "2026-03-02 10:00:00+00\n", "2026-03-02 10:00:00+05:30\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time(F.col("t")).alias("at")).collect()
    assert [r["at"] is None for r in rows] == [False, True, True]
