"""Order-dependent operators that stay distributed when one group holds much of the data.

A window partitioned only by a group key sends the whole group to one task. The helpers here cut
each group into ranges of the order key (buckets), compute the window inside each (group, bucket),
and carry the effect of earlier buckets through a small table with one row per (group, bucket).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
# Quantile ranges of the key; each is cut further into equal-width slices as the data grows.
COARSE_RANGES = 64
# Rows a bucket should hold, so one (group, bucket) window fits one task comfortably.
ROWS_PER_BUCKET = 1_000_000


def range_bucket(
    df: DataFrame, key: str | Column, coarse: int = COARSE_RANGES, rows_per_bucket: int = ROWS_PER_BUCKET
) -> Column:
    """Column numbering the key range each row's numeric `key` lies in; it never decreases as the
    key grows and equal keys share a bucket.

    One aggregate (row count, min, max and a mergeable percentile sketch, pre-aggregated on every
    executor) yields `coarse - 1` quantile bounds; only those reach the Spark driver. A row finds
    its quantile range through a balanced CASE tree (log2(coarse) comparisons), and each range is
    cut into as many equal-width slices as needed for about `rows_per_bucket` rows per bucket.
    """
    k = F.col(key) if isinstance(key, str) else key
    probs = [i / coarse for i in range(1, coarse)]
    stats = df.agg(
        F.count(k).alias("n"),
        F.min(k).alias("lo"),
        F.max(k).alias("hi"),
        F.percentile_approx(k, probs, QUANTILE_ACCURACY).alias("q"),
    ).first()
    if not stats["n"]:
        return F.lit(0)
    inner = sorted({b for b in (stats["q"] or []) if b is not None and stats["lo"] < b <= stats["hi"]})
    edges = [stats["lo"], *inner, stats["hi"]]
    slices = max(1, -(-stats["n"] // (len(edges) - 1) // rows_per_bucket))
    ranges = _search_tree(k, inner, 0)
    if slices == 1:
        return ranges
    lows = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    highs = F.array(*[F.lit(float(e)) for e in edges[1:]])
    lo = F.element_at(lows, ranges + 1)
    width = F.element_at(highs, ranges + 1) - lo
    fraction = F.when(width > 0, (k.cast("double") - lo) / width).otherwise(F.lit(0.0))
    within = F.least(F.greatest(F.floor(fraction * slices), F.lit(0)), F.lit(slices - 1))
    return ranges * slices + within


def _search_tree(k: Column, bounds: list, offset: int) -> Column:
    # A balanced CASE tree: log2(len(bounds)) comparisons per row, all in generated code.
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    return F.when(k < F.lit(bounds[mid]), _search_tree(k, bounds[:mid], offset)).otherwise(
        _search_tree(k, bounds[mid + 1 :], offset + mid + 1)
    )


def _join_on_group_and_bucket(big: DataFrame, small: DataFrame, group_cols: list[str]) -> DataFrame:
    renamed = small.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
        *[F.col(c) if c != "_bucket" else F.col(c).alias("_b") for c in small.columns if c not in group_cols],
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)]
    cond.append(F.col("_bucket") == F.col("_b"))
    joined = big.join(renamed, on=reduce(lambda a, b: a & b, cond), how="inner")
    return joined.drop(*[f"_g{i}" for i in range(len(group_cols))], "_b")


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    bucket: Column,
    out: str = "rank",
) -> DataFrame:
    """Add `out` = 1-based row number of each row within its group, in `order_cols` order.

    `bucket` must not decrease along the order within a group (a range bucket of the leading order
    key, or the leading key itself when its values are bounded in size, such as a file name). The
    order must be total, so that reruns after a lost executor number rows the same way.
    """
    keyed = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    numbered = keyed.withColumn("_local", F.row_number().over(local))
    sizes = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")
    )
    joined = _join_on_group_and_bucket(numbered, offsets, group_cols)
    return joined.withColumn(out, (F.col("_before") + F.col("_local")).cast("long")).drop(
        "_bucket", "_local", "_before"
    )


def running_max_before(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add `out` = greatest non-null `value` among the rows before this one in its group, in
    `order_cols` order (null when there is none). `bucket` as for `rank_within`."""
    keyed = df.withColumn("_bucket", bucket)
    local = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = keyed.withColumn("_local_max", F.max(value).over(local))
    maxima = keyed.groupBy(*group_cols, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select(*group_cols, "_bucket", F.max("_bucket_max").over(earlier).alias("_prior"))
    joined = _join_on_group_and_bucket(numbered, prior, group_cols)
    return joined.withColumn(out, F.greatest("_local_max", "_prior")).drop("_bucket", "_local_max", "_prior")


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[Column | str], k: int, out: str = "rank"
) -> DataFrame:
    """Keep the first `k` rows of each group in `order_cols` order, numbered 1..k in `out`.

    Catalyst plans a rank filter over a window as a partial group limit before the shuffle, so no
    task receives more than `k` rows per group from each map task, however large the group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(out, F.row_number().over(w).cast("int")).where(F.col(out) <= k)


def with_position(df: DataFrame, order_cols: list[Column | str], out: str = "position") -> DataFrame:
    """Number the rows of a small, already reduced result 1..n in `order_cols` order.

    Only for results bounded in size (a top-k, one row per language); the numbering runs in one task.
    """
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
