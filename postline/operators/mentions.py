"""Who mentions whom in landed posts, and the influence of each account in that network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.session import fresh_dir

# Share of a handle's rank that comes over links; the rest is the same for every handle.
DAMPING = 0.85
# Relative error of a rank at which the steps end.
TOLERANCE = 5e-4
_HANDLE = "@[A-Za-z0-9_]+"


def _lower(column):
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mention_links(records: DataFrame) -> DataFrame:
    """Distinct (author, mentioned) handles of landed CSV records; headers, short records and records whose author
    is not exactly one handle are left out, as are mentions of oneself."""
    author, text = F.get("fields", F.lit(2)), F.get("fields", F.lit(3))
    usable = records.where((F.col("record_no") > 0) & (F.size("fields") >= 12) & author.rlike(rf"\A{_HANDLE}\z"))
    found = F.regexp_extract_all(text, F.lit(f"(?<![A-Za-z0-9_])({_HANDLE})"), F.lit(1))
    links = usable.select(_lower(author).alias("author"), F.explode(found).alias("mentioned"))
    return links.withColumn("mentioned", _lower(F.col("mentioned"))).where("author <> mentioned").distinct()


def mention_rank(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of every handle in `links` (distinct author, mentioned): handle, mentioned_by, rank.

    Ranks sum to 1, and a handle without links out spreads its rank evenly over all. Each step is a join and a sum by
    handle, written out so that a lost executor costs one step at most; the driver gets one row of totals for each.
    Steps go on until no rank is further than `tolerance` from where it is heading. No links give no rows.
    """
    spark = links.sparkSession
    work = fresh_dir(spark, "mention-rank")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    links = stored(links, "links")
    degrees = links.select(F.explode(F.array(
        F.struct(F.col("author").alias("handle"), F.lit(1).alias("out"), F.lit(0).alias("into")),
        F.struct(F.col("mentioned").alias("handle"), F.lit(0).alias("out"), F.lit(1).alias("into")),
    )).alias("end")).select("end.*")
    handles = stored(degrees.groupBy("handle").agg(F.sum("out").alias("out"), F.sum("into").alias("into")), "handles")
    unlinked = F.sum(F.when(F.col("out") == 0, F.col("rank")))
    count = handles.count()
    ranks = handles.withColumn("rank", F.lit(1 / max(count, 1)))
    spread, change, step = ranks.agg(unlinked).first()[0], 1.0, 0
    while count and change > tolerance * (1 - DAMPING):
        step += 1
        given = ranks.where("out > 0").select(F.col("handle").alias("author"), (F.col("rank") / F.col("out")).alias("share"))
        received = links.join(given, "author").groupBy(F.col("mentioned").alias("handle")).agg(F.sum("share").alias("got"))
        base = (1 - DAMPING + DAMPING * (spread or 0.0)) / count
        moved = ranks.withColumnRenamed("rank", "before").join(received, "handle", "left")
        rank = F.lit(base) + DAMPING * F.coalesce("got", F.lit(0.0))
        after = stored(moved.select("handle", "out", "into", "before", rank.alias("rank")), f"step-{step}")
        spread, change = after.agg(unlinked, F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()
        ranks = after.drop("before")
    return ranks.select("handle", F.col("into").alias("mentioned_by"), "rank")
