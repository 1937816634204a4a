"""Mixing of data sources to target weights by iterative proportional fitting.

The corpus' tokens are counted in cells (one for each combination of source, language and topic, or
whatever dimensions are given). The cells' weights are raked: scaled to meet the target share of each
value of each dimension in turn, again and again, until all margins hold together. A document is then
sampled with a probability in proportion to its cell's weight per token (at most 1), decided by a hash of its
id, so a rerun picks the same documents.

Everything is DataFrame code. The cells are few (products of label values), so all rounds of raking run in
one task; the documents are never shuffled by their labels, however many share one.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.llm.common import checkpointed

log = logging.getLogger(__name__)

# Rounds of raking between two looks at the margins, and how close they must come.
ROUNDS = 15
TOLERANCE = 1e-6
# Share of the target weights that scarce cells may miss, so that they don't hold back the whole corpus.
MISSED = 0.01
BROADCAST_CELLS = 100_000


def token_count(text: Column) -> Column:
    """White-space separated words of a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_form(text: Column) -> Column:
    """A coarse topic for corpora without one: how the text is written."""
    start = F.coalesce(text, F.lit(""))
    return (
        F.when(F.length(F.trim(start)) == 0, "empty")
        .when(start.contains(" | "), "table")
        .when(start.contains("Licensed under") | start.contains("licensed under"), "licensed")
        .when(F.octet_length(start) > 4000, "long prose")
        .otherwise("prose")
    )


def tempered(cells: DataFrame, name: str, power: float) -> DataFrame:
    """(name, target): shares of the values of one dimension, flattened by a power from 1 (as they are) to 0."""
    sums = cells.groupBy(name).agg(F.pow(F.sum("tokens").cast("double"), power).alias("target"))
    # Without any token there is nothing to share out.
    return sums.withColumn("target", F.expr("coalesce(target / nullif(sum(target) over (), 0), 0D)"))


def _furthest(cells: DataFrame, names: list[str]) -> float:
    """The greatest distance of any margin from its target."""
    gaps = [F.max(F.expr(f"abs(_sum_{name} - coalesce(_{name}, 0))")) for name in names]
    sums = cells.withColumns({f"_sum_{name}": F.expr(f"sum(weight) over (partition by {name})") for name in names})
    return max((gap or 0.0 for gap in sums.agg(*gaps).first()), default=0.0)


def raked(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = ROUNDS) -> DataFrame:
    """`cells` (one column for each dimension, and tokens) with `weight`, summing to 1.

    `targets` gives (value, target share) for each dimension. Null is a value like any other. Values
    without a target get weight 0; cells without tokens stay at 0. Raking goes on until all margins are within
    `TOLERANCE` of their targets, or until `rounds` more rounds hardly bring them closer: then the targets can't be
    met together on these cells (or only in the limit), and a warning says how far they are missed.
    """
    for name, target in targets.items():
        target = target.select(F.col(name).alias("_value"), F.col("target").alias(f"_{name}"))
        cells = cells.join(target, cells[name].eqNullSafe(target["_value"]), "left").drop("_value")
    cells = checkpointed(cells.coalesce(1)).coalesce(1).withColumn("weight", F.col("tokens").cast("double"))
    before = None
    while True:
        for _ in range(rounds):
            for name in targets:
                share = F.expr(f"weight / nullif(sum(weight) over (partition by {name}), 0)")
                cells = cells.withColumn("weight", F.coalesce(share * F.col(f"_{name}"), F.lit(0.0)))
        total = F.expr("weight / nullif(sum(weight) over (), 0)")
        cells = checkpointed(cells.withColumn("weight", F.coalesce(total, F.lit(0.0)))).coalesce(1)
        missed = _furthest(cells, list(targets))
        if missed <= TOLERANCE:
            break
        if before is not None and missed > 0.9 * before:
            log.warning("Target shares are missed by up to %.6f", missed)
            break
        before = missed
    return cells.drop(*(f"_{name}" for name in targets))


def probabilities(weights: DataFrame) -> DataFrame:
    """`weights` (as `raked` gives them) with the probability at which each cell's documents are sampled.

    Cells are kept in proportion to their weight per token. The common scale is the largest at which the
    cells that would need more tokens than they have, and are kept whole, miss `MISSED` of all weight.
    """
    rates = weights.withColumn("_need", F.expr("coalesce(weight / nullif(tokens, 0), 0)"))
    # What the neediest cells miss at a scale is their weight less their tokens / scale.
    rates = rates.withColumn("_due", F.expr("sum(weight) over (order by _need desc)") - F.lit(MISSED))
    rates = rates.withColumn("_held", F.expr("sum(tokens) over (order by _need desc)"))
    rates = rates.withColumn("_scale", F.expr("min(if(_due > 0, _held / _due, null)) over ()"))
    return rates.withColumn("probability", F.expr("least(1D, _need * _scale)")).drop("_need", "_due", "_held", "_scale")


def mixed(documents: DataFrame, dimensions: dict[str, Column], power: float = 0.9, seed: int = 17) -> DataFrame:
    """`documents` with tokens, probability and sampled.

    `dimensions` names the margins and how to read them from a row. Targets are the corpus' own shares,
    flattened by `power`. Scarce cells are kept whole and the others in proportion, so as many tokens stay as
    the targets allow. Documents without tokens have nothing to weigh and stay, also if no document has any.
    """
    names = [f"_margin_{k}" for k in range(len(dimensions))]
    rows = documents.drop("tokens", "probability", "sampled").withColumns(
        {name: column for name, column in zip(names, dimensions.values())} | {"tokens": token_count(F.col("text"))}
    )
    cells = checkpointed(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")).coalesce(1))
    weights = raked(cells, {name: tempered(cells, name, power) for name in names})
    rates = checkpointed(probabilities(weights).select(*(F.col(n).alias(f"{n}_") for n in names), "probability"))
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    same = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]
    drawn = (F.xxhash64(F.lit(seed), "doc_id").cast("double") / F.lit(2.0**64)) + 0.5
    return (
        rows.join(rates, same, "left")
        .withColumn("probability", F.when(F.col("tokens") > 0, F.col("probability")).otherwise(1.0))
        .withColumn("sampled", drawn < F.col("probability"))
        .drop(*names, *(f"{n}_" for n in names))
    )
