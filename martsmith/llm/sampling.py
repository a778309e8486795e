"""Deterministic, size-bounded training samples that are independent of input partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.operators.skew import null_safe_broadcast_join
from martsmith.sizing import collect_bounded

# Sampling rates decrease by a factor of 2**(1/16) per level, so a sample is at most about 4% under budget.
LEVELS_PER_HALVING = 16

MAX_STRATA = 1_000


def bounded_sample(
    df: DataFrame, budget: int, cost: Column | None = None, strata: Sequence[str] = ()
) -> DataFrame:
    """Sample distinct rows whose total ``cost`` (1 per row by default) is at most ``budget`` in each stratum.

    Rows are hashed to geometrically distributed levels. A histogram of cost by level gives the lowest level that
    fits the budget, so the input is not sorted and only sampled rows are shuffled in full. Raises ``ValueError``
    if there are more than `MAX_STRATA` strata.
    """
    row_hash = F.xxhash64(*df.columns)
    uniform = (F.shiftrightunsigned(row_hash, 11) + 1) / 2.0**53
    level = F.floor(-F.log2(uniform) * LEVELS_PER_HALVING)
    hashed_df = df.select(
        *strata,
        row_hash,
        level.alias("level"),
        (F.lit(1) if cost is None else cost).alias("cost"),
    )
    histogram_df = (
        hashed_df.distinct().groupBy(*strata, "level").agg(F.sum("cost").alias("cost"))
    )
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy(*strata).orderBy(F.desc("level"))
    )
    within_budget_df = histogram_df.withColumn("spent", cumulative_cost).where(
        F.col("spent") <= budget
    )
    thresholds_df = within_budget_df.groupBy(*strata).agg(
        F.min("level").alias("_lowest_level")
    )
    thresholds = collect_bounded(thresholds_df, MAX_STRATA)
    if not strata:
        return df.where(level >= F.lit(thresholds[0][0])).distinct()
    joined_df = null_safe_broadcast_join(
        df,
        df.sparkSession.createDataFrame(thresholds, thresholds_df.schema),
        strata,
        "inner",
    )
    return (
        joined_df.where(level >= F.col("_lowest_level"))
        .drop("_lowest_level")
        .distinct()
    )
