"""Ranking rows within groups and turning ranks into quota tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.expressions import TIER_QUOTAS, nan_to_null, quota_tier, unit_hash


def _order(score: Column, descending: bool, tie_cols: list[str]) -> list[Column]:
    first = score.desc_nulls_last() if descending else score.asc_nulls_last()
    return [first] + [F.col(c).asc_nulls_last() for c in tie_cols]


def group_row_number(df: DataFrame, group_cols: list[str], score: str, descending: bool = True,
                     tie_cols: list[str] = (), name: str = "rank") -> DataFrame:
    """Add ``name``: 1..n within each group by ``score`` (missing last), then ``tie_cols``.

    The order must be total for the numbers to be unique; they depend only on
    the values, never on partitioning or input order. A group is sorted in one
    task, which spills to disk if need be.
    """
    within = Window.partitionBy(*group_cols).orderBy(*_order(nan_to_null(F.col(score)), descending, list(tie_cols)))
    return df.withColumn(name, F.row_number().over(within).cast("int"))


def rank_by_score(df: DataFrame, group_cols: list[str], score: str = "score",
                  tie_cols: list[str] = ("team",), name: str = "rank") -> DataFrame:
    """Rank 1..n per group by score descending, missing scores last, ties by key."""
    return group_row_number(df, list(group_cols), score, True, list(tie_cols), name)


def assign_tiers(df: DataFrame, group_cols: list[str], score: str = "score",
                 tie_cols: list[str] = ("team",), quotas=TIER_QUOTAS) -> DataFrame:
    """Add rank and tier: the best ranks fill the quota blocks, the rest get tier 0."""
    ranked = rank_by_score(df, group_cols, score, tie_cols)
    return ranked.withColumn("tier", quota_tier(F.col("rank"), quotas))


def smallest_gaps(df: DataFrame, group_cols: list[str], score: str) -> DataFrame:
    """Per group, the smallest gap between distinct non-null scores (1 if fewer than two)."""
    value = nan_to_null(F.col(score))
    distinct = df.select(*group_cols, value.alias("__gs")).where("__gs is not null").distinct()
    following = F.lead("__gs").over(Window.partitionBy(*group_cols).orderBy("__gs"))
    gaps = distinct.withColumn("__gap", following - F.col("__gs")).groupBy(*group_cols).agg(F.min("__gap").alias("gap"))
    groups = df.select(*group_cols).distinct()
    return groups.join(gaps, group_cols, "left").select(*group_cols, F.coalesce("gap", F.lit(1.0)).alias("gap"))


def jitter_scores(df: DataFrame, group_cols: list[str], key_cols: list[str], score: str = "score",
                  seed: int = 123, out: str = "jittered") -> DataFrame:
    """Add seeded noise within +-gap/5 so that only equal scores can swap.

    The gap is the group's smallest distance between distinct scores; the noise
    comes from a hash of the seed and the row's key, not from its position.
    """
    gaps = smallest_gaps(df, group_cols, score)
    u = unit_hash(*[F.col(c) for c in group_cols + key_cols], seed=seed)
    noise = (2.0 * u - 1.0) * F.col("gap") / 5.0
    return df.join(gaps, group_cols, "left").withColumn(out, F.col(score) + noise).drop("gap")
