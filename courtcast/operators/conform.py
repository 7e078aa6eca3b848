"""Conforming raw provider lines: team codes, latest scrapes and stage labels.

The provider's exports repeat lines, re-scrape them with changed values and
spell team codes inconsistently. These operators produce the "current" tables
every model reads: one line per key, the latest scrape winning, with one team
code per team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.functions.expressions import col, conform_code, nan_to_null, normalize_stage

TEAM_LINE_KEYS = ["league_id", "season", "team"]
PLAYER_LINE_KEYS = ["league_id", "season", "player_id", "team"]
STAGE_KEYS = ["league_id", "SEASON", "TEAM"]


def alias_map(aliases: DataFrame) -> DataFrame:
    """(league_id, code, conformed): one row per league and conformed alias.

    Repeated alias rows collapse; an alias listed for two teams maps to the
    smaller team text so the choice is deterministic.
    """
    return (aliases
            .select("league_id", conform_code(F.col("alias")).alias("code"),
                    F.upper(F.col("team")).alias("conformed"))
            .groupBy("league_id", "code")
            .agg(F.min("conformed").alias("conformed")))


def conform_team(df: DataFrame, aliases: DataFrame, column: str = "team") -> DataFrame:
    """Replace a raw team code column by its conformed code.

    The code is trimmed (including non-breaking spaces) and upper-cased, then an
    alias of the same league is applied once, never in chains.
    """
    amap = alias_map(aliases)
    keyed = df.withColumn("__code", conform_code(col(column)))
    joined = keyed.join(amap.withColumnRenamed("code", "__code"), ["league_id", "__code"], "left")
    out = joined.withColumn(column, F.coalesce(F.col("conformed"), F.col("__code")))
    return out.select(*df.columns)


def team_code_map(codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """(league_id, raw_team, team) for every distinct raw code given."""
    distinct = codes.select("league_id", F.col("raw_team")).distinct()
    return conform_team(distinct.withColumn("team", F.col("raw_team")), aliases, "team") \
        .select("league_id", "raw_team", "team")


def latest_lines(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep one line per key: the one with the greatest ``order_col``.

    Ties on ``order_col`` are broken by the remaining columns, so the result
    does not depend on input order or partitioning; exact repeats collapse.
    This is a single aggregation with map-side partial maxima, so a key that
    is scraped many times never gathers its lines in one place.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(col(order_col).alias(order_col), *[col(c).alias(c) for c in others])
    best = df.groupBy(*[col(k) for k in keys]).agg(F.max(packed).alias("__best"))
    return best.select(*[col(k) for k in keys], *[F.col("__best")[c].alias(c) for c in [order_col] + others]) \
        .select(*[col(c) for c in df.columns])


def nan_columns_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column."""
    return df.select(*[
        nan_to_null(col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else col(f.name)
        for f in df.schema.fields])


def current_team_lines(team_seasons: DataFrame, aliases: DataFrame) -> DataFrame:
    """One team line per (league_id, season, team): conformed code, latest scrape."""
    return latest_lines(conform_team(team_seasons, aliases), TEAM_LINE_KEYS, "scraped_at")


def current_player_lines(player_seasons: DataFrame, aliases: DataFrame) -> DataFrame:
    """One player line per (league_id, season, player_id, team), NaN read as missing."""
    cleaned = nan_columns_to_null(conform_team(player_seasons, aliases))
    return latest_lines(cleaned, PLAYER_LINE_KEYS, "scraped_at")


def stage_tiers_lookup(stage_tiers: DataFrame) -> DataFrame:
    """(stage_key, tier) from the stage table, keyed by the normalized stage name."""
    return stage_tiers.select(normalize_stage(F.col("stage")).alias("stage_key"), F.col("tier").cast("int").alias("tier"))


def stage_to_tier(reports: DataFrame, stage_tiers: DataFrame) -> DataFrame:
    """Every raw report with its tier; unknown wordings get a NULL tier."""
    lookup = stage_tiers_lookup(stage_tiers)
    keyed = reports.withColumn("stage_key", normalize_stage(F.col("stage")))
    return (keyed.join(lookup, "stage_key", "left")
            .select("league_id", "SEASON", "TEAM", "stage", "reported_at", "tier"))


def current_stage_labels(reports: DataFrame, stage_tiers: DataFrame, aliases: DataFrame) -> DataFrame:
    """The latest report per (league_id, SEASON, TEAM) as a tier label.

    Tied latest reports with different stages keep the smallest known tier.
    """
    lookup = stage_tiers_lookup(stage_tiers)
    conformed = conform_team(reports, aliases, "TEAM")
    keyed = (conformed.withColumn("stage", normalize_stage(F.col("stage")))
             .join(lookup.withColumnRenamed("stage_key", "stage"), "stage", "left"))
    # Order: latest report first; among ties a known tier beats an unknown one
    # and the smaller tier beats the larger.
    packed = F.struct(
        F.col("reported_at").alias("reported_at"),
        F.col("tier").isNotNull().alias("known"),
        (-F.coalesce(F.col("tier"), F.lit(0))).alias("neg_tier"),
        F.col("stage").alias("stage"),
        F.col("tier").alias("tier"))
    best = keyed.groupBy(*STAGE_KEYS).agg(F.max(packed).alias("b"))
    return best.select(*STAGE_KEYS, F.col("b.stage").alias("stage"), F.col("b.tier").alias("tier"),
                       F.col("b.reported_at").alias("reported_at"))


def unknown_stage_reports(reports: DataFrame, stage_tiers: DataFrame) -> DataFrame:
    """Raw reports whose stage wording is not a known stage, with the raw text."""
    lookup = stage_tiers_lookup(stage_tiers)
    return (reports.withColumn("stage_key", normalize_stage(F.col("stage")))
            .join(lookup, "stage_key", "left_anti")
            .drop("stage_key"))
