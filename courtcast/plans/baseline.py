"""Stand-in forecasts from team lines, and the report tables built on them.

Two simple team scores (win share and efficiency differential) are ranked per
league and turned into quota tiers. They give the report jobs (error,
accuracy, per-tier recall, confusion counts) an input that needs no fitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import evaluate
from courtcast.operators.ranking import assign_tiers, jitter_scores
from courtcast.plans import inputs

BASELINE_MODELS = ["win_share", "efficiency"]


def baseline_tier_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per held-out team, two stand-in scores ranked per league and tiered, tagged by model."""
    lines = inputs.current_team_lines(spark, root).where(F.col("season") == inputs.HOLDOUT_SEASON)
    scored = lines.select(
        "league_id", "team", F.col("playoffs").alias("actual"),
        F.array(F.struct(F.lit("win_share").alias("model"), (6.0 * F.col("win_pct")).alias("score")),
                F.struct(F.lit("efficiency").alias("model"), (3.0 + F.col("ediff") / 5.0).alias("score"))).alias("m"))
    long = scored.select("league_id", "team", "actual", F.explode("m").alias("m")) \
        .select(F.col("m.model").alias("model"), "league_id", "team", F.col("m.score").alias("score"), "actual")
    tiers = assign_tiers(long, ["model", "league_id"], "score", ["team"])
    return tiers.select("model", "league_id", "team", "score", "rank", "tier", "actual")


def score_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of raw stand-in scores against the actual tier, per model."""
    return evaluate.score_rmse(baseline_tier_forecast(spark, root))


def tier_accuracy_overall(spark: SparkSession, root: str) -> DataFrame:
    """Share of held-out teams whose stand-in tier equals the actual tier, per model."""
    return evaluate.tier_accuracy(baseline_tier_forecast(spark, root))


def tier_recall_by_actual(spark: SparkSession, root: str) -> DataFrame:
    """Per model and actual tier: teams, correct forecasts and rounded recall."""
    return evaluate.recall_by_actual(baseline_tier_forecast(spark, root))


def sorted_tier_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-tier recall of every model stacked, best-recalled tier first within each model."""
    rec = evaluate.sorted_recall(evaluate.recall_by_actual(baseline_tier_forecast(spark, root)))
    return rec.select("model", "position", "actual", "n", "correct", "accuracy")


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per stand-in model with RMSE, accuracy and accuracy in percent."""
    return evaluate.leaderboard(baseline_tier_forecast(spark, root))


def tier_accuracy_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Percent right by actual tier, one column per stand-in model."""
    rec = evaluate.recall_by_actual(baseline_tier_forecast(spark, root))
    return evaluate.accuracy_matrix(rec, BASELINE_MODELS).select("actual", *BASELINE_MODELS)


def tier_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of held-out teams by model, actual tier and forecast tier."""
    return evaluate.confusion(baseline_tier_forecast(spark, root))


def jittered_tie_ranks(spark: SparkSession, root: str, seed: int = 123) -> DataFrame:
    """Rank whole-number efficiency scores, breaking ties by seeded noise within a fifth of the gap."""
    lines = inputs.current_team_lines(spark, root).where(F.col("season") == inputs.HOLDOUT_SEASON)
    scored = lines.select("league_id", "team", F.round(F.col("ediff"), 0).alias("score"))
    jittered = jitter_scores(scored, ["league_id"], ["team"], "score", seed)
    tiers = assign_tiers(jittered, ["league_id"], "jittered", ["team"])
    return tiers.select("league_id", "team", "score", "jittered", "rank", "tier")


# Reference SQL (DuckDB) for the stand-in forecast and its reports.
_TIER_CASE = """CASE WHEN rank <= 1 THEN 6 WHEN rank <= 2 THEN 5 WHEN rank <= 4 THEN 4 WHEN rank <= 8 THEN 3
                   WHEN rank <= 16 THEN 2 WHEN rank <= 20 THEN 1 ELSE 0 END"""

_BASELINE_CTES = inputs.CURRENT_TEAM_LINES_SQL + f""",
long AS (
  SELECT 'win_share' AS model, league_id, team, 6.0 * win_pct AS score, playoffs AS actual FROM current_teams WHERE season = 2025
  UNION ALL
  SELECT 'efficiency', league_id, team, 3.0 + ediff / 5.0, playoffs FROM current_teams WHERE season = 2025),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY model, league_id ORDER BY score DESC NULLS LAST, team) AS INTEGER) AS rank FROM long),
forecast AS (SELECT model, league_id, team, score, rank, CAST({_TIER_CASE} AS INTEGER) AS tier, actual FROM ranked),
recall AS (SELECT model, actual, count(*) AS n, count(*) FILTER (WHERE tier = actual) AS correct,
                  round_even(100.0 * count(*) FILTER (WHERE tier = actual) / count(*), 0) / 100 AS accuracy
           FROM forecast WHERE actual IS NOT NULL GROUP BY ALL)"""

BASELINE_TIER_FORECAST_SQL = "WITH " + _BASELINE_CTES + " SELECT * FROM forecast"

SCORE_RMSE_SQL = "WITH " + _BASELINE_CTES + """
SELECT model, count(*) FILTER (WHERE score IS NOT NULL AND actual IS NOT NULL) AS n,
       sqrt(avg(CASE WHEN score IS NOT NULL AND actual IS NOT NULL THEN (actual - score) ^ 2 END)) AS rmse
FROM forecast GROUP BY ALL"""

TIER_ACCURACY_OVERALL_SQL = "WITH " + _BASELINE_CTES + """
SELECT model, count(*) FILTER (WHERE actual IS NOT NULL) AS n,
       count(*) FILTER (WHERE actual IS NOT NULL AND tier = actual) AS correct,
       CAST(count(*) FILTER (WHERE actual IS NOT NULL AND tier = actual) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE actual IS NOT NULL), 0) AS accuracy
FROM forecast GROUP BY ALL"""

TIER_RECALL_BY_ACTUAL_SQL = "WITH " + _BASELINE_CTES + " SELECT model, actual, n, correct, accuracy FROM recall"

SORTED_TIER_REPORT_SQL = "WITH " + _BASELINE_CTES + """
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY accuracy DESC, actual) AS INTEGER) AS position,
       actual, n, correct, accuracy FROM recall"""

MODEL_LEADERBOARD_SQL = "WITH " + _BASELINE_CTES + """
SELECT model,
       sqrt(avg(CASE WHEN score IS NOT NULL AND actual IS NOT NULL THEN (actual - score) ^ 2 END)) AS rmse,
       CAST(count(*) FILTER (WHERE actual IS NOT NULL AND tier = actual) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE actual IS NOT NULL), 0) AS accuracy,
       100.0 * CAST(count(*) FILTER (WHERE actual IS NOT NULL AND tier = actual) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE actual IS NOT NULL), 0) AS accuracy_pct
FROM forecast GROUP BY ALL"""

TIER_ACCURACY_MATRIX_SQL = "WITH " + _BASELINE_CTES + """
SELECT actual, max(CASE WHEN model = 'win_share' THEN 100 * accuracy END) AS win_share,
       max(CASE WHEN model = 'efficiency' THEN 100 * accuracy END) AS efficiency
FROM recall GROUP BY actual"""

TIER_CONFUSION_MATRIX_SQL = "WITH " + _BASELINE_CTES + """
SELECT model, actual, tier, count(*) AS n FROM forecast WHERE actual IS NOT NULL GROUP BY ALL"""
