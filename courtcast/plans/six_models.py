"""The full run: six regressors per league, their held-out tiers, and the reports comparing them.

``six_model_forecast`` returns the stacked forecast of ordinary least squares,
the interaction model, lasso at both chosen penalties, the cross-validated
pruned tree and the forest. ``run_six_models`` writes it as a table
partitioned by model and league, with the per-tier report and leaderboard
beside it. A restart reads which (model, league) partitions are already
written and fits only the leagues still missing; partitions are replaced
whole, so a rerun never duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from courtcast.operators import evaluate
from courtcast.operators import features as feat
from courtcast.operators import linear
from courtcast.operators.ranking import assign_tiers, jitter_scores
from courtcast.plans import inputs, lasso_jobs, linear_models, tree_jobs
from courtcast.session import cut_lineage, nothing_stored

MODELS = ["ols", "ols_interactions", "lasso_min", "lasso_1se", "tree", "forest"]
FORECAST_COLUMNS = ["model", "league_id", "team", "score", "rank", "tier", "actual"]
LEAGUE = ["league_id"]


def _tag(df: DataFrame, model: str) -> DataFrame:
    return df.withColumn("model", F.lit(model)).select(*FORECAST_COLUMNS)


def ols_forecast(features: DataFrame) -> DataFrame:
    holdout = features.where(F.col("season") == inputs.HOLDOUT_SEASON)
    scored = linear.score_linear(holdout, linear_models.ols_fits(features), LEAGUE, feat.F13)
    return _tag(linear_models.tier_forecast(scored.withColumn("actual", F.col("playoffs"))), "ols")


def interaction_forecast(features: DataFrame) -> DataFrame:
    rows = linear_models._interaction_rows(features).where(F.col("season") == inputs.HOLDOUT_SEASON)
    scored = linear.score_linear(rows, linear_models.interaction_fits(features), LEAGUE, feat.INTERACTION_TERMS)
    return _tag(linear_models.tier_forecast(scored.withColumn("actual", F.col("playoffs"))), "ols_interactions")


def lasso_forecast(features: DataFrame) -> DataFrame:
    scored = lasso_jobs.chosen_lasso_scores(features)
    return assign_tiers(scored, ["model"] + LEAGUE, "score", ["team"]).select(*FORECAST_COLUMNS)


def tree_forecast(features: DataFrame) -> DataFrame:
    scored = tree_jobs.pruned_tree_scores(features)
    jittered = jitter_scores(scored, LEAGUE, ["team"], "score", tree_jobs.SEED)
    return _tag(assign_tiers(jittered, LEAGUE, "jittered", ["team"]), "tree")


def forest_forecast(features: DataFrame) -> DataFrame:
    return _tag(assign_tiers(tree_jobs.forest_scores(features), LEAGUE, "score", ["team"]), "forest")


# Model family -> (the models it yields, its forecast from feature rows).
FAMILIES = {
    "ols": (["ols"], ols_forecast),
    "ols_interactions": (["ols_interactions"], interaction_forecast),
    "lasso": (["lasso_min", "lasso_1se"], lasso_forecast),
    "tree": (["tree"], tree_forecast),
    "forest": (["forest"], forest_forecast),
}


def model_forecasts(features: DataFrame, families=tuple(FAMILIES)) -> DataFrame:
    out = None
    for name in families:
        part = FAMILIES[name][1](features)
        out = part if out is None else out.unionByName(part)
    return out


def six_model_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Held-out tier forecasts of all six models for every league, stacked by model."""
    return model_forecasts(inputs.season_features(spark, root))


def chosen_models(forecasts: DataFrame) -> DataFrame:
    """(league_id, model, holdout_rmse): the model with the lowest held-out error, ties to the earlier in ``MODELS``."""
    error = F.col("actual") - F.col("score")
    errors = forecasts.groupBy(*LEAGUE, "model").agg(F.sqrt(F.avg(error * error)).alias("rmse")).where("rmse is not null")
    place = F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("model"))
    best = errors.groupBy(*LEAGUE).agg(F.min(F.struct("rmse", place.alias("place"), "model")).alias("b"))
    return best.select(*LEAGUE, "b.model", F.col("b.rmse").alias("holdout_rmse"))


def as_next_season(features: DataFrame) -> DataFrame:
    """The feature table one season on: completed seasons as training rows, the one in progress as the season to forecast.

    The models take training rows from a fixed span of seasons and tell them
    apart by season and team, so the team of a completed season carries its year.
    """
    current = F.col("season") == inputs.CURRENT_SEASON
    moved = features.where(F.col("season").between(inputs.TRAIN_SEASONS[0], inputs.CURRENT_SEASON))
    return moved.withColumn("team", F.when(current, F.col("team")).otherwise(F.concat_ws("@", "team", "season"))).withColumn(
        "season", F.when(current, inputs.HOLDOUT_SEASON).otherwise(inputs.TRAIN_SEASONS[1]))


def chosen_model_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The current season forecast by each league's best model of the held-out season, refitted on all completed seasons.

    Only leagues that chose a model of a family are fitted by it. Leagues
    without any held-out error take least squares.
    """
    features = inputs.season_features(spark, root)
    leagues = features.where(F.col("season") == inputs.CURRENT_SEASON).select(*LEAGUE).distinct()
    chosen = cut_lineage(leagues.join(chosen_models(model_forecasts(features)), LEAGUE, "left")
                         .withColumn("model", F.coalesce("model", F.lit(MODELS[0]))))
    moved, out = cut_lineage(as_next_season(features)), None
    for models, forecast in FAMILIES.values():
        own = chosen.where(F.col("model").isin(models))
        part = forecast(moved.join(own, LEAGUE, "left_semi")).join(own, [*LEAGUE, "model"])
        out = part if out is None else out.unionByName(part)
    return out.select(*LEAGUE, "team", "model", "holdout_rmse", "score", "rank", "tier")


def model_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """The run's leaderboard: per model, teams, correct tiers, accuracy and score RMSE."""
    return evaluate.comparison(six_model_forecast(spark, root))


def model_tier_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model and actual tier: teams, correct forecasts and rounded recall, best tier first."""
    rec = evaluate.sorted_recall(evaluate.recall_by_actual(six_model_forecast(spark, root)))
    return rec.select("model", "actual", "position", "n", "correct", "accuracy")


def _done_pairs(spark: SparkSession, table: str) -> DataFrame | None:
    """The (model, league) partitions already written, or None before the first write."""
    try:
        return spark.read.parquet(table).select("model", "league_id").distinct()
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None


def run_six_models(spark: SparkSession, root: str, out_dir: str, families=tuple(FAMILIES)) -> dict[str, str]:
    """Write the forecast table, the per-tier report and the leaderboard under ``out_dir``.

    Each model family fits only the leagues that do not yet have all of its
    models written; its rows replace those (model, league) partitions whole.
    """
    forecast_path = os.path.join(out_dir, "forecast")
    features = inputs.season_features(spark, root)
    leagues = features.where(F.col("season") == inputs.HOLDOUT_SEASON).select(*LEAGUE).distinct()
    for name in families:
        models = FAMILIES[name][0]
        done = _done_pairs(spark, forecast_path)
        todo = leagues
        if done is not None:
            finished = (done.where(F.col("model").isin(models)).groupBy(*LEAGUE)
                        .agg(F.countDistinct("model").alias("k")).where(F.col("k") == len(models)))
            todo = leagues.join(finished, LEAGUE, "left_anti")
        if todo.isEmpty():
            continue
        rows = model_forecasts(features.join(todo, LEAGUE, "left_semi"), [name])
        (rows.repartition("model", "league_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("model", "league_id")
         .parquet(forecast_path))
    forecast = spark.read.parquet(forecast_path).select(*FORECAST_COLUMNS)
    tier_path = os.path.join(out_dir, "tier_report")
    board_path = os.path.join(out_dir, "leaderboard")
    (evaluate.sorted_recall(evaluate.recall_by_actual(forecast))
     .select("model", "actual", "position", "n", "correct", "accuracy").write.mode("overwrite").parquet(tier_path))
    evaluate.comparison(forecast).write.mode("overwrite").parquet(board_path)
    return {"forecast": forecast_path, "tier_report": tier_path, "leaderboard": board_path}
