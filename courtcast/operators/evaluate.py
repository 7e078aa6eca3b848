"""Forecast evaluation: error, tier accuracy, per-tier recall and report tables.

Every measure is an aggregation keyed by model, so all models are measured
in the same pass over one long forecast table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hit():
    return F.col("tier") == F.col("actual")


def _rmse_columns() -> list[Column]:
    both = F.col("score").isNotNull() & F.col("actual").isNotNull()
    sq = F.when(both, F.pow(F.col("actual").cast("double") - F.col("score"), 2))
    return [F.count_if(both).alias("n"), F.sqrt(F.avg(sq)).alias("rmse")]


def _accuracy_columns() -> list[Column]:
    known = F.col("actual").isNotNull()
    n, correct = F.count_if(known), F.count_if(known & _hit())
    return [n.alias("n"), correct.alias("correct"), F.try_divide(correct, n).cast("double").alias("accuracy")]


def score_rmse(forecast: DataFrame, model_col: str = "model") -> DataFrame:
    """(model, n, rmse) over rows with both score and actual present."""
    return forecast.groupBy(model_col).agg(*_rmse_columns())


def tier_accuracy(forecast: DataFrame, model_col: str = "model") -> DataFrame:
    """(model, n, correct, accuracy) over rows with a known actual tier."""
    return forecast.groupBy(model_col).agg(*_accuracy_columns())


def recall_by_actual(forecast: DataFrame, model_col: str = "model") -> DataFrame:
    """(model, actual, n, correct, accuracy): per-tier recall, rounded half to even."""
    return (forecast.where(F.col("actual").isNotNull())
            .groupBy(model_col, "actual")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(_hit()).alias("correct"))
            .withColumn("accuracy", F.bround(F.col("correct") / F.col("n"), 2)))


def sorted_recall(recall: DataFrame, model_col: str = "model") -> DataFrame:
    """Recall rows numbered per model, best rounded accuracy first, then by tier."""
    w = Window.partitionBy(model_col).orderBy(F.col("accuracy").desc(), F.col("actual").asc())
    return recall.withColumn("position", F.row_number().over(w).cast("int"))


def leaderboard(forecast: DataFrame, model_col: str = "model") -> DataFrame:
    """(model, rmse, accuracy, accuracy_pct) in one pass."""
    return comparison(forecast, model_col, known_only=False).select(model_col, "rmse", "accuracy", "accuracy_pct")


def comparison(forecast: DataFrame, model_col: str = "model", known_only: bool = True) -> DataFrame:
    """(model, n, correct, accuracy, accuracy_pct, rmse) in one pass; models without a known actual only on request."""
    rows = forecast.where(F.col("actual").isNotNull()) if known_only else forecast
    measured = rows.groupBy(model_col).agg(*_accuracy_columns(), _rmse_columns()[1])
    return measured.select(model_col, "n", "correct", "accuracy", (F.col("accuracy") * 100.0).alias("accuracy_pct"), "rmse")


def accuracy_matrix(recall: DataFrame, models: list[str], model_col: str = "model") -> DataFrame:
    """One row per actual tier, one column per model: 100 * rounded recall."""
    return (recall.groupBy("actual").pivot(model_col, models)
            .agg(F.first(F.col("accuracy") * 100.0)))


def confusion(forecast: DataFrame, model_col: str = "model") -> DataFrame:
    """(model, actual, tier, n) for every combination that occurs."""
    return (forecast.where(F.col("actual").isNotNull())
            .groupBy(model_col, "actual", "tier").agg(F.count(F.lit(1)).alias("n")))
