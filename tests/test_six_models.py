"""The six-model run: the OLS slice equals the OLS job, and a restart adds no rows."""

import os

import numpy as np

from courtcast.plans import inputs, linear_models, six_models


def test_ols_slice_matches_ols_job(spark, sf001):
    got = six_models.ols_forecast(inputs.season_features(spark, sf001)).drop("model").toPandas()
    want = linear_models.holdout_ols_tiers(spark, sf001).toPandas()
    key = ["league_id", "team"]
    got, want = got.sort_values(key).reset_index(drop=True), want.sort_values(key).reset_index(drop=True)
    assert got[key + ["rank", "tier"]].equals(want[key + ["rank", "tier"]])


def test_restart_resumes_without_duplicates(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "run")
    paths = six_models.run_six_models(spark, odd, out, ["ols", "ols_interactions"])
    first = spark.read.parquet(paths["forecast"]).count()
    six_models.run_six_models(spark, odd, out, ["ols", "ols_interactions"])
    again = spark.read.parquet(paths["forecast"])
    assert again.count() == first
    assert again.select("model", "league_id", "team").distinct().count() == first
    board = spark.read.parquet(paths["leaderboard"]).toPandas()
    assert set(board.model) == {"ols", "ols_interactions"}
    assert ((board.accuracy >= 0) & (board.accuracy <= 1)).all()


def test_chosen_models_have_the_lowest_error_and_forecast_the_current_season(spark, sf001):
    forecasts = six_models.six_model_forecast(spark, sf001).toPandas()
    found = six_models.chosen_model_forecast(spark, sf001).toPandas()
    known = forecasts.dropna(subset=["score", "actual"])
    errors = ((known.actual - known.score) ** 2).groupby([known.league_id, known.model]).mean() ** 0.5
    plain = linear_models.in_season_tier_forecast(spark, sf001).toPandas().set_index(["league_id", "team"])
    assert len(found) == len(plain) and not found.duplicated(["league_id", "team"]).any()
    for league, own in found.groupby("league_id"):
        assert own.model.nunique() == 1 and np.isclose(own.holdout_rmse.iloc[0], errors[league].min())
        assert sorted(own["rank"]) == list(range(1, len(own) + 1))
    # Least squares, refitted by way of the shifted seasons, forecasts what the plain job does.
    moved = six_models.as_next_season(inputs.season_features(spark, sf001))
    again = six_models.ols_forecast(moved).toPandas().set_index(["league_id", "team"]).loc[plain.index]
    assert np.allclose(again.score, plain.score, equal_nan=True) and (again.tier == plain.tier).all()
