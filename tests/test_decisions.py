"""Odds, players' impact and weak areas against their laws and full recomputation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtcast.operators import features as feat
from courtcast.operators import linear
from courtcast.plans import decisions, inputs, linear_models


def test_rank_chances_equal_simulation():
    scores, dice = np.array([3.0, 2.9, 1.0, 1.0, -2.0]), np.random.default_rng(1)
    drawn = scores + dice.normal(0, 1.2, (200_000, 5))
    ranks = np.argsort(np.argsort(-drawn, axis=1), axis=1)
    simulated = np.stack([(ranks == r).mean(axis=0) for r in range(5)], axis=1)
    found = decisions.rank_chances(scores, 1.2)
    assert np.abs(found - simulated).max() < 0.005
    assert np.allclose(found.sum(axis=0), 1, atol=1e-6) and np.allclose(found.sum(axis=1), 1, atol=1e-9)
    assert (decisions.rank_chances(scores, 0.0) == np.eye(5)).all()


def test_tier_chances_of_teams_without_scores(spark):
    rows = [(1, "A", 2.0, 1.0), (1, "C", None, 1.0), (1, "B", None, 1.0), (2, "A", 1.0, None)]
    found = {(r.league_id, r.team, r.tier): r.probability for r in decisions.tier_chances(
        spark.createDataFrame(rows, "league_id long, team string, score double, sigma double")).collect()}
    assert len(found) == 28 and found[1, "A", 6] == 1 and found[1, "B", 5] == 1 and found[1, "C", 4] == 1
    assert all(found[2, "A", tier] is None for tier in range(7))


def test_season_odds_sum_over_teams_and_tiers(spark, sf01):
    odds = decisions.season_tier_odds(spark, sf01).toPandas()
    teams = linear_models.in_season_tier_forecast(spark, sf01).toPandas()
    known = odds.dropna()
    assert len(odds) == 7 * len(teams) and len(known)
    assert np.allclose(known.groupby(["league_id", "team"]).probability.sum(), 1)
    expected = teams.groupby(["league_id", "tier"]).size()
    for key, total in known.groupby(["league_id", "tier"]).probability.sum().items():
        assert total == pytest.approx(expected.get(key, 0), abs=1e-5)


def test_impact_equals_forecasting_without_the_player(spark, odd):
    found = decisions.player_forecast_impact(spark, odd).toPandas()
    players, teams = inputs.current_player_lines(spark, odd), inputs.current_team_lines(spark, odd)
    features = feat.season_features(players, teams)
    fits, _ = decisions.current_forecast_parts(features)
    lines = feat.eligible(players.where("season = 2026 and team != 'TOT'"))
    assert not found.duplicated(["league_id", "team", "player_id"]).any()
    assert len(found) == lines.join(features, ["league_id", "season", "team"], "left_semi").count()
    chosen = found.groupby("league_id").head(4)
    gaps = found[found.score_with.isna() & found.score_without.notna()].head(4)
    for row in [*chosen.itertuples(), *gaps.itertuples()][:14]:
        rest = players.where((F.col("league_id") == row.league_id) & (F.col("season") == 2026) & (F.col("team") == row.team)
                             & (F.col("player_id") != row.player_id))
        again = linear.score_linear(feat.season_features(rest, teams), fits, ["league_id"], feat.F13).first()
        if again is None or again.score is None:
            assert np.isnan(row.score_without)
        else:
            assert row.score_without == pytest.approx(again.score, abs=1e-6)


def test_contributions_sum_to_the_score_against_the_average(spark, sf01):
    areas = decisions.team_weak_areas(spark, sf01).toPandas()
    scores = linear_models.in_season_tier_forecast(spark, sf01).toPandas().set_index(["league_id", "team"]).score
    fits, _ = decisions.current_forecast_parts(inputs.season_features(spark, sf01))
    weights = {(r.league_id, r.term): r.estimate or 0.0 for r in fits.collect()}
    assert (areas.groupby(["league_id", "team"]).position.apply(sorted).map(tuple) == tuple(range(1, 14))).all()
    for key, own in areas.groupby(["league_id", "team"]):
        if own.value.notna().all() and own.contribution.notna().all():
            average = weights[key[0], "intercept"] + sum(weights[key[0], r.predictor] * r.league_mean for r in own.itertuples())
            assert own.contribution.sum() == pytest.approx(scores[key] - average, abs=1e-6)
            assert own.sort_values("position").contribution.is_monotonic_increasing


def test_signings_equal_forecasts_with_the_player(spark, odd):
    found = decisions.signing_targets(spark, odd).toPandas()
    players, teams = inputs.current_player_lines(spark, odd), inputs.current_team_lines(spark, odd)
    features = feat.season_features(players, teams).toPandas()
    fits, _ = decisions.current_forecast_parts(feat.season_features(players, teams))
    weights = {(r.league_id, r.term): r.estimate or 0.0 for r in fits.collect()}
    lines = feat.eligible(players.where("season = 2026 and team != 'TOT'")).toPandas()
    measures = {name: feat.PLAYER_MEASURES[name] for name in feat.F13 if name in feat.PLAYER_MEASURES}
    checked = 0
    for row in features[features.season == 2026].dropna(subset=feat.F13).itertuples():
        if (row.league_id, "intercept") not in weights or checked == 8:
            continue
        checked += 1
        league = lines[lines.league_id == row.league_id]
        own = league[league.team == row.team]

        def score(used):
            values = {name: np.average(used[x], weights=used.mpg) for name, x in measures.items()}
            return weights[row.league_id, "intercept"] + sum(
                weights[row.league_id, name] * values.get(name, getattr(row, name)) for name in feat.F13)

        others = league[~league.player_id.isin(own.player_id)].dropna(subset=list(measures.values()))
        gains = sorted((-round(score(pd.concat([own, others.iloc[[i]]])) - score(own), 6), others.player_id.iloc[i], others.team.iloc[i])
                       for i in range(len(others)))[:10]
        rows = found[(found.league_id == row.league_id) & (found.team == row.team)].sort_values("position")
        assert list(rows.position) == list(range(1, len(gains) + 1))
        assert np.allclose(rows.gain, [-g for g, _, _ in gains], atol=2e-6)
        assert np.allclose(rows.score_with - rows.gain, score(own), atol=1e-6)
        assert set(zip(rows.player_id, rows.from_team)) == {(p, t) for _, p, t in gains}
    assert checked
