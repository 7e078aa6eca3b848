"""What the current season's forecast means for decisions: odds, players' worth, signings and weak areas.

All jobs share the least-squares fit on the completed seasons and the current
season's feature rows.
"""

from __future__ import annotations

from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions.expressions import DEFAULT_TIER, TIER_QUOTAS, col
from courtcast.operators import features as feat
from courtcast.operators import linear
from courtcast.plans import inputs, linear_models
from courtcast.session import cut_lineage, spread_groups

LEAGUE = ["league_id"]
TEAM = ["league_id", "team"]
# The predictors that are means over a team's player lines, and their columns there.
MEASURES = {name: source for name, source in feat.PLAYER_MEASURES.items() if name in feat.F13}


def current_forecast_parts(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fits on all completed seasons, and the current season's feature rows."""
    fits = linear_models.ols_fits(features, inputs.TRAIN_SEASONS[0], inputs.HOLDOUT_SEASON)
    return cut_lineage(fits), features.where(F.col("season") == inputs.CURRENT_SEASON)


def rank_chances(scores: np.ndarray, sigma: float, points: int = 201) -> np.ndarray:
    """Chance of every rank (columns, best first) for every score (rows) after independent normal errors.

    Given a team's own error, the others beat it independently, so their number
    has a Poisson-binomial distribution; it is averaged over the own error on a
    fixed grid. Scores must be sorted best first; without error they keep that order.
    """
    n = len(scores)
    if sigma <= 1e-9 * max(1.0, float(np.abs(scores).max(initial=0.0))):
        return np.eye(n)
    z = np.linspace(-8, 8, points)
    weight = np.exp(-z * z / 2)
    weight /= weight.sum()
    out = np.zeros((n, n))
    normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2**0.5)))
    for i in range(n):
        ahead = normal((scores[:, None] - scores[i]) / sigma - z)  # by other team and own error
        beaten_by = np.zeros((n, points))
        beaten_by[0] = 1
        for j in range(n):
            if j != i:
                beaten_by[1:] = beaten_by[1:] * (1 - ahead[j]) + beaten_by[:-1] * ahead[j]
                beaten_by[0] *= 1 - ahead[j]
        out[i] = beaten_by @ weight
    return out


def tier_chances(scored: DataFrame) -> DataFrame:
    """(league_id, team, tier, probability) from ``score`` and the league's ``sigma``.

    Teams without a score rank last, by team. Without a sigma there are no odds.
    """
    bounds = np.cumsum([size for _, size in TIER_QUOTAS])
    tiers = [tier for tier, _ in TIER_QUOTAS] + [DEFAULT_TIER]

    def league(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["score", "team"], ascending=[False, True], na_position="last")
        known, n = int(part.score.notna().sum()), len(part)
        chances = np.eye(n)
        sigma = part.sigma.iloc[0]
        if known and not np.isnan(sigma):
            chances[:known, :known] = rank_chances(part.score.to_numpy(float)[:known], float(sigma))
        in_tier = np.searchsorted(bounds, np.arange(n), "right")
        odds = np.stack([chances[:, in_tier == i].sum(axis=1) for i in range(len(tiers))], axis=1)
        return pd.DataFrame({"league_id": np.repeat(part.league_id.to_numpy(), len(tiers)), "team": np.repeat(part.team.to_numpy(), len(tiers)),
                             "tier": np.tile(tiers, n), "probability": None if np.isnan(sigma) else odds.ravel()})

    return spread_groups(scored, LEAGUE).groupBy(*LEAGUE).applyInPandas(league, "league_id long, team string, tier int, probability double")


def season_tier_odds(spark: SparkSession, root: str) -> DataFrame:
    """How likely each team is to end the season in progress in each tier, given how far forecasts have missed."""
    fits, current = current_forecast_parts(inputs.season_features(spark, root))
    spread = fits.where("idx = 0 and n > p").select("league_id", F.sqrt(F.col("rss") / (F.col("n") - F.col("p"))).alias("sigma"))
    scored = linear.score_linear(current, fits, LEAGUE, feat.F13).join(spread, LEAGUE, "left")
    return tier_chances(scored.select("league_id", "team", "score", "sigma"))


def _score(coef: str, values: dict[str, Column]) -> Column:
    total = F.col(coef)[0]
    for i, name in enumerate(feat.F13):
        total = total + F.col(coef)[i + 1] * values[name]
    return total


def _current_lines(players: DataFrame) -> DataFrame:
    """The current season's lines that enter their teams' means."""
    own_team = (F.col("season") == inputs.CURRENT_SEASON) & (F.col("team") != feat.TOTAL_LINE_CODE)
    return cut_lineage(feat.eligible(players.where(own_team)).select(*TEAM, "player_id", "mpg", *MEASURES.values()))


def player_forecast_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much each current player moves the team's forecast score, by forecasting the team without that player.

    A team's means without one line follow from its sums less that line's
    share, and from how many lines lack a measure; no team is regrouped.
    """
    players, teams = inputs.current_player_lines(spark, root), inputs.current_team_lines(spark, root)
    fits, current = current_forecast_parts(cut_lineage(feat.season_features(players, teams)))
    coefs = linear.coefficient_arrays(fits, LEAGUE, "coef")
    lines = _current_lines(players)
    sums = lines.groupBy(*TEAM).agg(
        F.count("*").alias("lines"), F.sum("mpg").alias("minutes"),
        *[F.sum(col(x) * F.col("mpg")).alias(f"sum_{name}") for name, x in MEASURES.items()],
        *[F.count_if(col(x).isNull()).alias(f"gaps_{name}") for name, x in MEASURES.items()])
    rows = (lines.join(sums, TEAM).join(current.select(*TEAM, *feat.F13), TEAM).join(coefs, LEAGUE, "left"))
    without = {name: F.col(name) for name in feat.F13}
    for name, x in MEASURES.items():
        left = F.coalesce(F.col(f"sum_{name}"), F.lit(0.0)) - F.coalesce(col(x) * F.col("mpg"), F.lit(0.0))
        whole = (F.col("lines") > 1) & (F.col(f"gaps_{name}") == col(x).isNull().cast("int"))
        without[name] = F.when(whole, left / (F.col("minutes") - F.col("mpg")))
    scored = rows.select(*TEAM, "player_id", _score("coef", {name: F.col(name) for name in feat.F13}).alias("score_with"),
                         _score("coef", without).alias("score_without"))
    return scored.withColumn("impact", F.col("score_with") - F.col("score_without"))


def signing_targets(spark: SparkSession, root: str, keep: int = 10) -> DataFrame:
    """For each team, the ``keep`` players of other teams in its league who would raise its forecast score most.

    A player's measures count in the score by their weights in the fit. Their
    sum is the player's worth, and the team's minutes-weighted mean of it is
    what its players add to the score. One more line moves that mean by its
    share of the minutes, so no team is regrouped. A line meets only the teams
    of its own league.
    """
    players, teams = inputs.current_player_lines(spark, root), inputs.current_team_lines(spark, root)
    fits, current = current_forecast_parts(cut_lineage(feat.season_features(players, teams)))
    coefs = linear.coefficient_arrays(fits, LEAGUE, "coef")
    lines = _current_lines(players)

    def worth(columns: dict[str, str]) -> Column:
        return sum((F.col("coef")[feat.F13.index(name) + 1] * col(x) for name, x in columns.items()), F.lit(0.0))

    minutes = lines.groupBy(*TEAM).agg(F.sum("mpg").alias("minutes"))
    buyers = (current.join(coefs, LEAGUE).join(minutes, TEAM)
              .select(*TEAM, "minutes", _score("coef", {name: F.col(name) for name in feat.F13}).alias("score"),
                      worth({name: name for name in MEASURES}).alias("mean_worth")).where("score is not null"))
    teams_of_player = F.collect_set("team").over(Window.partitionBy("league_id", "player_id"))
    offers = (lines.withColumn("own_teams", teams_of_player).join(coefs, LEAGUE)
              .select("league_id", "player_id", F.col("team").alias("from_team"), "mpg", "own_teams", worth(MEASURES).alias("worth"))
              .where("worth is not null"))
    gain = F.col("mpg") * (F.col("worth") - F.col("mean_worth")) / (F.col("minutes") + F.col("mpg"))
    pairs = buyers.join(offers, LEAGUE).where(~F.array_contains("own_teams", F.col("team"))).withColumn("gain", gain)
    best = Window.partitionBy(*TEAM).orderBy(F.round("gain", 6).desc(), "player_id", "from_team")
    return (pairs.withColumn("position", F.row_number().over(best)).where(F.col("position") <= keep)
            .select(*TEAM, "position", "player_id", "from_team", (F.col("score") + F.col("gain")).alias("score_with"), "gain"))


def team_weak_areas(spark: SparkSession, root: str) -> DataFrame:
    """Each current team's forecast against its league's average, split by predictor, weakest area first."""
    fits, current = current_forecast_parts(inputs.season_features(spark, root))
    areas = F.posexplode(F.array(*[F.struct(F.lit(x).alias("predictor"), col(x).alias("value")) for x in feat.F13])).alias("at", "area")
    rows = current.select(*TEAM, areas).select(*TEAM, "at", "area.predictor", "area.value")
    rows = rows.withColumn("league_mean", F.avg("value").over(Window.partitionBy("league_id", "predictor")))
    # A predictor left out of the fit as a combination of others has a row without an estimate and adds nothing.
    weights = fits.where("idx > 0").select("league_id", F.col("term").alias("predictor"), F.coalesce("estimate", F.lit(0.0)).alias("weight"))
    split = rows.join(weights, ["league_id", "predictor"], "left").withColumn(
        "contribution", F.col("weight") * (F.col("value") - F.col("league_mean")))
    weakest = Window.partitionBy(*TEAM).orderBy(F.col("contribution").asc_nulls_last(), "at")
    return split.select(*TEAM, "predictor", "value", "league_mean", "contribution", F.row_number().over(weakest).alias("position"))
