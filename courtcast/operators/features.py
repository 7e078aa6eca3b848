"""From player and team lines to the team-season feature table.

Eligible players (enough games and minutes) are rolled up per team season into
minutes-weighted means, then joined to the current team line. The roll-up is
one aggregation of partial sums; the join meets two tables already grouped on
the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.expressions import col, nan_to_null

# Player measures rolled up per team season: output name -> player column.
PLAYER_MEASURES = {
    "avg_ts": "ts_pct", "avg_to": "to_pct", "avg_usg": "usg_pct", "avg_ortg": "ortg",
    "avg_drtg": "drtg", "avg_apg": "apg", "avg_rpg": "rpg", "avg_age": "age",
    "avg_spg": "spg", "avg_efg": "efg_pct", "avg_bpg": "bpg",
}
# Team columns carried into the feature table.
TEAM_FEATURES = ["pace", "sos", "ediff", "cons", "playoffs"]

# The thirteen predictors of the models, in their fixed order.
F13 = ["avg_ortg", "avg_drtg", "avg_ts", "avg_to", "avg_apg", "avg_rpg", "avg_spg",
       "avg_bpg", "avg_age", "pace", "sos", "ediff", "cons"]

# The interaction model: six main effects and four products of raw values.
INTERACTION_MAIN = ["avg_ortg", "avg_drtg", "avg_ts", "avg_to", "ediff", "cons"]
INTERACTION_PRODUCTS = [("ortg_x_drtg", "avg_ortg", "avg_drtg"), ("ts_x_cons", "avg_ts", "cons"),
                        ("to_x_cons", "avg_to", "cons"), ("ediff_x_cons", "ediff", "cons")]
INTERACTION_TERMS = INTERACTION_MAIN + [name for name, _, _ in INTERACTION_PRODUCTS]

# Redundant player columns and unused team columns removed before modelling.
PLAYER_DROP = ["list_rank", "topg", "pts_reb", "pts_ast", "pts_reb_ast", "vi"]
TEAM_DROP = ["league_rank", "division", "gp", "streak"]

FEATURE_KEYS = ["league_id", "season", "team"]
TOTAL_LINE_CODE = "TOT"


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove columns by exact, case-sensitive name; an unknown name is an error."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    gone = set(names)
    return df.select(*[col(c) for c in df.columns if c not in gone])


def eligible(df: DataFrame, min_gp: int = 10, min_mpg: float = 5.0) -> DataFrame:
    """Lines with at least ``min_gp`` games and ``min_mpg`` minutes a game.

    Both bounds are inclusive; a missing or NaN operand fails the test.
    """
    mpg = nan_to_null(F.col("mpg"))
    return df.where((F.col("gp") >= min_gp) & (mpg >= min_mpg))


def weighted_means(df: DataFrame, keys: list[str], weight: str = "mpg",
                   measures: dict[str, str] = PLAYER_MEASURES, skip_missing: bool = False) -> DataFrame:
    """Per group, sum(x * w) / sum(w) for every measure.

    By default a missing (NULL or NaN) value anywhere in the group makes that
    mean missing. With ``skip_missing`` such a line leaves both the numerator
    and the weight of that measure. A zero total weight gives NULL.
    """
    w = nan_to_null(F.col(weight))
    aggs = []
    for out, src in measures.items():
        x = nan_to_null(col(src))
        if skip_missing:
            num = F.sum(x * w)
            den = F.sum(F.when(x.isNotNull(), w))
            aggs.append(F.try_divide(num, den).alias(out))
        else:
            num = F.sum(x * w)
            den = F.sum(w)
            gaps = F.count_if(x.isNull())
            aggs.append(F.when(gaps > 0, F.lit(None).cast("double")).otherwise(F.try_divide(num, den)).alias(out))
    return df.groupBy(*[col(k) for k in keys]).agg(*aggs)


def season_features(current_players: DataFrame, current_teams: DataFrame,
                    min_gp: int = 10, min_mpg: float = 5.0) -> DataFrame:
    """The team-season feature table from current player and team lines.

    Season-total player lines are not a team and are left out. Groups without
    a team line, and team lines without an eligible player, are absent.
    """
    players = eligible(current_players.where(F.col("team") != TOTAL_LINE_CODE), min_gp, min_mpg)
    means = weighted_means(players, FEATURE_KEYS)
    teams = current_teams.select(*FEATURE_KEYS, *TEAM_FEATURES)
    return means.join(teams, FEATURE_KEYS, "inner") \
        .select(*FEATURE_KEYS, *PLAYER_MEASURES.keys(), *TEAM_FEATURES)


def complete(df: DataFrame, columns: list[str]) -> Column:
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & col(c).isNotNull()
    return cond


def training_rows(features: DataFrame, predictors: list[str] = F13, label: str = "playoffs",
                  first_season: int = 2020, last_season: int = 2024) -> DataFrame:
    """Rows of past seasons with the label and every predictor present."""
    return features.where(F.col("season").between(first_season, last_season)
                          & complete(features, predictors + [label]))


def split_label(features: DataFrame, train_seasons=(2020, 2024), holdout_season: int = 2025) -> DataFrame:
    """Feature rows labelled train or holdout; other seasons are left out."""
    lo, hi = train_seasons
    s = F.col("season")
    return (features.where(s.between(lo, hi) | (s == holdout_season))
            .select(*FEATURE_KEYS, F.when(s == holdout_season, "holdout").otherwise("train").alias("split")))


def interaction_terms(features: DataFrame, carry: list[str] = ()) -> DataFrame:
    """The six main effects and four products of the interaction model, plus any ``carry`` columns."""
    products = [(col(a) * col(b)).alias(name) for name, a, b in INTERACTION_PRODUCTS]
    return features.select(*FEATURE_KEYS, *[col(c) for c in INTERACTION_MAIN], *products, *carry)


def pairwise_names(names: list[str] = F13) -> list[str]:
    """Names of the 91 pairwise terms: main effects, then a:b for i < j."""
    out = list(names)
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            out.append(f"{names[i]}:{names[j]}")
    return out


def pairwise_array(predictors: list[str] = F13) -> Column:
    """An array of the main effects then every product x_i * x_j for i < j.

    NULL when any predictor is missing.
    """
    xs = [col(c) for c in predictors]
    items = list(xs)
    for i in range(len(xs)):
        for j in range(i + 1, len(xs)):
            items.append(xs[i] * xs[j])
    arr = F.array(*[c.cast("double") for c in items])
    cond = F.lit(True)
    for x in xs:
        cond = cond & x.isNotNull()
    return F.when(cond, arr)


def pairwise_terms(features: DataFrame, predictors: list[str] = F13) -> DataFrame:
    """(league_id, season, team, terms): the 91 pairwise terms of every feature row."""
    return features.select(*FEATURE_KEYS, pairwise_array(predictors).alias("terms"))


def unmatched_team_seasons(current_players: DataFrame, current_teams: DataFrame,
                           min_gp: int = 10, min_mpg: float = 5.0) -> DataFrame:
    """Team seasons found on only one side of the feature join, and why."""
    groups = (eligible(current_players, min_gp, min_mpg)
              .groupBy(*FEATURE_KEYS).agg(F.count(F.lit(1)).alias("n_lines")))
    teams = current_teams.select(*FEATURE_KEYS).distinct().withColumn("__team", F.lit(True))
    both = groups.join(teams, FEATURE_KEYS, "full_outer")
    return (both.where(F.col("n_lines").isNull() | F.col("__team").isNull())
            .select(*FEATURE_KEYS,
                    F.when(F.col("__team").isNull(), "players_only").otherwise("team_only").alias("side"),
                    F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")))
