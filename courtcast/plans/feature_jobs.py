"""Feature-building jobs: column drops, eligibility, weighted means and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import features as feat
from courtcast.plans import inputs
from courtcast.sources.tables import read_table


def player_columns_drop(spark: SparkSession, root: str) -> DataFrame:
    """Raw player lines without the redundant columns."""
    return feat.drop_columns(read_table(spark, root, "player_seasons"), feat.PLAYER_DROP)


def team_columns_drop(spark: SparkSession, root: str) -> DataFrame:
    """Raw team lines without the columns the models never use."""
    return feat.drop_columns(read_table(spark, root, "team_seasons"), feat.TEAM_DROP)


def eligible_player_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw player lines with enough games and minutes, repeats kept."""
    rows = feat.eligible(read_table(spark, root, "player_seasons"))
    return rows.select("league_id", "season", "player_id", "team", "gp", "mpg", "scraped_at")


def weighted_team_means(spark: SparkSession, root: str) -> DataFrame:
    """Minutes-weighted means per raw team code; a missing value makes the mean missing."""
    rows = feat.eligible(read_table(spark, root, "player_seasons"))
    return feat.weighted_means(rows, feat.FEATURE_KEYS)


def weighted_team_means_skip(spark: SparkSession, root: str) -> DataFrame:
    """Minutes-weighted means per raw team code, leaving missing values out of both sums."""
    rows = feat.eligible(read_table(spark, root, "player_seasons"))
    return feat.weighted_means(rows, feat.FEATURE_KEYS, skip_missing=True)


def feature_join_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw weighted means joined to every raw team line on league, season and team as written."""
    means = weighted_team_means(spark, root)
    teams = read_table(spark, root, "team_seasons").select(
        *feat.FEATURE_KEYS, "pace", "ediff", "playoffs", "scraped_at")
    return means.join(teams, feat.FEATURE_KEYS, "inner").select(
        *feat.FEATURE_KEYS, "avg_ortg", "avg_drtg", "pace", "ediff", "playoffs", "scraped_at")


def season_features_build(spark: SparkSession, root: str) -> DataFrame:
    """The team-season feature table from the current player and team lines."""
    return inputs.feature_build(spark, root)


def write_season_features(spark: SparkSession, root: str, path: str) -> None:
    """Write the feature table partitioned by season; only recomputed seasons are replaced."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    season_features_build(spark, root).write.mode("overwrite").partitionBy("season").parquet(path)


def train_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows labelled train (past seasons) or holdout (the forecast season)."""
    return feat.split_label(inputs.season_features(spark, root), inputs.TRAIN_SEASONS, inputs.HOLDOUT_SEASON)


def unmatched_team_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Team seasons lost by the feature join, from either side."""
    return feat.unmatched_team_seasons(inputs.current_player_lines(spark, root),
                                       inputs.current_team_lines(spark, root))


def selected_interaction_terms(spark: SparkSession, root: str) -> DataFrame:
    """The ten terms of the interaction model for every feature row."""
    return feat.interaction_terms(inputs.season_features(spark, root))


def pairwise_interaction_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 91 pairwise terms of the thirteen predictors for every feature row."""
    return feat.pairwise_terms(inputs.season_features(spark, root))


# Reference SQL (DuckDB) for the exact feature jobs.
PLAYER_COLUMNS_DROP_SQL = (
    "SELECT league_id, season, player_id, player_name, team, pos, age, gp, mpg, usg_pct, to_pct, fta, ft_pct, "
    "fg2a, fg2_pct, fg3a, fg3_pct, efg_pct, ts_pct, ppg, rpg, trb_pct, apg, ast_pct, spg, bpg, ortg, drtg, "
    "scraped_at FROM player_seasons")

TEAM_COLUMNS_DROP_SQL = (
    "SELECT league_id, season, team, conf, ppg, oppg, pdiff, pace, oeff, deff, ediff, sos, rsos, sar, cons, a4f, "
    "wins, losses, win_pct, ewin_pct, pwin_pct, ach, playoffs, scraped_at FROM team_seasons")

_RAW_ELIGIBLE = (f"SELECT * REPLACE ({inputs.sql_nan_to_null('mpg')} AS mpg) FROM player_seasons")

ELIGIBLE_PLAYER_LINES_SQL = (
    f"SELECT league_id, season, player_id, team, gp, mpg, scraped_at FROM ({_RAW_ELIGIBLE}) "
    "WHERE gp >= 10 AND mpg >= 5")

_RAW_CLEAN = ("SELECT * REPLACE (" + ", ".join(
    f"{inputs.sql_nan_to_null(c)} AS {c}" for c in ["mpg", "ts_pct", "to_pct", "usg_pct", "ortg", "drtg",
                                                     "apg", "rpg", "age", "spg", "efg_pct", "bpg"])
    + ") FROM player_seasons")

WEIGHTED_TEAM_MEANS_SQL = (
    f"WITH e AS (SELECT * FROM ({_RAW_CLEAN}) WHERE gp >= 10 AND mpg >= 5) "
    + inputs.sql_weighted_means("e"))

WEIGHTED_TEAM_MEANS_SKIP_SQL = (
    f"WITH e AS (SELECT * FROM ({_RAW_CLEAN}) WHERE gp >= 10 AND mpg >= 5) "
    + inputs.sql_weighted_means("e", skip=True))

FEATURE_JOIN_RAW_SQL = (
    f"WITH e AS (SELECT * FROM ({_RAW_CLEAN}) WHERE gp >= 10 AND mpg >= 5), m AS ({inputs.sql_weighted_means('e')}) "
    "SELECT m.league_id, m.season, m.team, m.avg_ortg, m.avg_drtg, t.pace, t.ediff, t.playoffs, t.scraped_at "
    "FROM m JOIN team_seasons t ON m.league_id = t.league_id AND m.season = t.season AND m.team = t.team")

SEASON_FEATURES_BUILD_SQL = "WITH " + inputs.SEASON_FEATURES_SQL + " SELECT * FROM features"

TRAIN_HOLDOUT_SPLIT_SQL = ("WITH " + inputs.SEASON_FEATURES_SQL + """
SELECT league_id, season, team, CASE WHEN season = 2025 THEN 'holdout' ELSE 'train' END AS split
FROM features WHERE season BETWEEN 2020 AND 2025""")

UNMATCHED_TEAM_SEASONS_SQL = ("WITH " + inputs.CURRENT_TEAM_LINES_SQL + inputs.CURRENT_PLAYER_LINES_SQL + """,
g AS (SELECT league_id, season, team, count(*) AS n_lines FROM current_players
      WHERE gp >= 10 AND mpg >= 5 GROUP BY ALL),
t AS (SELECT DISTINCT league_id, season, team FROM current_teams)
SELECT coalesce(g.league_id, t.league_id) AS league_id, coalesce(g.season, t.season) AS season,
       coalesce(g.team, t.team) AS team,
       CASE WHEN t.team IS NULL THEN 'players_only' ELSE 'team_only' END AS side,
       CAST(coalesce(g.n_lines, 0) AS BIGINT) AS n_lines
FROM g FULL OUTER JOIN t ON g.league_id = t.league_id AND g.season = t.season AND g.team = t.team
WHERE g.team IS NULL OR t.team IS NULL""")

SELECTED_INTERACTION_TERMS_SQL = ("WITH " + inputs.SEASON_FEATURES_SQL + """
SELECT league_id, season, team, avg_ortg, avg_drtg, avg_ts, avg_to, ediff, cons,
       avg_ortg * avg_drtg AS ortg_x_drtg, avg_ts * cons AS ts_x_cons, avg_to * cons AS to_x_cons,
       ediff * cons AS ediff_x_cons FROM features""")
