"""The conformed inputs every job starts from, built from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import conform, features
from courtcast.session import cut_lineage
from courtcast.sources.tables import PLAYER_LINE_COLUMNS, TEAM_LINE_COLUMNS, read_table

TRAIN_SEASONS = (2020, 2024)
HOLDOUT_SEASON = 2025
CURRENT_SEASON = 2026


def current_team_lines(spark: SparkSession, root: str) -> DataFrame:
    return conform.current_team_lines(read_table(spark, root, "team_seasons"),
                                      read_table(spark, root, "team_aliases"))


def current_player_lines(spark: SparkSession, root: str) -> DataFrame:
    return conform.current_player_lines(read_table(spark, root, "player_seasons"),
                                        read_table(spark, root, "team_aliases"))


def feature_build(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as a plan.

    Lines of the same scrape time are told apart by all their columns, so these
    are read even though the features need half of them: batch and stream then
    keep the same line.
    """
    return features.season_features(current_player_lines(spark, root), current_team_lines(spark, root))


def season_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table, built once and stored in the shared checkpoint folder.

    Fits and forecasts use it many times, and it is small next to the player lines it comes from.
    """
    return cut_lineage(feature_build(spark, root))


def current_stage_labels(spark: SparkSession, root: str) -> DataFrame:
    return conform.current_stage_labels(read_table(spark, root, "postseason_results"),
                                        read_table(spark, root, "stage_tiers"),
                                        read_table(spark, root, "team_aliases"))


# Reference SQL (DuckDB) for the conformed inputs, used by the tests to check
# the Spark jobs. Each fragment is a list of CTEs over the raw tables.
_TRIM = r"regexp_replace({0}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def sql_conform(expr: str) -> str:
    return "upper(" + _TRIM.format(expr) + ")"


def sql_nan_to_null(expr: str) -> str:
    # DuckDB's isnan() misses some stored NaN payloads; their text form does not.
    return f"CASE WHEN lower(CAST({expr} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {expr} END"


def _latest_order(columns, keys) -> str:
    # Latest scrape first; ties fall to the greatest remaining columns in table
    # order, missing values lowest, as the Spark job does.
    rest = [c for c, _ in columns if c not in keys and c != "scraped_at"]
    return "scraped_at DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in rest)


ALIAS_MAP_SQL = f"""
alias_map AS (
  SELECT league_id, {sql_conform('alias')} AS code, min(upper(team)) AS conformed
  FROM team_aliases GROUP BY ALL)"""

CURRENT_TEAM_LINES_SQL = ALIAS_MAP_SQL + f""",
team_conformed AS (
  SELECT s.* REPLACE (coalesce(a.conformed, {sql_conform('s.team')}) AS team)
  FROM team_seasons s LEFT JOIN alias_map a
    ON a.league_id = s.league_id AND a.code = {sql_conform('s.team')}),
current_teams AS (
  SELECT * FROM team_conformed
  QUALIFY row_number() OVER (PARTITION BY league_id, season, team
                             ORDER BY {_latest_order(TEAM_LINE_COLUMNS, ("league_id", "season", "team"))}) = 1)"""

_PLAYER_DOUBLES = ["age", "mpg", "usg_pct", "to_pct", "ft_pct", "fg2_pct", "fg3_pct", "efg_pct", "ts_pct",
                   "ppg", "rpg", "trb_pct", "apg", "ast_pct", "spg", "bpg", "topg", "pts_reb", "pts_ast",
                   "pts_reb_ast", "vi", "ortg", "drtg"]

CURRENT_PLAYER_LINES_SQL = f""",
player_conformed AS (
  SELECT p.* REPLACE (coalesce(a.conformed, {sql_conform('p.team')}) AS team,
    {', '.join(sql_nan_to_null(f'p.{c}') + f' AS {c}' for c in _PLAYER_DOUBLES)})
  FROM player_seasons p LEFT JOIN alias_map a
    ON a.league_id = p.league_id AND a.code = {sql_conform('p.team')}),
current_players AS (
  SELECT * FROM player_conformed
  QUALIFY row_number() OVER (PARTITION BY league_id, season, player_id, team
                             ORDER BY {_latest_order(PLAYER_LINE_COLUMNS, ("league_id", "season", "player_id", "team"))}) = 1)"""

_MEASURES = [("avg_ts", "ts_pct"), ("avg_to", "to_pct"), ("avg_usg", "usg_pct"), ("avg_ortg", "ortg"),
             ("avg_drtg", "drtg"), ("avg_apg", "apg"), ("avg_rpg", "rpg"), ("avg_age", "age"),
             ("avg_spg", "spg"), ("avg_efg", "efg_pct"), ("avg_bpg", "bpg")]


def sql_weighted_means(source: str, skip: bool = False) -> str:
    items = []
    for out, x in _MEASURES:
        if skip:
            items.append(f"sum({x} * mpg) / nullif(sum(CASE WHEN {x} IS NOT NULL THEN mpg END), 0) AS {out}")
        else:
            items.append(f"CASE WHEN count(*) FILTER (WHERE {x} IS NULL) > 0 THEN NULL "
                         f"ELSE sum({x} * mpg) / nullif(sum(mpg), 0) END AS {out}")
    return f"SELECT league_id, season, team, {', '.join(items)} FROM {source} GROUP BY ALL"


SEASON_FEATURES_SQL = CURRENT_TEAM_LINES_SQL + CURRENT_PLAYER_LINES_SQL + f""",
eligible_current AS (
  SELECT * FROM current_players WHERE team <> 'TOT' AND gp >= 10 AND mpg >= 5),
team_means AS ({sql_weighted_means('eligible_current')}),
features AS (
  SELECT m.*, t.pace, t.sos, t.ediff, t.cons, t.playoffs
  FROM team_means m JOIN current_teams t USING (league_id, season, team))"""
