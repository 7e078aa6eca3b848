"""Conforming jobs: team codes, current lines, stage labels and label checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.functions.expressions import nan_to_null
from courtcast.operators import conform
from courtcast.operators.ranking import rank_by_score
from courtcast.plans import inputs
from courtcast.sources.current_tables import merge_rows
from courtcast.sources.tables import PLAYER_LINE_COLUMNS, read_table

PLAYER_CURRENT_ORDER = ["league_id", "season", "player_id", "team"] + [
    c for c, _ in PLAYER_LINE_COLUMNS if c not in ("league_id", "season", "player_id", "team")]
SHARE_COLUMNS = ["ft_pct", "fg2_pct", "fg3_pct", "efg_pct", "ts_pct"]


def team_code_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every raw team code seen in the provider tables, with its conformed code."""
    codes = (read_table(spark, root, "team_seasons").select("league_id", F.col("team").alias("raw_team"))
             .unionByName(read_table(spark, root, "player_seasons").select("league_id", F.col("team").alias("raw_team")))
             .unionByName(read_table(spark, root, "postseason_results").select("league_id", F.col("TEAM").alias("raw_team"))))
    return conform.team_code_map(codes, read_table(spark, root, "team_aliases"))


def current_team_lines(spark: SparkSession, root: str) -> DataFrame:
    """One team line per league, season and conformed team: the latest scrape."""
    return inputs.current_team_lines(spark, root)


def current_player_lines(spark: SparkSession, root: str) -> DataFrame:
    """One player line per league, season, player and conformed team: the latest scrape."""
    return inputs.current_player_lines(spark, root).select(*PLAYER_CURRENT_ORDER)


def stage_to_tier(spark: SparkSession, root: str) -> DataFrame:
    """Every raw post-season report with the tier its stage wording encodes."""
    return conform.stage_to_tier(read_table(spark, root, "postseason_results"),
                                 read_table(spark, root, "stage_tiers"))


def current_stage_labels(spark: SparkSession, root: str) -> DataFrame:
    """The latest post-season report per team season, as a tier label."""
    return inputs.current_stage_labels(spark, root).select("league_id", "SEASON", "TEAM", "stage", "tier", "reported_at")


def stage_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw reports whose stage wording is unknown, kept with their raw text."""
    return conform.unknown_stage_reports(read_table(spark, root, "postseason_results"),
                                         read_table(spark, root, "stage_tiers"))


def label_agreement_check(spark: SparkSession, root: str) -> DataFrame:
    """Team seasons where the entered tier and the reported tier are not the same known value."""
    lines = (inputs.current_team_lines(spark, root).where(F.col("season").between(2020, 2025))
             .select("league_id", "season", "team", F.col("playoffs").alias("entered"), F.lit(True).alias("__line")))
    labels = (inputs.current_stage_labels(spark, root)
              .select("league_id", F.col("SEASON").alias("season"), F.col("TEAM").alias("team"),
                      F.col("tier").alias("reported"), F.lit(True).alias("__report")))
    both = lines.join(labels, ["league_id", "season", "team"], "full_outer")
    status = (F.when(F.col("__report").isNull(), "missing_report")
              .when(F.col("__line").isNull(), "missing_line")
              .when(F.col("reported").isNull(), "unknown_stage")
              .when(F.col("entered").isNull(), "missing_entry")
              .otherwise("mismatch"))
    agree = F.col("entered").isNotNull() & F.col("reported").isNotNull() & (F.col("entered") == F.col("reported"))
    return both.where(~agree).select("league_id", "season", "team", "entered", "reported", status.alias("status"))


def label_quota_check(spark: SparkSession, root: str) -> DataFrame:
    """League seasons whose count of entered labels in a tier differs from the quota."""
    lines = inputs.current_team_lines(spark, root).where(F.col("season").between(2020, 2025))
    per_season = lines.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("n_teams"), F.count_if(F.col("playoffs").isNull()).alias("n_null"))
    found = (lines.where(F.col("playoffs").isNotNull())
             .groupBy("league_id", "season", F.col("playoffs").alias("tier")).agg(F.count(F.lit(1)).alias("found")))
    # The stage table has one fixed row per tier; it is joined by tier key.
    tiers = F.broadcast(read_table(spark, root, "stage_tiers").select("tier", "first_rank", "last_rank"))
    grid = per_season.withColumn("tier", F.explode(F.sequence(F.lit(0), F.lit(6)))).join(tiers, "tier", "inner")
    n = F.col("n_teams")
    upper = F.coalesce(F.col("last_rank"), n)
    expected = F.greatest(F.lit(0), F.least(upper, n) - F.col("first_rank") + 1).cast("bigint")
    out = (grid.join(found, ["league_id", "season", "tier"], "left")
           .select("league_id", "season", F.col("tier").cast("int").alias("tier"), expected.alias("expected"),
                   F.coalesce("found", F.lit(0)).cast("bigint").alias("found"),
                   F.col("n_null").cast("bigint").alias("n_null")))
    return out.where(F.col("expected") != F.col("found"))


def _rank_tier_case(stage_tiers: DataFrame):
    """CASE over the fixed stage table: the first tier whose rank range holds the rank."""
    rows = sorted(stage_tiers.select("tier", "first_rank", "last_rank").collect(), key=lambda r: r["first_rank"])
    rank = F.col("league_rank")
    expr = F.when(rank.isNull() | (rank < 1), F.lit(None).cast("int"))
    for r in rows:
        cond = rank >= r["first_rank"]
        if r["last_rank"] is not None:
            cond = cond & (rank <= r["last_rank"])
        expr = expr.when(cond, F.lit(int(r["tier"])))
    return expr.cast("int")


def standing_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Each current team line's standing turned into the outcome tier by the rank quotas."""
    lines = inputs.current_team_lines(spark, root)
    tier = _rank_tier_case(read_table(spark, root, "stage_tiers"))
    return lines.select("league_id", "season", "team", "league_rank", tier.alias("tier"), "playoffs")


def efficiency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Teams of every league season numbered by efficiency differential, best first."""
    lines = inputs.current_team_lines(spark, root).select("league_id", "season", "team", "ediff")
    return rank_by_score(lines, ["league_id", "season"], "ediff", ["team"])


def player_line_checks(players: DataFrame, leagues: DataFrame) -> DataFrame:
    """Every raw player line with the array of rules it breaks (empty when clean)."""
    doubles = [f.name for f in players.schema.fields if isinstance(f.dataType, T.DoubleType)]
    any_nan = F.lit(False)
    for c in doubles:
        any_nan = any_nan | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    bad_share = F.lit(False)
    for c in SHARE_COLUMNS:
        v = nan_to_null(F.col(c))
        bad_share = bad_share | F.coalesce((v < 0) | (v > 1), F.lit(False))
    gp = F.col("gp")
    gp_bad = gp.isNull() | (gp < 0) | F.coalesce(gp > F.col("__games"), F.lit(False))
    rules = F.array(
        F.when(any_nan, F.lit("nan_value")),
        F.when(gp_bad, F.lit("gp_out_of_range")),
        F.when(F.col("mpg").isNull(), F.lit("minutes_missing")),
        F.when(bad_share, F.lit("bad_share")),
        F.when(F.col("__known").isNull(), F.lit("unknown_league")))
    known = leagues.select("league_id", F.col("games_per_season").alias("__games"), F.lit(True).alias("__known"))
    return (players.join(known, "league_id", "left")
            .withColumn("reasons", F.array_compact(rules))
            .drop("__games", "__known"))


def player_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw player line and broken rule, with the reason."""
    checked = player_line_checks(read_table(spark, root, "player_seasons"), read_table(spark, root, "leagues"))
    return checked.select("league_id", "season", "player_id", "team", "scraped_at",
                          F.explode("reasons").alias("reason"))


def clean_player_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw player lines that break no rule."""
    checked = player_line_checks(read_table(spark, root, "player_seasons"), read_table(spark, root, "leagues"))
    return checked.where(F.size("reasons") == 0).drop("reasons")


def write_player_line_split(spark: SparkSession, root: str, clean_path: str, quarantine_path: str) -> None:
    """Write the passing lines and the quarantined (line, reason) rows as two tables."""
    clean_player_lines(spark, root).write.mode("overwrite").parquet(clean_path)
    player_line_quarantine(spark, root).write.mode("overwrite").parquet(quarantine_path)


def merge_current_lines(spark: SparkSession, root: str, teams_path: str, players_path: str) -> None:
    """Merge the folder's team and player lines into two persistent current tables.

    The latest scrape of a line wins, wherever it is stored, so running again
    or loading folders in another order gives the same tables.
    """
    for fresh, path, keys in ((inputs.current_team_lines(spark, root), teams_path, conform.TEAM_LINE_KEYS),
                              (inputs.current_player_lines(spark, root), players_path, conform.PLAYER_LINE_KEYS)):
        # Both sides get one column order, which decides between lines of the same scrape time.
        merge_rows(fresh, path, ["league_id", "season"],
                   lambda both, keys=keys, order=fresh.columns: conform.latest_lines(both.select(*order), keys, "scraped_at"))


def write_stage_labels(spark: SparkSession, root: str, labels_path: str, quarantine_path: str) -> None:
    """Write the current stage labels and the unknown-stage reports as two tables."""
    current_stage_labels(spark, root).write.mode("overwrite").parquet(labels_path)
    stage_quarantine(spark, root).write.mode("overwrite").parquet(quarantine_path)


# Reference SQL (DuckDB) for the conforming and label jobs.
_STAGE_KEY = "lower(" + inputs._TRIM.format(r"regexp_replace({0}, '[\s\pZ]+', ' ', 'g')") + ")"


def _sql_stage_key(expr: str) -> str:
    return _STAGE_KEY.format(expr)


TEAM_CODE_NORMALIZE_SQL = "WITH " + inputs.ALIAS_MAP_SQL + f""",
codes AS (SELECT DISTINCT league_id, team AS raw_team FROM team_seasons
          UNION SELECT DISTINCT league_id, team FROM player_seasons
          UNION SELECT DISTINCT league_id, TEAM FROM postseason_results)
SELECT c.league_id, c.raw_team, coalesce(a.conformed, {inputs.sql_conform('c.raw_team')}) AS team
FROM codes c LEFT JOIN alias_map a ON a.league_id = c.league_id AND a.code = {inputs.sql_conform('c.raw_team')}"""

CURRENT_TEAM_LINES_SQL = "WITH " + inputs.CURRENT_TEAM_LINES_SQL + " SELECT * FROM current_teams"

CURRENT_PLAYER_LINES_SQL = ("WITH " + inputs.ALIAS_MAP_SQL + inputs.CURRENT_PLAYER_LINES_SQL
                            + f" SELECT {', '.join(PLAYER_CURRENT_ORDER)} FROM current_players")

STAGE_TO_TIER_SQL = f"""
SELECT r.league_id, r.SEASON, r.TEAM, r.stage, r.reported_at, s.tier
FROM postseason_results r LEFT JOIN stage_tiers s ON {_sql_stage_key('r.stage')} = {_sql_stage_key('s.stage')}"""

_STAGE_LABEL_BODY = f""",
reports AS (
  SELECT r.league_id, r.SEASON, coalesce(a.conformed, {inputs.sql_conform('r.TEAM')}) AS TEAM,
         {_sql_stage_key('r.stage')} AS stage, r.reported_at
  FROM postseason_results r LEFT JOIN alias_map a
    ON a.league_id = r.league_id AND a.code = {inputs.sql_conform('r.TEAM')}),
keyed AS (SELECT r.*, s.tier FROM reports r LEFT JOIN stage_tiers s ON r.stage = {_sql_stage_key('s.stage')}),
labels AS (
  SELECT league_id, SEASON, TEAM, stage, tier, reported_at FROM keyed
  QUALIFY row_number() OVER (PARTITION BY league_id, SEASON, TEAM
    ORDER BY reported_at DESC, (tier IS NOT NULL) DESC, coalesce(tier, 0), stage DESC) = 1)"""

_STAGE_LABEL_CTES = inputs.ALIAS_MAP_SQL + _STAGE_LABEL_BODY

CURRENT_STAGE_LABELS_SQL = "WITH " + _STAGE_LABEL_CTES + " SELECT * FROM labels"

LABEL_AGREEMENT_CHECK_SQL = "WITH " + inputs.CURRENT_TEAM_LINES_SQL + _STAGE_LABEL_BODY + """,
l AS (SELECT league_id, season, team, playoffs AS entered FROM current_teams WHERE season BETWEEN 2020 AND 2025),
r AS (SELECT league_id, SEASON AS season, TEAM AS team, tier AS reported FROM labels)
SELECT coalesce(l.league_id, r.league_id) AS league_id, coalesce(l.season, r.season) AS season,
       coalesce(l.team, r.team) AS team, l.entered, r.reported,
       CASE WHEN r.team IS NULL THEN 'missing_report' WHEN l.team IS NULL THEN 'missing_line'
            WHEN r.reported IS NULL THEN 'unknown_stage' WHEN l.entered IS NULL THEN 'missing_entry'
            ELSE 'mismatch' END AS status
FROM l FULL OUTER JOIN r ON l.league_id = r.league_id AND l.season = r.season AND l.team = r.team
WHERE NOT coalesce(l.entered IS NOT NULL AND r.reported IS NOT NULL AND l.entered = r.reported, false)"""

LABEL_QUOTA_CHECK_SQL = "WITH " + inputs.CURRENT_TEAM_LINES_SQL + """,
l AS (SELECT * FROM current_teams WHERE season BETWEEN 2020 AND 2025),
ps AS (SELECT league_id, season, count(*) AS n, count(*) FILTER (WHERE playoffs IS NULL) AS n_null FROM l GROUP BY ALL),
f AS (SELECT league_id, season, playoffs AS tier, count(*) AS found FROM l WHERE playoffs IS NOT NULL GROUP BY ALL),
g AS (SELECT ps.*, s.tier, greatest(0, least(coalesce(s.last_rank, ps.n), ps.n) - s.first_rank + 1) AS expected
      FROM ps, stage_tiers s)
SELECT g.league_id, g.season, CAST(g.tier AS INTEGER) AS tier, CAST(g.expected AS BIGINT) AS expected,
       CAST(coalesce(f.found, 0) AS BIGINT) AS found, CAST(g.n_null AS BIGINT) AS n_null
FROM g LEFT JOIN f ON g.league_id = f.league_id AND g.season = f.season AND g.tier = f.tier
WHERE g.expected <> coalesce(f.found, 0)"""

STANDING_TIERS_SQL = "WITH " + inputs.CURRENT_TEAM_LINES_SQL + """
SELECT c.league_id, c.season, c.team, c.league_rank,
  CAST(CASE WHEN c.league_rank IS NULL OR c.league_rank < 1 THEN NULL ELSE
    (SELECT s.tier FROM stage_tiers s WHERE c.league_rank >= s.first_rank
       AND (s.last_rank IS NULL OR c.league_rank <= s.last_rank) ORDER BY s.first_rank LIMIT 1) END AS INTEGER) AS tier,
  c.playoffs
FROM current_teams c"""

EFFICIENCY_RANK_SQL = "WITH " + inputs.CURRENT_TEAM_LINES_SQL + """
SELECT league_id, season, team, ediff,
  CAST(row_number() OVER (PARTITION BY league_id, season ORDER BY ediff DESC NULLS LAST, team) AS INTEGER) AS rank
FROM current_teams"""

_DOUBLE_NAN = " OR ".join(f"coalesce(lower(CAST({c} AS VARCHAR)) LIKE '%nan%', false)" for c in inputs._PLAYER_DOUBLES)
_SHARE_BAD = " OR ".join(f"coalesce(({inputs.sql_nan_to_null(c)}) < 0 OR ({inputs.sql_nan_to_null(c)}) > 1, false)"
                         for c in SHARE_COLUMNS)

PLAYER_LINE_QUARANTINE_SQL = f"""
WITH p AS (SELECT p.*, l.games_per_season, l.league_id IS NOT NULL AS known
           FROM player_seasons p LEFT JOIN leagues l ON p.league_id = l.league_id)
SELECT league_id, season, player_id, team, scraped_at, 'nan_value' AS reason FROM p WHERE {_DOUBLE_NAN}
UNION ALL SELECT league_id, season, player_id, team, scraped_at, 'gp_out_of_range' FROM p
  WHERE gp IS NULL OR gp < 0 OR coalesce(gp > games_per_season, false)
UNION ALL SELECT league_id, season, player_id, team, scraped_at, 'minutes_missing' FROM p WHERE mpg IS NULL
UNION ALL SELECT league_id, season, player_id, team, scraped_at, 'bad_share' FROM p WHERE {_SHARE_BAD}
UNION ALL SELECT league_id, season, player_id, team, scraped_at, 'unknown_league' FROM p WHERE NOT known"""
