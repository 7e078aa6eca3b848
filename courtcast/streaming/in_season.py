"""In-season refresh: stream player and team lines into the feature table and the current forecast.

Both streams upsert their lines into current tables partitioned by league and
season (latest scrape wins, as in the batch jobs). A team-season's features
depend only on that league-season's player and team lines, so after each batch
only the touched (league, season) partitions of the feature table are rebuilt.
The current-season forecast depends on a league's whole feature history, so
the leagues a batch touches are refitted and their forecast partitions
rewritten. Each stream keeps its progress in its own checkpoint folder; the
merges are idempotent, so a replayed batch changes nothing.

The two streams are run one after the other by one driver (``refresh``), so
their feature rewrites never race on a partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import conform, features
from courtcast.plans import inputs, linear_models
from courtcast.operators import linear
from courtcast.session import cut_lineage, shared_dir
from courtcast.sources.current_tables import merge_rows, read_current, replace_partitions
from courtcast.sources.tables import PLAYER_LINE_SCHEMA, TEAM_LINE_SCHEMA, read_table, table_pattern
from courtcast.streaming.live_tables import run_available

PARTS = ["league_id", "season"]
FORECAST_SCHEMA = "league_id bigint, team string, score double, rank int, tier int"


def _stored(spark: SparkSession, path: str, like: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """The stored table at ``path``, or its ``touched`` partitions, with the columns of ``like`` (empty before the first write)."""
    df = read_current(spark, path, touched)
    return like.limit(0) if df is None else df.select(*like.columns)


class InSeasonRefresh:
    """Paths and static inputs of one in-season refresh deployment."""

    def __init__(self, spark: SparkSession, aliases: DataFrame, base: str):
        self.spark = spark
        self.aliases = aliases
        self.base = base.rstrip("/")
        self.players = f"{self.base}/players"
        self.teams = f"{self.base}/teams"
        self.features = f"{self.base}/features"
        self.forecast = f"{self.base}/forecast"
        self.player_like = conform.current_player_lines(spark.createDataFrame([], PLAYER_LINE_SCHEMA), aliases)
        self.team_like = conform.current_team_lines(spark.createDataFrame([], TEAM_LINE_SCHEMA), aliases)

    def _rebuild(self, touched: DataFrame) -> None:
        """Rebuild the features of the touched league-seasons, then the touched leagues' forecasts."""
        touched = cut_lineage(touched.distinct())
        players = _stored(self.spark, self.players, self.player_like, touched)
        teams = _stored(self.spark, self.teams, self.team_like, touched)
        replace_partitions(features.season_features(players, teams), self.features, PARTS, touched)
        self._forecast(touched.select("league_id").distinct())

    def _forecast(self, leagues: DataFrame) -> None:
        feats = cut_lineage(self.feature_table().join(leagues, "league_id", "left_semi"))
        fits = linear_models.ols_fits(feats, inputs.TRAIN_SEASONS[0], inputs.HOLDOUT_SEASON)
        current = feats.where(F.col("season") == inputs.CURRENT_SEASON)
        scored = linear.score_linear(current, fits, ["league_id"], features.F13)
        replace_partitions(linear_models.tier_forecast(scored, with_actual=False), self.forecast, ["league_id"], leagues)

    def player_batch(self, batch: DataFrame, _batch_id: int) -> None:
        best = conform.current_player_lines(batch, self.aliases)
        merge_rows(best, self.players, PARTS,
                     lambda df: conform.latest_lines(df, conform.PLAYER_LINE_KEYS, "scraped_at"))
        self._rebuild(batch.select(*PARTS))

    def team_batch(self, batch: DataFrame, _batch_id: int) -> None:
        best = conform.current_team_lines(batch, self.aliases)
        merge_rows(best, self.teams, PARTS,
                     lambda df: conform.latest_lines(df, conform.TEAM_LINE_KEYS, "scraped_at"))
        self._rebuild(batch.select(*PARTS))

    def refresh(self, player_dir: str, team_dir: str, player_glob: str = "*.parquet",
                team_glob: str = "*.parquet", max_files: int | None = None) -> None:
        """Apply every new player file, then every new team file, with their own checkpoints."""
        for name, schema, folder, pattern, handler in (
                ("player", PLAYER_LINE_SCHEMA, player_dir, player_glob, self.player_batch),
                ("team", TEAM_LINE_SCHEMA, team_dir, team_glob, self.team_batch)):
            reader = self.spark.readStream.schema(schema).option("pathGlobFilter", pattern)
            if max_files:
                reader = reader.option("maxFilesPerTrigger", max_files)
            run_available(reader.parquet(folder), handler, f"{self.base}/checkpoints/{name}")

    def feature_table(self) -> DataFrame:
        return _stored(self.spark, self.features, features.season_features(self.player_like, self.team_like))

    def forecast_table(self) -> DataFrame:
        return _stored(self.spark, self.forecast, self.spark.createDataFrame([], FORECAST_SCHEMA))


def _deployment(spark: SparkSession, root: str) -> InSeasonRefresh:
    base = f"{shared_dir(spark)}/courtcast-in-season/{uuid.uuid4().hex}"
    job = InSeasonRefresh(spark, read_table(spark, root, "team_aliases"), base)
    job.refresh(table_pattern(root, "player_seasons"), table_pattern(root, "team_seasons"))
    return job


def in_season_feature_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's player and team lines through a fresh deployment; return its feature table."""
    return _deployment(spark, root).feature_table()


def in_season_forecast_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's lines through a fresh deployment; return its current-season forecast."""
    return _deployment(spark, root).forecast_table()
