"""Streaming upserts of scraped lines and post-season reports into current tables.

Each micro-batch is conformed like the batch jobs, reduced to its best line
per key, and merged with the stored lines of the partitions it touches
(league and season). "Best" is the maximum of one ordered struct, which is
associative and idempotent, so the table after any split of the input into
batches, in any order, with replays after a restart, equals the batch job on
the whole input. Only touched partitions are replaced, each as a whole and
never in place (see ``current_tables``), and the stream's progress lives in its
checkpoint folder, so a restart resumes at the first unfinished batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import conform
from courtcast.plans import inputs
from courtcast.session import shared_dir
from courtcast.sources.current_tables import merge_rows, read_current
from courtcast.sources.tables import PLAYER_LINE_SCHEMA, STAGE_REPORT_SCHEMA, read_table, table_pattern

PLAYER_LIVE_COLUMNS = ["league_id", "season", "player_id", "team", "gp", "mpg", "ortg", "drtg", "ts_pct",
                       "scraped_at"]
STAGE_LIVE_COLUMNS = ["league_id", "SEASON", "TEAM", "stage", "tier", "reported_at"]

# Reference SQL (DuckDB): once every line has arrived, the streamed table equals the batch result.
LIVE_PLAYER_UPSERT_SQL = ("WITH " + inputs.ALIAS_MAP_SQL + inputs.CURRENT_PLAYER_LINES_SQL
                          + f" SELECT {', '.join(PLAYER_LIVE_COLUMNS)} FROM current_players")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def upsert_player_lines(spark: SparkSession, source_dir: str, aliases: DataFrame, state_path: str,
                        checkpoint: str, file_glob: str = "*.parquet", max_files: int | None = None) -> None:
    """Apply every player-line file under ``source_dir`` to the current player table at ``state_path``.

    The stored rows are whole conformed lines, so ties on scrape time break
    on the same columns as the batch job.
    """
    reader = spark.readStream.schema(PLAYER_LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_dir)
    keys = conform.PLAYER_LINE_KEYS

    def handle(batch: DataFrame, _batch_id: int) -> None:
        best = conform.current_player_lines(batch, aliases)
        merge_rows(best, state_path, ["league_id", "season"],
                     lambda df: conform.latest_lines(df, keys, "scraped_at"))

    run_available(stream, handle, checkpoint)


def _stage_best(df: DataFrame) -> DataFrame:
    """Per key, the report kept by the label rule: latest, then a known tier, then the smaller tier."""
    packed = F.struct(F.col("reported_at").alias("reported_at"), F.col("tier").isNotNull().alias("known"),
                      (-F.coalesce(F.col("tier"), F.lit(0))).alias("neg_tier"), F.col("stage").alias("stage"),
                      F.col("tier").alias("tier"))
    best = df.groupBy(*conform.STAGE_KEYS).agg(F.max(packed).alias("b"))
    return best.select(*conform.STAGE_KEYS, F.col("b.stage").alias("stage"), F.col("b.tier").alias("tier"),
                       F.col("b.reported_at").alias("reported_at"))


def upsert_stage_labels(spark: SparkSession, source_dir: str, stage_tiers: DataFrame, aliases: DataFrame,
                        state_path: str, quarantine_path: str, checkpoint: str, file_glob: str = "*.parquet",
                        max_files: int | None = None) -> None:
    """Apply every stage-report file under ``source_dir`` to the label table at ``state_path``.

    Reports whose stage wording is unknown still take effect (tier NULL) and
    are also written, raw, to ``quarantine_path`` under their batch number, so
    a replayed batch replaces its own quarantine rows instead of adding more.
    """
    reader = spark.readStream.schema(STAGE_REPORT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        unknown = conform.unknown_stage_reports(batch, stage_tiers).withColumn("batch_id", F.lit(batch_id))
        (unknown.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(quarantine_path))
        best = conform.current_stage_labels(batch, stage_tiers, aliases)
        merge_rows(best, state_path, ["league_id", "SEASON"], _stage_best)

    run_available(stream, handle, checkpoint)


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/courtcast-live/{name}-{uuid.uuid4().hex}"


def live_player_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's player lines into a fresh current player table and return it."""
    base = _scratch(spark, "players")
    upsert_player_lines(spark, table_pattern(root, "player_seasons"), read_table(spark, root, "team_aliases"),
                        f"{base}/table", f"{base}/checkpoint")
    return read_current(spark, f"{base}/table").select(*PLAYER_LIVE_COLUMNS)


def live_stage_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's post-season reports into a fresh label table and return it."""
    base = _scratch(spark, "stages")
    upsert_stage_labels(spark, table_pattern(root, "postseason_results"), read_table(spark, root, "stage_tiers"),
                        read_table(spark, root, "team_aliases"), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")
    return read_current(spark, f"{base}/table").select(*STAGE_LIVE_COLUMNS)
