"""Exact duplicates among whole texts, by merging runs of digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.session import cut_lineage

RUNS = 64
FAN_IN = 8
_DIGEST = ["_sha", "_bytes", "_check"]


def _text_digest(text_col: str) -> list:
    """SHA-256 of the text, with its length and an independent hash that must agree too; null reads as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [F.unhex(F.sha2(text, 256)).alias("_sha"), F.octet_length(text).alias("_bytes"),
            F.xxhash64(text).alias("_check")]


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest (``_id``, ``_row``) that has it and how many rows do.

    Every partition's digests start as a run. In each round, groups of
    ``FAN_IN`` runs merge into one that keeps a single row per digest, until
    one run is left. A digest that a large share of rows has thus shrinks to
    one row per run before it travels.
    """
    merged = digests.select(*_DIGEST, F.struct("_id", "_row").alias("_keep"), F.lit(1).cast("long").alias("group_size"),
                            F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("_run"))
    runs = RUNS
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = (merged.withColumn("_run", F.floor(F.col("_run") / FAN_IN)).groupBy(*_DIGEST, "_run")
                  .agg(F.max("_keep").alias("_keep"), F.sum("group_size").alias("group_size")))
    return merged.drop("_run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which row of the same text stays: the one with the largest id.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Texts are equal when identical byte for byte; null counts
    as empty. A null id is smaller than any other. Of rows that repeat both id
    and text, exactly one is kept. An empty table gives no rows.
    """
    digests = cut_lineage(docs.select(F.col(id_col).alias("_id"), *_text_digest(text_col),
                                      F.monotonically_increasing_id().alias("_row")))
    return digests.join(merge_runs(digests), _DIGEST).select(
        F.col("_id").alias(id_col), F.col("_keep._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_keep._row")).alias("kept"), F.lower(F.hex("_sha")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    kept = (exact_duplicates(docs, id_col, text_col).where("kept")
            .select(F.xxhash64(id_col).alias("_key"), F.unhex("text_sha256").alias("_sha")))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.xxhash64(id_col).alias("_key"),
                        _text_digest(text_col)[0])
    return keyed.join(kept, ["_key", "_sha"], "left_semi").dropDuplicates(["_key", "_sha"]).select("_doc.*")
