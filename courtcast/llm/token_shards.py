"""Token sequences written once in training order, as binary shards of fixed stride.

A keyed permutation gives every sequence its slot in the training order, so a
sequential read of the shards is a shuffled pass over the corpus, and a run
that stopped at slot ``s`` goes on at a byte position that follows from ``s``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.llm.packing import word_tokenizer
from courtcast.llm.text_batches import space_separated, text_slices
from courtcast.session import shared_dir

ROUNDS = 6


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed bijection of 0 .. ``size`` - 1: a Feistel network on the next even power of two, walked until inside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + turn + 1) % (1 << 63))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, length: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join documents, each closed by ``end_id``, into sequences of ``length`` tokens.

    Returns ``ids`` (little-endian, 16 bits each), ``n_tokens`` and the
    documents' ids ``doc_ids`` in order. Every token lies in one sequence; only
    the last one of each task is shorter. Null text reads as empty.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.IntegerType()),
                           T.StructField("doc_ids", T.ArrayType(id_type))])

    def cut(tokens: np.ndarray, owners: np.ndarray, names: pa.Array) -> pa.RecordBatch:
        starts = np.arange(0, len(tokens), length)
        stops = np.minimum(starts + length, len(tokens))
        first, last = owners[starts], owners[stops - 1] + 1
        rows = np.concatenate([np.arange(a, b) for a, b in zip(first, last)])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(last - first)]), pa.int32()), names.take(pa.array(rows)))
        return pa.RecordBatch.from_arrays([pa.array([tokens[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
                                           pa.array(stops - starts, pa.int32()), lists], names=schema.names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        tokens, owners, names = np.zeros(0, "<u2"), np.zeros(0, np.int64), None
        for part, texts in text_slices(batches, text_col):
            values, ends = tokenizer.words.values_of(space_separated(texts))
            if max(values.max(initial=0), end_id) > 0xFFFF:
                raise ValueError("sequences hold 16-bit ids, and this vocabulary has larger ones")
            lengths = np.diff(ends) + 1
            fresh = np.insert(values, ends[1:], end_id).astype("<u2")
            ids = part.column(part.schema.get_field_index(id_col))
            known = 0 if names is None else len(names)
            tokens = np.concatenate([tokens, fresh])
            owners = np.concatenate([owners, np.repeat(np.arange(len(texts)), lengths) + known])
            names = ids if names is None else pa.concat_arrays([names, ids])
            whole = len(tokens) // length * length
            if whole:
                yield cut(tokens[:whole], owners[:whole], names)
                tokens, owners = tokens[whole:], owners[whole:]
                kept = int(owners[0]) if len(owners) else len(names)
                names, owners = names.slice(kept), owners - kept
        if len(tokens):
            yield cut(tokens, owners, names)
        tokenizer.clear()

    return docs.select(id_col, text_col).mapInArrow(join, schema)


def write_training_order(sequences: DataFrame, path: str, length: int, key: int, shard_rows: int = 65_536) -> DataFrame:
    """Write ``sequences`` to ``path`` in the order of a keyed permutation and return where each one went.

    Shard ``k`` is the one file in the folder ``shard=k`` and holds slots
    ``k * shard_rows`` onwards, each as ``2 * length`` bytes of ids, padded with
    zeros, and a line feed. The returned rows have ``slot``, ``shard``,
    ``byte_offset``, ``n_tokens``, ``ids_crc32`` and ``doc_ids``. Spark commits
    every file whole, so lost executors leave no partial shards. ``path`` must
    not exist; without sequences nothing is written.
    """
    spark = sequences.sparkSession
    held = f"{shared_dir(spark)}/sequences-{uuid.uuid4().hex}"
    (sequences.withColumn("_at", F.monotonically_increasing_id())
     .withColumn("ids_crc32", F.crc32("ids")).write.option("compression", "zstd").parquet(held))
    stored = spark.read.parquet(held).withColumn("_task", F.shiftright("_at", 33))
    sizes = stored.groupBy("_task").agg(F.count("*").alias("n")).orderBy("_task").collect()
    total, before = 0, []
    for r in sizes:
        before.append((r["_task"], total))
        total += r["n"]

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    # One row per task that wrote sequences.
    first = spark.createDataFrame(before, "_task long, _before long")
    placed = stored.join(F.broadcast(first), "_task").withColumn(
        "slot", slot_of(F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))).withColumn(
        "shard", F.expr(f"slot div {shard_rows}"))
    stride = 2 * length + 1
    if total:
        shards = -(-total // shard_rows)
        (placed.select("shard", "slot", F.rpad("ids", F.lit(2 * length), F.lit(b"\0")).cast("string").alias("value"))
         .repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").select("value", "shard")
         .write.partitionBy("shard").text(path))
    return placed.select("slot", "shard", ((F.col("slot") % shard_rows) * stride).alias("byte_offset"), "n_tokens", "ids_crc32", "doc_ids")


def read_from_slot(spark: SparkSession, path: str, slot: int, length: int, shard_rows: int = 65_536) -> DataFrame:
    """The sequences from ``slot`` on: ``slot`` and ``ids`` (padded), reading no earlier shard."""
    stride = 2 * length + 1
    files = spark.read.format("binaryFile").load(path).where(F.col("shard") >= slot // shard_rows)
    rows = F.sequence(F.lit(0).cast("long"), F.expr(f"octet_length(content) div {stride} - 1"))
    return (files.select("shard", "content", F.explode(rows).alias("row"))
            .select((F.col("shard") * shard_rows + F.col("row")).alias("slot"),
                    F.expr(f"substring(content, cast(row * {stride} + 1 as int), {2 * length})").alias("ids"))
            .where(F.col("slot") >= slot))
