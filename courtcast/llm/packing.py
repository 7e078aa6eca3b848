"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces no longer than a sequence. The histogram of
piece lengths, which has at most as many bins as a sequence has tokens, is
packed on the driver by shortest-pack-first; the resulting patterns are then
joined back to the pieces by their rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.llm.text_batches import WordTable, ragged, space_separated, text_slices
from courtcast.session import cut_lineage

#: Text tokenised at a time. Tokens and new words take many times its size.
SLICE_BYTES = 2 << 20

# The parts that the tokenizer's own pattern finds in a lower-cased word, and the spaces between words.
_PARTS = regex.compile(r" |'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^ \p{L}\p{N}]+")
# Scripts whose letters may be classed by another Unicode version than here are left whole to the tokenizer.
_OTHER_SCRIPT = re.compile(r"[^\x00-\u052f]")


class WordTokenizer:
    """Token ids of words for a lower-casing BPE tokenizer that drops white space.

    Words are cut into the parts that the tokenizer merges on their own, so a
    new word made of known parts costs no merging.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.whole, self.merger = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.whole.encode_special_tokens = self.merger.encode_special_tokens = True
        self.merger.normalizer = normalizers.Sequence([])
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.parts = WordTable(self._part_ids, limit_bytes=32 << 20)
        self.words = WordTable(self._word_ids, limit_bytes=48 << 20)

    def _part_ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts, which hold no space; a thousand are merged in one call, as each call's result costs more than a merge."""
        lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for i in range(0, len(parts), 1024):
            found = self.merger.encode(" ".join(parts[i:i + 1024]), add_special_tokens=False)
            lengths.append(np.bincount(np.array(found.word_ids, np.int64)))
            ids.append(np.array(found.ids, np.uint32))
        return np.concatenate(lengths), np.concatenate(ids)

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if _OTHER_SCRIPT.search(" ".join(words)) or "" in words:
            known = [i for i, w in enumerate(words) if w and not _OTHER_SCRIPT.search(w)]
            others = sorted(set(range(len(words))) - set(known))
            (n1, v1), (n2, v2) = self._word_ids([words[i] for i in known]), ragged(
                [e.ids for e in self.whole.encode_batch_fast([words[i] for i in others], add_special_tokens=False)])
            order = np.argsort(np.array(known + others, np.int64))
            lengths, ends = np.concatenate([n1, n2]), np.cumsum(np.concatenate([n1, n2]))
            starts, lengths, values = (ends - lengths)[order], lengths[order], np.concatenate([v1, v2])
            return lengths, values[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        parts = pa.array(_PARTS.findall(self.whole.normalizer.normalize_str(" ".join(words))))
        gaps = np.flatnonzero(pc.equal(parts, " ").to_numpy(zero_copy_only=False))
        borders = np.concatenate([[0], gaps - np.arange(len(gaps)), [len(parts) - len(gaps)]])
        lists = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), parts.filter(pc.not_equal(parts, " ")))
        ids, ends = self.parts.values_of(lists)
        return np.diff(ends), ids


    def clear(self) -> None:
        """Forget all words and parts, at the end of a task."""
        self.words.clear()
        self.parts.clear()


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_path: str) -> WordTokenizer:
    """The worker's tokenizer, built once."""
    return WordTokenizer(tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and cut them into pieces of up to ``max_length`` tokens.

    One row per piece: the document's id, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of little-endian 32-bit ids),
    ``doc_tokens`` and, on request, ``ids`` in that binary form. A null or
    empty text is the end token alone. Ids may be null or repeat.
    """
    fields = [T.StructField(id_col, docs.schema[id_col].dataType)] + [
        T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")]
    if with_ids:
        fields.append(T.StructField("ids", T.BinaryType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for part, texts in text_slices(batches, text_col, SLICE_BYTES):
            values, ends = tokenizer.words.values_of(space_separated(texts))
            rows, start, length, crc, total, binary = [], [], [], [], [], []
            for row in range(len(texts)):
                ids = np.append(values[ends[row]:ends[row + 1]], np.uint32(end_id)).astype("<u4")
                for at in range(0, len(ids), max_length):
                    piece = ids[at:at + max_length]
                    rows.append(row)
                    start.append(at)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids))
                    if with_ids:
                        binary.append(piece.tobytes())
            columns = [part.column(part.schema.get_field_index(id_col)).take(pa.array(rows, pa.int64()))]
            columns += [pa.array(c, pa.int64()) for c in (start, length, crc, total)]
            if with_ids:
                columns.append(pa.array(binary, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])
        tokenizer.clear()

    return docs.select(id_col, text_col).mapInArrow(cut, T.StructType(fields))


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns for a length histogram: (number of packs, [(length, how many of it)]).

    Lengths are placed longest first, each into the emptiest packs. New packs
    open only when the emptiest has no room, and then as few as can hold the rest.
    """
    packs: list = []
    serial = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                fill, _, count, runs = heapq.heappop(packs)
            else:
                fill, count, runs = 0, -(-left // (capacity // length)), ()
            if left < count:
                serial += 1
                heapq.heappush(packs, (fill, serial, count - left, runs))
                count = left
            next_fill = packs[0][0] if packs else capacity
            each = max(1, min(left // count, (capacity - fill) // length, (next_fill - fill) // length + 1))
            serial += 1
            heapq.heappush(packs, (fill + each * length, serial, count, (*runs, (length, each))))
            left -= each * count
    return [(count, list(runs)) for _, _, count, runs in packs]


def pattern_slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first_rank, end_rank, first_sequence, per_sequence, offset)."""
    slots, next_rank, sequence = [], {}, 0
    for count, runs in patterns:
        offset = 0
        for length, each in runs:
            rank = next_rank.get(length, 0)
            next_rank[length] = rank + each * count
            slots.append((length, rank, rank + each * count, sequence, each, offset))
            offset += each * length
        sequence += count
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = 4096, order_cols: tuple[str, ...] = ("doc_id", "start", "ids_crc32")) -> DataFrame:
    """Give every piece (column ``length``, at most ``capacity``) a ``sequence_id`` and its ``offset`` there.

    A length that a large share of pieces has is ranked in slices, so no task
    sorts it whole. Pieces that tie in ``order_cols`` may take each other's place.
    Other columns pass through, whatever their names; an older ``sequence_id`` or ``offset`` is replaced.
    """
    spark = pieces.sparkSession
    slices = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    carried = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("_piece"), F.col("length").alias("_length"),
                           F.pmod(F.xxhash64(*order_cols), F.lit(slices)).cast("int").alias("_slice"))
    counts = pieces.groupBy("_length", "_slice").agg(F.count("*").alias("_n"))
    histogram = {r["_length"]: r["n"] for r in counts.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    slots = pattern_slots(shortest_pack_first(histogram, capacity))
    plan = spark.createDataFrame(
        slots, "_size long, _first long, _end long, _sequence long, _each long, _offset long")
    earlier = Window.partitionBy("_length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = Window.partitionBy("_length", "_slice").orderBy(*[F.col("_piece")[c] for c in order_cols])
    ranked = (pieces.withColumn("_row", F.row_number().over(within) - 1)
              .join(counts, ["_length", "_slice"])
              .withColumn("_rank", F.col("_row") + F.col("_before")))
    # The plan has a few rows per distinct length, so its size depends on the capacity alone.
    placed = ranked.join(F.broadcast(plan), (F.col("_length") == F.col("_size"))
                         & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
    step = F.col("_rank") - F.col("_first")
    return placed.select(
        "_piece.*",
        (F.col("_sequence") + F.floor(step / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + (step % F.col("_each")) * F.col("_length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most ``capacity`` tokens.

    One row per piece, as ``token_pieces`` gives it, with ``sequence_id`` and
    ``offset``; an empty table gives no rows.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col))
    return pack_pieces(pieces, capacity, (id_col, "start", "ids_crc32"))
