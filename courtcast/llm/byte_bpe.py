"""Byte-level BPE encoding and decoding of whole texts by a file of ranks."""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courtcast.llm.text_batches import WordTable, ragged, text_slices

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space beside another white space (as Python and the split pattern see it) or at either end, or a NUL.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WIDE_SPACE = rf" {_SPACE}|{_SPACE} |^ | $|\x00"
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
_PERIODIC = re.compile(r"(.{1,8}?)\1\1", re.DOTALL)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where printable in Latin-1, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the leftmost pair of lowest rank until none is left.

    Pairs wait in a heap and parts are linked, so time grows little faster
    than the piece. A pair is named by its two ends and the border between; it
    is stale once one of its parts has merged with another.
    """
    ends = list(range(1, len(piece) + 1))  # by a part's start: where it ends
    starts = list(range(-1, len(piece)))  # by a part's end: where it starts
    pairs = [(ranks[piece[i:i + 2]], i, i + 1, i + 2) for i in range(len(piece) - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, border, end = heapq.heappop(pairs)
        if ends[start] != border or ends[border] != end:
            continue
        ends[start], starts[end], ends[border] = end, start, -1
        for a, b, c in ((starts[start], start, end), (start, end, ends[end] if end < len(piece) else -1)):
            if a >= 0 and c >= 0 and piece[a:c] in ranks:
                heapq.heappush(pairs, (ranks[piece[a:c]], a, b, c))
    merged, at = [], 0
    while at < len(piece):
        merged.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return merged


class ByteCodec:
    """Encoder and decoder for one rank file.

    Texts are cut before single spaces inside them, where the split pattern
    always cuts too, so a chunk's ids never depend on its neighbours.
    """

    def __init__(self, ranks_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers
        self.tokens = read_ranks(ranks_path)
        self.ranks = {token: i for i, token in enumerate(self.tokens)}
        self.token_bytes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        characters = byte_characters()

        def spell(token: bytes) -> str:
            return "".join(characters[b] for b in token)

        merges = [(spell(token[:i]), spell(token[i:])) for token in self.tokens for i in range(1, len(token))
                  if token[:i] in self.ranks and token[i:] in self.ranks]
        self.tokenizer = Tokenizer(models.BPE(vocab={spell(t): i for i, t in enumerate(self.tokens)}, merges=merges))
        self.splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [self.splitter, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.table = WordTable(self._chunk_ids)

    def _chunk_ids(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        texts = [c[1:] if c.startswith("\0") else " " + c for c in chunks]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for i, text in enumerate(texts):
            if _PERIODIC.search(text):  # overlapping equal pairs: only here can the order of merges differ
                ids[i] = [t for piece, _ in self.splitter.pre_tokenize_str(text)
                          for t in merge_by_rank(piece.encode(), self.ranks)]
        return ragged(ids)

    @staticmethod
    def chunks(texts: pa.Array) -> pa.ListArray:
        """Chunks that follow a single space, written without it; others start with a NUL."""
        wide = pc.match_substring_regex(texts, _WIDE_SPACE)
        simple = pc.split_pattern(pc.binary_join_element_wise("\0", texts.filter(pc.invert(wide)), ""), " ")
        rest = []
        for text in texts.filter(wide).to_pylist():
            first, *others = [text] if "\0" in text else _WORD_START.split(text)
            rest.append(["\0" + first, *(part[1:] for part in others)])
        order = np.argsort(np.argsort(wide.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return pa.concat_arrays([simple, pa.array(rest, simple.type)]).take(pa.array(order))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where those of each text begin and end."""
        return self.table.values_of(self.chunks(texts))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens; a character split over tokens is whole again once they are joined."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def character_offsets(self, ids: np.ndarray, text: str) -> np.ndarray:
        """The character in which each token of ``text`` begins; tokens that split a character share it."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(self.token_bytes[ids]) - self.token_bytes[ids]]


@lru_cache(maxsize=1)
def codec(ranks_path: str) -> ByteCodec:
    """The worker's codec, built once."""
    return ByteCodec(ranks_path)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 with_offsets: bool = False, with_decoded: bool = False) -> DataFrame:
    """Encode every whole text: its id and ``ids`` (little-endian unsigned 32-bit); null reads as empty, which has none.

    On request also ``offsets``, the character in which each token begins, and
    ``text_bytes``, what the ids decode to, in the same pass over the texts.
    """
    extra = [("offsets", T.ArrayType(T.IntegerType()), with_offsets), ("text_bytes", T.BinaryType(), with_decoded)]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType()),
                           *[T.StructField(name, kind) for name, kind, wanted in extra if wanted]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks_path)
        for part, texts in text_slices(batches, text_col):
            ids, ends = own.encode(texts)
            rows = [ids[a:b] for a, b in zip(ends, ends[1:])]
            columns = [part.column(part.schema.get_field_index(id_col)),
                       pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary())]
            if with_offsets:
                columns.append(pa.array([own.character_offsets(r, t.as_py()) for r, t in zip(rows, texts)], pa.list_(pa.int32())))
            if with_decoded:
                columns.append(pa.array(map(own.decode, rows), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        own.table.clear()

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn ids back into ``text_bytes``, keeping the ids; null ids give null bytes."""
    schema = T.StructType([T.StructField(id_col, encoded.schema[id_col].dataType),
                           T.StructField(ids_col, T.BinaryType()), T.StructField("text_bytes", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks_path)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [None if x is None else own.decode(np.frombuffer(x, "<u4")) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=schema.names)

    return encoded.select(id_col, ids_col).mapInArrow(decode, schema)
