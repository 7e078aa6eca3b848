"""Arrow batches of texts, and per-worker tables of words already worked out."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_UNICODE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batches: Iterator[pa.RecordBatch], text_col: str,
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into slices of about ``slice_bytes`` of text (one text at least); null texts read as empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(text_col)), "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // slice_bytes
        starts = np.flatnonzero(np.diff(group, prepend=-1)) if len(group) else []
        for lo, hi in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(lo, hi - lo), texts.slice(lo, hi - lo)


def space_separated(texts: pa.Array) -> pa.ListArray:
    """Words between Unicode white space; the information separators U+001C to U+001F are not space."""
    if pc.any(pc.match_substring_regex(texts, "[\\x1c-\\x1f]")).as_py():
        return pa.array([_UNICODE_SPACE.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    return pc.utf8_split_whitespace(texts)


def ascii_words(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space, as lists that may hold empty words too."""
    return pc.ascii_split_whitespace(texts)


class WordTable:
    """Remembers a ragged array of values for each word seen by this worker.

    ``compute`` takes new distinct words and returns their value counts and
    the values one after another. The first words that fit in ``limit_bytes``
    stay, which in natural text are nearly all frequent ones; later ones are
    worked out again when they return, so memory is bounded and results never
    differ. A task calls ``clear`` at its end, so that the worker's next tasks
    have that memory.
    """

    # A dictionary entry, its key's header and number, and the word's count.
    ENTRY_BYTES = 150

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit_bytes: int = 40 << 20):
        self.compute, self.limit_bytes = compute, limit_bytes
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.slot_of: dict[str, int] = {}
        self.used_bytes = 0
        self.lengths, self.values = self.compute([])

    def values_of(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All values of the words of all texts in order, and where those of each text begin and end."""
        coded = texts.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        slots = np.fromiter(map(self.slot_of.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(slots < 0)
        lengths, values, first = self.lengths, self.values, len(self.slot_of)
        if len(missing):
            new = [words[i] for i in missing]
            slots[missing] = np.arange(first, first + len(new))
            more_lengths, more_values = self.compute(new)
            lengths, values = np.concatenate([lengths, more_lengths]), np.concatenate([values, more_values])
            cost = np.cumsum(self.ENTRY_BYTES + 2 * np.fromiter(map(len, new), np.int64, len(new)) + 4 * more_lengths)
            room = int(np.searchsorted(cost, self.limit_bytes - self.used_bytes, "right"))
            self.slot_of.update(zip(new[:room], range(first, first + room)))
            if room:
                self.used_bytes += int(cost[room - 1])
                self.lengths = lengths[:first + room]
                self.values = values[:self.lengths.sum()]
        slots = slots[coded.indices.to_numpy()]
        counts = lengths[slots]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat((np.cumsum(lengths) - lengths)[slots] - ends[:-1], counts) + np.arange(ends[-1])
        offsets = texts.offsets.to_numpy()
        return values[at], ends[offsets - offsets[0]].astype(np.int64)


def ragged(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of lists of ids, and all ids in order."""
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return lengths, np.array([i for row in rows for i in row], np.uint32)
