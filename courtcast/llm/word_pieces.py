"""Counting greedy longest-match word pieces in one pass over each word.

A trie of the vocabulary gets failure links: where no longer match exists, a
node's link gives the state to go on from, and a stored number tells how many
pieces are complete by then. Lengths in pieces thus need neither the pieces
nor a second look at any byte.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courtcast.llm.byte_bpe import read_ranks
from courtcast.llm.text_batches import WordTable, ascii_words, text_slices


class PieceCounter:
    """Automaton over a vocabulary of byte strings that holds every single byte.

    ``edges`` maps node * 256 + byte to a node; node 0 is the root.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        self.edges: dict[int, int] = {}
        whole = [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                node = self.edges.setdefault(node * 256 + byte, len(whole))
                if node == len(whole):
                    whole.append(False)
            whole[node] = True
        self.failure, self.popped = [0] * len(whole), [0] * len(whole)
        children: list[list[tuple[int, int]]] = [[] for _ in whole]
        for key, node in self.edges.items():
            children[key >> 8].append((key & 255, node))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                queue.append(node)
                if whole[node]:
                    self.popped[node] = 1
                    continue
                if parent == 0:
                    raise ValueError(f"the vocabulary lacks the byte {byte:#04x}")
                # The parent's pieces are popped, then those needed before the byte can be read.
                state, count = self.failure[parent], self.popped[parent]
                while (following := self.edges.get(state * 256 + byte)) is None:
                    if state == 0:
                        raise ValueError(f"the vocabulary lacks the byte {byte:#04x}")
                    state, count = self.failure[state], count + self.popped[state]
                self.failure[node], self.popped[node] = following, count

    def count(self, word: bytes) -> int:
        """How many pieces greedy longest match cuts ``word`` into."""
        edges, failure, popped = self.edges, self.failure, self.popped
        node = pieces = 0
        for byte in word:
            while (following := edges.get(node * 256 + byte)) is None:
                if node == 0:
                    raise ValueError(f"the vocabulary lacks the byte {byte:#04x}")
                pieces += popped[node]
                node = failure[node]
            node = following
        while node:
            pieces += popped[node]
            node = failure[node]
        return pieces


@lru_cache(maxsize=1)
def piece_count_table(ranks_path: str) -> WordTable:
    """Piece counts of words, each read with the space before it as vocabularies with word starts need."""
    counter = PieceCounter(read_ranks(ranks_path))

    def compute(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.ones(len(words), np.int64), np.array([counter.count(b" " + w.encode()) if w else 0 for w in words], np.int64)

    return WordTable(compute)


def count_word_pieces(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, ``n_words`` and ``n_pieces`` over its whole text.

    Words stand between ASCII white space; null and empty texts have none.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("n_pieces", T.LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_count_table(ranks_path)
        for part, texts in text_slices(batches, text_col):
            pieces, ends = table.values_of(ascii_words(texts))
            sums = [np.concatenate([[0], np.cumsum(x)])[ends] for x in (pieces > 0, pieces)]
            yield pa.RecordBatch.from_arrays([part.column(part.schema.get_field_index(id_col)),
                                              *(pa.array(np.diff(x)) for x in sums)], names=schema.names)
        table.clear()

    return docs.select(id_col, text_col).mapInArrow(counted, schema)
