"""The best documents for each of many queries, by a whole-number BM25 score.

Queries are answered in blocks of bounded size. For a block, the documents
become index segments that hold only the block's terms. Each task then searches
its segments by a hybrid method: a query's short lists are summed into
accumulators, which then act as one more list with a known largest score, and
the lists are read document by document, skipping every document that their
largest scores rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from courtcast.llm.text_batches import text_slices
from courtcast.session import cut_lineage

SEGMENT_BYTES = 8 << 20
WINDOW = 4096
# ASCII letters and digits and all bytes of other characters belong to terms; the rest separates them.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def text_terms(text: str, window: int = 4 << 20) -> Iterator[list[bytes]]:
    """The terms of a text with A to Z lower-cased, some megabytes at a time."""
    data = text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + window)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def index_segments(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Index some megabytes of text per row: its documents with their lengths, and a posting list for each term found.

    ``terms`` and ``sizes`` name the lists and say how long each is; ``doc``
    (places in ``ids``) and ``tf`` hold them one after another.
    """
    schema = T.StructType([
        T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)), T.StructField("lengths", T.ArrayType(T.LongType())),
        *[T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("terms", "sizes", "doc", "tf")]])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text_col, SEGMENT_BYTES):
            lengths, keys = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)]
            for row, text in enumerate(texts):
                for words in text_terms(text.as_py()):
                    lengths[row] += len(words)
                    found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                    keys.append(found[found >= 0] * len(texts) + row)
            keys, tf = np.unique(np.concatenate(keys), return_counts=True)
            terms, sizes = np.unique(keys // len(texts), return_counts=True)
            ids = part.column(part.schema.get_field_index(id_col))
            lists = [ids, lengths, *[x.astype(np.int32) for x in (terms, sizes, keys % len(texts), tf)]]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in lists], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(index, schema)


class BestFound:
    """The ``k`` highest scores seen so far, ties to the smaller id, and the least score that can still enter."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.floor = k, np.zeros(0, np.int64), np.zeros(0, object), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        if len(ids) > self.k:
            able = scores >= np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[able], ids[able]
        order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i] is None, ids[i]))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.floor = int(self.scores[-1])


def sum_short_lists(lists: list[tuple[np.ndarray, np.ndarray]], limit: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Replace the shortest lists, ``limit`` postings in all, by one of summed accumulators; the long ones stay."""
    lists = sorted(lists, key=lambda postings: len(postings[0]))
    short = int(np.searchsorted(np.cumsum([len(docs) for docs, _ in lists]), limit, "right"))
    if short < 2:
        return lists
    docs, at = np.unique(np.concatenate([d for d, _ in lists[:short]]), return_inverse=True)
    totals = np.zeros(len(docs), np.int64)
    np.add.at(totals, at, np.concatenate([s for _, s in lists[:short]]))
    return [(docs, totals), *lists[short:]]


def search_lists(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: BestFound, window: int = WINDOW) -> None:
    """Offer ``best`` every document whose summed scores may enter it, reading ``window`` documents at a time.

    Lists with the smallest largest scores, which cannot reach the floor even
    together, never propose a document; they are only looked up for documents
    that others propose and that could still reach it.
    """
    lists = sorted(((docs, scores, int(scores.max())) for docs, scores in lists), key=lambda x: x[2])
    reach = np.cumsum([bound for _, _, bound in lists])
    for low in range(0, len(ids), window):
        leading = int(np.searchsorted(reach, best.floor))
        if leading == len(lists):
            return
        cuts = [np.searchsorted(docs, (low, low + window)) for docs, _, _ in lists[leading:]]
        totals = np.zeros(min(window, len(ids) - low), np.int64)
        for (docs, scores, _), (a, b) in zip(lists[leading:], cuts):
            totals[docs[a:b] - low] += scores[a:b]
        found = np.flatnonzero(totals)
        totals = totals[found]
        for i in range(leading - 1, -1, -1):
            able = totals + reach[i] >= best.floor
            found, totals = found[able], totals[able]
            docs, scores, _ = lists[i]
            at = np.minimum(np.searchsorted(docs, found + low), len(docs) - 1)
            totals = totals + np.where(docs[at] == found + low, scores[at], 0)
        able = totals >= best.floor
        if able.any():
            best.add(totals[able], ids[found[able] + low])


def _search_block(docs: DataFrame, queries: dict, k: int, id_col: str, text_col: str, query_type: T.DataType) -> DataFrame:
    """(query_id, id, score) of the best documents of every task for one block of queries (id to its terms)."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    segments = cut_lineage(index_segments(docs, vocabulary, id_col, text_col))
    sizes = segments.select(F.expr("size(filter(lengths, n -> n > 0))").alias("n"),
                            F.expr("aggregate(lengths, 0L, (a, n) -> a + n)").alias("l")).agg(F.sum("n"), F.sum("l")).first()
    n_docs, n_terms = sizes[0] or 0, sizes[1] or 0
    frequency = (segments.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t"))
                 .groupBy("t.terms").agg(F.sum("t.sizes").alias("df")))
    weights = np.zeros(len(vocabulary), np.int64)
    for row in frequency.collect():  # one row per term of the block at most
        weights[row["terms"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["df"] + 1)))
    wanted = [(query, np.array(sorted(vocabulary[t] for t in terms), np.int64)) for query, terms in queries.items()]
    schema = T.StructType([T.StructField("query_id", query_type), T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("score", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestFound(k) for _ in wanted]
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("ids").type.value_type
            for row in range(batch.num_rows):
                ids = np.array(batch["ids"][row].values.to_pylist(), object)
                lengths, terms, sizes, doc, tf = [batch[c][row].values.to_numpy() for c in ("lengths", "terms", "sizes", "doc", "tf")]
                damping = 10 + 90 * lengths * n_docs // max(1, n_terms)
                tf = tf.astype(np.int64)
                scores = np.repeat(weights[terms], sizes) * (1_000_000_000 * tf // (1000 * tf + 8 * damping[doc]))
                ends = np.concatenate([[0], np.cumsum(sizes)])
                for (_, own), found in zip(wanted, best):
                    at = np.searchsorted(terms, own)
                    at = at[at < len(terms)][terms[at[at < len(terms)]] == own[at < len(terms)]]
                    lists = [(doc[ends[i]:ends[i + 1]], scores[ends[i]:ends[i + 1]]) for i in at]
                    if lists:
                        search_lists(sum_short_lists(lists, len(ids)), ids, found)
        rows = [(query, i, s) for (query, _), found in zip(wanted, best) for i, s in zip(found.ids, found.scores.tolist())]
        if rows:
            query, found, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(query, to_arrow_type(query_type)), pa.array(found, id_type), pa.array(score, pa.int64())],
                                             names=["query_id", "id", "score"])

    return segments.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """Each query's ``k`` highest-scoring documents with a score above 0, ties to the smaller document id.

    Returns ``query_id_col``, ``rank`` from 1, ``id_col`` and ``score``. A
    query's terms count once each; rows that repeat a query's id are one query
    with all their terms. Null and empty texts have no terms: such queries get
    no rows and such documents are never found. Each block of queries reads
    all documents once and holds about ``block_bytes`` of query text, so memory
    is bounded however many queries there are. Rows that repeat a document's id
    are scored one by one. An empty table gives no rows.
    """
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("query")).where("query is not null").distinct()
    total = asked.agg(F.sum(F.octet_length("query"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    found = docs.sparkSession.createDataFrame([], T.StructType([
        T.StructField("query_id", queries.schema[query_id_col].dataType), T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("score", T.LongType())]))
    for block in range(blocks):
        terms: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect():
            for words in text_terms(row["query"]):
                terms.setdefault(row["query_id"], set()).update(words)
        if any(terms.values()):
            found = found.union(_search_block(docs, terms, k, id_col, text_col, queries.schema[query_id_col].dataType))
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    # Two rounds, so that no task meets the finds of all others.
    runs = found.withColumn("run", F.pmod(F.spark_partition_id(), F.lit(64)))
    for keys in (["query_id", "run"], ["query_id"]):
        runs = runs.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return runs.select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
