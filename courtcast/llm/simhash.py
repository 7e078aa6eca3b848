"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints link when they differ in few bits. A link within ``k`` bits
leaves at least one of ``k + 1`` bit blocks untouched, so the fingerprints are
dealt out once per block by that block's value. Each value is the root of a
binary trie over the remaining bits; the trie is joined with itself by walking
pairs of nodes together, adding up their differing bits and leaving a pair as
soon as it has more than ``k``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.llm.components import component_roots
from courtcast.llm.text_batches import text_slices
from courtcast.session import cut_lineage, spread_groups

BITS = 64
LEAF_PAIRS = 256
PAIRS_AT_ONCE = 1 << 21


def simhash_text(text: bytes, shingle: int, seed: int) -> int:
    """Majority bits of the hashes of all word shingles, repeats included; zero when there is no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1)[:max(1, len(words) - shingle + 1)]
    stops = ends[min(shingle, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id and ``fingerprint`` (64 bits in a long); null text reads as empty, which has zero."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text_col):
            bits = np.array([simhash_text(t.encode(), shingle, seed) for t in texts.to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(part.schema.get_field_index(id_col)), pa.array(bits)],
                                             names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(hashed, schema)


def union_pairs(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the components of linked positions; ``labels`` leads every position to the smallest of its component."""
    while True:
        a, b = labels[left], labels[right]
        open_ = a != b
        if not open_.any():
            return
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, up := labels[labels]):
            labels[:] = up


def join_trie(values: np.ndarray, left: np.ndarray, right: np.ndarray, bit: int, budget: int, labels: np.ndarray) -> None:
    """Union all positions whose ``values`` differ in at most ``budget`` bits, among the given pairs of trie nodes.

    ``left`` and ``right`` hold a node per row, as a range of positions with
    rising values that agree above ``bit``. A row may pair a node with itself.
    Pairs whose positions are all connected already are left out, which spares
    a dense group of near copies the comparison of all its members.
    """
    following = np.concatenate([np.arange(a, b - 1) for a, b in left[left[:, 0] == right[:, 0]]] or [np.zeros(0, np.int64)])
    near = np.bitwise_count(values[following] ^ values[following + 1]) <= budget
    union_pairs(labels, following[near], following[near] + 1)
    frontier = [(left, right, bit)]
    while frontier:
        left, right, bit = frontier.pop()
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        joined = ((changes[left[:, 0]] == changes[left[:, 1] - 1]) & (changes[right[:, 0]] == changes[right[:, 1] - 1])
                  & (labels[left[:, 0]] == labels[right[:, 0]]))
        left, right = left[~joined], right[~joined]
        apart = np.bitwise_count((values[left[:, 0]] ^ values[right[:, 0]]) >> np.uint64(bit + 1))
        left, right = left[apart <= budget], right[apart <= budget]
        small = (left[:, 1] - left[:, 0]) * (right[:, 1] - right[:, 0]) <= (LEAF_PAIRS if bit >= 0 else np.inf)
        _link_leaves(values, left[small], right[small], budget, labels)
        left, right = left[~small], right[~small]
        if not len(left):
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        (l0, l1), (r0, r1) = ((np.column_stack([node[:, 0], middle]), np.column_stack([middle, node[:, 1]]))
                              for node in (left, right)
                              for middle in [node[:, 1] - ones[node[:, 1]] + ones[node[:, 0]]])
        other = left[:, 0] != right[:, 0]
        left, right = np.concatenate([l0, l1, l0, l1[other]]), np.concatenate([r0, r1, r1, r0[other]])
        filled = (left[:, 0] < left[:, 1]) & (right[:, 0] < right[:, 1])
        left, right = left[filled], right[filled]
        frontier += [(left[i:i + PAIRS_AT_ONCE], right[i:i + PAIRS_AT_ONCE], bit - 1)
                     for i in range(0, len(left), PAIRS_AT_ONCE)]


def _link_leaves(values: np.ndarray, left: np.ndarray, right: np.ndarray, budget: int, labels: np.ndarray) -> None:
    """Compare the values of small node pairs one by one, a bounded number of comparisons at a time."""
    width = right[:, 1] - right[:, 0]
    sizes = (left[:, 1] - left[:, 0]) * width
    step = max(1, PAIRS_AT_ONCE // LEAF_PAIRS)
    for at in range(0, len(sizes), step):
        n = sizes[at:at + step]
        row = np.repeat(np.arange(at, at + len(n)), n)
        k = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        i, j = left[row, 0] + k // width[row], right[row, 0] + k % width[row]
        near = (labels[i] != labels[j]) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
        union_pairs(labels, i[near], j[near])


def _rotated(fingerprint: Column, by: int) -> Column:
    return F.shiftleft(fingerprint, by).bitwiseOR(F.shiftrightunsigned(fingerprint, BITS - by)) if by else fingerprint


def _trie_nodes(fingerprints: DataFrame, max_bits: int, width: int, node_rows: int) -> DataFrame:
    """Deal distinct fingerprints out to the pairs of trie nodes to walk: ``block``, ``root``, ``pair``, ``side``, ``value``.

    A root pairs with itself (``pair`` 0). One with more than ``node_rows``
    fingerprints is dealt out as pairs of its descendants at some depth, of
    which those beyond the bit budget are left out.
    """
    turned = fingerprints.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("block"), _rotated(F.col("fingerprint"), b * width).alias("value"))
        for b in range(max_bits + 1)])).alias("_r")).select(
            "_r.*", F.shiftrightunsigned("_r.value", BITS - width).alias("root"))
    # There are (max_bits + 1) * 2^width roots at most, so this list is short whatever the input.
    large = turned.groupBy("block", "root").count().where(F.col("count") > node_rows).collect()
    splits = []
    for r in large:
        depth = min(12, math.ceil(math.log2(r["count"] / node_rows)))
        splits.append((r["block"], r["root"], depth, [
            sum(1 << i for i in bits) for n in range(max_bits + 1) for bits in combinations(range(depth), n)]))
    split = fingerprints.sparkSession.createDataFrame(splits, "block int, root long, depth int, masks array<long>")
    node = F.when(F.col("depth").isNull(), F.lit(0).cast("long")).otherwise(
        F.expr(f"shiftrightunsigned(shiftleft(value, {width}), {BITS} - depth)"))
    partner = F.col("node").bitwiseXOR(F.col("mask"))
    return (turned.join(F.broadcast(split), ["block", "root"], "left")
            .select("block", "root", "value", node.alias("node"),
                    F.explode(F.coalesce("masks", F.array(F.lit(0).cast("long")))).alias("mask"))
            .select("block", "root", (F.least("node", partner) * 4096 + F.greatest("node", partner)).alias("pair"),
                    (F.col("node") > partner).cast("long").alias("side"),
                    (F.col("mask") == 0).cast("long").alias("own"), "value"))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4, node_rows: int = 1 << 20) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other.

    Every walk returns a star for each group that it connects instead of all
    the group's pairs; the same fingerprints reach each other either way.
    """
    width = BITS // (max_bits + 1)
    keys = ["block", "root", "pair"]
    nodes = spread_groups(_trie_nodes(fingerprints, max_bits, width, node_rows), keys)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            # Everything before the last node pair of a batch is complete.
            changes = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(1)) + 1
            if len(changes):
                yield links(np.concatenate([*held, rows[:changes[-1]]]))
                held = [rows[changes[-1]:]]
            elif held and (held[-1][-1, :3] != rows[0, :3]).any():
                yield links(np.concatenate(held))
                held = [rows]
            else:
                held.append(rows)
        if held:
            yield links(np.concatenate(held))

    def links(rows: np.ndarray) -> pa.RecordBatch:
        values, labels = rows[:, 5].copy().view(np.uint64), np.arange(len(rows))
        starts = np.concatenate([[0], np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(1)) + 1])
        stops = np.append(starts[1:], len(rows))
        own = rows[starts, 4] == 1
        middle = np.where(own, starts, stops - np.add.reduceat(rows[:, 3], starts))
        left = np.column_stack([starts, np.where(own, stops, middle)])
        right = np.column_stack([middle, stops])
        both = (left[:, 0] < left[:, 1]) & (right[:, 0] < right[:, 1])
        join_trie(values, left[both], right[both], BITS - width - 1, max_bits, labels)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        by = (rows[linked, 0] * width).astype(np.uint64)
        back = [(v >> by) | np.where(by > 0, v << (np.uint64(BITS) - by) % np.uint64(BITS), np.uint64(0))
                for v in (values[linked], values[labels[linked]])]
        return pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in back], names=["a", "b"])

    return (nodes.select(*keys, "side", "own", "value").sortWithinPartitions(*keys, "side", "value")
            .mapInArrow(walk, "a long, b long"))


def simhash_components(docs: DataFrame, shingle: int = 4, max_bits: int = 4, seed: int = 42,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, ``fingerprint`` and ``component_id``: the smallest id reachable over near fingerprints.

    Null text reads as empty; documents without words have fingerprint zero
    and link like any others. Null ids come back null and never name a
    component that has another id. An empty table gives no rows.
    """
    marked = cut_lineage(simhash_fingerprints(docs, shingle, seed, id_col, text_col))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least_id")))
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, seed: int = 42,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of every component, with all its columns.

    A document whose id is null stays, for want of a name to drop it by; rows
    that repeat an id stay or go together.
    """
    members = simhash_components(docs, shingle, max_bits, seed, id_col, text_col)
    dropped = members.groupBy(id_col).agg(F.bool_and(F.col(id_col) != F.col("component_id")).alias("_drop")).where("_drop")
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
