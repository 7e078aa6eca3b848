"""Exact nearest vectors by inner product with an M-tree whose nodes are spread over the cluster.

Inner products become distances by one more coordinate that gives every stored
vector the same norm. The upper level of the tree has a pivot per node; each
node is searched by the task that holds it, page by page in order of the best
score that a page could still offer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.session import cut_lineage

MAX_PIVOTS = 512
_SCORED = "query_id long, vec_id long, score long"


def scaled_vector(column: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector is null or a component is null or not finite."""
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(sound, F.lit(False)), whole)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, with zeros after the end of shorter ones."""
    rows = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    rows[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return rows


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``a`` and ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Stored vectors with a last coordinate that makes every squared norm ``norm``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(norm - (vectors * vectors).sum(1), 0))])


class MetricNode:
    """A node's vectors in pages around routing vectors, with covering radii and stored parent distances."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norm: float):
        lifted = _lifted(vectors, norm)
        routes = lifted[:: max(1, int(np.sqrt(len(lifted))))]
        self.norm, self.routes = norm, routes
        apart = _distances(lifted, routes)
        page = apart.argmin(1)
        parent = apart[np.arange(len(page)), page]
        order = np.lexsort((parent, page))
        self.ids, self.vectors, self.parent = ids[order], vectors[order], parent[order]
        self.borders = np.searchsorted(page[order], np.arange(len(routes) + 1))
        self.radii = np.array([self.parent[b - 1] if b > a else -np.inf for a, b in zip(self.borders, self.borders[1:])])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (score, id) of every query among vectors other than its own, none below ``floor``.

        A page or a run of its members is passed over only if its bound lies
        below the k-th score by more than rounding, so ties are never lost.
        """
        scores = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        squares = (queries * queries).sum(1)
        slack = 1e-6 * (squares + self.norm) + 1e-6
        to_route = _distances(np.column_stack([queries, np.zeros(len(queries))]), self.routes)
        nearest = np.maximum(to_route - self.radii, 0)
        bound = (squares[:, None] + self.norm - nearest ** 2) / 2 + slack[:, None]
        visits = np.argsort(-bound, axis=1, kind="stable")
        active = np.arange(len(queries))
        for turn in range(len(self.routes)):
            page = visits[active, turn]
            alive = bound[active, page] >= np.maximum(scores[active, -1], floor[active])
            active, page = active[alive], page[alive]
            if not len(active):
                break
            for p in np.unique(page):
                own = active[page == p]
                worst = np.maximum(scores[own, -1], floor[own])
                reach = np.sqrt(np.maximum(squares[own] + self.norm - 2 * (worst - slack[own]), 0))
                a, b = self.borders[p], self.borders[p + 1]
                lo = a + np.searchsorted(self.parent[a:b], (to_route[own, p] - reach).min() - 1e-6)
                hi = a + np.searchsorted(self.parent[a:b], (to_route[own, p] + reach).max() + 1e-6, "right")
                if lo >= hi:
                    continue
                ids = np.broadcast_to(self.ids[lo:hi], (len(own), hi - lo))
                fresh = np.where(ids == query_ids[own, None], -np.inf, np.rint(queries[own] @ self.vectors[lo:hi].T))
                both, names = np.concatenate([scores[own], fresh], 1), np.concatenate([found[own], ids], 1)
                best = np.lexsort((names, -both), axis=1)[:, :k]
                scores[own], found[own] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        return scores, found


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, node_rows: int = 8192, query_rows: int = 8192) -> DataFrame:
    """The ``k`` highest integer inner products of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector`` (whole numbers as longs, below 2^23 in size so that sums are exact);
    null vectors take no part and shorter ones count as followed by zeros.
    A query's own ``vec_id`` is no candidate; ties go to the smaller one. Rows
    of a query that has no candidate are absent. Repeated queries count once,
    while repeated candidates each take a rank.

    Every query first searches the node nearest to it; its k-th score then
    spares it all nodes whose covering radius rules out a better one. Nodes
    hold about ``node_rows`` vectors and are met by ``query_rows`` queries at a
    time, however many share a pivot.
    """
    spark = vectors.sparkSession
    vectors = cut_lineage(vectors.where("vector is not null").select("vec_id", "vector"))
    queries = queries.where("vector is not null").select("vec_id", "vector").dropDuplicates(["vec_id"])
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    n, width, largest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivot_count = min(MAX_PIVOTS, max(1, n // node_rows))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivot_count).select("vector").toArrow().column(0).combine_chunks()
    pivots = spark.sparkContext.broadcast(_lifted(_matrix(chosen, width), largest))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(_lifted(_matrix(batch.column(1), width), largest), pivots.value)
            near = apart.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(apart[np.arange(len(near)), near])],
                                             names=["vec_id", "vector", "pivot", "apart"])

    placed = cut_lineage(vectors.mapInArrow(assign, "vec_id long, vector array<long>, pivot long, apart double"))
    nodes = {r["pivot"]: (r["radius"], -(-r["n"] // node_rows))
             for r in placed.groupBy("pivot").agg(F.max("apart").alias("radius"), F.count("*").alias("n")).collect()}
    slices = spark.createDataFrame([(p, s) for p, (_, s) in nodes.items()], "pivot long, slices long")
    placed = placed.join(F.broadcast(slices), "pivot").select(
        "vec_id", "vector", "pivot", F.pmod(F.xxhash64("vec_id", "vector"), "slices").alias("slice"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to its home node, or with a k-th score at hand to all others that may beat it."""
        radius = np.array([nodes.get(p, (-np.inf, 0))[0] for p in range(len(pivots.value))])
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            floor = batch.column(2).to_numpy(zero_copy_only=False)
            apart = _distances(np.column_stack([rows, np.zeros(len(rows))]), pivots.value)
            nearest = np.where(np.isfinite(radius), np.maximum(apart - radius, 0), np.inf)
            home = np.where(np.isfinite(radius), apart, np.inf).argmin(1)
            squares = (rows * rows).sum(1)[:, None]
            bound = (squares + largest - nearest ** 2) / 2 + 1e-6 * (squares + largest + 1)
            first = np.isnan(floor)
            wanted = np.where(first[:, None], np.arange(len(radius)) == home[:, None], bound >= floor[:, None])
            for start in range(0, len(rows), 512):
                row, pivot = np.nonzero(wanted[start:start + 512])
                row += start
                count = np.array([nodes[p][1] for p in pivot], np.int64)
                # The home node's first slice was searched to get the k-th score.
                skip = (~first[row] & (pivot == home[row])).astype(np.int64)
                count = np.where(first[row], 1, count - skip)
                each = np.repeat(np.arange(len(row)), count)
                part = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count) + skip[each]
                at = pa.array(row[each])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), batch.column(2).take(at), pa.array(pivot[each]), pa.array(part)],
                    names=["vec_id", "vector", "floor", "pivot", "slice"])

    def visit(routed: DataFrame) -> DataFrame:
        """Search every node with the queries sent to it, in blocks of both."""
        sent = routed.groupBy("pivot", "slice").agg(F.ceil(F.count("*") / query_rows).alias("blocks"))
        blocked = routed.join(sent, ["pivot", "slice"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
        held = placed.join(sent, ["pivot", "slice"]).withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        keys = ["pivot", "slice", "block"]

        def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
            if not stored.num_rows or not asked.num_rows:
                return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
            node = MetricNode(stored["vec_id"].to_numpy(), _matrix(stored["vector"].combine_chunks(), width), largest)
            names = asked["vec_id"].to_numpy()
            floor = np.nan_to_num(asked["floor"].to_numpy(), nan=-np.inf)
            scores, found = node.search(names, _matrix(asked["vector"].combine_chunks(), width), floor, k)
            row, column = np.nonzero(scores >= np.maximum(floor, -1e300)[:, None])
            return pa.table({"query_id": names[row], "vec_id": found[row, column], "score": scores[row, column].astype(np.int64)})

        return held.select(*keys, "vec_id", "vector").groupBy(*keys).cogroup(
            blocked.select(*keys, "vec_id", "vector", "floor").groupBy(*keys)).applyInArrow(search, _SCORED)

    layout = "vec_id long, vector array<long>, floor double, pivot long, slice long"
    home = cut_lineage(visit(queries.withColumn("floor", F.lit(float("nan"))).mapInArrow(route, layout)))
    kth = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    onward = queries.join(kth.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").select(
        "vec_id", "vector", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))).alias("floor"))
    hits = home.unionByName(visit(onward.mapInArrow(route, layout)))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
