"""Grouped cross-product moments: the sufficient statistics of linear models.

For every group (a league, or a league and a fold) the table holds the row
count, the mean of each variable and the sums of all pairwise products, taken
about the mean so that large raw values do not cancel. Spark brings a group's
rows together, or those of each slice of a large group, and adds up their
products by matrix multiplication. A slice's sums have a size fixed by the
number of variables, and a group has few slices. Least squares, lasso fits and
cross-validation errors are all functions of these sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.session import spread_groups

# Rows of sums that leave a task together.
SUMS_AT_ONCE = 100


def run_sums(batches: Iterator[pa.RecordBatch], keys: list[str], k: int) -> Iterator[pa.RecordBatch]:
    """(keys..., sums): row count, means and centred cross-products of ``__v`` over every run of rows with equal keys.

    Sums can take more room than their rows, so they come in small portions.
    """
    upper = np.triu_indices(k)
    for batch in batches:
        if not batch.num_rows:
            continue
        v = batch.column("__v").flatten().to_numpy().reshape(-1, k)
        codes = np.stack([batch.column(c).dictionary_encode("encode").indices.to_numpy() for c in keys])
        starts = np.append(0, np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1)
        ends = np.append(starts[1:], len(v))
        for i in range(0, len(starts), SUMS_AT_ONCE):
            some = slice(i, i + SUMS_AT_ONCE)
            sums = []
            for start, end in zip(starts[some], ends[some]):
                # Taken from the first row on, a variable that never changes has a spread of exactly zero.
                d = v[start:end] - v[start]
                mean = d.mean(axis=0)
                d -= mean
                sums.append(np.concatenate([[end - start], v[start] + mean, (d.T @ d)[upper]]))
            places = np.arange(len(sums) + 1, dtype=np.int32) * len(sums[0])
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(starts[some])) for c in keys],
                                              pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(sums)))], [*keys, "sums"])


def moment_table(df: DataFrame, group_cols: list[str], values: list[Column] | Column, k: int | None = None,
                 sub_cols: list[str] = (), slice_rows: int = 20_000) -> DataFrame:
    """Table (group..., sub..., sums) of centred moments, to be put together by ``unpack``.

    ``values`` is a list of numeric columns or one array column of length
    ``k``; rows with a missing value must be filtered out before. ``sums``
    holds the row count, the means, then the upper triangle of the centred
    cross-products in row order. A group comes in a few rows; groups of more
    than ``slice_rows`` rows are dealt to several tasks.
    """
    keys = [*group_cols, *sub_cols]
    if isinstance(values, list):
        k = len(values)
        arr = F.array(*[v.cast("double") for v in values])
    else:
        arr = values
    slices = df.groupBy(*group_cols).agg(F.ceil(F.count("*") / slice_rows).alias("__slices"))
    rows = df.join(slices, group_cols).select(*keys, arr.alias("__v"), "__slices").withColumn("__slice", F.pmod(F.xxhash64("__v"), "__slices"))
    # In order, the rows of a group and sub-group fall into one batch or two.
    gathered = spread_groups(rows, [*group_cols, "__slice"]).sortWithinPartitions(*keys).select(*keys, "__v")
    schema = T.StructType([*[df.schema[c] for c in keys], T.StructField("sums", T.ArrayType(T.DoubleType()))])
    return gathered.mapInArrow(lambda batches: run_sums(batches, keys, k), schema)


class Moments:
    """Centred sums of one group (or sub-group) rebuilt as numpy arrays."""

    def __init__(self, n: float, s: np.ndarray, S: np.ndarray, shift: np.ndarray):
        self.n, self.s, self.S, self.shift = n, s, S, shift

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.s + other.s, self.S + other.S, self.shift)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.s - other.s, self.S - other.S, self.shift)

    @property
    def mean(self) -> np.ndarray:
        return self.shift + self.s / self.n

    @property
    def cov(self) -> np.ndarray:
        """Population covariance matrix of all variables."""
        m = self.s / self.n
        return self.S / self.n - np.outer(m, m)


def unpack(pdf: pd.DataFrame, k: int, sub_col: str | None = None) -> tuple[dict, np.ndarray]:
    """Rebuild the moments of one group from its rows.

    Returns ({sub value or None: Moments}, shift).
    """
    ii, jj = np.triu_indices(k)
    table = np.stack(pdf["sums"].to_numpy())
    # Rows come in any order; sorted, they always add up to the same.
    order = np.lexsort(table[:, :1 + k].T)
    table, subs = table[order], None if sub_col is None else pdf[sub_col].to_numpy()[order]
    shift = table[0, 1:1 + k] + table[:, 0] @ (table[:, 1:1 + k] - table[0, 1:1 + k]) / table[:, 0].sum()
    out = {}
    for sub in [None] if sub_col is None else np.unique(subs):
        part = table if sub_col is None else table[subs == sub]
        n, off = part[:, 0], part[:, 1:1 + k] - shift
        S = np.zeros((k, k))
        S[ii, jj] = S[jj, ii] = part[:, 1 + k:].sum(axis=0)
        out[None if sub_col is None else int(sub)] = Moments(n.sum(), n @ off, S + (off * n[:, None]).T @ off, shift)
    return out, shift
