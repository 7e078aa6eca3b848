"""Moments against sums over the rows themselves, for groups held in one slice and in several."""

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from courtcast.operators.moments import SUMS_AT_ONCE, moment_table, run_sums, unpack


@pytest.mark.parametrize("slice_rows, most", [(20_000, 1), (50, 7)])
def test_scattered_groups_give_few_rows_of_sums(spark, slice_rows, most):
    dice = np.random.default_rng(4)
    rows = [(i % 3, i % 2, [float(v) for v in dice.normal(100, 1, 3)]) for i in range(900)]
    table = spark.createDataFrame(rows, "g long, fold int, v array<double>").repartition(30)
    found = moment_table(table, ["g"], F.col("v"), 3, ["fold"], slice_rows).toPandas()
    # One row of sums for each group, fold and slice, wherever the group's rows lay, and one with its mean.
    assert len(found) <= 3 * (2 * most + 1)
    for g in range(3):
        folds, shift = unpack(found[found.g == g], 3, "fold")
        assert np.allclose(shift, np.mean([v for a, _, v in rows if a == g], axis=0))
        for fold, m in folds.items():
            own = np.array([v for a, b, v in rows if (a, b) == (g, fold)])
            assert m.n == len(own) and np.allclose(m.mean, own.mean(axis=0)) and np.allclose(m.cov, np.cov(own.T, bias=True))


def test_sums_of_many_small_groups_leave_in_small_portions():
    keys = [None, *[2**60 + i // 2 for i in range(999)]]
    batch = pa.record_batch({"g": pa.array(keys, pa.int64()), "__v": pa.array([[float(i), 1.0] for i in range(1000)])})
    portions = list(run_sums(iter([batch]), ["g"], 2))
    assert len(portions) == 6 and max(p.num_rows for p in portions) <= SUMS_AT_ONCE
    rows = [r for p in portions for r in p.to_pylist()]
    assert [r["g"] for r in rows] == list(dict.fromkeys(keys))
    assert rows[1]["sums"] == [2.0, 1.5, 1.0, 0.5, 0.0, 0.0]
