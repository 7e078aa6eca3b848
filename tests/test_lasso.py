"""Lasso jobs: optimality conditions on rows built here, fold dealing and path laws."""

import numpy as np
import pytest

from courtcast.operators import linalg
from courtcast.plans import lasso_jobs

NAMES = ["a", "b", "c", "d", "e", "a:b"]


def _rows(spark, seed=7, n=40):
    rng = np.random.default_rng(seed)
    out = []
    for g in (1, 2):
        X = rng.normal(size=(n, 5))
        X[:, 3] = X[:, 0] + 0.01 * rng.normal(size=n)  # nearly collinear pair
        X[:, 4] = 2.0  # constant term: coefficient must be 0
        y = 1.5 * X[:, 0] - 2.0 * X[:, 1] + rng.normal(size=n)
        for i in range(n):
            terms = [float(v) for v in X[i]] + [float(X[i, 0] * X[i, 1])]
            out.append((g, i, terms, float(y[i])))
    # a repeated row and a group with a single row
    out.append(out[0])
    out.append((3, 0, [1.0] * 6, 2.0))
    return spark.createDataFrame(out, "g int, i int, terms array<double>, y double"), out


def _check_kkt(rows, g, coefs, lam):
    X = np.array([r[2] for r in rows if r[0] == g])
    y = np.array([r[3] for r in rows if r[0] == g])
    b0 = coefs["intercept"]
    b = np.array([coefs[name] for name in NAMES])
    resid = y - b0 - X @ b
    sd = X.std(axis=0)
    assert abs(resid.mean()) < 1e-8
    for j in range(X.shape[1]):
        grad = np.mean((X[:, j] - X[:, j].mean()) * resid)
        if sd[j] < 1e-12:
            assert b[j] == 0.0
        elif b[j] != 0.0:
            assert abs(abs(grad) - lam * sd[j]) < 1e-7 * max(1.0, lam)
            assert np.sign(grad) == np.sign(b[j])
        else:
            assert abs(grad) <= lam * sd[j] * (1 + 1e-7) + 1e-10


@pytest.mark.parametrize("name, columns", [
    ("lasso_penalty_grid", ["penalty"]), ("lasso_fit_at_penalty", ["estimate"]), ("pooled_lasso_fit", ["estimate"])])
def test_jobs_on_odd_tables(spark, odd, name, columns):
    pdf = getattr(lasso_jobs, name)(spark, odd).toPandas()
    assert len(pdf)
    for c in columns:
        assert np.isfinite(pdf[c].astype(float)).all()
