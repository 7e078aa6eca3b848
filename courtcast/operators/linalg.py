"""Small dense solvers applied to one league's moments inside a Spark task.

Every function here works on matrices whose size is fixed by the number of
model terms (at most 92), never by the number of rows.
"""

from __future__ import annotations

import math

import numpy as np

ALIAS_TOL = 1e-7
RIDGE = 1e-12


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b), by its continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - betainc(b, a, 1.0 - x)
    tiny, eps = 1e-300, 1e-15
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2.0 * m - 1.0) * (a + 2.0 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2.0 * m) * (a + 2.0 * m + 1.0))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < eps:
            break
    return math.exp(ln_front) * (f - 1.0) / a


def t_two_sided(t: float, df: float) -> float:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    if t is None or not math.isfinite(t) or df <= 0:
        return float("nan") if t is None or df <= 0 else 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper(f: float, d1: float, d2: float) -> float:
    """Upper tail probability of the F distribution."""
    if f is None or d1 <= 0 or d2 <= 0 or not math.isfinite(f):
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def aliased_solve(C: np.ndarray, c: np.ndarray, tol: float = ALIAS_TOL):
    """Least squares on centred moments, leaving out aliased predictors.

    ``C`` is the predictors' covariance, ``c`` their covariance with the
    label. A predictor whose variance left after the kept earlier ones is
    below ``tol`` of its own variance (a constant, or an exact combination of
    the intercept and earlier predictors) is aliased. Returns (kept mask,
    coefficients of kept predictors, inverse of their covariance).
    """
    p = len(c)
    kept = np.zeros(p, dtype=bool)
    for j in range(p):
        vj = C[j, j]
        if not (vj > 0) or not np.isfinite(vj):
            continue
        idx = np.flatnonzero(kept)
        if len(idx):
            sub = C[np.ix_(idx, idx)]
            cj = C[idx, j]
            resid = vj - cj @ np.linalg.solve(sub, cj)
        else:
            resid = vj
        if resid > tol * vj:
            kept[j] = True
    idx = np.flatnonzero(kept)
    if len(idx) == 0:
        return kept, np.zeros(0), np.zeros((0, 0))
    inv = np.linalg.inv(C[np.ix_(idx, idx)])
    return kept, inv @ c[idx], inv


def lasso_standardized(R: np.ndarray, r: np.ndarray, lam: float, start: np.ndarray) -> np.ndarray:
    """Minimise 0.5 b'Rb - r'b + lam * |b|_1 for a unit-diagonal R, from any starting point.

    An active-set search: the system of the non-zero terms is solved for their
    current signs, and the way there stops where the objective is lowest among
    the points at which a term changes sign. Once those terms are optimal, the
    zero term that breaks its bound most joins them. The objective falls with
    every step, so no set of signs returns and the search ends at the optimum;
    a fit that still does not settle raises ``ArithmeticError``.
    """
    # The small ridge gives collinear terms one solution; it shifts gradients by less than the tolerance below.
    H = R + RIDGE * np.eye(len(r))
    tol = 1e-10 * max(float(np.max(np.abs(r), initial=0.0)), lam)
    x = start.astype(float).copy()
    for _ in range(200 * (len(r) + 1)):
        g, signs = r - H @ x, np.sign(x)
        if np.all(np.abs(g - lam * signs)[x != 0] <= tol):
            excess = np.where(x == 0, np.abs(g) - lam, -np.inf)
            if np.max(excess, initial=-np.inf) <= tol:
                return x
            worst = int(np.argmax(excess))
            signs[worst] = np.sign(g[worst])
        A = np.flatnonzero(signs)
        here, HA = x[A], H[np.ix_(A, A)]
        there = np.linalg.solve(HA, r[A] - lam * signs[A])
        turning = np.flatnonzero(here * there < 0)
        shares = here[turning] / (here[turning] - there[turning])
        points = np.vstack([here + shares[:, None] * (there - here), there])
        points[np.arange(len(turning)), turning] = 0.0
        cost = 0.5 * np.sum((points @ HA) * points, axis=1) - points @ r[A] + lam * np.abs(points).sum(axis=1)
        x[A] = points[int(np.argmin(cost))]
    raise ArithmeticError(f"the lasso fit at penalty {lam} did not settle")


def _follow_paths(H: np.ndarray, r: np.ndarray, lambdas: np.ndarray) -> np.ndarray:
    """Near-optimal coefficients (problem, penalty, term) for several lasso problems at descending ``lambdas``.

    Between the penalties at which a term joins or leaves, the non-zero terms
    keep their signs and every coefficient is linear in the penalty. All
    problems go from one such penalty to their next at once. ``table`` holds
    each problem's equations solved for its non-zero terms, so that a change
    takes one exchange step. Penalties that are not reached are left NaN.
    """
    found = np.full((len(r), len(lambdas), r.shape[1]), np.nan)
    p, at = r.shape[1], np.arange(len(r))
    table = np.concatenate([H, r[:, :, None], np.zeros((len(r), p, 1))], axis=2)
    signs, above, done = np.zeros(r.shape), np.full(len(r), np.inf), np.zeros(len(r), np.int64)
    changed, barred = np.zeros(len(r), np.int64), np.zeros((len(r), 2), bool)
    for _ in range(20 * p):
        each, zero = np.arange(len(at)), signs == 0
        # constant - penalty * slope is a non-zero term's coefficient and a zero term's gradient.
        constant, slope = table[:, :, p], table[:, :, p + 1]
        with np.errstate(divide="ignore", invalid="ignore"):
            turns = np.concatenate([constant / (slope + zero), constant / (slope - zero)], axis=1)
        # Terms that others explain all but fully stay out, and no change is taken back at once.
        free = ~zero | (np.diagonal(table, axis1=1, axis2=2) > 1e-11)
        free = np.hstack([free, free])
        free[each, changed] &= ~barred[:, 0]
        free[each, changed + p] &= ~barred[:, 1]
        turns[~(turns <= above[:, None] * (1 + 1e-12)) | ~free] = 0.0
        turn = turns.argmax(axis=1)
        below = np.minimum(turns[each, turn], above)
        reached = np.searchsorted(-lambdas, -below, side="right")
        for i in np.flatnonzero(reached > done):
            k, lam, on = at[i], lambdas[done[i]:reached[i], None], ~zero[i]
            x = (constant[i] - lam * slope[i]) * on
            # One step of refinement takes away the rounding of the exchanges so far.
            x += ((r[k] - lam * signs[i] - x @ H[k]) * on) @ table[i, :, :p].T * on
            found[k, done[i]:reached[i]] = x
        done, above, changed = np.maximum(done, reached), below, turn % p
        going = (done < len(lambdas)) & (below > 0)
        if not going.all():
            if not going.any():
                break
            at, table, signs, above, done, changed, turn = [v[going] for v in (at, table, signs, above, done, changed, turn)]
            each = np.arange(len(at))
        before = signs[each, changed]
        after = np.where(before != 0, 0.0, np.where(turn < p, 1.0, -1.0))
        table[each, changed, p + 1] += after
        column, pivot = table[each, :, changed], table[each, changed, changed][:, None]
        row = table[each, changed] / pivot
        table -= column[:, :, None] * row[:, None, :]
        table[each, changed], table[each, :, changed] = row, -column / pivot
        table[each, changed, changed] = 1 / pivot[:, 0]
        table[each, changed, p + 1] -= before
        signs[each, changed] = after
        barred = np.stack([(after != 0) | (before > 0), (after != 0) | (before < 0)], axis=1)
    return found


def lasso_paths_standardized(R: np.ndarray, r: np.ndarray, lambdas) -> np.ndarray:
    """Solutions (problem, penalty, term) of several problems at descending ``lambdas``.

    Solutions that miss the optimality conditions of ``lasso_standardized`` are finished by it.
    """
    lambdas, H = np.asarray(lambdas, float), R + RIDGE * np.eye(r.shape[1])
    out = _follow_paths(H, r, lambdas)
    off = np.abs(r[:, None] - out @ H - lambdas[:, None] * np.sign(out)) - np.where(out == 0, lambdas[:, None], 0.0)
    tol = 1e-10 * np.maximum(np.abs(r).max(axis=1, initial=0.0)[:, None], lambdas)
    for k, i in np.argwhere(~(off.max(axis=2, initial=0.0) <= tol)):
        start = out[k, i] if np.isfinite(out[k, i]).all() else out[k, i - 1] if i else np.zeros(r.shape[1])
        out[k, i] = lasso_standardized(R[k], r[k], float(lambdas[i]), start)
    return out


def lasso_path_standardized(R: np.ndarray, r: np.ndarray, lambdas) -> np.ndarray:
    """One problem's solutions at descending ``lambdas``."""
    return lasso_paths_standardized(R[None], r[None], lambdas)[0]


def lasso_paths_original_scale(C: np.ndarray, c: np.ndarray, mean_x: np.ndarray, mean_y: np.ndarray, lambdas,
                               var_floor: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """(intercepts, coefficients) of several problems at each penalty of a descending sequence.

    The penalty is lam * sum(sd_j |b_j|) on RSS / 2n; terms with (numerically)
    zero variance get coefficient 0.
    """
    var = np.diagonal(C, axis1=1, axis2=2)
    ok = var > var_floor * np.maximum(1.0, mean_x * mean_x)
    sd = np.sqrt(np.where(ok, var, 1.0))
    R = np.where(ok[:, :, None] & ok[:, None], C / (sd[:, :, None] * sd[:, None]), 0.0)
    R[:, np.arange(c.shape[1]), np.arange(c.shape[1])] = 1.0
    b = lasso_paths_standardized(R, np.where(ok, c / sd, 0.0), lambdas) / sd[:, None]
    return mean_y[:, None] - (b @ mean_x[:, :, None])[:, :, 0], b


def lambda_max(C: np.ndarray, c: np.ndarray, mean_x: np.ndarray, var_floor: float = 1e-12) -> float:
    var = np.diag(C)
    ok = var > var_floor * np.maximum(1.0, mean_x * mean_x)
    if not np.any(ok):
        return 0.0
    return float(np.max(np.abs(c[ok]) / np.sqrt(var[ok])))
