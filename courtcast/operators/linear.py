"""Ordinary least squares per group, from Spark-aggregated moments.

Spark reduces the training rows of every group to a fixed-size moment table;
one pandas call per group then solves the normal equations, leaving out
aliased predictors, and derives standard errors, t statistics and p-values.
Scores are a join of the coefficient array back to the rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.session import spread_groups
from pyspark.sql import types as T

from courtcast.functions.expressions import col
from courtcast.operators import linalg
from courtcast.operators.conform import nan_columns_to_null
from courtcast.operators.moments import moment_table, unpack

FIT_COLUMNS = ("term string, idx int, estimate double, std_error double, t_value double, p_value double, "
               "n bigint, p int, rss double, tss double")


def _key_schema(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def _nan_none(x: float):
    return None if x is None or not math.isfinite(x) else float(x)


def _ols_group(keys: list[str], predictors: list[str]):
    p = len(predictors)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        moments, _ = unpack(pdf, p + 1)
        m = moments[None]
        n = m.n
        cov = m.cov
        mean = m.mean
        C, c, vy = cov[:p, :p], cov[:p, p], cov[p, p]
        kept, beta, inv = linalg.aliased_solve(C, c)
        mx = mean[:p][kept]
        rss = max(0.0, n * (vy - float(c[kept] @ beta))) if kept.any() else max(0.0, n * vy)
        tss = max(0.0, n * vy)
        pk = 1 + int(kept.sum())
        dfree = n - pk
        s2 = rss / dfree if dfree > 0 else float("nan")
        b0 = mean[p] - float(mx @ beta)
        rows = []
        se0 = math.sqrt(s2 * (1.0 / n + float(mx @ inv @ mx) / n)) if dfree > 0 else float("nan")
        rows.append(("intercept", 0, b0, se0))
        diag = np.diag(inv) / n if kept.any() else np.zeros(0)
        k = 0
        for j, name in enumerate(predictors):
            if kept[j]:
                se = math.sqrt(s2 * diag[k]) if dfree > 0 else float("nan")
                rows.append((name, j + 1, float(beta[k]), se))
                k += 1
            else:
                rows.append((name, j + 1, None, None))
        out = []
        for term, idx, est, se in rows:
            se_v = _nan_none(se)
            t = est / se_v if (est is not None and se_v not in (None, 0.0)) else None
            pv = linalg.t_two_sided(t, dfree) if t is not None else None
            out.append((term, idx, est, se_v, t, _nan_none(pv) if pv is not None else None,
                        int(round(n)), pk, rss, tss))
        res = pd.DataFrame(out, columns=["term", "idx", "estimate", "std_error", "t_value", "p_value",
                                         "n", "p", "rss", "tss"])
        for kname in keys:
            res.insert(0, kname, pdf[kname].iloc[0])
        return res[keys + list(res.columns[len(keys):])]

    return solve


def fit_ols(rows: DataFrame, group_cols: list[str], predictors: list[str], label: str = "playoffs") -> DataFrame:
    """Least-squares fits per group: one row per (group, term), intercept first.

    ``rows`` must hold only complete training rows. Aliased predictors have
    NULL estimate and statistics.
    """
    values = [col(x).cast("double") for x in predictors] + [col(label).cast("double")]
    moments = moment_table(rows, group_cols, values)
    schema = (_key_schema(rows, group_cols) + ", " if group_cols else "") + FIT_COLUMNS
    fits = spread_groups(moments, group_cols).groupBy(*group_cols).applyInPandas(_ols_group(group_cols, predictors), schema)
    return nan_columns_to_null(fits)


def coefficient_arrays(fits: DataFrame, group_cols: list[str], name: str = "coef") -> DataFrame:
    """(group..., coef): estimates ordered intercept first, aliased terms as 0."""
    packed = fits.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("idx", F.coalesce("estimate", F.lit(0.0)).alias("e")))).alias("__c"))
    return packed.select(*group_cols, F.transform("__c", lambda s: s["e"]).alias(name))


def linear_score(coef: str, predictors: list[str]):
    """intercept + sum(b_j * x_j); NULL when any predictor or the fit is missing."""
    expr = F.col(coef)[0]
    for j, x in enumerate(predictors):
        expr = expr + F.col(coef)[j + 1] * col(x)
    return expr


def score_linear(rows: DataFrame, fits: DataFrame, group_cols: list[str], predictors: list[str],
                 out: str = "score") -> DataFrame:
    """Attach each group's least-squares prediction to ``rows``."""
    coefs = coefficient_arrays(fits, group_cols, "__coef")
    joined = rows.join(coefs, group_cols, "left")
    return joined.withColumn(out, linear_score("__coef", predictors)).drop("__coef")


def fit_quality(fits: DataFrame, train: DataFrame, group_cols: list[str], predictors: list[str],
                label: str = "playoffs") -> DataFrame:
    """Residual quartiles, sigma, R-squared, adjusted R-squared and F per fit.

    Quartiles interpolate linearly between order statistics.
    """
    scored = score_linear(train, fits, group_cols, predictors, "__fitted")
    resid = scored.select(*group_cols, (col(label).cast("double") - F.col("__fitted")).alias("r"))
    q = resid.groupBy(*group_cols).agg(
        F.percentile("r", F.array(*[F.lit(v) for v in (0.0, 0.25, 0.5, 0.75, 1.0)])).alias("__q"))
    stats = fits.where(F.col("idx") == 0).select(*group_cols, "n", "p", "rss", "tss")
    dfree = F.col("n") - F.col("p")
    r2 = F.when(F.col("tss") > 0, 1 - F.col("rss") / F.col("tss"))
    f_stat = F.when((F.col("p") > 1) & (dfree > 0) & (F.col("rss") > 0),
                    ((F.col("tss") - F.col("rss")) / (F.col("p") - 1)) / (F.col("rss") / dfree))
    out = (stats.join(q, group_cols, "left")
           .select(*group_cols, F.col("n").cast("bigint").alias("n"), dfree.cast("bigint").alias("df_residual"),
                   F.col("__q")[0].alias("resid_min"), F.col("__q")[1].alias("resid_q1"),
                   F.col("__q")[2].alias("resid_median"), F.col("__q")[3].alias("resid_q3"),
                   F.col("__q")[4].alias("resid_max"),
                   F.when(dfree > 0, F.sqrt(F.col("rss") / dfree)).alias("sigma"),
                   r2.alias("r2"),
                   F.when(dfree > 0, 1 - (1 - r2) * (F.col("n") - 1) / dfree).alias("adj_r2"),
                   f_stat.alias("f_stat"), F.col("p").alias("__p"), dfree.alias("__df")))
    return out.withColumn("f_p_value", _f_upper_udf(F.col("f_stat"), F.col("__p") - 1, F.col("__df"))) \
        .drop("__p", "__df")


@F.pandas_udf(T.DoubleType())
def _f_upper_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    vals = [linalg.f_upper(a, b, c) if pd.notna(a) else float("nan") for a, b, c in zip(f, d1, d2)]
    return pd.Series(vals).replace({float("nan"): None}).astype("float64")
