"""Compare a Spark result with reference SQL run by DuckDB over the same folder."""

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def _numeric(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def rows(pdf: pd.DataFrame, places: int) -> list:
    out = []
    for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
        out.append(tuple(_norm(v, places + 3) for v in rec))

    def key(r):
        # Sort by exact values first, floats rounded coarsely so near-equal rows align.
        return tuple((x is None, round(float(x), max(places - 2, 0)) if _numeric(x) else str(x)) for x in r)
    # Integer columns holding nulls arrive as floats from pandas; compare them as numbers.
    return sorted(out, key=key)


def _close(x, y, places: int) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(float(x), float(y), rel_tol=10.0 ** -(places + 2), abs_tol=10.0 ** -places)
    return x == y


def compare(df, sql: str, folder: str, places: int = 6):
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    got = df.toPandas()
    want = duck(folder).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows(got, places), rows(want, places)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(u, v, places) for u, v in zip(x, y))]
    assert not bad, bad[:5]
