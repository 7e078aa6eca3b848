"""Persistent tables whose partitions change as a whole and never in place.

A change first writes the rows of all its partitions to a folder of its own,
beside those that readers see, and then one small file that says which
partitions it replaces. Until that file stands the change does not exist, so a
job that stops anywhere loses nothing and can simply run again. The number of
files depends on the amount of rows, not on the number of partitions. Old rows
stay on disk; each table takes one writer at a time. Partition columns must not
be null.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.session import nothing_stored

CHANGE = "__change"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None


def read_current(spark: SparkSession, path: str, touched: DataFrame | None = None) -> DataFrame | None:
    """The table as its last complete change left it, or None before the first row; with ``touched``, only the partitions it names."""
    changes, rows = _read(spark, f"{path}/changes"), _read(spark, f"{path}/rows")
    if changes is None or rows is None:
        return None
    names = [c for c in changes.columns if c != CHANGE]
    latest = changes.groupBy(*names).agg(F.max(CHANGE).alias(CHANGE))
    if touched is not None:
        latest = latest.join(touched, names, "left_semi")
    # The files of other changes hold nothing that is wanted, so they are not opened.
    used = [r[0] for r in latest.select(CHANGE).distinct().collect()]
    return rows.where(F.col(CHANGE).isin(used)).join(latest, [*names, CHANGE]).drop(CHANGE)


def replace_partitions(rows: DataFrame, path: str, part_cols: list[str], touched: DataFrame | None = None) -> None:
    """Replace the partitions that ``rows`` or ``touched`` name by ``rows``; a partition touched without rows becomes empty."""
    spark = rows.sparkSession
    changes = _read(spark, f"{path}/changes")
    number = 0 if changes is None else int(changes.agg(F.max(CHANGE)).first()[0].split("-")[0]) + 1
    # The random part keeps apart what an earlier run of this change may have left unfinished.
    change = f"{number:012d}-{uuid.uuid4().hex}"
    written = f"{path}/rows/{CHANGE}={change}"
    rows.write.parquet(written)
    named = (spark.read.schema(rows.schema).parquet(written) if touched is None else touched).select(*part_cols).distinct()
    named.withColumn(CHANGE, F.lit(change)).coalesce(1).write.mode("append").parquet(f"{path}/changes")


def merge_rows(fresh: DataFrame, path: str, part_cols: list[str], best: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``fresh`` with the stored rows of the partitions it touches; ``best`` keeps one row per key of both together."""
    stored = read_current(fresh.sparkSession, path, fresh.select(*part_cols).distinct())
    replace_partitions(fresh if stored is None else best(fresh.unionByName(stored)), path, part_cols)
