"""Session settings the jobs rely on, and the shared folder for durable state."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job expects: UTC timestamps, adaptive execution with skew
# splitting, and Arrow for the few pandas steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "courtcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library defaults and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and durable job state.

    It is read from ``spark.checkpoint.dir``; a job that needs durable state
    fails loudly when the cluster does not name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; durable job state needs a shared folder")
    return path.rstrip("/")


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed because the table has no files yet, and not for another reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def cut_lineage(df):
    """Materialise ``df`` to the shared checkpoint folder and return the re-read frame.

    Iterative jobs call this once per round so that a lost executor recomputes
    from the last round, not from the start, and plans do not grow without end.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/courtcast-checkpoints")
    return df.checkpoint(eager=True)


def spread_groups(df, group_cols):
    """Hash-partition ``df`` by its group keys into the configured shuffle partition count.

    Grouped pandas solvers take small inputs (fixed-size moments per group), so
    adaptive execution would coalesce them into one task and solve every group
    in one Python worker; an explicit partition count keeps groups spread
    across tasks, and the following groupBy reuses this partitioning.
    """
    spark = df.sparkSession
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = spark.sparkContext.defaultParallelism
    return df.repartition(max(n, 1), *group_cols)
