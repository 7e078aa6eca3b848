"""Loading the provider's tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder under the given root. The
column lists below are the typed layouts of the player and team lines, used to
type workbook loads and to check inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAYER_LINE_COLUMNS = [
    ("league_id", T.LongType()), ("season", T.IntegerType()), ("list_rank", T.IntegerType()),
    ("player_id", T.LongType()), ("player_name", T.StringType()), ("team", T.StringType()),
    ("pos", T.StringType()), ("age", T.DoubleType()), ("gp", T.IntegerType()), ("mpg", T.DoubleType()),
    ("usg_pct", T.DoubleType()), ("to_pct", T.DoubleType()), ("fta", T.IntegerType()),
    ("ft_pct", T.DoubleType()), ("fg2a", T.IntegerType()), ("fg2_pct", T.DoubleType()),
    ("fg3a", T.IntegerType()), ("fg3_pct", T.DoubleType()), ("efg_pct", T.DoubleType()),
    ("ts_pct", T.DoubleType()), ("ppg", T.DoubleType()), ("rpg", T.DoubleType()),
    ("trb_pct", T.DoubleType()), ("apg", T.DoubleType()), ("ast_pct", T.DoubleType()),
    ("spg", T.DoubleType()), ("bpg", T.DoubleType()), ("topg", T.DoubleType()),
    ("pts_reb", T.DoubleType()), ("pts_ast", T.DoubleType()), ("pts_reb_ast", T.DoubleType()),
    ("vi", T.DoubleType()), ("ortg", T.DoubleType()), ("drtg", T.DoubleType()),
    ("scraped_at", T.TimestampType()),
]

TEAM_LINE_COLUMNS = [
    ("league_id", T.LongType()), ("season", T.IntegerType()), ("team", T.StringType()),
    ("league_rank", T.IntegerType()), ("conf", T.StringType()), ("division", T.StringType()),
    ("gp", T.IntegerType()), ("ppg", T.DoubleType()), ("oppg", T.DoubleType()), ("pdiff", T.DoubleType()),
    ("pace", T.DoubleType()), ("oeff", T.DoubleType()), ("deff", T.DoubleType()), ("ediff", T.DoubleType()),
    ("sos", T.DoubleType()), ("rsos", T.DoubleType()), ("sar", T.DoubleType()), ("cons", T.DoubleType()),
    ("a4f", T.DoubleType()), ("wins", T.IntegerType()), ("losses", T.IntegerType()),
    ("win_pct", T.DoubleType()), ("ewin_pct", T.DoubleType()), ("pwin_pct", T.DoubleType()),
    ("ach", T.DoubleType()), ("streak", T.StringType()), ("playoffs", T.IntegerType()),
    ("scraped_at", T.TimestampType()),
]

STAGE_REPORT_COLUMNS = [
    ("league_id", T.LongType()), ("SEASON", T.IntegerType()), ("TEAM", T.StringType()),
    ("stage", T.StringType()), ("reported_at", T.TimestampType()),
]


def schema_of(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


PLAYER_LINE_SCHEMA = schema_of(PLAYER_LINE_COLUMNS)
TEAM_LINE_SCHEMA = schema_of(TEAM_LINE_COLUMNS)
STAGE_REPORT_SCHEMA = schema_of(STAGE_REPORT_COLUMNS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """The table's path as a pattern: file streams take a folder by its path but a single file only by a pattern."""
    return f"{root.rstrip('/')}/{name}.{{parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """The provider tables under one folder, loaded lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
