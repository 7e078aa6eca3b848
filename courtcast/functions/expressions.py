"""Column expressions shared by the jobs. All are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for trimming codes and stage names: Java's \s plus every Unicode
# separator, which covers the non-breaking space.
_SPACE = r"[\s\p{Z}]"

# Outcome tiers by finish in a league season, best first: (tier, teams).
# Tier 6 champion, 5 runner-up, 4 conference final, 3 conference semi-final,
# 2 first round, 1 play-in only; every later finish is tier 0.
TIER_QUOTAS = [(6, 1), (5, 1), (4, 2), (3, 4), (2, 8), (1, 4)]
DEFAULT_TIER = 0


def col(name: str) -> Column:
    """Reference a column by its exact name, even with dots or symbols in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that comparisons, sorts and means treat it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def trim_space(c: Column) -> Column:
    """Trim leading and trailing white space, including non-breaking spaces."""
    return F.regexp_replace(c, rf"^{_SPACE}+|{_SPACE}+$", "")


def conform_code(c: Column) -> Column:
    """A team code with surrounding space removed, in upper case."""
    return F.upper(trim_space(c))


def normalize_stage(c: Column) -> Column:
    """A stage name with every run of white space made one space, trimmed, lower case."""
    return F.lower(trim_space(F.regexp_replace(c, rf"{_SPACE}+", " ")))


def quota_tier(rank: Column, quotas=TIER_QUOTAS, default: int = DEFAULT_TIER) -> Column:
    """Tier of a 1-based finish: the first quota block the rank falls into."""
    expr = None
    upper = 0
    for tier, size in quotas:
        upper += size
        cond = rank <= F.lit(upper)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return F.when(rank.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(default))).cast("int")


def unit_hash(*cols: Column, seed: int) -> Column:
    """A number in [0, 1) drawn from a seed and the given key columns.

    It depends only on the values, never on row order or partitioning.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
