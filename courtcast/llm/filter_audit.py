"""How quality filters act on each other: what every order of them keeps, removes and loses.

Documents are reduced to counts per part and combination of failed filters, a
table of 2 x 2 x ... cells for each part. What a filter does at any place in
any order is a contraction of that table: along each filter's axis it takes
the documents that pass, those that fail, or all.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.session import cut_lineage

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on one text, each true where the text fails; null reads as empty.

    A: fewer than 200 words; B: under half of the words are distinct; C: more
    than 3 % of the characters are capitals A to Z; D: holds one of ``#$%&*|``.
    Words lie between ASCII white space and differ by case.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def _cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("good"),
                                              F.count_if("toxic").alias("toxic"))


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """Documents per ``part`` and bits ``failed`` (bit i: filter i of ABCDE): ``n``, and how many are ``good`` or ``toxic``.

    A document fails E when a smaller id has the same text anywhere in the
    table. All copies of a text fail the same other filters, so the documents
    that pass E are counted as one row per text, chosen by an aggregation that
    combines map-side; no group of copies is ever gathered. Null ids come after
    all others; of rows that repeat an id and its text, one passes.
    """
    bits = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col(text_col)).values()))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                          F.max(F.col("toxic") == 1).alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                        bits.alias("failed"), F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest"))
    rows = cut_lineage(texts.join(known, "id", "left"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "part", "failed", "good", "toxic")).alias("first")
    passing = _cells(rows.groupBy("digest").agg(first).select("first.*"))
    repeated = _cells(rows).unionByName(passing.select("part", "failed", *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")]))
    repeated = repeated.select("part", (F.col("failed") + 16).alias("failed"), "n", "good", "toxic")
    return passing.unionByName(repeated).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def contract(cells: np.ndarray, choices: list[list[tuple[int, int]]]) -> np.ndarray:
    """Sums of ``cells`` (measures first, then one axis of pass and fail per filter), one row per list of choices."""
    operands = [cells, list(range(cells.ndim))]
    for axis in range(1, cells.ndim):
        operands += [np.array([c[axis - 1] for c in choices], np.int64), [cells.ndim, axis]]
    return np.einsum(*operands, [cells.ndim, 0])


def audit_orders(cells: np.ndarray, names: str) -> pd.DataFrame:
    """Every order of the filters and each step in it, with the counts of ``MEASURES``.

    ``cells`` holds all, good and toxic documents by which filters they pass.
    """
    steps, before, here, alone, failing = [], [], [], [], []
    for order in permutations(range(len(names))):
        for k, own in enumerate(order):
            earlier = order[:k]
            steps.append(("".join(names[i] for i in order), k + 1, own))
            before.append([PASS if i in earlier or i == own else ALL for i in range(len(names))])
            here.append([PASS if i in earlier else FAIL if i == own else ALL for i in range(len(names))])
            alone.append([FAIL if i == own else PASS for i in range(len(names))])
            failing.append([FAIL if i == own else ALL for i in range(len(names))])
    out = pd.DataFrame(steps, columns=["filter_order", "step", "filter"])
    removed = contract(cells, here)
    out["kept"], out["removed"] = contract(cells, before)[:, 0], removed[:, 0]
    out["redundant"] = contract(cells, failing)[:, 0] - removed[:, 0]
    out["unique_fails"] = contract(cells, alone)[:, 0]
    out["good_lost"], out["toxic_lost"] = removed[:, 1], removed[:, 2]
    out["shapley"] = out.groupby("filter").removed.transform("sum")
    return out.drop(columns="filter")


def audit_filters(counts: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, zeros included, from ``failure_counts``.

    ``kept``: documents left after this step; ``removed``: those it takes;
    ``redundant``: those that fail its filter but went earlier;
    ``unique_fails``: those that fail no other filter; ``good_lost`` and
    ``toxic_lost``: of those removed; ``shapley``: what its filter removes,
    summed over all orders. No documents, no rows.
    """
    axes = len(names)

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((3, 1 << axes), np.int64)
        cells[:, part.failed] = part[["n", "good", "toxic"]].to_numpy(np.int64).T
        # The lowest bit is the first filter, so the axes come out in reverse.
        table = cells.reshape(3, *[2] * axes).transpose(0, *range(axes, 0, -1))
        out = audit_orders(table, names)
        out.insert(0, "part", part.part.iloc[0])
        return out

    return counts.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES))
