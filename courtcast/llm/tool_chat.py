"""Linking tool calls in chats to their results, as canonical JSON in a valid order."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.session import cut_lineage

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical_json(value: object) -> str:
    """JSON with sorted keys, no spaces and unescaped letters."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def schema_problems(value: object, schema: dict, place: str = "") -> list[str]:
    """What in ``value`` breaks a JSON schema, by its type, enum, required, properties, additionalProperties and items."""
    kind = schema.get("type")
    kinds = [kind] if isinstance(kind, str) else kind or []
    fits = [k for k in kinds if isinstance(value, _TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number"))]
    if kinds and not fits:
        return [f"{place or '.'}: not of type {' or '.join(kinds)}"]
    found = [f"{place or '.'}: not one of the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{place}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                found += schema_problems(value[name], known[name], f"{place}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{place}.{name}: not allowed")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            found += schema_problems(item, schema["items"], f"{place}[{i}]")
    return found


@F.pandas_udf(T.StructType([T.StructField("problems", T.ArrayType(T.StringType())), T.StructField("exchange", T.StringType())]))
def _serialise(call_id: pd.Series, name: pd.Series, arguments: pd.Series, schema: pd.Series, result: pd.Series) -> pd.DataFrame:
    rows = []
    for own, tool, given, wanted, answer in zip(call_id, name, arguments, schema, result):
        problems: list[str] = []
        try:
            value = json.loads(given or "")
        except ValueError:
            value, problems = given, ["arguments: not JSON"]
        if wanted is None:
            problems = [*problems, "name: unknown tool"]
        elif not problems:
            problems = schema_problems(value, json.loads(wanted))
        rows.append((problems, canonical_json({"arguments": value, "id": own, "name": tool, "result": answer})))
    return pd.DataFrame(rows, columns=["problems", "exchange"])


@F.pandas_udf(T.StringType())
def _message(role: pd.Series, content: pd.Series) -> pd.Series:
    return pd.Series([canonical_json({"content": c, "role": r}) for r, c in zip(role, content)], dtype=object)


def call_depths(calls: DataFrame, keys: list[str]) -> DataFrame:
    """How many calls each call builds on, by following ``after`` in doubling steps; null where that leads in a circle.

    ``after`` names a call of the same chat, or none if it is null or unknown.
    ``place`` is the latest turn of a call and those it builds on, null in a circle too.
    """
    links = calls.select(*keys, "after", "turn")
    known = links.select(*[F.col(k).alias(f"_{k}") for k in keys])
    chat, call = keys
    same = (F.col(chat) == F.col(f"_{chat}")) & (F.col("after") == F.col(f"_{call}"))
    state = cut_lineage(links.join(known, same, "left").select(
        *keys, F.col(f"_{call}").alias("after"), F.col(f"_{call}").isNotNull().cast("long").alias("depth"), F.col("turn").alias("place")))
    limit = state.count()
    reach = 1
    while reach <= limit and not state.where("after is not null").isEmpty():
        onward = state.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("after").alias("_after"), F.col("depth").alias("_depth"),
                              F.col("place").alias("_place"))
        state = cut_lineage(state.join(onward, same, "left").select(
            *keys, F.col("_after").alias("after"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.greatest("place", "_place").alias("place")))
        reach *= 2
    ends = F.col("after").isNull()
    return state.select(*keys, F.when(ends, F.col("depth")).alias("depth"), F.when(ends, F.col("place")).alias("place"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call with its result, its place in the order of calls and its faults.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments``
    (JSON) and ``after`` (a call whose result it builds on, or null);
    ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``;
    ``schemas`` has ``name`` and ``parameters`` (a JSON schema), once per tool.

    Sorted by ``depth`` and ``turn``, a chat's calls follow all calls that they
    build on; so they do by ``place``, ``depth`` and ``turn``, where each stands
    at its own turn unless it builds on a later one. ``exchange`` is the call with its result (null if there is none)
    as canonical JSON, ``problems`` lists what is wrong with the arguments. Of
    calls or results that repeat an id in a chat, the earliest counts. Calls
    without a chat or an id are left out.
    """
    keys = ["conv_id", "call_id"]

    def earliest(rows: DataFrame, *columns: str) -> DataFrame:
        first = F.min(F.struct("turn", *columns)).alias("_r")
        return rows.dropna(subset=keys).groupBy(*keys).agg(first).select(*keys, "_r.*")

    calls = cut_lineage(earliest(calls, "name", "arguments", "after"))
    answers = earliest(results, "content").select(*keys, F.col("content").alias("result"), F.lit(True).alias("answered"))
    linked = (calls.join(answers, keys, "left").join(call_depths(calls, keys), keys)
              .join(schemas.select("name", "parameters"), "name", "left"))
    return linked.withColumn("_s", _serialise("call_id", "name", "arguments", "parameters", "result")).select(
        *keys, F.coalesce("place", "turn").alias("place"), "depth", "turn",
        F.coalesce("answered", F.lit(False)).alias("answered"), "_s.problems", "_s.exchange")


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Whole chats as canonical JSON: one row per message and per linked tool call.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; the rest is
    as in ``link_tool_calls``, whose columns are returned, with the JSON of
    calls and messages in ``entry``. Sorted by ``place``, ``depth`` and ``turn``
    (nulls first), a chat reads in order, and a message comes before the calls
    of its turn. Messages have no ``call_id``, ``depth``, ``answered`` or ``problems``.
    """
    said = messages.select("conv_id", F.col("turn").alias("place"), "turn", _message("role", "text").alias("entry"))
    linked = link_tool_calls(calls, results, schemas).withColumnRenamed("exchange", "entry")
    return linked.unionByName(said, allowMissingColumns=True)
