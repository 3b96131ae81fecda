"""Link tool calls to their results and write them as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import saved

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def schema_errors(value, schema: Mapping, path: str = "arguments") -> list[str]:
    """What is wrong with a value under a schema of types, ranges, choices and properties."""
    wanted = schema.get("type")
    if wanted and (not isinstance(value, TYPES[wanted]) or isinstance(value, bool) != (wanted == "boolean")):
        return [f"{path}: not of type {wanted}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not one of the choices")
    number = isinstance(value, (int, float))
    if number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        errors.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in sorted(schema.get("required", ())) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{path}[{i}]")]
    return errors


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and plain non-ASCII letters."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def call_record(call_id, name, arguments, result, schemas: Mapping[str, Mapping]) -> tuple[str, bool]:
    """One linked call as canonical JSON, and whether it is complete and valid."""
    errors, parsed = [], arguments
    if name is None:
        errors.append("no such call")
    elif name not in schemas:
        errors.append("unknown tool")
    else:
        try:
            parsed = json.loads(arguments or "null")
            errors += schema_errors(parsed, schemas[name])
        except ValueError:
            errors.append("arguments: not JSON")
    if result is None:
        errors.append("no result")
    record = {"id": call_id, "name": name, "arguments": parsed, "result": result, "errors": errors}
    return canonical(record), not errors


def call_depths(calls: DataFrame) -> DataFrame:
    """How many calls come before each one, along ``after_id``; null in a cycle.

    Every round doubles the distance that a call looks back, so the rounds
    grow with the logarithm of the longest chain.
    """
    keys = ["conv_id", "call_id"]
    known = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("known"))
    start = calls.select(*keys, F.col("after_id").alias("up")).join(known, ["conv_id", "up"], "left")
    state = start.select(*keys, F.when(F.col("known"), F.col("up")).alias("up"), F.col("known").isNotNull().cast("long").alias("depth"))
    state, reach = saved(state, "call-depths"), 1
    total = state.count()
    while reach <= total and not state.where("up is not null").isEmpty():
        further = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        open_calls = state.where("up is not null").join(further, ["conv_id", "up"])
        state = saved(
            state.where("up is null").unionByName(
                open_calls.select(*keys, F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
            ),
            "call-depths",
        )
        reach *= 2
    return state.select(*keys, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per call: ``conv_id``, ``depth``, ``turn``, ``call_id``, ``record`` and ``valid``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``after_id`` (the call
    whose result it builds on, or null), ``name`` and ``arguments`` (JSON).
    ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``content``.
    Calls and results join on their ids.  Ordering a conversation by
    ``depth``, ``turn`` and ``call_id`` puts every call after those it builds
    on; no conversation is ever gathered in one task.

    Of rows that repeat an id within a conversation, the first by turn counts.
    Calls without a result, results without a call, unknown tools and
    arguments that break their schema stay, with their errors in the record.
    Calls in a cycle have no depth.  Rows without an id are left out; a null
    conversation holds none.
    """
    key = ["conv_id", "call_id"]
    known = " is not null and ".join(key) + " is not null"

    def first(rows: DataFrame, *columns: str) -> DataFrame:
        row = F.struct("turn", *columns)
        return rows.where(known).groupBy(*key).agg(F.min(row).alias("row")).select(*key, "row.*")

    calls = saved(first(calls, "after_id", "name", "arguments"), "tool-calls")
    results = first(results, "content").withColumnRenamed("turn", "result_turn")
    linked = calls.join(results, key, "full").join(call_depths(calls), key, "left")

    @F.pandas_udf("record string, valid boolean")
    def describe(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = [call_record(*(None if pd.isna(v) else v for v in row), schemas) for row in zip(*columns)]
            yield pd.DataFrame(rows, columns=["record", "valid"])

    return linked.select(
        "conv_id",
        "depth",
        F.coalesce("turn", "result_turn").alias("turn"),
        "call_id",
        describe(F.col("call_id"), F.col("name"), F.col("arguments"), F.col("content")).alias("out"),
    ).select("conv_id", "depth", "turn", "call_id", "out.*")
