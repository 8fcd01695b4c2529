"""Tool calls of conversations linked with their results, ordered, validated and serialised."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.frames import written

_TYPES = {
    "string": str, "boolean": bool, "object": dict, "array": list, "null": type(None), "integer": int, "number": (int, float),
}
_KEYWORDS = {
    "type", "enum", "const", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf", "minLength", "maxLength",
    "pattern", "required", "properties", "additionalProperties", "minProperties", "maxProperties", "items", "minItems", "maxItems",
    "uniqueItems", "allOf", "anyOf", "oneOf", "not",
}
#: Keywords that describe a value and rule nothing out.
_NOTES = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "format"}
_ID = ["conv_id", "call_id"]
_REFERENCE = r'"\$ref"\s*:\s*"([^"\\]*)"'


def check_schema(schema: dict | bool) -> None:
    """Raises a ValueError for a schema with a keyword or type that problems() does not know."""
    if isinstance(schema, bool):
        return
    unknown = set(schema) - _KEYWORDS - _NOTES
    kinds = schema.get("type", [])
    unknown |= set([kinds] if isinstance(kinds, str) else kinds) - set(_TYPES)
    if unknown or not isinstance(schema.get("items", {}), (dict, bool)):
        raise ValueError(f"schema has unsupported parts: {', '.join(sorted(unknown)) or 'items as a list'}")
    re.compile(schema.get("pattern", ""))
    for inner in (*schema.get("properties", {}).values(), *(x for k in ("anyOf", "oneOf", "allOf") for x in schema.get(k, [])),
                  *(schema[k] for k in ("items", "additionalProperties", "not") if k in schema)):
        check_schema(inner)


def _is(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def _plain(value: object) -> object:
    """Equal for equal JSON values only: 1 is 1.0, but not true."""
    if isinstance(value, dict):
        return "object", frozenset((k, _plain(v)) for k, v in value.items())
    if isinstance(value, list):
        return "array", tuple(_plain(v) for v in value)
    return isinstance(value, bool), value


def _open(value: object) -> bool:
    """Whether a value holds another call's result, so that it is not known yet."""
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return isinstance(value, dict) and set(value) == {"$ref"} or any(_open(v) for v in inner)


def _outside(size: float, schema: dict, least: str, most: str) -> bool:
    return size < schema.get(least, size) or size > schema.get(most, size)


def problems(value: object, schema: dict | bool, path: str = "$") -> list[str]:
    """What keeps a value from matching a JSON schema of the keywords in _KEYWORDS. {"$ref": call_id}
    stands for another call's result and matches anything."""
    if isinstance(value, dict) and set(value) == {"$ref"} or schema is True:
        return []
    if schema is False:
        return [f"{path} is not allowed"]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return [f"{path} is no {' or '.join(kinds)}"]
    found = []
    known_value = not _open(value)
    if known_value and "enum" in schema and _plain(value) not in map(_plain, schema["enum"]):
        found.append(f"{path} is none of the allowed values")
    if known_value and "const" in schema and _plain(value) != _plain(schema["const"]):
        found.append(f"{path} is not the allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if (_outside(value, schema, "minimum", "maximum") or "exclusiveMinimum" in schema and value <= schema["exclusiveMinimum"]
                or "exclusiveMaximum" in schema and value >= schema["exclusiveMaximum"]):
            found.append(f"{path} is out of range")
        if "multipleOf" in schema and Decimal(str(value)) % Decimal(str(schema["multipleOf"])):
            found.append(f"{path} is no multiple of {schema['multipleOf']}")
    if isinstance(value, str):
        if _outside(len(value), schema, "minLength", "maxLength"):
            found.append(f"{path} has a wrong length")
        if "pattern" in schema and not re.search(schema["pattern"], value):
            found.append(f"{path} does not match the pattern")
    if isinstance(value, dict):
        known, other = schema.get("properties", {}), schema.get("additionalProperties", True)
        if _outside(len(value), schema, "minProperties", "maxProperties"):
            found.append(f"{path} has a wrong number of properties")
        found += [f"{path}.{k} is missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known or other is not False:
                found += problems(value[k], known.get(k, other), f"{path}.{k}")
            else:
                found.append(f"{path}.{k} is unknown")
    if isinstance(value, list):
        if _outside(len(value), schema, "minItems", "maxItems"):
            found.append(f"{path} has a wrong number of items")
        if schema.get("uniqueItems") and len({_plain(v) for v in value}) < len(value):
            found.append(f"{path} repeats items")
        found += [x for i, v in enumerate(value) for x in problems(v, schema.get("items", True), f"{path}[{i}]")]
    found += [x for inner in schema.get("allOf", []) for x in problems(value, inner, path)]
    matches = lambda key: sum(not problems(value, inner, path) for inner in schema[key])
    if "anyOf" in schema and not matches("anyOf"):
        found.append(f"{path} matches none of the alternatives")
    if "oneOf" in schema and (n := matches("oneOf")) != 1 and (known_value or not n):
        found.append(f"{path} matches {n} of the alternatives, not one")
    if "not" in schema and known_value and not problems(value, schema["not"], path):
        found.append(f"{path} matches what is excluded")
    return found


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces, and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _serialise(schemas: dict[str, dict]):
    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, lines = [], []
            for row in batch.select(["call_id", "name", "arguments", "result", "n_calls", "circular"]).to_pylist():
                found, line = [], None
                if not row["n_calls"]:
                    found.append("result without a call")
                elif row["name"] not in schemas:
                    found.append("unknown tool")
                if row["circular"]:
                    found.append("circular reference")
                if row["n_calls"]:
                    try:
                        arguments = json.loads(row["arguments"] or "{}")
                        found += problems(arguments, schemas.get(row["name"], {}))
                        line = canonical({"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["result"]})
                    except (ValueError, RecursionError):
                        found.append("arguments are no JSON")
                errors.append(found)
                lines.append(line)
            kept = batch.select(["conv_id", "call_id", "name", "level", "n_calls", "n_results"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(errors, pa.list_(pa.string())), pa.array(lines, pa.string())],
                                             names=[*kept.schema.names, "errors", "json"])
    return serialise


def _levels(calls: DataFrame) -> DataFrame:
    """The level of each call: 0 without references to other calls, else one over the highest of those.

    A call that waits for one call only is at least at its floor, and so many levels over that call. Each
    round lets all who wait for such a call wait for the next one instead, so a chain shortens by half;
    calls that wait for several go on when all but one of these are settled. Calls in a circle, and calls
    that wait for them, have no row.
    """
    n_calls = calls.count()
    wanted = F.array_distinct(F.regexp_extract_all("arguments", F.lit(_REFERENCE)))
    one = F.lit(1).cast("bigint")
    nodes = written(calls.select(
        *_ID, (one - 1).alias("floor"), F.transform(wanted, lambda w: F.struct(w.alias("wanted"), one.alias("over"))).alias("waits"),
        F.lit(False).alias("circular")), "levels")
    before = None
    while True:
        left = nodes.select(F.explode("waits").alias("w")).agg(F.count("*"), F.sum("w.over")).first()
        if not left[0] or left == before:
            break
        before = left
        goal = nodes.select("conv_id", F.col("call_id").alias("wanted"), F.struct(
            F.col("floor"), F.size("waits").alias("n"), F.get("waits", F.lit(0)).alias("next"), F.col("circular")).alias("goal"))
        waiting = nodes.filter(F.size("waits") > 0)
        found = waiting.select(*_ID, "floor", F.inline("waits")).join(goal, ["conv_id", "wanted"], "left")
        moved = F.when(F.col("goal.n") == 1, F.struct(F.col("goal.next.wanted").alias("wanted"), (F.col("over") + F.col("goal.next.over")).alias("over"))) \
            .when(F.col("goal.n") > 1, F.struct("wanted", "over"))
        circle = F.col("goal.circular") | (F.col("moved.wanted") == F.col("call_id")) | (F.col("moved.over") > n_calls)
        steps = found.withColumn("moved", moved).groupBy(*_ID).agg(
            F.greatest(F.max("floor"), F.max(F.col("over") + F.col("goal.floor"))).alias("floor"),
            F.array_sort(F.collect_list("moved")).alias("waits"), F.coalesce(F.max(circle), F.lit(False)).alias("circular"))
        # Of several ways to the same call, the longest counts: the last one in order.
        last = F.filter("waits", lambda w, i: ~F.coalesce(F.get("waits", i + 1)["wanted"] == w["wanted"], F.lit(False)))
        steps = steps.withColumn("waits", F.when(F.col("circular"), F.array().cast(nodes.schema["waits"].dataType)).otherwise(last))
        nodes = written(nodes.filter(F.size("waits") == 0).unionByName(steps), "levels")
    return nodes.filter(~F.col("circular") & (F.size("waits") == 0)).select(*_ID, F.col("floor").cast("int").alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each tool call, and for each result that no call asked for.

    calls has conv_id, call_id, name, arguments (JSON text); results has conv_id, call_id, content.
    Returns conv_id, call_id, name, level, n_calls, n_results, errors, json. Within a conversation,
    calls in order of level come after all calls whose results their arguments refer to, as
    {"$ref": call_id}. errors is empty for a call whose arguments match its tool's schema; json is
    the call with its result in canonical form.

    Rows without conv_id or call_id name nothing to link and are left out. Of repeated calls or
    results, the smallest text counts, and n_calls and n_results tell how many there were. A call
    without a result has null there. Calls that refer to each other in a circle have no level.

    A schema with a keyword that can't be checked raises a ValueError.
    """
    for schema in schemas.values():
        check_schema(schema)
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    asked = written(calls.where(named).groupBy(*_ID).agg(
        F.min(F.struct("arguments", "name")).alias("call"), F.count("*").alias("n_calls")).select(*_ID, "call.*", "n_calls"), "calls")
    given = results.where(named).groupBy(*_ID).agg(F.min("content").alias("result"), F.count("*").alias("n_results"))
    linked = asked.join(_levels(asked), _ID, "left").join(given, _ID, "full").select(
        *_ID, "name", "arguments", "result", "level", F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        (F.col("n_calls").isNotNull() & F.col("level").isNull()).alias("circular"))
    key = calls.schema["conv_id"].dataType.simpleString()
    return linked.mapInArrow(_serialise(schemas), (
        f"conv_id {key}, call_id string, name string, level int, n_calls bigint, n_results bigint, errors array<string>, json string"))
