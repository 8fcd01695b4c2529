"""Which fields landed JSON documents have, and since when: to notice that a source changed its format."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIELDS = "array<struct<path: string, json_type: string>>"
_SCALARS = {str: "string", float: "number", bool: "boolean", type(None): "null"}


def _members(pairs: list[tuple[str, object]]) -> dict[str, object]:
    """An object's members; one that has a key twice can't be told apart by path and counts as invalid."""
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("repeated key")
    return members


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


#: Numbers are only told from other types, so whole ones are read as floats too, which may have any length.
_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_no_number, object_pairs_hook=_members)


def _collect(value: object, path: str, found: set[tuple[str, str]]) -> None:
    kind = type(value)
    if kind is dict:
        found.add((path, "object"))
        for key, member in value.items():
            _collect(member, f"{path}.{key}", found)
    elif kind is list:
        found.add((path, "array"))
        path += "[]"
        kinds = set(map(type, value))
        found.update((path, _SCALARS[k]) for k in kinds if k in _SCALARS)
        if dict in kinds or list in kinds:
            for item in value:
                if type(item) not in _SCALARS:
                    _collect(item, path, found)
    else:
        found.add((path, _SCALARS[kind]))


def _fields(body: str) -> list[tuple[str, str]]:
    """Every path and type in the text of one document."""
    found: set[tuple[str, str]] = set()
    try:
        _collect(_DECODER.decode(body.strip(" \t\n\r\f\v")), "$", found)
    except (ValueError, RecursionError):
        return [("$", "invalid")]
    # Half of a surrogate pair can be written as an escape, but is no character.
    return sorted((path.encode("utf-8", "replace").decode(), kind) for path, kind in found)


def document_fields(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Every path and JSON type that a document holds: docs has seen_at and body.

    Returns path, json_type, n_documents, first_seen, last_seen. '$' is the whole body; '.key' and '[]' lead
    to members and items. A body that is no JSON from start to end has path '$' and type 'invalid'.
    Rows that are equal in `key` are copies and count once; only their fields are shuffled, not their bodies.
    """
    found = docs.filter("body is not null").withColumn("found", F.udf(_fields, _FIELDS, useArrow=True)("body")).drop("body")
    if key is not None:
        found = found.dropDuplicates([key])
    seen = lambda n, first, last: (n.alias("n_documents"), F.min(first).alias("first_seen"), F.max(last).alias("last_seen"))
    # Most documents have the same fields as many others.
    alike = found.groupBy("found").agg(*seen(F.count("*"), "seen_at", "seen_at"))
    return alike.select(F.inline("found"), "n_documents", "first_seen", "last_seen").groupBy("path", "json_type").agg(
        *seen(F.sum("n_documents"), "first_seen", "last_seen"))
