"""Fields of landed documents against a walk over the parsed JSON. All documents are made up."""

import json
from collections import defaultdict

from aerocast.sources.drift import document_fields
from tests.landing_rows import T0
from tests.test_upkeep import same_rows

BODIES = ['[{"value": 1.50, "Value ": null}, {"value": "n/a"}, [true, [2]]]', '{"a.b": {"c": [{"d": {}}, []]}, "é\\"": false}', ' "text" ', "5", "null", "[]",
          '[{"value": 1}', '{"a": 1} x', "", "{'a': 1}", None]


def walk(value, path="$"):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    for k, v in value.items() if isinstance(value, dict) else ((None, v) for v in value) if isinstance(value, list) else ():
        yield from walk(v, f"{path}[]" if k is None else f"{path}.{k}")


def test_fields(spark):
    want = defaultdict(int)
    for body in BODIES[:-1]:
        try:
            fields = set(walk(json.loads(body)))
        except ValueError:
            fields = {("$", "invalid")}
        for field in fields:
            want[field] += 1
    docs = spark.createDataFrame([(T0, b) for b in BODIES], "seen_at timestamp, body string")
    assert same_rows(document_fields(docs).collect(), [(*field, n, T0, T0) for field, n in want.items()])


def test_copies_and_deep_documents(spark):
    """Copies count once, before their bodies are shuffled; a document may be nested to any depth."""
    deep = "[" * 12 + "1" + "]" * 12
    docs = spark.createDataFrame([(1, T0, deep), (1, T0, deep), (2, T0, '{"a": 1, "a": "b"}')], "id bigint, seen_at timestamp, body string")
    found = document_fields(docs, "id")
    want = [("$" + "[]" * i, "array" if i < 12 else "number", 1, T0, T0) for i in range(13)]
    assert same_rows(found.collect(), [*want, ("$", "invalid", 1, T0, T0)])
