"""Catalogue documents of every shape as flat records. All documents are made up."""

import json

from aerocast.sources.flatten import flatten_documents
from tests.landing_rows import SCHEMAS, T0

SPACED = """ {"kind": "list", "rows": [
  {"id": 7, "place": {"at": [24.70, 59.4, 1e1], "kind": "Point", "more": {"deep": true}}, "note": "<p>a\\n \\"b\\" {x} [y</p> "},
  {"id": 8, "place": {"at": [ ]}, "note": "", "gone": null}], "other": [{"id": 9}]}"""


def flat(spark, *bodies):
    docs = spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies, 1)], SCHEMAS["station_docs"])
    return flatten_documents(docs).orderBy("doc_id", "position")


def test_first_list_of_an_object(spark):
    got = flat(spark, SPACED)
    assert got.columns == ["doc_id", "position", "id", "place_at", "place_kind", "place_more_deep", "note", "gone"]
    assert [tuple(r) for r in got.collect()] == [
        (1, 0, "7", "[24.70,59.4,1e1]", "Point", "true", '<p>a\n "b" {x} [y</p> ', None),
        (1, 1, "8", "[]", None, None, "", None)]


def test_other_shapes(spark):
    got = flat(spark, '[{"a": 1.50}, {"b": "x, y"}]', '{"a": {"c": -0}}', "5", '"text"', "no JSON", None, "[]", '[{"a": 1}, {"b"')
    assert [tuple(r) for r in got.collect()] == [(1, 0, "1.50", None, None), (1, 1, None, "x, y", None), (2, 0, None, None, "-0")]


def test_long_documents(spark):
    rows = [{"id": i, "text": "é\\ \"" * 50, "list": list(range(20))} for i in range(5000)]
    got = flat(spark, json.dumps({"rows": rows})).collect()
    assert len(got) == 5000
    assert all((int(r.id), r.text, json.loads(r.list)) == tuple(x.values()) for r, x in zip(got, rows, strict=True))
