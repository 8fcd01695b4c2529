"""Quality rules, the text model, archives and tool calls. All rows are made up for the tests."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerocast.llm.host_rules import judge
from aerocast.llm.text_quality import classify
from aerocast.llm.tool_calls import check_schema, link_tool_calls, problems
from aerocast.llm.web_archive import read_archives, write_archives
from tests.llm.conftest import ODD, prose


def test_host_rules(documents):
    loop = " ".join(f"r{k % 8}" for k in range(40))
    usual = [(i, prose(i, 40)) for i in range(200, 260)]
    good = documents([*usual, *ODD, (20, prose(1, 30)), (21, f"{prose(2, 25)}\nline #1\nline #1\n"), (22, loop)])
    bad = documents([(i, "short") for i in range(100, 160)] + [(160, prose(3, 50))], source="junk")
    got = {r.doc_id: r for r in judge(good.union(bad)).collect()}
    assert (got[20].kept, got[21].kept, got[22].kept, got[1].kept) == (True, True, False, False)
    assert (got[21].n_dup_lines, got[21].n_symbols, got[22].n_repeat_words, got[7].n_words) == (1, 2, 40, 3)
    assert not got[160].base_failed and not got[160].kept  # falls with its host


def test_text_model_tells_junk_from_prose(spark, documents):
    rng = np.random.default_rng(3)
    words = ["the", "river", "runs", "under", "old", "stones", "and", "light", "falls", "on", "water"]
    rows = [(i, " ".join(rng.choice(words, 60))) for i in range(200)]
    junk = [(i, " ".join(rng.choice(["#$%", "XQZ", "|&*", "9k7"], 60))) for i in range(300, 320)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r.kept for r in classify(documents([*rows, *junk, (900, None)]), labels).collect()}
    assert all(got[i] for i in range(1, 200, 2)) and not any(got[i] for i in range(300, 320)) and got[900]


def test_text_model_rejects_loops_of_known_words(spark, documents):
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("sto", "ri", "wa", "lea", "mo") for b in ("ne", "ver", "ter", "ves", "on", "rning")]
    rows = [(i, " ".join(rng.choice(words, 80))) for i in range(200)]
    loops = [(300, "river " * 80), (301, "stone moon " * 40), (302, "leaves water stone\n" * 27)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r.kept for r in classify(documents([*rows, *loops]), labels).collect()}
    assert all(got[i] for i in range(200)) and not any(got[i] for i, _ in loops)


def test_text_model_judges_texts_without_known_language(spark, documents):
    rng = np.random.default_rng(5)
    words = ["the", "river", "runs", "under", "old", "stones", "and", "light", "falls", "on", "water"]
    rows = documents([(i, " ".join(rng.choice(words, 60))) for i in range(120)] + [(i, "#$% XQZ |&* 9k7 " * 15) for i in range(300, 303)])
    lang = F.when(F.col("doc_id") % 3 == 0, "en").when(F.col("doc_id") % 3 == 1, "xx")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(120) if i % 3 != 1], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r.kept for r in classify(rows.withColumn("lang", lang), labels).collect()}
    assert all(got[i] for i in range(120)) and not any(got[i] for i in range(300, 303))


def test_archives_round_trip_in_small_ranges(spark, scratch):
    rows = [(i, f"http://h/{i}", f"{i}" * 900) for i in range(30)] + [(50, None, "s" * 1500), (51, "u", "s" * 1500), (52, "u", None), (53, "u", "")]
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2), f"{scratch}/warc")
    for size in (700, 1 << 20):
        got = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc", size).collect()}
        assert len(got) == len(rows)
        assert all(bytes(got[i].payload).decode() == (html or "") for i, _, html in rows if i != 50)
        assert (got[50].record_type, got[50].refers_to, got[50].payload_bytes, got[50].payload) == ("revisit", 51, 1500, None)


def test_large_archives_are_read_by_range(spark, scratch):
    write_archives(spark.createDataFrame([(i, "u", f"{i}" * 900) for i in range(40)], "page_id bigint, url string, html string").coalesce(1), f"{scratch}/warc")
    limit = "spark.sql.sources.binaryFile.maxLength"  # stands in for files too large to load whole
    spark.conf.set(limit, 1000)
    try:
        assert read_archives(spark, f"{scratch}/warc", 700).count() == 40
    finally:
        spark.conf.unset(limit)


def test_schema_keywords():
    cases = [
        ({"type": ["string", "null"]}, [None, "a"], [1]), ({"const": 1}, [1, 1.0], [True, 2]), ({"pattern": "^a"}, ["ab"], ["ba"]),
        ({"minLength": 2, "maxLength": 3}, ["ab"], ["a", "abcd"]), ({"maxItems": 1}, [[1]], [[1, 2]]), ({"uniqueItems": True}, [[1, True]], [[1, 1.0]]),
        ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, ["a", 4], [2]), ({"oneOf": [{"minimum": 1}, {"minimum": 3}]}, [2], [0, 4]),
        ({"not": {"type": "null"}}, [1, {"$ref": "c"}], [None]), ({"exclusiveMinimum": 0, "multipleOf": 0.1}, [0.3], [0, 0.25]),
        ({"additionalProperties": {"type": "integer"}}, [{"a": 1}], [{"a": "1"}]), ({"type": "integer"}, [1, 1.0], [True, 1.5]),
    ]
    for schema, good, bad in cases:
        check_schema(schema)
        assert not any(problems(v, schema) for v in good) and all(problems(v, schema) for v in bad), schema
    for schema in ({"contains": {}}, {"properties": {"a": {"if": {}}}}, {"type": "text"}):
        with pytest.raises(ValueError, match="unsupported"):
            link_tool_calls(None, None, {"tool": schema})


def test_tool_calls(spark):
    ref = lambda c: json.dumps({"q": {"$ref": c}})
    calls = spark.createDataFrame([
        (1, "a", "find", '{"q": "é",  "n": 2}'), (1, "b", "find", ref("a")), (1, "c", "find", ref("b")), (1, "d", "find", '{"n": "2"}'),
        (1, "e", "find", ref("f")), (1, "f", "find", ref("e")), (1, "g", "none", "{bad"), (2, "a", "find", None), (None, "a", "find", "{}"),
    ], "conv_id bigint, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "found"), (1, "z", "lost")], "conv_id bigint, call_id string, content string")
    schema = {"find": {"type": "object", "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}}}
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schema).collect()}
    assert [got[1, c].level for c in "abcdefgz"] == [0, 1, 2, 0, None, None, 0, None]
    assert got[1, "a"].json == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":"found"}'
    assert got[1, "d"].errors == ["$.n is no integer"] and got[1, "e"].errors == ["circular reference"]
    assert got[1, "g"].errors == ["unknown tool", "arguments are no JSON"] and got[1, "z"].errors == ["result without a call"]
    assert len(got) == 9
