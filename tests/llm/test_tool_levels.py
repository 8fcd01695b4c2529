"""Order of tool calls against a walk over every reference. All calls are made up."""

import json
import random

from aerocast.llm.tool_calls import link_tool_calls


def walked(calls):
    """Level of each call, settling one after the other; those in or behind a circle have none."""
    wants = {c: [w for w in refs if (c[0], w) in calls] for c, refs in calls.items()}
    levels, left = {}, set(calls)
    while True:
        ready = [c for c in left if all((c[0], w) in levels for w in wants[c])]
        if not ready:
            return levels
        for c in ready:
            levels[c] = max((levels[c[0], w] + 1 for w in wants[c]), default=0)
        left -= set(ready)


def linked(spark, calls):
    rows = [(conv, call, "note", json.dumps({"after": [{"$ref": w} for w in refs]})) for (conv, call), refs in calls.items()]
    asked = spark.createDataFrame(rows, "conv_id bigint, call_id string, name string, arguments string").repartition(4)
    return link_tool_calls(asked, asked.selectExpr("conv_id", "call_id", "'ok' as content"), {"note": {}}).collect()


def test_levels_of_any_references(spark):
    rng = random.Random(2)
    calls = {}
    for conv in range(60):
        n = rng.randint(1, 14)
        for i in range(n):
            top = n + 1 if conv % 4 == 0 else i  # every fourth conversation may go in circles
            calls[conv, f"c{i}"] = [f"c{rng.randrange(top)}" for _ in range(rng.choice([0, 1, 1, 2, 3])) if top]
    calls |= {(100, f"c{i}"): [f"c{(i + 1) % 7}"] for i in range(7)} | {(100, "behind"): ["c3"], (100, "self"): ["self"]}
    calls |= {(101, f"c{i}"): [f"c{(i + k) % 5}" for k in (1, 2)] for i in range(5)}
    want = walked(calls)
    got = linked(spark, calls)
    assert len(got) == len(calls)
    for r in got:
        assert r.level == want.get((r.conv_id, r.call_id)), (r, calls[r.conv_id, r.call_id])
        assert ("circular reference" in r.errors) == (r.level is None)


def test_long_chain_in_one_conversation(spark):
    n = 5000
    calls = {(1, f"c{i}"): [f"c{i - 1}"] if i else [] for i in range(n)}
    assert sorted(r.level for r in linked(spark, calls)) == list(range(n))
