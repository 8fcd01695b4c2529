"""Joins with frequent keys, and groups of linked ids, against plain computations."""

import random
from collections import Counter

import pytest

from aerocast.llm import frames


@pytest.mark.parametrize("hot_keys", [1, 8, 1000])
def test_frequent_keys(spark, monkeypatch, hot_keys):
    """Whether no key, one key or every key counts as frequent."""
    monkeypatch.setattr(frames, "HOT_KEYS", hot_keys)
    rows = [(i, 7 if i % 3 else i % 40, i % 2) for i in range(300)] + [(1000, None, 1)]
    counts = Counter((side, key) for _, key, side in rows)
    values = [(side, key, n, 10 * key) for (side, key), n in counts.items() if key is not None and n > 2]
    known = {(side, key): value for side, key, _, value in values}
    got = frames.join_values(
        spark.createDataFrame(rows, "id bigint, key bigint, side int"), spark.createDataFrame(values, "side int, key bigint, n bigint, value bigint"),
        ["side", "key"], len(rows))
    assert got.columns == ["id", "key", "side", "value"]
    assert sorted(map(tuple, got.collect())) == sorted((*r, known[r[2], r[1]]) for r in rows if (r[2], r[1]) in known)


@pytest.mark.parametrize("hot_keys", [5, 1000])
def test_components(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(frames, "HOT_KEYS", hot_keys)
    rng = random.Random(3)
    links = [(50, i) for i in range(51, 120)] + [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(70)] + [(i, i + 1) for i in range(-9, 9)]
    group = {i: i for link in links for i in link if link[0] != link[1]}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    got = frames.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == sorted(group.items())
