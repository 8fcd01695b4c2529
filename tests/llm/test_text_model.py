"""Perplexities against a plain computation over strings. All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from aerocast.llm import text_quality
from tests.llm.conftest import ODD

END, START = "</s>", "<s>"


def steps(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    pieces = [("" if i else "_") + w[i : i + 3] for w in words for i in range(0, len(w), 3)]
    return list(zip([START, *pieces], [*pieces, END], strict=True)) if pieces else []


def discounts(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    d = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) if n[k - 1] else 0.5 * k for k in (1, 2, 3)]
    return lambda c: d[min(c, 3) - 1]


def plain_perplexities(texts, side):
    """Interpolated modified Kneser-Ney; discounts come from the counts of both halves."""
    pairs = [Counter(s for i, t in texts.items() if side[i] != m for s in steps(t)) for m in (0, 1)]
    kinds = [Counter(w for _, w in p) for p in pairs]
    cut2, cut1 = discounts([c for p in pairs for c in p.values()]), discounts([c for k in kinds for c in k.values()])
    found = {}
    for i, text in texts.items():
        pair, kind = pairs[side[i]], kinds[side[i]]
        after = defaultdict(list)
        for (h, _), c in pair.items():
            after[h].append(c)
        total = sum(kind.values())

        def chance(h, w):
            p = sum(map(cut1, kind.values())) / total / (len(kind) + 1)
            p += (kind[w] - cut1(kind[w])) / total if w in kind else 0
            if h in after:
                p *= sum(map(cut2, after[h])) / sum(after[h])
                p += (pair[h, w] - cut2(pair[h, w])) / sum(after[h]) if (h, w) in pair else 0
            return p

        own = steps(text)
        found[i] = 2 ** (-sum(math.log2(chance(h, w)) for h, w in own) / len(own)) if own else None
    return found


@pytest.mark.parametrize("common", [1 << 20, 50, 1])
def test_perplexity_equals_plain_computation(documents, monkeypatch, common):
    """Whether many, some or no grams are looked up where the texts are read."""
    monkeypatch.setattr(text_quality, "COMMON", common)
    rng = random.Random(5)
    words = ["the", "river", "stones", "übermäßig", "и", "река", "日本語の文章", "runs-under", "a"]
    rows = [*((i, t) for i, t in ODD if i), *((i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(20, 60))]
    docs = documents(rows)
    halves = text_quality.halves(docs)
    side = {r.doc_id: r.side for r in halves.select("doc_id", "side").collect()}
    got = {r.doc_id: r for r in text_quality.perplexities(docs, text_quality.fit(halves)).collect()}
    want = plain_perplexities(dict(rows), side)
    assert {i: r.perplexity for i, r in got.items()} == pytest.approx(want)
    assert got[5].n_words == 2 and got[5].fresh == 1 and got[2].fresh is None


def test_grams_seen_once_are_joined_in_small_corpora_too(documents):
    common = lambda rows: text_quality.fit(text_quality.halves(documents(rows))).grams.groupBy("common").count().collect()
    text = "two plain lines"
    (once,), (twice,) = common([(1, text)]), common([(1, text), (2, text)])
    assert not once.common and twice.common and once["count"] == twice["count"]


def test_repeated_ids_and_missing_trust(spark, documents):
    docs = documents([(1, "one text"), (1, "one text"), (1, None), (2, "x" * 200_000), *ODD])
    nobody = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = text_quality.classify(docs, nobody).collect()
    assert len(got) == 4 + len(ODD) - 1 and all(r.kept for r in got)
