"""Fill-in-the-middle texts against the same cuts made by slicing. All texts are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from aerocast.llm.fill_in_middle import fill_in_middle, restored
from tests.llm.conftest import ODD, prose


def sliced(doc_id, text):
    n = len(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_same_as_slicing(spark, documents):
    pieces = ["a<P", "P>", "$1\\", "\r\n", "́é", "😀", "\0", "<", " ", "<M>", " ", "x" * 999]
    rows = [*ODD, (8, prose(8, 40_000)), (8, "again"), (9, "<P>"), (10, "y" * 1000), (11, "z" * 2000 + "😀")]
    rows += [(i, "".join(pieces[(i * k) % 11 % len(pieces)] for k in range(1, i % 17))) for i in range(100, 400)]
    made = fill_in_middle(documents(rows)).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    want = sorted((i, t or "", *sliced(i, t or "")) for i, t in rows if i is not None)
    assert sorted((r.doc_id, r.text, r.n, r.form, r.prefix_units, r.middle_units, r.output) for r in made) == want
    assert all(r.again == r.text for r in made)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_other_units_and_markers(spark, documents):
    words = r"(?:\s*\S+|\s+\z)"
    rows = [(i, prose(i, i) + " " * (i % 3)) for i in range(1, 60)]
    made = fill_in_middle(documents(rows), 7, words, ("$pre ", "[suf]", "\\mid ")).collect()
    for r in made:
        assert r.n == len(r.text.split()) + (r.text[-1] == " ")
        if r.form == "psm":
            before, rest = r.output.removeprefix("$pre ").split("[suf]")
            after, middle = rest.split("\\mid ")
            assert (before + middle + after, len(before.split())) == (r.text, r.prefix_units - (before[-1:] == " "))
    with pytest.raises(ValueError):
        fill_in_middle(documents(rows), markers=("<a", "a>", "b"))


def test_no_documents(documents):
    assert fill_in_middle(documents([])).collect() == []
