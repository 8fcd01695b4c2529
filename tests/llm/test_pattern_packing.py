"""Packing of whole documents against the tokenizer and a plain best-fit packing. All texts are made up."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerocast.llm.pattern_packing import fit_repeats, pack_lengths, pack_whole
from tests.llm.conftest import ODD, prose
from tests.llm.test_tokens import ids_of


def best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        room = min(fitting, default=capacity)
        if fitting:
            rooms.remove(room)
        rooms.append(room - n)
    return len(rooms)


@pytest.mark.parametrize(("low", "high", "n"), [(1, 101, 3000), (60, 61, 500), (30, 50, 2000), (1, 4, 5000), (100, 101, 7), (1, 2, 1), (40, 90, 1500)])
def test_few_sequences(low, high, n):
    lengths = np.random.default_rng(low).integers(low, high, n)
    counts = np.bincount(lengths, minlength=101)
    packed, total = np.zeros(101, dtype=int), 0
    for repeats, contents in pack_lengths(counts, 100):
        assert repeats > 0 and sum(size * times for size, times in contents) <= 100
        for size, times in contents:
            packed[size] += repeats * times
        total += repeats
    assert packed.tolist() == counts.tolist()
    assert total <= 1.005 * best_fit(lengths.tolist(), 100) + 1


def test_fit_finds_the_repeats():
    patterns = np.array([[70, 30, 0], [60, 40, 0], [40, 30, 30]])
    counts = np.zeros(101)
    for pattern, repeats in zip(patterns, (500, 20, 90), strict=True):
        np.add.at(counts, pattern, repeats)
    assert np.allclose(fit_repeats(patterns, counts, 5000), [500, 20, 90], atol=0.5)


def test_whole_documents(spark, documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*ODD, *[(i, prose(i, i % 97)) for i in range(30, 400)], (400, prose(400, 3000)), (401, prose(401, 3000)), *[(5, "word")] * 40]
    want = {i: ids_of(tokenizer, t) + b"\2\0\0\0" for i, t in rows if i is not None}
    copies = {i: sum(r[0] == i for r in rows) for i in want}
    pieces = pack_whole(documents(rows), path, 2, 200).collect()
    held = {}
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(want[p.doc_id][4 * p.start : 4 * (p.start + p.length)])
        held.setdefault(p.doc_id, []).append((p.piece, p.start, p.length))
    for doc, ids in want.items():
        n = len(ids) // 4
        stops = [*range((n - 1) % 200 + 1, n + 1, 200)]
        cuts = [(k, a, b - a) for k, (a, b) in enumerate(zip([0, *stops], stops, strict=False))]
        assert sorted(held[doc]) == sorted(cuts * copies[doc])
    fill = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
    assert max(fill.values()) == 200
    assert len(fill) <= 1.01 * best_fit([p.length for p in pieces], 200) + 1


def test_no_documents(documents, tokenizers_dir):
    assert pack_whole(documents([]), os.path.join(tokenizers_dir, "byte_bpe_50k.json"), 2).collect() == []
