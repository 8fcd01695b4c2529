"""Token alignment against a pair-by-pair count over whole texts. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from aerocast.llm import token_alignment
from aerocast.llm.token_alignment import align_tokens, common_ends
from tests.llm.conftest import ODD, prose

PIECES = [*"ab'sTZ  \n\t\x1c\x85\xa0́é1!<|>ñ_-=▁", "<|endoftext|>", "<s>", "<0x41>", "\r\n", " word", "ß", "\0", "가", "😀", "  "]


def token_ends(parts):
    return np.cumsum([len(p) for p in parts]).tolist()


def brute_force(rows, folder):
    """Every link of every document, found by comparing byte ranges of groups."""
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found = []
    for doc, text in rows:
        text = text or ""
        a = a_model.encode(" " + text, add_special_tokens=False).ids
        b = b_model.encode(text)
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            found.append((doc, []))
            continue
        # One character of a byte-level token stands for one byte.
        ends_a, ends_b = token_ends([a_model.id_to_token(i) for i in a]), token_ends(b_bytes)
        assert ends_a[-1] == ends_b[-1]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        form = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        found.append((doc, a, b, groups, links, hashlib.sha256(form.encode()).hexdigest()))
    held = Counter(pair for f in found if f[1] for pair in set(f[4]))
    highest = Counter()
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return sorted(
        (f[0], len(f[1]), len(f[2]), len(f[3]), len(f[4]), sum(held[p] == highest[p[0]] for p in f[4]), sum(held[p] for p in f[4]), f[5])
        if f[1] else (f[0], 0, 0, 0, 0, 0, 0, "") for f in found)


def test_common_ends():
    rng = np.random.default_rng(3)
    for n, m, top in [(0, 5, 9), (1, 1, 3), (5, 300, 400), (300, 5, 400), (200, 210, 250), (50, 50, 10**6)]:
        a, b = (np.unique(rng.integers(0, top, k)) for k in (n, m))
        at_a, at_b = common_ends(a, b)
        want = np.intersect1d(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == want.tolist()


def test_same_as_brute_force(spark, documents, tokenizers_dir, monkeypatch):
    rng = random.Random(4)
    rows = [r for r in ODD if r[0] is not None] + [(i, "".join(rng.choices(PIECES, k=rng.randint(0, 40)))) for i in range(10, 500)]
    rows += [(500, prose(1, 9000)), (501, prose(1, 9000)), (501, "repeated row"), (502, "x" * 9000 + "é" * 999), (503, "a=" * 4000)]
    want = brute_force(rows, tokenizers_dir)
    paths = [os.path.join(tokenizers_dir, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert sorted(map(tuple, align_tokens(documents(rows), *paths).collect())) == want
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 40)  # most pairs by the join
    assert sorted(map(tuple, align_tokens(documents(rows), *paths).collect())) == want


def test_no_documents(documents, tokenizers_dir):
    paths = [os.path.join(tokenizers_dir, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert align_tokens(documents([]), *paths).collect() == []
