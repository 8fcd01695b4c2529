"""Encoding, storage and packing of tokens against the tokenizer itself. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerocast.llm.chunk_encoding import ChunkEncoder
from aerocast.llm.encoding import Encoder
from aerocast.llm.packing import WINDOW_TOKENS, pack_documents
from aerocast.llm.token_store import pack, read_tokens, unpack, write_tokens
from tests.llm.conftest import ODD, prose

PIECES = [*"ab'sTZ  \n\t\x1c\x85\xa0́é1!<|>ñ_-=", "<|endoftext|>", "<|ENDOFTEXT|>", "'ll", "\r\n", "İ", "Σ", "ß", "\0", "가", "²"]


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_agree_with_whole_text(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    rng, tokenizer, units = random.Random(5), Tokenizer.from_file(path), Encoder(path)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(2000)]
    texts += [prose(1, 3000), prose(1, 3000)[700:], "x" * 9000, "é" * 5000 + " a"]
    want = [ids_of(tokenizer, t) for t in texts]
    assert units.encode_batch(texts) == want
    assert ChunkEncoder(units).encode_batch(texts) == want


def test_packed_words_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 59, 60, 61, 3000):
        for top in (1, 2, 300, 50_000, 1 << 21, 1 << 32):
            ids = (rng.integers(0, top, n) >> rng.integers(0, 12, n)).astype(np.uint32)
            assert (unpack(*pack(ids), n) == ids).all()


def test_store_and_sequences(spark, documents, scratch, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = [*ODD, *[(i, prose(i, 20 * i)) for i in range(30, 90, 3)], (200, prose(200, 4000))]
    tokenizer = Tokenizer.from_file(path)
    want = {i: ids_of(tokenizer, t) + b"\2\0\0\0" for i, t in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])}
    write_tokens(documents(rows), f"{scratch}/ids", path, end_id=2)
    start = 0
    for r in read_tokens(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(want[r.doc_id]) // 4, want[r.doc_id])
        start += r.n_tokens
    pieces = pack_documents(documents(rows), path, 2).orderBy("doc_id", "start").collect()
    placed = dict.fromkeys(want, 0)
    for p in pieces:
        assert p.start == placed[p.doc_id]
        assert p.ids_crc32 == zlib.crc32(want[p.doc_id][4 * p.start : 4 * (p.start + p.length)])
        placed[p.doc_id] += p.length
    assert placed == {i: len(x) // 4 for i, x in want.items()}
    fill = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
    assert max(fill.values()) <= WINDOW_TOKENS
