"""BPE encoding and decoding that encodes passages shared between documents once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.encoding import Encoder, encoder, tokenizer_path
from aerocast.llm.frames import table, texts

#: A cut falls where the hash of the 8 bytes before it ends in so many zero bits: each 1 KB or so.
CUT_BITS = 10
MEMO_BYTES = 64 << 20
_SPACES = " \t\n\r"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def cuts(data: bytes) -> list[int]:
    """Cut places set by the bytes around them alone, so equal passages are cut alike anywhere."""
    if len(data) < 16:
        return []
    raw = np.frombuffer(data, dtype=np.uint8)
    windows = np.ndarray((len(raw) - 7,), dtype="<u8", buffer=raw, strides=(1,))
    at = np.flatnonzero((windows * _FACTOR) >> np.uint64(64 - CUT_BITS) == 0) + 8
    at = at[at < len(raw)]
    return at[(raw[at] & 0xC0) != 0x80].tolist()  # not inside a character


class ChunkEncoder:
    """Encodes texts chunk by chunk; a chunk seen before is not encoded again.

    The memo keeps each chunk's ids between its first and last white space, and the text outside.
    Where two chunks meet, the words that the cut went through are joined and encoded anew, over as
    many chunks as they reach. No token reaches over white space, so the joined ids agree exactly
    with those of the whole text. The memo is emptied when it holds MEMO_BYTES.
    """

    def __init__(self, units: Encoder) -> None:
        self.units = units
        self.memo: dict[bytes, tuple[str, bytes, str] | None] = {}
        self.held = 0

    def _learn(self, chunks: list[bytes]) -> None:
        whole = [c.decode() for c in chunks]
        spans = []
        for text in whole:
            first = min((i for i in map(text.find, _SPACES) if i >= 0), default=-1)
            spans.append((first, max(map(text.rfind, _SPACES))))
        ids = self.units.encode_batch([t[a:b] if a >= 0 else "" for t, (a, b) in zip(whole, spans, strict=True)])
        for chunk, text, (a, b), own in zip(chunks, whole, spans, ids, strict=True):
            self.memo[chunk] = (text[:a], own, text[b:]) if a >= 0 else None
            self.held += 2 * len(chunk) + len(own) + 200

    def encode_batch(self, rows: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if self.held > MEMO_BYTES:
            self.memo.clear()
            self.held = 0
        split: list[list[bytes]] = []
        for text in rows:
            data = text.encode()
            ends = [0, *cuts(data), len(data)]
            split.append([data] if self.units.special.search(text) else [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)])
        self._learn([c for c in dict.fromkeys(c for s in split if len(s) > 1 for c in s) if c not in self.memo])
        joints: list[str] = []
        parts: list[list[bytes | int]] = []
        for text, chunks in zip(rows, split, strict=True):
            own: list[bytes | int] = []
            open_text = ""
            for chunk in chunks if len(chunks) > 1 else []:
                if (known := self.memo[chunk]) is None:
                    open_text += chunk.decode()
                    continue
                head, ids, tail = known
                own += [len(joints), ids]
                joints.append(open_text + head)
                open_text = tail
            own.append(len(joints))
            joints.append(open_text if len(chunks) > 1 else text)
            parts.append(own)
        mended = self.units.encode_batch(joints)
        return [b"".join([mended[p] if isinstance(p, int) else p for p in own]) for own in parts]


_CHUNKS: dict[str, ChunkEncoder] = {}


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _CHUNKS.setdefault(path, ChunkEncoder(encoder(path)))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                ids = own.encode_batch(rows.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])
    return encode


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and the ids of its whole text (unsigned 32-bit, little-endian), no special tokens added.

    Each worker keeps the chunks that it has encoded, so encoding needs no shuffle and memory is
    bounded. A null text counts as empty and has no ids. Rows that repeat a doc_id are all encoded.
    """
    return texts(docs).mapInArrow(_encode(tokenizer), "doc_id bigint, ids binary")


def _decode(path: str, digest: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(path).tokenizer
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                rows = batch.slice(first, 64)
                ids = rows.column(1).to_pylist()
                found = tokenizer.decode_batch([np.frombuffer(x, dtype="<u4").tolist() for x in ids], skip_special_tokens=False)
                if digest:
                    found = [hashlib.sha256(x.encode()).hexdigest() for x in found]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]), pa.array(found, pa.string()),
                ], names=["doc_id", "n_tokens", "ids_sha256", "decoded"])
    return decode


def decode_ids(encoded: DataFrame, tokenizer: str, digest: bool = False) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and the decoded text, or with digest its SHA-256."""
    return encoded.mapInArrow(_decode(tokenizer, digest), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded string")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table encoded with the word BPE and decoded again, with digests of both."""
    path = tokenizer_path("word_bpe_49k.json")
    encoded = encode_texts(table(spark, folder, "documents"), path)
    return decode_ids(encoded, path, digest=True).withColumnRenamed("decoded", "decoded_sha256")
