"""Packing of token sequences: documents dealt into windows of near-equal fill."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.encoding import encoder, tokenizer_path
from aerocast.llm.frames import runs, table, texts, written

WINDOW_TOKENS = 4096
#: What is left of a document after its full windows is cut into pieces of up to this many tokens.
PIECE_TOKENS = 512
#: Pieces that one task deals into windows together.
GROUP_PIECES = 1024

_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each length, by Karmarkar-Karp differencing over the given number of windows.

    Each length starts as a partition of its own with one filled window. The two partitions whose
    fullest and emptiest windows differ most merge, the full windows of one with the empty ones of
    the other, until one partition is left.
    """
    fills = []
    for size in lengths.tolist():
        fill = np.zeros(windows, dtype=np.int64)
        fill[0] = size
        fills.append(fill)
    heap = [(-int(f[0] - f[-1] * (windows > 1)), i) for i, f in enumerate(fills)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = fills[a] + fills[b][::-1]
        order = np.argsort(-total, kind="stable")
        fills[a] = fills[b] = None
        merges.append((a, b, order))
        fills.append(total[order])
        heapq.heappush(heap, (-int(fills[-1][0] - fills[-1][-1]), len(fills) - 1))
    place = {len(fills) - 1: np.arange(windows)}
    for i in range(len(merges) - 1, -1, -1):
        a, b, order = merges[i]
        own = np.empty(windows, dtype=np.int64)
        own[order] = place.pop(len(lengths) + i)
        place[a], place[b] = own, own[::-1]
    return np.array([place[i][0] for i in range(len(lengths))], dtype=np.int64)


def deal(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each length, in as few near-equal windows as keep every one within capacity."""
    windows = -(-int(lengths.sum()) // capacity)
    while True:
        own = difference(lengths, windows)
        fullest = int(np.bincount(own, lengths).max())
        if fullest <= capacity:
            return own
        windows += 1


def _cut(tokenizer: str, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                out = []
                for doc, ids in zip(rows.column(0).to_pylist(), own.encode_batch(rows.column(1).to_pylist()), strict=True):
                    ids += end
                    total = len(ids) // 4
                    full = total - total % WINDOW_TOKENS
                    for at in [*range(0, full, WINDOW_TOKENS), *range(full, total, PIECE_TOKENS)]:
                        stop = min(at + (WINDOW_TOKENS if at < full else PIECE_TOKENS), total)
                        out.append((doc, at, stop - at, zlib.crc32(ids[4 * at : 4 * stop]), total))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in runs(batches, ["pack"]):
        lengths = group.column("length").to_numpy()
        whole = lengths == WINDOW_TOKENS
        window = np.empty(len(lengths), dtype=np.int64)
        window[whole] = np.arange(whole.sum())
        if not whole.all():
            window[~whole] = whole.sum() + np.unique(deal(lengths[~whole], WINDOW_TOKENS), return_inverse=True)[1]
        order = np.argsort(window, kind="stable")
        ends = np.cumsum(lengths[order])
        begins = ends - lengths[order]
        first = np.searchsorted(window[order], window[order])
        offset = np.empty_like(begins)
        offset[order] = begins - begins[first]
        yield from (group.drop_columns(["pack"])
                    .append_column("sequence_id", pa.array((group.column("pack")[0].as_py() << 20) + window))
                    .append_column("offset", pa.array(offset)).combine_chunks().to_batches())


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Every token of every document, end_id after each, placed in sequences of up to 4096 tokens.

    Returns one row per piece: doc_id, start (ids of its document before it), length, ids_crc32
    (of its ids as little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (its place in
    the sequence; pieces follow without gaps).

    A document's full windows are sequences of their own. Its rest is cut into pieces of up to 512
    tokens, and groups of about a thousand pieces are dealt into windows of near-equal fill; a
    group takes one window more whenever its fullest window is over capacity.

    A null text counts as empty and has its end_id alone. Rows that repeat a doc_id are all packed.
    """
    pieces = written(texts(docs).mapInArrow(_cut(tokenizer, end_id), _PIECES), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.repartition("pack").sortWithinPartitions("pack", "doc_id", "start").mapInArrow(
        _pack, f"{_PIECES}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed with the word BPE, id 2 after each document."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), 2)
