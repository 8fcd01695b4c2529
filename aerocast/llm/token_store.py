"""Token ids in Simple-8b words: many small ids to a 64-bit word, readable block by block."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm.encoding import encoder, tokenizer_path
from aerocast.llm.frames import table, texts
from aerocast.session import job_folder

#: Ids held by one word, by selector. The selector is the top 4 bits; the ids share the other 60.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2])
WIDTHS = 60 // COUNTS
#: An id that needs more than 20 bits is stored as this value, and in full in the escape list.
ESCAPE = (1 << 20) - 1
BLOCK_IDS = 1 << 16
_BITS = np.frexp(np.arange(ESCAPE + 1, dtype=np.float64))[1].astype(np.uint8)  # bits that a value needs

BLOCK_SCHEMA = "part int, block int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<int>, words binary, escapes binary"


def pack(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Simple-8b words and escapes of unsigned 32-bit ids, both little-endian."""
    ids = ids.astype(np.uint64)
    escapes = ids[ids >= ESCAPE].astype("<u4")
    n, longest = len(ids), int(COUNTS[0])
    # Zeros behind the last id fill the last word; the reader cuts them off.
    ids = np.append(np.minimum(ids, ESCAPE), np.zeros(longest, dtype=np.uint64))
    # Bits of the widest id in any span of 1, 2, 4, ... ids: two spans cover any other length.
    widest = {1: _BITS[ids]}
    span = 1
    while 2 * span <= longest:
        wide = widest[span].copy()
        np.maximum(wide[:-span], widest[span][span:], out=wide[:-span])
        span *= 2
        widest[span] = wide
    # Ids that fit a word of many also fit every word of fewer: the selector is the number of words too full.
    selector = np.zeros(n, dtype=np.uint8)
    for count, width in zip(COUNTS[:-1].tolist(), WIDTHS[:-1].tolist(), strict=True):
        span = 1 << (count.bit_length() - 1)
        selector += np.maximum(widest[span][:n], widest[span][count - span : count - span + n]) > width
    starts, at, steps = [], 0, COUNTS.astype(np.uint8)[selector].tobytes()
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    codes = selector[starts]
    words = codes.astype(np.uint64) << np.uint64(60)
    for code in np.flatnonzero(np.bincount(codes, minlength=len(COUNTS))).tolist():
        own = np.flatnonzero(codes == code)
        first, word = starts[own], words[own]
        for k in range(int(COUNTS[code])):
            word |= ids[first + k] << np.uint64(k * int(WIDTHS[code]))
        words[own] = word
    return words.astype("<u8").tobytes(), escapes.tobytes()


def unpack(words: bytes, escapes: bytes, n: int) -> np.ndarray:
    """The n ids that pack() stored."""
    packed = np.frombuffer(words, dtype="<u8")
    codes = (packed >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[codes])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint32)
    for code in np.unique(codes).tolist():
        own = np.flatnonzero(codes == code)
        count, width = int(COUNTS[code]), np.uint64(WIDTHS[code])
        shifts = np.arange(count, dtype=np.uint64) * width
        out[(ends[own] - count)[:, None] + np.arange(count)] = (packed[own][:, None] >> shifts) & np.uint64((1 << int(width)) - 1)
    out = out[:n]
    full = np.frombuffer(escapes, dtype="<u4")
    if len(full):
        out[out == ESCAPE] = full
    return out


def _encode(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block, start, size = encoder(path), 0, 0, 0
        docs: list[int] = []
        held: list[bytes] = []
        end = np.array([end_id], dtype="<u4").tobytes()

        def full(part: int) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            words, escapes = pack(ids)
            lengths = [len(x) // 4 for x in held]
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([start]), pa.array([size]), pa.array([docs], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int32())), pa.array([words], pa.binary()), pa.array([escapes], pa.binary()),
            ], names=["part", "block", "start", "n_ids", "doc_ids", "lengths", "words", "escapes"])

        part = 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                part = rows.column("part")[0].as_py()
                for doc, ids in zip(rows.column("doc_id").to_pylist(), own.encode_batch(rows.column("text").to_pylist()), strict=True):
                    docs.append(doc)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield full(part)
                        docs, held, start, size, block = [], [], start + size, 0, block + 1
        if held:
            yield full(part)
    return encode


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Writes the ids of every document to the folder, in ascending doc_id order, end_id after each.

    Each Parquet row is one block of whole documents: their ids in Simple-8b words, the escapes,
    and per document its id and length. part and block number the blocks in corpus order; start is the
    number of ids before the block in its part.
    A null text counts as empty and has its end_id alone. Rows that repeat a doc_id are all written.
    """
    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(_encode(tokenizer, end_id), BLOCK_SCHEMA).write.parquet(folder)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            data = unpack(row["words"], row["escapes"], int(ends[-1])).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)], pa.binary()),
            ], names=["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (unsigned 32-bit, little-endian).

    A block knows the ids before it in its part. What is added for the parts before is one short row for
    each part, so the blocks are read where they lie.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("part_start"))
    return placed.mapInArrow(_decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table written as byte-level BPE ids and read back, with a checksum for each document."""
    out = job_folder(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), out, tokenizer_path("byte_bpe_50k.json"))
    return read_tokens(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
