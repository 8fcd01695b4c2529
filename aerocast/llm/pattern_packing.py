"""Packing of whole documents into few sequences, by patterns of lengths that fill a sequence."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm.encoding import encoder, tokenizer_path
from aerocast.llm.frames import table, texts, written

SEQUENCE_TOKENS = 1024
FIT_STEPS = 400
#: Shares of the fitted repeats that are tried.
FIT_SHARES = (1.0, 0.9, 0.5, 0.0)

_PIECES = "part int, doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint, place bigint"


def filling_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All one to three of the lengths that fill a sequence exactly: a row each, longest first, 0 for none."""
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    first, second = (x.ravel() for x in np.meshgrid(lengths, np.append(0, lengths), indexing="ij"))
    third = capacity - first - second
    fits = (first >= second) & (second >= third) & (third >= 0) & (present[third] | (third == 0))
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each pattern, so that together they come closest to the counts of all lengths.

    Non-negative least squares by multiplicative steps, which never make a number negative.
    """
    def used(repeats: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(counts))
        total[0] = 0
        return total

    wanted = np.where(np.arange(len(counts)) > 0, counts, 0.0)
    goal = wanted[patterns].sum(axis=1)
    repeats = goal / max(1, len(patterns))
    for _ in range(steps if len(patterns) else 0):
        repeats = repeats * goal / np.maximum(used(repeats)[patterns].sum(axis=1), 1e-9)
    return repeats


def pack_lengths(counts: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences for counts[n] pieces of every length n: how many, and what each holds as (length, times).

    Patterns that fill a sequence come first, as often as the fit says. They can use up short pieces
    that long ones would need, so smaller shares of the fit are tried too; the fewest sequences win.
    """
    patterns = filling_patterns(np.flatnonzero(counts[1:]) + 1, capacity)
    repeats = fit_repeats(patterns, counts)
    plans = (list(_sequences(counts, capacity, patterns, np.rint(share * repeats).astype(np.int64))) for share in FIT_SHARES)
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _sequences(counts: np.ndarray, capacity: int, patterns: np.ndarray, repeats: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """The patterns, each repeated as often as said and the pieces last, then sequences for the rest.

    The rest is packed longest first, each time with the longest pieces that still fit, and the same
    contents are repeated while there are pieces for them. So the work depends on the number of
    lengths, not on the number of pieces.
    """
    left = counts.astype(np.int64).tolist()
    for at in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)].tolist():
        held = patterns[at][patterns[at] > 0].tolist()
        contents = [(n, held.count(n)) for n in sorted(set(held), reverse=True)]
        times = min(int(repeats[at]), *(left[n] // k for n, k in contents))
        if times:
            for n, k in contents:
                left[n] -= times * k
            yield times, contents
    present = sum(1 << n for n, k in enumerate(left) if k and n)  # bit n: pieces of length n are left
    while present:
        room, fitting, contents = capacity, present, []
        while (n := (fitting & ((2 << room) - 1)).bit_length() - 1) > 0:
            contents.append((n, min(left[n], room // n)))
            room -= n * contents[-1][1]
            fitting &= (1 << n) - 1
        times = min(left[n] // k for n, k in contents)
        for n, k in contents:
            left[n] -= times * k
            if not left[n]:
                present ^= 1 << n
        yield times, contents


def _plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go, in runs: length, first piece of the run, sequence, offset, times.

    Sorted by length and first piece. From the first on, every sequence takes so many times a piece.
    """
    runs, sequence, used = [], 0, [0] * len(counts)
    for repeats, contents in pack_lengths(counts, capacity):
        offset = 0
        for n, times in contents:
            runs.append((n, used[n], sequence, offset, times))
            used[n] += repeats * times
            offset += n * times
        sequence += repeats
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def _cut(tokenizer: str, end_id: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end, part = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes(), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        names = [c.split()[0] for c in _PIECES.split(", ")]
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows, out = batch.slice(first, 256), []
                for doc, ids in zip(rows.column(0).to_pylist(), own.encode_batch(rows.column(1).to_pylist()), strict=True):
                    ids += end
                    total = len(ids) // 4
                    begin = 0
                    for piece, stop in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                        n = stop - begin
                        out.append((part, doc, piece, begin, n, zlib.crc32(ids[4 * begin : 4 * stop]), seen[n]))
                        seen[n] += 1
                        begin = stop
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)
    return cut


def _place(plan):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset, times = plan.value.T
        keys = (length << 48) | first
        for batch in batches:
            own = batch.column("length").to_numpy().astype(np.int64)
            rank = batch.column("rank").to_numpy()
            run = np.searchsorted(keys, (own << 48) | rank, side="right") - 1
            later, among = np.divmod(rank - first[run], times[run])
            yield (batch.drop_columns(["rank"]).append_column("sequence_id", pa.array(sequence[run] + later))
                   .append_column("offset", pa.array(offset[run] + among * own)))
    return place


def pack_whole(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every token of every document, end_id after each, in few sequences of up to capacity tokens.

    Returns one row per piece: doc_id, piece (from 0), start (ids of its document before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit), sequence_id, offset (its place in the
    sequence; pieces follow without gaps). Only documents longer than a sequence are cut, so that all
    their pieces but the first fill one.

    The counts of all lengths, one number for each, decide how sequences are made up. A piece then finds
    its place by its length and its rank among the pieces of that length.

    A null text counts as empty and has its end_id alone. Rows that repeat a doc_id are all packed.
    """
    if not 0 < capacity < 1 << 15:
        raise ValueError("a sequence must hold from 1 to 32767 tokens")
    pieces = written(texts(docs).mapInArrow(_cut(tokenizer, end_id, capacity), _PIECES), "whole-pieces")
    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r.length] = r.n
    plan = docs.sparkSession.sparkContext.broadcast(_plan(counts, capacity))
    # Each task counted its own pieces of a length; those of the tasks before it come first.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    ranked = pieces.join(begins, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("begin") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(_place(plan), (
        "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint, sequence_id bigint, offset bigint")).withColumn(
        "length", F.col("length").cast("bigint"))


def packed_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed with the byte-level BPE, id 2 after each document."""
    return pack_whole(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), 2)
