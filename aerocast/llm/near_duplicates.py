"""Groups of near-duplicate documents by word shingles: SetSketch bands, estimate, exact check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.frames import components, join_values, runs, table, texts, written
from aerocast.llm.wordhash import Block, mix, sequence_hashes, text_blocks

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: At 80 % similarity a band of 5 registers agrees with chance 0.33, and one of 34 bands with 1 - 1e-6.
BANDS, ROWS = 34, 5
REGISTERS = BANDS * ROWS
#: Each register value stands for minima within 0.1 % of each other.
BASE = 1.001
#: Pairs whose estimate lies this many standard errors under the limit are not compared exactly.
DEVIATIONS = 5
#: A task compares groups of up to about this many shingles; larger groups are dealt out in parts.
PART_SHINGLES = 2_000_000

_SEEDS = np.random.default_rng(20240229).integers(0, 1 << 32, (2, REGISTERS), dtype=np.uint32)
_SALTS, _FACTORS = _SEEDS[0], _SEEDS[1] | np.uint32(1)


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each row, ascending; a shorter text is one shingle."""
    words = block.hashes(fold_case=True)
    starts = np.arange(max(0, len(words) - size + 1))
    shingles = sequence_hashes(words, starts, starts + size)
    short = sequence_hashes(words, block.bounds[:-1], block.bounds[1:])
    counts = np.diff(block.bounds)
    return [
        np.unique(shingles[lo : lo + n - size + 1]) if n >= size else short[i : i + 1] if n else shingles[:0]
        for i, (lo, n) in enumerate(zip(block.bounds[:-1].tolist(), counts.tolist(), strict=True))
    ]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers, one row per set: exponential minima truncated to powers of BASE.

    Registers of a union are the largest of those of its parts. A set without members has zeros.
    """
    sizes = np.array([len(x) for x in sets])
    filled = np.flatnonzero(sizes)
    out = np.zeros((len(sets), REGISTERS), dtype=np.uint16)
    if not len(filled):
        return out
    members = np.concatenate(sets).astype(np.uint32)
    firsts = (np.cumsum(sizes) - sizes)[filled]
    value = np.empty_like(members)
    least = np.empty((REGISTERS, len(filled)), dtype=np.uint32)
    for k in range(REGISTERS):
        np.bitwise_xor(members, _SALTS[k], out=value)
        np.multiply(value, _FACTORS[k], out=value)
        np.bitwise_xor(value, value >> np.uint32(15), out=value)
        least[k] = np.minimum.reduceat(value, firsts)
    exponential = -np.log1p(-(least.T + 0.5) / 2.0**32)
    out[filled] = np.floor(1 - np.log(exponential) / np.log(BASE) + 4000).clip(1, 65535)
    return out


def estimate(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of one sketched set with others, given the set sizes.

    Uses how many registers are larger, smaller and equal: for similarity j and shares u and v of
    the sizes, a register is larger with chance p(u - v j) and smaller with p(v - u j). The
    likelihood is searched by bisection on its slope, which falls in j.
    """
    above, below = (one > others).sum(1), (one < others).sum(1)
    equal = REGISTERS - above - below
    u = size / (size + sizes)
    v = 1 - u
    scale = (BASE - 1) / BASE

    def chance(x):
        x = np.maximum(x, 1e-12)
        return -np.log1p(-x * scale) / np.log(BASE), -scale / (1 - x * scale) / np.log(BASE)

    low, high = np.zeros(len(others)), np.minimum(u / v, v / u)
    for _ in range(20):
        j = (low + high) / 2
        (p, dp), (q, dq) = chance(u - v * j), chance(v - u * j)
        slope = above * v * dp / p + below * u * dq / q - equal * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-12)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block, size)
                registers = sketches(sets)
                bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
                for r in range(ROWS):
                    bands = mix(bands * np.uint64(31) + registers[:, r::ROWS] + np.uint64(1))
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                marks = [np.array([f(x) if len(x) else 0 for x in sets], dtype=np.uint64).view(np.int64) for f in (
                    lambda x: x.sum(), lambda x: mix(x).sum())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows),
                    pa.array(np.array([len(x) for x in sets], dtype=np.int64)), pa.array(marks[0]), pa.array(marks[1]),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(bands.reshape(-1).view(np.int64))),
                ], names=["doc_id", "n_shingles", "mark_a", "mark_b", "bands"])
    return sketch


def _link(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest id of its linked group among these sets.

    Each set is compared with those not yet in its group: first by estimate, then on full sets.
    """
    sizes = np.array([len(x) for x in sets])
    registers = sketches(sets)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    member = np.zeros(codes.max() + 1, dtype=bool)
    group = np.arange(len(sets))
    limit = percent / 100
    margin = DEVIATIONS * (limit * (1 - limit) / REGISTERS) ** 0.5
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        rest = rest[100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])]
        if not len(rest):
            continue
        rest = rest[estimate(registers[i], registers[rest], sizes[i], sizes[rest]) >= limit - margin]
        own = codes[ends[i] - sizes[i] : ends[i]]
        member[own] = True
        for j in rest.tolist():
            if group[j] != group[i]:
                shared = int(np.count_nonzero(member[codes[ends[j] - sizes[j] : ends[j]]]))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    group[group == group[j]] = group[i]
        member[own] = False
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return least[group]


def _verify(size: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["cluster", "part_a", "part_b"]):
            ids = group.column("doc_id").to_numpy()
            sets = [s for block in text_blocks(group.column("text")) for s in shingle_sets(block, size)]
            least = _link(ids, sets, percent)
            far = least != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(least[far])], names=["a", "b"])
    return verify


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document with the group of near duplicates it belongs to.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over links), kept (the one
    document of each group that stays). Two documents are linked when their sets of shingles of
    shingle_words words, A-Z read as a-z, overlap by min_percent of their union or more.

    Documents with equal sets are compared once, by the smallest doc_id. Sets that agree in a band
    of sketch registers become candidates; clusters of candidates meet in a task, which links them
    by estimate and then on the full sets. A cluster too large for one task is cut into parts, and
    every two parts meet, so no link is lost to its size.

    A null text, or one without words, has no shingles and is linked with nothing. Rows that
    repeat a doc_id are one document.
    """
    rows = texts(docs)
    sketched = written(rows.mapInArrow(
        _sketch(shingle_words), "doc_id bigint, n_shingles bigint, mark_a bigint, mark_b bigint, bands array<bigint>"), "sketches")
    filled = sketched.where("n_shingles > 0")
    same = ["n_shingles", "mark_a", "mark_b"]
    total = sketched.count()
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")).where("n > 1")
    copies = written(join_values(filled.select("doc_id", *same), classes, same, total).select("doc_id", "class_id"), "copies")
    firsts = filled.join(copies.where("doc_id <> class_id"), "doc_id", "left_anti").select("doc_id", F.explode("bands").alias("band"))
    buckets = firsts.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("b < last").drop("last")
    candidates = join_values(firsts, buckets, ["band"], total * BANDS).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    clusters = components(candidates, "candidates").withColumnRenamed("component_id", "cluster")

    sized = clusters.join(sketched.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]), "doc_id")
    parts = sized.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = clusters.join(parts, "cluster").select("doc_id", "cluster", "parts", own.alias("own"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        "doc_id", "cluster", F.least("own", "other").alias("part_a"), F.greatest("own", "other").alias("part_b"))
    keys = ["cluster", "part_a", "part_b"]
    links = rows.join(dealt, "doc_id").repartition(*keys).sortWithinPartitions(*keys, "doc_id").mapInArrow(
        _verify(shingle_words, min_percent), "a bigint, b bigint")

    near = components(links, "links")
    linked = copies.join(near.withColumnRenamed("doc_id", "class_id"), "class_id", "left").select(
        "doc_id", F.coalesce("component_id", "class_id").alias("component_id"))
    linked = linked.union(near.join(copies, "doc_id", "left_anti")).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return sketched.select("doc_id", "n_shingles").join(linked, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with its own columns.

    Documents without words are in no group and stay. Rows that repeat a doc_id stay or go together; rows
    without one stay.
    """
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table on two-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle_words=2)
