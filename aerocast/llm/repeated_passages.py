"""Removal of word passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm.frames import free_name, table, texts
from aerocast.llm.wordhash import Block, mix, sequence_hashes, text_blocks

MIN_WORDS = 35
#: A difference cover: any two places, shifted by the same 0 to PERIOD - 1 words, both fall on it.
PERIOD = 21
COVER = np.isin(np.arange(PERIOD), [3, 6, 7, 12, 14])

_PLACES = "key bigint, doc_id bigint, place int, known boolean"


def _places(ids: np.ndarray, block: Block, starts: np.ndarray, size: int) -> pa.RecordBatch:
    """Hashes of `size` words from the given words of the block, one row for each place.

    Only the first place of a hash in the block carries it to the comparison with other blocks.
    Places of a hash that the block holds twice are known to repeat already, so a passage found in
    very many documents is compared once for each block and not once for each document.
    """
    keys = sequence_hashes(block.hashes(), starts, starts + size)
    _, first, group, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    row = np.searchsorted(block.bounds, starts, side="right") - 1
    owner, place = ids[row], (starts - block.bounds[row]).astype(np.int32)
    known = count[group] > 1
    later = np.ones(len(keys), dtype=bool)
    later[first] = False
    # A key of its own spreads the places that need no comparison over all tasks.
    keys[later] = mix(owner[later].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + place[later].astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(owner), pa.array(place), pa.array(np.where(later, None, known))],
        schema=pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32()), ("known", pa.bool_())]))


def _window_starts(block: Block, size: int) -> np.ndarray:
    """Words from which `size` words of the same text follow, themselves included."""
    row_end = np.repeat(block.bounds[1:], np.diff(block.bounds))
    here = np.arange(len(block.starts))
    return here[here + size <= row_end]


def _anchors(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                starts = _window_starts(block, size)
                row = np.searchsorted(block.bounds, starts, side="right") - 1
                starts = starts[COVER[(starts - block.bounds[row]) % PERIOD]]
                yield _places(ids[block.first :], block, starts, size)
    return find


def _covered(block: Block, lists: pa.Array, before: int, after: int) -> np.ndarray:
    """Marks the words from `before` words ahead of each listed place up to `after` words behind it."""
    lists = lists.slice(block.first, block.rows)
    counts = np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)
    row = np.repeat(np.arange(block.rows), counts)
    at = block.bounds[row] + np.asarray(lists.flatten()).astype(np.int64)
    change = np.zeros(len(block.starts) + 1, dtype=np.int64)
    np.add.at(change, np.maximum(at - before, block.bounds[row]), 1)
    np.add.at(change, np.minimum(at + after, block.bounds[row + 1]), -1)
    return np.cumsum(change)[:-1] > 0


def _extend(anchor: int, size: int):
    """Full windows around anchors that repeat: every window that holds such an anchor."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                near = _covered(block, batch.column(2), size - anchor, 1)
                starts = _window_starts(block, size)
                yield _places(ids[block.first :], block, starts[near[starts]], size)
    return find


def _repeating(places: DataFrame) -> DataFrame:
    """For each document, the places whose key occurs more than once in the corpus."""
    same = Window.partitionBy("key")
    carriers = F.count("known").over(same)
    return (places.withColumn("carriers", carriers)
            .where(F.col("known").isNull() | F.col("known") | (F.col("carriers") > 1))
            .groupBy("doc_id").agg(F.collect_list("place").alias("places")))


def _strip(size: int):
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                gone = _covered(block, batch.column(2), 0, size)
                left, data = [], block.data.tobytes()
                for i in range(block.rows):
                    lo, hi = block.bounds[i], block.bounds[i + 1]
                    keep = np.flatnonzero(~gone[lo:hi]) + lo
                    left.append(b" ".join([data[a:b] for a, b in zip(block.starts[keep].tolist(), block.ends[keep].tolist(), strict=True)]))
                total = np.concatenate([[0], np.cumsum(gone)])[block.bounds]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows), pa.array(np.diff(block.bounds)),
                    pa.array(np.diff(total).astype(np.int64)), pa.array(left, pa.binary()).cast(pa.string()),
                ], names=["doc_id", "n_words", "n_removed", "kept_text"])
    return strip


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Texts without the passages of min_words or more words that occur elsewhere too.

    Returns doc_id, n_words, n_removed, kept_text (the words that stay, joined by one space). A
    word goes when a window of min_words consecutive words over it also starts at any other place,
    in another text or the same one. All copies go; windows are judged on the texts as given.

    Texts are compared in two steps. Shorter anchors are hashed at the places of a difference
    cover only, about one word in four; any two equal windows hold equal anchors at one shift.
    Anchors that repeat are then extended: all full windows around them are compared.

    A null or empty text has no words and stays empty. Rows that repeat a doc_id count as copies of
    each other. min_words is at least 22.
    """
    anchor = min_words - PERIOD + 1
    if anchor < 2:
        raise ValueError(f"min_words must be over {PERIOD}")
    rows = texts(docs)
    found = _repeating(rows.mapInArrow(_anchors(anchor), _PLACES))
    windows = rows.join(found, "doc_id").mapInArrow(_extend(anchor, min_words), _PLACES)
    return rows.join(_repeating(windows), "doc_id", "left").mapInArrow(
        _strip(min_words), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def strip_documents(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out; a document of which nothing is left goes.

    A document that loses no word keeps its text as it was, null, empty and blank texts included.
    n_chars, where there is one, follows the new text. Rows that repeat a doc_id all get the same text.
    """
    new = free_name("new_text", docs)
    changed = remove_repeats(docs).where("n_removed > 0").select("doc_id", F.col("kept_text").alias(new)).dropDuplicates(["doc_id"])
    out = docs.join(changed, "doc_id", "left").where(F.col(new).isNull() | (F.col(new) != ""))
    out = out.withColumn("text", F.coalesce(new, "text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col(new).isNull(), F.col("n_chars")).otherwise(F.length(new))
        out = out.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every row of the documents table, with the digest of what is left."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
