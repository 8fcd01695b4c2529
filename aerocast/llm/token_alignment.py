"""Alignment of two tokenizers over the same texts, and how often their tokens meet."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.encoding import MEMO_CHARS, Encoder, tokenizer_path
from aerocast.llm.frames import table, texts, written

#: Pairs of token ids whose counts every task holds: the most frequent ones, never more than this.
FREQUENT_PAIRS = 1 << 19
#: Texts are aligned in batches of this many characters; one longer text is a batch.
BATCH_CHARS = 1 << 19
#: Links are counted in steps of about this many.
STEP_LINKS = 1 << 22
ID_BITS = 20
#: Units whose pieces a worker remembers.
PIECE_UNITS = 1 << 18

_ALIGNED = ("slot bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "pairs array<struct<a: int, b: int, times: bigint>>")


class PlainEncoder(Encoder):
    """Byte-level BPE that reads the names of special tokens as ordinary text."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True
        self.special = re.compile("(?!)")


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in turn for those from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PieceEncoder:
    """SentencePiece ids of whole texts, encoding each distinct unit of blanks and a word once.

    No piece goes on from a character to a blank after it, so no merge crosses the start of a unit.
    """

    def __init__(self, path: str) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(n)]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("pieces hold a blank after another character")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # An empty text gets no blank before it, so the model can't be asked for a blank alone.
        self.blank = {" ": np.array([self.processor.piece_to_id("▁")], dtype="<u4").tobytes()}
        self.memo: dict[str, bytes] = dict(self.blank)

    def encode_batch(self, texts: list[str]) -> list[bytes | None]:
        """Ids of each text, which starts with the blank that the model adds; None where they don't spell it."""
        split = [re.findall(" *[^ ]+| +", t) for t in texts]
        new = list({u for own in split for u in own if u not in self.memo})
        ids = self.processor.encode([u[1:] for u in new], num_threads=1)
        learned = {u: np.array(i, dtype="<u4").tobytes() for u, i in zip(new, ids, strict=True)}
        inexact = {u for u, i in zip(new, ids, strict=True) if b"".join(self.bytes[k] for k in i) != u.encode()}
        out = []
        for text, own in zip(texts, split, strict=True):
            data = b"".join([learned[u] if u in learned else self.memo[u] for u in own])
            exact = inexact.isdisjoint(own) or b"".join(self.bytes[k] for k in np.frombuffer(data, "<u4").tolist()) == text.encode()
            out.append(data if exact else None)
        if len(self.memo) + len(learned) > PIECE_UNITS:
            self.memo = dict(self.blank)
        self.memo.update((u, x) for u, x in learned.items() if len(u) <= MEMO_CHARS and u not in inexact)
        return out


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a and in b of the values that two ascending lists without repeats share.

    Each value of the shorter list gallops through the longer one: from where it would stand if both
    grew evenly, steps double until they have passed it, and a binary search ends within the last step.
    All values search at once.
    """
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = len(b) - 1
    low = np.minimum(np.arange(len(a)) * len(b) // len(a), last)
    high = low.copy()
    for edge, sign in ((low, -1), (high, 1)):  # afterwards b[low] <= value <= b[high], where b reaches so far
        step, open_ = 1, np.flatnonzero((b[edge] - a) * sign < 0)
        while len(open_):
            edge[open_] = np.clip(edge[open_] + sign * step, 0, last)
            step *= 2
            at = edge[open_]
            open_ = open_[((b[at] - a[open_]) * sign < 0) & (at != (0 if sign < 0 else last))]
    while True:
        wide = np.flatnonzero(low < high)
        if not len(wide):
            break
        middle = (low[wide] + high[wide]) // 2
        less = b[middle] < a[wide]
        low[wide] = np.where(less, middle + 1, low[wide])
        high[wide] = np.where(less, high[wide], middle)
    found = np.flatnonzero(b[low] == a)
    return found, low[found]


def _links(a: np.ndarray, b: np.ndarray, stop_a: np.ndarray, stop_b: np.ndarray, doc: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(document, a id, b id, times) of the links of all groups, in steps of bounded size.

    stop_a and stop_b are the ends of each group's tokens, doc its document. The tokens of a large
    group are counted by id first, so its links are never written out one by one.
    """
    start_a, start_b = np.append(0, stop_a[:-1]), np.append(0, stop_b[:-1])
    n_a, n_b = stop_a - start_a, stop_b - start_b
    large = n_a * n_b > 4096
    for g in np.flatnonzero(large).tolist():
        ids_a, times_a = np.unique(a[start_a[g] : stop_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[start_b[g] : stop_b[g]], return_counts=True)
        rows = max(1, STEP_LINKS // len(ids_b))
        for k in range(0, len(ids_a), rows):
            own = ids_a[k : k + rows]
            yield (np.full(len(own) * len(ids_b), doc[g]), np.repeat(own, len(ids_b)), np.tile(ids_b, len(own)),
                   np.outer(times_a[k : k + rows], times_b).ravel())
    small = np.flatnonzero(~large)
    if not len(small):
        return
    sizes = np.cumsum((n_a * n_b)[small])
    cuts = np.searchsorted(sizes, np.arange(0, sizes[-1], STEP_LINKS)).tolist()
    for begin, end in zip(cuts, [*cuts[1:], len(small)], strict=True):
        own = small[begin:end]
        # Every a token is repeated for the range of b tokens in its group.
        group = np.repeat(own, (n_a * n_b)[own])
        rank = np.arange(len(group)) - np.repeat(np.cumsum((n_a * n_b)[own]) - (n_a * n_b)[own], (n_a * n_b)[own])
        yield doc[group], a[start_a[group] + rank // n_b[group]], b[start_b[group] + rank % n_b[group]], np.ones(len(group), np.int64)


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str):
    """Both encoders, the byte length of every token, and its text with each sign that may follow it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    first, second = PlainEncoder(path_a), PieceEncoder(path_b)
    if max(len(first.edge), len(second.bytes)) > 1 << ID_BITS:
        raise ValueError(f"token ids need more than {ID_BITS} bits")
    sizes_a = np.zeros(len(first.edge), dtype=np.int64)
    byte_of = _byte_of()
    for token, i in first.tokenizer.get_vocab().items():
        sizes_a[i] = len(token) if all(c in byte_of for c in token) else 0
    sizes_b = np.array([len(x) for x in second.bytes])
    signs = [f"{i}{sign}" for sign in ",|;" for i in range(max(len(sizes_a), len(sizes_b)))]
    return first, second, sizes_a, sizes_b, signs


def _align(path_a: str, path_b: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, ids, held, size = TaskContext.get().partitionId() << 40, [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc)
                held.append(f" {text}" if text else "")
                size += len(text)
                if size >= BATCH_CHARS or len(ids) >= 1024:
                    yield _rows(slot, ids, held)
                    slot, ids, held, size = slot + len(ids), [], [], 0
        if ids:
            yield _rows(slot, ids, held)

    def _rows(slot: int, ids: list[int], held: list[str]) -> pa.RecordBatch:
        first, second, sizes_a, sizes_b, signs = _aligner(path_a, path_b)
        found_b = second.encode_batch(held)
        spelt = [x is not None for x in found_b]
        found_a = first.encode_batch([t if ok else "" for t, ok in zip(held, spelt, strict=True)])
        found_b = [x or b"" for x in found_b]
        a, b = (np.frombuffer(b"".join(x), dtype="<u4").astype(np.int64) for x in (found_a, found_b))
        n_a, n_b = (np.array([len(x) // 4 for x in found], dtype=np.int64) for found in (found_a, found_b))
        # Both tokenizers end a token where a text ends, so all texts can be aligned as one.
        at_a, at_b = common_ends(np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]))
        stop_a, stop_b = at_a + 1, at_b + 1
        group_doc = np.searchsorted(np.cumsum(n_a), at_a, side="right")
        n_groups = np.bincount(group_doc, minlength=len(ids))
        # The text form: a tokens of a group, then its b tokens, each with the sign behind it.
        width = len(signs) // 3
        out = np.empty(len(a) + len(b), dtype=np.int64)
        group_a = np.searchsorted(stop_a, np.arange(len(a)), side="right")
        group_b = np.searchsorted(stop_b, np.arange(len(b)), side="right")
        place_a, place_b = np.arange(len(a)) + np.append(0, stop_b)[group_a], np.arange(len(b)) + stop_a[group_b]
        out[place_a], out[place_b] = a, b
        out[place_a[at_a]] += width
        out[place_b[at_b]] += 2 * width
        words = list(map(signs.__getitem__, out.tolist()))
        digests, begin = [], 0
        for n in (n_a + n_b).tolist():
            digests.append(hashlib.sha256("".join(words[begin : begin + n])[:-1].encode()).hexdigest() if n else "")
            begin += n
        none = [np.zeros(0, np.int64)] * 4
        steps = [none, *(_distinct(*x) for x in _links(a, b, stop_a, stop_b, group_doc))]
        doc, id_a, id_b, times = _distinct(*map(np.concatenate, zip(*steps, strict=True))) if len(steps) > 2 else steps[-1]
        n_links = np.bincount(doc, weights=times, minlength=len(ids)).astype(np.int64)
        bounds = np.searchsorted(doc, np.arange(len(ids) + 1)).astype(np.int32)
        struct = pa.StructArray.from_arrays([pa.array(id_a.astype(np.int32)), pa.array(id_b.astype(np.int32)), pa.array(times)], names=["a", "b", "times"])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(slot, slot + len(ids))), pa.array(ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links), pa.array(digests),
             pa.ListArray.from_arrays(pa.array(bounds), struct)],
            names=["slot", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])
    return align


def _distinct(doc: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair of ids once for each document, in order of document."""
    key = (doc << 2 * ID_BITS) | (a << ID_BITS) | b
    order = np.argsort(key)
    key, times = key[order], times[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    key, low = key[begins], (1 << ID_BITS) - 1
    return key >> 2 * ID_BITS, (key >> ID_BITS) & low, key & low, np.add.reduceat(times, begins) if len(begins) else times


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How a byte-level BPE (a) and a SentencePiece model (b) cut every text, and which tokens meet.

    Both encode a blank and the text. Places where both end a token cut the text into groups; the
    tokens of a group are linked, each of a with each of b. The count of a pair of ids is the number
    of documents that hold it linked.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair has the highest
    count of all with its a id), count_sum (of the counts of all links), groups_sha256 (of the ids,
    as a1,a2|b1;a3|b2,b3). A null or empty text, and one that the model can't spell exactly, has no
    tokens: zeros and an empty digest. Rows that repeat a doc_id are documents of their own.
    """
    aligned = written(texts(docs).mapInArrow(_align(path_a, path_b), _ALIGNED), "aligned")
    links = aligned.select("slot", F.inline("pairs"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("docs"))
    counts = written(counts, "pair-counts")
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))  # a row for each id of the vocabulary at most
    rated = counts.join(highest, "a").select("a", "b", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    often = F.col("docs") >= _least_count(counts)
    sums = [F.sum(F.col("times") * F.col("docs")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best")]
    # Few pairs make up most links: those are looked up where the links are read, the others by a join.
    frequent = F.broadcast(rated.where(often))
    near = links.join(frequent, ["a", "b"]).groupBy("slot").agg(*sums)
    far = links.join(frequent, ["a", "b"], "left_anti").join(rated.where(~often), ["a", "b"]).groupBy("slot").agg(*sums)
    found = near.union(far).groupBy("slot").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.drop("pairs").join(found, "slot", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def _least_count(counts: DataFrame) -> int:
    """The smallest power of two that no more than FREQUENT_PAIRS pairs reach with their count."""
    sizes = dict(counts.groupBy(F.floor(F.log2("docs")).alias("power")).count().collect())
    power, total = max(sizes, default=0) + 1, 0
    while power and total + sizes.get(power - 1, 0) <= FREQUENT_PAIRS:
        power -= 1
        total += sizes.get(power, 0)
    return 1 << power


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table under a byte-level BPE and a SentencePiece model."""
    return align_tokens(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
