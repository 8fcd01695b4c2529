"""Quality classifier: perplexity under a Kneser-Ney model of trusted text, judged per language.

The model sees words as pieces of up to PIECE characters, so that new words are judged by how they are
spelled, and scripts without spaces are judged too. It predicts each piece from the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.frames import table, texts, written
from aerocast.llm.wordhash import Block, mix, text_blocks

PIECE = 3
#: Trusted documents between these quantiles of their language set the range that is kept ...
QUANTILES = (0.005, 0.995)
#: ... widened on both sides by this share, and more for short texts, whose perplexity varies more.
MARGIN = 0.15
SHORT_MARGIN = 4.0
#: Pairs, pieces and histories that make up more than one in so many of the trusted text are looked up
#: where a text is read, unless they were seen once only. There can't be more than this many of each, whatever
#: the size of the corpus. Most of a model was seen once, and texts ask for that in corpora of every size.
COMMON = 1 << 24
#: Up to this many ids of trusted documents go to every task (about 40 bytes each); beyond, texts are shuffled to meet them.
SENT_IDS = 1 << 22

#: Every task holds up to this many bits, which tell most grams that the model lacks from its rarer ones.
RARE_BITS = 1 << 27

_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_INNER = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)
#: A pair of pieces is one number, history above piece. What is known of a piece alone, or of a history
#: alone, is found under the piece's number less one of these.
_ALONE, _HISTORY = 1 << 62, 1 << 61


def _pieces(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pieces of the block's words, and the range of pieces of each row."""
    chars = np.flatnonzero((block.data & 0xC0) != 0x80)
    word = np.searchsorted(block.starts, chars, side="right") - 1
    inside = word >= 0
    inside[inside] = chars[inside] < block.ends[word[inside]]
    chars, word = chars[inside], word[inside]
    place = np.arange(len(chars)) - np.searchsorted(chars, block.starts)[word]
    first = place % PIECE == 0
    starts, word, place = chars[first], word[first], place[first]
    ends = np.minimum(np.append(starts[1:], len(block.data)), block.ends[word])
    hashes = Block(0, block.offsets, block.data, starts, ends, block.bounds).hashes()
    return hashes + (place > 0) * _INNER, np.searchsorted(starts, block.offsets)


def _steps(symbols: np.ndarray, bounds: np.ndarray, model: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, history and symbol of each step through the rows' symbols and the end of each row.

    A symbol is a number of 31 bits, the lowest of which is the model of the row; in a very large corpus, some
    rare symbols share a number and count as one. Rows without symbols have no steps.
    """
    n = np.diff(bounds)
    sizes = np.where(n > 0, n + 1, 0)
    ends = np.cumsum(sizes)
    row = np.repeat(np.arange(len(n)), sizes)
    last = np.zeros(len(row), dtype=bool)
    last[ends[n > 0] - 1] = True
    symbol = np.full(len(row), _END)
    symbol[~last] = symbols
    model = model.astype(np.uint64)
    coded = lambda x, m: (mix(x + m) >> np.uint64(33) & ~_ONE | m).astype(np.int64)
    symbol = coded(symbol, model[row])
    history = np.roll(symbol, 1)
    history[(ends - sizes)[n > 0]] = coded(_START, model[n > 0])
    return row, history, symbol


def _pair(history: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return history << 32 | symbol


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of pieces with their counts."""
    for batch in batches:
        sides = batch.column(1).to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column(0), 1 << 22):
            # Each text trains the model that judges the texts of the other half.
            _, history, symbol = _steps(*_pieces(block), 1 - sides[block.first : block.first + block.rows])
            pairs, n = np.unique(_pair(history, symbol), return_counts=True)
            for begin in range(0, len(pairs), 1 << 16):
                own = slice(begin, begin + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[own]), pa.array(n[own])], names=["pair", "n"])


def _discount(grams: DataFrame) -> Column:
    """Modified Kneser-Ney discounts of counts 1, 2 and 3 or more, from the counts of counts."""
    n = [float(x or 0) for x in grams.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    d = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) if n[k - 1] else 0.5 * k for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])


@dataclass(frozen=True)
class Model:
    """Two interpolated modified Kneser-Ney models, each of one half of the trusted texts.

    The surprise of a piece is the bits of an unknown piece, and those that the table adds for the piece,
    for its history and for the pair; what has no row adds nothing. Common pairs have their whole surprise.
    """

    grams: DataFrame  # gram, bits, common
    unknown: tuple[float, float]


def fit(trusted: DataFrame) -> Model:
    """The models of trusted texts; trusted has text and side (0 or 1).

    Texts of side 0 train the model for side 1, and the other way round, so no text is judged by a model
    that has seen it.
    """
    counted = trusted.select("text", "side").mapInArrow(_count, "pair bigint, n bigint")
    pairs = written(counted.groupBy("pair").agg(F.sum("n").alias("n")), "pairs").withColumns(
        {"history": F.shiftright("pair", 32), "piece": F.col("pair").bitwiseAND((1 << 32) - 1)})
    # A shorter gram counts the different pieces seen before it.
    singles = written(pairs.groupBy("piece").agg(F.count("*").alias("n"), F.sum("n").alias("times")), "pieces")
    single_cut, pair_cut = _discount(singles), _discount(pairs)
    histories = written(pairs.groupBy("history").agg(F.sum("n").alias("total"), (F.sum(pair_cut) / F.sum("n")).alias("weight")), "histories")

    side = F.col("piece").bitwiseAND(1)
    sums = {r.side: r for r in singles.groupBy(side.alias("side")).agg(
        F.sum("n").alias("n"), F.sum("times").alias("times"), F.sum(single_cut).alias("cut"), F.count("*").alias("kinds")).collect()}
    # A piece that the model does not know has an equal share with all known ones.
    unknown = [sums[k].cut / sums[k].n / (sums[k].kinds + 1) if k in sums else 1.0 for k in (0, 1)]
    by_side = lambda values: F.when(side == 0, float(values[0])).otherwise(float(values[1]))
    rare = max(1.0, sum(r.times for r in sums.values()) / COMMON)

    alone = (F.col("n") - single_cut) / by_side([sums[k].n if k in sums else 1 for k in (0, 1)]) + by_side(unknown)
    shares = singles.select("piece", alone.alias("alone"), "times")
    both = pairs.join(shares.select("piece", "alone"), "piece").join(histories, "history").withColumn("unseen", F.col("weight") * F.col("alone"))
    both = both.withColumn("p", (F.col("n") - pair_cut) / F.col("total") + F.col("unseen")).withColumn("common", F.col("n") > rare)
    grams = both.select(
        F.col("pair").alias("gram"),
        F.when(F.col("common"), -F.log2("p")).otherwise(F.log2(F.col("unseen") / F.col("p"))).alias("bits"), "common",
    ).union(shares.select(F.col("piece") - _ALONE, F.log2(by_side(unknown) / F.col("alone")), F.col("times") > rare)
    ).union(histories.select(F.col("history") - _HISTORY, -F.log2("weight"), F.col("total") > rare))
    return Model(written(grams, "language-model"), tuple(-float(np.log2(x)) for x in unknown))


_ASKED = "slot bigint, gram bigint, times bigint, doc struct<doc_id: bigint, lang: string, n_words: bigint, n_pieces: bigint, n_runs: bigint, bits: double>"


def _rare_marks(grams: DataFrame) -> np.ndarray:
    """Bits in words of 64, with one set for each of the grams; some share a bit. There are 16 bits a gram, or RARE_BITS."""
    size = min(1 << (16 * grams.count() + 63).bit_length(), RARE_BITS)
    place = F.col("gram").bitwiseXOR(F.shiftright("gram", 33)).bitwiseAND(size - 1)
    words = grams.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    marks = np.zeros(size >> 6, dtype=np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marks


def _marked(marks: np.ndarray, grams: np.ndarray) -> np.ndarray:
    place = (grams ^ grams >> 33) & (64 * len(marks) - 1)
    return (marks[place >> 6] >> (place & 63) & 1).astype(bool)


def _ask(common, unknown: tuple[float, float]):
    """For each text a row with what is known of it already, and rows of the rarer grams it depends on."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values, rare = common.value
        slot = TaskContext.get().partitionId() << 40

        def find(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if not len(known):
                return np.zeros(len(grams), dtype=bool), np.zeros(len(grams))
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            return known[at] == grams, values[at]

        for batch in batches:
            ids, langs = batch.column(0), batch.column(2)
            sides = batch.column(3).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                own, size = sides[block.first : block.first + block.rows], block.rows
                row, history, word = _steps(block.hashes(), block.bounds, own)
                runs = np.bincount(row[np.unique(_of_row(_pair(history, word), row), return_index=True)[1]], minlength=size)
                row, history, piece = _steps(*_pieces(block), own)
                pieces = np.bincount(row, minlength=size)
                pair = _pair(history, piece)
                here, bits = find(pair)
                total = np.bincount(row[here], weights=bits[here], minlength=size).astype(float)
                row, pair, history, piece = (x[~here] for x in (row, pair, history, piece))
                total += np.bincount(row, weights=np.array(unknown)[own[row]], minlength=size)
                asked = [(row, pair)]
                for grams in (piece - _ALONE, history - _HISTORY):
                    here, bits = find(grams)
                    total += np.bincount(row[here], weights=bits[here], minlength=size)
                    asked.append((row[~here], grams[~here]))
                rows, grams = (np.concatenate(x) for x in zip(*asked, strict=True))
                in_model = _marked(rare, grams)
                rows, grams = rows[in_model], grams[in_model]
                _, at, times = np.unique(_of_row(grams, rows), return_index=True, return_counts=True)
                order = np.argsort(rows[at], kind="stable")
                at, times = at[order], times[order]
                words = np.diff(block.bounds)
                docs = pa.StructArray.from_arrays([
                    ids.slice(block.first, size), langs.slice(block.first, size), *map(pa.array, (words + (words > 0), pieces, runs, total))],
                    names=["doc_id", "lang", "n_words", "n_pieces", "n_runs", "bits"])
                slots = slot + np.arange(size)
                slot += size
                names = ["slot", "gram", "times", "doc"]
                # A text's own row goes wherever its slot leads.
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(_of_row(slots, slots)), pa.array(np.zeros(size, np.int64)), docs], names=names)
                yield pa.RecordBatch.from_arrays([
                    pa.array(slots[rows[at]]), pa.array(grams[at]), pa.array(times), pa.nulls(len(at), docs.type)], names=names)
    return ask


def _of_row(gram: np.ndarray, row: np.ndarray) -> np.ndarray:
    """A number for each gram of each row."""
    return gram ^ mix(row.astype(np.uint64) + _INNER).view(np.int64)


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang, n_words, perplexity and fresh of each whole text; the last two are null without words.

    perplexity is that of a piece. n_words counts the end of a text as a word. fresh is the share of the
    text's word pairs that are no repeats. Common grams are looked up where a text is read; the text sends its distinct
    others, with their counts, to meet the model, but for those that the model is known to lack.
    """
    often = model.grams.where("common").select("gram", "bits").toArrow()
    grams, bits = often["gram"].to_numpy(), often["bits"].to_numpy()
    order = np.argsort(grams)
    common = docs.sparkSession.sparkContext.broadcast((grams[order], bits[order], _rare_marks(model.grams.where("not common"))))
    asked = halves(docs).select("doc_id", "text", "lang", "side").mapInArrow(_ask(common, model.unknown), _ASKED)
    met = asked.join(model.grams.where("not common").select("gram", F.col("bits").alias("more")), "gram", "left")
    sums = met.groupBy("slot").agg(
        F.max("doc").alias("doc"), F.sum(F.coalesce(F.col("times") * F.col("more"), F.lit(0.0))).alias("more")).select("doc.*", "more")
    with_words = lambda value: F.when(F.col("n_words") > 0, value)
    return sums.select(
        "doc_id", "lang", "n_words", with_words(F.pow(F.lit(2.0), (F.col("bits") + F.col("more")) / F.col("n_pieces"))).alias("perplexity"),
        with_words(F.col("n_runs") / F.col("n_words")).alias("fresh"))


def halves(docs: DataFrame) -> DataFrame:
    """doc_id, text, lang, and the half (side 0 or 1) that a text and all its copies belong to."""
    return texts(docs, F.col("lang").cast("string").alias("lang")).withColumn("side", F.xxhash64("text").bitwiseAND(1))


def classify(docs: DataFrame, labels: DataFrame, quantiles: tuple[float, float] = QUANTILES, margin: float = MARGIN) -> DataFrame:
    """Whether each document reads like trusted text of its language.

    Returns doc_id, lang, perplexity, low, high, fresh, least_fresh, kept. Trusted documents are those labelled good
    and not toxic. Each half of them trains the model that judges the other half. low and high are
    the quantiles of their perplexity in each language, widened by margin and by 4 / sqrt(n) for
    texts of n words; least_fresh is the lower quantile of fresh, widened likewise. Documents between
    low and high are kept, unless they repeat themselves more than least_fresh allows.

    Documents without a language are a group like any other. A group without trusted documents is
    judged by the quantiles of all trusted documents. Documents without words (null or empty texts
    too) can't be judged and are kept, as are all if none is trusted. Rows that repeat a doc_id are judged one by one.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    few = trusted.count() <= SENT_IDS
    model = fit(halves(docs.join(F.broadcast(trusted) if few else trusted, "doc_id", "left_semi")))
    scored = written(perplexities(docs, model), "perplexities")
    usual = scored.join(trusted, "doc_id", "left_semi")
    ranges = [F.percentile_approx("perplexity", list(quantiles), 10_000), F.percentile_approx("fresh", quantiles[0], 10_000)]
    own = usual.groupBy(F.col("lang").alias("own")).agg(ranges[0].alias("own_q"), ranges[1].alias("own_least"))
    all_q, all_least = usual.agg(*ranges).first()
    room = 1 + margin + SHORT_MARGIN / F.sqrt(F.greatest("n_words", F.lit(1)))
    found = scored.join(own, F.col("lang").eqNullSafe(F.col("own")), "left").withColumns({
        "q": F.coalesce("own_q", F.lit(all_q).cast("array<double>")), "least": F.coalesce("own_least", F.lit(all_least).cast("double"))})
    judged = found.select(
        "doc_id", "lang", "perplexity", (F.col("q")[0] / room).alias("low"), (F.col("q")[1] * room).alias("high"),
        "fresh", (F.col("least") / room).alias("least_fresh"))
    usual_text = F.col("perplexity").between(F.col("low"), F.col("high")) & (F.col("fresh") >= F.col("least_fresh"))
    kept = F.coalesce(usual_text, F.lit(True))
    return judged.withColumn("kept", kept)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the documents table judged by a model of its trusted documents."""
    return classify(table(spark, folder, "documents"), table(spark, folder, "labels"))
