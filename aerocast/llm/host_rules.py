"""Quality rules per document, and verdicts on whole hosts from how often their documents fail."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.frames import table, texts, written

SEPARATOR = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_RATE = 0.8
#: The documents of a host meet its verdict in so many shares, so that a very large host is no single task.
HOST_SHARES = 64


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value computed once per row, also where use reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs at least twice in the text."""
    def covered(places: Column) -> Column:
        # Sorted window starts: each covers up to the next start, eight words at most.
        return F.aggregate(
            F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n,
        )

    def repeated(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _with(ranked, lambda r: _with(
            F.array_sort(F.transform(
                F.filter(r, lambda x, k: F.coalesce(F.get(r, k - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(r, k + 1)["h"] == x["h"], F.lit(False))),
                lambda x: x["i"])),
            covered))

    def joined(codes: Column, step: int) -> Column:
        # From hashes of `step` words at every place to hashes of twice as many.
        left, right = F.slice(codes, 1, F.size(codes) - step), F.slice(codes, step + 1, F.size(codes) - step)
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    def distinct(codes: Column) -> Column:
        return F.size(F.array_distinct(codes)) == F.size(codes)

    def count(codes: Column) -> Column:
        half = _with(joined(codes, 1), lambda pairs: joined(pairs, 2))
        return F.when(F.size(codes) <= WINDOW, F.lit(0)).otherwise(_with(
            half,
            lambda h: F.when(distinct(h), F.lit(0)).otherwise(_with(
                joined(h, 4), lambda w: F.when(distinct(w), F.lit(0)).otherwise(repeated(w))))))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), count)


def measure(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """The figures the rules judge, one row per document, with its host and the base verdict.

    The figures are written as computed and unpacked from the table: unpacked in one plan, each
    field would compute the words and windows of its text again.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    measured = written(texts(docs, F.col(host_col).cast("string").alias("host")).select(
        "doc_id", "host",
        (F.size(F.split(text, SYMBOL)) - 1).cast("bigint").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _with(F.split(text, SEPARATOR), lambda parts: _with(F.array_remove(parts, ""), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            (F.length(text) - F.size(parts) + 1).cast("bigint").alias("word_chars"),
            _repeat_words(w).cast("bigint").alias("n_repeat_words")))).alias("by_word"),
    ), "document-figures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.select("*", "by_word.*").drop("by_word").withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Failure rate of each host, shrunk towards the rate that hosts share, and its verdict.

    The prior is the beta distribution with the mean and variance of the hosts' own rates
    (method of moments), so a host with few documents is judged mostly by what is usual.
    Returns host, n_docs, n_failed, rate, host_failed.
    """
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("bigint")).alias("n_failed"))
    own = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(F.avg(own).alias("mean"), F.var_pop(own).alias("spread"))
    # Mean and variance kept off the ends, where no beta distribution has them.
    mean = F.greatest(F.lit(0.001), F.least(F.lit(0.999), F.col("mean")))
    spread = F.greatest(F.lit(1e-6), F.least(0.9 * mean * (1 - mean), F.col("spread")))
    weight = mean * (1 - mean) / spread - 1
    prior = moments.select((mean * weight).alias("failures"), weight.alias("weight"))
    rate = (F.col("n_failed") + prior.select("failures").scalar()) / (F.col("n_docs") + prior.select("weight").scalar())
    return hosts.withColumn("rate", rate).withColumn("host_failed", F.col("rate") > max_rate)


def judge(docs: DataFrame, host_col: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Figures and verdict for every document.

    A document fails by itself (fewer than 20 words, or over 30 % of its words in repeated
    8-word windows) or with its host, when the host's shrunk failure rate is over max_rate.
    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.

    A null text counts as empty and so fails. A document without a host is judged by itself alone.
    Rows that repeat a doc_id are judged one by one. No rows give no rows.
    """
    measured = measure(docs, host_col)
    failed = host_verdicts(measured, max_rate).where("host_failed").select(
        "host", "host_failed", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))).alias("share"))
    shared = measured.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(HOST_SHARES)).cast("int"))
    return shared.join(failed, ["host", "share"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_failed").isNull()).alias("kept"))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Null and empty texts fail. A doc_id goes with all its rows if one of them fails; rows without one stay.
    """
    rejected = judge(docs).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures and verdicts for every row of the documents table, with source as the host."""
    return judge(table(spark, folder, "documents"))
