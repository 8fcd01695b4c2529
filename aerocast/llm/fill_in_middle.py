"""Fill-in-the-middle training texts: each text cut in three and put in another order behind markers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.frames import table, texts

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: One code point. Any pattern does whose matches, one after the other, cover every text.
UNIT = "(?s:.)"
#: Percent of the texts that stay as they are, and of the others that start with their suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Units are counted in blocks of this many, so that counting a very long text takes no more memory.
BLOCK_UNITS = 1000


def n_units(text: Column, unit: str = UNIT) -> Column:
    """How many units a text has: its full blocks, and the units behind the last of them."""
    block = f"(?:{unit}){{{BLOCK_UNITS}}}+"
    rest = F.regexp_replace(text, rf"\A(?:{block})*+", "")
    return F.regexp_count(text, F.lit(block)).cast("bigint") * BLOCK_UNITS + F.regexp_count(rest, F.lit(unit))


def draws(id_col: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_col.cast("string")), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)]


def _check(markers: tuple[str, str, str]) -> None:
    """Markers must not share an end and a beginning, or one could appear where two texts meet."""
    for a in markers:
        for b in markers:
            if not a or any(a.endswith(b[:k]) for k in range(1, len(b) + (a != b))):
                raise ValueError(f"markers {a!r} and {b!r} overlap")


def _replacement(text: str) -> str:
    return re.sub(r"([\\$])", r"\\\1", text)


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = UNIT, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """doc_id, text, n (its units), form, prefix_units, middle_units and output of each document.

    The prefix ends after a random number of units, the middle after another. One match of a
    pattern that counts these units takes prefix, middle and suffix, and puts them in their new order:

    - psm: prefix, suffix, middle, each behind its marker.
    - spm: suffix, prefix, middle, likewise.
    - plain: the text as it is, for a tenth of the texts and for those that hold a marker themselves.

    A null text counts as empty; an empty text is plain. prefix_units and middle_units are null for
    plain texts. Rows that repeat a doc_id are each transformed, and alike where their texts are equal.
    """
    _check(markers)
    first, second, plain, order = draws(F.col("doc_id"), seed)
    before, behind, between = map(_replacement, markers)
    holds = F.rlike("text", F.lit("|".join(map(re.escape, markers))))
    cut = texts(docs).withColumn("n", n_units(F.col("text"), unit)).withColumns({
        "form": F.when((F.col("n") == 0) | holds | (plain % 100 >= 100 - PLAIN_PERCENT), "plain")
                 .when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"),
        "a": F.least(first % (F.col("n") + 1), second % (F.col("n") + 1)),
        "b": F.greatest(first % (F.col("n") + 1), second % (F.col("n") + 1)),
    }).withColumn("changed", F.col("form") != "plain")
    taken = lambda n: F.concat(F.lit(f"((?:{unit}){{"), n.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), taken(F.col("a")), taken(F.col("b") - F.col("a")), F.lit(r"((?s:.*+))\z"))
    new_order = F.when(F.col("form") == "spm", f"{behind}$3{before}$1{between}$2").otherwise(f"{before}$1{behind}$3{between}$2")
    return cut.select(
        "doc_id", "text", "n", "form", F.when(F.col("changed"), F.col("a")).alias("prefix_units"),
        F.when(F.col("changed"), F.col("b") - F.col("a")).alias("middle_units"),
        F.when(F.col("changed"), F.regexp_replace("text", pattern, new_order)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that fill_in_middle() turned into this output and form."""
    before, behind, between = map(re.escape, markers)
    part = "((?s:.*?))"
    prefix_first = F.regexp_replace(output, rf"\A{before}{part}{behind}{part}{between}((?s:.*+))\z", "$1$3$2")
    suffix_first = F.regexp_replace(output, rf"\A{behind}{part}{before}{part}{between}((?s:.*+))\z", "$2$3$1")
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def transformed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table transformed, with digests of each output and of the text rebuilt from it."""
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
