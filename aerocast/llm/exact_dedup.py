"""Exact duplicates: sorted digest runs merged up a tree, and the survivors sent back down it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.frames import table, texts, written

FAN_IN = 8
_TEXT = ["text_sha256", "n_bytes"]


def resolve_copies(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: which document stays for its text, and how many share it.

    Returns doc_id, keep_id, group_size, kept, text_sha256. Texts are equal when their SHA-256
    and their length in bytes agree; the largest doc_id of equal texts stays.

    Each input partition writes its digests as one sorted run. In each round, fan_in neighbouring
    runs merge into one that keeps a single row per text, until one run is left. Survivors of
    texts with copies then go down the same tree, so that a text held by a large share of all
    documents is never gathered in one task: a run passes at most fan_in rows of it.

    A null text counts as empty, and empty texts equal each other. Rows that repeat a doc_id each
    count in group_size and share its fate. No rows give no rows.
    """
    digests = texts(docs).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("n_bytes"),
        F.spark_partition_id().alias("run"),
    )
    digests = written(digests.sortWithinPartitions("text_sha256"), "digest-runs")
    last_run = digests.agg(F.max("run")).first()[0] or 0

    levels = [digests.groupBy(*_TEXT, "run").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))]
    while last_run:
        last_run //= fan_in
        merged = levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        levels.append(merged.groupBy(*_TEXT, "run").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))

    found = levels.pop().where("group_size > 1")
    while levels:
        below = levels.pop().select(*_TEXT, F.col("run").alias("own_run"), F.floor(F.col("run") / fan_in).cast("int").alias("run"))
        found = below.join(found, [*_TEXT, "run"]).drop("run").withColumnRenamed("own_run", "run")

    return digests.join(found, [*_TEXT, "run"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns.

    Null texts are copies of empty ones. Rows that repeat a staying doc_id stay too, as do rows without one.
    """
    dropped = resolve_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays for every row of the documents table."""
    return resolve_copies(table(spark, folder, "documents"))
