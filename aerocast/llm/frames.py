"""Shared steps of the corpus operators: their input columns, written tables, links to groups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.session import job_folder


#: Fewer keys than this can hold more than one in so many rows each.
HOT_KEYS = 1000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, *more: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id as bigint, the text with null as empty, and the named further columns.

    Every other column is left behind, so none can clash with what an operator adds. A row
    without an id can be neither reported nor kept apart from others, and is left out.
    """
    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        *more,
    )


def free_name(name: str, df: DataFrame) -> str:
    """The name, with underscores behind it until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def join_values(rows: DataFrame, values: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join with values, which has one row for each key, and in `n` how many of the rows have that key.

    Keys that hold more than one in HOT_KEYS of the total rows are sent to every task, and their rows are
    dealt by a hash of the whole row, so no task gets all rows of a frequent key. The last key is a bigint.
    """
    found = F.struct(*[c for c in values.columns if c not in (*keys, "n")])
    hot = F.col("n") > total / HOT_KEYS
    dealt = rows.join(F.broadcast(values.where(hot).select(*keys, found.alias("_hot"))), keys, "left")
    dealt = dealt.withColumn("_key", F.when(F.col("_hot").isNull(), F.col(keys[-1])).otherwise(F.xxhash64(*rows.columns)))
    rest = values.where(~hot).select(*keys[:-1], F.col(keys[-1]).alias("_key"), found.alias("_rest"))
    return dealt.join(rest, [*keys[:-1], "_key"], "left").select(
        *rows.columns, F.coalesce("_hot", "_rest").alias("_found")).where("_found is not null").select(*rows.columns, "_found.*")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder: computed once, and safe from lost executors."""
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Splits a stream sorted by the keys into one table for each distinct key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        rows = list(zip(*columns, strict=True))
        begin = 0
        for i, key in enumerate(rows):
            if key != last:
                if i > begin:
                    held.append(batch.slice(begin, i - begin))
                if held:
                    yield pa.Table.from_batches(held)
                held, begin, last = [], i, key
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


def components(links: DataFrame, name: str = "links") -> DataFrame:
    """Groups of ids joined by links: one row (doc_id, component_id) for each id in any link.

    links has bigint columns a and b. component_id is the smallest id of the group. Alternates
    large-star and small-star steps: each hangs the neighbours of an id on the smallest of them,
    until every id hangs on its group's smallest. The smallest neighbour is a partial aggregate
    joined back by join_values, so an id with very many links is never gathered in one task.
    """
    def smallest(pairs: DataFrame, total: int) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("*").alias("n"))
        return join_values(pairs, least, ["u"], total)

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), name)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        total = 2 * state[0]
        large = smallest(both, total).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        hung = smallest(large, total)
        small = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(hung.select("u", F.col("m").alias("v")))
        edges = written(small.where("u <> v").distinct(), name)
    groups = edges.groupBy("u").agg(F.min("v").alias("component_id")).withColumnRenamed("u", "doc_id")
    roots = edges.select(F.col("v").alias("doc_id"), F.col("v").alias("component_id")).distinct()
    return groups.union(roots)
