"""Warehouse tables on Parquet: staging partitioned by ranges of runs, the fact by UTC date.

Parquet has no MERGE, so the fact upsert rewrites only the dates a batch touches: the stored
rows of those dates and the incoming rows are merged, and the result replaces exactly those
partitions (dynamic partition overwrite). Staged rows are replaced per
run, so re-staging a run is harmless. A range of runs shares a folder: loads run every hour, and a
folder for each would take longer to write and list than its rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from aerocast.operators.fact import (
    merge_candidates,
    staged_candidates,
    stored_candidates,
)
from aerocast.schemas import FACT, FACT_COLUMNS, STAGED_FORECASTS, STAGED_MEASUREMENTS

FACT_PARTITION = "ts_date"
#: Staging tables hold the runs of each range of so many ids in one partition.
RUNS_PER_PARTITION = 500
RUN_PARTITION = "run_range"
#: A task keeps up to this many files of a new staging table open; rows of further ranges are sorted first.
OPEN_FILES = 8
STORED_FACT = StructType(FACT.fields + [StructField(FACT_PARTITION, DateType())])


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes that put each row into the open file of its partition, instead of sorting all rows before."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class Warehouse:
    """Tables under one root folder, addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf).exists(p)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """A stored table; with `schema`, an empty or missing table reads as no rows."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    @staticmethod
    def _clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
        """Cluster rows by the table's partition columns before a partitioned write, so each
        partition gets few files; adaptive execution still splits a partition that is too
        large and merges small ones."""
        return df.hint("rebalance", *partition_by) if partition_by else df

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        writer = self._clustered(df, partition_by).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        parts = partition_by or []
        fields = [f for f in df.schema.fields if f.name not in parts] + [df.schema[c] for c in parts]
        return self.read(name, StructType(fields))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Overwrite only the partitions present in `df`; others are untouched."""
        (self._clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = self._clustered(df, partition_by).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to a new scratch table and read it back, cutting its lineage; later jobs
        over it read columnar files instead of recomputing the plan."""
        path = self.path(f"_scratch/m-{uuid.uuid4().hex[:12]}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # Staging -----------------------------------------------------------------------------
    @staticmethod
    def _ranged(df: DataFrame) -> DataFrame:
        return df.withColumn(RUN_PARTITION, F.floor(F.col("run_id") / RUNS_PER_PARTITION))

    def stage(self, staged: DataFrame, name: str) -> None:
        """Replace the staged rows of the runs present in `staged`; those of other runs stay."""
        rows = self._ranged(staged)
        if self.exists(name):
            rows = self.materialize(rows)
            runs = rows.select(RUN_PARTITION, "run_id").distinct()
            others = self.read(name, rows.schema).join(runs.select(RUN_PARTITION), RUN_PARTITION, "left_semi") \
                .join(runs, [RUN_PARTITION, "run_id"], "left_anti")
            rows = self.materialize(rows.unionByName(others))
        self.replace_partitions(rows, name, [RUN_PARTITION])

    def begin_staged(self, parsed: DataFrame, name: str, staged: Column) -> DataFrame:
        """Write parsed rows to a new staging table in one go, and return those that `staged` does not hold for.

        Those lie in the table without a range of runs, where no reader of staged rows meets them.
        """
        ranged = self._ranged(parsed)
        rows = ranged.withColumn(RUN_PARTITION, F.when(staged, F.col(RUN_PARTITION)))
        with _unsorted_writes(rows.sparkSession):
            rows.write.mode("append").partitionBy(RUN_PARTITION).parquet(self.path(name))
        return self.read(name, ranged.schema).filter(F.col(RUN_PARTITION).isNull()).drop(RUN_PARTITION)

    def by_runs(self, responses: DataFrame) -> DataFrame:
        """Responses such that each task has those of few ranges of runs, and a write by range few files.

        They mostly landed in the order of their runs. Where they did not, they are shuffled before they are parsed.
        """
        met = self._ranged(responses.select("run_id")).select(F.spark_partition_id().alias("task"), RUN_PARTITION).distinct()
        n, tasks, ranges = met.agg(F.count("*"), F.count_distinct("task"), F.count_distinct(RUN_PARTITION)).first()
        if n <= 2 * (tasks + ranges):
            return responses
        return self._clustered(self._ranged(responses), [RUN_PARTITION]).drop(RUN_PARTITION)

    def add_staged(self, rows: DataFrame, name: str) -> None:
        """Add rows to those staged for their runs."""
        self.append(self._ranged(rows), name, [RUN_PARTITION])

    def staged(self, name: str, runs: DataFrame | None = None) -> DataFrame:
        """A staging table, run_id first; with `runs`, only their rows."""
        schema = STAGED_FORECASTS if "forecast" in name else STAGED_MEASUREMENTS
        return self.staged_rows(name, schema, runs).select("run_id", *[c for c in schema.names if c != "run_id"])

    def staged_rows(self, name: str, schema: StructType, runs: DataFrame | None = None) -> DataFrame:
        """The rows of any table written by `stage`, whose columns are those of `schema`."""
        df = self.read(name, StructType([*schema.fields, StructField(RUN_PARTITION, LongType())]))
        df = df.filter(F.col(RUN_PARTITION).isNotNull())
        if runs is not None:
            # The join on the range lets Spark leave out the partitions of other runs.
            df = df.join(self._ranged(runs.select("run_id")), [RUN_PARTITION, "run_id"], "left_semi")
        return df.select(schema.names)

    # Fact --------------------------------------------------------------------------------
    def fact(self) -> DataFrame:
        return self.read("fact", STORED_FACT).select(FACT_COLUMNS)

    def write_fact(self, fact: DataFrame) -> DataFrame:
        """Replace the whole fact (after de-duplicating it to one row per key)."""
        merged = merge_candidates(stored_candidates(fact.select(FACT_COLUMNS)))
        self.overwrite(merged.withColumn(FACT_PARTITION, F.to_date("ts_hour")), "fact", [FACT_PARTITION])
        return self.fact()

    def written_dates(self) -> DataFrame:
        """ts_date: the dates that the last upsert wrote."""
        return self.read("written_dates", StructType([StructField(FACT_PARTITION, DateType())]))

    def fact_of_written_dates(self) -> DataFrame:
        """The fact of these dates; no other date is read. A calendar has few dates, so they are named in the filter."""
        dates = [r[FACT_PARTITION] for r in self.written_dates().collect()]
        return self.read("fact", STORED_FACT).filter(F.col(FACT_PARTITION).isin(dates)).select(FACT_COLUMNS)

    def upsert_fact(self, staged_measured: DataFrame | None, staged_forecast: DataFrame | None) -> DataFrame:
        """Apply staged rows to the stored fact, rewriting only the touched dates (see `written_dates`)."""
        parts = staged_candidates(staged_measured, staged_forecast)
        if not parts:
            return self.fact()
        incoming = self.materialize(reduce(DataFrame.unionByName, parts)).withColumn(FACT_PARTITION, F.to_date("ts_hour"))
        touched = self.overwrite(incoming.select(FACT_PARTITION).distinct().coalesce(1), "written_dates")
        # The first and last touched date bound the partitions that are read at all.
        first, last = (touched.agg(end(FACT_PARTITION)).scalar() for end in (F.min, F.max))
        stored = self.read("fact", STORED_FACT).filter(F.col(FACT_PARTITION).between(first, last)) \
            .join(touched, FACT_PARTITION, "left_semi").select(FACT_COLUMNS)
        merged = merge_candidates(stored_candidates(stored), incoming.drop(FACT_PARTITION)) \
            .withColumn(FACT_PARTITION, F.to_date("ts_hour"))
        # The new files take the place of the old ones only when all are written, so the table may be read meanwhile.
        self.replace_partitions(merged, "fact", [FACT_PARTITION])
        return self.fact()

    def empty_fact(self) -> DataFrame:
        return self.spark.createDataFrame([], FACT)


__all__ = ["Warehouse", "FACT_PARTITION", "STORED_FACT"]
