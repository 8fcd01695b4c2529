"""Access to the landing zone: one Parquet table per landed feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LANDED_TABLES = (
    "run_events",
    "measurement_responses",
    "forecast_responses",
    "station_docs",
    "indicator_docs",
    "station_catalog",
    "check_history",
    "prior_fact",
)


@dataclass(frozen=True)
class Landing:
    """The landing folder, holding `<name>.parquet` for each landed table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The landed table: one Parquet file, or a folder of files (possibly partitioned, for
        example by run_id, in which case per-run filters and semi-joins prune partitions)."""
        return self.spark.read.parquet(self.path(name))

    def schema(self, name: str) -> StructType:
        return self.table(name).schema

    def _is_folder(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a streaming source, new files picked up as they land.

        A table stored as a folder streams its files (partition folders included); a table
        stored as one file streams that file from the landing folder.
        """
        reader = self.spark.readStream.schema(self.schema(name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self._is_folder(self.path(name)):
            return reader.parquet(self.path(name))
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.folder)

    # Shorthands for the landed tables.
    def run_events(self) -> DataFrame:
        return self.table("run_events")

    def measurement_responses(self) -> DataFrame:
        return self.table("measurement_responses")

    def forecast_responses(self) -> DataFrame:
        return self.table("forecast_responses")

    def station_docs(self) -> DataFrame:
        return self.table("station_docs")

    def indicator_docs(self) -> DataFrame:
        return self.table("indicator_docs")

    def station_catalog(self) -> DataFrame:
        return self.table("station_catalog")

    def check_history(self) -> DataFrame:
        return self.table("check_history")

    def prior_fact(self) -> DataFrame:
        return self.table("prior_fact")
