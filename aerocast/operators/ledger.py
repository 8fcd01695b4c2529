"""The run ledger: a fold of start and finish events into one row per load run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.scale import FORECAST, MONITORING

ERROR_MESSAGE_CHARS = 500


def run_ledger(events: DataFrame, offered: DataFrame | None = None) -> DataFrame:
    """One row per run_id from its events, whatever their arrival order.

    Copies of an event (same event_id) are identical, so they fold to the same result and need
    no separate de-duplication. `offered` holds (run_id, source, n_offered); rows_loaded is set
    from it for successful runs only (0 when the run offered nothing).
    """
    is_start = F.col("event") == F.lit("start")
    is_finish = F.col("event") == F.lit("finish")
    folded = events.groupBy("run_id").agg(
        F.max_by(F.struct("source", "event_at", "params"),
                 F.when(is_start, F.struct("event_at", "event_id"))).alias("s"),
        F.max_by(F.struct("event_at", "status", "error_message"),
                 F.when(is_finish, F.struct("event_at", "event_id"))).alias("f"),
        F.max("source").alias("any_source"),
    )
    status = F.coalesce(F.col("f.status"), F.lit("running"))
    ledger = folded.select(
        "run_id",
        F.coalesce(F.col("s.source"), F.col("any_source")).alias("source"),
        F.col("s.event_at").alias("started_at"),
        F.col("f.event_at").alias("finished_at"),
        status.alias("status"),
        F.col("s.params").alias("params"),
        F.when(status == F.lit("failed"),
               F.substring(F.col("f.error_message"), 1, ERROR_MESSAGE_CHARS)).alias("error_message"),
    )
    if offered is None:
        rows_loaded = F.lit(None).cast("int")
        joined = ledger
    else:
        joined = ledger.join(offered.select("run_id", "source", "n_offered"), ["run_id", "source"], "left")
        rows_loaded = F.when(F.col("status") == F.lit("success"),
                             F.coalesce(F.col("n_offered"), F.lit(0))).cast("int")
    return joined.select(
        "run_id", "source", "started_at", "finished_at", "status",
        rows_loaded.alias("rows_loaded"), "params", "error_message",
    )


def successful_runs(ledger: DataFrame, source: str | None = None) -> DataFrame:
    """(run_id, source) of runs whose ledger status is success."""
    runs = ledger.filter(F.col("status") == F.lit("success"))
    if source is not None:
        runs = runs.filter(F.col("source") == F.lit(source))
    return runs.select("run_id", "source")


def latest_successful_run(ledger: DataFrame, source: str) -> DataFrame:
    """The highest successful run_id of one feed, as a frame of at most one row."""
    return successful_runs(ledger, source).agg(F.max("run_id").alias("run_id")) \
        .filter(F.col("run_id").isNotNull())


def newest_successful_runs(ledger: DataFrame) -> DataFrame:
    """The newest successful run of each feed (monitoring and forecast)."""
    return (successful_runs(ledger).filter(F.col("source").isin(MONITORING, FORECAST))
            .groupBy("source").agg(F.max("run_id").alias("run_id")))


def only_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows whose run_id is in `runs`; a semi-join, so the runs side is never duplicated."""
    return rows.join(runs.select("run_id"), "run_id", "left_semi")
