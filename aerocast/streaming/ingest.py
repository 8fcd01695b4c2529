"""Streaming staging ingest: landed monitoring responses are held until their run succeeds.

One query joins the stream of responses with the stream of success events. Spark's state store keeps
whichever half came first, over restarts too, and hands a response on once its run has succeeded. Large
states fit better into the RocksDB state store, which a session chooses with
`spark.sql.streaming.stateStore.providerClass`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.plans.warehouse import Warehouse
from aerocast.scale import LOCAL_TZ, MONITORING
from aerocast.sources.landing import Landing
from aerocast.sources.responses import measurement_candidates, ok_responses, within_run_first

STAGED = "stream_staged_measurements"
QUARANTINE = "stream_quarantine_measurements"
#: The responses of a run are dealt out in so many shares, so that a large run is no single task.
RUN_SHARES = 16


def _with_stored(wh: Warehouse, name: str, rows: DataFrame, runs: DataFrame) -> DataFrame:
    """New rows together with those stored for the same runs."""
    if not wh.exists(name):
        return rows
    return rows.unionByName(wh.staged_rows(name, rows.schema, runs))


def _stage(wh: Warehouse, tz: str, batch: DataFrame, batch_id: int) -> None:
    """Adds the batch's readings to their runs. Only these runs are written, and writing them twice is harmless."""
    candidates = wh.materialize(measurement_candidates(batch, tz).drop("repeats"))
    runs = candidates.select("run_id").distinct()
    good = candidates.filter("reject is null").select(
        "run_id", "station_id", "indicator_id", "measured_at", "value", "item_id", "response_id", "position")
    staged = within_run_first(_with_stored(wh, STAGED, good, runs), ["run_id", "station_id", "indicator_id", "measured_at"], ["response_id", "position"])
    wh.stage(staged, STAGED)
    bad = _with_stored(wh, QUARANTINE, candidates.filter("reject is not null"), runs).dropDuplicates(["response_id", "position", "run_id"])
    wh.stage(bad, QUARANTINE)


def staging_stream_ingest(spark: SparkSession, landing: Landing, wh: Warehouse, tz: str = LOCAL_TZ,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the ingest; returns the streaming query.

    With `available_now` it takes in what has landed and stops; otherwise it keeps running.
    """
    share = F.pmod(F.xxhash64("response_id"), F.lit(RUN_SHARES)).cast("int")
    responses = ok_responses(landing.stream("measurement_responses", max_files_per_trigger)).select(
        "response_id", "run_id", "station_id", "indicator_id", "http_status", "body", share.alias("share"))
    succeeded = landing.stream("run_events", max_files_per_trigger).filter(
        (F.col("event") == "finish") & (F.col("status") == "success") & (F.col("source") == MONITORING)).select(
        "run_id", F.explode(F.sequence(F.lit(0), F.lit(RUN_SHARES - 1))).alias("share"))
    writer = (responses.join(succeeded, ["run_id", "share"]).writeStream
              .foreachBatch(lambda df, bid: _stage(wh, tz, df, bid))
              .option("checkpointLocation", wh.path("_checkpoints/ingest")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
