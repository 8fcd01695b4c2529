"""Incremental fact refresh driven by the run ledger's event stream.

Each micro-batch takes the success finish events it holds, drops runs already applied, stages
those runs from the landed responses and merges them into the fact (touched dates only), then
renews the check counts and daily accuracy of these dates and records the check results. Corrections of any age are accepted, so there is no watermark: the fact
table itself is the state, and its precedence rule (highest run wins) makes a late older run
harmless and a retried batch idempotent. Progress is kept in the stream checkpoint and in the
`applied_runs` table, which is written last in each batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import totals
from aerocast.plans.refresh import STAGED_FORECASTS, STAGED_MEASUREMENTS, append_checks, stage_all
from aerocast.plans.upkeep import renew_accuracy, renew_check_counts
from aerocast.plans.warehouse import Warehouse
from aerocast.sources.landing import Landing


def _apply_batch(landing: Landing, wh: Warehouse, indicators: DataFrame, as_of,
                 batch: DataFrame, batch_id: int) -> None:
    finished = (batch.filter((F.col("event") == F.lit("finish")) & (F.col("status") == F.lit("success")))
                .select("run_id", "source").distinct())
    if wh.exists("applied_runs"):
        finished = finished.join(wh.read("applied_runs").select("run_id"), "run_id", "left_anti")
    runs = wh.overwrite(finished.withColumn("status", F.lit("success")), f"_scratch/batch-runs-{batch_id}")
    if runs.isEmpty():
        return
    stage_all(landing, wh, runs)
    # The filter on status lets Spark prune the staging partitions of other runs.
    ids = runs.filter(F.col("status") == F.lit("success")).select("run_id")
    sm = wh.staged(STAGED_MEASUREMENTS, ids) if wh.exists(STAGED_MEASUREMENTS) else None
    sf = wh.staged(STAGED_FORECASTS, ids) if wh.exists(STAGED_FORECASTS) else None
    wh.upsert_fact(sm, sf)
    results = totals.check_results(totals.check_totals(renew_check_counts(wh), indicators), as_of)
    append_checks(wh, landing.check_history(), results, as_of, f"stream-{batch_id}")
    renew_accuracy(wh)
    wh.append(runs.select("run_id", "source", F.lit(batch_id).cast("bigint").alias("batch_id")), "applied_runs")


def incremental_refresh(spark: SparkSession, landing: Landing, wh: Warehouse, indicators: DataFrame,
                        as_of: dt.datetime | str, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream over the landed run events; returns the streaming query.

    The fact starts as the prior fact the first time. With `available_now` the query processes
    what has landed and stops; otherwise it keeps running.
    """
    if not wh.exists("fact"):
        wh.write_fact(landing.prior_fact())
    events = landing.stream("run_events", max_files_per_trigger)
    writer = (events.writeStream
              .foreachBatch(lambda df, bid: _apply_batch(landing, wh, indicators, as_of, df, bid))
              .option("checkpointLocation", checkpoint or wh.path("_checkpoints/incremental_refresh")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
