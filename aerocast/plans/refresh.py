"""Batch refresh jobs that write the warehouse: rebuild, hourly refresh and the check round."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import compare, index, quality, totals
from aerocast.operators.ledger import newest_successful_runs
from aerocast.operators.staging import Feed, forecast_feed, measurement_feed, staged_as_parsed
from aerocast.plans import pipeline
from aerocast.plans.upkeep import renew_check_counts
from aerocast.plans.warehouse import Warehouse
from aerocast.sources.landing import Landing

STAGED_MEASUREMENTS = "staged_measurements"
STAGED_FORECASTS = "staged_forecasts"
QUARANTINE_MEASUREMENTS = "quarantine_measurements"
QUARANTINE_FORECASTS = "quarantine_forecasts"

# The analytical views registered over the fact after a refresh.
VIEW_NAMES = ("comparison", "pollutant_index", "overall_index", "accuracy_metrics", "hourly_error",
              "index_match")


def stage_feed(wh: Warehouse, feed: Feed, responses: DataFrame, ledger: DataFrame, table: str, quarantine: str) -> None:
    """Stage the successful runs of one feed, quarantining what cannot be parsed.

    A new table takes most rows as they are parsed; those that may repeat follow. In a table that has rows, runs are replaced.
    """
    if wh.exists(table):
        staged, rejected = feed.staging(responses, ledger, wh.materialize)
        wh.stage(staged, table)
    else:
        rest = wh.begin_staged(feed.parsed(wh.by_runs(responses), ledger, wh.materialize), table, staged_as_parsed())
        wh.add_staged(feed.first_of_run(rest.filter("reject is null")), table)
        rejected = rest.filter("reject is not null").drop("repeats")
    wh.stage(rejected, quarantine)


def stage_all(landing: Landing, wh: Warehouse, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage every successful run of both feeds."""
    stage_feed(wh, measurement_feed(), landing.measurement_responses(), ledger, STAGED_MEASUREMENTS, QUARANTINE_MEASUREMENTS)
    stage_feed(wh, forecast_feed(), landing.forecast_responses(), ledger, STAGED_FORECASTS, QUARANTINE_FORECASTS)
    return wh.staged(STAGED_MEASUREMENTS), wh.staged(STAGED_FORECASTS)


def fact_rebuild(spark: SparkSession, landing: Landing, wh: Warehouse) -> DataFrame:
    """Stage both feeds, store the prior fact, then apply every successful run onto it,
    rewriting only the dates the runs touch."""
    ledger = pipeline.ledger_status(landing)
    m, f = stage_all(landing, wh, ledger)
    wh.write_fact(landing.prior_fact())
    return wh.upsert_fact(m, f)


def analytical_views(fact: DataFrame) -> dict[str, DataFrame]:
    """The six analytical views over a fact, by name."""
    pairs = compare.comparison(fact)
    indexed = index.pollutant_index(fact)
    overall = index.overall_index(indexed)
    return {
        "comparison": pairs,
        "pollutant_index": indexed,
        "overall_index": overall,
        "accuracy_metrics": compare.accuracy_metrics(pairs),
        "hourly_error": compare.hourly_error(pairs),
        "index_match": index.index_match(overall),
    }


def register_views(spark: SparkSession, fact: DataFrame, prefix: str = "") -> dict[str, DataFrame]:
    """The six analytical views over a fact, as temporary views."""
    views = analytical_views(fact)
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return views


def append_checks(wh: Warehouse, landed_history: DataFrame, results: DataFrame,
                  as_of: dt.datetime | str, round_name: str) -> DataFrame:
    """Append one check round to the history and return the whole history.

    Each round is its own folder under `check_history`, so repeating a round (a retried batch)
    replaces it under its own test ids instead of adding it twice. New rows are written to
    scratch first, because the history they are numbered against is read in the same job.
    """
    base = landed_history.dropDuplicates(["test_id"])
    rounds = wh.path("check_history")
    if wh.exists("check_history"):
        stored = wh.spark.read.parquet(rounds)
        repeated = stored.filter(F.col("round") == F.lit(round_name)).agg(F.min("test_id")).first()[0]
        later = F.lit(repeated is None) | (F.col("test_id") < F.lit(repeated))
        base = base.unionByName(stored.filter(F.col("round") != F.lit(round_name)).drop("round")).filter(later)
    scratch = wh.path(f"_scratch/checks-{uuid.uuid4().hex[:12]}")
    quality.new_check_rows(base, results, as_of).write.mode("overwrite").parquet(scratch)
    wh.spark.read.parquet(scratch).write.mode("overwrite").parquet(f"{rounds}/round={round_name}")
    history = landed_history.dropDuplicates(["test_id"]).unionByName(
        wh.spark.read.parquet(rounds).drop("round"))
    return history


def upsert_dimension(wh: Warehouse, name: str, upsert) -> DataFrame:
    """Apply `upsert` to the stored dimension (None the first time) and store the result."""
    current = wh.read(name) if wh.exists(name) else None
    return wh.overwrite(wh.materialize(upsert(current)), name)


def append_new_events(wh: Warehouse, events: DataFrame) -> None:
    """Append to the stored ledger events only those it does not hold yet (by event_id)."""
    if wh.exists("run_events"):
        events = events.join(wh.read("run_events").select("event_id"), "event_id", "left_anti")
    wh.append(events.dropDuplicates(["event_id"]), "run_events")


def fact_refresh(spark: SparkSession, landing: Landing, wh: Warehouse, as_of: dt.datetime | str) -> DataFrame:
    """The hourly job: dimensions, staging of the newest successful run of each feed, fact upsert,
    views and the four checks appended to the history."""
    upsert_dimension(wh, "dim_station", lambda current: pipeline.stations(landing, current))
    indicators = upsert_dimension(wh, "dim_indicator", lambda current: pipeline.indicators(landing, current))
    append_new_events(wh, landing.run_events())
    ledger = pipeline.ledger_status(landing)
    newest = newest_successful_runs(ledger).withColumn("status", F.lit("success"))
    stage_all(landing, wh, newest)
    runs = newest.select("run_id")
    sm = wh.staged(STAGED_MEASUREMENTS, runs)
    sf = wh.staged(STAGED_FORECASTS, runs)
    if not wh.exists("fact"):
        wh.write_fact(landing.prior_fact())
    fact = wh.upsert_fact(sm, sf)
    register_views(spark, fact)
    results = totals.check_results(totals.check_totals(renew_check_counts(wh), indicators), as_of)
    append_checks(wh, landing.check_history(), results, as_of, f"refresh-{re.sub('[^0-9]', '', str(as_of))}")
    return fact
