"""Late answers to repeated requests: added to staging and to the fact, without touching what was loaded first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.operators.staging import forecast_staging, measurement_staging
from aerocast.plans import pipeline
from aerocast.plans.refresh import STAGED_FORECASTS, STAGED_MEASUREMENTS
from aerocast.plans.warehouse import Warehouse
from aerocast.schemas import FACT_KEY
from aerocast.sources.landing import Landing

#: Per staging table: what tells its readings apart within a run, and their time.
_FEEDS = {
    STAGED_MEASUREMENTS: (["run_id", "station_id", "indicator_id", "measured_at"], "measured_at"),
    STAGED_FORECASTS: (["run_id", "station_id", "indicator_code", "forecast_at"], "forecast_at"),
}


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of `after` that `before` lacks ('added') or has with another value or run ('revised')."""
    old = before.select(*FACT_KEY, F.struct(F.col("value"), F.col("source_run_id").alias("run_id")).alias("old"))
    both = after.join(old, FACT_KEY, "left")
    same = F.col("old").isNotNull() & F.col("old.value").eqNullSafe(F.col("value")) & F.col("old.run_id").eqNullSafe(F.col("source_run_id"))
    return both.filter(~same).select(
        *FACT_KEY, F.when(F.col("old").isNull(), "added").otherwise("revised").alias("change"), F.col("old.value").alias("old_value"),
        F.col("old.run_id").alias("old_run_id"), F.col("value").alias("new_value"), F.col("source_run_id").alias("new_run_id"))


def backfill(landing: Landing, wh: Warehouse) -> DataFrame:
    """Stages what the resent answers add to their runs, applies it to the stored fact, and returns the changes.

    A reading that its run already has stays as it is, so a second backfill finds nothing to add. Only
    the dates of added readings are compared and written.
    """
    ledger = pipeline.ledger_status(landing)
    resent = {
        STAGED_MEASUREMENTS: measurement_staging(landing.table("measurement_resends"), ledger)[0],
        STAGED_FORECASTS: forecast_staging(landing.table("forecast_resends"), ledger)[0],
    }
    added = {name: wh.materialize(rows.join(wh.staged(name), _FEEDS[name][0], "left_anti")) for name, rows in resent.items()}
    dates = {r[0] for name, rows in added.items() for r in rows.select(F.to_date(_FEEDS[name][1])).distinct().collect()}
    of_dates = lambda rows, time: rows.filter(F.to_date(time).isin(sorted(dates)))
    before = wh.materialize(of_dates(wh.fact(), "ts_hour"))
    if dates:
        for name, rows in added.items():
            wh.add_staged(rows, name)
        # All readings of the runs count again, since an added one may share its hour with them.
        wh.upsert_fact(*[of_dates(wh.staged(name, rows.select("run_id").distinct()), _FEEDS[name][1])
                         for name, rows in added.items()])
    return fact_changes(before, of_dates(wh.fact(), "ts_hour"))
