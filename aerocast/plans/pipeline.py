"""Compositions shared by the jobs: ledger, staging, the fact and the pairs, from landed tables.

These build lazy plans only. A job that reads the fact several times uses one plan, so Catalyst
sees the whole chain from the Parquet scans to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.operators.compare import comparison
from aerocast.operators.dimensions import indicator_dimension, station_dimension
from aerocast.operators.fact import rebuild_fact
from aerocast.operators.ledger import run_ledger
from aerocast.operators.staging import forecast_staging, measurement_staging, parsed_readings
from aerocast.sources.landing import Landing
from aerocast.sources.responses import offered_forecast_rows, offered_measurement_rows

LEDGER_EVENT_COLUMNS = ["event_id", "run_id", "source", "event", "event_at", "status", "params", "error_message"]


def ledger_status(landing: Landing) -> DataFrame:
    """The ledger without row counts: enough to decide which runs are visible."""
    return run_ledger(landing.run_events())


def offered_rows(landing: Landing) -> DataFrame:
    """(run_id, source, n_offered) for both feeds."""
    return offered_measurement_rows(landing.measurement_responses()).unionByName(
        offered_forecast_rows(landing.forecast_responses())
    )


def ledger_with_counts(landing: Landing) -> DataFrame:
    return run_ledger(landing.run_events(), offered_rows(landing))


def staged_measurements(landing: Landing, ledger: DataFrame | None = None,
                        materialize=None) -> tuple[DataFrame, DataFrame]:
    return measurement_staging(landing.measurement_responses(),
                               ledger if ledger is not None else ledger_status(landing),
                               materialize=materialize)


def staged_forecasts(landing: Landing, ledger: DataFrame | None = None,
                     materialize=None) -> tuple[DataFrame, DataFrame]:
    return forecast_staging(landing.forecast_responses(),
                            ledger if ledger is not None else ledger_status(landing),
                            materialize=materialize)


def readings(landing: Landing, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The readings of successful runs of both feeds, repeated ones included."""
    return parsed_readings(landing.measurement_responses(), landing.forecast_responses(), ledger)


def fact_frame(landing: Landing) -> DataFrame:
    """Every successful run applied onto the prior fact, as one lazy plan."""
    ledger = ledger_status(landing)
    m, _ = staged_measurements(landing, ledger)
    f, _ = staged_forecasts(landing, ledger)
    return rebuild_fact(landing.prior_fact(), m, f)


def pairs_frame(landing: Landing) -> DataFrame:
    return comparison(fact_frame(landing))


def stations(landing: Landing, current: DataFrame | None = None) -> DataFrame:
    return station_dimension(landing.station_docs(), current)


def indicators(landing: Landing, current: DataFrame | None = None) -> DataFrame:
    return indicator_dimension(landing.indicator_docs(), current)


def staged_output(staged: DataFrame, columns: list[str]) -> DataFrame:
    return staged.select(*[F.col(c) for c in columns])
