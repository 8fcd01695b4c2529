"""Staging: parsed readings of successful runs, de-duplicated within each run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.operators.ledger import only_runs, successful_runs
from aerocast.scale import FORECAST, LOCAL_TZ, MONITORING
from aerocast.sources.responses import forecast_long_rows, measurement_candidates, ok_responses, within_run_first

STAGED_MEASUREMENT_INTERNAL = [
    "run_id", "station_id", "indicator_id", "measured_at", "value", "item_id", "response_id", "position",
]
STAGED_FORECAST_INTERNAL = [
    "run_id", "station_id", "indicator_code", "forecast_at", "value", "response_id", "position",
]


Materialize = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """How the responses of one feed become staged readings."""

    source: str
    parse: Callable[[DataFrame], DataFrame]
    request: list[str]  # what a response answers
    texts: list[str]  # what readings were read from
    columns: list[str]
    key: list[str]

    def parsed(self, responses: DataFrame, ledger: DataFrame, materialize: Materialize) -> DataFrame:
        """The parsed rows of successful runs, to be written once; texts are kept for rejected rows only.

        `repeats` is true for all rows of requests that a run has several answers to, or that lack part of their key.
        """
        # Written tables are known to be small, so Spark sends them to the responses instead of shuffling the bodies.
        runs = materialize(successful_runs(ledger, self.source))
        responses = ok_responses(only_runs(responses, runs))
        several = materialize(responses.groupBy(self.request).agg(F.count("*").alias("n")).filter("n > 1")
                              .select(*self.request, F.lit(True).alias("several")))
        rows = self.parse(responses).join(several, self.request, "left")
        whole = F.forall(F.array(*self.request), lambda key: key.isNotNull())
        return rows.withColumns({
            **{c: F.when(F.col("reject").isNotNull(), F.col(c)) for c in self.texts},
            "repeats": F.col("repeats") | F.col("several").isNotNull() | ~whole,
        }).drop("several")

    def first_of_run(self, good: DataFrame) -> DataFrame:
        """The first reading of each key within its run."""
        return within_run_first(good.select(self.columns), self.key, ["response_id", "position"]).select(self.columns)

    def staging(self, responses: DataFrame, ledger: DataFrame, materialize: Materialize | None) -> tuple[DataFrame, DataFrame]:
        if materialize is None:
            rows = self.parse(only_runs(responses, successful_runs(ledger, self.source)))
            staged = self.first_of_run(rows.filter("reject is null"))
        else:
            # In a written table, only rows that may repeat are compared: few do.
            rows = materialize(self.parsed(responses, ledger, materialize))
            staged = rows.filter(staged_as_parsed()).select(self.columns).unionByName(self.first_of_run(rows.filter("reject is null and repeats")))
        return staged, rows.filter("reject is not null").drop("repeats")


def staged_as_parsed() -> Column:
    """Whether a parsed row is staged whatever the others are."""
    return F.col("reject").isNull() & ~F.col("repeats")


def measurement_feed(tz: str = LOCAL_TZ) -> Feed:
    return Feed(MONITORING, lambda responses: measurement_candidates(responses, tz), ["run_id", "station_id", "indicator_id"],
                ["measured_text", "value_text"], STAGED_MEASUREMENT_INTERNAL, ["run_id", "station_id", "indicator_id", "measured_at"])


def forecast_feed() -> Feed:
    return Feed(FORECAST, forecast_long_rows, ["run_id", "station_id"], ["time_text"], STAGED_FORECAST_INTERNAL,
                ["run_id", "station_id", "indicator_code", "forecast_at"])


def measurement_staging(responses: DataFrame, ledger: DataFrame, tz: str = LOCAL_TZ,
                        materialize: Materialize | None = None) -> tuple[DataFrame, DataFrame]:
    """(staged, quarantined) monitoring readings of successful runs.

    Within one run, readings with equal (station, indicator, measured_at) keep the first by
    (response_id, position); across runs all are kept. Staged rows carry response_id and
    position, which later decide between readings of one hour. A caller that writes both
    outputs passes `materialize` (a written table), so the bodies are parsed only once.
    """
    return measurement_feed(tz).staging(responses, ledger, materialize)


def forecast_staging(responses: DataFrame, ledger: DataFrame,
                     materialize: Materialize | None = None) -> tuple[DataFrame, DataFrame]:
    """(staged, quarantined) long forecast rows of successful runs.

    Within one run, rows with equal (station, code, forecast_at) keep the first by
    (response_id, position). A document lacking a requested code is quarantined whole.
    """
    return forecast_feed().staging(responses, ledger, materialize)


def parsed_readings(measurements: DataFrame, forecasts: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What both stagings would hold, with the readings that a run has more than once.

    For callers that group the readings anyway and choose among them by `operators.fact.first_of_latest`:
    staging them first would shuffle them all once more.
    """
    good = lambda rows, columns: rows.filter(F.col("reject").isNull()).select(columns)
    return (good(measurement_candidates(only_runs(measurements, successful_runs(ledger, MONITORING)), LOCAL_TZ), STAGED_MEASUREMENT_INTERNAL),
            good(forecast_long_rows(only_runs(forecasts, successful_runs(ledger, FORECAST))), STAGED_FORECAST_INTERNAL))
