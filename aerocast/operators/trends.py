"""Forecast error by lead time, long-range trends, corrected forecasts and the weight of outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.timefn import hour_bucket, local_date, local_hour
from aerocast.operators.compare import PAIR_KEY, SERIES
from aerocast.operators.fact import forecast_code_to_id
from aerocast.scale import FORECAST_TYPE, LOCAL_TZ, MEASURED

#: How far outside the quartile range a value must lie to count as an outlier, against rounding.
EDGE = 1e-9


def hourly_values(fact: DataFrame) -> DataFrame:
    """Measured and forecast value of every station, indicator and hour; null where there is none."""
    of = lambda kind: F.max(F.when(F.col("observation_type") == kind, F.col("value")))
    return fact.groupBy(*PAIR_KEY).agg(of(MEASURED).alias("measured_value"), of(FORECAST_TYPE).alias("forecast_value"))


def forecast_lead_accuracy(staged_forecast: DataFrame, responses: DataFrame, fact: DataFrame) -> DataFrame:
    """Mean absolute error and bias per indicator and lead time, over the forecasts of all runs.

    `responses` tells when each forecast was asked for. lead_hours is negative for hours already past.
    """
    asked = responses.groupBy("response_id").agg(hour_bucket(F.min("requested_at")).alias("asked_at"))
    lead = ((F.unix_seconds("ts_hour") - F.unix_seconds("asked_at")) / 3600).cast("int")
    forecasts = staged_forecast.filter("value is not null").select(
        "response_id", "station_id", forecast_code_to_id(F.col("indicator_code")).alias("indicator_id"),
        hour_bucket(F.col("forecast_at")).alias("ts_hour"), F.col("value").alias("forecast_value"),
    ).filter("indicator_id is not null").join(asked, "response_id")
    measured = fact.filter((F.col("observation_type") == MEASURED) & F.col("value").isNotNull()).select(*PAIR_KEY, "value")
    diff = F.col("forecast_value") - F.col("value")
    return forecasts.join(measured, PAIR_KEY).groupBy("indicator_id", lead.alias("lead_hours")).agg(
        F.count("*").alias("n_observations"), F.avg(F.abs(diff)).alias("mae"), F.avg(diff).alias("bias"))


def monthly_trend(fact: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Mean measured value per series and local month, its change on the month before, and forecast accuracy."""
    diff = F.col("forecast_value") - F.col("measured_value")
    months = hourly_values(fact).filter("measured_value is not null").groupBy(
        *SERIES, F.trunc(local_date(F.col("ts_hour"), tz), "month").alias("month")).agg(
        F.count("*").alias("n_measured"), F.avg("measured_value").alias("mean_measured"),
        F.count(diff).alias("n_pairs"), F.avg(F.abs(diff)).alias("mae"), F.avg(diff).alias("bias"))
    before = F.lag(F.struct("month", "mean_measured")).over(Window.partitionBy(*SERIES).orderBy("month"))
    change = F.when(F.add_months(F.col("before.month"), 1) == F.col("month"), F.col("mean_measured") - F.col("before.mean_measured"))
    return months.withColumn("before", before).select(
        *SERIES, "month", "n_measured", "mean_measured", change.alias("change"), "n_pairs", "mae", "bias")


def corrected_forecast(fact: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Every forecast less its series' mean error at that local hour of day on all earlier dates.

    A concentration can't be negative, so the corrected value stops at 0.
    """
    day = F.datediff(local_date(F.col("ts_hour"), tz), F.lit("1970-01-01"))
    earlier = Window.partitionBy(*SERIES, local_hour(F.col("ts_hour"), tz)).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    correction = F.avg(F.col("forecast_value") - F.col("measured_value")).over(earlier)
    return hourly_values(fact).filter("forecast_value is not null").withColumn("correction", correction).select(
        *PAIR_KEY, "forecast_value", "correction",
        F.when(F.col("correction").isNotNull(), F.greatest(F.col("forecast_value") - F.col("correction"), F.lit(0.0))).alias("corrected_value"),
        "measured_value")


def outlier_impact(fact: DataFrame, k: float = 1.5) -> DataFrame:
    """Measured values outside the quartiles by more than k times their range, and the error without them.

    Quartiles are values that occur. `fact` is read twice, so it should be a stored table.
    """
    hours = hourly_values(fact).filter("measured_value is not null")
    quartile = lambda share: F.expr(f"percentile_disc({share}) within group (order by measured_value)")
    quartiles = hours.groupBy(*SERIES).agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    room = F.lit(float(k)) * (F.col("q3") - F.col("q1")) + EDGE
    outlier = (F.col("measured_value") < F.col("q1") - room) | (F.col("measured_value") > F.col("q3") + room)
    error = F.abs(F.col("forecast_value") - F.col("measured_value"))
    kept = F.when(~F.col("outlier"), error)
    return hours.join(quartiles, SERIES).withColumn("outlier", outlier).groupBy(*SERIES).agg(
        F.count("*").alias("n_measured"), F.first("q1").alias("q1"), F.first("q3").alias("q3"), F.count_if("outlier").alias("n_outliers"),
        F.count(error).alias("n_observations"), F.avg(error).alias("mae"), F.count(kept).alias("n_kept"), F.avg(kept).alias("mae_kept"))
