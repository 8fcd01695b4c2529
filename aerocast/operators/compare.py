"""Measured-versus-forecast pairing and forecast accuracy metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.levels import level_on_scale
from aerocast.functions.timefn import local_date, local_hour, local_midnight_utc, local_wall_clock
from aerocast.scale import FORECAST_TYPE, LOCAL_TZ, MEASURED

SERIES = ["station_id", "indicator_id"]
PAIR_KEY = ["station_id", "indicator_id", "ts_hour"]

def comparison(fact: DataFrame) -> DataFrame:
    """Measured and forecast rows of the same station, indicator and hour, side by side.

    A pair exists when both rows exist, even with NULL values. Built as one conditional
    aggregate over the key instead of a self-join, so the fact is scanned and shuffled once.
    """
    is_m = F.col("observation_type") == F.lit(MEASURED)
    is_f = F.col("observation_type") == F.lit(FORECAST_TYPE)
    pairs = fact.groupBy(*PAIR_KEY).agg(
        F.max(F.when(is_m, F.lit(1))).alias("_has_m"),
        F.max(F.when(is_f, F.lit(1))).alias("_has_f"),
        F.max(F.when(is_m, F.col("value"))).alias("measured_value"),
        F.max(F.when(is_f, F.col("value"))).alias("forecast_value"),
    ).filter(F.col("_has_m").isNotNull() & F.col("_has_f").isNotNull())
    diff = F.col("forecast_value") - F.col("measured_value")
    return pairs.select(*PAIR_KEY, "measured_value", "forecast_value",
                        diff.alias("diff"), F.abs(diff).alias("abs_error"))


def comparison_with_levels(pairs: DataFrame) -> DataFrame:
    """Pairs with the signed error and each side's index level."""
    return pairs.select(
        *PAIR_KEY, "measured_value", "forecast_value",
        (F.col("forecast_value") - F.col("measured_value")).alias("error"),
        level_on_scale(F.col("measured_value"), F.col("indicator_id")).alias("measured_index"),
        level_on_scale(F.col("forecast_value"), F.col("indicator_id")).alias("forecast_index"),
    )


def _complete() -> Column:
    return F.col("measured_value").isNotNull() & F.col("forecast_value").isNotNull()


def _metric_aggs(only_complete: bool = True) -> list[Column]:
    """Count, MAE, bias and population Pearson r over complete pairs.

    r = covar_pop / (stddev_pop * stddev_pop), NULL when a side is constant or there is one
    pair. Constancy is told by the extremes: merged partial deviations of equal values can leave
    a tiny remainder instead of zero.
    """
    def varies(c: Column) -> Column:
        return F.min(c) < F.max(c)

    ok = _complete()
    m = F.when(ok, F.col("measured_value"))
    f = F.when(ok, F.col("forecast_value"))
    d = f - m
    return [
        F.count_if(ok).alias("n_observations"),
        F.avg(F.abs(d)).alias("mae"),
        F.avg(d).alias("bias"),
        F.when(varies(m) & varies(f), F.try_divide(F.covar_pop(m, f), F.stddev_pop(m) * F.stddev_pop(f)))
        .alias("correlation"),
    ]


def accuracy_metrics(pairs: DataFrame) -> DataFrame:
    """Per series with at least one complete pair: n_observations, mae, bias, correlation."""
    return pairs.filter(_complete()).groupBy(*SERIES).agg(*_metric_aggs())


def pollutant_accuracy(pairs: DataFrame) -> DataFrame:
    """Per indicator, every station's complete pairs pooled."""
    return pairs.filter(_complete()).groupBy("indicator_id").agg(
        F.count_distinct("station_id").alias("n_stations"), *_metric_aggs()
    ).select("indicator_id", "n_stations", "n_observations", "mae", "bias", "correlation")


def hourly_error(pairs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Mean signed error per series and local hour of day, over complete pairs."""
    return pairs.filter(_complete()).groupBy(
        *SERIES, local_hour(F.col("ts_hour"), tz).alias("hour_local")
    ).agg(
        F.avg(F.col("forecast_value") - F.col("measured_value")).alias("avg_error"),
        F.count("*").alias("n"),
    )


def series_extent(pairs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per series: all pairs (NULL-valued included) and the first and last local date."""
    return pairs.groupBy(*SERIES).agg(
        F.count("*").alias("n_pairs"),
        local_date(F.min("ts_hour"), tz).alias("first_local_date"),
        local_date(F.max("ts_hour"), tz).alias("last_local_date"),
    )


def correlation_verdict(r: Column) -> Column:
    return (F.when(r.isNull(), F.lit("not computable"))
            .when(r > F.lit(0.8), F.lit("very good"))
            .when(r > F.lit(0.5), F.lit("medium"))
            .otherwise(F.lit("weak")))


def bias_verdict(bias: Column) -> Column:
    return (F.when(bias.isNull(), F.lit(None).cast("string"))
            .when(F.abs(bias) < F.lit(0.5), F.lit("none"))
            .when(bias > F.lit(0.0), F.lit("overestimates"))
            .otherwise(F.lit("underestimates")))


def metric_verdicts(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        *SERIES, "correlation", "bias",
        correlation_verdict(F.col("correlation")).alias("correlation_verdict"),
        bias_verdict(F.col("bias")).alias("bias_verdict"),
    )


def station_scorecard(pairs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Metrics, verdicts and covered local dates per series, in one aggregate over the pairs."""
    card = pairs.groupBy(*SERIES).agg(
        F.count("*").alias("n_pairs"),
        local_date(F.min("ts_hour"), tz).alias("first_local_date"),
        local_date(F.max("ts_hour"), tz).alias("last_local_date"),
        *_metric_aggs(),
    )
    return card.select(
        *SERIES, "n_pairs", "first_local_date", "last_local_date", "n_observations", "mae", "bias",
        "correlation",
        correlation_verdict(F.col("correlation")).alias("correlation_verdict"),
        bias_verdict(F.col("bias")).alias("bias_verdict"),
    )


def local_date_range(fact: DataFrame, start: dt.date | str, end: dt.date | str,
                     tz: str = LOCAL_TZ) -> DataFrame:
    """Rows whose local date is in [start, end], plus their local wall-clock time.

    The bounds become a UTC range on the stored column, so the filter reaches the scan; the
    exact local-date test follows it.
    """
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    lo = local_midnight_utc(start_d, tz)
    hi = local_midnight_utc(end_d + dt.timedelta(days=1), tz)
    ts = F.col("ts_hour")
    return (fact.filter((ts >= lo) & (ts < hi))
            .filter(local_date(ts, tz).between(F.lit(start_d), F.lit(end_d)))
            .withColumn("ts_local", local_wall_clock(ts, tz)))
