"""How complete the hourly series are, and spells of poor air found in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.scale import FORECAST_TYPE, MEASURED

POOR_LEVEL = 4


def _hour(ts: str) -> F.Column:
    """The hour as a count of hours, so that clock changes play no part."""
    return F.floor(F.unix_seconds(ts) / 3600)


def hour_coverage(fact: DataFrame) -> DataFrame:
    """Per station and pollutant, how many hours of its span are measured, forecast and both.

    The span runs from the first to the last hour of either type, null values included; an hour
    counts as covered by a value only. longest_gap is the longest run of hours without a
    measurement, those at both ends of the span included.
    """
    def valued(kind: str) -> F.Column:
        return F.max((F.col("observation_type") == F.lit(kind)) & F.col("value").isNotNull())

    hours = fact.groupBy("station_id", "indicator_id", _hour("ts_hour").alias("hour")).agg(
        F.coalesce(valued(MEASURED), F.lit(False)).alias("measured"),
        F.coalesce(valued(FORECAST_TYPE), F.lit(False)).alias("forecast"))
    seen = F.when(F.col("measured"), F.col("hour"))
    earlier = Window.partitionBy("station_id", "indicator_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    series = hours.withColumn("seen", seen).withColumn("gap", F.col("seen") - F.max("seen").over(earlier) - 1).groupBy(
        "station_id", "indicator_id").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"), F.max("gap").alias("gap"), F.count_if("measured").alias("measured_hours"),
        F.count_if("forecast").alias("forecast_hours"),
        F.count_if(F.col("measured") & F.col("forecast")).alias("common_hours"),
    ).withColumn("n_hours", F.col("last") - F.col("first") + 1)
    ends = F.greatest("gap", F.col("first_seen") - F.col("first"), F.col("last") - F.col("last_seen"))
    return series.select(
        "station_id", "indicator_id", "n_hours", "measured_hours", "forecast_hours", "common_hours",
        (F.lit(100.0) * (F.col("n_hours") - F.col("measured_hours")) / F.col("n_hours")).alias("missing_pct"),
        (F.lit(100.0) * F.col("common_hours") / F.col("n_hours")).alias("common_pct"),
        F.coalesce(ends, "n_hours").alias("longest_gap"))


def poor_air_episodes(overall: DataFrame, min_level: int = POOR_LEVEL) -> DataFrame:
    """Unbroken spells of hours whose measured overall level is min_level or worse, per station.

    An hour below that level, or without a measured level, ends a spell. foreseen_hours counts the
    hours of a spell whose forecast was as bad.
    """
    def level(kind: str) -> F.Column:
        return F.max(F.when(F.col("observation_type") == F.lit(kind), F.col("overall_index")))

    poor = overall.groupBy("station_id", "ts_hour").agg(
        level(MEASURED).alias("measured"), level(FORECAST_TYPE).alias("forecast")).filter(F.col("measured") >= min_level)
    # Consecutive hours keep the same distance from their rank.
    spell = _hour("ts_hour") - F.row_number().over(Window.partitionBy("station_id").orderBy("ts_hour"))
    return poor.withColumn("spell", spell).groupBy("station_id", "spell").agg(
        F.min("ts_hour").alias("start_hour"), F.max("ts_hour").alias("end_hour"), F.count("*").alias("n_hours"),
        F.max("measured").cast("int").alias("peak_index"),
        F.count_if(F.col("forecast") >= min_level).alias("foreseen_hours")).drop("spell")
