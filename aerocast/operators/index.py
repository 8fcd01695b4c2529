"""Six-level air-quality index: per-pollutant levels, overall levels, agreement, observed
boundaries, threshold crossings and level segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.levels import level_color, level_from_boundaries, level_label, level_name, level_on_scale
from aerocast.functions.timefn import epoch_micros
from aerocast.scale import FORECAST_TYPE, LOCAL_TZ, MEASURED

SERIES = ["station_id", "indicator_id"]
# Offset of the two points placed on either side of a boundary crossing.
CROSSING_EPS = 1e-9


def pollutant_index(fact: DataFrame) -> DataFrame:
    """Every fact row with its level (NULL for a NULL value or an indicator off the scale)."""
    return fact.withColumn("pollutant_index", level_on_scale(F.col("value"), F.col("indicator_id")))


def overall_index(indexed: DataFrame) -> DataFrame:
    """Worst pollutant level per station, hour and observation type; hours without any level
    have no row."""
    return (indexed.filter(F.col("pollutant_index").isNotNull())
            .groupBy("station_id", "ts_hour", "observation_type")
            .agg(F.max("pollutant_index").cast("int").alias("overall_index")))


def index_match(overall: DataFrame) -> DataFrame:
    """Per station-hour with both overall levels: the two levels and whether they agree."""
    is_m = F.col("observation_type") == F.lit(MEASURED)
    is_f = F.col("observation_type") == F.lit(FORECAST_TYPE)
    both = overall.groupBy("station_id", "ts_hour").agg(
        F.max(F.when(is_m, F.col("overall_index"))).alias("measured_index"),
        F.max(F.when(is_f, F.col("overall_index"))).alias("forecast_index"),
    ).filter(F.col("measured_index").isNotNull() & F.col("forecast_index").isNotNull())
    return both.withColumn("levels_match", F.col("measured_index") == F.col("forecast_index"))


def index_kpis(stations: DataFrame, overall: DataFrame, matches: DataFrame) -> DataFrame:
    """Per station: latest and mean measured overall level, and the share of agreeing hours.

    Both inputs are reduced to one row per station with partial aggregation before the join,
    so a station holding much of the data costs no more than the others.
    """
    measured = overall.filter(F.col("observation_type") == F.lit(MEASURED)).groupBy("station_id").agg(
        F.max_by("overall_index", "ts_hour").cast("int").alias("latest_index"),
        F.avg("overall_index").alias("mean_index"),
    )
    agreement = matches.groupBy("station_id").agg(
        F.try_divide(F.lit(100.0) * F.count_if("levels_match"), F.count("*")).alias("match_pct")
    )
    return (stations.select("station_id")
            .join(measured, "station_id", "left")
            .join(agreement, "station_id", "left")
            .select("station_id", "latest_index", "mean_index", "match_pct"))


def index_kpis_period(stations: DataFrame, overall: DataFrame, start, end, tz: str = LOCAL_TZ) -> DataFrame:
    """`index_kpis` over the hours whose local date lies in [start, end], as a dashboard period
    filter applies it; the range becomes a UTC bound on ts_hour, so it reaches the scan."""
    from aerocast.operators.compare import local_date_range
    in_period = local_date_range(overall, start, end, tz).drop("ts_local")
    return index_kpis(stations, in_period, index_match(in_period))


def level_labels(overall: DataFrame) -> DataFrame:
    lvl = F.col("overall_index")
    return overall.select(
        "station_id", "ts_hour", "observation_type", "overall_index",
        level_name(lvl).alias("level_name"), level_color(lvl).alias("color"), level_label(lvl).alias("label"),
    )


def observed_level_bounds(indexed: DataFrame) -> DataFrame:
    """Lowest and highest value seen at each level of each pollutant, all stations and types."""
    return (indexed.filter(F.col("pollutant_index").isNotNull() & F.col("value").isNotNull())
            .groupBy("indicator_id", F.col("pollutant_index").alias("level"))
            .agg(F.min("value").alias("lower_bound"), F.max("value").alias("upper_bound")))


def observed_boundaries(bounds: DataFrame) -> DataFrame:
    """Ascending observed lower bounds of levels 2 and up, per pollutant (may be empty)."""
    return bounds.groupBy("indicator_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("level") >= 2, F.col("lower_bound")))).alias("boundaries")
    )


def with_boundaries(rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Attach each pollutant's boundary list; a pollutant without one gets an empty list.

    There is one short list per pollutant on the index scale, so the lists go to every task and
    the rows are not shuffled onto a handful of pollutants.
    """
    return rows.join(F.broadcast(boundaries.select("indicator_id", "boundaries")), "indicator_id", "left") \
        .withColumn("boundaries", F.coalesce(F.col("boundaries"), F.array().cast("array<double>")))


def level_from_observed(pairs: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Each pair's measured value placed on its pollutant's observed boundaries."""
    return with_boundaries(pairs, boundaries).select(
        "station_id", "indicator_id", "ts_hour", "measured_value",
        level_from_boundaries(F.col("measured_value"), F.col("boundaries")).alias("observed_level"),
    )


def _crossing_points(series: DataFrame) -> DataFrame:
    """Series points (station_id, indicator_id, ts_hour, value, boundaries) with crossings.

    Consecutive non-NULL points (t1, y1), (t2, y2) get two points per boundary strictly between
    them, at t1 + (t2 - t1)(b - y1)/(y2 - y1) floored to a microsecond: b - eps, then b + eps.
    Crossings of one pair are in time order. `seq` numbers the points of a series from 0.
    The window is partitioned by series; a series holds one row per hour, so its size is set by
    the time span, not by the volume of data.
    """
    w = Window.partitionBy(*SERIES).orderBy("ts_hour")
    y1, y2 = F.col("value"), F.col("_y2")
    t1, t2 = F.col("_t1"), F.col("_t2")
    rows = series.select(
        *SERIES, "ts_hour", "value", "boundaries",
        epoch_micros(F.col("ts_hour")).alias("_t1"),
        F.lead(epoch_micros(F.col("ts_hour"))).over(w).alias("_t2"),
        F.lead("value").over(w).alias("_y2"),
    )
    between = F.filter(
        "boundaries",
        lambda b: (F.least(y1, y2) < b) & (b < F.greatest(y1, y2)),
    )
    crossed = F.when(
        y1.isNotNull() & y2.isNotNull(),
        F.when(y2 > y1, F.array_sort(between)).otherwise(F.reverse(F.array_sort(between))),
    ).otherwise(F.array().cast("array<double>"))
    rows = rows.withColumn("_cross", crossed).withColumn(
        "_n_points", F.lit(1) + F.lit(2) * F.size("_cross")
    )
    running = Window.partitionBy(*SERIES).orderBy("ts_hour").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_start", (F.sum("_n_points").over(running) - F.col("_n_points")).cast("int"))
    def point(seq: Column, t_us: Column, value: Column, is_crossing: bool) -> Column:
        return F.struct(seq.cast("int").alias("seq"), t_us.cast("bigint").alias("t_us"), value.alias("value"), F.lit(is_crossing).alias("is_crossing"))

    def crossing(b: Column, j: Column) -> Column:
        t = t1 + F.floor((t2 - t1).cast("double") * (b - y1) / (y2 - y1))
        seq = F.col("_start") + F.lit(2) * j
        return F.array(point(seq + 1, t, b - F.lit(CROSSING_EPS), True), point(seq + 2, t, b + F.lit(CROSSING_EPS), True))

    points = F.concat(F.array(point(F.col("_start"), t1, y1, False)), F.flatten(F.transform("_cross", crossing)))
    return rows.select(*SERIES, "boundaries", F.inline(points))


def measured_series(pairs: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The measured side of the pairs as series points with their pollutant's boundaries."""
    return with_boundaries(
        pairs.select(*SERIES, "ts_hour", F.col("measured_value").alias("value")), boundaries
    )


def threshold_crossings(pairs: DataFrame, boundaries: DataFrame) -> DataFrame:
    return _crossing_points(measured_series(pairs, boundaries)).select(
        *SERIES, "seq", "t_us", "value", "is_crossing"
    )


def level_segments(pairs: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Consecutive points with non-NULL values and distinct times, with the level of their
    midpoint against the same boundaries."""
    points = _crossing_points(measured_series(pairs, boundaries))
    w = Window.partitionBy(*SERIES).orderBy("seq")
    seg = points.select(
        *SERIES, F.col("seq").alias("start_seq"), F.col("t_us").alias("start_us"),
        F.lead("t_us").over(w).alias("end_us"), F.col("value").alias("start_value"),
        F.lead("value").over(w).alias("end_value"), "boundaries",
    ).filter(
        F.col("start_value").isNotNull() & F.col("end_value").isNotNull()
        & F.col("end_us").isNotNull() & (F.col("start_us") != F.col("end_us"))
    )
    mid = (F.col("start_value") + F.col("end_value")) / F.lit(2.0)
    return seg.select(
        *SERIES, "start_seq", "start_us", "end_us", "start_value", "end_value",
        level_from_boundaries(mid, F.col("boundaries")).alias("level"),
    )
