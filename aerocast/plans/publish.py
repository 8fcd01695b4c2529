"""The analytical views as stored tables, so that a dashboard reads one station and computes nothing.

Every publication writes its six tables into a folder of its own and is then named in the list of
publications. Readers follow the newest name, so they see all old tables or all new ones, also while a
publication is being written, and nothing of the one before remains visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.operators import compare, index
from aerocast.plans.refresh import VIEW_NAMES, analytical_views
from aerocast.plans.warehouse import Warehouse

PUBLICATIONS = "publications"
#: Views with a row per hour; the other two have a row per series or hour of day.
HOURLY_VIEWS = ("comparison", "pollutant_index", "overall_index", "index_match")


def publish_views(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Writes all six views of the fact, each partitioned by station, and returns what was stored.

    Later views are computed from the tables of earlier ones, so the fact is read twice.
    """
    folder = f"published/{uuid.uuid4().hex[:12]}"
    store = lambda df, name: wh.overwrite(df, f"{folder}/{name}", ["station_id"]).select(df.columns)
    pairs = store(compare.comparison(fact), "comparison")
    levels = store(index.pollutant_index(fact), "pollutant_index")
    overall = store(index.overall_index(levels), "overall_index")
    store(compare.accuracy_metrics(pairs), "accuracy_metrics")
    store(compare.hourly_error(pairs), "hourly_error")
    store(index.index_match(overall), "index_match")
    wh.append(wh.spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(folder).alias("folder")), PUBLICATIONS)
    return published_rows(wh)


def published(wh: Warehouse, view: str, station_id: int | None = None) -> DataFrame:
    """A view as last published. With a station, only that station's files are read."""
    if view not in VIEW_NAMES:
        raise ValueError(f"no such view: {view}")
    newest = wh.read(PUBLICATIONS).agg(F.max_by("folder", "published_at")).first()[0]
    schema = analytical_views(wh.empty_fact())[view].schema
    df = wh.read(f"{newest}/{view}", schema).select(schema.names)
    return df if station_id is None else df.filter(F.col("station_id") == station_id)


def published_rows(wh: Warehouse) -> DataFrame:
    """Per view and station with rows: their number, and the first and last hour of hourly views."""
    found = None
    for view in VIEW_NAMES:
        hour = F.col("ts_hour") if view in HOURLY_VIEWS else F.lit(None).cast("timestamp")
        rows = published(wh, view).groupBy("station_id").agg(
            F.count("*").alias("n_rows"), F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"),
        ).select(F.lit(view).alias("view_name"), "station_id", "n_rows", "first_hour", "last_hour")
        found = rows if found is None else found.unionByName(rows)
    return found


def dashboard_reads(wh: Warehouse, station_id: int, indicator_id: int) -> dict[str, DataFrame]:
    """What a dashboard shows of one series and its station, each from that station's files alone."""
    of_series = lambda view: published(wh, view, station_id).filter(F.col("indicator_id") == indicator_id)
    return {
        "series_metrics": of_series("accuracy_metrics"),
        "series_hourly_error": of_series("hourly_error").orderBy("hour_local"),
        "station_overall_index": published(wh, "overall_index", station_id).orderBy("ts_hour", "observation_type"),
        "station_index_match": published(wh, "index_match", station_id).orderBy("ts_hour"),
    }
