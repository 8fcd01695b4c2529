"""Type-1 dimension upserts: newer attributes overwrite, nothing is ever deleted."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.scale import DEFAULT_INDICATOR_IDS, FORECAST_CODES
from aerocast.sources.catalogue import indicators_parse, station_features

STATION_ATTRS = ["station_name", "airviro_code", "station_type", "lat", "lon"]
INDICATOR_ATTRS = ["indicator_name", "formula", "unit", "openmeteo_code", "description"]


def dimension_upsert(current: DataFrame | None, incoming: DataFrame, key: str,
                     attrs: list[str], order: list[str]) -> DataFrame:
    """Fold `incoming` versions onto `current`, newest version of each key winning.

    `incoming` holds one row per (key, version) with ordering columns `order`; the newest by
    `order` wins and stamps `updated_at` with its `fetched_at`. Current rows lose to any
    incoming version. Keys absent from `incoming` keep their current row.
    """
    versions = incoming.select(
        key, *attrs, F.col("fetched_at").alias("updated_at"),
        F.struct(F.lit(1).alias("tier"), *[F.col(c) for c in order]).alias("_ver"),
    )
    if current is not None:
        zero = [F.lit(None).cast(incoming.schema[c].dataType).alias(c) for c in order]
        versions = versions.unionByName(
            current.select(key, *attrs, "updated_at",
                           F.struct(F.lit(0).alias("tier"), *zero).alias("_ver"))
        )
    return versions.groupBy(key).agg(
        F.max_by(F.struct(*attrs, "updated_at"), F.col("_ver")).alias("_d")
    ).select(key, "_d.*")


def station_dimension(docs: DataFrame, current: DataFrame | None = None,
                      station_codes: Iterable[str] | None = None) -> DataFrame:
    """Station dimension from every GeoJSON snapshot, applied oldest first.

    Features lacking two coordinates are skipped (see `station_quarantine`). Within one snapshot
    a repeated feature's later occurrence wins. New stations are active; an update leaves the
    stored flag as it is.
    """
    valid = station_features(docs).filter("valid")
    if station_codes is not None:
        valid = valid.filter(F.col("airviro_code").isin(list(station_codes)))
    dim = dimension_upsert(current, valid, "station_id", STATION_ATTRS, ["fetched_at", "doc_id", "position"])
    active = F.lit(True)
    if current is not None:
        dim = dim.join(current.select("station_id", F.col("is_active").alias("_active")), "station_id", "left")
        active = F.coalesce(F.col("_active"), active)
    return dim.select("station_id", "station_name", "airviro_code", "station_type", "lat", "lon",
                      active.alias("is_active"), "updated_at")


def station_quarantine(docs: DataFrame) -> DataFrame:
    """Features that cannot update the dimension (fewer than two coordinates, or no id)."""
    return station_features(docs).filter(~F.col("valid"))


def indicator_dimension(docs: DataFrame, current: DataFrame | None = None,
                        indicator_ids: Iterable[int] = DEFAULT_INDICATOR_IDS,
                        codes: Mapping[int, str] = FORECAST_CODES) -> DataFrame:
    """Indicator dimension for the selected ids from every catalogue snapshot, oldest first."""
    records = indicators_parse(docs, indicator_ids, codes)
    dim = dimension_upsert(current, records, "indicator_id", INDICATOR_ATTRS,
                           ["fetched_at", "doc_id", "position"])
    return dim.select("indicator_id", "indicator_name", "formula", "unit", "openmeteo_code",
                      "description", "updated_at")
