"""Catalogue exploration: station lists, indicator lists, profiles, swept readings and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.text import (
    coordinate_pair,
    indicator_label,
    indicator_list_tokens,
    station_label,
    tokens_are_integers,
    tokens_to_ids,
)


def station_coordinates(catalog: DataFrame) -> DataFrame:
    """Station id, name, code and type as given, with lon and lat parsed from '[lon, lat]'."""
    lon, lat = coordinate_pair(F.col("geometry_coordinates"))
    return catalog.select(
        F.col("id").alias("station_id"),
        F.col("properties_name").alias("station_name"),
        F.col("properties_airviro_code").alias("airviro_code"),
        F.col("properties_type").alias("station_type"),
        lon.alias("lon"), lat.alias("lat"),
    )


def indicator_ids_parse(catalog: DataFrame) -> DataFrame:
    """Each station's indicator list text as an id array, with `valid` false for text holding a
    token that is not an integer (such rows are quarantined by the caller)."""
    tokens = indicator_list_tokens(F.col("properties_indicators"))
    return catalog.select(F.col("id").alias("station_id"), "properties_indicators",
                          tokens.alias("_tokens")).select(
        "station_id", "properties_indicators",
        F.when(tokens_are_integers(F.col("_tokens")), tokens_to_ids(F.col("_tokens"))).alias("indicator_ids"),
        tokens_are_integers(F.col("_tokens")).alias("valid"),
    )


def station_indicator_pairs(parsed: DataFrame) -> DataFrame:
    """One row per station and distinct indicator in its list; an empty list gives none.

    Duplicates are removed inside each array, so no shuffle is needed.
    """
    return parsed.filter("valid").select(
        "station_id", F.explode(F.array_distinct("indicator_ids")).alias("indicator_id")
    )


def station_type_counts(catalog: DataFrame) -> DataFrame:
    """Stations per type as written (case and spaces matter), most frequent first."""
    return (catalog.filter(F.col("properties_type").isNotNull())
            .groupBy(F.col("properties_type").alias("station_type"))
            .agg(F.count("*").alias("n_stations"))
            .orderBy(F.desc("n_stations"), F.asc("station_type")))


def indicator_distinct_count(records: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL indicator ids across every record."""
    return records.agg(F.count_distinct("indicator_id").alias("n_indicators"))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type string, non-NULL count and row count.

    All counts come from a single aggregate over the table.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    per_column = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(per_column), F.col("_n").alias("n_rows")).select(
        "column", "dtype", "non_null", "n_rows"
    )


def clean_readings(coerced: DataFrame) -> DataFrame:
    """Readings with both a time and a value."""
    return coerced.filter(F.col("measured_local").isNotNull() & F.col("value").isNotNull())


def clean_series(coerced: DataFrame) -> DataFrame:
    """Clean readings in time order."""
    return clean_readings(coerced).orderBy("measured_local", "response_id", "position")


def latest_hour_rows(clean: DataFrame) -> DataFrame:
    """All rows at the latest time present anywhere in the input.

    The maximum is a one-row aggregate joined back on equality, never a window over all rows.
    """
    latest = clean.agg(F.max("measured_local").alias("measured_local"))
    return clean.join(latest, "measured_local", "left_semi").select(clean.columns)


def station_latest_snapshot(latest: DataFrame, stations: DataFrame, indicators: DataFrame,
                            station: str | int) -> DataFrame:
    """One station's rows at the table-wide latest time, with indicator name and unit.

    `station` is a code (matched against airviro_code) or a station id. The latest time is found
    before the station filter, so a lagging station gives no rows.
    """
    if isinstance(station, str):
        ids = stations.filter(F.col("airviro_code") == F.lit(station)).select("station_id")
        rows = latest.join(ids, "station_id", "left_semi")
    else:
        rows = latest.filter(F.col("station_id") == F.lit(int(station)))
    dim = indicators.select("indicator_id", "indicator_name", "unit")
    return rows.join(dim, "indicator_id", "left").select(
        "response_id", "position", "station_id", "indicator_id", "indicator_name", "unit",
        "measured_local", "value",
    ).orderBy("indicator_id", "response_id", "position")


def dimension_labels(stations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Selection-list labels: 'name (code)' for stations, 'name (formula)' for indicators with
    '<sub>' and '</sub>' removed. A NULL part gives a NULL label."""
    s = stations.select(F.lit("station").alias("kind"), F.col("station_id").alias("id"),
                        station_label(F.col("station_name"), F.col("airviro_code")).alias("label"))
    i = indicators.select(F.lit("indicator").alias("kind"), F.col("indicator_id").alias("id"),
                          indicator_label(F.col("indicator_name"), F.col("formula")).alias("label"))
    return s.unionByName(i)


def preview(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    """The first n rows under an explicit order (a top-k, not a full sort)."""
    if not order_by:
        raise ValueError("preview needs a sort key")
    return df.orderBy(*order_by).limit(n)


def serving_slice(levels: DataFrame, station_id: int, indicator_id: int) -> DataFrame:
    """One station and pollutant's pairs with levels, in time order. The filters are on the
    key columns, so Catalyst pushes them below the pairing aggregate into the scans."""
    return (levels.filter((F.col("station_id") == F.lit(station_id))
                          & (F.col("indicator_id") == F.lit(indicator_id)))
            .orderBy("ts_hour"))
