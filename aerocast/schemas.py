"""Declared schemas of landed payloads and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One monitoring response body: an array of readings.
MEASUREMENT_ITEMS = ArrayType(
    StructType(
        [
            StructField("id", LongType()),
            StructField("station", LongType()),
            StructField("indicator", LongType()),
            StructField("measured", StringType()),
            # Numbers and numeric text both land here as text and are cast afterwards.
            StructField("value", StringType()),
        ]
    )
)

# One forecast response body: parallel hourly arrays keyed by variable name.
FORECAST_BODY = StructType([StructField("hourly", MapType(StringType(), ArrayType(StringType())))])

# GeoJSON station catalogue.
STATION_FEATURES = StructType(
    [
        StructField("type", StringType()),
        StructField(
            "features",
            ArrayType(
                StructType(
                    [
                        StructField("type", StringType()),
                        StructField("id", LongType()),
                        StructField(
                            "geometry",
                            StructType(
                                [
                                    StructField("type", StringType()),
                                    StructField("coordinates", ArrayType(DoubleType())),
                                ]
                            ),
                        ),
                        StructField(
                            "properties",
                            StructType(
                                [
                                    StructField("type", StringType()),
                                    StructField("name", StringType()),
                                    StructField("description", StringType()),
                                    StructField("image", StringType()),
                                    StructField("airviro_code", StringType()),
                                    StructField("indicators", ArrayType(LongType())),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

# Indicator catalogue: an array of records. `levels` is kept as raw JSON text.
INDICATOR_RECORDS = ArrayType(
    StructType(
        [
            StructField("id", LongType()),
            StructField("name", StringType()),
            StructField("formula", StringType()),
            StructField("unit", StringType()),
            StructField("description", StringType()),
            StructField("levels", StringType()),
        ]
    )
)

FACT = StructType(
    [
        StructField("station_id", LongType()),
        StructField("indicator_id", LongType()),
        StructField("ts_hour", TimestampType()),
        StructField("observation_type", StringType()),
        StructField("value", DoubleType()),
        StructField("source_run_id", LongType()),
    ]
)
FACT_KEY = ["station_id", "indicator_id", "ts_hour", "observation_type"]
FACT_COLUMNS = [f.name for f in FACT.fields]

CHECK_RESULT = StructType(
    [
        StructField("test_name", StringType()),
        StructField("status", StringType()),
        StructField("rows_checked", LongType()),
        StructField("rows_failing", LongType()),
        StructField("details", StringType()),
    ]
)

CHECK_HISTORY = StructType(
    [
        StructField("test_id", LongType()),
        StructField("run_at", TimestampType()),
        StructField("test_name", StringType()),
        StructField("status", StringType()),
        StructField("rows_checked", LongType()),
        StructField("rows_failing", LongType()),
        StructField("details", StringType()),
    ]
)

RUN_LEDGER = StructType(
    [
        StructField("run_id", LongType()),
        StructField("source", StringType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("rows_loaded", IntegerType()),
        StructField("params", StringType()),
        StructField("error_message", StringType()),
    ]
)

STATION_DIM = StructType(
    [
        StructField("station_id", LongType()),
        StructField("station_name", StringType()),
        StructField("airviro_code", StringType()),
        StructField("station_type", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("is_active", BooleanType()),
        StructField("updated_at", TimestampType()),
    ]
)

INDICATOR_DIM = StructType(
    [
        StructField("indicator_id", LongType()),
        StructField("indicator_name", StringType()),
        StructField("formula", StringType()),
        StructField("unit", StringType()),
        StructField("openmeteo_code", StringType()),
        StructField("description", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

STAGED_MEASUREMENT_COLUMNS = ["run_id", "station_id", "indicator_id", "measured_at", "value", "item_id"]
STAGED_FORECAST_COLUMNS = ["run_id", "station_id", "indicator_code", "forecast_at", "value"]

# Staging tables as stored (in ranges of run_id); response_id and position order readings.
STAGED_MEASUREMENTS = StructType(
    [
        StructField("station_id", LongType()),
        StructField("indicator_id", LongType()),
        StructField("measured_at", TimestampType()),
        StructField("value", DoubleType()),
        StructField("item_id", LongType()),
        StructField("response_id", LongType()),
        StructField("position", IntegerType()),
        StructField("run_id", LongType()),
    ]
)
STAGED_FORECASTS = StructType(
    [
        StructField("station_id", LongType()),
        StructField("indicator_code", StringType()),
        StructField("forecast_at", TimestampType()),
        StructField("value", DoubleType()),
        StructField("response_id", LongType()),
        StructField("position", IntegerType()),
        StructField("run_id", LongType()),
    ]
)
