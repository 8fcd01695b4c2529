"""Builders for small landing folders. Every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

SCHEMAS = {
    "run_events": "event_id bigint, run_id bigint, source string, event string, event_at timestamp, "
                  "status string, params string, error_message string",
    "measurement_responses": "response_id bigint, run_id bigint, station_id bigint, indicator_id bigint, "
                             "requested_at timestamp, period string, http_status int, error string, body string",
    "forecast_responses": "response_id bigint, run_id bigint, station_id bigint, requested_at timestamp, "
                          "latitude double, longitude double, hourly string, start_date string, end_date string, "
                          "http_status int, error string, body string",
    "station_docs": "doc_id bigint, fetched_at timestamp, body string",
    "indicator_docs": "doc_id bigint, fetched_at timestamp, body string",
    "station_catalog": "id bigint, type string, geometry_coordinates string, geometry_type string, "
                       "properties_type string, properties_name string, properties_description string, "
                       "properties_image string, properties_airviro_code string, properties_indicators string",
    "check_history": "test_id bigint, run_at timestamp, test_name string, status string, rows_checked bigint, "
                     "rows_failing bigint, details string",
    "prior_fact": "station_id bigint, indicator_id bigint, ts_hour timestamp, observation_type string, "
                  "value double, source_run_id bigint",
}

SCHEMAS |= {f"{feed}_resends": SCHEMAS[f"{feed}_responses"] for feed in ("measurement", "forecast")}

T0 = dt.datetime(2026, 5, 31, 20, 0, 0)


def write_landing(spark: SparkSession, folder: str, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def run(run_id: int, source: str, status: str | None, first_event: int, message: str | None = None):
    """Start event, plus a finish event unless status is None (an unfinished run)."""
    rows = [(first_event, run_id, source, "start", T0 + dt.timedelta(minutes=run_id), "running",
             json.dumps({"days": 2}), None)]
    if status is not None:
        rows.append((first_event + 1, run_id, source, "finish", T0 + dt.timedelta(minutes=run_id, seconds=30),
                     status, None, message))
    return rows


def measurement_response(response_id, run_id, station, indicator, items, status=200):
    body = None if items is None else json.dumps(items)
    return (response_id, run_id, station, indicator, T0, "30.05.2026,31.05.2026", status, None, body)


def forecast_response(response_id, run_id, station, codes, hourly, status=200):
    body = None if hourly is None else json.dumps({"latitude": 59.4, "longitude": 24.7, "hourly": hourly})
    return (response_id, run_id, station, T0, 59.4, 24.7, ",".join(codes), "2026-05-29", "2026-05-31",
            status, None, body)


def station_doc(doc_id, fetched_at, features):
    return (doc_id, fetched_at, json.dumps({"type": "FeatureCollection", "features": features}))


def feature(station_id, name, code, coords, stype="URBAN", indicators=(1, 3, 6, 21, 23)):
    return {"type": "Feature", "id": station_id,
            "geometry": {"type": "Point", "coordinates": list(coords)},
            "properties": {"type": stype, "name": name, "description": "<p>made up</p>", "image": None,
                           "airviro_code": code, "indicators": list(indicators)}}


def indicator_doc(doc_id, fetched_at, records):
    return (doc_id, fetched_at, json.dumps(records))


FIVE_INDICATORS = [
    {"id": 1, "name": "Sulphur dioxide", "formula": "SO<sub>2</sub>", "unit": "µg/m3", "levels": []},
    {"id": 3, "name": "Nitrogen dioxide", "formula": "NO<sub>2</sub>", "unit": "µg/m3", "levels": []},
    {"id": 6, "name": "Ozone", "formula": "O<sub>3</sub>", "unit": "µg/m3", "levels": []},
    {"id": 21, "name": "PM10", "formula": "PM10", "unit": "µg/m3", "levels": []},
    {"id": 23, "name": "PM2.5", "formula": "PM2.5", "unit": "µg/m3", "levels": []},
]


def station_seven_day(spark: SparkSession, folder: str) -> str:
    """Station 7 on 2026-05-31 (local time UTC+3): two pollutants, measured and forecast.

    UTC hours 09..13. PM2.5 (23): measured 4, 20, -0.3, NULL, -; forecast 6, 15, 1, 8, 9.
    NO2 (3): measured 12, -0.6, 30; forecast 10, 10, -.
    """
    items23 = [
        {"id": 1, "station": 7, "indicator": 23, "measured": "2026-05-31 12:00:00", "value": 4},
        {"id": 2, "station": 7, "indicator": 23, "measured": "2026-05-31 13:00:00", "value": "20"},
        {"id": 3, "station": 7, "indicator": 23, "measured": "2026-05-31 14:00:00", "value": -0.3},
        {"id": 4, "station": 7, "indicator": 23, "measured": "2026-05-31 15:00:00", "value": None},
    ]
    items3 = [
        {"id": 5, "station": 7, "indicator": 3, "measured": "2026-05-31 12:00:00", "value": 12},
        {"id": 6, "station": 7, "indicator": 3, "measured": "2026-05-31 13:00:00", "value": "-0.6"},
        {"id": 7, "station": 7, "indicator": 3, "measured": "2026-05-31 14:00:00", "value": 30},
    ]
    hourly = {
        "time": [f"2026-05-31T{h:02d}:00" for h in range(9, 14)],
        "pm2_5": [6, 15, 1, 8, 9],
        "nitrogen_dioxide": [10, 10],
    }
    return write_landing(
        spark, folder,
        run_events=run(1001, "monitoring", "success", 1) + run(1002, "forecast", "success", 3),
        measurement_responses=[measurement_response(1, 1001, 7, 23, items23),
                               measurement_response(2, 1001, 7, 3, items3)],
        forecast_responses=[forecast_response(1, 1002, 7, ["nitrogen_dioxide", "pm2_5"], hourly)],
        station_docs=[station_doc(1, dt.datetime(2026, 5, 1), [feature(7, "Seven", "ST07", (24.7, 59.4))])],
        indicator_docs=[indicator_doc(1, dt.datetime(2026, 5, 1), FIVE_INDICATORS)],
    )
