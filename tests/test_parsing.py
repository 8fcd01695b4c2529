"""Wall-clock conversion, response parsing and the tolerant sweep."""

import datetime as dt

from pyspark.sql import functions as F

from aerocast.functions.timefn import WALL_CLOCK_FORMAT, local_to_utc
from aerocast.sources.landing import Landing
from aerocast.sources.responses import forecast_long_rows, lenient_coerce, measurement_candidates, swept_readings
from tests.landing_rows import forecast_response, measurement_response, write_landing


def test_local_to_utc_clock_changes(spark):
    cases = [
        ("2026-01-15 15:00:00", dt.datetime(2026, 1, 15, 13, 0)),   # winter
        ("2026-05-31 15:00:00", dt.datetime(2026, 5, 31, 12, 0)),   # summer
        ("2025-10-26 03:30:00", dt.datetime(2025, 10, 26, 0, 30)),  # repeated hour: earlier instant
        ("2026-03-29 03:30:00", dt.datetime(2026, 3, 29, 1, 30)),   # skipped hour: winter offset
        ("2026-03-29 03:00:00", dt.datetime(2026, 3, 29, 1, 0)),
        ("2026-03-29 04:00:00", dt.datetime(2026, 3, 29, 1, 0)),
        ("31.05.2026 12:00", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r.u for r in df.select(local_to_utc(F.col("t")).alias("u")).collect()]
    assert got == [u for _, u in cases]


def test_usual_times_are_cast_and_read_like_the_format(spark):
    texts = ["2026-01-31 23:59:59", "2026-02-30 10:00:00", "2026-01-01 24:00:00", "2026-01-01 10:00:60", "0000-01-01 00:00:00", "2026-01-01 10:00:00\n",
             " 2026-01-01 10:00:00", "2026-01-01T10:00:00", "2026-1-1 10:00:00", "2026-01-01", "+12026-01-01 10:00:00", "31.01.2026 10:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    read = local_to_utc(F.col("t"), "UTC")
    by_format = F.try_to_timestamp("t", F.lit(WALL_CLOCK_FORMAT))
    assert df.filter(~read.eqNullSafe(by_format)).count() == 0 and df.filter(read.isNotNull()).count() >= 2
    assert "try_cast" in df.select(read)._jdf.queryExecution().analyzed().toString()


def test_measurement_values_quoted_bare_null_absent(spark, scratch):
    items = [
        {"id": 1, "measured": "2026-05-31 12:00:00", "value": 4},
        {"id": 2, "measured": "2026-05-31 13:00:00", "value": "20.5"},
        {"id": 3, "measured": "2026-05-31 14:00:00", "value": None},
        {"id": 4, "measured": "2026-05-31 15:00:00"},
        {"id": 5, "measured": "2026-05-31 16:00:00", "value": "n/a"},
    ]
    landing = Landing(spark, write_landing(spark, scratch, measurement_responses=[
        measurement_response(1, 1, 7, 23, items),
        measurement_response(2, 1, 7, 3, [], status=200),
        measurement_response(3, 1, 7, 6, None, status=503),
    ]))
    rows = {r.item_id: r for r in measurement_candidates(landing.measurement_responses()).collect()}
    assert [rows[i].value for i in (1, 2, 3, 4)] == [4.0, 20.5, None, None]
    assert [rows[i].reject for i in (1, 2, 3, 4, 5)] == [None, None, None, None, "value"]
    assert all(r.station_id == 7 and r.indicator_id == 23 for r in rows.values())


def test_forecast_unpivot_shorter_array_nulls_and_extra_codes(spark, scratch):
    hourly = {"time": ["2026-05-31T09:00", "2026-05-31T10:00", "2026-05-31T11:00"],
              "pm2_5": [6, None], "ozone": [1, 2, 3], "dust": [9, 9, 9]}
    missing = {"time": ["2026-05-31T09:00"], "pm2_5": [1]}
    landing = Landing(spark, write_landing(spark, scratch, forecast_responses=[
        forecast_response(1, 1, 7, ["pm2_5", "ozone"], hourly),
        forecast_response(2, 1, 8, ["pm2_5", "ozone"], missing),
    ]))
    rows = forecast_long_rows(landing.forecast_responses()).collect()
    good = sorted((r.indicator_code, r.position, r.value) for r in rows if r.reject is None)
    assert good == [("ozone", 0, 1.0), ("ozone", 1, 2.0), ("ozone", 2, 3.0), ("pm2_5", 0, 6.0), ("pm2_5", 1, None)]
    assert [r.reject for r in rows if r.response_id == 2] == ["missing_code"]
    first = [r for r in rows if r.indicator_code == "ozone" and r.position == 0][0]
    assert first.forecast_at == dt.datetime(2026, 5, 31, 9, 0)


def test_sweep_error_rows_and_empty_bodies(spark, scratch):
    items = [{"id": 1, "measured": "2026-05-31 12:00:00", "value": "4"},
             {"id": 2, "measured": "31.05.2026 13:00", "value": "x"}]
    landing = Landing(spark, write_landing(spark, scratch, measurement_responses=[
        measurement_response(1, 1, 7, 23, items),
        measurement_response(1, 1, 7, 23, items),  # landed twice
        measurement_response(2, 1, 7, 3, []),
        measurement_response(3, 1, 8, 3, None, status=500),
        measurement_response(4, 1, 9, 3, None, status=None),
    ]))
    stations = spark.createDataFrame([(7, "Seven", "ST07")], "station_id bigint, station_name string, airviro_code string")
    swept = swept_readings(landing.measurement_responses(), stations)
    rows = {(r.response_id, r.position): r for r in swept.collect()}
    assert set(rows) == {(1, 0), (1, 1), (3, None), (4, None)}
    assert rows[(3, None)].has_error and rows[(3, None)].error_status == 500
    assert rows[(4, None)].has_error and rows[(4, None)].error_status is None
    assert rows[(1, 0)].station_name == "Seven" and rows[(3, None)].station_name is None
    coerced = {(r.response_id, r.position): r for r in lenient_coerce(swept).collect()}
    assert coerced[(1, 0)].value == 4.0 and coerced[(1, 0)].measured_local == dt.datetime(2026, 5, 31, 12)
    assert coerced[(1, 1)].value is None and coerced[(1, 1)].measured_local is None
