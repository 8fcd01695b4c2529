"""Edge cases of metrics, text cells, exports and repeated refreshes. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from aerocast.functions.text import decimal_value, tokens_are_integers
from aerocast.operators import compare
from aerocast.plans import refresh
from aerocast.plans.warehouse import Warehouse
from aerocast.sources.landing import Landing
from aerocast.sources.responses import swept_readings
from tests.landing_rows import SCHEMAS, T0, feature, station_doc, station_seven_day


def test_correlation_is_null_for_constant_side(spark):
    hour = dt.datetime(2026, 1, 1)
    rows = [(s, 1, hour + dt.timedelta(hours=h), 0.1 * (s % 9 + 1), float(h % 7)) for s in range(40) for h in range(50)]
    pairs = spark.createDataFrame(
        rows, "station_id bigint, indicator_id bigint, ts_hour timestamp, measured_value double, forecast_value double").repartition(16)
    got = compare.accuracy_metrics(pairs).agg(F.count("*"), F.count("correlation")).first()
    assert tuple(got) == (40, 0)


def test_number_text(spark):
    cells = ["12", " 1.5 ", "-.5", "1e2", "12d", "0.5f", "12,5", "", "n/a", None]
    got = [r.v for r in spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string").orderBy("i").select(
        decimal_value(F.col("c")).alias("v")).collect()]
    assert got == [12.0, 1.5, -0.5, 100.0, None, None, None, None, None, None]


def test_too_long_integer_token_is_invalid(spark):
    row = spark.range(1).select(
        tokens_are_integers(F.array(F.lit("1"), F.lit("9" * 20))).alias("a"), tokens_are_integers(F.array(F.lit("1"))).alias("b")).first()
    assert tuple(row) == (False, True)


def test_sweep_keeps_numbers_as_written(spark):
    body = '[{"id": 1, "measured": "2026-05-31 12:00:00", "value": 1.50}, {"id": 2, "measured": "x", "value": 1e2}, {"value": "7"}]'
    rows = [(1, 1, 7, 1, T0, "p", 200, None, body), (2, 1, 7, 1, T0, "p", 500, "down", None), (3, 1, 7, 1, T0, "p", None, "slow", None)]
    stations = spark.createDataFrame([(7, "Seven", "ST07")], "station_id bigint, station_name string, airviro_code string")
    got = swept_readings(spark.createDataFrame(rows, SCHEMAS["measurement_responses"]), stations).orderBy("response_id", "position").collect()
    assert [(r.response_id, r.position, r.value_text, r.has_error, r.error_status) for r in got] == [
        (1, 0, "1.50", False, None), (1, 1, "1e2", False, None), (1, 2, "7", False, None), (2, None, None, True, 500), (3, None, None, True, None)]


def test_refreshes_keep_history_and_stations(spark, scratch):
    folder = station_seven_day(spark, f"{scratch}/landing")
    landing, wh = Landing(spark, folder), Warehouse(spark, f"{scratch}/wh")
    refresh.fact_refresh(spark, landing, wh, "2026-06-01 00:00:00")
    first = {r.test_id for r in spark.read.parquet(wh.path("check_history")).collect()}
    # The next catalogue no longer lists station 7.
    other = [station_doc(2, dt.datetime(2026, 6, 2), [feature(8, "Eight", "ST08", (24.0, 59.0))])]
    spark.createDataFrame(other, SCHEMAS["station_docs"]).write.mode("overwrite").parquet(f"{folder}/station_docs.parquet")
    refresh.fact_refresh(spark, landing, wh, "2026-06-01 01:00:00")
    refresh.fact_refresh(spark, landing, wh, "2026-06-01 00:00:00")
    history = spark.read.parquet(wh.path("check_history")).collect()
    assert len(history) == len({r.test_id for r in history}) == 8
    assert {r.test_id for r in history if r.run_at == dt.datetime(2026, 6, 1)} == first
    assert {r.station_id for r in wh.read("dim_station").collect()} == {7, 8}
