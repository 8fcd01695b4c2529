"""Staging tables over many runs, and readings that are used without being staged. All readings are made up."""

import datetime as dt
import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from aerocast.operators.fact import rebuild_fact
from aerocast.operators.totals import accuracy_history
from aerocast.plans import pipeline, refresh
from aerocast.plans.warehouse import Warehouse
from aerocast.schemas import STAGED_MEASUREMENTS
from aerocast.sources.landing import Landing
from tests.landing_rows import forecast_response, measurement_response, run, write_landing
from tests.test_upkeep import same_rows

T = dt.datetime(2026, 5, 31, 9)


def readings(spark, rows):
    return spark.createDataFrame([(7, 6, T, value, None, 1, i, run_id) for i, (run_id, value) in enumerate(rows)], STAGED_MEASUREMENTS)


def test_runs_share_folders_and_are_replaced_alone(spark, scratch):
    wh, name = Warehouse(spark, os.path.join(scratch, "wh")), refresh.STAGED_MEASUREMENTS
    values = lambda df: sorted((r.run_id, r.value) for r in df.collect())
    wh.stage(readings(spark, [(i, 1.0) for i in range(1000, 1040)] + [(2000, 1.0)]), name)
    folders = lambda: sum(f.startswith("run_") for f in os.listdir(wh.path(name)))
    assert folders() == 2
    wh.stage(readings(spark, [(1001, 5.0), (1001, 6.0), (3000, 7.0)]), name)
    wh.add_staged(readings(spark, [(1002, 8.0)]), name)
    others = [(i, 1.0) for i in range(1000, 1040) if i != 1001] + [(2000, 1.0)]
    assert values(wh.staged(name)) == sorted([*others, (1001, 5.0), (1001, 6.0), (1002, 8.0), (3000, 7.0)])
    some = spark.createDataFrame([(1002,), (3000,)], "run_id bigint")
    assert values(wh.staged(name, some)) == [(1002, 1.0), (1002, 8.0), (3000, 7.0)] and folders() == 3


def test_history_shuffles_readings_once(spark, scratch):
    """A run that reports a moment twice: the first answer counts, staged or not."""
    item = lambda time, v: {"measured": f"2026-05-31 {time}:00", "value": v}
    times = ["2026-05-31T09:00", "2026-05-31T10:00"]
    landing = Landing(spark, write_landing(
        spark, os.path.join(scratch, "landing"), run_events=run(1, "monitoring", "success", 1) + run(2, "forecast", "success", 3),
        prior_fact=[(7, 6, T, "measured", 1.0, 5), (7, 6, T, "measured", 9.0, 4)],
        measurement_responses=[measurement_response(2, 1, 7, 6, [item("12:00", 50), item("13:00", 60)]),
                               measurement_response(1, 1, 7, 6, [item("12:00", 2), item("12:00", 3), item("13:00", 4)])],
        forecast_responses=[forecast_response(4, 2, 7, ["ozone"], {"time": times, "ozone": [9, 9]}),
                            forecast_response(3, 2, 7, ["ozone"], {"time": times, "ozone": [3, 6]})]))
    ledger = pipeline.ledger_status(landing)
    found = accuracy_history(landing.prior_fact(), *pipeline.readings(landing, ledger))
    staged = [pipeline.staged_measurements(landing, ledger)[0], pipeline.staged_forecasts(landing, ledger)[0]]
    assert same_rows(found.collect(), accuracy_history(landing.prior_fact(), *staged).collect())
    assert [(r.n_observations, r.mae) for r in found.orderBy("run_id").collect()] == [(0, None), (2, 1.5)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("(station_id" in line for line in shuffles) == 3 and not any("measured_at" in line or "forecast_at" in line for line in shuffles)


def test_few_readings_are_compared_and_shuffled(spark, scratch):
    """Readings that come once are staged as they are; of repeated ones the first counts, as without a written table.

    03:30 was skipped on that day and means the same moment as 04:30.
    """
    item = lambda time, v: {"measured": f"2026-03-29 {time}:00", "value": v}
    copied = measurement_response(4, 1, 9, 6, [item("05:00", 6)])
    times = ["2026-03-29T09:00", "2026-03-29T09:00", "2026-03-29T10:00"]
    landing = Landing(spark, write_landing(
        spark, os.path.join(scratch, "landing"), run_events=run(1, "monitoring", "success", 1) + run(2, "forecast", "success", 3),
        measurement_responses=[
            measurement_response(1, 1, 7, 6, [item("03:30", 1), item("04:30", 2)]), measurement_response(3, 1, 8, 6, [item("05:00", 4), item("06:00", 5)]),
            measurement_response(2, 1, 8, 6, [item("05:00", 3)]), copied, copied, measurement_response(5, 1, 10, 6, [item("05:00", 7), item("05:30", 8)])],
        forecast_responses=[forecast_response(6, 2, 7, ["ozone"], {"time": times, "ozone": [1, 2, 3]}),
                            forecast_response(7, 2, 8, ["ozone", "ozone"], {"time": times[1:], "ozone": [4]}),
                            forecast_response(8, 2, 9, ["ozone", "pm10"], {"time": times[1:], "ozone": [5, 6], "pm10": [7, 8, 9]})]))
    wh, ledger = Warehouse(spark, os.path.join(scratch, "wh")), pipeline.ledger_status(landing)
    staged = {}
    for stage, values in ((pipeline.staged_measurements, [1, 3, 5, 6, 7, 8]), (pipeline.staged_forecasts, [1, 3, 4, 5, 6, 7, 8])):
        (stored, _), (plain, _) = stage(landing, ledger, wh.materialize), stage(landing, ledger)
        assert sorted(r.value for r in stored.collect()) == values and same_rows(stored.collect(), plain.collect())
        staged[stage] = stored
    fact = rebuild_fact(landing.prior_fact(), *staged.values())
    assert {(r.station_id, r.value) for r in fact.filter("observation_type = 'measured'").collect()} == {(7, 1), (8, 3), (8, 5), (9, 6), (10, 8)}
    assert fact._jdf.queryExecution().executedPlan().toString().count("partial_max_by(value") >= 2


def test_readings_are_written_once(spark, scratch):
    """A new staging table takes readings as they are parsed: no second copy of them is written on the way."""
    item = lambda time, v: {"measured": f"2026-05-31 {time}:00", "value": v}
    landing = Landing(spark, write_landing(
        spark, os.path.join(scratch, "landing"), run_events=run(1, "monitoring", "success", 1) + run(2, "forecast", "success", 3),
        measurement_responses=[measurement_response(1, 1, 7, 6, [item("12:00", 1), item("13:00", 2), item("14:00", "n/a")]),
                               measurement_response(2, 1, 8, 6, [item("12:00", 3), item("12:00", 4)])],
        forecast_responses=[forecast_response(3, 2, 7, ["ozone"], {"time": ["2026-05-31T09:00"], "ozone": [5]}),
                            forecast_response(4, 2, 8, ["ozone"], {"time": ["2026-05-31T09:00"]})]))
    wh, ledger = Warehouse(spark, os.path.join(scratch, "wh")), pipeline.ledger_status(landing)
    for _ in range(2):
        first = not wh.exists(refresh.STAGED_MEASUREMENTS)
        m, f = refresh.stage_all(landing, wh, ledger)
        assert sorted(r.value for r in m.collect()) == [1, 2, 3] and [r.value for r in f.collect()] == [5]
        assert [r.value_text for r in wh.read(refresh.QUARANTINE_MEASUREMENTS).collect()] == ["n/a"]
        assert [r.reject for r in wh.read(refresh.QUARANTINE_FORECASTS).collect()] == ["missing_code"]
        scratch_tables = [spark.read.parquet(wh.path(f"_scratch/{name}")) for name in os.listdir(wh.path("_scratch"))]
        assert not first or not any("value" in table.columns for table in scratch_tables)


def test_scattered_responses_are_gathered_by_run(spark, scratch):
    wh = Warehouse(spark, scratch)
    runs = spark.range(0, 20_000, 1, 8).select((F.col("id") * 1).alias("run_id"))
    assert wh.by_runs(runs) is runs
    scattered = spark.range(0, 20_000, 1, 8).select((F.col("id") * 7919 % 20_000).alias("run_id"))
    spread = wh.by_runs(scattered).select(F.spark_partition_id(), F.floor(F.col("run_id") / 500)).distinct().count()
    assert spread == 40 and wh.by_runs(scattered).count() == 20_000


def test_new_staging_tables_are_written_unsorted(spark, scratch, monkeypatch):
    setting, write, met = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args: (met.append(spark.conf.get(setting)), write(self, *args)))
    wh, before = Warehouse(spark, scratch), spark.conf.get(setting)
    # More ranges of runs than files that a task keeps open.
    rows = spark.range(0, 10_000, 100, 1).select(F.col("id").alias("run_id"), (F.col("id") % 300 > 0).alias("good"))
    rest = wh.begin_staged(rows, "staged", F.col("good"))
    assert int(met[0]) > 0 and spark.conf.get(setting) == before
    assert same_rows(rest.collect(), rows.filter("not good").collect())
    assert same_rows(wh.staged_rows("staged", rows.schema).collect(), rows.filter("good").collect())
