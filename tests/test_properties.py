"""Laws of the analytics on landed tables, and properties of their physical plans."""

import math

import pytest
from pyspark.sql import functions as F

from aerocast.operators import compare
from aerocast.plans import jobs, pipeline
from aerocast.sources.landing import Landing


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return f"{test_data_dir}/sf0.001"


def test_mae_bounds_bias_and_hourly_counts_add_up(spark, folder):
    pairs = pipeline.pairs_frame(Landing(spark, folder))
    metrics = compare.accuracy_metrics(pairs).collect()
    assert metrics
    assert all(r.mae + 1e-12 >= abs(r.bias) for r in metrics)
    assert all(r.correlation is None or -1 - 1e-9 <= r.correlation <= 1 + 1e-9 for r in metrics)
    hourly = compare.hourly_error(pairs).groupBy("station_id", "indicator_id").agg(F.sum("n").alias("n"))
    sums = {(r.station_id, r.indicator_id): r.n for r in hourly.collect()}
    assert sums == {(r.station_id, r.indicator_id): r.n_observations for r in metrics}


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(jobs.station_scorecard(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(jobs.station_scorecard(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(one) == len(many)
    for a, b in zip(one, many):
        for x, y in zip(a, b):
            assert (x == y) or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["station_scorecard", "threshold_crossings", "index_kpis", "fact_pk_unique",
                                  "responses_with_errors", "constraint_violations", "forecast_request_plan"])
def test_no_python_evaluation_in_plans(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_slice_filters_reach_the_scans(spark, folder):
    plan = _plan(jobs.serving_slice(spark, folder))
    assert "EqualTo(station_id,5)" in plan
    assert "EqualTo(indicator_id,23)" in plan


def test_date_range_is_a_scan_filter(spark, folder):
    plan = _plan(jobs.local_date_range(spark, folder))
    assert "GreaterThanOrEqual(ts_hour" in plan and "LessThan(ts_hour" in plan
