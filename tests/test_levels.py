"""The index scale: every boundary from both sides, NULLs, NaN and monotonicity."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerocast.functions.levels import level_from_boundaries, level_on_scale
from aerocast.operators.compare import bias_verdict, correlation_verdict
from aerocast.scale import INDEX_BOUNDARIES


def _levels(spark, rows):
    df = spark.createDataFrame(rows, "indicator_id bigint, value double")
    return [r.l for r in df.select(level_on_scale(F.col("value"), F.col("indicator_id")).alias("l")).collect()]


def test_all_boundaries_both_sides(spark):
    rows, want = [], []
    for ind, bounds in INDEX_BOUNDARIES.items():
        for level, b in enumerate(bounds, start=2):
            rows += [(ind, b - 1e-3), (ind, b)]
            want += [level - 1, level]
    assert _levels(spark, rows) == want


def test_pm25_examples_nulls_and_off_scale(spark):
    got = _levels(spark, [(23, 4.999), (23, 5.0), (23, 139.999), (23, 140.0), (23, -3.0), (4, 10.0),
                          (23, None), (23, float("nan"))])
    assert got == [1, 2, 5, 6, 1, None, None, 6]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-10, max_value=400, allow_nan=False), min_size=2, max_size=12))
def test_level_never_falls_as_value_rises(spark, values):
    values = sorted(values)
    for ind in INDEX_BOUNDARIES:
        got = _levels(spark, [(ind, v) for v in values])
        assert got == sorted(got)


def test_level_from_observed_boundaries(spark):
    df = spark.createDataFrame(
        [(5.0, [6.0, 15.0]), (6.0, [6.0, 15.0]), (20.0, [6.0, 15.0]), (3.0, []), (3.0, None), (None, [1.0]),
         (float("nan"), [1.0, 2.0])],
        "v double, b array<double>")
    got = [r.l for r in df.select(level_from_boundaries(F.col("v"), F.col("b")).alias("l")).collect()]
    assert got == [1, 2, 3, 1, 1, None, 3]


def test_verdict_edges(spark):
    df = spark.createDataFrame([(0.8, 0.5), (0.5, -0.5), (0.81, 0.49), (None, None)], "r double, b double")
    got = [(x.c, x.v) for x in df.select(correlation_verdict(F.col("r")).alias("c"),
                                         bias_verdict(F.col("b")).alias("v")).collect()]
    assert got == [("medium", "overestimates"), ("weak", "underestimates"), ("very good", "none"),
                   ("not computable", None)]
