"""Every check passing and failing, history handling and constraint violations."""

import datetime as dt

from aerocast.operators import quality
from aerocast.schemas import CHECK_HISTORY, FACT

T = dt.datetime(2026, 5, 31, 12)


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def _dims(spark):
    return spark.createDataFrame([(23,), (3,)], "indicator_id bigint")


def test_empty_fact(spark):
    fact = _fact(spark, [])
    rows = quality.check_round(fact, _dims(spark), T).orderBy("ordinal").collect()
    assert [(r.status, r.rows_checked, r.rows_failing) for r in rows] == [
        ("passed", 0, 0), ("passed", 0, 0), ("passed", 0, 0), ("failed", 1, 1)]
    assert "missing" in rows[3].details


def test_each_check_fails(spark):
    rows = [(7, 23, T, "measured", -0.1, 1), (7, 23, T, "measured", 2.0, 1), (7, 23, T, "measured", None, 1),
            (7, 99, T, "forecast", 1.0, 1)]
    got = {r.test_name: r for r in quality.check_round(_fact(spark, rows), _dims(spark), T + dt.timedelta(hours=7)).collect()}
    assert (got["fact_no_negative_values"].rows_checked, got["fact_no_negative_values"].rows_failing) == (3, 1)
    assert (got["fact_pk_unique"].rows_checked, got["fact_pk_unique"].rows_failing) == (4, 3)
    assert got["fact_indicators_have_dim"].rows_failing == 1
    assert got["fact_measurements_recent"].status == "failed"
    ok = quality.fact_measurements_recent(_fact(spark, rows), T + dt.timedelta(hours=6)).collect()[0]
    assert ok.status == "passed"


def _history(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [(1, t1, "a", "passed", 1, 0, ""), (2, t1, "old", "failed", 1, 1, ""),
            (3, t2, "a", "failed", 1, 1, ""), (4, t2, "a", "passed", 1, 0, ""), (4, t2, "a", "passed", 1, 0, "")]
    return spark.createDataFrame(rows, CHECK_HISTORY)


def test_latest_results_and_summary(spark):
    latest = {r.test_name: r.test_id for r in quality.latest_quality_results(_history(spark)).collect()}
    assert latest == {"a": 4, "old": 2}
    s = quality.quality_summary(quality.latest_quality_results(_history(spark))).collect()[0]
    assert (s.n_checks, s.n_failed, s.all_clear) == (2, 1, False)


def test_history_append_numbers_after_max(spark):
    results = quality.check_round(_fact(spark, []), _dims(spark), T)
    full = quality.quality_results_append(_history(spark), results, T).orderBy("test_id").collect()
    assert [r.test_id for r in full] == [1, 2, 3, 4, 5, 6, 7, 8]
    assert [r.test_name for r in full[4:]] == list(quality.CHECK_ORDER)
    assert all(r.run_at == T for r in full[4:])


def test_constraint_violations(spark):
    rows = [(7, 23, T, "measured", 1.0, 1), (7, 23, T, "measured", 1.0, 1), (7, 23, T, "measured", 2.0, 1),
            (7, 99, T, "forecast", 1.0, 1), (8, 23, T, "Measured", 1.0, 1), (7, 3, None, "forecast", 1.0, 1)]
    stations = spark.createDataFrame([(7,)], "station_id bigint")
    got = {(r.rule, r.station_id, r.indicator_id): r.n_rows
           for r in quality.constraint_violations(_fact(spark, rows), _dims(spark), stations).collect()}
    assert got == {("primary_key", 7, 23): 3, ("indicator_fk", 7, 99): 1, ("type_enum", 8, 23): 1,
                   ("station_fk", 8, 23): 1, ("not_null", 7, 3): 1}
