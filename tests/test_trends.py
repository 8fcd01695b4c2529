"""Lead times, months, corrected forecasts, outliers and revisions, with rows worked out by hand. All rows are made up."""

import datetime as dt

from aerocast.operators import trends
from aerocast.operators.changes import measurement_revisions
from tests.landing_rows import SCHEMAS, T0, forecast_response, measurement_response
from tests.test_upkeep import HOUR, same_rows, staged


def fact_of(spark, rows):
    return spark.createDataFrame([(s, 6, t, kind, v, 1) for s, t, kind, v in rows], SCHEMAS["prior_fact"])


def test_lead_times_of_two_runs(spark):
    """Both runs forecast 09:00 UTC; they were asked at 20:00 of that day and three hours before it."""
    forecasts = staged(spark, [(1, 7, "ozone", 0, 5.0), (2, 7, "ozone", 0, 8.0), (2, 7, "ozone", 1, None), (2, 7, "dust", 0, 1.0), (2, 8, "ozone", 0, 1.0)], "forecast")
    early = (HOUR - dt.timedelta(hours=2, minutes=1),)
    answers = [forecast_response(i, 1, 7, [], None) for i in range(5)]
    answers = [a[:3] + early + a[4:] if a[0] else a for a in answers] * 2
    fact = fact_of(spark, [(7, HOUR, "measured", 6.0), (7, HOUR, "forecast", 1.0), (8, HOUR, "measured", 3.0)])
    got = trends.forecast_lead_accuracy(forecasts, spark.createDataFrame(answers, SCHEMAS["forecast_responses"]), fact)
    assert same_rows(got.collect(), [(6, -11, 1, 1.0, -1.0), (6, 3, 2, 2.0, 0.0)])


def test_months(spark):
    """The last UTC hours of January belong to February in Tallinn; March is missing."""
    at = lambda m, d, h: dt.datetime(2026, m, d, h)
    rows = [(1, at(1, 5, 0), "measured", 2.0), (1, at(1, 31, 22), "measured", 3.0), (1, at(2, 3, 0), "measured", 5.0), (1, at(2, 3, 0), "forecast", 4.0),
            (1, at(2, 3, 1), "forecast", 4.0), (1, at(4, 3, 1), "measured", 1.0), (1, at(4, 3, 2), "measured", None), (2, at(1, 5, 0), "forecast", 1.0)]
    assert same_rows(trends.monthly_trend(fact_of(spark, rows)).collect(), [
        (1, 6, dt.date(2026, 1, 1), 1, 2.0, None, 0, None, None), (1, 6, dt.date(2026, 2, 1), 2, 4.0, 2.0, 1, 1.0, -1.0),
        (1, 6, dt.date(2026, 4, 1), 1, 1.0, None, 0, None, None)])


def test_corrections_use_earlier_dates(spark):
    """On 2025-10-26 the local hour 3 comes twice, at 00:00 and 01:00 UTC; neither corrects the other."""
    at = lambda day, h: dt.datetime(2025, 10, day, h)
    values = [(at(25, 0), 5.0, 2.0), (at(26, 0), 4.0, 9.0), (at(26, 1), 2.0, 1.0), (at(27, 1), 1.0, None), (at(28, 1), 10.0, None)]
    rows = [(1, t, kind, v) for t, f, m in values for kind, v in (("forecast", f), ("measured", m)) if v is not None]
    got = trends.corrected_forecast(fact_of(spark, rows)).collect()
    mean = (3.0 - 5.0 + 1.0) / 3
    assert same_rows(got, [
        (1, 6, at(25, 0), 5.0, None, None, 2.0), (1, 6, at(26, 0), 4.0, 3.0, 1.0, 9.0), (1, 6, at(26, 1), 2.0, 3.0, 0.0, 1.0),
        (1, 6, at(27, 1), 1.0, mean, 1.0 - mean, None), (1, 6, at(28, 1), 10.0, mean, 10.0 - mean, None)])


def test_outliers(spark):
    measured = [1.0, 2.0, 2.0, 3.0, 4.0, 7.0, 7.1, None]
    rows = [(1, HOUR + dt.timedelta(hours=h), "measured", v) for h, v in enumerate(measured)]
    rows += [(1, HOUR + dt.timedelta(hours=h), "forecast", 4.0) for h in (0, 6, 7)] + [(2, HOUR, "measured", 5.0)]
    assert same_rows(trends.outlier_impact(fact_of(spark, rows)).collect(), [(1, 6, 7, 2.0, 7.0, 0, 2, 3.05, 2, 3.05), (2, 6, 1, 5.0, 5.0, 0, 0, None, 0, None)])
    got = trends.outlier_impact(fact_of(spark, rows), 0.01).filter("station_id = 1").first()
    assert (got.n_outliers, got.n_observations, got.n_kept, got.mae_kept) == (2, 2, 0, None)


def test_revisions(spark):
    """A value changes, stays, becomes null and comes back; a run without the reading is passed over."""
    values = staged(spark, [(1, 7, 6, 0, -0.2), (2, 7, 6, 1, 4.0), (3, 7, 6, 0, 5.0), (4, 7, 6, 0, 5.0), (5, 7, 6, 0, None), (6, 7, 6, 0, 5.0)], "measured")
    answers = [measurement_response(i, 1, 7, 6, []) for i in range(6)] * 2
    got = measurement_revisions(values, spark.createDataFrame(answers, SCHEMAS["measurement_responses"])).collect()
    age = int((T0 - HOUR).total_seconds() // 3600)
    assert same_rows(got, [(7, 6, HOUR, 1, 3, -0.2, 5.0, age), (7, 6, HOUR, 4, 5, 5.0, None, age), (7, 6, HOUR, 5, 6, None, 5.0, age)])
