"""Coverage of series, spells of poor air, load rejects and job parameters. All rows are made up."""

import datetime as dt
import json

from aerocast.operators import coverage, quality
from aerocast.plans import jobs
from aerocast.plans.warehouse import Warehouse
from aerocast.sources.landing import Landing
from tests.landing_rows import SCHEMAS, T0, forecast_response, measurement_response, run, station_seven_day, write_landing

DAY = dt.datetime(2026, 3, 28, 20)


def _hour(n):
    return DAY + dt.timedelta(hours=n)


def test_hour_coverage(spark):
    rows = [(1, 6, _hour(h), "measured", v, 1) for h, v in ((1, 5.0), (2, None), (6, 7.0))]
    rows += [(1, 6, _hour(h), "forecast", 4.0, 2) for h in (0, 1, 2, 8)]
    rows += [(2, 6, _hour(h), "forecast", 4.0, 2) for h in (0, 3)]
    got = coverage.hour_coverage(spark.createDataFrame(rows, SCHEMAS["prior_fact"])).orderBy("station_id").collect()
    assert [tuple(r) for r in got] == [
        (1, 6, 9, 2, 4, 1, 100 * 7 / 9, 100 / 9, 4), (2, 6, 4, 0, 2, 0, 100.0, 0.0, 4)]


def test_poor_air_episodes(spark):
    levels = [(0, 4), (1, 5), (2, 3), (3, 4), (5, 6)]
    rows = [(1, _hour(h), "measured", v) for h, v in levels] + [(1, _hour(h), "forecast", v) for h, v in ((0, 4), (1, 2), (4, 6))]
    overall = spark.createDataFrame(rows, "station_id bigint, ts_hour timestamp, observation_type string, overall_index int")
    got = sorted(tuple(r) for r in coverage.poor_air_episodes(overall).collect())
    assert got == [(1, _hour(0), _hour(1), 2, 5, 1), (1, _hour(3), _hour(3), 1, 4, 0), (1, _hour(5), _hour(5), 1, 6, 0)]
    assert coverage.poor_air_episodes(overall, 6).count() == 1


def test_rejects_are_stored_once(spark, scratch):
    items = [
        {"measured": "2026-05-31 12:00:00", "value": 4}, {"measured": "31.05.2026 12:00", "value": "n/a"}, {"value": 3},
        {"measured": "2026-05-31 12:00:00", "value": "12d"}, {"measured": "2026-05-31 13:00:00", "value": None},
        {"measured": "2026-05-31 13:00:00", "value": ""}]
    cut = (12, 1, 7, 6, T0, "p", 200, None, '[{"measured": "2026-05-31 12:0')
    times = ["2026-05-31T09:00"]
    folder = write_landing(
        spark, f"{scratch}/landing",
        run_events=run(1, "monitoring", "success", 1) + run(2, "forecast", "success", 3) + run(3, "monitoring", "failed", 5),
        measurement_responses=[measurement_response(10, 1, 7, 6, items)] * 2 + [measurement_response(11, 3, 7, 6, items)],
        measurement_resends=[cut, measurement_response(13, 1, 7, 6, {"error": "busy"}), measurement_response(14, 1, 7, 6, []),
                             measurement_response(15, 1, 7, 6, None), measurement_response(16, 1, 7, 6, None, 500)],
        forecast_responses=[forecast_response(20, 2, 7, ["pm10"], {"time": times, "pm10": [1]}),
                            forecast_response(21, 2, 7, ["pm10", "ozone"], {"time": times, "pm10": [1]})],
        forecast_resends=[forecast_response(22, 2, 7, ["pm10"], {"time": times, "pm10": None}),
                          forecast_response(23, 2, 7, ["pm10"], {"pm10": [1]}), forecast_response(24, 2, 7, ["pm10"], None)])
    landing, wh = Landing(spark, folder), Warehouse(spark, f"{scratch}/wh")
    jobs.load_quarantine(landing, wh)
    got = jobs.load_quarantine(landing, wh).orderBy("response_id", "position").collect()
    assert [(r.response_id, r.position, r.reason) for r in got] == [
        (10, 1, "time"), (10, 2, "time"), (10, 3, "value"), (10, 5, "value"), (12, None, "body"), (13, None, "body"),
        (15, None, "body"), (21, None, "code"), (22, None, "code"), (23, None, "body"), (24, None, "body")]
    assert [r.raw for r in got[:4]] == [json.dumps(items[i]) for i in (1, 2, 3, 5)]
    assert [r.source_table for r in got[-4:]] == ["forecast_responses"] + ["forecast_resends"] * 3
    mended = write_landing(spark, f"{scratch}/mended", run_events=run(1, "monitoring", "success", 1),
                           measurement_responses=[measurement_response(10, 1, 7, 6, items[:1])])
    left = jobs.load_quarantine(Landing(spark, mended), wh).collect()
    assert {r.run_id for r in left} == {2}


def test_check_round_agrees_with_single_checks(spark):
    rows = [(1, 6, _hour(0), "measured", -1.0, 1)] * 2 + [(1, 99, _hour(3), "forecast", None, 1), (1, 6, _hour(1), "measured", None, 1)]
    known = spark.createDataFrame([(6,)], "indicator_id bigint")
    for fact in (spark.createDataFrame(rows, SCHEMAS["prior_fact"]), spark.createDataFrame([], SCHEMAS["prior_fact"])):
        single = [quality.fact_no_negative_values(fact), quality.fact_pk_unique(fact),
                  quality.fact_indicators_have_dim(fact, known), quality.fact_measurements_recent(fact, _hour(7))]
        together = quality.check_round(fact, known, _hour(7)).orderBy("ordinal").drop("ordinal").collect()
        assert together == [x.first() for x in single]


def test_job_parameters(spark, scratch):
    folder = station_seven_day(spark, f"{scratch}/landing")
    day, next_day = dt.date(2026, 5, 31), dt.date(2026, 6, 1)
    assert jobs.serving_slice(spark, folder, station_id=7, indicator_id=3).count() == 2
    assert jobs.local_date_range(spark, folder, start=day, end=day).count() == 14
    assert jobs.local_date_range(spark, folder, start=next_day, end=next_day).count() == 0
    assert jobs.station_scorecard_period(spark, folder, start=day, end=day).count() == 2
    assert jobs.preview(spark, folder, n=0).count() == 0
    assert jobs.monitoring_request_plan(spark, folder, as_of="2026-06-01 00:00:00", days=1).count() == 5
