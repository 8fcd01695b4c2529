"""Tables that refreshes keep up to date, published views and the gated fact write. All rows are made up."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from aerocast.operators import compare, quality, totals
from aerocast.operators.fact import rebuild_fact
from aerocast.plans import backfill, gate, pipeline, publish, refresh, reports, upkeep
from aerocast.plans.warehouse import Warehouse
from aerocast.sources.landing import Landing
from tests.landing_rows import (
    FIVE_INDICATORS, SCHEMAS, T0, feature, forecast_response, indicator_doc, measurement_response, run, station_doc, station_seven_day,
    write_landing,
)

HOUR = dt.datetime(2026, 5, 31, 9)


def close(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def same_rows(got, want):
    got, want = sorted(map(tuple, got), key=repr), sorted(map(tuple, want), key=repr)
    return len(got) == len(want) and all(len(g) == len(w) and all(map(close, g, w)) for g, w in zip(got, want, strict=True))


def staged(spark, rows, kind):
    """(run, station, indicator or code, hour after HOUR, value) as staged rows."""
    key, time = ("indicator_id bigint", "measured_at") if kind == "measured" else ("indicator_code string", "forecast_at")
    return spark.createDataFrame(
        [(r, s, i, HOUR + dt.timedelta(hours=h), v, n, 0) for n, (r, s, i, h, v) in enumerate(rows)],
        f"run_id bigint, station_id bigint, {key}, {time} timestamp, value double, response_id bigint, position int")


def test_accuracy_after_every_run(spark, test_data_dir):
    """The history against metrics computed anew from the runs so far, for made-up runs and for landed ones."""
    prior = spark.createDataFrame([(1, 6, HOUR, "measured", 5.0, None), (1, 6, HOUR, "measured", 5.0, None), (2, 6, HOUR, "forecast", 1.0, 3)],
                                  SCHEMAS["prior_fact"])
    m = staged(spark, [(10, 1, 6, h, v) for h, v in enumerate([5.0, 5.0, 7.5])] + [(12, 1, 6, 1, None), (12, 1, 6, 2, 5.0), (14, 1, 6, 1, 0.1),
                                                                                     (14, 2, 6, 0, -0.2), (14, 3, 6, 0, 1.0)], "measured")
    f = staged(spark, [(11, 1, "ozone", h, v) for h, v in enumerate([4.0, 9.0, 7.0])] + [(13, 1, "ozone", 0, None), (13, 1, "dust", 0, 1.0)], "forecast")
    landing = Landing(spark, f"{test_data_dir}/sf0.001")
    for before, measured, forecast in ((prior, m, f), (landing.prior_fact(), pipeline.staged_measurements(landing)[0], pipeline.staged_forecasts(landing)[0])):
        before, measured, forecast = before.cache(), measured.cache(), forecast.cache()
        want = []
        for r in sorted({x.run_id for x in measured.select("run_id").union(forecast.select("run_id")).distinct().collect()}):
            fact = rebuild_fact(before, measured.filter(F.col("run_id") <= r), forecast.filter(F.col("run_id") <= r)).cache()
            wrote = fact.filter(F.col("source_run_id") == r).select("station_id", "indicator_id").distinct()
            metrics = compare.accuracy_metrics(compare.comparison(fact))
            rows = wrote.join(metrics, ["station_id", "indicator_id"], "left").fillna({"n_observations": 0}).collect()
            want += [(r, *x) for x in rows]
        assert want and same_rows(totals.accuracy_history(before, measured, forecast).collect(), want)


def test_sums_per_date_follow_refreshes(spark, scratch):
    """Late corrections and a pair that disappears, with only the written dates summed up again."""
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    indicators = spark.createDataFrame([(6,)], "indicator_id bigint")
    wh.write_fact(spark.createDataFrame([(1, 99, HOUR - dt.timedelta(days=3), "measured", -4.0, 1)], SCHEMAS["prior_fact"]))
    steps = [
        (staged(spark, [(1, 1, 6, h, float(h % 5)) for h in range(0, 60, 7)], "measured"), staged(spark, [(2, 1, "ozone", h, float(h % 3)) for h in range(60)], "forecast")),
        (staged(spark, [(3, 1, 6, 0, 9.0), (3, 1, 6, 49, None), (3, 1, 6, 56, None)], "measured"), None),
        (None, staged(spark, [(4, 1, "ozone", 7, -3.0), (4, 2, "pm10", 7, 3.0)], "forecast")),
    ]
    for m, f in steps:
        fact = wh.upsert_fact(m, f)
        metrics = upkeep.renew_accuracy(wh)
        assert same_rows(metrics.collect(), compare.accuracy_metrics(compare.comparison(fact)).collect())
        results = totals.check_results(totals.check_totals(upkeep.renew_check_counts(wh), indicators), HOUR)
        assert results.collect() == quality.check_round(fact, indicators, HOUR).collect()
    assert [r.ts_date for r in wh.written_dates().collect()] == [dt.date(2026, 5, 31)]
    plan = wh.fact_of_written_dates()._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ts_date" in plan and "= 2026-05-31)" in plan


def test_station_changes(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    day = lambda n: dt.datetime(2026, 5, n)
    docs = [
        station_doc(1, day(1), [feature(7, "Seven", "ST07", (24.7, 59.4)), feature(8, "Eight", None, (25.0,)), feature(9, "Nine", None, (25.0, 58.0, 3))]),
        station_doc(2, day(3), [feature(7, "Seven ", "ST07", (24.7, 59.4)), feature(7, "seven", None, (24.7, 59.5)), feature(9, "Nine", None, (1.0,))]),
        station_doc(3, day(2), [feature(8, "Eight", None, (25.0, 58.5)), feature(9, "Nine", "", (25.0, 58.0), None)]),
    ]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMAS["station_docs"])
    first = [(1, 7, "added", "", None, None), (1, 9, "added", "", None, None)]
    assert same_rows(upkeep.log_station_changes(wh, frame(docs[:1])).collect(), first)
    wh.overwrite(wh.materialize(wh.read("dim_station").withColumn("is_active", F.lit(False))), "dim_station")
    want = first + [(2, 7, "updated", "station_name", "Seven", "seven"), (2, 7, "updated", "airviro_code", "ST07", None),
                    (2, 7, "updated", "lat", "59.4", "59.5"), (3, 8, "added", "", None, None), (3, 9, "updated", "airviro_code", None, ""),
                    (3, 9, "updated", "station_type", "URBAN", None)]
    for _ in range(2):  # the second time there is nothing new
        assert same_rows(upkeep.log_station_changes(wh, frame(docs)).collect(), want)
    assert {(r.station_id, r.station_name, r.is_active) for r in wh.read("dim_station").collect()} == {
        (7, "seven", False), (8, "Eight", True), (9, "Nine", False)}


def test_published_views(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    fact = pipeline.fact_frame(Landing(spark, station_seven_day(spark, os.path.join(scratch, "landing"))))
    first = publish.publish_views(wh, fact).collect()
    hour = lambda h: HOUR.replace(hour=h)
    assert same_rows(first, [
        ("comparison", 7, 6, hour(9), hour(12)), ("pollutant_index", 7, 14, hour(9), hour(13)), ("overall_index", 7, 8, hour(9), hour(13)),
        ("accuracy_metrics", 7, 2, None, None), ("hourly_error", 7, 5, None, None), ("index_match", 7, 3, hour(9), hour(11))])
    assert same_rows(publish.publish_views(wh, fact).collect(), first)
    for view, want in refresh.analytical_views(fact).items():
        got = publish.published(wh, view)
        assert got.dtypes == want.dtypes and same_rows(got.collect(), want.collect())
    reads = publish.dashboard_reads(wh, 7, 23)
    assert [r.hour_local for r in reads["series_hourly_error"].collect()] == [12, 13, 14]
    assert (reads["series_metrics"].count(), reads["station_index_match"].count()) == (1, 3)
    plan = publish.published(wh, "overall_index", 7)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(station_id" in plan
    publish.publish_views(wh, fact.filter("indicator_id = 3").withColumn("station_id", F.lit(8).cast("bigint")))
    assert {r.station_id for r in publish.published_rows(wh).collect()} == {8}
    assert publish.publish_views(wh, fact.limit(0)).count() == 0


def test_gated_write(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    rows = [(7, 6, HOUR, "measured", -9.0, None), (7, 6, HOUR, "Measured", 1.0, 1), (8, 99, HOUR, "forecast", None, 1), (8, 6, HOUR, "forecast", 1.0, 1)]
    fact = spark.createDataFrame(rows, SCHEMAS["prior_fact"])
    stations, indicators = spark.createDataFrame([(7,)], "station_id bigint"), spark.createDataFrame([(6,)], "indicator_id bigint")
    broken = ["", "type_enum", "indicator_fk,station_fk", "station_fk"]
    for _ in range(2):
        judged = gate.write_gated_fact(wh, fact, stations, indicators)
        assert same_rows(judged.collect(), [(*r, not b, b) for r, b in zip(rows, broken, strict=True)])
        assert same_rows(wh.fact().collect(), rows[:1])
        assert sorted(r.broken_rules for r in wh.read(gate.REFUSED).collect()) == sorted(broken[1:])
    assert quality.constraint_violations(wh.fact(), indicators, stations).count() == 0


def test_lineage_and_report(spark, scratch):
    """Two readings of one hour, a small negative, a null, a kept prior row, and a failed request."""
    text = lambda t, v: f'{{"measured":"2026-05-31 {t}:00",  "value":{v}}}'
    items = [text("12:00", "3.50"), text("12:30", '"4"'), text("13:00", "-0.30"), text("14:00", "null")]
    answer = measurement_response(5, 1, 7, 6, [])[:-1] + ("[" + ", ".join(items) + "]",)
    landing = Landing(spark, write_landing(
        spark, os.path.join(scratch, "landing"), run_events=run(1, "monitoring", "success", 1) + run(2, "forecast", "success", 3) + run(3, "forecast", None, 5),
        prior_fact=[(7, 6, HOUR, "measured", 1.0, 0), (7, 6, HOUR - dt.timedelta(hours=1), "measured", 1.0, 0)],
        measurement_responses=[answer, answer, measurement_response(6, 1, 7, 6, None, 500), measurement_response(8, 1, 7, 6, None, None)],
        forecast_responses=[forecast_response(5, 2, 7, ["ozone"], {"time": ["2026-05-31T08:00", "2026-05-31T09:00"], "ozone": [None, 2.5]})],
        station_docs=[station_doc(1, T0, [feature(7, "Seven", "ST07", (24.7, 59.4))])], indicator_docs=[indicator_doc(1, T0, FIVE_INDICATORS)]))
    hour = lambda h, m=0: dt.datetime(2026, 5, 31, h, m)
    assert same_rows(reports.fact_lineage(spark, landing.folder).collect(), [
        (7, 6, hour(8), "measured", 1.0, 0, None, None, None, None, None),
        (7, 6, hour(9), "measured", 4.0, 1, 5, 1, hour(9, 30), 4.0, items[1]),
        (7, 6, hour(10), "measured", 0.0, 1, 5, 2, hour(10), -0.3, items[2]),
        (7, 6, hour(11), "measured", None, 1, 5, 3, hour(11), None, items[3]),
        (7, 6, hour(8), "forecast", None, 2, 5, 0, hour(8), None, '{"time":"2026-05-31T08:00","value":null,"code":"ozone"}'),
        (7, 6, hour(9), "forecast", 2.5, 2, 5, 1, hour(9), 2.5, '{"time":"2026-05-31T09:00","value":2.5,"code":"ozone"}')])
    assert same_rows(reports.run_report(spark, landing.folder).collect(), [
        (1, "monitoring", "success", 30, 3, 2, 4, 4, hour(9), hour(11), 3), (2, "forecast", "success", 30, 1, 0, 2, 2, hour(8), hour(9), 2),
        (3, "forecast", "running", None, 0, 0, None, 0, None, None, 0)])


def test_backfill(spark, scratch):
    """Resent answers fill a gap, move an hour to a later reading, and leave alone what their run has."""
    item = lambda time, v: {"measured": f"2026-05-31 {time}:00", "value": v}
    times = ["2026-05-31T09:00", "2026-05-31T10:00"]
    landing = Landing(spark, write_landing(
        spark, os.path.join(scratch, "landing"),
        run_events=run(1, "monitoring", "success", 1) + run(2, "monitoring", "success", 3) + run(3, "forecast", "success", 5) + run(4, "forecast", "failed", 7),
        measurement_responses=[measurement_response(1, 1, 7, 6, [item("12:00", 1), item("13:00", None), item("15:00", 7)]),
                               measurement_response(2, 2, 7, 6, [item("15:00", 8)])],
        measurement_resends=[measurement_response(9, 1, 7, 6, [item("12:00", 50), item("12:30", 2), item("13:00", 3), item("14:00", 4), item("15:00", 5),
                                                               item("15:30", 5), item("16:00", "n/a")])] * 2,
        forecast_responses=[forecast_response(1, 3, 7, ["ozone"], {"time": times[:1], "ozone": [1]})],
        forecast_resends=[forecast_response(5, 3, 7, ["ozone"], {"time": times, "ozone": [9, None]}),
                          forecast_response(6, 4, 7, ["ozone"], {"time": times, "ozone": [9, 9]})]))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    before = {r[:4]: r for r in refresh.fact_rebuild(spark, landing, wh).collect()}
    hour = lambda h: HOUR.replace(hour=h)
    assert same_rows(backfill.backfill(landing, wh).collect(), [
        (7, 6, hour(9), "measured", "revised", 1.0, 1, 2.0, 1), (7, 6, hour(11), "measured", "added", None, None, 4.0, 1),
        (7, 6, hour(10), "forecast", "added", None, None, None, 3)])
    after = wh.fact().collect()
    assert len(after) == len(before) + 2 and before.keys() <= {r[:4] for r in after}
    n_staged = wh.staged(refresh.STAGED_MEASUREMENTS).count()
    assert backfill.backfill(landing, wh).count() == 0
    assert same_rows(wh.fact().collect(), after) and wh.staged(refresh.STAGED_MEASUREMENTS).count() == n_staged
