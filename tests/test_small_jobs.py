"""Short jobs with every expected row written out, over the made-up day of station 7."""

import datetime as dt
import os

import pytest

from aerocast.plans import jobs
from tests.landing_rows import SCHEMAS, station_seven_day
from tests.test_upkeep import same_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = station_seven_day(spark, str(tmp_path_factory.mktemp("landing")))
    rows = [(7, "Feature", "[24.7, 59.4]", "Point", "URBAN", "Seven", "", None, "ST07", "[3, 23]")]
    spark.createDataFrame(rows, SCHEMAS["station_catalog"]).write.mode("overwrite").parquet(os.path.join(path, "station_catalog.parquet"))
    return path


def utc(hour):
    return dt.datetime(2026, 5, 31, hour)


def test_latest_batch(spark, folder):
    want = [(1001, 7, 23, utc(9), 4.0, 1), (1001, 7, 23, utc(10), 20.0, 2), (1001, 7, 23, utc(11), -0.3, 3), (1001, 7, 23, utc(12), None, 4),
            (1001, 7, 3, utc(9), 12.0, 5), (1001, 7, 3, utc(10), -0.6, 6), (1001, 7, 3, utc(11), 30.0, 7)]
    assert same_rows(jobs.latest_successful_batch(spark, folder).collect(), want)


def test_pairs_and_labels_with_levels(spark, folder):
    want = [(7, 23, utc(9), 4.0, 6.0, 2.0, 1, 2), (7, 23, utc(10), 20.0, 15.0, -5.0, 3, 3), (7, 23, utc(11), 0.0, 1.0, 1.0, 1, 1),
            (7, 23, utc(12), None, 8.0, None, None, 2), (7, 3, utc(9), 12.0, 10.0, -2.0, 2, 2), (7, 3, utc(10), -0.6, 10.0, 10.6, 1, 2)]
    assert same_rows(jobs.comparison_with_levels(spark, folder).collect(), want)
    fair, moderate = ("fair", "#50ccaa", "2 fair"), ("moderate", "#f0e641", "3 moderate")
    levels = [("measured", 9, 2, fair), ("measured", 10, 3, moderate), ("measured", 11, 3, moderate), ("forecast", 9, 2, fair),
              ("forecast", 10, 3, moderate), ("forecast", 11, 1, ("good", "#50f0e6", "1 good")), ("forecast", 12, 2, fair), ("forecast", 13, 2, fair)]
    assert same_rows(jobs.level_labels(spark, folder).collect(), [(7, utc(h), kind, n, *label) for kind, h, n, label in levels])


def test_latest_readings(spark, folder):
    """The newest reading of all has no value, so the hour before it counts."""
    clean = jobs.clean_series(spark, folder).collect()
    assert [(r.response_id, r.position, r.measured_local.hour, r.value) for r in clean] == [
        (1, 0, 12, 4.0), (2, 0, 12, 12.0), (1, 1, 13, 20.0), (2, 1, 13, -0.6), (1, 2, 14, -0.3), (2, 2, 14, 30.0)]
    latest = [(1, 2, 7, 23, utc(14), -0.3), (2, 2, 7, 3, utc(14), 30.0)]
    assert same_rows(jobs.latest_hour_rows(spark, folder).collect(), latest)
    named = [(2, 2, 7, 3, "Nitrogen dioxide", "µg/m3", utc(14), 30.0), (1, 2, 7, 23, "PM2.5", "µg/m3", utc(14), -0.3)]
    assert [tuple(r) for r in jobs.station_latest_snapshot(spark, folder, "ST07").collect()] == named
    assert jobs.station_latest_snapshot(spark, folder, "ST08").count() == 0


def test_indicator_catalogue(spark, folder):
    assert jobs.indicator_distinct_count(spark, folder).first()[0] == 5
    flat = jobs.indicator_catalog_flatten(spark, folder).orderBy("id").collect()
    assert [r.id for r in flat] == [1, 3, 6, 21, 23]
    assert tuple(flat[0]) == (1, "Sulphur dioxide", "SO<sub>2</sub>", "µg/m3", None, "[]")
