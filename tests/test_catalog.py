"""Catalogue cells, dimensions, CSV round trips and labels."""

import datetime as dt

from aerocast.operators import catalog
from aerocast.operators.dimensions import indicator_dimension, station_dimension
from aerocast.plans import jobs
from aerocast.sources.landing import Landing
from tests.landing_rows import (FIVE_INDICATORS, feature, indicator_doc, station_doc, write_landing)

CAT = "id bigint, type string, geometry_coordinates string, geometry_type string, properties_type string, " \
      "properties_name string, properties_description string, properties_image string, " \
      "properties_airviro_code string, properties_indicators string"


def _catalog(spark):
    # Made-up catalogue rows with the awkward cells real exports have.
    rows = [
        (1, "Feature", "[24.6, 59.4]", "Point", "URBAN", "Ülemküla ", '<p>Line "one"</p>\n<ul>\n<li>ä</li>\n</ul>',
         None, "ST01", "[1, 3]"),
        (2, "Feature", "[1.0]", "Point", "urban", "Two", "", "", None, "1, 3,,6"),
        (3, "Feature", "[1.0, 2.0, 3.0]", "Point", None, "Three", None, None, "ST03", ""),
        (4, "Feature", "not json", "Point", "URBAN", "Four", "x", None, "ST04", "nan"),
        (5, "Feature", None, "Point", "INDUSTRY", "Five", "y", None, "ST05", None),
        (6, "Feature", "[5, 6]", "Point", "INDUSTRY", "Six", "z", None, "ST06", "1, x"),
        (7, "Feature", "[5, 6]", "Point", "URBAN", "Seven", "z", None, "ST07", " NaN "),
    ]
    return spark.createDataFrame(rows, CAT)


def test_station_coordinates(spark):
    got = {r.station_id: (r.lon, r.lat) for r in catalog.station_coordinates(_catalog(spark)).collect()}
    assert got[1] == (24.6, 59.4)
    assert got[2] == got[3] == got[4] == got[5] == (None, None)
    assert got[6] == (5.0, 6.0)


def test_indicator_ids_parse_and_pairs(spark):
    parsed = catalog.indicator_ids_parse(_catalog(spark))
    got = {r.station_id: (r.indicator_ids, r.valid) for r in parsed.collect()}
    assert got[1] == ([1, 3], True)
    assert got[2] == ([1, 3, 6], True)
    assert got[3] == ([], True) and got[4] == ([], True) and got[5] == ([], True) and got[7] == ([], True)
    assert got[6][1] is False
    pairs = sorted((r.station_id, r.indicator_id) for r in catalog.station_indicator_pairs(parsed).collect())
    assert pairs == [(1, 1), (1, 3), (2, 1), (2, 3), (2, 6)]


def test_station_type_counts_case_sensitive(spark):
    got = [(r.station_type, r.n_stations) for r in catalog.station_type_counts(_catalog(spark)).collect()]
    assert got == [("URBAN", 3), ("INDUSTRY", 2), ("urban", 1)]


def test_table_profile(spark):
    prof = {r.column: r for r in catalog.table_profile(_catalog(spark)).collect()}
    assert prof["id"].dtype == "bigint" and prof["id"].n_rows == 7
    assert prof["properties_image"].non_null == 1
    assert prof["properties_type"].non_null == 6


def test_dimensions_fold_snapshots(spark, scratch):
    old = dt.datetime(2026, 1, 1)
    new = dt.datetime(2026, 2, 1)
    docs = [
        station_doc(1, old, [feature(1, "One", "ST01", (24.0, 59.0)), feature(2, "Two", "ST02", (25.0, 58.0))]),
        station_doc(2, new, [feature(1, "One renamed ", "ST01", (24.1, 59.1, 9.0)), feature(2, "Bad", "ST02", (25.0,)),
                             feature(3, "Three", None, (26.0, 57.0)), feature(3, "Three later", None, (26.5, 57.5))]),
    ]
    ind_docs = [indicator_doc(1, old, FIVE_INDICATORS),
                indicator_doc(2, new, [dict(FIVE_INDICATORS[0], name="SO2 new", description=None),
                                       {"id": 57, "name": "Other", "formula": "X", "unit": "ug/m3"}])]
    landing = Landing(spark, write_landing(spark, scratch, station_docs=docs, indicator_docs=ind_docs))
    st = {r.station_id: r for r in station_dimension(landing.station_docs()).collect()}
    assert (st[1].station_name, st[1].lon, st[1].lat, st[1].updated_at) == ("One renamed ", 24.1, 59.1, new)
    assert (st[2].station_name, st[2].updated_at) == ("Two", old)
    assert st[3].station_name == "Three later" and st[3].airviro_code is None
    assert all(r.is_active for r in st.values())
    ind = {r.indicator_id: r for r in indicator_dimension(landing.indicator_docs()).collect()}
    assert sorted(ind) == [1, 3, 6, 21, 23]
    assert ind[1].indicator_name == "SO2 new" and ind[1].description is None and ind[1].updated_at == new
    assert ind[3].updated_at == old and ind[23].openmeteo_code == "pm2_5"
    labels = {(r.kind, r.id): r.label for r in catalog.dimension_labels(
        station_dimension(landing.station_docs()), indicator_dimension(landing.indicator_docs())).collect()}
    assert labels[("indicator", 1)] == "SO2 new (SO2)"
    assert labels[("station", 3)] is None
    assert labels[("station", 1)] == "One renamed  (ST01)"


def test_request_plans(spark, scratch):
    docs = [station_doc(1, dt.datetime(2026, 1, 1), [feature(1, "One", "ST01", (24.0, 59.0)),
                                                     feature(2, "Two", "ST02", (25.0, 58.0))])]
    landing_dir = write_landing(spark, scratch, station_docs=docs,
                                indicator_docs=[indicator_doc(1, dt.datetime(2026, 1, 1), FIVE_INDICATORS)])
    mon = jobs.monitoring_request_plan(spark, landing_dir).collect()
    assert len(mon) == 10 and {r.period for r in mon} == {"30.03.2026,06.04.2026"}
    fc = {r.station_id: r for r in jobs.forecast_request_plan(spark, landing_dir).collect()}
    assert fc[1].codes == "sulphur_dioxide,nitrogen_dioxide,ozone,pm10,pm2_5"
    assert (fc[1].start_date, fc[1].end_date, fc[1].lat, fc[1].lon) == ("2026-03-30", "2026-04-06", 59.0, 24.0)
