"""One job per published result, each taking (spark, landing_dir) and returning a DataFrame.

`landing_dir` holds the landed tables as `<name>.parquet`. Jobs that write tables do so in a
new folder under the session's shared folder (`spark.checkpoint.dir`) and return what they
read back. Parameters default to the values of a refresh at 2026-04-06 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast import schemas
from aerocast.operators import catalog, compare, coverage, index, quality
from aerocast.operators.dimensions import station_quarantine
from aerocast.operators.ledger import latest_successful_run, only_runs, successful_runs
from aerocast.operators.ledger import run_ledger as fold_run_ledger
from aerocast.plans import pipeline, refresh
from aerocast.plans.warehouse import Warehouse
from aerocast.scale import FORECAST, MONITORING
from aerocast.session import configure, job_folder
from aerocast.sources import files
from aerocast.sources.catalogue import indicator_records, latest_document
from aerocast.sources.landing import Landing
from aerocast.sources.rejects import REJECT_COLUMNS, rejected_forecasts, rejected_measurements
from aerocast.sources.requests import forecast_requests, monitoring_requests
from aerocast.sources.responses import lenient_coerce as coerce_readings
from aerocast.sources.responses import swept_readings
from aerocast.streaming.incremental import incremental_refresh as start_incremental_refresh
from aerocast.streaming.ingest import STAGED as STREAM_STAGED
from aerocast.streaming.ingest import staging_stream_ingest as start_staging_ingest

AS_OF = "2026-04-06 00:00:00"
FRESHNESS_AS_OF = "2025-10-22 06:00:00"
RANGE_START = dt.date(2025, 10, 25)
RANGE_END = dt.date(2025, 11, 1)
KPI_START = dt.date(2026, 3, 30)
KPI_END = dt.date(2026, 4, 5)
SLICE_STATION = 5
SLICE_INDICATOR = 23
SNAPSHOT_STATION = "ST05"
PREVIEW_ROWS = 20
REQUEST_DAYS = 7


def open_landing(spark: SparkSession, landing_dir: str) -> Landing:
    configure(spark)
    return Landing(spark, landing_dir)


def open_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, job_folder(spark, name))


# Fact analytics --------------------------------------------------------------------------

def comparison(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pipeline.pairs_frame(open_landing(spark, landing_dir))


def comparison_with_levels(spark: SparkSession, landing_dir: str) -> DataFrame:
    return compare.comparison_with_levels(comparison(spark, landing_dir))


def accuracy_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    return compare.accuracy_metrics(comparison(spark, landing_dir))


def pollutant_accuracy(spark: SparkSession, landing_dir: str) -> DataFrame:
    return compare.pollutant_accuracy(comparison(spark, landing_dir))


def hourly_error(spark: SparkSession, landing_dir: str) -> DataFrame:
    return compare.hourly_error(comparison(spark, landing_dir))


def series_extent(spark: SparkSession, landing_dir: str) -> DataFrame:
    return compare.series_extent(comparison(spark, landing_dir))


def metric_verdicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return compare.metric_verdicts(accuracy_metrics(spark, landing_dir))


def station_scorecard(spark: SparkSession, landing_dir: str) -> DataFrame:
    return compare.station_scorecard(comparison(spark, landing_dir))


def station_scorecard_period(spark: SparkSession, landing_dir: str, start: dt.date = KPI_START, end: dt.date = KPI_END) -> DataFrame:
    """The scorecard over pairs whose local date lies in the range (by default the last week)."""
    pairs = comparison(spark, landing_dir)
    return compare.station_scorecard(compare.local_date_range(pairs, start, end).drop("ts_local"))


def local_date_range(spark: SparkSession, landing_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    fact = pipeline.fact_frame(open_landing(spark, landing_dir))
    return compare.local_date_range(fact, start, end)


def pollutant_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    return index.pollutant_index(pipeline.fact_frame(open_landing(spark, landing_dir)))


def overall_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    return index.overall_index(pollutant_index(spark, landing_dir))


def index_match(spark: SparkSession, landing_dir: str) -> DataFrame:
    return index.index_match(overall_index(spark, landing_dir))


def index_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    overall = open_warehouse(spark, "index_kpis").materialize(
        index.overall_index(index.pollutant_index(pipeline.fact_frame(landing))))
    return index.index_kpis(pipeline.stations(landing), overall, index.index_match(overall))


def index_kpis_period(spark: SparkSession, landing_dir: str, start: dt.date = KPI_START, end: dt.date = KPI_END) -> DataFrame:
    """Index KPIs per station over a local date range."""
    landing = open_landing(spark, landing_dir)
    overall = index.overall_index(index.pollutant_index(pipeline.fact_frame(landing)))
    return index.index_kpis_period(pipeline.stations(landing), overall, start, end)


def hour_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    return coverage.hour_coverage(pipeline.fact_frame(open_landing(spark, landing_dir)))


def poor_air_episodes(spark: SparkSession, landing_dir: str, min_level: int = coverage.POOR_LEVEL) -> DataFrame:
    return coverage.poor_air_episodes(overall_index(spark, landing_dir), min_level)


def level_labels(spark: SparkSession, landing_dir: str) -> DataFrame:
    return index.level_labels(overall_index(spark, landing_dir))


def observed_level_bounds(spark: SparkSession, landing_dir: str) -> DataFrame:
    return index.observed_level_bounds(pollutant_index(spark, landing_dir))


def observed_boundaries(spark: SparkSession, landing_dir: str) -> DataFrame:
    return index.observed_boundaries(observed_level_bounds(spark, landing_dir))


def stored_fact(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The rebuilt fact, written once for jobs that read it more than once."""
    return open_warehouse(spark, "stored_fact").materialize(pipeline.fact_frame(open_landing(spark, landing_dir)))


def _pairs_and_boundaries(spark: SparkSession, landing_dir: str) -> tuple[DataFrame, DataFrame]:
    fact = stored_fact(spark, landing_dir)
    pairs = compare.comparison(fact)
    bounds = index.observed_boundaries(index.observed_level_bounds(index.pollutant_index(fact)))
    return pairs, bounds


def level_from_boundaries(spark: SparkSession, landing_dir: str) -> DataFrame:
    pairs, bounds = _pairs_and_boundaries(spark, landing_dir)
    return index.level_from_observed(pairs, bounds)


def threshold_crossings(spark: SparkSession, landing_dir: str) -> DataFrame:
    pairs, bounds = _pairs_and_boundaries(spark, landing_dir)
    return index.threshold_crossings(pairs, bounds)


def level_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    pairs, bounds = _pairs_and_boundaries(spark, landing_dir)
    return index.level_segments(pairs, bounds)


def serving_slice(spark: SparkSession, landing_dir: str, station_id: int = SLICE_STATION,
                  indicator_id: int = SLICE_INDICATOR) -> DataFrame:
    return catalog.serving_slice(comparison_with_levels(spark, landing_dir), station_id, indicator_id)


# Loading ---------------------------------------------------------------------------------

def run_ledger(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ledger folded from an append-only copy of the events, registered as a view."""
    landing = open_landing(spark, landing_dir)
    wh = open_warehouse(spark, "run_ledger")
    refresh.append_new_events(wh, landing.run_events())
    ledger = fold_run_ledger(wh.read("run_events"), pipeline.offered_rows(landing))
    ledger.createOrReplaceTempView("run_ledger")
    return ledger


def measurement_staging_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    wh = open_warehouse(spark, "measurement_staging_load")
    staged, bad = pipeline.staged_measurements(landing, materialize=wh.materialize)
    wh.stage(staged, refresh.STAGED_MEASUREMENTS)
    wh.append(bad, refresh.QUARANTINE_MEASUREMENTS)
    return wh.staged(refresh.STAGED_MEASUREMENTS).select(schemas.STAGED_MEASUREMENT_COLUMNS)


def forecast_staging_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    wh = open_warehouse(spark, "forecast_staging_load")
    staged, bad = pipeline.staged_forecasts(landing, materialize=wh.materialize)
    wh.stage(staged, refresh.STAGED_FORECASTS)
    wh.append(bad, refresh.QUARANTINE_FORECASTS)
    return wh.staged(refresh.STAGED_FORECASTS).select(schemas.STAGED_FORECAST_COLUMNS)


def load_quarantine(landing: Landing, wh: Warehouse) -> DataFrame:
    """Stores the rejects of every successful run, replacing those of an earlier load of the run.

    Each run also gets a row without a reason, so that a run loaded again without rejects replaces
    what its earlier load left.
    """
    ledger = pipeline.ledger_status(landing)
    rejects = successful_runs(ledger).select("run_id")
    for source, find, tables in (
        (MONITORING, rejected_measurements, ("measurement_responses", "measurement_resends")),
        (FORECAST, rejected_forecasts, ("forecast_responses", "forecast_resends")),
    ):
        for name in tables:
            found = find(only_runs(landing.table(name), successful_runs(ledger, source)), name)
            rejects = rejects.unionByName(found, allowMissingColumns=True)
    wh.stage(rejects, "staging_quarantine")
    return wh.staged_rows("staging_quarantine", rejects.schema).filter("reason is not null").select(REJECT_COLUMNS)


def staging_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The items and documents that the staging loads rejected, repeated requests included."""
    return load_quarantine(open_landing(spark, landing_dir), open_warehouse(spark, "staging_quarantine"))


def latest_successful_batch(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    ledger = pipeline.ledger_status(landing)
    newest = latest_successful_run(ledger, "monitoring").withColumn("source", F.lit("monitoring")) \
        .withColumn("status", F.lit("success"))
    staged, _ = pipeline.staged_measurements(landing, newest)
    return only_runs(staged, newest).select(schemas.STAGED_MEASUREMENT_COLUMNS)


def fact_rebuild(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    return refresh.fact_rebuild(spark, landing, open_warehouse(spark, "fact_rebuild"))


def fact_refresh(spark: SparkSession, landing_dir: str, as_of: str = AS_OF) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    return refresh.fact_refresh(spark, landing, open_warehouse(spark, "fact_refresh"), as_of)


def incremental_refresh(spark: SparkSession, landing_dir: str, as_of: str = AS_OF) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    wh = open_warehouse(spark, "incremental_refresh")
    query = start_incremental_refresh(spark, landing, wh, pipeline.indicators(landing), as_of)
    query.awaitTermination()
    return wh.fact()


def staging_stream_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    wh = open_warehouse(spark, "staging_stream_ingest")
    start_staging_ingest(spark, landing, wh).awaitTermination()
    if not wh.exists(STREAM_STAGED):
        return spark.createDataFrame([], "run_id bigint, station_id bigint, indicator_id bigint, "
                                         "measured_at timestamp, value double, item_id bigint")
    return wh.staged(STREAM_STAGED).select(schemas.STAGED_MEASUREMENT_COLUMNS)


def station_dimension_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    wh = open_warehouse(spark, "station_dimension_refresh")
    wh.append(station_quarantine(landing.station_docs()), "quarantine_station_features")
    return wh.overwrite(pipeline.stations(landing), "dim_station")


def indicator_dimension_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    return open_warehouse(spark, "indicator_dimension_refresh").overwrite(pipeline.indicators(landing), "dim_indicator")


def monitoring_request_plan(spark: SparkSession, landing_dir: str, as_of: str = AS_OF,
                            days: int = REQUEST_DAYS) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    return monitoring_requests(pipeline.stations(landing), as_of, days)


def forecast_request_plan(spark: SparkSession, landing_dir: str, as_of: str = AS_OF,
                          days: int = REQUEST_DAYS) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    return forecast_requests(pipeline.stations(landing), pipeline.indicators(landing), as_of, days)


# Quality ---------------------------------------------------------------------------------

def fact_no_negative_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.fact_no_negative_values(open_landing(spark, landing_dir).prior_fact())


def fact_pk_unique(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.fact_pk_unique(open_landing(spark, landing_dir).prior_fact())


def fact_indicators_have_dim(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    return quality.fact_indicators_have_dim(landing.prior_fact(), pipeline.indicators(landing))


def fact_measurements_recent(spark: SparkSession, landing_dir: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    return quality.fact_measurements_recent(open_landing(spark, landing_dir).prior_fact(), as_of)


def quality_check_round(spark: SparkSession, landing_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The four checks on the rebuilt fact, appended to the history; returns the four rows."""
    landing = open_landing(spark, landing_dir)
    wh = open_warehouse(spark, "quality_check_round")
    fact = refresh.fact_rebuild(spark, landing, wh)
    results = quality.check_round(fact, pipeline.indicators(landing), as_of)
    results = wh.overwrite(results, "_scratch/check_round")
    refresh.append_checks(wh, landing.check_history(), results, as_of, "check_round")
    return results.drop("ordinal")


def check_history_append(spark: SparkSession, landing_dir: str, as_of: str = AS_OF) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    wh = open_warehouse(spark, "check_history_append")
    fact = pipeline.fact_frame(landing)
    results = wh.overwrite(quality.check_round(fact, pipeline.indicators(landing), as_of), "_scratch/check_round")
    return refresh.append_checks(wh, landing.check_history(), results, as_of, "append")


def latest_quality_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.latest_quality_results(open_landing(spark, landing_dir).check_history())


def quality_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.quality_summary(latest_quality_results(spark, landing_dir))


def constraint_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    return quality.constraint_violations(landing.prior_fact(), pipeline.indicators(landing),
                                         pipeline.stations(landing))


# Catalogue -------------------------------------------------------------------------------

def csv_catalog_round_trip(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    wh = open_warehouse(spark, "csv_catalog_round_trip")
    cat = landing.station_catalog()
    path = wh.path("station_catalog_csv")
    columns = files.csv_export(cat, path)
    files.write_column_list(spark, columns, wh.path("station_catalog_columns"))
    return files.csv_catalog_scan(spark, path, cat.schema)


def station_coordinates(spark: SparkSession, landing_dir: str) -> DataFrame:
    return catalog.station_coordinates(open_landing(spark, landing_dir).station_catalog())


def indicator_ids_parse(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    parsed = catalog.indicator_ids_parse(landing.station_catalog())
    wh = open_warehouse(spark, "indicator_ids_parse")
    wh.append(parsed.filter(~F.col("valid")), "quarantine_indicator_lists")
    return parsed.filter("valid").select("station_id", "indicator_ids")


def station_indicator_pairs(spark: SparkSession, landing_dir: str) -> DataFrame:
    parsed = catalog.indicator_ids_parse(open_landing(spark, landing_dir).station_catalog())
    return catalog.station_indicator_pairs(parsed)


def station_type_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return catalog.station_type_counts(open_landing(spark, landing_dir).station_catalog())


def indicator_distinct_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    return catalog.indicator_distinct_count(indicator_records(open_landing(spark, landing_dir).indicator_docs()))


def indicator_catalog_flatten(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The newest catalogue snapshot as flat records; the raw document and a CSV export with
    its column list are written alongside."""
    landing = open_landing(spark, landing_dir)
    wh = open_warehouse(spark, "indicator_catalog_flatten")
    newest = latest_document(landing.indicator_docs())
    files.raw_json_archive(newest, wh.path("indicator_catalog_raw"))
    flat = indicator_records(newest).select(
        F.col("indicator_id").alias("id"), F.col("indicator_name").alias("name"),
        "formula", "unit", "description", "levels",
    )
    columns = files.csv_export(flat, wh.path("indicator_catalog_csv"))
    files.write_column_list(spark, columns, wh.path("indicator_catalog_columns"))
    return flat


def table_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    return catalog.table_profile(open_landing(spark, landing_dir).measurement_responses())


def dimension_labels(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    return catalog.dimension_labels(pipeline.stations(landing), pipeline.indicators(landing))


def preview(spark: SparkSession, landing_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    return catalog.preview(pipeline.stations(open_landing(spark, landing_dir)), n, "station_id")


def _catalog_stations(landing: Landing) -> DataFrame:
    return landing.station_catalog().select(
        F.col("id").alias("station_id"), F.col("properties_name").alias("station_name"),
        F.col("properties_airviro_code").alias("airviro_code"),
    )


def responses_with_errors(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    return swept_readings(landing.measurement_responses(), _catalog_stations(landing))


def lenient_coerce(spark: SparkSession, landing_dir: str) -> DataFrame:
    return coerce_readings(responses_with_errors(spark, landing_dir))


def clean_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    return catalog.clean_series(lenient_coerce(spark, landing_dir))


def latest_hour_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    clean = open_warehouse(spark, "latest_hour_rows").materialize(catalog.clean_readings(lenient_coerce(spark, landing_dir)))
    return catalog.latest_hour_rows(clean)


def station_latest_snapshot(spark: SparkSession, landing_dir: str, airviro_code: str = SNAPSHOT_STATION) -> DataFrame:
    landing = open_landing(spark, landing_dir)
    latest = latest_hour_rows(spark, landing_dir)
    return catalog.station_latest_snapshot(latest, _catalog_stations(landing), pipeline.indicators(landing),
                                           airviro_code)


def fact_partition_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per UTC date and observation type, the rebuilt fact's rows by the run that last wrote them.

    Shows what each refresh rewrote. Rows without a run id form a group of their own; the finish
    time is null for runs that the ledger does not hold.
    """
    landing = open_landing(spark, landing_dir)
    counts = pipeline.fact_frame(landing).groupBy(
        F.to_date("ts_hour").alias("ts_date"), "observation_type", "source_run_id").agg(F.count("*").alias("n_rows"))
    finished = pipeline.ledger_status(landing).select(
        F.col("run_id").alias("source_run_id"), F.col("finished_at").alias("run_finished_at"))
    return counts.join(finished, "source_run_id", "left").select(
        "ts_date", "observation_type", "source_run_id", "n_rows", "run_finished_at")
