"""Jobs on the history of loads and their upkeep, each taking (spark, landing_dir) like those in `jobs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import changes, totals, trends
from aerocast.operators import lineage as lineage_of
from aerocast.plans import backfill, gate, pipeline, publish, refresh, upkeep
from aerocast.plans.jobs import AS_OF, SLICE_INDICATOR, SLICE_STATION, load_quarantine, open_landing, open_warehouse, stored_fact
from aerocast.scale import FORECAST, MONITORING
from aerocast.sources import files
from aerocast.sources.drift import document_fields
from aerocast.sources.flatten import flatten_documents
from aerocast.sources.responses import ok_responses

STATION_CELLS = ["id", "type", "geometry_type", "geometry_coordinates", "properties_type", "properties_name", "properties_description",
                 "properties_image", "properties_airviro_code", "properties_indicators"]


def analytics_publish(spark: SparkSession, landing_dir: str, station_id: int = SLICE_STATION, indicator_id: int = SLICE_INDICATOR) -> DataFrame:
    """Publishes the six analytical views, and registers what a dashboard reads of one station's series."""
    wh = open_warehouse(spark, "analytics_publish")
    fact = refresh.fact_rebuild(spark, open_landing(spark, landing_dir), wh)
    stored = publish.publish_views(wh, fact)
    for name, df in publish.dashboard_reads(wh, station_id, indicator_id).items():
        df.createOrReplaceTempView(name)
    return stored


def fact_lineage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every fact row with the landed reading that set it."""
    landing = open_landing(spark, landing_dir)
    ledger = pipeline.ledger_status(landing)
    m, f = pipeline.readings(landing, ledger)
    return lineage_of.fact_lineage(landing.prior_fact(), m, f, landing.measurement_responses())


def station_catalog_flatten(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every station catalogue snapshot as flat records, exported as CSV beside the raw documents."""
    docs = open_landing(spark, landing_dir).station_docs()
    wh = open_warehouse(spark, "station_catalog_flatten")
    files.raw_json_archive(docs, wh.path("station_catalog_raw"))
    flat = flatten_documents(docs)
    columns = files.csv_export(flat, wh.path("station_catalog_csv"))
    files.write_column_list(spark, columns, wh.path("station_catalog_columns"))
    cells = [F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in STATION_CELLS]
    return flat.select("doc_id", "position", *cells).withColumn("id", F.col("id").cast("bigint"))


def station_change_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What each station snapshot changed in the stored station dimension."""
    return upkeep.log_station_changes(open_warehouse(spark, "station_change_log"), open_landing(spark, landing_dir).station_docs())


def check_totals_by_date(spark: SparkSession, landing_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Check counts per fact date after a refresh, and whether the refresh counted the date anew."""
    landing, wh = open_landing(spark, landing_dir), open_warehouse(spark, "check_totals_by_date")
    wh.write_fact(landing.prior_fact())
    upkeep.count_all_dates(wh)
    refresh.fact_refresh(spark, landing, wh, as_of)
    counts = wh.read(upkeep.CHECK_COUNTS).filter("indicator_id is not null")
    recounted = wh.written_dates().withColumn("recounted", F.lit(True))
    return totals.check_totals(counts, wh.read("dim_indicator")).join(recounted, totals.DATE, "left").select(
        totals.DATE, "n_rows", "n_values", "n_negative", "n_repeated", "n_unknown_indicator", "latest_measured",
        F.coalesce("recounted", F.lit(False)).alias("recounted"))


def accuracy_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The accuracy metrics of every series as they stood after each run that wrote to it."""
    landing = open_landing(spark, landing_dir)
    ledger = pipeline.ledger_status(landing)
    m, f = pipeline.readings(landing, ledger)
    return totals.accuracy_history(landing.prior_fact(), m, f)


def fact_write_gate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The rebuilt fact written through the gate: every row with its verdict."""
    landing, wh = open_landing(spark, landing_dir), open_warehouse(spark, "fact_write_gate")
    return gate.write_gated_fact(wh, pipeline.fact_frame(landing), pipeline.stations(landing), pipeline.indicators(landing))


def forecast_lead_accuracy(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Forecast error by lead time, over the forecasts of all runs."""
    landing = open_landing(spark, landing_dir)
    ledger = pipeline.ledger_status(landing)
    m, _ = pipeline.staged_measurements(landing, ledger)
    f, _ = pipeline.staged_forecasts(landing, ledger)
    return trends.forecast_lead_accuracy(f, landing.forecast_responses(), pipeline.rebuild_fact(landing.prior_fact(), m, None))


def run_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per load run: its requests, failures, staged rows, and the fact rows that rest on it."""
    landing, wh = open_landing(spark, landing_dir), open_warehouse(spark, "run_report")
    fact = refresh.fact_rebuild(spark, landing, wh)
    asked = staged = None
    for source, responses, rows, time in (
        (MONITORING, landing.measurement_responses(), wh.staged(refresh.STAGED_MEASUREMENTS), "measured_at"),
        (FORECAST, landing.forecast_responses(), wh.staged(refresh.STAGED_FORECASTS), "forecast_at"),
    ):
        once = responses.groupBy("run_id", "response_id").agg(F.max((F.col("http_status") == 200).cast("int")).alias("ok"))
        requests = once.groupBy("run_id").agg(
            F.count("*").alias("n_requests"), F.count_if(F.coalesce("ok", F.lit(0)) == 0).alias("n_failed_requests"),
        ).withColumn("source", F.lit(source))
        loaded = rows.groupBy("run_id").agg(
            F.count("*").alias("rows_staged"), F.min(time).alias("first_reading"), F.max(time).alias("last_reading"))
        asked = requests if asked is None else asked.unionByName(requests)
        staged = loaded if staged is None else staged.unionByName(loaded)
    resting = fact.groupBy(F.col("source_run_id").alias("run_id")).agg(F.count("*").alias("fact_rows"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return pipeline.ledger_with_counts(landing).join(asked, ["run_id", "source"], "left").join(staged, "run_id", "left").join(
        resting, "run_id", "left").select(
        "run_id", "source", "status", (F.unix_seconds("finished_at") - F.unix_seconds("started_at")).alias("duration_s"),
        count("n_requests"), count("n_failed_requests"), "rows_loaded", count("rows_staged"), "first_reading", "last_reading", count("fact_rows"))


def monthly_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly concentration per series, its change, and forecast accuracy."""
    return trends.monthly_trend(pipeline.fact_frame(open_landing(spark, landing_dir)))


def corrected_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every forecast corrected for its series' error at that hour of day on earlier dates."""
    return trends.corrected_forecast(pipeline.fact_frame(open_landing(spark, landing_dir)))


def outlier_impact(spark: SparkSession, landing_dir: str, k: float = 1.5) -> DataFrame:
    """Extreme measurements per series, and the forecast error with and without them."""
    return trends.outlier_impact(stored_fact(spark, landing_dir), k)


def measurement_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every measurement that a later load reported with another value."""
    landing = open_landing(spark, landing_dir)
    staged, _ = pipeline.staged_measurements(landing)
    return changes.measurement_revisions(staged, ok_responses(landing.measurement_responses()))


def resend_backfill(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The fact rows that the answers to repeated requests add or change."""
    landing, wh = open_landing(spark, landing_dir), open_warehouse(spark, "resend_backfill")
    refresh.fact_rebuild(spark, landing, wh)
    load_quarantine(landing, wh)
    return backfill.backfill(landing, wh)


def source_schema_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The fields of all landed documents, with their types and when each was first and last seen."""
    landing, found = open_landing(spark, landing_dir), None
    for name, seen_at in (("measurement_responses", "requested_at"), ("measurement_resends", "requested_at"), ("forecast_responses", "requested_at"),
                          ("forecast_resends", "requested_at"), ("station_docs", "fetched_at"), ("indicator_docs", "fetched_at")):
        docs, key = landing.table(name), "doc_id" if name.endswith("docs") else "response_id"
        fields = document_fields(docs.select(key, F.col(seen_at).alias("seen_at"), "body"), key).select(F.lit(name).alias("source_table"), "*")
        found = fields if found is None else found.unionByName(fields)
    return found
