"""Parsing landed monitoring and forecast responses into long reading rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast import schemas
from aerocast.functions.text import decimal_value
from aerocast.functions.timefn import clocks_went_forward, local_to_utc, utc_text_to_instant
from aerocast.scale import LOCAL_TZ


def ok_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("http_status") == F.lit(200))


def _repeats(values: F.Column | str) -> F.Column:
    """Whether an array holds anything more than once; a missing array does not."""
    return F.coalesce(F.size(F.array_distinct(values)) < F.size(values), F.lit(False))


def measurement_candidates(responses: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per array item of each HTTP-200 monitoring response, parsed in one pass.

    Station and indicator come from the request row, never from the item. `reject` names why a
    row cannot be staged ('body' for a body that is no JSON array, 'measured' or 'value'), else
    it is NULL. `repeats` is true for all items of a response that has a time more than once, and for
    those of a day on which clocks went forward: there, two texts can name one moment. Copies of a
    response give identical candidates, which the within-run de-duplication collapses.
    """
    # An object would be read as an array of one item.
    items = F.when(F.ltrim("body").startswith("["), F.from_json("body", schemas.MEASUREMENT_ITEMS))
    one_null_item = F.array(F.lit(None).cast(schemas.MEASUREMENT_ITEMS.elementType))
    parsed = ok_responses(responses).select(
        "response_id", "run_id", "station_id", "indicator_id", items.alias("items"),
    ).withColumn("repeats", _repeats(F.col("items.measured")))
    # Times are read after the split: Spark compiles that, but not what is done within an array.
    exploded = parsed.select(
        "response_id", "run_id", "station_id", "indicator_id", "repeats",
        F.col("items").isNull().alias("_bad_body"),
        F.posexplode(F.coalesce(F.col("items"), one_null_item)).alias("position", "item"),
    ).withColumns({"measured_at": local_to_utc(F.col("item.measured"), tz), "value": decimal_value(F.col("item.value"))})
    return exploded.select(
        "response_id", "run_id", "station_id", "indicator_id",
        F.when(~F.col("_bad_body"), F.col("position").cast("int")).alias("position"),
        F.col("item.id").alias("item_id"),
        F.col("item.measured").alias("measured_text"),
        F.col("item.value").alias("value_text"),
        "measured_at", "value",
        F.when(F.col("_bad_body"), F.lit("body"))
        .when(F.col("measured_at").isNull(), F.lit("measured"))
        .when(F.col("item.value").isNotNull() & F.col("value").isNull(), F.lit("value"))
        .alias("reject"),
        (F.col("repeats") | F.coalesce(clocks_went_forward(F.col("measured_at"), tz), F.lit(False))).alias("repeats"),
    )


def offered_measurement_rows(responses: DataFrame) -> DataFrame:
    """(run_id, source, n_offered): array items of each run's HTTP-200 responses, copies once.

    Items are counted with `json_array_length`, without building rows; the de-duplication of
    copies shuffles only (run, response, count) triples.
    """
    per_response = (
        ok_responses(responses)
        .select("run_id", "response_id", F.coalesce(F.json_array_length("body"), F.lit(0)).alias("n"))
        .groupBy("run_id", "response_id").agg(F.max("n").alias("n"))
    )
    return per_response.groupBy("run_id").agg(F.sum("n").alias("n_offered")) \
        .withColumn("source", F.lit("monitoring"))


def requested_codes(hourly: str = "hourly") -> F.Column:
    return F.filter(F.transform(F.split(F.col(hourly), ","), lambda c: F.trim(c)), lambda c: c != F.lit(""))


def _has_arrays(names: F.Column) -> F.Column:
    """Whether the document's hourly part `h` has an array, not null, under each of the names."""
    return F.forall(names, lambda c: F.try_element_at(F.col("h"), c).isNotNull())


def forecast_long_rows(responses: DataFrame) -> DataFrame:
    """Unpivot each HTTP-200 forecast document into (code, time, value) rows, in one pass.

    For every requested code, `hourly.time` is paired position by position with `hourly[code]`,
    up to the shorter array; NULL values are kept. Unrequested codes are ignored. A document that
    has no array for a requested code (or does not parse) gives one row whose `reject` says why.
    `repeats` tells whether the document has a time, or is asked for a code, more than once.
    """
    parsed = ok_responses(responses).select(
        "response_id", "run_id", "station_id",
        requested_codes().alias("codes"),
        F.from_json("body", schemas.FORECAST_BODY)["hourly"].alias("h"),
    ).withColumn(
        "reject",
        F.when(F.col("h").isNull() | ~_has_arrays(F.array(F.lit("time"))), F.lit("body"))
        .when(~_has_arrays(F.col("codes")), F.lit("missing_code")),
    )
    ok = F.col("reject").isNull()
    # The codes of a document share its times, which are read once.
    timed = parsed.withColumn("times", F.when(ok, F.transform(F.col("h")["time"], lambda t: utc_text_to_instant(t)))) \
        .withColumn("repeats", _repeats("times") | _repeats("codes"))
    per_code = timed.select(
        "response_id", "run_id", "station_id", "reject", "h", "times", "repeats",
        F.explode(F.when(ok, F.col("codes")).otherwise(F.array(F.lit(None).cast("string")))).alias("indicator_code"),
    )
    no_value = F.array(F.lit(None).cast("string"))
    rows = per_code.select(
        "response_id", "run_id", "station_id", "indicator_code", "reject", "h", "times", "repeats",
        F.posexplode(F.when(ok, F.slice(F.col("h")[F.col("indicator_code")], 1, F.size("times"))).otherwise(no_value)).alias("position", "v"),
    ).withColumn("forecast_at", F.get("times", "position"))
    return rows.select(
        "response_id", "run_id", "station_id",
        F.when(ok, F.col("indicator_code")).alias("indicator_code"),
        F.when(ok, F.col("position").cast("int")).alias("position"),
        F.when(ok, F.get(F.col("h")["time"], "position")).alias("time_text"),
        "forecast_at",
        F.expr("try_cast(v as double)").alias("value"),
        F.coalesce(F.col("reject"), F.when(F.col("forecast_at").isNull(), F.lit("time"))).alias("reject"),
        "repeats",
    )


def offered_forecast_rows(responses: DataFrame) -> DataFrame:
    """(run_id, source, n_offered): long forecast rows of each run before de-duplication.

    Each document contributes, per requested code, the shorter of its time and value arrays;
    documents without an array for a requested code contribute nothing. Counted per document without
    exploding, then copies collapse on (run, response).
    """
    h = F.from_json("body", schemas.FORECAST_BODY)["hourly"]
    per_doc = ok_responses(responses).select("run_id", "response_id", requested_codes().alias("codes"), h.alias("h"))
    complete = F.col("h").isNotNull() & _has_arrays(F.array(F.lit("time"))) & _has_arrays(F.col("codes"))
    n = F.aggregate("codes", F.lit(0).cast("bigint"),
                    lambda acc, c: acc + F.least(F.size(F.col("h")["time"]), F.size(F.col("h")[c])))
    per_response = per_doc.select("run_id", "response_id", F.when(complete, n).otherwise(F.lit(0)).alias("n")) \
        .groupBy("run_id", "response_id").agg(F.max("n").alias("n"))
    return per_response.groupBy("run_id").agg(F.sum("n").alias("n_offered")).withColumn("source", F.lit("forecast"))


def swept_readings(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Tolerant sweep of monitoring responses of every run into reading rows.

    A 200 response gives one row per body item, with the item's time and value as text; an empty
    array gives none. Any other response (other status, or none on a timeout) gives one marker
    row with `has_error` true. `stations` supplies (station_id, station_name, airviro_code).
    Copies of a response are collapsed after the explode, so only parsed columns are shuffled.
    """
    failed = ~F.coalesce(F.col("http_status") == F.lit(200), F.lit(False))
    # Bare numbers are quoted first: parsed as numbers, 1.50 would come back as 1.5.
    body = F.regexp_replace("body", r'("value"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    marker = F.array(F.lit(None).cast(schemas.MEASUREMENT_ITEMS.elementType))
    rows = responses.select(
        "response_id", "station_id", "indicator_id", "http_status", failed.alias("has_error"),
        F.posexplode(F.when(failed, marker).otherwise(F.from_json(body, schemas.MEASUREMENT_ITEMS))).alias("position", "item"),
    ).select(
        "response_id", F.when(~F.col("has_error"), F.col("position")).cast("int").alias("position"),
        "station_id", "indicator_id",
        F.col("item.measured").alias("measured_text"), F.col("item.value").alias("value_text"),
        "has_error", F.when(F.col("has_error"), F.col("http_status")).cast("int").alias("error_status"),
    ).dropDuplicates(["response_id", "position"])
    return rows.join(stations, "station_id", "left").select(
        "response_id", "position", "station_id", "indicator_id", "station_name", "airviro_code",
        "measured_text", "value_text", "has_error", "error_status",
    )


def lenient_coerce(readings: DataFrame) -> DataFrame:
    """Typed time and value; unparseable text becomes NULL instead of failing."""
    return readings.select(
        "response_id", "position", "station_id", "indicator_id",
        F.try_to_timestamp(F.col("measured_text"), F.lit("yyyy-MM-dd HH:mm:ss"))
        .cast("timestamp_ntz").alias("measured_local"),
        decimal_value(F.col("value_text")).alias("value"),
    )


def within_run_first(rows: DataFrame, key: Iterable[str], order: Iterable[str]) -> DataFrame:
    """Keep the first row of each key by `order` (insert-if-absent within one run).

    An aggregate rather than a window, so map-side partial aggregation collapses copies early.
    """
    key = list(key)
    order = list(order)
    others = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(
        F.min_by(F.struct(*others), F.struct(*order)).alias("_first")
    ).select(*key, "_first.*")
