"""Data-quality checks on the fact, the check history and constraint violations.

Each check returns one row (test_name, status, rows_checked, rows_failing, details) and is a
single aggregate, so it runs in one pass with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.timefn import instant
from aerocast.scale import FRESHNESS_HOURS, MEASURED, OBSERVATION_TYPES
from aerocast.schemas import FACT_KEY

CHECK_ORDER = ("fact_no_negative_values", "fact_pk_unique", "fact_indicators_have_dim",
               "fact_measurements_recent")


def _result(name: str, checked: Column, failing: Column, details: Column) -> list[Column]:
    return [
        F.lit(name).alias("test_name"),
        F.when(failing == F.lit(0), F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
        checked.cast("bigint").alias("rows_checked"),
        failing.cast("bigint").alias("rows_failing"),
        details.alias("details"),
    ]


def _no_negative_values(checked: Column, failing: Column) -> list[Column]:
    return _result("fact_no_negative_values", checked, failing,
                   F.concat(failing.cast("string"), F.lit(" values below zero")))


def _pk_unique(checked: Column, failing: Column) -> list[Column]:
    return _result("fact_pk_unique", checked, failing,
                   F.concat(failing.cast("string"), F.lit(" rows share their key with others")))


def _indicators_have_dim(checked: Column, failing: Column) -> list[Column]:
    return _result("fact_indicators_have_dim", checked, failing,
                   F.concat(failing.cast("string"), F.lit(" rows of unknown indicators")))


def _measurements_recent(latest: Column, as_of: dt.datetime | str, max_age_hours: int) -> list[Column]:
    limit = instant(as_of) - F.make_dt_interval(hours=F.lit(max_age_hours))
    details = F.concat(
        F.lit("newest measured hour: "),
        F.coalesce(F.concat(F.date_format(latest, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC")), F.lit("missing")),
    )
    return _result("fact_measurements_recent", F.lit(1), F.when(latest >= limit, F.lit(0)).otherwise(F.lit(1)), details)


def _total(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))


def _newest_measured() -> Column:
    return F.max(F.when(F.col("observation_type") == F.lit(MEASURED), F.col("ts_hour")))


def fact_no_negative_values(fact: DataFrame) -> DataFrame:
    """Non-NULL values of both types are checked; any value below 0 fails."""
    agg = fact.agg(F.count("value").alias("c"), F.count_if(F.col("value") < F.lit(0.0)).alias("f"))
    return agg.select(*_no_negative_values(F.col("c"), F.col("f")))


def fact_pk_unique(fact: DataFrame) -> DataFrame:
    """Every row of a key held more than once fails, not only the surplus copies."""
    per_key = fact.groupBy(*FACT_KEY).agg(F.count("*").alias("n"))
    agg = per_key.agg(_total(F.col("n")).alias("c"), _total(F.when(F.col("n") > 1, F.col("n"))).alias("f"))
    return agg.select(*_pk_unique(F.col("c"), F.col("f")))


def _known_indicators(indicators: DataFrame) -> DataFrame:
    return indicators.select("indicator_id").distinct().withColumn("_known", F.lit(True))


def fact_indicators_have_dim(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Rows whose indicator has no dimension row fail; stations are not checked."""
    agg = fact.select("indicator_id").join(_known_indicators(indicators), "indicator_id", "left").agg(
        F.count("*").alias("c"), F.count_if(F.col("_known").isNull()).alias("f"),
    )
    return agg.select(*_indicators_have_dim(F.col("c"), F.col("f")))


def fact_measurements_recent(fact: DataFrame, as_of: dt.datetime | str,
                             max_age_hours: int = FRESHNESS_HOURS) -> DataFrame:
    """Passes when the newest measured hour (NULL values included, all stations together) is at
    or after as_of minus max_age; fails when there is none."""
    latest = fact.agg(_newest_measured().alias("latest"))
    return latest.select(*_measurements_recent(F.col("latest"), as_of, max_age_hours))


def check_round(fact: DataFrame, indicators: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The four checks, in their fixed order, with `ordinal` 1 to 4.

    The fact is read once: counts per key are enough for all four.
    """
    per_key = fact.groupBy(*FACT_KEY).agg(
        F.count("*").alias("n"), F.count("value").alias("n_values"),
        F.count_if(F.col("value") < F.lit(0.0)).alias("n_negative"))
    totals = per_key.join(_known_indicators(indicators), "indicator_id", "left").agg(
        _total(F.col("n")).alias("n_rows"), _total(F.col("n_values")).alias("n_values"),
        _total(F.col("n_negative")).alias("n_negative"),
        _total(F.when(F.col("n") > 1, F.col("n"))).alias("n_repeated"),
        _total(F.when(F.col("_known").isNull(), F.col("n"))).alias("n_unknown_indicator"),
        _newest_measured().alias("latest_measured"))
    return results_of_totals(totals, as_of)


def results_of_totals(totals: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The four check results from one row of counts, with `ordinal` 1 to 4."""
    results = [
        _no_negative_values(F.col("n_values"), F.col("n_negative")),
        _pk_unique(F.col("n_rows"), F.col("n_repeated")),
        _indicators_have_dim(F.col("n_rows"), F.col("n_unknown_indicator")),
        _measurements_recent(F.col("latest_measured"), as_of, FRESHNESS_HOURS),
    ]
    rows = F.array(*[F.struct(*r, F.lit(i).alias("ordinal")) for i, r in enumerate(results, start=1)])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def new_check_rows(history: DataFrame, results: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One history row per check result: run_at = as_of, test ids after the current maximum in
    the order of `ordinal`. The maximum is a scalar subquery; nothing is collected."""
    top = history.agg(F.coalesce(F.max("test_id"), F.lit(0)).alias("m")).scalar()
    return results.select(
        (top + F.col("ordinal").cast("bigint")).alias("test_id"),
        instant(as_of).alias("run_at"),
        "test_name", "status", "rows_checked", "rows_failing", "details",
    )


def quality_results_append(history: DataFrame, results: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The history (copies once) followed by the new round; existing rows never change."""
    base = history.dropDuplicates(["test_id"])
    new = new_check_rows(base, results, as_of)
    return base.select(new.columns).unionByName(new)


def latest_quality_results(history: DataFrame) -> DataFrame:
    """Newest row per test_name (latest run_at, then highest test_id); copies count once."""
    cols = history.columns
    return history.groupBy("test_name").agg(
        F.max_by(F.struct(*cols), F.struct("run_at", "test_id")).alias("_r")
    ).select("_r.*").select(cols)


def quality_summary(latest: DataFrame) -> DataFrame:
    """Number of checks, number failing (on the stored status) and an all-clear flag."""
    return latest.agg(
        F.count("*").alias("n_checks"),
        F.count_if(F.col("status") == F.lit("failed")).alias("n_failed"),
    ).withColumn("all_clear", F.col("n_failed") == F.lit(0))


def constraint_violations(fact: DataFrame, indicators: DataFrame, stations: DataFrame) -> DataFrame:
    """Keys of `fact` breaking NOT NULL, the type enum, the primary key or a foreign key.

    Every rule is a function of the key, so the fact is grouped by key once (NULL parts group
    as equal); the foreign-key lookups then join that grouped key set, which is no larger than
    the fact, to the two dimensions.
    """
    keys = fact.groupBy(*FACT_KEY).agg(F.count("*").alias("n_rows"))
    ind = indicators.select("indicator_id").distinct().withColumn("_ind_ok", F.lit(True))
    sta = stations.select("station_id").distinct().withColumn("_sta_ok", F.lit(True))
    keys = keys.join(ind, "indicator_id", "left").join(sta, "station_id", "left")
    rules = F.array(
        F.when(F.col("station_id").isNull() | F.col("indicator_id").isNull()
               | F.col("ts_hour").isNull() | F.col("observation_type").isNull(), F.lit("not_null")),
        F.when(F.col("observation_type").isNotNull()
               & ~F.col("observation_type").isin(*OBSERVATION_TYPES), F.lit("type_enum")),
        F.when(F.col("n_rows") > 1, F.lit("primary_key")),
        F.when(F.col("indicator_id").isNotNull() & F.col("_ind_ok").isNull(), F.lit("indicator_fk")),
        F.when(F.col("station_id").isNotNull() & F.col("_sta_ok").isNull(), F.lit("station_fk")),
    )
    return keys.select(*FACT_KEY, "n_rows", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")) \
        .select("rule", *FACT_KEY, "n_rows")
