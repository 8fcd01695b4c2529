"""Sums that are kept per date, so that a refresh renews only the dates it wrote.

Check counts and accuracy both come from small rows per date. Those of untouched dates stay as
stored; together with the renewed ones they give the same results as reading the whole fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.operators.compare import PAIR_KEY, SERIES
from aerocast.operators.fact import FACT_DISTRIBUTION, first_of_latest, forecast_candidates, measured_candidates, stored_candidates
from aerocast.operators.quality import results_of_totals
from aerocast.scale import MEASURED
from aerocast.schemas import FACT_KEY

DATE = "ts_date"
_COUNTS = ["n_rows", "n_values", "n_negative", "n_repeated"]


def check_counts(fact: DataFrame) -> DataFrame:
    """What the data-quality checks count, per UTC date and indicator.

    Indicators are told apart, so that the counts stay right when the indicator dimension changes.
    """
    keys = fact.groupBy(*FACT_KEY).agg(
        F.count("*").alias("n"), F.count("value").alias("n_values"), F.count_if(F.col("value") < 0).alias("n_negative"))
    return keys.groupBy(F.to_date("ts_hour").alias(DATE), "indicator_id").agg(
        F.sum("n").alias("n_rows"), F.sum("n_values").alias("n_values"), F.sum("n_negative").alias("n_negative"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("n_repeated"),
        F.max(F.when(F.col("observation_type") == MEASURED, F.col("ts_hour"))).alias("latest_measured"))


def check_totals(counts: DataFrame, indicators: DataFrame) -> DataFrame:
    """The counts per date, with those rows whose indicator the dimension lacks."""
    known = indicators.select("indicator_id").distinct().withColumn("known", F.lit(True))
    return counts.join(known, "indicator_id", "left").groupBy(DATE).agg(
        *[F.sum(c).alias(c) for c in _COUNTS],
        F.sum(F.when(F.col("known").isNull(), F.col("n_rows")).otherwise(0)).alias("n_unknown_indicator"),
        F.max("latest_measured").alias("latest_measured"))


def check_results(totals: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The four check results from the totals of all dates, with `ordinal` 1 to 4."""
    whole = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return results_of_totals(totals.agg(*map(whole, [*_COUNTS, "n_unknown_indicator"]), F.max("latest_measured").alias("latest_measured")), as_of)


# Accuracy --------------------------------------------------------------------------------

def daily_accuracy(pairs: DataFrame) -> DataFrame:
    """What the accuracy metrics rest on, per series and UTC date: counts, means, squared deviations, extremes."""
    m, f = F.col("measured_value"), F.col("forecast_value")
    return pairs.filter(m.isNotNull() & f.isNotNull()).groupBy(*SERIES, F.to_date("ts_hour").alias(DATE)).agg(
        F.count("*").alias("n"), F.sum(F.abs(f - m)).alias("abs_error"), F.avg(m).alias("mean_m"), F.avg(f).alias("mean_f"),
        (F.var_pop(m) * F.count("*")).alias("square_m"), (F.var_pop(f) * F.count("*")).alias("square_f"),
        (F.covar_pop(m, f) * F.count("*")).alias("product"),
        F.min(m).alias("min_m"), F.max(m).alias("max_m"), F.min(f).alias("min_f"), F.max(f).alias("max_f"))


def accuracy_of_days(days: DataFrame) -> DataFrame:
    """accuracy_metrics of each series from its dates: deviations add up once those of the dates' means are added."""
    series = Window.partitionBy(*SERIES)
    off = {s: F.col(f"mean_{s}") - F.sum(F.col("n") * F.col(f"mean_{s}")).over(series) / F.sum("n").over(series) for s in "mf"}
    moved = days.withColumns({f"off_{s}": c for s, c in off.items()})
    total = lambda own, a, b: F.sum(F.col(own) + F.col("n") * F.col(f"off_{a}") * F.col(f"off_{b}"))
    varies = (F.min("min_m") < F.max("max_m")) & (F.min("min_f") < F.max("max_f"))
    n = F.sum("n")
    return moved.groupBy(*SERIES).agg(
        n.alias("n_observations"), (F.sum("abs_error") / n).alias("mae"),
        (F.sum(F.col("n") * (F.col("mean_f") - F.col("mean_m"))) / n).alias("bias"),
        F.when(varies, total("product", "m", "f") / F.sqrt(total("square_m", "m", "m") * total("square_f", "f", "f"))).alias("correlation"))


def accuracy_history(prior: DataFrame, measured: DataFrame, forecast: DataFrame) -> DataFrame:
    """The accuracy metrics of every series after each run that wrote to it, runs applied in order of their id.

    All runs are handled at once. What a run writes changes the pair of an hour; the difference that this
    makes to the sums behind the metrics is added up over the runs. A side is constant when hashes of its
    values are, which whole numbers can tell exactly. The readings may be staged or not (`staging.parsed_readings`).
    """
    written = measured_candidates(measured).unionByName(forecast_candidates(forecast)).withColumn("run_id", F.col("source_run_id"))
    # Prior rows come first: as run -1, whatever their own run is.
    kept = stored_candidates(prior).withColumn("run_id", F.lit(-1).cast("bigint"))
    # Dealt out once, by station and hour, for all steps up to the sums of a run.
    versions = written.unionByName(kept).select(*FACT_KEY, "run_id", "value", "_prec").repartition(*FACT_DISTRIBUTION) \
        .groupBy(*FACT_KEY, "run_id").agg(F.max_by("value", first_of_latest()).alias("value"))
    runs = Window.partitionBy(*PAIR_KEY).orderBy("run_id", "observation_type")
    side = lambda kind: F.last(F.when(kind, F.struct("value")), ignorenulls=True).over(runs)["value"]
    is_measured = F.col("observation_type") == MEASURED
    pairs = versions.select(
        *PAIR_KEY, "run_id", "observation_type", side(is_measured).alias("m"), side(~is_measured).alias("f"))
    m, f = F.col("m"), F.col("f")
    code = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 31)).cast("decimal(20,0)")
    sums = {"n": F.lit(1).cast("bigint"), "e": F.abs(f - m), "d": f - m, "sm": m, "sf": f, "mm": m * m, "ff": f * f, "mf": m * f,
            "hm": code(m), "hhm": code(m) * code(m), "hf": code(f), "hhf": code(f) * code(f)}
    complete = m.isNotNull() & f.isNotNull()
    states = pairs.withColumn("now", F.struct(*[F.coalesce(F.when(complete, c), F.lit(0)).alias(k) for k, c in sums.items()]))
    moved = states.withColumn("before", F.lag("now").over(runs))
    change = lambda k: F.sum(F.col("now")[k] - F.coalesce(F.col("before")[k], F.lit(0))).alias(k)
    steps = moved.groupBy(*SERIES, "run_id").agg(*map(change, sums))
    so_far = Window.partitionBy(*SERIES).orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = steps.select(*SERIES, "run_id", *[F.sum(k).over(so_far).alias(k) for k in sums]).filter("run_id >= 0")
    n = F.col("n")
    varies = (n * F.col("hhm") > F.col("hm") * F.col("hm")) & (n * F.col("hhf") > F.col("hf") * F.col("hf"))
    spread = lambda own, a, b: n * F.col(own) - F.col(a) * F.col(b)
    return at.select(
        "run_id", *SERIES, n.alias("n_observations"), F.when(n > 0, F.col("e") / n).alias("mae"), F.when(n > 0, F.col("d") / n).alias("bias"),
        F.when((n > 0) & varies, spread("mf", "sm", "sf") / F.sqrt(spread("mm", "sm", "sm") * spread("ff", "sf", "sf"))).alias("correlation"))
