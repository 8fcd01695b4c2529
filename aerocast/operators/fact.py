"""The hourly fact: one row per (station, indicator, hour, observation type).

Every source of fact rows (the stored fact, staged readings, staged forecasts) is turned into
candidate rows carrying a precedence struct; one aggregate per key keeps the highest. The
precedence is (run, tier, reading time, response, position, value): a higher run always wins,
so applying runs in any order, or twice, gives the same table. Stored rows come from earlier
runs and lose to a re-applied run with the same id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.timefn import hour_bucket
from aerocast.scale import FORECAST_CODES, FORECAST_TYPE, MEASURED, NOISE_FLOOR
from aerocast.schemas import FACT_COLUMNS, FACT_KEY
from aerocast.sources.catalogue import code_lookup

# Co-locates each station-hour: the fact merge, the measured/forecast pairing, the overall index
# and the index match all group by supersets of these columns, so one shuffle serves them all,
# and a station-hour is small whatever the station's share of the data.
FACT_DISTRIBUTION = ["station_id", "ts_hour"]


def _prec(run: Column, tier: int, t: Column | None = None, r: Column | None = None,
          p: Column | None = None, v: Column | None = None) -> Column:
    return F.struct(
        run.cast("bigint").alias("run"),
        F.lit(tier).alias("tier"),
        (t if t is not None else F.lit(None).cast("timestamp")).alias("t"),
        (r if r is not None else F.lit(None).cast("bigint")).alias("r"),
        (p if p is not None else F.lit(None).cast("int")).alias("p"),
        (v if v is not None else F.lit(None).cast("double")).alias("v"),
    )


def noise_clamp(value: Column, floor: float = NOISE_FLOOR) -> Column:
    """Values in [floor, 0) become 0; lower values and NULL pass through."""
    return F.when((value < F.lit(0.0)) & (value >= F.lit(float(floor))), F.lit(0.0)).otherwise(value)


def stored_candidates(fact: DataFrame) -> DataFrame:
    """Stored fact rows as candidates: higher source_run_id, then higher value (NULL lowest)."""
    return fact.select(
        *[F.col(c) for c in FACT_COLUMNS],
        _prec(F.col("source_run_id"), 0, v=F.col("value")).alias("_prec"),
    )


def measured_candidates(staged: DataFrame, floor: float = NOISE_FLOOR) -> DataFrame:
    """Staged readings as candidates: hour-floored, noise-clamped; within a run the latest
    reading of the hour wins, then the later (response_id, position)."""
    return staged.select(
        "station_id", "indicator_id",
        hour_bucket(F.col("measured_at")).alias("ts_hour"),
        F.lit(MEASURED).alias("observation_type"),
        noise_clamp(F.col("value"), floor).alias("value"),
        F.col("run_id").alias("source_run_id"),
        _prec(F.col("run_id"), 1, F.col("measured_at"), F.col("response_id"), F.col("position")).alias("_prec"),
    )


def forecast_code_to_id(code: Column, codes: Mapping[int, str] = FORECAST_CODES) -> Column:
    return F.try_element_at(code_lookup(codes, key="code"), code).cast("bigint")


def forecast_candidates(staged: DataFrame, codes: Mapping[int, str] = FORECAST_CODES) -> DataFrame:
    """Staged forecast rows as candidates: code mapped to the indicator id (unknown codes are
    dropped), hour-floored, not clamped."""
    return staged.withColumn("_ind", forecast_code_to_id(F.col("indicator_code"), codes)) \
        .filter(F.col("_ind").isNotNull()).select(
            "station_id", F.col("_ind").alias("indicator_id"),
            hour_bucket(F.col("forecast_at")).alias("ts_hour"),
            F.lit(FORECAST_TYPE).alias("observation_type"),
            "value",
            F.col("run_id").alias("source_run_id"),
            _prec(F.col("run_id"), 1, F.col("forecast_at"), F.col("response_id"), F.col("position")).alias("_prec"),
        )


def first_of_latest(prec: str = "_prec") -> Column:
    """The precedence of candidates made of readings that were not staged: of those of one run and moment,
    the first (response_id, position) counts, which is the one that staging keeps."""
    p = F.col(prec)
    return F.struct(p["run"], p["tier"], p["t"], -p["r"], -p["p"], p["v"])


def newest_of_moments(staged: DataFrame, series: str, moment: str) -> DataFrame:
    """Of the staged readings of a series at one moment, that of the highest run.

    Runs overlap, so most readings are dropped where they are read, before any are shuffled. A run has one
    staged reading of a series at a moment, so the response and position it came from no longer matter.
    """
    return staged.groupBy("station_id", series, moment).agg(
        F.max_by("value", "run_id").alias("value"), F.max("run_id").alias("run_id"),
    ).withColumns({"response_id": F.lit(None).cast("bigint"), "position": F.lit(None).cast("int")})


def staged_candidates(staged_measured: DataFrame | None, staged_forecast: DataFrame | None, floor: float = NOISE_FLOOR,
                      codes: Mapping[int, str] = FORECAST_CODES) -> list[DataFrame]:
    """Candidates of the staged rows of both feeds that can still set a fact row."""
    parts = []
    if staged_measured is not None:
        parts.append(measured_candidates(newest_of_moments(staged_measured, "indicator_id", "measured_at"), floor))
    if staged_forecast is not None:
        parts.append(forecast_candidates(newest_of_moments(staged_forecast, "indicator_code", "forecast_at"), codes))
    return parts


def merge_candidates(*candidates: DataFrame) -> DataFrame:
    """One row per fact key: the candidate with the highest precedence."""
    union = candidates[0]
    for c in candidates[1:]:
        union = union.unionByName(c)
    return (
        union.repartition(*FACT_DISTRIBUTION)
        .groupBy(*FACT_KEY)
        .agg(F.max_by(F.struct("value", "source_run_id"), F.col("_prec")).alias("_w"))
        .select(*FACT_KEY, "_w.value", "_w.source_run_id")
    )


def rebuild_fact(prior: DataFrame, staged_measured: DataFrame | None,
                 staged_forecast: DataFrame | None, floor: float = NOISE_FLOOR,
                 codes: Mapping[int, str] = FORECAST_CODES) -> DataFrame:
    """Apply staged runs onto a stored fact: each key takes the highest run holding it, an
    incoming NULL overwrites, and keys absent from every run keep their stored row."""
    return merge_candidates(stored_candidates(prior), *staged_candidates(staged_measured, staged_forecast, floor, codes))
