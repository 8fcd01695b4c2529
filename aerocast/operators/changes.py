"""What later loads changed: station attributes between snapshots, and revised measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.operators.dimensions import STATION_ATTRS
from aerocast.sources.catalogue import station_features


def station_changes(docs: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """What each snapshot changes in the station dimension when applied in order onto `current`.

    Returns doc_id, station_id, change ('added' or 'updated'), attribute ('' for added stations),
    old_value and new_value as text. All snapshots are compared at once: every station's versions are
    put in order, and each is compared with the one before it.
    """
    valid = station_features(docs).filter("valid")
    versions = valid.groupBy("doc_id", "station_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.max_by(F.struct(*STATION_ATTRS), "position").alias("now"))
    if current is not None:
        versions = versions.unionByName(current.select("station_id", F.struct(*STATION_ATTRS).alias("now")), allowMissingColumns=True)
    before = F.lag("now").over(Window.partitionBy("station_id").orderBy(F.asc_nulls_first("fetched_at"), "doc_id"))
    compared = versions.withColumn("before", before).filter("doc_id is not null")
    added = F.array(F.struct(F.lit("added").alias("change"), F.lit("").alias("attribute"),
                             F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value")))
    updated = F.filter(F.array(*[
        F.struct(F.lit("updated").alias("change"), F.lit(c).alias("attribute"),
                 F.col("before")[c].cast("string").alias("old_value"), F.col("now")[c].cast("string").alias("new_value"))
        for c in STATION_ATTRS]), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return compared.select("doc_id", "station_id", F.inline(F.when(F.col("before").isNull(), added).otherwise(updated)))


def measurement_revisions(staged: DataFrame, responses: DataFrame) -> DataFrame:
    """Every staged reading whose value differs from the one that the run before it reported.

    `staged` holds the readings of all runs, `responses` the time of each request. age_hours is how old
    the reading was when it was asked for again.
    """
    reading = ["station_id", "indicator_id", "measured_at"]
    runs = Window.partitionBy(*reading).orderBy("run_id")
    revised = staged.withColumn("before", F.lag(F.struct("run_id", "value")).over(runs)).filter(
        F.col("before").isNotNull() & ~F.col("before.value").eqNullSafe(F.col("value")))
    asked = responses.groupBy("response_id").agg(F.min("requested_at").alias("requested_at"))
    age = F.floor((F.unix_micros("requested_at") - F.unix_micros("measured_at")) / 3_600_000_000).cast("bigint")
    return revised.join(asked, "response_id", "left").select(
        *reading, F.col("before.run_id").alias("previous_run_id"), "run_id", F.col("before.value").alias("old_value"),
        F.col("value").alias("new_value"), age.alias("age_hours"))
