"""A fact write that lets no row in which breaks the table's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.plans.warehouse import FACT_PARTITION, Warehouse
from aerocast.scale import OBSERVATION_TYPES
from aerocast.schemas import FACT_COLUMNS

FACT, REFUSED = "fact", "refused_fact_rows"


def judge_rows(fact: DataFrame, stations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Fact rows with `stored`, and in `broken_rules` the names of the rules that they break.

    indicator_fk and station_fk ask for a row in the dimension, type_enum for a known observation type.
    """
    known = lambda dim, key: dim.select(F.col(key)).distinct().withColumn(f"{key}_known", F.lit(True))
    judged = fact.join(known(indicators, "indicator_id"), "indicator_id", "left").join(known(stations, "station_id"), "station_id", "left")
    rules = {"indicator_fk": F.col("indicator_id_known").isNull(), "station_fk": F.col("station_id_known").isNull(),
             "type_enum": ~F.coalesce(F.col("observation_type").isin(*OBSERVATION_TYPES), F.lit(False))}
    broken = F.concat_ws(",", *[F.when(breaks, name) for name, breaks in rules.items()])
    return judged.select(*FACT_COLUMNS, (broken == "").alias("stored"), broken.alias("broken_rules"))


def write_gated_fact(wh: Warehouse, fact: DataFrame, stations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Stores the rows that keep all rules as the fact and the others in the table of refused rows.

    Both tables are replaced, so repeating the write adds nothing. Returns all rows with their verdict.
    """
    judged = wh.materialize(judge_rows(fact, stations, indicators))
    dated = judged.withColumn(FACT_PARTITION, F.to_date("ts_hour"))
    wh.overwrite(dated.filter("stored").select(*FACT_COLUMNS, FACT_PARTITION), FACT, [FACT_PARTITION])
    wh.overwrite(dated.filter("not stored").drop("stored"), REFUSED, [FACT_PARTITION])
    return judged
