"""Where every fact row comes from: the reading that set it, as it was landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.json_text import array_items
from aerocast.functions.text import decimal_value
from aerocast.functions.timefn import FORECAST_TIME_FORMAT
from aerocast.operators.fact import FACT_DISTRIBUTION, first_of_latest, forecast_candidates, measured_candidates, stored_candidates
from aerocast.scale import MEASURED
from aerocast.schemas import FACT_KEY
from aerocast.sources.catalogue import code_lookup


def fact_lineage(prior: DataFrame, measured: DataFrame, forecast: DataFrame, responses: DataFrame) -> DataFrame:
    """Every row of the rebuilt fact with response_id, position, reading_at, landed_value and raw.

    The readings may be staged or not (`staging.parsed_readings`). The precedence that chooses a row's value also names its reading. Only the chosen readings are
    looked up in the monitoring `responses` for their text; a forecast is told by its time, value and
    code. Rows that no run set have nulls.
    """
    candidates = stored_candidates(prior).unionByName(measured_candidates(measured)).unionByName(forecast_candidates(forecast))
    chosen = candidates.repartition(*FACT_DISTRIBUTION).groupBy(*FACT_KEY).agg(
        F.max_by(F.struct("value", "source_run_id", "_prec"), first_of_latest()).alias("w"))
    landed = F.col("w._prec.tier") == 1
    rows = chosen.select(*FACT_KEY, "w.value", "w.source_run_id", F.col("w._prec.r").alias("response_id"), F.col("w._prec.p").alias("position"),
                         F.when(landed, F.col("w._prec.t")).alias("reading_at"), landed.alias("landed"))
    of_item = F.col("landed") & (F.col("observation_type") == MEASURED)
    readings = rows.filter(of_item)
    # The chosen readings of a response meet its body in one row, so that its items are cut out once and stay
    # where they are. A response landed twice is the same text.
    bodies = responses.select("response_id", "body").dropDuplicates(["response_id"])
    chosen_of = readings.groupBy("response_id").agg(F.collect_list(F.struct(*[c for c in readings.columns if c != "response_id"])).alias("chosen"))
    measured_rows = chosen_of.join(bodies, "response_id", "left").select("response_id", "chosen", array_items(F.col("body")).alias("items")).select(
        "response_id", "items", F.inline("chosen")).withColumn("raw", F.get("items", F.col("position"))).drop("items").withColumn(
        "landed_value", decimal_value(F.from_json("raw", "value string")["value"]))
    forecast_text = F.to_json(F.struct(
        F.date_format("reading_at", FORECAST_TIME_FORMAT).alias("time"), "value",
        F.try_element_at(code_lookup(), F.col("indicator_id").cast("int")).alias("code")), {"ignoreNullFields": "false"})
    others = rows.filter(~of_item).withColumn("raw", F.when(F.col("landed"), forecast_text)).withColumn(
        "landed_value", F.when(F.col("landed"), F.col("value")))
    return measured_rows.unionByName(others).select(
        *FACT_KEY, "value", "source_run_id", "response_id", "position", "reading_at", "landed_value", "raw")
