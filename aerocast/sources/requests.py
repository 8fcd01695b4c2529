"""The request tables one refresh run needs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.timefn import instant, local_date
from aerocast.scale import DEFAULT_INDICATOR_IDS, LOCAL_TZ


def monitoring_requests(stations: DataFrame, as_of: dt.datetime | str, days: int = 7,
                        indicator_ids: Iterable[int] = DEFAULT_INDICATOR_IDS,
                        tz: str = LOCAL_TZ) -> DataFrame:
    """Every active station with every selected indicator and the local date range
    'dd.MM.yyyy,dd.MM.yyyy', both ends included. The product is an explode of a literal list
    on each station row, not a join."""
    end = local_date(instant(as_of), tz)
    start = F.date_sub(end, days)
    period = F.concat(F.date_format(start, "dd.MM.yyyy"), F.lit(","), F.date_format(end, "dd.MM.yyyy"))
    ids = F.array(*[F.lit(int(i)).cast("bigint") for i in indicator_ids])
    return stations.filter(F.col("is_active")).select(
        "station_id", F.explode(ids).alias("indicator_id"), period.alias("period")
    )


def forecast_requests(stations: DataFrame, indicators: DataFrame, as_of: dt.datetime | str,
                      days: int = 7) -> DataFrame:
    """One request per active station: coordinates, the dimension's forecast codes ordered by
    indicator id and joined with commas, and the UTC ISO date range.

    The code list is a scalar subquery over the indicator dimension, so no join is needed.
    """
    codes = indicators.filter(F.col("openmeteo_code").isNotNull()).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("indicator_id", "openmeteo_code"))),
                        lambda s: s["openmeteo_code"]),
            ",",
        ).alias("codes")
    ).scalar()
    end = F.to_date(instant(as_of))
    return stations.filter(F.col("is_active")).select(
        "station_id", "lat", "lon", codes.alias("codes"),
        F.date_format(F.date_sub(end, days), "yyyy-MM-dd").alias("start_date"),
        F.date_format(end, "yyyy-MM-dd").alias("end_date"),
    )
