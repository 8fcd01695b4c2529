"""Time expressions: wall-clock parsing, zone conversion and hour buckets.

All of them assume a UTC session clock (see `aerocast.session.configure`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerocast.scale import LOCAL_TZ

WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Text of this shape is cast, which gives what the format gives and takes a fraction of the time.
_WALL_CLOCK_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
FORECAST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def local_to_utc(text: Column, tz: str = LOCAL_TZ, fmt: str = WALL_CLOCK_FORMAT) -> Column:
    """Wall-clock text in `tz` to a UTC instant; NULL when the text does not match `fmt`.

    A repeated autumn hour takes the earlier instant and a skipped spring hour the winter offset.
    """
    wall_clock = F.try_to_timestamp(text, F.lit(fmt))
    if fmt == WALL_CLOCK_FORMAT:
        wall_clock = F.when(text.rlike(_WALL_CLOCK_SHAPE), text.try_cast("timestamp")).otherwise(wall_clock)
    return F.to_utc_timestamp(wall_clock, tz)


def clocks_went_forward(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Whether the clocks of `tz` were put forward in the 24 hours before an instant."""
    day = F.make_dt_interval(F.lit(1))
    return F.from_utc_timestamp(ts - day, tz) + day < F.from_utc_timestamp(ts, tz)


def utc_text_to_instant(text: Column, fmt: str = FORECAST_TIME_FORMAT) -> Column:
    """Zone-less text that already denotes UTC to an instant; NULL when unparseable."""
    return F.try_to_timestamp(text, F.lit(fmt))


def hour_bucket(ts: Column) -> Column:
    """Floor an instant to its hour."""
    return F.date_trunc("hour", ts)


def local_wall_clock(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """The wall-clock time of a UTC instant in `tz`, as a zone-less timestamp."""
    return F.from_utc_timestamp(ts, tz).cast("timestamp_ntz")


def local_hour(ts: Column, tz: str = LOCAL_TZ) -> Column:
    return F.hour(F.from_utc_timestamp(ts, tz)).cast("int")


def local_date(ts: Column, tz: str = LOCAL_TZ) -> Column:
    return F.to_date(F.from_utc_timestamp(ts, tz))


def local_midnight_utc(day: dt.date | str, tz: str = LOCAL_TZ) -> Column:
    """The UTC instant at which local date `day` begins."""
    return F.to_utc_timestamp(F.to_timestamp(F.lit(str(day))), tz)


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def instant(value: dt.datetime | str) -> Column:
    """A literal UTC instant."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))
