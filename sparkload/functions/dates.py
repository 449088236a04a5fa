"""Date and period expressions: logical dates, stamps and schedule periods.

Zone-less timestamps (``timestamp_ntz``) in this package always hold UTC wall
clock time. The helpers below convert between them and zoned instants by
counting from the epoch. They never pass through the session's local time, in
which an hour is missing or comes twice when clocks change. Spark's
``date_trunc('week')`` starts weeks on Monday; schedule weeks here start on
Sunday, so week starts are computed from ``dayofweek`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyyMMdd"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def stamp(d: Column) -> Column:
    """Compact date stamp used in file names, e.g. ``20240225``."""
    return F.date_format(d, STAMP_FORMAT)


def sunday_week_start(d: Column) -> Column:
    """The Sunday on or before date ``d`` (``dayofweek`` is 1 on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def utc_wall_clock(ts: Column) -> Column:
    """A zoned timestamp as zone-less UTC wall clock time."""
    seconds = F.unix_micros(ts.cast("timestamp")).cast("decimal(20,0)") / F.lit(1000000)
    return F.expr(EPOCH) + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a zoned timestamp."""
    return F.to_date(utc_wall_clock(ts))


def epoch_seconds(ntz: Column) -> Column:
    """Whole seconds since the epoch of zone-less UTC time, as a long. Used as the
    ordering key of time-range window frames."""
    day = F.unix_date(F.to_date(ntz)).cast("bigint")
    return day * 86400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)


def utc_instant(ntz: Column) -> Column:
    """Zone-less UTC wall clock time as a zoned timestamp (an instant)."""
    minute = epoch_seconds(ntz) - F.second(ntz)
    micros = (F.date_part(F.lit("SECOND"), ntz) * 1000000).cast("bigint")
    return F.timestamp_micros(minute * 1000000 + micros)


def whole_hour(ntz: Column) -> Column:
    """Zone-less time cut down to its hour."""
    return F.expr(EPOCH) + F.make_dt_interval(secs=epoch_seconds(ntz) - F.minute(ntz) * 60 - F.second(ntz))


def utc_hour(ts: Column) -> Column:
    """A zoned timestamp cut down to its UTC hour."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
