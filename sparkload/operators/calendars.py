"""Periods of general cron schedules.

A schedule has the fields minute, hour, day of month, month and day of week (0 and 7
are Sunday), each ``*`` or a list of values, ranges and steps such as ``0,30``, ``9-17``,
``*/5`` or ``9-17/4``. If neither day field is ``*``, a day that fits one of them counts.
The presets ``@hourly`` to ``@yearly`` are known too; names of months and days are not.
All times are in UTC.

Times are looked up in a calendar of days: one row per distinct schedule and day, which
stays small however many rows are placed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkload.functions import dates

PRESETS = {
    "@hourly": "0 * * * *",
    "@daily": "0 0 * * *",
    "@midnight": "0 0 * * *",
    "@weekly": "0 0 * * 0",
    "@monthly": "0 0 1 * *",
    "@yearly": "0 0 1 1 *",
    "@annually": "0 0 1 1 *",
}
FIELDS = [("minutes", 0, 59), ("hours", 0, 23), ("days", 1, 31), ("months", 1, 12), ("weekdays", 0, 7)]
ITEM = r"\A(?:\*|([0-9]{1,4})(?:-([0-9]{1,4}))?)(?:/([0-9]{1,4}))?\z"
# The longest wait for a day that fits: 29 February around a year such as 2100.
LONGEST_GAP_DAYS = 8 * 366


def _number(text: Column, group: int) -> Column:
    return F.regexp_extract(text, ITEM, group).try_cast("int")


def _item_values(item: Column, low: int, high: int) -> Column:
    """The values that one list item names, or NULL if it is not valid."""
    first, last, step = _number(item, 1), _number(item, 2), F.coalesce(_number(item, 3), F.lit(1))
    begin = F.coalesce(first, F.lit(low))
    # A single value with a step runs to the end of the field.
    single = first.isNotNull() & _number(item, 3).isNull()
    end = F.coalesce(last, F.when(single, first), F.lit(high))
    valid = item.rlike(ITEM) & (begin >= low) & (end <= high) & (begin <= end) & (step > 0)
    return F.when(valid, F.sequence(begin, end, step))


def _field_values(field: Column, low: int, high: int) -> Column:
    """Sorted distinct values of a field, or NULL if any of its items is not valid."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.split(field, ","), lambda i: _item_values(i, low, high)))))


def parse_schedules(schedules: DataFrame) -> DataFrame:
    """Add the ``times`` (minutes of the day), ``days``, ``months`` and ``weekdays`` of each
    ``schedule`` and whether either day field will do. Schedules that are not valid are left out."""
    text = F.trim("schedule")
    known = F.create_map(*[F.lit(x) for pair in PRESETS.items() for x in pair])
    parts = F.split(F.coalesce(known[text], text), r"\s+")
    rows = schedules.withColumn("_parts", parts).where(F.size("_parts") == len(FIELDS))
    for i, (name, low, high) in enumerate(FIELDS):
        rows = rows.withColumn(name, _field_values(F.col("_parts")[i], low, high)).where(F.col(name).isNotNull())
    times = F.flatten(F.transform("hours", lambda h: F.transform("minutes", lambda m: h * 60 + m)))
    either = (F.col("_parts")[2] != "*") & (F.col("_parts")[4] != "*")
    return rows.withColumn("times", times).withColumn("either_day", either).drop("_parts", "minutes", "hours")


def schedule_days(spans: DataFrame) -> DataFrame:
    """Every day from ``first_day`` to ``last_day`` of each distinct ``schedule``, with its
    ``times``, whether it ``fires`` that day, and the nearest days ``before`` and ``after`` on
    which it does."""
    around = F.sequence(F.date_sub("first_day", LONGEST_GAP_DAYS), F.date_add("last_day", LONGEST_GAP_DAYS))
    days = parse_schedules(spans).withColumn("day", F.explode(around))
    weekday = F.dayofweek("day") - 1
    in_month = F.array_contains("days", F.dayofmonth("day"))
    in_week = F.array_contains("weekdays", weekday) | ((weekday == 0) & F.array_contains("weekdays", F.lit(7)))
    fits = F.when(F.col("either_day"), in_month | in_week).otherwise(in_month & in_week)
    days = days.withColumn("fires", fits & F.array_contains("months", F.month("day")))
    fired = F.when(F.col("fires"), F.col("day"))
    # A series holds the days of one schedule, not the rows that are placed in them.
    series = "PARTITION BY schedule ORDER BY day ROWS BETWEEN"
    near = days.withColumn("_fired", fired).selectExpr(
        "schedule", "day", "times", "fires", "first_day", "last_day",
        f"last(_fired, true) OVER ({series} UNBOUNDED PRECEDING AND 1 PRECEDING) AS before",
        f"first(_fired, true) OVER ({series} 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after",
    )
    return near.where(F.col("day").between(F.col("first_day"), F.col("last_day"))).drop("first_day", "last_day")


def _at(day: Column, minute: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + minute * 60)


def cron_periods(rows: DataFrame, ts: str, schedule: str = "schedule") -> DataFrame:
    """Add ``period_start``, the last time of the row's schedule at or before ``ts``, and
    ``period_end``, its next time. Both are NULL if ``ts`` is NULL or the schedule is
    NULL, not valid or never due (such as 30 February)."""
    placed = rows.withColumn("_schedule", F.col(schedule)).withColumn("_day", dates.utc_date(F.col(ts)))
    spans = placed.where("_schedule IS NOT NULL AND _day IS NOT NULL").groupBy(F.col("_schedule").alias("schedule")).agg(
        F.min("_day").alias("first_day"), F.max("_day").alias("last_day")
    )
    calendar = schedule_days(spans).select(
        F.col("schedule").alias("_schedule"), F.col("day").alias("_day"),
        F.struct("times", "fires", "before", "after").alias("_near"),
    )
    minute = F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 60)
    near, times = F.col("_near"), F.col("_near.times")
    past = F.when(near["fires"], F.array_max(F.filter(times, lambda t: t <= F.col("_minute"))))
    next_ = F.when(near["fires"], F.array_min(F.filter(times, lambda t: t > F.col("_minute"))))
    start = F.coalesce(_at(F.col("_day"), past), _at(near["before"], F.array_max(times)))
    end = F.coalesce(_at(F.col("_day"), next_), _at(near["after"], F.array_min(times)))
    never = start.isNull() | end.isNull()
    return (
        placed.withColumn("_minute", minute)
        .join(calendar, ["_schedule", "_day"], "left")
        .withColumn("period_start", F.when(~never, start))
        .withColumn("period_end", F.when(~never, end))
        .drop("_schedule", "_day", "_minute", "_near")
    )
