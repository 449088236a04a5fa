"""Cron periods against a walk through every minute of the calendar."""

import datetime as dt
from bisect import bisect_right

from pyspark.sql import functions as F

from sparkload.operators import calendars
from sparkload.plans import run_history

UTC = dt.timezone.utc
# What each schedule means, stated by hand.
MEANING = {
    "0 9-17/4 * * 1-5": lambda t: t.minute == 0 and t.hour in (9, 13, 17) and t.isoweekday() <= 5,
    "*/20 6,18 * * *": lambda t: t.minute in (0, 20, 40) and t.hour in (6, 18),
    "15 3 13 * 5": lambda t: (t.hour, t.minute) == (3, 15) and (t.day == 13 or t.isoweekday() == 5),
    "5/25 0 1,31 */3 *": lambda t: t.hour == 0 and t.minute in (5, 30, 55) and t.day in (1, 31) and t.month in (1, 4, 7, 10),
    "0 0 * * 7": lambda t: (t.hour, t.minute) == (0, 0) and t.isoweekday() == 7,
    "@monthly": lambda t: (t.day, t.hour, t.minute) == (1, 0, 0),
    "@hourly": lambda t: t.minute == 0,
}


def test_periods_equal_a_walk_over_a_year(spark):
    first = dt.datetime(2023, 6, 1, tzinfo=UTC)
    minutes = [first + dt.timedelta(minutes=i) for i in range(60 * 24 * 760)]
    asked = [dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=997 * i, seconds=i % 60) for i in range(520)]
    asked += [dt.datetime(2024, 5, 3, 9, 0, tzinfo=UTC), dt.datetime(2024, 9, 13, 3, 15, tzinfo=UTC)]
    times = spark.createDataFrame([(t,) for t in asked], "ts timestamp")
    rows = times.crossJoin(spark.createDataFrame([(s,) for s in MEANING], "schedule string"))
    found = calendars.cron_periods(rows, "ts").select(
        "schedule", *[F.unix_seconds(c).alias(c) for c in ("ts", "period_start", "period_end")]
    ).collect()
    assert len(found) == len(asked) * len(MEANING)
    for schedule, due in MEANING.items():
        slots = [t.timestamp() for t in minutes if due(t)]
        for r in (r for r in found if r.schedule == schedule):
            later = bisect_right(slots, r.ts)
            assert (r.period_start, r.period_end) == (slots[later - 1], slots[later]), (schedule, r)


def test_odd_schedules(spark):
    ts = dt.datetime(2025, 3, 1, 12, tzinfo=UTC)
    odd = [None, "", "0 0 30 2 *", "60 * * * *", "5-1 * * * *", "*/0 * * * *", "0 0 * *", "a * * * *", "0 0 29 2 *"]
    rows = spark.createDataFrame([(ts, s) for s in odd] + [(None, "@daily")], "ts timestamp, schedule string")
    found = {r.schedule: r for r in calendars.cron_periods(rows, "ts").withColumn("day", F.date_format("period_end", "yyyy-MM-dd")).collect()}
    assert found.pop("0 0 29 2 *").day == "2028-02-29"
    assert all(r.period_start is None and r.period_end is None for r in found.values()) and len(found) == 9


def test_simple_schedules_give_the_known_periods(spark, sf001):
    known = run_history.dag_schedule_periods(spark, sf001)
    specs = spark.read.parquet(f"{sf001}/dag_specs.parquet").where("schedule IS NOT NULL").select("dag_id", "schedule")
    again = calendars.cron_periods(known.join(specs, "dag_id").withColumnsRenamed({"period_start": "s", "period_end": "e"}), "s")
    assert again.count() > 0 and again.where("s != period_start OR e != period_end OR period_start IS NULL").count() == 0
