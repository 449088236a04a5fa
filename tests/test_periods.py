"""Dates, schedule periods, pending periods, fan-out and routing."""

import datetime

from pyspark.sql import functions as F

from sparkload.functions import dates
from sparkload.operators import periods


def test_logical_dates(spark):
    df = spark.createDataFrame([(datetime.date(2024, 2, 25),), (datetime.date(2024, 12, 30),)], "ds date")
    got = df.select(F.date_add("ds", 7).alias("p"), dates.stamp(F.col("ds")).alias("s")).collect()
    assert [(r.p, r.s) for r in got] == [(datetime.date(2024, 3, 3), "20240225"), (datetime.date(2025, 1, 6), "20241230")]


def test_sunday_weeks(spark):
    df = spark.createDataFrame([(datetime.date(2024, 1, 8),), (datetime.date(2024, 1, 7),)], "d date")
    assert {r[0] for r in df.select(dates.sunday_week_start(F.col("d"))).collect()} == {datetime.date(2024, 1, 7)}


def test_schedule_periods(spark):
    ts = datetime.datetime(2025, 9, 3, 1, 15, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts, s) for s in ("@hourly", "@daily", "@weekly", "30 2 * * *", None)],
                               "ts timestamp, schedule string")
    start, end = periods.period_of(F.col("ts"), F.col("schedule"))
    got = [(r.s, r.e) for r in df.select(start.alias("s"), end.alias("e")).collect()]
    d = datetime.datetime
    assert got == [
        (d(2025, 9, 3, 1), d(2025, 9, 3, 2)),
        (d(2025, 9, 3), d(2025, 9, 4)),
        (d(2025, 8, 31), d(2025, 9, 7)),
        (d(2025, 9, 2, 2, 30), d(2025, 9, 3, 2, 30)),
        (d(2025, 9, 3), d(2025, 9, 4)),
    ]


def test_pending_periods(spark):
    spec = spark.createDataFrame([("a", datetime.date(2026, 6, 1)), ("late", datetime.date(2026, 7, 1))],
                                 "dataset string, start_date date")
    done_days = [1, 5, 6, 7, 8, 13, 15, 16, 17, 18, 19]
    done = spark.createDataFrame([("a", datetime.date(2026, 6, d)) for d in done_days], "dataset string, ds date")
    got = sorted(r.ds.day for r in periods.pending_periods(spec, done, "2026-06-19", ["dataset"]).collect())
    assert got == [2, 3, 4, 9, 10, 11, 12, 14]
    assert periods.pending_periods(spec, done, "2026-06-19", ["dataset"], catchup=False).count() == 0


def test_fan_out(spark):
    df = spark.createDataFrame([(1,)], "k int")
    assert [r.label for r in periods.fan_out(df, 5).orderBy("idx").collect()] == [f"Task {i}" for i in range(5)]
    assert periods.fan_out(df, 0).count() == 0


def test_route_rows_first_match_and_default(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 50)], "id int, v int")
    rules = [("small", F.col("v") < 10), ("also_small", F.col("v") < 20), ("big", F.col("v") > 40)]
    got = {r.id: r.branch for r in periods.route_rows(df, rules, "other").collect()}
    assert got == {1: "small", 2: "other", 3: "big"}
