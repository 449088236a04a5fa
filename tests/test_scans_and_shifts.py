"""Table functions over partitions in order, and attempts per on-call shift."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkload.functions import pyudfs
from sparkload.operators import batches
from sparkload.plans import air_quality, run_history


def alarms_by_hand(values, on, off):
    """(start, end, count, peak) of one station's alarms."""
    found, held = [], []
    for time, value in values:
        if value is None:
            continue
        if held and value < off:
            found.append((held[0][0], time, len(held), max(v for _, v in held)))
            held = []
        elif held or value >= on:
            held.append((time, value))
    if held:
        found.append((held[0][0], None, len(held), max(v for _, v in held)))
    return found


def test_alarms_from_sql_and_from_a_dataframe(spark):
    levels = {1: [40.0, 30.0, None, 20.0, 34.9, 35.0], 2: [10.0], 3: [None], None: [50.0, 60.0]}
    rows = [(k, dt.datetime(2025, 1, 1, h), v) for k, vs in levels.items() for h, v in enumerate(vs)]
    values = spark.createDataFrame(rows[::-1], "location_id bigint, time timestamp_ntz, value double")
    got = air_quality.alarms(values, 35.0, 25.0).collect()
    hour = lambda h: dt.datetime(2025, 1, 1, h)
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, hour(0), hour(3), 2, 40.0), (1, hour(5), None, 1, 35.0), (None, hour(0), None, 2, 60.0)], key=str
    )
    spark.udtf.register("alarms_of", batches.scan_function(*pyudfs.alarm_steps(35.0, 25.0), air_quality.ALARM))
    values.createOrReplaceTempView("alarm_values")
    sql = spark.sql("SELECT * FROM alarms_of(TABLE(alarm_values) PARTITION BY location_id ORDER BY time)")
    assert sorted(sql.collect(), key=str) == sorted(got, key=str)
    with pytest.raises(ValueError):
        air_quality.alarms(values, 25.0, 35.0)


def test_station_alarms_equal_a_walk_over_the_readings(spark, sf001):
    series = {}
    for r in air_quality.readings(spark, sf001).select("location_id", "time", "pm2_5").orderBy("time").collect():
        series.setdefault(r.location_id, []).append((r.time, r.pm2_5))
    expected = [(k, *a) for k, values in series.items() for a in alarms_by_hand(values, 35.0, 25.0)]
    got = [tuple(r) for r in air_quality.aq_pm25_alarms(spark, sf001).collect()]
    assert expected and Counter(got) == Counter(expected)


def test_attempts_per_shift(spark, sf001):
    ends = run_history.attempts(spark, sf001).select("dag_id", "status", F.unix_micros("end_ts").alias("t")).collect()
    expected = {}
    for r in ends:
        at = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.t)
        start = at.replace(minute=0, second=0, microsecond=0)
        while start.hour not in (6, 14, 22) or start.isoweekday() > 5:
            start -= dt.timedelta(hours=1)
        expected.setdefault(start, []).append(r)
    got = run_history.failures_per_shift(spark, sf001).withColumn("s", F.unix_seconds("shift_start")).collect()
    assert {dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.s): (r.n_attempts, r.n_failed, r.n_failed_jobs) for r in got} == {
        start: (len(rs), sum(r.status != "ok" for r in rs), len({r.dag_id for r in rs if r.status != "ok"}))
        for start, rs in expected.items()
    }
