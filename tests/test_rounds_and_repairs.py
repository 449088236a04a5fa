"""Retries, repeated records, fixed periods and exact numbers, on made-up rows."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from sparkload.operators import periods
from sparkload.plans import air_quality, employees
from sparkload.sources import http


def test_failed_requests_are_sent_again_and_answers_kept(spark, tmp_path):
    needed = {1: 1, 2: 3, 3: 9, 4: 1}  # the attempt that succeeds
    requests = spark.createDataFrame([(k, v) for k, v in needed.items()], "id long, needed int")
    sent = []

    def send(pending, attempt):
        sent.append((attempt, sorted(r.id for r in pending.collect())))
        if len(sent) == stop:
            raise RuntimeError("stopped")
        return pending.withColumn("body", F.when(F.col("needed") <= attempt, F.concat(F.lit("x"), F.lit(attempt))))

    def run():
        answers = http.fetch_in_rounds(requests, send, F.col("body").isNotNull(), ["id"], str(tmp_path), retries=3, wait=0)
        return {r.id: (r.n_attempts, r.ok, r.body) for r in answers.collect()}

    stop = 3
    with pytest.raises(RuntimeError):
        run()
    stop = 0
    expected = {1: (1, True, "x1"), 2: (3, True, "x3"), 3: (4, False, None), 4: (1, True, "x1")}
    assert run() == expected
    assert sent == [(1, [1, 2, 3, 4]), (2, [2, 3]), (3, [2, 3]), (3, [2, 3]), (4, [3])]
    assert run() == expected and len(sent) == 5


def test_repeated_records_count_once(spark):
    head = "Serial Number,Company Name,Employee Markme,Description,Leave\n"
    bodies = {
        1: "1,a,b,c,1\n2,a,b,,2\n1,a,b,c,1\n",  # repeated
        2: '3,a,b,,1\n3,a,b,"",1\n',  # NULL and the empty text differ
        3: ",a,b,c,1\n,a,b,c,1\n",
        4: "5,a,b,c,1\n",
        5: "6,a,b,c,x\n6,a,b,c,x\n",
    }
    day = dt.datetime(2025, 9, 1)
    files = spark.createDataFrame(
        [(i, "u", day, day, 200, head + b) for i, b in bodies.items()],
        "file_id long, url string, fetched_at timestamp, landed_at timestamp, status int, body string",
    )
    found = {r.file_id: (r.reason, r.records) for r in employees.distinct_verdicts(files).collect()}
    assert {i: reason for i, (reason, _) in found.items()} == {
        1: None, 2: "repeated_key", 3: "null_key", 4: None, 5: "bad_leave"
    }
    assert [r.serial_number for r in found[1][1]] == [1, 2]
    strict = {r.file_id: r.reason for r in employees.file_verdicts(files).collect()}
    assert strict[1] == "repeated_key" and strict[4] is None


def test_interval_periods_equal_a_walk(spark):
    pick, length = random.Random(3), dt.timedelta(hours=36)
    starts = {"a": dt.date(2025, 9, 1), "b": dt.date(2025, 9, 20), "c": dt.date(2026, 1, 1)}
    rows = [(j, starts[j], dt.datetime(2025, 9, 1) + dt.timedelta(minutes=pick.randrange(90000))) for j in "abc" for _ in range(25)]
    rows += [("a", starts["a"], dt.datetime(2025, 9, 2, 12)), ("a", starts["a"], dt.datetime(2025, 8, 31, 23, 59))]
    expected = {}
    for job, start in starts.items():
        times, begin, walked = [t for j, _, t in rows if j == job], dt.datetime.combine(start, dt.time()), []
        while times and begin <= max(times):
            walked.append((begin, sum(begin <= t < begin + length for t in times)))
            begin += length
        while walked and not walked[0][1]:
            walked.pop(0)
        expected |= {(job, begin, begin + length): n for begin, n in walked}
    assert 0 in expected.values()
    frame = spark.createDataFrame(rows, "job string, start date, ts timestamp_ntz")
    frame = frame.withColumn("ts", F.col("ts").cast("timestamp"))
    found = periods.interval_periods(frame, "ts", "start", ["job"], length, n=F.lit(1))
    naive = found.select("job", F.col("period_start").cast("timestamp_ntz"), F.col("period_end").cast("timestamp_ntz"), "n")
    assert {tuple(r)[:3]: r.n for r in naive.collect()} == expected


def test_small_coordinates_keep_all_digits(spark):
    pick = random.Random(5)
    values = [pick.choice([1, -1]) * pick.random() * 10.0 ** -pick.randrange(12) for _ in range(500)]
    values += [0.0, 12.0, -0.5, 1e-4, 1.5e-300, 4.123456789012345e-4, 100.0, 2e-5]
    frame = spark.createDataFrame([(v,) for v in values], "v double").select("v", air_quality.plain_decimal(F.col("v")))
    for value, text in frame.collect():
        assert re.fullmatch(r"-?[0-9]+\.[0-9]+", text) and float(text) == value
        assert text.endswith(".0") or not text.endswith("0")
