"""Reports per station, job and employee file against plain Python over the same rows."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparkload.plans import air_quality, employees, run_history
from sparkload.session import read_table

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def stations(spark, base):
    """The readings of each station by time."""
    found = defaultdict(dict)
    for r in air_quality.readings(spark, base).orderBy("time").collect():
        found[r.location_id][r.time] = r
    return found


def close(a, b):
    return a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-9))


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def test_filled_hours(spark, base, stations):
    expected = {}
    for station, rows in stations.items():
        time = min(rows)
        assert time.minute == 0
        while time <= max(rows):
            back = [n for n in range(4) if (r := rows.get(time - n * HOUR)) and r.pm2_5 is not None]
            expected[station, time] = (rows[time - back[0] * HOUR].pm2_5, back[0] > 0) if back else (None, False)
            time += HOUR
    got = air_quality.aq_forward_fill(spark, base).collect()
    assert len(got) == len(expected)
    assert {(r.location_id, r.time): (r.pm2_5_filled, r.filled) for r in got} == expected


def test_ozone_maxima(spark, base, stations):
    means = defaultdict(dict)
    for station, rows in stations.items():
        for time in rows:
            last = [r.ozone for n in range(8) if (r := rows.get(time - n * HOUR)) and r.ozone is not None]
            if len(last) >= 6:
                means[station, time.date()][time] = mean(last)
    got = air_quality.aq_ozone_8h_max(spark, base).collect()
    assert len(got) == len(means)
    for r in got:
        day = means[r.location_id, r.day]
        best = max(day.values())
        assert close(r.max_8h_ozone, best)
        assert r.hour_of_max == min(t for t, v in day.items() if close(v, best))


def test_weeks_and_exceedances(spark, base, stations):
    weeks, days = defaultdict(list), defaultdict(list)
    for station, rows in stations.items():
        for time, r in rows.items():
            weeks[station, time.date() - dt.timedelta(days=time.isoweekday() % 7)].append(r)
            days[station, time.date()].append((r.pm2_5 is not None and r.pm2_5 > 35, r.pm10 is not None and r.pm10 > 150))
    got = air_quality.aq_weekly_means(spark, base).collect()
    assert len(got) == len(weeks)
    for r in got:
        rows = weeks[r.location_id, r.week_start]
        assert r.n_hours == len(rows) and r.week_end == r.week_start + dt.timedelta(days=7)
        assert all(close(r[f"mean_{m}"], mean(x[m] for x in rows)) for m in ("pm2_5", "pm10", "us_aqi"))
    over = air_quality.aq_exceedance_hours(spark, base).collect()
    assert {(r.location_id, r.day): tuple(r)[2:] for r in over} == {
        k: (len(v), sum(a for a, _ in v), sum(b for _, b in v), sum(a or b for a, b in v)) for k, v in days.items()
    }


def test_streaks_and_flaky_tasks(spark, base):
    instances = defaultdict(dict)
    for r in run_history.attempts(spark, base).collect():
        instances[r.dag_id, r.run_id, r.task_id, r.map_index][r.attempt] = r.status
    failed, flaky = defaultdict(bool), defaultdict(list)
    for (dag, run, task, _), tries in instances.items():
        ok = tries[max(tries)] == "ok"
        failed[dag, run] |= not ok
        flaky[dag, task].append(ok and set(tries.values()) != {"ok"})
    jobs = defaultdict(list)
    for dag, run in failed:
        jobs[dag].append((dt.datetime.fromisoformat(run.split("__", 1)[1]), run))
    streaks = set()
    for dag, runs in jobs.items():
        streak = []
        for _, run in [*sorted(runs), (None, None)]:
            if run and failed[dag, run]:
                streak.append(run)
                continue
            if len(streak) > 1:
                streaks.add((dag, streak[0], streak[-1], len(streak)))
            streak = []
    assert {tuple(r) for r in run_history.failure_streaks(spark, base).collect()} == streaks
    assert {(r.dag_id, r.task_id): (r.n_instances, r.n_flaky) for r in run_history.flaky_tasks(spark, base).collect()} == {
        k: (len(v), sum(v)) for k, v in flaky.items() if any(v)
    }


def test_files_applied_one_after_another(spark, base):
    table = {r.serial_number: tuple(r[c] for c in employees.UPDATED) for r in read_table(spark, base, "employees").collect()}
    files = read_table(spark, base, "employee_files")
    records = defaultdict(list)
    for r in employees.accepted_records(files).withColumn("at", F.unix_micros("landed_at")).collect():
        records[r["at"], r.file_id].append(r)
    expected = {r.file_id: (False, None, 0, 0, 0) for r in files.select("file_id").collect()}
    for at, file_id in sorted(records):
        counts = [0, 0, 0]
        for r in records[at, file_id]:
            new = tuple(r[c] for c in employees.UPDATED)
            counts[0 if r.serial_number not in table else 1 if table[r.serial_number] != new else 2] += 1
            table[r.serial_number] = new
        expected[file_id] = (True, sum(counts), *counts)
    got = employees.employee_file_outcomes(spark, base).collect()
    empty = {r.file_id for r in got if r.accepted and r.n_records == 0}
    assert {r.file_id: tuple(r)[2:] for r in got if r.file_id not in empty} == {k: v for k, v in expected.items() if k not in empty}
