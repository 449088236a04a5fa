"""Run-history, proximity and amount reports against plain Python on the stored tables."""

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sparkload.functions.geo import EARTH_RADIUS_KM
from sparkload.plans import air_quality, models, run_history

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def attempts(spark, sf001):
    return run_history.attempts(spark, sf001).collect()


@pytest.fixture(scope="module")
def upstream(sf001):
    found = defaultdict(set)
    for t in pq.read_table(f"{sf001}/dag_tasks.parquet").to_pylist():
        found[t["dag_id"], t["task_id"]] |= {u for u in t["upstream"] or []}
    return found


def test_peaks_of_running_attempts(spark, sf001, attempts):
    by_hour = defaultdict(list)
    for a in attempts:
        hour = a.start_ts.replace(minute=0, second=0, microsecond=0)
        while hour <= a.end_ts:
            by_hour[hour].append((max(a.start_ts, hour), a.end_ts))
            hour += HOUR
    exp = {}
    for hour, spans in by_hour.items():
        counts = {t: sum(s <= t <= e for s, e in spans) for t in {s for s, _ in spans}}
        peak = max(counts.values())
        exp[hour] = (peak, min(t for t, n in counts.items() if n == peak))
    got = {r.hour_start: (r.peak, r.at_ts) for r in run_history.concurrent_attempts_peak(spark, sf001).collect()}
    assert max(p for p, _ in exp.values()) > 2 and got == exp


def test_tasks_blocked_by_a_failure(spark, sf001, attempts, upstream):
    below = defaultdict(set)
    for (dag, task), ups in upstream.items():
        for u in ups:
            below[dag, u].add(task)
    last = {}
    for a in attempts:
        key = (a.dag_id, a.run_id, a.task_id, a.map_index)
        last[key] = max(last.get(key, (0, "")), (a.attempt, a.status))
    failed = {key[:3] for key, (_, status) in last.items() if status != "ok"}
    paths = pq.read_table(f"{sf001}/task_logs.parquet", columns=["file_path"]).column(0).unique().to_pylist()
    logged = {tuple(part.split("=", 1)[1] for part in p.split("/")[:3]) for p in paths}
    exp = {}
    for dag, run, task in failed:
        depth, level, seen = 0, {task}, set()
        while level:
            depth, level = depth + 1, {t for u in level for t in below[dag, u]} - seen
            seen |= level
            exp |= {(dag, run, task, t): depth for t in level if (dag, run, t) not in logged}
    got = {tuple(r)[:4]: r.depth for r in run_history.downstream_impact(spark, sf001).collect()}
    assert exp and got == exp


def test_heaviest_chain_of_each_run(spark, sf001, attempts, upstream):
    spans = defaultdict(dict)
    for a in attempts:
        low, high = spans[a.dag_id, a.run_id].get(a.task_id, (a.start_ts, a.end_ts))
        spans[a.dag_id, a.run_id][a.task_id] = min(low, a.start_ts), max(high, a.end_ts)
    exp = {}
    for (dag, run), tasks in spans.items():
        best = {}

        def heaviest(task):
            if task not in best:
                own = (tasks[task][1] - tasks[task][0]) // dt.timedelta(microseconds=1)
                chains = [heaviest(u) for u in upstream[dag, task] if u in tasks]
                best[task] = min([(-own, [task])] + [(total - own, path + [task]) for total, path in chains])
            return best[task]

        total, path = min(heaviest(t) for t in tasks)
        exp[dag, run] = (-total / 1_000_000, path)
    got = {(r.dag_id, r.run_id): (r.critical_seconds, r.path) for r in run_history.dag_critical_path(spark, sf001).collect()}
    assert max(len(path) for _, path in exp.values()) > 2 and got == exp


def test_median_durations(spark, sf001, attempts):
    spans = defaultdict(list)
    for a in attempts:
        spans[a.dag_id, a.task_id].append(a.duration_s)
    for r in run_history.task_duration_percentiles(spark, sf001).collect():
        own = sorted(spans.pop((r.dag_id, r.task_id)))
        assert (r.n, r.p50_s, r.p95_s) == (len(own), own[math.ceil(len(own) / 2) - 1], own[math.ceil(len(own) * 0.95) - 1])
    assert not spans


def test_later_attempts_get_a_failure_probability(spark, sf001, attempts):
    scored = models.attempt_failure_model(spark, sf001).collect()
    starts = {(a.dag_id, a.run_id, a.task_id, a.map_index, a.attempt): a.start_ts for a in attempts}
    told = {tuple(r)[:5] for r in scored}
    assert min(starts[k] for k in told) >= max(t for k, t in starts.items() if k not in told) - dt.timedelta(seconds=1)
    bad = [r.p_fail for r in scored if r.status != "ok"]
    good = [r.p_fail for r in scored if r.status == "ok"]
    # The chance that a failed attempt has a higher probability than one that went well.
    above = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    assert all(0 <= r.p_fail <= 1 for r in scored) and above > 0.5


def test_forecast_uses_no_reading_of_the_last_day(spark):
    start = dt.datetime(2025, 9, 1)
    rows = [(1, start + i * HOUR, float(i)) for i in range(72)]
    readings = spark.createDataFrame(rows, "location_id long, time timestamp_ntz, pm2_5 double")
    target = readings.where("pm2_5 = 60").select("location_id", "time", "pm2_5")
    r = models.pm25_features(readings, target).head()
    assert (r.pm2_5, r.lag24, r.mean24, r.station_mean) == (60.0, 36.0, sum(range(13, 37)) / 24, 18.0)


def test_groups_of_near_stations(spark, tmp_path):
    # Copies at one spot, a chain of near spots, a lone station and a missing latitude.
    spots = [(9, 10.0, 10.0), (4, 10.0, 10.0), (7, 10.0, 10.0), (5, 10.008, 10.0), (3, 10.016, 10.0), (1, 20.0, 10.0),
             (2, None, 10.0), (12, 30.0, 0.0), (11, 30.0, -0.0)]
    spark.createDataFrame(spots, "location_id long, latitude double, longitude double").write.parquet(
        f"{tmp_path}/aq_locations.parquet"
    )
    got = {tuple(r) for r in air_quality.duplicate_location_groups(spark, str(tmp_path)).collect()}
    assert EARTH_RADIUS_KM * math.radians(0.008) < 1 < EARTH_RADIUS_KM * math.radians(0.016)
    assert got == {(i, 3, 5) for i in (9, 4, 7, 5, 3)} | {(12, 11, 2), (11, 11, 2)}
