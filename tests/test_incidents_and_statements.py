"""Incidents, recovery plans, monthly statements and refreshed snapshots, against plain loops."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from sparkload.operators import tasklogs as tl
from sparkload.operators.graph import cyclic_graphs
from sparkload.plans import air_quality, run_history
from sparkload.session import fresh_dir


def expected_incidents(attempts, gap):
    groups = []
    for a in sorted((a for a in attempts if a.status in ("failed", "killed")), key=lambda a: a.start_ts):
        if not groups or a.start_ts > max(b.end_ts for b in groups[-1]) + gap:
            groups.append([])
        groups[-1].append(a)
    for group in groups:
        causes = Counter(a.exc_type for a in group if a.exc_type is not None)
        yield (
            min(a.start_ts for a in group), max(a.end_ts for a in group), len(group),
            len({(a.dag_id, a.run_id) for a in group}), len({a.dag_id for a in group}),
            min(causes, key=lambda c: (-causes[c], c), default=None),
        )


@pytest.mark.parametrize("minutes", [0, 10, 600])
def test_incidents_against_a_loop(spark, sf001, minutes):
    gap = dt.timedelta(minutes=minutes)
    attempts = run_history.attempts(spark, sf001).collect()
    found = run_history.failure_incidents(spark, sf001, gap).collect()
    expected = [*expected_incidents(attempts, gap)]
    assert sorted(tuple(r) for r in found) == sorted(expected, key=lambda r: r[0]) and len(expected) > 1


def test_long_attempts_join_later_ones(spark):
    # Attempts made up for the test: minutes of start and end.
    spans = [(0, 100), (3, 4), (109, 110), (120, 120), (131, 131), (400, 401)]
    start = dt.datetime(1969, 12, 31, 23, 0)
    rows = [("j", f"r{n}", None, "failed", *(start + dt.timedelta(minutes=m) for m in span)) for n, span in enumerate(spans)]
    table = spark.createDataFrame(rows, "dag_id string, run_id string, exc_type string, status string, start_ts timestamp, end_ts timestamp")
    assert sorted(r.n_attempts for r in run_history.incidents(table, dt.timedelta(minutes=10)).collect()) == [1, 1, 4]
    assert run_history.incidents(table.where("false"), dt.timedelta(minutes=10)).count() == 0


def test_recovery_plan_against_a_search(spark, sf001):
    following, upstream = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/dag_tasks.parquet").collect():
        for u in r.upstream or []:
            following[r.dag_id, u].add(r.task_id)
            upstream[r.dag_id, r.task_id].add(u)
    failed = defaultdict(set)
    for r in tl.instances(run_history.attempts(spark, sf001)).where("final_status <> 'ok'").collect():
        failed[r.dag_id, r.run_id].add(r.task_id)
    expected = set()
    for (dag, run), tasks in failed.items():
        plan, todo = set(tasks), [*tasks]
        while todo:
            new = following[dag, todo.pop()] - plan
            plan |= new
            todo += new

        def wave(task):
            return 1 + max((wave(u) for u in upstream[dag, task] & plan), default=0)

        expected |= {(dag, run, t, "failed" if t in tasks else "downstream", wave(t)) for t in plan}
    found = [tuple(r) for r in run_history.run_recovery_plan(spark, sf001).collect()]
    assert {*found} == expected and len(found) == len(expected) > 0


def test_cyclic_graphs(spark):
    edges = [("line", "a", "b"), ("line", "b", "c"), ("line", "a", "c"), ("ring", "a", "b"), ("ring", "b", "a"),
             ("ring", "b", "c"), ("self", "x", "x"), ("late", "a", "b"), ("late", "b", "c"), ("late", "c", "b")]
    found = {r.graph for r in cyclic_graphs(spark.createDataFrame(edges, "graph string, u string, v string")).collect()}
    assert found == {"ring", "self", "late"}


def test_only_changed_snapshots_are_written(spark, sf001):
    folder = fresh_dir(spark, "refresh-test")
    replies = spark.read.parquet(f"{sf001}/aq_responses.parquet")
    days = sorted(r.ds for r in air_quality.snapshot_rows(replies).select("ds").distinct().collect())[:4]
    few = replies.where(replies.ds.isin(days))
    early = few.where(few.ds != days[3]).where((few.ds != days[1]) | (few.location_id % 2 == 0))

    def files():
        found = spark.read.option("recursiveFileLookup", True).parquet(folder).select("_metadata.file_path").distinct()
        return {r.file_path for r in found.collect()}

    assert {r.action for r in air_quality.refresh_snapshots(spark, early, folder).collect()} == {"new"}
    before = files()
    report = {r.ds: r for r in air_quality.refresh_snapshots(spark, few, folder).collect()}
    assert [report[d].action for d in days] == ["kept", "rewritten", "kept", "new"]
    for day in days:
        name = f"air_quality_{day:%Y%m%d}.parquet"
        own = {f for f in before if f"/{name}/" in f}
        assert report[day].location == name and (own <= files()) == (report[day].action != "rewritten" or not own)
        stored = spark.read.parquet(f"{folder}/{name}")
        want = air_quality.snapshot_rows(few).where(f"ds = '{day}'").select(stored.columns)
        assert stored.exceptAll(want).isEmpty() and stored.count() == want.count() == report[day].n_rows
    again = air_quality.refresh_snapshots(spark, few, folder).collect()
    assert {r.action for r in again} == {"kept"}
