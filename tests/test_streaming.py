"""Streaming jobs: equal to the batch reports whatever the batch split, and a
stop and restart neither loses nor repeats input."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from sparkload.plans import employees as emp
from sparkload.session import fresh_dir
from sparkload.streaming import jobs
from sparkload.streaming.changes import LostCheckpoint, newest, read_changes, run_stream


def _split(table_path, folder, parts, sort_by=None):
    """Write the table as ``parts`` files into ``folder`` and return their paths
    in arrival order."""
    t = pq.read_table(table_path)
    if sort_by:
        t = t.sort_by([(c, "ascending") for c in sort_by])
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append(os.path.join(folder, f"part-{i:03d}.parquet"))
        pq.write_table(chunk, _hidden(paths[-1]))
    return paths


def _hidden(path):
    """Where a file waits; streams skip names that begin with a dot."""
    return os.path.join(os.path.dirname(path), "." + os.path.basename(path))


def _arrive(paths):
    for p in paths:
        os.rename(_hidden(p), p)


def test_employee_stream_restart(spark, sf001):
    work = fresh_dir(spark, "employee-stream-test")
    src = f"{work}/src"
    paths = _split(f"{sf001}/employee_files.parquet", src, 3, sort_by=["landed_at", "file_id"])
    schema = spark.read.parquet(f"{sf001}/employee_files.parquet").schema
    employees = spark.read.parquet(f"{sf001}/employees.parquet")
    # The last exports arrive first.
    for group in (paths[2:], paths[:2]):
        _arrive(group)
        stream = jobs.table_stream(spark, src, schema, max_files_per_trigger=1)
        jobs.run_employee_upsert(stream, f"{work}/upsert")
    got = {r.serial_number: tuple(r)[1:] for r in jobs.employees_so_far(employees, f"{work}/upsert").collect()}
    exp = {r.serial_number: tuple(r)[1:] for r in emp.employee_load(spark, sf001).collect()}
    assert got == exp


def _numbers(spark, folder, values):
    """Let a file of made-up rows (k, v) arrive and consume it."""
    schema = "k int, v string"
    os.makedirs(f"{folder}/src", exist_ok=True)
    path = f"{folder}/src/part-{len(os.listdir(f'{folder}/src')):03d}.parquet"
    spark.createDataFrame(values, schema).toPandas().astype({"k": "int32"}).to_parquet(path)
    run_stream(jobs.table_stream(spark, f"{folder}/src", schema), f"{folder}/kept", mode="append")


def test_unfinished_batches_are_not_seen_and_run_again(spark):
    work = fresh_dir(spark, "changes-test")
    assert read_changes(spark, f"{work}/kept") is None
    _numbers(spark, work, [(1, "a"), (2, "b")])
    # What a run left behind that stopped while it wrote its second batch.
    spark.createDataFrame([(1, "half")], "k int, v string").write.parquet(f"{work}/kept/changes/batch_id=1")
    assert sorted(map(tuple, newest(read_changes(spark, f"{work}/kept"), ["k"]).collect())) == [(1, "a"), (2, "b")]
    _numbers(spark, work, [(2, "c"), (3, None)])
    assert sorted(map(tuple, newest(read_changes(spark, f"{work}/kept"), ["k"]).collect())) == [(1, "a"), (2, "c"), (3, None)]


def test_changes_without_their_checkpoint_are_refused(spark):
    work = fresh_dir(spark, "lost-checkpoint-test")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(f"{work}/kept/changes/batch_id=0")
    with pytest.raises(LostCheckpoint):
        _numbers(spark, work, [(1, "b")])


def _first_versions(base):
    """The stored employees as the first version of each serial."""
    versions = {}
    for r in pq.read_table(f"{base}/employees.parquet").to_pylist():
        versions[r["serial_number"]] = [
            (None, None, r["company_name"], r["employee_markme"], r["description"], r["leave_days"])
        ]
    return versions


@pytest.mark.parametrize("arrival", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_history_is_the_same_in_any_order_of_arrival(spark, sf001, arrival):
    work = fresh_dir(spark, "history-test")
    paths = _split(f"{sf001}/employee_files.parquet", f"{work}/src", 4, sort_by=["landed_at", "file_id"])
    schema = spark.read.parquet(f"{sf001}/employee_files.parquet").schema
    employees = spark.read.parquet(f"{sf001}/employees.parquet")
    for n in arrival:
        _arrive([paths[n]])
        jobs.run_employee_history(employees, jobs.table_stream(spark, f"{work}/src", schema), f"{work}/history")
    if arrival[0] == 0:
        # In landing order no batch stores a record again.
        stored = read_changes(spark, f"{work}/history").where("source_file_id is not null")
        assert stored.groupBy(*emp.RECORD).count().where("count > 1").isEmpty()
        # A repeated export changes nothing.
        shutil.copy(paths[1], f"{work}/src/again.parquet")
        jobs.run_employee_history(employees, jobs.table_stream(spark, f"{work}/src", schema), f"{work}/history")

    exp = _first_versions(sf001)
    accepted = emp.accepted_records(spark.read.parquet(f"{sf001}/employee_files.parquet")).collect()
    for r in sorted(accepted, key=lambda r: (r.landed_at, r.file_id)):
        own = exp.setdefault(r.serial_number, [])
        values = (r.employee_markme, r.description, r.leave_days)
        if not own or own[-1][3:] != values:
            own.append((r.file_id, r.landed_at, own[0][2] if own else r.company_name, *values))
    want = {
        (serial, v[0], v[1], after[1] if after else None, *v[2:], after is None)
        for serial, own in exp.items()
        for v, after in zip(own, [*own[1:], None])
    }
    found = [tuple(r) for r in jobs.history_so_far(employees, f"{work}/history").collect()]
    assert {*found} == want and len(found) == len(want)
