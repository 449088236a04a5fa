"""Upserts into hash partitions: equal to the full merge, and only touched files change."""

import os

import pytest
from pyspark.sql import functions as F

from sparkload.plans import employees
from sparkload.session import read_table
from sparkload.sources import keyed

PARTS = 8


def newest(rows, changes):
    return changes.unionByName(rows.join(changes, "k", "left_anti"))


def files_of(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    keyed.create_keyed(spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v")), path, "k", PARTS)
    return path


def values(spark, path):
    return {r.k: r.v for r in keyed.read_keyed(spark, path, PARTS).collect()}


def test_few_keys_leave_other_partitions_alone(spark, table, tmp_path):
    before = files_of(table)
    changes = spark.createDataFrame([(5, "new"), (5000, "added"), (None, "no key")], "k bigint, v string")
    keyed.upsert_keyed(changes, table, "k", PARTS, newest, str(tmp_path / "merged"))
    assert values(spark, table) == {k: "old" for k in range(1000)} | {5: "new", 5000: "added", None: "no key"}
    kept = before & files_of(table)
    assert PARTS - 3 <= len(kept) < PARTS
    keyed.upsert_keyed(changes.limit(0), table, "k", PARTS, newest, str(tmp_path / "none"))
    assert kept <= files_of(table)


def test_a_stopped_exchange_is_finished(spark, table, tmp_path, monkeypatch):
    changes = spark.createDataFrame([(k, "new") for k in range(50)], "k bigint, v string")
    merged = str(tmp_path / "merged")
    write = keyed._write

    def stop_at_exchange(rows, path, parts, **options):
        if options:
            raise RuntimeError("stopped")
        write(rows, path, parts)

    monkeypatch.setattr(keyed, "_write", stop_at_exchange)
    with pytest.raises(RuntimeError):
        keyed.upsert_keyed(changes, table, "k", PARTS, newest, merged)
    assert set(values(spark, table).values()) == {"old"}
    monkeypatch.undo()
    keyed.upsert_keyed(changes, table, "k", PARTS, newest, merged)
    assert values(spark, table) == {k: "new" if k < 50 else "old" for k in range(1000)}


def test_another_number_of_partitions_is_refused(spark, table):
    with pytest.raises(ValueError):
        keyed.read_keyed(spark, table, PARTS + 1)


def test_employees_equal_the_full_merge(spark, sf001):
    files = read_table(spark, sf001, "employee_files")
    full = employees.apply_files(read_table(spark, sf001, "employees"), employees.accepted_records(files))
    got = employees.employee_keyed_upsert(spark, sf001, parts=4).select(*full.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, full.collect()))
