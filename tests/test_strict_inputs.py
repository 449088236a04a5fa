"""Texts that are almost valid. All of them are made up for the tests."""

import datetime as dt
from decimal import Context

import pytest
from pyspark.sql import functions as F

from sparkload.functions import jsontext
from sparkload.operators import graph, tasklogs
from sparkload.operators.csvtext import INT_PATTERN, split_records
from sparkload.streaming import jobs


EXACT = Context(prec=80)


@pytest.mark.parametrize("text, good", [
    ('{"a":1}', True), (' {"a":1}\r\n', True), ("{}", True), ('{"a":1}] junk', False), ('{"a":1},{"b":2}', False),
    ('{"a":1},{"b":0}] x', False), ('{"a":1', False), ("[1]", False), ("", False), ("null", False),
])
def test_only_one_whole_object_passes(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(jsontext.is_json_object(F.col("t")))
    assert row.first()[0] is good


def test_log_lines_are_single_objects(spark):
    line = '{"timestamp":"2025-09-01T00:00:00Z","level":"info","event":"x","logger":"l"}'
    lines = [line, line + "\r", line + "\t", line + line, line + " {}", line[:-3], "[1]"]
    logs = spark.createDataFrame([("p", n, text) for n, text in enumerate(lines)], "file_path string, line_no int, line string")
    found = {r.line_no: r.reason for r in tasklogs.parse_lines(logs).collect()}
    assert found == {n: None if n < 3 else tasklogs.NOT_JSON for n in range(7)}


def test_csv_keeps_a_lone_carriage_return(spark):
    rows = spark.createDataFrame([("h1,h2\r\n1,a\rb\r\n2,c\n", "12\n")], "text string, number string")
    records, covered = split_records(F.col("text"))
    row = rows.select(records.alias("r"), covered.alias("c"), F.col("number").rlike(INT_PATTERN).alias("i")).first()
    assert (row.r, row.c, row.i) == ([["1", "a\rb"], ["2", "c"]], True, False)


def test_reachability_of_a_chain_is_complete(spark):
    edges = spark.createDataFrame([("g", n, n + 1) for n in range(8)], "graph string, u int, v int")
    assert graph.reachability(edges).count() == 36


def test_history_keeps_a_missing_company(spark, tmp_path):
    spark.createDataFrame(
        [(1, None, "a", None, 1)],
        "serial_number long, company_name string, employee_markme string, description string, leave_days int",
    ).write.parquet(f"{tmp_path}/employees.parquet")
    body = "Serial Number,Company Name,Employee Markme,Description,Leave\n1,New Co,b,,2\n7,Own Co,c,,3\n"
    now = dt.datetime(2025, 9, 1)
    spark.createDataFrame(
        [(5, "u", now, now, 200, body)],
        "file_id long, url string, fetched_at timestamp, landed_at timestamp, status int, body string",
    ).write.parquet(f"{tmp_path}/employee_files.parquet")
    rows = jobs.employee_history(spark, str(tmp_path)).collect()
    found = {(r.serial_number, r.source_file_id): (r.company_name, r.is_current) for r in rows}
    assert found == {(1, None): (None, False), (1, 5): (None, True), (7, 5): ("Own Co", True)}
