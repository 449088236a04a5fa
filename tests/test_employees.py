"""Employee exports: CSV parsing, verdicts and the keyed load."""

import csv
import datetime
import io
import re

import pyarrow.parquet as pq
import pytest

from sparkload.plans import employees as emp

HEADER = "Serial Number,Company Name,Employee Markme,Description,Leave\n"
F4 = HEADER + '1,"Acme, Inc.",A,"said ""hi""",0\n2,Birch,"",,\n3,Café,C,"two\nlines",5'
FILE_SCHEMA = "file_id bigint, url string, fetched_at timestamp, landed_at timestamp, status int, body string"


def _files(spark, bodies, status=200):
    t0 = datetime.datetime(2025, 9, 1)
    rows = [(i, f"u{i}", t0, t0 + datetime.timedelta(hours=i), status, b) for i, b in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_csv_dialect(spark):
    recs = emp.parsed_records(_files(spark, [F4])).orderBy("record_no").collect()
    assert [(r.serial_number, r.company_name, r.employee_markme, r.description, r.leave_days) for r in recs] == [
        (1, "Acme, Inc.", "A", 'said "hi"', 0),
        (2, "Birch", "", None, None),
        (3, "Café", "C", "two\nlines", 5),
    ]


def test_crlf_and_final_newline(spark):
    body = HEADER.replace("\n", "\r\n") + "1,A,B,C,1\r\n2,A,B,C,\r\n"
    recs = emp.parsed_records(_files(spark, [body])).orderBy("record_no").collect()
    assert [(r.serial_number, r.leave_days) for r in recs] == [(1, 1), (2, None)]


@pytest.mark.parametrize(
    "body,reason,record",
    [
        (HEADER + "1,A,B,C,1\n2,A,B,C\n", "field_count", 2),
        (HEADER + "1,A,B,C,1,extra\n", "field_count", 1),
        (HEADER + "x1,A,B,C,1\n", "bad_serial", 1),
        (HEADER + "1,A,B,C,4.5\n", "bad_leave", 1),
        (HEADER + "1,A,B,C,1e2\n", "bad_leave", 1),
        (HEADER + ",A,B,C,1\n", "null_key", 1),
        (HEADER + "1,A,B,C,1\n2,A,B,C,1\n1,A,B,C,1\n", "repeated_key", 3),
        (HEADER, None, None),
    ],
)
def test_file_verdicts(spark, body, reason, record):
    v = emp.file_verdicts(_files(spark, [body])).first()
    assert (v.reason, v.bad_record) == (reason, record)


def test_status_and_missing_body(spark):
    rows = emp.file_verdicts(_files(spark, [F4, None], status=503)).orderBy("file_id").collect()
    assert [(r.reason, r.bad_record) for r in rows] == [("bad_status", None), ("bad_status", None)]


def test_partial_upsert_semantics(spark):
    # Target and source rows from the keyed-load fixture; company names are kept.
    base = spark.createDataFrame(
        [(1, "Acme", "A", "kept", 1), (2, "Birch", "B", "old", 2), (3, None, "C", "old", 3)], emp.SCHEMA
    )
    body = HEADER + "2,Birch Renamed,B2,,20\n3,Cedar,C2,new,30\n4,Dune,D,fresh,0\n"
    out = {r.serial_number: tuple(r)[1:] for r in emp.apply_files(base, emp.accepted_records(_files(spark, [body]))).collect()}
    assert out == {
        1: ("Acme", "A", "kept", 1),
        2: ("Birch", "B2", None, 20),
        3: (None, "C2", "new", 30),
        4: ("Dune", "D", "fresh", 0),
    }


def test_rejected_file_changes_nothing(spark):
    base = spark.createDataFrame([(1, "Acme", "A", "kept", 1)], emp.SCHEMA)
    body = HEADER + "1,X,Y,Z,5\n1,X,Y,Z,5\n"
    out = emp.apply_files(base, emp.accepted_records(_files(spark, [body]))).collect()
    assert [tuple(r) for r in out] == [(1, "Acme", "A", "kept", 1)]


def _sequential_load(base):
    files = pq.read_table(f"{base}/employee_files.parquet").to_pylist()
    state = {r["serial_number"]: (r["company_name"], r["employee_markme"], r["description"], r["leave_days"])
             for r in pq.read_table(f"{base}/employees.parquet").to_pylist()}
    integer = re.compile(r"-?[0-9]+")
    for f in sorted(files, key=lambda f: (f["landed_at"], f["file_id"])):
        if not (200 <= f["status"] <= 299) or f["body"] is None:
            continue
        body = f["body"]
        rest = body[body.find("\n") + 1:] if "\n" in body else ""
        recs = list(csv.reader(io.StringIO(rest, newline=""), quoting=csv.QUOTE_NOTNULL)) if rest else []
        ok = all(len(r) == 5 for r in recs)
        ok = ok and all(r[0] not in (None, "") and integer.fullmatch(r[0]) for r in recs)
        ok = ok and all(r[4] in (None, "") or (integer.fullmatch(r[4]) and -2**31 <= int(r[4]) < 2**31) for r in recs)
        ok = ok and len({int(r[0]) for r in recs}) == len(recs)
        if not ok:
            continue
        for r in recs:
            s, leave = int(r[0]), None if r[4] in (None, "") else int(r[4])
            state[s] = (state[s][0] if s in state else r[1], r[2], r[3], leave)
    return state


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_equals_sequential_application(spark, which, request):
    base = request.getfixturevalue(which)
    got = {r.serial_number: tuple(r)[1:] for r in emp.employee_load(spark, base).collect()}
    assert got == _sequential_load(base)


def test_landing_round_trip(spark, sf001):
    from sparkload.session import fresh_dir
    from sparkload.sources import files as io_

    files = spark.read.parquet(f"{sf001}/employee_files.parquet").where("body IS NOT NULL")
    out = fresh_dir(spark, "landing-test")
    io_.land_bodies(files, out, key="file_id")
    io_.land_bodies(files.limit(3), out, key="file_id")
    back = {r.file_id: r.body for r in io_.read_landed(spark, out, key="file_id").collect()}
    assert back == {r.file_id: r.body for r in files.collect()}
