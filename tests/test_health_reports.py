"""Reports on the health of loads, against plain Python over the same rows."""

import csv
import io
import json
from collections import Counter, defaultdict

from sparkload.plans import air_quality, employees
from sparkload.plans.employees import accepted_records


def test_uptime_counts_every_scheduled_fetch(spark, sf001):
    errors = {r.request_id for r in air_quality.aq_payload_errors(spark, sf001).collect()}
    replies = {r.request_id for r in spark.read.parquet(f"{sf001}/aq_responses.parquet").where("status between 200 and 299").collect()}
    fetches = spark.read.parquet(f"{sf001}/aq_fetches.parquet").collect()
    scheduled = Counter((f.location_id, f.scheduled_at.date()) for f in fetches)
    usable = Counter((f.location_id, f.scheduled_at.date()) for f in fetches if f.request_id in replies - errors)
    rows = air_quality.aq_station_uptime(spark, sf001).collect()
    assert {(r.location_id, r.day): (r.n_scheduled, r.n_usable, r.uptime) for r in rows} == {
        k: (n, usable[k], usable[k] / n) for k, n in scheduled.items()
    }


def test_load_stats_follow_the_files_one_by_one(spark, sf001):
    files = spark.read.parquet(f"{sf001}/employee_files.parquet")
    accepted = {r.file_id for r in accepted_records(files).select("file_id").distinct().collect()}
    state = {
        r.serial_number: (r.employee_markme, r.description, r.leave_days)
        for r in spark.read.parquet(f"{sf001}/employees.parquet").collect()
    }
    inserted, changed = defaultdict(set), defaultdict(set)
    records = defaultdict(list)
    for r in accepted_records(files).collect():
        records[r.file_id].append((r.serial_number, (r.employee_markme, r.description, r.leave_days)))
    rows = files.collect()
    for f in sorted(rows, key=lambda f: (f.landed_at, f.file_id)):
        for serial, new in records[f.file_id]:
            if serial not in state:
                inserted[f.landed_at.date()].add(serial)
            elif state[serial] != new:
                changed[f.landed_at.date()].add(serial)
            state[serial] = new
    empty = {f.file_id for f in rows if f.status == 200 and f.body and len([*csv.reader(io.StringIO(f.body))]) == 1}
    days = Counter((f.landed_at.date(), f.file_id in accepted | empty) for f in rows)
    found = {r.landing_day: tuple(r)[1:] for r in employees.employee_load_stats(spark, sf001).collect()}
    assert found == {
        day: (days[day, True], days[day, False], len(inserted[day]), len(changed[day])) for day in {d for d, _ in days}
    }
