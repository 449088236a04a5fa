"""Task logs: records, attempt status, runs and time-based reports."""

import datetime
import json

from sparkload.operators import tasklogs as tl
from sparkload.plans import run_history as rh

P1 = "dag_id=d/run_id=scheduled__2025-09-01T00:00:00+00:00/task_id=t/attempt=1.log"
P2 = "dag_id=d/run_id=scheduled__2025-09-01T00:00:00+00:00/task_id=t/attempt=2.log"
P3 = "dag_id=d/run_id=manual__2025-09-02T10:00:00.5+00:00/task_id=m/map_index=3/attempt=1.log"


def line(ts, level="info", event="x", **extra):
    return json.dumps({"timestamp": ts, "level": level, "event": event, "logger": "l", **extra})


def _logs(spark):
    err = [{"exc_type": "KeyError", "exc_value": "k", "is_cause": False, "frames": []}]
    rows = [
        (P1, 1, line("2025-09-01T00:00:01Z")),
        (P1, 2, line("2025-09-01T00:00:05Z", "error", "boom", error_detail=err)),
        (P1, 2, line("2025-09-01T00:00:05Z", "error", "boom", error_detail=err)),
        (P1, 3, line("2025-09-01T00:00:03+00:00")),
        (P2, 1, line("2025-09-01T00:01:00Z")),
        (P2, 2, line("2025-09-01T01:02:00Z")),
        (P3, 1, line("2025-09-02T10:00:01Z", "critical", "killed", signal=-9)),
        (P3, 2, '{"timestamp": "2025-09-02T10:00:02Z", "level": "info"'),
        (P3, 3, ""),
        (P3, 4, json.dumps({"timestamp": "2025-09-02T10:00:02", "level": "info", "event": "e", "logger": "l"})),
    ]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_path_identity(spark):
    df = spark.createDataFrame([(P3,)], "file_path string")
    r = df.select(*tl.path_identity(df.file_path)).first()
    assert (r.dag_id, r.run_id, r.task_id, r.map_index, r.attempt) == (
        "d", "manual__2025-09-02T10:00:00.5+00:00", "m", 3, 1)


def test_malformed_lines(spark):
    got = {(r.line_no, r.reason) for r in tl.malformed_lines(_logs(spark)).where(f"file_path = '{P3}'").collect()}
    assert got == {(2, "not_json"), (3, "not_json"), (4, "missing_field")}


def test_attempts(spark):
    atts = {(r.task_id, r.attempt): r for r in tl.attempts(_logs(spark)).collect()}
    a1 = atts[("t", 1)]
    assert a1.status == "failed" and a1.exc_type == "KeyError" and a1.n_records == 3
    assert a1.end_ts == datetime.datetime(2025, 9, 1, 0, 0, 5) and a1.duration_s == 4.0
    assert atts[("t", 2)].status == "ok"
    assert atts[("m", 1)].status == "killed" and atts[("m", 1)].map_index == 3


def test_runs(spark):
    runs = {r.run_id: r for r in tl.runs(tl.attempts(_logs(spark))).collect()}
    r = runs["scheduled__2025-09-01T00:00:00+00:00"]
    assert (r.n_tasks, r.n_attempts, r.retries, r.status) == (1, 2, 1, "ok")
    assert r.span_seconds == 3719.0
    assert runs["manual__2025-09-02T10:00:00.5+00:00"].status == "failed"


def test_event_template():
    import re

    def py(s):
        s = re.sub(r"(?<![0-9a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{8,}(?![0-9a-f])", "<hex>", s)
        return re.sub(r"[0-9]+", "<n>", s)

    assert py("Cache miss for key 27045b8e in 12 ms") == "Cache miss for key <hex> in <n> ms"


def test_event_template_spark(spark):
    df = spark.createDataFrame([("Cache miss 27045b8e, deadbeefcafe 12 abcdefab",)], "event string")
    got = df.select(rh.event_template(df.event)).first()[0]
    assert got == "Cache miss <hex>, deadbeefcafe <n> abcdefab"


def _brute_force_attempts(path):
    import pyarrow.parquet as pq

    out = {}
    seen = set()
    for r in pq.read_table(path).to_pylist():
        key = (r["file_path"], r["line_no"])
        if key in seen:
            continue
        seen.add(key)
        try:
            o = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(o, dict) or not all(isinstance(o.get(k), str) for k in ("timestamp", "level", "event", "logger")):
            continue
        ts = o["timestamp"]
        if not (ts.endswith("Z") or ts.endswith("+00:00")):
            continue
        try:
            t = datetime.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        except ValueError:
            continue
        a = out.setdefault(r["file_path"], {"n": 0, "lo": t, "hi": t, "killed": False, "failed": False})
        a["n"] += 1
        a["lo"], a["hi"] = min(a["lo"], t), max(a["hi"], t)
        a["killed"] |= o.get("signal") is not None
        a["failed"] |= o["level"] in ("error", "critical")
    return {p: (a["n"], (a["hi"] - a["lo"]).total_seconds(),
                "killed" if a["killed"] else "failed" if a["failed"] else "ok") for p, a in out.items()}


def test_attempts_brute_force(spark, sf001):
    expected = _brute_force_attempts(f"{sf001}/task_logs.parquet")
    recs = tl.record_fields(spark.read.parquet(f"{sf001}/task_logs.parquet"), tl.ATTEMPT_FIELDS)
    from pyspark.sql import functions as F

    got_df = tl.attempts(spark.read.parquet(f"{sf001}/task_logs.parquet"))
    assert got_df.count() == len(expected)
    paths = recs.select("file_path").distinct().count()
    assert paths == len(expected)
    got = {(r.n_records, round(r.duration_s, 6), r.status) for r in got_df.collect()}
    assert got == {(n, round(d, 6), s) for n, d, s in expected.values()}
    assert got_df.where(F.col("dag_id").isNull()).count() == 0
