"""Hourly replies: usability rules, reshaping and the latest reading per hour."""

import datetime
import json
import re

import pyarrow.parquet as pq
import pytest

from sparkload.operators import hourly

MEASURES = hourly.MEASURES
GOOD = {
    "hourly": {
        "time": ["2024-01-01T00:00", "2024-01-01T01:00"],
        "pm10": [10, None], "pm2_5": [5.5, 6.0], "carbon_monoxide": [200, 210],
        "nitrogen_dioxide": [12.5, 13.0], "sulphur_dioxide": [3.0, 3.5], "ozone": [40, 42],
        "european_aqi": [20, 22], "us_aqi": [30, 33],
    }
}


def _reply(rid, body, status=200, fetched="2024-01-02 00:00:00", loc=1):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, loc, datetime.date(2024, 1, 1), status, datetime.datetime.fromisoformat(fetched), text)


SCHEMA = "request_id bigint, location_id bigint, ds date, status int, fetched_at timestamp, body string"


def _with(**changes):
    h = json.loads(json.dumps(GOOD["hourly"]))
    for k, v in changes.items():
        if v is None:
            h.pop(k)
        else:
            h[k] = v
    return {"hourly": h}


def test_reasons(spark):
    rows = [
        _reply(1, GOOD),
        _reply(2, GOOD, status=404),
        _reply(3, None),
        _reply(4, '{"hourly": '),
        _reply(5, {"daily": {}}),
        _reply(6, _with(time=None)),
        _reply(7, _with(time=["2024-01-01T00:00", "2024-13-01T01:00"])),
        _reply(8, _with(pm10=["a", 1])),
        _reply(9, _with(ozone=[1, 2, 3])),
        _reply(10, _with(ozone=None)),
        _reply(11, _with(time=[], **{m: [] for m in MEASURES})),
        _reply(12, _with(time=["2024-01-01 00:00", "2024-01-01T01:00"])),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.request_id: r.reason for r in hourly.with_reply_checks(df).collect()}
    assert got == {1: None, 2: "bad_status", 3: "no_body", 4: "bad_json", 5: "no_hourly", 6: "no_time",
                   7: "bad_time", 8: "bad_measure", 9: "length_mismatch", 10: None, 11: None, 12: "bad_time"}
    rows_out = hourly.hourly_rows(df).collect()
    by_req = {}
    for r in rows_out:
        by_req.setdefault(r.request_id, []).append(r)
    assert [r.pm10 for r in sorted(by_req[1], key=lambda r: r.pos)] == [10.0, None]
    assert all(r.ozone is None for r in by_req[10])
    assert 11 not in by_req


def test_latest_reply_wins(spark):
    older = _with(pm2_5=[1.0, 1.0])
    newer = _with(pm2_5=[2.0, 2.0])
    df = spark.createDataFrame(
        [_reply(20, newer, fetched="2024-01-03 00:00:00"), _reply(21, older, fetched="2024-01-02 00:00:00")], SCHEMA
    )
    got = hourly.latest_per_hour(df).collect()
    assert {r.request_id for r in got} == {20}
    assert {r.pm2_5 for r in got} == {2.0}


def _brute_force(path):
    def num(v):
        return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))

    best = {}
    for r in pq.read_table(path).to_pylist():
        if not (200 <= r["status"] <= 299) or r["body"] is None:
            continue
        try:
            o = json.loads(r["body"])
        except ValueError:
            continue
        h = o.get("hourly") if isinstance(o, dict) else None
        if not isinstance(h, dict) or not isinstance(h.get("time"), list):
            continue
        try:
            times = [datetime.datetime.strptime(x, "%Y-%m-%dT%H:%M") for x in h["time"]
                     if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}", x)]
        except (TypeError, ValueError):
            continue
        if len(times) != len(h["time"]):
            continue
        if any(m in h and not (isinstance(h[m], list) and all(num(v) for v in h[m]) and len(h[m]) == len(times))
               for m in MEASURES):
            continue
        for i, t in enumerate(times):
            key = (r["location_id"], t)
            order = (r["fetched_at"], r["request_id"], i)
            vals = tuple(None if h.get(m) is None or h[m][i] is None else float(h[m][i]) for m in MEASURES)
            if key not in best or best[key][0] < order:
                best[key] = (order, (r["request_id"], *vals))
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latest_per_hour_brute_force(spark, which, request):
    base = request.getfixturevalue(which)
    expected = _brute_force(f"{base}/aq_responses.parquet")
    df = spark.read.parquet(f"{base}/aq_responses.parquet")
    got = {(r.location_id, r.time): tuple(r)[2:] for r in hourly.latest_per_hour(df).collect()}
    assert got == expected


def test_fetch_with_injected_transport(spark):
    from sparkload.sources import http

    def transport(url, timeout):
        # Made-up replies for the test: even ids answer 200, odd ids 503.
        n = int(url.rsplit("=", 1)[1])
        return (200, '{"hourly": {"time": []}}', None) if n % 2 == 0 else (503, "busy", None)

    reqs = spark.createDataFrame([(i, f"https://api.invalid/x?id={i}") for i in range(10)], "request_id bigint, url string")
    got = {r.request_id: r.status for r in http.fetch_payloads(reqs, transport, parallelism=3).collect()}
    assert got == {i: 200 if i % 2 == 0 else 503 for i in range(10)}
