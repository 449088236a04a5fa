"""Reports compared with SQL stating their expected result, run by DuckDB on the same tables."""

import math

import duckdb
import pytest

from sparkload.plans import air_quality, employees, run_history

TABLES = ["order_docs", "aq_responses", "aq_locations", "employees", "task_logs"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return c


CASES = [
    ("leave_by_company", employees.LEAVE_BY_COMPANY_SQL, employees.leave_by_company),
    ("response_status_split", air_quality.RESPONSE_STATUS_SPLIT_SQL, air_quality.response_status_split),
    ("route_responses", air_quality.ROUTE_RESPONSES_SQL, air_quality.route_responses),
    ("backfill_requests", air_quality.BACKFILL_REQUESTS_SQL, air_quality.backfill_requests),
    ("run_logical_dates", run_history.RUN_LOGICAL_DATES_SQL, run_history.run_logical_dates),
]


@pytest.mark.parametrize("name,sql,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, con, sf001, name, sql, fn):
    expected_df = con.execute(sql).fetchdf()
    cols = list(expected_df.columns)
    expected = sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
    got_rows = fn(spark, sf001).select(*cols).collect()
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=repr)
    assert got == expected
