"""Each ready-made job equals its DuckDB statement on the example tables.

Jobs that write tables run against a fresh store; their returned rows are compared.
"""

from __future__ import annotations

import os

import pytest

from adyield import jobs
from adyield.sql import duckdb_statement, statement_names
from compare import diff, duckdb_rows
from datadir import data_root

# Jobs that need long-running machinery get their own tests.
OWN_TESTS = {
    "stream_staged_orders",
    "stream_staged_insights",
    "stream_daily_report",
    "upsert_staged_orders",
    "upsert_staged_insights",
    "incremental_report_refresh",
}
NAMES = [n for n in statement_names() if n not in OWN_TESTS]
ODD_NAMES = [
    "latest_order_version",
    "latest_insight_version",
    "stage_orders",
    "stage_ad_insights",
    "daily_orders",
    "daily_report",
    "quality_summary",
    "route_alerts",
    "source_freshness",
    "source_freshness_by_load_time",
]


def _compare(spark, name: str, folder: str):
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    _, expected = duckdb_rows(folder, duckdb_statement(name))
    message = diff(got, expected)
    assert not message, message


@pytest.mark.parametrize("name", NAMES)
def test_job_equals_statement(spark, store, name):
    _compare(spark, name, os.path.join(data_root(), "sf0.001"))


def test_report_order_is_by_date(spark, store):
    folder = os.path.join(data_root(), "sf0.001")
    days = [r["report_date"] for r in jobs.report_by_date(spark, folder).collect()]
    assert days == sorted(days) and len(days) == len(set(days))
