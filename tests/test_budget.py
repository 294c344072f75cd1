"""Weekly figures, customer payback and failed loads, worked out by hand on made-up rows."""

from __future__ import annotations

import os
from decimal import Decimal as D

from adyield import jobs
from fixtures import RAW_INSIGHTS, RAW_ORDERS, d, ts


def _raw(spark, folder: str) -> str:
    orders = [
        ("o1", "c1", ts("2026-04-10 10:00"), 50.0, None, "1.1"),
        ("o2", "c2", ts("2026-04-11 10:00"), None, None, "1.1"),
        ("o3", "c1", ts("2026-06-29 10:00"), 30.0, None, "1.1"),
        ("o3", "c1", ts("2026-06-29 10:00"), 99.0, None, "2.1"),
        ("o4", "c3", ts("2026-06-30 10:00"), -5.0, None, "1.1"),
        ("o5", None, ts("2026-06-30 10:00"), 7.0, None, "1.1"),
        ("o6", "c4", ts("2026-07-01 10:00"), 70.0, None, "1.1"),
    ]
    spend = [(d("2026-04-30"), "k", 40.0, 1, 1, "1.1"), (d("2026-06-29"), "k", 20.0, 1, 1, "1.1"), (d("2026-07-01"), "k", 9.0, 1, 1, "1.1")]
    packages = [("1.1", "shopify", 0), ("2.1", "shopify", 1)]
    spark.createDataFrame(orders, RAW_ORDERS).write.parquet(os.path.join(folder, "shop_orders.parquet"))
    spark.createDataFrame(spend, RAW_INSIGHTS).write.parquet(os.path.join(folder, "ad_insights.parquet"))
    loads = spark.createDataFrame(packages, "load_id string, schema_name string, status bigint")
    loads.selectExpr("*", "cast(null as timestamp_ntz) inserted_at", "'' schema_version_hash").write.parquet(os.path.join(folder, "load_packages.parquet"))
    return folder


def test_weeks_payback_and_completed_loads(spark, tmp_path):
    folder = _raw(spark, str(tmp_path))
    weeks = {r["week_start"]: tuple(r)[1:] for r in jobs.weekly_report(spark, folder).collect()}
    assert weeks[d("2026-06-29")] == (2, D(20), D(101), 3, 1, D("5.05"), D(20))
    assert weeks[d("2024-12-30")] == (5, D(0), D(0), 0, 0, None, None)
    assert sum(w[0] for w in weeks.values()) == 546

    assert sorted(map(tuple, jobs.cohort_payback(spark, folder).collect())) == [
        (d("2026-04-01"), 0, 2, D(40), 2, D(50), D(50), D("1.25")),
        (d("2026-04-01"), 1, 2, D(40), 0, D(0), D(50), D("1.25")),
        (d("2026-04-01"), 2, 2, D(40), 1, D(99), D(149), D("3.725")),
        (d("2026-06-01"), 0, 1, D(20), 1, D(-5), D(-5), D("-0.25")),
    ]

    for job, revenue in ((jobs.daily_report, 99), (jobs.report_from_completed_loads, 30)):
        [day] = job(spark, folder).where("report_date = '2026-06-29'").collect()
        assert (day["revenue_eur"], day["orders"]) == (revenue, 1)
