"""Rules the report must keep: versions, time zone, rounding, calendar, windows and checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adyield.config import RunParams
from adyield.operators import quality, staging
from adyield.operators.metrics import daily_orders, first_order_per_customer
from adyield.plans.build import build_report
from fixtures import RAW_INSIGHTS, RAW_ORDERS, d, ts


def orders(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDERS)


def insights(spark, rows):
    return spark.createDataFrame(rows, RAW_INSIGHTS)


def test_versions_compare_as_numbers(spark):
    raw = orders(
        spark,
        [
            ("o1", "c1", ts("2025-01-01 10:00"), 10.0, None, "999999999.5"),
            ("o1", "c1", ts("2025-01-01 10:00"), 7.0, None, "1000000000.5"),
        ],
    )
    [row] = staging.stage_orders(raw, "Europe/Berlin").collect()
    assert row["order_value_eur"] == Decimal("7.00")


def test_newest_row_is_taken_whole_even_with_nulls(spark):
    raw = orders(
        spark,
        [
            ("o1", "c1", ts("2025-01-01 10:00"), 10.0, "A", "100.1"),
            ("o1", None, ts("2025-01-01 10:00"), None, None, "200.1"),
        ],
    )
    [row] = staging.stage_orders(raw, "Europe/Berlin").collect()
    assert (row["customer_id"], row["order_value_eur"], row["discount_code"]) == (None, None, None)


def test_ties_pick_one_real_row_under_any_partitioning(spark):
    rows = [
        ("o1", "c1", ts("2025-01-01 10:00"), 10.0, "A", "100.1"),
        ("o1", "c2", ts("2025-01-01 11:00"), 12.0, "B", "100.1"),
        ("o1", "c1", ts("2025-01-01 10:00"), 10.0, "A", "100.1"),
    ]
    results = set()
    for n in (1, 2, 3):
        raw = orders(spark, rows).repartition(n)
        [row] = staging.stage_orders(raw, "Europe/Berlin").collect()
        results.add((row["customer_id"], row["order_value_eur"], row["discount_code"]))
    assert len(results) == 1
    assert results.pop() in {("c1", Decimal("10.00"), "A"), ("c2", Decimal("12.00"), "B")}


def test_business_day_follows_daylight_saving(spark):
    raw = orders(
        spark,
        [
            ("a", "c", ts("2025-03-29 22:30"), 1.0, None, "1.1"),
            ("b", "c", ts("2025-03-30 22:30"), 1.0, None, "1.1"),
            ("c", "c", ts("2025-10-25 22:30"), 1.0, None, "1.1"),
            ("d", "c", ts("2025-10-26 22:30"), 1.0, None, "1.1"),
        ],
    )
    got = {r["order_id"]: r["order_date"] for r in staging.stage_orders(raw, "Europe/Berlin").collect()}
    assert got == {"a": d("2025-03-29"), "b": d("2025-03-31"), "c": d("2025-10-26"), "d": d("2025-10-26")}


def test_money_is_rounded_per_order_then_summed(spark):
    raw = orders(
        spark,
        [
            ("a", None, ts("2025-01-01 10:00"), 1.005, None, "1.1"),
            ("b", None, ts("2025-01-01 11:00"), 1.005, None, "1.1"),
            ("c", None, ts("2025-01-02 11:00"), 59.900000000000006, None, "1.1"),
        ],
    )
    staged = staging.stage_orders(raw, "Europe/Berlin")
    got = {r["order_date"]: r["revenue_eur"] for r in daily_orders(staged).collect()}
    assert got == {d("2025-01-01"): Decimal("2.02"), d("2025-01-02"): Decimal("59.90")}


def test_discount_codes_are_trimmed(spark):
    # Padded codes with spaces, a tab and no-break spaces, as typed at a checkout.
    codes = [" VIP ", "  ", "\t", "\u00a0SOMMER15\u00a0", "\u2003x\u202f", "", "vip", None]
    raw = orders(spark, [(str(i), "c", ts("2025-01-01 10:00"), 1.0, c, "1.1") for i, c in enumerate(codes)])
    got = {r["order_id"]: r["discount_code"] for r in staging.stage_orders(raw, "Europe/Berlin").collect()}
    assert [got[str(i)] for i in range(len(codes))] == ["VIP", None, None, "SOMMER15", "x", None, "vip", None]


def test_history_before_start_decides_who_is_new(spark):
    raw = orders(
        spark,
        [
            ("a", "c1", ts("2024-12-20 10:00"), 10.0, None, "1.1"),
            ("b", "c1", ts("2025-01-02 10:00"), 10.0, None, "1.1"),
            ("c", "c2", ts("2025-01-02 10:00"), 10.0, None, "1.1"),
            ("d", "c2", ts("2025-01-02 12:00"), 10.0, None, "1.1"),
            ("e", None, ts("2025-01-02 12:00"), 10.0, None, "1.1"),
        ],
    )
    params = RunParams(start_date=d("2025-01-01"), as_of=d("2025-01-04"))
    b = build_report(spark, raw, insights(spark, []), params)
    got = {r["report_date"]: r["new_customers"] for r in b.report.collect()}
    assert got == {d("2025-01-01"): 0, d("2025-01-02"): 1, d("2025-01-03"): 0}
    first = {r["customer_id"]: r["first_order_date"] for r in first_order_per_customer(b.staged_orders).collect()}
    assert first == {"c1": d("2024-12-20"), "c2": d("2025-01-02")}


def test_today_and_empty_calendar(spark):
    raw = orders(spark, [("a", "c", ts("2025-01-03 10:00"), 5.0, None, "1.1")])
    b = build_report(spark, raw, insights(spark, []), RunParams(start_date=d("2025-01-01"), as_of=d("2025-01-03")))
    assert [r["report_date"] for r in b.report.orderBy("report_date").collect()] == [d("2025-01-01"), d("2025-01-02")]
    assert b.report.where(F.col("orders") > 0).count() == 0
    empty = build_report(spark, raw, insights(spark, []), RunParams(start_date=d("2025-01-03"), as_of=d("2025-01-03")))
    assert empty.report.count() == 0


def test_null_spend_is_zero_and_ratio_null(spark):
    ins = insights(spark, [(d("2025-01-01"), "k", None, 10, 1, "1.1")])
    raw = orders(spark, [("a", "c", ts("2025-01-01 10:00"), 5.0, None, "1.1")])
    b = build_report(spark, raw, ins, RunParams(start_date=d("2025-01-01"), as_of=d("2025-01-02")))
    [row] = b.report.collect()
    assert row["meta_spend_eur"] == Decimal("0.00") and row["blended_roas"] is None
    summary = {r["check"]: r["status"] for r in quality.quality_summary(b.staged_orders, b.staged_insights, b.report).collect()}
    assert set(summary.values()) == {"pass"}


def test_trailing_window_over_calendar_days(spark):
    days = [d("2025-01-01") + dt.timedelta(days=i) for i in range(10)]
    ins = insights(
        spark,
        [(day, k, 10.0 * (i + 1), 1, 1, "1.1") for i, day in enumerate(days) if i != 4 for k in ("k1", "k2")],
    )
    raw = orders(spark, [(f"o{i}", f"c{i}", dt.datetime.combine(day, dt.time(10)), 100.0, None, "1.1") for i, day in enumerate(days)])
    b = build_report(spark, raw, ins, RunParams(start_date=days[0], as_of=days[-1] + dt.timedelta(days=1)))
    rep = {r["report_date"]: r for r in b.report.collect()}
    spend = [0 if i == 4 else 20.0 * (i + 1) for i in range(10)]
    for i, day in enumerate(days):
        window = range(max(0, i - 6), i + 1)
        expected = round(100.0 * len(window) / sum(spend[j] for j in window), 9)
        assert float(rep[day]["blended_roas_7d"]) == expected
    assert rep[days[4]]["blended_roas"] is None


def test_ratio_keeps_nine_places_without_widening(spark):
    ins = insights(spark, [(d("2025-01-01"), "k", 100000.00, 1, 1, "1.1")])
    raw = orders(spark, [("a", "c", ts("2025-01-01 10:00"), 149999.99, None, "1.1")])
    b = build_report(spark, raw, ins, RunParams(start_date=d("2025-01-01"), as_of=d("2025-01-02")))
    [row] = b.report.collect()
    assert row["blended_roas"] == Decimal("1.499999900")


def test_freshness_limits(spark):
    now = dt.datetime(2025, 1, 10, 0, 0, 0)
    base = int(dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc).timestamp())

    def grade(age):
        raw = spark.createDataFrame([(f"{base - age}.4",)], "_dlt_load_id string")
        return quality.source_freshness(raw, raw, now).first()["status"]

    assert [grade(a) for a in (93600, 93601, 172800, 172801)] == ["pass", "warn", "warn", "error"]
    empty = spark.createDataFrame([], "_dlt_load_id string")
    row = quality.source_freshness(empty, empty, now).first()
    assert (row["max_loaded_at"], row["age_seconds"], row["status"]) == (None, None, "error")


def test_load_time_rounds_half_away_from_zero(spark):
    now = dt.datetime(2025, 1, 10)
    raw = spark.createDataFrame([("1736467199.5",)], "_dlt_load_id string")
    row = quality.source_freshness(raw, raw, now).first()
    assert row["max_loaded_at"] == dt.datetime(2025, 1, 10, 0, 0, 0) and row["age_seconds"] == 0


def test_checks_fire_on_broken_rows(spark):
    raw = orders(
        spark,
        [
            ("a", "c", ts("2025-01-01 10:00"), -5.0, None, "1.1"),
            ("b", "c", ts("2025-01-01 10:00"), None, None, "1.1"),
            ("b", "c", ts("2025-01-01 10:00"), 3.0, None, "0.1"),
        ],
    )
    staged = staging.stage_orders(raw, "Europe/Berlin")
    assert [r["order_id"] for r in quality.check_not_null(staged, ["order_id", "order_value_eur"]).collect()] == ["b"]
    assert [r["order_id"] for r in quality.check_range(staged, "order_value_eur").collect()] == ["a"]
    assert {r["order_id"]: r["n_records"] for r in quality.check_unique(raw, "order_id").collect()} == {"b": 2}
    ins = insights(spark, [(None, None, 1.0, 1, 1, "1.1"), (None, None, 2.0, 1, 1, "1.2")])
    assert quality.check_unique_combination(ins, ["date", "campaign_id"]).first()["n_records"] == 2


def test_incomplete_load_packages(spark):
    raw_orders = spark.createDataFrame([("1.1",), ("1.1",), ("2.1",), ("3.1",)], "_dlt_load_id string")
    raw_insights = spark.createDataFrame([("1.1",), ("4.1",)], "_dlt_load_id string")
    packages = spark.createDataFrame(
        [("1.1", "shopify", 0), ("3.1", "shopify", 1), ("4.1", "meta_ads", 0)],
        "load_id string, schema_name string, status bigint",
    )
    got = sorted(tuple(r) for r in quality.incomplete_load_packages(raw_orders, raw_insights, packages).collect())
    assert got == [("meta_ads", "1.1", 1), ("shopify", "2.1", 1), ("shopify", "3.1", 1)]


def test_orders_with_first_order_splits_hot_customers(spark):
    from adyield.operators.metrics import orders_with_first_order

    rows = [(f"h{i}", "hot", ts(f"2025-01-{1 + i % 9:02d} 10:00"), 1.0, None, "1.1") for i in range(30)]
    rows += [("c1", "cold", ts("2025-01-05 10:00"), 2.0, None, "1.1"), ("c2", "cold", ts("2025-01-03 10:00"), 2.0, None, "1.1")]
    rows += [("g1", None, ts("2025-01-04 10:00"), 3.0, None, "1.1")]
    staged = staging.stage_orders(orders(spark, rows), "Europe/Berlin")
    for orders_per_task in (1, 2, 1000):
        got = {r["order_id"]: r["first_order_date"] for r in orders_with_first_order(staged, orders_per_task).collect()}
        expected = {oid: (None if cust is None else min(dt.date.fromisoformat(str(c[2].date())) for c in rows if c[1] == cust)) for oid, cust, *_ in rows}
        assert got == expected


def test_results_do_not_depend_on_session_or_process_time_zone(spark):
    import os
    import time

    raw = orders(
        spark,
        [
            ("a", "c", ts("2025-03-30 22:30"), 1.0, None, "1736467199.5"),
            ("b", "c", ts("2025-10-25 22:30"), 1.0, None, "1736467199.5"),
        ],
    )
    now = dt.datetime(2025, 1, 10, 0, 0, 0)
    old_tz = os.environ.get("TZ")
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        os.environ["TZ"] = "Asia/Tokyo"
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = {r["order_id"]: r["order_date"] for r in staging.stage_orders(raw, "Europe/Berlin").collect()}
        fresh = quality.source_freshness(raw, raw, now).first()
    finally:
        if old_tz is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = old_tz
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", session_tz)
    assert days == {"a": d("2025-03-31"), "b": d("2025-10-26")}
    assert (fresh["max_loaded_at"], fresh["age_seconds"]) == (dt.datetime(2025, 1, 10), 0)
