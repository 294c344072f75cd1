"""Whole runs over stored tables: publish only clean data, keep old results otherwise."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adyield import jobs
from adyield.config import RunParams
from adyield.plans import refresh
from adyield.plans.build import build_report
from adyield.sources import store
from fixtures import shop_week_insights, shop_week_orders

# Newest loads: orders 2025-02-13 06:00 UTC, ad figures a day later.
PARAMS = RunParams(start_date=dt.date(2025, 2, 10), as_of=dt.date(2025, 2, 14), now=dt.datetime(2025, 2, 14, 7, 0))


def _locations(tmp_path):
    return str(tmp_path / "report_daily"), str(tmp_path / "outbox")


def test_refresh_stores_clean_report_and_keeps_it_when_checks_fail(spark, tmp_path):
    report_at, _ = _locations(tmp_path)
    result = refresh.refresh_report(spark, shop_week_orders(spark), shop_week_insights(spark), PARAMS, report_at)
    assert result.written and store.read_current(spark, report_at).count() == 4
    assert {r["check"]: r["status"] for r in result.report_checks}["spend_without_orders"] == "warn"
    # A negative order value fails an error-severity check: nothing is replaced.
    broken = shop_week_orders(spark).withColumn(
        "total_price", F.when(F.col("order_id") == "a2", F.lit(-1.0)).otherwise(F.col("total_price"))
    )
    later = PARAMS.with_(as_of=dt.date(2025, 2, 15))
    failed = refresh.refresh_report(spark, broken, shop_week_insights(spark), later, report_at)
    assert not failed.written
    assert [r["check"] for r in failed.staging_checks if r["status"] == "error"] == ["min_order_value_eur"]
    assert store.read_current(spark, report_at).count() == 4


def test_views_are_published(spark, tmp_path):
    report_at, _ = _locations(tmp_path)
    refresh.refresh_report(spark, shop_week_orders(spark), shop_week_insights(spark), PARAMS, report_at)
    later = spark.newSession()
    assert later.table("report_daily").count() == 4
    counts = {
        name: later.sql(f"SELECT count(*) FROM {name}").first()[0]
        for name in ("staged_orders", "staged_ad_insights", "first_order_per_customer", "daily_orders", "daily_ad_spend")
    }
    assert counts == {
        "staged_orders": 6,
        "staged_ad_insights": 4,
        "first_order_per_customer": 3,
        "daily_orders": 3,
        "daily_ad_spend": 3,
    }


def test_checked_run_publishes_report_and_alert(spark, tmp_path):
    report_at, outbox = _locations(tmp_path)
    rows = refresh.checked_daily_refresh(spark, shop_week_orders(spark), shop_week_insights(spark), PARAMS, report_at, outbox)
    got = {(r["relation"], r["check"]): (r["status"], r["published"]) for r in rows.collect()}
    assert len(got) == 11 and all(p for _, p in got.values())
    assert got[("shopify", "freshness")] == ("pass", True)
    assert store.read_current(spark, report_at).count() == 4
    [message] = store.read_outbox(spark, outbox).collect()
    assert message["action"] == "data_warning" and message["report_date"] == dt.date(2025, 2, 13)
    # A rerun for the same day keeps one outbox entry.
    refresh.checked_daily_refresh(spark, shop_week_orders(spark), shop_week_insights(spark), PARAMS, report_at, outbox)
    assert store.read_outbox(spark, outbox).count() == 1


def test_checked_run_stops_at_a_stale_source(spark, tmp_path):
    report_at, outbox = _locations(tmp_path)
    late = PARAMS.with_(now=dt.datetime(2025, 2, 15, 6, 1))
    rows = refresh.checked_daily_refresh(spark, shop_week_orders(spark), shop_week_insights(spark), late, report_at, outbox)
    got = sorted((r["relation"], r["check"], r["status"], r["published"]) for r in rows.collect())
    assert got == [("meta_ads", "freshness", "pass", False), ("shopify", "freshness", "error", False)]
    assert store.read_current(spark, report_at) is None and store.read_outbox(spark, outbox) is None


def test_command_line_runs_a_job_as_of_today(spark, tmp_path):
    from adyield.__main__ import main

    shop_week_orders(spark).write.parquet(str(tmp_path / "shop_orders.parquet"))
    shop_week_insights(spark).write.parquet(str(tmp_path / "ad_insights.parquet"))
    days = {}
    try:
        for as_of in (["--as-of", "2025-01-08"], []):
            assert main(["daily_report", str(tmp_path), *as_of, "--show", "0", "--out", str(tmp_path / "out")]) == 0
            days[len(as_of)] = spark.read.parquet(str(tmp_path / "out")).agg(F.max("report_date")).first()[0]
            for name in ("as_of", "now", "alert_days_to"):
                spark.conf.unset(f"adyield.{name}")
    finally:
        for name in ("as_of", "now", "alert_days_to"):
            spark.conf.unset(f"adyield.{name}")
    assert days[2] == dt.date(2025, 1, 7)
    assert abs(days[0] - (dt.date.today() - dt.timedelta(days=1))) <= dt.timedelta(days=1)


def test_rerun_takes_back_a_message_that_no_longer_holds(spark, tmp_path):
    report_at, outbox = _locations(tmp_path)
    refresh.checked_daily_refresh(spark, shop_week_orders(spark), shop_week_insights(spark), PARAMS, report_at, outbox)
    assert store.read_outbox(spark, outbox).count() == 1
    corrected = store.read_current(spark, report_at).withColumn("orders", F.lit(3).cast("long")).withColumn("blended_roas", F.lit(9).cast("decimal(38,9)"))
    store.write_report(corrected, report_at)
    assert refresh.daily_roas_alert(spark, PARAMS, report_at, outbox).isEmpty()
    assert store.read_outbox(spark, outbox).isEmpty()


def test_failed_report_leaves_the_stored_one(spark, tmp_path):
    report_at, _ = _locations(tmp_path)
    store.write_report(spark.range(4), report_at)
    with pytest.raises(Exception, match="made to fail"):
        store.write_report(spark.range(4).select(F.raise_error(F.lit("made to fail")).alias("id")), report_at)
    assert store.read_current(spark, report_at).count() == 4


def test_a_stop_before_the_switch_leaves_the_old_report(spark, tmp_path):
    report_at, _ = _locations(tmp_path)
    store.write_report(spark.range(4), report_at)
    store.write_version(spark.range(9), report_at)
    assert store.read_current(spark, report_at).count() == 4 and store.superseded_versions(spark, report_at).isEmpty()
    store.write_report(spark.range(9), report_at)
    assert store.read_current(spark, report_at).count() == 9 and store.superseded_versions(spark, report_at).count() == 1


def test_bad_rows_are_set_aside(spark, tmp_path):
    report_at, _ = _locations(tmp_path)
    params = PARAMS.with_(report_table="accepted")
    clean = refresh.refresh_with_quarantine(spark, shop_week_orders(spark), shop_week_insights(spark), params, report_at)
    expected = build_report(spark, shop_week_orders(spark), shop_week_insights(spark), params).report
    assert clean.written and sorted(clean.report.collect()) == sorted(expected.collect())
    # Berta's newest version and the spend of the 12th are bad; older versions don't take their place.
    newest = F.col("total_price") == 55.01
    orders = shop_week_orders(spark).withColumn("total_price", F.when(newest, None).when(F.col("order_id") == "c2", -1.0).otherwise(F.col("total_price")))
    insights = shop_week_insights(spark).withColumn("spend", F.when(F.col("spend") == 25, -25.0).when(F.col("spend") == 8, None).otherwise(F.col("spend")))
    result = refresh.refresh_with_quarantine(spark, orders, insights, params, report_at)
    later = spark.newSession()
    stored = {r["report_date"].day: r for r in later.table("accepted").collect()}
    assert result.written and sorted(stored) == [10, 11, 12, 13]
    assert (stored[10]["orders"], stored[10]["new_customers"], float(stored[10]["revenue_eur"])) == (1, 0, 99.99)
    assert (stored[12]["orders"], stored[12]["new_customers"], float(stored[12]["meta_spend_eur"]), stored[12]["clicks"]) == (2, 0, 0, 0)
    assert stored[13]["clicks"] == 4
    aside = later.table("accepted_quarantine").select("relation", "check", "order_id", "campaign_id").collect()
    assert sorted(map(tuple, aside), key=str) == [
        ("staged_ad_insights", "min_spend_eur", None, "m1"),
        ("staged_orders", "min_order_value_eur", "c2", None),
        ("staged_orders", "not_null_order_value_eur", "b1", None),
    ]
    assert later.table("staged_orders").count() == 4


def test_history_holds_each_mornings_message_once(spark, tmp_path):
    _, outbox = _locations(tmp_path)
    params = PARAMS.with_(threshold=2.5)
    for _ in range(2):
        rows = refresh.alert_outbox_history(spark, shop_week_orders(spark), shop_week_insights(spark), params, outbox).collect()
        # On the 13th, only the guest's order was known: 18.50 / 25. The spend of the 13th came after that day's run.
        assert [(r["run_date"].day, r["action"], r["sent_at"].hour) for r in rows] == [(13, "roas_alert", 5)]
    assert store.read_outbox(spark, outbox).count() == 1
    refresh.alert_outbox_history(spark, shop_week_orders(spark), shop_week_insights(spark), params.with_(threshold=2.7), outbox)
    # On the 11th, Berta's order still had its first value and the spend wasn't corrected: 160 / 60.
    assert sorted(r["as_of"] for r in store.read_outbox(spark, outbox).collect()) == ["2025-02-11", "2025-02-13"]
    quiet = shop_week_insights(spark).withColumn("spend", F.lit(0.0))
    assert refresh.alert_outbox_history(spark, shop_week_orders(spark), quiet, params, outbox).isEmpty()
    assert store.read_outbox(spark, outbox).isEmpty()


def test_morning_job_judges_its_own_source(spark, store, tmp_path):
    settings = {"adyield.start_date": "2025-02-10", "adyield.as_of": "2025-02-14", "adyield.now": "2025-02-14T07:00:00Z"}
    told, quiet = str(tmp_path / "told"), str(tmp_path / "quiet")
    for folder, insights in ((told, shop_week_insights(spark)), (quiet, shop_week_insights(spark).withColumn("spend", F.col("spend") * 0))):
        shop_week_orders(spark).write.parquet(os.path.join(folder, "shop_orders.parquet"))
        insights.write.parquet(os.path.join(folder, "ad_insights.parquet"))
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        jobs.refresh_report(spark, quiet)
        assert jobs.daily_roas_alert(spark, told).count() == 1
        assert jobs.daily_roas_alert(spark, quiet).isEmpty()
        _, outbox = jobs._locations(spark, told)
        assert refresh.store.read_outbox(spark, outbox).count() == 1
    finally:
        for key in settings:
            spark.conf.unset(key)
