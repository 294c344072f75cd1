"""The data checks count every kind of bad row, in one read of each raw table."""

from __future__ import annotations

import re

from adyield import jobs
from adyield.operators import quality
from fixtures import d, shop_week_insights, shop_week_orders


def test_each_raw_table_is_read_once(spark, tmp_path):
    shop_week_orders(spark).write.parquet(str(tmp_path / "shop_orders.parquet"))
    shop_week_insights(spark).write.parquet(str(tmp_path / "ad_insights.parquet"))
    summary = jobs.quality_summary(spark, str(tmp_path))
    assert {r["check"]: r["failures"] for r in summary.collect() if r["status"] != "pass"} == {"spend_without_orders": 1}
    final = summary._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sorted(re.findall(r"FileScan parquet \[(\w+)#", final)) == ["date", "order_id"]


def test_all_failures_are_counted(spark):
    orders = [("a", 1.0), ("a", -1.0), ("a", None), ("b", 2.0), ("b", 0.0), (None, 3.0), (None, None), ("c", -0.5)]
    insights = [(d("2025-02-10"), "m", 1.0), (d("2025-02-10"), "m", -1.0), (d("2025-02-11"), "m", None), (None, "n", 1.0), (None, "n", -2.0)]
    report = [(d("2025-02-10"), 1.0, 0), (d("2025-02-10"), 0.0, 0), (None, 2.0, 0), (None, 2.0, 1), (d("2025-02-12"), None, 0)]
    staged = spark.createDataFrame(orders, "order_id string, order_value_eur double")
    spend = spark.createDataFrame(insights, "spend_date date, campaign_id string, spend_eur double")
    days = spark.createDataFrame(report, "report_date date, meta_spend_eur double, orders long")
    expected = {
        "unique_order_id": 2,
        "not_null_order_id": 2,
        "not_null_order_value_eur": 2,
        "min_order_value_eur": 2,
        "unique_spend_date_campaign_id": 2,
        "min_spend_eur": 2,
        "unique_report_date": 1,
        "not_null_report_date": 2,
        "spend_without_orders": 2,
    }
    assert {r["check"]: r["failures"] for r in quality.quality_summary(staged, spend, days).collect()} == expected
    nothing = quality.quality_summary(staged.limit(0), spend.limit(0), days.limit(0)).collect()
    assert [r["failures"] for r in nothing] == [0] * 9
