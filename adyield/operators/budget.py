"""Views of the report for planning ad budgets: ISO weeks and the payback of new customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import MONEY, safe_ratio


def weekly_report(report: DataFrame) -> DataFrame:
    """The daily report by ISO week, with ratios of the weekly sums; cut-off weeks are kept."""
    money = [F.sum(c).cast(MONEY).alias(c) for c in ("meta_spend_eur", "revenue_eur")]
    counts = [F.sum(c).alias(c) for c in ("orders", "new_customers")]
    weeks = report.groupBy(F.trunc("report_date", "week").alias("week_start")).agg(F.count("*").alias("days"), *money, *counts)
    return weeks.select(
        "*",
        safe_ratio(F.col("revenue_eur"), F.col("meta_spend_eur")).alias("blended_roas"),
        safe_ratio(F.col("meta_spend_eur"), F.col("new_customers"), "bigint").alias("blended_cac_eur"),
    )


def cohort_payback(staged_orders: DataFrame, daily_spend: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue that each month's new customers have brought since, against that month's ad spend.

    One row per cohort and month up to the last one before ``as_of``. Orders are summed by customer
    and month first, so a busy customer has no more rows than the calendar has months.
    """
    orders = staged_orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(as_of)))
    per_customer = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum("order_value_eur"), F.lit(0)).alias("revenue")
    )
    joined = per_customer.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    active = joined.groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue_eur"))

    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("active_customers").alias("new_customers"))
    last = F.trunc(F.lit(as_of - dt.timedelta(days=1)), "month")
    months = cohorts.withColumn("month", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))))
    spend = (
        daily_spend.where(F.col("spend_date") < F.lit(as_of))
        .groupBy(F.trunc("spend_date", "month").alias("cohort_month"))
        .agg(F.sum("spend_eur").alias("meta_spend_eur"))
    )
    filled = months.join(active, ["cohort_month", "month"], "left").join(spend, "cohort_month", "left").na.fill(0)
    to_date = F.sum("revenue_eur").over(Window.partitionBy("cohort_month").orderBy("month"))
    return filled.withColumn("revenue_to_date_eur", to_date.cast(MONEY)).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("long").alias("months_since"),
        "new_customers",
        F.col("meta_spend_eur").cast(MONEY).alias("meta_spend_eur"),
        "active_customers",
        F.col("revenue_eur").cast(MONEY).alias("revenue_eur"),
        "revenue_to_date_eur",
        safe_ratio(F.col("revenue_to_date_eur"), F.col("meta_spend_eur")).alias("roas_to_date"),
    )
