"""The report as one composed plan from the two raw tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.config import RunParams
from adyield.operators.metrics import daily_ad_spend, daily_orders, first_order_per_customer
from adyield.operators.report import report_from_daily
from adyield.operators.staging import stage_ad_insights, stage_orders


@dataclass(frozen=True)
class ReportBuild:
    """The staged, intermediate and final relations of one report build (all lazy)."""

    staged_orders: DataFrame
    staged_insights: DataFrame
    first_orders: DataFrame
    daily_orders: DataFrame
    daily_spend: DataFrame
    report: DataFrame


def build_from_staged(
    spark: SparkSession, staged_orders: DataFrame, staged_insights: DataFrame, params: RunParams
) -> ReportBuild:
    first = first_order_per_customer(staged_orders)
    orders = daily_orders(staged_orders, first)
    spend = daily_ad_spend(staged_insights)
    report = report_from_daily(
        spark, spend, orders, params.start_date, params.resolved_as_of(), params.window_days
    )
    return ReportBuild(staged_orders, staged_insights, first, orders, spend, report)


def build_report(
    spark: SparkSession, raw_orders: DataFrame, raw_insights: DataFrame, params: RunParams
) -> ReportBuild:
    """Stage both raw tables and derive every relation of the report."""
    return build_from_staged(spark, stage_orders(raw_orders, params.tz), stage_ad_insights(raw_insights), params)


def build_over_all_days(
    spark: SparkSession, raw_orders: DataFrame, raw_insights: DataFrame, params: RunParams
) -> ReportBuild:
    """The same relations for plans that also read the ad figures of days outside the report.

    The report's cut to its days can't reach the scan here, as it applies to an aggregate. So the
    report and such a plan's other parts share one scan and one shuffle of each raw table.
    """
    build = build_report(spark, raw_orders, raw_insights, params)
    sums = [F.sum(c).cast(t).alias(c) for c, t in build.daily_spend.dtypes if c != "spend_date"]
    spend = build.daily_spend.groupBy(F.col("spend_date").alias("day")).agg(F.max("spend_date").alias("spend_date"), *sums).drop("day")
    report = report_from_daily(spark, spend, build.daily_orders, params.start_date, params.resolved_as_of(), params.window_days)
    return replace(build, daily_spend=spend, report=report)
