"""The gap-free daily report: calendar, zero fill, daily and trailing ratios.

Both sides reach day grain before they meet the calendar: joining raw rows would multiply
the sums. From here on every relation has one row per calendar day, so the joins broadcast
their day-grain side and the trailing window runs over a single ordered partition whose
size is the number of report days, not the number of orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adyield.functions.columns import MONEY, safe_ratio

REPORT_COLUMNS = (
    "report_date",
    "meta_spend_eur",
    "revenue_eur",
    "orders",
    "new_customers",
    "blended_roas",
    "blended_cac_eur",
    "blended_roas_7d",
    "blended_cac_7d_eur",
    "clicks",
    "impressions",
    "orders_with_discount",
    "orders_without_customer",
)

_MONEY_T = T.DecimalType(18, 2)
_RATIO_T = T.DecimalType(38, 9)
#: Schema of the stored report.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("meta_spend_eur", _MONEY_T),
        T.StructField("revenue_eur", _MONEY_T),
        T.StructField("orders", T.LongType()),
        T.StructField("new_customers", T.LongType()),
        T.StructField("blended_roas", _RATIO_T),
        T.StructField("blended_cac_eur", _RATIO_T),
        T.StructField("blended_roas_7d", _RATIO_T),
        T.StructField("blended_cac_7d_eur", _RATIO_T),
        T.StructField("clicks", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("orders_with_discount", T.LongType()),
        T.StructField("orders_without_customer", T.LongType()),
    ]
)

#: The eight daily measures and their types; zero fill restores these types.
MEASURES = (
    ("meta_spend_eur", MONEY),
    ("revenue_eur", MONEY),
    ("orders", "bigint"),
    ("new_customers", "bigint"),
    ("clicks", "bigint"),
    ("impressions", "bigint"),
    ("orders_with_discount", "bigint"),
    ("orders_without_customer", "bigint"),
)


def date_spine(spark: SparkSession, start_date: dt.date, as_of: dt.date) -> DataFrame:
    """One row per day from ``start_date`` through the day before ``as_of``.

    The running day is never reported: a half day would distort ROAS and the alert. A start
    on or after ``as_of`` gives no rows.
    """
    n_days = max(0, (as_of - start_date).days)
    return spark.range(0, n_days, 1, 1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("report_date")
    )


def calendar_bounds(start_date: dt.date, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last report day: ``start_date`` through the day before ``as_of``."""
    return start_date, as_of - dt.timedelta(days=1)


def _calendar_side(daily: DataFrame, day_col: str, bounds: tuple[dt.date, dt.date]) -> DataFrame:
    """A day-grain table cut to the report's days, ready to broadcast.

    After the cut it holds at most one row per report day, a bound set by the run's
    parameters and not by the data volume, so broadcasting it is safe at any scale. The cut
    is a plain filter on the day, which Catalyst pushes below the daily aggregation.
    """
    first, last = bounds
    cut = daily.where(F.col(day_col).between(F.lit(first), F.lit(last)))
    return F.broadcast(cut.withColumnRenamed(day_col, "report_date"))


def spine_join_spend(spine: DataFrame, daily_spend: DataFrame, bounds: tuple[dt.date, dt.date]) -> DataFrame:
    """The calendar with each day's summed ad figures; NULL where a day has none."""
    spend = _calendar_side(daily_spend, "spend_date", bounds)
    return spine.join(spend, "report_date", "left").select(
        "report_date", "spend_eur", "impressions", "clicks"
    )


def spine_join_orders(spine: DataFrame, daily_orders: DataFrame, bounds: tuple[dt.date, dt.date]) -> DataFrame:
    """The calendar with each day's order measures; NULL where a day has no orders."""
    orders = _calendar_side(daily_orders, "order_date", bounds)
    return spine.join(orders, "report_date", "left").select(
        "report_date",
        "orders",
        "revenue_eur",
        "new_customers",
        "orders_without_customer",
        "orders_with_discount",
    )


def report_days(
    spine: DataFrame, daily_spend: DataFrame, daily_orders: DataFrame, bounds: tuple[dt.date, dt.date]
) -> DataFrame:
    """The calendar with both the spend and the order side attached (before zero fill)."""
    spend = spine_join_spend(spine, daily_spend, bounds).withColumnRenamed("spend_eur", "meta_spend_eur")
    return spend.join(_calendar_side(daily_orders, "order_date", bounds), "report_date", "left")


def zero_fill(days: DataFrame) -> DataFrame:
    """The eight daily measures on every calendar day, 0 of the column's type where absent."""
    return days.select(
        "report_date",
        *[F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c) for c, t in MEASURES],
    )


def blended_roas(filled: DataFrame) -> DataFrame:
    """All shop revenue over ad spend; NULL without spend, 0 with spend but no revenue."""
    return filled.select(
        "report_date", safe_ratio(F.col("revenue_eur"), F.col("meta_spend_eur")).alias("blended_roas")
    )


def blended_cac(filled: DataFrame) -> DataFrame:
    """Ad spend over new customers; NULL without new customers, 0 without spend."""
    return filled.select(
        "report_date",
        safe_ratio(F.col("meta_spend_eur"), F.col("new_customers"), "bigint").alias("blended_cac_eur"),
    )


def _trailing(window_days: int):
    # No partition key: one ordered partition of at most one row per report day.
    return Window.orderBy("report_date").rowsBetween(-(window_days - 1), Window.currentRow)


def rolling_sums(filled: DataFrame, window_days: int = 7) -> DataFrame:
    """Trailing sums of revenue, spend and new customers over the zero-filled calendar.

    Each day sums itself and the ``window_days - 1`` calendar days before it, fewer at the
    start; days before the start are never seen.
    """
    w = _trailing(window_days)
    return filled.select(
        "report_date",
        F.sum("revenue_eur").over(w).cast(MONEY).alias("revenue_7d"),
        F.sum("meta_spend_eur").over(w).cast(MONEY).alias("spend_7d"),
        F.sum("new_customers").over(w).cast("long").alias("new_customers_7d"),
    )


def rolling_roas(sums: DataFrame) -> DataFrame:
    """Trailing revenue sum over trailing spend sum: a ratio of sums."""
    return sums.select(
        "report_date", safe_ratio(F.col("revenue_7d"), F.col("spend_7d")).alias("blended_roas_7d")
    )


def rolling_cac(sums: DataFrame) -> DataFrame:
    """Trailing spend sum over trailing new-customer sum: a ratio of sums."""
    return sums.select(
        "report_date",
        safe_ratio(F.col("spend_7d"), F.col("new_customers_7d"), "bigint").alias("blended_cac_7d_eur"),
    )


def report_from_filled(filled: DataFrame, window_days: int = 7) -> DataFrame:
    """The 13-column report from the zero-filled calendar; one window pass for all sums."""
    w = _trailing(window_days)
    revenue_7d = F.sum("revenue_eur").over(w).cast(MONEY)
    spend_7d = F.sum("meta_spend_eur").over(w).cast(MONEY)
    new_7d = F.sum("new_customers").over(w).cast("long")
    return filled.select(
        "report_date",
        "meta_spend_eur",
        "revenue_eur",
        "orders",
        "new_customers",
        safe_ratio(F.col("revenue_eur"), F.col("meta_spend_eur")).alias("blended_roas"),
        safe_ratio(F.col("meta_spend_eur"), F.col("new_customers"), "bigint").alias("blended_cac_eur"),
        safe_ratio(revenue_7d, spend_7d).alias("blended_roas_7d"),
        safe_ratio(spend_7d, new_7d, "bigint").alias("blended_cac_7d_eur"),
        "clicks",
        "impressions",
        "orders_with_discount",
        "orders_without_customer",
    )


def report_from_daily(
    spark: SparkSession,
    daily_spend: DataFrame,
    daily_orders: DataFrame,
    start_date: dt.date,
    as_of: dt.date,
    window_days: int = 7,
) -> DataFrame:
    """The report from the two day-grain tables; used by full and incremental builds."""
    spine = date_spine(spark, start_date, as_of)
    bounds = calendar_bounds(start_date, as_of)
    return report_from_filled(zero_fill(report_days(spine, daily_spend, daily_orders, bounds)), window_days)


def report_by_date(report: DataFrame) -> DataFrame:
    """The report in calendar order."""
    return report.orderBy("report_date")
