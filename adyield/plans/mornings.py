"""What each morning's run knew, for all mornings in one job.

The alert of a morning judges the day before from the rows that were loaded by then. Rather than
building one report per morning, every row version gets the time until which it was the newest
one of its key. A version counts for the morning after its own day if it was the newest one then.
Customers who were new that day need one more look: at the earlier orders known that morning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adyield.config import RunParams
from adyield.functions.columns import LOAD_NUMBER, MONEY, epoch_seconds_to_utc
from adyield.operators import alerts
from adyield.operators.report import MEASURES, report_from_filled, zero_fill
from adyield.operators.staging import INSIGHT_KEY, LOAD_COL, ORDER_KEY, clean_insight_rows, clean_order_rows

#: When a version stopped being the newest one: the load number of the next, else null.
UNTIL = "_until"


def version_history(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cleaned rows (with ``_load_number``) that were the newest of their key at some time.

    Adds ``_until``. Ties on the load number are broken as in staging, so at any time the version
    that counts is the one that staging would pick from the rows loaded by then.
    """
    others = [F.col(c) for c in rows.columns if c not in keys and c != LOAD_COL]
    by_load = Window.partitionBy(*keys).orderBy(LOAD_COL, *others)
    versions = rows.withColumn(UNTIL, F.lead(LOAD_COL).over(by_load))
    return versions.where(F.col(UNTIL).isNull() | (F.col(UNTIL) > F.col(LOAD_COL)))


def morning_runs(spark: SparkSession, first: dt.date, last: dt.date, params: RunParams) -> DataFrame:
    """The runs that judge the days ``first`` to ``last``: (report_date, run_date, sent_at, _sent)."""
    days = alerts.expected_days(spark, first, last).withColumn("run_date", F.date_add("report_date", 1))
    local = F.concat_ws(" ", F.col("run_date").cast("string"), F.lit(params.alert_time.isoformat()))
    # The instant as text and back, so that no session time zone shifts it.
    seconds = F.unix_seconds(F.to_timestamp(F.concat_ws(" ", local, F.lit(params.tz)), "yyyy-MM-dd HH:mm:ss VV"))
    return days.select("report_date", "run_date", epoch_seconds_to_utc(seconds).alias("sent_at"), seconds.cast(LOAD_NUMBER).alias("_sent"))


def _known() -> Column:
    """Whether a version was loaded before a run, and no newer one was."""
    return (F.col(LOAD_COL) < F.col("_sent")) & (F.col(UNTIL).isNull() | (F.col(UNTIL) >= F.col("_sent")))


def _moves(orders: DataFrame) -> DataFrame:
    """Since when and until when an order counted for a customer and a day.

    Most edits change neither, so that an order mostly has one row, which still holds.
    """
    by_load = Window.partitionBy(*ORDER_KEY).orderBy(LOAD_COL)
    place = F.struct("customer_id", "order_date")
    moved = orders.select(*ORDER_KEY, "customer_id", "order_date", LOAD_COL, F.lag(place).over(by_load).alias("_before"))
    moved = moved.where(F.col("_before").isNull() | ~place.eqNullSafe(F.col("_before")))
    moved = moved.withColumn(UNTIL, F.lead(LOAD_COL).over(by_load)).where("customer_id is not null")
    # A busy customer's orders collapse to one row per day and pair of loads before they meet.
    return moved.groupBy("customer_id", "order_date", UNTIL).agg(F.min(LOAD_COL).alias(LOAD_COL))


def _new_customers(orders: DataFrame, runs: DataFrame, tz: str) -> DataFrame:
    """Customers per day whose first order, as known the next morning, was on that day."""
    moves = _moves(orders)
    runs = F.broadcast(runs)
    bought = moves.join(runs, moves["order_date"] == runs["report_date"]).where(_known())
    bought = bought.select("customer_id", "report_date", "run_date", "_sent").distinct()
    # Earlier orders that still hold: the earliest load of any before the day decides.
    lasting = moves.where(F.col(UNTIL).isNull()).groupBy("customer_id", F.col("order_date").alias("_day")).agg(F.min(LOAD_COL).alias("_first_load"))
    both = lasting.unionByName(bought.withColumnRenamed("report_date", "_day"), allowMissingColumns=True)
    earlier = Window.partitionBy("customer_id").orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -1)
    judged = both.withColumn("_earlier_load", F.min("_first_load").over(earlier)).where("run_date is not null")
    judged = judged.where(F.col("_earlier_load").isNull() | (F.col("_earlier_load") >= F.col("_sent")))
    # Few orders leave a customer or a day later; they are looked up morning by morning.
    local_day = lambda number: F.to_date(F.from_utc_timestamp(F.timestamp_seconds(number), tz))
    gone = moves.where(F.col(UNTIL).isNotNull()).withColumn("run_date", F.explode(F.sequence(local_day(F.col(LOAD_COL)), local_day(F.col(UNTIL)))))
    gone = gone.join(runs.select("run_date", "_sent"), "run_date").where(_known()).groupBy("customer_id", "run_date").agg(F.min("order_date").alias("_gone_day"))
    judged = judged.join(gone, ["customer_id", "run_date"], "left").where("_gone_day is null or _gone_day >= _day")
    return judged.groupBy(F.col("_day").alias("report_date")).agg(F.count("*").alias("new_customers"))


def morning_reports(spark: SparkSession, raw_orders: DataFrame, raw_insights: DataFrame, params: RunParams, first: dt.date, last: dt.date) -> DataFrame:
    """Each day's report row as the next morning's run had it, with the columns that alerts read."""
    runs = morning_runs(spark, first, last, params)
    orders = version_history(clean_order_rows(raw_orders, params.tz), ORDER_KEY)
    insights = version_history(clean_insight_rows(raw_insights), INSIGHT_KEY)
    # One row per morning, so its size follows from the run's parameters.
    calendar = F.broadcast(runs)
    sold = orders.join(calendar, orders["order_date"] == calendar["report_date"]).where(_known()).groupBy("report_date")
    sold = sold.agg(F.count("*").alias("orders"), F.sum("order_value_eur").cast(MONEY).alias("revenue_eur"))
    spent = insights.join(calendar, insights["spend_date"] == calendar["report_date"]).where(_known()).groupBy("report_date")
    spent = spent.agg(F.sum("spend_eur").cast(MONEY).alias("meta_spend_eur"))
    days = runs.where(F.col("report_date") >= F.lit(params.start_date)).select("report_date")
    for daily in (sold, spent, _new_customers(orders, runs, params.tz)):
        days = days.join(F.broadcast(daily), "report_date", "left")
    # Alerts don't read the other measures.
    filled = zero_fill(days.withColumns({c: F.lit(0) for c, _ in MEASURES if c not in days.columns}))
    return report_from_filled(filled).select(*alerts.ALERT_INPUT_COLUMNS)


def morning_decisions(spark: SparkSession, raw_orders: DataFrame, raw_insights: DataFrame, params: RunParams) -> DataFrame:
    """The action of every morning up to ``as_of``, with the figures that it was based on.

    Columns: run_date, sent_at, report_date, action and the report's figures of that morning.
    """
    first, last = params.start_date, params.yesterday()
    known = morning_reports(spark, raw_orders, raw_insights, params, first, last)
    judged = alerts.classify_days(alerts.expected_days(spark, first, last), known, params.threshold)
    return judged.join(F.broadcast(morning_runs(spark, first, last, params).drop("_sent")), "report_date")


def changed_decisions(mornings: DataFrame, current: DataFrame) -> DataFrame:
    """Days whose action today differs from the morning's: false alarms and missed alerts.

    ``current`` is today's classification of the same days, with their figures. Columns:
    report_date, morning_action, current_action, morning_roas, current_roas.
    """
    now = current.select("report_date", F.col("action").alias("current_action"), F.col("blended_roas").alias("current_roas"))
    then = mornings.select("report_date", F.col("action").alias("morning_action"), F.col("blended_roas").alias("morning_roas"))
    differ = then.join(F.broadcast(now), "report_date").where("morning_action <> current_action")
    return differ.select("report_date", "morning_action", "current_action", "morning_roas", "current_roas")
