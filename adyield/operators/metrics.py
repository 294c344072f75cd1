"""Order and spend measures per business day, and each customer's first order day.

Aggregations here combine map-side before shuffling, so a day or a customer holding a large
share of all rows (one marketplace account places about a tenth of all orders) is reduced in
every map task. Day-grain results have at most one row per calendar day, a bound that does
not grow with order volume; they are the only inputs that joins here broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.columns import MONEY


def identified_orders(staged_orders: DataFrame) -> DataFrame:
    """Staged orders of known customers only; only a NULL customer id marks a guest."""
    return staged_orders.where(F.col("customer_id").isNotNull())


def first_order_per_customer(staged_orders: DataFrame) -> DataFrame:
    """Each customer's first business day over the whole order history.

    Orders before the report's start still decide who is new, so no date filter applies.
    """
    return (
        identified_orders(staged_orders)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )


#: A customer with more orders than this has them joined in several tasks, so many in each.
ORDERS_PER_TASK = 1_000_000
#: Guests' orders, which have no customer to meet, are dealt over so many join keys.
GUEST_KEYS = 4096


def orders_with_first_order(staged_orders: DataFrame, orders_per_task: int = ORDERS_PER_TASK) -> DataFrame:
    """Staged orders with their customer's first order day; guests keep a NULL day.

    One aggregation per customer yields both the first order day and the number of orders. A
    busy customer's orders get a part number from a hash of the order id, and their first-order
    row is repeated once per part. How many parts there are follows from the customer's own
    number of orders, so both sides agree. Every other customer has the one part 0.
    """
    cols = ["order_id", "customer_id", "order_date", "order_value_eur", "discount_code"]
    per_customer = (
        identified_orders(staged_orders)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"), F.count(F.lit(1)).alias("n_orders"))
        .withColumn("__parts", F.ceil(F.col("n_orders") / F.lit(orders_per_task)))
    )
    busy = per_customer.where(F.col("__parts") > 1).select("customer_id", "__parts")
    parts = F.when(F.col("customer_id").isNull(), F.lit(GUEST_KEYS)).otherwise(F.coalesce("__parts", F.lit(1)))
    orders = (
        staged_orders.select(*cols)
        .join(busy, "customer_id", "left")
        .withColumn("__part", F.pmod(F.xxhash64("order_id"), parts))
    )
    first = per_customer.select(
        "customer_id", "first_order_date", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__parts") - 1)).alias("__part")
    )
    return orders.join(first, ["customer_id", "__part"], "left").select(*cols, "first_order_date")


def _order_day_measures(staged_orders: DataFrame) -> DataFrame:
    """All per-day order measures except new customers, in one aggregation.

    Staging leaves one row per order id, so counting rows counts distinct orders exactly,
    without the extra expand-and-shuffle of a distinct count.
    """
    return staged_orders.groupBy("order_date").agg(
        F.count("order_id").alias("orders"),
        F.sum("order_value_eur").cast(MONEY).alias("revenue_eur"),
        F.count_if(F.col("customer_id").isNull()).alias("orders_without_customer"),
        F.count_if(F.col("discount_code").isNotNull()).alias("orders_with_discount"),
    )


def new_customers_per_day(first_orders: DataFrame) -> DataFrame:
    """Customers whose first order falls on the day, each counted once.

    A customer is new on exactly one day, their first order day, and always has an order
    on it, so grouping first orders by that day gives the distinct count per order day.
    """
    return first_orders.groupBy(F.col("first_order_date").alias("order_date")).agg(
        F.count("customer_id").alias("new_customers")
    )


def daily_orders(staged_orders: DataFrame, first_orders: DataFrame | None = None) -> DataFrame:
    """All order measures per business day present in the staged orders (no calendar fill).

    Columns: order_date, orders, revenue_eur, new_customers, orders_without_customer,
    orders_with_discount.
    """
    if first_orders is None:
        first_orders = first_order_per_customer(staged_orders)
    measures = _order_day_measures(staged_orders)
    # At most one row per calendar day on each side.
    new = F.broadcast(new_customers_per_day(first_orders))
    return measures.join(new, "order_date", "left").select(
        "order_date",
        "orders",
        "revenue_eur",
        F.coalesce(F.col("new_customers"), F.lit(0).cast("long")).alias("new_customers"),
        "orders_without_customer",
        "orders_with_discount",
    )


def daily_order_count(staged_orders: DataFrame) -> DataFrame:
    """Distinct orders per business day, guests included."""
    return _order_day_measures(staged_orders).select("order_date", "orders")


def daily_revenue(staged_orders: DataFrame) -> DataFrame:
    """Sum of the per-order rounded values per business day."""
    return _order_day_measures(staged_orders).select("order_date", "revenue_eur")


def daily_guest_orders(staged_orders: DataFrame) -> DataFrame:
    """Orders without a customer id per business day."""
    return _order_day_measures(staged_orders).select("order_date", "orders_without_customer")


def daily_discount_orders(staged_orders: DataFrame) -> DataFrame:
    """Orders with a non-blank discount code per business day."""
    return _order_day_measures(staged_orders).select("order_date", "orders_with_discount")


def daily_new_customers(staged_orders: DataFrame, first_orders: DataFrame | None = None) -> DataFrame:
    """New customers per business day of the staged orders (0 on days without any)."""
    return daily_orders(staged_orders, first_orders).select("order_date", "new_customers")


def daily_ad_spend(staged_insights: DataFrame) -> DataFrame:
    """Spend, impressions and clicks per day, summed over all campaigns; NULLs skipped."""
    return staged_insights.groupBy("spend_date").agg(
        F.sum("spend_eur").cast(MONEY).alias("spend_eur"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
    )
