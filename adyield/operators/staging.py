"""Staging: the newest version of each order and campaign day, cleaned and typed.

Cleaning is row-wise and runs before deduplication, so the deduplicated rows keep their
numeric load number (``_load_number``) when an incremental job needs it. Deduplication keys
on the raw id; the id becomes text afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.columns import (
    blank_to_null,
    id_to_string,
    load_number,
    local_date,
    to_money,
)
from adyield.operators.versions import latest_by_number, latest_version
from adyield.sources.tables import scan_ad_insights, scan_orders

LOAD_COL = "_load_number"

STAGED_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "created_at_utc",
    "order_date",
    "order_value_eur",
    "discount_code",
)
STAGED_INSIGHT_COLUMNS = ("spend_date", "campaign_id", "spend_eur", "impressions", "clicks")
ORDER_KEY = ("order_id",)
INSIGHT_KEY = ("spend_date", "campaign_id")


def latest_order_version(raw_orders: DataFrame) -> DataFrame:
    """For each order, the whole raw row written by its newest load."""
    return latest_version(raw_orders, ["order_id"])


def latest_insight_version(raw_insights: DataFrame) -> DataFrame:
    """For each day and campaign, the whole raw row written by its newest load."""
    return latest_version(raw_insights, ["date", "campaign_id"])


def clean_order_rows(raw_orders: DataFrame, tz: str, text_key: bool = True) -> DataFrame:
    """Row-wise cleaning of raw orders, keeping each row's numeric load number.

    The Berlin business day is derived before any grouping, so orders shortly after local
    midnight land on the right day. Money is rounded per order.
    """
    raw = scan_orders(raw_orders)
    order_id = id_to_string(F.col("order_id")) if text_key else F.col("order_id")
    return raw.select(
        order_id.alias("order_id"),
        id_to_string(F.col("customer_id")).alias("customer_id"),
        F.col("created_at").alias("created_at_utc"),
        local_date(F.col("created_at"), tz).alias("order_date"),
        to_money(F.col("total_price")).alias("order_value_eur"),
        blank_to_null(F.col("discount_code")).alias("discount_code"),
        load_number(F.col("_dlt_load_id")).alias(LOAD_COL),
    )


def clean_insight_rows(raw_insights: DataFrame) -> DataFrame:
    """Row-wise cleaning of raw ad figures; dates are already local, so no zone shift."""
    raw = scan_ad_insights(raw_insights)
    return raw.select(
        F.col("date").alias("spend_date"),
        id_to_string(F.col("campaign_id")).alias("campaign_id"),
        to_money(F.col("spend")).alias("spend_eur"),
        F.col("impressions"),
        F.col("clicks"),
        load_number(F.col("_dlt_load_id")).alias(LOAD_COL),
    )


def dedupe_staged_orders(rows: DataFrame) -> DataFrame:
    """Newest version per order among cleaned rows; keeps ``_load_number``."""
    return latest_by_number(rows, list(ORDER_KEY), LOAD_COL)


def dedupe_staged_insights(rows: DataFrame) -> DataFrame:
    """Newest version per day and campaign among cleaned rows; keeps ``_load_number``."""
    return latest_by_number(rows, list(INSIGHT_KEY), LOAD_COL)


def stage_orders(raw_orders: DataFrame, tz: str) -> DataFrame:
    """One clean row per order from its newest load.

    Columns: order_id, customer_id (text; NULL for guests), created_at_utc, order_date (the
    business day in ``tz``), order_value_eur (cents), discount_code (trimmed, blank -> NULL).
    """
    won = dedupe_staged_orders(clean_order_rows(raw_orders, tz, text_key=False))
    return won.select(
        id_to_string(F.col("order_id")).alias("order_id"),
        *STAGED_ORDER_COLUMNS[1:],
    )


def stage_ad_insights(raw_insights: DataFrame) -> DataFrame:
    """One clean row per day and campaign from its newest load, spend in cents."""
    return dedupe_staged_insights(clean_insight_rows(raw_insights)).select(*STAGED_INSIGHT_COLUMNS)
