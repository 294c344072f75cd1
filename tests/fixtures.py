"""Small raw tables, made up for the tests, with odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

RAW_ORDERS = (
    "order_id string, customer_id string, created_at timestamp_ntz, total_price double, "
    "discount_code string, _dlt_load_id string"
)
RAW_INSIGHTS = "date date, campaign_id string, spend double, impressions bigint, clicks bigint, _dlt_load_id string"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def loaded(utc: str) -> str:
    """The id of a load that ran at this UTC time."""
    return f"{int(ts(utc).replace(tzinfo=dt.timezone.utc).timestamp())}.25"


def shop_week_orders(spark: SparkSession) -> DataFrame:
    """Orders around 10 to 13 February 2025: an old customer, an edit, a guest after midnight."""
    rows = [
        ("a1", "anna", ts("2025-02-09 15:00"), 12.0, None, loaded("2025-02-10 05:00")),
        ("a2", "anna", ts("2025-02-10 08:00"), 99.99, "VALENTIN", loaded("2025-02-11 05:00")),
        ("b1", "berta", ts("2025-02-10 22:45"), 60.01, None, loaded("2025-02-11 05:00")),
        ("b1", "berta", ts("2025-02-10 22:45"), 55.01, None, loaded("2025-02-12 05:00")),
        ("c1", None, ts("2025-02-11 23:10"), 18.5, " ", loaded("2025-02-12 05:00")),
        ("c2", "carl", ts("2025-02-12 10:00"), 31.5, "FRIEND", loaded("2025-02-13 06:00")),
        ("a3", "anna", ts("2025-02-12 11:00"), 20.0, None, loaded("2025-02-13 06:00")),
    ]
    return spark.createDataFrame(rows, RAW_ORDERS)


def shop_week_insights(spark: SparkSession) -> DataFrame:
    """Ad figures of the same days: a correction, two campaigns, a day without orders."""
    rows = [
        (d("2025-02-10"), "m1", 50.0, 900, 30, loaded("2025-02-11 05:00")),
        (d("2025-02-10"), "m1", 62.5, 1000, 33, loaded("2025-02-12 05:00")),
        (d("2025-02-10"), "m2", 10.0, 100, 2, loaded("2025-02-11 05:00")),
        (d("2025-02-12"), "m1", 25.0, 400, 9, loaded("2025-02-13 05:00")),
        (d("2025-02-13"), "m1", 8.0, 150, 4, loaded("2025-02-14 06:00")),
    ]
    return spark.createDataFrame(rows, RAW_INSIGHTS)


ALERT_INPUT = (
    "report_date date, meta_spend_eur decimal(18,2), revenue_eur decimal(18,2), orders bigint, "
    "new_customers bigint, blended_roas decimal(38,9), blended_cac_eur decimal(38,9)"
)


def alert_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    def dec(x):
        return None if x is None else Decimal(str(x))

    out = [(r[0], dec(r[1]), dec(r[2]), r[3], r[4], dec(r[5]), dec(r[6])) for r in rows]
    return spark.createDataFrame(out, ALERT_INPUT)
