"""Scans of the raw tables with declared columns.

The loader appends one package per run to each raw table, so every scan returns all
versions of all rows; deduplication happens in staging. A scan checks that the columns the
report needs exist and fails before any work starts if one is missing; extra columns are
ignored and pruned away, so the Parquet reader only reads what is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Raw order columns the report uses, in output order.
ORDER_COLUMNS = ("order_id", "customer_id", "created_at", "total_price", "discount_code", "_dlt_load_id")
#: Raw ad-figure columns the report uses, in output order.
INSIGHT_COLUMNS = ("date", "campaign_id", "spend", "impressions", "clicks", "_dlt_load_id")
#: Columns of the loader's record of completed load packages.
PACKAGE_COLUMNS = ("load_id", "schema_name", "status", "inserted_at", "schema_version_hash")

ORDERS_TABLE = "shop_orders"
INSIGHTS_TABLE = "ad_insights"
PACKAGES_TABLE = "load_packages"


class MissingColumnsError(ValueError):
    """A raw table lacks a column that the report needs."""


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str], table: str = "input") -> DataFrame:
    """Select ``columns`` from ``df`` in the given order, failing if any is absent."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required column(s): {', '.join(missing)}")
    return df.select(*columns)


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table inside a source directory (``<dir>/<name>.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def scan_orders(raw: DataFrame) -> DataFrame:
    """Every raw order row of every load, with the six columns the report uses."""
    return require_columns(raw, ORDER_COLUMNS, ORDERS_TABLE)


def scan_ad_insights(raw: DataFrame) -> DataFrame:
    """Every raw campaign-day row of every load, with the six columns the report uses."""
    return require_columns(raw, INSIGHT_COLUMNS, INSIGHTS_TABLE)


def scan_load_packages(raw: DataFrame) -> DataFrame:
    """The loader's record of completed packages."""
    return require_columns(raw, PACKAGE_COLUMNS, PACKAGES_TABLE)


def read_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_orders(read_table(spark, source_dir, ORDERS_TABLE))


def read_ad_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_ad_insights(read_table(spark, source_dir, INSIGHTS_TABLE))


def read_load_packages(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_load_packages(read_table(spark, source_dir, PACKAGES_TABLE))
