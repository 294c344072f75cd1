"""Data checks and source freshness.

A check returns its violating rows; no rows means it passes. ``quality_summary`` turns the
nine checks of the report into one row each with a severity and a status, in one pass over each
relation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.config import INSIGHTS_SOURCE, ORDERS_SOURCE
from adyield.functions.columns import MONEY, load_timestamp

ERROR = "error"
WARN = "warn"
PASS = "pass"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples that occur in more than one row; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_range(df: DataFrame, column: str, min_value: float = 0) -> DataFrame:
    """Rows whose ``column`` is below the inclusive minimum; NULL passes."""
    return df.where(F.col(column) < F.lit(min_value))


def staged_range_violations(staged_orders: DataFrame, staged_insights: DataFrame, min_value: float = 0) -> DataFrame:
    """Staged order values and ad spend below ``min_value`` as (relation, record_key, amount)."""
    orders = check_range(staged_orders, "order_value_eur", min_value).select(
        F.lit("staged_orders").alias("relation"),
        F.col("order_id").alias("record_key"),
        F.col("order_value_eur").cast(MONEY).alias("amount"),
    )
    spend = check_range(staged_insights, "spend_eur", min_value).select(
        F.lit("staged_ad_insights").alias("relation"),
        F.concat_ws("/", F.date_format("spend_date", "yyyy-MM-dd"), F.col("campaign_id")).alias("record_key"),
        F.col("spend_eur").cast(MONEY).alias("amount"),
    )
    return orders.unionByName(spend)


def check_spend_without_orders(report: DataFrame) -> DataFrame:
    """Report days with ad spend but not a single order: a failed order load or checkout.

    Severity warn: it never stops a run.
    """
    return report.where((F.col("meta_spend_eur") > 0) & (F.col("orders") == 0)).select(
        "report_date", "meta_spend_eur"
    )


def _grade(age: Column, warn_after: int, error_after: int) -> Column:
    """Exceeding a limit trips it; exactly at a limit does not; no load at all is an error."""
    return (
        F.when(age.isNull(), F.lit(ERROR))
        .when(age > error_after, F.lit(ERROR))
        .when(age > warn_after, F.lit(WARN))
        .otherwise(F.lit(PASS))
    )


def _now_literal(now: dt.datetime) -> Column:
    """A zone-less UTC instant as a literal; built from text, since a Python datetime
    literal would be shifted by the process and session time zones."""
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def _freshness_from_id(raw: DataFrame, source: str, now: dt.datetime, warn_after: int, error_after: int) -> DataFrame:
    newest = raw.agg(F.max(load_timestamp(F.col("_dlt_load_id"))).alias("max_loaded_at"))
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), _now_literal(now))
    return newest.select(
        F.lit(source).alias("source"),
        F.col("max_loaded_at"),
        age.cast("long").alias("age_seconds"),
        _grade(age, warn_after, error_after).alias("status"),
    )


def source_freshness(
    raw_orders: DataFrame,
    raw_insights: DataFrame,
    now: dt.datetime,
    warn_after: int = 26 * 3600,
    error_after: int = 48 * 3600,
) -> DataFrame:
    """Age of the newest load of each raw source, graded pass, warn or error.

    A row's load time is its load id as Unix seconds rounded to a whole second; the event
    dates in the rows play no part. Each source is one global max over one column.
    """
    return _freshness_from_id(raw_orders, ORDERS_SOURCE, now, warn_after, error_after).unionByName(
        _freshness_from_id(raw_insights, INSIGHTS_SOURCE, now, warn_after, error_after)
    )


def source_freshness_by_load_time(
    spark: SparkSession,
    packages: DataFrame,
    now: dt.datetime,
    warn_after: int = 26 * 3600,
    error_after: int = 48 * 3600,
    sources: Sequence[str] = (ORDERS_SOURCE, INSIGHTS_SOURCE),
) -> DataFrame:
    """Freshness from the loader's record of completed packages (status 0).

    Every source in ``sources`` gets a row, also one without any completed package.
    """
    newest = (
        packages.where(F.col("status") == 0)
        .groupBy(F.col("schema_name").alias("source"))
        .agg(F.max("inserted_at").alias("max_loaded_at"))
    )
    wanted = spark.createDataFrame([(s,) for s in sources], "source string")
    micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), _now_literal(now))
    age = micros.cast("double") / F.lit(1_000_000.0)
    return wanted.join(F.broadcast(newest), "source", "left").select(
        "source",
        F.col("max_loaded_at").cast("timestamp_ntz").alias("max_loaded_at"),
        age.alias("age_seconds"),
        _grade(age, warn_after, error_after).alias("status"),
    )


def incomplete_load_packages(raw_orders: DataFrame, raw_insights: DataFrame, packages: DataFrame) -> DataFrame:
    """Load ids in the raw tables without a completed package: (source, load_id, n_rows).

    The loader records a package only once it completes, so rows from any other load id
    come from a load that failed part-way. Rows are counted per load id first (a few per day),
    then matched against the completed packages.
    """
    completed = packages.where(F.col("status") == 0).select(
        F.col("schema_name").alias("source"), F.col("load_id")
    )
    per_load = raw_orders.groupBy(F.col("_dlt_load_id").alias("load_id")).agg(
        F.count(F.lit(1)).alias("n_rows")
    ).withColumn("source", F.lit(ORDERS_SOURCE)).unionByName(
        raw_insights.groupBy(F.col("_dlt_load_id").alias("load_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("source", F.lit(INSIGHTS_SOURCE))
    )
    return per_load.join(completed, ["source", "load_id"], "left_anti").select("source", "load_id", "n_rows")


def _summary_rows(counts: DataFrame, checks: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one row of counts into one row per check: (relation, check, severity, failures)."""
    rows = F.array(
        *[
            F.struct(
                F.lit(relation).alias("relation"),
                F.lit(check).alias("check"),
                F.lit(severity).alias("severity"),
                F.col(column).cast("long").alias("failures"),
            )
            for relation, check, severity, column in checks
        ]
    )
    return counts.select(F.inline(rows))


#: Checks of severity error that single rows of a staged relation can fail, and when they do.
ROW_LIMITS = {
    "staged_orders": {"not_null_order_value_eur": "order_value_eur is null", "min_order_value_eur": "order_value_eur < 0"},
    "staged_insights": {"min_spend_eur": "spend_eur < 0"},
}


def _counts(df: DataFrame, keys: Sequence[str], repeated: str, **counts: str) -> DataFrame:
    """One row of counts: keys that meet ``repeated``, and rows that meet each other condition.

    Rows are counted per key first (``n_records``), so that one pass over ``df`` gives all counts.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"), *[F.count_if(F.expr(condition)).alias(name) for name, condition in counts.items()]
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts]
    return per_key.agg(F.count_if(F.expr(repeated)).alias("repeated"), *totals)


def staging_checks(staged_orders: DataFrame, staged_insights: DataFrame) -> DataFrame:
    """The six checks on staged data: (relation, check, severity, failures); one pass for each relation."""
    orders = _counts(
        staged_orders,
        ["order_id"],
        "n_records > 1 and order_id is not null",
        null_id="order_id is null",
        null_value="order_value_eur is null",
        negative_value="order_value_eur < 0",
    )
    insights = _counts(staged_insights, ["spend_date", "campaign_id"], "n_records > 1", negative_spend="spend_eur < 0")
    return _summary_rows(
        orders,
        [
            ("staged_orders", "unique_order_id", ERROR, "repeated"),
            ("staged_orders", "not_null_order_id", ERROR, "null_id"),
            ("staged_orders", "not_null_order_value_eur", ERROR, "null_value"),
            ("staged_orders", "min_order_value_eur", ERROR, "negative_value"),
        ],
    ).unionByName(
        _summary_rows(
            insights,
            [
                ("staged_ad_insights", "unique_spend_date_campaign_id", ERROR, "repeated"),
                ("staged_ad_insights", "min_spend_eur", ERROR, "negative_spend"),
            ],
        )
    )


def report_checks(report: DataFrame) -> DataFrame:
    """The three checks on the report: (relation, check, severity, failures)."""
    counts = _counts(
        report,
        ["report_date"],
        "n_records > 1 and report_date is not null",
        null_date="report_date is null",
        spend_no_orders="meta_spend_eur > 0 and orders = 0",
    )
    return _summary_rows(
        counts,
        [
            ("report", "unique_report_date", ERROR, "repeated"),
            ("report", "not_null_report_date", ERROR, "null_date"),
            ("report", "spend_without_orders", WARN, "spend_no_orders"),
        ],
    )


def with_status(checks: DataFrame) -> DataFrame:
    """Status per check: pass without failures, otherwise the check's severity."""
    return checks.withColumn("status", F.when(F.col("failures") == 0, F.lit(PASS)).otherwise(F.col("severity")))


def quality_summary(staged_orders: DataFrame, staged_insights: DataFrame, report: DataFrame) -> DataFrame:
    """One row for each of the nine checks: (relation, check, severity, failures, status).

    Unique checks count distinct repeated values or tuples, not-null checks count NULL rows,
    range checks count rows below 0, and the spend-without-orders check counts its rows.
    Only spend-without-orders has severity warn; all others are errors. Each relation is
    counted in one pass.
    """
    return with_status(staging_checks(staged_orders, staged_insights).unionByName(report_checks(report)))
