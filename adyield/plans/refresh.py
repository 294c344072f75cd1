"""The nightly refresh, the morning alert and the whole checked daily run.

The refresh stages both raw tables once and stores the result as Parquet, so that checks and the
build read the same rows, and only the columns that they need. It checks them, and replaces the
stored report only when no error-severity check failed. Another form of it sets the rows aside
that fail a check, and goes on with the others. All stored tables can be read by name afterwards.
The alert reads yesterday from the stored report and puts at most one message per run day into
the outbox.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adyield.config import RunParams
from adyield.operators import alerts, quality
from adyield.operators.metrics import daily_ad_spend, daily_orders, first_order_per_customer
from adyield.operators.report import REPORT_SCHEMA, report_from_daily
from adyield.operators.staging import stage_ad_insights, stage_orders
from adyield.plans.build import ReportBuild
from adyield.plans.mornings import morning_decisions
from adyield.session import ensure_checkpoint_dir
from adyield.sources import store

#: Names under which SQL can read what a refresh has stored beside the report.
VIEW_NAMES = {
    "staged_orders": "staged_orders",
    "staged_insights": "staged_ad_insights",
    "first_orders": "first_order_per_customer",
    "daily_orders": "daily_orders",
    "daily_spend": "daily_ad_spend",
}
#: Stored table of the rows that a refresh has set aside, beside the others.
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class RefreshResult:
    report: DataFrame
    staging_checks: list[Row]
    report_checks: list[Row]
    written: bool


def _has_error(rows: list[Row]) -> bool:
    return any(r["status"] == quality.ERROR for r in rows)


def relation_location(report_location: str, relation: str) -> str:
    """Where a refresh keeps a relation that belongs to a report."""
    return f"{report_location}_{relation}"


def build_and_keep(spark: SparkSession, staged_orders: DataFrame, staged_insights: DataFrame, params: RunParams, report_location: str) -> ReportBuild:
    """Store the staged rows and what the report is made of, each computed once, and name them."""

    def kept(relation: str, rows: DataFrame) -> DataFrame:
        location = relation_location(report_location, relation)
        stored = store.replace_table(rows, location)
        store.name_table(spark, VIEW_NAMES[relation], location)
        return stored

    orders, insights = kept("staged_orders", staged_orders), kept("staged_insights", staged_insights)
    first = kept("first_orders", first_order_per_customer(orders))
    by_day = kept("daily_orders", daily_orders(orders, first).coalesce(1))
    spend = kept("daily_spend", daily_ad_spend(insights).coalesce(1))
    report = report_from_daily(spark, spend, by_day, params.start_date, params.resolved_as_of(), params.window_days)
    return ReportBuild(orders, insights, first, by_day, spend, report)


def stage_and_keep(spark: SparkSession, raw_orders: DataFrame, raw_insights: DataFrame, params: RunParams, report_location: str) -> ReportBuild:
    """Stage both sources, and store and name all relations of the report."""
    return build_and_keep(spark, stage_orders(raw_orders, params.tz), stage_ad_insights(raw_insights), params, report_location)


def refresh_report(
    spark: SparkSession,
    raw_orders: DataFrame,
    raw_insights: DataFrame,
    params: RunParams,
    report_location: str,
) -> RefreshResult:
    """Stage, check, build and store the report, which SQL can then read by its table name.

    A staging check failing with severity error stops the run before anything is written,
    leaving the stored report as it was. Otherwise the stored report is replaced in full and
    the three report checks run on it; spend without orders only warns.
    """
    build = stage_and_keep(spark, raw_orders, raw_insights, params, report_location)
    staging = quality.with_status(quality.staging_checks(build.staged_orders, build.staged_insights)).collect()
    if _has_error(staging):
        return RefreshResult(build.report, staging, [], False)
    stored = store.write_report(build.report, report_location)
    store.name_table(spark, params.report_table, report_location)
    checks = quality.with_status(quality.report_checks(stored)).collect()
    return RefreshResult(stored, staging, checks, True)


def _set_aside(spark: SparkSession, staged: DataFrame, relation: str, limits: dict[str, str], location: str) -> tuple[DataFrame, DataFrame]:
    """Store staged rows once, and split them into those that pass all limits and the others.

    The others have the name of the first check that they fail, and their relation.
    """
    failed = F.coalesce(*[F.when(F.expr(broken), F.lit(check)) for check, broken in limits.items()])
    stored = store.replace_table(staged.withColumn("check", failed), location)
    return stored.where("check is null").drop("check"), stored.where("check is not null").withColumn("relation", F.lit(relation))


def refresh_with_quarantine(spark: SparkSession, raw_orders: DataFrame, raw_insights: DataFrame, params: RunParams, report_location: str) -> RefreshResult:
    """Set bad staged rows aside, then check, build and store the report from all others.

    Orders without a value or with one below 0 and ad figures with spend below 0 go to a stored
    table of their own, with the check that they fail; no older version takes their place. The
    report is stored if the remaining data pass all checks of severity error. The stored report,
    the relations behind it and the rows set aside (``<report table>_quarantine``) have names in SQL.
    """
    found = [
        _set_aside(spark, rows, VIEW_NAMES[relation], quality.ROW_LIMITS[relation], relation_location(report_location, f"checked_{relation}"))
        for relation, rows in (("staged_orders", stage_orders(raw_orders, params.tz)), ("staged_insights", stage_ad_insights(raw_insights)))
    ]
    (orders, bad_orders), (insights, bad_insights) = found
    quarantine = relation_location(report_location, QUARANTINE)
    store.replace_table(bad_orders.unionByName(bad_insights, allowMissingColumns=True), quarantine)
    store.name_table(spark, f"{params.report_table}_{QUARANTINE}", quarantine)
    build = build_and_keep(spark, orders, insights, params, report_location)
    checks = quality.quality_summary(build.staged_orders, build.staged_insights, build.report).collect()
    staging, of_report = ([r for r in checks if (r["relation"] == "report") == is_report] for is_report in (False, True))
    if _has_error(checks):
        return RefreshResult(build.report, staging, of_report, False)
    stored = store.write_report(build.report, report_location)
    store.name_table(spark, params.report_table, report_location)
    return RefreshResult(stored, staging, of_report, True)


def daily_roas_alert(
    spark: SparkSession, params: RunParams, report_location: str, outbox_location: str
) -> DataFrame:
    """Judge yesterday from the stored report and put its message into the outbox.

    Returns zero rows for ``no_action``, else one row (report_date, action, text, payload),
    which is also stored under this run's ``as_of``; a rerun replaces it, or takes it back if
    there is nothing to tell any more.
    """
    as_of = params.resolved_as_of()
    yesterday = params.yesterday()
    stored = store.read_current(spark, report_location)
    if stored is None:
        stored = spark.createDataFrame([], REPORT_SCHEMA)
    day = alerts.expected_days(spark, yesterday, yesterday)
    classified = alerts.classify_days(day, alerts.report_yesterday(stored, as_of), params.threshold)
    messages = alerts.route_alerts(classified, params.threshold, params.report_table)
    dated = messages.withColumn("sent_at", F.lit(params.resolved_now())).withColumn("as_of", F.lit(as_of.isoformat()))
    return store.replace_outbox_days(dated, outbox_location, as_of, as_of).select(*store.MESSAGE_COLUMNS)


def alert_outbox_history(spark: SparkSession, raw_orders: DataFrame, raw_insights: DataFrame, params: RunParams, outbox_location: str) -> DataFrame:
    """Store the message of every morning up to ``as_of``, with the figures known that morning.

    Returns one row per run day with a message: (run_date, sent_at, report_date, action, text, payload).
    """
    ensure_checkpoint_dir(spark)
    # One row per run day, which several steps read.
    decisions = morning_decisions(spark, raw_orders, raw_insights, params).checkpoint()
    messages = alerts.route_alerts(decisions, params.threshold, params.report_table)
    dated = messages.join(F.broadcast(decisions.select("report_date", "sent_at", F.col("run_date").cast("string").alias("as_of"))), "report_date")
    first, last = params.start_date + dt.timedelta(days=1), params.resolved_as_of()
    stored = store.replace_outbox_days(dated, outbox_location, first, last)
    return stored.select(F.col("as_of").cast("date").alias("run_date"), "sent_at", *store.MESSAGE_COLUMNS)


def checked_daily_refresh(
    spark: SparkSession,
    raw_orders: DataFrame,
    raw_insights: DataFrame,
    params: RunParams,
    report_location: str,
    outbox_location: str,
) -> DataFrame:
    """The whole daily run: freshness gate, build, checks, then publish only if clean.

    Returns (relation, check, status, published): the two freshness rows, then, unless a
    source is too old, the nine check rows. ``published`` is true exactly when no row is an
    error; only then are the report and yesterday's alert written.
    """
    fresh = quality.source_freshness(
        raw_orders.select("_dlt_load_id"),
        raw_insights.select("_dlt_load_id"),
        params.resolved_now(),
        params.warn_after_seconds,
        params.error_after_seconds,
    ).collect()
    results = [(r["source"], "freshness", r["status"]) for r in fresh]
    if not any(status == quality.ERROR for _, _, status in results):
        build = stage_and_keep(spark, raw_orders, raw_insights, params, report_location)
        checks = quality.quality_summary(build.staged_orders, build.staged_insights, build.report).collect()
        results += [(r["relation"], r["check"], r["status"]) for r in checks]
        if not any(status == quality.ERROR for _, _, status in results):
            store.write_report(build.report, report_location)
            store.name_table(spark, params.report_table, report_location)
            daily_roas_alert(spark, params, report_location, outbox_location)
    published = not any(status == quality.ERROR for _, _, status in results)
    return spark.createDataFrame(
        [(relation, check, status, published) for relation, check, status in results],
        "relation string, check string, status string, published boolean",
    )
