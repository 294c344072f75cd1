"""Ready-made jobs over a folder of raw tables.

Each job takes a Spark session and a folder holding ``shop_orders.parquet``,
``ad_insights.parquet`` and ``load_packages.parquet`` and returns a DataFrame; jobs that
store tables also write them (under ``adyield.store_dir``, else the SQL warehouse folder).

The run parameters are ``DEFAULT_RUN`` unless the session sets ``adyield.<name>``, e.g.
``--conf adyield.as_of=2026-07-02 --conf adyield.now=2026-07-02T05:45:00Z`` for a real
morning run. ``DEFAULT_RUN`` reports as of 2026-07-01 (last report day 2026-06-30), judges
freshness at 2026-07-02 05:45 UTC and keeps an alert history from 2024-12-29 to 2026-07-01.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.config import INSIGHTS_SOURCE, ORDERS_SOURCE, RunParams
from adyield.functions.columns import format_eur as eur
from adyield.functions.columns import format_number_de as num
from adyield.operators import alerts, budget, metrics, quality, report, staging
from adyield.plans import incremental, mornings, refresh
from adyield.plans.build import ReportBuild, build_over_all_days, build_report
from adyield.session import run_params, table_location
from adyield.sources import store, tables
from adyield.streaming import alerts as alert_stream
from adyield.streaming import staged as streams

DEFAULT_RUN = RunParams(
    start_date=dt.date(2025, 1, 1),
    as_of=dt.date(2026, 7, 1),
    now=dt.datetime(2026, 7, 2, 5, 45, 0),
    alert_days_from=dt.date(2024, 12, 29),
    alert_days_to=dt.date(2026, 7, 1),
)


#: Stored table that receives the alert messages, one partition per run day.
OUTBOX_TABLE = "alert_outbox"


def params(spark: SparkSession) -> RunParams:
    """The run parameters: ``DEFAULT_RUN`` with session overrides."""
    return run_params(spark, DEFAULT_RUN)


def _raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.ORDERS_TABLE)


def _raw_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.INSIGHTS_TABLE)


def _staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_orders(_raw_orders(spark, source_dir), params(spark).tz)


def _staged_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_ad_insights(_raw_insights(spark, source_dir))


def _build(spark: SparkSession, source_dir: str) -> ReportBuild:
    return build_report(spark, _raw_orders(spark, source_dir), _raw_insights(spark, source_dir), params(spark))


def _spine(spark: SparkSession) -> DataFrame:
    p = params(spark)
    return report.date_spine(spark, p.start_date, p.resolved_as_of())


def _bounds(spark: SparkSession):
    p = params(spark)
    return report.calendar_bounds(p.start_date, p.resolved_as_of())


def _filled(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return report.zero_fill(report.report_days(_spine(spark), b.daily_spend, b.daily_orders, _bounds(spark)))


def _classified(spark: SparkSession, source_dir: str) -> DataFrame:
    p = params(spark)
    first, last = p.alert_days()
    expected = alerts.expected_days(spark, first, last)
    return alerts.classify_days(expected, _build(spark, source_dir).report, p.threshold)


# Scans and versions


def scan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """All raw order rows of all loads, with the six columns the report uses."""
    return tables.read_orders(spark, source_dir)


def scan_ad_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """All raw campaign-day rows of all loads, with the six columns the report uses."""
    return tables.read_ad_insights(spark, source_dir)


def latest_order_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole raw row of each order from its newest load."""
    return staging.latest_order_version(_raw_orders(spark, source_dir))


def latest_insight_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole raw row of each day and campaign from its newest load."""
    return staging.latest_insight_version(_raw_insights(spark, source_dir))


# Staging and intermediate relations


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders, one row per order from its newest load."""
    return _staged_orders(spark, source_dir)


def stage_ad_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ad figures, one row per day and campaign from its newest load."""
    return _staged_insights(spark, source_dir)


def identified_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders of known customers only."""
    return metrics.identified_orders(_staged_orders(spark, source_dir))


def first_order_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's first business day over the whole order history."""
    return metrics.first_order_per_customer(_staged_orders(spark, source_dir))


def orders_with_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with their customer's first order day."""
    return metrics.orders_with_first_order(_staged_orders(spark, source_dir))


def daily_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per business day, guests included."""
    return metrics.daily_order_count(_staged_orders(spark, source_dir))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of per-order rounded values per business day."""
    return metrics.daily_revenue(_staged_orders(spark, source_dir))


def daily_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose first order ever falls on the business day."""
    return metrics.daily_new_customers(_staged_orders(spark, source_dir))


def daily_guest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without a customer id per business day."""
    return metrics.daily_guest_orders(_staged_orders(spark, source_dir))


def daily_discount_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with a non-blank discount code per business day."""
    return metrics.daily_discount_orders(_staged_orders(spark, source_dir))


def daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """All order measures per business day."""
    return _build(spark, source_dir).daily_orders


def daily_ad_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, impressions and clicks per day over all campaigns."""
    return metrics.daily_ad_spend(_staged_insights(spark, source_dir))


# The report


def spine_join_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report calendar with each day's summed ad figures, before zero fill."""
    return report.spine_join_spend(_spine(spark), daily_ad_spend(spark, source_dir), _bounds(spark))


def spine_join_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report calendar with each day's order measures, before zero fill."""
    return report.spine_join_orders(_spine(spark), daily_orders(spark, source_dir), _bounds(spark))


def zero_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight daily measures on every report day, 0 where a day has no data."""
    return _filled(spark, source_dir)


def blended_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily blended ROAS: all revenue over ad spend, NULL without spend."""
    return report.blended_roas(_filled(spark, source_dir))


def blended_cac(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily blended CAC: ad spend over new customers, NULL without new customers."""
    return report.blended_cac(_filled(spark, source_dir))


def rolling_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day sums of revenue, spend and new customers."""
    return report.rolling_sums(_filled(spark, source_dir), params(spark).window_days)


def rolling_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day ROAS as a ratio of trailing sums."""
    return report.rolling_roas(rolling_sums(spark, source_dir))


def rolling_cac(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day CAC as a ratio of trailing sums."""
    return report.rolling_cac(rolling_sums(spark, source_dir))


def daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gap-free 13-column daily report."""
    return _build(spark, source_dir).report


def report_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily report in calendar order."""
    return report.report_by_date(daily_report(spark, source_dir))


def weekly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily report rolled up to ISO weeks."""
    return budget.weekly_report(daily_report(spark, source_dir))


def report_from_completed_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily report without the rows of load packages that never completed."""
    packages = tables.read_load_packages(spark, source_dir).where("status = 0")
    loads = packages.select(F.col("load_id").alias("_dlt_load_id"))
    raw = [read(spark, source_dir).join(loads, "_dlt_load_id", "left_semi") for read in (_raw_orders, _raw_insights)]
    return build_report(spark, *raw, params(spark)).report


def cohort_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each month's new customers have brought since, against that month's ad spend."""
    build = _build(spark, source_dir)
    return budget.cohort_payback(build.staged_orders, build.daily_spend, params(spark).resolved_as_of())


def format_number_de(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report ratios as German display text."""
    return daily_report(spark, source_dir).select(
        "report_date",
        num(F.col("blended_roas")).alias("blended_roas_de"),
        num(F.col("blended_roas_7d")).alias("blended_roas_7d_de"),
    )


def format_eur(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report money figures as German euro display text."""
    return daily_report(spark, source_dir).select(
        "report_date",
        eur(F.col("meta_spend_eur")).alias("meta_spend_de"),
        eur(F.col("revenue_eur")).alias("revenue_de"),
        eur(F.col("blended_cac_eur")).alias("cac_de"),
        eur(F.col("blended_cac_7d_eur")).alias("cac_7d_de"),
    )


# Alerts


def report_yesterday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yesterday's report row with the seven columns the alert reads."""
    return alerts.report_yesterday(daily_report(spark, source_dir), params(spark).resolved_as_of())


def missing_report_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected days without a report row: the condition of the missing-data alert."""
    p = params(spark)
    first, last = p.alert_days()
    return alerts.missing_report_days(alerts.expected_days(spark, first, last), daily_report(spark, source_dir))


def classify_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert action for every expected day."""
    return _classified(spark, source_dir).select("report_date", "action")


def roas_alert_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ROAS alert message for every day whose ROAS fell below the threshold."""
    return alerts.roas_alert_payload(_classified(spark, source_dir), params(spark).threshold)


def data_warning_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warning for every day with ad spend but no order."""
    return alerts.data_warning_payload(_classified(spark, source_dir))


def missing_data_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The constant warning for every expected day without a report row."""
    return alerts.missing_data_payload(_classified(spark, source_dir), params(spark).report_table)


def route_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The message for every day that needs one: the alert history."""
    p = params(spark)
    return alerts.route_alerts(_classified(spark, source_dir), p.threshold, p.report_table)


# Checks


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids occurring in more than one raw row, with their row count."""
    return quality.check_unique(scan_orders(spark, source_dir), "order_id")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders whose id or value is NULL."""
    return quality.check_not_null(_staged_orders(spark, source_dir), ["order_id", "order_value_eur"]).select(
        "order_id", "customer_id", "order_date", "order_value_eur"
    )


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order values and ad spend below zero."""
    return quality.staged_range_violations(_staged_orders(spark, source_dir), _staged_insights(spark, source_dir))


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """(date, campaign) pairs occurring in more than one raw row."""
    return quality.check_unique_combination(scan_ad_insights(spark, source_dir), ["date", "campaign_id"])


def check_spend_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report days with ad spend but not a single order (a warning)."""
    return quality.check_spend_without_orders(daily_report(spark, source_dir))


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per data check with severity, failure count and status."""
    b = build_over_all_days(spark, _raw_orders(spark, source_dir), _raw_insights(spark, source_dir), params(spark))
    return quality.quality_summary(b.staged_orders, b.staged_insights, b.report)


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age of each source's newest load (from its load ids), graded pass, warn or error."""
    p = params(spark)
    return quality.source_freshness(
        scan_orders(spark, source_dir).select("_dlt_load_id"),
        scan_ad_insights(spark, source_dir).select("_dlt_load_id"),
        p.resolved_now(),
        p.warn_after_seconds,
        p.error_after_seconds,
    )


def incomplete_load_packages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose load package never completed, counted per source and load id."""
    return quality.incomplete_load_packages(
        scan_orders(spark, source_dir).select("_dlt_load_id"),
        scan_ad_insights(spark, source_dir).select("_dlt_load_id"),
        tables.read_load_packages(spark, source_dir),
    )


def source_freshness_by_load_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freshness from the loader's record of completed packages."""
    p = params(spark)
    return quality.source_freshness_by_load_time(
        spark,
        tables.read_load_packages(spark, source_dir),
        p.resolved_now(),
        p.warn_after_seconds,
        p.error_after_seconds,
    )


# Stored tables and whole runs


def _locations(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """Where the report and the alerts of one source folder are stored, so sources never mix."""
    key = _source_key(spark, source_dir)
    return table_location(spark, f"{params(spark).report_table}_{key}"), table_location(spark, f"{OUTBOX_TABLE}_{key}")


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store staged and intermediate relations under names for SQL; returns each one's row count."""
    report_location, _ = _locations(spark, source_dir)
    refresh.stage_and_keep(spark, _raw_orders(spark, source_dir), _raw_insights(spark, source_dir), params(spark), report_location)
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("view"), "n_rows") for n in sorted(refresh.VIEW_NAMES.values())]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly build: stage, check, build and (if the checks allow) store the report."""
    report_location, _ = _locations(spark, source_dir)
    result = refresh.refresh_report(
        spark, _raw_orders(spark, source_dir), _raw_insights(spark, source_dir), params(spark), report_location
    )
    return result.report


#: Stored report of the refresh that sets bad rows aside.
ACCEPTED_REPORT = "report_accepted"


def refresh_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly build that sets bad rows aside, so that a checked report is stored every day."""
    p = params(spark).with_(report_table=ACCEPTED_REPORT)
    location = table_location(spark, f"{ACCEPTED_REPORT}_{_source_key(spark, source_dir)}")
    return refresh.refresh_with_quarantine(spark, _raw_orders(spark, source_dir), _raw_insights(spark, source_dir), p, location).report


#: The morning job's own report, which no check withholds.
MORNING_REPORT = "report_morning"


def daily_roas_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The morning job: judges yesterday from a stored report of its own.

    The report is built when it doesn't reach yesterday yet, so once a day. The reports that the
    refresh jobs guard are neither read nor written, since their checks may have refused the
    latest data.
    """
    _, outbox_location = _locations(spark, source_dir)
    location = table_location(spark, f"{MORNING_REPORT}_{_source_key(spark, source_dir)}")
    stored = store.read_current(spark, location)
    if stored is None or alerts.report_yesterday(stored, params(spark).resolved_as_of()).isEmpty():
        store.write_report(_build(spark, source_dir).report, location)
    return refresh.daily_roas_alert(spark, params(spark), location, outbox_location)


def alert_outbox_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message of the morning job, as the data loaded by that morning called for it."""
    _, outbox_location = _locations(spark, source_dir)
    return refresh.alert_outbox_history(spark, _raw_orders(spark, source_dir), _raw_insights(spark, source_dir), params(spark), outbox_location)


def alert_hindsight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose alert decision no longer holds: false alarms and missed alerts."""
    p = params(spark)
    decided = mornings.morning_decisions(spark, _raw_orders(spark, source_dir), _raw_insights(spark, source_dir), p)
    days = alerts.expected_days(spark, p.start_date, p.yesterday())
    return mornings.changed_decisions(decided, alerts.classify_days(days, _build(spark, source_dir).report, p.threshold))


def checked_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freshness gate, build, checks; publish report and alert only if nothing failed."""
    report_location, outbox_location = _locations(spark, source_dir)
    return refresh.checked_daily_refresh(
        spark,
        _raw_orders(spark, source_dir),
        _raw_insights(spark, source_dir),
        params(spark),
        report_location,
        outbox_location,
    )


# Incremental jobs

#: Packages merged per commit when a job catches up on a long history.
CATCH_UP_PACKAGES_PER_COMMIT = 128
#: The stored report of ``incremental_report_refresh`` first covers packages below this load
#: number (2026-01-01 00:00 UTC), then takes in all later ones.
INCREMENTAL_SPLIT = 1767225600


#: Layout version of the stored incremental and streaming state.
STATE_VERSION = "3"


def _source_key(spark: SparkSession, source_dir: str) -> str:
    """What stored state belongs to: its layout, the source folder and the time zone.

    New load files don't change it, so state is carried on. After raw tables were replaced, set
    ``adyield.state_label`` to a new value to begin anew.
    """
    folder = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    parts = [STATE_VERSION, folder, params(spark).tz, spark.conf.get("adyield.state_label", "")]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:12]


def _state(spark: SparkSession, kind: str, source_dir: str) -> incremental.IncrementalStore:
    """Stored state of one kind of job for one source folder, so inputs never mix."""
    return incremental.IncrementalStore(table_location(spark, f"{kind}_{_source_key(spark, source_dir)}"))


def upsert_staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every order load package into the stored staged orders; returns the table."""
    st = _state(spark, "upsert_orders", source_dir)
    p = params(spark)
    incremental.upsert_packages(
        spark,
        st,
        _raw_orders(spark, source_dir),
        ORDERS_SOURCE,
        lambda rows: incremental.merge_orders(spark, st, rows, p.tz),
        CATCH_UP_PACKAGES_PER_COMMIT,
    )
    return incremental.read_staged_orders(spark, st)


def upsert_staged_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every ad-figure load package into the stored staged insights; returns the table."""
    st = _state(spark, "upsert_insights", source_dir)
    incremental.upsert_packages(
        spark,
        st,
        _raw_insights(spark, source_dir),
        INSIGHTS_SOURCE,
        lambda rows: incremental.merge_insights(spark, st, rows),
        CATCH_UP_PACKAGES_PER_COMMIT,
    )
    return incremental.read_staged_insights(spark, st)


def incremental_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the stored report from older packages, then refresh it with the newer ones."""
    st = _state(spark, "incremental", source_dir)
    p = params(spark)
    raw_orders, raw_insights = _raw_orders(spark, source_dir), _raw_insights(spark, source_dir)
    incremental.refresh_incremental(spark, st, raw_orders, raw_insights, p, below=INCREMENTAL_SPLIT)
    return incremental.refresh_incremental(spark, st, raw_orders, raw_insights, p)


# Streaming jobs


def _stream_checkpoint(st: incremental.IncrementalStore) -> str:
    """The stream's progress lives beside the state it writes, so the two never part: a
    checkpoint that outlived its state would skip input the state never received."""
    return st.path("_stream_checkpoint")


def _raw_stream(spark: SparkSession, source_dir: str, table: str, columns) -> DataFrame:
    """A raw table as a stream: a folder of load files directly, a single file via its folder."""
    location = tables.table_path(source_dir, table)
    name = os.path.basename(location)
    row = spark.read.parquet(location).select("_metadata.file_path").first()
    if row is None or row[0].endswith("/" + name):
        return streams.raw_stream(spark, source_dir, columns, file_pattern=name)
    return streams.raw_stream(spark, location, columns)


def stream_staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw orders into the stored staged orders; returns the table once caught up."""
    st = _state(spark, "stream_orders", source_dir)
    orders = _raw_stream(spark, source_dir, tables.ORDERS_TABLE, tables.ORDER_COLUMNS)
    streams.stream_staged_orders(spark, st, orders, params(spark).tz, _stream_checkpoint(st))
    return incremental.read_staged_orders(spark, st)


def stream_staged_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw ad figures into the stored staged insights; returns the table once caught up."""
    st = _state(spark, "stream_insights", source_dir)
    insights = _raw_stream(spark, source_dir, tables.INSIGHTS_TABLE, tables.INSIGHT_COLUMNS)
    streams.stream_staged_insights(spark, st, insights, _stream_checkpoint(st))
    return incremental.read_staged_insights(spark, st)


def _stream_report(spark: SparkSession, st: incremental.IncrementalStore, source_dir: str, alerts_location: str | None = None) -> DataFrame:
    orders = _raw_stream(spark, source_dir, tables.ORDERS_TABLE, tables.ORDER_COLUMNS)
    insights = _raw_stream(spark, source_dir, tables.INSIGHTS_TABLE, tables.INSIGHT_COLUMNS)
    streams.stream_daily_report(spark, st, orders, insights, params(spark), _stream_checkpoint(st), alerts_location=alerts_location)
    # Without new rows no batch runs, but the calendar may have moved on.
    return incremental.write_stored_report(spark, st, params(spark))


def stream_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both raw tables into the stored report; returns the report once caught up."""
    return _stream_report(spark, _state(spark, "stream_report", source_dir), source_dir)


def stream_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both raw tables into the alert history; returns the current alerts once caught up."""
    st = _state(spark, "stream_alerts", source_dir)
    location = st.path("alerts")
    alert_stream.update_alerts(spark, _stream_report(spark, st, source_dir, location), params(spark), location)
    return alert_stream.current_alerts(spark, location)
