"""Incremental maintenance: merge load packages into stored tables and update the report.

Stored state lives under one root folder:

- ``staged_orders`` and ``staged_ad_insights``: the cleaned newest version per key, with its
  ``_load_number``, partitioned by the ISO week of the business day (``_week``);
- ``first_orders``: each customer's first order day, partitioned by its week;
- ``daily_orders`` and ``daily_spend``: one row per day;
- ``report_daily``: the report, rebuilt from the two day tables (one row per day);
- ``package_log``: an append-only record of which load packages were started, merged and
  reported.

The tables by week are never overwritten. A merge writes the weeks it changes to a folder of its
own, and a short record then names that folder as the current one for these weeks. Up to the
record, readers see the old rows; from it on, the new ones. Folders that no week uses any more
are listed by ``superseded_folders``, for the operator to remove.

A merge keeps, per key, the row with the highest load number using the same rule as the
batch staging, so merging packages one by one, in groups or in any order gives exactly the
batch result, and merging a package twice changes nothing. Only the week partitions that hold
an old or a new version of a merged key are rewritten (a daily package mostly touches the last
four to five weeks: late orders and ad corrections reach back about a month);
daily measures are recomputed only for the days of those versions and for the old and new
first-order days of the customers involved (a late order
can move a customer's first day and with it new-customer counts on two days). A package is logged
as started before its merge writes. If a run stops anywhere from there to the report, the next run
finds a package that was started and never reported, and rebuilds the derived tables from the
stored staged tables.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adyield.config import INSIGHTS_SOURCE, ORDERS_SOURCE, RunParams
from adyield.functions.columns import load_number
from adyield.operators.metrics import daily_ad_spend, daily_orders, first_order_per_customer
from adyield.operators.report import report_from_daily
from adyield.operators.staging import (
    INSIGHT_KEY,
    LOAD_COL,
    ORDER_KEY,
    STAGED_INSIGHT_COLUMNS,
    STAGED_ORDER_COLUMNS,
    clean_insight_rows,
    clean_order_rows,
    dedupe_staged_insights,
    dedupe_staged_orders,
)
from adyield.session import ensure_checkpoint_dir
from adyield.sources import store

#: Partition column of the stored tables: the Monday of the ISO week of the row's day. A daily
#: package touches about a month of days (late orders, edits, ad corrections), so weekly
#: partitions rewrite about that month and not more, with about 52 partition folders a year.
PERIOD = "_week"
#: The week of rows without a day.
NO_WEEK = dt.date(1970, 1, 5)
#: Partition column above the weeks: the folder of the merge that wrote them.
FOLDER = "merge"

STARTED = "started"
MERGED = "merged"
REPORTED = "reported"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("step", T.StringType()),
    ]
)
#: Which folder holds a week's rows; the highest number counts.
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField(PERIOD, T.DateType()),
        T.StructField("number", T.LongType()),
        T.StructField(FOLDER, T.StringType()),
    ]
)
_LOAD_T = T.DecimalType(18, 8)
STAGED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("created_at_utc", T.TimestampNTZType()),
        T.StructField("order_value_eur", T.DecimalType(18, 2)),
        T.StructField("discount_code", T.StringType()),
        T.StructField(LOAD_COL, _LOAD_T),
        T.StructField("order_date", T.DateType()),
        T.StructField(PERIOD, T.DateType()),
    ]
)
STAGED_INSIGHT_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("spend_eur", T.DecimalType(18, 2)),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField(LOAD_COL, _LOAD_T),
        T.StructField("spend_date", T.DateType()),
        T.StructField(PERIOD, T.DateType()),
    ]
)
FIRST_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_order_date", T.DateType()),
        T.StructField(PERIOD, T.DateType()),
    ]
)


@dataclass(frozen=True)
class IncrementalStore:
    """Locations of the stored state under one root folder."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def staged_orders(self) -> str:
        return self.path("staged_orders")

    @property
    def staged_insights(self) -> str:
        return self.path("staged_ad_insights")

    @property
    def first_orders(self) -> str:
        return self.path("first_orders")

    @property
    def daily_orders(self) -> str:
        return self.path("daily_orders")

    @property
    def daily_spend(self) -> str:
        return self.path("daily_spend")

    @property
    def report(self) -> str:
        return self.path("report_daily")

    @property
    def package_log(self) -> str:
        return self.path("package_log")


@dataclass(frozen=True)
class MergeResult:
    """What a merge touched: prior versions of the merged keys, the winners, their days."""

    previous: DataFrame
    winners: DataFrame
    days: list


# Package log


def read_log(spark: SparkSession, st: IncrementalStore) -> DataFrame:
    log = store.read_table(spark, st.package_log, LOG_SCHEMA)
    return log if log is not None else spark.createDataFrame([], LOG_SCHEMA)


def append_log(spark: SparkSession, st: IncrementalStore, source: str, load_ids: Sequence[str], step: str) -> None:
    if not load_ids:
        return
    rows = spark.createDataFrame([(source, lid, step) for lid in load_ids], LOG_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(st.package_log)


def pending_packages(
    spark: SparkSession, raw: DataFrame, source: str, st: IncrementalStore, below: float | None = None
) -> list[str]:
    """Load ids present in ``raw`` and not yet merged, in ascending load number.

    Packages arrive once or twice a day per source, so the list is bounded by the calendar
    and is safe to bring to the driver.
    """
    ids = raw.select("_dlt_load_id").distinct()
    if below is not None:
        ids = ids.where(load_number(F.col("_dlt_load_id")) < F.lit(below))
    merged = read_log(spark, st).where((F.col("source") == source) & (F.col("step") == MERGED))
    pending = ids.join(merged.select(F.col("load_id").alias("_dlt_load_id")), "_dlt_load_id", "left_anti")
    rows = pending.orderBy(load_number(F.col("_dlt_load_id"))).collect()
    return [r[0] for r in rows]


def unreported_packages(spark: SparkSession, st: IncrementalStore) -> bool:
    """True when an earlier run began to merge packages but stopped before updating the report."""
    log = read_log(spark, st)
    begun = log.where(F.col("step").isin(STARTED, MERGED)).select("source", "load_id")
    reported = log.where(F.col("step") == REPORTED).select("source", "load_id")
    return not begun.join(reported, ["source", "load_id"], "left_anti").isEmpty()


def _package_rows(raw: DataFrame, load_ids: Sequence[str]) -> DataFrame:
    # The package ids of one commit form a small, calendar-bounded list.
    return raw.where(F.col("_dlt_load_id").isin(list(load_ids)))


# Merging into partitioned stored tables


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: T.StructType) -> DataFrame:
    return df if df is not None else _empty(spark, schema)


def _with_period(df: DataFrame, day_col: str) -> DataFrame:
    return df.withColumn(PERIOD, F.coalesce(F.trunc(F.col(day_col), "week"), F.lit(NO_WEEK)))


def _periods(days: list) -> list:
    return sorted({NO_WEEK if d is None else d - dt.timedelta(days=d.weekday()) for d in days})


def _by_period(df: DataFrame) -> DataFrame:
    """Group rows by week for writing; adaptive execution splits a large week into files."""
    return df.hint("rebalance", PERIOD)


def _current_folders(spark: SparkSession, location: str) -> dict[dt.date, tuple[int, str]]:
    """The number and name of the folder that holds each stored week; bounded by the calendar."""
    record = store.read_table(spark, f"{location}_current", CURRENT_SCHEMA)
    if record is None:
        return {}
    newest = record.groupBy(PERIOD).agg(F.max(F.struct("number", FOLDER)).alias("newest"))
    return {r[PERIOD]: (r["number"], r[FOLDER]) for r in newest.select(PERIOD, "newest.*").collect()}


def _write_weeks(df: DataFrame, location: str) -> str:
    """Write rows by week to a new folder of the table, which no reader sees yet."""
    folder = uuid.uuid4().hex
    _by_period(df).write.partitionBy(PERIOD).parquet(os.path.join(location, f"{FOLDER}={folder}"))
    return folder


def _make_current(spark: SparkSession, location: str, folder: str, periods: list) -> None:
    """Let readers take exactly the weeks ``periods`` from a folder, also those without rows."""
    number = 1 + max((n for n, _ in _current_folders(spark, location).values()), default=0)
    rows = spark.createDataFrame([(p, number, folder) for p in periods], CURRENT_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{location}_current")


def _replace_weeks(df: DataFrame, location: str, periods: list) -> None:
    """Replace exactly the weeks ``periods``; a stop at any point leaves all old or all new rows."""
    _make_current(df.sparkSession, location, _write_weeks(df, location), periods)


def superseded_folders(spark: SparkSession, location: str) -> DataFrame:
    """Folders of a stored table that hold no week's current rows: (merge,).

    Remove them while no merge runs and no job reads the table.
    """
    record = store.read_table(spark, f"{location}_current", CURRENT_SCHEMA)
    if record is None:
        return spark.createDataFrame([], f"{FOLDER} string")
    newest = record.groupBy(PERIOD).agg(F.max(F.struct("number", FOLDER)).alias("newest"))
    return record.select(FOLDER).distinct().join(newest.select(f"newest.{FOLDER}"), FOLDER, "left_anti")


def _read_state(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame | None:
    """A stored table by week, or None before the first write."""
    current = _current_folders(spark, location)
    if not current:
        return None
    folders = sorted({folder for _, folder in current.values()})
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField(FOLDER, T.StringType())]))
    rows = reader.option("basePath", location).parquet(*[os.path.join(location, f"{FOLDER}={f}") for f in folders])
    week = F.concat_ws(" ", FOLDER, F.col(PERIOD).cast("string"))
    return rows.where(week.isin([f"{folder} {period}" for period, (_, folder) in current.items()])).drop(FOLDER)


def _state_or_empty(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    df = _read_state(spark, location, schema)
    return _or_empty(spark, df, schema)


def merge_partitioned(
    spark: SparkSession,
    location: str,
    rows: DataFrame,
    keys: Sequence[str],
    day_col: str,
    schema: T.StructType,
    dedupe,
) -> MergeResult:
    """Merge cleaned rows (with ``_load_number``) into a table partitioned by week.

    The winner per key is the highest load number (ties broken as in batch staging). Only
    weeks that hold a prior or a new version of a merged key are rewritten. The merged versions
    are checkpointed, since several later steps read them.
    """
    columns = [c for c in schema.fieldNames() if c != PERIOD]
    incoming = dedupe(rows.select(*columns)).checkpoint(eager=True)
    current = _read_state(spark, location, schema)
    if current is None:
        # Nothing stored yet: the newest incoming version of each key is the winner.
        days = [r[0] for r in incoming.select(day_col).distinct().collect()]
        if days:
            _replace_weeks(_with_period(incoming, day_col), location, _periods(days))
        return MergeResult(_empty(spark, schema).select(*columns), incoming, days)
    # A narrow scan of keys and weeks finds where prior versions live; whole rows are then
    # read only from those weeks. The week list is bounded by the calendar.
    hit = current.select(*keys, PERIOD).join(incoming.select(*keys), list(keys), "left_semi")
    old_periods = [r[0] for r in hit.select(PERIOD).distinct().collect()]
    previous = (
        current.where(F.col(PERIOD).isin(old_periods))
        .select(*columns)
        .join(incoming.select(*keys), list(keys), "left_semi")
        .checkpoint(eager=True)
    )
    winners = dedupe(incoming.unionByName(previous)).select(*columns).checkpoint(eager=True)
    # Distinct days of the merged keys: bounded by the calendar, safe to collect.
    days = [r[0] for r in previous.select(day_col).union(winners.select(day_col)).distinct().collect()]
    if not days:
        return MergeResult(previous, winners, days)
    kept = current.where(F.col(PERIOD).isin(_periods(days))).select(*columns)
    kept = kept.join(winners.select(*keys), list(keys), "left_anti")
    _replace_weeks(_with_period(kept.unionByName(winners), day_col), location, _periods(days))
    return MergeResult(previous, winners, days)


def merge_orders(spark: SparkSession, st: IncrementalStore, raw_rows: DataFrame, tz: str) -> MergeResult:
    """Merge raw order rows into the stored staged orders."""
    rows = clean_order_rows(raw_rows, tz, text_key=True)
    return merge_partitioned(spark, st.staged_orders, rows, ORDER_KEY, "order_date", STAGED_ORDER_SCHEMA, dedupe_staged_orders)


def merge_insights(spark: SparkSession, st: IncrementalStore, raw_rows: DataFrame) -> MergeResult:
    """Merge raw ad-figure rows into the stored staged insights."""
    rows = clean_insight_rows(raw_rows)
    return merge_partitioned(
        spark, st.staged_insights, rows, INSIGHT_KEY, "spend_date", STAGED_INSIGHT_SCHEMA, dedupe_staged_insights
    )


def read_staged_orders(spark: SparkSession, st: IncrementalStore) -> DataFrame:
    return _state_or_empty(spark, st.staged_orders, STAGED_ORDER_SCHEMA).select(*STAGED_ORDER_COLUMNS)


def read_first_orders(spark: SparkSession, st: IncrementalStore) -> DataFrame:
    return _state_or_empty(spark, st.first_orders, FIRST_ORDER_SCHEMA).select("customer_id", "first_order_date")


def read_staged_insights(spark: SparkSession, st: IncrementalStore) -> DataFrame:
    return _state_or_empty(spark, st.staged_insights, STAGED_INSIGHT_SCHEMA).select(*STAGED_INSIGHT_COLUMNS)


def upsert_packages(
    spark: SparkSession,
    st: IncrementalStore,
    raw: DataFrame,
    source: str,
    merge,
    packages_per_commit: int | None = 1,
    below: float | None = None,
) -> list[MergeResult]:
    """Merge pending packages of one source in ascending load number.

    Each commit merges up to ``packages_per_commit`` packages (None: all that are pending), writes
    the merged table and records the packages as merged. Since the newest load wins per key whatever the order
    of merging, a commit of several packages stores exactly what merging them one at a time
    would; the grouping only saves jobs when catching up on a long history.
    """
    ensure_checkpoint_dir(spark)
    pending = pending_packages(spark, raw, source, st, below)
    size = packages_per_commit or max(1, len(pending))
    results = []
    for i in range(0, len(pending), size):
        group = pending[i : i + size]
        append_log(spark, st, source, group, STARTED)
        results.append(merge(_package_rows(raw, group)))
        append_log(spark, st, source, group, MERGED)
    return results


# Derived tables and the report


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _replace_day_rows(spark: SparkSession, location: str, fresh: DataFrame, day_col: str, days: list, schema) -> None:
    """Replace the rows of ``days`` in a small day-grain table (one row per day)."""
    current = store.read_table(spark, location, schema)
    if current is None:
        merged = fresh
    else:
        merged = current.where(~F.col(day_col).isin(days)).unionByName(fresh.select(*schema.fieldNames()))
    merged.select(*schema.fieldNames()).coalesce(1).checkpoint(eager=True).write.mode("overwrite").parquet(location)


DAILY_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue_eur", T.DecimalType(18, 2)),
        T.StructField("new_customers", T.LongType()),
        T.StructField("orders_without_customer", T.LongType()),
        T.StructField("orders_with_discount", T.LongType()),
    ]
)
DAILY_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("spend_date", T.DateType()),
        T.StructField("spend_eur", T.DecimalType(18, 2)),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
    ]
)


def rebuild_derived(spark: SparkSession, st: IncrementalStore) -> None:
    """Recompute first orders and both day tables from the stored staged tables."""
    staged = read_staged_orders(spark, st)
    first = first_order_per_customer(staged).checkpoint(eager=True)
    days = [r[0] for r in first.select("first_order_date").distinct().collect()]
    stored = _current_folders(spark, st.first_orders)
    _replace_weeks(_with_period(first, "first_order_date"), st.first_orders, sorted({*_periods(days), *stored}))
    daily_orders(staged, first).coalesce(1).write.mode("overwrite").parquet(st.daily_orders)
    daily_ad_spend(read_staged_insights(spark, st)).coalesce(1).write.mode("overwrite").parquet(st.daily_spend)


def _days_filter(day_col: str, days: list):
    """Rows of ``days``: prunes week partitions first, then filters the days."""
    return F.col(PERIOD).isin(_periods(days)) & F.col(day_col).isin(days)


def _new_first_orders(spark: SparkSession, st: IncrementalStore, merge: MergeResult, first_now: DataFrame):
    """Customers whose first order day a merge changed, with their old and new days.

    Added versions can only move a first day earlier, so for most customers the new day
    is the earlier of the stored day and the added days. Only a customer who lost the
    version holding their stored first day (its day or customer changed) can move later;
    those few are recomputed from the stored staged orders, which is skipped entirely when
    there are none.
    """
    prev = merge.previous.select("order_id", F.col("customer_id").alias("p_customer"), F.col("order_date").alias("p_day"))
    win = merge.winners.select("order_id", F.col("customer_id").alias("w_customer"), F.col("order_date").alias("w_day"))
    paired = prev.join(win, "order_id", "left")
    removed = paired.where(
        F.col("p_customer").isNotNull()
        & (
            F.col("w_customer").isNull()
            | (F.col("w_customer") != F.col("p_customer"))
            | (F.col("w_day") != F.col("p_day"))
        )
    ).select(F.col("p_customer").alias("customer_id"), F.col("p_day").alias("order_date")).distinct()
    # One row per customer, and above one per customer and day, before anything is joined by customer:
    # a single account may hold a large share of the merged orders.
    added = (
        win.where(F.col("w_customer").isNotNull())
        .groupBy(F.col("w_customer").alias("customer_id"))
        .agg(F.min("w_day").alias("order_date"))
    )
    customers = removed.select("customer_id").union(added.select("customer_id")).distinct()
    old_first = (
        first_now.select("customer_id", "first_order_date").join(customers, "customer_id", "left_semi").checkpoint(eager=True)
    )
    risky = (
        removed.join(old_first, "customer_id")
        .where(F.col("order_date") == F.col("first_order_date"))
        .select("customer_id")
        .distinct()
        .checkpoint(eager=True)
    )
    safe = old_first.select("customer_id", F.col("first_order_date").alias("order_date")).unionByName(added)
    new_first = (
        safe.join(risky, "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    if not risky.isEmpty():
        staged = _state_or_empty(spark, st.staged_orders, STAGED_ORDER_SCHEMA)
        mine = staged.select(*STAGED_ORDER_COLUMNS).join(risky, "customer_id", "left_semi")
        new_first = new_first.unionByName(first_order_per_customer(mine))
    # Keep only customers whose first day changed (or who appear or disappear).
    compared = old_first.withColumnRenamed("first_order_date", "old_day").join(
        new_first.withColumnRenamed("first_order_date", "new_day"), "customer_id", "full"
    )
    changed = compared.where(~F.col("old_day").eqNullSafe(F.col("new_day"))).checkpoint(eager=True)
    return (
        changed.select("customer_id"),
        changed.where(F.col("old_day").isNotNull()).select("customer_id", F.col("old_day").alias("first_order_date")),
        changed.where(F.col("new_day").isNotNull()).select("customer_id", F.col("new_day").alias("first_order_date")),
    )


def update_orders_derived(spark: SparkSession, st: IncrementalStore, merges: list[MergeResult]) -> None:
    """Update first orders and daily order measures for what the merges touched."""
    if not any(m.days for m in merges):
        return
    first_days: set = set()
    for merge in merges:
        if not merge.days:
            continue
        first_now = _state_or_empty(spark, st.first_orders, FIRST_ORDER_SCHEMA)
        customers, old_first, new_first = _new_first_orders(spark, st, merge, first_now)
        changed = [
            r[0]
            for r in old_first.select("first_order_date").union(new_first.select("first_order_date")).distinct().collect()
        ]
        if changed:
            kept = (
                first_now.where(F.col(PERIOD).isin(_periods(changed)))
                .select("customer_id", "first_order_date")
                .join(customers, "customer_id", "left_anti")
            )
            _replace_weeks(_with_period(kept.unionByName(new_first), "first_order_date"), st.first_orders, _periods(changed))
        first_days |= set(changed)
    days = sorted({d for m in merges for d in m.days} | first_days)
    staged = _state_or_empty(spark, st.staged_orders, STAGED_ORDER_SCHEMA)
    day_orders = staged.where(_days_filter("order_date", days)).select(*STAGED_ORDER_COLUMNS)
    first = _state_or_empty(spark, st.first_orders, FIRST_ORDER_SCHEMA)
    first = first.where(_days_filter("first_order_date", days)).select("customer_id", "first_order_date")
    _replace_day_rows(spark, st.daily_orders, daily_orders(day_orders, first), "order_date", days, DAILY_ORDER_SCHEMA)


def update_spend_derived(spark: SparkSession, st: IncrementalStore, merges: list[MergeResult]) -> None:
    """Update daily spend for the days the merges touched."""
    days = sorted({d for m in merges for d in m.days})
    if not days:
        return
    staged = _state_or_empty(spark, st.staged_insights, STAGED_INSIGHT_SCHEMA)
    staged = staged.where(_days_filter("spend_date", days)).select(*STAGED_INSIGHT_COLUMNS)
    _replace_day_rows(spark, st.daily_spend, daily_ad_spend(staged), "spend_date", days, DAILY_SPEND_SCHEMA)


def write_stored_report(spark: SparkSession, st: IncrementalStore, params: RunParams) -> DataFrame:
    """Rebuild the report from the two day tables and store it."""
    spend = _or_empty(spark, store.read_table(spark, st.daily_spend, DAILY_SPEND_SCHEMA), DAILY_SPEND_SCHEMA)
    orders = _or_empty(spark, store.read_table(spark, st.daily_orders, DAILY_ORDER_SCHEMA), DAILY_ORDER_SCHEMA)
    report = report_from_daily(spark, spend, orders, params.start_date, params.resolved_as_of(), params.window_days)
    return store.write_report(report, st.report)


def refresh_incremental(
    spark: SparkSession,
    st: IncrementalStore,
    raw_orders: DataFrame,
    raw_insights: DataFrame,
    params: RunParams,
    packages_per_commit: int | None = None,
    below: float | None = None,
) -> DataFrame:
    """Bring the stored report up to date with all packages not merged yet.

    ``below`` limits the run to packages with a lower load number (to build an older state).
    Rerunning with nothing new changes nothing.
    """
    ensure_checkpoint_dir(spark)
    interrupted = unreported_packages(spark, st)
    first_run = store.read_table(spark, st.daily_orders, DAILY_ORDER_SCHEMA) is None
    order_merges = upsert_packages(
        spark, st, raw_orders, ORDERS_SOURCE, lambda rows: merge_orders(spark, st, rows, params.tz), packages_per_commit, below
    )
    spend_merges = upsert_packages(
        spark, st, raw_insights, INSIGHTS_SOURCE, lambda rows: merge_insights(spark, st, rows), packages_per_commit, below
    )
    if interrupted or first_run:
        rebuild_derived(spark, st)
    else:
        update_orders_derived(spark, st, order_merges)
        update_spend_derived(spark, st, spend_merges)
    report = write_stored_report(spark, st, params)
    mark_reported(spark, st)
    return report


def mark_reported(spark: SparkSession, st: IncrementalStore) -> None:
    """Record every merged package as reported."""
    log = read_log(spark, st)
    merged = log.where(F.col("step") == MERGED).select("source", "load_id")
    reported = log.where(F.col("step") == REPORTED).select("source", "load_id")
    todo = merged.join(reported, ["source", "load_id"], "left_anti").collect()
    for source in {r["source"] for r in todo}:
        append_log(spark, st, source, [r["load_id"] for r in todo if r["source"] == source], REPORTED)
