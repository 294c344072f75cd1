"""Properties that hold for any input: reloads, input order and customer totals."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adyield import jobs
from adyield.config import RunParams
from adyield.operators.metrics import first_order_per_customer
from adyield.plans.build import build_report
from adyield.sources.tables import INSIGHTS_TABLE, ORDERS_TABLE, read_table
from datadir import data_root

PARAMS = RunParams(as_of=jobs.DEFAULT_RUN.as_of)


def _raw(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return read_table(spark, folder, ORDERS_TABLE), read_table(spark, folder, INSIGHTS_TABLE)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reloading_a_batch_changes_nothing(spark):
    raw_orders, raw_insights = _raw(spark)
    base = _rows(build_report(spark, raw_orders, raw_insights, PARAMS).report)
    again = build_report(spark, raw_orders.unionByName(raw_orders), raw_insights.unionByName(raw_insights), PARAMS)
    assert _rows(again.report) == base


def test_input_order_and_partitioning_change_nothing(spark):
    raw_orders, raw_insights = _raw(spark)
    base = _rows(build_report(spark, raw_orders, raw_insights, PARAMS).staged_orders)
    shuffled = raw_orders.orderBy(F.rand(7)).repartition(5)
    assert _rows(build_report(spark, shuffled, raw_insights.repartition(3), PARAMS).staged_orders) == base


def test_new_customers_add_up_to_distinct_customers(spark):
    raw_orders, raw_insights = _raw(spark)
    b = build_report(spark, raw_orders, raw_insights, PARAMS)
    total_new = b.daily_orders.agg(F.sum("new_customers")).first()[0]
    assert total_new == first_order_per_customer(b.staged_orders).count()
    assert total_new == b.staged_orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
