"""Streams over a folder that receives new load files, with restarts in between."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adyield.config import RunParams
from adyield.operators.alerts import classify_days, expected_days, route_alerts
from adyield.plans import incremental as inc
from adyield.plans.build import build_report
from adyield.sources import store
from adyield.sources.tables import INSIGHT_COLUMNS, ORDER_COLUMNS
from adyield.streaming import alerts
from adyield.streaming import staged as streams
from fixtures import shop_week_insights, shop_week_orders
from test_incremental import PARAMS, _insights, _orders


def _drop(df, folder: str, name: str) -> None:
    """Write one load file into the raw folder, as a loader would."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_staged_orders_stream_survives_restarts_and_late_old_loads(spark, tmp_path):
    raw = str(tmp_path / "raw")
    st = inc.IncrementalStore(str(tmp_path / "state"))
    checkpoint = str(tmp_path / "checkpoint")
    orders = _orders(spark)
    # Newest loads first, the oldest last: an older version must never replace a newer one.
    for step, load in enumerate(("300.1", "200.1", "100.1")):
        _drop(orders.where(F.col("_dlt_load_id") == load), raw, f"load={step}")
        stream = streams.raw_stream(spark, raw, ORDER_COLUMNS, file_pattern="*.parquet")
        streams.stream_staged_orders(spark, st, stream, "Europe/Berlin", checkpoint)
    expected = build_report(spark, orders, _insights(spark), PARAMS).staged_orders
    assert _rows(inc.read_staged_orders(spark, st)) == _rows(expected)
    # A restart with nothing new changes nothing.
    stream = streams.raw_stream(spark, raw, ORDER_COLUMNS, file_pattern="*.parquet")
    streams.stream_staged_orders(spark, st, stream, "Europe/Berlin", checkpoint)
    assert _rows(inc.read_staged_orders(spark, st)) == _rows(expected)


def test_report_stream_equals_full_build(spark, tmp_path):
    orders_dir, insights_dir = str(tmp_path / "orders"), str(tmp_path / "insights")
    st = inc.IncrementalStore(str(tmp_path / "state"))
    checkpoint = str(tmp_path / "checkpoint")
    orders, insights = _orders(spark), _insights(spark)
    for step, load in enumerate(("100.1", "300.1", "200.1")):
        _drop(orders.where(F.col("_dlt_load_id") == load), orders_dir, f"load={step}")
        _drop(insights.where(F.col("_dlt_load_id") == load), insights_dir, f"load={step}")
        streams.stream_daily_report(
            spark,
            st,
            streams.raw_stream(spark, orders_dir, ORDER_COLUMNS),
            streams.raw_stream(spark, insights_dir, INSIGHT_COLUMNS),
            PARAMS,
            checkpoint,
        )
    expected = build_report(spark, orders, insights, PARAMS).report
    assert _rows(store.read_current(spark, st.report)) == _rows(expected)


def test_alert_stream_notes_each_change_once_in_spite_of_stops(spark, tmp_path, monkeypatch):
    params = RunParams(start_date=dt.date(2025, 2, 10), as_of=dt.date(2025, 2, 14), alert_days_from=dt.date(2025, 2, 9))
    # The 12th first has no orders, then only the guest's, then all of them.
    insights = shop_week_insights(spark)
    late = F.col("order_id").isin("a3", "c2")
    steps = [shop_week_orders(spark).where(~late & (F.col("order_id") != "c1")), shop_week_orders(spark).where("order_id = 'c1'"), shop_week_orders(spark).where(late)]
    switch = store.make_current

    def run(name, stops):
        orders_dir, insights_dir, at = (str(tmp_path / name / part) for part in ("orders", "insights", "alerts"))
        st, calls = inc.IncrementalStore(str(tmp_path / name / "state")), []

        def stopping(session, location, folder):
            calls.append(location)
            if ("before", len(calls)) in stops:
                raise RuntimeError("made to stop")
            switch(session, location, folder)
            if ("after", len(calls)) in stops:
                raise RuntimeError("made to stop")

        monkeypatch.setattr(store, "make_current", stopping)
        _drop(insights, insights_dir, "load=0")
        failed = 0
        for step, orders in enumerate(steps):
            _drop(orders, orders_dir, f"load={step}")
            while True:
                sources = streams.raw_stream(spark, orders_dir, ORDER_COLUMNS), streams.raw_stream(spark, insights_dir, INSIGHT_COLUMNS)
                try:
                    streams.stream_daily_report(spark, st, *sources, params, str(tmp_path / name / "checkpoint"), alerts_location=at)
                    break
                except StreamingQueryException:
                    failed += 1
        assert failed == len(stops)
        changes = alerts.action_changes(spark, at).orderBy("report_date", "noticed_at").collect()
        assert [(r["report_date"].day, r["old_action"], r["new_action"]) for r in changes] == [(12, "data_warning", "roas_alert"), (12, "roas_alert", "no_action")]
        return _rows(alerts.current_alerts(spark, at))

    report = build_report(spark, shop_week_orders(spark), insights, params).report
    expected = classify_days(expected_days(spark, *params.alert_days()), report, params.threshold)
    expected = _rows(route_alerts(expected, params.threshold, params.report_table))
    # Each batch switches the report and then the alerts.
    assert run("stops", {("before", 3), ("after", 5), ("before", 7), ("after", 8), ("after", 10)}) == expected
