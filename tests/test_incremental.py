"""Incremental merges and report refreshes equal a full rebuild, in any package order.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adyield.config import INSIGHTS_SOURCE, ORDERS_SOURCE, RunParams
from adyield.plans import incremental as inc
from adyield.plans.build import build_report
from fixtures import RAW_INSIGHTS, RAW_ORDERS, d, ts

PARAMS = RunParams(start_date=d("2025-01-01"), as_of=d("2025-01-08"))


def _orders(spark):
    # A late order (load 300) moves c1's first order day back from 01-03 to 01-02; order o2
    # is edited by load 200 and an older load 100 of it arrives last; o4 switches customer.
    return spark.createDataFrame(
        [
            ("o1", "c1", ts("2025-01-03 10:00"), 10.0, None, "100.1"),
            ("o2", "c2", ts("2025-01-03 11:00"), 20.0, "A", "200.1"),
            ("o2", "c2", ts("2025-01-03 11:00"), 25.0, None, "100.1"),
            ("o3", "c1", ts("2025-01-02 09:00"), 5.0, None, "300.1"),
            ("o4", None, ts("2025-01-04 09:00"), 7.0, None, "100.1"),
            ("o4", "c3", ts("2025-01-04 09:00"), 7.0, None, "300.1"),
            ("o5", "c3", ts("2024-12-31 23:30"), 1.0, None, "100.1"),
        ],
        RAW_ORDERS,
    )


def _insights(spark):
    return spark.createDataFrame(
        [
            (d("2025-01-02"), "k1", 10.0, 1, 1, "100.1"),
            (d("2025-01-02"), "k1", 12.0, 2, 2, "300.1"),
            (d("2025-01-03"), "k1", 30.0, 3, 3, "200.1"),
            (d("2025-01-05"), "k2", 40.0, 4, 4, "100.1"),
        ],
        RAW_INSIGHTS,
    )


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _expected(spark):
    return build_report(spark, _orders(spark), _insights(spark), PARAMS)


def test_refresh_in_steps_equals_full_build(spark, tmp_path):
    st = inc.IncrementalStore(str(tmp_path))
    inc.refresh_incremental(spark, st, _orders(spark), _insights(spark), PARAMS, below=150)
    inc.refresh_incremental(spark, st, _orders(spark), _insights(spark), PARAMS, below=250)
    report = inc.refresh_incremental(spark, st, _orders(spark), _insights(spark), PARAMS)
    expected = _expected(spark)
    assert _rows(report) == _rows(expected.report)
    assert _rows(inc.read_staged_orders(spark, st)) == _rows(expected.staged_orders)
    again = inc.refresh_incremental(spark, st, _orders(spark), _insights(spark), PARAMS)
    assert _rows(again) == _rows(expected.report)


def test_packages_in_reverse_order_never_let_old_versions_win(spark, tmp_path):
    st = inc.IncrementalStore(str(tmp_path))
    raw = _orders(spark)
    for load in ("300.1", "200.1", "100.1", "200.1"):
        inc.merge_orders(spark, st, raw.where(F.col("_dlt_load_id") == load), "Europe/Berlin")
    assert _rows(inc.read_staged_orders(spark, st)) == _rows(_expected(spark).staged_orders)


def test_package_log_makes_upserts_idempotent(spark, tmp_path):
    st = inc.IncrementalStore(str(tmp_path))
    raw = _insights(spark)

    def merge(rows):
        return inc.merge_insights(spark, st, rows)

    first = inc.upsert_packages(spark, st, raw, INSIGHTS_SOURCE, merge)
    assert len(first) == 3
    assert inc.upsert_packages(spark, st, raw, INSIGHTS_SOURCE, merge) == []
    assert _rows(inc.read_staged_insights(spark, st)) == _rows(_expected(spark).staged_insights)


def test_a_stop_between_merge_and_report_is_repaired(spark, tmp_path):
    st = inc.IncrementalStore(str(tmp_path))
    inc.refresh_incremental(spark, st, _orders(spark), _insights(spark), PARAMS, below=150)
    # Simulate a run that merged the newer order packages but stopped before reporting.
    inc.upsert_packages(
        spark, st, _orders(spark), ORDERS_SOURCE, lambda rows: inc.merge_orders(spark, st, rows, "Europe/Berlin")
    )
    assert inc.unreported_packages(spark, st)
    report = inc.refresh_incremental(spark, st, _orders(spark), _insights(spark), PARAMS)
    assert _rows(report) == _rows(_expected(spark).report)
    assert not inc.unreported_packages(spark, st)


def test_moved_first_order_day_updates_both_days(spark, tmp_path):
    st = inc.IncrementalStore(str(tmp_path))
    before = inc.refresh_incremental(spark, st, _orders(spark), _insights(spark), PARAMS, below=250)
    new_before = {r["report_date"]: r["new_customers"] for r in before.collect()}
    after = inc.refresh_incremental(spark, st, _orders(spark), _insights(spark), PARAMS)
    new_after = {r["report_date"]: r["new_customers"] for r in after.collect()}
    assert new_before[dt.date(2025, 1, 3)] == 2 and new_before[dt.date(2025, 1, 2)] == 0
    assert new_after[dt.date(2025, 1, 3)] == 1 and new_after[dt.date(2025, 1, 2)] == 1


def test_first_order_moving_later_or_to_another_customer(spark, tmp_path):
    rows = [
        ("o1", "c1", ts("2025-01-02 10:00"), 10.0, None, "100.1"),
        ("o2", "c1", ts("2025-01-04 10:00"), 10.0, None, "100.1"),
        ("o3", "c2", ts("2025-01-03 10:00"), 10.0, None, "100.1"),
        ("o4", "c4", ts("2025-01-03 12:00"), 10.0, None, "100.1"),
        ("o1", "c1", ts("2025-01-05 10:00"), 12.0, None, "200.1"),
        ("o3", "c3", ts("2025-01-03 10:00"), 10.0, None, "200.1"),
        ("o4", "c4", ts("2025-01-03 12:00"), 11.0, "X", "200.1"),
    ]
    raw = spark.createDataFrame(rows, RAW_ORDERS)
    ins = spark.createDataFrame([], RAW_INSIGHTS)
    st = inc.IncrementalStore(str(tmp_path))
    inc.refresh_incremental(spark, st, raw, ins, PARAMS, below=150)
    report = inc.refresh_incremental(spark, st, raw, ins, PARAMS)
    expected = build_report(spark, raw, ins, PARAMS)
    assert _rows(report) == _rows(expected.report)
    first = inc.read_first_orders(spark, st)
    assert _rows(first) == [("c1", d("2025-01-04")), ("c3", d("2025-01-03")), ("c4", d("2025-01-03"))]


def test_random_histories_match_a_full_build(spark, tmp_path):
    import random

    ins = _insights(spark)
    for seed in (1, 2, 3):
        rng = random.Random(seed)
        rows = []
        for load in range(1, 6):
            for _ in range(12):
                order = f"o{rng.randrange(15)}"
                customer = rng.choice([None, "c1", "c2", "c3", "c4"])
                day = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(7 * 24))
                rows.append((order, customer, day, float(rng.randrange(-5, 100)), rng.choice([None, " A", ""]), f"{load}00.{seed}"))
        raw = spark.createDataFrame(rows, RAW_ORDERS)
        st = inc.IncrementalStore(str(tmp_path / f"seed{seed}"))
        for cut in sorted(rng.sample([150.0, 250.0, 350.0, 450.0], 2)):
            inc.refresh_incremental(spark, st, raw, ins, PARAMS, below=cut)
        report = inc.refresh_incremental(spark, st, raw, ins, PARAMS)
        expected = build_report(spark, raw, ins, PARAMS)
        assert _rows(report) == _rows(expected.report), seed
        assert _rows(inc.read_staged_orders(spark, st)) == _rows(expected.staged_orders), seed


def test_an_order_moving_out_of_its_only_week_leaves_no_copy(spark, tmp_path):
    st = inc.IncrementalStore(str(tmp_path))
    raw = spark.createDataFrame(
        [
            ("o1", "c1", ts("2025-01-01 10:00"), 10.0, None, "100.1"),
            ("o1", "c1", ts("2025-01-08 10:00"), 10.0, None, "200.1"),
        ],
        RAW_ORDERS,
    )
    for load in ("100.1", "200.1"):
        inc.merge_orders(spark, st, raw.where(F.col("_dlt_load_id") == load), "Europe/Berlin")
    assert [(r["order_id"], r["order_date"]) for r in inc.read_staged_orders(spark, st).collect()] == [("o1", d("2025-01-08"))]


@pytest.mark.parametrize(
    ("step", "call"),
    [("_write_weeks", 1), ("_make_current", 1), ("_replace_day_rows", 1)],
)
def test_a_stop_after_any_write_is_repaired(spark, tmp_path, monkeypatch, step, call):
    # o1 changes its day and o3 its customer, so both old and new days must be revised.
    moved = [("o1", "c1", ts("2025-01-05 10:00"), 12.0, None, "200.5"), ("o3", "c9", ts("2025-01-02 09:00"), 5.0, None, "400.1")]
    raw = _orders(spark).unionByName(spark.createDataFrame(moved, RAW_ORDERS))
    st = inc.IncrementalStore(str(tmp_path))
    inc.refresh_incremental(spark, st, raw, _insights(spark), PARAMS, below=150)
    original, calls = getattr(inc, step), []

    def stops(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append(step)
        if len(calls) == call:
            raise RuntimeError("stopped here")
        return result

    with monkeypatch.context() as patch:
        patch.setattr(inc, step, stops)
        with pytest.raises(RuntimeError, match="stopped here"):
            inc.refresh_incremental(spark, st, raw, _insights(spark), PARAMS)
    report = inc.refresh_incremental(spark, st, raw, _insights(spark), PARAMS)
    expected = build_report(spark, raw, _insights(spark), PARAMS)
    assert _rows(report) == _rows(expected.report)
    assert _rows(inc.read_staged_orders(spark, st)) == _rows(expected.staged_orders)


def test_only_folders_without_current_weeks_are_superseded(spark, tmp_path):
    st = inc.IncrementalStore(str(tmp_path))
    raw = _orders(spark)
    assert inc.superseded_folders(spark, st.staged_orders).isEmpty()
    for load in ("100.1", "100.1"):
        inc.merge_orders(spark, st, raw.where(F.col("_dlt_load_id") == load), "Europe/Berlin")
    [old] = inc.superseded_folders(spark, st.staged_orders).collect()
    assert old[0] not in {folder for _, folder in inc._current_folders(spark, st.staged_orders).values()}
