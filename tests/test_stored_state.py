"""Jobs that keep state: a new load file is taken into it, and nothing is read twice.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adyield import jobs
from adyield.plans import incremental as inc
from test_incremental import _insights, _orders

JOBS = {
    "upsert_staged_orders": jobs.stage_orders,
    "upsert_staged_insights": jobs.stage_ad_insights,
    "incremental_report_refresh": jobs.daily_report,
    "stream_staged_orders": jobs.stage_orders,
    "stream_staged_insights": jobs.stage_ad_insights,
    "stream_daily_report": jobs.daily_report,
}


def _load(spark, folder: str, load: str) -> None:
    """Add the files of one load to both raw tables, as the loader would."""
    for name, rows in (("shop_orders", _orders(spark)), ("ad_insights", _insights(spark))):
        rows.where(F.col("_dlt_load_id") == load).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("name", JOBS)
def test_a_new_load_is_added_to_the_stored_state(spark, store, tmp_path, monkeypatch, name):
    folder, job = str(tmp_path / "raw"), getattr(jobs, name)
    merged = []
    for merge in ("merge_orders", "merge_insights"):
        original = getattr(inc, merge)
        monkeypatch.setattr(inc, merge, lambda s, st, rows, *tz, original=original: (merged.append({r[0] for r in rows.select("_dlt_load_id").collect()}), original(s, st, rows, *tz))[1])
    for load in ("100.1", "300.1"):
        _load(spark, folder, load)
        merged.clear()
        stored = job(spark, folder)
        rows = sorted(map(tuple, stored.collect()), key=str)
        assert set().union(*merged) == {load}
        assert rows == sorted(map(tuple, JOBS[name](spark, folder).select(*stored.columns).collect()), key=str)


def test_a_remote_source_has_one_state_from_any_folder(spark, tmp_path, monkeypatch):
    here = jobs._source_key(spark, "s3a://bucket/raw")
    monkeypatch.chdir(tmp_path)
    assert jobs._source_key(spark, "s3a://bucket/raw/") == here
    spark.conf.set("adyield.tz", "UTC")
    try:
        assert jobs._source_key(spark, "s3a://bucket/raw") != here
    finally:
        spark.conf.unset("adyield.tz")
