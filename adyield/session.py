"""Session settings the jobs read: where tables are stored and where checkpoints go."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from adyield.config import RunParams, parse_date, parse_instant

#: Session settings that override a job's run parameters, e.g. ``--conf adyield.as_of=2026-07-01``.
CONF_PREFIX = "adyield."


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value if value not in (None, "") else None


def store_dir(spark: SparkSession) -> str:
    """Root folder of stored tables: ``adyield.store_dir``, else the SQL warehouse folder."""
    return _conf(spark, CONF_PREFIX + "store_dir") or spark.conf.get("spark.sql.warehouse.dir")


def table_location(spark: SparkSession, name: str) -> str:
    return os.path.join(store_dir(spark), name)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When a local session names none, the jobs use ``_checkpoints`` under the table store. On a cluster
    that folder may be out of some executors' reach, so there the setting is required.
    """
    named = _conf(spark, "spark.checkpoint.dir")
    if named:
        return named
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return os.path.join(store_dir(spark), "_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a directory already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = checkpoint_dir(spark)
    sc.setCheckpointDir(folder)
    return folder


def run_params(spark: SparkSession, defaults: RunParams) -> RunParams:
    """``defaults`` with any ``adyield.*`` session settings applied."""
    changes: dict = {}
    for key, parse in (
        ("start_date", parse_date),
        ("as_of", parse_date),
        ("alert_days_from", parse_date),
        ("alert_days_to", parse_date),
        ("now", parse_instant),
        ("tz", str),
        ("report_table", str),
        ("window_days", int),
        ("threshold", float),
        ("warn_after_seconds", int),
        ("error_after_seconds", int),
    ):
        value = _conf(spark, CONF_PREFIX + key)
        if value is not None:
            changes[key] = parse(value)
    return defaults.with_(**changes) if changes else defaults

