"""The alert history, kept current while the report changes.

One stored table has a row per expected day: its action, the message if it needs one, and every
change of its action so far. It is replaced in one step, so the alerts and the changes never part:
a batch that stopped halfway and runs again finds either the old actions, and notes the change, or
the new ones, and has nothing to note.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.config import RunParams
from adyield.operators import alerts
from adyield.sources import store

_CHANGES = "array<struct<noticed_at:timestamp_ntz,old_action:string,new_action:string>>"


def update_alerts(spark: SparkSession, report: DataFrame, params: RunParams, location: str) -> None:
    """Judge every expected day by the report, and note which actions have changed."""
    classified = alerts.classify_days(alerts.expected_days(spark, *params.alert_days()), report, params.threshold)
    messages = alerts.route_alerts(classified, params.threshold, params.report_table).drop("action")
    # All these tables have one row per day.
    days = classified.select("report_date", "action").join(F.broadcast(messages), "report_date", "left")
    known = store.read_current(spark, location)
    if known is None:
        store.replace_table(days.withColumn("changes", F.array().cast(_CHANGES)).coalesce(1), location)
        return
    earlier = F.broadcast(known.select("report_date", F.col("action").alias("_old"), F.col("changes").alias("_changes")))
    change = F.struct(F.localtimestamp().alias("noticed_at"), F.col("_old").alias("old_action"), F.col("action").alias("new_action"))
    changes = F.when(F.col("_old") != F.col("action"), F.concat("_changes", F.array(change))).otherwise(F.col("_changes"))
    judged = days.join(earlier, "report_date", "left").withColumn("changes", F.coalesce(changes, F.array()).cast(_CHANGES)).drop("_old", "_changes")
    if not judged.drop("changes").exceptAll(known.drop("changes")).isEmpty():
        store.replace_table(judged.coalesce(1), location)


def current_alerts(spark: SparkSession, location: str) -> DataFrame:
    """The message of every day that needs one now: (report_date, action, text, payload)."""
    return store.read_current(spark, location).where(F.col("action") != alerts.NO_ACTION).select(*store.MESSAGE_COLUMNS)


def action_changes(spark: SparkSession, location: str) -> DataFrame:
    """Every change of a day's action: (report_date, noticed_at, old_action, new_action)."""
    return store.read_current(spark, location).select("report_date", F.inline("changes"))
