"""Stored tables: the report, the alert outbox, and names for stored tables in the catalog.

Tables are Parquet folders under a store root. A table that is replaced in full, such as the
report, gets a new folder each time, and a short record then names it as the current one. Up to
the record, readers see the old rows, and after it the new ones, so a stop at any point leaves a
whole table. The outbox is partitioned by the run day (``as_of``) and written with dynamic
partition overwrite, so a rerun for the same day replaces that day's entry and leaves all other
days untouched.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What a run returns of its message.
MESSAGE_COLUMNS = ("report_date", "action", "text", "payload")
OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("action", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("as_of", T.StringType()),
    ]
)
#: Which folder holds a table's rows; the highest number counts.
CURRENT_SCHEMA = T.StructType([T.StructField("number", T.LongType()), T.StructField("folder", T.StringType())])

#: The action of an entry whose message a rerun has taken back.
WITHDRAWN = "withdrawn"


def write_version(rows: DataFrame, location: str) -> str:
    """Write rows to a new folder of a table, which no reader sees yet; returns the folder."""
    folder = os.path.join(location, f"version={uuid.uuid4().hex}")
    rows.write.parquet(folder)
    return folder


def _versions(spark: SparkSession, location: str) -> DataFrame | None:
    return read_table(spark, f"{location}_current", CURRENT_SCHEMA)


def make_current(spark: SparkSession, location: str, folder: str) -> None:
    """From now on, let readers of a table take its rows from this folder."""
    versions = _versions(spark, location)
    number = 1 + ((versions.agg(F.max("number")).first()[0] if versions is not None else None) or 0)
    spark.createDataFrame([(number, folder)], CURRENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{location}_current")


def current_folder(spark: SparkSession, location: str) -> str | None:
    """The folder with a table's current rows, or None before the first write."""
    versions = _versions(spark, location)
    newest = versions.agg(F.max(F.struct("number", "folder"))["folder"]).first() if versions is not None else None
    return newest and newest[0]


def replace_table(rows: DataFrame, location: str) -> DataFrame:
    """Replace a stored table in full, in one step; returns its new rows."""
    folder = write_version(rows, location)
    make_current(rows.sparkSession, location, folder)
    return rows.sparkSession.read.parquet(folder)


def read_current(spark: SparkSession, location: str) -> DataFrame | None:
    """The current rows of a table that is replaced in full, or None before the first write."""
    folder = current_folder(spark, location)
    return None if folder is None else spark.read.parquet(folder)


def superseded_versions(spark: SparkSession, location: str) -> DataFrame:
    """Folders of a table that earlier writes made current: (folder,).

    Remove them once no job and no catalog name reads them any more.
    """
    versions = _versions(spark, location)
    if versions is None:
        return spark.createDataFrame([], "folder string")
    return versions.where(F.col("folder") != F.lit(current_folder(spark, location))).select("folder")


def write_report(report: DataFrame, location: str) -> DataFrame:
    """Replace the stored report in full; it is unpartitioned and one file suffices."""
    return replace_table(report.coalesce(1), location)


def name_table(spark: SparkSession, name: str, location: str) -> None:
    """Let SQL read a table's current rows by name, also in sessions that start later.

    The name is a view in the session's catalog, replaced in one step. It lasts as long as the
    catalog does: with a metastore, beyond the application.
    """
    folder = current_folder(spark, location).replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A stored Parquet table, or None when nothing has been stored there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(location)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_outbox(messages: DataFrame, location: str) -> None:
    """Store each message under its run day ``as_of``, replacing that day's earlier entry."""
    (
        messages.select(*[F.col(f.name).cast(f.dataType) for f in OUTBOX_SCHEMA.fields])
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(location)
    )


def read_outbox(spark: SparkSession, location: str) -> DataFrame | None:
    """All stored messages, or None when nothing has been stored there yet."""
    stored = read_table(spark, location, OUTBOX_SCHEMA)
    return None if stored is None else stored.where(F.col("action") != WITHDRAWN)


def replace_outbox_days(messages: DataFrame, location: str, first: dt.date, last: dt.date) -> DataFrame:
    """Let the outbox hold exactly ``messages`` for the run days ``first`` to ``last``.

    There is at most one per run day. A stored message of a day without one is replaced by a
    mark that readers skip. Returns the stored messages of these days.
    """
    spark = messages.sparkSession
    days = F.col("as_of").between(first.isoformat(), last.isoformat())
    stored = read_outbox(spark, location)
    # As many rows as there are run days.
    told = [r[0] for r in messages.select(F.col("as_of").cast("string")).collect()]
    gone = [] if stored is None else [r[0] for r in stored.where(days).select("as_of").collect() if r[0] not in told]
    if told or gone:
        marks = spark.createDataFrame([(None, WITHDRAWN, None, None, None, day) for day in gone], OUTBOX_SCHEMA)
        write_outbox(messages.select(*OUTBOX_SCHEMA.fieldNames()).unionByName(marks), location)
        stored = read_outbox(spark, location)
    return (spark.createDataFrame([], OUTBOX_SCHEMA) if stored is None else stored).where(days)
