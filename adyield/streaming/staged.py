"""Keep staged tables and the daily report current from the raw tables read as streams.

The raw tables are append-only folders of Parquet files (one or more files per load), so
they are read with Spark's file stream source; the stream checkpoint records which files
were taken. Keep that checkpoint beside the stored state it feeds (the ready-made jobs put
it inside the state folder): a checkpoint that outlived its state would skip input that
the state never received. Each micro-batch is merged into the stored tables with ``foreachBatch`` using
the incremental merge, which keeps the newest load per key whatever the arrival order. A
batch replayed after a failure therefore changes nothing a second time: no row is lost or
applied twice across restarts.

The report stream reads both raw tables in one query (one checkpoint, one writer of the
stored report): each batch is split by source, merged, and the affected days of the report
are recomputed. A batch is logged as started before it is merged. If it stopped before its report,
the next run of it notices that in the package log and rebuilds the derived tables from the stored staged tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.config import RunParams
from adyield.plans import incremental as inc
from adyield.session import ensure_checkpoint_dir
from adyield.sources.tables import INSIGHT_COLUMNS, ORDER_COLUMNS, require_columns
from adyield.streaming.alerts import update_alerts

STREAM_SOURCE = "stream"


def raw_stream(
    spark: SparkSession,
    folder: str,
    columns: tuple[str, ...],
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A raw table folder as a stream of new files, with the declared columns.

    The stream schema is taken from the files' footers and checked for the required
    columns before the query starts.
    """
    schema = spark.read.option("pathGlobFilter", file_pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return require_columns(reader.parquet(folder), columns, folder)


def _run(stream: DataFrame, apply, checkpoint: str, continuous: bool = False):
    """Start a foreachBatch query; unless ``continuous``, process what is there and stop."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if continuous:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_staged_orders(
    spark: SparkSession,
    st: inc.IncrementalStore,
    orders: DataFrame,
    tz: str,
    checkpoint: str,
    continuous: bool = False,
):
    """Merge each micro-batch of raw orders into the stored staged orders."""
    ensure_checkpoint_dir(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        inc.merge_orders(batch.sparkSession, st, batch, tz)

    return _run(orders, apply, checkpoint, continuous)


def stream_staged_insights(
    spark: SparkSession,
    st: inc.IncrementalStore,
    insights: DataFrame,
    checkpoint: str,
    continuous: bool = False,
):
    """Merge each micro-batch of raw ad figures into the stored staged insights."""
    ensure_checkpoint_dir(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        inc.merge_insights(batch.sparkSession, st, batch)

    return _run(insights, apply, checkpoint, continuous)


def tagged_union(orders: DataFrame, insights: DataFrame) -> DataFrame:
    """Both raw streams in one: a ``kind`` tag plus one struct column per source."""
    order_struct = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    insight_struct = F.struct(*[F.col(c) for c in INSIGHT_COLUMNS])
    o = orders.select(
        F.lit("orders").alias("kind"),
        order_struct.alias("o"),
        F.lit(None).cast(insights.select(insight_struct.alias("i")).schema["i"].dataType).alias("i"),
    )
    i = insights.select(
        F.lit("insights").alias("kind"),
        F.lit(None).cast(orders.select(order_struct.alias("o")).schema["o"].dataType).alias("o"),
        insight_struct.alias("i"),
    )
    return o.unionByName(i)


def apply_report_batch(spark: SparkSession, st: inc.IncrementalStore, batch: DataFrame, batch_id: int, params: RunParams) -> None:
    """Merge one micro-batch of both sources and update the stored report."""
    marker = [f"batch-{batch_id}"]
    interrupted = inc.unreported_packages(spark, st)
    first_run = inc.store.read_table(spark, st.daily_orders, inc.DAILY_ORDER_SCHEMA) is None
    orders = batch.where(F.col("kind") == "orders").select("o.*")
    insights = batch.where(F.col("kind") == "insights").select("i.*")
    inc.append_log(spark, st, STREAM_SOURCE, marker, inc.STARTED)
    order_merge = inc.merge_orders(spark, st, orders, params.tz)
    spend_merge = inc.merge_insights(spark, st, insights)
    inc.append_log(spark, st, STREAM_SOURCE, marker, inc.MERGED)
    if interrupted or first_run:
        inc.rebuild_derived(spark, st)
    else:
        inc.update_orders_derived(spark, st, [order_merge])
        inc.update_spend_derived(spark, st, [spend_merge])
    inc.write_stored_report(spark, st, params)
    inc.mark_reported(spark, st)


def stream_daily_report(
    spark: SparkSession,
    st: inc.IncrementalStore,
    orders: DataFrame,
    insights: DataFrame,
    params: RunParams,
    checkpoint: str,
    continuous: bool = False,
    alerts_location: str | None = None,
):
    """Maintain the stored report from both raw streams, revising past days as rows arrive.

    With ``alerts_location``, the alert history there follows every change of the report.
    """
    ensure_checkpoint_dir(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_report_batch(batch.sparkSession, st, batch, batch_id, params)
        if alerts_location:
            update_alerts(batch.sparkSession, inc.store.read_current(batch.sparkSession, st.report), params, alerts_location)

    return _run(tagged_union(orders, insights), apply, checkpoint, continuous)
