"""What the corpus operators share: reading tables, cutting lineage, and global row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.session import ensure_checkpoint_dir
from adyield.sources.tables import read_table, require_columns

#: ASCII white space, which separates words everywhere in this subpackage.
SPACE = r"[\x20\x09-\x0D]"
#: Low bits of monotonically_increasing_id() that number the rows of one partition.
_ROW_BITS = 33


def documents(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return require_columns(read_table(spark, source_dir, "documents"), columns or ("doc_id", "text"), "documents")


def settled(rows: DataFrame) -> DataFrame:
    """The same rows from the cluster's shared checkpoint folder, computed once.

    Executors may be lost afterwards without any of it being computed again. Spark removes the
    files once the frame is no longer used if spark.cleaner.referenceTracking.cleanCheckpoints
    is on. Meant for narrow rows: checkpoints aren't columnar.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def uniform(seed: int, *keys: Column) -> Column:
    """A number in (0, 1) that depends on the seed and the keys alone, so that reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``row_number``, from 0 without gaps in the given order, and ``row_count``.

    Rows are dealt by ranges of the order and counted per range, so no task sees all of them;
    the only table sent to every task has one row per range. Rows equal in all order columns
    take neighbouring numbers in any order.
    """
    dealt = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    dealt = dealt.withColumn("_range", F.shiftright("_at", _ROW_BITS))
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_n"))
    ranges = running_sum(sizes, "_range", "_n", "_before").withColumn("row_count", F.expr("sum(_n) over ()")).drop("_n")
    in_range = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return dealt.join(F.broadcast(ranges), "_range").withColumn("row_number", F.col("_before") + in_range).drop("_at", "_range", "_before")


def running_sum(ranges: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all earlier rows of a table with one row per range."""
    before = F.expr(f"sum({value}) over (order by {order} rows between unbounded preceding and 1 preceding)")
    return ranges.withColumn(name, F.coalesce(before, F.lit(0).cast("long")))
