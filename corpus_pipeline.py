"""The corpus pipeline: from raw documents to shards for training, stage by stage.

Each stage takes the documents that its predecessor kept, written as Parquet and read again, so
a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm import decontaminate, jaccard_join, mixing, resampling, sharding
from adyield.llm.jobs import MIX_WEIGHTS, SHARDS
from adyield.llm.tables import settled
from adyield.llm.token_files import scratch_path
from adyield.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds ``_key``: the document's id, or a negative number from its text if it has none."""
    return docs.withColumn("_key", F.coalesce("doc_id", -F.shiftrightunsigned(F.xxhash64("text"), 1) - 1))


def _by_key(keyed: DataFrame) -> DataFrame:
    """The documents as an operator sees them, whose decisions then hold for keys."""
    return keyed.withColumn("doc_id", F.col("_key")).drop("_key")


def _without(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose keys were not found; a short list goes to them, so that no text is moved."""
    keys = settled(found.select(F.col("doc_id").alias("_key")).distinct())
    return keyed.join(decontaminate.sent_if_small(keys, jaccard_join.MOST_SENT), "_key", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that don't read like those labelled good; without labels all stay.

    Here and in the next stages, documents without an id go by their text, and rows that repeat
    an id share its fate. An empty table stays empty.
    """
    keyed = _keyed(docs)
    good = resampling.resampled(_by_key(keyed), read_table(spark, sf_dir, "labels"))
    return keyed.join(good.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    keyed = _keyed(docs)
    copies = jaccard_join.similar_documents(_by_key(keyed)).where("doc_id <> component_id")
    return _without(keyed, copies).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    keyed = _keyed(docs)
    leaks = decontaminate.overlaps(_by_key(keyed), read_table(spark, sf_dir, "benchmark"))
    return _without(keyed, leaks).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source in proportion to its weight: a document stays, repeats or goes."""
    keyed = _keyed(docs)
    copies = mixing.mixed_sources(_by_key(keyed), MIX_WEIGHTS).where("copies > 0").groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_copies"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
    return keyed.join(copies, "_key").withColumn("_copies", times).select(*docs.columns)


def put_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document of the mix with its shard and its slot there, copies apart from each other."""
    return sharding.shuffled_shards(docs, SHARDS).select("doc_id", "size", "text_crc32", "shard", "slot")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the files between them go to the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
