"""Exact deduplication: one document stays of each group with the same text.

Built from DataFrame functions only. Documents are grouped by 128 bits of their text's SHA-256,
and the texts behind each hash are compared byte by byte, so that even two texts with equal
hashes would stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.tables import SPACE, settled


def exact_groups(docs: DataFrame) -> DataFrame:
    """For every document: the one that stays of its group, and the group's size.

    Texts are the same if they are identical without ASCII white space; a null text counts as
    empty, so all empty texts are one group. The document with the longest original text (in
    code points) stays, and the smallest ``doc_id`` of several such; a null id comes last. Rows
    that repeat an id and a text are counted one by one and share their fate. Other columns of
    ``docs`` are ignored.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the text without white space).
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.regexp_replace(text, f"{SPACE}+", "").alias("bare"), F.char_length(text).alias("n_chars"))
    texts = texts.withColumn("text_sha256", F.sha2("bare", 256)).withColumn("hash128", F.substring("text_sha256", 1, 32))

    # Equal texts meet here already within each task. No two texts are known to share 128 bits
    # of SHA-256, so the list of such hashes is empty or next to it: safe to send to every task.
    clashes = texts.select("hash128", "bare").distinct().groupBy("hash128").count().where("count > 1").select("hash128", F.lit(True).alias("clash"))
    group = F.when(F.col("clash"), F.concat("hash128", "bare")).otherwise(F.col("hash128"))
    marked = settled(texts.join(F.broadcast(clashes), "hash128", "left").select("doc_id", "n_chars", "text_sha256", group.alias("same")))

    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))
    groups = marked.groupBy("same", "text_sha256").agg(first["id"].alias("keep_id"), F.count("*").alias("group_size"))
    # Joined on a column less than they are grouped by, the groups are dealt anew, as plain
    # rows: Spark can then split the task of a group that holds a large part of the corpus.
    groups = groups.drop("text_sha256")
    return marked.join(groups, "same").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return docs.join(exact_groups(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
