"""Ready-made jobs over a folder of tables: each takes (spark, source_dir), returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm import archives, chat_format, decontaminate, exact_dedup, jaccard_join, mixing, passages, resampling, sharding, token_alignment, token_files, turn_repair, url_trust
from adyield.llm.tables import documents, settled
from adyield.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
MIX_WEIGHTS = (5, 2, 1)
SHARDS = 24
#: Rules for urls: the longest that fits decides.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: A byte-level tokenizer and a sentencepiece model whose tokens are compared.
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with the same text up to white space, and the one that stays."""
    return exact_dedup.exact_groups(documents(spark, source_dir))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns each document's place in them.

    The tokenizer's folder is that of TOKENIZER_DIR.
    """
    path = token_files.scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_files.write_token_files(documents(spark, source_dir), path, tokenizer, END_ID)
    return token_files.token_index(spark, path)


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats turns of plain text (conv_id, turn, role, text), writes them, and reads them back."""
    path = token_files.scratch_path(turns.sparkSession, "chats")
    chat_format.formatted_turns(turns.withColumn("parts", chat_format.plain(F.col("text")))).write.parquet(path)
    return chat_format.conversation_digests(turns.sparkSession.read.parquet(path))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the training mix takes each document, for the sources' target weights."""
    return mixing.mixed_sources(documents(spark, source_dir, "doc_id", "text", "source"), MIX_WEIGHTS)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url may be crawled, by rule or by the trust of its host."""
    return url_trust.judged_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shard and slot in a reproducible shuffle with equal row counts."""
    shards = sharding.shuffled_shards(documents(spark, source_dir), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that read like those labelled good."""
    return resampling.resampled(documents(spark, source_dir), read_table(spark, source_dir, "labels"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that stand in documents, and where."""
    return decontaminate.overlaps(documents(spark, source_dir), read_table(spark, source_dir, "benchmark"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return jaccard_join.similar_documents(documents(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, and where they stand."""
    return passages.repeated_passages(documents(spark, source_dir))


def alignment_digests(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The documents' alignment with a digest in place of the groups; '' without tokens."""
    alignment = token_alignment.aligned(docs, a_path, b_path)
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    digests = alignment.documents.withColumn("groups_sha256", digest).drop("groups")
    return digests.join(alignment.frequencies, "document").drop("document")


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover the same bytes of each document.

    The tokenizers' folder is that of TOKENIZER_DIR.
    """
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]
    return alignment_digests(documents(spark, source_dir), *paths)


#: The HTTP header in which a crawler notes a page's id.
PAGE_ID_HEADER = "X-Page-Id"


def _page_id() -> Column:
    found = F.regexp_extract(F.col("header").cast("string"), rf"(?im)^{PAGE_ID_HEADER}: *(-?\d+)\r?$", 1)
    return F.nullif(found, F.lit("")).cast("long")


def converted_archives(spark: SparkSession, arc_path: str) -> DataFrame:
    """Converts the ARC files under a folder to WARC and lists the pages in the new files.

    Of equal payloads, the page with the highest id keeps it. Columns: page_id, payload_bytes,
    payload_digest, record_type, refers_to (the id of the page that a revisit repeats).
    """
    path = token_files.scratch_path(spark, "warc")
    archives.convert_arc(spark, arc_path, path, rank=_page_id())
    found = archives.read_warc(spark, path, payloads=False).where("record_type in ('response', 'revisit')")
    found = settled(found.select(_page_id().alias("page_id"), "record_id", "record_type", "refers_to_id", "payload_bytes", "payload_digest"))
    # Every record meets the one that has its payload, a response itself.
    whole = found.where("record_type = 'response'").select(F.col("record_id").alias("whole_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"))
    pages = found.withColumn("whole_id", F.coalesce("refers_to_id", "record_id")).join(whole, "whole_id")
    refers_to = F.when(F.col("record_type") == "revisit", F.col("refers_to"))
    return pages.select("page_id", F.col("_bytes").alias("payload_bytes"), "payload_digest", "record_type", refers_to.alias("refers_to"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair, and a digest of the result."""
    repair = turn_repair.repaired(turns)
    digests = turn_repair.transcript_digests(repair.turns).withColumnRenamed("conv_id", "_id")
    found = repair.conversations.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    return found.withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("_id", "sha256")
