"""Benchmark decontamination: finds benchmark passages in documents, also with words replaced.

Built from DataFrame functions only. A mask slides over the words and hashes those at its set
positions; words at the others may differ. Documents and benchmark items with a hash in common
are laid over each other at that place, and the words around it are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.tables import SPACE, settled

#: 1: the word counts; 0: any word may stand there. No two set positions of the masks lie at the
#: same distances throughout, so one replaced word rarely spoils both.
MASKS = ("1110010111", "1101101011")
#: A benchmark with more hashes than this is joined by shuffling instead of being sent to all.
MOST_SENT = 1_000_000
#: What a differing word costs, in matching words.
MISMATCH = 2
#: The matching words that an overlap needs: so many, or this share of a shorter item.
LEAST_OVERLAP, LEAST_SHARE = 12, 0.6


def words(text: Column) -> Column:
    """The lower-case words of a text; none for a null or blank one."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), f"{SPACE}+"), lambda w: w != "")


def seeds(hashes: Column) -> Column:
    """For each mask and place in a text's word hashes: (seed, at)."""

    def at_places(number: int, mask: str) -> Column:
        set_places = [k for k, bit in enumerate(mask) if bit == "1"]
        last = F.size(hashes) - len(mask)
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        seed = lambda i: F.xxhash64(F.lit(number), *[F.get(hashes, i + k) for k in set_places])
        return F.transform(places, lambda i: F.struct(seed(i).alias("seed"), i.alias("at")))

    return F.concat(*[at_places(n, mask) for n, mask in enumerate(MASKS)])


def _seeded(rows: DataFrame, key: str) -> DataFrame:
    hashed = rows.select(key, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    return hashed.select(key, F.inline(seeds(F.col("hashes"))))


def sent_if_small(rows: DataFrame, most: int) -> DataFrame:
    """Marks rows to be sent to every task if there are few enough; else Spark shuffles them."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in a document, with the best overlap for the pair.

    An overlap is a stretch of both texts, word against word, with at least LEAST_OVERLAP
    matching words (in items of fewer than 20 words, LEAST_SHARE of them) after MISMATCH is taken
    off for each that differs. Items shorter than a mask, which has ten words, can't be found, and a null or blank text contains nothing. Rows that repeat an id count as
    one. Other columns are ignored.

    Columns: doc_id, item_id, overlap (matching words less the cost of others), at (where the
    item would start in the document, in words; negative if its start is cut off).
    """
    items = settled(_seeded(benchmark, "item_id").withColumnRenamed("at", "item_at").distinct())
    hits = _seeded(docs, "doc_id").join(sent_if_small(items, MOST_SENT), "seed")
    hits = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("at")).distinct()

    # Few documents have a hit; only their texts are read again.
    found = docs.select("doc_id", "text").join(sent_if_small(settled(hits), MOST_SENT), "doc_id")
    found = found.select("doc_id", "item_id", "at", words(F.col("text")).alias("doc_words"))
    passages = settled(benchmark.select("item_id", words(F.col("text")).alias("item_words")))
    found = found.join(sent_if_small(passages, MOST_SENT // 100), "item_id")
    # The best stretch: a running score that starts again whenever it falls below nothing.
    places = F.sequence(F.lit(0), F.size("item_words") - 1)
    same = lambda i: F.coalesce(F.when(F.col("at") + i >= 0, F.get("doc_words", F.col("at") + i)) == F.get("item_words", i), F.lit(False))
    step = lambda s, i: F.greatest(F.lit(0), s["now"] + F.when(same(i), 1).otherwise(-MISMATCH))
    best = F.aggregate(places, F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")), lambda s, i: F.struct(step(s, i).alias("now"), F.greatest(s["best"], step(s, i)).alias("best")), lambda s: s["best"])
    needed = F.least(F.lit(LEAST_OVERLAP), F.ceil(LEAST_SHARE * F.size("item_words")))
    scored = found.select("doc_id", "item_id", "at", best.alias("overlap"), needed.alias("needed")).where("overlap >= needed")
    return scored.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.max_by("at", "overlap").alias("at"))
