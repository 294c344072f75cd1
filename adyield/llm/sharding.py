"""Sharding: a reproducible shuffle of the corpus into shards of equal row counts.

Every document has a global row number. A keyed Feistel network permutes the numbers, and
numbers that leave the range walk on through the permutation until they are back in it. Shard
and slot follow from the permuted number by arithmetic, in both directions: a reader can tell
which document stands at any place of the shuffle without a lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.tables import numbered

_ROUNDS = 6


def _half_bits(total: int) -> int:
    """Half the bits of the smallest square domain that holds ``total`` numbers."""
    return max(1, (max(total - 1, 1).bit_length() + 1) // 2)


def _scrambled(half: np.ndarray, key: int, step: int) -> np.ndarray:
    x = half + np.uint64((key * 0x9E3779B97F4A7C15 + (step + 1) * 0xD1B54A32D192ED03) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _feistel(numbers: np.ndarray, bits: int, key: int, back: bool) -> np.ndarray:
    shift, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    left, right = numbers >> shift, numbers & mask
    for step in reversed(range(_ROUNDS)) if back else range(_ROUNDS):
        if back:
            left, right = right ^ (_scrambled(left, key, step) & mask), left
        else:
            left, right = right, left ^ (_scrambled(right, key, step) & mask)
    return (left << shift) | right


def permuted(numbers: np.ndarray, total: int, key: int, back: bool = False) -> np.ndarray:
    """Where a shuffle of ``total`` rows puts each row number; with ``back``, the inverse."""
    bits = _half_bits(total)
    out = _feistel(np.asarray(numbers).astype(np.uint64), bits, key, back)
    while (outside := out >= np.uint64(total)).any():
        out[outside] = _feistel(out[outside], bits, key, back)
    return out.astype(np.int64)


def shuffled_shards(docs: DataFrame, shards: int, key: int = 0) -> DataFrame:
    """For every document, its shard (from 0) and its slot in the shard (from 0, without gaps).

    Shards' row counts differ by one at most. The result depends on the rows, the number of
    shards and the key alone. Row numbers follow ``doc_id`` (null first), then the text's
    checksum and size, so rows that repeat wholly are interchangeable. A null text has no bytes.
    An empty table gives an empty result. Other columns of ``docs`` are ignored.

    Columns: doc_id, size (UTF-8 bytes of the text and 8 for the id), text_crc32, row_number,
    shard, slot.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))

    @F.pandas_udf("long")
    def place(number: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), int(total.iloc[0]), key) if len(number) else number)

    placed = numbered(sizes, "doc_id", "text_crc32", "size").withColumn("place", place("row_number", "row_count"))
    return placed.select(
        "doc_id", "size", "text_crc32", "row_number", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / F.lit(shards)).alias("slot")
    )
