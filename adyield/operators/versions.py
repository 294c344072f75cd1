"""Keep the newest version of each record.

The loader appends rather than merges, so a key can occur many times: edits, corrections
and exact copies. The newest load wins, read as a number. The winning row is taken whole.

Implementation: one aggregation per key of ``max(struct(load_number, other columns...))``.
Unlike a ``row_number`` window, the aggregate is combined map-side before the shuffle, so a
key that holds a large share of all rows is reduced in every map task instead of landing in
one reduce task. Ties on the load number are broken by the remaining columns in order, which
picks one real input row and the same one under any partitioning or batching; the batch,
incremental and streaming paths all use this function and therefore agree row for row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.columns import load_number

_WINNER = "__winner"
_LOAD = "__load_number"


def latest_by_number(df: DataFrame, keys: Sequence[str], number_col: str) -> DataFrame:
    """One row per ``keys``: the row with the highest ``number_col`` (already numeric)."""
    others = [c for c in df.columns if c not in keys and c != number_col]
    ranked = F.struct(F.col(number_col).alias(number_col), *[F.col(c) for c in others])
    won = df.groupBy(*keys).agg(F.max(ranked).alias(_WINNER))
    return won.select(*[F.col(c) if c in keys else F.col(f"{_WINNER}.{c}").alias(c) for c in df.columns])


def latest_version(df: DataFrame, keys: Sequence[str], version_col: str = "_dlt_load_id") -> DataFrame:
    """One row per ``keys``: the whole row from the load with the highest load number.

    Columns and values are returned unchanged; exact copies count once.
    """
    numbered = df.withColumn(_LOAD, load_number(F.col(version_col)))
    return latest_by_number(numbered, keys, _LOAD).drop(_LOAD)
