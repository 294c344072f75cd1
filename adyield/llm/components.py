"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.tables import settled


def _to_least(pairs: DataFrame) -> DataFrame:
    """For each ``node`` of (node, near), its neighbours with the least of all and itself."""
    least = pairs.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    return pairs.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its least node.

    Alternates two steps until nothing changes: each node's larger neighbours are tied to its
    least neighbour, then its smaller ones. The number of links never grows, paths shrink to
    stars in a logarithmic number of rounds, and no task sees more than plain rows.
    """
    tied = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    before = None
    while True:
        both = tied.unionByName(tied.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _to_least(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        small = _to_least(large)
        small = small.select("node", F.col("least").alias("near")).unionByName(small.where("near <> least").select(F.col("near").alias("node"), F.col("least").alias("near")))
        tied = settled(small.distinct())
        state = tied.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = tied.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return tied.select("node", F.col("near").alias("component")).unionByName(roots)
