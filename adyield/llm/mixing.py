"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the corpus by its weight. A source that is to give more than it has
gives whole copies of all its documents first. The rest is a sample without replacement: every
document draws random odds, divides them by its odds of inclusion, and the lowest ranks are
taken until the source's target size is met. The odds of inclusion grow with a document's length,
so that a mix that can't take everything leaves out short fragments first. A factor that all odds of a
source share wouldn't change the order, so the target alone sets how many are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from adyield.llm.tables import settled, uniform
from adyield.llm.wordhash import word_spans

#: A source's ranks are counted in steps first, and one by one only within a step: in so many steps,
#: or more where a step would have over so many documents on average.
RANK_STEPS, STEP_DOCUMENTS = 4096, 10_000


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """The number of words, runs of characters other than ASCII white space; 0 for a null."""
    return pa.array(np.diff(word_spans(texts)[-1]))


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """One row per source: its size and number of documents, and how much of it the mix takes.

    ``sizes`` has ``origin`` and ``size``. Sources take the weights in the order of their names,
    from the first weight again after the last. Together they are to have the size of the whole
    corpus. None exceeds ``most_copies`` times its own size; what is cut off goes to the others
    by weight. The single-task windows here see one row per source.
    """
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    nth = F.row_number().over(Window.orderBy("origin")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_copies))

    # All uncapped sources get the same amount per unit of weight. In order of most / weight,
    # sources are capped up to the first that stays below its cap at the amount left for it.
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), "origin")
    capped_before = F.coalesce(F.sum("most").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) - capped_before) / weight_left
    sources = sources.withColumn("level", level)
    fits = F.col("level") * F.col("weight") <= F.col("most")
    amount = F.min(F.when(fits, F.struct(F.col("most") / F.col("weight"), F.col("origin"), F.col("level").alias("level")))).over(everywhere)["level"]
    target = F.least(F.col("most"), F.coalesce(amount * F.col("weight"), F.col("most")))
    return sources.select("origin", "source_size", "documents", target.alias("target"))


def inclusion_odds(size: str, source_size: str, documents: str) -> Column:
    """A document's odds of being sampled, next to others of its source.

    1 without any words, 2 at the source's average length, 11 at ten times that length.
    """
    return 1 + F.col(size) * F.col(documents) / F.greatest(F.col(source_size), F.lit(1))


def mixed_sources(docs: DataFrame, weights: Sequence[float], most_copies: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, and how many words that makes.

    Sizes are counted in words (runs of characters other than ASCII white space); a null text
    has none. A null source is a source of its own, after all others. A document without words
    is taken as often as the source's whole copies say, which adds nothing. Reruns agree; rows
    that repeat an id draw the same rank and are told apart by size. Other columns of ``docs``
    are ignored.

    Columns: doc_id, size, source_size, target, copies, taken (copies times size).
    """
    # The names' order stays that of their code points, and a null comes last.
    origin = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("~"))
    sizes = settled(docs.select("doc_id", origin.alias("origin"), word_count("text").alias("size")))
    targets = source_targets(sizes, weights, most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # One row per source; Spark sends it to every task while it is small.
    ranked = sizes.join(targets, "origin")
    draw = uniform(seed, F.col("doc_id"))
    rank = (draw / (1 - draw)) / inclusion_odds("size", "source_size", "documents")
    # rank / (1 + rank) has the same order and lies between 0 and 1. As the odds are at least 1 and 2 on
    # average, no stretch of it holds more than twice its share of a source's documents.
    ranked = ranked.withColumn("rank", rank / (1 + rank))
    step_count = F.greatest(F.lit(RANK_STEPS), F.ceil(F.col("documents") / STEP_DOCUMENTS))
    ranked = ranked.withColumn("step", F.floor(F.col("rank") * step_count))

    steps = ranked.groupBy("origin", "step").agg(F.sum("size").alias("step_size"))
    earlier = Window.partitionBy("origin").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("origin", "step", F.coalesce(F.sum("step_size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("origin", "step").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    # A document that crosses the target is taken if that ends nearer to it.
    taken = ranked.join(steps, ["origin", "step"]).withColumn("sampled", (before + F.col("size") / 2 < F.col("rest")).cast("long"))
    copies = F.col("whole") + F.col("sampled")
    return taken.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
