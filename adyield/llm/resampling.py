"""Quality classifier by importance resampling.

Two generative models over hashed character n-grams, one of labelled good documents and one of
the whole corpus, give every document the log ratio of its probabilities. Gumbel noise on top of
the ratios and a cut at the k highest sums is a sample without replacement in which a document's
weight is its ratio: text like the target stays, and what the target never says goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.tables import numbered, settled, uniform
from adyield.llm.wordhash import mixed, text_bytes

#: n-grams are this many bytes of UTF-8, case and punctuation included.
GRAM = 5
#: Their hashes have so many bits: the models are tables of this fixed size.
BITS = 18
#: The target model is fitted on so many labelled documents at most, those of the lowest draw.
LABELLED = 50_000
#: Part of them that isn't counted but tells where the cut is.
HELD_OUT = 0.2
#: Counts added to both models, and standard errors by which each log ratio is drawn towards 0:
#: an n-gram that is no surer evidence than that says nothing.
PRIOR, ERRORS = 3.0, 2.0
#: Held-out good documents that may score below the cut.
LOST = 0.005
_PART = 1 << 20


def _grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct hashed n-grams, in parts for a very long text."""
    raw, edges = text_bytes(texts)
    last = np.zeros(1 << BITS, dtype=np.int64)
    for start, stop in zip(edges[:-1], edges[1:], strict=True):
        found = np.zeros(0, dtype=np.int64)
        for low in range(start, max(stop - GRAM + 1, start), _PART):
            part = raw[low : min(low + _PART + GRAM - 1, stop)].astype(np.uint64)
            code = np.zeros(len(part) - GRAM + 1, dtype=np.uint64)
            for k in range(GRAM):
                code = (code << np.uint64(8)) | part[k : k + len(code)]
            found = np.concatenate([found, (mixed(code) >> np.uint64(64 - BITS)).astype(np.int64)])
            # Of equal n-grams, the one that wrote its place last is the one that counts.
            at = np.arange(len(found))
            last[found] = at
            found = found[last[found] == at]
        yield found


def log_ratios(counted: DataFrame) -> np.ndarray:
    """The log ratio of target to corpus for every hashed n-gram.

    ``counted`` has text and target (whether the document belongs to the target). All documents
    count for the corpus. The tables that reach the driver have 2**BITS entries at any size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(1 << BITS, dtype=np.int64), np.zeros(1 << BITS, dtype=np.int64)
        for batch in batches:
            for grams, good in zip(_grams(batch.column("text")), batch.column("target").to_pylist(), strict=True):
                corpus[grams] += 1
                if good:
                    target[grams] += 1
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(corpus[used]), pa.array(target[used])], ["gram", "corpus", "target"])

    sums = counted.mapInArrow(count, "gram long, corpus long, target long").groupBy("gram").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow()
    corpus, target = np.zeros(1 << BITS), np.zeros(1 << BITS)
    corpus[sums["gram"].to_numpy()], target[sums["gram"].to_numpy()] = sums["corpus"].to_numpy(), sums["target"].to_numpy()
    expected = corpus * (target.sum() / max(corpus.sum(), 1.0)) + PRIOR
    ratio, error = np.log((target + PRIOR) / expected), np.sqrt(1 / (target + PRIOR) + 1 / expected)
    return np.sign(ratio) * np.maximum(np.abs(ratio) - ERRORS * error, 0)


def resampled(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The documents that the resampling keeps.

    ``labels`` has doc_id, quality and toxic for some documents; good ones have quality 1 and
    aren't toxic. The number kept is the number of documents that score like the good ones:
    above all but the lowest few of those that the model hasn't seen. A document without text,
    or too short for an n-gram, scores 0. Without any good label all documents stay. Rows that
    repeat an id are kept or dropped by their own texts and share the noise. Other columns are
    ignored.

    Columns: doc_id, log_weight.
    """
    draw = uniform(seed, F.col("doc_id"))
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    sample = settled(good.withColumn("draw", draw).orderBy("draw", "doc_id").limit(LABELLED))
    held_out = F.xxhash64("draw") % 1000 >= int(1000 * (1 - 2 * HELD_OUT))
    # At most LABELLED rows.
    marked = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", held_out.alias("held_out"))), "doc_id", "left")
    weights = log_ratios(marked.select("text", (~F.col("held_out")).alias("target"))).astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [float(weights[grams].sum(dtype=np.float64)) for grams in _grams(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(sums, pa.float64())], ["doc_id", "held_out", "log_weight"])

    scored = settled(marked.select("doc_id", "held_out", "text").mapInArrow(score, "doc_id long, held_out boolean, log_weight double"))
    cut = scored.where("held_out").agg(F.percentile("log_weight", F.lit(LOST))).first()[0]
    kept = scored.where(F.col("log_weight") >= (cut if cut is not None else float("-inf"))).count()
    noise = -F.log(-F.log(uniform(seed + 1, F.col("doc_id"))))
    ranked = numbered(scored.select("doc_id", "log_weight", (-F.col("log_weight") - noise).alias("rank")), "rank", "doc_id")
    return ranked.where(F.col("row_number") < kept).select("doc_id", "log_weight")
