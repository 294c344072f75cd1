"""Token files: the corpus as token ids in Parquet, in the order of the documents' ids.

Each row holds one document's ids as a list of 32-bit integers beside its id and length. A
vocabulary fits a dictionary page, so ids take about as many bits as the vocabulary needs.
Row groups and pages are small, and Parquet's page index covers them: a reader that wants the
tokens of a few documents, or only the lengths, touches little more than those.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adyield.llm.tables import running_sum
from adyield.llm.wordhash import text_bytes, word_spans
from adyield.session import ensure_checkpoint_dir

#: Parquet settings of the files: bytes of a row group, of a page, and of the largest dictionary.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.writer.version": "v2",
}
#: Distinct words whose ids a Python worker keeps for its next texts.
CACHED_WORDS = 500_000
#: Bytes of text that are split into words at once.
_SLICE = 8 << 20


#: Kinds of bytes: 1 for ASCII letters, 2 for ASCII punctuation, 0 for all that may belong to
#: what stands beside it: white space, digits, other scripts, and the marks of contractions and
#: special tokens.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "'|"]] = 2
_KIND[[c for c in range(128) if chr(c).isalpha()]] = 1


def loaded_tokenizer(path: str):
    """A tokenizer that works in one thread, since Spark runs a task on every core already."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordEncoder:
    """Encodes texts piece by piece, for a tokenizer that treats these pieces apart anyway.

    Such a tokenizer drops white space and ignores case, and it never joins letters with other
    characters. A text's ids are then those of its pieces, one after the other. Pieces repeat,
    so each distinct one goes through the tokenizer once and its ids are kept.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = loaded_tokenizer(path)
        self._known: dict[bytes, bytes] = {}

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        # A special token's string counts as one in its own case only.
        pieces = [p if b"|" in p else p.lower() for p in pieces]
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        new = [p for p in dict.fromkeys(pieces) if p not in self._known]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            encoded = self._tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)
            self._known.update((p, array("i", e.ids).tobytes()) for p, e in zip(part, encoded, strict=True))
        return [self._known[p] for p in pieces]

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """One list of ids per text, with the end id after each; a null text has no other."""
        raw, words, _, _ = word_spans(texts)
        kind = _KIND[raw]
        opens = np.zeros(len(raw), dtype=bool)
        opens[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        opens[words] = True
        starts = np.flatnonzero(opens)
        first = np.searchsorted(starts, text_bytes(texts)[1])
        # Each piece runs up to the next one, which leaves white space at its end.
        edges = np.append(starts, len(raw)).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(raw))])
        distinct = pieces.dictionary_encode()
        ids = [*self._ids([w.strip(b" \t\n\r\x0b\f") for w in distinct.dictionary.to_pylist()]), array("i", [end_id]).tobytes()]
        # The end id is the last "word" of every text.
        order = np.insert(distinct.indices.to_numpy().astype(np.int64), first[1:], len(ids) - 1)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(lengths) - lengths
        taken = lengths[order]
        ends = np.concatenate([[0], np.cumsum(taken)])
        at = np.arange(ends[-1]) + np.repeat(begins[order] - ends[:-1], taken)
        bounds = ends[first + np.arange(len(first))]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)[at]))


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The Python worker's encoder, which lives on between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def text_slices(batches: Iterator[pa.RecordBatch], most: int = _SLICE) -> Iterator[pa.RecordBatch]:
    """The batches in pieces with a bounded number of bytes of text, one row at least."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            read = sizes[start - 1] if start else 0
            stop = max(int(np.searchsorted(sizes, read + most, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes every whole text and writes the ids under ``path``, in ascending ``doc_id`` order.

    ``tokenizer_path`` names a file of the tokenizers library that every executor can read, for
    a tokenizer that drops white space and never joins across it. ``end_id`` closes every
    document. File numbers and the rows in each file follow the ids, a null id first; rows that
    repeat an id follow each other in any order. A null text gets the end id alone. An empty
    table writes files without rows. Other columns of ``docs`` are ignored.

    Columns of the files: part (the number of the range of ids), doc_id, n_tokens, ids.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = _encoder(tokenizer_path).encode(batch.column("text"), end_id)
            counts = pa.array(np.diff(ids.offsets.to_numpy()).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("doc_id"), counts, ids], ["part", "doc_id", "n_tokens", "ids"])

    dealt = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = dealt.withColumn("part", F.spark_partition_id()).mapInArrow(encoded, "part int, doc_id long, n_tokens long, ids array<int>")
    tokens.write.options(**FILE_OPTIONS).parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document stands in the stream of all ids, read back from token files.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (unsigned, of
    the document's ids as little-endian unsigned 32-bit integers).
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            edges, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(flat[a:b].data) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["part", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    parts = running_sum(files.groupBy("part").agg(F.sum("n_tokens").alias("_n")), "part", "_n", "before").drop("_n")
    checked = files.select("part", "doc_id", "n_tokens", "ids").mapInArrow(summed, "part int, doc_id long, n_tokens long, ids_crc32 long")
    earlier = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range of ids: as many as there were partitions.
    placed = checked.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the cluster's shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
