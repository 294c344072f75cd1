"""Aligns the tokens of two tokenizers over the same texts, byte by byte.

Where a token of A and a token of B end at the same byte, the text can be cut. The tokens between
two neighbouring cuts form a group: the smallest pieces of text that both tokenizers write with
whole tokens. Within a group, each token of A is linked with the tokens of B that share a byte
with it. How often two ids are linked in the whole corpus tells which ids stand for each other.

Both tokenizers end a token wherever white space follows a word, and mostly where a sign does, so
texts are split there. Documents are handled in blocks of some megabytes, and each distinct piece of
a block is aligned once; short pieces keep their tokens for the next blocks. A block is stored with
its own list of linked pairs, so only these lists, and not the words, are counted and joined over
the corpus.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.token_files import loaded_tokenizer, scratch_path, text_slices
from adyield.llm.wordhash import text_bytes

#: Bytes of text in a block.
BLOCK_BYTES = 2 << 20
#: Blocks that a writer or reader holds at once. Parquet would otherwise gather a hundred rows before it
#: looks at their size, and Spark reads thousands together, whatever a row takes.
BLOCKS_HELD = 4
#: Pieces whose tokens a Python worker keeps for its next blocks, and the most bytes of one. Longer
#: pieces, as in scripts without spaces, rarely come again.
KNOWN_PIECES, KNOWN_BYTES = 200_000, 32
#: Bits of a linked pair that hold B's id; A's id stands above them.
_B_BITS = 32

#: normalizer_spec { add_dummy_prefix: false } of a sentencepiece model.
_NO_PREFIX = b"\x1a\x02\x18\x00"

#: Bytes after which a space ends a word: ASCII signs and letters, and the last bytes of longer
#: characters, but for those in which a wide white space ends.
_CLOSES_WORD = np.zeros(256, dtype=bool)
_CLOSES_WORD[33:127] = True
_CLOSES_WORD[128:192] = True
_CLOSES_WORD[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False
#: ASCII signs but for the apostrophe, which tokenizers may keep with the letters behind it.
_SIGN = np.zeros(256, dtype=bool)
_SIGN[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = True


def aligned_groups(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> np.ndarray:
    """Divides pairs of token sequences over the same bytes at every end that both have.

    ``a_ends`` and ``b_ends`` hold the byte at which each token ends, counted over all pairs.
    ``a_first`` and ``b_first`` have the first token of each pair, and the end of the last. A
    common end near the middle, looked up by bisection, divides a pair's tokens, and both halves
    are divided again; tokens without a common end inside stay together. All open parts take
    each step at once. Returns a row per group, in order: first of A, end in A, first of B, end in B.
    """
    parts = np.stack([a_first[:-1], a_first[1:], b_first[:-1], b_first[1:]], axis=1)
    parts = parts[parts[:, 0] < parts[:, 1]]
    tried = np.zeros(len(parts), dtype=np.int64)
    done = []
    while len(parts):
        a, a_stop, b, b_stop = parts.T
        # The last end of a part is no cut, so a part is done after as many tries as it has others.
        closed = (tried >= a_stop - a - 1) | (b_stop - b == 1)
        done.append(parts[closed])
        parts, tried = parts[~closed], tried[~closed]
        a, a_stop, b, b_stop = parts.T
        # Around the middle in turn, and over the edge from there to the other side.
        inner = a_stop - a - 1
        at = a + (inner // 2 + np.where(tried % 2, (tried + 1) // 2, -(tried // 2))) % inner
        meets = np.searchsorted(b_ends, a_ends[at])
        cut = b_ends[meets] == a_ends[at]
        left = np.stack([a, at + 1, b, meets + 1], axis=1)[cut]
        right = np.stack([at + 1, a_stop, meets + 1, b_stop], axis=1)[cut]
        parts = np.concatenate([parts[~cut], left, right])
        tried = np.concatenate([tried[~cut] + 1, np.zeros(2 * len(left), dtype=np.int64)])
    groups = np.concatenate(done) if done else np.zeros((0, 4), dtype=np.int64)
    return groups[np.argsort(groups[:, 0])]


def linked_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a token of A and one of B that share a byte, and how many each of A has.

    The pairs are a row of two indices each, in the order of A and then of B.
    """
    low = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), side="right")
    counts = np.searchsorted(b_ends, a_ends) - low + 1
    a = np.repeat(np.arange(len(a_ends)), counts)
    b = np.arange(len(a)) + np.repeat(low - (np.cumsum(counts) - counts), counts)
    return np.stack([a, b], axis=1), counts


class TokenizerPair:
    """Tokenizer A, byte-level in a file of the tokenizers library, and B, a sentencepiece model.

    Strings of special tokens inside texts are plain text for both.
    """

    def __init__(self, a_path: str, b_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self._a, self._b = loaded_tokenizer(a_path), SentencePieceProcessor(model_file=b_path)
        self._a.encode_special_tokens = True
        # Texts come with the space that B would add: in a serialized message, the last value of a field holds.
        self._b.load_from_serialized_proto(self._b.serialized_model_proto() + _NO_PREFIX)
        # Byte-level vocabularies write bytes that can't be printed as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
        a_vocabulary = self._a.get_vocab(with_added_tokens=True)
        a_bytes = [b""] * (max(a_vocabulary.values()) + 1)
        for token, number in a_vocabulary.items():
            a_bytes[number] = bytes(byte_of[c] for c in token if c in byte_of)
        b_pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(b_pieces)]
        #: The bytes of every token of A and of B.
        self.token_bytes = [pa.array(found, pa.large_binary()) for found in (a_bytes, b_bytes)]
        # Every id as text, followed by each of the signs that may stand after it.
        self.id_texts = pa.array([f"{i}{sign}".encode() for i in range(max(len(a_bytes), len(b_bytes))) for sign in ",|;"], pa.large_binary())
        #: Whether a text can be split between two bytes: behind a word, before a space, or before a
        #: sign if no token of A or B has these two bytes side by side.
        self.splits = _CLOSES_WORD[:, None] & _SIGN
        for known in self.token_bytes:
            raw, edges = text_bytes(known)
            inside = np.ones(len(raw) + 1, dtype=bool)
            inside[edges] = False
            at = np.flatnonzero(inside[:-1])
            self.splits[raw[at - 1], raw[at]] = False
        self.splits[:, 32] = _CLOSES_WORD
        self._known: dict[bytes, bytes] = {}

    def encode(self, pieces: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and for B: the ids of all pieces in a row, and how many each piece has."""
        known = self._known
        new = [p for p in pieces if p not in known]
        long = {}
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            texts = [p.decode() for p in part]
            a, b = self._a.encode_batch_fast(texts, add_special_tokens=False), self._b.encode(texts, num_threads=1)
            for piece, one, other in zip(part, a, b, strict=True):
                # Ids of B are held as negative numbers behind those of A.
                ids = array("i", one.ids + [~i for i in other]).tobytes()
                (known if len(piece) <= KNOWN_BYTES else long)[piece] = ids
        found = [known[p] if p in known else long[p] for p in pieces]
        if len(known) > KNOWN_PIECES:
            # The latest block has most of the frequent pieces.
            self._known = {p: known[p] for p in pieces if p in known}
        ids = np.frombuffer(b"".join(found), dtype=np.int32).astype(np.int64)
        edges = _edges(np.fromiter(map(len, found), np.int64, len(found)) // 4)
        of_b = ids < 0
        return [(ids[~of_b], _sums(~of_b, edges)), (~ids[of_b], _sums(of_b, edges))]


_pairs: dict[tuple[str, str], TokenizerPair] = {}


def _tokenizers(a_path: str, b_path: str) -> TokenizerPair:
    """The Python worker's tokenizers, which live on between tasks."""
    if (a_path, b_path) not in _pairs:
        _pairs[a_path, b_path] = TokenizerPair(a_path, b_path)
    return _pairs[a_path, b_path]


def _pieces(texts: pa.Array, splits: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Each text, with a space before it, in pieces; ``splits`` tells between which bytes (see TokenizerPair).

    Also returns the index of each text's first piece. An empty text has no piece.
    """
    raw, offsets = text_bytes(texts)
    filled = offsets[:-1][np.diff(offsets) > 0]
    # A space before every text that has any bytes.
    raw = np.insert(raw, filled, 32)
    offsets = offsets + np.searchsorted(filled, offsets)
    opens = np.zeros(len(raw), dtype=bool)
    opens[1:] = splits[raw[:-1], raw[1:]]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(opens)
    edges = np.append(starts, len(raw)).astype(np.int64)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(raw))])
    return pieces.dictionary_encode(), np.searchsorted(starts, offsets)


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of the values between each two neighbouring edges."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def _edges(counts: np.ndarray) -> np.ndarray:
    """Where each of so many rows begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def _joined(values: pa.Array, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the values in the given order, and where each begins."""
    taken = values.take(pa.array(order))
    return text_bytes(taken)


def _faithful(pieces: pa.Array, token_bytes: pa.Array, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which pieces have exactly the bytes of their tokens."""
    raw, edges = text_bytes(pieces)
    tokens, token_edges = _joined(token_bytes, ids)
    sizes = np.diff(token_edges[_edges(counts)])
    fits = sizes == np.diff(edges)
    same = raw[np.repeat(fits, np.diff(edges))] == tokens[np.repeat(fits, sizes)]
    fits[fits] = _sums(~same, _edges(sizes[fits])) == 0
    return fits


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype(np.int32).tobytes())


def _unpacked(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed.as_buffer()), dtype=np.int32)


#: A block: its documents and their numbers of pieces, these pieces (as places in the list of
#: distinct ones), for each distinct piece its numbers of tokens, groups and links, its groups as
#: text and its links (as places in the list of distinct pairs), and how often the block has each pair.
_LISTS = {"doc_id": "array<long>", "groups": "array<binary>", "pairs": "array<long>", "pair_counts": "array<long>"}
_PACKED = ("n_pieces", "pieces", "n_a", "n_b", "n_groups", "n_links", "links")


def _block(docs: pa.RecordBatch, tokenizers: TokenizerPair) -> dict[str, pa.Array | np.ndarray]:
    """The alignment of a slice of documents; texts that a tokenizer doesn't give back are empty."""
    pieces, first = _pieces(docs.column("text"), tokenizers.splits)
    codes = pieces.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = tokenizers.encode(pieces.dictionary.to_pylist())
    fits = np.logical_and(*(_faithful(pieces.dictionary, known, *found) for known, found in zip(tokenizers.token_bytes, encoded, strict=True)))
    whole = _sums(~fits[codes], first) == 0
    codes = codes[np.repeat(whole, np.diff(first))]
    # Pieces that don't fit stand in no document any more, and have no tokens from here on.
    (a_ids, n_a), (b_ids, n_b) = ((ids[np.repeat(fits, counts)], counts * fits) for ids, counts in encoded)
    a_ends, b_ends = (np.cumsum(np.diff(_joined(known, ids)[1])) for known, ids in zip(tokenizers.token_bytes, (a_ids, b_ids), strict=True))
    groups = aligned_groups(a_ends, b_ends, _edges(n_a), _edges(n_b))
    linked, per_token = linked_tokens(a_ends, b_ends)
    pairs, links = np.unique(a_ids[linked[:, 0]] << _B_BITS | b_ids[linked[:, 1]], return_inverse=True)
    n_links = _sums(per_token, _edges(n_a))
    times = np.repeat(np.bincount(codes, minlength=len(fits)), n_links)
    opened = np.zeros(len(a_ids) + 1, dtype=np.int64)
    opened[groups[:, 0]] = 1
    return {
        "doc_id": docs.column("doc_id"),
        "pieces": codes,
        "n_pieces": np.where(whole, np.diff(first), 0),
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": _sums(opened[:-1], _edges(n_a)),
        "groups": _group_texts(tokenizers.id_texts, a_ids, b_ids, groups, _edges(n_a) + _edges(n_b)),
        "links": links,
        "n_links": n_links,
        "pairs": pairs,
        "pair_counts": np.bincount(links, weights=times, minlength=len(pairs)).astype(np.int64),
    }


def _group_texts(id_texts: pa.Array, a_ids: np.ndarray, b_ids: np.ndarray, groups: np.ndarray, first: np.ndarray) -> pa.Array:
    """The groups of each piece as text, with a semicolon after each group.

    ``first`` counts the tokens of both kinds before each piece.
    """
    a, a_stop, b, b_stop = groups.T
    # A group's tokens of A stand before those of B, and a comma after all but the last of each.
    a_signs, b_signs = np.zeros(len(a_ids), dtype=np.int64), np.zeros(len(b_ids), dtype=np.int64)
    a_signs[a_stop - 1], b_signs[b_stop - 1] = 1, 2
    order = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
    order[np.arange(len(a_ids)) + np.repeat(b, a_stop - a)] = 3 * a_ids + a_signs
    order[np.arange(len(b_ids)) + np.repeat(a_stop, b_stop - b)] = 3 * b_ids + b_signs
    text, edges = _joined(id_texts, order)
    offsets = edges[first].astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(text))])


def _write_blocks(docs: DataFrame, a_path: str, b_path: str, path: str) -> None:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(text_slices(batches, BLOCK_BYTES)):
            found = _block(part, _tokenizers(a_path, b_path))
            lists = [pa.array(found[name]) for name in _LISTS]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists]
            packed = [pa.array([_packed(found[name])]) for name in _PACKED]
            yield pa.RecordBatch.from_arrays([part.column("part")[:1], pa.array([number], pa.int32()), *lists, *packed], ["part", "block", *_LISTS, *_PACKED])

    dealt = docs.select("doc_id", "text").withColumn("part", F.spark_partition_id())
    columns = ", ".join(f"{name} {kind}" for name, kind in {"part": "int", "block": "int", **_LISTS, **dict.fromkeys(_PACKED, "binary")}.items())
    dealt.mapInArrow(blocks, columns).write.option("compression", "zstd").option("parquet.block.row.count.limit", BLOCKS_HELD).parquet(path)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How often two ids are linked in the corpus: (pair, count, best).

    ``best`` says whether no other id of A is linked with the pair's id of B more often.
    """
    counted = blocks.select(F.inline(F.arrays_zip("pairs", "pair_counts"))).groupBy(F.col("pairs").alias("pair"))
    counted = counted.agg(F.sum("pair_counts").alias("count")).withColumn("_b", F.col("pair").bitwiseAND(F.lit((1 << _B_BITS) - 1)))
    highest = counted.groupBy("_b").agg(F.max("count").alias("_highest"))
    return counted.join(highest, "_b").select("pair", "count", (F.col("count") == F.col("_highest")).alias("best"))


@dataclass(frozen=True)
class Alignment:
    """The aligned documents, and how usual their links are in the corpus; both by ``document``."""

    documents: DataFrame
    frequencies: DataFrame


def aligned(docs: DataFrame, a_path: str, b_path: str) -> Alignment:
    """Aligns both tokenizers' tokens over the whole text of every document.

    ``a_path`` and ``b_path`` name files that every executor can read (see TokenizerPair). Both
    tokenizers encode the text with a space before it. A text that is null or empty, or that one of
    them doesn't give back byte by byte, counts as without tokens: zeros and empty groups. Rows that
    repeat an id are aligned each by itself, and an empty table gives none. Other columns of
    ``docs`` are ignored.

    ``documents`` has document (a number for the row), doc_id, n_a and n_b (tokens), n_groups,
    n_links and groups (the ids as text, like ``a1,a2|b1;a3|b2,b3``). ``frequencies`` has document,
    n_best (links whose pair of ids is the most frequent one of its id of B, ties included) and
    count_sum (over the links: how often the corpus links their ids). They are apart so that the
    long texts of groups needn't be shuffled.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "alignment")
    _write_blocks(docs, a_path, b_path, path)
    blocks = spark.read.parquet(path)
    number = (F.shiftleft(F.col("part").cast("long"), 40) + F.shiftleft(F.col("block").cast("long"), 20)).alias("document")
    columns = "document long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
    texts = blocks.select(number, "doc_id", "groups", "n_pieces", "pieces", "n_a", "n_b", "n_groups", "n_links").mapInArrow(_each_block(_documents), columns)
    placed = blocks.select("part", "block", F.posexplode("pairs").alias("_at", "pair")).join(pair_counts(blocks), "pair")
    # A block has as many different pairs as its few megabytes of text hold.
    listed = F.sort_array(F.collect_list(F.struct("_at", "count", "best")))
    known = placed.groupBy("part", "block").agg(listed.alias("known"))
    known = known.select("part", "block", F.col("known.count").alias("counts"), F.col("known.best").alias("best"))
    # A block whose texts are all empty has no pairs.
    found = blocks.select("part", "block", "n_pieces", "pieces", "n_links", "links").join(known, ["part", "block"], "left")
    lists = [F.coalesce("counts", F.array().cast("array<long>")).alias("counts"), F.coalesce("best", F.array().cast("array<boolean>")).alias("best")]
    frequencies = found.select(number, "n_pieces", "pieces", "n_links", "links", *lists).mapInArrow(_each_block(_frequencies), "document long, n_best long, count_sum long")
    return Alignment(texts.withColumn("groups", F.rtrim("groups", F.lit(";"))), frequencies)


def _each_block(rows: Callable[[dict[str, pa.Scalar]], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield rows({name: batch.column(name)[k] for name in batch.schema.names})

    return results


def _numbers(block: dict[str, pa.Scalar], count: int) -> pa.Array:
    return pa.array(block["document"].as_py() + np.arange(count))


def _documents(block: dict[str, pa.Scalar]) -> pa.RecordBatch:
    pieces, edges = _unpacked(block["pieces"]), _edges(_unpacked(block["n_pieces"]))
    sizes = {name: pa.array(_sums(_unpacked(block[name])[pieces], edges)) for name in ("n_a", "n_b", "n_groups", "n_links")}
    text, text_edges = _joined(block["groups"].values, pieces)
    groups = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(text_edges[edges]), pa.py_buffer(np.ascontiguousarray(text)))
    columns = {"document": _numbers(block, len(edges) - 1), "doc_id": block["doc_id"].values, **sizes, "groups": groups.cast(pa.string())}
    return pa.RecordBatch.from_pydict(columns)


def _frequencies(block: dict[str, pa.Scalar]) -> pa.RecordBatch:
    pieces, edges = _unpacked(block["pieces"]), _edges(_unpacked(block["n_pieces"]))
    links, link_edges = _unpacked(block["links"]), _edges(_unpacked(block["n_links"]))
    columns = {"document": _numbers(block, len(edges) - 1)}
    for name, values in (("n_best", block["best"]), ("count_sum", block["counts"])):
        per_piece = _sums(values.values.to_numpy(zero_copy_only=False)[links], link_edges)
        columns[name] = pa.array(_sums(per_piece[pieces], edges))
    return pa.RecordBatch.from_pydict(columns)
