"""N-gram Jaccard join: links all documents whose sets of word n-grams are similar enough.

Exact for any corpus, up to collisions of 64-bit hashes. Documents with equal sets are one node.

1. Two similar sets share an n-gram among the first of each, in any fixed order of all n-grams;
   how many come first follows from the size. Rare n-grams lead the order, so that few
   documents meet by chance; those of passages that many documents share come last.
2. Nodes that meet are paired, and a pair goes if even all n-grams behind the first ones could
   not make up for what the first ones lack. What is left falls into small neighbourhoods.
3. Within a neighbourhood, the incidence matrix of documents and n-grams is multiplied with
   itself in blocks of n-grams. The sums are the overlaps; documents leave as soon as no partner
   can reach the bound that follows from the sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.components import components
from adyield.llm.decontaminate import sent_if_small
from adyield.llm.packing import from_steps, packed, packed_schema, steps_as_bytes, unpacked
from adyield.llm.tables import settled
from adyield.llm.wordhash import mixed, run_hashes, word_hashes

#: N-grams are counted in a table of so many places, whatever the size of the corpus. It decides
#: their order alone, which may be any: a fuller table costs time, not links.
COUNT_BITS = 22
#: So many n-grams at most are known by themselves as frequent ones. They too decide the order alone.
MOST_FREQUENT = 1_000_000
#: Leading n-grams that one task compares, on average.
PART_GRAMS = 2_000_000
#: Nodes that meet at one n-gram are paired one by one up to this many, else tied together.
PAIRED = 32
#: Documents and n-grams of a block of the product.
BLOCK_DOCS, BLOCK_GRAMS = 2048, 4096
#: A list of at most so many documents is sent to every task.
MOST_SENT = 1_000_000
_FLUSH = 2_000_000


def gram_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct hashed n-grams, ascending; all its words as one if they are fewer."""
    words, first = word_hashes(texts)
    grams, begin = run_hashes(words, first, length)
    for i in range(len(texts)):
        found = grams[begin[i] : begin[i + 1]]
        if not len(found) and first[i + 1] > first[i]:
            few = words[first[i] : first[i + 1]]
            found = run_hashes(few, np.array([0, len(few)]), len(few))[0]
        yield np.unique(found)


def _node(grams: np.ndarray) -> int:
    """A set's id, from the sum of its mixed hashes; documents with equal sets share it."""
    return int((mixed(grams, 7).sum(dtype=np.uint64) + np.uint64(len(grams))).view(np.int64))


def _half(grams: np.ndarray) -> np.ndarray:
    """The upper half of each hash, which takes less room and tells nearly all n-grams of a part apart."""
    return (grams >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _leading(size: int, percent: int) -> int:
    """How many n-grams lead: two sets with the needed overlap have one of them in common."""
    return size - -(-percent * size // 100) + 1


def _needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap of sets of these sizes that makes them similar."""
    return -(-percent * (a + b) // (100 + percent))


def _profiles(docs: DataFrame, length: int) -> tuple[DataFrame, np.ndarray]:
    """Each document's node and set size, and the order of n-grams by their rounded counts."""
    block = 1 << 16

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.uint32)
        for batch in batches:
            nodes, sizes = [], []
            for grams in gram_sets(batch.column("text"), length):
                counts[grams >> np.uint64(64 - COUNT_BITS)] += 1
                nodes.append(_node(grams))
                sizes.append(len(grams))
            none = pa.nulls(len(nodes))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), none.cast(pa.int32()), none.cast(pa.binary())], names)
        for k, part in enumerate(np.minimum(counts, 255).astype(np.uint8).reshape(-1, block)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 3 + [pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], names)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column("place").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[k] = sums.get(k, np.zeros(block, dtype=np.int64)) + np.frombuffer(part, dtype=np.uint8)
        for k, total in sums.items():
            rounded = np.log2(np.maximum(total, 1)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([rounded.tobytes()], pa.binary())], ["place", "counts"])

    names = ["doc_id", "node", "size", "place", "counts"]
    both = settled(docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, node long, size long, place int, counts binary"))
    order = np.zeros((1 << COUNT_BITS) // block * block, dtype=np.uint8)
    for row in both.where("place is not null").select("place", "counts").repartition("place").mapInArrow(summed, "place int, counts binary").collect():
        order[row["place"] * block : (row["place"] + 1) * block] = np.frombuffer(row["counts"], dtype=np.uint8)
    return both.where("place is null").select("doc_id", "node", "size"), order


def _level(grams: np.ndarray, order: np.ndarray) -> np.ndarray:
    return order[grams >> np.uint64(65 - len(order).bit_length())]


def _ranks(grams: np.ndarray, order: np.ndarray, frequent: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The place of n-grams in the order of all: by rounded count, the frequent ones behind all others."""
    level = _level(grams, order)
    if len(frequent):
        halves = _half(grams)
        at = np.minimum(np.searchsorted(frequent, halves), len(frequent) - 1)
        level = np.where(frequent[at] == halves, levels[at], level)
    return (level.astype(np.uint64) << np.uint64(58)) | (mixed(grams, 5) >> np.uint64(6))


def _frequent(docs: DataFrame, length: int, percent: int, order: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams at which more than PAIRED documents would meet, as sorted halves, and their levels.

    In a large corpus, each place of the table counts many n-grams, and doesn't tell these apart.
    Twice as many n-grams as lead are looked at, since others move up for the frequent ones.
    """
    none = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.uint8)

    def sent(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        grams = np.sort(np.concatenate(held))
        yield from packed(grams, (_half(grams),), parts, steps_as_bytes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[np.ndarray] = []
        count = 0
        for batch in batches:
            for grams in gram_sets(batch.column("text"), length):
                if len(grams) and (node := _node(grams)) not in seen:
                    seen.add(node)
                    n = min(2 * _leading(len(grams), percent), len(grams))
                    first = grams[np.argpartition(_ranks(grams, order, *none), n - 1)[:n]]
                    held.append(first[_level(first, order) >= np.log2(PAIRED)])
                    count += len(held[-1])
                    if count > _FLUSH:
                        yield from sent(held)
                        held, count = [], 0
        if count:
            yield from sent(held)

    def many(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (grams,) in unpacked(batches, (np.int32,), from_steps):
            grams, counts = np.unique(grams, return_counts=True)
            grams, counts = grams[counts > PAIRED], counts[counts > PAIRED]
            most = np.argsort(-counts, kind="stable")[: MOST_FREQUENT // parts + 1]
            levels = 32 + np.minimum(np.log2(counts[most]), 31).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (grams[most], levels)], ["grams", "levels"])

    dealt = docs.select("text").mapInArrow(find, packed_schema(1)).repartition(parts, "part").sortWithinPartitions("part")
    rows = dealt.mapInArrow(many, "grams binary, levels binary").collect()
    grams, levels = (np.frombuffer(b"".join(row[name] for row in rows), dtype=kind) for name, kind in (("grams", np.int32), ("levels", np.uint8)))
    by = np.argsort(grams)
    return grams[by], levels[by]


def _meetings(docs: DataFrame, length: int, percent: int, order: np.ndarray, parts: int) -> DataFrame:
    """Pairs of nodes (a, b) with a leading n-gram in common, as far as they may be similar."""
    frequent = _frequent(docs, length, percent, order, parts)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[np.ndarray, int, int]] = []

        def flushed() -> Iterator[pa.RecordBatch]:
            if held:
                grams = np.concatenate([g for g, _, _ in held])
                lengths = [len(g) for g, _, _ in held]
                nodes = np.repeat(np.array([n for _, n, _ in held], dtype=np.int64), lengths)
                sizes = np.repeat(np.array([s for _, _, s in held], dtype=np.int32), lengths)
                yield from packed(grams, (_half(grams), nodes, sizes), parts, steps_as_bytes)
                held.clear()

        count = 0
        for batch in batches:
            for grams in gram_sets(batch.column("text"), length):
                if len(grams) and (node := _node(grams)) not in seen:
                    seen.add(node)
                    n = _leading(len(grams), percent)
                    rank = _ranks(grams, order, *frequent)
                    held.append((grams[np.argpartition(rank, n - 1)[:n]], node, len(grams)))
                    count += n
                    if count > _FLUSH:
                        yield from flushed()
                        count = 0
        yield from flushed()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in unpacked(batches, (np.int32, np.int64, np.int32), from_steps):
            yield _paired(*columns, percent)

    leading = docs.select("text").mapInArrow(lead, packed_schema(3))
    met = leading.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(meet, "a long, b long, a_size int, b_size int, shared int")
    pairs = met.groupBy("a", "b", "a_size", "b_size").agg(F.sum("shared").alias("shared"), F.min("shared").alias("least"))
    # Behind the leading n-grams of one of the two, nothing of the other's leading ones is left
    # to count: at most this many more can be shared. One more is allowed for, as two n-grams of
    # a document may have equal halves and count as one.
    behind = F.greatest(*[F.ceil(F.col(s) * percent / 100) - 1 for s in ("a_size", "b_size")])
    needed = (F.col("a_size") + F.col("b_size")) * percent / (100 + percent)
    return pairs.where((F.col("least") == 0) | (F.col("shared") + 1 + behind >= needed - 1e-6)).select("a", "b")


def _paired(grams: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, percent: int) -> pa.RecordBatch:
    """Pairs of nodes that meet in this part of the n-grams; ``shared`` is 0 if merely tied."""
    by = np.lexsort((nodes, sizes, grams))
    grams, nodes, sizes = grams[by], nodes[by], sizes[by]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (nodes[1:] != nodes[:-1])
    grams, nodes, sizes = grams[fresh], nodes[fresh], sizes[fresh]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(starts, len(grams)))

    left, right, shared = [], [], []
    for k in range(2, min(PAIRED, int(counts.max())) + 1):
        at = starts[counts == k]
        for i, j in zip(*np.triu_indices(k, 1), strict=True) if len(at) else ():
            fits = 100 * sizes[at + i].astype(np.int64) >= percent * sizes[at + j].astype(np.int64)
            left.append(at[fits] + i)
            right.append(at[fits] + j)
    paired = sum(map(len, left))
    # Where many meet, each is tied to the first of those whose sizes follow without a gap: any
    # two that may be similar are in one such row.
    many = np.repeat(counts > PAIRED, counts)
    opens = np.zeros(len(grams), dtype=bool)
    opens[starts] = True
    opens[1:] |= 100 * sizes[:-1].astype(np.int64) < percent * sizes[1:].astype(np.int64)
    head = np.maximum.accumulate(np.where(opens, np.arange(len(grams)), 0))
    tied = np.flatnonzero(many & ~opens)
    left, right = np.concatenate([*left, head[tied]]).astype(np.int64), np.concatenate([*right, tied]).astype(np.int64)
    shared = (np.arange(len(left)) < paired).astype(np.int32)
    swap = nodes[left] > nodes[right]
    left, right = np.where(swap, right, left), np.where(swap, left, right)
    found = np.stack([nodes[left], nodes[right], sizes[left], sizes[right], shared]) if len(left) else np.zeros((5, 0), dtype=np.int64)
    by = np.lexsort((found[4], found[1], found[0]))
    found = found[:, by]
    first = np.flatnonzero(np.concatenate([[True], (found[:2, 1:] != found[:2, :-1]).any(axis=0) | (found[4, 1:] != found[4, :-1])])) if len(by) else np.zeros(0, dtype=np.int64)
    times = np.diff(np.append(first, len(by)))
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
    columns = [*found[:4, first], found[4, first] * times]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["a", "b", "a_size", "b_size", "shared"])


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of similar sets, by the blocked product of the incidence matrix with itself."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    by = np.argsort(grams, kind="stable")
    grams, owner = grams[by], owner[by]
    opens = np.concatenate([[True], grams[1:] != grams[:-1]])
    column = np.cumsum(opens) - 1
    common = np.bincount(column)[column] > 1
    # An n-gram that only one set has adds to no overlap.
    column, owner = np.cumsum(opens[common] if common.all() else np.concatenate([[True], np.diff(column[common]) > 0])) - 1, owner[common]
    needed = _needed(sizes[:, None], sizes[None, :], percent)
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    left = np.bincount(owner, minlength=len(sets))
    active = np.arange(len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_GRAMS):
        a, b = np.searchsorted(column, [low, low + BLOCK_GRAMS])
        incidence = np.zeros((len(sets), int(column[b - 1]) - low + 1), dtype=np.float32)
        incidence[owner[a:b], column[a:b] - low] = 1
        part = incidence[active]
        overlap[np.ix_(active, active)] += part @ part.T
        left -= np.bincount(owner[a:b], minlength=len(sets))
        may = overlap[np.ix_(active, active)] + np.minimum(left[active][:, None], left[active][None, :]) >= needed[np.ix_(active, active)]
        np.fill_diagonal(may, False)
        active = active[may.any(axis=1)]
        if not len(active):
            break
    links = np.zeros_like(overlap, dtype=bool)
    links[np.ix_(active, active)] = overlap[np.ix_(active, active)] >= needed[np.ix_(active, active)]
    return np.nonzero(np.triu(links, 1))


def _tied(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For n sets and their links, the first set that each is connected with."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 75) -> DataFrame:
    """For every document its number of n-grams and the group of documents it is linked with.

    Two documents are linked if they share at least ``percent`` of the n-grams that either has.
    Words are runs other than ASCII white space, with A-Z in lower case. A document with fewer
    words than ``length`` has them all as its one n-gram; one without words, or with a null text,
    is linked with nothing. A group's id is the smallest doc_id that links lead to. Rows that
    repeat an id are linked by their own texts. Other columns of ``docs`` are ignored.

    Columns: doc_id, n_shingles, component_id.
    """
    profiles, order = _profiles(docs, length)
    leading = (profiles.agg(F.sum("size")).first()[0] or 0) * (100 - percent) // 100
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-leading // PART_GRAMS))
    near = components(settled(_meetings(docs, length, percent, order, parts)))

    # One document stands for each node, and neighbourhoods larger than a block are split into
    # pairs of blocks.
    first = profiles.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    extent = near.groupBy("component").agg(F.ceil(F.count("*") / (BLOCK_DOCS // 2)).alias("blocks"))
    chosen = near.join(extent, "component").join(first, "node").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 1, F.lit(0))))
    chosen = settled(chosen.select("doc_id", "node", "component", "block", "blocks"))
    wanted = docs.select("doc_id", "text").join(sent_if_small(chosen, MOST_SENT), "doc_id").withColumn("other", other)
    wanted = wanted.where("blocks = 1 or block <> other").select("node", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(held: dict[int, np.ndarray]) -> pa.RecordBatch:
            nodes, sets = np.array(list(held), dtype=np.int64), list(held.values())
            root = _tied(*similar_pairs(sets, percent), len(sets)) if len(sets) > 1 else np.zeros(len(sets), dtype=np.int64)
            at = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(nodes[root[at]]), pa.array(nodes[at])], ["a", "b"])

        current, held = None, {}
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("component", "low", "high", "node")), strict=True)
            for (*key, node), grams in zip(keys, gram_sets(batch.column("text"), length), strict=True):
                if key != current and held:
                    yield linked(held)
                    held = {}
                current = key
                if _node(grams) == node:
                    held[node] = grams
        if held:
            yield linked(held)

    together = wanted.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    links = settled(together.mapInArrow(link, "a long, b long"))
    groups = components(links).withColumnRenamed("component", "root")
    named = first.join(groups, "node").groupBy("root").agg(F.min("doc_id").alias("least"))
    groups = groups.join(named, "root").select("node", "least").unionByName(first.join(groups, "node", "left_anti").select("node", F.col("doc_id").alias("least")))
    return profiles.join(groups, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
