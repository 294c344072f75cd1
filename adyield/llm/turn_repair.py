"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant turns
by turns, the assistant's last. Keeping a turn costs nothing; other edits have the costs below. A
turn without text, or one that says what the same role said before, has to go.

The edits of a conversation are a path through a lattice: how many turns are dealt with, and which
role came last. Bidirectional Dijkstra finds the cheapest path, and of equally cheap ones that whose
audit (the initials of its edits) comes first. A long conversation is searched in sections, which
can then be solved apart from each other: for each role that can come before a section and each
that can end it, the search finds the best edits, and one pass over the sections picks those that
fit together. No task holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.tables import settled
from adyield.llm.token_files import scratch_path

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Turns that are searched together.
SECTION_TURNS = 256
#: Code points of text in a section, one turn at least.
SECTION_TEXT = 1 << 20

#: What came last: nothing yet, the system turn, a user's or an assistant's turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
_STATES = (BEGIN, SYSTEM, USER, ASSISTANT)
#: The state after the end of the conversation.
END = 4
#: What completes a conversation that stops in each state, with its cost.
_COMPLETED = {BEGIN: (0, ""), SYSTEM: (2 * INSERT_COST, INSERT * 2), USER: (INSERT_COST, INSERT), ASSISTANT: (0, "")}

_SPACE = " \t\n\x0b\f\r"


def _wanted(state: int) -> int:
    """The state after an inserted or reroled turn: after a user comes an assistant, else a user."""
    return ASSISTANT if state == USER else USER


def _kept(state: int, initial: str) -> int | None:
    """The state after a kept turn, or None if its role may not follow."""
    if initial == "s":
        return SYSTEM if state == BEGIN else None
    return _wanted(state) if initial == {USER: "u", ASSISTANT: "a"}[_wanted(state)] else None


@cache
def _edits(initial: str, is_needless: bool, is_truncated: bool) -> list[tuple[int, int, int, str]]:
    """What may be done with a turn: (state before, state after, cost, edit)."""
    out = [(state, state, DELETE_COST, DELETE) for state in _STATES]
    if not is_needless:
        extra = TRUNCATED_COST if is_truncated else 0
        out += [(state, after, extra, KEEP) for state in _STATES if (after := _kept(state, initial)) is not None]
        out += [(state, _wanted(state), REROLE_COST + extra, REROLE) for state in _STATES]
    return out


_INSERTS = [(state, _wanted(state), INSERT_COST, INSERT) for state in _STATES]


def cheapest_edits(turns: list[tuple[str, bool, bool]], begin: int, ends: dict[int, tuple[int, str]]) -> tuple[int, str] | None:
    """The least cost and, of its paths, the least audit; None if there is no path.

    ``turns`` has each turn's role initial, whether it has to go, and whether it is truncated.
    ``ends`` has, for each state that may come last, the cost and the audit of what follows.

    One search runs from the beginning and one from the end. Once their least open costs exceed the
    best cost together, every cheapest path has a node that both have reached, and where the
    backward audit is final, so the least of the joined audits is the least of all. Inserts stand
    before the turn that they precede, so two audits of one node never begin alike to their ends.
    """
    last = len(turns)
    forward, backward = {(0, begin): (0, "")}, {(last, state): label for state, label in ends.items()}
    # Nodes of equal cost are taken in the order of the turns, so that an audit is final when it is passed on.
    ahead, behind = [(0, 0, begin)], [(cost, 0, state) for state, (cost, _) in ends.items()]
    heapq.heapify(behind)
    best = min((backward[node][0] for node in forward if node in backward), default=float("inf"))
    done_ahead, done_behind = set(), set()

    def reach(known: dict, other: dict, heap: list, node: tuple[int, int], label: tuple[int, str], order: int) -> None:
        nonlocal best
        if node not in known or label < known[node]:
            if node not in known or label[0] < known[node][0]:
                heapq.heappush(heap, (label[0], order, node[1]))
            known[node] = label
            if node in other:
                best = min(best, label[0] + other[node][0])

    while ahead and behind and ahead[0][0] + behind[0][0] <= best:
        if ahead[0][0] <= behind[0][0]:
            cost, at, state = heapq.heappop(ahead)
            if (at, state) in done_ahead or at == last:
                continue
            done_ahead.add((at, state))
            audit = forward[at, state][1]
            for before, after, more, edit in _INSERTS:
                if before == state:
                    reach(forward, backward, ahead, (at, after), (cost + more, audit + edit), at)
            for before, after, more, edit in _edits(*turns[at]):
                if before == state:
                    reach(forward, backward, ahead, (at + 1, after), (cost + more, audit + edit), at + 1)
        else:
            cost, order, state = heapq.heappop(behind)
            at = last - order
            if (at, state) in done_behind:
                continue
            done_behind.add((at, state))
            audit = backward[at, state][1]
            for before, after, more, edit in _INSERTS if at < last else ():
                if after == state:
                    reach(backward, forward, behind, (at, before), (cost + more, edit + audit), order)
            for before, after, more, edit in _edits(*turns[at - 1]) if at else ():
                if after == state:
                    reach(backward, forward, behind, (at - 1, before), (cost + more, edit + audit), order + 1)
    joined = [(cost + backward[node][0], audit + backward[node][1]) for node, (cost, audit) in forward.items() if node in backward]
    return min(joined, default=None)


def edited(turns: list[tuple[str, str]], state: int, audit: str) -> Iterator[tuple[str, str]]:
    """The roles and texts that an audit leaves of the given ones, after a conversation in ``state``."""
    waiting = iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(waiting)
        if edit == DELETE:
            continue
        state = _kept(state, role[:1]) if edit == KEEP else _wanted(state)
        yield role if edit == KEEP else {USER: "user", ASSISTANT: "assistant"}[state], text


def with_faults(turns: DataFrame) -> DataFrame:
    """Adds to turns (conv_id, turn, role, text) what is wrong with each: blank, said, truncated.

    ``said`` means that an earlier turn number has the same role and text. The first time that
    a conversation says something is looked up, which counts repeated texts before they meet.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    first = rows.groupBy(*(F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "text"))).agg(F.min(F.struct("turn")).alias("_first"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("text") == F.col("_text"))
    end = F.rtrim("text", F.lit(_SPACE))
    return rows.join(first, same).select(
        "conv_id", "turn", "role", "text", (end == "").alias("blank"), (F.struct("turn") > F.col("_first")).alias("said"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated")
    )


_LEGAL = ("su", "ua", "au")
_SOLVED = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_SECTION = {
    "conv_id": ("long", pa.int64()),
    "part": ("int", pa.int32()),
    "section": ("int", pa.int32()),
    "roles": ("array<string>", pa.list_(pa.string())),
    "texts": ("array<string>", pa.list_(pa.string())),
    "solved": ("array<struct<before:int,after:int,cost:long,audit:string>>", _SOLVED),
    "first_initial": ("string", pa.string()),
    "last_initial": ("string", pa.string()),
    "first_turn": ("long", pa.int64()),
    "last_turn": ("long", pa.int64()),
    **dict.fromkeys(("turn_numbers", "illegal", "blank", "duplicate", "truncated"), ("long", pa.int64())),
}
_CHOSEN = {name: _SECTION[name] for name in ("conv_id", "part", "section", "first_turn", "last_turn", "turn_numbers", "illegal", "blank", "duplicate", "truncated")}
_CHOSEN |= {"state": ("int", pa.int32()), "cost": ("long", pa.int64()), "audit": ("string", pa.string())}


def _columns(kinds: dict[str, tuple[str, pa.DataType]]) -> tuple[str, pa.Schema]:
    """The same columns as Spark and as Arrow declare them."""
    return ", ".join(f"{name} {kind}" for name, (kind, _) in kinds.items()), pa.schema([(name, kind) for name, (_, kind) in kinds.items()])


def _fault(row: dict, before: dict | None) -> str | None:
    """The first fault of a turn. One that repeats the row before it has the same turn number."""
    same = before is not None and all(row[c] == before[c] for c in ("conv_id", "role", "text"))
    return "blank" if row["blank"] else "duplicate" if row["said"] or same else "truncated" if row["truncated"] else None


def _section(rows: list[dict], faults: list[str | None], begins: bool, ends: bool) -> dict:
    """A section as it is stored, solved for each state that it may begin and end in."""
    initials = [row["role"][:1] for row in rows]
    symbols = [(initial, fault in ("blank", "duplicate"), fault == "truncated") for initial, fault in zip(initials, faults, strict=True)]
    solved = []
    for before in (BEGIN,) if begins else _STATES:
        for after, goals in {END: _COMPLETED}.items() if ends else {state: {state: (0, "")} for state in _STATES}.items():
            if found := cheapest_edits(symbols, before, goals):
                solved.append({"before": before, "after": after, "cost": found[0], "audit": found[1]})
    numbers = [row["turn"] for row in rows if row["turn"] is not None] or [None]
    return {
        "conv_id": rows[0]["conv_id"],
        "part": rows[0]["part"],
        "roles": [row["role"] for row in rows],
        "texts": [row["text"] for row in rows],
        "solved": solved,
        "first_initial": initials[0],
        "last_initial": initials[-1],
        "first_turn": numbers[0],
        "last_turn": numbers[-1],
        "turn_numbers": len({*numbers} - {None}),
        "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
    }


def _sections(rows: Iterator[dict]) -> Iterator[dict]:
    """Cuts a task's turns into sections. The first and the last may lack what other tasks have."""
    held, faults, size, begins = [], [], 0, False
    for row in rows:
        before = held[-1] if held else None
        other = before is not None and before["conv_id"] != row["conv_id"]
        fault = _fault(row, before)
        if held and (other or len(held) == SECTION_TURNS or size + len(row["text"]) > SECTION_TEXT):
            yield _section(held, faults, begins, ends=other)
            held, faults, size, begins = [], [], 0, other
        held.append(row)
        faults.append(fault)
        size += len(row["text"])
    if held:
        yield _section(held, faults, begins, ends=False)


def _fitted(sections: list[dict]) -> Iterator[dict]:
    """Picks the edits of a conversation's sections that fit together and are the best as a whole.

    Audits up to the end of a section are compared by rank: none of them is the beginning of
    another, so that what follows never changes their order.
    """
    reached, steps = {BEGIN: (0, 0)}, []
    for section in sections:
        ways = {}
        for way in section["solved"]:
            if way["before"] in reached:
                cost, rank = reached[way["before"]]
                ways.setdefault(way["after"], []).append((cost + way["cost"], rank, way["audit"], way))
        best = {after: min(found, key=lambda w: w[:3]) for after, found in ways.items()}
        order = sorted(best, key=lambda after: best[after][1:3])
        reached = {after: (best[after][0], rank) for rank, after in enumerate(order)}
        steps.append({after: found[3] for after, found in best.items()})
    more = {state: _COMPLETED.get(state, (0, "")) for state in reached}
    state = min(reached, key=lambda s: (reached[s][0] + more[s][0], reached[s][1]))
    tail, chosen = more[state], []
    for step in reversed(steps):
        way = step[state]
        chosen.append({"state": way["before"], "cost": way["cost"] + tail[0], "audit": way["audit"] + tail[1]})
        state, tail = way["before"], (0, "")
    initial, number = None, None
    for section, way in zip(sections, reversed(chosen), strict=True):
        seam = initial is not None and initial + section["first_initial"] not in _LEGAL
        again = number is not None and number == section["first_turn"]
        yield {**section, **way, "illegal": section["illegal"] + seam, "turn_numbers": section["turn_numbers"] - again}
        initial = section["last_initial"]
        number = section["last_turn"] if section["last_turn"] is not None else number


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist([{name: row[name] for name in schema.names} for row in part], schema)


@dataclass(frozen=True)
class Repair:
    """What became of the conversations, and the turns that they have now."""

    conversations: DataFrame
    turns: DataFrame


def repaired(turns: DataFrame) -> Repair:
    """Repairs conversations, whose rows (conv_id, turn, role, text) are taken by turn.

    Null turn numbers come first, equal ones in the order of role and text; null roles and texts
    count as empty. A conversation of any length and rows that repeat are fine, an empty table has
    no conversations, and other columns are ignored.

    ``conversations`` has conv_id, gaps (turn numbers missing between the least and the greatest),
    blank, duplicate and truncated (turns by their first fault), illegal (neighbours whose roles
    don't fit), cost and audit (the initials of all edits in order). ``turns`` has conv_id, place
    (ascending with the order of the repaired turns), role and text.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "sections")
    order = ("conv_id", "turn", "role", "text")
    # The start of a text is enough to deal out turns, and equal rows stay together.
    dealt = with_faults(turns).repartitionByRange(*order[:3], F.left("text", F.lit(32))).sortWithinPartitions(*order)
    columns, schema = _columns(_SECTION)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = (section | {"section": number} for number, section in enumerate(_sections(_rows(batches))))
        yield from _batches(numbered, schema, 64)

    dealt.withColumn("part", F.spark_partition_id()).mapInArrow(cut, columns).write.parquet(path)
    sections = spark.read.parquet(path)
    chosen_columns, chosen_schema = _columns(_CHOSEN)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=lambda section: section["conv_id"])
        yield from _batches((row for _, group in conversations for row in _fitted(list(group))), chosen_schema, 1000)

    by_conversation = sections.drop("roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "part", "section")
    chosen = settled(by_conversation.mapInArrow(fit, chosen_columns))
    audits = F.sort_array(F.collect_list(F.struct("part", "section", "audit")))["audit"]
    gaps = F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turn_numbers"), F.lit(0))
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    conversations = chosen.groupBy("conv_id").agg(gaps.alias("gaps"), *sums, F.array_join(audits, "").alias("audit"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (
            {"conv_id": s["conv_id"], "place": s["part"] << 43 | s["section"] << 12 | k, "role": role, "text": text}
            for s in _rows(batches)
            for k, (role, text) in enumerate(edited(list(zip(s["roles"], s["texts"], strict=True)), s["state"], s["audit"]))
        )
        yield from _batches(found, pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]), 1000)

    ways = chosen.select("part", "section", "state", "audit")
    edits = sections.select("conv_id", "part", "section", "roles", "texts").join(ways, ["part", "section"])
    return Repair(conversations, edits.mapInArrow(edit, "conv_id long, place long, role string, text string"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in the order of ``place``: (conv_id, sha256).

    The digest of a long text can only be taken from its start to its end, so one task reads a
    conversation, turn by turn.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(summed(_rows(batches)), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]), 1000)

    def summed(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
            digest = hashlib.sha256()
            for k, row in enumerate(group):
                digest.update(f"{chr(10) if k else ''}{row['role']}:{row['text']}".encode())
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digests, "conv_id long, sha256 string")
