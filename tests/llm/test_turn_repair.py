"""Conversation repair, against all edits of short conversations."""

import hashlib
import random
import re
from functools import cache

from adyield.llm import jobs, turn_repair


def all_audits(turns):
    """The cheapest (cost, audit, roles and texts), from every sequence of edits worth a try."""

    @cache
    def rest(at, initials, inserts):
        found = []
        if re.fullmatch("(s?(ua)+)?", initials) and at == len(turns):
            found.append((0, "", ()))
        if inserts < 3 and len(initials) < 2 * len(turns) + 3:
            for role in ("user", "assistant"):
                if re.fullmatch("s?(ua)*u?", initials + role[0]):
                    found += [(c + 3, "I" + a, ((role, ""), *r)) for c, a, r in rest(at, initials + role[0], inserts + 1)]
        if at < len(turns):
            role, text, needless, truncated = turns[at]
            found += [(c + 4, "D" + a, r) for c, a, r in rest(at + 1, initials, 0)]
            for new, cost, edit in [] if needless else [(role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")]:
                if new and re.fullmatch("s?(ua)*u?", initials + new[0]):
                    found += [(c + cost + 3 * truncated, edit + a, ((new, text), *r)) for c, a, r in rest(at + 1, initials + new[0], 0)]
        return [min(found)] if found else []

    return rest(0, "", 0)[0]


def expected(rows):
    rows = sorted(((turn is not None, turn or 0), role or "", text or "") for _, turn, role, text in rows)
    faults, turns, said = [], [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in said else None if end[-1] in ".!?" else "truncated"
        said.add((role, text))
        faults.append(fault)
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit, left = all_audits(tuple(turns))
    numbers = [n for (known, n), *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def test_repairs_are_the_cheapest(spark, monkeypatch):
    # Made up: conversations with wrong roles, repeats, empty and cut texts, null and equal turn numbers.
    rng = random.Random(5)
    rows = []
    for key in range(300):
        for turn in range(rng.randint(1, 7)):
            number = rng.choice([turn, turn, turn, turn + 3, None, 2])
            role = rng.choice(["user", "assistant", ["user", "assistant"][turn % 2], "system", "tool", None])
            rows.append((key if key else None, number, role, rng.choice(["Yes.", "No? ", "cut", "", " \n", None, f"text {turn}!", f"text {turn}"])))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'extra' as audit", "1 as part")
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    for length in (2, 256):
        monkeypatch.setattr(turn_repair, "SECTION_TURNS", length)
        got = {r["conv_id"]: tuple(r)[1:] for r in jobs.repaired_conversations(df).collect()}
        assert got.keys() == groups.keys()
        for key, group in groups.items():
            assert got[key] == expected(group), (key, length, group)
    assert jobs.repaired_conversations(df.limit(0)).count() == 0


def test_long_conversation_in_sections(spark):
    roles = ["system"] + ["user", "assistant"] * 2000
    rows = [(1, n, role, f"{n}.") for n, role in enumerate(roles)]
    rows[1500:1502] = [(1, 1500, "assistant", ""), (1, 1501, "user", "x" * 2_000_000)]
    row = jobs.repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(8)).first()
    # Without its blank answer, the question is dearer to keep than to lose.
    assert row["audit"] == "K" * 1500 + "DD" + "K" * 2499 and row["cost"] == 8
    assert row["gaps"] == 0 and row["truncated"] == row["blank"] == 1
