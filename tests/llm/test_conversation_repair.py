"""Cheapest repairs against all possible ones. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from deflator.llm import conversation_repair

GOOD = re.compile(r"(s?(ua)+)?")


def fault_of(turn, earlier):
    _, role, text = turn
    text = (text or "").strip(" \t\n\x0b\f\r")
    if not text:
        return "blank"
    if (role, turn[2]) in {t[1:] for t in earlier}:
        return "duplicate"
    return None if text[-1] in ".?!" else "truncated"


def cheapest(turns):
    """Tries all edits with one insertion at most before each turn and two at the end."""
    ways = [(0, "", "", [])]
    for i, turn in enumerate(turns):
        fault, new = fault_of(turn, turns[:i]), []
        for cost, audit, roles, lines in ways:
            for inserted, full in (("", ""), ("u", "user"), ("a", "assistant")):
                start = (cost + 2 * len(inserted), audit + "I" * len(inserted), roles + inserted,
                         lines + [f"{full}:"] * len(inserted))
                new.append((start[0] + 3, start[1] + "D", *start[2:]))
                if fault not in ("blank", "duplicate"):
                    late = fault == "truncated"
                    new.append((start[0] + late, start[1] + "K", start[2] + (turn[1] or "?")[:1], start[3] + [f"{turn[1]}:{turn[2]}"]))
                    for role in ("user", "assistant"):
                        new.append((start[0] + late + 2, start[1] + "R", start[2] + role[0], start[3] + [f"{role}:{turn[2]}"]))
        ways = [w for w in new if re.fullmatch(r"s?(ua)*u?", w[2])]
    ends = ways + [(c + 2, a + "I", r + "a", t + ["assistant:"]) for c, a, r, t in ways]
    ends += [(c + 4, a + "II", r + "ua", t + ["user:", "assistant:"]) for c, a, r, t in ways]
    cost, audit, _, lines = min(w for w in ends if GOOD.fullmatch(w[2]))
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def summary(spark, rows, ids):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn int, role string, text string, place int, fault string")
    repaired = conversation_repair.repair(turns)
    found = conversation_repair.summaries(repaired, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(found) == len(set(ids))
    return {r.conv_id: r for r in found}


def test_repairs_equal_the_cheapest_of_all(spark):
    r = random.Random(8)
    rows = [(conv_id, r.choice([None, 1, 2, 4, 7]), r.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             r.choice(["Yes.", "Why? ", "No", "é!\n", "\t ", "", None, f"{i}."]))
            for conv_id in range(300) for i in range(r.randrange(6))]
    found = summary(spark, rows, [*range(301), 3])
    turns = defaultdict(list)
    for conv_id, *turn in rows:
        turns[conv_id].append(tuple(turn))
    for conv_id in range(301):
        own = sorted(turns[conv_id], key=lambda t: [(x is not None, x) for x in t])
        got = found[conv_id]
        assert (got.cost, got.audit, got.repaired_sha256) == cheapest(own), own
        faults = [fault_of(t, own[:i]) for i, t in enumerate(own)]
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        numbers = {t[0] for t in own if t[0] is not None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [(t[1] or "")[:1] for t in own]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversation_and_repaired_turns(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(50_001)] + [(2, 0, "assistant", "Hello.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    repaired = conversation_repair.repair(turns)
    assert repaired.where("conv_id = 1").count() == 50_002
    assert [tuple(r) for r in repaired.where("conv_id = 1 and edit != 'K'").collect()] == [
        (1, 50_001, "I", None, None, "assistant", "", None)]
    assert [(r.edit, r.role, r.text) for r in repaired.where("conv_id = 2").orderBy("step").collect()] == [
        ("I", "user", ""), ("K", "assistant", "Hello.")]


def test_no_conversations(spark):
    assert summary(spark, [], []) == {}
