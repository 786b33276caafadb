"""Repairs the order of roles in conversations at the least cost.

A conversation should be empty, or have pairs of a user's and an assistant's turn, with or without a
system turn before them. An LR parser reads its turns in order. It may keep, delete or rerole each
turn and insert empty ones, and goes on with all stacks that this gives. Stacks with equal tops are
merged: the one of least cost stays, among equals the one whose edits come first in ASCII order. The
grammar has four tops, so a conversation takes time in proportion to its turns, and five bytes a turn.

Turns are read by ``turn``, missing ones first, then by role and text; repeated rows are duplicates.
A missing role counts as unknown, a missing text as blank. One task reads all turns of a
conversation, one after the other. Conversations without turns have no edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deflator.storage import cut_lineage

ROLES = {"u": "user", "a": "assistant"}
#: Costs of the edits, and of a truncated turn that is not deleted.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: The grammar of role initials. ``asked`` ends with a user's turn, ``answered`` with an assistant's.
RULES = [
    ("asked", ("u",)),
    ("asked", ("s", "u")),
    ("asked", ("answered", "u")),
    ("answered", ("asked", "a")),
]
#: What the parser's stack can hold between two turns.
STACKS = [(), ("s",), ("asked",), ("answered",)]
COMPLETE = [(), ("answered",)]

BLANKS = " \t\n\x0b\f\r"
ROWS = 20_000


class Move(NamedTuple):
    """A way to read one turn: the stack's number before and after it, cost, edits, and new roles
    (blank for a turn that is deleted or keeps its role)."""

    start: int
    stop: int
    cost: int
    edits: str
    roles: str


def shift(stack: tuple[str, ...], role: str) -> tuple[str, ...] | None:
    """The stack after one more turn and its reductions; none if the grammar forbids the turn."""
    for name, parts in RULES:
        if parts == (*stack, role):
            return (name,)
    return (*stack, role) if (*stack, role) in STACKS else None


@cache
def insertions(stack: tuple[str, ...]) -> dict[tuple[str, ...], str]:
    """Every stack that inserted turns can lead to, and the fewest roles that do."""
    found = {stack: ""}
    for last in (queue := [stack]):
        for role in ROLES:
            after = shift(last, role)
            if after and after not in found:
                found[after] = found[last] + role
                queue.append(after)
    return found


@cache
def moves(role: str, fault: str) -> list[Move]:
    """All ways to read a turn with this initial of its role and this fault, after any insertions."""
    found = []
    for start, stack in enumerate(STACKS):
        for before, roles in insertions(stack).items():
            cost, edits = INSERT * len(roles), "I" * len(roles)
            found.append(Move(start, STACKS.index(before), cost + DELETE, edits + "D", roles + " "))
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED * (fault == "truncated")
            kept = shift(before, role)
            if kept:
                found.append(Move(start, STACKS.index(kept), cost, edits + "K", roles + " "))
            for new in ROLES:
                after = shift(before, new)
                if after:
                    found.append(Move(start, STACKS.index(after), cost + REROLE, edits + "R", roles + new))
    return found


class Parse:
    """The stacks of one conversation, each with its cost and the rank of its edits among all."""

    def __init__(self) -> None:
        self.tops = {0: (0, 0)}
        self.turns: list[tuple[str, str]] = []
        self.trail = bytearray()

    def read(self, role: str, fault: str, kind: int) -> None:
        """Moves all stacks over one turn. The edits so far all end with those of a turn, so none is the
        beginning of another: their rank decides first, then what this turn adds."""
        best = {}
        for number, move in enumerate(moves(role, fault)):
            if move.start in self.tops:
                cost, rank = self.tops[move.start]
                way = (cost + move.cost, rank, move.edits, number)
                best[move.stop] = min(way, best.get(move.stop, way))
        ranks = sorted({way[1:3] for way in best.values()})
        self.tops = {stop: (way[0], ranks.index(way[1:3])) for stop, way in best.items()}
        self.trail.append(kind)
        self.trail += bytes(best[stop][3] if stop in best else 0 for stop in range(len(STACKS)))

    def edits(self, kinds: list[tuple[str, str]]) -> Iterator[tuple[str, str]]:
        """Edits and new roles of every turn in order, then those at the end."""
        _, _, last, at = min(
            (cost + INSERT * len(roles), rank, roles, top) for top, (cost, rank) in self.tops.items()
            for stack, roles in insertions(STACKS[top]).items() if stack in COMPLETE)
        width = 1 + len(STACKS)
        path = bytearray(len(self.trail) // width)
        for turn in reversed(range(len(path))):
            path[turn] = self.trail[turn * width + 1 + at]
            at = moves(*kinds[self.trail[turn * width]])[path[turn]].start
        for turn, number in enumerate(path):
            yield moves(*kinds[self.trail[turn * width]])[number][3:]
        yield "I" * len(last), last


KINDS = [(role, fault) for role in ("s", "u", "a", "") for fault in ("", "truncated", "duplicate", "blank")]
_EDITS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                    ("new_role", pa.string())])


def _steps(conv_id: int, parse: Parse) -> Iterator[tuple]:
    """Rows of the edits of one conversation. Insertions have no place."""
    step = 0
    for place, (edits, roles) in enumerate(parse.edits(KINDS)):
        for edit, role in zip(edits, roles):
            yield conv_id, step, None if edit == "I" else place, edit, ROLES.get(role)
            step += 1


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns follow each other in order."""
    def rows() -> Iterator[tuple]:
        last, parse = None, None
        for batch in batches:
            for conv_id, kind in zip(batch["conv_id"].to_pylist(), batch["kind"].to_pylist()):
                if conv_id != last or parse is None:
                    if parse:
                        yield from _steps(last, parse)
                    last, parse = conv_id, Parse()
                parse.read(*KINDS[kind], kind)
        if parse:
            yield from _steps(last, parse)

    yield from _batches(rows(), _EDITS)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS)):
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*part), schema)], schema=schema)


def judged_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place`` in the conversation, from 0, and their first ``fault``, if any:
    ``blank``, ``duplicate`` (an earlier turn has the same role and text) or ``truncated`` (the text
    does not end with a full stop, question or exclamation mark)."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1
    # Spark does this in the same shuffle, since equal turns of a conversation are together already.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    text = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(F.coalesce(text, F.lit("")) == "", "blank").when(copy, "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "?", "!"), "truncated"))
    return turns.select("conv_id", "turn", "role", "text").withColumn("place", place.cast("long")).withColumn("fault", fault)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row for every turn and every insertion, numbered by ``step``: ``edit`` (Keep, Rerole, Delete or
    Insert, by initial), the turn's ``turn``, ``old_role``, ``text`` and ``fault``, and its ``role`` after
    the repair. Rows other than D are the repaired conversation.
    """
    judged = cut_lineage(judged_turns(turns), "judged-turns")
    initial = F.left("role", F.lit(1))
    kind = F.array_position(
        F.lit([role + fault for role, fault in KINDS]),
        F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise(""), F.coalesce("fault", F.lit("")))) - 1
    edits = judged.select("conv_id", "place", kind.cast("int").alias("kind")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "place").mapInArrow(_parse, "conv_id long, step long, place long, edit string, new_role string")
    return edits.join(judged, ["conv_id", "place"], "left").select(
        "conv_id", "step", "edit", "turn", F.col("role").alias("old_role"),
        F.coalesce("new_role", "role").alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "fault")


class Summary:
    """Counts, edits and digest of one repaired conversation, gathered step by step."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.first, self.last, self.distinct = conv_id, None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.before = 0, 0, None
        self.audit, self.text, self.empty = [], hashlib.sha256(), True

    def add(self, edit: str, turn: int | None, old_role: str | None, role: str | None, text: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
            initial = (old_role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_SUMMARY = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS),
                      ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        last = None
        for batch in batches:
            for conv_id, *step in zip(*(batch[name].to_pylist() for name in
                                        ("conv_id", "edit", "turn", "old_role", "role", "text", "fault"))):
                if last is None or conv_id != last.conv_id:
                    if last:
                        yield last.row()
                    last = Summary(conv_id)
                last.add(*step)
        if last:
            yield last.row()

    yield from _batches(rows(), _SUMMARY)


def summaries(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every ``conv_id`` of ``conversations``, also for those without turns: missing turn
    numbers (``gaps``), faults, neighbours whose roles may not follow each other (``illegal``), cost and
    initials of the edits, and a digest of the repaired ``role:text`` lines."""
    found = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        _summarise, ", ".join(["conv_id long", *(f"{name} long" for name in COUNTS), "audit string", "repaired_sha256 string"]))
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
