"""Cheapest repair of a conversation's structure: roles that alternate, no blank, repeated or cut turns.

A repaired conversation has no turns, or an optional system turn and then pairs of a user and an
assistant turn.  A Viterbi search reads a conversation turn by turn and keeps the cheapest way to
each place in that pattern.  The ways are leaves of a tree of edits, each of which counts the edits
that build on it.  Once all ways share their first edits, these are decided: they are written out and
forgotten, so that a long conversation is never held whole.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Extra cost of a truncated turn that stays.
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
# Places in the pattern, and where each role leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT},
        ASSISTANT: {"u": USER}}
FINAL = (START, ASSISTANT)
# With two inserted turns and one deleted one at most, any place leads on as any other does.  A way
# that costs more than that above the cheapest one can't win.
MOST_BEHIND = 2 * COSTS[INSERT] + COSTS[DELETE]
# Edits and characters in an output batch.
BATCH_ROWS, BATCH_CHARS = 10_000, 4_000_000

SOLID = r"[^\x20\x09-\x0D]"
CUT = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"
TURNS = "conv_id long, role string, text string, fault string"
EDITS = "conv_id long, edit string, cost int, role string, text string"
REPAIRS = "conv_id long, cost long, audit string, repaired_sha256 string"


class Move(NamedTuple):
    """A way to handle a turn: insert turns before it, then keep, rerole or delete it."""

    place: int
    to: int
    inserted: str
    edit: str
    cost: int
    role: str | None


def inserts(place: int) -> Iterator[tuple[str, int]]:
    """Roles of 0 to 2 inserted turns and the place they lead to; more would only go in circles."""
    ways = [("", place)]
    for _ in range(3):
        yield from ways
        ways = [(roles + r, to) for roles, at in ways for r, to in NEXT[at].items() if r in ROLES]


@functools.cache
def moves(initial: str, truncated: bool) -> list[Move]:
    """All moves for a turn whose role starts with ``initial``.

    Turns are inserted after deleted ones, which costs the same and comes first in the order.
    """
    stays = TRUNCATED_COST * truncated
    found = [Move(place, place, "", DELETE, COSTS[DELETE], None) for place in NEXT]
    for place in NEXT:
        for inserted, at in inserts(place):
            for role, to in NEXT[at].items():
                if role == initial:
                    found.append(Move(place, to, inserted, KEEP, stays, None))
                elif role in ROLES:
                    found.append(Move(place, to, inserted, REROLE, stays + COSTS[REROLE], ROLES[role]))
    return found


class Edit:
    """How a turn was handled, and how many deleted turns came after it; a node of the tree."""

    __slots__ = ("before", "following", "steps", "deleted")

    def __init__(self, before: Edit | None, steps: list[tuple]):
        self.before, self.steps, self.deleted = before, steps, 0
        # The edits that build on this one; their number is its count of references.
        self.following: set[Edit] = set()
        if before:
            before.following.add(self)

    def rows(self) -> Iterator[tuple]:
        yield from self.steps
        for _ in range(self.deleted):
            yield DELETE, COSTS[DELETE], None, None


def _inserted(roles: str) -> list[tuple]:
    return [(INSERT, COSTS[INSERT], ROLES[role], "") for role in roles]


class Repair:
    """The search over one conversation.

    ``add`` takes the next turn, and ``finish`` ends; both give the edits decided since, as edit, cost,
    role and text of the repaired turn.
    """

    def __init__(self):
        self.decided = Edit(None, [])
        # By place: cost, rank among the ways by all of their edits, and last edit.
        self.ways: dict[int, tuple[int, int, Edit]] = {START: (0, 0, self.decided)}

    def add(self, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        if fault in ("blank", "duplicate"):
            for place, (cost, rank, last) in self.ways.items():
                last.deleted += 1
                self.ways[place] = cost + COSTS[DELETE], rank, last
            return
        # Every way ends in an edit of the same turn, so none is the beginning of another one.  What
        # follows can't change their order then, and ranks compare all of their edits at once.
        best: dict[int, tuple] = {}
        for move in moves(role[:1], fault == "truncated"):
            if move.place in self.ways:
                cost, rank, _ = self.ways[move.place]
                cost += move.cost + len(move.inserted) * COSTS[INSERT]
                way = cost, rank, INSERT * len(move.inserted) + move.edit, move
                if move.to not in best or way < best[move.to]:
                    best[move.to] = way
        limit = min(way[0] for way in best.values()) + MOST_BEHIND
        ordered = sorted((way for way in best.values() if way[0] <= limit), key=lambda way: way[1:3])
        before, self.ways = self.ways, {}
        for rank, (cost, _, _, move) in enumerate(ordered):
            kept = (None, None) if move.edit == DELETE else (move.role or role, text)
            steps = [*_inserted(move.inserted), (move.edit, move.cost, *kept)]
            self.ways[move.to] = cost, rank, Edit(before[move.place][2], steps)
        for _, _, edit in before.values():
            while not edit.following and edit.before:
                edit.before.following.remove(edit)
                edit = edit.before
        while len(self.decided.following) == 1:
            yield from self.decided.rows()
            self.decided, = self.decided.following
            self.decided.before = None

    def finish(self) -> Iterator[tuple]:
        _, _, roles, last = min(
            (cost + len(roles) * COSTS[INSERT], rank, roles, last)
            for place, (cost, rank, last) in self.ways.items()
            for roles, to in inserts(place) if to in FINAL)
        path = []
        while last:
            path.append(last)
            last = last.before
        for edit in reversed(path):
            yield from edit.rows()
        yield from _inserted(roles)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns come in a row, in order."""
    rows: list[tuple] = []
    chars = 0

    def batch() -> pa.RecordBatch:
        names = [c.split()[0] for c in EDITS.split(", ")]
        kinds = pa.int64(), pa.string(), pa.int32(), pa.string(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def steps() -> Iterator[tuple]:
        conv, repair = None, None
        for part in batches:
            for conv_id, *turn in zip(*(c.to_pylist() for c in part.columns)):
                if conv_id != conv:
                    if repair:
                        yield from ((conv, *step) for step in repair.finish())
                    conv, repair = conv_id, Repair()
                yield from ((conv, *step) for step in repair.add(*turn))
        if repair:
            yield from ((conv, *step) for step in repair.finish())

    for step in steps():
        rows.append(step)
        chars += len(step[-1] or "")
        if len(rows) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield batch()
            rows, chars = [], 0
    if rows:
        yield batch()


def turns_with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``fault`` of every turn.

    The fault is the first that holds of ``blank``, ``duplicate`` (role and text came earlier in the
    conversation) and ``truncated`` (the last character isn't a full stop, ``!`` or ``?``), or null.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # One shuffle serves this window, the order of turns and sums by conversation.
    rows = rows.repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return rows.withColumn("fault", F.when(~F.col("text").rlike(SOLID), "blank")
                           .when(F.row_number().over(same) > 1, "duplicate")
                           .when(F.col("text").rlike(CUT), "truncated"))


def repair_edits(turns: DataFrame) -> DataFrame:
    """Edits that repair every conversation at the lowest cost, in order within a partition.

    ``edit`` is K (keep), R (give the turn to the other role), D (delete) or I (insert an empty turn);
    ``role`` and ``text`` are those of the repaired turn, null if deleted.  Keeping is free, R costs 1,
    D 2 and I 5, and a truncated turn that stays 5 more; blank and duplicate turns must go.  Of equally
    cheap repairs the one whose edits come first in the alphabet is taken.

    Turns are taken in order of ``turn``, nulls first, then role and text; a null role or text is the
    empty one.  Rows without a ``conv_id`` are left out, and other columns are ignored.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    return turns_with_faults(turns).sortWithinPartitions(*order).select(
        *(c.split()[0] for c in TURNS.split(", "))).mapInArrow(_edits, EDITS)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, edits and digest of the repaired turns of each conversation, whose edits come in a row."""
    conv, cost, audit, digest, separator = None, 0, [], hashlib.sha256(), b""

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": [conv], "cost": [cost], "audit": ["".join(audit)],
                                           "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        for conv_id, edit, price, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conv:
                if conv is not None:
                    yield done()
                conv, cost, audit, digest, separator = conv_id, 0, [], hashlib.sha256(), b""
            cost += price
            audit.append(edit)
            if edit != DELETE:
                digest.update(separator + f"{role}:{text}".encode())
                separator = b"\n"
    if conv is not None:
        yield done()


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and repair of each conversation in ``ids``, one row each.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with that
    fault, and ``illegal`` neighbours whose roles may not follow each other.  ``cost`` and ``audit`` are
    the repair's cost and edits (see ``repair_edits``), and ``repaired_sha256`` is the digest of the
    repaired turns as lines ``role:text``.  A conversation without turns has zeros and no edits.
    """
    order = Window.partitionBy("conv_id").orderBy(
        *(F.col(c).asc_nulls_first() for c in ("turn", "role", "text")))
    role = F.substring("role", 1, 1)
    rows = turns_with_faults(turns).select(
        "conv_id", "turn", "fault", F.concat(F.lag(role).over(order), role).alias("roles"),
        (F.col("turn") != F.coalesce(F.lag("turn").over(order), F.col("turn") - 1)).cast(
            "long").alias("new_turn"))
    faults = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.sum("new_turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("roles").isin("su", "ua", "au")).alias("illegal"))
    repairs = repair_edits(turns).mapInArrow(_repairs, REPAIRS)
    every = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    nothing = hashlib.sha256(b"").hexdigest()
    return every.join(faults, "conv_id", "left").join(repairs, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in
                     ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))
