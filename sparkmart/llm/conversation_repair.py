"""Repair the structure of conversations at the least cost.

A sound conversation has an optional system turn and then user and assistant in
turn, ending with the assistant.  Blank and repeated turns have to go; others
may stay, change their role or go, each at a price.

The cheapest choice is a shortest path over (turns read, role of the last turn
kept).  Every path's weight is one integer: its high digits hold the cost, and
below them each edit has a digit at a fixed place, from the first edit down to
zeros at the end.  The smallest integer therefore is the cheapest repair and,
among equals, the one whose edits come first in the alphabet.

Adding a turn without text (``COSTS["I"]``) can never pay: take out the added turn
and its partner instead, and the system turn too if nothing else is left.  That
deletes two turns at most, for 4 rather than 5.  So no path adds turns, every
path has one digit for a turn read, and the digits of ``WIDTH`` turns fit one
integer; longer conversations go on with the rank of what came before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}  # keep, change the role, delete, insert
TRUNCATED = 5  # for a turn that stays although it breaks off
DIGITS = {letter: i + 1 for i, letter in enumerate(sorted(COSTS))}  # three bits; 0 pads the end
WIDTH = 512
SPACE = " \t\n\x0b\x0c\r"
ENDS = ".!?"
BLANK, DUPLICATE, CUT_OFF = "blank", "duplicate", "truncated"
START, SYSTEM, USER, ASSISTANT = range(4)
FIELDS = [("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", BLANK, DUPLICATE, CUT_OFF, "illegal", "cost")),
          ("audit", pa.string()), ("repaired_sha256", pa.string())]


class Path(NamedTuple):
    """A way to repair the turns read so far."""

    weight: int  # cost, rank among the paths at the last full width, digits since
    before: str  # letters up to the last full width
    text: object  # running hash of the repaired turns

    def added(self, step: int, turn: str | None = None) -> Path:
        if turn is None:
            return self._replace(weight=self.weight + step)
        text = self.text.copy() if self.text else None
        text, joint = (text, "\n") if text else (hashlib.sha256(), "")
        text.update((joint + turn).encode())
        return Path(self.weight + step, self.before, text)


class Repair:
    """Reads the turns of one conversation in order and keeps the best path to each role."""

    def __init__(self, width: int = WIDTH) -> None:
        self.width = width
        self.cost_at = 3 * width + 2  # bits below the cost: digits, and two for the rank
        self.paths = {START: Path(0, "", None)}
        self.read = 0

    def _letters(self, weight: int, n: int) -> str:
        names = sorted(COSTS)
        return "".join(names[(weight >> 3 * (self.width - 1 - i) & 7) - 1] for i in range(n))

    def add(self, role: str, text: str, fault: str | None) -> None:
        if self.read and self.read % self.width == 0:
            self._settle()
        shift = 3 * (self.width - 1 - self.read % self.width)
        step = {e: (COSTS[e] + (TRUNCATED if fault == CUT_OFF and e != "D" else 0) << self.cost_at) + (DIGITS[e] << shift) for e in "KRD"}
        found = {state: path.added(step["D"]) for state, path in self.paths.items()}
        if fault not in (BLANK, DUPLICATE):
            for state, name, sources in ((SYSTEM, None, (START,)), (USER, "user", (START, SYSTEM, ASSISTANT)), (ASSISTANT, "assistant", (USER,))):
                keep = role[:1] == "ssua"[state]
                reached = [self.paths[s] for s in sources if s in self.paths]
                if reached and (keep or name):
                    path = min(reached, key=lambda p: p.weight)
                    weight = path.weight + step["K" if keep else "R"]
                    if state not in found or weight < found[state].weight:
                        found[state] = path.added(weight - path.weight, f"{role if keep else name}:{text}")
        self.paths = found
        self.read += 1

    def _settle(self) -> None:
        """Swap the letters so far for their rank, which orders the paths just as well."""
        digits = (1 << self.cost_at) - 1
        ranks = sorted({p.weight & digits for p in self.paths.values()})
        self.paths = {s: Path((p.weight >> self.cost_at << self.cost_at) + (ranks.index(p.weight & digits) << 3 * self.width),
                              p.before + self._letters(p.weight, self.width), p.text) for s, p in self.paths.items()}

    def best(self) -> tuple[int, str, str]:
        """Cost, edits and hash of the cheapest repair."""
        path = min((self.paths[s] for s in (START, ASSISTANT) if s in self.paths), key=lambda p: p.weight)
        last = (self.read - 1) % self.width + 1 if self.read else 0
        return path.weight >> self.cost_at, path.before + self._letters(path.weight, last), (path.text or hashlib.sha256()).hexdigest()


class Report:
    """What is known of a conversation while its turns are read in order."""

    def __init__(self) -> None:
        self.repair = Repair()
        self.faults = dict.fromkeys((BLANK, DUPLICATE, CUT_OFF), 0)
        self.first = self.last = self.role = None
        self.turns = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        self.repair.add(role, text, fault)

    def row(self, conversation: int | None) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return conversation, gaps, *self.faults.values(), self.illegal, *self.repair.best()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a partition whose rows come in order."""
    at, report, rows = None, None, []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(FIELDS)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, FIELDS)], names=[n for n, _ in FIELDS])

    for given in batches:
        for conversation, turn, role, text, fault, listed in zip(*(c.to_pylist() for c in given.columns)):
            if report is None or conversation != at:
                if report:
                    rows.append(report.row(at))
                at, report = conversation, Report()
            if not listed:
                report.add(turn, role, text, fault)
        yield batch()
        rows.clear()
    if report:
        rows.append(report.row(at))
        yield batch()


def _fault() -> Column:
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    return (F.when(end == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.contains(F.lit(ENDS), end), CUT_OFF))


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and hash of the repaired text of every conversation.

    ``turns`` holds conv_id, turn, role and text; null roles and texts count as
    one space.  Turns come in order of ``turn`` (nulls first), then role and
    text.  A turn counts under its first fault: blank, a repeat of an earlier
    role and text, or broken off before a full stop, ``!`` or ``?``.
    ``illegal`` counts neighbours whose roles can't follow each other, ``gaps``
    the missing turn numbers.  ``audit`` has a letter for every turn: K keep, R change
    the role, D delete.  Rows without a conv_id form one conversation.

    Conversations of the table ``conversations`` that have no turns get a row of
    zeros with no edits and the hash of an empty text.

    All turns of a conversation go to one task, as its hash has to be taken in
    order; the task reads them one by one and keeps four paths only.
    """
    given = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), F.lit(False).alias("listed"))
    if conversations is not None:
        given = given.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                                  .withColumn("listed", F.lit(True)), allowMissingColumns=True)
    order = [F.asc_nulls_first("turn"), "role", "text"]
    same = Window.partitionBy("conv_id", "listed", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return (given.repartition("conv_id").withColumn("copy", F.row_number().over(same))
            .select("conv_id", "turn", "role", "text", _fault().alias("fault"), "listed")
            .sortWithinPartitions("conv_id", *order)
            .mapInArrow(_reports, ", ".join(f"{n} {'string' if t == pa.string() else 'long'}" for n, t in FIELDS)))
