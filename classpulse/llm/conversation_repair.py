"""Repair the turn order of chat conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn. Where turns are lost, repeated, emptied or
under a wrong role, a generalised LR parser reads the turns and follows all edits
that could mend them at once. Its stacks share their lower parts (a
graph-structured stack); stacks with equal tops are merged into the one of least
cost, on ties the one whose list of edits comes first in ASCII order.

Spark deals the turns by conversation and sorts them; each task then reads them as
a stream. A conversation of any length thus needs eight bytes a turn of memory,
but its turns are read by one task, as each edit depends on all turns before it.

Defined cases, for all functions here:

* A missing role or text counts as one space, a missing ``conv_id`` as a conversation of its own.
* Turns are taken by ``turn``, missing ones first; equal ones by role, then by a digest of the text.
* An empty table gives no rows. Texts may be of any length. Columns other than
  ``conv_id, turn, role, text`` are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: White space; every other character is content.
SPACES = r"\x20\x09-\x0D"

#: Costs of edits. A truncated turn that stays costs 1 more.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
ACTIONS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
ROLES = {"u": "user", "a": "assistant"}

# Tops a stack can have: nothing read, a system turn, a question without answer, whole pairs.
START, SYSTEM, QUESTION, PAIRS = range(4)
#: Top after reading a turn with this initial. An answer completes a pair, which is
#: reduced at once and joins the pairs below it.
SHIFT = {
    (START, "s"): SYSTEM,
    (START, "u"): QUESTION,
    (SYSTEM, "u"): QUESTION,
    (QUESTION, "a"): PAIRS,
    (PAIRS, "u"): QUESTION,
}
ACCEPTED = (START, PAIRS)

#: What can happen at a turn: up to two insertions before it, then an edit of it.
EDITS = sorted("I" * n + edit for n in range(3) for edit in "DKR")


def _inserted(top: int, times: int) -> tuple[int, str]:
    """The top after so many insertions, and the initials of the turns inserted (only one fits each time)."""
    roles = ""
    for _ in range(times):
        role = "a" if top == QUESTION else "u"
        top, roles = SHIFT[top, role], roles + role
    return top, roles


def _moves(initial: str, deleted: bool, truncated: bool) -> list[tuple[int, int, int, int]]:
    """All (top, new top, cost, number in EDITS) at a turn."""
    moves = []
    for top in range(4):
        for number, edits in enumerate(EDITS):
            before, _ = _inserted(top, len(edits) - 1)
            cost = sum(COSTS[e] for e in edits)
            if edits[-1] == "D":
                moves.append((top, before, cost, number))
            elif not deleted:
                for role in (initial,) if edits[-1] == "K" else "ua":
                    if (before, role) in SHIFT:
                        moves.append((top, SHIFT[before, role], cost + truncated, number))
    best = {}
    for top, to, cost, number in moves:
        best[top, to] = min(best.get((top, to), (99, 99)), (cost, number))
    return [(top, to, cost, number) for (top, to), (cost, number) in best.items()]


_FAULTS = (None, "blank", "duplicate", "truncated")
_MOVES = {
    (initial, fault): _moves(initial, fault in ("blank", "duplicate"), fault == "truncated")
    for initial in ("s", "u", "a", "")
    for fault in _FAULTS
}


class RoleParser:
    """Reads the turns of one conversation and finds the cheapest edits.

    ``tops`` holds each top's (cost, place among the tops by edits so far). The
    stacks below are kept as links, one byte for each top and turn: the top that
    it came from, and the edits in between. Of two tops' edits neither begins with
    the other, so their order never changes with what follows.
    """

    def __init__(self) -> None:
        self.tops: list[tuple[int, int] | None] = [(0, 0), None, None, None]
        self.links = bytearray()

    def read(self, role: str, fault: str | None) -> None:
        initial = role[:1]
        merged: list[tuple[int, int, int, int] | None] = [None] * 4
        for top, to, cost, edits in _MOVES[initial if initial in ("s", "u", "a") else "", fault]:
            node = self.tops[top]
            if node is not None:
                path = (node[0] + cost, node[1], edits, top)
                if merged[to] is None or path < merged[to]:
                    merged[to] = path
        self.tops = [None] * 4
        for place, to in enumerate(sorted((t for t in range(4) if merged[t]), key=lambda t: merged[t][1:3])):
            self.tops[to] = (merged[to][0], place)
        self.links += bytes(255 if path is None else path[3] * 16 + path[2] for path in merged)

    def edits(self) -> tuple[bytearray, int]:
        """The number in EDITS for each turn, and how many turns to insert at the end."""
        ends = []
        for top, node in enumerate(self.tops):
            if node is not None:
                missing = next(n for n in range(3) if _inserted(top, n)[0] in ACCEPTED)
                ends.append((node[0] + missing * COSTS["I"], node[1], missing, top))
        _, _, missing, top = min(ends)
        numbers = bytearray(len(self.links) // 4)
        for turn in range(len(numbers) - 1, -1, -1):
            top, numbers[turn] = divmod(self.links[4 * turn + top], 16)
        return numbers, missing


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All turns of all conversations with what was done to them, and the turns inserted.

    Faults of a turn, of which the first counts: ``blank`` (no content),
    ``duplicate`` (role and text stood earlier in the conversation) and
    ``truncated`` (its content doesn't end in ``.``, ``!`` or ``?``). Blank and
    duplicate turns are deleted. Other turns are kept, deleted or get the role user
    or assistant; empty turns are inserted where one is missing.

    Returns ``conv_id``, ``place`` (from 0), ``action`` (keep, rerole, delete,
    insert), ``fault``, ``turn``, ``found_role``, ``role`` (after the repair; NULL for deleted
    turns) and ``text``. All rows of a conversation lie in one partition, together
    and in order.
    """
    text = F.coalesce("text", F.lit(" "))
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest")
    )
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    notes = turns.select(
        "conv_id", "turn", "role", "digest",
        F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank")
        .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), "truncated")
        .alias("fault"),
    ).withColumn("again", F.row_number().over(same) > 1)
    notes = notes.withColumn("fault", F.when(F.col("again") & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault")))
    # Each task first reads the notes on a conversation's turns, then the turns themselves.
    both = notes.withColumn("noted", F.lit(True)).unionByName(turns.withColumn("noted", F.lit(False)), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("noted"), F.asc_nulls_first("turn"), "role", "digest", "again"
    )
    key, turn = turns.schema["conv_id"].dataType, turns.schema["turn"].dataType
    schema = T.StructType(
        [T.StructField("conv_id", key), T.StructField("place", T.LongType()), T.StructField("action", T.StringType()),
         T.StructField("fault", T.StringType()), T.StructField("turn", turn), T.StructField("found_role", T.StringType()),
         T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]
    )
    return ordered.select("conv_id", "noted", "turn", "role", "fault", "text").mapInArrow(_repair, schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    talk: _Talk | None = None
    for batch in batches:
        rows: list[tuple] = []
        for conv_id, noted, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
            if talk is None or talk.conv_id != conv_id:
                if talk is not None:
                    talk.close(rows)
                talk = _Talk(conv_id)
            if noted:
                talk.note(role, fault)
            else:
                talk.edit(turn, role, text, rows)
        yield from _batch(rows, batch.schema)
    if talk is not None:
        rows = []
        talk.close(rows)
        yield from _batch(rows, batch.schema)


def _batch(rows: list[tuple], read: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        types = [read.field("conv_id").type, pa.int64(), pa.string(), pa.string(), read.field("turn").type, *[pa.string()] * 3]
        names = ["conv_id", "place", "action", "fault", "turn", "found_role", "role", "text"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


class _Talk:
    """One conversation as it is read: its notes, then its turns."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.parser = RoleParser()
        self.faults = bytearray()
        self.numbers: bytearray | None = None
        self.missing = self.read = self.place = 0
        self.top = START

    def note(self, role: str, fault: str | None) -> None:
        self.parser.read(role, fault)
        self.faults.append(_FAULTS.index(fault))

    def edit(self, turn: object, role: str, text: str, rows: list[tuple]) -> None:
        if self.numbers is None:
            self.numbers, self.missing = self.parser.edits()
            self.parser = None
        edits, fault = EDITS[self.numbers[self.read]], _FAULTS[self.faults[self.read]]
        self.read += 1
        self._insert(len(edits) - 1, rows)
        edit, repaired = edits[-1], role
        if edit == "R":
            repaired = ROLES["a" if self.top == QUESTION else "u"]
        if edit == "D":
            repaired = None
        else:
            self.top = SHIFT[self.top, repaired[:1]]
        self._add(edit, fault, turn, role, repaired, text, rows)

    def close(self, rows: list[tuple]) -> None:
        self._insert(self.missing, rows)

    def _insert(self, times: int, rows: list[tuple]) -> None:
        self.top, initials = _inserted(self.top, times)
        for initial in initials:
            self._add("I", None, None, None, ROLES[initial], "", rows)

    def _add(self, edit: str, fault: str | None, turn: object, found: str | None, role: str | None, text: str, rows: list[tuple]) -> None:
        rows.append((self.conv_id, self.place, ACTIONS[edit], fault, turn, found, role, text))
        self.place += 1


_REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair cost, and a digest of the result.

    ``gaps`` counts the numbers missing between the smallest and the greatest
    ``turn``, ``illegal`` the neighbouring turns whose roles don't follow each
    other in a well-formed conversation. ``audit`` lists the edits by initial,
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text``, joined by newlines.
    """
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(_REPORT).fields])
    # Rows of a conversation come together and in order, so they need no further exchange.
    return repair_conversations(turns).mapInArrow(_report, schema)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary: _Summary | None = None
    for batch in batches:
        done = []
        for conv_id, _, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if summary is None or summary.conv_id != conv_id:
                if summary is not None:
                    done.append(summary.row())
                summary = _Summary(conv_id)
            summary.add(*row)
        yield from _summaries(done, batch.schema)
    if summary is not None:
        yield from _summaries([summary.row()], batch.schema)


def _summaries(rows: list[tuple], read: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        types = [read.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


class _Summary:
    """Counts over the edited turns of one conversation."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.gaps = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(_FAULTS, 0)
        self.last_turn = self.last_role = None
        self.audit = bytearray()
        self.digest, self.started = hashlib.sha256(), False

    def add(self, action: str, fault: str | None, turn: int | None, found: str | None, role: str | None, text: str) -> None:
        letter = action[0].upper()
        self.audit += letter.encode()
        self.cost += COSTS[letter] + (fault == "truncated" and letter != "D")
        if letter != "I":
            self.faults[fault] += 1
            if self.last_role is not None and self.last_role[:1] + found[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_role = found
            if turn is not None:
                if self.last_turn is not None and turn > self.last_turn:
                    self.gaps += turn - self.last_turn - 1
                self.last_turn = turn
        if role is not None:
            self.digest.update(f"{chr(10) if self.started else ''}{role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        faults = [self.faults[f] for f in _FAULTS[1:]]
        return (self.conv_id, self.gaps, *faults, self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())
