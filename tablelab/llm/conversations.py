"""Conversations repaired with the cheapest edits that make their roles alternate.

A repaired conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn.  Turns are kept, given another role, deleted or inserted, and a dynamic program
over the roles finds the cheapest edits; among equally cheap ones those whose letters come first.

The program holds one list of edits per role that the conversation may end in.  Lists share their
beginnings as linked nodes (persistent lists; Driscoll et al., 1989).  A node knows the nodes 1, 2, 4, ...
edits before it and a rolling hash of all its letters, so that the first difference of two lists is
found in a logarithmic number of steps.

Spark brings a conversation's turns together in order, and a task reads them as a stream.  What
all lists have in common is settled: those turns are passed on and forgotten, so that memory stays
small in conversations of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANKS = " \t\n\x0b\f\r"

#: What a repaired conversation can end in: nothing yet, or a turn of one of the roles.
START, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The user or assistant turn that follows each end.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The most it can cost to make up for ending in one role and not in another.
_DETOUR = 5
#: Characters of turns that wait before common edits are looked for; a turn counts for some by itself.
_WAITING, _TURN = 1 << 22, 200

_MODULUS, _BASE = (1 << 61) - 1, 1_000_003

REPAIRED = {"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "fault": pa.string(), "turn": pa.int64(),
            "old_role": pa.string(), "role": pa.string(), "text": pa.string()}
REPORT = {"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
          "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}


class Edits:
    """A list of edits as its last letter and the lists 1, 2, 4, ... edits shorter."""

    __slots__ = ("letter", "size", "hash", "back")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter = letter
        self.back: list[Edits] = []
        self.size = self.hash = 0
        if before is not None:
            self.size = before.size + 1
            self.hash = (before.hash * _BASE + ord(letter)) % _MODULUS
            while before is not None:
                self.back.append(before)
                before = before.back[len(self.back) - 1] if len(before.back) >= len(self.back) else None

    def first(self, size: int) -> Edits:
        """The list of the first ``size`` edits."""
        edits = self
        while edits.size > size:
            edits = edits.back[(edits.size - size).bit_length() - 1]
        return edits

    def letters(self) -> str:
        edits, found = self, []
        while edits.back:
            found.append(edits.letter)
            edits = edits.back[0]
        return "".join(reversed(found))


def common(a: Edits, b: Edits) -> int:
    """Number of edits that two lists share from the beginning."""
    size = min(a.size, b.size)
    x, y = a.first(size), b.first(size)
    if x.hash != y.hash:
        for k in reversed(range(len(x.back))):
            if k < len(x.back) and x.back[k].hash != y.back[k].hash:
                x, y = x.back[k], y.back[k]
        x, y = x.back[0], y.back[0]
    if x is not y:  # equal hashes may hide other letters
        pairs = zip(x.letters(), y.letters())
        return next((i for i, (p, q) in enumerate(pairs) if p != q), x.size)
    return x.size


def comes_before(a: Edits, b: Edits) -> bool:
    """Whether the letters of ``a`` come before those of ``b`` in code point order."""
    shared = common(a, b)
    if shared == min(a.size, b.size):
        return a.size < b.size
    return a.first(shared + 1).letter < b.first(shared + 1).letter


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.ends: dict[int, tuple[int, Edits]] = {START: (0, Edits())}
        self._insert()
        self.turns: list[tuple] = []
        self.waiting = 0
        self.limit = _WAITING
        self.end, self.place = START, 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> list[tuple]:
        """Extend all lists by every edit that a turn allows; returns rows of turns that are settled."""
        earlier, self.ends = self.ends, {}
        broken = fault in ("blank", "duplicate")
        extra = TRUNCATED_COST if fault == "truncated" else 0
        kept = _INITIALS.get(role[:1])
        for end, (cost, edits) in earlier.items():
            self._offer(end, cost + COSTS[DELETE], edits, DELETE)
            if not broken:
                if kept == _NEXT[end] or kept == SYSTEM and end == START:
                    self._offer(kept, cost + extra, edits, KEEP)
                self._offer(_NEXT[end], cost + COSTS[REROLE] + extra, edits, REROLE)
        self._insert()
        least = min(cost for cost, _ in self.ends.values())
        self.ends = {end: found for end, found in self.ends.items() if found[0] <= least + _DETOUR}
        self.turns.append((turn, role, text, fault))
        self.waiting += len(text) + _TURN
        return self._settled() if self.waiting >= self.limit else []

    def _insert(self) -> None:
        for end in (START, SYSTEM, ASSISTANT, USER):
            if end in self.ends:
                cost, edits = self.ends[end]
                self._offer(_NEXT[end], cost + COSTS[INSERT], edits, INSERT)

    def _offer(self, end: int, cost: int, before: Edits, letter: str) -> None:
        held = self.ends.get(end)
        if held is None or cost < held[0]:
            self.ends[end] = cost, Edits(before, letter)
        elif cost == held[0] and comes_before(edits := Edits(before, letter), held[1]):
            self.ends[end] = cost, edits

    def _settled(self) -> list[tuple]:
        """Rows of the edits that all lists have in common, which are then dropped from the lists."""
        lists = [edits for _, edits in self.ends.values()]
        shared = min(common(lists[0], edits) for edits in lists)
        rows = self._apply(lists[0].first(shared).letters())
        renewed = {lists[0].first(shared): Edits()}

        def renew(edits: Edits) -> Edits:
            passed = []
            while edits not in renewed:
                passed.append(edits)
                edits = edits.back[0]
            for old in reversed(passed):
                renewed[old] = Edits(renewed[edits], old.letter)
                edits = old
            return renewed[edits]

        self.ends = {end: (cost, renew(edits)) for end, (cost, edits) in self.ends.items()}
        self.limit = max(_WAITING, 2 * self.waiting)
        return rows

    def finished(self) -> list[tuple]:
        """Rows of all remaining turns with the cheapest edits that end the conversation properly."""
        ends = [self.ends[end] for end in (START, ASSISTANT) if end in self.ends]
        least = min(cost for cost, _ in ends)
        best = None
        for cost, edits in ends:
            if cost == least and (best is None or comes_before(edits, best)):
                best = edits
        return self._apply(best.letters())

    def _apply(self, letters: str) -> list[tuple]:
        rows, used = [], 0
        for letter in letters:
            turn, old, text, fault, role = None, None, "", None, None
            if letter != INSERT:
                turn, old, text, fault = self.turns[used]
                self.waiting -= len(text) + _TURN
                used += 1
            if letter == KEEP:
                self.end, role = _INITIALS[old[:1]], old
            elif letter != DELETE:
                self.end = _NEXT[self.end]
                role = _ROLES[self.end]
            self.place += 1
            rows.append((self.place, letter, fault, turn, old, role, text))
        del self.turns[:used]
        return rows


def fault(text: Column, seen: Column) -> Column:
    """First fault of a turn: blank, duplicate where ``seen``, truncated if no ``.``, ``!`` or ``?`` ends it."""
    last = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    return (F.when(last == "", "blank").when(seen, "duplicate")
            .when(~last.isin(".", "!", "?"), "truncated"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per edit, in order: what became of every turn, and the turns that were inserted.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Returned are ``conv_id``, ``place``
    (from 1), ``edit`` (K kept, R given another role, D deleted, I inserted), ``fault``, ``turn``, ``old_role``,
    ``role`` (null if deleted) and ``text``.  A conversation's rows follow each other in one partition.

    Turns are taken by number, nulls first, then role and text; a null role or text is one space.  Turns
    that are blank or repeat an earlier role and text are deleted.  Only initials of roles count, and a role
    that doesn't begin like system, user or assistant can't be kept.  Rows with a null conv_id form
    a conversation.  No rows give no rows.

    One shuffle brings a conversation together.  Its turns are sorted on disk where they need to be and
    streamed, so that a conversation with most of all rows takes time but no memory.
    """
    filled = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                          F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    repeats = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ordered = (filled.repartition("conv_id").withColumn("seen", F.row_number().over(repeats) > 1)
               .select("conv_id", "turn", "role", "text", fault(F.col("text"), F.col("seen")).alias("fault"))
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen"))

    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(_by_conversation(Repair, REPAIRED), _ddl(REPAIRED))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired_turns``: its faults, the edits and their cost, and a digest.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by first fault,
    ``illegal`` the neighbours whose roles didn't alternate before the repair.  ``audit`` holds the letters of the edits,
    ``repaired_sha256`` the digest of the remaining ``role:text``, one to a line.
    """
    rows = repaired.select("conv_id", "edit", "fault", "turn", "old_role", "role", "text")
    return rows.mapInArrow(_by_conversation(Report, REPORT), _ddl(REPORT))


def _ddl(fields: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'bigint' if kind == pa.int64() else 'string'}" for name, kind in fields.items())


def _by_conversation(worker: type, fields: dict[str, pa.DataType]) -> Callable:
    """Task function that gives each conversation's rows to a worker of its own and returns what that passes on."""
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, fields.values())], list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, work = None, None
        for batch in batches:
            rows: list[tuple] = []
            for conv, *values in zip(*[column.to_pylist() for column in batch.columns]):
                if work is None or conv != current:
                    if work is not None:
                        rows += [(current, *row) for row in work.finished()]
                    current, work = conv, worker()
                rows += [(current, *row) for row in work.add(*values)]
            yield batch_of(rows)
        if work is not None:
            yield batch_of([(current, *row) for row in work.finished()])

    return run


class Report:
    """Running totals of one conversation."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest = sha256()
        self.lines = 0

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str | None,
            text: str) -> list[tuple]:
        """Count one edit; nothing is passed on before the end."""
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if edit != INSERT:
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
        return []

    def finished(self) -> list[tuple]:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return [(gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())]
