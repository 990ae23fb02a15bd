"""Repair the order of roles in chat conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in pairs.  The cheapest way there is found while the turns
stream by, in order: edits are given out as soon as every way that can still
win shares them, so memory follows what is undecided, not the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.texts import id_type

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: What may follow the last role kept, by initials; "" is the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
WRITTEN = ("user", "assistant")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3


class Edit:
    """One edit after another; ``uses`` counts the edits that follow and the open ways that end here."""

    __slots__ = ("before", "letter", "role", "text", "place", "uses")

    def __init__(self, before: Edit | None, letter: str, role: str, text: str):
        self.before, self.letter, self.role, self.text = before, letter, role, text
        self.place = before.place + 1 if before else 0
        self.uses = 1


def _earlier(a: Edit, last_a: str, b: Edit, last_b: str) -> bool:
    """Whether the letters up to ``a``, then ``last_a``, sort before those of ``b``."""
    first, second = [last_a], [last_b]
    while a is not b:
        if a.place >= b.place:
            first.append(a.letter)
            a = a.before
        else:
            second.append(b.letter)
            b = b.before
    return first[::-1] < second[::-1]


class Repair:
    """The cheapest edits of one conversation, of equally cheap ones those whose letters sort first.

    Letters are K (keep), R (other role), D (delete) and I (insert).  ``give`` gets
    every edit in order, once it is certain.
    """

    def __init__(self, give: Callable[[Edit], None]):
        self.give, self.settled, self.patience = give, Edit(None, "", "", ""), 64
        self.ways = {"": (0, self.settled)}

    def _drop(self, edit: Edit) -> None:
        edit.uses -= 1
        while not edit.uses:
            edit = edit.before
            edit.uses -= 1

    def _offer(self, found: dict, state: str, cost: int, edit: tuple) -> None:
        held = found.get(state)
        if held is None or cost < held[0] or cost == held[0] and _earlier(*edit[:2], *held[1][:2]):
            found[state] = cost, edit

    def _hold(self, found: dict) -> dict:
        ways = {}
        for state, (cost, edit) in found.items():
            edit[0].uses += 1
            ways[state] = cost, Edit(*edit)
        return ways

    def _insert(self) -> None:
        for _ in WRITTEN:
            found: dict = {}
            for state, (cost, edit) in self.ways.items():
                for role in WRITTEN:
                    held = self.ways.get(role[0])
                    if role[0] in FOLLOWERS[state] and (
                            held is None or cost + INSERT < held[0]
                            or cost + INSERT == held[0] and _earlier(edit, "I", held[1], "")):
                        self._offer(found, role[0], cost + INSERT, (edit, "I", role, ""))
            if not found:
                return
            better = self._hold(found)
            for state in better.keys() & self.ways.keys():
                self._drop(self.ways[state][1])
            self.ways |= better

    def turn(self, role: str, text: str, fault: int) -> None:
        self._insert()
        found: dict = {}
        for state, (cost, edit) in self.ways.items():
            self._offer(found, state, cost + DELETE, (edit, "D", role, text))
            if fault in (BLANK, DUPLICATE):
                continue
            cost += UNFINISHED * (fault == TRUNCATED)
            if role and role[0] in FOLLOWERS[state]:
                self._offer(found, role[0], cost, (edit, "K", role, text))
            for other in WRITTEN:
                if other[0] != role[:1] and other[0] in FOLLOWERS[state]:
                    self._offer(found, other[0], cost + REROLE, (edit, "R", other, text))
        before, self.ways = self.ways, self._hold(found)
        if "a" in self.ways:
            # Whatever may follow the start or a system turn may follow an assistant turn too, but for
            # a system turn, which can be deleted.
            for state, more in (("", DELETE), ("s", 0)):
                if state in self.ways and self.ways[state][0] > self.ways["a"][0] + more:
                    self._drop(self.ways.pop(state)[1])
        for _, edit in before.values():
            self._drop(edit)
        self._settle()

    def _settle(self) -> None:
        """Give out the edits that all ways share; waits until their number may have doubled."""
        last = next(iter(self.ways.values()))[1]
        if last.place - self.settled.place < self.patience:
            return
        path = self._path(last)
        while path and self.settled.uses == 1:
            self._next(path.pop())
        self.patience = max(64, 2 * len(path))

    def _path(self, edit: Edit) -> list[Edit]:
        path = []
        while edit is not self.settled:
            path.append(edit)
            edit = edit.before
        return path

    def _next(self, edit: Edit) -> None:
        self.give(edit)
        edit.before, self.settled = None, edit

    def end(self) -> int:
        """Give out the rest; returns the cost of all edits."""
        self._insert()
        found: dict = {}
        for state in {"", "a"} & self.ways.keys():
            cost, edit = self.ways[state]
            self._offer(found, "end", cost, (edit, ""))
        cost, (edit, _) = found["end"]
        for edit in self._path(edit)[::-1]:
            self._next(edit)
        return cost


class Report:
    """Counts of one conversation's faults, its edits' letters and a digest of what is left."""

    FIELDS = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
              "audit string, repaired_sha256 string")

    def __init__(self, conversation):
        self.conversation, self.repair = conversation, Repair(self._edit)
        self.faults, self.illegal, self.role = [0] * 4, 0, None
        self.turns, self.first, self.last = 0, None, None
        self.letters, self.digest, self.joint = bytearray(), hashlib.sha256(), b""

    def _edit(self, edit: Edit) -> None:
        self.letters += edit.letter.encode()
        if edit.letter != "D":
            self.digest.update(self.joint + f"{edit.role}:{edit.text}".encode())
            self.joint = b"\n"

    def turn(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        self.repair.turn(role, text, fault)

    def rows(self, ended: bool) -> list[tuple]:
        if not ended:
            return []
        cost = self.repair.end()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return [(self.conversation, gaps, *self.faults[1:], self.illegal, cost, self.letters.decode(),
                 self.digest.hexdigest())]


class Turns:
    """The turns that one conversation has after its repair."""

    FIELDS = "place bigint, role string, text string, edit string"

    def __init__(self, conversation):
        self.conversation, self.repair, self.place, self.left = conversation, Repair(self._edit), 0, []

    def _edit(self, edit: Edit) -> None:
        if edit.letter != "D":
            self.left.append((self.conversation, self.place, edit.role, edit.text, edit.letter))
            self.place += 1

    def turn(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.repair.turn(role, text, fault)

    def rows(self, ended: bool) -> list[tuple]:
        if ended:
            self.repair.end()
        rows, self.left = self.left, []
        return rows


def _faults(turns: DataFrame) -> DataFrame:
    """First fault of each turn: blank, a role and text seen before, or no mark at its end."""
    trimmed = F.rtrim("text", F.lit(SPACE))
    before = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return turns.withColumn("fault", F.when(~F.col("there"), F.lit(None)).when(trimmed == "", BLANK)
                            .when(F.row_number().over(before) > 1, DUPLICATE)
                            .when(~F.right(trimmed, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(0))


def _stream(turns: DataFrame, kind: type[Report] | type[Turns], columns: list[str],
            index: DataFrame | None) -> DataFrame:
    conv_col, turn_col, role_col, text_col = columns
    schema = f"conversation {id_type(turns, conv_col)}, {kind.FIELDS}"
    names = [f.split()[0] for f in schema.split(", ")]

    def blank_if_null(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" "))

    rows = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                        blank_if_null(role_col).alias("role"), blank_if_null(text_col).alias("text"),
                        F.lit(True).alias("there"))
    if index is not None:
        rows = rows.union(index.select(conv_col).distinct().select(
            conv_col, F.lit(None).cast("long"), F.lit(""), F.lit(""), F.lit(False)))
    # one shuffle by conversation serves the search for duplicates too
    ordered = _faults(rows.repartition("conversation")).sortWithinPartitions(
        "conversation", F.col("turn").asc_nulls_first(), "role", "text").drop("there")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids = None, None
        for batch in batches:
            ids, out = batch.schema.field("conversation").type, []
            for conversation, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conversation != conversation:
                    out += now.rows(True) if now else []
                    now = kind(conversation)
                if fault is not None:
                    now.turn(turn, role, text, fault)
            yield as_batch(out + (now.rows(False) if now else []), ids)
        if now:
            yield as_batch(now.rows(True), ids)

    def as_batch(rows: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[] for _ in names]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], ids),
             *(pa.array(c, pa.int64() if f.endswith("bigint") else pa.string())
               for c, f in zip(columns[1:], kind.FIELDS.split(", "), strict=True))], names)

    return ordered.mapInArrow(run, schema).withColumnRenamed("conversation", conv_col)


def repair_report(turns: DataFrame, index: DataFrame | None = None, conv_col: str = "conv_id",
                  turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend it.

    Deleting a turn costs 2, another role 1, an inserted empty turn 5, and an unfinished
    turn that stays 5.  Blank turns, and turns whose role and text came before, have to go.

    Returns per conversation ``gaps`` (missing turn numbers), the turns that are
    ``blank``, ``duplicate`` or ``truncated`` (the first that applies), ``illegal``
    (neighbouring roles that may not follow each other), ``cost``, ``audit`` (a letter per
    edit: keep, rerole, delete, insert) and ``repaired_sha256`` of the ``role:text``
    lines that are left.  Conversations of ``index`` without a turn have zeros and no edits.

    Turns are taken by number, those without one first, equal ones by role and text.
    Null roles and texts count as one space.  Turns without a conversation form one.
    """
    return _stream(turns, Report, [conv_col, turn_col, role_col, text_col], index)


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The turns of every conversation after the edits of :func:`repair_report`.

    Returns the conversation, ``place`` (from 0), ``role``, ``text`` and ``edit``: K for a turn
    that was kept, R for one with another role, I for one inserted.
    """
    return _stream(turns, Turns, [conv_col, turn_col, role_col, text_col], None)
