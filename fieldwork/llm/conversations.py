"""Repair the turn structure of conversations with as few edits as possible.

A good conversation has an optional system turn and then user and assistant in turn.
Iterative-deepening A* finds the cheapest edits: a depth-first search tries them in a
fixed order under a cost bound that rises until one path fits, and remembers the states
that failed. Turns that every cheapest repair must keep split a conversation into short
parts that are searched one by one, so turns stream through a task in order and a very
long conversation is never held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILLED = r"[^\x20\x09-\x0D]"
"""A character that is not a blank."""
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
"""Faults of a turn. The first two make its deletion necessary."""
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
"""Delete, insert, keep, give another role. Keeping a truncated text costs ``UNFINISHED`` more."""
UNFINISHED = 1
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
"""Roles that may come after a role, by their first letters; the empty one is the beginning."""
NAMES = {"u": "user", "a": "assistant"}


def breaks(letters: list[str], last: str | None) -> list[tuple[int, int]]:
    """For every suffix of the roles: the least cost of mending its neighbours, and its leading run of broken pairs.

    Neighbours that may not follow each other form runs. An edit mends at most two pairs
    of a run, so a run of n costs at least 2 * ceil(n / 2). A role that can't be kept
    (``?``) costs 2 itself and breaks no pair. ``last`` is the role the part must end with.
    """
    found, cost, run = [(0, 0)], 0, 0
    after = "$"
    for letter in reversed(letters):
        if after == "$":
            broken = last is not None and letter not in ("?", last)
        else:
            broken = "?" not in (letter, after) and after not in FOLLOWS[letter]
        if broken:
            run += 1
            cost += 2 * (run % 2)
        else:
            run = 0
        cost += 2 * (letter == "?")
        found.append((cost, run))
        after = letter
    return found[::-1]


def cheapest_edits(turns: list[tuple[str, int]], before: str, pinned: bool) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the least in ASCII order among equals.

    ``turns`` are first letters of roles and faults, and ``before`` the role kept ahead
    of them. With ``pinned`` the last turn is kept; otherwise the conversation ends here,
    which it may after an assistant, or when nothing is left of it.
    """
    letters = [role if role in NAMES else "?" for role, _ in turns]
    staying = [k for k, (_, fault) in enumerate(turns) if fault not in (BLANK, DUPLICATE)]
    structure = breaks([letters[k] for k in staying], None if pinned else "a")
    due, place, system = [0], [len(staying)], [False]  # for every suffix: certain costs, turns that may stay, system turns
    for role, fault in reversed(turns):
        lost = fault in (BLANK, DUPLICATE)
        due.append(due[-1] + (COSTS["D"] if lost else UNFINISHED * (fault == TRUNCATED)))
        place.append(place[-1] - (not lost))
        system.append(system[-1] or (role == "s" and not lost))
    due, place, system = due[::-1], place[::-1], system[::-1]

    def ahead(at: int, state: str) -> int:
        """A lower bound of what is left to pay."""
        cost, run = structure[place[at]]
        if place[at] < len(staying):
            first = letters[staying[place[at]]]
            if first != "?" and first not in FOLLOWS[state]:
                cost += 2 * (run % 2 == 0)
        elif not pinned and state not in ("", "a"):
            cost = 2
        if not state and system[at]:
            cost -= 2  # the first turn may be a system turn after all
        return due[at] + max(cost, 0)

    def steps(at: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        """The edits possible in a state, in ASCII order: letter, cost, next turn, next role."""
        role, fault = turns[at] if at < len(turns) else ("", 0)
        final = pinned and at == len(turns) - 1
        extra = UNFINISHED * (fault == TRUNCATED)
        other = FOLLOWS[state][-1]
        if at < len(turns) and not final:
            yield "D", COSTS["D"], at + 1, state
        if at < len(turns) or not pinned:
            yield "I", COSTS["I"], at, other
        if at < len(turns) and fault not in (BLANK, DUPLICATE):
            if role and role in FOLLOWS[state]:
                yield "K", COSTS["K"] + extra, at + 1, role
            if not final:
                yield "R", COSTS["R"] + extra, at + 1, other

    bound = ahead(0, before)
    while True:
        failed: dict[tuple[int, str], int] = {}  # the most that was left to spend where a state failed
        higher = None
        path, stack, paid = [], [(0, before, 0, steps(0, before))], 0
        while stack:
            at, state, paid, options = stack[-1]
            if at == len(turns) and (pinned or state in ("", "a")):
                return paid, "".join(path)
            for letter, cost, after, role in options:
                total = paid + cost + ahead(after, role)
                if total > bound:
                    higher = total if higher is None else min(higher, total)
                elif failed.get((after, role), -1) < bound - paid - cost:
                    path.append(letter)
                    stack.append((after, role, paid + cost, steps(after, role)))
                    break
            else:
                failed[at, state] = max(failed.get((at, state), -1), bound - paid)
                stack.pop()
                if path:
                    path.pop()
        bound = higher


@dataclass
class Repair:
    """The repair of one conversation whose turns arrive in order."""

    state: str = ""
    waiting: list[tuple[str, str, int]] = field(default_factory=list)
    cost: int = 0
    edits: list[str] = field(default_factory=list)
    digest: Any = field(default_factory=hashlib.sha256)
    faults: list[int] = field(default_factory=lambda: [0] * 4)
    illegal: int = 0
    last_role: str | None = None
    turns: list[int] = field(default_factory=lambda: [0, 0, 0])  # smallest, largest, how many differ
    written: bool = False

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if turn is not None:
            low, high, count = self.turns
            self.turns = [low, turn, count + (turn != high)] if count else [turn, turn, 1]
        if self.last_role is not None:
            self.illegal += self.last_role[:1] + role[:1] not in ("su", "ua", "au")
        self.last_role = role
        self.faults[fault] += 1
        self.waiting.append((role, text, fault))
        if self.steady():
            self.settle(len(self.waiting) - 1, True)

    def steady(self) -> bool:
        """Whether the last three turns are sound and alternate.

        Then every cheapest repair keeps the middle one: to lose it, or to enter it with
        the wrong role, costs more than an insertion before or after it.
        """
        end = self.waiting[-3:]
        return len(end) == 3 and not any(fault for _, _, fault in end) and "".join(r[:1] for r, _, _ in end) in ("uau", "aua")

    def settle(self, count: int, pinned: bool) -> None:
        """Decide the first ``count`` waiting turns and let them go."""
        part, self.waiting = self.waiting[:count], self.waiting[count:]
        cost, edits = cheapest_edits([(role[:1], fault) for role, _, fault in part], self.state, pinned)
        self.cost += cost
        self.edits.append(edits)
        left = iter(part)
        for edit in edits:
            role, text, _ = ("", "", 0) if edit == "I" else next(left)
            if edit == "D":
                continue
            if edit != "K":
                role = NAMES[FOLLOWS[self.state][-1]]
            self.state = role[:1]
            self.digest.update(f"{chr(10) * self.written}{role}:{text}".encode())
            self.written = True

    def result(self) -> tuple:
        self.settle(len(self.waiting), False)
        low, high, count = self.turns
        _, blank, duplicate, truncated = self.faults
        gaps = high - low + 1 - count if count else 0
        return gaps, blank, duplicate, truncated, self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Check every conversation and find its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists
    in ``conv_id`` further ones that have no turns. Turns are taken by number, those
    without one first, and turns of one number by role and text. A null role or text is
    read as one space. A turn's first fault counts: blank, duplicate (role and text
    occurred before) or truncated (the text's last character ends no sentence). A role
    counts by its first letter; an empty one can't be kept.

    Returns per conversation, null being one of them, ``conv_id``, ``gaps`` (numbers
    missing between the first and the last), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost``, ``audit``
    (the edits: D delete, I insert an empty turn, K keep, R change the role) and
    ``repaired_sha256`` of the repaired lines ``role:text``. Repeated rows are duplicate
    turns. A conversation without turns gives zeros and an empty audit. The audit and the
    hash of a conversation are single values, so one task reads all of its turns, in
    order and a few at a time.
    """
    read = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long"), read("role"), read("text"), F.lit(True).alias("real"))
    if conversations is not None:
        none = [F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.unionByName(conversations.select("conv_id").distinct().select("conv_id", *none, F.lit(False).alias("real")))
    again = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    dealt = rows.repartition("conv_id").withColumn("place", F.row_number().over(again))
    fault = (
        F.when(~F.col("real"), 0)
        .when(~F.col("text").rlike(FILLED), BLANK)
        .when(F.col("place") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(0)
    )
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text", "place"]
    ordered = dealt.withColumn("fault", fault).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, repair, done = None, None, []
        for batch in batches:
            for conv_id, turn, role, text, real, kind in zip(*(batch.column(k).to_pylist() for k in range(6))):
                if repair is None or conv_id != now:
                    if repair:
                        done.append((now, *repair.result()))
                    now, repair = conv_id, Repair()
                if real:
                    repair.add(turn, role, text, kind)
            if len(done) > 1000:
                yield table(done)
                done = []
        if repair:
            done.append((now, *repair.result()))
        if done:
            yield table(done)

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], types)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = pa.schema([(n, pa.int64()) for n in names[:7]] + [(n, pa.string()) for n in names[7:]])
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return ordered.select(F.col("conv_id").cast("long"), "turn", "role", "text", "real", "fault").mapInArrow(run, schema)
