"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from fieldwork.llm.conversations import cheapest_edits, repair_conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def best_repair(turns):
    """Cheapest edits, ASCII-least among equals, by walking all states in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        new = NEXT[last].replace("s", "")
        heapq.heappush(heap, (cost + 2, edits + "I", at, new))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
            if fault not in (1, 2):
                more = fault == 3
                heapq.heappush(heap, (cost + 2 + more, edits + "R", at + 1, new))
                if role and role in NEXT[last]:
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, role))


def by_hand(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append(1 if not words else 2 if (role, text) in seen else 3 if words[-1] not in ".!?" else 0)
        seen.add((role, text))
    cost, edits = best_repair([(role[:1], fault) for (_, role, _), fault in zip(rows, faults)])
    lines, last, left = [], "", iter(rows)
    for edit in edits:
        _, role, text = (0, "", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else {"u": "user", "a": "assistant"}[NEXT[last][-1]]
            last = role[:1]
            lines.append(f"{role}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(k) for k in (1, 2, 3)), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("noise", [0.1, 0.4, 0.9])
def test_edits_are_the_cheapest(noise):
    draw = random.Random(4)
    for _ in range(1500):
        turns = [("ua"[k % 2], 0) for k in range(draw.randrange(14))]
        turns = [(draw.choice("uas? ").strip(), draw.choice([0, 1, 2, 3, 3])) if draw.random() < noise else t for t in turns]
        assert cheapest_edits(turns, "", False) == best_repair(turns), turns


def test_conversations_with_odd_rows(spark):
    draw = random.Random(6)
    rows = []
    for conv_id in [*range(150), None]:
        for turn in range(draw.randrange(1, 30)):
            role = ("user", "assistant")[turn % 2] if draw.random() < 0.85 else draw.choice(["system", "user", "tool", None, ""])
            text = f"Text {turn}." if draw.random() < 0.8 else draw.choice(["", None, "Text 1.", "Wait", "Why?! \n", "é", " ", "x." * 20_000])
            rows += [(conv_id, turn if draw.random() < 0.95 else draw.choice([None, 3, 40]), role, text, 1)] * draw.choice([1] * 12 + [2])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int")
    more = spark.createDataFrame([(3,), (1000,), (1000,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, more).collect()}
    groups = {}
    for conv_id, turn, role, text, _ in rows:
        groups.setdefault(conv_id, []).append((turn, role, text))
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for conv_id, own in groups.items():
        assert found[conv_id] == by_hand(own), (conv_id, own)
    assert found[1000] == empty and len(found) == len(groups) + 1
    assert repair_conversations(turns.where("false")).count() == 0
