"""Repairs of made-up conversations against a plain search for the cheapest edits."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from quire.llm.conversation_repair import repair_summaries, repaired

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, cost int, conv string, step int"


def faults(rows):
    seen = set()
    for _, role, text in rows:
        words = text.rstrip(WHITE)
        yield "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))


def cheapest(rows, fault):
    """Cost, edits and turns of the first repair in order of cost and then of its edits."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, turns = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, turns
        if (at, last) in done:
            continue
        done.add((at, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, edits + "I", at, role[0], (*turns, f"{role}:")))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, turns))
            if fault[at] not in ("blank", "duplicate"):
                late = 5 * (fault[at] == "truncated")
                heapq.heappush(heap, (cost + 1 + late, edits + "R", at + 1, role[0], (*turns, f"{role}:{text}")))
                if own[:1] == role[0] or own[:1] == "s" and last == "":
                    heapq.heappush(heap, (cost + late, edits + "K", at + 1, own[:1], (*turns, f"{own}:{text}")))


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    fault = list(faults(rows))
    cost, edits, turns = cheapest(rows, fault)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return gaps, *(fault.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256("\n".join(turns).encode()).hexdigest()


def conversations() -> dict[int | None, list]:
    """Random damage: missing, empty, cut, repeated and misattributed turns; nulls in every column."""
    chance, found = random.Random(5), defaultdict(list)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why? \n", "cut off", "", " \t", None, "é."]
    for conv in range(150):
        for turn in range(chance.randint(1, 9)):
            text = chance.choice(texts) if chance.random() < 0.5 else f"Turn {turn}."
            row = (None if chance.random() < 0.05 else turn * chance.choice([1, 1, 1, 3]), chance.choice(roles), text)
            found[conv] += [row] * chance.choice([1, 1, 1, 2])
    found[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    found[1000] = [(k, "user" if k % 2 else "assistant", f"{k}" + "." * (k % 7 > 0)) for k in range(3000)]
    return found


def test_cheapest_repairs(spark):
    convs = conversations()
    rows = [(conv, *row, -1, "c", 9) for conv, turns in convs.items() for row in turns]
    random.Random(1).shuffle(rows)
    found = {r[0]: tuple(r)[1:] for r in repair_summaries(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert found.keys() == convs.keys()
    for conv, turns in convs.items():
        assert found[conv] == expected(turns), turns


def test_edits_and_empty_table(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Still there?"), (1, 3, "assistant", "Yes"), (1, 4, "assistant", "Sure.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = repaired(messages).collect()
    assert [(r.edit, r.fault, r.new_role) for r in found] == [("K", None, "system"), ("D", None, None), ("K", None, "user"), ("D", "truncated", None), ("K", None, "assistant")]
    assert repair_summaries(messages.limit(0)).count() == 0
