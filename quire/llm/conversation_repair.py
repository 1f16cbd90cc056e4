"""Cheapest repair of damaged conversations, found by an auction algorithm for shortest paths.

A repaired conversation is empty, or an optional system turn followed by user and assistant turns in pairs.  Its turns are
made from the damaged ones by edits: keep (K, free), rerole to user or assistant (R, 1), delete (D, 2) and insert an empty
turn (I, 5).  Blank turns and repeated ones must go, and a truncated turn that stays costs 5 more.

The nodes of the lattice are the places between turns, four each for the role that came last.  A node's price is a lower
bound on the cost from there to the end.  A path grows from a node along its cheapest arc (cost plus price ahead); where
that exceeds the node's own price, the price rises to it and the path shrinks by the node.  Once it reaches settled nodes,
the prices are exact, and arcs whose cost is just the difference of their prices are tight: they make up the cheapest
repairs.  Of those the one whose edits come first in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# Edits after the last turn: only insertions, or the end.
LAST = "end"

Prices = tuple[int, int, int, int]


class Arc(NamedTuple):
    """An edit, its cost, the role that comes last then, and whether it takes the turn at hand."""

    edit: str
    cost: int
    role: int
    takes: bool


@lru_cache(maxsize=1000)
def arcs(role: int, fault: str | None, initial: str) -> tuple[Arc, ...]:
    """The edits allowed after ``role`` for a turn with that fault and role initial, in ASCII order."""
    following = ASSISTANT if role == USER else USER
    insert = Arc("I", 5, following, False)
    if fault == LAST:
        return (insert, Arc("", 0, role, True)) if role in (START, ASSISTANT) else (insert,)
    found = [Arc("D", 2, role, True), insert]
    if fault not in (BLANK, DUPLICATE):
        late = 5 if fault == TRUNCATED else 0
        if initial == NAMES[following][0]:
            found.append(Arc("K", late, following, True))
        elif initial == "s" and role == START:
            found.append(Arc("K", late, SYSTEM, True))
        found.append(Arc("R", 1 + late, following, True))
    return tuple(found)


@lru_cache(maxsize=100_000)
def auction(fault: str | None, initial: str, ahead: Prices) -> Prices:
    """Exact prices of the four nodes before a turn, given those after it."""
    prices, settled = [min(ahead)] * 4, set()
    for origin in range(4):
        path = [origin]
        while path:
            node = path[-1]
            offers = [(arc.cost + (ahead if arc.takes else prices)[arc.role], arc) for arc in arcs(node, fault, initial)]
            offer, arc = min(offers, key=lambda x: x[0])
            if offer > prices[node]:
                prices[node] = offer
                if len(path) > 1:
                    path.pop()
            elif arc.takes or arc.role in settled:
                settled.update(path)
                break
            else:
                path.append(arc.role)
    return tuple(prices)


def tight(role: int, fault: str | None, initial: str, ahead: Prices) -> Arc:
    """The first of the cheapest edits in ASCII order."""
    prices = auction(fault, initial, ahead)
    return next(arc for arc in arcs(role, fault, initial) if arc.cost + (ahead if arc.takes else prices)[arc.role] == prices[role])


END_PRICES = auction(LAST, "", (0, 0, 0, 0))


def _prices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the prices after each turn, less the lowest of them; the turns of a conversation come last first."""
    now, prices = None, END_PRICES
    for batch in batches:
        ahead = []
        for conv, fault, role in zip(*(batch.column(name).to_pylist() for name in ("conv", "fault", "role")), strict=True):
            if conv != now:
                now, prices = conv, END_PRICES
            low = min(prices)
            ahead.append(after := tuple(p - low for p in prices))
            prices = auction(fault, role[:1], after)
        yield pa.record_batch([*batch.columns, pa.array(ahead, pa.list_(pa.int64()))], [*batch.schema.names, "ahead"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the tight edits through each conversation from its first turn."""
    names = ["conv", "step", "edit", "cost", "fault", "turn", "role", "new_role", "text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    conv, step, state = None, 0, START

    def inserted(fault: str | None, initial: str, ahead: Prices) -> Iterator[tuple]:
        nonlocal step, state
        while (arc := tight(state, fault, initial, ahead)).edit == "I":
            state, step = arc.role, step + 1
            yield conv, step, "I", arc.cost, None, None, None, NAMES[state], ""

    def finished() -> Iterator[tuple]:
        return inserted(LAST, "", (0, 0, 0, 0)) if step else iter(())

    for batch in batches:
        rows = []
        for next_conv, fault, turn, role, text, ahead in zip(*(batch.column(name).to_pylist() for name in ("conv", "fault", "turn", "role", "text", "ahead")), strict=True):
            if next_conv != conv:
                rows += finished()
                conv, step, state = next_conv, 0, START
            ahead = tuple(ahead)
            rows += inserted(fault, role[:1], ahead)
            arc = tight(state, fault, role[:1], ahead)
            state, step = arc.role, step + 1
            new_role = {"K": role, "R": NAMES.get(arc.role)}.get(arc.edit)
            rows.append((conv, step, arc.edit, arc.cost, fault, turn, role, new_role, text if new_role else None))
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types], names)
    if rows := list(finished()):
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def repaired(messages: DataFrame) -> DataFrame:
    """The edits that repair each conversation: conv_id, step (from 1), edit, cost, fault, turn, role, new_role and text.

    ``messages`` has conv_id, turn, role and text, in the order of turn, nulls first; equal turns go by role and text.  A null
    role or text counts as one space.  A turn's first fault is named: blank (no visible character), duplicate (role and text
    came before) or truncated (the last visible character isn't one of ``.!?``).  new_role and text are null for deleted
    turns, turn, fault and role for inserted ones.  Rows without conv_id make up one conversation.

    All steps after one shuffle by conversation stream through sorted rows, so memory doesn't grow with a conversation; the
    rows of a conversation lie together in the result, in the order of their steps.
    """
    text, role = (F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("text", "role"))
    rows = messages.select(F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long"), role, text).repartition("conv")
    visible = F.regexp_replace("text", "[ \\x09-\\x0D]+$", "")
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(visible == "", BLANK).when(F.col("repeats"), DUPLICATE).when(~F.substring(visible, -1, 1).isin(".", "!", "?"), TRUNCATED)
    faults = rows.withColumn("repeats", earlier).withColumn("fault", fault)
    order = lambda *directions: [F.col("conv"), *(getattr(F.col(name), by)() for name, by in zip(("turn", "role", "text", "repeats"), directions, strict=True))]
    priced = (faults.sortWithinPartitions(*order("desc_nulls_last", "desc", "desc", "desc"))
              .mapInArrow(_prices, "conv long, turn long, role string, text string, repeats boolean, fault string, ahead array<long>"))
    edits = priced.sortWithinPartitions(*order("asc_nulls_first", "asc", "asc", "asc")).mapInArrow(
        _edits, "conv long, step long, edit string, cost long, fault string, turn long, role string, new_role string, text string")
    return edits.withColumnRenamed("conv", "conv_id")


class _Summary:
    """What a conversation's edits add up to."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.edits, self.digest = conv_id, [], hashlib.sha256()
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = self.left = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, role: str | None, new_role: str | None, text: str | None) -> None:
        self.edits.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if new_role is not None:
            self.digest.update(f"{chr(10) if self.left else ''}{new_role}:{text}".encode())
            self.left += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def repair_summaries(messages: DataFrame) -> DataFrame:
    """One row for each conversation with messages: conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate and truncated turns, illegal (neighbouring turns whose roles don't follow each other), cost of the
    repair, audit (its edits in order) and repaired_sha256 (of ``role:text`` of the repaired turns, joined by line ends).

    See ``repaired`` for the order of messages and for nulls.  An empty table gives no rows.
    """
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda rows: pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        now = None
        for batch in batches:
            done = []
            for conv, step, *edit in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "step", "edit", "cost", "fault", "turn", "role", "new_role", "text")), strict=True):
                if step == 1:
                    done += [now.row()] if now else []
                    now = _Summary(conv)
                now.add(*edit)
            if done:
                yield batch_of(done)
        if now:
            yield batch_of([now.row()])

    return repaired(messages).mapInArrow(add_up, ", ".join(f"{name} {'long' if t == pa.int64() else 'string'}" for name, t in zip(names, types, strict=True)))
