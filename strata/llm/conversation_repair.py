"""Conversations repaired to alternating turns with the fewest changes.

A conversation is sound if its turns, after an optional system turn, are pairs
of a user's and an assistant's, each with its own text that ends in a full stop,
an exclamation mark or a question mark.  Four edits make it so: keep a turn,
give it the other role, delete it, or insert an empty one.  Blank and repeated
turns must be deleted.

The cheapest edits are a shortest path over places in the conversation and the
role that came last.  An auction finds it: every node has a price, the path
grows along the arc whose cost and price are least, and where that is more than
the node's own price, the price rises and the path gives up the node.  The
prices then tell the arcs of all cheapest paths, the tight ones, and among
these the path with the first edits in alphabetical order is traced.

Prices are settled from a conversation's end to its start and edits are made
from its start to its end, some turns at a time.  So memory stays bounded,
however long a conversation is, while one task reads its turns in order.

Turns go by their number, those without one first; turns of one number go by
role and text.  Nulls in roles and texts count as one space.  A role other than
``system``, ``user`` and ``assistant`` is judged by its first letter.  Rows
without a conversation id are one conversation.  Other columns play no part.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

VISIBLE = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
UNENDED = 3
#: What came last: nothing, a system turn, a user's, an assistant's.  A conversation may end after nothing or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, None, None, 0)
SOUND = {"su", "ua", "au"}
#: Turns whose prices are settled together.
TOGETHER = 64
BATCH_CHARS = 4_000_000


class Arc(NamedTuple):
    edit: str
    cost: int
    to: int


def arcs(initial: str, fault: str | None, last: int, here: int, after: int) -> list[Arc]:
    """Edits at a turn, in alphabetical order; nodes are numbered ``place + what came last``."""
    out = [Arc("D", COSTS["D"], after + last), Arc("I", COSTS["I"], here + FOLLOWS[last])]
    if fault not in (BLANK, DUPLICATE):
        extra = UNENDED if fault == TRUNCATED else 0
        if initial == "s" and last == NOTHING:
            out.append(Arc("K", COSTS["K"] + extra, after + SYSTEM))
        elif initial == "ua"[FOLLOWS[last] - USER]:
            out.append(Arc("K", COSTS["K"] + extra, after + FOLLOWS[last]))
        out.append(Arc("R", COSTS["R"] + extra, after + FOLLOWS[last]))
    return out


def settled(turns: list[tuple[str, str | None]], ends: tuple[int | None, ...]) -> tuple[tuple[int, ...], list[list[str]]]:
    """Cheapest costs from before some turns, by what came last, and each turn's edits by the same.

    ``ends`` has the costs from after these turns; None where a conversation can't end.
    """
    size = 4 * len(turns)
    goal = size + 4
    cheapest = min(cost for cost in ends if cost is not None)
    graph = [arcs(initial, fault, last, 4 * i, 4 * i + 4) for i, (initial, fault) in enumerate(turns) for last in range(4)]
    for last, cost in enumerate(ends):
        # Turns may still be missing after the last one.
        graph.append([Arc("", cost - cheapest, goal)] if cost is not None else [Arc("I", COSTS["I"], size + FOLLOWS[last])])
    prices = [0] * (goal + 1)
    for start in range(4):
        path = [start]
        while path[-1] != goal:
            node = path[-1]
            best = min(graph[node], key=lambda a: a.cost + prices[a.to])
            least = best.cost + prices[best.to]
            if prices[node] < least:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best.to)
    # Tight arcs lead on along a cheapest path only if they go on to the goal.
    leads = [False] * goal + [True]
    first: list[Arc | None] = [None] * goal
    for place in range(size, -1, -4):
        for _ in range(3):
            for node in range(place, place + 4):
                first[node] = next((a for a in graph[node] if leads[a.to] and prices[node] == a.cost + prices[a.to]), None)
                leads[node] = first[node] is not None
    edits = []
    for place in range(0, size, 4):
        edits.append([])
        for node in range(place, place + 4):
            made = ""
            while node < place + 4 and first[node]:
                made, node = made + first[node].edit, first[node].to
            edits[-1].append(made)
    return tuple(prices[last] + cheapest for last in range(4)), edits


class Edit(NamedTuple):
    """One edit of a conversation.  An inserted turn has neither number nor fault, and was nobody's."""

    conversation: object
    step: int
    edit: str
    turn: object
    was: str | None
    role: str
    text: str
    fault: str | None

    @property
    def cost(self) -> int:
        return COSTS[self.edit] + UNENDED * (self.fault == TRUNCATED and self.edit != "D")


class Report(NamedTuple):
    """A conversation's faults before its repair, and what the repair did and left."""

    conversation: object
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    repaired_sha256: str


def priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each turn's cheapest ``edits``, by what came last.  Every conversation comes from its end to its start."""
    current, ends = object(), AT_END
    for batch in batches:
        edits, at = [], 0
        turns = list(zip(batch["initial"].to_pylist(), batch["fault"].to_pylist()))
        for key, run in groupby(batch["conversation"].to_pylist()):
            if key != current:
                current, ends = key, AT_END
            stop = at + sum(1 for _ in run)
            for start in range(at, stop, TOGETHER):
                ends, found = settled(turns[start : min(start + TOGETHER, stop)][::-1], ends)
                edits += found[::-1]
            at = stop
        yield batch.append_column("edits", pa.array(edits, pa.list_(pa.string())))


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[Edit]:
    """The edits of conversations that come from their start to their end."""
    key, step, last = None, 0, NOTHING

    def inserted() -> Edit:
        return Edit(key, step, "I", None, None, ROLES[last], "", None)

    def completed() -> Iterator[Edit]:
        nonlocal step, last
        while AT_END[last] is None:
            step, last = step + 1, FOLLOWS[last]
            yield inserted()

    for batch in batches:
        for conversation, place, turn, role, text, fault, edits in zip(*(batch[c].to_pylist() for c in ("conversation", "place", "turn", "role", "text", "fault", "edits"))):
            if place == 1:
                yield from completed()
                key, step, last = conversation, 0, NOTHING
            for edit in edits[last]:
                step += 1
                if edit == "D":
                    yield Edit(key, step, edit, turn, role, role, text, fault)
                    continue
                last = SYSTEM if edit == "K" and last == NOTHING and role[:1] == "s" else FOLLOWS[last]
                yield inserted() if edit == "I" else Edit(key, step, edit, turn, role, role if edit == "K" else ROLES[last], text, fault)
    yield from completed()


def reported(edits: Iterator[Edit]) -> Iterator[Report]:
    """One report for each conversation; its repaired text is hashed as it comes."""
    for key, steps in groupby(edits, _conversations()):
        faults, turns, illegal, cost, audit = Counter(), [], 0, 0, []
        before, text, first = None, hashlib.sha256(), True
        for e in steps:
            audit.append(e.edit)
            cost += e.cost
            if e.edit != "I":
                faults[e.fault] += 1
                illegal += before is not None and before + e.was[:1] not in SOUND
                before = e.was[:1]
                if e.turn is not None:
                    turns = [turns[0] if turns else e.turn, e.turn, turns[2] + (turns[1] != e.turn) if turns else 1]
            if e.edit != "D":
                text.update(f"{'' if first else chr(10)}{e.role}:{e.text}".encode())
                first = False
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        yield Report(key[1], gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), text.hexdigest())


def _conversations() -> Callable[[Edit], tuple]:
    """Numbers the conversations as their first edits come."""
    count = 0

    def number(e: Edit) -> tuple:
        nonlocal count
        count += e.step == 1
        return count, e.conversation

    return number


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def with_edits(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns in order, each with its fault and its cheapest edits.  Whole conversations share a partition."""
    space = F.lit(" ")
    rows = turns.select(F.col(key).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text")).repartition("conversation")
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conversation", "content").orderBy("place")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("content", F.sha2(F.to_json(F.struct("role", "text")), 256))
    fault = F.when(~F.col("text").rlike(VISIBLE), BLANK).when(F.row_number().over(same) > 1, DUPLICATE).when(~F.col("text").rlike(ENDED), TRUNCATED)
    rows = rows.withColumn("fault", fault).withColumn("initial", F.substring("role", 1, 1)).drop("content")
    schema = T.StructType([*rows.schema.fields, T.StructField("edits", T.ArrayType(T.StringType()))])
    backward = rows.sortWithinPartitions("conversation", F.desc("place")).mapInArrow(priced, schema)
    return backward.sortWithinPartitions("conversation", "place")


def repaired(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every edit in order of ``step``; those other than ``D`` are the turns of the repaired conversation."""
    held = with_edits(turns, key, turn, role, text)
    kinds = {"conversation": held.schema["conversation"].dataType, "step": T.LongType(), "turn": held.schema["turn"].dataType}
    schema = T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in Edit._fields])
    return held.mapInArrow(lambda batches: _batched(edited(batches), to_arrow_schema(schema)), schema)


def reports(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the edits' cost and letters, and a hash of the repaired text."""
    held = with_edits(turns, key, turn, role, text)
    kinds = {"conversation": held.schema["conversation"].dataType, "audit": T.StringType(), "repaired_sha256": T.StringType()}
    schema = T.StructType([T.StructField(c, kinds.get(c, T.LongType())) for c in Report._fields])
    return held.mapInArrow(lambda batches: _batched(reported(edited(batches)), to_arrow_schema(schema)), schema)
