"""Repairs against a search over all edits.  The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import conversation_repair as repair


def cheapest(turns: list[tuple]) -> tuple:
    """The cheapest edits of sorted turns, the first in alphabetical order, by a search that keeps every edit string."""
    seen, faults, illegal = set(), [], 0
    for i, (_, role, text) in enumerate(turns):
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
        illegal += i > 0 and turns[i - 1][1][:1] + role[:1] not in ("su", "ua", "au")
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, initials, out = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            break
        state = (at, initials[-1:])
        if state in done:
            continue
        done.add(state)
        follows = "a" if initials[-1:] == "u" else "u"
        name = {"u": "user", "a": "assistant"}[follows]
        heapq.heappush(heap, (cost + 3, audit + "I", at, initials + follows, (*out, f"{name}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, initials, out))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, initials + follows, (*out, f"{name}:{text}")))
                if role[:1] == follows or role[:1] == "s" and not initials:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, initials + role[:1], (*out, f"{role}:{text}")))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("together", [64, 3])
def test_repairs_are_the_cheapest_and_first(spark, monkeypatch, together):
    monkeypatch.setattr(repair, "TOGETHER", together)
    rnd, rows = random.Random(8), []
    for conversation in [None, *range(150)]:
        for turn in range(rnd.choice([1, 2, 3, 5, 8, 13])):
            role = rnd.choice(["user", "assistant"] * 4 + ["system", None, "tool", ""]) if rnd.random() < 0.5 else ["user", "assistant"][turn % 2]
            text = rnd.choice(["Yes.", "No!", "Why? \n", "cut off", "", None, " \t", f"Turn {turn}.", f"Turn {turn}.", f"Turn {turn}.", f"Cut {turn}", "é "])
            rows.append((conversation, None if rnd.random() < 0.05 else turn + 2 * (turn > 3), role, text))
    rows += rnd.sample(rows, 30)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"place": F.lit(1), "fault": F.lit("x"), "edits": F.lit(0)}).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in repair.reports(frame).collect()}
    for conversation in {r[0] for r in rows}:
        turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conversation), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert found.pop(conversation) == cheapest(turns), turns
    assert not found


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hi."), (1, 4, "user", "Bye."), (2, 0, "user", " ")]
    found = repair.repaired(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("conversation", "step").collect()
    assert [(r["conversation"], r["edit"], r["role"], r["text"]) for r in found] == [
        (1, "K", "system", "Be brief."), (1, "K", "user", "Hello?"), (1, "D", "user", "Hello?"), (1, "K", "assistant", "Hi."), (1, "K", "user", "Bye."), (1, "I", "assistant", ""), (2, "D", "user", " ")]


def test_long_conversations_and_empty_tables(spark):
    long = spark.range(3000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    (report,) = repair.reports(long).collect()
    assert (report["illegal"], report["cost"]) == (2999, 4500)
    assert repair.reports(long.limit(0)).count() == 0
