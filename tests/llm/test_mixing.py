"""Targets against plain sharing, and the copies of every document against what a source can reach."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from strata.llm import mixing


def shared(sizes: dict, weights: dict, budget: float) -> dict:
    """Targets by sharing the excess again and again."""
    targets, open_, left = {}, set(sizes), budget
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level >= 2 * sizes[s]}
        for s in full or open_:
            targets[s] = 2 * sizes[s] if full else weights[s] * level
        left -= sum(targets[s] for s in full)
        open_ -= full or open_
    return targets


def checked(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash")).withColumn("n", F.lit(0)).repartition(5)
    found = mixing.mix(docs).collect()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = shared(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    taken, free = defaultdict(int), defaultdict(list)
    for r in found:
        assert r["copies"] in (0, 1, 2) and r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - targets[r["source"]]) < 1e-6 * max(1, targets[r["source"]])
        taken[r["source"]] += r["size"] * r["copies"]
        free[r["source"]].append((r["size"], r["copies"]))
    for s in sizes:
        missing = round(targets[s] - taken[s])
        could = [size for size, copies in free[s] if size and (copies < 2 if missing > 0 else copies > 0)]
        assert not could or abs(missing) < min(could), (s, missing)
    assert sorted(r["doc_id"] or -1 for r in found) == sorted(i or -1 for i, _, _ in rows)
    return found


def test_sources_come_to_their_targets(spark):
    rnd = random.Random(6)
    rows = [(i, " ".join("w" * rnd.randint(1, 3) for _ in range(int(rnd.paretovariate(0.8)) % 3000)), rnd.choice(["a", "a", "a", "a", "b", "c", "é", "Z", None])) for i in range(600)]
    rows += [(700, None, "a"), (701, "", None), (702, "\t \n", "empty"), (703, "one\x0btwo three", "b"), (703, "again", "b"), (None, "no id", "b"), (None, "no id", "b")]
    assert sorted(checked(spark, rows), key=str) == sorted(checked(spark, rows), key=str)


def test_many_equal_documents_are_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANKED_TOGETHER", 7)
    found = checked(spark, [(i, "four words of text", "hot") for i in range(500)] + [(1000 + i, "x " * 9, f"s{i % 4}") for i in range(40)])
    assert len({r["copies"] for r in found if r["source"] == "hot"}) == 2


def test_tables_without_words(spark):
    assert checked(spark, []) == []
    assert [r["copies"] for r in checked(spark, [(1, None, "a"), (2, "", None)])] == [0, 0]
