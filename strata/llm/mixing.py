"""Mix sources to target weights: how many copies of every document a training mix takes.

Each source gets a target number of words, and entropy balancing finds the
rates at which its documents are taken.  Of all rates that meet the targets it
chooses those that stay closest to 1, in the entropy of a number between no
copy and ``MOST_COPIES``.  These are exponentially tilted: the odds of a
document of ``s`` words are ``exp(tilt * s)``, with one tilt for each source.
The tilts solve the convex dual problem, by Newton steps whose sums Spark takes
over the counts of documents by source and size.

The rates are then rounded into whole copies.  From the largest size to the
smallest, the copies taken so far follow the sum of the rates.  What a source
still lacks or has too many is made up by the largest documents that fit, so
that the rest is smaller than any document that could still change.  Documents
of one source and size are alike; which of them get the extra copy is decided
by a hash of their ids, so reruns agree.

A document's size is its number of words; a null text has none.  Null sources
are one source, the last.  Rows with equal or no ids are documents of their
own.  Other columns play no part.  All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import written
from strata.operators.sizing import broadcast_if_small
from strata.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MOST_COPIES = 2
#: Newton steps end when each source's expected words are this close to its target, relative to it.
CLOSE = 1e-9
#: Documents of one source and size are ranked in parts of about this many.
RANKED_TOGETHER = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """``source``, its ``source_size`` and its ``target``.

    The sources, in order, take the ``weights`` in turn and share ``budget``
    times all words by them.  No target exceeds ``MOST_COPIES`` times its
    source; what it would have had more goes to the others by their weights.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    # One row for each source is ranked here, not its documents.
    sources = written(sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight), "sources")
    most = MOST_COPIES * F.col("source_size")
    share = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("weight") * level >= most
        taken, open_weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or (share - (taken or 0)) / open_weight <= level:
            break
        level = (share - (taken or 0)) / open_weight
    return sources.select("source", "source_size", F.least(F.col("weight") * level, most).cast("double").alias("target"))


def expected(tilt: Column, size: Column) -> Column:
    """The rate of a document: between 0 and ``MOST_COPIES``, and half of that without a tilt."""
    return MOST_COPIES / (1 + F.exp(-tilt * size))


def tilts(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """``source`` and the ``tilt`` with which its expected words meet the target; null where all copies are taken.

    The expected words bend towards no tilt on both sides of it.  So Newton
    steps that start there approach the solution from one side and need no
    other safeguard.
    """
    size = F.col("size")
    state = targets.where("target > 0").select("source", "target", F.when(F.col("target") < MOST_COPIES * F.col("source_size"), F.lit(0.0)).alias("tilt"))
    while True:
        rate = expected(F.col("tilt"), size)
        sums = counts.where("size > 0").alias("c").join(state.alias("s"), F.expr("c.source <=> s.source")).groupBy("s.source").agg(
            F.first("target").alias("target"), F.first("tilt").alias("tilt"), F.sum(F.col("n") * size * rate).alias("words"),
            F.sum(F.col("n") * size * size * rate * (1 - rate / MOST_COPIES)).alias("slope"))
        missing = F.col("target") - F.col("words")
        moving = (F.abs(missing) > CLOSE * F.col("target")) & (F.col("tilt") + missing / F.col("slope") != F.col("tilt"))
        state = written(sums.select("source", "target", F.when(moving, F.col("tilt") + missing / F.col("slope")).otherwise(F.col("tilt")).alias("tilt"), F.coalesce(moving, F.lit(False)).alias("moving")), "tilts")
        if state.where("moving").isEmpty():
            return state.select("source", "tilt")


def copies_by_size(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """``copies`` that the ``n`` documents of each source and size get together."""
    found = tilts(counts, targets)
    held = counts.where("size > 0").alias("c").join(found.alias("t"), F.expr("c.source <=> t.source")).select("c.*", F.coalesce(expected(F.col("tilt"), F.col("size")), F.lit(float(MOST_COPIES))).alias("rate"))
    down = Window.partitionBy("source").orderBy(F.desc("size"))
    so_far = F.sum(F.col("n") * F.col("rate")).over(down.rowsBetween(Window.unboundedPreceding, 0))
    rounded = held.withColumn("so_far", F.round(so_far)).withColumn("copies", F.col("so_far") - F.coalesce(F.lag("so_far").over(down), F.lit(0.0)))
    # A sum may round up where its documents have no copy left to give.
    rounded = written(rounded.select("source", "size", "n", F.least(F.greatest("copies", F.lit(0)), MOST_COPIES * F.col("n")).cast("long").alias("copies")), "copies")
    return rounded.alias("r").join(made_up(rounded, targets).alias("m"), F.expr("r.source <=> m.source AND r.size = m.size"), "left").select(
        "r.source", "r.size", "r.n", (F.col("r.copies") + F.coalesce("m.change", F.lit(0))).alias("copies"))


def made_up(rounded: DataFrame, targets: DataFrame) -> DataFrame:
    """The ``change`` of copies by source and size that brings each source's words to its target.

    A source's sizes pass from the largest down.  Each gives, or takes back, as
    many copies as fit into what is left.  One source's different sizes meet in
    one row; since ``k`` of them need ``k * k / 2`` words, there are few.
    """
    sizes = F.reverse(F.array_sort(F.collect_list(F.struct("size", "n", "copies"))))
    sources = rounded.groupBy("source").agg(sizes.alias("sizes"), F.sum(F.col("size") * F.col("copies")).alias("words")).alias("r").join(
        targets.alias("t"), F.expr("r.source <=> t.source")).select("r.source", "sizes", F.round(F.col("target") - F.col("words")).cast("long").alias("missing"))
    start = F.struct(F.abs("missing").alias("left"), F.expr("CAST(array() AS array<struct<size: bigint, change: bigint>>)").alias("found"))

    def step(state: Column, x: Column) -> Column:
        free = F.when(F.col("missing") > 0, MOST_COPIES * x["n"] - x["copies"]).otherwise(x["copies"])
        fits = F.least(F.floor(state["left"] / x["size"]).cast("long"), free)
        return F.when(fits > 0, F.struct(
            (state["left"] - fits * x["size"]).alias("left"),
            F.array_append(state["found"], F.struct(x["size"].alias("size"), (fits * F.signum("missing")).cast("long").alias("change"))).alias("found"),
        )).otherwise(state)

    return sources.select("source", F.explode(F.aggregate("sizes", start, step, lambda s: s["found"])).alias("f")).select("source", "f.*")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Every document with its ``size``, its source's ``source_size`` and ``target``, and its ``copies`` in the mix."""
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sizes = written(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), words.alias("size")), "sizes")
    counts = written(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "counts")
    targets = source_targets(counts.select("source", (F.col("size") * F.col("n")).alias("size")), weights, budget)
    plan = broadcast_if_small(copies_by_size(counts, targets).select(F.col("source").alias("of"), F.col("size").alias("words"), "n", "copies"))
    documents = sizes.join(plan, F.expr("source <=> of AND size = words"), "left").drop("of", "words")
    # Where copies don't go evenly over documents of one source and size, the first by a hash get one more.
    spare = F.col("copies") % F.col("n")
    even = documents.where(F.coalesce(spare == 0, F.lit(True))).select("id", "source", "size", F.coalesce(F.expr("copies div n"), F.lit(0)).alias("copies"))
    uneven = documents.where(spare > 0).withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / RANKED_TOGETHER)))
    parts = uneven.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("held"))
    before = F.coalesce(F.sum("held").over(Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("source").alias("of"), F.col("size").alias("words"), F.col("part").alias("p"), before.alias("before"))
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    ranked = uneven.withColumn("place", place).join(parts, F.expr("source <=> of AND size = words AND part = p"))
    extra = (F.col("before") + F.col("place") <= spare).cast("long")
    chosen = even.union(ranked.select("id", "source", "size", F.expr("copies div n") + extra))
    return chosen.alias("d").join(broadcast_if_small(targets).alias("t"), F.expr("d.source <=> t.source")).select(
        F.col("id").alias(key), F.col("d.source").alias(source), "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a mix takes of each document of a data folder."""
    mixed = mix(read_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
