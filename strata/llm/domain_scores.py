"""Scores of how much a text is like a target domain: cross-entropy differences.

Words and pairs of neighbouring words are counted over all texts, once for the
target, the texts labelled as good, and once for the background, all others.
The counts stay a table, as they grow with the corpus.  Each domain's model
gives an n-gram its share of the domain's n-grams, mixed with its share of the
whole corpus, so both models know the same vocabulary.  A document's score is
the mean loss of its n-grams under the target model less that under the
background model, in bits.  Lower scores are closer to the target.

Texts are scored in blocks.  N-grams that make up a fixed share of all are so
few that every task can hold their counts.  For the rarer ones a block asks the
table, once for each different n-gram and not for each text: the n-grams of a
block go to their counts as sorted hashes, packed by ranges, and the counts come
back in the same order without the hashes.  So little is exchanged beside the
texts, and no n-gram of a text ever is a row.

A document's own n-grams are left out of its domain's counts when it is
scored; else every text would look like the domain it was counted in.

Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
A null or a text without words has no losses and no score.  If one of the
domains has no words there is nothing to compare, and no document gets a score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import written
from strata.llm.text_arrays import SortedHashes, byte_values, runs, slices, utf8, words
from strata.operators.sizing import broadcast_if_small
from strata.sources.tables import read_table

SHARED = 0.5
BATCH_ROWS = 200_000
#: An n-gram is frequent if it makes up one part in this many of all; so there are no more frequent ones than this.
MOST_FREQUENT = 200_000
#: The domain whose counts hold a document's own n-grams.
BACKGROUND, TARGET, NEITHER = 0, 1, 2
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Texts of about this many bytes are scored together.
BLOCK_BYTES = 2_000_000
#: The leading bits of an n-gram's hash that tell its range.
RANGE_BITS = 10

_INSIDE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_VALUES = byte_values(bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()))


class DomainCounts(NamedTuple):
    """``(gram, target, background)`` of every n-gram seen twice or more, and the number of n-grams in each domain."""

    table: DataFrame
    target: int
    background: int


class FrequentCounts:
    """Counts of the frequent n-grams, to look up many at a time."""

    def __init__(self, rows: pa.Table):
        gram, self.target, self.background = (rows.column(c).to_numpy() for c in ("gram", "target", "background"))
        order = np.argsort(gram.view(np.uint64))
        self.grams = SortedHashes(gram.view(np.uint64)[order])
        self.target, self.background = self.target[order], self.background[order]


def ngrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run ``(first, last + 1)`` of texts: its different n-grams by text, the text of each, and how often it has it."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets):
        found = words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], _INSIDE, _VALUES)
        if not len(found.key):
            continue
        inside = found.text[1:] == found.text[:-1]
        gram = np.concatenate([found.key, runs(found.key, 2)[inside]])
        text = np.concatenate([found.text, found.text[1:][inside]])
        order = np.argsort(gram, kind="stable")  # texts stay in order
        gram, text = gram[order], text[order]
        at = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])))
        yield first, last, gram[at], text[at], np.diff(np.append(at, len(gram)))


def ngrams_of_block(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams of each text, the number of the text, and how often it has each."""
    found = [(gram, first + text, n) for first, _, gram, text, n in ngrams(texts["text"].combine_chunks())]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    gram, text, n = map(np.concatenate, zip(*found))
    return gram, text, n


def packed(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, so that the zeros of small numbers compress well."""
    return np.ascontiguousarray(numbers, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def batches_of(*columns: np.ndarray, names: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    rows = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
    for i in range(0, len(rows), BATCH_ROWS):
        yield rows.slice(i, BATCH_ROWS)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(gram, target, background)`` of texts ``(is_target, text)``; each block of texts is summed where it is read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_target = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            for first, last, gram, text, n in ngrams(batch.column(1)):
                start = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
                total, target = np.add.reduceat(n, start), np.add.reduceat(n * is_target[first:last][text], start)
                yield from batches_of(gram[start].view(np.int64), target, total - target, names=("gram", "target", "background"))

    counts = docs.select("is_target", "text").mapInArrow(count, "gram long, target long, background long")
    return counts.groupBy("gram").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def train_models(docs: DataFrame, text: str, is_target: str) -> DomainCounts | None:
    """The n-gram counts of all texts; None if one of the domains has nothing to learn from."""
    rows = docs.select(F.coalesce(F.col(is_target), F.lit(False)).alias("is_target"), F.col(text).alias("text"))
    totals = Observation()
    counts = count_ngrams(rows).observe(totals, F.sum("target").alias("target"), F.sum("background").alias("background"))
    conf = docs.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")  # the parts of the counts are of no use once their sums are stored
    try:
        table = written(counts.where("target + background > 1"), "domain counts")
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    target, background = totals.get["target"], totals.get["background"]
    return DomainCounts(table, target, background) if target and background else None


def score_domains(docs: DataFrame, models: DomainCounts | None, key: str, text: str, is_target: DataFrame | None = None) -> DataFrame:
    """``(key, target_bits, background_bits, difference)`` for every document.

    ``is_target`` holds the keys of the target's documents if the models were
    trained on ``docs``; without it the documents are taken as new to them.
    An n-gram that the models do not list counts as seen once.
    """
    if models is None:
        none = F.lit(None).cast("double")
        return docs.select(key, none.alias("target_bits"), none.alias("background_bits"), none.alias("difference"))
    sizes = {"target": models.target, "background": models.background}
    total = models.target + models.background
    often = (F.col("target") + F.col("background")) * MOST_FREQUENT >= total
    frequent = docs.sparkSession.sparkContext.broadcast(FrequentCounts(models.table.where(often).toArrow()))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("document"), F.col(text).alias("text"))
    if is_target is None:
        rows = rows.withColumn("own", F.lit(NEITHER))
    else:
        good = broadcast_if_small(is_target.select(F.col(key).alias("key"), F.lit(TARGET).alias("own")).distinct())
        rows = rows.join(good, "key", "left").withColumn("own", F.coalesce("own", F.lit(BACKGROUND)))
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    texts = rows.select(F.pmod("document", F.lit(blocks)).alias("block"), "document", "own", "text").groupBy("block")
    shift = np.uint64(64 - RANGE_BITS)

    def ask(block: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        """The block's n-grams that are not frequent, by range: the steps from each hash to the next."""
        gram = np.unique(ngrams_of_block(texts)[0])
        gram = gram[~frequent.value.grams.find(gram)[1]]
        ranges, start = np.unique(gram >> shift, return_index=True)
        steps = [packed(np.diff(g - (r << shift), prepend=np.uint64(0))) for r, g in zip(ranges, np.split(gram, start[1:]))]
        return pa.table({"block": pa.array([block[0].as_py()] * len(ranges), pa.int64()), "range": ranges.astype(np.int64), "grams": pa.array(steps, pa.binary())})

    def answer(at: tuple[pa.Scalar, ...], asked: pa.Table, counts: pa.Table) -> pa.Table:
        """For each block the counts of its n-grams of one range, in their order; those not listed have none."""
        listed = counts["gram"].to_numpy().view(np.uint64)
        order = np.argsort(listed)
        listed = np.append(listed[order], np.uint64(0))  # an end to point to
        held = [np.append(counts[d].to_numpy()[order], 0) for d in sizes]
        answers = []
        for steps in asked["grams"]:
            gram = np.cumsum(unpacked(steps.as_py()), dtype=np.uint64) + (np.uint64(at[0].as_py()) << shift)
            place = np.searchsorted(listed[:-1], gram)
            answers.append(packed(np.concatenate([np.where(listed[place] == gram, count[place], 0) for count in held])))
        return pa.table({"block": asked["block"], "range": asked["range"], "counts": pa.array(answers, pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The mean losses of the block's documents that have words."""
        gram, text, n = ngrams_of_block(texts)
        known = frequent.value
        at, listed = known.grams.find(gram)
        rare, place = np.unique(gram[~listed], return_inverse=True)
        parts = [unpacked(c).reshape(2, -1) for c in answers.sort_by("range")["counts"].to_pylist()]
        found = np.concatenate(parts, axis=1).astype(np.int64) if parts else np.zeros((2, len(rare)), np.int64)
        counts = np.empty((2, len(gram)), np.int64)
        counts[:, listed] = known.target[at[listed]], known.background[at[listed]]
        counts[:, ~listed] = found[:, place]
        shared = SHARED * np.maximum(counts.sum(axis=0), 1) / total
        document, own = texts["document"].to_numpy(), texts["own"].to_numpy()
        length = np.bincount(text, n, len(document))
        _, once = np.unique(document, return_index=True)
        once = once[length[once] > 0]
        bits = {}
        for (domain, size), count, mine in zip(sizes.items(), counts, (TARGET, BACKGROUND)):
            share = np.maximum(count - n * (own[text] == mine), 0) / size
            losses = np.bincount(text, -n * np.log2((1 - SHARED) * share + shared), len(document))
            bits[f"{domain}_bits"] = losses[once] / length[once]
        return pa.table({"document": document[once], **bits})

    asked = texts.applyInArrow(ask, "block long, range long, grams binary")
    counts = models.table.select(F.shiftrightunsigned("gram", 64 - RANGE_BITS).alias("range"), "gram", *sizes)
    answers = asked.groupBy("range").cogroup(counts.groupBy("range")).applyInArrow(answer, "block long, range long, counts binary")
    losses = texts.cogroup(answers.groupBy("block")).applyInArrow(score, "document long, target_bits double, background_bits double")
    return rows.select("key", "document").join(losses, "document", "left").select(
        F.col("key").alias(key), "target_bits", "background_bits", (F.col("target_bits") - F.col("background_bits")).alias("difference"))


def document_domain_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of every document against the texts labelled as good and not toxic."""
    docs = read_table(spark, source_dir, "documents")
    good = read_table(spark, source_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id", F.lit(True).alias("good")).distinct()
    models = train_models(docs.select("doc_id", "text").join(broadcast_if_small(good), "doc_id", "left"), "text", "good")
    return score_domains(docs, models, "doc_id", "text", good)
