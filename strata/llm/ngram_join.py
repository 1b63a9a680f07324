"""Self-join of documents on the Jaccard similarity of their word n-grams.

Texts with the same words are one class from the start.  Classes that agree in
a band of MinHash values are tied together; each connected family is then
compared within itself.  For each pair the MinHash values are compared a few
at a time, and the pair is dropped once the posterior probability that its
similarity reaches the threshold falls below a tolerance.  The other pairs are
verified exactly.  Large families are compared part by part, so memory stays
bounded, and no pair ever becomes a row.

Words are parted by white space; a text of fewer than ``SHINGLE`` words is one
n-gram.  A null or a text without words is like no other.  Every row is a
document of its own, also if its id is null or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import written
from strata.llm.text_arrays import byte_values, mix, runs, slices, utf8, words
from strata.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, ROWS = 32, 6
STEP = 16
#: Most bytes and texts of a family that are compared at once; the memory for a comparison grows with the square of the second.
PART_BYTES, PART_TEXTS = 4_000_000, 1_000
ROW = "_document_row"
SKETCH = "struct<copy: string, shingles: int, bands: array<bigint>, minhash: binary>"

_INSIDE = np.array([b not in b" \t\n\r\v\f" for b in range(256)])
_VALUES = byte_values()
_FACTORS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32).reshape(2, -1)


def _sum_by(text: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums, modulo 2**64, of the values of each text; texts come in order."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.searchsorted(text, np.arange(n + 1))
    return total[ends[1:]] - total[ends[:-1]]


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number and key of each word n-gram, and two keys of each text's word sequence."""
    n = len(offsets) - 1
    found = words(data, offsets, _INSIDE, _VALUES)
    count = np.bincount(found.text, minlength=n)
    place = np.arange(len(found.key)) - np.repeat(np.cumsum(count) - count, count)
    whole = [mix(_sum_by(found.text, mix(found.key + place.astype(np.uint64) * np.uint64(c)), n)) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
    keys = runs(found.key, SHINGLE)
    inside = found.text[: len(keys)] == found.text[len(found.text) - len(keys) :]
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    text, keys = np.concatenate([found.text[: len(keys)][inside], short]), np.concatenate([keys[inside], whole[0][short]])
    order = np.argsort(text, kind="stable") if len(short) else slice(None)
    return text[order], keys[order], *whole


def sketch(texts: pa.Array) -> pa.StructArray:
    """For each text a key of its words, its number of n-grams, the keys of its bands and its MinHash values."""
    data, offsets = utf8(texts)
    parts = []
    for first, last in slices(offsets):
        text, keys, one, two = shingles(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        size = np.bincount(text, minlength=last - first)
        full = np.flatnonzero(size)
        low = np.full((last - first, BANDS * ROWS), 0xFFFFFFFF, np.uint32)
        if len(full):
            begins, keys = np.searchsorted(text, full), (keys >> np.uint64(32)).astype(np.uint32)
            for i, (add, factor) in enumerate(_FACTORS.T):
                low[full, i] = np.minimum.reduceat((keys ^ add) * (factor | np.uint32(1)), begins)
        bands = np.stack([runs(low[:, i : i + ROWS].astype(np.uint64).ravel(), ROWS)[::ROWS] for i in range(0, BANDS * ROWS, ROWS)], axis=1)
        parts.append(pa.StructArray.from_arrays([
            pa.array([f"{a:016x}{b:016x}" for a, b in zip(one.tolist(), two.tolist())]),
            pa.array(size, pa.int32()),
            pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.view(np.int64).ravel())),
            pa.array([row.tobytes() for row in low], pa.binary()),
        ], ["copy", "shingles", "bands", "minhash"]))
    return pa.concat_arrays(parts)


def sketches() -> Callable[[Column], Column]:
    @F.arrow_udf(SKETCH)
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield sketch(texts)

    return sketched


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of MinHash values compared, the fewest equal ones with which a pair stays.

    With all similarities equally likely at first, the probability that ``m``
    equal values of ``n`` come from a similarity of ``t`` or more is that of
    at most ``m`` successes in ``n + 1`` trials of chance ``t``.
    """
    out = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def likely_pairs(rows: np.ndarray, columns: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """Pairs of MinHash rows that may reach the threshold, as a matrix."""
    a, b = (x.ravel() for x in np.indices((len(rows), len(columns))))
    equal = np.zeros(len(a), np.int32)
    for n, fewest in least.items():
        equal += (rows[a, n - STEP : n] == columns[b, n - STEP : n]).sum(axis=1)
        stay = equal >= fewest
        a, b, equal = a[stay], b[stay], equal[stay]
    out = np.zeros((len(rows), len(columns)), bool)
    out[a, b] = True
    return out


def shared_counts(text: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of different n-grams of each text, and of those that each two texts share."""
    _, number = np.unique(keys, return_inverse=True)
    pairs = np.unique(text * (number.max(initial=0) + 1) + number)
    text, number = np.divmod(pairs, number.max(initial=0) + 1)
    size = np.bincount(text, minlength=n)
    often = np.bincount(number) > 1
    keep = often[number]
    text, number = text[keep], (np.cumsum(often) - 1)[number[keep]]
    order = np.argsort(number, kind="stable")
    text, number = text[order], number[order]
    both = np.zeros((n, n), np.float32)
    width = max(1, min(4096, 16_000_000 // max(n, 1)))
    for start in range(0, int(often.sum()), width):
        i, j = np.searchsorted(number, (start, start + width))
        has = np.zeros((n, width), np.float32)
        has[text[i:j], number[i:j] - start] = 1
        both += has @ has.T
    return size, both


def compare(members: pd.DataFrame, threshold: float, least: dict[int, int], crossing: bool) -> pd.DataFrame:
    """Links within one family, or between two parts of it: per member their number and the smallest id it leads to."""
    members = members.sort_values("id")
    n, ids, copies = len(members), members["id"].to_numpy(), members["copies"].to_numpy()
    low = np.frombuffer(b"".join(members["minhash"]), np.uint32).reshape(n, -1)
    maybe = np.zeros((n, n), bool)
    one = members["part"].to_numpy() == members["low"].to_numpy()
    rows, columns = np.flatnonzero(one), np.flatnonzero(~one) if crossing else np.arange(n)
    for i in range(0, len(rows), 256):
        for j in range(0 if crossing else i, len(columns), 256):  # the matrix is symmetric
            a, b = rows[i : i + 256], columns[j : j + 256]
            maybe[np.ix_(a, b)] = likely_pairs(low[a], low[b], least)
    maybe |= maybe.T
    np.fill_diagonal(maybe, False)
    some = np.flatnonzero(maybe.any(axis=1))
    links, root = np.zeros(n, np.int64), np.arange(n)
    if len(some):
        text, keys, _, _ = shingles(*utf8(pa.array(members["text"].to_numpy()[some], pa.large_string())))
        size, both = shared_counts(text, keys, len(some))
        linked = maybe[np.ix_(some, some)] & (both.astype(float) * (1 + threshold) >= threshold * (size[:, None] + size[None, :]) - 1e-6)
        links[some] = linked @ copies[some]
        np.fill_diagonal(linked, True)
        label = np.arange(len(some))
        while True:
            lower = np.array([label[row].min() for row in linked])
            lower = np.minimum(lower, lower[lower])
            if (lower == label).all():
                break
            label = lower
        root[some] = some[label]
    return pd.DataFrame({"id": ids, "links": links, "root": ids[root]})


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in column ``ROW``; they are written, so that it stays the same."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered documents")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """``(id, class_id, n_links)`` for every document.

    ``n_links`` counts the other documents whose similarity is ``threshold`` or
    more; ``class_id`` is the smallest id among the documents that such links
    tie together.  The bands miss a pair right at a threshold of 0.8 about
    once in 17,000 times, and more similar pairs far less often.
    """
    rows = numbered(docs.select(F.col(key).alias("id"), F.col(text).alias("text")))
    return classified(rows, "id", "text", threshold, tolerance).select("id", "class_id", "n_links")


def classified(docs: DataFrame, key: str, text: str, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """``(row, id, class_id, n_links, kept)`` for every numbered document; of each class one row is ``kept``, with the smallest id."""
    docs = docs.select(F.col(ROW).alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    sketched = written(docs.select("row", "id", sketches()(F.col("text")).alias("s"), F.octet_length("text").alias("bytes")).select("row", "id", "bytes", "s.*"), "sketches")
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row")).alias("first")
    copies = written(sketched.where("shingles > 0").groupBy("copy").agg(first, F.count(F.lit(1)).alias("copies")), "copies")
    # From here on a text goes by the row of its first copy.
    firsts = copies.select(F.col("first.row").alias("row"), "copies")
    bands = written(sketched.join(firsts, "row").select(F.col("row").alias("id"), F.posexplode("bands").alias("band", "value")), "bands")
    leaders = bands.groupBy("band", "value").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    ties = bands.join(leaders, ["band", "value"]).select(F.col("id").alias("a"), F.col("leader").alias("b"))
    families = connected_components(ties)

    members = families.withColumnRenamed("id", "row").join(firsts, "row").join(sketched.select("row", "bytes", "minhash"), "row")
    members = written(members.join(docs.select("row", "text"), "row").withColumnRenamed("row", "id"), "members")
    sizes = members.groupBy("component").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("texts"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    parts = sizes.select("component", F.ceil(F.greatest(F.col("bytes") / PART_BYTES, F.col("texts") / PART_TEXTS)).cast("int").alias("parts"))
    units = members.join(parts, "component").withColumns({
        "part": F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"),
        "unit": F.when(F.col("parts") > 1, F.xxhash64("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(total // PART_BYTES + 1))),
        "other": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
    }).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    least = least_matches(threshold, tolerance)

    def compared(unit: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([compare(f, threshold, least, bool(f["low"].iat[0] != f["high"].iat[0])) for _, f in unit.groupby("component")])

    links = units.select("id", "component", "copies", "minhash", "text", "part", "unit", "low", "high")
    links = written(links.groupBy("unit", "low", "high").applyInPandas(compared, "id long, links long, root long"), "links")
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = copies.join(counts, F.col("first.row") == counts["id"], "left").drop("id").join(classes, F.col("first.row") == classes["id"], "left")
    known = known.select("copy", "first", F.coalesce("component", "first.row").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    known = known.join(known.groupBy("component").agg(F.min("first").alias("head")), "component").select("copy", "head", "n_links")
    own = sketched.select("row", "id", F.when(F.col("shingles") > 0, F.col("copy")).alias("copy"))
    return own.join(known, "copy", "left").select(
        "row", "id", F.coalesce("head.id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.coalesce("head.row", "row") == F.col("row")).alias("kept"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies of others: of each class only one with the smallest id stays."""
    rows = numbered(docs)
    found = classified(rows, key, text).where("not kept").select(F.col("row").alias(ROW))
    return rows.join(found, ROW, "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return similar_documents(read_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")
