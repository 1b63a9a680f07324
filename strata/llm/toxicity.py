"""Toxicity by compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on ordinary text.
Both end in the strings that any text is full of; before those stand the
strings typical of their own class.  A window of text that compresses to fewer
bytes with the toxic dictionary than with the ordinary one holds toxic
strings.  A text's gain is that of its best window, and the gain from which a
text counts as toxic is calibrated on labelled rows that trained neither
dictionary.

ASCII capitals are folded to small letters.  The score of a gain ``g`` with threshold
``t`` is ``g / (g + t)``, so 0.5 marks the threshold; an empty or null text
scores 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_arrays import utf8
from strata.sources.tables import read_table

WINDOW = 256
OVERLAP = 16
LEVEL = 3
SHORTEST, LONGEST = 4, 12
PART_BYTES = 4096
TYPICAL = 12.0
COMMON = 0.02


class Dictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes
    threshold: float


class Gains:
    """Bytes that the toxic dictionary saves over the ordinary one."""

    def __init__(self, dictionaries: Dictionaries):
        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)

        self.toxic, self.ordinary = (compressor(x).compress for x in dictionaries[:2])

    def of(self, texts: pa.Array) -> np.ndarray:
        """The gain of each text's best window; 0 at least."""
        data, offsets = utf8(texts)
        folded, bounds = data.tobytes().lower(), offsets.tolist()
        out = np.zeros(len(texts))
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            best = 0
            for at in range(start, max(start, end - OVERLAP) + (end > start), WINDOW - OVERLAP):
                window = folded[at : min(at + WINDOW, end)]
                best = max(best, len(self.ordinary(window)) - len(self.toxic(window)))
            out[i] = best
        return out


def count_strings(rows: DataFrame) -> DataFrame:
    """Beginnings of words with the number of toxic and of ordinary texts they occur in."""
    words = F.array_distinct(F.split(F.lower(F.col("text")), r"[^\p{L}]+"))
    starts = F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= SHORTEST),
        lambda w: F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST))), lambda n: F.substring(w, F.lit(1), n)),
    ))
    return (
        rows.select("toxic", F.explode(F.array_distinct(starts)).alias("string"))
        .groupBy("string")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("ordinary"))
    )


def _content(strings: pd.Series) -> bytes:
    """The strings, best last, where the compressor reaches them most cheaply."""
    out, size = [], 0
    for s in strings:
        raw = s.encode() + b" "
        if size + len(raw) > PART_BYTES:
            break
        out.append(raw)
        size += len(raw)
    return b"".join(reversed(out)).rjust(PART_BYTES, b"\0")


def train_dictionaries(counts: pd.DataFrame, n_toxic: int, n_ordinary: int) -> tuple[bytes, bytes]:
    """Dictionaries for toxic and ordinary text from the texts each string occurs in."""
    longer = counts.assign(string=counts["string"].str[:-1]).groupby("string")[["toxic", "ordinary"]].max().add_suffix("_longer")
    counts = counts.join(longer, on="string").fillna(0)
    seen = counts["toxic"] + counts["ordinary"]
    counts = counts[seen > 1.1 * (counts["toxic_longer"] + counts["ordinary_longer"])]  # else the longer string serves as well
    toxic = (counts["toxic"] + 0.5) / (n_toxic + 1)
    ordinary = (counts["ordinary"] + 0.5) / (n_ordinary + 1)

    def ranked(rank: pd.Series) -> pd.Series:
        return counts.assign(rank=rank)[rank > 0].sort_values(["rank", "string"], ascending=[False, True])["string"]

    def typical(own: pd.Series, other: pd.Series) -> pd.Series:
        return ranked(own * np.log(own / other) * ((own > TYPICAL * other) & (own > COMMON)))

    usual = _content(ranked(np.minimum(toxic, ordinary) * counts["string"].str.len()))
    return _content(typical(toxic, ordinary)) + usual, _content(typical(ordinary, toxic)) + usual


def calibrate(gains: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The gain, between two whole numbers, that parts toxic from ordinary texts with the highest F1.

    Each text counts as many times as its weight says.
    """
    steps = np.arange(1, max(2, gains.max(initial=0) + 1)) - 0.5
    hits = np.array([weights[toxic & (gains > t)].sum() for t in steps])
    picked = np.array([weights[gains > t].sum() for t in steps])
    return float(steps[np.argmax(2 * hits / np.maximum(picked + weights[toxic].sum(), 1))])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", per_class: int = 4000) -> Dictionaries:
    """Train and calibrate on about ``per_class`` labelled texts of each class at most, picked by a hash of their key.

    Copies of a text count once.  A string is typical of a class if more than
    ``COMMON`` of its texts have it, ``TYPICAL`` times the other class's share.
    The threshold fits the mix of all labelled texts: a picked text stands for
    those of its class that were not picked.
    """
    labels = labels.where(F.col(toxic).isNotNull()).select(F.col(key).alias("key"), (F.col(toxic) == 1).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1_000_000)) / 1e6
    shares = [per_class / max(sizes.get(k, 1), per_class) for k in (0, 1)]
    picked = labels.withColumn("place", draw / F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])).where("place < 1")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(picked), "key").groupBy("text").agg(F.max("toxic").alias("toxic"), F.min("place").alias("place")).cache()
    try:
        totals = {r["toxic"]: r["count"] for r in rows.where("place >= 0.3").groupBy("toxic").count().collect()}
        strings = count_strings(rows.where("place >= 0.3")).where("toxic + ordinary >= 5").toPandas()
        parts = train_dictionaries(strings, totals.get(1, 0), totals.get(0, 0))
        held = rows.where("place < 0.3").select("toxic", gain(Dictionaries(*parts, 1.0))(F.col("text")).alias("gain")).toPandas()
        toxic = held["toxic"].to_numpy(int)
        return Dictionaries(*parts, calibrate(held["gain"].to_numpy(float), toxic == 1, 1 / np.array(shares)[toxic]))
    finally:
        rows.unpersist()


def gain(dictionaries: Dictionaries) -> Callable[[Column], Column]:
    """A function of a text column giving the bytes that the toxic dictionary saves in the best window."""

    @F.arrow_udf("double")
    def gains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = Gains(dictionaries)
        for texts in batches:
            yield pa.array(measure.of(texts))

    return gains


def toxicity(dictionaries: Dictionaries) -> Callable[[Column], Column]:
    """A function of a text column giving its score from 0 to 1."""
    measure = gain(dictionaries)
    return lambda text: (lambda g: g / (g + dictionaries.threshold))(measure(text))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Dictionaries:
    """Dictionaries from the labelled rows whose key does not fall into the held-out fifth."""
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def held_out(key: Column) -> Column:
    return F.crc32(key.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, source_dir, "documents")
    dictionaries = train_on_labels(docs, read_table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(dictionaries)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
