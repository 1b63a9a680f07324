"""Language identification by character language models.

One interpolated Kneser-Ney model per language predicts each letter from the
three before it.  A text gets the language whose model codes it in the fewest
bits per character.  The models of all languages share sorted arrays of
n-gram hashes, each with one log-probability per language, so a batch of
texts is scored by one binary search per character.

Letters are folded to lower case; any run of other characters counts as one
space.  A text without a letter, or a null, is ``und`` with score 0.  Equal
entropies go to the first language in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_arrays import SortedHashes, mix
from strata.sources.tables import read_table

ORDER = 4
DISCOUNT = 0.75
EDGE, SPACE = 0, 32
SLICE_CHARS = 500_000
UNKNOWN = "und"
RESULT = "lang string, score double, bits double, rejected boolean"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Lower-case letter of every code point, or a space for what is no letter."""
    out = np.full(0x110000, SPACE, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def _letters(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch: first text's number, folded characters, and where each text starts and has letters.

    Before each text stand ``ORDER - 1`` edge marks, so its first letters
    have a context of their own.
    """
    texts = pc.fill_null(texts, "")
    ends = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_CHARS, "right")) - 1)
        gap = " " * (ORDER - 1)
        joined = gap + gap.join(texts.slice(first, last - first).to_pylist())
        codes = _folded()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        start = ends[first:last] - ends[first] + (ORDER - 1) * np.arange(last - first)
        for i in range(ORDER - 1):
            codes[start + i] = EDGE
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)
        place = np.concatenate([[0], np.cumsum(keep)])
        start, codes = place[start], codes[keep]
        lettered = np.add.reduceat((codes != SPACE) & (codes != EDGE), start, dtype=np.int64) > 0
        yield first, codes, start, lettered
        first = last


def _keys(grams: list[np.ndarray]) -> np.ndarray:
    """Hashes of n-grams given as one array of characters for each place."""
    out = np.full(len(grams[0]), len(grams), np.uint64)
    for g in grams:
        out = mix(out * np.uint64(0x2545F4914F6CDD1D) + g.astype(np.uint64))
    return out


def _windows(codes: np.ndarray, n: int, at: np.ndarray | None = None) -> list[np.ndarray]:
    """Characters of the n-grams that end at each of the places ``at``."""
    at = np.arange(ORDER - 1, len(codes)) if at is None else at
    return [codes[at - i] for i in range(n - 1, -1, -1)]


def count_ngrams(texts: DataFrame, lang: str, text: str) -> DataFrame:
    """``(lang, gram, n)``: how often each character n-gram occurs in each language's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in pc.unique(batch.column(0)).to_pylist():
                mine = batch.column(1).filter(pc.equal(batch.column(0), name))
                for _, codes, _, _ in _letters(mine):
                    at = np.flatnonzero(codes != EDGE)
                    _, where, n = np.unique(_keys(_windows(codes, ORDER, at)), return_index=True, return_counts=True)
                    grams = np.stack(_windows(codes, ORDER, at[where]), axis=1).astype("<u4")
                    found = [g.tobytes().decode("utf-32-le") for g in grams]
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(n)), pa.array(found), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    counted = texts.select(F.col(lang).cast("string"), text).mapInArrow(count, "lang string, gram string, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageModels:
    """Kneser-Ney models of several languages in shared sorted hash arrays."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        self.temperature = 1.0
        self.limits = np.full(len(self.langs), np.inf)
        number = {x: i for i, x in enumerate(self.langs)}
        codes = np.frombuffer("".join(counts["gram"]).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
        keys, where, of = np.unique(_keys(list(codes.T)), return_index=True, return_inverse=True)
        grams, seen = codes[where], np.zeros((len(keys), len(self.langs)))
        np.add.at(seen, (of, counts["lang"].map(number).to_numpy()), counts["n"].to_numpy())
        levels = []
        for _ in range(ORDER):
            levels.append((keys, grams, seen))
            if grams.shape[1] > 1:  # a shorter n-gram counts once for each letter seen before it
                keys, where, of = np.unique(_keys(list(grams[:, 1:].T)), return_index=True, return_inverse=True)
                fewer = np.zeros((len(keys), len(self.langs)))
                np.add.at(fewer, of, seen > 0)
                grams, seen = grams[where][:, 1:], fewer
        self.grams: list[tuple[SortedHashes, np.ndarray]] = []
        self.contexts: list[tuple[SortedHashes, np.ndarray]] = []
        self.floor = 1 / (len(levels[-1][0]) + 1)
        below: np.ndarray | float = self.floor
        for keys, grams, seen in reversed(levels):
            n = grams.shape[1]
            context = _keys(list(grams[:, :-1].T)) if n > 1 else np.zeros(len(keys), np.uint64)
            known, of = np.unique(context, return_inverse=True)
            total, kinds = np.zeros((2, len(known), len(self.langs)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            if n > 1:
                shorter = _keys(list(grams[:, 1:].T))
                below = np.exp2(self.grams[-1][1][self.grams[-1][0].find(shorter)[0]].astype(float))
            p = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[of], 1) + left[of] * below
            self.grams.append((SortedHashes(keys), np.log2(p).astype(np.float32)))
            self.contexts.append((SortedHashes(known), np.log2(left).astype(np.float32)))

    def log2(self, codes: np.ndarray, at: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Log-probabilities, by language, of the characters at the places ``at``."""
        if not n:
            return np.full((len(at), len(self.langs)), np.log2(self.floor), np.float32)
        index, values = self.grams[n - 1]
        found, hit = index.find(_keys(_windows(codes, n, at)))
        out = values.take(found, axis=0)
        if not hit.all():  # a longer context that was never seen adds its weight to the shorter one's estimate
            open_ = at[~hit]
            index, left = self.contexts[n - 1]
            known, met = index.find(_keys(_windows(codes, n, open_)[:-1]) if n > 1 else np.zeros(len(open_), np.uint64))
            out[~hit] = self.log2(codes, open_, n - 1) + np.where(met[:, None], left[known], 0)
        return out

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Bits per character of each text under each language; NaN where a text has no letter."""
        out = np.full((len(texts), len(self.langs)), np.nan)
        for first, codes, start, lettered in _letters(texts):
            at = np.flatnonzero(codes != EDGE)
            begins = np.searchsorted(at, start)
            n = np.diff(np.append(begins, len(at)))
            some = n > 0
            if some.any():
                mean = -np.add.reduceat(self.log2(codes, at), begins[some], axis=0, dtype=np.float64) / n[some][:, None]
                mean[~lettered[some]] = np.nan
                out[first : first + len(start)][some] = mean
        return out


def train(rows: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 2000) -> LanguageModels | None:
    """Fit the models on ``rows``, on about ``per_language`` texts of each language.

    The texts are picked by a hash of their key.  A fifth of them is kept from
    the counts and calibrates the scores, and the entropy above which a
    text is too unlike its language.  None if no text has a language.
    """
    rows = rows.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1e6
    rows = rows.withColumn("place", draw / share[F.col("lang")]).where("place < 1")
    counts = count_ngrams(rows.where("place >= 0.2"), "lang", "text").toPandas()
    if not len(counts):
        counts = count_ngrams(rows, "lang", "text").toPandas()
    models = LanguageModels(counts)
    held = rows.where("place < 0.2").select("lang", entropies(models)(F.col("text")).alias("bits")).toPandas()
    held = held[held["lang"].isin(models.langs)]
    bits = np.array([b for b in held["bits"]], float).reshape(-1, len(models.langs))
    true = held["lang"].map({x: i for i, x in enumerate(models.langs)}).to_numpy(int)
    sane = ~np.isnan(bits).any(axis=1)
    bits, true = bits[sane], true[sane]
    if len(bits):
        loss = {t: -np.mean(np.log(np.maximum(_softmax(bits, t)[np.arange(len(true)), true], 1e-6))) for t in (1, 2, 4, 8, 16, 32)}
        models.temperature = float(min(loss, key=loss.get))
        for i in range(len(models.langs)):
            if (true == i).sum() >= 20:
                mine = bits[true == i, i]
                models.limits[i] = np.quantile(mine, 0.99) + (np.quantile(mine, 0.99) - np.median(mine))
    return models


def _softmax(bits: np.ndarray, temperature: float) -> np.ndarray:
    weight = np.exp2(-temperature * (bits - bits.min(axis=1, keepdims=True)))
    return weight / weight.sum(axis=1, keepdims=True)


def entropies(models: LanguageModels) -> Callable[[Column], Column]:
    """Bits per character of a text column under each model, as an array."""

    @F.arrow_udf("array<double>")
    def bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = models.bits(texts)
            yield pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())

    return bits


def identify(spark: SparkSession, models: LanguageModels | None) -> Callable[[Column], Column]:
    """A function of a text column giving ``struct<lang, score, bits, rejected>``.

    ``score`` is the language's share of belief among those learned,
    ``rejected`` tells that the text is unlike all of them.  Without models no
    text has a known language.
    """
    if models is None:
        return lambda text: F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits"), F.lit(True).alias("rejected"))
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf(RESULT)
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            bits = known.bits(texts)
            sane = ~np.isnan(bits).any(axis=1)
            bits[~sane] = 0
            best = bits.argmin(axis=1)
            score = np.where(sane, _softmax(bits, known.temperature).max(axis=1), 0.0)
            least = bits[np.arange(len(bits)), best]
            lang = np.where(sane, np.array(known.langs, object)[best], UNKNOWN)
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score), pa.array(least, mask=~sane), pa.array(~sane | (least > known.limits[best]))],
                ["lang", "score", "bits", "rejected"],
            )

    return languages


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from those whose key does not fall into the held-out third."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(spark, models)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits", "found.rejected")
