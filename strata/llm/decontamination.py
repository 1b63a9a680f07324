"""Benchmark decontamination by suffix arrays over the training texts.

Each batch of documents is a shard with a suffix array of its own.  Every
suffix of the test items is looked up in it by binary search, which gives all
places where the item's text stands verbatim, and how far it goes on there.
Only document suffixes that begin with enough words of the test items' own
vocabulary can match, so only those are sorted.

Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
A match has at least ``WINDOW`` words, or all of an item that has fewer.  A
null or a text without words matches nothing.  Items that share an id count
as one.  Where an item repeats a window, matches go by the first place of it,
so a text has at most one match for each of its words and items.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_arrays import SortedHashes, byte_values, slices, utf8, words
from strata.sources.tables import read_table

WINDOW = 10
MOST_TEST_BYTES = 256_000_000
MATCH = "struct<item: string, start: long, item_start: long, words: long>"
RESULT = f"struct<n_words: long, n_hit: long, matches: array<{MATCH}>>"

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_INSIDE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_VALUES = byte_values(_LOWER)


class Shard:
    """Suffix array of the places in a run of texts where a test item may match."""

    def __init__(self, ids: np.ndarray, text: np.ndarray, least: int):
        n = len(ids)
        stop = ids == 0
        end = np.where(stop, np.arange(n), n)
        last = np.flatnonzero(text[1:] != text[:-1])
        end[last] = np.where(stop[last], last, last + 1)
        end = np.minimum.accumulate(end[::-1])[::-1]
        at = np.flatnonzero(end - np.arange(n) >= least)
        room = end[at] - at
        self.keys = prefix_keys(ids, at, room)
        order = np.argsort(self.keys, kind="stable")
        self.suffixes, self.keys = at[order], self.keys[order]


def prefix_keys(ids: np.ndarray, at: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The first ``WINDOW`` words from each place, as byte strings that sort like the suffixes there."""
    out = np.zeros((len(at), WINDOW), ">u4")
    for i in range(WINDOW):
        more = room > i
        out[more, i] = ids[at[more] + i]
    return out.view(f"S{4 * WINDOW}").ravel()


class TestSuffixes:
    """Every suffix of the test items that is long enough to search for."""

    __test__ = False

    def __init__(self, items: pa.Array, texts: pa.Array):
        data, offsets = utf8(texts)
        found = words(data, offsets, _INSIDE, _VALUES)
        self.items = np.array([str(i) if i is not None else "" for i in items.to_pylist()], object)
        self.vocabulary = SortedHashes(np.unique(found.key))
        ids = self.vocabulary.find(found.key)[0].astype(np.int64) + 1 if len(found.key) else np.empty(0, np.int64)
        size = np.bincount(found.text, minlength=len(texts))
        place = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)
        left = size[found.text] - place
        long = (left >= WINDOW) | (place == 0)
        at = np.flatnonzero(long)
        size = np.minimum(left[at], WINDOW)
        low = prefix_keys(ids, at, size)
        order = np.lexsort((at, np.unique(low, return_inverse=True)[1], found.text[at]))  # a short item is its only window
        first = np.ones(len(at), bool)
        first[1:] = (low[order][1:] != low[order][:-1]) | (np.diff(found.text[at][order]) != 0)
        some = np.sort(order[first])
        at, self.size, self.low = at[some], size[some], low[some]
        self.item, self.place = found.text[at], place[at]
        high = self.low.copy().view(np.uint8).reshape(-1, 4 * WINDOW)
        high[np.arange(4 * WINDOW)[None, :] >= 4 * self.size[:, None]] = 255
        self.high = high.view(f"S{4 * WINDOW}").ravel()
        self.least = int(self.size.min()) if len(at) else 0

    def search(self, texts: pa.Array) -> Iterator[tuple]:
        """For each run of texts: words a text, hit words a text, and the longest matches' text, item, places and length."""
        data, offsets = utf8(texts)
        for first, last in slices(offsets):
            found = words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], _INSIDE, _VALUES)
            n = last - first
            count, none = np.bincount(found.text, minlength=n), np.empty(0, np.int64)
            if not self.least or not len(found.key):
                yield count, np.zeros(n, np.int64), (none,) * 5
                continue
            at, known = self.vocabulary.find(found.key)
            shard = Shard(np.where(known, at + 1, 0), found.text, self.least)
            low = np.searchsorted(shard.keys, self.low, "left")
            hits = np.maximum(np.searchsorted(shard.keys, self.high, "right") - low, 0)
            test = np.repeat(np.arange(len(hits)), hits)
            place = shard.suffixes[np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(len(test))] if len(test) else none
            covered = np.zeros(len(found.key) + 1, np.int64)
            np.add.at(covered, place, 1)
            np.add.at(covered, place + self.size[test], -1)
            hit = np.bincount(found.text, np.cumsum(covered[:-1]) > 0, minlength=n).astype(np.int64)
            yield count, hit, self._longest(found.text, place, test, np.cumsum(count) - count)

    def _longest(self, text: np.ndarray, place: np.ndarray, test: np.ndarray, begins: np.ndarray) -> tuple:
        """Join matches of neighbouring suffixes of one item into the longest ones."""
        item, shift = self.item[test], place - self.place[test]
        order = np.lexsort((place, shift, item, text[place]))
        place, item, shift, test = place[order], item[order], shift[order], test[order]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(place) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0) | (np.diff(text[place]) != 0)
        first = np.flatnonzero(new)
        final = np.append(first[1:], len(place))[: len(first)] - 1
        of = text[place[first]]
        return of, item[first], place[first] - begins[of], self.place[test[first]], place[final] + self.size[test[final]] - place[first]


def find_matches(tests: DataFrame, item: str = "item_id", text: str = "text", most_bytes: int = MOST_TEST_BYTES) -> Callable[[Column], Column]:
    """A function of a text column giving its words, its hit words and its longest matches with the test items.

    Places are word numbers from 0.  The test items go to every executor, so
    they may hold ``most_bytes`` at most; search a larger set in parts.
    """
    size = tests.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the test items hold {size} bytes; search them in parts of {most_bytes}")
    rows = tests.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).toArrow().combine_chunks()
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in rows.columns]
    shared = tests.sparkSession.sparkContext.broadcast(TestSuffixes(*columns))

    @F.arrow_udf(RESULT)
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        suffixes = shared.value
        for texts in batches:
            parts, first = [], 0
            for count, hit, (of, which, start, item_start, size) in suffixes.search(texts):
                found = pa.StructArray.from_arrays(
                    [pa.array(suffixes.items[which], pa.string()), *(pa.array(x, pa.int64()) for x in (start, item_start, size))],
                    ["item", "start", "item_start", "words"])
                ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(count)))]).astype(np.int32)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(count, pa.int64()), pa.array(hit, pa.int64()), pa.ListArray.from_arrays(ends, found)],
                    ["n_words", "n_hit", "matches"]))
                first += len(count)
            yield pa.concat_arrays(parts)

    return matches


def remove_contaminated(docs: DataFrame, tests: DataFrame, text: str = "text") -> DataFrame:
    """The documents that share no window of words with a test item."""
    found = find_matches(tests)(F.col(text))
    return docs.where(found["n_hit"] == 0)


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_matches(read_table(spark, source_dir, "benchmark"))
    docs = read_table(spark, source_dir, "documents").select("doc_id", found(F.col("text")).alias("found"))
    items = F.array_sort(F.array_distinct(F.col("found.matches.item")))
    return docs.select(
        "doc_id", "found.n_words", "found.n_hit", items.alias("items"), F.col("found.matches").alias("matches")
    ).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )
