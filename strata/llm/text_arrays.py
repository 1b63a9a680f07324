"""Texts of an Arrow batch as NumPy arrays: their UTF-8 bytes, and the words in them.

Working on the bytes of many texts at once keeps Python out of the loop over
words: a batch costs a few array passes, however many words it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PRIME = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """Words in text order: byte span, number of the text they stand in, and a 64-bit key of their bytes."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and the n + 1 offsets that part them.  A null is an empty text."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs ``(first, last + 1)`` of texts of at most ``most`` bytes together; a longer text is a run of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_PRIME)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``_PRIME ** i`` and its inverse, modulo 2**64, for every byte position of a slice."""
    inverse = pow(_PRIME, -1, 1 << 64)
    out = []
    for base in (_PRIME, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def byte_values(fold: bytes | None = None) -> np.ndarray:
    """A 64-bit value for each byte; bytes that ``fold`` maps to one another share theirs."""
    seen = np.frombuffer(fold, np.uint8) if fold else np.arange(256, dtype=np.uint8)
    return mix(mix((seen.astype(np.uint64) + np.uint64(1)) * _STEP))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, values: np.ndarray) -> Words:
    """Longest runs of bytes for which ``inside`` holds, never across two texts.

    Equal words get equal keys; different words get different keys but for
    the odds of a 64-bit hash.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    member = inside[data]
    before = np.empty_like(member)
    before[0], before[1:] = False, member[:-1]
    cuts = offsets[:-1]
    before[cuts[cuts < len(data)]] = False
    after = np.empty_like(member)
    after[-1], after[:-1] = False, member[1:]
    cuts = offsets[1:]
    after[cuts[cuts > 0] - 1] = False
    start = np.flatnonzero(member & ~before)
    end = np.flatnonzero(member & ~after) + 1
    power, inverse = _powers(1 << max(21, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=total[1:])
    key = mix((total[end] - total[start]) * inverse[start])
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1, key)


def runs(keys: np.ndarray, n: int) -> np.ndarray:
    """A key for each ``n`` consecutive entries; one less than ``n`` fewer than there are entries."""
    size = max(0, len(keys) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = out * np.uint64(_PRIME) + keys[i : i + size]
    return mix(out)


class SortedHashes:
    """A sorted array of distinct 64-bit hashes, searched from where the leading bits of a hash would stand."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(1, len(keys)).bit_length() + 2
        self.shift = np.uint64(64 - bits)
        bounds = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.steps = int(np.diff(np.append(bounds, len(keys))).max())
        self.first = np.minimum(bounds, max(0, len(keys) - 1)).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash its place (or a neighbour's), and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(wanted), np.int32), np.zeros(len(wanted), bool)
        at = self.first[wanted >> self.shift]
        held = self.keys[at]
        for _ in range(self.steps - 1):
            later = held < wanted
            if not later.any():
                break
            at = np.minimum(at + later, len(self.keys) - 1)
            held = self.keys[at]
        return at, held == wanted
