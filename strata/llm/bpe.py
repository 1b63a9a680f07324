"""Byte-level BPE encoding in linear time, and decoding by an offset table.

A piece of text is encoded from left to right by the longest token that fits.
An Aho-Corasick automaton gives all tokens that occur in the piece.  Two
tokens may stand side by side only if merging their bytes by rank would leave
the border between them alone; a table remembers that for each pair.  Where
no token fits, the last one is taken back and the next shorter one tried.
Tokens that are all compatible with their neighbours are exactly those that
merging pair by pair gives, so each position is left for good at most once.

Token ids travel as packed little-endian 32-bit integers.  A null text has no
tokens and decodes to an empty text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: How the vocabulary's pre-tokenizer parts a text: contractions, words, numbers, other signs, white space.
PIECES = "'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^{rest}]+|{S}+(?![^{space}])|{S}+"
#: Results kept by each table of a task, and the longest piece that is kept; both bound its memory.
REMEMBERED = 250_000
LONGEST_KEPT = 64
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary's strings.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    code points from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def piece_patterns() -> tuple[re.Pattern, regex.Pattern]:
    """The pattern for texts within the first 65,536 code points, and the one for all texts.

    The first spells out the ranges of letters, numbers and white space, which
    the standard library matches several times faster than their names.
    """
    kinds = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\p{White_Space}"}
    low = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x10000)))
    ranges = {k: "".join(f"{re.escape(x[0])}-{re.escape(x[-1])}" for x in regex.findall(f"{p}+", low)) for k, p in kinds.items()}

    def pattern(inside: dict[str, str]) -> str:
        named = {k: f"[{v}]" for k, v in inside.items()}
        return PIECES.format(**named, rest="".join(inside.values()), space=inside["S"])

    return re.compile(pattern(ranges)), regex.compile(pattern(kinds))


class Remembered(dict):
    """Results of ``make`` by key; starts anew when it holds ``REMEMBERED`` of them.  Long strings are not kept."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if isinstance(key, str) and len(key) > LONGEST_KEPT:
            return self.make(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.make(key)
        return value


class TokenTable:
    """Bytes of all tokens end to end, with the place of each."""

    def __init__(self, tokens: list[bytes]):
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens], dtype=np.int64)])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: bytes) -> str:
        """Text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, "<u4")
        start = self.offsets[tokens]
        size = self.offsets[tokens + 1] - start
        ends = np.cumsum(size)
        at = np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
        return self.bytes[at].tobytes().decode("utf-8", "replace")


class Tokenizer:
    """Encoder and decoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True) or spec.get("normalizer"):
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        letters = byte_letters()
        spelled = {token: bytes(letters[c] for c in token) for token in model["vocab"] if all(c in letters for c in token)}
        added = spec.get("added_tokens", [])
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take white space or whole words are not supported")
        self.added = {t["content"]: t["id"] for t in added}
        self.parts = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")") if self.added else None

        self.rank: dict[tuple[int, int], int] = {}
        halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = (model["vocab"][x] for x in (left, right, left + right))
            self.rank[a, b] = rank
            halves.setdefault(whole, (a, b, rank))
        self.halves = halves

        self.automaton = ahocorasick.Automaton()
        self.ids: dict[str, int] = {}
        size = 1 + max([*model["vocab"].values(), *self.added.values()])
        tokens = [b""] * size
        for token, value in spelled.items():
            tokens[model["vocab"][token]] = value
            if len(value) == 1 or model["vocab"][token] in halves:
                self.ids[value.decode("latin-1")] = model["vocab"][token]
                self.automaton.add_word(value.decode("latin-1"), (len(value), model["vocab"][token]))
        self.automaton.make_automaton()
        for token, i in self.added.items():
            tokens[i] = token.encode()
        self.table = TokenTable(tokens)
        self.decode = self.table.decode
        self.sizes = [len(t) for t in tokens]
        self.packed = [i.to_bytes(4, "little") for i in range(size)]

        self.left_edge = Remembered(lambda t: self._edge(t, 0))
        self.right_edge = Remembered(lambda t: self._edge(t, 1))
        self.compatible = Remembered(self._compatible)
        self.shorter = Remembered(self._shorter_prefix)
        self.known = Remembered(self._encode_piece)

    def __reduce__(self):
        return Tokenizer, (self.definition,)

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """Tokens that stand at one end of ``token`` while it is merged: id, rank that makes and rank that ends it."""
        out, end = [], NEVER
        while token in self.halves:
            *half, rank = self.halves[token]
            out.append((token, rank, end))
            token, end = half[side], rank
        return [*out, (token, -1, end)]

    def _compatible(self, pair: int) -> bool:
        """Whether no merge ever joins the end of the first token with the start of the second."""
        for a, made_a, end_a in self.right_edge[pair >> 32]:
            for b, made_b, end_b in self.left_edge[pair & 0xFFFFFFFF]:
                rank = self.rank.get((a, b))
                if rank is not None:
                    at = max(rank, made_a, made_b)
                    if at < end_a and at <= end_b:  # of equal merges the one further left comes first
                        return False
        return True

    def _shorter_prefix(self, token: int) -> int | None:
        """The longest of the shorter tokens that ``token`` starts with."""
        text = self.table.bytes[self.table.offsets[token] : self.table.offsets[token + 1]].tobytes().decode("latin-1")
        return next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)

    def _encode_piece(self, piece: str) -> bytes:
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        if text in self.ids:
            return self.packed[self.ids[text]]
        longest = [-1] * len(text)
        for end, (size, token) in self.automaton.iter(text):  # matches come by their ends, so the longest from a place comes last
            longest[end + 1 - size] = token
        sizes, compatible = self.sizes, self.compatible
        at, last, done, closed = 0, -1, [], set()
        while at < len(text):
            token = longest[at]
            while token is None or at + sizes[token] in closed or last >= 0 and not compatible[last << 32 | token]:
                if token is None:  # nothing leads on from here, so the token before it must give way
                    closed.add(at)
                    token = done.pop()
                    at -= sizes[token]
                    last = done[-1] if done else -1
                token = self.shorter[token]
            done.append(token)
            last = token
            at += sizes[token]
        return b"".join([self.packed[t] for t in done])

    def _encode_plain(self, text: str) -> bytes:
        low, full = piece_patterns()
        pieces = low if text.isascii() or max(text) < "\U00010000" else full
        return b"".join(map(self.known.__getitem__, pieces.findall(text)))

    def encode(self, text: str) -> bytes:
        """Packed token ids of a text; added tokens spelled out in it become their own ids."""
        if self.parts is None or not any(t in text for t in self.added):
            return self._encode_plain(text)
        return b"".join(
            self.added[part].to_bytes(4, "little") if part in self.added else self._encode_plain(part)
            for part in self.parts.split(text)
        )


def load(path: str | None = None) -> Tokenizer:
    """The tokenizer in a JSON file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return Tokenizer(f.read())


def encoder(spark: SparkSession, tokenizer: Tokenizer) -> Callable[[Column], Column]:
    """A function of a text column giving packed token ids; a null gives none."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode


def decoder(spark: SparkSession, tokenizer: Tokenizer) -> Callable[[Column], Column]:
    """A function of a column of packed token ids giving their text; a null gives an empty one."""
    shared = spark.sparkContext.broadcast(tokenizer.table)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array([shared.value.decode(i.as_py() or b"") for i in ids], pa.string())

    return decode


def token_count(ids: Column) -> Column:
    return F.floor(F.octet_length(ids) / 4).cast("long")


def document_tokens(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of their ids and of the text they decode to."""
    tokenizer = load(path)
    docs = read_table(spark, source_dir, "documents")
    coded = docs.select("doc_id", encoder(spark, tokenizer)(F.col("text")).alias("ids"))
    both = coded.select("doc_id", "ids", decoder(spark, tokenizer)(F.col("ids")).alias("decoded"))
    return both.select(
        "doc_id",
        token_count(F.col("ids")).alias("n_tokens"),
        F.sha2(F.col("ids"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
