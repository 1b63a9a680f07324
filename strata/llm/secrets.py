"""Secrets in texts, judged by who else has them.

Three plain patterns find assignments to names like ``password``, access key
ids and long hexadecimal strings; these always count.  Other long strings that
mix capitals, small letters and digits are candidates.  Their hashes are
counted over the whole corpus by distinct repositories and owners, also where
they stand in an assignment.  What is in few repositories looks like a live
credential, and so does what one owner has in some more; it is reported as
``owned``.  What was copied further is an example, even within one owner.

Everything is DataFrame functions.  Only hashes of candidates are exchanged,
after each task has merged its own.  Places are code points, ends exclusive.
A null text has no secrets; a null owner is an owner of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.quality_outliers import bound
from strata.llm.storage import written
from strata.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIXED = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "owned")
LEAST_VALUE = 6
MOST_OWNERS = 1
#: Repositories that may have a live credential: of any owners, and of ``MOST_OWNERS`` at most.
FEW_COPIES, MOST_COPIES = 3, 20
#: Kind of candidates within plain secrets, which are counted but not reported again.
COVERED = 4
MASK = "[SECRET]"
PLACED = "struct<start: int, end: int, value: string>"
SPAN = "struct<start: int, kind: int, end: int, value: string>"
#: Elements gathered at a time, and characters of a block of text.
PART, BLOCK = 256, 1024


def running(rows: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` gives for each element: it takes a state and an element and returns the next state and a ``kind``.

    Appending to an array copies it, so results are gathered ``PART`` at a time.
    """

    def within(state: Column, part: Column) -> Column:
        def append(s: Column, x: Column) -> Column:
            state, value = step(s["state"], x)
            return F.struct(state.alias("state"), F.concat(s["out"], F.array(value)).alias("out"))

        return F.aggregate(part, F.struct(state.alias("state"), F.expr(f"cast(array() as array<{kind}>)").alias("out")), append)

    def parted(r: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(r) / PART).cast("int")), lambda i: F.slice(r, i * PART + 1, F.lit(PART)))
        start = F.struct(first.alias("state"), F.expr(f"cast(array() as array<array<{kind}>>)").alias("out"))
        return F.aggregate(parts, start, lambda s, part: bound(within(s["state"], part), lambda w: F.struct(
            w["state"].alias("state"), F.concat(s["out"], F.array(w["out"])).alias("out"))), lambda s: F.flatten(s["out"]))

    return bound(rows, parted)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern with their places: ``array<struct<start, end, value>>``.

    The text between the matches and the matches themselves add up to the
    places, as both come in text order.
    """

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        none = F.expr(f"cast(array() as array<{PLACED}>)")

        def step(at: Column, x: Column) -> tuple[Column, Column]:
            start = at + x["gap"]
            end = start + F.length(x["whole"])
            return end, F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))

        rows = F.zip_with(F.arrays_zip(found.alias("whole"), values.alias("value")), F.slice(gaps, F.lit(1), F.size(found)),
                          lambda m, g: F.struct(g.alias("gap"), m["whole"].alias("whole"), m["value"].alias("value")))
        return F.when(F.size(found) > 0, running(rows, F.lit(0), step, PLACED)).otherwise(none)

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def covered(spans: Column) -> Column:
    """The spans, in order, with kind ``COVERED`` for candidates that overlap a plain secret.

    One pass forward knows how far the plain secrets before a span reach, one
    backward where the next one starts.
    """
    candidate = lambda x: x["kind"] >= 3

    def mark(x: Column, overlaps: Column) -> Column:
        kind = F.when(candidate(x) & overlaps, F.lit(COVERED)).otherwise(x["kind"])
        return F.struct(x["start"].alias("start"), kind.alias("kind"), x["end"].alias("end"), x["value"].alias("value"))

    before = lambda reach, x: (F.when(candidate(x), reach).otherwise(F.greatest(reach, x["end"])), mark(x, reach > x["start"]))
    after = lambda start, x: (F.when(candidate(x), start).otherwise(x["start"]), mark(x, start < x["end"]))
    forward = running(spans, F.lit(0), before, SPAN)
    return F.reverse(running(F.reverse(forward), F.lit(2**31 - 1), after, SPAN))


def scan(text: Column) -> Column:
    """All plain secrets and candidates of a text, by place and then kind."""
    t = F.coalesce(text, F.lit(""))
    kind = lambda found, k: F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(k).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))
    assigned = F.filter(matches(t, ASSIGN, 2), lambda m: F.length(m["value"]) >= LEAST_VALUE)
    mixed = F.filter(matches(t, MIXED), lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[a-z]") & m["value"].rlike("[A-Z]"))
    found = F.array_sort(F.concat(kind(assigned, 0), kind(matches(t, ACCESS), 1), kind(matches(t, HEX), 2), kind(mixed, 3)))
    return bound(found, lambda x: F.when(F.exists(x, lambda s: s["kind"] == 3), covered(x)).otherwise(x))


def ownership(found: DataFrame) -> DataFrame:
    """``(hash, repositories, owners)`` of every candidate in the corpus; without a repository each text is one."""
    nameless = F.when(F.col("repository").isNull(), F.col("digest")).alias("nameless")
    each = found.select("owner", "repository", nameless, F.explode(F.filter("spans", lambda s: s["kind"] >= 3)).alias("s"))
    by_owner = each.select(F.xxhash64("s.value").alias("hash"), "owner", "repository", "nameless").distinct().groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("n"))
    return by_owner.groupBy("hash").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id", most_owners: int = MOST_OWNERS) -> DataFrame:
    """``(key, digest, spans)`` for every document; ``digest`` is a hash of its text.

    ``spans`` are ``struct<start, kind, end, value>`` in order, ``kind`` a place
    in ``KINDS``.  Candidates stay if ``FEW_COPIES`` repositories have them at
    most, or ``MOST_COPIES`` of at most ``most_owners``.
    """
    found = written(docs.select(
        F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("digest"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), scan(F.col(text)).alias("spans")), "secrets")
    copies = F.col("repositories")
    live = ownership(found).where((copies <= FEW_COPIES) | ((copies <= MOST_COPIES) & (F.col("owners") <= most_owners))).select("hash")
    candidates = found.select("key", "digest", F.explode(F.filter("spans", lambda s: s["kind"] == 3)).alias("s"))
    owned = candidates.join(live, F.xxhash64("s.value") == live["hash"]).groupBy("key", "digest").agg(F.collect_set("s").alias("owned"))
    plain = found.select("key", "digest", F.filter("spans", lambda s: s["kind"] < 3).alias("plain"))
    both = plain.join(owned, plain["key"].eqNullSafe(owned["key"]) & (plain["digest"] == owned["digest"]), "left")
    return both.select(plain["key"], plain["digest"], F.when(F.col("owned").isNull(), F.col("plain")).otherwise(F.array_sort(F.concat("plain", "owned"))).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span, and what overlaps it, replaced by ``MASK``.

    What stays is cut from blocks of the text, as finding a place in a text
    takes a walk from its start.
    """

    def cut(blocks: Column) -> Callable[[Column], Column]:
        def piece(k: Column, i: Column) -> Column:
            start = F.greatest(k["start"] - i * BLOCK, F.lit(0))
            return F.substring(F.get(blocks, i), start + 1, F.least(k["end"] - i * BLOCK, F.lit(BLOCK)) - start)

        block = lambda at: F.floor(at / BLOCK).cast("int")
        return lambda k: F.array_join(F.transform(F.sequence(block(k["start"]), block(k["end"])), lambda i: piece(k, i)), "")

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        kept = F.when(x["start"] >= at, F.struct(at.alias("start"), x["start"].alias("end")))
        return F.greatest(at, x["end"]), kept

    end = F.struct(F.length(text).alias("start"), F.length(text).alias("end"))
    places = F.concat(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))), F.array(end))
    kept = F.filter(running(places, F.lit(0), step, "struct<start: int, end: int>"), lambda k: k.isNotNull())
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, bound(blocks, lambda b: F.array_join(F.transform(kept, cut(b)), MASK))).otherwise(text)


def mask_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """The documents with the secrets in their texts masked; all other columns stay as they are."""
    found = find_secrets(docs, key, text, owner, key).where(F.size("spans") > 0).select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), F.col("spans").alias("_spans")).dropDuplicates(["_key", "_digest"])
    joined = docs.join(found, docs[key].eqNullSafe(found["_key"]) & (F.xxhash64(docs[text]) == found["_digest"]), "left")
    new = F.when(F.col("_spans").isNull(), docs[text]).otherwise(masked(docs[text], F.col("_spans")))
    return joined.select(*[new.alias(c) if c == text else docs[c] for c in docs.columns])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the plain ones, and all places."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        F.col("key").alias("doc_id"),
        count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
