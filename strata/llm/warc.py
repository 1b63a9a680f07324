"""WARC archives: a writer with revisit records, and a reader that salvages damaged files.

Tasks write gzip archives, one member per record, to the shared folder and
report each finished file; readers go by those reports, so files of a lost or
repeated task are never read.  A record whose payload others have too is
stored once; the others revisit it.

The reader checks every record: its version line, its length and its payload's
digest.  After a failed check it searches for the next gzip member, or version
line in a plain archive, that holds a valid record, goes on from there, and
reports the bytes between as a gap.  It holds one record in memory at a time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import written
from strata.session import new_run_dir
from strata.sources.tables import read_table

LEAST_SHARED = 100
ARCHIVE_BYTES = 64_000_000
CHUNK = 1 << 16
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
LENGTH = re.compile("[0-9]{1,18}")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "path string, records long, bytes long"
READ = ("path string, offset long, bytes long, problem string, checked boolean, record_id string, record_type string, target_uri string, "
        "refers_to string, payload_digest string, payload_bytes long, payload binary")


class Part(NamedTuple):
    """A record, or a gap with what was wrong at its start."""

    offset: int
    size: int
    problem: str | None
    headers: dict[str, str]
    block: bytes


def record(page: str, uri: str, payload: bytes, digest: str, size: int, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit of the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{quote(page, safe='')}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(uri, safe=':/?#[]@!$&()*+,;=%')}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` (page, uri, payload, digest, size, refers_to) below ``folder``; gives the archives' paths and sizes."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done, n, size = None, [], 0, 0
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        for batch in batches:
            for page, uri, payload, digest, length, refers_to in zip(*(c for c in batch.columns)):
                if out is None:
                    name, n, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                target = refers_to.as_py()
                raw = b"" if target is not None or not payload.is_valid else memoryview(payload.as_buffer()).tobytes()
                data = member(record(page.as_py() or "", uri.as_py() or "", raw, digest.as_py(), length.as_py(), target, date))
                out.write(data)
                n, size = n + 1, size + len(data)
                if size >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", n, size))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", n, size))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else ([], [], []), (pa.string(), pa.int64(), pa.int64()))], ["path", "records", "bytes"])

    return written(records.select("page", "uri", "payload", "digest", "size", "refers_to").mapInArrow(write, WRITTEN), "archives")


def parsed(data: bytes) -> tuple[dict[str, str], bytes, str | None]:
    """Headers and block of a whole record, and what is wrong with it."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not data.startswith(VERSION) or not gap:
        return {}, b"", "no version line"
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    length = headers.get("content-length", "")
    if not LENGTH.fullmatch(length) or len(rest) < int(length) or rest[int(length) :].strip(b"\r\n"):
        return headers, b"", "wrong length"
    block = rest[: int(length)]
    if checkable(headers):
        kind, _, digest = headers["warc-payload-digest"].partition(":")
        found = hashlib.new(kind.lower(), payload_of(block)).digest()
        if digest.lower() != found.hex() and digest.upper().rstrip("=") != b32encode(found).decode().rstrip("="):
            return headers, block, "wrong digest"
    return headers, block, None


def checkable(headers: dict[str, str]) -> bool:
    """Whether a record has its payload and a digest of a known kind, in hexadecimal or base32."""
    return headers.get("warc-type") == "response" and headers.get("warc-payload-digest", "").partition(":")[0].lower() in ("sha1", "sha256")


def payload_of(block: bytes) -> bytes:
    return block.partition(b"\r\n\r\n")[2]


def _member_at(source: BinaryIO, offset: int) -> tuple[int, bytes, str | None]:
    """Size of the gzip member at ``offset``, its content, and what is wrong with it."""
    unpack, out, at = zlib.decompressobj(31), [], offset
    source.seek(offset)
    while not unpack.eof:
        chunk = source.read(CHUNK)
        if not chunk:
            return at - offset, b"", "cut short"
        try:
            out.append(unpack.decompress(chunk))
        except zlib.error:
            return at - offset, b"", "damaged member"
        at += len(chunk)
    return at - len(unpack.unused_data) - offset, b"".join(out), None


def _plain_at(source: BinaryIO, offset: int) -> tuple[int, bytes, str | None]:
    """Size of the uncompressed record at ``offset`` with the blank lines after it, its bytes, and what is wrong."""
    source.seek(offset)
    head = b""
    while b"\r\n\r\n" not in head and len(head) < 16 * CHUNK and (chunk := source.read(CHUNK)):
        head += chunk
    begin = head.find(b"\r\n\r\n") + 4
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d{1,18})\s*\r", head[:begin])
    if begin < 4 or not length:
        return 0, b"", "no header"
    size = begin + int(length[1]) + 4
    # A damaged length may claim any size; what the archive does not have is not asked for.
    if offset + size > source.seek(0, 2):
        return 0, b"", "wrong length"
    source.seek(offset + len(head))
    data = head[:size] + (source.read(size - len(head)) if size > len(head) else b"")
    return size, data, None if data.endswith(b"\r\n\r\n") and len(data) == size else "wrong length"


def _next(source: BinaryIO, mark: bytes, offset: int) -> int | None:
    """Place of the next ``mark`` from ``offset`` on."""
    source.seek(offset)
    held = b""
    while chunk := source.read(CHUNK):
        held += chunk
        if (at := held.find(mark)) >= 0:
            return offset + at
        offset += max(0, len(held) - len(mark) + 1)
        held = held[-(len(mark) - 1) :]
    return None


def _packed(source: BinaryIO) -> bool:
    """Whether the archive is one of gzip members: if its start is damaged, the first valid record tells."""
    source.seek(0)
    start = source.read(len(VERSION))
    if start.startswith(MEMBER) or start == VERSION:
        return start != VERSION
    readers = {MEMBER: _member_at, VERSION: _plain_at}
    places = {mark: at for mark in readers if (at := _next(source, mark, 0)) is not None}
    while places:
        mark = min(places, key=places.get)
        at = places.pop(mark)
        _, data, problem = readers[mark](source, at)
        if problem is None and parsed(data)[2] is None:
            return mark == MEMBER
        if (later := _next(source, mark, at + 1)) is not None:
            places[mark] = later
    return False


def salvage(source: BinaryIO, size: int) -> Iterator[Part]:
    """All valid records of an archive in order, and the gaps between them."""
    mark, at_offset = (MEMBER, _member_at) if _packed(source) else (VERSION, _plain_at)
    at, gap, why = 0, None, None
    while at < size:
        source.seek(at)
        length, data, problem = at_offset(source, at) if source.read(len(mark)) == mark else (0, b"", "no record")
        headers, block, problem = parsed(data) if problem is None else ({}, b"", problem)
        if problem is None:
            if gap is not None:
                yield Part(gap, at - gap, why, {}, b"")
                gap = None
            yield Part(at, length, None, headers, block)
            at += length
            continue
        if gap is None:
            gap, why = at, problem
        found = _next(source, mark, at + 1)
        at = size if found is None else found
    if gap is not None:
        yield Part(gap, size - gap, why, {}, b"")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records and gaps of the archives named in column ``path``; gaps have a ``problem`` and nothing but their place.

    ``checked`` tells whether a digest confirmed the record's payload.
    """

    def name(value: str | None) -> str | None:
        return unquote(value.removeprefix("<urn:page:").removesuffix(">")) if value else None

    def rows(path: str) -> Iterator[tuple]:
        files, inner = pyarrow.fs.FileSystem.from_uri(path)
        with files.open_input_file(inner) as source:
            for part in salvage(source, source.size()):
                h = part.headers
                if part.problem:
                    yield path, part.offset, part.size, part.problem, *[None] * 8
                    continue
                length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", part.block.partition(b"\r\n\r\n")[0])
                payload = payload_of(part.block)
                full = int(length[1]) if length and h.get("warc-type") == "revisit" else len(payload)
                yield (path, part.offset, part.size, None, checkable(h), name(h.get("warc-record-id")), h.get("warc-type"), h.get("warc-target-uri"), name(h.get("warc-refers-to")),
                       h.get("warc-payload-digest", "").partition(":")[2], full, payload if payloads else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), *[pa.string()] * 5, pa.int64(), pa.binary()]
        names = [c.split()[0] for c in READ.split(", ")]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(read, READ)


def records_of(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Records to write for pages: equal payloads of ``LEAST_SHARED`` bytes or more refer to the page with the smallest id.

    Pages that share that id and payload are all responses.  A page without id shares nothing.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    pages = pages.select(F.col(key).alias("id"), F.col(url).alias("uri"), body.alias("payload"), F.sha2(body, 256).alias("digest"), F.octet_length(body).cast("long").alias("size"))
    shared = pages.where((F.col("size") >= LEAST_SHARED) & F.col("id").isNotNull()).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("first") != F.col("id"), F.col("first")).cast("string")
    return pages.join(shared, "digest", "left").select(F.col("id").cast("string").alias("page"), "uri", "payload", "digest", "size", refers_to.alias("refers_to"))


def page_archive_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to WARC archives and list what reading them back gives."""
    pages = read_table(spark, source_dir, "pages")
    kind = pages.schema["page_id"].dataType
    archives = write_archives(records_of(pages), new_run_dir(spark, "warc"))
    return read_archives(archives, payloads=False).where("problem is null").select(
        F.nullif("record_id", F.lit("")).cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), F.col("target_uri"))
