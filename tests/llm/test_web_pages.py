"""URL verdicts and WARC archives on small pages."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import re

from strata.llm import host_trust, warc

PAGES = "page_id long, url string, html string"


def test_rules_and_trust_decide_urls(spark):
    pages = spark.createDataFrame([
        (1, "http://Bad.test/x?q", '<a href="http://victim.test/">'), (2, "https://good.test/ok/1", '<a href="//friend.test/a">'),
        (3, "http://friend.test", None), (4, "http://lure.test/", "<a href='http://bad.test/'>"), (5, None, None), (6, "no host", ""),
        (7, "ftp://sub.bad.test/fine/page#x", ""), (8, "http://victim.test/", ""),
    ], PAGES)
    rules = (("block", "bad.test/"), ("allow", "bad.test/fine/"), ("allow", "good.test/ok/"))
    found = {r["key"]: tuple(r)[1:5] for r in host_trust.judge_urls(pages, rules).collect()}
    assert found == {
        1: ("bad.test", "/x", "bad.test/", "block"), 2: ("good.test", "/ok/1", "good.test/ok/", "allow"), 3: ("friend.test", "", None, "allow"),
        4: ("lure.test", "/", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("sub.bad.test", "/fine/page", "bad.test/fine/", "allow"), 8: ("victim.test", "/", None, "allow"),
    }
    assert host_trust.judge_urls(pages.limit(0), rules).count() == 0


def test_pages_survive_archives(spark, scratch):
    body = "<p>ü</p>" * 30
    pages = spark.createDataFrame([(3, "http://a.test/", body), (1, "http://b.test/\n", body), (2, None, None), (4, "u", "short"), (5, "u", "short"), (6, "big", "x" * 3_000_000)], PAGES)
    archives = warc.write_archives(warc.records_of(pages), f"file://{scratch}/warc", archive_bytes=400)
    rows = {r["record_id"]: r for r in warc.read_archives(archives).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        "1": ("response", None), "3": ("revisit", "1"), "2": ("response", None), "4": ("response", None), "5": ("response", None), "6": ("response", None)}
    assert bytes(rows["1"]["payload"]) == body.encode() and rows["3"]["payload_bytes"] == len(body.encode())
    assert rows["3"]["payload_digest"] == hashlib.sha256(body.encode()).hexdigest()
    assert warc.read_archives(warc.write_archives(warc.records_of(pages.limit(0)), f"file://{scratch}/none")).count() == 0


def records(n: int) -> list[bytes]:
    bodies = [f"<p>page {i}</p>".encode() * 20 for i in range(n)]
    return [warc.record(str(i), "u", b, hashlib.sha256(b).hexdigest(), len(b), None, "2020-01-01T00:00:00Z") for i, b in enumerate(bodies)]


def read(data: bytes) -> list[tuple]:
    return [(p.offset, p.size, p.problem is None, p.headers.get("warc-record-id")) for p in warc.salvage(io.BytesIO(data), len(data))]


def test_reader_goes_on_after_damage():
    # The archives are damaged on purpose.
    for parts in (records(5), [warc.member(r) for r in records(5)]):
        whole, place = b"".join(parts), [sum(map(len, parts[:i])) for i in range(6)]
        good = [(place[i], len(parts[i]), True, f"<urn:page:{i}>") for i in range(5)]
        assert read(whole) == good
        hurt = bytearray(whole)
        middle = place[3] - 30
        hurt[middle : middle + 4] = b"\0\1\2\3"
        assert read(bytes(hurt)) == [*good[:2], (place[2], len(parts[2]), False, None), *good[3:]]
        assert read(whole[: place[4] + 30]) == [*good[:4], (place[4], 30, False, None)]
        assert read(b"junk" + whole) == [(0, 4, False, None), *((a + 4, b, c, d) for a, b, c, d in good)]
    assert read(b"") == []


def test_reader_finds_records_after_a_long_damaged_one():
    # The archive is damaged on purpose; its first page hardly compresses.
    body = random.Random(1).randbytes(3 * warc.CHUNK)
    first = warc.member(warc.record("big", "u", body, hashlib.sha256(body).hexdigest(), len(body), None, "2020-01-01T00:00:00Z"))
    rest = [warc.member(r) for r in records(3)]
    found = read(b"\0" * 8 + first[8:] + b"".join(rest))
    assert found[0] == (0, len(first), False, None) and [x[3] for x in found[1:]] == [f"<urn:page:{i}>" for i in range(3)]


def test_digests_of_other_writers_are_checked():
    # The second record's payload is damaged on purpose.
    body = b"<p>page</p>" * 20
    http = b"HTTP/1.1 200 OK\r\n\r\n" + body
    digest = b"sha1:" + base64.b32encode(hashlib.sha1(body).digest())
    whole = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (digest, len(http), http)
    assert [x[2] for x in read(whole + whole.replace(b"page", b"pagf", 1) + whole)] == [True, False, True]
    assert warc.checkable(warc.parsed(whole)[0]) and not warc.checkable(warc.parsed(whole.replace(b"sha1:", b"other:"))[0])


def test_damaged_lengths_do_not_stop_the_reader(spark, scratch):
    # The lengths are damaged on purpose: they claim more than any memory holds, or are no numbers.
    for length in (b"9" * 15, b"9" * 5000, "²".encode(), b""):
        parts = records(3)
        parts[1] = re.sub(rb"(?m)^(Content-Length: )\d+", lambda m: m[1] + length, parts[1], count=1)
        for kind, held in (("plain", parts), ("packed", [warc.member(r) for r in parts])):
            path = f"{scratch}/{kind}-{len(length)}.warc"
            with open(path, "wb") as out:
                out.write(b"".join(held))
            found = warc.read_archives(spark.createDataFrame([(f"file://{path}",)], "path string")).orderBy("offset").collect()
            assert [(r["record_id"], r["problem"] is None) for r in found] == [("0", True), (None, False), ("2", True)]
            assert found[1]["bytes"] == len(held[1])
