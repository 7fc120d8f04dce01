"""Web archives: pages return as written, copies are stored once, broken records are named."""

import base64
import gzip
import hashlib

import pytest

from feewatch.llm import warc

PAGES = [(5, "http://a.example/ x\r\n", "same", "note"), (2, None, "same", "note"),
         (9, "http://b.example", None, "note"), (7, "http://c.example", "", "note"),
         (1, "http://d.example", "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40, "note"),
         (3, "http://ü.example", "äöü€\n" * 4000, "note"), (3, "x", "äöü€\n" * 4000, "note"),
         (None, "http://e.example", "same", "note"), (None, None, "alone", "note")]
SCHEMA = "page_id long, url string, html string, payload string"


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, SCHEMA)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("segment_bytes", [200, 1 << 20])
def test_pages_return_as_written(spark, pages, tmp_path, segment_bytes):
    warc.write_warc(pages, f"{tmp_path}/w", segment_bytes=segment_bytes, file_records=3)
    records = warc.read_warc(spark, f"{tmp_path}/w")
    got = sorted((r.record_id.split(":")[2], r.record_type, bytes(r.payload or b""), r.problem)
                 for r in records.collect())
    first = {"same": 2, "": 7}
    want = []
    for page, _, html, _ in PAGES:
        full = first.get(html or "", page) == page
        want.append((str(page) if page else "", "response" if full else "revisit",
                     (html or "").encode() if full else b"", None))
    assert got == sorted(want)
    resolved = warc.resolve_revisits(records).collect()
    assert (sorted((r.payload_bytes, r.payload_digest) for r in resolved)
            == sorted((len((html or "").encode()), digest(html)) for _, _, html, _ in PAGES))


def test_small_payloads_are_not_shared(spark, pages, tmp_path):
    warc.write_warc(pages, f"{tmp_path}/w", revisit_bytes=5)
    assert warc.read_warc(spark, f"{tmp_path}/w").where("record_type = 'revisit'").count() == 0


def test_empty_table(spark, pages, tmp_path):
    warc.write_warc(pages.limit(0), f"{tmp_path}/w")
    assert warc.resolve_revisits(warc.read_warc(spark, f"{tmp_path}/w")).count() == 0


def test_broken_records_are_named(spark, tmp_path):
    """Archives written here by hand: a lost part, a wrong total, a broken chunk, another digest."""
    http = "application/http"
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"

    def record(kind, name, block, **fields):
        return warc._record(kind, block, WARC_Record_ID=name, Content_Type=http, **fields) + b"\r\n"

    def cut(name, numbers, total):
        return b"".join(record(
            "response" if n == 1 else "continuation", name if n == 1 else f"{name}-{n}", b"ab",
            WARC_Segment_Number=n, WARC_Segment_Origin_ID=None if n == 1 else name,
            WARC_Segment_Total_Length=total if n == numbers[-1] else None) for n in numbers)

    plain = record("response", "plain", b"HTTP/1.1 200 OK\r\n\r\nbody")
    files = [plain + cut("lost", [1, 3], 6) + cut("long", [1, 2], 5) + cut("headless", [2, 3], 6),
             record("response", "chunk", head + b"5\r\nabc\r\n0\r\n\r\n"),
             record("response", "digest", head + b"3;x=1\r\nabc\r\n0\r\n\r\n", WARC_Payload_Digest="sha1:X")]
    (tmp_path / "one.warc").write_bytes(files[0])
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(files[1]) + gzip.compress(files[2]))
    got = {r.record_id: (r.problem, r.payload) for r in warc.read_warc(spark, str(tmp_path)).collect()}
    assert got == {"plain": (None, b"body"), "lost": ("missing segment", None),
                   "long": ("other length", None), "headless": ("missing segment", None),
                   "chunk": ("broken framing", None), "digest": ("other digest", b"abc")}
