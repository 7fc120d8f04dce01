"""Web archives (WARC 1.1): writing pages with repeated payloads as revisits, and reading records back.

A record longer than a segment is cut: its first part keeps the record's type, the others are
``continuation`` records that name it as their origin.  So no single record, and no archive file,
outgrows a task's memory.  Reading groups the parts by their origin, orders them by segment number,
checks the total length and undoes the chunked framing of the HTTP body.  Records that are not cut,
nearly all of them, are read without a shuffle.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
from collections import Counter
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewatch.sources.tables import stored

SEGMENT_BYTES = 64 << 10
FILE_RECORDS = 2000
CHUNK_BYTES = 16 << 10
BATCH_BYTES = 8 << 20
HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked\r\n\r\n")
PRINTABLE = "".join(map(chr, range(33, 127)))
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload binary, problem string")
SEGMENT = "origin string, number int, total long, head map<string, string>, block binary"


def _record(kind: str, block: bytes, **fields) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in fields.items()
              if value is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n"


def _chunked(body: bytes) -> bytes:
    parts = [body[at:at + CHUNK_BYTES] for at in range(0, len(body), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def _records(row, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The archive records of one page."""
    def name(page) -> str:
        return f"<urn:page:{quote(page or '', safe='')}:{row.sha1}>"

    revisit = row.payload is None
    block = HTTP_HEAD if revisit else HTTP_HEAD + _chunked(row.payload)
    fields = {"WARC_Date": date, "WARC_Target_URI": row.uri and quote(row.uri, safe=PRINTABLE),
              "WARC_Payload_Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.sha1)).decode(),
              "WARC_Refers_To": name(row.first) if revisit else None,
              "Content_Type": "application/http;msgtype=response"}
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    yield _record("revisit" if revisit else "response", parts[0], WARC_Record_ID=name(row.id),
                  WARC_Segment_Number=1 if len(parts) > 1 else None, **fields)
    for number, part in enumerate(parts[1:], 2):
        yield _record("continuation", part, WARC_Record_ID=f"{name(row.id)[:-1]}:{number}>",
                      WARC_Date=date, WARC_Segment_Origin_ID=name(row.id), WARC_Segment_Number=number,
                      WARC_Segment_Total_Length=len(block) if number == len(parts) else None)


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", uri: str = "url",
               payload: str = "html", revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES,
               file_records: int = FILE_RECORDS) -> None:
    """Write one record per page to gzipped archives under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the least id is
    stored in full; the others become ``revisit`` records that name it.  A null payload is empty.
    Rows repeated with the least id are all stored in full; a null id counts as the greatest.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("id"), F.col(uri).cast("string").alias("uri"),
                        body.alias("payload"), F.sha1(body).alias("sha1"))
    # Stored first, so that Spark knows the size: only a large list of copies shuffles the pages.
    firsts = stored(rows.where(F.length("payload") >= revisit_bytes).groupBy("sha1")
                    .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("pages"))
                    .where("pages > 1").drop("pages"), "first_payloads")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = rows.join(firsts, "sha1", "left").select(
        F.col("id").cast("string").alias("id"), "uri", "sha1",
        F.when(revisit, F.col("first").cast("string")).alias("first"),
        F.when(~revisit, F.col("payload")).alias("payload"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size = [], 0
        for batch in batches:
            for row in batch.itertuples():
                for record in _records(row, date, segment_bytes):
                    out.append(record)
                    size += len(record)
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame({"value": out})
                        out, size = [], 0
        yield pd.DataFrame({"value": out})

    # Text files hold the bytes as they are; the line end completes the blank lines after a record.
    (rows.mapInPandas(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", file_records).text(path))


def parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive file."""
    file = io.BytesIO(content)
    file = io.BufferedReader(gzip.GzipFile(fileobj=file)) if content[:2] == b"\x1f\x8b" else file
    while line := file.readline():
        if not line.strip():
            continue
        head = {"version": line.decode().strip()}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        yield head, file.read(int(head["content-length"]))


def unchunked(body: bytes) -> bytes:
    """The content of a body in chunked transfer framing; fails where the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n" and size:
            raise ValueError("a chunk does not end where its size says")
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:at])
        at += 2


def _decoded(head: dict[str, str], block: bytes | None, problem: str | None = None) -> tuple:
    """A row of ``RECORD`` from a whole record, with the first problem met."""
    payload, kind = None, head.get("warc-type")
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if problem is None and kind != "revisit":
        payload = block
        try:
            if head.get("content-type", "").startswith("application/http"):
                http, _, payload = block.partition(b"\r\n\r\n")
                if b"transfer-encoding: chunked" in http.lower():
                    payload = unchunked(payload)
        except ValueError:
            payload, problem = None, "broken framing"
    if payload is not None:
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        problem = "other digest" if digest not in (None, found) else None
        digest = found
    return (head.get("warc-record-id"), kind, head.get("warc-target-uri"),
            head.get("warc-refers-to"), digest, payload, problem)


def _frames(rows: Iterator[tuple], schema: str, size_at: int) -> Iterator[pd.DataFrame]:
    """Rows as frames of a few megabytes, by the size of one column."""
    columns = [c.split()[0] for c in schema.replace("map<string, string>", "map").split(", ")]
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += 200 + len(row[size_at] or b"")
        if size >= BATCH_BYTES:
            yield pd.DataFrame(out, columns=columns)
            out, size = [], 0
    yield pd.DataFrame(out, columns=columns)


def _whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records that are not cut."""
    return _frames((_decoded(head, block) for batch in batches for content in batch["content"]
                    for head, block in parse(content) if "warc-segment-number" not in head), RECORD, 5)


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The parts of records that are cut."""
    def rows():
        for batch in batches:
            for content in batch["content"]:
                for head, block in parse(content):
                    number = head.get("warc-segment-number")
                    if number:
                        total = head.get("warc-segment-total-length")
                        yield (head.get("warc-segment-origin-id", head.get("warc-record-id")),
                               int(number), int(total) if total else None,
                               head if number == "1" else None, block)
    return _frames(rows(), SEGMENT, 4)


def _reassembled(parts) -> Iterator[tuple]:
    """The record of one origin; parts stored several times give as many records."""
    found = {part["number"]: part for part in parts}
    blocks = [bytes(found[number]["block"]) for number in sorted(found)]
    total = next((part["total"] for part in found.values() if part["total"] is not None), None)
    problem = None
    if sorted(found) != list(range(1, len(found) + 1)) or total is None:
        problem = "missing segment"
    elif total != sum(map(len, blocks)):
        problem = "other length"
    head = dict(found[1]["head"]) if 1 in found else {"warc-record-id": parts[0]["origin"]}
    for _ in range(min(Counter(part["number"] for part in parts).values())):
        yield _decoded(head, b"".join(blocks), problem)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, gzipped or not, in the columns of ``RECORD``.

    ``payload`` is the decoded body; revisits have none.  A record that cannot be restored keeps its
    row, with a null payload and the ``problem``; so does one whose digest differs, with payload.
    A file is read by one task and should fit in its memory.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames((row for batch in batches for parts in batch["parts"]
                        for row in _reassembled(parts)), RECORD, 5)

    parts = files.mapInPandas(_segments, SEGMENT)
    grouped = parts.groupBy("origin").agg(F.collect_list(F.struct(*parts.columns)).alias("parts"))
    return files.mapInPandas(_whole, RECORD).unionByName(
        grouped.select("parts").mapInPandas(joined, RECORD))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``payload_bytes``: a revisit has the length of the payload it refers to."""
    own = F.length("payload").cast("long")
    thin = stored(records.withColumn("payload_bytes", own).drop("payload"), "archived")
    full = (thin.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to"))
            .agg(F.max("payload_bytes").alias("_full_bytes")))
    return thin.join(full, "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "_full_bytes")).drop("_full_bytes")
