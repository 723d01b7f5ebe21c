"""Web archives (WARC 1.1): writing pages as records, reading the records back.

An archive is a file of gzip members: one for each record, so that it can be read alone from
its offset, and one for the line breaks that end it, which Spark writes as line separator.
Readers see the records one after the other.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewaflow.llm.tables import stored

_LINE = b"\r\n"
_READ = 1 << 13
_END = gzip.compress(2 * _LINE, mtime=0)
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = (
    "url string, captured_at timestamp_ntz, page_id long, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, archive string, offset long, length long"
)


def _identity(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _record(page_id: int, url: str | None, page: bytes, original: int | None, captured: dt.datetime) -> bytes:
    """One record as a gzip member. Pages with an ``original`` revisit it and leave their content out."""
    digest = base64.b32encode(hashlib.sha1(page).digest()).decode()
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page)}\r\n\r\n".encode()
    block = reply + page if original is None else reply
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _identity(page_id),
        "WARC-Date": captured.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if original is None else _identity(original),
        "WARC-Profile": None if original is None else _IDENTICAL,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [b"WARC/1.1", *(f"{name}: {value}".encode() for name, value in head.items() if value is not None)]
    return gzip.compress(_LINE.join(lines) + 2 * _LINE + block, 6, mtime=0)


def _revisits(sums: DataFrame, least: int) -> DataFrame:
    """``page_id``, ``digest`` and ``original`` of the pages whose content a page of larger id has too.

    A content that a third of all pages share is spread over 16 keys.
    """
    same = sums.where(F.col("bytes") >= least).groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("_least"))
    shared = same.where("original != _least").select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("_salt"))
    salted = sums.withColumn("_salt", F.pmod(F.hash("page_id"), F.lit(16)))
    return salted.join(shared, ["digest", "_salt"]).where("page_id != original").select("page_id", "digest", "original").distinct()


def write_archives(
    pages: DataFrame, path: str, least: int = 1000, archive_bytes: int = 64 << 20, captured: dt.datetime | None = None
) -> None:
    """Write a record for every page to archives in the new folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal html of at least ``least``
    bytes, the one of largest id holds the content and the others revisit it. Archives hold
    about ``archive_bytes`` of html each. Null html counts as empty, pages without a url get no
    address, and repeated rows are written each time; rows with a null ``page_id`` are left
    out; other columns are ignored. Spark names the files; they are gzipped WARC.
    """
    captured = captured or dt.datetime.now(dt.UTC)
    page = F.coalesce("html", F.lit("")).cast("binary")
    whole = pages.where("page_id is not null").select("page_id", "url", page.alias("page"), F.sha1(page).alias("digest"))
    sums = stored(whole.select("page_id", "digest", F.octet_length("page").alias("bytes")), "page-sums")
    files = 1 + (sums.agg(F.sum("bytes")).first()[0] or 0) // archive_bytes
    keys = ["page_id", "digest"]  # both sides are dealt alike, so that the html moves once
    dealt, revisits = whole.repartition(files, *keys), stored(_revisits(sums, least), "revisits")
    # Spark would deal the html out again on finding at run time that there is nothing to join.
    if revisits.isEmpty():
        joined = dealt.withColumn("original", F.lit(None).cast("long"))
    else:
        joined = dealt.join(revisits.repartition(files, *keys), keys, "left")

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            columns = (batch.column(c) for c in ("page_id", "url", "page", "original"))
            records = (_record(*(x.as_py() for x in row), captured) for row in zip(*columns, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])

    records = joined.select("page_id", "url", "page", "original").mapInArrow(rows, "value binary")
    as_bytes = {"lineSep": _END.decode("latin-1"), "encoding": "ISO-8859-1"}
    records.select(F.col("value").cast("string")).write.options(**as_bytes).text(path)


def _number(identity: str | None) -> int | None:
    return int(identity.removeprefix("<urn:page:").rstrip(">")) if identity else None


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def _captures(archive: str, data: bytes) -> Iterator[tuple]:
    """What each record of an archive says of its page, with the record's place in the file."""
    offset = 0
    while offset < len(data):
        member, parts, end = zlib.decompressobj(31), [], offset
        while not member.eof:  # in short pieces, as what follows a member is copied
            parts.append(member.decompress(data[end : end + _READ]))
            end += _READ
        record = b"".join(parts)
        end = min(end, len(data)) - len(member.unused_data)
        if record.strip():
            head, _, block = record.partition(2 * _LINE)
            said = _fields(head)
            reply, _, page = block[: int(said["content-length"])].partition(2 * _LINE)
            told = base64.b32decode(said["warc-payload-digest"].removeprefix("sha1:")).hex()
            if said["warc-type"] == "response" and hashlib.sha1(page).hexdigest() != told:
                raise ValueError(f"{archive} at {offset}: the content does not have its digest")
            yield (
                said.get("warc-target-uri"), dt.datetime.strptime(said["warc-date"], "%Y-%m-%dT%H:%M:%SZ"), _number(said["warc-record-id"]),
                said["warc-type"], _number(said.get("warc-refers-to")), int(_fields(reply)["content-length"]), told,
                archive, offset, end - offset,
            )
        offset = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for every record of the archives in ``path``, which ``write_archives`` wrote.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) are those of the whole html, also
    for revisits; ``refers_to`` is the page that a revisit leaves its content to. ``archive``,
    ``offset`` and ``length`` say where the record lies. The content of each page is checked
    against its digest. An archive is read in one piece and may have up to 2 GB.
    """

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for archive, data in zip(batch.column("path"), batch.column("content"), strict=True):
                yield _batch(_captures(archive.as_py(), data.as_py()))

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, CAPTURE)


_KINDS = {"string": pa.string(), "long": pa.int64(), "timestamp_ntz": pa.timestamp("us")}
_NAMES, _TYPES = zip(*((name, _KINDS[kind]) for name, kind in map(str.split, CAPTURE.split(", "))), strict=True)


def _batch(captures: Iterator[tuple]) -> pa.RecordBatch:
    columns = list(zip(*captures, strict=True)) or [()] * len(_NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], names=list(_NAMES))
