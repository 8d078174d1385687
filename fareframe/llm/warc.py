"""Web archives whose records can be read one by one.

A crawler that compresses a whole archive as one gzip stream leaves it readable
only from its start. The normaliser inflates each such stream once and writes
every record as a gzip member of its own; a sidecar index then holds where each
member begins and ends, so one record is read without the others.

Archives are written by Spark's text writer, with the bytes between two records
as its line separator. So they can lie in any storage that Spark reaches, and a
task that is repeated after a lost executor leaves no half-written archive.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.llm.stored import new_path, store

RECORD_END = b"\r\n\r\n"
#: Smallest payload for which a repeat is recorded as a revisit.
MIN_REVISIT_BYTES = 1000
#: What a revisit record says of itself: its payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = (
    "archive string, record_offset long, record_bytes long, page_id long, uri string, "
    "record_type string, refers_to long, payload_bytes long, payload_digest string"
)


def page_record(page_id: Column, uri: Column, payload: Column, refers_to: Column, date: str = "2026-01-01T00:00:00Z") -> Column:
    """The page's WARC record, without the two line ends that close it.

    Where ``refers_to`` is null, that is a response with the whole payload (none for null). Else
    it is a revisit of that page: only the HTTP head, which still states the payload's length, and
    the digest. White space and control characters in the URI are percent-encoded.
    """
    body = F.coalesce(payload, F.lit(""))
    revisit = refers_to.isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    target = F.coalesce(uri, F.lit(""))
    for code in (*range(33), 127):
        target = F.replace(target, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    source = F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(page_id.cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        target,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.sha1(body),
        F.coalesce(source, F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length(body))).cast("string"),
        F.lit("\r\n\r\n"),
        http,
        F.when(revisit, "").otherwise(body),
    )


def find_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id, url, html`` and ``refers_to``: the largest page with the same payload, null for that page itself.

    Payloads under ``min_bytes`` refer to nothing. If the largest page occurs several times, none of
    its rows refers to another. Only digests are shuffled to find the repeats. They are stored, so
    Spark knows their size and broadcasts them only where they are few.
    """
    digest = F.when(F.octet_length("html") >= min_bytes, F.sha1("html"))
    repeats = store(
        pages.select("page_id", digest.alias("digest"))
        .where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "response"),
        "repeated-payloads",
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    return pages.select("page_id", "url", "html", digest.alias("digest")).join(repeats, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``page_id, url, html, refers_to``, each archive as one gzip stream."""
    record = page_record(F.col("page_id"), F.col("url"), F.col("html"), F.col("refers_to"))
    pages.select(record.alias("value")).write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(path)


def _inflate(data: memoryview, step: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file piece by piece, whatever its number of members."""
    at = 0
    while at < len(data):
        stream = zlib.decompressobj(31)
        while at < len(data) and not stream.eof:
            piece = stream.decompress(data[at : at + step])
            at += min(step, len(data) - at) - len(stream.unused_data)
            if piece:
                yield piece
        if not stream.eof:
            raise ValueError("the archive ends within a gzip member")
        while at < len(data) and data[at] == 0:  # padding
            at += 1


def split_records(data: memoryview) -> Iterator[bytes]:
    """The records of an archive, each with its closing line ends; only one is held at a time."""
    held = bytearray()
    need = 0
    for piece in _inflate(data):
        held += piece
        while len(held) >= max(need, 1):
            if not need:
                head = held.find(RECORD_END)
                if head < 0:
                    break
                length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", held[:head])
                if not length:
                    raise ValueError("a record has no Content-Length")
                need = head + 4 + int(length[1]) + 4
                continue
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends within a record")


def as_member(record: bytes) -> bytes:
    """The record as one gzip member that ends in a zero byte.

    A member ends with its length, whose last byte is zero below 16 MB. A longer
    record is followed by an empty member, which readers skip.
    """
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = pack.compress(record) + pack.flush()
    if member[-1]:
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        member += pack.compress(b"") + pack.flush()
    return member


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            held, size = [], 0
            for record in split_records(memoryview(content.as_buffer())):
                held.append(as_member(record)[:-1])
                size += len(held[-1])
                if size > 1 << 23:
                    yield pa.record_batch([pa.array(held, pa.binary())], ["member"])
                    held, size = [], 0
            if held:
                yield pa.record_batch([pa.array(held, pa.binary())], ["member"])


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives under ``source`` with one gzip member for each record."""
    members = spark.read.format("binaryFile").load(source).select("content").mapInArrow(_members, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(target)


def read_member(data: memoryview, offset: int) -> tuple[bytes, int]:
    """The record whose member begins at ``offset``, and where the member ends."""
    stream, out, at = zlib.decompressobj(31), [], offset
    while not stream.eof:
        if at >= len(data):
            raise ValueError("the archive ends within a gzip member")
        piece = data[at : at + (1 << 16)]
        out.append(stream.decompress(piece))
        at += len(piece) - len(stream.unused_data)
    return b"".join(out), at


def describe_record(record: bytes) -> tuple[int | None, str, str, int | None, int, str]:
    """Page id, URI, type, the page referred to, and the payload's length and SHA-1.

    A revisit holds no payload; its heads tell length and digest.
    """
    head, _, block = record.partition(RECORD_END)
    http, _, payload = block.partition(RECORD_END)

    def field(pattern: bytes, text: bytes = head) -> str | None:
        found = re.search(rb"(?i)(?:^|\r\n)" + pattern, text)
        return found[1].decode() if found else None

    page, source = field(rb"WARC-Record-ID: <urn:page:(-?\d+)>"), field(rb"WARC-Refers-To: <urn:page:(-?\d+)>")
    kind = field(rb"WARC-Type: (\w+)") or ""
    if kind == "revisit":
        size, digest = int(field(rb"Content-Length: (\d+)", http) or 0), field(rb"WARC-Payload-Digest: sha1:(\w+)") or ""
    else:
        size, digest = len(payload) - 4, hashlib.sha1(memoryview(payload)[:-4]).hexdigest()
    return int(page) if page else None, field(rb"WARC-Target-URI: ([^\r\n]*)") or "", kind, int(source) if source else None, size, digest


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive", "record_offset", "record_bytes", "page_id", "uri", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data, at, rows = memoryview(content.as_buffer()), 0, []
            while at < len(data):
                record, end = read_member(data, at)
                if record:
                    rows.append((path, at, end - at, *describe_record(record)))
                at = end
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read normalised archives back and write their sidecar index: one row for each record."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return store(files.mapInArrow(_index, INDEX_SCHEMA), "warc-index")


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``page_id, url, html``, make every record readable by itself, and return the index.

    One row for each page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``, then
    ``archive, record_offset, record_bytes, uri``. Null html is an empty payload; an empty table
    gives an empty index; repeated rows give repeated records; other columns are ignored. Of equal
    payloads, only the response's is stored; all columns are read back from the archives.
    """
    streams, members = new_path(spark, "warc-streams"), new_path(spark, "warc-members")
    write_archives(find_revisits(pages), streams)
    normalise_archives(spark, streams, members)
    return index_archives(spark, members).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "record_offset", "record_bytes", "uri"
    )


def archive_all_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page under ``root``."""
    return archive_pages(spark, spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))
