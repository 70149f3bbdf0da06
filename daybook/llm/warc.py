"""WARC archives compressed with Zstandard: one frame for each record, and a shared dictionary in front.

An archive begins with a skippable frame that holds the dictionary; each record
follows as a frame of its own, so a reader can start at any record. Pages whose
payload equals that of another page are written as revisit records without it.

Spark's text writer stores the archives, so they can go to any file system that
Spark writes to, and a repeated task leaves no half-written file. The writer
ends each file with a separator, which here is an empty skippable frame.

Defined results: a null payload is empty, a null page id is written as an empty
one and read as null. Repeated rows are written each; the copies of the
response's row are responses too. An empty table gives no archive, and reading
it no rows. A record that fails a check is returned with the reason in ``error``.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import scratch_path, ship_library, staged

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode()
ARCHIVE_BYTES = 8 << 20
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20
STEP = 1 << 14
RECORDS = "page_id long, record_type string, uri string, payload_bytes long, payload_digest string, refers_to long, error string"


def base32_sha1(payload: bytes) -> str:
    """The digest form that WARC headers use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``original``, which keeps the HTTP header only."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if original is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    lines += [f"WARC-Target-URI: {quote(url or '', safe='%/:?#[]@!$&()*+,;=~')}", f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}"]
    if original is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(original)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def archives(records: Iterator[bytes]) -> Iterator[bytes]:
    """Archives of about ARCHIVE_BYTES; the first records of a task train its dictionary."""
    sample, size = [], 0
    for r in records:
        sample.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=200, d=8)
        head = struct.pack("<II", DICTIONARY_FRAME, len(trained.as_bytes())) + trained.as_bytes()
    except zstandard.ZstdError:  # too few records to learn from
        trained, head = None, b""
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    parts, size = [head], len(head)
    for source in (sample, records):
        for r in source:
            parts.append(packer.compress(r))
            size += len(parts[-1])
            if size >= ARCHIVE_BYTES:
                yield b"".join(parts)
                parts, size = [head], len(head)
    if len(parts) > 1:
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write a record for every page (page_id, url, html) to the new folder ``path``.

    Of equal payloads of at least ``min_bytes`` the page with the largest id keeps the payload.
    """
    ship_library(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    repeated = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    repeated = staged(repeated.where("n > 1").select(F.col("digest").alias("shared"), "original"), "repeated-pages")
    original = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for x in archives(record(i.as_py(), u.as_py(), h.as_py(), o.as_py(), date) for i, u, h, o in rows):
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary())], ["archive"])

    joined = rows.join(repeated, F.col("digest") == F.col("shared"), "left")
    packed = joined.select("page_id", "url", F.col("html").cast("binary").alias("html"), original).mapInArrow(write, "archive binary")
    packed.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path)


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each frame, decoded one at a time with the dictionary from the leading frame."""
    view, at, unpacker = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if at + 8 <= len(view) else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at == 0 and magic == DICTIONARY_FRAME:
                dictionary = bytes(view[8 : 8 + size])
                if dictionary[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary itself may be compressed
                    dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise zstandard.ZstdError("the last frame is cut off")
            parts.append(frame.decompress(view[at : at + STEP]))
            at += min(STEP, len(view) - at)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parsed(data: bytes) -> tuple:
    """A record's values in the order of RECORDS, checked."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    page = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")).lstrip("-").isdigit() else None
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    length = http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0].strip()
    error = None
    if not found or not version.startswith("WARC/1."):
        error = "no WARC header"
    elif fields.get("content-length") != str(len(rest) - 4) or rest[-4:] != b"\r\n\r\n":
        error = "the block has another length than its header says"
    elif not length.isdigit() or kind == "response" and int(length) != len(payload):
        error = "the payload has another length than its header says"
    elif kind == "response" and base32_sha1(payload) != digest:
        error = "the payload has another digest than its header says"
    size = int(length) if length.isdigit() else None
    return page("warc-record-id"), kind, fields.get("warc-target-uri"), size, digest, page("warc-refers-to"), error


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder: the columns of RECORDS."""
    ship_library(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                try:
                    rows.extend(map(parsed, frames(archive.as_py())))
                except zstandard.ZstdError as e:
                    rows.append((None, None, None, None, None, None, f"unreadable frame: {e}"))
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())
                columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RECORDS.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORDS)


def archived(pages: DataFrame) -> DataFrame:
    """Write the pages to archives under the checkpoint folder and read them back."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
