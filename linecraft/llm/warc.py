"""Web archives in seekable Zstandard bundles.

Pages become WARC records; of pages with equal payloads, all but one are
``revisit`` records without the payload.  A bundle holds groups of records,
each group a Zstandard frame of its own, then a frame that lists each record's
frame and its offset in the decompressed frame, and a seek table with the
frames' sizes as footer.  Any Zstandard tool reads a bundle from start to end;
with the footer and the list, one record costs one frame.

Bundles are written and read by Spark, so they can lie in any store that Spark
reaches.  They are bounded in size and each task writes its own.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.session import ship_package

#: Numbers of the seekable format: a skippable frame and the footer's mark.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:x-page:"


class Record(NamedTuple):
    """A record as an archive holds it.  A revisit has no payload, but the
    length and digest of the payload it stands for."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A page as a WARC record: a response, or with ``refers_to`` a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # A header field is one line, so control characters and spaces are escaped.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f-\x9f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{URN}{refers_to}>",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(stream: io.BytesIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().decode().rstrip("\r\n"):
        name, _, value = line.partition(": ")
        fields[name.lower()] = value
    return fields


def _page(urn: str | None) -> int | None:
    number = (urn or "")[len(URN) + 1:-1]
    return int(number) if number else None


def read_record(stream: io.BytesIO) -> Record | None:
    """The record at the stream's position, or None at its end.  A response
    whose payload does not match its digest is an error."""
    if not stream.readline():
        return None
    warc = _fields(stream)
    block = io.BytesIO(stream.read(int(warc["content-length"])))
    stream.read(4)
    block.readline()
    length = int(_fields(block)["content-length"])
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    payload = block.read() if warc["warc-type"] == "response" else None
    if payload is not None and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {warc['warc-record-id']}")
    return Record(_page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
                  _page(warc.get("warc-refers-to")), length, digest, payload)


class Bundle:
    """A bundle in the making."""

    def __init__(self, frame_bytes: int, level: int):
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frame_bytes = frame_bytes
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[tuple[int | None, int, int]] = []
        self.open = bytearray()
        self.written = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append((page_id, len(self.frames), len(self.open)))
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self._close(bytes(self.open))
            self.open.clear()

    def _close(self, content: bytes) -> None:
        frame = self.compressor.compress(content)
        self.frames.append(frame)
        self.sizes.append((len(frame), len(content)))
        self.written += len(frame)

    def finish(self) -> bytes:
        if self.open:
            self._close(bytes(self.open))
        # The list of records is a skippable frame, so plain decompression gives WARC records only.
        listed = self.compressor.compress(json.dumps(self.index).encode())
        listed = struct.pack("<II", SKIPPABLE, len(listed)) + listed
        sizes = [*self.sizes, (len(listed), 0)]
        table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
        return b"".join(self.frames) + listed + struct.pack("<II", SKIPPABLE, len(table)) + table


def frame_table(bundle: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the footer alone."""
    count, _, mark = struct.unpack("<IBI", bundle[-9:])
    if mark != SEEKABLE:
        raise ValueError("no seek table")
    at, frames = 0, []
    for size, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count:-9]):
        frames.append((at, size))
        at += size
    return frames


def record_index(bundle: bytes) -> list[tuple[int | None, int, int]]:
    """Page id, frame and offset in the decompressed frame of each record."""
    start, size = frame_table(bundle)[-1]
    return [tuple(x) for x in json.loads(zstandard.ZstdDecompressor().decompress(bundle[start + 8:start + size]))]


def fetch(bundle: bytes, frame: int, offset: int) -> Record:
    """One record, by decompressing its frame only."""
    start, size = frame_table(bundle)[frame]
    stream = io.BytesIO(zstandard.ZstdDecompressor().decompress(bundle[start:start + size]))
    stream.seek(offset)
    return read_record(stream)


def records(bundle: bytes) -> Iterator[Record]:
    """All records of a bundle, one frame in memory at a time."""
    for start, size in frame_table(bundle)[:-1]:
        stream = io.BytesIO(zstandard.ZstdDecompressor().decompress(bundle[start:start + size]))
        while record := read_record(stream):
            yield record


def write_archives(pages: DataFrame, path: str, least_revisit: int = 1000, bundle_bytes: int = 16 << 20,
                   frame_bytes: int = 1 << 20, level: int = 3, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles to the new
    folder ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest ``page_id`` is a response and the others revisit it.  A
    null html is an empty payload.  Repeated rows give repeated records, and an
    empty table an empty folder.  ``date`` is the capture time that all records
    name.
    """
    ship_package(pages.sparkSession)
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", F.when(F.octet_length("html") >= least_revisit, F.sha1("html")))
    # One row per payload that occurs again, from counts combined before the shuffle.
    repeated = (page.filter("digest is not null").groupBy(F.col("digest").alias("same"))
                .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    # Rows without a digest get keys of their own, so that they spread over the tasks.
    key = F.coalesce("digest", F.concat(F.lit("-"), F.col("page_id").cast("string")))
    linked = (page.withColumn("digest", key).join(repeated, F.col("digest") == F.col("same"), "left")
              .select("page_id", "url", "html", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to")))

    def bundles(batches):
        bundle = Bundle(frame_bytes, level)
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                record = record_bytes(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
                bundle.add(page_id.as_py(), record)
                if bundle.written >= bundle_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([bundle.finish()], pa.binary())], ["bundle"])
                    bundle = Bundle(frame_bytes, level)
        if bundle.index:
            yield pa.RecordBatch.from_arrays([pa.array([bundle.finish()], pa.binary())], ["bundle"])

    # Spark's text writer puts a row's bytes and then the line separator into a file.  With one
    # row per file and the bundle's last byte as the separator, each file is exactly a bundle.
    last = bytes([SEEKABLE >> 24]).decode("latin-1")
    body = F.col("bundle").substr(F.lit(1), F.octet_length("bundle") - 1).cast("string")
    (linked.mapInArrow(bundles, "bundle binary").select(body.alias("value")).write
     .option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", last).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all bundles in a folder, checked against their digests:
    the fields of ``Record``, with the payload of responses as ``payload``."""
    ship_package(spark)
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in records(content.as_py()):
                    rows.append(record)
                    size += len(record.payload or b"")
                    if size > 16 << 20:
                        yield as_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    def as_batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], list(Record._fields))

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "page_id bigint, url string, record_type string, refers_to bigint, "
                                   "payload_bytes bigint, payload_digest string, payload binary")
