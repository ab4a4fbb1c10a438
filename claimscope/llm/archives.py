"""Legacy web archives (ARC) to WARC, and WARC files back to rows.

An ARC record is one header line and a body of the length that the line declares. Version 1 lines
have five fields; version 2 lines have ten. A file may start with a version block, which is passed
over. Each record becomes a WARC record: the date in ISO form, an id made from its contents' place,
and a digest of its payload, the part after the HTTP header.

Of records with equal payloads of at least ``REVISIT_BYTES``, the one with the smallest key is a
``response``; the others are ``revisit`` records that name it and hold no payload of their own.

A null body is empty. Header lines that fit neither version raise ``ValueError``. Repeated rows stay
separate records; where they share the smallest key of their payload, each of them is a response.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.tasks import map_batches

REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Fields of a header line, by ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}

READ_BYTES = 1 << 20
BATCH_BYTES = 4 << 20


class ArcRecord(NamedTuple):
    url: str
    ip: str
    date: str
    content_type: str
    body: bytes


def parse_arc(content: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file of either version."""
    at = 0
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        at = end + 1 if end >= 0 else len(content)
        if not line:  # between records
            continue
        values = line.split(" ")
        names = next((f for f in ARC_FIELDS.values() if len(f) == len(values)), None)
        if names is None or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]}")
        head, length = dict(zip(names, values)), int(values[-1])
        if at + length > len(content):
            raise ValueError(f"ARC record of {head['url']} declares {length} bytes, {len(content) - at} follow")
        if not head["url"].startswith("filedesc:"):
            yield ArcRecord(head["url"], head["ip"], head["date"], head["content_type"], content[at:at + length])
        at += length


def warc_date(date: str) -> str:
    """``YYYYMMDD[hhmmss]`` as an ISO time in UTC."""
    date = date.ljust(14, "0")
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def arc_record(url: Column, date: Column, body: Column, version: int = 1, ip: str = "0.0.0.0") -> Column:
    """An HTML page as the bytes of an ARC record with an HTTP header."""
    body = F.coalesce(body.cast("binary"), F.lit(b""))
    http = F.encode(F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                             F.octet_length(body).cast("string"), F.lit("\r\n\r\n")), "UTF-8")
    length = (F.octet_length(http) + F.octet_length(body)).cast("string")
    address = F.regexp_replace(F.coalesce(url, F.lit("-")), r"[\x00-\x20\x7F]", "%20")
    between = [] if version == 1 else [F.lit("200 - - 0 -")]
    line = F.concat_ws(" ", address, F.lit(ip), date, F.lit("text/html"), *between, length)
    return F.concat(F.encode(F.concat(line, F.lit("\n")), "UTF-8"), http, body, F.lit(b"\n"))


def convert(archives: DataFrame) -> DataFrame:
    """The records in column ``arc`` (one or more ARC records a row), each with the row's ``key`` (long).

    Returns key, record_id, url, ip, date, http_head, payload, payload_digest and payload_bytes.
    """
    schema = ("key long, record_id string, url string, ip string, date string, http_head binary, payload binary, "
              "payload_digest string, payload_bytes long")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                for i, arc in enumerate(parse_arc(content.as_py() or b"")):
                    head, gap, payload = arc.body.partition(b"\r\n\r\n")
                    if not head.startswith(b"HTTP/"):
                        head, gap, payload = b"", b"", arc.body
                    place = uuid.uuid5(uuid.NAMESPACE_URL, f"{arc.url} {arc.date} {key} {i}")
                    rows.append((key, f"<urn:uuid:{place}>", arc.url, arc.ip, warc_date(arc.date), head + gap, payload,
                                 hashlib.sha256(payload).hexdigest(), len(payload)))
                    held += len(payload)
                if held > BATCH_BYTES:
                    yield _batch(rows, columns)
                    rows, held = [], 0
            yield _batch(rows, columns)

    columns = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.binary(), pa.string(),
               pa.int64()]
    return map_batches(archives.select(F.col("key").cast("long"), F.col("arc").cast("binary")), records, schema)


def _batch(rows: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)],
                                      names=[f"c{i}" for i in range(len(types))])


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of uncompressed ARC files as ``convert`` returns them, keyed by a hash of the file's path."""
    files = spark.read.format("binaryFile").load(path)
    return convert(files.select(F.xxhash64("path").alias("key"), F.col("content").alias("arc")))


def mark_revisits(records: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add record_type, refers_to (key) and refers_to_id: payloads already held by a smaller key are revisits."""
    first = (records.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
             .agg(F.min(F.struct("key", "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    again = F.col("first.key") < F.col("key")
    return records.join(first, "payload_digest", "left").withColumns({
        "record_type": F.when(again, "revisit").otherwise("response"),
        "refers_to": F.when(again, F.col("first.key")),
        "refers_to_id": F.when(again, F.col("first.record_id"))}).drop("first")


def write_warc(records: DataFrame, path: str) -> None:
    """Write marked records as gzipped WARC files to a new folder.

    The two line breaks that end a WARC record are the writer's line separator.
    """
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    optional = lambda name, value: F.coalesce(field(name, value), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest"), F.lit("\r\n")),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}\r\n")).otherwise(""),
        optional("WARC-Refers-To", F.col("refers_to_id")), optional("Refers-To-Key", F.col("refers_to")),
        optional("Record-Key", F.col("key")), field("Payload-Length", F.col("payload_bytes")),
        field("Head-Length", F.octet_length("http_head")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length(block)), F.lit("\r\n"))
    (records.select(F.concat(F.encode(head, "UTF-8"), block).cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


class _Stream:
    """A gzipped byte string, unpacked as it is read."""

    def __init__(self, packed: pa.Buffer):
        self._packed, self._at, self._held = memoryview(packed), 0, bytearray()
        self._gzip = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self._at >= len(self._packed):
            return False
        self._held += self._gzip.decompress(self._packed[self._at:self._at + READ_BYTES])
        self._at += READ_BYTES
        return True

    def until(self, mark: bytes) -> bytes:
        """What stands before the next ``mark``; empty at the end."""
        searched = 0
        while (end := self._held.find(mark, searched)) < 0:
            searched = max(0, len(self._held) - len(mark))
            if not self._more():
                return b""
        return self.take(end + len(mark))[:end]

    def take(self, n: int) -> bytes:
        while len(self._held) < n and self._more():
            pass
        taken = bytes(self._held[:n])
        del self._held[:n]
        return taken


def parse_warc(packed: pa.Buffer) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a gzipped WARC file."""
    stream = _Stream(packed)
    while head := stream.until(b"\r\n\r\n"):
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, stream.take(int(fields["Content-Length"]))
        stream.take(4)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of a folder of WARC files: key, record_type, url, date, refers_to, the length and digest of
    the full payload, and the payload itself (null for revisits or where it isn't asked for).

    Length and digest of a response are taken from the payload as read, those of a revisit from its header.
    """
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in parse_warc(content.as_buffer()):
                    number = lambda name: int(fields[name]) if name in fields else None
                    kind, payload = fields["WARC-Type"], block[int(fields["Head-Length"]):]
                    n, digest = number("Payload-Length"), fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response":
                        n, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append((number("Record-Key"), kind, fields["WARC-Target-URI"], fields["WARC-Date"],
                                 number("Refers-To-Key"), n, digest,
                                 payload if with_payload and kind == "response" else None))
                    held += len(payload) * with_payload + 300
                    if held > BATCH_BYTES:
                        yield _batch(rows, types)
                        rows, held = [], 0
                yield _batch(rows, types)

    files = spark.read.format("binaryFile").load(path).select("content")
    return map_batches(files, records, "key long, record_type string, url string, date string, refers_to long, "
                                       "payload_bytes long, payload_digest string, payload binary")
