"""Convert legacy ARC web archives to WARC, and read both.

An ARC file starts with a version block that says which fields the header line of each
record has. A record is its header line and as many bytes as the line declares.
Converted records get an identifier, a date, a type and digests as WARC asks for.
Records with the same payload are stored once; the others become revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's header line by version of the archive, separated by spaces.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
# Each file is read by one task at once, so files hold this many records at most.
RECORDS_PER_FILE = 5_000
BROADCAST_ROWS = 1_000_000
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

_ARC_SCHEMA = ("file string, position long, url string, ip string, date string, http binary, payload binary, "
               "payload_bytes long, payload_digest string")
_WARC_SCHEMA = ("record_id string, record_type string, key string, refers_to string, url string, date string, "
                "payload binary, payload_bytes long, payload_digest string")
_BATCH_BYTES = 4 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and payload. A block without a header is all payload."""
    end = block.find(b"\r\n\r\n") + 4
    return (block[:end], block[end:]) if block.startswith(b"HTTP/") and end > 3 else (b"", block)


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, bytes], bytes]]:
    """Position, header fields and block of each record, without the version block.

    Header lines are read from the right, so a URL may contain spaces. Raises
    ``ValueError`` if the version is unknown or a record is cut off.
    """
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)]
        if not line.strip():
            at += len(line) + 1
            continue
        opening = line.startswith(b"filedesc://")
        names = ARC_FIELDS[b"1"] if opening else fields
        values = line.rstrip(b"\r").rsplit(b" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        header = dict(zip(names, values))
        begin, size = at + len(line) + 1, int(header["length"])
        block = content[begin:begin + size]
        if len(block) < size:
            raise ValueError(f"record at {at} declares {size} bytes, but {len(block)} follow")
        if opening:
            version = block.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
        else:
            yield at, header, block
        at = begin + size


def _in_batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    target = pa.schema([(n, kinds[part.split()[1]]) for n, part in zip(names, schema.split(", "))])
    held, size = [], 0
    for row in rows:
        held.append(dict(zip(names, row)))
        size += 200 + sum(len(x) for x in row if isinstance(x, bytes))
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=target)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=target)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            content = content.as_py()
            yield path.as_py(), gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _read_arcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for path, content in _files(batches):
            for at, header, block in parse_arc(content):
                http, payload = _split_http(block)
                text = {k: v.decode("utf-8", "replace") for k, v in header.items()}
                yield path, at, text["url"], text["ip"], text["date"], http, payload, len(payload), payload_digest(payload)

    return _in_batches(rows(), _ARC_SCHEMA)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files in a folder, plain or gzip-compressed."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read_arcs, _ARC_SCHEMA)


def _warc_record(row: dict, revisit: str | None) -> bytes:
    """One WARC record, but for its last line feed."""
    d = f"{row['date'] or '':0<14}"[:14]
    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
    block = row["http"] + (b"" if revisit is not None else row["payload"])
    lines = ["WARC/1.0", f"WARC-Type: {'response' if revisit is None else 'revisit'}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, row['key'])}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {row['url']}", f"WARC-IP-Address: {row['ip']}",
             f"WARC-Payload-Digest: sha1:{row['payload_digest']}", f"WARC-Block-Digest: sha1:{payload_digest(block)}",
             f"X-Source-Key: {row['key']}", f"X-Payload-Length: {row['payload_bytes']}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit is not None:
        lines[2:2] = [f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, revisit)}>",
                      f"X-Refers-To-Key: {revisit}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r"


def _write_warcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _in_batches(((_warc_record(row, row["refers_to"]),) for batch in batches for row in batch.to_pylist()),
                       "record binary")


def write_warc(records: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ARC records as gzip-compressed WARC files into a new folder.

    ``records`` has the columns of ``read_arc`` and ``key``, a unique text or number that
    names the record. Of records with equal payloads of at least ``least_bytes`` bytes,
    the one with the smallest key is stored as a response, and the others refer to it.
    """
    large = records.where(F.col("payload_bytes") >= least_bytes)
    first = (large.groupBy("payload_digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("payload_digest", "first"))
    again = (large.select("payload_digest", "key").join(first, "payload_digest").where("key > first")
             .select(F.col("key").alias("again"), F.col("first").cast("string").alias("refers_to")))
    again = again.persist()
    if again.count() <= BROADCAST_ROWS:
        again = F.broadcast(again)
    marked = records.join(again, F.col("key") == F.col("again"), "left").drop("again")
    (marked.withColumn("key", F.col("key").cast("string")).mapInArrow(_write_warcs, "record binary")
     .select(F.col("record").cast("string").alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))
    again.unpersist()


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        if end < 0 or not content.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at {at}")
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        header = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        begin, size = end + 4, int(header["content-length"])
        yield header, content[begin:begin + size]
        at = begin + size + 4


def _read_warcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for path, content in _files(batches):
            for header, block in parse_warc(content):
                payload, digest = _split_http(block)[1], header["warc-payload-digest"].removeprefix("sha1:")
                size = int(header.get("x-payload-length", len(payload)))
                if header["warc-type"] == "response" and (payload_digest(payload), len(payload)) != (digest, size):
                    raise ValueError(f"{path}: the payload of {header['warc-record-id']} does not match its digest")
                yield (header["warc-record-id"], header["warc-type"], header.get("x-source-key"),
                       header.get("x-refers-to-key"), header.get("warc-target-uri"), header["warc-date"], payload, size, digest)

    return _in_batches(rows(), _WARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder. Payloads of responses are verified against their digests.

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the full payload.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read_warcs, _WARC_SCHEMA)
