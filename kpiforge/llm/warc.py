"""Web archives (WARC 1.1) without repeated payloads.

Only headers travel to find copies: record keys and payload digests are grouped by digest, the record with
the smallest key of each digest stays a response, and the others become revisit records that refer to it.
The archives are written anew with headers that say so. Reading resolves each revisit to its response.

Spark's text writer puts an empty line after each record, which is what the format asks for, so archives can
be written to any store that Spark reaches. Each file is one gzip stream.

A null payload is empty, and empty payloads are copies of each other like any others. Characters that can't
stand in a header are dropped from addresses. Record keys must be unique and not null.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_BREAK = "\r\n"
#: Records per file at most, so that a file stays small enough to be read by one task.
FILE_RECORDS = 5000

_FIELDS = "key long, record_id string, type string, uri string, digest string, payload_bytes long, refers_to string"


@F.arrow_udf(StringType())
def payload_digest(payload: pa.Array) -> pa.Array:
    """Bare upper-case base32 SHA-1 of the text in UTF-8."""
    return pa.array([base64.b32encode(hashlib.sha1(x.as_buffer()).digest()).decode() for x in payload.cast(pa.binary())])


def _record_id(key) -> Column:
    text = F.md5(F.concat(F.lit("record "), key.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(text, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``original``, the key of the response that a record repeats, to ``headers`` (``key``, ``digest``,
    ``payload_bytes``); null for responses. Payloads of fewer than ``least_bytes`` are all kept."""
    originals = (headers.where(F.col("payload_bytes") >= least_bytes)
                 .groupBy("digest").agg(F.min("key").alias("original")))
    return (headers.join(originals, "digest", "left")
            .withColumn("original", F.when((F.col("payload_bytes") >= least_bytes)
                                           & (F.col("original") != F.col("key")), F.col("original"))))


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``key``, ``uri``, ``payload``) as archives below ``path``, copies as revisits. ``date`` is
    the time of capture, such as ``2025-01-31T00:00:00Z``."""
    pages = pages.select("key", F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\x00-\x20\x7F]", "").alias("uri"),
                         F.coalesce("payload", F.lit("")).alias("payload"))
    headers = pages.select("key", payload_digest("payload").alias("digest"),
                           F.octet_length("payload").cast("long").alias("payload_bytes"))
    records = pages.join(resolve_revisits(headers, least_bytes), "key")
    revisit = F.col("original").isNotNull()
    response = F.concat(F.lit(_BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                                           "Content-Length: "])), F.col("payload_bytes"), F.lit(2 * _BREAK))
    block = F.concat(response, F.when(revisit, "").otherwise(F.col("payload")))

    def line(name: str, value) -> Column:
        return F.concat(F.lit(f"{_BREAK}{name}: "), value)

    header = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("key"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("uri")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", _record_id(F.col("original"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("X-Record-Key", F.col("key")), line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length("block")), F.lit(2 * _BREAK))
    (records.withColumn("block", block).select(F.concat(header, F.col("block")).alias("value"))
     .write.option("lineSep", 2 * _BREAK).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _inflate(archive: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    unzip = zlib.decompressobj(31)
    for at in range(0, len(archive), step):
        yield unzip.decompress(archive[at:at + step])
        while unzip.eof and unzip.unused_data:
            rest, unzip = unzip.unused_data, zlib.decompressobj(31)
            yield unzip.decompress(rest)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of a compressed archive."""
    held, parts = bytearray(), _inflate(archive)

    def need(size: int) -> bool:
        while len(held) < size:
            part = next(parts, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while need(1):
        at = held.find(b"\r\n\r\n")
        while at < 0:
            if not need(len(held) + 1):
                raise ValueError("an archive ends within a header")
            at = held.find(b"\r\n\r\n")
        lines = held[:at].decode("utf-8").split(_BREAK)
        fields = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines[1:])}
        end = at + 4 + int(fields["content-length"])
        if not need(end + 4):
            raise ValueError("an archive ends within a record")
        yield fields, bytes(held[at + 4:end])
        del held[:end + 4]


_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)\r\n")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch["content"]:
            rows = []
            for fields, block in read_records(archive.as_buffer().to_pybytes()):
                http = block[:block.index(b"\r\n\r\n") + 2]
                rows.append({
                    "key": int(fields["x-record-key"]), "record_id": fields["warc-record-id"], "type": fields["warc-type"],
                    "uri": fields["warc-target-uri"], "digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                    "payload_bytes": int(_LENGTH.search(http)[1]), "refers_to": fields.get("warc-refers-to"),
                    "payload": block[len(http) + 2:].decode("utf-8") if fields["warc-type"] == "response" else None})
            schema = pa.schema([("key", pa.int64()), ("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()),
                                ("digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.string()),
                                ("payload", pa.string())])
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, one row each. ``payload`` is null for revisits."""
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(_parse, _FIELDS + ", payload string"))


def resolved(records: DataFrame) -> DataFrame:
    """``records`` as read, with ``original``: the key of the response that a revisit refers to."""
    responses = records.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("key").alias("original"))
    return records.join(responses, "refers_to", "left")


def new_folder(parent: str) -> str:
    return f"{parent}/archives/{uuid.uuid4().hex}"
