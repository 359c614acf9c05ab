"""WARC archives of web pages: writing with revisits and segments, and reading back.

A page's payload is stored once, in a ``response`` record with chunked transfer
framing; pages with an equal payload become ``revisit`` records.  A long record
is split into segments: the first keeps the record's type, ``continuation``
records hold the rest.  Reading groups segments by the identifier of their
origin record, puts them in order of their numbers, checks the total length and
takes the payload out of the chunked framing.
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

from urbanmetrics.llm.storage import materialise
from urbanmetrics.session import ship_package

CHUNK_BYTES = 16 << 10
RECORD_FIELDS = ("record_id string, record_type string, url string, page_id string, refers_to string, "
                 "payload_digest string, payload_bytes long, segment int, origin_id string, total_length long, block binary")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    parts = [payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; a body that breaks off is an error."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        if len(part) < size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk of the HTTP body is shorter than its length says")
        parts.append(part)
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(fields: dict, block: bytes) -> bytes:
    """A record without its last line break, which the text writer adds."""
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n"


def _record_id(*parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def page_records(page_id, url, payload: bytes, refers_to, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page; ``refers_to`` is the page with the same payload, if this is a revisit."""
    digest = payload_digest(payload)
    name = _record_id(page_id, url, digest, refers_to)
    fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
              "Page-ID": page_id}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Profile": profile, "Refers-To-Page-ID": refers_to},
                      _HTTP + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = start + segment_bytes >= len(block)
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": _record_id(name, number), "WARC-Date": date,
                       "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if last else None}, block[start:start + segment_bytes])


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = 32 << 10,
                   records_per_file: int = 2000, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` as compressed archives.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the page with the
    smallest id is stored and the others revisit it.  A missing page is empty.
    Rows without an id are stored in full.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html)).alias("digest"))
    first = (keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    first = materialise(first, "repeated-payloads")
    placed = keyed.join(first, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                records = [r for row in batch.slice(start, 256).to_pylist() for r in page_records(
                    row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    (placed.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive, found by their lengths."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        yield fields | {"block": data[end + 4:end + 4 + size]}
        at = end + 4 + size + 4


def _parsed(fields: dict) -> dict:
    block, number = fields["block"], fields.get("WARC-Segment-Number")
    row = {"record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
           "page_id": fields.get("Page-ID"), "refers_to": fields.get("Refers-To-Page-ID"),
           "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), "payload_bytes": None,
           "segment": number and int(number), "origin_id": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
           "total_length": int(fields.get("WARC-Segment-Total-Length", 0)) or None, "block": None}
    if number:
        return row | {"block": block}
    if row["record_type"] == "revisit":
        head = block.lower().partition(b"content-length: ")[2]
        return row | {"payload_bytes": int(head.partition(b"\r\n")[0])}
    payload = http_payload(block)
    return row | {"payload_bytes": len(payload), "payload_digest": payload_digest(payload)}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind])
                        for name, kind in (field.split() for field in RECORD_FIELDS.split(", "))])
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields in parse_archive(gzip.decompress(content.as_py())):
                rows.append(_parsed(fields))
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [b"".join(part["block"] for part in parts) for parts in batch.column("parts").to_pylist()]
        for block, total, name in zip(blocks, batch.column("total_length").to_pylist(), batch.column("origin_id").to_pylist()):
            if len(block) != total:
                raise ValueError(f"the segments of {name} have {len(block)} bytes together instead of {total}")
        payloads = [http_payload(block) for block in blocks]
        yield pa.RecordBatch.from_arrays(
            [batch.column("origin_id"), batch.column("page_id"), batch.column("url"), batch.column("n_copies"),
             pa.array([len(p) for p in payloads], pa.int64()), pa.array([payload_digest(p) for p in payloads], pa.string())],
            names=["record_id", "page_id", "url", "n_copies", "payload_bytes", "payload_digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page in the archives, with size and digest of its full payload.

    Columns: ``page_id`` and ``refers_to`` (strings), ``url``, ``payload_bytes``,
    ``payload_digest`` and ``record_type``.  Digests of stored payloads are
    computed anew.  A record that was archived several times counts as a
    response once and as revisits of it after that.  Missing or damaged segments
    are an error.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = materialise(files.mapInArrow(_read_files, RECORD_FIELDS), "warc-records")
    segments = records.where("segment is not null").groupBy("origin_id", "segment").agg(
        F.first("block").alias("block"), F.max("total_length").alias("total_length"), F.max("page_id").alias("page_id"),
        F.max("url").alias("url"), F.count("*").alias("n_copies"))
    joined = segments.groupBy("origin_id").agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total_length").alias("total_length"),
        F.max("page_id").alias("page_id"), F.max("url").alias("url"), F.max("n_copies").alias("n_copies"))
    columns = ["record_id", "page_id", "url", "n_copies", "payload_bytes", "payload_digest"]
    long = joined.mapInArrow(_join_segments, "record_id string, page_id string, url string, n_copies long, "
                                             "payload_bytes long, payload_digest string")
    whole = records.where("segment is null").groupBy(
        "record_id", "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to").agg(
        F.count("*").alias("n_copies"))
    found = whole.select(*columns, "record_type", "refers_to").union(
        long.select(*columns, F.lit("response"), F.lit(None).cast("string")))
    found = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n_copies")))
    again = (F.col("copy") > 1) & (F.col("record_type") == "response") & F.col("page_id").isNotNull()
    return found.select("page_id", "url", "payload_bytes", "payload_digest",
                        F.when(again, "revisit").otherwise(F.col("record_type")).alias("record_type"),
                        F.when(again, F.col("page_id")).otherwise(F.col("refers_to")).alias("refers_to"))
