"""WARC archives: write captures, read records back, and assemble each capture's records.

A capture consists of an HTTP response, the request that led to it and a metadata record; the two
name the response in WARC-Concurrent-To. A payload that was stored before is not stored again: a
revisit record refers to the response that holds it.

Archives are gzip files of concatenated records, written and split into records by Spark's text
source, so they can lie in any file system that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.llm.common import read_table
from curbflow.session import ensure_checkpoint_dir, ship_package

MARK = "WARC/"
VERSION = f"{MARK}1.1\r\n"
START = re.compile(rb"\d+\.\d+\r?\n")  # what follows the mark where a record starts
LARGEST_BLOCK = 2**31 - 1  # bytes that fit into a value of a row
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISITED_BYTES = 1000
RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string,"
          " payload_bytes long, payload_digest string, payload binary")


def _record(kind: Column | str, record_id: Column, uri: Column, headers: list[Column], block: Column, end: str = "\n") -> Column:
    text = lambda x: F.lit(x) if isinstance(x, str) else x
    return F.concat(
        F.lit(f"{VERSION}WARC-Type: "), text(kind), F.lit("\r\nWARC-Record-ID: "), record_id,
        F.lit("\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Target-URI: "), uri, *headers,
        F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"), F.lit(end))


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISITED_BYTES) -> DataFrame:
    """Add digest, size, copy and refers_to to pages (page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id
    keeps its payload; the others get its id in ``refers_to``. If that page occurs several times,
    only its first copy keeps the payload. A null html counts as empty.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": F.sha1("html"), "size": F.octet_length("html").cast("long")})
    slim = pages.groupBy("page_id", "digest", "size").agg(F.count(F.lit(1)).alias("copies"))
    shared = (slim.where(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("refers_to"), F.sum("copies").alias("uses")).where("uses > 1").drop("uses"))
    # Only ids and digests are joined on the digest, which a large part of the pages may share.
    known = slim.join(shared, "digest").select("page_id", "digest", "refers_to")
    copies = Window.partitionBy("page_id", "digest").orderBy("url")
    return (pages.join(known, ["page_id", "digest"], "left").withColumn("copy", F.row_number().over(copies))
            .withColumn("refers_to", F.when((F.col("refers_to") != F.col("page_id")) | (F.col("copy") > 1), F.col("refers_to"))))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a request, a response or revisit, and a metadata record for each page to gzip archives under ``path``."""
    def named(kind: str, page: str, copy: Column) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(":"), copy.cast("string"), F.lit(f":{kind}>"))

    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    response, concurrent = named("response", "page_id", F.col("copy")), line("WARC-Concurrent-To", named("response", "page_id", F.col("copy")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("refers_to").isNotNull()
    records = F.concat(
        _record("request", named("request", "page_id", F.col("copy")), uri, [concurrent], F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\n\r\n"))),
        _record(F.when(revisit, "revisit").otherwise("response"), response, uri,
                [line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                 F.when(revisit, F.concat(line("WARC-Refers-To", named("response", "refers_to", F.lit(1))), line("WARC-Profile", F.lit(PROFILE)))).otherwise("")],
                F.when(revisit, http).otherwise(F.concat(http, "html"))),
        _record("metadata", named("metadata", "page_id", F.col("copy")), uri, [concurrent],
                F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")), end=""))
    # The writer ends each row with the line break that ends its last record.
    (with_revisits(pages).select(records.alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\n").text(path))


def _parsed(record: bytes, header_end: int) -> tuple:
    """The fields of a complete record, whose header ends at ``header_end``."""
    headers = {}
    for line in record[:header_end].decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    block = record[header_end + 4:header_end + 4 + int(headers["content-length"])]
    kind = headers.get("warc-type", "")
    size = None
    if kind in ("response", "revisit") and block.startswith(b"HTTP/"):
        http, _, block = block.partition(b"\r\n\r\n")
        if kind == "revisit" and (told := re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)):
            size = int(told[1])
    digest = _hexadecimal(headers.get("warc-payload-digest", "")) if kind == "revisit" else hashlib.sha1(block).hexdigest()
    return (kind, headers.get("warc-record-id"), headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
            headers.get("warc-target-uri"), len(block) if size is None else size, digest, block)


def _hexadecimal(told: str) -> str:
    """A SHA-1 as told by a header: most crawlers write it in base 32."""
    digest = told.removeprefix("sha1:")
    return base64.b32decode(digest).hex() if re.fullmatch("[A-Z2-7]{32}", digest) else digest


def _block_span(held: bytearray) -> tuple[int, int] | None:
    """Where the header and the block of a record end. None before the header is complete, (0, 0) if it tells no usable length."""
    header_end = held.find(b"\r\n\r\n")
    if header_end < 0:
        return None
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+) *(?:\r\n|$)", held[:header_end])
    return (header_end, header_end + 4 + int(length[1])) if length and int(length[1]) <= LARGEST_BLOCK else (0, 0)


def _archive_records(parts: Iterable[bytes]) -> Iterator[tuple]:
    """The records of one archive that was cut at each mark.

    A record is whole if its length leads exactly to the next mark. Otherwise reading resumes at the
    next mark that starts a record, and one row of type ``damaged`` tells how many bytes were passed over.
    """
    parts, again, lost = iter(parts), deque(), 0
    while (part := again.popleft() if again else next(parts, None)) is not None:
        span = None
        if START.match(part):
            held, taken = bytearray(part), [part]
            while (span := span or _block_span(held)) is None or len(held) < span[1]:
                if (more := again.popleft() if again else next(parts, None)) is None:
                    break
                held += MARK.encode() + more
                taken.append(more)
            if not span or len(held) < span[1] or not span[0] or held[span[1]:].strip(b"\r\n"):
                span = None
                again.extendleft(reversed(taken[1:]))
        if span:
            if lost:
                yield ("damaged", None, None, None, None, lost, None, None)
                lost = 0
            yield _parsed(bytes(held), span[0])
        elif part.strip():
            lost += len(part)
    if lost:
        yield ("damaged", None, None, None, None, lost, None, None)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip archives of any version: type, ids, target, and the payload with its size and SHA-1.

    For a revisit, whose payload is stored elsewhere, size and digest are those that the record tells.
    Payloads may hold any bytes, even the line that starts a record: lengths decide where one ends.
    Stretches that can't be read as records come as rows of type ``damaged`` with their size in
    payload_bytes, so that a caller can count what an archive has lost.
    """
    ship_package(spark)
    schema = StructType.fromDDL(RECORD)
    arrow = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        records = (record for _, archive in groupby(parts, itemgetter(0)) for record in _archive_records(p for _, p in archive))
        for rows in batched(records, 100):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    parts = spark.read.option("lineSep", MARK).text(path)
    return parts.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(parse, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit, with the request and metadata records concurrent to it.

    Columns: record_id, target_uri, response, request and metadata (structs; null where the archive
    lacks the record). Of several such records, the one with the smallest id is taken.
    """
    fields = F.struct(*[c for c in records.columns if c != "concurrent_to"])

    def concurrent(kind: str) -> DataFrame:
        return records.where(F.col("record_type") == kind).groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min_by(fields, "record_id").alias(kind))

    responses = records.where(F.col("record_type").isin("response", "revisit")).select("record_id", "target_uri", fields.alias("response"))
    return responses.join(concurrent("request"), "record_id", "left").join(concurrent("metadata"), "record_id", "left")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and report how each page was stored."""
    path = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), path)
    # Payloads of responses have been measured; what is joined below needs only the metadata's.
    records = read_records(spark, path).withColumn("payload", F.when(F.col("record_type") == "metadata", F.col("payload")))
    captures = assemble_captures(records.checkpoint())
    return captures.select(
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", "response.record_type",
        F.regexp_extract("response.refers_to", r"capture:(-?\d+):", 1).try_cast("long").alias("refers_to"))
