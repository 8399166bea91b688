"""WARC archives in which a repeated payload is stored once.

Payload digests are grouped to find the first record of every payload; all other
records with that payload are written as ``revisit`` records that name it.  The
payload travels through one shuffle, by digest.  A digest shared by very many
pages is a skewed key of a plain join, which Spark splits between tasks.

Archives are written by Spark's text writer (one record per row, gzip), so a
lost task leaves no partial archive, and any file system Spark knows will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.llm.storage import read_table, stored
from barsmith.session import new_work_root

RECORD_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long, payload binary")

_BASE32HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1: four groups of 40 bits, each eight digits of base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), _BASE32HEX, _BASE32)


def resolve_revisits(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Mark each page as ``response`` or as ``revisit`` of an equal payload.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null html is an empty
    payload.  Among equal payloads of at least ``min_payload_bytes`` the smallest
    ``page_id`` is the response.  Rows that repeat that id are responses too, and
    so are rows without an id whose payload no page with an id has.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.col("url").cast("string"), r"[\r\n]+", " ").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        sha1_base32(payload.cast("binary")).alias("payload_digest"))
    repeated = (records.where(F.col("payload_bytes") >= min_payload_bytes)
                .groupBy("payload_digest")
                .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1).select("payload_digest", "first_id"))
    # Read back from files, the small side gets an exchange of its own; only then
    # can Spark split a digest that very many pages share.
    repeated = stored(repeated, "repeated-payloads")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return (records.join(repeated, "payload_digest", "left")
            .select("page_id", "url", "payload_bytes", "payload_digest",
                    F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisit, F.col("first_id")).alias("refers_to"),
                    F.when(~revisit, F.col("payload")).alias("payload")))


def record_text(written_at: str) -> Column:
    """One WARC record, without the two line ends that follow it."""
    end = "\r\n"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}"
                          "Content-Length: "), F.col("payload_bytes").cast("string"),
                    F.lit(end + end))
    block = F.concat(http, F.coalesce(F.col("payload"), F.lit("")))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(end)), F.lit(""))

    def urn(column: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_URN}"), F.col(column).cast("string"), F.lit(">"))

    is_revisit = F.col("record_type") == "revisit"
    return F.concat(
        F.lit(f"WARC/1.1{end}"),
        header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", urn("page_id")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.lit(written_at)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        header("WARC-Profile", F.when(is_revisit, F.lit(REVISIT_PROFILE))),
        header("WARC-Refers-To", urn("refers_to")),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(end), block)


def write_archives(records: DataFrame, path: str, written_at: str | None = None) -> None:
    """Write resolved records as gzipped WARC files in the new folder ``path``.

    Every record is dated ``written_at``, by default the time of this call.
    """
    written_at = written_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (records.select(record_text(written_at).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(": ")
            headers[name] = value.rstrip("\r\n")
        block = stream.read(int(headers["Content-Length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        kind = headers["WARC-Type"]
        if kind == "response":
            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if found != digest or len(payload) != size:
                raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")

        def page(name: str) -> int | None:
            return int(headers[name][len(RECORD_URN) + 1:-1]) if name in headers else None

        yield (page("WARC-Record-ID"), headers.get("WARC-Target-URI"), size, digest, kind,
               page("WARC-Refers-To"), payload if kind == "response" else None)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the records of all archives in ``path``, checking every stored payload.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits, whose ``payload`` is null.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"].to_pylist():
                rows, held = [], 0
                with gzip.open(io.BytesIO(content)) as stream:
                    for row in _records(stream):
                        if not with_payload:
                            row = (*row[:-1], None)
                        rows.append(row)
                        held += 200 + len(row[-1] or b"")
                        if held > 1 << 24:
                            yield _batch(rows, schema)
                            rows, held = [], 0
                yield _batch(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type)
                                       for i, field in enumerate(schema)], schema=schema)


def deduplicated_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and report each record as read back from the archives."""
    path = f"{new_work_root(spark, 'warc')}/archives"
    write_archives(resolve_revisits(read_table(spark, data_dir, "pages")), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
