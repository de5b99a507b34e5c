"""Web archives: writes pages as WARC records and assembles captures from the records.

Every page becomes a request, a response and a metadata record, tied together by the response's
identifier. A page whose payload another page has already is stored as a revisit, which refers to
that page's response instead of repeating the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import broadcast_if_small, checkpointed

END = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(hex_digest: Column) -> Column:
    """A SHA-1 digest of 40 hexadecimal digits in base 32: five digits make four letters."""
    value = lambda i: F.conv(F.substring(hex_digest, i * 5 + 1, 5), 16, 10).cast("int")
    letter = lambda i, shift: F.substring(F.lit(BASE32), F.shiftright(value(i), shift).bitwiseAND(31) + 1, F.lit(1))
    return F.concat(*(letter(F.lit(i), shift) for i in range(8) for shift in (15, 10, 5, 0)))


def record_id(kind: str, page: Column, digest: Column) -> Column:
    """The identifier of a page's record: a UUID made from its page and payload."""
    name = F.md5(F.concat_ws(" ", F.lit(kind), F.coalesce(page.cast("string"), F.lit("")), digest))
    parts = [F.substring(name, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def record(kind: Column, identifier: Column, headers: list[Column], block: Column) -> Column:
    """A WARC record without the two line ends that close it. NULL headers are left out."""
    lines = F.concat_ws(
        END,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), identifier),
        *headers,
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(lines, F.lit(END * 2), block)


def header(name: str, value: Column) -> Column:
    """A header line; line ends in its value become blanks. NULL for a NULL value."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", records_per_file: int = 3000) -> None:
    """Writes the archives of all pages as gzip-compressed text files to the new folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; NULL html is an empty payload. Of the pages
    with equal payloads the one with the smallest ``page_id`` is a response and the others are
    revisits of it. A NULL ``page_id`` is never a revisit, nor is a repeated row of the response.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    keys = checkpointed(rows.select("page_id", "digest"), "digests")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    first = checkpointed(first.where("first < last").drop("last"), "first-pages")
    revisits = checkpointed(keys.join(first, "digest").where("page_id > first").distinct(), "revisits")
    rows = rows.join(broadcast_if_small(revisits, 200_000), ["page_id", "digest"], "left")

    page, digest, again = F.col("page_id"), F.col("digest"), F.col("first").isNotNull()
    response = record_id("response", page, digest)
    shared = [header("WARC-Target-URI", F.col("url")), F.lit(f"WARC-Date: {date}")]
    tied = [F.concat(F.lit("WARC-Concurrent-To: "), response), *shared]
    http = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END * 2}")
    records = F.array(
        record(F.lit("request"), record_id("request", page, digest), [*tied, F.lit("Content-Type: application/http; msgtype=request")], F.lit(f"GET / HTTP/1.1{END * 2}")),
        record(
            F.when(again, "revisit").otherwise("response"),
            response,
            [
                *shared,
                F.lit("Content-Type: application/http; msgtype=response"),
                F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(digest)),
                F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                F.when(again, F.concat(F.lit("WARC-Refers-To: "), record_id("response", F.col("first"), digest))),
            ],
            F.when(again, http).otherwise(F.concat(http, F.col("html"))),
        ),
        record(
            F.lit("metadata"),
            record_id("metadata", page, digest),
            [*tied, F.lit("Content-Type: application/warc-fields")],
            F.concat_ws(END, header("page-id", page), header("refers-to-page-id", F.col("first")), header("payload-bytes", F.octet_length("html")), F.lit("")),
        ),
    )
    text = rows.select(F.concat(F.array_join(records, END * 2), F.lit(END * 2)).alias("value"))
    options = {"lineSep": END, "compression": "gzip", "maxRecordsPerFile": records_per_file}
    text.write.options(**options).text(path)


_FIELD = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)")


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record in an archive; names of headers are in lower case.

    Blocks are cut by their length, so what a page holds is never taken for a record.
    """
    at = archive.find(b"WARC/")
    while at >= 0:
        end = archive.index(b"\r\n\r\n", at)
        headers = {k.decode().lower(): v.decode() for k, v in _FIELD.findall(archive[at:end])}
        start = end + 4
        stop = start + int(headers["content-length"])
        yield headers, archive[start:stop]
        at = archive.find(b"WARC/", stop)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Assembles the captures in the gzip-compressed archives below ``path``, one nested row each.

    Returns ``page_id``, ``url``, ``request`` (id), ``response`` (id, type, refers_to,
    payload_bytes, payload_digest) and ``metadata`` (id). Length and digest are taken from the
    payload as read; for revisits, which have none, from the records' own fields. Records are
    joined through the response that they are concurrent to; several responses with one
    identifier give a row each.
    """
    names = ["capture", "type", "id", "url", "payload_bytes", "payload_digest", "page_id", "refers_to"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def rows_of(archive: bytes) -> Iterator[tuple]:
        for headers, block in read_records(archive):
            kind, own = headers["warc-type"], headers["warc-record-id"]
            length = digest = page = first = None
            if kind == "response":
                payload = block[block.index(b"\r\n\r\n") + 4 :]
                length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            elif kind == "revisit":
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
            elif kind == "metadata":
                fields = {k.decode(): int(v) for k, v in _FIELD.findall(block)}
                length, page, first = fields["payload-bytes"], fields.get("page-id"), fields.get("refers-to-page-id")
            yield headers.get("warc-concurrent-to", own), kind, own, headers.get("warc-target-uri"), length, digest, page, first

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                columns = list(zip(*rows_of(gzip.decompress(content.as_py())))) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "capture string, type string, id string, url string, payload_bytes bigint, payload_digest string, page_id bigint, refers_to bigint"
    records = files.mapInArrow(run, schema)
    answer = F.struct("id", "type", "url", "payload_bytes", "payload_digest")
    captures = records.groupBy("capture").agg(
        F.collect_list(F.when(F.col("type").isin("response", "revisit"), answer)).alias("responses"),
        F.max(F.when(F.col("type") == "request", F.struct("id"))).alias("request"),
        F.max(F.when(F.col("type") == "metadata", F.struct("id", "page_id", "refers_to", "payload_bytes"))).alias("metadata"),
    )
    captures = captures.withColumn("response", F.explode("responses"))
    return captures.select(
        "metadata.page_id",
        "response.url",
        "request",
        F.struct(
            "response.id",
            "response.type",
            F.when(F.col("response.type") == "revisit", F.col("metadata.refers_to")).alias("refers_to"),
            F.coalesce("response.payload_bytes", "metadata.payload_bytes").alias("payload_bytes"),
            "response.payload_digest",
        ).alias("response"),
        F.struct("metadata.id").alias("metadata"),
    )
