"""Web archives: pages written as WARC records, and archives read as captures.

A capture is written as three records: the response, its request and a metadata
record with the page's number, both of which name the response as concurrent.
A page whose content another page already has becomes a revisit record without
the content.  Reading joins the records of each capture again through the
concurrent-to identifiers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petreach.llm.scratch import large_write, stored
from petreach.session import work_path

#: Contents of at least so many bytes are written once only.
LEAST_REVISIT_BYTES = 0
#: About how large an archive file gets.
FILE_BYTES = 16 << 20
#: Rows with the same content are dealt to so many tasks.
SPREAD = 32
_BREAK = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_FIELDS = ["record_id", "type", "concurrent_to", "refers_to", "url", "date", "payload_bytes", "payload_digest", "content"]
_TYPES = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()]


def base32_sha1(content: Column) -> Column:
    """The SHA-1 digest in base 32, as archives write it."""
    digits = F.sha1(content.cast("binary"))
    parts = [F.lpad(F.conv(F.substr(digits, F.lit(i + 1), F.lit(5)), 16, 32), 4, "0") for i in range(0, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """One record without the two line breaks that end it; null headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(_BREAK)) for name, value in headers.items()]
    size = F.octet_length(block).cast("string")
    return F.concat(F.lit("WARC/1.1" + _BREAK), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("Content-Length: "), size, F.lit(_BREAK * 2), block)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a capture to archive files in ``path``.

    Of rows with equal html of at least ``least_revisit_bytes`` bytes, those with
    the smallest page_id are responses and the others revisits.  Null html counts
    as empty.  Repeated rows are captures of their own; rows equal in every column
    share their record ids.  Files are gzipped.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", "%0A").alias("url"), html.alias("html"))
    rows = rows.withColumns({"size": F.octet_length("html").cast("long"), "digest": base32_sha1(F.col("html"))})
    rows = rows.withColumn("code", F.hex(F.xxhash64("page_id", "url", "html")))
    first = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "code"))
    groups = stored(rows.groupBy("digest", "size").agg(F.count("*").alias("n"), first.alias("first")))
    total = groups.agg(F.sum(F.col("n") * (F.col("size") + 1000)), F.sum("n")).collect()[0]
    per_file = max(1, int(FILE_BYTES * (total[1] or 1) // (total[0] or 1)))
    repeated = groups.filter((F.col("n") > 1) & (F.col("size") >= least_revisit_bytes)).select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    rows = rows.withColumns({"part": F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int")})
    rows = rows.join(repeated, ["digest", "part"], "left")

    number = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    name = F.concat(F.lit("urn:page:"), number, F.lit(":"), F.col("code"))
    utc = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    own, date = F.concat(F.lit("<"), name, F.lit(">")), F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": date}
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "), F.col("size").cast("string"), F.lit(_BREAK * 2))
    shown = common | {"WARC-Record-ID": own, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "Content-Type": "application/http; msgtype=response"}
    response = _record({"WARC-Type": "response"} | shown, F.concat(head, "html"))
    refers = F.concat(F.lit("<urn:page:"), F.col("first.page_id").cast("string"), F.lit(":"), F.col("first.code"), F.lit(">"))
    revisit = _record({"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": refers} | shown, head)

    def beside(kind: str, content_type: str, block: Column) -> Column:
        record_id = F.concat(F.lit("<"), name, F.lit(f":{kind}>"))
        return _record({"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Concurrent-To": own, "Content-Type": content_type} | common, block)

    request = beside("request", "application/http; msgtype=request", F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + _BREAK * 2)))
    metadata = beside("metadata", "application/warc-fields", F.concat(F.lit("page-id: "), number, F.lit(_BREAK)))
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    records = rows.select(F.explode(F.array(F.when(again, revisit).otherwise(response), request, metadata)).alias("value"))
    with large_write(pages.sparkSession):
        records.write.option("lineSep", _BREAK * 2).option("maxRecordsPerFile", 3 * per_file).option("compression", "gzip").text(path)


def _parsed(data: bytes) -> Iterator[tuple]:
    """The records of an archive file, by their declared lengths; one without a length has no content."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        stop = end + 4 + int(headers.get("content-length") or 0)
        block, at = data[end + 4 : stop], stop + 4
        kind = headers.get("warc-type")
        size = digest = None
        if kind in ("response", "revisit") and headers.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            if kind == "response":
                size, digest = len(block), base64.b32encode(hashlib.sha1(block).digest()).decode()
            else:
                told = [line.split(b":")[1] for line in head.lower().split(b"\r\n") if line.startswith(b"content-length:")]
                size, digest = int(told[0]) if told else None, headers.get("warc-payload-digest", "").rpartition(":")[2]
        yield (*(headers.get(h) for h in ("warc-record-id",)), kind, *(headers.get(h) for h in ("warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date")), size, digest, block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archive files in ``path``, plain or gzipped."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for data in batch.column("content"):
                for record in _parsed(data.as_py()):
                    rows.append(record)
                    size += len(record[-1]) + 500
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], names=_FIELDS)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], names=_FIELDS)

    schema = "record_id string, type string, concurrent_to string, refers_to string, url string, date string, payload_bytes long, payload_digest string, content binary"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id, url, date, response, request and metadata.

    Records belong together when they name the same record as concurrent, or are
    it.  ``response`` is the response or revisit record as a struct.  A capture
    that lacks a record has null there.
    """
    keyed = records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id"))
    main = keyed.filter("type IN ('response', 'revisit')").drop("concurrent_to", "record_id")
    text = F.col("content").cast("string")
    beside = (
        keyed.filter("type IN ('request', 'metadata')")
        .groupBy("capture_id")
        .agg(F.max(F.when(F.col("type") == "request", text)).alias("request"), F.max(F.when(F.col("type") == "metadata", text)).alias("metadata"))
    )
    response = F.when(F.col("type").isNotNull(), F.struct("type", "refers_to", "payload_bytes", "payload_digest", "content"))
    return main.join(beside, "capture_id", "full").select("capture_id", "url", "date", response.alias("response"), "request", "metadata")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``pages`` table written to archives and read back: how each page's content is kept."""
    path = os.path.join(work_path(spark), "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return captures(read_records(spark, path)).select(
        F.expr(r"try_cast(regexp_extract(metadata, 'page-id: (-?\\d+)', 1) AS long)").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.expr(r"try_cast(regexp_extract(response.refers_to, 'urn:page:(-?\\d+)', 1) AS long)").alias("refers_to"),
    )
