"""Web archives without repeated payloads.

Records are matched by the digest of their payload: only the headers are shuffled. One record of
each group of equal payloads is written as a response; the others become revisit records that name
it and carry no payload. Reading the archives joins revisits to the responses they refer to.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.staging import stage

_END = "\r\n"


def resolve_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Mark all but one of the pages with equal payloads as revisits.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Adds ``payload`` (null html: empty),
    ``digest``, ``payload_bytes``, ``row_no``, and for revisits ``original`` and ``original_row``.
    The largest ``page_id`` is the original, a null one only if there is no other; of rows that repeat one is. Smaller payloads than
    ``least_bytes`` are never revisits.
    """
    payload = F.coalesce("html", F.lit(""))
    numbered = pages.select("page_id", "url", payload.alias("payload")).withColumn("row_no", F.monotonically_increasing_id())
    raw = F.col("payload").cast("binary")
    numbered = numbered.withColumns({"digest": F.sha1(raw), "payload_bytes": F.octet_length("payload").cast("bigint")})
    # Row numbers differ when a table is read again in other splits, so they are written once.
    numbered = stage(numbered, "pages")
    headers = stage(numbered.where(F.col("payload_bytes") >= least_bytes).select("page_id", "row_no", "digest"), "headers")
    groups = headers.groupBy("digest").agg(F.max(F.struct("page_id", "row_no")).alias("first"), F.count("*").alias("n"))
    groups = stage(groups.where("n > 1").select("digest", F.col("first.page_id").alias("original"), F.col("first.row_no").alias("original_row")), "groups")
    revisits = stage(headers.join(groups, "digest").where("row_no <> original_row").select("row_no", "original", "original_row"), "revisits")
    return numbered.join(revisits, "row_no", "left")


def _record_id(page: str, row: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), F.col(row).cast("string"), F.lit(">"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write what ``resolve_revisits`` returns as gzip-compressed WARC 1.1 files with new headers."""
    revisit = F.col("original_row").isNotNull()
    address = F.regexp_replace("url", r"[\x00-\x20]+", "%20")
    http = F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}{_END}")
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("page_id", "row_no")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id("original", "original_row"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.concat_ws(_END, *lines), F.lit(_END + _END), block)
    # A record ends with two line ends, which are the separator of the text writer.
    records.select(record.alias("value")).write.option("lineSep", _END + _END).option("compression", "gzip").text(path)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``record_id``, ``record_type``, ``uri``, ``digest``, ``refers_to`` and
    ``payload``, which is empty for revisits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["warc-record-id", "warc-type", "warc-target-uri", "warc-payload-digest", "warc-refers-to"]
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for headers, block in parse_archive(io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())))):
                    payload = block.partition(b"\r\n\r\n")[2]
                    rows.append((*[headers.get(n) for n in names], payload))
                    held += len(payload)
                    if held > 4 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.binary()]
        names = ["record_id", "record_type", "uri", "digest", "refers_to", "payload"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    schema = "record_id string, record_type string, uri string, digest string, refers_to string, payload binary"
    return files.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every archived page with the size and digest of its full payload, which revisits take from
    the response they refer to: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to`` (a page id)."""
    records = read_archives(spark, path)
    page = lambda name: F.regexp_extract(name, r"urn:page:(-?\d*):", 1).try_cast("bigint")
    found = records.select("record_id", "record_type", "refers_to", F.octet_length("payload").cast("bigint").alias("n"), F.sha1("payload").alias("own"))
    found = stage(found, "records")
    responses = found.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("n").alias("full"), F.col("own").alias("digest"))
    revisits = found.where("record_type = 'revisit'").join(responses, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    own = found.where("record_type = 'response'").select(page("record_id"), "n", "own", "record_type", F.lit(None).cast("bigint"))
    return own.union(revisits.select(page("record_id"), "full", "digest", "record_type", page("refers_to"))).toDF(*columns)
