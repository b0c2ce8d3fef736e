"""Web archives in which equal pages are stored once.

Only headers are shuffled to find equal payloads. The page with the smallest id keeps
its payload as a response record; the others become revisit records that name it.
Readers resolve a revisit by joining it to the response it refers to.

Each record is a gzip member of its own, so a reader can start at any record's offset.
Spark's text writer, which reaches every store that Spark does, writes them byte by byte. It wants a
separator, which is an empty gzip member: readers unpack it to nothing. The files' names end in ``.txt``.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.tables import small_batches, table, written
from devpulse.session import work_dir

#: Shorter payloads are stored again: a revisit record would save nothing.
MIN_REVISIT_BYTES = 100
#: A file that has reached this size is ended; it is read by one task.
FILE_BYTES = 1 << 25
NO_RECORD = gzip.compress(b"", mtime=0)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, record_type string, refers_to long, digest string, payload binary"


def revisits(headers: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of each page whose payload a smaller page_id has too.

    ``headers`` has the ``page_id``, ``digest`` and ``bytes`` of each payload.
    """
    headers = headers.where(F.col("bytes") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    firsts = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    firsts = firsts.where("last > refers_to").select("digest", "refers_to")
    return headers.join(firsts, "digest").where("page_id > refers_to").distinct()


def _headers(*lines: Column) -> Column:
    """Header lines, without those that are null, and the blank line after them."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to WARC files.

    A null html is an empty payload; a null url leaves its header out. Records are named by
    ``page_id``; rows that repeat one get a record each, told apart by their payload's digest.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.unhex(F.sha2(F.encode(html, "UTF-8"), 256)).alias("digest")
    found = revisits(pages.select("page_id", digest, F.octet_length(html).alias("bytes")))
    rows = pages.select("page_id", "url", "html", digest).join(found, ["page_id", "digest"], "left")
    original = F.col("refers_to").isNull()
    http = _headers(
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.format_string("Content-Length: %d", F.octet_length(html)),
    )
    block = F.concat(http, F.when(original, html).otherwise(""))
    record = F.concat(
        _headers(
            F.lit("WARC/1.1"),
            F.when(original, "WARC-Type: response").otherwise("WARC-Type: revisit"),
            F.format_string("WARC-Record-ID: <urn:page:%d>", "page_id"),
            F.date_format(F.convert_timezone(None, F.lit("UTC"), F.current_timestamp()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
            F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
            F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.lower(F.hex("digest"))),
            F.when(~original, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
            F.when(~original, F.format_string("WARC-Refers-To: <urn:page:%d>", "refers_to")),
            F.lit("Content-Type: application/http; msgtype=response"),
            F.format_string("Content-Length: %d", F.octet_length("block")),
        ),
        F.col("block"),
        F.lit("\r\n\r\n"),
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 0
        for batch in small_batches(batches):
            members, files = [], []
            for text in batch.column(0):
                members.append(gzip.compress(text.as_buffer(), 6, mtime=0))
                files.append(size // FILE_BYTES)
                size += len(members[-1]) + len(NO_RECORD)
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary()), pa.array(files, pa.int32())], ["record", "file"])

    records = rows.withColumn("block", block).select(record.alias("record")).mapInArrow(packed, "record binary, file int")
    separator = {"encoding": "ISO-8859-1", "lineSep": NO_RECORD.decode("ISO-8859-1")}
    records.select(F.col("record").cast("string"), "file").write.partitionBy("file").options(**separator).format("text").save(folder)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an unpacked archive."""
    while stream.readline():  # the version
        headers = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Each record at ``folder``: ``page_id``, ``record_type``, ``refers_to``, ``digest`` and, for responses, ``payload``."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def page(name: str | None) -> int | None:
            return int(name.removeprefix("<urn:page:").rstrip(">")) if name else None

        for content in (value for batch in batches for value in batch.column(0)):
            rows, size = [], 0
            for headers, block in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                payload = block.partition(b"\r\n\r\n")[2] if headers["WARC-Type"] == "response" else None
                refers_to = page(headers.get("WARC-Refers-To"))
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                rows.append((page(headers["WARC-Record-ID"]), headers["WARC-Type"], refers_to, digest, payload))
                size += len(block)
                if size > 1 << 24:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "digest": pa.string(), "payload": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def payload_digests(records: DataFrame) -> DataFrame:
    """``records`` with the size and the digest of what each payload is, in its place."""
    size, digest = F.octet_length("payload").cast("long"), F.sha2("payload", 256)
    return records.withColumns({"payload_bytes": size, "payload_digest": digest}).drop("payload")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the archives and resolve each record's payload."""
    folder = work_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), folder)
    return resolved(payload_digests(read_archives(spark, folder)))


def resolved(records: DataFrame) -> DataFrame:
    """``records`` with the payload's size and digest of revisits taken from their responses.

    A response is found by its page_id and the digest that the revisit names.
    """
    records = written(records, "archive-records")
    responses = records.where("refers_to is null").select(
        F.col("page_id").alias("refers_to"), "digest", "payload_bytes", "payload_digest"
    ).dropDuplicates(["refers_to", "digest"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisit = records.where("refers_to is not null").drop("payload_bytes", "payload_digest").join(responses, ["refers_to", "digest"])
    return records.where("refers_to is null").select(columns).unionByName(revisit.select(columns))
