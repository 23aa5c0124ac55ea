"""Write web pages as WARC archives, with repeated payloads as revisit records, and read them back.

Only headers are shuffled to find repeats: page id, payload digest and length.
Among pages with equal payloads of at least ``min_bytes`` bytes, the one with
the largest id is written as a response and the others as revisits that refer
to it.  Every record gets fresh headers.

The archives are written by Spark's text writer: one row is one record, and the
two empty lines that end a WARC record are the line separator.  So the files
are committed by task, and a lost executor leaves none half written.  Reading
takes whole files of at most ``FILE_RECORDS`` records, finds records by their
Content-Length, and joins revisits to the responses that they refer to.

A NULL payload is an empty one.  Payloads shorter than ``min_bytes`` are always
responses.  Rows with a NULL page id cannot be referred to, so they are always
responses.  Copies of a row are responses both where they hold the largest id.
Line ends in URLs are written percent-encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.session import scratch_folder
from breachlens.sources.tables import read_table

MIN_BYTES = 1000
FILE_RECORDS = 2000
END = "\r\n\r\n"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
ID = "urn:page:"


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Pages to write as revisits, from headers (page_id, url, payload_digest, payload_bytes).

    Returns page_id and payload_digest, which together tell pages apart, with
    refers_to and refers_to_url.
    """
    long = headers.where((F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull())
    first = long.groupBy("payload_digest", "payload_bytes").agg(
        F.max(F.struct("page_id", "url")).alias("first"), F.min("page_id").alias("_least")).where("_least < first.page_id").select(
        "payload_digest", "payload_bytes", F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_to_url"))
    return (long.join(first, ["payload_digest", "payload_bytes"]).where(F.col("page_id") < F.col("refers_to"))
            .select("page_id", "payload_digest", "refers_to", "refers_to_url").distinct())


def record_id(page_id: Column) -> Column:
    """Record id of a page and its payload; a new one where the page has no id."""
    digits = F.md5(F.concat_ws("/", page_id.cast("string"), "payload_digest").cast("binary"))
    own = F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), F.when(page_id.isNull(), F.uuid()).otherwise(own), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_BYTES) -> None:
    """Write pages (page_id, url, html) as gzipped WARC files in the new folder ``path``."""
    body = F.coalesce(F.col("html"), F.lit(""))
    written_url = F.regexp_replace(F.regexp_replace(F.col("url"), "\r", "%0D"), "\n", "%0A")
    full = pages.select("page_id", written_url.alias("url"), body.alias("html"), F.sha1(body.cast("binary")).alias("payload_digest"),
                        F.octet_length(body).cast("long").alias("payload_bytes"))
    revisits = resolve_revisits(full.select("page_id", "url", "payload_digest", "payload_bytes"), min_bytes)
    rows = full.join(revisits, ["page_id", "payload_digest"], "left")
    again = F.col("refers_to").isNotNull()

    def line(name: str, value, when=None):
        text = F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
        return F.coalesce(text if when is None else F.when(when, text), F.lit(""))

    kept = F.when(again, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Refers-To", record_id(F.col("refers_to")), again),
        line("WARC-Refers-To-Target-URI", F.col("refers_to_url"), again),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), again),
        line("X-Page-ID", F.concat(F.lit(ID), F.col("page_id").cast("string"))),
        line("X-Refers-To-Page", F.concat(F.lit(ID), F.col("refers_to").cast("string"))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length(kept).cast("string")),
        F.lit("\r\n"), kept)
    (rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _records(content: bytes) -> Iterator[tuple]:
    """The records of one uncompressed archive."""
    at = 0
    while at < len(content):
        stop = content.index(END.encode(), at)
        head = dict(x.split(": ", 1) for x in content[at:stop].decode().split("\r\n")[1:])
        begin = stop + len(END)
        at = begin + int(head["Content-Length"])
        page, refers = (int(x[len(ID):]) if (x := head.get(name)) else None for name in ("X-Page-ID", "X-Refers-To-Page"))
        yield (page, head.get("WARC-Target-URI"), head["WARC-Type"], at - begin,
               head["WARC-Payload-Digest"].removeprefix("sha1:"), refers, content[begin:at])
        at += len(END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, as written: revisits have an empty payload."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        for batch in batches:
            for content in batch.column(0):
                rows = list(_records(gzip.decompress(content.as_py())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows
                    else [pa.array([], f.type) for f in schema], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORDS)


def resolved(records: DataFrame) -> DataFrame:
    """Records with the length and digest of the full payload, recomputed from the response's bytes."""
    responses = records.where("record_type = 'response'").select(
        "page_id", "url", "record_type", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), F.lit(None).cast("long").alias("refers_to"))
    originals = responses.where("page_id is not null").select(
        F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload", "payload_bytes")
    return responses.unionByName(revisits.join(originals, ["refers_to", "payload_digest"]))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every row of ``pages``, read the archives back and describe each page's record."""
    path = scratch_folder(spark, "warc")
    write_archives(read_table(spark, base_dir, "pages"), path)
    return resolved(read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
