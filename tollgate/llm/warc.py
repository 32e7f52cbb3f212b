"""WARC archives of web pages, written and read as rows of record segments.

A payload is cut into numbered segments, so no task holds more than one segment of
an oversized page at a time; the checksum of a whole payload is carried from
segment to segment. Spark's text writer lays the records down as they stand in a
WARC file, on any file system. Pages with equal payloads are stored once, and the
others revisit them.
"""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.store import stored

SEGMENT_CHARS = 1 << 20
#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
VERSION, END = "WARC/1.1\r\n", "\r\n\r\n"


def segments(pages: DataFrame, most: int = SEGMENT_CHARS) -> DataFrame:
    """Segments of each page's ``html`` in order, as ``segment`` with its ``number`` and the total ``of``.

    A payload is also cut inside any text that looks like the start of a record.
    """
    parts = F.split(F.coalesce("html", F.lit("")), r"(?<=WARC/1\.1\r)(?=\n)")
    cut = F.flatten(F.transform(parts, lambda p: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length(p) - 1) / most)).cast("int")), lambda k: F.substring(p, k * most + 1, F.lit(most)))))
    others = [c for c in pages.columns if c != "html"]
    return (pages.select(*others, cut.alias("cut")).select(*others, F.size("cut").alias("of"), F.posexplode("cut").alias("place", "segment"))
            .select(*others, (F.col("place") + 1).alias("number"), "of", "segment"))


def _digest(rows: DataFrame) -> DataFrame:
    """Size and checksum of payloads, from segments that stand in order."""

    def run(batches):
        whole, size = None, 0
        for batch in batches:
            ids, sizes, digests = [], [], []
            for page, number, of, segment in zip(*(batch.column(c).to_pylist() for c in ("page_id", "number", "of", "segment")), strict=True):
                if number == 1:
                    whole, size = hashlib.sha1(usedforsecurity=False), 0
                raw = segment.encode()
                whole.update(raw)
                size += len(raw)
                if number == of:
                    ids.append(page)
                    sizes.append(size)
                    digests.append(whole.hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("page_id").type), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], ["page_id", "payload_bytes", "payload_digest"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.select("page_id", "number", "of", "segment").mapInArrow(run, f"page_id {kind}, payload_bytes long, payload_digest string")


def digests(rows: DataFrame) -> DataFrame:
    """Size and checksum of each payload. Only pages of several segments leave the JVM."""
    one = rows.where("of = 1").select("page_id", F.octet_length("segment").cast("long").alias("payload_bytes"), F.sha1(F.col("segment").cast("binary")).alias("payload_digest"))
    return one.union(_digest(rows.where("of > 1")))


def write_warc(pages: DataFrame, path: str, most: int = SEGMENT_CHARS, written: str | None = None) -> None:
    """Write one record for each page (page_id, url, html); null html is an empty payload.

    Of pages with equal payloads the one with the largest id holds the payload.
    Page ids must be distinct and not null. ``written`` is the time in the headers.
    """
    written = written or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    sums = stored(digests(segments(pages.select("page_id", "html"), most)), "payload-digests")
    holders = sums.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest").agg(F.max("page_id").alias("holder"))
    plan = sums.join(holders, "payload_digest", "left").withColumn("refers_to", F.expr("case when holder <> page_id then holder end")).drop("holder")
    html = F.when(F.col("refers_to").isNull(), F.col("html")).alias("html")
    rows = segments(pages.select("page_id", "url", "html").join(plan, "page_id").select("page_id", "url", *plan.columns[:1], "payload_bytes", "refers_to", html), most)

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    def uri(page: str, *more) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), *more, F.lit(">"))

    later = F.col("number") > 1
    kind = F.when(F.col("refers_to").isNotNull(), "revisit").when(later, "continuation").otherwise("response")
    rows.select(F.concat(
        F.lit(VERSION),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.when(later, uri("page_id", F.lit(":"), F.col("number").cast("string"))).otherwise(uri("page_id"))),
        line("WARC-Date", F.lit(written)),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Refers-To", uri("refers_to")),
        line("WARC-Segment-Number", F.when(F.col("of") > 1, F.col("number"))),
        line("WARC-Segment-Origin-ID", F.when(later, uri("page_id"))),
        line("Payload-Length", F.col("payload_bytes")),
        line("Segments", F.col("of")),
        line("Content-Length", F.octet_length("segment")),
        F.lit("\r\n"),
        F.col("segment"),
    ).alias("value")).write.option("lineSep", END).text(path, compression="gzip")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of archives written here: page_id, number, of, record_type, refers_to, url, header values and the segment."""
    rows = spark.read.option("lineSep", VERSION).text(path).where("value <> ''")
    head = F.substring_index("value", END, 1)
    rows = rows.select(F.str_to_map(F.regexp_replace(head, ": ", "\n"), F.lit("\r\n"), F.lit("\n")).alias("h"), F.expr("substring(value, length(substring_index(value, '\\r\\n\\r\\n', 1)) + 5)").alias("rest"))
    page = lambda name: F.regexp_extract(F.col("h")[name], "<urn:page:([^:>]*)", 1)
    return rows.select(
        page("WARC-Record-ID").alias("page_id"),
        F.coalesce(F.col("h")["WARC-Segment-Number"].cast("int"), F.lit(1)).alias("number"),
        F.col("h")["Segments"].cast("int").alias("of"),
        F.col("h")["WARC-Type"].alias("record_type"),
        F.when(F.col("h")["WARC-Type"] == "revisit", page("WARC-Refers-To")).alias("refers_to"),
        F.col("h")["WARC-Target-URI"].alias("url"),
        F.col("h")["Payload-Length"].cast("long").alias("payload_length"),
        F.substring(F.col("h")["WARC-Payload-Digest"], 6, 40).alias("digest"),
        F.expr("substring(rest, 1, length(rest) - 4)").alias("segment"),
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per page in the archives: size and checksum of its payload as read, and the page it revisits.

    A revisit has the size and checksum in its headers, as its payload is with another page.
    """
    records = read_warc(spark, path)
    long = records.where("of > 1").repartition("page_id").sortWithinPartitions("page_id", "number")
    read = digests(records.where("of = 1 and record_type <> 'revisit'")).union(_digest(long))
    held = read.select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    again = records.where("record_type = 'revisit'").select(F.col("page_id").cast("long"), F.col("payload_length"), "digest", "record_type", F.col("refers_to").cast("long"))
    return held.union(again)
