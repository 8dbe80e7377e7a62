"""A WARC archive that stores equal payloads once.

The archive is two tables in one folder.  ``payloads`` holds each different
payload under its SHA-256.  ``records`` holds the exact head of every
record, from its version line to the blank line before the payload, and the
payload's key.  Joining them gives the original records back, byte by byte,
and every payload read is checked against its key.

Of captures with equal payloads the one with the largest page id is the
response and the others are revisits of it.  Null payloads count as empty.
Rows that repeat a page make a record each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.texts import read_corpus
from surgeline.plans.io import write_and_read, write_table
from surgeline.session import run_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 base32 digits: five hexadecimal digits make four of them."""
    digest = F.sha1(payload)
    fives = [F.conv(F.substring(digest, i, 5), 16, 10).cast("int") for i in range(1, 41, 5)]
    digits = [F.substring(F.lit(_BASE32), F.shiftright(five, shift).bitwiseAND(31) + 1, F.lit(1))
              for five in fives for shift in (15, 10, 5, 0)]
    return F.concat(*digits)


def _head(captured_at: str) -> Column:
    """Head of a record: WARC fields, then the HTTP head that its block starts with."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("refers_to").isNotNull()
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("record"), F.lit(">"))),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        ("WARC-Profile", F.when(revisit, _PROFILE)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string")),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields]
    return reduce(F.concat, [F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), http])


def write_archive(pages: DataFrame, folder: str, captured_at: str, min_revisit_bytes: int = 0) -> str:
    """Archive ``pages`` (page_id, url, html) in ``folder``; payloads below ``min_revisit_bytes`` are never revisits."""
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    bodies = pages.select("page_id", "url", payload.alias("payload")).withColumn("key", F.unhex(F.sha2("payload", 256)))
    write_table(bodies.select("key", "payload").dropDuplicates(["key"]), f"{folder}/payloads")
    captures = write_and_read(spark, bodies.select(
        "page_id", "url", "key", F.length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"),
        # Page id and a number that tells repeated rows apart.
        F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                 F.monotonically_increasing_id().cast("string")).alias("record")), "captures")
    responses = (captures.groupBy("key").agg(F.max(F.struct("page_id", "record")).alias("response"))
                 .select("key", F.col("response.record").alias("response")))
    revisit = (F.col("record") != F.col("response")) & (F.col("bytes") >= min_revisit_bytes)
    records = captures.join(responses, "key").withColumn("refers_to", F.when(revisit, F.col("response")))
    write_table(records.select(_head(captured_at).alias("head"), "key"), f"{folder}/records")
    return folder


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's head and full payload; a payload that doesn't match its key fails the read."""
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = payloads.withColumn("payload", F.when(F.unhex(F.sha2("payload", 256)) == F.col("key"), F.col("payload"))
                                .otherwise(F.raise_error(F.lit("a payload is damaged")).cast("binary")))
    return spark.read.parquet(f"{folder}/records").join(sound, "key").select("head", "payload")


def record_field(head: Column | str, name: str) -> Column:
    """Value of one WARC field in a record's head, null if it has none."""
    found = F.regexp_extract(head, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def record_bytes(head: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file."""
    return F.concat(head.cast("binary"), F.when(record_field(head, "WARC-Type") == "response", payload)
                    .otherwise(F.lit(b"")), F.lit(b"\r\n\r\n"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each page's record."""
    folder = write_archive(read_corpus(spark, base_dir, "pages"), run_dir(spark, "archive"), "2026-01-01T00:00:00Z")
    page = lambda field: F.regexp_extract(record_field("head", field), r"page:(-?\d+):", 1).try_cast("long")
    return read_archive(spark, folder).select(
        page("WARC-Record-ID").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), record_field("head", "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"))
