"""A content-addressed web archive: WARC records whose equal payloads are stored once.

Payload bytes lie in one table under their SHA-256; the exact header bytes of every record
lie in another. Joining the two gives back each original record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table

PAYLOAD_SCHEMA = "key string, payload binary"
RECORD_SCHEMA = "page_id bigint, header binary, key string"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32 (RFC 4648): four letters for every five hexadecimal digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    """A record's name, made from its page alone."""
    h = F.md5(page_id.cast("string").cast("binary"))
    cut = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, i, n) for i, n in cut]), F.lit(">"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record for each row of `page_id`, `url`, `html` below `path`.

    Of records with equal payloads of at least `least_bytes` bytes, the one with the largest
    page_id is the response and the others revisit it; smaller payloads are all responses.
    A null html is an empty payload, a null url leaves out the address, and a row repeated
    under the largest page_id is a response each time. Line breaks in an address are percent-encoded.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("key", F.sha2("payload", 256))
    rows.select("key", "payload").dropDuplicates(["key"]).write.option("compression", "zstd").parquet(f"{path}/payloads")

    heads = rows.select(
        "page_id", "url", "key", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("digest")
    )
    latest = heads.groupBy("key").agg(F.max("page_id").alias("latest"))
    revisit = (F.col("bytes") >= least_bytes) & (F.col("page_id") != F.col("latest"))
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(revisit, line("WARC-Refers-To", _record_id(F.col("latest")))),
        F.when(revisit, line("WARC-Refers-To-Page", F.col("latest").cast("string"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        line("Content-Length", F.col("bytes").cast("string")),
        F.lit("\r\n"),
    )
    records = heads.join(latest, "key").select("page_id", header.cast("binary").alias("header"), "key")
    records.write.option("compression", "zstd").parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: `page_id`, its `header`, its `payload`, and facts read from both.

    The payload's size and digest come from the stored bytes, whose SHA-256 must equal their key;
    a damaged payload stops the job.
    """
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("key"), F.octet_length("payload").cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("key"))).cast("long")
    )
    payloads = payloads.select("key", "payload", sound.alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    head = F.col("header").cast("string")
    field = lambda name: F.regexp_extract(head, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{path}/records")
    records = records.select(
        "page_id",
        "header",
        "key",
        field("WARC-Type").alias("record_type"),
        F.nullif(field("WARC-Refers-To-Page"), F.lit("")).cast("long").alias("refers_to"),
    )
    return records.join(payloads, "key").drop("key")


def original_records(archive: DataFrame) -> DataFrame:
    """The records as they stand in a WARC file: header, payload and two line breaks."""
    return archive.select("page_id", F.concat("header", "payload", F.lit(b"\r\n\r\n")).alias("record"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and say what each record holds."""
    path = f"{ensure_checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
