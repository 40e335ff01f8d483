"""Shuffle a corpus into training shards without ever holding more than a bucket in memory.

Two-pass external shuffle: a seeded hash scatters the rows evenly over buckets that fit in
memory, then each bucket is shuffled by itself and written.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tables import documents

#: Bytes that a row counts besides its text.
ROW_BYTES = 16


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard that draws the highest number for this key.

    Each shard's draw depends on the key and that shard alone, so one more shard only takes
    rows to itself and moves none between the others.
    """
    draws = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 17, bucket_bytes: int = 64 << 20) -> None:
    """Write `doc_id` and `text` of every row below `path`, by `shard` and `bucket`, shuffled within each bucket.

    `place` is a row's place in its bucket. Null texts stay null and repeated rows stay
    repeated; other columns are left behind. A shard is cut into as many buckets as its bytes need.
    """
    rows = docs.select("doc_id", "text").withColumn("shard", shard_of(F.col("doc_id"), shards, seed))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    needed = {r["shard"]: -(-r["size"] // bucket_bytes) for r in rows.groupBy("shard").agg(F.sum(size).alias("size")).collect()}
    buckets = F.element_at(F.array(*[F.lit(needed.get(s, 1)) for s in range(shards)]), F.col("shard") + 1)
    scatter = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), buckets).cast("int")

    def shuffled(key: tuple, bucket: pa.Table) -> pa.Table:
        import numpy as np

        # in a fixed order first, so that a repeated task gives the same shuffle
        bucket = bucket.take(pa.array(np.argsort(bucket["doc_id"].to_numpy(), kind="stable")))
        order = np.random.default_rng([seed, *(k.as_py() for k in key)]).permutation(len(bucket))
        return bucket.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))

    (
        rows.withColumn("bucket", scatter)
        .groupBy("shard", "bucket")
        .applyInArrow(shuffled, "doc_id bigint, text string, shard int, bucket int, place bigint")
        .sortWithinPartitions("shard", "bucket", "place")
        .write.partitionBy("shard", "bucket")
        .parquet(path)
    )


def with_slots(rows: DataFrame) -> DataFrame:
    """Add `slot`, a row's place in its whole shard: that in its bucket, after all earlier buckets."""
    earlier = Window.partitionBy("shard").orderBy("bucket")
    before = rows.groupBy("shard", "bucket").agg(F.count("*").alias("_rows"))
    before = before.select("shard", "bucket", (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"))
    return rows.join(before, ["shard", "bucket"]).withColumn("slot", F.col("_before") + F.col("place")).drop("_before")


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 40, seed: int = 17) -> DataFrame:
    """Write the corpus as shuffled shards and report where each document went."""
    path = f"{ensure_checkpoint_dir(spark)}/shards-{uuid.uuid4().hex}"
    write_shards(documents(spark, data_dir), path, shards, seed)
    text = F.coalesce("text", F.lit(""))
    schema = "doc_id bigint, text string, place bigint, shard int, bucket int"
    rows = spark.read.schema(schema).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "bucket",
        "place",
        shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"),
    )
    return with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
