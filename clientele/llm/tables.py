"""Input tables and training splits of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels")


def split_of(key: Column, parts: int) -> Column:
    """A row's part, 0 to parts - 1, from the CRC-32 of its key written as text."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def training_rows(rows: DataFrame, key: str, most: int, held_out: int = 2) -> DataFrame:
    """About `most` rows at most, chosen by a hash of their key, without the held-out quarter of all keys."""
    rows = rows.where(split_of(F.col(key), 4) != held_out)
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
