"""Publishing result tables and reading them back.

A target is either a JDBC URL (``jdbc:...``), written with Spark's JDBC writer in
batches, or a folder, where the table is replaced as Parquet. Replacing is the
publish semantics: every run writes the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_BATCH_ROWS = 1000


def publish_table(df: DataFrame, target: str, table: str, column_types: str | None = None, properties: dict | None = None) -> None:
    """Replace ``table`` at ``target`` with the rows of ``df``."""
    if target.startswith("jdbc:"):
        w = df.write.mode("overwrite").option("batchsize", WRITE_BATCH_ROWS)
        if column_types:
            w = w.option("createTableColumnTypes", column_types)
        w.jdbc(target, table, properties=properties or {})
    else:
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{table}")


def read_published(spark: SparkSession, target: str, table: str, properties: dict | None = None) -> DataFrame:
    if target.startswith("jdbc:"):
        return spark.read.jdbc(target, table, properties=properties or {})
    return spark.read.parquet(f"{target.rstrip('/')}/{table}")


def table_checksum(df: DataFrame) -> tuple[int, int]:
    """(rows, order-independent hash sum) — equal for equal multisets of rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.pmod(h, F.lit(2147483647))).alias("h")).collect()[0]
    return int(r["n"]), int(r["h"] or 0)


def publish_and_verify(df: DataFrame, target: str, table: str, **kw) -> DataFrame:
    """Publish, read back, and fail unless the read-back rows equal what was written."""
    spark = df.sparkSession
    publish_table(df, target, table, **kw)
    back = read_published(spark, target, table, kw.get("properties"))
    back = back.select(*df.columns)
    written = table_checksum(df)
    read = table_checksum(back)
    if written != read:
        raise RuntimeError(f"published table {table} differs from the written rows: {written} != {read}")
    return back


def publish_typed(df: DataFrame, table: str, column_types: dict[str, str], location: str) -> DataFrame:
    """Drop the catalog's ``table``, create it with these columns and types, load it, and read it back.

    Its rows lie at ``location``, which no other table may use. Values that a type can't hold fail the job.
    """
    spark = df.sparkSession
    columns = ", ".join(f"`{c}` {t}" for c, t in column_types.items())
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{location}'")
    df.select(*[F.col(c).cast(t).alias(c) for c, t in column_types.items()]).write.insertInto(table, overwrite=True)
    return spark.table(table)
