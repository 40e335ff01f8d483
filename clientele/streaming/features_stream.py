"""Customer features (and segments) maintained while invoice lines stream in.

Each micro-batch is reduced to compact state: one row per (customer, invoice,
kind) with its partial sums and date range, and the distinct (customer,
product) pairs of purchases. Both are written under the batch id, so a batch
that is replayed after a restart overwrites its own output instead of adding to
it, and Structured Streaming's checkpoint records which input was handled.

Customers touched by a batch are recomputed from that state (never from raw
lines); every other customer keeps its row, with recency shifted when the
latest purchase date moves. Each batch writes a new table version and then
records it, so readers always see a complete version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import features as feat
from ..operators.clean import prod_lines
from ..session import path_exists
from ..sources.tables import INVOICE_SCHEMA

INVOICE_STATE_SCHEMA = (
    "customer_id bigint, invoice_no string, is_return boolean, lines bigint, value decimal(38,4), "
    "quantity bigint, first_day date, last_day date"
)


# Files that one micro-batch takes in, so that a long backlog arrives in steps.
FILES_PER_TRIGGER = 100


def invoice_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Invoice lines of a Parquet table, which is a single file or a folder where files arrive."""
    pattern = f"{path[:-1]}[{path[-1]}]"  # a plain path may only be a folder, what a pattern matches also a file
    return spark.readStream.schema(INVOICE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern)


def _latest(spark: SparkSession, store: str, before: int) -> tuple[int | None, object]:
    path = f"{store}/versions"
    if not path_exists(spark, path):
        return None, None
    row = spark.read.parquet(path).filter(F.col("batch_id") < before).orderBy(F.desc("batch_id")).first()
    return (None, None) if row is None else (row["batch_id"], row["anchor"])


def _customer_aggregates(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """The per-customer aggregates of the feature job, from invoice-level state and product pairs."""
    per_invoice = invoices.groupBy("customer_id", "invoice_no", "is_return").agg(
        F.sum("lines").alias("lines"),
        F.sum("value").alias("value"),
        F.sum("quantity").alias("quantity"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    p = ~F.col("is_return")
    agg = per_invoice.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(p, F.col("lines"))), F.lit(0)).alias("purchase_lines"),
        F.sum(F.when(p, F.col("value"))).alias("gross_dec"),
        F.sum(F.when(p, F.col("quantity"))).alias("total_items"),
        F.min(F.when(p, F.col("first_day"))).alias("first_day"),
        F.max(F.when(p, F.col("last_day"))).alias("last_day"),
        F.count_if(p).alias("frequency"),
        F.sum(F.when(~p, F.col("value"))).alias("return_dec"),
        F.count_if(~p).alias("return_orders"),
    )
    uniq = products.distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("unique_products"))
    return agg.join(uniq, "customer_id", "left").withColumn("unique_products", F.coalesce("unique_products", F.lit(0)))


def update_features(batch: DataFrame, batch_id: int, store: str, scorer: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Fold one micro-batch of invoice lines into the maintained table under ``store``."""
    spark = batch.sparkSession
    cleaned = prod_lines(batch).persist()
    invoices = cleaned.groupBy("customer_id", "invoice_no", "is_return").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("value").cast("decimal(38,4)").alias("value"),
        F.sum("quantity").alias("quantity"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    products = cleaned.filter(~F.col("is_return")).select("customer_id", "stock_code").distinct()
    invoices.write.mode("overwrite").parquet(f"{store}/invoices/batch_id={batch_id}")
    products.write.mode("overwrite").parquet(f"{store}/products/batch_id={batch_id}")
    batch_anchor = cleaned.filter(~F.col("is_return")).agg(F.max("day")).collect()[0][0]
    cleaned.unpersist()

    prev, old_anchor = _latest(spark, store, batch_id)
    anchor = max([a for a in (old_anchor, batch_anchor) if a is not None], default=None)
    affected = spark.read.parquet(f"{store}/invoices/batch_id={batch_id}").select("customer_id").distinct()
    state_inv = spark.read.schema(INVOICE_STATE_SCHEMA + ", batch_id int").parquet(f"{store}/invoices").filter(
        F.col("batch_id") <= batch_id
    )
    state_prod = spark.read.schema("customer_id bigint, stock_code string, batch_id int").parquet(f"{store}/products").filter(
        F.col("batch_id") <= batch_id
    )
    agg = _customer_aggregates(
        state_inv.join(affected, "customer_id", "left_semi"),
        state_prod.join(affected, "customer_id", "left_semi").select("customer_id", "stock_code"),
    )
    fresh = feat.features_from_aggregates(agg, F.lit(anchor), True).select(*feat.FEATURE_COLUMNS)
    if scorer is not None:
        fresh = scorer(fresh)
    if prev is None:
        table = fresh
    else:
        shift = (anchor - old_anchor).days if old_anchor is not None and anchor is not None else 0
        old = spark.read.parquet(f"{store}/table/version={prev}")
        kept = old.join(affected, "customer_id", "left_anti").withColumn(
            "recency_days", (F.col("recency_days") + F.lit(shift)).cast("int")
        )
        table = kept.unionByName(fresh)
    table.write.mode("overwrite").parquet(f"{store}/table/version={batch_id}")
    spark.createDataFrame([(batch_id, anchor)], "batch_id int, anchor date").write.mode("overwrite").parquet(
        f"{store}/versions/batch_id={batch_id}"
    )


def run_feature_stream(
    lines: DataFrame, store: str, scorer: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the maintenance query; its checkpoint lives in ``store/checkpoint``."""
    w = lines.writeStream.foreachBatch(lambda df, bid: update_features(df, bid, store, scorer)).option(
        "checkpointLocation", f"{store}/checkpoint"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The latest complete version of the maintained table."""
    latest, _ = _latest(spark, store, 1 << 62)
    if latest is None:
        raise RuntimeError(f"no version of the maintained table under {store}")
    return spark.read.parquet(f"{store}/table/version={latest}")
