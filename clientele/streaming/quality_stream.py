"""Running data-quality counts per invoice date text over arriving lines.

A streaming aggregation keyed by the date text; Spark keeps the running counts
in its checkpointed state store, and each trigger writes the complete, small
result table under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.codes import is_digit_code, is_return
from ..functions.dates import is_valid_day_text
from ..session import path_exists


def quality_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("customer_id").isNull()).alias("no_customer"),
        F.count_if(is_return(F.col("invoice_no"))).alias("returns"),
        F.count_if(F.col("unit_price") == 0).alias("zero_price"),
        F.count_if(~is_digit_code(F.col("stock_code"))).alias("non_numeric_code"),
    )


def run_quality_stream(lines: DataFrame, store: str, available_now: bool = True) -> StreamingQuery:
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("valid_date", is_valid_day_text(F.col("invoice_date"))).write.mode("overwrite").parquet(
            f"{store}/counts/batch_id={batch_id}"
        )

    w = (
        quality_counts(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{store}/checkpoint")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/counts"
    if not path_exists(spark, path):
        raise RuntimeError(f"no quality counts under {store}")
    all_batches = spark.read.parquet(path)
    last = all_batches.agg(F.max("batch_id")).collect()[0][0]
    return all_batches.filter(F.col("batch_id") == last).drop("batch_id")
