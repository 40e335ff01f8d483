"""Readers for the shop's tables, stored as Parquet under one folder.

Each reader names its columns explicitly so that Catalyst prunes the scan to
what a job uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

INVOICE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_date string, unit_price double, customer_id bigint, country string"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales export: one row per invoice line, no key, dirty on purpose."""
    return read_table(spark, data_dir, "invoice_lines").select(*INVOICE_COLUMNS)


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later CSV deliveries: one row per delivered file with its raw bytes."""
    return read_table(spark, data_dir, "export_files").select("file_name", "exported_at", "content")


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved standardizer: training mean and population std per model input."""
    return read_table(spark, data_dir, "scaler_stats").select("feature", "mean", "std")


def centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved segment centroids in standardized units."""
    return read_table(spark, data_dir, "centroids")
