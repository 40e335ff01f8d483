"""Streaming jobs over invoice lines: maintained features, live segments and running quality counts.

Each job streams the ``invoice_lines`` Parquet files of ``data_dir``, runs until
everything available has been processed, and returns the maintained table.
State and checkpoints live under the shared checkpoint folder, so rerunning
resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path
from ..streaming import features_stream, quality_stream
from .model import segment_scorer
from .workspace import job_dir


def customer_features_stream(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Production customer features maintained while invoice lines stream in."""
    store = store or job_dir(spark, "features_stream", data_dir)
    lines = features_stream.invoice_line_stream(spark, table_path(data_dir, "invoice_lines"))
    features_stream.run_feature_stream(lines, store).awaitTermination()
    return features_stream.current_table(spark, store)


def score_segments_stream(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each customer's current segment from the saved model, kept up to date as lines stream in.

    A changed model starts anew, so that all customers are scored with the same one.
    """
    store = store or job_dir(spark, "segments_stream", data_dir, "scaler_stats", "centroids")
    lines = features_stream.invoice_line_stream(spark, table_path(data_dir, "invoice_lines"))
    features_stream.run_feature_stream(lines, store, scorer=segment_scorer(spark, data_dir)).awaitTermination()
    return features_stream.current_table(spark, store)


def line_quality_stream(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Running quality counts per invoice date text over the arriving lines."""
    store = store or job_dir(spark, "quality_stream", data_dir)
    lines = features_stream.invoice_line_stream(spark, table_path(data_dir, "invoice_lines"))
    quality_stream.run_quality_stream(lines, store).awaitTermination()
    return quality_stream.current_counts(spark, store)
