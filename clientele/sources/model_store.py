"""Saved segment models: a scaler table and a centroid table, both Parquet.

The scaler holds (feature, mean, std); the centroids hold one row per cluster
with the centroid in standardized units. These are the same shapes as the shop's
saved-model tables, so a model trained here and one delivered from elsewhere
load the same way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def save_model(spark: SparkSession, path: str, stats: dict[str, tuple[float, float]], features: list[str], centers: np.ndarray) -> None:
    scaler = spark.createDataFrame(
        [(f, float(stats[f][0]), float(stats[f][1])) for f in features], "feature string, mean double, std double"
    )
    cols = ", ".join(f"{f} double" for f in features)
    cents = spark.createDataFrame(
        [(j, *[float(v) for v in centers[j]]) for j in range(len(centers))], f"cluster int, {cols}"
    )
    scaler.coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler_stats")
    cents.coalesce(1).write.mode("overwrite").parquet(f"{path}/centroids")


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/scaler_stats"), spark.read.parquet(f"{path}/centroids")


def centers_from(centroids: DataFrame, features: list[str]) -> tuple[list[int], np.ndarray]:
    """Cluster numbers and centroid matrix, ordered by cluster; the table is one row per cluster."""
    rows = sorted(centroids.collect(), key=lambda r: r["cluster"])
    return [r["cluster"] for r in rows], np.array([[r[f] for f in features] for r in rows], dtype=np.float64)
