"""Standardization and min-max scaling as native column expressions.

Statistics come from one aggregation returned as a struct-valued scalar
subquery, so scaling adds one small job and no join. A saved scaler is a table
of (feature, mean, std) rows, read back as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def population_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, mean, std) with the population standard deviation, one row per column."""
    stats = df.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std")).alias(c) for c in cols])
    return stats.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).mean.alias("mean"), F.col(c)["std"].alias("std")) for c in cols]))
    )


def standardize(df: DataFrame, cols: list[str], keep: list[str], prefix: str = "z_") -> DataFrame:
    """z = (x − mean) / std over ``df`` itself, population std, a zero std counting as 1."""
    stats = df.agg(F.struct(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in cols])).scalar()
    exprs = []
    for c in cols:
        s = stats[c]["s"]
        exprs.append(((F.col(c) - stats[c]["m"]) / F.when(s == 0, F.lit(1.0)).otherwise(s)).alias(prefix + c))
    return df.select(*keep, *exprs)


def standardize_with(df: DataFrame, stats: dict[str, tuple[float, float]], cols: list[str], keep: list[str], prefix: str = "z_") -> DataFrame:
    """z-scores from saved statistics {feature: (mean, std)}; a zero std counts as 1."""
    exprs = []
    for c in cols:
        mean, std = stats[c]
        exprs.append(((F.col(c) - F.lit(float(mean))) / F.lit(float(std) if std else 1.0)).alias(prefix + c))
    return df.select(*keep, *exprs)


def collect_stats(stats_df: DataFrame) -> dict[str, tuple[float, float]]:
    """A saved scaler's rows as a dict; the table holds one row per model input."""
    return {r["feature"]: (r["mean"], r["std"]) for r in stats_df.collect()}


def minmax_scale(df: DataFrame, scaled: list[str], raw: list[str], keep: list[str]) -> DataFrame:
    """(x − min) / (max − min) for ``scaled`` columns (0 when constant); ``raw`` columns copied."""
    stats = df.agg(F.struct(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in scaled])).scalar()
    exprs = []
    for c in scaled:
        lo, hi = stats[c]["lo"], stats[c]["hi"]
        exprs.append(
            F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo).cast("double") / (hi - lo).cast("double")).alias(c)
        )
    return df.select(*keep, *exprs, *raw)
