"""Cluster profiles, cluster scoring and naming, and champion flags.

Customer-level inputs are reduced to one row per cluster by a grouped
aggregation first; everything after that works on the tiny cluster table, where
windows without a partition key are harmless. Cluster tables joined back to
customers are broadcast: they hold one row per cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from .quantiles import exact_quantiles

# Segment names by rank position; every later position is "Lost".
SEGMENT_NAMES = ["Champions", "High Value Customers", "Potential Loyalists", "At Risk"]
LAST_SEGMENT = "Lost"

# Tier labels of the three best clusters by min-max score.
TOP_TIERS = ["Rankers", "Fortes Candidatos", "Consideráveis"]

# Score tiers of the segment overview: at least 0.8 is top, at least 0.5 strong.
TOP_TIER_SCORE = 0.8
STRONG_TIER_SCORE = 0.5

# Metrics ranked across clusters, with recency inverted (fewer days is better).
RANK_METRICS = [
    ("avg_ticket", "rank_ticket", False),
    ("avg_frequency", "rank_frequency", False),
    ("avg_recency_days", "rank_recency", True),
    ("avg_unique_products", "rank_products", False),
]



def _all() -> Window:
    """A window over the whole (tiny) cluster table."""
    return Window.partitionBy()


def cluster_profile_basic(seg: DataFrame) -> DataFrame:
    """Size, total and mean revenue, mean recency and frequency and revenue share, rounded half-even to 2 places."""
    prof = seg.groupBy("cluster").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("gross_revenue").alias("total_gross_revenue"),
        F.avg("gross_revenue").alias("avg_gross_revenue"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
    )
    return prof.select(
        "cluster",
        "customer_count",
        round_half_even(F.col("total_gross_revenue")).alias("total_gross_revenue"),
        round_half_even(F.col("avg_gross_revenue")).alias("avg_gross_revenue"),
        round_half_even(F.col("avg_recency_days")).alias("avg_recency_days"),
        round_half_even(F.col("avg_frequency")).alias("avg_frequency"),
        round_half_even(100.0 * F.col("total_gross_revenue") / F.sum("total_gross_revenue").over(_all())).alias("perc_revenue"),
    )


def cluster_profile(seg: DataFrame) -> DataFrame:
    """Size, revenue, median ticket, mean behaviour, shares and revenue per customer, unrounded.

    ``avg_ticket`` is the exact median of the customers' tickets (computed
    without holding a cluster's values in one task) and
    ``avg_recency_days`` the mean of ``recency_days``; the names follow the report.
    """
    medians = exact_quantiles(seg, ["cluster"], "avg_ticket", [0.5], ["avg_ticket"])
    prof = seg.groupBy("cluster").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("gross_revenue").alias("total_gross_revenue"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("unique_products").alias("avg_unique_products"),
        F.avg("return_rate").alias("return_rate"),
        F.avg("revenue_velocity").alias("revenue_velocity"),
    )
    prof = prof.join(medians, "cluster", "left")
    return prof.select(
        "cluster",
        "customer_count",
        "total_gross_revenue",
        "avg_ticket",
        "avg_recency_days",
        "avg_frequency",
        "avg_unique_products",
        "return_rate",
        "revenue_velocity",
        (100.0 * F.col("customer_count") / F.sum("customer_count").over(_all())).alias("perc_customers"),
        (F.col("total_gross_revenue") / F.col("customer_count")).alias("revenue_per_customer"),
        (100.0 * F.col("total_gross_revenue") / F.sum("total_gross_revenue").over(_all())).alias("perc_revenue"),
    )


def _cv(metric: str) -> Column:
    return F.try_divide(F.stddev_samp(metric).over(_all()), F.avg(metric).over(_all()))


def cv_weights(profile: DataFrame) -> DataFrame:
    """Coefficient of variation of four cluster metrics across clusters, scaled to sum to one."""
    metrics = [m for m, _, _ in RANK_METRICS]
    cvs = profile.agg(*[F.try_divide(F.stddev_samp(m), F.avg(m)).alias(m) for m in metrics])
    total = sum((F.col(m) for m in metrics), F.lit(0.0))
    return cvs.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).alias("cv"), F.try_divide(F.col(m), total).alias("weight"))
                    for m in metrics
                ]
            )
        )
    )


def pct_rank(metric: str) -> Column:
    """Average 1-based ascending rank among clusters (ties share their mean rank) divided by their number."""
    ties = F.count(F.lit(1)).over(Window.partitionBy(metric))
    return (F.rank().over(Window.orderBy(metric)) + (ties - 1) / 2.0) / F.count(F.lit(1)).over(_all())


def rank_clusters(profile: DataFrame) -> DataFrame:
    """Score = Σ CV weight × percentile rank (recency inverted); position 0 is the best cluster."""
    metrics = [m for m, _, _ in RANK_METRICS]
    total_cv = sum((_cv(m) for m in metrics), F.lit(0.0))
    cols = []
    score = F.lit(0.0)
    for m, name, invert in RANK_METRICS:
        p = pct_rank(m)
        if invert:
            p = 1 - p
        cols.append(p.alias(name))
        score = score + F.try_divide(_cv(m), total_cv) * p
    ranked = profile.select("cluster", *cols, score.alias("score"))
    w = Window.orderBy(F.desc_nulls_last("score"), F.asc("cluster"))
    return ranked.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def segment_name(position: Column) -> Column:
    expr = None
    for i, name in enumerate(SEGMENT_NAMES):
        expr = F.when(position == i, F.lit(name)) if expr is None else expr.when(position == i, F.lit(name))
    return expr.otherwise(F.lit(LAST_SEGMENT))


def name_segments(ranked: DataFrame) -> DataFrame:
    return ranked.select("cluster", "position", "score", segment_name(F.col("position")).alias("segment"))


def minmax_norm(col: str) -> Column:
    """(x − min) / (max − min) across clusters; NULL when the column is constant."""
    lo, hi = F.min(col).over(_all()), F.max(col).over(_all())
    return F.when(hi == lo, F.lit(None).cast("double")).otherwise((F.col(col) - lo) / (hi - lo))


def minmax_cluster_score(profile_basic: DataFrame) -> DataFrame:
    """0.5 revenue + 0.25 frequency + 0.25 (1 − recency) − 0.2 size, each min-max normalized."""
    score = (
        0.5 * minmax_norm("avg_gross_revenue")
        + 0.25 * minmax_norm("avg_frequency")
        + 0.25 * (1 - minmax_norm("avg_recency_days"))
        - 0.2 * minmax_norm("customer_count")
    )
    scored = profile_basic.select("cluster", score.alias("score"))
    w = Window.orderBy(F.desc_nulls_last("score"), F.asc("cluster"))
    return scored.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def top_segments(scored: DataFrame, profile_basic: DataFrame, n: int = 3) -> DataFrame:
    """The n best clusters by min-max score with their tier labels."""
    tiers = F.array(*[F.lit(t) for t in TOP_TIERS])
    return (
        scored.filter(F.col("position") < n)
        .join(profile_basic, "cluster")
        .select(
            "position",
            F.element_at(tiers, F.col("position") + 1).alias("tier"),
            "cluster",
            "avg_recency_days",
            "avg_frequency",
            "avg_gross_revenue",
            "customer_count",
            "score",
        )
    )


def segment_overview(named: DataFrame, profile: DataFrame) -> DataFrame:
    """All named segments with base totals, shares and a score tier; cluster -1 is 'Outliers'."""
    tier = (
        F.when(F.col("score") >= TOP_TIER_SCORE, F.lit("top"))
        .when(F.col("score") >= STRONG_TIER_SCORE, F.lit("strong"))
        .otherwise(F.lit("weak"))
    )
    label = F.when(F.col("cluster") == -1, F.lit("Outliers")).otherwise(F.col("cluster").cast("string"))
    return named.join(profile, "cluster").select(
        label.alias("cluster_label"),
        "segment",
        "score",
        tier.alias("tier"),
        "customer_count",
        "perc_customers",
        "total_gross_revenue",
        "perc_revenue",
        "avg_ticket",
        "avg_recency_days",
        "avg_frequency",
        "avg_unique_products",
        F.sum("customer_count").over(_all()).alias("base_customers"),
        F.sum("total_gross_revenue").over(_all()).alias("base_revenue"),
    )


def flag_champions(seg: DataFrame, ranked: DataFrame) -> DataFrame:
    """is_champion for customers of the cluster ranked first; the ranked table has one row per cluster."""
    top = ranked.filter(F.col("position") == 0).select("cluster", F.lit(True).alias("is_champion"))
    return seg.join(F.broadcast(top), "cluster", "left").select(
        "customer_id", "cluster", F.coalesce(F.col("is_champion"), F.lit(False)).alias("is_champion")
    )
