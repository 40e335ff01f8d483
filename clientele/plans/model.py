"""Scaling, training, scoring and publishing the production segment model,
and the k-means based presets and sweeps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..operators import features as feat
from ..operators import kmeans, scaling
from ..sources import model_store
from ..sources.publish import publish_and_verify
from ..sources.tables import centroids, invoice_lines, scaler_stats
from .sql_common import PROD_FEATURES_CTE
from .workspace import job_dir

MODEL_FEATURES = feat.MODEL_FEATURES
Z_COLUMNS = ["z_" + c for c in MODEL_FEATURES]
PUBLISHED_TABLE = "rankers"

# Starts, iterations and seed of the production fit.
PROD_K = 3
PROD_STARTS = 50
PROD_MAX_ITER = 300
PROD_SEED = 42
# Starts of each fit in the k sweeps and the early presets.
SWEEP_STARTS = 10
SWEEP_KS = list(range(2, 12))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the five model inputs over the customer feature table."""
    f = feat.customer_features(invoice_lines(spark, data_dir))
    return scaling.standardize(f, MODEL_FEATURES, ["customer_id"])


STANDARDIZE_FEATURES_SQL = "WITH " + PROD_FEATURES_CTE + ",\ns AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in MODEL_FEATURES
) + " FROM features)\nSELECT customer_id, " + ", ".join(
    f"({c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END AS z_{c}" for c in MODEL_FEATURES
) + " FROM features, s"


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns-preset features with five columns scaled to [0, 1] and the return ratios raw."""
    f = feat.returns_preset_features(invoice_lines(spark, data_dir))
    return scaling.minmax_scale(
        f,
        ["gross_revenue", "recency_days", "frequency", "avg_ticket", "return_value"],
        ["return_orders", "return_rate", "return_value_ratio"],
        ["customer_id"],
    )


def _train(features: DataFrame, model_path: str) -> DataFrame:
    stats_rows = scaling.population_stats(features, MODEL_FEATURES).collect()
    stats = {r["feature"]: (r["mean"], r["std"] if r["std"] else 1.0) for r in stats_rows}
    z = scaling.standardize_with(features, stats, MODEL_FEATURES, ["customer_id"])
    fit = kmeans.fit_kmeans(
        z, Z_COLUMNS, [PROD_K], PROD_STARTS, seed=PROD_SEED, max_iter=PROD_MAX_ITER,
        order_by=Z_COLUMNS.index("z_total_items"),
    )[PROD_K]
    model_store.save_model(features.sparkSession, model_path, stats, MODEL_FEATURES, fit.centers)
    fitted = z.withColumn("cluster", kmeans.nearest_center(Z_COLUMNS, fit.centers))
    # A reloaded model must give the same clusters.
    stats_df, cents_df = model_store.load_model(features.sparkSession, model_path)
    reloaded = _score(features, scaling.collect_stats(stats_df), cents_df).select("customer_id", F.col("cluster").alias("reloaded"))
    mismatches = fitted.join(reloaded, "customer_id").filter(F.col("cluster") != F.col("reloaded")).count()
    if mismatches:
        raise RuntimeError(f"reloaded model disagrees with the fit on {mismatches} customers")
    return fitted.select("customer_id", "cluster", *Z_COLUMNS)


def train_segment_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the production model (z-scores, k-means k=3, 50 seeded starts) and save it.

    Returns each customer's cluster and z values; clusters are numbered by
    ascending mean z_total_items.
    """
    model_path = model_path or job_dir(spark, "segment_model", data_dir)
    f = feat.customer_features(invoice_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    return _train(f, model_path)


def _score(features: DataFrame, stats: dict, cents_df: DataFrame) -> DataFrame:
    numbers, centers = model_store.centers_from(cents_df, MODEL_FEATURES)
    z = scaling.standardize_with(features, stats, MODEL_FEATURES, features.columns)
    idx = kmeans.nearest_center(Z_COLUMNS, centers)
    label = F.element_at(F.array(*[F.lit(n) for n in numbers]), idx + 1).cast("int")
    return z.select(*features.columns, label.alias("cluster"))


def segment_scorer(spark: SparkSession, data_dir: str) -> Callable[[DataFrame], DataFrame]:
    """Adds the cluster of the saved model to customers with its five inputs; nothing is refitted."""
    stats, centers = scaling.collect_stats(scaler_stats(spark, data_dir)), centroids(spark, data_dir)
    return lambda features: _score(features, stats, centers)


def scored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's features plus its cluster from the saved scaler and centroids."""
    return segment_scorer(spark, data_dir)(feat.customer_features(invoice_lines(spark, data_dir)))


def score_and_publish_segments(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Score with the saved model (nothing refitted), replace the published table and read it back."""
    target = target or job_dir(spark, "published", data_dir)
    return publish_and_verify(scored_segments(spark, data_dir), target, PUBLISHED_TABLE)


_Z_CTE = "WITH " + PROD_FEATURES_CTE + r""",
st AS (SELECT """ + ", ".join(
    f"max(CASE WHEN feature = '{c}' THEN mean END) AS m_{c}, max(CASE WHEN feature = '{c}' THEN std END) AS s_{c}"
    for c in MODEL_FEATURES
) + r""" FROM scaler_stats),
z AS (SELECT f.*, """ + ", ".join(f"(f.{c} - m_{c}) / s_{c} AS z_{c}" for c in MODEL_FEATURES) + r""" FROM features f, st),
d AS (SELECT z.*, c.cluster, """ + " + ".join(f"(z_{c} - c.{c}) * (z_{c} - c.{c})" for c in MODEL_FEATURES) + r""" AS d2
      FROM z, centroids c),
scored AS (SELECT * EXCLUDE (rn) FROM (
    SELECT d.*, row_number() OVER (PARTITION BY customer_id ORDER BY d2, cluster) AS rn FROM d) WHERE rn = 1)"""

SCORED_CTE = _Z_CTE

SCORE_AND_PUBLISH_SEGMENTS_SQL = SCORED_CTE + "\nSELECT " + ", ".join(feat.FEATURE_COLUMNS) + ", cluster FROM scored"


def wss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the best of 10 k-means starts for k = 2..11."""
    z = standardize_features(spark, data_dir)
    fits = kmeans.fit_kmeans(z, Z_COLUMNS, SWEEP_KS, SWEEP_STARTS, seed=PROD_SEED, max_iter=PROD_MAX_ITER)
    return spark.createDataFrame([(k, float(fits[k].cost)) for k in SWEEP_KS], "k int, wss double")


def elbow(sweep: DataFrame) -> DataFrame:
    """Knee of a decreasing convex (k, wss) curve, or NULL (Kneedle, Satopää et al. 2011).

    x and y are min-max normalized, d = (1 − y) − x. Local maxima of d are
    candidates; a candidate is the knee when d falls below d_candidate minus the
    mean x step before the next candidate (or the end). The sweep table holds one
    row per k, so its windows are tiny.
    """
    w = Window.orderBy("k")
    wall = Window.partitionBy()
    s = sweep.select(
        "k",
        "wss",
        F.count(F.lit(1)).over(wall).alias("n"),
        F.min("k").over(wall).alias("kmin"),
        F.max("k").over(wall).alias("kmax"),
        F.min("wss").over(wall).alias("wmin"),
        F.max("wss").over(wall).alias("wmax"),
    )
    s = s.withColumn(
        "d",
        (F.lit(1.0) - F.try_divide(F.col("wss") - F.col("wmin"), F.col("wmax") - F.col("wmin")))
        - F.try_divide((F.col("k") - F.col("kmin")).cast("double"), F.col("kmax") - F.col("kmin")),
    )
    s = s.withColumn("step", F.lit(1.0) / (F.col("n") - 1))
    s = s.withColumn(
        "cand",
        (F.col("d") >= F.coalesce(F.lag("d").over(w), F.col("d")))
        & (F.col("d") >= F.coalesce(F.lead("d").over(w), F.col("d"))),
    )
    s = s.withColumn("seg", F.sum(F.col("cand").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    seg = (
        s.filter(F.col("seg") > 0)
        .groupBy("seg")
        .agg(
            F.min_by("k", F.when(F.col("cand"), F.col("k"))).alias("k"),
            F.max(F.when(F.col("cand"), F.col("d"))).alias("dc"),
            F.min(F.when(~F.col("cand"), F.col("d"))).alias("dmin_after"),
            F.first("step").alias("step"),
            F.first("n").alias("n"),
        )
        .filter((F.col("n") >= 3) & (F.col("dmin_after") < F.col("dc") - F.col("step")))
    )
    knee = seg.agg(F.min_by("k", "seg").alias("k"))
    return knee.select(F.col("k").cast("int").alias("k"))


def elbow_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The knee of the WSS sweep, or NULL."""
    return elbow(wss_sweep(spark, data_dir))


def _order_positions(profile: DataFrame, score_col: str) -> DataFrame:
    w = Window.orderBy(F.desc_nulls_last(score_col), F.asc("cluster"))
    return profile.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def _minmax(col: str) -> F.Column:
    wall = Window.partitionBy()
    lo, hi = F.min(col).over(wall), F.max(col).over(wall)
    return F.when(hi == lo, F.lit(None).cast("double")).otherwise((F.col(col) - lo) / (hi - lo))


def _labelled(points: DataFrame, cols: list[str], k: int, seed: int, order_col: int, init: str = "random") -> DataFrame:
    fit = kmeans.fit_kmeans(points, cols, [k], SWEEP_STARTS, seed=seed, max_iter=PROD_MAX_ITER, init=init, order_by=order_col)[k]
    return points.withColumn("cluster", kmeans.nearest_center(cols, fit.centers))


def segment_rfm(spark: SparkSession, data_dir: str, k: int = 5, seed: int = PROD_SEED) -> DataFrame:
    """Baseline preset: k-means k=5 on raw revenue, recency and frequency; rank clusters by total revenue."""
    cols = ["gross_revenue", "recency_days", "frequency"]
    f = feat.rfm_features(invoice_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    lab = _labelled(f, cols, k, seed, 0)
    prof = lab.groupBy("cluster").agg(F.sum("gross_revenue").alias("total"))
    pos = _order_positions(prof, "total").select("cluster", "position")
    return lab.join(F.broadcast(pos), "cluster").select("customer_id", "cluster", "position")


def segment_rfm_ticket(spark: SparkSession, data_dir: str, k: int = 6, seed: int = PROD_SEED) -> DataFrame:
    """Preset rfm_ticket: k-means k=6 on four raw features; rank by a weighted min-max score."""
    cols = ["gross_revenue", "recency_days", "frequency", "avg_ticket"]
    f = feat.rfm_features(invoice_lines(spark, data_dir), with_ticket=True).persist(StorageLevel.MEMORY_AND_DISK)
    lab = _labelled(f, cols, k, seed, 0)
    prof = lab.groupBy("cluster").agg(
        round_half_even(F.count(F.lit(1)).cast("double")).alias("n"),
        round_half_even(F.avg("gross_revenue")).alias("g"),
        round_half_even(F.avg("frequency")).alias("f"),
        round_half_even(F.avg("recency_days")).alias("r"),
    )
    score = 0.5 * _minmax("g") + 0.25 * _minmax("f") + 0.25 * (1 - _minmax("r")) - 0.2 * _minmax("n")
    ranked = _order_positions(prof.withColumn("score", score), "score").select("cluster", "score", "position")
    return lab.join(F.broadcast(ranked), "cluster").select("customer_id", "cluster", "score", "position")


def segment_returns(spark: SparkSession, data_dir: str, k: int = 6, seed: int = PROD_SEED) -> DataFrame:
    """Preset returns: min-max scale five features, k-means k=6 on eight; rank by a score that rewards few returns.

    Customers with returns but no revenue have an infinite return value ratio. They are infinitely far
    from all others, so they are one of the clusters, and k-means finds the others.
    """
    raw = feat.returns_preset_features(invoice_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    scaled_cols = ["gross_revenue", "recency_days", "frequency", "avg_ticket", "return_value"]
    raw_cols = ["return_orders", "return_rate", "return_value_ratio"]
    scaled = scaling.minmax_scale(raw, scaled_cols, raw_cols, ["customer_id"])
    pts = scaled.select("customer_id", *[F.col(c).cast("double").alias("m_" + c) for c in scaled_cols + raw_cols])
    mcols = ["m_" + c for c in scaled_cols + raw_cols]
    endless = F.col("m_return_value_ratio") == float("inf")
    apart = pts.where(endless).agg(F.avg("m_gross_revenue")).first()[0]
    if apart is None:
        lab = _labelled(pts, mcols, k, seed, 0)
    else:
        fits = kmeans.fit_kmeans(pts.where(~endless), mcols, [k - 1], SWEEP_STARTS, seed=seed, max_iter=PROD_MAX_ITER, init="random", order_by=0)
        centers = fits[k - 1].centers if fits else [[0.0] * len(mcols)]  # without a fit, no customer takes a center
        place = sum(c[0] < apart for c in centers) if fits else 0
        nearest = kmeans.nearest_center(mcols, centers)
        lab = pts.withColumn("cluster", F.when(endless, F.lit(int(place))).otherwise(nearest + (nearest >= int(place)).cast("int")))
    lab = lab.select("customer_id", "cluster")
    full = raw.join(lab, "customer_id")
    prof = full.groupBy("cluster").agg(
        round_half_even(F.count(F.lit(1)).cast("double")).alias("n"),
        round_half_even(F.avg("gross_revenue")).alias("g"),
        round_half_even(F.avg("frequency")).alias("f"),
        round_half_even(F.avg("recency_days")).alias("r"),
        round_half_even(F.avg("return_rate")).alias("t"),
    )
    score = (
        0.45 * _minmax("g") + 0.25 * _minmax("f") + 0.20 * (1 - _minmax("r")) + 0.10 * (1 - _minmax("t")) - 0.20 * _minmax("n")
    )
    ranked = _order_positions(prof.withColumn("score", score), "score").select("cluster", "score", "position")
    return lab.join(F.broadcast(ranked), "cluster").select("customer_id", "cluster", "score", "position")


#: Names of the three best clusters of the returns preset.
RETURNS_TIERS = ["Rankers", "Fortes Candidatos", "Consideráveis"]


def profile_returns_clusters(features: DataFrame, segmented: DataFrame) -> DataFrame:
    """Size, revenue, behaviour and tier of each cluster of `segmented`, from its customers' returns-preset features."""
    profile = features.join(segmented, "customer_id").groupBy("cluster", "score", "position").agg(
        F.count("*").alias("customer_count"),
        F.sum("gross_revenue").alias("total"),
        *[F.avg(c).alias(f"avg_{c.removesuffix('_days')}") for c in ("gross_revenue", "recency_days", "frequency", "avg_ticket", "return_rate")],
    )
    everyone = F.sum("total").over(Window.partitionBy())  # one row for each cluster
    tier = F.element_at(F.array(*[F.lit(t) for t in RETURNS_TIERS]), F.least("position", F.lit(len(RETURNS_TIERS) - 1)) + 1)
    return profile.select(
        "cluster",
        "customer_count",
        round_half_even(F.col("total")).alias("total_gross_revenue"),
        round_half_even(F.col("avg_gross_revenue")).alias("avg_gross_revenue"),
        round_half_even(F.col("avg_recency")).alias("avg_recency_days"),
        round_half_even(F.col("avg_frequency")).alias("avg_frequency"),
        round_half_even(F.col("avg_avg_ticket")).alias("avg_ticket"),
        round_half_even(F.col("avg_return_rate")).alias("avg_return_rate"),
        round_half_even(100 * F.try_divide(F.col("total"), everyone)).alias("perc_revenue"),
        "score",
        "position",
        F.when(F.col("position") < len(RETURNS_TIERS), tier).alias("tier"),
    )


def returns_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which groups of the returns preset are candidates for the programme?"""
    return profile_returns_clusters(feat.returns_preset_features(invoice_lines(spark, data_dir)), segment_returns(spark, data_dir))


def _z_with_saved_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the feature table with each customer's cluster from the saved model."""
    return scaling.standardize(scored_segments(spark, data_dir), MODEL_FEATURES, ["customer_id", "cluster"])


def silhouette_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer silhouette of the saved model's segments (Euclidean, every customer)."""
    from ..operators import silhouette

    s = silhouette.silhouette_samples(_z_with_saved_clusters(spark, data_dir), Z_COLUMNS, ["cluster"])
    return s.select("customer_id", "cluster", "silhouette")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the saved model's segments over all customers."""
    from ..operators import silhouette

    s = silhouette.silhouette_samples(_z_with_saved_clusters(spark, data_dir), Z_COLUMNS, ["cluster"])
    return silhouette.mean_silhouette(s)


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette estimated against seeded samples of each segment, for very large bases."""
    from ..operators import silhouette

    return silhouette.approx_silhouette(_z_with_saved_clusters(spark, data_dir), Z_COLUMNS, "cluster")


def silhouette_sweep_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means for k = 2..11 (best of 10 seeded starts) scored by exact mean silhouette; first maximum is best."""
    from ..operators import silhouette

    z = standardize_features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    fits = kmeans.fit_kmeans(z, Z_COLUMNS, SWEEP_KS, SWEEP_STARTS, seed=PROD_SEED, max_iter=PROD_MAX_ITER)
    labelled = z.select("*", *[kmeans.nearest_center(Z_COLUMNS, fits[k].centers).alias(f"k{k}") for k in SWEEP_KS])
    s = silhouette.silhouette_scores(silhouette.silhouette_samples(labelled, Z_COLUMNS, [f"k{k}" for k in SWEEP_KS]))
    ks = F.element_at(F.array(*[F.lit(k) for k in SWEEP_KS]), F.col("labelling") + 1)
    out = s.select(ks.cast("int").alias("k"), "silhouette")
    w = Window.orderBy(F.desc_nulls_last("silhouette"), F.asc("k"))
    return out.withColumn("is_best", F.row_number().over(w) == 1).select("k", "silhouette", "is_best")
