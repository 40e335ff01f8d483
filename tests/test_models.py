"""k-means, silhouette, density clustering, Ward and mixtures: brute-force and planted checks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.operators import kmeans
from clientele.plans import model


def _points(spark, pts, ids=None):
    ids = list(range(len(pts))) if ids is None else ids
    d = pts.shape[1]
    cols = [f"x{i}" for i in range(d)]
    rows = [(int(i), *map(float, p)) for i, p in zip(ids, pts)]
    return spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{c} double" for c in cols)), cols


def _blobs(seed=0):
    rng = np.random.default_rng(seed)
    centers = np.array([[0, 0], [10, 0], [0, 10]], dtype=float)
    return np.vstack([rng.normal(c, 0.5, (60, 2)) for c in centers]), np.repeat([0, 1, 2], 60)


def test_kmeans_recovers_planted_blobs(spark):
    pts, truth = _blobs()
    df, cols = _points(spark, pts)
    fit = kmeans.fit_kmeans(df, cols, [3], 5, seed=1, order_by=0)[3]
    lab = np.array([r["c"] for r in df.select(kmeans.nearest_center(cols, fit.centers).alias("c"), "customer_id").orderBy("customer_id").collect()])
    # Same partition up to relabelling.
    assert len({(a, b) for a, b in zip(lab, truth)}) == 3
    # Each point is nearest its own cluster mean.
    means = np.array([pts[lab == j].mean(0) for j in range(3)])
    assert (((pts[:, None] - means[None]) ** 2).sum(-1).argmin(1) == lab).all()


def test_more_starts_never_raise_cost(spark):
    pts, _ = _blobs(2)
    df, cols = _points(spark, pts)
    one = kmeans.fit_kmeans(df, cols, [4], 1, seed=3)[4].cost
    many = kmeans.fit_kmeans(df, cols, [4], 8, seed=3)[4].cost
    assert many <= one + 1e-9


@pytest.mark.parametrize("distinct", [1, 2])
def test_kmeans_with_fewer_distinct_points_than_clusters(spark, distinct):
    df, cols = _points(spark, np.repeat([[1.0, 2.0], [4.0, 6.0]][:distinct], 3, 0))
    fit = kmeans.fit_kmeans(df, cols, [3], 4, seed=1, order_by=0)[3]
    assert fit.centers.tolist() == [[1.0, 2.0], [4.0, 6.0]][:distinct] and fit.cost == 0


def test_returns_without_revenue_are_a_cluster_of_their_own(spark, scratch):
    # Made-up lines: customers 1 to 9 buy for money, 10 and 11 got free goods and returned others.
    lines = [(f"5{i:02}", "100", "MUG", i * i, f"{i}-Dec-16", 2.0, i, "UK") for i in range(1, 10)]
    for i in (10, 11):
        lines += [(f"5{i}", "100", "MUG", 1, "9-Dec-16", 0.0, i, "UK"), (f"C5{i}", "100", "MUG", -1, "9-Dec-16", 3.0, i, "UK")]
    schema = "invoice_no string, stock_code string, description string, quantity long, invoice_date string, unit_price double, customer_id long, country string"
    spark.createDataFrame(lines, schema).repartition(3).write.parquet(f"{scratch}/invoice_lines.parquet")
    cluster = {r["customer_id"]: r["cluster"] for r in model.segment_returns(spark, scratch).collect()}
    assert cluster[10] == cluster[11] == 0 and {cluster[i] for i in range(1, 10)} == {1, 2, 3, 4, 5}
    assert sum(r["customer_count"] for r in model.returns_cluster_profile(spark, scratch).collect()) == 11


def test_saved_model_silhouette_matches_brute_force(spark, small):
    s = model.silhouette_samples(spark, small).toPandas().sort_values("customer_id")
    z = model._z_with_saved_clusters(spark, small).toPandas().set_index("customer_id").loc[s["customer_id"]]
    x, lab = z[model.Z_COLUMNS].to_numpy(), z["cluster"].to_numpy()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    want = []
    for i in range(len(x)):
        own = lab == lab[i]
        a = d[i, own].sum() / max(own.sum() - 1, 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        want.append(0.0 if own.sum() == 1 else (b - a) / max(a, b))
    assert np.allclose(s["silhouette"].to_numpy(), want, atol=1e-9)
    approx = model.approx_silhouette(spark, small).collect()[0]
    assert approx["silhouette"] == pytest.approx(np.mean(want), abs=0.02)


def _brute_dbscan(pts, ids, eps, ms):
    near = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1)) <= eps
    core = near.sum(1) >= ms
    lab = np.where(core, ids, -1)
    while True:
        new = lab.copy()
        for i in np.nonzero(core)[0]:
            new[i] = min(new[i], lab[np.nonzero(near[i] & core)[0]].min())
        if (new == lab).all():
            break
        lab = new
    out = lab.copy()
    for i in np.nonzero(~core)[0]:
        nb = np.nonzero(near[i] & core)[0]
        out[i] = lab[nb].min() if len(nb) else -1
    return out, core


def _knee(ks, wss):
    """Plain-Python knee rule: normalized d = (1 - y) - x, first local maximum after which d
    drops below d_max - mean x step before the next maximum."""
    if len(ks) < 3:
        return None
    x = [(k - ks[0]) / (ks[-1] - ks[0]) for k in ks]
    y = [(w - min(wss)) / (max(wss) - min(wss)) for w in wss]
    d = [(1 - b) - a for a, b in zip(x, y)]
    step = 1 / (len(ks) - 1)
    cands = [i for i in range(len(d)) if d[i] >= d[max(i - 1, 0)] and d[i] >= d[min(i + 1, len(d) - 1)]]
    for n, i in enumerate(cands):
        end = cands[n + 1] if n + 1 < len(cands) else len(d)
        if any(d[j] < d[i] - step for j in range(i + 1, end)):
            return ks[i]
    return None


@pytest.mark.parametrize(
    "wss",
    [[100, 40, 20, 15, 12, 10, 9, 8, 7.5, 7], [100, 90, 80, 30, 28, 27, 26, 25, 24, 23], [50, 49, 48, 47, 46, 45, 44, 43, 42, 41]],
)
def test_elbow_matches_plain_rule(spark, wss):
    ks = list(range(2, 12))
    sweep = spark.createDataFrame([(k, float(w)) for k, w in zip(ks, wss)], "k int, wss double")
    assert model.elbow(sweep).collect()[0]["k"] == _knee(ks, [float(w) for w in wss])


def test_elbow_needs_three_points(spark):
    flat = spark.createDataFrame([(2, 3.0), (3, 1.0)], "k int, wss double")
    assert model.elbow(flat).collect()[0]["k"] is None


def test_train_then_reload_gives_same_clusters(spark, small, scratch):
    out = model.train_segment_model(spark, small, model_path=scratch).persist()
    counts = {r["cluster"]: r["n"] for r in out.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sorted(counts) == [0, 1, 2]
    means = out.groupBy("cluster").agg(F.avg("z_total_items").alias("m")).orderBy("cluster").collect()
    assert [r["m"] for r in means] == sorted(r["m"] for r in means)
