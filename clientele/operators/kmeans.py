"""Multi-start Lloyd k-means over a DataFrame of points.

Every start of every requested k advances together: one Spark job per
iteration computes, in each partition, the nearest center of every model for
every point with NumPy, and emits only per-(model, cluster) partial sums. Spark
adds those up by model and cluster and the driver receives centers, never
points. Fifty starts therefore cost one pass per iteration instead of fifty
separate fits, and the points are read from one cached DataFrame.

Seeding is deterministic and independent of partitioning: random numbers come
from a SplitMix64 hash of (seed, model, step, point id). ``init="random"`` takes
k distinct points per start; ``init="k-means++"`` draws each further center with
probability proportional to squared distance (weighted sampling by exponential
keys, one pass per center).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def splitmix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finalizer on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK
        return z ^ (z >> np.uint64(31))


def uniform(ids: np.ndarray, seed: int, model: int, step: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1) for point ids under (seed, model, step)."""
    salt = splitmix64(np.array([(seed * 1_000_003 + model) * 1_000_033 + step], dtype=np.uint64))[0]
    h = splitmix64(ids.astype(np.int64).view(np.uint64) ^ salt)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


@dataclass
class KMeansModel:
    k: int
    centers: np.ndarray
    cost: float
    start: int
    iterations: int


def _sq_dists(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    d = (x * x).sum(1)[:, None] - 2.0 * x @ c.T + (c * c).sum(1)[None, :]
    return np.maximum(d, 0.0)


# Partial rows per pass up to which the driver adds them up itself instead of a
# Spark aggregation: partitions × clusters of all models.
DIRECT_REDUCE_ROWS = 100_000


def _small(points: DataFrame, rows_per_partition: int) -> bool:
    return points.rdd.getNumPartitions() * rows_per_partition <= DIRECT_REDUCE_ROWS


def _seed_pass(points: DataFrame, cols: list[str], id_col: str, models: list[tuple[int, int, int]], chosen: dict, step: int, init: str):
    """Pick one more center per model that still needs one. Returns {model: coords}."""
    d = len(cols)
    need = [m for m, (k, _, _) in enumerate(models) if len(chosen[m]) < k]
    if not need:
        return {}
    chosen_arr = {m: np.array(chosen[m], dtype=np.float64).reshape(-1, d) for m in need}

    def fn(batches):
        import pandas as pd

        best = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=np.float64)
            ids = pdf[id_col].to_numpy()
            for m in need:
                u = uniform(ids, models[m][2], models[m][1], step)
                if init == "random" or len(chosen_arr[m]) == 0:
                    # Smallest-uniform points, excluding ones already chosen.
                    key = -u
                    if len(chosen_arr[m]):
                        dmin = _sq_dists(x, chosen_arr[m]).min(1)
                        key = np.where(dmin > 0, key, -np.inf)
                else:
                    dmin = _sq_dists(x, chosen_arr[m]).min(1)
                    with np.errstate(divide="ignore"):
                        key = np.where(dmin > 0, np.log(u) / dmin, -np.inf)
                i = int(np.argmax(key))
                if np.isfinite(key[i]) and (m not in best or key[i] > best[m][0]):
                    best[m] = (float(key[i]), x[i].tolist())
        if best:
            yield pd.DataFrame(
                {"model": list(best.keys()), "key": [v[0] for v in best.values()], "x": [v[1] for v in best.values()]}
            )

    partial = points.mapInPandas(fn, "model int, key double, x array<double>")
    if _small(points, len(need)):
        best = {}
        for r in partial.collect():
            if r["model"] not in best or r["key"] > best[r["model"]][0]:
                best[r["model"]] = (r["key"], r["x"])
        return {m: v[1] for m, v in best.items()}
    rows = partial.groupBy("model").agg(F.max_by("x", "key").alias("x")).collect()
    return {r["model"]: r["x"] for r in rows}


def _lloyd_pass(points: DataFrame, cols: list[str], centers: dict[int, np.ndarray]):
    """One assignment pass: per (model, cluster) counts, sums and cost, plus each model's farthest point."""
    d = len(cols)

    def fn(batches):
        import pandas as pd

        acc = {}
        far = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=np.float64)
            for m, c in centers.items():
                dist = _sq_dists(x, c)
                lab = dist.argmin(1)
                dmin = dist[np.arange(len(x)), lab]
                k = len(c)
                n = np.bincount(lab, minlength=k)
                s = np.stack([np.bincount(lab, weights=x[:, i], minlength=k) for i in range(d)], 1)
                cost = np.bincount(lab, weights=dmin, minlength=k)
                if m in acc:
                    acc[m][0] += n
                    acc[m][1] += s
                    acc[m][2] += cost
                else:
                    acc[m] = [n, s, cost]
                i = int(dmin.argmax())
                if m not in far or dmin[i] > far[m][0]:
                    far[m] = (float(dmin[i]), x[i].tolist())
        out = {"model": [], "cluster": [], "n": [], "cost": [], "s": [], "far_d": [], "far_x": []}
        for m, (n, s, cost) in acc.items():
            for j in range(len(n)):
                out["model"].append(m)
                out["cluster"].append(j)
                out["n"].append(int(n[j]))
                out["cost"].append(float(cost[j]))
                out["s"].append(s[j].tolist())
                out["far_d"].append(far[m][0])
                out["far_x"].append(far[m][1])
        yield pd.DataFrame(out)

    schema = "model int, cluster int, n long, cost double, s array<double>, far_d double, far_x array<double>"
    partial = points.mapInPandas(fn, schema)
    if _small(points, sum(len(c) for c in centers.values())):
        out = {}
        for r in partial.collect():
            per = out.setdefault(r["model"], {})
            prev = per.get(r["cluster"])
            s_ = np.array(r["s"])
            if prev is None:
                per[r["cluster"]] = (r["n"], r["cost"], s_, r["far_x"], r["far_d"])
            else:
                far = (r["far_x"], r["far_d"]) if r["far_d"] > prev[4] else (prev[3], prev[4])
                per[r["cluster"]] = (prev[0] + r["n"], prev[1] + r["cost"], prev[2] + s_, far[0], far[1])
        return {m: {j: v[:4] for j, v in per.items()} for m, per in out.items()}
    summed = (
        partial.groupBy("model", "cluster")
        .agg(
            F.sum("n").alias("n"),
            F.sum("cost").alias("cost"),
            *[F.sum(F.col("s").getItem(i)).alias(f"s{i}") for i in range(d)],
            F.max_by("far_x", "far_d").alias("far_x"),
        )
        .collect()
    )
    out = {}
    for r in summed:
        m = r["model"]
        out.setdefault(m, {})[r["cluster"]] = (r["n"], r["cost"], np.array([r[f"s{i}"] for i in range(d)]), r["far_x"])
    return out


# Points per task in the iterative passes, and distances from points to centers of all models:
# enough to amortize a task's start, small enough that a pass spreads over every core.
POINTS_PER_TASK = 100_000
DISTANCES_PER_TASK = 20_000_000


def cached_points(points: DataFrame, cols: list[str], id_col: str, centers: int) -> DataFrame:
    """The points as doubles, cached and spread over tasks by their number and that of the `centers` they are compared with.

    Iterative passes re-read this cache; if an executor is lost its blocks are
    recomputed from the lineage.
    """
    import math

    base = points.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols])
    n = base.count()
    parts = max(1, math.ceil(n / POINTS_PER_TASK), math.ceil(n * centers / DISTANCES_PER_TASK))
    return base.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)


def run_starts(
    pts: DataFrame, cols: list[str], id_col: str, models: list[tuple[int, int, int]], max_iter: int, init: str = "k-means++", tol: float = 1e-10
) -> tuple[dict[int, np.ndarray], dict[int, int]]:
    """Seed and run every model (k, start, seed) over cached points, all in the same passes: centers and iterations of each."""
    chosen = {m: [] for m in range(len(models))}
    for step in range(max(k for k, _, _ in models)):
        picked = _seed_pass(pts, cols, id_col, models, chosen, step, init)
        if not picked:
            break
        for m, x in picked.items():
            chosen[m].append(x)
    centers = {m: np.array(c, dtype=np.float64) for m, c in chosen.items() if c}
    active = dict(centers)
    iterations = {m: 0 for m in centers}
    for _ in range(max_iter):
        if not active:
            break
        stats = _lloyd_pass(pts, cols, active)
        nxt = {}
        for m, c in active.items():
            per = stats.get(m, {})
            new = c.copy()
            empty = []
            for j in range(len(c)):
                n, _, s, far_x = per.get(j, (0, 0.0, None, None))
                if n:
                    new[j] = s / n
                else:
                    empty.append(j)
            if empty:
                any_far = next((v[3] for v in per.values() if v[3] is not None), None)
                if any_far is not None:
                    new[empty[0]] = np.array(any_far)
            iterations[m] += 1
            shift = np.abs(new - c).max()
            centers[m] = new
            if empty or shift > tol * (1.0 + np.abs(new).max()):
                nxt[m] = new
        active = nxt
    return centers, iterations


def fit_kmeans(
    points: DataFrame,
    cols: list[str],
    ks: list[int],
    n_starts: int,
    seed: int = 42,
    max_iter: int = 300,
    init: str = "k-means++",
    id_col: str = "customer_id",
    order_by: int | None = None,
    tol: float = 1e-10,
) -> dict[int, KMeansModel]:
    """Best of ``n_starts`` Lloyd runs for each k in ``ks``, lowest within-cluster sum of squares.

    ``order_by`` renumbers each model's clusters by ascending center coordinate
    of that column index, so labels are stable across runs. Where there are fewer
    distinct points than k, each is a center of its own; without points there is no model.
    """
    pts = cached_points(points, cols, id_col, sum(ks) * n_starts)
    try:
        models = [(k, start, seed) for k in ks for start in range(n_starts)]
        centers, iterations = run_starts(pts, cols, id_col, models, max_iter, init, tol)
        final = _lloyd_pass(pts, cols, centers)
        best: dict[int, KMeansModel] = {}
        for m, c in centers.items():
            k, start, _ = models[m]
            per = final.get(m, {})
            cost = float(sum(v[1] for v in per.values()))
            nonempty = sum(1 for v in per.values() if v[0] > 0)
            if nonempty < len(c):
                cost = float("inf")
            if k not in best or cost < best[k].cost:
                cc = c
                if order_by is not None:
                    cc = c[np.argsort(c[:, order_by], kind="stable")]
                best[k] = KMeansModel(k, cc, cost, start, iterations[m])
        return best
    finally:
        pts.unpersist()


def sq_distance(cols: list[str], center) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, center)), F.lit(0.0))


def nearest_center(cols: list[str], centers) -> Column:
    """Index of the nearest center by Euclidean distance, ties to the lowest index; null where a coordinate is null.

    Each distance stands in the expression once, so its generated code grows with the centers, not with their square.
    """
    if len(centers) == 1:
        return F.lit(0)
    nearest = F.array_min(F.array(*[F.struct(sq_distance(cols, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centers)]))
    return F.transform(F.array(nearest), lambda n: F.when(n["d"].isNotNull(), n["j"]))[0]
