"""Exact quantiles (linear interpolation) without holding a group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. Here a quantile summary first brackets each target rank
within a narrow band (``percentile_approx`` has rank error at most n/accuracy);
only the values inside the band are gathered, as (value, count) pairs, and the
exact order statistics are found by walking them from the count of values
below the band. Groups small enough for one aggregation buffer skip all this.
A group whose band misses the target rank can only be small
(the bracket is wide enough for every group of at least 2 × accuracy / 3
values), and only such groups fall back to Spark's exact percentile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10000
# Groups up to this many values go straight to Spark's exact percentile: their
# aggregation buffer stays within a few tens of megabytes.
DIRECT_LIMIT = 1_000_000


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    names: list[str],
    accuracy: int = ACCURACY,
    direct_limit: int = DIRECT_LIMIT,
) -> DataFrame:
    """One row per group of ``keys`` (one row in all when empty) with a column per probability.

    A first job counts the largest group; when it holds at most ``direct_limit``
    values, one exact aggregation suffices, otherwise the banded method runs.
    """
    grp = keys or ["_all"]
    base = df.select(*(keys or [F.lit(0).alias("_all")]), F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    largest = base.groupBy(*grp).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).collect()[0][0] or 0
    if largest <= direct_limit:
        out = base.groupBy(*grp).agg(*[F.percentile("_v", F.lit(q)).alias(n) for q, n in zip(probs, names)])
        return out.drop("_all") if not keys else out
    margin = 4.0 / accuracy
    bounds = []
    for q in probs:
        bounds += [max(0.0, q - margin), min(1.0, q + margin)]
    stats = base.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", F.array(*[F.lit(b) for b in bounds]), accuracy).alias("_b")
    )
    # One row per group: broadcast, or all values of a group would meet in one task.
    joined = base.join(F.broadcast(stats), grp)

    def lo(i: int) -> Column:
        return F.element_at(F.col("_b"), 2 * i + 1)

    def hi(i: int) -> Column:
        return F.element_at(F.col("_b"), 2 * i + 2)

    below = joined.groupBy(*grp).agg(
        F.first("_n").alias("_n"), *[F.count_if(F.col("_v") < lo(i)).alias(f"_below{i}") for i in range(len(probs))]
    )
    in_band = F.filter(
        F.array(*[F.lit(i) for i in range(len(probs))]),
        lambda i: (F.col("_v") >= F.element_at(F.col("_b"), 2 * i + 1)) & (F.col("_v") <= F.element_at(F.col("_b"), 2 * i + 2)),
    )
    band = (
        joined.select(*grp, "_v", F.explode(in_band).alias("_i"))
        .groupBy(*grp, "_i", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy(*grp, "_i")
        .agg(F.sort_array(F.collect_list(F.struct("_v", "_c"))).alias("_vals"))
    )
    # One row per (group, probability) with its count below the band, then one join with the bands.
    per_prob = below.select(
        *grp,
        "_n",
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(q).alias("_p"), F.col(f"_below{i}").alias("_below")) for i, q in enumerate(probs)])
        ),
    )
    h = (F.col("_n") - 1) * F.col("_p")
    r0, r1 = F.floor(h), F.ceil(h)
    start = F.struct(F.col("_below").cast("long").alias("cum"), F.lit(None).cast("double").alias("v0"), F.lit(None).cast("double").alias("v1"))
    walk = F.aggregate(
        F.coalesce(F.col("_vals"), F.array().cast("array<struct<_v:double,_c:bigint>>")),
        start,
        lambda acc, x: F.struct(
            (acc["cum"] + x["_c"]).alias("cum"),
            F.coalesce(acc["v0"], F.when(r0 < acc["cum"] + x["_c"], x["_v"])).alias("v0"),
            F.coalesce(acc["v1"], F.when(r1 < acc["cum"] + x["_c"], x["_v"])).alias("v1"),
        ),
    )
    ok = (F.col("_below") <= r0) & walk["v1"].isNotNull()
    found = per_prob.join(band, [*grp, "_i"], "left").select(
        *grp, "_i", F.when(ok, walk["v0"] + (h - r0) * (walk["v1"] - walk["v0"])).alias("_q"), ok.alias("_ok")
    )
    # Groups whose band missed (small by construction) are settled by the exact aggregate.
    missed = found.filter(~F.col("_ok")).select(*grp).distinct()
    fallback = base.join(F.broadcast(missed), grp, "left_semi").groupBy(*grp).agg(
        *[F.percentile("_v", F.lit(q)).alias(f"_f{i}") for i, q in enumerate(probs)]
    )
    wide = found.groupBy(*grp).agg(*[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"_q{i}") for i in range(len(probs))])
    out = wide.join(fallback, grp, "left").select(
        *grp, *[F.coalesce(F.col(f"_q{i}"), F.col(f"_f{i}")).alias(n) for i, n in enumerate(names)]
    )
    return out.drop("_all") if not keys else out
