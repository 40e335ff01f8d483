"""Rank tests over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def superiority(rows: DataFrame, member: str, metrics: list[str]) -> DataFrame:
    """Whether the rows for which `member` holds tend to have larger values: the Mann-Whitney statistic, one row per metric.

    Null values count as 0. Returns `metric`, the group sizes `members` and `others`, their means,
    `superiority` (the share of pairs in which the member's value is larger, equal ones as half) and
    `z`, corrected for ties, without continuity correction. An empty group leaves all but the sizes null,
    and equal values throughout leave `z` null. Rows are first counted by value; the values are then
    ordered over all partitions, each of which needs only the totals of those before it.
    """
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("decimal(38,4)").alias("value")) for m in metrics])
    counts = rows.select(member, F.inline(values)).groupBy("metric", "value").agg(
        F.count_if(F.col(member)).alias("m"), F.count_if(~F.col(member)).alias("o")
    )
    ordered = counts.repartitionByRange("metric", "value").withColumn("part", F.spark_partition_id())
    ordered = stored(ordered)
    earlier = Window.partitionBy("metric").orderBy("part")  # a row for each partition
    before = ordered.groupBy("metric", "part").agg(F.sum("o").alias("all_o"))
    before = before.select("metric", "part", (F.sum("all_o").over(earlier) - F.col("all_o")).alias("before"))
    within = Window.partitionBy("metric", "part").orderBy("value")
    below = F.col("before") + F.sum("o").over(within) - F.col("o")
    ranked = ordered.join(F.broadcast(before), ["metric", "part"]).withColumn("below", below)

    m, o = F.col("m").cast("double"), F.col("o").cast("double")
    ties = m + o
    sums = ranked.groupBy("metric").agg(
        F.sum("m").alias("members"),
        F.sum("o").alias("others"),
        F.sum(m * F.col("value").cast("double")).alias("m_sum"),
        F.sum(o * F.col("value").cast("double")).alias("o_sum"),
        F.sum(m * (F.col("below") + o / 2)).alias("u"),
        F.sum(ties * ties * ties - ties).alias("ties"),
    )
    every = rows.sparkSession.createDataFrame([(x,) for x in metrics], "metric string").join(sums, "metric", "left")
    size = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("members", "others")}
    pairs, n = F.col("members").cast("double") * F.col("others"), F.col("members").cast("double") + F.col("others")
    spread = pairs / 12 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1)))
    both = pairs > 0
    return every.select(
        "metric",
        size["members"].alias("members"),
        size["others"].alias("others"),
        F.when(both, F.col("m_sum") / F.nullif("members", F.lit(0))).alias("member_mean"),
        F.when(both, F.col("o_sum") / F.nullif("others", F.lit(0))).alias("other_mean"),
        F.try_divide(F.col("u"), pairs).alias("superiority"),
        F.when(both & (spread > 1e-9 * pairs), (F.col("u") - pairs / 2) / F.sqrt(spread)).alias("z"),
    )
