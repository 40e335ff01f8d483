"""Bounded exact quantiles agree with Spark's exact percentile on both paths."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("direct_limit", [10**9, 50])
def test_quantiles_equal_exact_percentile(spark, direct_limit):
    rng = np.random.default_rng(1)
    # Made-up groups: heavy tail, small, heavy ties, a single value.
    groups = [(0, rng.lognormal(0, 2, 8000)), (1, rng.normal(0, 1, 37)), (2, rng.integers(0, 5, 3000).astype(float)), (3, np.array([4.0]))]
    df = spark.createDataFrame([(g, float(v)) for g, vals in groups for v in vals], "g int, v double")
    probs = [0.25, 0.5, 0.75, 0.85]
    names = [f"p{i}" for i in range(len(probs))]
    got = {r["g"]: [r[n] for n in names] for r in exact_quantiles(df, ["g"], "v", probs, names, accuracy=200, direct_limit=direct_limit).collect()}
    want = {r["g"]: [r[n] for n in names] for r in df.groupBy("g").agg(*[F.percentile("v", F.lit(q)).alias(n) for q, n in zip(probs, names)]).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12, abs=0)
    one = exact_quantiles(df, [], "v", [0.5], ["m"], accuracy=200, direct_limit=direct_limit).collect()
    assert len(one) == 1 and one[0]["m"] == df.agg(F.percentile("v", F.lit(0.5))).collect()[0][0]


def test_values_of_a_group_do_not_meet_in_one_task(spark):
    values = spark.range(1000).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v"))
    medians = exact_quantiles(values, ["g"], "v", [0.5], ["m"], accuracy=200, direct_limit=50)
    # The groups' statistics and the list of groups to do again go to the values, not the other way round.
    assert medians._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") >= 2
