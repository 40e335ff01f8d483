"""Past scoring runs, projections and outcome tests, against recomputation and reference SQL."""

from collections import Counter
from datetime import date

import pandas as pd
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from clientele.operators import features as feat
from clientele.operators.clean import dated, prod_lines
from clientele.operators.ranks import superiority
from clientele.plans import history, model, segments
from clientele.sources.tables import INVOICE_SCHEMA, invoice_lines


def test_monthly_features_equal_features_of_earlier_lines(spark, small):
    lines = invoice_lines(spark, small)
    monthly = feat.monthly_features(prod_lines(lines)).toPandas()
    for end in (date(2016, 12, 31), date(2017, 6, 30), date(2017, 11, 30)):
        want = feat.customer_features(dated(lines, until=F.lit(end))).toPandas().sort_values("customer_id", ignore_index=True)
        got = monthly[monthly["run_month"] == end.replace(day=1)].sort_values("customer_id", ignore_index=True)
        pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_migration_follows_each_customer(spark, small):
    rows = history.segment_migration(spark, small).collect()
    lines, score = invoice_lines(spark, small), model.segment_scorer(spark, small)
    at = {}
    for month, end in (("2017-04-01", "2017-04-30"), ("2017-05-01", "2017-05-31")):
        scored = score(feat.customer_features(dated(lines, until=F.lit(end).cast("date")))).collect()
        at[month] = {r.customer_id: r.cluster for r in scored}
    before, after = at.values()
    want = Counter((before.get(c), after.get(c)) for c in before.keys() | after.keys())
    assert {(r.from_cluster, r.to_cluster): r.customers for r in rows if str(r.run_month) == "2017-05-01"} == want
    last = [r for r in rows if str(r.run_month) == "2017-11-01" and r.to_cluster is not None]
    assert sum(r.customers for r in last) == model.scored_segments(spark, small).count()
    flagged = segments.flag_champions(spark, small).collect()
    champions = {r.cluster for r in flagged if r.is_champion}
    for r in rows:
        was, is_now = r.from_cluster in champions, r.to_cluster in champions
        assert r.programme == {(True, True): "stayed", (False, True): "joined", (True, False): "left", (False, False): "outside"}[was, is_now]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_and_outcomes_match_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(history.projection_backtest(spark, data_dir), history.PROJECTION_BACKTEST_SQL, data_dir)
    assert_same(history.champion_outcome_test(spark, data_dir), history.CHAMPION_OUTCOME_TEST_SQL, data_dir)


def test_superiority_by_hand(spark):
    rows = spark.createDataFrame([(True, 3), (True, 5), (False, 3), (False, 1), (False, None)], "member boolean, n int")
    r = superiority(rows, "member", ["n"]).first()
    # of 6 pairs, 5 are won and one is tied; ranks 1, 2, 3.5, 3.5, 5
    assert (r.members, r.others, r.member_mean, r.superiority) == (2, 3, 4.0, 5.5 / 6)
    assert r.z == pytest.approx(2.5 / (6 / 12 * (6 - 6 / 20)) ** 0.5)
    same = superiority(rows.withColumn("n", F.lit(7)), "member", ["n"]).first()
    assert (same.superiority, same.z) == (0.5, None)
    alone = superiority(rows.where("member"), "member", ["n"]).first()
    assert tuple(alone) == ("n", 2, 0, None, None, None, None)


def test_no_lines(spark, small, scratch):
    spark.createDataFrame([], INVOICE_SCHEMA).write.parquet(f"{scratch}/invoice_lines.parquet")
    for table in ("scaler_stats", "centroids"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    assert history.segment_migration(spark, scratch).count() == 0
    assert history.projection_backtest(spark, scratch).count() == 0
    assert [(r.champions, r.others, r.z) for r in history.champion_outcome_test(spark, scratch).collect()] == [(0, 0, None)] * 3
    assert [tuple(r) for r in model.silhouette_score(spark, scratch).collect()] == [(None, 0, 0)]
