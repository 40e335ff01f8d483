"""Segment profiles, ranking and champion reports against reference SQL, plus a ranking fixture."""

import pytest
from compare import assert_same

from clientele.operators import segments
from clientele.plans import model
from clientele.plans import segments as plans

WITH_SQL = [
    "cluster_profile_basic", "cluster_profile", "cv_weights", "rank_clusters", "name_segments", "minmax_cluster_score",
    "top_segments", "segment_overview", "flag_champions", "participants", "program_size", "champion_lift",
    "membership_thresholds", "apply_membership_rules", "executive_summary", "hypothesis_checks", "relative_to_others",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_against_reference_sql(spark, small, name):
    assert_same(getattr(plans, name)(spark, small), getattr(plans, name.upper() + "_SQL"), small)


@pytest.mark.parametrize("name", ["score_and_publish_segments", "standardize_features"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_scoring_against_reference_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(model, name)(spark, data_dir), getattr(model, name.upper() + "_SQL"), data_dir)


def test_rank_fixture_with_tie(spark):
    # Made-up cluster profile with a tie on ticket.
    rows = [(0, 500.0, 10.0, 5.0, 100.0), (1, 300.0, 6.0, 20.0, 60.0), (2, 300.0, 3.0, 40.0, 40.0), (3, 100.0, 2.0, 100.0, 20.0), (4, 50.0, 1.0, 200.0, 10.0)]
    prof = spark.createDataFrame(rows, "cluster int, avg_ticket double, avg_frequency double, avg_recency_days double, avg_unique_products double")
    w = {r["metric"]: r["weight"] for r in segments.cv_weights(prof).collect()}
    assert [w["avg_ticket"], w["avg_frequency"], w["avg_recency_days"], w["avg_unique_products"]] == pytest.approx(
        [0.210919, 0.242431, 0.319160, 0.227490], abs=1e-6
    )
    named = {r["cluster"]: r for r in segments.name_segments(segments.rank_clusters(prof)).collect()}
    assert [named[c]["score"] for c in range(5)] == pytest.approx([0.936168, 0.715076, 0.557260, 0.336168, 0.136168], abs=1e-6)
    assert [named[c]["segment"] for c in range(5)] == ["Champions", "High Value Customers", "Potential Loyalists", "At Risk", "Lost"]


def test_publish_reads_back_same_rows(spark, small, scratch):
    back = model.score_and_publish_segments(spark, small, target=scratch)
    assert back.exceptAll(model.scored_segments(spark, small)).count() == 0
    assert spark.read.parquet(f"{scratch}/rankers").count() == back.count()
