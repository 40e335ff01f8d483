"""Bundles, repeat purchases, falling frequency and traced returns."""

from itertools import combinations

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from clientele.operators.clean import prod_lines
from clientele.plans import model, offers, segments
from clientele.sources.publish import publish_typed
from clientele.sources.tables import invoice_lines


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_offers_match_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(offers.champion_bundles(spark, data_dir), offers.CHAMPION_BUNDLES_SQL, data_dir)
    assert_same(offers.frequency_drop_watch(spark, data_dir), offers.FREQUENCY_DROP_WATCH_SQL, data_dir)
    assert_same(offers.repurchase_due(spark, data_dir), offers.REPURCHASE_DUE_SQL, data_dir)


def test_frequent_pairs_by_hand(spark):
    baskets = ["abc", "ab", "ab", "c", "ad", "", "cb"]
    items = spark.createDataFrame([(i, code) for i, codes in enumerate(baskets) for code in codes], "basket int, stock_code string")
    rows = {(r.product_a, r.product_b): r for r in offers.frequent_pairs(items, 1 / 3).collect()}
    assert set(rows) == {("a", "b"), ("b", "c")}  # 2 of 6 baskets are enough
    r = rows["a", "b"]
    assert (r.baskets, r.support, r.confidence_a_to_b, r.confidence_b_to_a) == (3, 0.5, 0.75, 0.75)
    assert r.lift == pytest.approx(0.75 / (4 / 6))
    everything = offers.frequent_pairs(items, 0.0).collect()
    assert {(r.product_a, r.product_b) for r in everything} == {p for b in baskets for p in combinations(sorted(b), 2)}


def test_basket_items_spread_a_large_customers_lines(spark):
    lines = spark.range(4000).selectExpr("if(id % 10 = 0, id % 7, 1) AS customer_id", "string(id % 100) AS invoice_no", "string(id % 2000) AS stock_code")
    customers = spark.createDataFrame([(1,), (3,), (99,)], "customer_id bigint")
    items = offers.basket_items(lines, customers, lines_per_task=500)
    want = {tuple(r) for r in lines.where("customer_id IN (1, 3)").collect()}
    rows = items.collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    in_tasks = [r["count"] for r in items.groupBy(F.spark_partition_id()).count().collect()]
    assert len(in_tasks) > 4 and max(in_tasks) < 500


def test_returns_match_a_running_balance(spark, small):
    rows = offers.trace_returns(spark, small).collect()
    lines = {}
    for r in prod_lines(invoice_lines(spark, small)).collect():
        lines.setdefault((r.customer_id, r.stock_code), []).append(r)
    want = set()
    for key, own in lines.items():
        balance, last = 0, None
        for day in sorted({r.day for r in own}):
            added = sum(r.quantity for r in own if r.day == day and not r.is_return and r.quantity > 0)
            back = [abs(r.quantity) for r in own if r.day == day and r.is_return]
            last = day if added else last
            balance += added
            covered = min(balance, sum(back))
            balance -= covered
            if back:
                want.add((*key, day, sum(back), covered, sum(back) - covered, last, (day - last).days if last else None))
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0


def test_published_types_are_those_declared(spark, small, scratch):
    types = {"cluster": "int", "gross_revenue": "decimal(12,2)", "is_champion": "string"}
    for _ in range(2):
        df = segments.publish_typed_segments(spark, small, types, "typed_segments_test", scratch)
    assert {c: t for c, t in df.dtypes if c in types} == types
    assert df.columns == list(segments.PUBLISHED_TYPES)
    assert df.count() == model.scored_segments(spark, small).count()
    default = segments.publish_typed_segments(spark, small, table="typed_segments_test")
    assert dict(default.dtypes) == segments.PUBLISHED_TYPES
    assert_same(default, segments.PUBLISH_TYPED_SEGMENTS_SQL, small)
    with pytest.raises(Exception, match="CAST|cast"):
        publish_typed(spark.range(1).withColumn("name", F.lit("no number")), "typed_segments_test", {"name": "int"}, scratch)
    spark.sql("DROP TABLE typed_segments_test")


def test_returns_profile_follows_from_its_input(spark):
    features = spark.createDataFrame(
        [(1, 10.0, 3, 1, 10.0, 0.0), (2, 20.0, 4, 2, 10.0, 0.5), (3, 70.0, 0, 7, 10.0, 0.125)],
        "customer_id bigint, gross_revenue double, recency_days int, frequency bigint, avg_ticket double, return_rate double",
    )
    segmented = spark.createDataFrame([(1, 0, 0.2, 3), (2, 0, 0.2, 3), (3, 1, 0.9, 0)], "customer_id bigint, cluster int, score double, position int")
    rows = sorted(tuple(r) for r in model.profile_returns_clusters(features, segmented).collect())
    assert rows == [(0, 2, 30.0, 15.0, 3.5, 1.5, 10.0, 0.25, 30.0, 0.2, 3, None), (1, 1, 70.0, 70.0, 0.0, 7.0, 10.0, 0.12, 70.0, 0.9, 0, "Rankers")]
