"""Customer features: a hand-built golden fixture and the reference SQL on the shop's tables."""

import pytest
from compare import assert_same

from clientele.operators import features as feat
from clientele.plans import features as plans
from clientele.sources.tables import INVOICE_SCHEMA

# Made-up invoice lines covering each cleaning rule and preset difference.
GOLDEN = [
    ("1001", "100", "MUG", 2, "1-Dec-16", 5.0, 1, "UK"),
    ("1001", "200", "CAFÉ TIN", 1, "1-Dec-16", 10.0, 1, "UK"),
    ("1002", "100", "MUG", 4, "11-Dec-16", 5.0, 1, "UK"),
    ("C1003", "100", "MUG", -1, "20-Jan-17", 5.0, 1, "UK"),
    ("1004", "300", "LAMP", 3, "21-Dec-16", 20.0, 2, "France"),
    ("1005", "100", "MUG", 10, "31-Dec-16", 5.0, 3, "UK"),
    ("C1006", "100", "MUG", -10, "31-Dec-16", 5.0, 3, "UK"),
    ("C1007", "200", "CAFÉ TIN", -1, "5-Dec-16", 10.0, 4, "UK"),
    ("1008", "100", "MUG", 20, "6-Dec-16", 5.0, 5, "UK"),
    ("C1009", "100", "MUG", -19, "7-Dec-16", 5.0, 5, "UK"),
    ("1010", "100", "MUG", 1, "2-Dec-16", 5.0, None, "UK"),
    ("1011", "400A", "HOLDER", 6, "2-Dec-16", 2.5, 2, "France"),
    ("1011", "POST", "POSTAGE", 1, "2-Dec-16", 18.0, 2, "France"),
    ("1012", "200", "CAFÉ TIN", 1, "3-Dec-16", 0.0, 2, "France"),
    ("1013", "200", None, 2, "16-Dec-16", 10.0, 6, "Spain"),
    ("1013", "200", None, 2, "16-Dec-16", 10.0, 6, "Spain"),
    ("1014", "100", "MUG", -1, "26-Dec-16", 5.0, 6, "Spain"),
]

PROD = {
    1: dict(gross_revenue=40, recency_days=20, frequency=2, avg_ticket=20, customer_lifetime_days=10, revenue_velocity=4,
            total_items=7, items_velocity=0.175, basket_size=3.5, unique_products=2, product_loyalty=3.5,
            avg_recency_days=5, return_value=5, return_orders=1, return_rate=1 / 3, return_value_ratio=0.125, net_revenue=35),
    2: dict(gross_revenue=60, recency_days=10, frequency=1, avg_ticket=60, customer_lifetime_days=0, revenue_velocity=60,
            total_items=3, items_velocity=0.1, basket_size=3, unique_products=1, product_loyalty=3, avg_recency_days=0,
            return_value=0, return_orders=0, return_rate=0, return_value_ratio=0, net_revenue=60),
    6: dict(gross_revenue=35, recency_days=5, frequency=2, avg_ticket=17.5, customer_lifetime_days=10, revenue_velocity=3.5,
            total_items=3, items_velocity=0.075, basket_size=1.5, unique_products=2, product_loyalty=1.5, avg_recency_days=5,
            return_value=0, return_orders=0, return_rate=0, return_value_ratio=0, net_revenue=35),
}


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, INVOICE_SCHEMA)


def _rows(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_prod_features_golden(golden):
    got = _rows(feat.customer_features(golden))
    assert set(got) == {1, 2, 6}
    for cid, want in PROD.items():
        for k, v in want.items():
            assert got[cid][k] == pytest.approx(v), (cid, k)


def test_embedding_preset_changes_only_customer_six(golden):
    got = _rows(feat.embedding_preset_features(golden))
    assert set(got) == {1, 2, 6}
    assert got[6]["gross_revenue"] == pytest.approx(40)
    assert got[6]["recency_days"] == 15
    assert got[6]["items_velocity"] == pytest.approx(4 / 30)
    for k, v in PROD[1].items():
        assert got[1][k] == pytest.approx(v)


def test_rfm_ticket_golden(golden):
    got = _rows(feat.rfm_features(golden, with_ticket=True))
    want = {1: (35, 0, 3, 8.75), 2: (93, 30, 3, 23.25), 3: (0, 20, 2, 0), 4: (-10, 46, 1, -10), 5: (5, 44, 2, 2.5), 6: (-5, 25, 1, -5)}
    assert set(got) == set(want)
    for cid, (g, r, f, t) in want.items():
        assert (got[cid]["gross_revenue"], got[cid]["recency_days"], got[cid]["frequency"]) == pytest.approx((g, r, f))
        assert got[cid]["avg_ticket"] == pytest.approx(t)


def test_returns_preset_golden(golden):
    got = _rows(feat.returns_preset_features(golden))
    want = {1: (40, 20, 2, 20, 5, 1, 0.5, 0.125), 2: (93, 10, 3, 31, 0, 0, 0, 0), 3: (50, 0, 1, 50, 50, 1, 1, 1),
            5: (100, 25, 1, 100, 95, 1, 1, 0.95), 6: (-5, 5, 1, -5, 0, 0, 0, 0)}
    assert set(got) == set(want)
    cols = ["gross_revenue", "recency_days", "frequency", "avg_ticket", "return_value", "return_orders", "return_rate", "return_value_ratio"]
    for cid, vals in want.items():
        assert [got[cid][c] for c in cols] == pytest.approx(list(vals)), cid


def test_features_do_not_depend_on_row_order_or_partitioning(golden):
    a = _rows(feat.customer_features(golden))
    b = _rows(feat.customer_features(golden.repartition(7).orderBy("unit_price")))
    assert a == b


def test_unparseable_date_on_kept_line_fails(spark):
    bad = spark.createDataFrame([("1", "100", "MUG", 1, "31-Feb-17", 5.0, 9, "UK")], INVOICE_SCHEMA)
    with pytest.raises(Exception, match="unparseable"):
        feat.customer_features(bad).collect()


def test_unparseable_date_on_dropped_line_is_ignored(spark):
    rows = [("1", "100", "MUG", 1, "1-Dec-16", 5.0, 9, "UK"), ("2", "100", "MUG", 1, "2017-03-04", 5.0, None, "UK")]
    assert feat.customer_features(spark.createDataFrame(rows, INVOICE_SCHEMA)).count() == 1


@pytest.mark.parametrize(
    "name",
    ["customer_features", "embedding_preset_features", "rfm_features", "rfm_ticket_features", "returns_preset_features",
     "invoice_totals", "purchase_gaps", "return_only_customers", "expected_revenue"],
)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_reference_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, data_dir), getattr(plans, name.upper() + "_SQL"), data_dir)


def test_purchase_gap_law(spark, small):
    from pyspark.sql import functions as F

    gaps = plans.purchase_gaps(spark, small)
    per = gaps.groupBy("customer_id").agg(
        F.sum("gap_days").alias("s"), F.datediff(F.max("invoice_date"), F.min("invoice_date")).alias("span")
    )
    assert per.filter(F.coalesce("s", F.lit(0)) != F.col("span")).count() == 0
