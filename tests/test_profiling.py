"""Profiling and data-quality checks against reference SQL, plus small numeric fixtures."""

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from clientele.functions.dates import is_valid_day_text, parse_day_text
from clientele.operators import profile
from clientele.plans import profiling as plans

WITH_SQL = [
    "table_overview", "null_counts", "removal_report", "numeric_profile", "describe_features", "multi_date_invoices",
    "customers_per_invoice", "invoice_prefixes", "stock_code_prefixes", "country_shares", "zero_price_products",
    "sign_anomalies", "customer_filter_report", "invalid_date_values", "low_price_top_quantity", "top_returners",
    "data_quality_report",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_reference_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, data_dir), getattr(plans, name.upper() + "_SQL"), data_dir)


def test_shape_statistics_fixture(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 5, 10]], "x double")
    r = profile.numeric_profile(df, ["x"]).collect()[0]
    assert r["std"] == pytest.approx(3.286335, abs=1e-6)
    assert r["skew"] == pytest.approx(1.461630, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(1.670782, abs=1e-6)
    assert r["median"] == 2.0


def test_constant_column_has_zero_shape(spark):
    df = spark.createDataFrame([(3.0,)] * 6, "x double")
    r = profile.numeric_profile(df, ["x"]).collect()[0]
    assert (r["skew"], r["kurtosis"], r["std"]) == (0.0, 0.0, 0.0)


def test_day_text_parsing(spark):
    # Made-up date texts, valid and invalid.
    texts = ["1-Dec-16", "01-Dec-16", "31-Jan-69", "29-Feb-16", "29-Feb-17", "31-Feb-17", "1-dec-16", "2017-03-04", "",
             "1-Dec-2016", "001-Dec-16", "32-Jan-17", "1-Dec-16\n", "04/03/2017"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["ok"], r["d"]) for r in df.select("t", is_valid_day_text(F.col("t")).alias("ok"), parse_day_text(F.col("t")).alias("d")).collect()}
    assert [t for t in texts if got[t][0]] == ["1-Dec-16", "01-Dec-16", "31-Jan-69", "29-Feb-16"]
    assert str(got["31-Jan-69"][1]) == "1969-01-31"
    assert str(got["1-Dec-16"][1]) == "2016-12-01"


def test_approx_quantiles_rank_error(spark, small):
    from clientele.operators import features as feat
    from clientele.sources.tables import invoice_lines

    f = feat.customer_features(invoice_lines(spark, small)).toPandas()
    approx = {r["attribute"]: r for r in plans.approx_feature_quantiles(spark, small).collect()}
    n = len(f)
    for col in plans.FEATURE_STAT_COLUMNS:
        values = sorted(f[col].dropna())
        for q, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = approx[col][key]
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_counts(spark, small):
    from clientele.functions.codes import is_return
    from clientele.operators.clean import prod_kept
    from clientele.sources.tables import invoice_lines

    purchases = prod_kept(invoice_lines(spark, small)).filter(~is_return(F.col("invoice_no")))
    exact = purchases.groupBy("customer_id").agg(
        F.count_distinct("stock_code").alias("u"), F.count_distinct("invoice_no").alias("f")
    )
    got = plans.approx_unique_products(spark, small).join(exact, "customer_id")
    bad = got.filter(
        ((F.col("u") <= 100) & (F.col("unique_products") != F.col("u")))
        | ((F.col("f") <= 100) & (F.col("frequency") != F.col("f")))
        | (F.abs(F.col("unique_products") - F.col("u")) > 0.05 * F.col("u"))
        | (F.abs(F.col("frequency") - F.col("f")) > 0.05 * F.col("f"))
    )
    assert bad.count() == 0
    assert got.count() == exact.count()


def test_sample_lines_is_seeded_and_whole_rows(spark, small):
    a = plans.sample_lines(spark, small, n=5, seed=7).collect()
    b = plans.sample_lines(spark, small, n=5, seed=7).collect()
    assert a == b and len(a) == 5
    lines = spark.read.parquet(f"{small}/invoice_lines.parquet")
    assert spark.createDataFrame(a, lines.schema).exceptAll(lines).count() == 0
