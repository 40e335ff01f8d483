"""Cohorts, countries and repeated deliveries, held to their laws."""

import datetime

import pytest

from clientele.plans import features, insights, segments
from clientele.sources.tables import INVOICE_SCHEMA


def test_country_profile_counts_each_customer_once(spark, small):
    rows = insights.country_value_profile(spark, small).collect()
    assert sum(r.customers for r in rows) == features.customer_features(spark, small).count()
    assert sum(r.perc_revenue for r in rows) == pytest.approx(100)
    assert len({r.country for r in rows}) == len(rows) and all(r.country == r.country.strip().lower() for r in rows)
    assert {r.market for r in rows if r.country == "united kingdom"} == {"UK"}


def test_cohorts_add_up(spark, small):
    rows = insights.cohort_revenue(spark, small).collect()
    customers = features.customer_features(spark, small).collect()
    assert sum(r.revenue for r in rows) == pytest.approx(sum(c.gross_revenue for c in customers))
    assert all(r.retention == 1 for r in rows if r.months_since == 0)
    cohorts = insights.champion_cohorts(spark, small).collect()
    assert sum(r.customers for r in cohorts) == segments.flag_champions(spark, small).count()
    assert sum(r.share_of_champions for r in cohorts) == pytest.approx(1)


def test_overlap_finds_resent_lines_and_files(spark, small):
    rows = {r.file_name: r for r in insights.export_overlap(spark, small).collect()}
    assert len(rows) == spark.read.parquet(f"{small}/export_files.parquet").count()
    assert sum(r.delivered_lines for r in rows.values()) > 0
    for r in rows.values():
        assert 0 <= r.delivered_lines <= r.lines
        if r.resend_of:
            assert (rows[r.resend_of].lines, rows[r.resend_of].delivered_lines) == (r.lines, r.delivered_lines)


def test_overlap_compares_all_values_without_shuffling_texts(spark, tmp_path):
    # Lines made up for the test; each sales line differs from the one after it in what makes lines equal.
    sales = [
        ("1", "10", "a,b", 2, "01-Dec-16", 0.0, 7, None),
        ("1", "10", "a,b", 2, "1-Dec-16", 0.0, 7, None),
        ("2", "20", None, 3, "11-Feb-17", 1.5, None, "x"),
        ("3", "30", "c", 1, "31-Feb-17", 1.5, 7, "x"),
        ("4", "40", "c", 1, "001-Mar-17", 1.5, 7, "x"),
        ("5", "50", "c", 1, None, 1.5, 7, "x"),
    ]
    spark.createDataFrame(sales, INVOICE_SCHEMA).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    head = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    found = ['1,10,"a,b",2,1-Dec-16,-0.0,7,', '1,10,"a,b",2,01-Dec-16,0,7.0,', "2,20,,3,11-Feb-17,1.50,,x"]
    other = ["2,20,x,3,11-Feb-17,1.5,,", "2,20,,3,11-Feb-17,1.5,3,x", "4,40,c,1,1-Mar-17,1.5,7,x", "5,50,c,1,1-Mar-17,1.5,7,x", "3,30,c,1,3-Mar-17,1.5,7,x"]
    day = datetime.datetime(2017, 5, 1)
    files = [(n, day, "\n".join([head, *lines]).encode()) for n, lines in [("a", found + other), ("b", found + other), ("c", other), ("d", [])]]
    spark.createDataFrame(files, "file_name string, exported_at timestamp, content binary").write.parquet(f"{tmp_path}/export_files.parquet")
    overlap = insights.export_overlap(spark, str(tmp_path))
    rows = {r.file_name: tuple(r)[1:] for r in overlap.collect()}
    assert rows == {"a": (8, 3, 0.375, 4.5, None), "b": (8, 3, 0.375, 4.5, "a"), "c": (5, 0, 0.0, 0.0, None), "d": (0, 0, None, 0.0, None)}
    plan = overlap._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("description" in line for line in shuffles)
