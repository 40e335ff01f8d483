"""Where customers come from and how they develop: cohorts, countries and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import day_text, plain_day_text
from ..operators import features as feat
from ..operators.clean import prod_lines
from ..session import stored
from ..sources import exports
from ..sources.tables import INVOICE_COLUMNS, export_files, invoice_lines
from .segments import flag_champions

HOME_COUNTRY = "united kingdom"


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod_lines(invoice_lines(spark, data_dir)).where("not is_return")


def _month(day: str):
    return F.trunc(day, "month")


def champion_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champions by month of first purchase: does the programme recruit new or old customers?"""
    first = _purchases(spark, data_dir).groupBy("customer_id").agg(_month(F.min("day")).alias("cohort_month"))
    flagged = flag_champions(spark, data_dir).select("customer_id", F.col("is_champion").cast("int").alias("champion"))
    cohorts = flagged.join(first, "customer_id").groupBy("cohort_month").agg(
        F.count("*").alias("customers"), F.sum("champion").alias("champions")
    )
    everyone = F.sum("champions").over(Window.partitionBy())  # one row for each month
    return cohorts.select(
        "*", (F.col("champions") / F.col("customers")).alias("champion_rate"), (F.col("champions") / everyone).alias("share_of_champions")
    )


def country_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, frequency and return rate by the country where each customer buys most."""
    lines = _purchases(spark, data_dir).withColumn("country", F.lower(F.regexp_replace("country", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")))
    places = lines.groupBy("customer_id", "country").count()
    home = places.groupBy("customer_id").agg(F.min(F.struct((-F.col("count")).alias("n"), "country")).alias("most"))
    customers = feat.customer_features(invoice_lines(spark, data_dir)).join(
        home.select("customer_id", F.col("most.country").alias("country")), "customer_id"
    )
    profile = customers.groupBy("country").agg(
        F.count("*").alias("customers"),
        F.sum("gross_revenue").alias("total_gross_revenue"),
        *[F.avg(c).alias(f"avg_{c}") for c in ("gross_revenue", "frequency", "return_rate")],
    )
    total = F.sum("total_gross_revenue").over(Window.partitionBy())  # one row for each country
    return profile.select(
        "country",
        F.when(F.col("country") == HOME_COUNTRY, "UK").otherwise("International").alias("market"),
        "customers",
        "total_gross_revenue",
        (100 * F.col("total_gross_revenue") / total).alias("perc_revenue"),
        "avg_gross_revenue",
        "avg_frequency",
        "avg_return_rate",
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and revenue of each first-purchase cohort in every month up to the latest, also those without purchases."""
    customers = feat.customer_features(invoice_lines(spark, data_dir)).select("customer_id")
    monthly = (
        _purchases(spark, data_dir)
        .join(customers, "customer_id")
        .groupBy("customer_id", _month("day").alias("month"))
        .agg(F.sum("value").alias("revenue"))
    )
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = monthly.join(first, "customer_id").groupBy("cohort_month", since).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    latest = monthly.agg(F.max("month")).scalar()
    cohorts = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    months = F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast("int"))
    rows = cohorts.select("*", F.explode(months).alias("months_since")).join(active, ["cohort_month", "months_since"], "left")
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    revenue = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    customers_then = F.coalesce("active_customers", F.lit(0))
    return rows.select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        customers_then.alias("active_customers"),
        (customers_then / F.col("cohort_customers")).alias("retention"),
        revenue.alias("revenue"),
        (F.sum(revenue).over(so_far) / F.col("cohort_customers")).alias("cumulative_revenue_per_customer"),
    )


def line_digest() -> Column:
    """SHA-256 of a line's eight values, numbers by value; only equal lines have the same one, nulls included."""
    values = [F.col(c) + F.lit(0.0) if c == "unit_price" else F.col(c) for c in INVOICE_COLUMNS]  # -0.0 is 0.0
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (v.cast("string") for v in values)]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each export file the sales table holds already, and which earlier file has the same bytes.

    Whole lines are compared by their digests, so that the sales table is shuffled once and without its texts.
    """
    files = export_files(spark, data_dir)
    # Stored, as the digest refers to each parsed value several times and would parse the line again for each.
    lines = stored(exports.typed_lines(exports.parse_export_files(files.repartition("file_name"))).select("file_name", *INVOICE_COLUMNS))
    # Dates are compared as texts in one form: a text that names no real date equals none of them.
    sales = invoice_lines(spark, data_dir).withColumn("invoice_date", plain_day_text(F.col("invoice_date")))
    known = sales.select(line_digest().alias("digest")).distinct().withColumn("known", F.lit(True))
    delivered = lines.withColumn("invoice_date", day_text(F.col("invoice_date"))).select(
        "file_name", "quantity", "unit_price", line_digest().alias("digest")
    )
    found = delivered.join(known, "digest", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    value = F.when(F.col("known"), F.col("quantity") * F.col("unit_price")).otherwise(0.0)
    counted = found.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if("known").alias("delivered_lines"), F.sum(value).alias("delivered_value")
    )
    delivery = Window.partitionBy("sha").orderBy("exported_at", "file_name")
    first = files.select("file_name", "exported_at", F.sha2("content", 256).alias("sha")).withColumn("first", F.first("file_name").over(delivery))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return first.join(counted, "file_name", "left").select(
        "file_name",
        zero("lines"),
        zero("delivered_lines"),
        F.try_divide("delivered_lines", "lines").alias("delivered_share"),
        zero("delivered_value"),
        F.nullif("first", "file_name").alias("resend_of"),
    )
