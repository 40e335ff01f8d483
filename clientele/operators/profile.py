"""Profiling and data-quality checks on raw invoice lines and customer features.

Every check is a single aggregation (or a grouping followed by a small second
grouping), so each reads its input once and shuffles only partial aggregates.
Table-wide totals that a per-group row needs are scalar subqueries, never an
unpartitioned window over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from ..functions.codes import is_digit_code, is_return
from ..functions.dates import is_valid_day_text
from ..functions.numeric import corrected_kurtosis, corrected_skew
from .quantiles import exact_quantiles

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def column_kind(data_type) -> str:
    """'numeric' for integer and floating types, 'categorical' for strings, else 'other'."""
    if isinstance(data_type, _NUMERIC):
        return "numeric"
    if isinstance(data_type, StringType):
        return "categorical"
    return "other"


def columns_by_kind(df: DataFrame) -> tuple[list[str], list[str]]:
    """Split column names into numeric and categorical ones; dates fall in neither."""
    numeric = [f.name for f in df.schema.fields if column_kind(f.dataType) == "numeric"]
    categorical = [f.name for f in df.schema.fields if column_kind(f.dataType) == "categorical"]
    return numeric, categorical


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: name, position, type, kind, and the table's row and column counts."""
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString(), column_kind(f.dataType)) for i, f in enumerate(df.schema.fields)],
        "column_name string, ordinal int, data_type string, kind string",
    )
    rows = df.agg(F.count(F.lit(1))).scalar()
    return meta.select(
        "column_name",
        "ordinal",
        "data_type",
        "kind",
        rows.alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column; empty strings are values, not nulls."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count")


def removal_report(lines: DataFrame) -> DataFrame:
    """Lines before, removed for having no customer, left after, and the share removed."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines_before"), F.count_if(F.col("customer_id").isNull()).alias("lines_removed")
    ).select(
        "lines_before",
        "lines_removed",
        (F.col("lines_before") - F.col("lines_removed")).alias("lines_after"),
        F.try_divide(F.col("lines_removed").cast("double"), F.col("lines_before")).alias("share_removed"),
    )


def _moments(c: str) -> list[Column]:
    x = F.col(c).cast("double")
    return [
        F.count(x).alias(f"{c}__n"),
        F.min(x).alias(f"{c}__min"),
        F.max(x).alias(f"{c}__max"),
        F.avg(x).alias(f"{c}__mean"),
        F.stddev_pop(x).alias(f"{c}__std_pop"),
        F.stddev_samp(x).alias(f"{c}__std_samp"),
        F.skewness(x).alias(f"{c}__g1"),
        F.kurtosis(x).alias(f"{c}__g2"),
    ]


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(attribute, value) rows: one per column and input row."""
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("value")) for c in columns]))
    )


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Range, centre, spread and shape of numeric columns: one row per column.

    ``std`` is the population deviation; skew and kurtosis are bias-corrected
    (0 for a constant column). The median interpolates linearly between order
    statistics and is computed without holding a column's values in one task.
    """
    aggs = []
    for c in columns:
        aggs += _moments(c)
    stats = df.agg(*aggs)
    rows = []
    for c in columns:
        n = F.col(f"{c}__n").cast("double")
        const = F.col(f"{c}__min") == F.col(f"{c}__max")
        rows.append(
            F.struct(
                F.lit(c).alias("attribute"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
                (F.col(f"{c}__max") - F.col(f"{c}__min")).alias("range"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std_pop").alias("std"),
                corrected_skew(F.col(f"{c}__g1"), n, const).alias("skew"),
                corrected_kurtosis(F.col(f"{c}__g2"), n, const).alias("kurtosis"),
            )
        )
    medians = exact_quantiles(_long(df, columns), ["attribute"], "value", [0.5], ["median"])
    out = stats.select(F.inline(F.array(*rows))).join(medians, "attribute", "left")
    return out.select("attribute", "min", "max", "range", "mean", "median", "std", "skew", "kurtosis")


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max and corrected skew per column."""
    aggs = []
    for c in columns:
        aggs += _moments(c)
    stats = df.agg(*aggs)
    rows = []
    for c in columns:
        n = F.col(f"{c}__n").cast("double")
        const = F.col(f"{c}__min") == F.col(f"{c}__max")
        rows.append(
            F.struct(
                F.lit(c).alias("attribute"),
                F.col(f"{c}__n").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std_samp").alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
                corrected_skew(F.col(f"{c}__g1"), n, const).alias("skew"),
            )
        )
    quartiles = exact_quantiles(_long(df, columns), ["attribute"], "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    out = stats.select(F.inline(F.array(*rows))).join(quartiles, "attribute", "left")
    return out.select("attribute", "count", "mean", "std", "min", "p25", "p50", "p75", "max", "skew")


def approx_quantiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per column from Spark's quantile summaries.

    Each value is an actual column value whose rank is within n/accuracy of the
    exact rank; memory per column is bounded by the accuracy, not by n.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    stats = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns])
    rows = [
        F.struct(
            F.lit(c).alias("attribute"),
            F.col(c).getItem(0).alias("p25"),
            F.col(c).getItem(1).alias("p50"),
            F.col(c).getItem(2).alias("p75"),
        )
        for c in columns
    ]
    return stats.select(F.inline(F.array(*rows)))


def multi_date_invoices(lines: DataFrame) -> DataFrame:
    """Invoices whose lines carry more than one date text."""
    return (
        lines.groupBy("invoice_no")
        .agg(F.count_distinct("invoice_date").alias("date_count"), F.count(F.lit(1)).alias("line_count"))
        .filter(F.col("date_count") > 1)
    )


def customers_per_invoice(lines: DataFrame) -> DataFrame:
    """Histogram of distinct customers per invoice; anonymous invoices land in bucket 0."""
    per_invoice = lines.groupBy("invoice_no").agg(F.count_distinct("customer_id").alias("customer_count"))
    return per_invoice.groupBy("customer_count").agg(F.count(F.lit(1)).alias("invoice_count"))


def invoice_prefixes(lines: DataFrame) -> DataFrame:
    """Invoice numbers containing a non-digit: their distinct prefixes, invoices and lines.

    Prefixes are reduced to their distinct values by a grouping before the final
    one-row step gathers them, so that step holds only the distinct prefixes.
    """
    q = lines.filter(F.col("invoice_no").rlike("[^0-9]")).select(
        "invoice_no", F.regexp_extract("invoice_no", r"^([^0-9]*)", 1).alias("prefix")
    )
    per_prefix = q.groupBy("prefix").agg(
        F.count_distinct("invoice_no").alias("invoices"), F.count(F.lit(1)).alias("lines")
    )
    return per_prefix.agg(
        F.sort_array(F.collect_list("prefix")).alias("prefixes"),
        F.coalesce(F.sum("invoices"), F.lit(0)).cast("bigint").alias("invoice_count"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("line_count"),
    )


def stock_code_prefixes(lines: DataFrame) -> DataFrame:
    """Stock codes containing a letter, grouped by their leading letters (NULL when none)."""
    q = lines.filter(F.col("stock_code").rlike("[A-Za-z]"))
    return q.groupBy(F.nullif(F.regexp_extract("stock_code", r"^([A-Za-z]+)", 1), F.lit("")).alias("prefix")).agg(
        F.count_distinct("stock_code").alias("code_count"), F.count(F.lit(1)).alias("line_count")
    )


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col``, each value's share (a fraction) and the number of values."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("line_count"))
    total = df.agg(F.count(F.lit(1))).scalar()
    n_values = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        col, "line_count", (F.col("line_count") / total).alias("share"), n_values.alias(f"{col}_count")
    )


def zero_price_products(lines: DataFrame) -> DataFrame:
    """Zero-price lines counted by (stock code, description), largest first."""
    return (
        lines.filter(
            (F.col("unit_price") == 0) & F.col("stock_code").isNotNull() & F.col("description").isNotNull()
        )
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.desc("line_count"), "stock_code", "description")
    )


def sign_anomalies(cleaned: DataFrame) -> DataFrame:
    """Returns with a positive quantity and purchases with a negative quantity."""
    ret = is_return(F.col("invoice_no"))
    anomaly = F.when(ret & (F.col("quantity") > 0), F.lit("positive_return")).when(
        ~ret & (F.col("quantity") < 0), F.lit("negative_purchase")
    )
    return cleaned.select(
        anomaly.alias("anomaly"), "invoice_no", "stock_code", "quantity", "unit_price", "customer_id"
    ).filter(F.col("anomaly").isNotNull())


def customer_filter_report(flagged: DataFrame) -> DataFrame:
    """Customers hit by each heavy-returner condition, by either, and those left."""
    return flagged.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_low_net")).alias("low_net"),
        F.count_if(F.col("_high_ratio")).alias("high_ratio"),
        F.count_if(F.col("_low_net") | F.col("_high_ratio")).alias("removed"),
    ).select(
        "customers",
        "low_net",
        "high_ratio",
        "removed",
        F.try_divide(F.col("removed").cast("double"), F.col("customers")).alias("share_removed"),
        (F.col("customers") - F.col("removed")).alias("remaining"),
    )


def invalid_date_values(lines: DataFrame) -> DataFrame:
    """Date texts that are not real d-Mon-yy dates, with their line counts."""
    return (
        lines.filter(~is_valid_day_text(F.col("invoice_date")))
        .groupBy("invoice_date")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count("customer_id").alias("lines_with_customer"))
    )


def line_quality_counts(lines: DataFrame) -> DataFrame:
    """Per date text: lines, missing customers, returns, zero prices, non-numeric codes, validity."""
    return lines.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("customer_id").isNull()).alias("no_customer"),
        F.count_if(is_return(F.col("invoice_no"))).alias("returns"),
        F.count_if(F.col("unit_price") == 0).alias("zero_price"),
        F.count_if(~is_digit_code(F.col("stock_code"))).alias("non_numeric_code"),
    ).withColumn("valid_date", is_valid_day_text(F.col("invoice_date")))


def top_by(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in the given total order, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows),
    so only n rows per task reach the final merge.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def low_price_top_quantity(lines: DataFrame, max_price: float = 1.0, n: int = 10) -> DataFrame:
    """The n lines with the largest quantities priced below ``max_price``, before and after dropping zero prices."""
    cols = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]
    order = [F.desc("quantity")] + [F.asc_nulls_first(c) for c in cols if c != "quantity"]
    cheap = lines.filter(F.col("unit_price") < max_price)
    before = top_by(cheap, n, order).select(F.lit("before").alias("stage"), "rank", *cols)
    after = top_by(cheap.filter(F.col("unit_price") > 0), n, order).select(F.lit("after").alias("stage"), "rank", *cols)
    return before.unionByName(after)


def sample_rows(df: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """A seeded sample of ``min(n, rows)`` rows without replacement.

    Rows are ordered by a seeded hash of their values (and then by the values
    themselves), which does not depend on how the input is partitioned; a
    distributed top-k keeps n rows per task.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.orderBy(key, *[F.asc_nulls_first(c) for c in df.columns]).limit(n)


def approx_distinct_per_customer(purchases: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Distinct products and invoices per customer from theta sketches.

    A theta sketch is exact until it holds 2^lg entries and then estimates with a
    relative standard error of about 1/sqrt(2^lg) (0.8% at the default); unlike
    an exact distinct count it needs no shuffle of (customer, product) pairs.
    """
    return purchases.groupBy("customer_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("stock_code", lg_nominal_entries)).alias("unique_products"),
        F.theta_sketch_estimate(F.theta_sketch_agg("invoice_no", lg_nominal_entries)).alias("frequency"),
    )
