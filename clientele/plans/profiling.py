"""Profiling and data-quality jobs over the raw invoice lines and the customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import is_return
from ..operators import features as feat
from ..operators import profile
from ..operators.clean import prod_kept, with_customer
from ..sources.tables import INVOICE_COLUMNS, invoice_lines
from .sql_common import PROD_FEATURES_CTE, PROD_LINES_CTE

NUMERIC_LINE_COLUMNS = ["quantity", "unit_price", "customer_id"]
FEATURE_STAT_COLUMNS = feat.FEATURE_COLUMNS[1:]

# Reference SQL: a real d-Mon-yy date text (strict month case, day without or with one zero).
_VALID_DATE = (
    r"(regexp_full_match(invoice_date, '(0?[1-9]|[12][0-9]|3[01])-"
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2}')"
    r" AND try_strptime(invoice_date, '%d-%b-%y') IS NOT NULL)"
)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's type and kind for the raw invoice table."""
    return profile.table_overview(invoice_lines(spark, data_dir))


TABLE_OVERVIEW_SQL = r"""
SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type, kind,
       (SELECT count(*) FROM invoice_lines) AS row_count, 8 AS column_count
FROM (VALUES ('invoice_no', 1, 'string', 'categorical'), ('stock_code', 2, 'string', 'categorical'),
             ('description', 3, 'string', 'categorical'), ('quantity', 4, 'bigint', 'numeric'),
             ('invoice_date', 5, 'string', 'categorical'), ('unit_price', 6, 'double', 'numeric'),
             ('customer_id', 7, 'bigint', 'numeric'), ('country', 8, 'string', 'categorical'))
     AS t(column_name, ordinal, data_type, kind)"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the raw invoice table."""
    return profile.null_counts(invoice_lines(spark, data_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM invoice_lines"
    for c in INVOICE_COLUMNS
)


def removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed because they have no customer."""
    return profile.removal_report(invoice_lines(spark, data_dir))


REMOVAL_REPORT_SQL = r"""
SELECT count(*) AS lines_before, count(*) FILTER (WHERE customer_id IS NULL) AS lines_removed,
       count(*) - count(*) FILTER (WHERE customer_id IS NULL) AS lines_after,
       (count(*) FILTER (WHERE customer_id IS NULL)) / count(*) AS share_removed
FROM invoice_lines"""


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, centre, spread and shape of the numeric columns of lines with a customer."""
    return profile.numeric_profile(with_customer(invoice_lines(spark, data_dir)), NUMERIC_LINE_COLUMNS)


NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS attribute, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
       CAST(max({c}) - min({c}) AS DOUBLE) AS range, avg({c}) AS mean,
       CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median, stddev_pop({c}) AS std,
       CASE WHEN count({c}) < 3 THEN NULL WHEN min({c}) = max({c}) THEN 0.0 ELSE skewness({c}) END AS skew,
       CASE WHEN count({c}) < 4 THEN NULL WHEN min({c}) = max({c}) THEN 0.0 ELSE kurtosis({c}) END AS kurtosis
FROM invoice_lines WHERE customer_id IS NOT NULL"""
    for c in NUMERIC_LINE_COLUMNS
)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, quartiles, extremes and skew of every customer feature."""
    return profile.describe(feat.customer_features(invoice_lines(spark, data_dir)), FEATURE_STAT_COLUMNS)


DESCRIBE_FEATURES_SQL = "WITH " + PROD_FEATURES_CTE + "\n" + " UNION ALL ".join(
    f"""SELECT '{c}' AS attribute, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS p25,
       CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS p75,
       CAST(max({c}) AS DOUBLE) AS max,
       CASE WHEN count({c}) < 3 THEN NULL WHEN min({c}) = max({c}) THEN 0.0 ELSE skewness({c}) END AS skew
FROM features"""
    for c in FEATURE_STAT_COLUMNS
)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every customer feature, for very large customer bases."""
    return profile.approx_quantiles(feat.customer_features(invoice_lines(spark, data_dir)), FEATURE_STAT_COLUMNS)


def multi_date_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose lines carry more than one date text, before cleaning."""
    return profile.multi_date_invoices(invoice_lines(spark, data_dir))


MULTI_DATE_INVOICES_SQL = r"""
SELECT invoice_no, count(DISTINCT invoice_date) AS date_count, count(*) AS line_count
FROM invoice_lines GROUP BY invoice_no HAVING count(DISTINCT invoice_date) > 1"""


def customers_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of distinct customers per invoice."""
    return profile.customers_per_invoice(invoice_lines(spark, data_dir))


CUSTOMERS_PER_INVOICE_SQL = r"""
SELECT customer_count, count(*) AS invoice_count FROM (
    SELECT invoice_no, count(DISTINCT customer_id) AS customer_count FROM invoice_lines GROUP BY invoice_no
) GROUP BY customer_count"""


def invoice_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers with a non-digit: distinct prefixes, invoices and lines."""
    return profile.invoice_prefixes(invoice_lines(spark, data_dir))


INVOICE_PREFIXES_SQL = r"""
SELECT coalesce(list_sort(list(DISTINCT regexp_extract(invoice_no, '^([^0-9]*)', 1))), []) AS prefixes,
       count(DISTINCT invoice_no) AS invoice_count, count(*) AS line_count
FROM invoice_lines WHERE regexp_matches(invoice_no, '[^0-9]')"""


def stock_code_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes with a letter, grouped by their leading letters."""
    return profile.stock_code_prefixes(invoice_lines(spark, data_dir))


STOCK_CODE_PREFIXES_SQL = r"""
SELECT nullif(regexp_extract(stock_code, '^([A-Za-z]+)', 1), '') AS prefix,
       count(DISTINCT stock_code) AS code_count, count(*) AS line_count
FROM invoice_lines WHERE regexp_matches(stock_code, '[A-Za-z]') GROUP BY 1"""


def country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per country among lines with a customer, each country's share and the country count."""
    return profile.value_shares(with_customer(invoice_lines(spark, data_dir)), "country")


COUNTRY_SHARES_SQL = r"""
SELECT country, count(*) AS line_count,
       count(*) / (SELECT count(*) FROM invoice_lines WHERE customer_id IS NOT NULL) AS share,
       (SELECT count(DISTINCT country) FROM invoice_lines WHERE customer_id IS NOT NULL) AS country_count
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY country"""


def zero_price_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-price lines by product code and description, largest first."""
    return profile.zero_price_products(with_customer(invoice_lines(spark, data_dir)))


ZERO_PRICE_PRODUCTS_SQL = r"""
SELECT stock_code, description, count(*) AS line_count FROM invoice_lines
WHERE customer_id IS NOT NULL AND unit_price = 0 AND stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY stock_code, description ORDER BY line_count DESC, stock_code, description"""


def sign_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns with positive quantity and purchases with negative quantity among cleaned lines."""
    return profile.sign_anomalies(prod_kept(invoice_lines(spark, data_dir)))


SIGN_ANOMALIES_SQL = "WITH " + PROD_LINES_CTE + r"""
SELECT CASE WHEN is_return THEN 'positive_return' ELSE 'negative_purchase' END AS anomaly,
       invoice_no, stock_code, quantity, unit_price, customer_id
FROM prod_lines WHERE (is_return AND quantity > 0) OR (NOT is_return AND quantity < 0)"""


def customer_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers each heavy-returner condition removes, and how many remain."""
    flagged = feat.customer_features(invoice_lines(spark, data_dir), drop_heavy_returners=False, keep_flags=True)
    return profile.customer_filter_report(flagged)


CUSTOMER_FILTER_REPORT_SQL = "WITH " + PROD_FEATURES_CTE + r"""
SELECT count(*) AS customers, count(*) FILTER (WHERE low_net) AS low_net,
       count(*) FILTER (WHERE high_ratio) AS high_ratio,
       count(*) FILTER (WHERE low_net OR high_ratio) AS removed,
       (count(*) FILTER (WHERE low_net OR high_ratio)) / count(*) AS share_removed,
       count(*) - count(*) FILTER (WHERE low_net OR high_ratio) AS remaining
FROM all_features"""


def invalid_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts that are not real d-Mon-yy dates, with their line counts."""
    return profile.invalid_date_values(invoice_lines(spark, data_dir))


INVALID_DATE_VALUES_SQL = f"""
SELECT invoice_date, count(*) AS line_count, count(customer_id) AS lines_with_customer
FROM invoice_lines WHERE NOT {_VALID_DATE} GROUP BY invoice_date"""


def low_price_top_quantity(spark: SparkSession, data_dir: str, max_price: float = 1.0) -> DataFrame:
    """The ten largest quantities among cheap lines, before and after dropping zero prices."""
    return profile.low_price_top_quantity(with_customer(invoice_lines(spark, data_dir)), max_price)


_TOP_ORDER = (
    "quantity DESC, invoice_no ASC NULLS FIRST, stock_code ASC NULLS FIRST, description ASC NULLS FIRST, "
    "invoice_date ASC NULLS FIRST, unit_price ASC NULLS FIRST, customer_id ASC NULLS FIRST, country ASC NULLS FIRST"
)
LOW_PRICE_TOP_QUANTITY_SQL = f"""
SELECT * FROM (
  SELECT 'before' AS stage, CAST(row_number() OVER (ORDER BY {_TOP_ORDER}) AS INTEGER) AS rank,
         invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
  FROM invoice_lines WHERE customer_id IS NOT NULL AND unit_price < 1
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'after' AS stage, CAST(row_number() OVER (ORDER BY {_TOP_ORDER}) AS INTEGER) AS rank,
         invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
  FROM invoice_lines WHERE customer_id IS NOT NULL AND unit_price < 1 AND unit_price > 0
) WHERE rank <= 10"""


def top_returners(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The customers with the highest return value ratio, before the heavy-returner filter."""
    f = feat.customer_features(invoice_lines(spark, data_dir), drop_heavy_returners=False)
    top = profile.top_by(f, n, [F.desc("return_value_ratio"), F.asc("customer_id")])
    return top.select("rank", "customer_id", "return_value_ratio", "return_value", "gross_revenue", "net_revenue")


TOP_RETURNERS_SQL = "WITH " + PROD_FEATURES_CTE + r"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY return_value_ratio DESC, customer_id) AS INTEGER) AS rank,
         customer_id, return_value_ratio, return_value, gross_revenue, net_revenue
  FROM all_features) WHERE rank <= 20"""


def sample_lines(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A seeded random sample of invoice lines for inspection."""
    return profile.sample_rows(invoice_lines(spark, data_dir), n, seed)


def approx_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products and purchase invoices per customer."""
    purchases = prod_kept(invoice_lines(spark, data_dir)).filter(~is_return(F.col("invoice_no")))
    return profile.approx_distinct_per_customer(purchases)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long (check, item, value) table stacking the profiling checks on the raw lines."""
    lines = invoice_lines(spark, data_dir)
    parts = [
        profile.null_counts(lines).select(F.lit("nulls").alias("check"), F.col("column_name").alias("item"), F.col("null_count").alias("value")),
        profile.removal_report(lines).select(
            F.lit("removal").alias("check"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in ["lines_before", "lines_removed", "lines_after"]])),
        ),
        profile.customers_per_invoice(lines).select(
            F.lit("customers_per_invoice").alias("check"), F.col("customer_count").cast("string").alias("item"), F.col("invoice_count").alias("value")
        ),
        profile.multi_date_invoices(lines).agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("multi_date").alias("check"), F.lit("invoices").alias("item"), "value"
        ),
        profile.sign_anomalies(prod_kept(lines)).groupBy("anomaly").agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("sign").alias("check"), F.col("anomaly").alias("item"), "value"
        ),
        profile.invalid_date_values(lines).select(
            F.lit("invalid_date").alias("check"), F.col("invoice_date").alias("item"), F.col("line_count").alias("value")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATA_QUALITY_REPORT_SQL = "WITH " + PROD_LINES_CTE + "\n" + " UNION ALL ".join(
    [f"SELECT 'nulls' AS \"check\", '{c}' AS item, count(*) FILTER (WHERE {c} IS NULL) AS value FROM invoice_lines" for c in INVOICE_COLUMNS]
    + [
        "SELECT 'removal', 'lines_before', count(*) FROM invoice_lines",
        "SELECT 'removal', 'lines_removed', count(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines",
        "SELECT 'removal', 'lines_after', count(customer_id) FROM invoice_lines",
        "SELECT 'customers_per_invoice', CAST(c AS VARCHAR), count(*) FROM (SELECT invoice_no, count(DISTINCT customer_id) AS c FROM invoice_lines GROUP BY invoice_no) GROUP BY c",
        "SELECT 'multi_date', 'invoices', count(*) FROM (SELECT invoice_no FROM invoice_lines GROUP BY invoice_no HAVING count(DISTINCT invoice_date) > 1)",
        "SELECT 'sign', CASE WHEN is_return THEN 'positive_return' ELSE 'negative_purchase' END, count(*) FROM prod_lines WHERE (is_return AND quantity > 0) OR (NOT is_return AND quantity < 0) GROUP BY 2",
        f"SELECT 'invalid_date', invoice_date, count(*) FROM invoice_lines WHERE NOT {_VALID_DATE} GROUP BY invoice_date",
    ]
)
