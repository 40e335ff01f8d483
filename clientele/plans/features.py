"""Feature jobs: each function reads the shop's tables under ``data_dir`` and
returns a DataFrame; the ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features as feat
from ..sources.tables import invoice_lines
from .sql_common import PROD_FEATURES_CTE, PROD_LINES_CTE


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is each customer worth? The seventeen production features per customer."""
    return feat.customer_features(invoice_lines(spark, data_dir))


CUSTOMER_FEATURES_SQL = "WITH " + PROD_FEATURES_CTE + "\nSELECT * FROM features"


def embedding_preset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production features over purchase lines with a positive quantity only."""
    return feat.embedding_preset_features(invoice_lines(spark, data_dir))


EMBEDDING_PRESET_FEATURES_SQL = "WITH " + PROD_FEATURES_CTE.replace(
    "purchases AS (SELECT * FROM prod_lines WHERE NOT is_return)",
    "purchases AS (SELECT * FROM prod_lines WHERE NOT is_return AND quantity > 0)",
) + "\nSELECT * FROM features"


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline revenue (returns netted in), recency and frequency per customer."""
    return feat.rfm_features(invoice_lines(spark, data_dir))


_DESCRIBED_LINES = r"""
described AS (
    SELECT *, CAST(strptime(invoice_date, '%d-%b-%y') AS DATE) AS day,
           CAST(quantity AS DECIMAL(38,0)) * CAST(unit_price AS DECIMAL(20,4)) AS value,
           starts_with(invoice_no, 'C') AS is_return
    FROM invoice_lines WHERE customer_id IS NOT NULL AND description IS NOT NULL
)"""

RFM_FEATURES_SQL = "WITH " + _DESCRIBED_LINES + r"""
SELECT customer_id, CAST(sum(value) AS DOUBLE) AS gross_revenue,
       CAST((SELECT max(day) FROM described) - max(day) AS INTEGER) AS recency_days,
       count(DISTINCT invoice_no) AS frequency
FROM described GROUP BY customer_id"""


def rfm_ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline features plus the mean value of a customer's lines."""
    return feat.rfm_features(invoice_lines(spark, data_dir), with_ticket=True)


RFM_TICKET_FEATURES_SQL = "WITH " + _DESCRIBED_LINES + r"""
SELECT customer_id, CAST(sum(value) AS DOUBLE) AS gross_revenue,
       CAST((SELECT max(day) FROM described) - max(day) AS INTEGER) AS recency_days,
       count(DISTINCT invoice_no) AS frequency,
       avg(CAST(value AS DOUBLE)) AS avg_ticket
FROM described GROUP BY customer_id"""


def returns_preset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue, recency, frequency and ticket with separate return measures."""
    return feat.returns_preset_features(invoice_lines(spark, data_dir))


RETURNS_PRESET_FEATURES_SQL = "WITH " + _DESCRIBED_LINES + r""",
p AS (
    SELECT customer_id, sum(value) AS gross, max(day) AS last_day,
           count(DISTINCT invoice_no) AS frequency
    FROM described WHERE NOT is_return GROUP BY customer_id
),
r AS (
    SELECT customer_id, abs(sum(value)) AS rv, count(DISTINCT invoice_no) AS ro
    FROM described WHERE is_return GROUP BY customer_id
)
SELECT p.customer_id, CAST(p.gross AS DOUBLE) AS gross_revenue,
       CAST((SELECT max(last_day) FROM p) - p.last_day AS INTEGER) AS recency_days,
       p.frequency,
       CAST(p.gross AS DOUBLE) / p.frequency AS avg_ticket,
       coalesce(CAST(r.rv AS DOUBLE), 0.0) AS return_value,
       coalesce(r.ro, 0) AS return_orders,
       coalesce(r.ro, 0) / p.frequency AS return_rate,
       CASE WHEN p.gross = 0 AND coalesce(r.rv, 0) = 0 THEN 0.0
            WHEN p.gross = 0 THEN CAST('Infinity' AS DOUBLE)
            ELSE coalesce(CAST(r.rv AS DOUBLE), 0.0) / CAST(p.gross AS DOUBLE) END AS return_value_ratio
FROM p LEFT JOIN r USING (customer_id)"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, items, lines and dates of every purchase invoice per customer."""
    return feat.invoice_totals(invoice_lines(spark, data_dir))


INVOICE_TOTALS_SQL = "WITH " + PROD_LINES_CTE + r"""
SELECT customer_id, invoice_no, CAST(sum(value) AS DOUBLE) AS invoice_value,
       sum(quantity) AS item_count, count(*) AS line_count,
       min(day) AS first_date, max(day) AS last_date
FROM prod_lines WHERE NOT is_return GROUP BY customer_id, invoice_no"""


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a customer's successive purchase dates, with lines per date."""
    return feat.purchase_gaps(invoice_lines(spark, data_dir))


PURCHASE_GAPS_SQL = "WITH " + PROD_LINES_CTE + r""",
d AS (SELECT customer_id, day AS invoice_date, count(*) AS line_count
      FROM prod_lines WHERE NOT is_return GROUP BY customer_id, day)
SELECT customer_id, invoice_date, line_count,
       CAST(invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS INTEGER) AS gap_days
FROM d"""


def return_only_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of customers who returned goods but never bought in the cleaned data."""
    return feat.return_only_customers(invoice_lines(spark, data_dir))


RETURN_ONLY_CUSTOMERS_SQL = "WITH " + PROD_LINES_CTE + r"""
SELECT customer_id, invoice_no, stock_code, quantity, day AS invoice_date, unit_price
FROM prod_lines
WHERE customer_id IN (SELECT customer_id FROM prod_lines GROUP BY customer_id
                      HAVING count(*) FILTER (WHERE NOT is_return) = 0)"""


def expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue projected over the next 30 days and discounted by recency."""
    return feat.expected_revenue(customer_features(spark, data_dir))


EXPECTED_REVENUE_SQL = "WITH " + PROD_FEATURES_CTE + r"""
SELECT customer_id, revenue_velocity * 30 AS expected_revenue_30d,
       exp(-recency_days / 30.0) AS recency_weight,
       revenue_velocity * 30 * exp(-recency_days / 30.0) AS expected_revenue_30d_adj
FROM features"""
