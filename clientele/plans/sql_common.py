"""Shared fragments of the DuckDB reference SQL used to check the Spark jobs.

Each query's reference SQL states what it returns in plain SQL over the same
Parquet tables (registered as views under their table names), written the long
way so that it checks the shortcuts the Spark jobs take.
"""

# Prod-cleaned lines: a customer, a positive price, an all-digit code (any script).
PROD_LINES_CTE = r"""
prod_lines AS (
    SELECT invoice_no, stock_code, description, quantity, unit_price, customer_id, country,
           CAST(strptime(invoice_date, '%d-%b-%y') AS DATE) AS day,
           starts_with(invoice_no, 'C') AS is_return,
           CAST(quantity AS DECIMAL(38,0)) * CAST(unit_price AS DECIMAL(20,4)) AS value
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND unit_price > 0
      AND regexp_full_match(stock_code, '\p{Nd}+')
)"""

# Per-customer production features before the heavy-returner filter, the long way:
# invoice sums, line gaps by lag, separate return aggregates joined back.
PROD_FEATURES_CTE = PROD_LINES_CTE + r""",
purchases AS (SELECT * FROM prod_lines WHERE NOT is_return),
returns AS (SELECT * FROM prod_lines WHERE is_return),
anchor AS (SELECT max(day) AS d FROM purchases),
invoices AS (
    SELECT customer_id, invoice_no, sum(value) AS inv_value, sum(quantity) AS inv_items
    FROM purchases GROUP BY customer_id, invoice_no
),
gaps AS (
    SELECT customer_id,
           day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM purchases
),
avg_gaps AS (SELECT customer_id, avg(gap) AS avg_gap FROM gaps GROUP BY customer_id),
base AS (
    SELECT customer_id,
           sum(value) AS gross,
           sum(quantity) AS total_items,
           min(day) AS first_day, max(day) AS last_day,
           count(DISTINCT stock_code) AS unique_products
    FROM purchases GROUP BY customer_id
),
inv AS (
    SELECT customer_id, count(*) AS frequency, avg(inv_value) AS avg_ticket,
           avg(inv_items) AS basket_size
    FROM invoices GROUP BY customer_id
),
ret AS (
    SELECT customer_id, abs(sum(value)) AS return_value,
           count(DISTINCT invoice_no) AS return_orders
    FROM returns GROUP BY customer_id
),
all_features AS (
    SELECT b.customer_id,
           CAST(b.gross AS DOUBLE) AS gross_revenue,
           CAST((SELECT d FROM anchor) - b.last_day AS INTEGER) AS recency_days,
           i.frequency,
           CAST(i.avg_ticket AS DOUBLE) AS avg_ticket,
           CAST(b.last_day - b.first_day AS INTEGER) AS customer_lifetime_days,
           CAST(b.gross AS DOUBLE) / greatest(b.last_day - b.first_day, 1) AS revenue_velocity,
           b.total_items,
           b.total_items / (b.last_day - b.first_day + 30.0) AS items_velocity,
           CAST(i.basket_size AS DOUBLE) AS basket_size,
           b.unique_products,
           coalesce(b.total_items / nullif(b.unique_products, 0), 0.0) AS product_loyalty,
           coalesce(g.avg_gap, CAST(b.last_day - b.first_day AS DOUBLE)) AS avg_recency_days,
           coalesce(CAST(r.return_value AS DOUBLE), 0.0) AS return_value,
           coalesce(r.return_orders, 0) AS return_orders,
           coalesce(r.return_orders, 0) / (coalesce(r.return_orders, 0) + i.frequency) AS return_rate,
           CASE WHEN b.gross > 0
                THEN least(greatest(coalesce(CAST(r.return_value AS DOUBLE), 0.0) / CAST(b.gross AS DOUBLE), 0.0), 1.0)
                ELSE 0.0 END AS return_value_ratio,
           CAST(b.gross - coalesce(r.return_value, 0) AS DOUBLE) AS net_revenue,
           b.gross - coalesce(r.return_value, 0) <= 0 AS low_net,
           b.gross > 0 AND coalesce(r.return_value, 0) >= 0.95 * b.gross AS high_ratio
    FROM base b JOIN inv i USING (customer_id)
    LEFT JOIN avg_gaps g USING (customer_id)
    LEFT JOIN ret r USING (customer_id)
),
features AS (
    SELECT * EXCLUDE (low_net, high_ratio) FROM all_features WHERE NOT (low_net OR high_ratio)
)"""
