"""What to offer whom: bundles, repeat purchases, customers who order less, and goods that come back."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.clean import dated, prod_lines
from ..session import stored
from ..sources.tables import invoice_lines
from .history import latest_purchase
from .segments import CHAMPIONS_CTE, flag_champions
from .sql_common import PROD_LINES_CTE

#: Purchase lines that one task makes distinct.
LINES_PER_TASK = 500_000


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod_lines(invoice_lines(spark, data_dir)).where("not is_return")


def frequent_pairs(items: DataFrame, min_support: float) -> DataFrame:
    """Pairs of products that occur together in at least `min_support` of all baskets.

    `items` has the columns of a basket's key and `stock_code`, each combination once. Products that
    aren't frequent by themselves can't be in a frequent pair and go first; with a share s there are at most 1/s
    times as many others as a basket holds on average. A large basket gives its pairs product by product, never
    all in one row, and they are counted before they are shuffled.
    """
    key = [c for c in items.columns if c != "stock_code"]
    items = stored(items)
    n = items.select(*key).distinct().count()
    least = Decimal(str(min_support)) * n
    single = stored(items.groupBy("stock_code").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    kept = items.join(single.select("stock_code"), "stock_code")
    baskets = kept.groupBy(*key).agg(F.sort_array(F.collect_list("stock_code")).alias("codes"))
    firsts = baskets.select("codes", F.posexplode("codes").alias("at", "product_a"))
    later = F.slice(F.col("codes"), F.col("at") + 2, F.greatest(F.size("codes") - F.col("at") - 1, F.lit(0)))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    a, b = (single.select(F.col("stock_code").alias(f"product_{x}"), F.col("n").alias(x)) for x in "ab")
    return pairs.where(F.col("baskets") >= least).join(a, "product_a").join(b, "product_b").select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets") / n if n else F.lit(None).cast("double")).alias("support"),
        (F.col("baskets") / F.col("a")).alias("confidence_a_to_b"),
        (F.col("baskets") / F.col("b")).alias("confidence_b_to_a"),
        (F.col("baskets").cast("double") * n / (F.col("a").cast("double") * F.col("b"))).alias("lift"),
    )


def basket_items(lines: DataFrame, customers: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """The products in each basket of the given customers, repeated lines once.

    Lines are looked up in a table of the customers, not sorted to meet them, and there are as many tasks
    as the lines that are left need. So a task's memory doesn't grow with the table, nor with a customer's lines.
    """
    bought = lines.select("customer_id", "invoice_no", "stock_code")
    bought = stored(bought.join(customers.select("customer_id").hint("shuffle_hash"), "customer_id", "left_semi"))
    return bought.repartition(bought.count() // lines_per_task + 1, *bought.columns).distinct()


def champion_bundles(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Which products do champions buy together?"""
    champions = flag_champions(spark, data_dir).where("is_champion")
    return frequent_pairs(basket_items(_purchases(spark, data_dir), champions), min_support)


CHAMPION_BUNDLES_SQL = CHAMPIONS_CTE + r""",
items AS (SELECT DISTINCT customer_id, invoice_no, stock_code FROM prod_lines
          WHERE NOT is_return AND customer_id IN (SELECT customer_id FROM flagged WHERE is_champion)),
n AS (SELECT count(DISTINCT (customer_id, invoice_no)) AS n FROM items),
one AS (SELECT stock_code, count(*) AS c FROM items GROUP BY stock_code),
two AS (SELECT x.stock_code AS product_a, y.stock_code AS product_b, count(*) AS baskets
        FROM items x JOIN items y ON x.customer_id = y.customer_id AND x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code
        GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / n AS support, baskets / a.c AS confidence_a_to_b,
       baskets / b.c AS confidence_b_to_a, (baskets / a.c) / (b.c / n) AS lift
FROM two, n, one a, one b WHERE a.stock_code = product_a AND b.stock_code = product_b AND 100 * baskets >= n"""


def frequency_drop_watch(spark: SparkSession, data_dir: str, window_days: int = 90) -> DataFrame:
    """Which customers order less often than in the period before?"""
    lines = invoice_lines(spark, data_dir)
    latest = F.lit(latest_purchase(lines)).cast("date")
    back = F.floor(F.datediff(latest, F.col("day")) / window_days)  # 0 in the current window, 1 in the one before
    orders = lambda w: F.count_distinct(F.when(back == w, F.col("invoice_no")))
    revenue = lambda w: F.coalesce(F.sum(F.when(back == w, F.col("value"))).cast("double"), F.lit(0.0))
    recent = prod_lines(dated(lines, after=F.date_sub(latest, 2 * window_days))).where("not is_return").groupBy("customer_id").agg(
        orders(1).alias("previous_orders"), orders(0).alias("current_orders"), revenue(1).alias("previous_revenue"), revenue(0).alias("current_revenue")
    )
    return flag_champions(spark, data_dir).join(recent.where("current_orders < previous_orders"), "customer_id").select(
        "customer_id", "cluster", "is_champion", "previous_orders", "current_orders", "previous_revenue", "current_revenue"
    )


FREQUENCY_DROP_WATCH_SQL = CHAMPIONS_CTE + r""",
p AS (SELECT *, (SELECT max(day) FROM prod_lines WHERE NOT is_return) - day AS age FROM prod_lines WHERE NOT is_return),
w AS (SELECT customer_id, count(DISTINCT invoice_no) FILTER (WHERE age BETWEEN 90 AND 179) AS previous_orders,
             count(DISTINCT invoice_no) FILTER (WHERE age < 90) AS current_orders,
             CAST(coalesce(sum(value) FILTER (WHERE age BETWEEN 90 AND 179), 0) AS DOUBLE) AS previous_revenue,
             CAST(coalesce(sum(value) FILTER (WHERE age < 90), 0) AS DOUBLE) AS current_revenue
      FROM p GROUP BY customer_id)
SELECT customer_id, cluster, is_champion, previous_orders, current_orders, previous_revenue, current_revenue
FROM flagged JOIN w USING (customer_id) WHERE current_orders < previous_orders"""


def repurchase_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """When is each customer due to buy a product again?

    The typical gap is the median of those between purchase days. A customer and product have one
    row for each day, so no window or list grows beyond the days that the table covers.
    """
    latest = F.lit(latest_purchase(invoice_lines(spark, data_dir))).cast("date")
    days = _purchases(spark, data_dir).select("customer_id", "stock_code", "day").distinct()
    before = Window.partitionBy("customer_id", "stock_code").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(before)))
    typical = gaps.groupBy("customer_id", "stock_code").agg(
        F.count("*").alias("purchase_days"), F.max("day").alias("last_purchase_date"), F.median("gap").alias("typical_gap_days")
    )
    return typical.where("purchase_days > 1").join(flag_champions(spark, data_dir), "customer_id").select(
        "customer_id",
        "stock_code",
        "is_champion",
        "purchase_days",
        "last_purchase_date",
        "typical_gap_days",
        (F.col("typical_gap_days") - F.datediff(latest, "last_purchase_date")).alias("days_until_due"),
    )


REPURCHASE_DUE_SQL = CHAMPIONS_CTE + r""",
bought AS (SELECT DISTINCT customer_id, stock_code, day FROM prod_lines WHERE NOT is_return),
waits AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, stock_code ORDER BY day) AS gap FROM bought)
SELECT customer_id, stock_code, any_value(is_champion) AS is_champion, count(*) AS purchase_days, max(day) AS last_purchase_date,
       median(gap) AS typical_gap_days, max(day) - (SELECT max(day) FROM bought) + median(gap) AS days_until_due
FROM waits JOIN flagged USING (customer_id) GROUP BY customer_id, stock_code HAVING count(*) > 1"""


def trace_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which returned goods have an earlier purchase behind them, and how soon do they come back?

    Each customer has a balance of every product. A day's purchases raise it, then returns lower it, but never
    below 0. It is the running sum of all changes less the lowest point, below 0, that the sum has reached so far,
    and what the returns took from it is covered.
    """
    bought, returned = (~F.col("is_return") & (F.col("quantity") > 0)), F.col("is_return")
    daily = prod_lines(invoice_lines(spark, data_dir)).groupBy("customer_id", "stock_code", "day").agg(
        F.coalesce(F.sum(F.when(bought, F.col("quantity"))), F.lit(0)).alias("added"),
        F.coalesce(F.sum(F.when(returned, F.abs("quantity"))), F.lit(0)).alias("returned_units"),
        F.count_if(returned).alias("return_lines"),
    )
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("day")
    total = daily.withColumn("total", F.sum(F.col("added") - F.col("returned_units")).over(so_far))
    after = F.col("total") - F.least(F.min("total").over(so_far), F.lit(0))
    balance = total.withColumns({"after": after, "last_purchase_date": F.max(F.when(F.col("added") > 0, F.col("day"))).over(so_far)})
    covered = F.coalesce(F.lag("after").over(so_far), F.lit(0)) + F.col("added") - F.col("after")
    return balance.withColumn("covered_units", covered).where("return_lines > 0").select(
        "customer_id",
        "stock_code",
        F.col("day").alias("return_date"),
        "returned_units",
        "covered_units",
        (F.col("returned_units") - F.col("covered_units")).alias("uncovered_units"),
        "last_purchase_date",
        F.datediff("day", "last_purchase_date").alias("days_since_purchase"),
    )
