"""Per-customer features, computed in one conditional aggregation per preset.

All features of a preset come from a single ``groupBy(customer_id).agg(...)``:
Spark aggregates partially on the map side, so the wholesale account that holds
a tenth of all lines reaches the shuffle as one partial row per partition, and
the distinct counts shuffle on (customer, invoice) or (customer, product) keys,
which spreads that account over many tasks. Money is summed as an exact decimal;
the heavy-returner filter compares those exact sums. The aggregates, one row per
customer, are written once; the recency anchor (the latest purchase date of all
customers) is their latest day, so that the lines are read only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .clean import described_lines, prod_lines

FEATURE_COLUMNS = [
    "customer_id",
    "gross_revenue",
    "recency_days",
    "frequency",
    "avg_ticket",
    "customer_lifetime_days",
    "revenue_velocity",
    "total_items",
    "items_velocity",
    "basket_size",
    "unique_products",
    "product_loyalty",
    "avg_recency_days",
    "return_value",
    "return_orders",
    "return_rate",
    "return_value_ratio",
    "net_revenue",
]

# Customers whose returns reach this share of their purchases are dropped.
MAX_RETURN_VALUE_RATIO = 0.95

MODEL_FEATURES = ["revenue_velocity", "total_items", "items_velocity", "return_orders", "product_loyalty"]


def _purchase_aggregates(cleaned: DataFrame, purchase_filter: str = "NOT is_return") -> DataFrame:
    """One row per customer with every purchase and return aggregate."""
    p = purchase_filter
    return cleaned.groupBy("customer_id").agg(
        F.expr(f"count(1) FILTER (WHERE {p})").alias("purchase_lines"),
        F.expr(f"sum(value) FILTER (WHERE {p})").alias("gross_dec"),
        F.expr(f"sum(quantity) FILTER (WHERE {p})").alias("total_items"),
        F.expr(f"min(day) FILTER (WHERE {p})").alias("first_day"),
        F.expr(f"max(day) FILTER (WHERE {p})").alias("last_day"),
        F.expr(f"count(DISTINCT invoice_no) FILTER (WHERE {p})").alias("frequency"),
        F.expr(f"count(DISTINCT stock_code) FILTER (WHERE {p})").alias("unique_products"),
        F.expr("sum(value) FILTER (WHERE is_return)").alias("return_dec"),
        F.expr("count(DISTINCT invoice_no) FILTER (WHERE is_return)").alias("return_orders"),
    )


def _latest_day(agg: DataFrame) -> Column:
    """The latest day of all customers, as a scalar subquery over their stored aggregates."""
    return agg.agg(F.max("last_day")).scalar()


def features_from_aggregates(agg: DataFrame, anchor: Column, drop_heavy_returners: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """The seventeen features from per-customer aggregates and a recency anchor (a date column); `keep` names further columns."""
    buyers = agg.filter(F.col("purchase_lines") > 0)
    gross = F.col("gross_dec").cast("double")
    lifetime = F.datediff("last_day", "first_day")
    rv_dec = F.abs(F.coalesce(F.col("return_dec"), F.lit(0).cast("decimal(38,4)")))
    out = buyers.select(
        *keep,
        "customer_id",
        gross.alias("gross_revenue"),
        F.datediff(anchor, F.col("last_day")).alias("recency_days"),
        F.col("frequency"),
        (gross / F.col("frequency")).alias("avg_ticket"),
        lifetime.alias("customer_lifetime_days"),
        (gross / F.greatest(lifetime, F.lit(1))).alias("revenue_velocity"),
        F.col("total_items"),
        (F.col("total_items") / (lifetime + 30)).alias("items_velocity"),
        (F.col("total_items") / F.col("frequency")).alias("basket_size"),
        F.col("unique_products"),
        F.coalesce(F.try_divide(F.col("total_items").cast("double"), F.col("unique_products")), F.lit(0.0)).alias(
            "product_loyalty"
        ),
        F.when(F.col("purchase_lines") > 1, lifetime / (F.col("purchase_lines") - 1))
        .otherwise(F.lit(0.0))
        .alias("avg_recency_days"),
        rv_dec.cast("double").alias("return_value"),
        F.col("return_orders"),
        (F.col("return_orders") / (F.col("return_orders") + F.col("frequency"))).alias("return_rate"),
        F.when(gross > 0, F.least(rv_dec.cast("double") / gross, F.lit(1.0)))
        .otherwise(F.lit(0.0))
        .alias("return_value_ratio"),
        (F.col("gross_dec") - rv_dec).cast("double").alias("net_revenue"),
        # Exact decisions for the heavy-returner filter.
        ((F.col("gross_dec") - rv_dec) <= 0).alias("_low_net"),
        ((F.col("gross_dec") > 0) & (rv_dec >= F.col("gross_dec") * F.lit(MAX_RETURN_VALUE_RATIO).cast("decimal(3,2)"))).alias(
            "_high_ratio"
        ),
    )
    if drop_heavy_returners:
        out = out.filter(~(F.col("_low_net") | F.col("_high_ratio")))
    return out


def customer_features(
    lines: DataFrame, drop_heavy_returners: bool = True, keep_flags: bool = False, anchor: Column | None = None
) -> DataFrame:
    """The seventeen production features per customer with a purchase line.

    Cleaning: a customer, ``unit_price > 0`` and an all-digit stock code; lines
    of invoices starting with ``C`` are returns. Customers with
    ``net_revenue <= 0`` or ``return_value_ratio >= 0.95`` are dropped unless
    ``drop_heavy_returners`` is false. ``anchor`` overrides the recency anchor
    (used when only some customers' lines are given).
    """
    agg = _purchase_aggregates(prod_lines(lines))
    if anchor is None:
        agg = stored(agg)
        anchor = _latest_day(agg)
    out = features_from_aggregates(agg, anchor, drop_heavy_returners)
    cols = FEATURE_COLUMNS + (["_low_net", "_high_ratio"] if keep_flags else [])
    return out.select(*cols)


def monthly_features(cleaned: DataFrame) -> DataFrame:
    """The production features at the end of every month that has a cleaned line, with `run` (from 0) and `run_month`.

    Each month's changes are aggregated once, with every invoice and product counted in the month
    in which a customer's line first names it; running totals of the changes then give the state
    at each month's end, so that no line is read again for a later month.
    """
    lines = cleaned.withColumn("month", F.trunc("day", "month"))
    bought = "FILTER (WHERE NOT is_return)"
    own = lines.groupBy("customer_id", "month").agg(
        F.expr(f"count(1) {bought}").alias("purchase_lines"),
        F.expr(f"sum(value) {bought}").alias("gross_dec"),
        F.expr(f"sum(quantity) {bought}").alias("total_items"),
        F.expr(f"min(day) {bought}").alias("first_day"),
        F.expr(f"max(day) {bought}").alias("last_day"),
        F.expr("sum(value) FILTER (WHERE is_return)").alias("return_dec"),
    )
    invoices = lines.groupBy("customer_id", "invoice_no", "is_return").agg(F.min("month").alias("month"))
    invoices = invoices.groupBy("customer_id", "month").agg(
        F.count_if(~F.col("is_return")).alias("frequency"), F.count_if("is_return").alias("return_orders")
    )
    products = lines.where("not is_return").groupBy("customer_id", "stock_code").agg(F.min("month").alias("month"))
    products = products.groupBy("customer_id", "month").agg(F.count("*").alias("unique_products"))
    sums = ["purchase_lines", "gross_dec", "total_items", "return_dec", "frequency", "return_orders", "unique_products"]
    both = own.unionByName(invoices, allowMissingColumns=True).unionByName(products, allowMissingColumns=True)
    changes = stored(
        both.groupBy("customer_id", "month").agg(
            *[F.sum(c).cast(both.schema[c].dataType).alias(c) for c in sums], F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
        )
    )
    by_month = Window.orderBy("month")  # one row for each month
    runs = changes.groupBy("month").agg(F.max("last_day").alias("last_day")).select(
        F.col("month").alias("run_month"), (F.row_number().over(by_month) - 1).alias("run"), F.max("last_day").over(by_month).alias("anchor")
    )
    months = [F.struct(*[F.lit(r[c]).cast(t).alias(c) for c, t in (("run", "int"), ("run_month", "date"), ("anchor", "date"))]) for r in runs.collect() or [dict.fromkeys(runs.columns)]]
    so_far = Window.partitionBy("customer_id").orderBy("month")
    states = changes.select(
        "customer_id", "month", F.lead("month").over(so_far).alias("until"),
        *[F.coalesce(F.sum(c).over(so_far).cast(both.schema[c].dataType), F.lit(0) if c in sums[4:] else F.lit(None)).alias(c) for c in sums],
        F.min("first_day").over(so_far).alias("first_day"), F.max("last_day").over(so_far).alias("last_day"),
    )
    lasting = F.filter(F.array(*months), lambda r: (r["run_month"] >= F.col("month")) & (F.col("until").isNull() | (r["run_month"] < F.col("until"))))
    states = states.select("*", F.inline(lasting))
    return features_from_aggregates(states, F.col("anchor"), True, keep=("run", "run_month")).select("run", "run_month", *FEATURE_COLUMNS)


def embedding_preset_features(lines: DataFrame) -> DataFrame:
    """Production features where purchase lines count only with a positive quantity."""
    cleaned = prod_lines(lines).filter(F.col("is_return") | (F.col("quantity") > 0))
    agg = stored(_purchase_aggregates(cleaned))
    return features_from_aggregates(agg, _latest_day(agg), True).select(*FEATURE_COLUMNS)


def rfm_features(lines: DataFrame, with_ticket: bool = False) -> DataFrame:
    """Baseline recency, frequency and monetary value with returns netted in.

    Lines need a customer and a description; no price or code filter. Revenue is
    the sum over all lines (returns reduce it), frequency counts every distinct
    invoice and recency is measured from the latest date of all kept lines.
    ``with_ticket`` adds the mean line value.
    """
    cleaned = described_lines(lines)
    agg = stored(
        cleaned.groupBy("customer_id").agg(
            F.sum("value").alias("gross_dec"),
            F.count(F.lit(1)).alias("lines"),
            F.max("day").alias("last_day"),
            F.count_distinct("invoice_no").alias("frequency"),
        )
    )
    anchor = _latest_day(agg)
    cols = [
        "customer_id",
        F.col("gross_dec").cast("double").alias("gross_revenue"),
        F.datediff(anchor, F.col("last_day")).alias("recency_days"),
        "frequency",
    ]
    if with_ticket:
        cols.append((F.col("gross_dec").cast("double") / F.col("lines")).alias("avg_ticket"))
    return agg.select(*cols)


def returns_preset_features(lines: DataFrame) -> DataFrame:
    """Purchase revenue, recency, frequency and ticket with separate return measures.

    Lines need a customer and a description; no price or code filter. The return
    rate is return orders per purchase order (it can exceed 1) and the return
    value ratio is unclipped: 0 when both sides are 0, +Infinity when only the
    revenue is 0.
    """
    cleaned = described_lines(lines)
    agg = stored(_purchase_aggregates(cleaned))
    buyers = agg.filter(F.col("purchase_lines") > 0)
    anchor = _latest_day(agg)
    gross = F.col("gross_dec").cast("double")
    rv = F.abs(F.coalesce(F.col("return_dec"), F.lit(0).cast("decimal(38,4)"))).cast("double")
    return buyers.select(
        "customer_id",
        gross.alias("gross_revenue"),
        F.datediff(anchor, F.col("last_day")).alias("recency_days"),
        "frequency",
        (gross / F.col("frequency")).alias("avg_ticket"),
        rv.alias("return_value"),
        "return_orders",
        (F.col("return_orders") / F.col("frequency")).alias("return_rate"),
        F.when(F.col("gross_dec") == 0, F.when(rv == 0, F.lit(0.0)).otherwise(F.lit(float("inf"))))
        .otherwise(rv / gross)
        .alias("return_value_ratio"),
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Value, items, line count and date range of every purchase invoice per customer."""
    return (
        prod_lines(lines)
        .filter(~F.col("is_return"))
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.sum("value").cast("double").alias("invoice_value"),
            F.sum("quantity").alias("item_count"),
            F.count(F.lit(1)).alias("line_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """Days between a customer's successive purchase dates, with lines per date.

    Lines are first reduced to one row per (customer, date), so the window that
    takes the previous date holds at most one row per calendar day per customer,
    however many lines a large account has.
    """
    per_day = (
        prod_lines(lines)
        .filter(~F.col("is_return"))
        .groupBy("customer_id", F.col("day").alias("invoice_date"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    w = Window.partitionBy("customer_id").orderBy("invoice_date")
    return per_day.withColumn("gap_days", F.datediff("invoice_date", F.lag("invoice_date").over(w)))


def return_only_customers(lines: DataFrame) -> DataFrame:
    """Lines of customers who returned goods but never bought in the cleaned data.

    Only return lines can belong to such customers, so the semi-join reads
    return lines against the (small) set of customers with no purchase line.
    """
    cleaned = prod_lines(lines)
    no_purchase = (
        cleaned.groupBy("customer_id")
        .agg(F.count_if(~F.col("is_return")).alias("purchases"))
        .filter(F.col("purchases") == 0)
        .select("customer_id")
    )
    return (
        cleaned.filter(F.col("is_return"))
        .join(no_purchase, "customer_id", "left_semi")
        .select(
            "customer_id",
            "invoice_no",
            "stock_code",
            "quantity",
            F.col("day").alias("invoice_date"),
            "unit_price",
        )
    )


def expected_revenue(features: DataFrame, horizon_days: int = 30, decay_days: float = 30.0) -> DataFrame:
    """Revenue projected over the horizon and discounted by recency.

    A one-day customer's velocity is its whole revenue, so it projects
    ``horizon_days`` times that before the decay.
    """
    exp30 = F.col("revenue_velocity") * F.lit(float(horizon_days))
    weight = F.exp(-F.col("recency_days") / F.lit(float(decay_days)))
    return features.select(
        "customer_id",
        exp30.alias("expected_revenue_30d"),
        weight.alias("recency_weight"),
        (exp30 * weight).alias("expected_revenue_30d_adj"),
    )
