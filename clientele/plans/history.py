"""How segments and projections held up over time: every past day is judged by the lines up to it alone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import segments
from ..operators.clean import dated, prod_lines
from ..operators.ranks import superiority
from ..session import stored
from ..sources.tables import invoice_lines
from .model import SCORED_CTE, segment_scorer
from .segments import CHAMPIONS_CTE
from .sql_common import PROD_LINES_CTE

#: Days that revenue is projected over, and that are held back to judge a projection.
HORIZON_DAYS = 30


def latest_purchase(lines: DataFrame) -> date | None:
    """The latest purchase date of all customers, or None without purchases."""
    return prod_lines(lines).where("not is_return").agg(F.max("day")).first()[0]


def _before_horizon(lines: DataFrame, days: int) -> Column:
    latest = latest_purchase(lines)
    return F.lit(latest and latest - timedelta(days)).cast("date")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers move between segments from one monthly scoring run to the next?

    Each month's run sees the lines up to that month's end and uses the saved model. A customer
    whom a run lacks, as not yet known or dropped for heavy returns, has no cluster in it.
    """
    monthly = feat.monthly_features(prod_lines(invoice_lines(spark, data_dir)))
    scored = stored(segment_scorer(spark, data_dir)(monthly))
    last = scored.agg(F.max("run")).scalar()
    ranked = segments.rank_clusters(segments.cluster_profile(scored.where(F.col("run") == last).drop("run", "run_month")))
    champions = ranked.where("position = 0").select("cluster").scalar()

    # a run's cluster is where customers arrive in it, and where they come from in the next
    none = F.lit(None).cast("int")
    both = scored.select(
        "customer_id",
        F.inline(
            F.array(
                F.struct("run", none.alias("from_cluster"), F.col("cluster").alias("to_cluster")),
                F.struct((F.col("run") + 1).alias("run"), F.col("cluster").alias("from_cluster"), none.alias("to_cluster")),
            )
        ),
    )
    moves = both.groupBy("customer_id", "run").agg(F.max("from_cluster").alias("from_cluster"), F.max("to_cluster").alias("to_cluster"))
    counted = moves.where("run > 0").groupBy("run", "from_cluster", "to_cluster").agg(F.count("*").alias("customers"))
    months = scored.select("run", "run_month").distinct()
    was, is_now = (F.coalesce(F.col(c) == champions, F.lit(False)) for c in ("from_cluster", "to_cluster"))
    programme = F.when(was & is_now, "stayed").when(is_now, "joined").when(was, "left").otherwise("outside")
    return counted.join(months, "run").select("run_month", "from_cluster", "to_cluster", "customers", programme.alias("programme"))


def projection_backtest(spark: SparkSession, data_dir: str, days: int = HORIZON_DAYS) -> DataFrame:
    """How well did the revenue projection of an earlier day foretell what each segment then bought?"""
    lines = invoice_lines(spark, data_dir)
    cutoff = _before_horizon(lines, days)
    scored = stored(segment_scorer(spark, data_dir)(feat.customer_features(dated(lines, until=cutoff))))
    later = prod_lines(dated(lines, after=cutoff)).where("not is_return").groupBy("customer_id").agg(F.sum("value").cast("double").alias("bought"))
    judged = scored.select("customer_id", "cluster").join(feat.expected_revenue(scored, days), "customer_id").join(later, "customer_id", "left")
    actual, adjusted = F.coalesce("bought", F.lit(0.0)), F.col("expected_revenue_30d_adj")
    return judged.groupBy("cluster").agg(
        F.count("*").alias("customers"),
        F.sum("expected_revenue_30d").alias("expected_30d"),
        F.sum(adjusted).alias("expected_30d_adj"),
        F.sum(actual).alias("actual_30d"),
        F.avg(F.abs(adjusted - actual)).alias("mean_abs_error_adj"),
        F.avg(F.col("bought").isNotNull().cast("int")).alias("active_share"),
    )


def _at_cutoff(cte: str) -> str:
    """The same reference SQL over the lines up to 30 days before the latest purchase; `all_lines` has the later ones too."""
    all_lines = PROD_LINES_CTE.replace("prod_lines AS", "all_lines AS", 1)
    return cte.replace(PROD_LINES_CTE, all_lines + r""",
cutoff AS (SELECT max(day) - 30 AS cut FROM all_lines WHERE NOT is_return),
prod_lines AS (SELECT a.* FROM all_lines a, cutoff WHERE day <= cut)""")


PROJECTION_BACKTEST_SQL = _at_cutoff(SCORED_CTE) + r""",
later AS (SELECT customer_id, sum(value) AS bought FROM all_lines, cutoff
          WHERE NOT is_return AND day > cut GROUP BY customer_id),
judged AS (
    SELECT s.cluster, s.revenue_velocity * 30 AS e, s.revenue_velocity * 30 * exp(-s.recency_days / 30.0) AS adj,
           coalesce(CAST(l.bought AS DOUBLE), 0.0) AS a, l.customer_id IS NOT NULL AS active
    FROM scored s LEFT JOIN later l USING (customer_id)
)
SELECT cluster, count(*) AS customers, sum(e) AS expected_30d, sum(adj) AS expected_30d_adj, sum(a) AS actual_30d,
       avg(abs(adj - a)) AS mean_abs_error_adj, avg(CAST(active AS INTEGER)) AS active_share
FROM judged GROUP BY cluster"""


def champion_outcome_test(spark: SparkSession, data_dir: str, days: int = HORIZON_DAYS) -> DataFrame:
    """Did the champions of an earlier day really buy more afterwards than everyone else?

    A one-sided Mann-Whitney test for each of revenue, orders and products, at 5 %.
    """
    lines = invoice_lines(spark, data_dir)
    cutoff = _before_horizon(lines, days)
    scored = stored(segment_scorer(spark, data_dir)(feat.customer_features(dated(lines, until=cutoff))))
    flagged = segments.flag_champions(scored, segments.rank_clusters(segments.cluster_profile(scored)))
    later = prod_lines(dated(lines, after=cutoff)).where("not is_return").groupBy("customer_id").agg(
        F.sum("value").alias("revenue"), F.count_distinct("invoice_no").alias("orders"), F.count_distinct("stock_code").alias("products")
    )
    return superiority(flagged.join(later, "customer_id", "left"), "is_champion", ["revenue", "orders", "products"]).select(
        "metric",
        F.col("members").alias("champions"),
        "others",
        F.col("member_mean").alias("champion_mean"),
        "other_mean",
        "superiority",
        "z",
        (F.col("z") > 1.645).alias("significant"),
    )


CHAMPION_OUTCOME_TEST_SQL = _at_cutoff(CHAMPIONS_CTE) + r""",
later AS (SELECT customer_id, sum(value) AS revenue, count(DISTINCT invoice_no) AS orders, count(DISTINCT stock_code) AS products
          FROM all_lines, cutoff WHERE NOT is_return AND day > cut GROUP BY customer_id),
v AS (SELECT f.is_champion, unnest(['revenue', 'orders', 'products']) AS metric,
             unnest([coalesce(CAST(revenue AS DOUBLE), 0), coalesce(orders, 0), coalesce(products, 0)]) AS x
      FROM flagged f LEFT JOIN later USING (customer_id)),
t AS (SELECT *, rank() OVER (PARTITION BY metric ORDER BY x) + (count(*) OVER (PARTITION BY metric, x) - 1) / 2.0 AS r,
             count(*) OVER (PARTITION BY metric, x) AS same FROM v),
s AS (SELECT metric, count(*) FILTER (WHERE is_champion) AS c, count(*) FILTER (WHERE NOT is_champion) AS o,
             avg(x) FILTER (WHERE is_champion) AS cm, avg(x) FILTER (WHERE NOT is_champion) AS om,
             sum(r) FILTER (WHERE is_champion) AS ranks, sum(CAST(same AS DOUBLE) * same - 1) AS ties FROM t GROUP BY metric),
u AS (SELECT *, CAST(c AS DOUBLE) * o AS pairs, ranks - c * (c + 1) / 2.0 AS u, CAST(c + o AS DOUBLE) AS n FROM s),
tested AS (SELECT *, (u - pairs / 2) / sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1)))) AS z FROM u)
SELECT metric, c AS champions, o AS others, cm AS champion_mean, om AS other_mean, u / pairs AS superiority, z, z > 1.645 AS significant
FROM tested"""
