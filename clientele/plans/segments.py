"""Segment ranking and champion reports over the customers scored with the saved model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import report, segments
from ..operators.features import FEATURE_COLUMNS
from ..sources.publish import publish_typed
from .model import SCORED_CTE, scored_segments
from .workspace import job_dir


def _seg(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_segments(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def _ranked(seg: DataFrame) -> DataFrame:
    return segments.rank_clusters(segments.cluster_profile(seg))


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers with is_champion: members of the cluster ranked first.

    The top cluster is a scalar subquery over the tiny ranked table, so flagging
    is a projection of the customer table, not a join.
    """
    seg = _seg(spark, data_dir)
    top = _ranked(seg).filter(F.col("position") == 0).select("cluster").scalar()
    return seg.withColumn("is_champion", F.coalesce(F.col("cluster") == top, F.lit(False)))


def cluster_profile_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, revenue, recency, frequency and revenue share per cluster, rounded to cents."""
    return segments.cluster_profile_basic(scored_segments(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, revenue, median ticket, mean behaviour and shares per cluster, unrounded."""
    return segments.cluster_profile(scored_segments(spark, data_dir))


def cv_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each ranking metric varies across clusters, as weights summing to one."""
    return segments.cv_weights(segments.cluster_profile(scored_segments(spark, data_dir)))


def rank_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters scored by CV-weighted percentile ranks, best first."""
    return _ranked(scored_segments(spark, data_dir))


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked clusters named Champions, High Value Customers, Potential Loyalists, At Risk, Lost."""
    return segments.name_segments(_ranked(scored_segments(spark, data_dir)))


def minmax_cluster_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters scored by the weighted min-max rule of the rfm_ticket preset."""
    return segments.minmax_cluster_score(segments.cluster_profile_basic(scored_segments(spark, data_dir)))


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best clusters by min-max score with tier labels."""
    basic = segments.cluster_profile_basic(_seg(spark, data_dir))
    return segments.top_segments(segments.minmax_cluster_score(basic), basic)


def segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named segment with base totals, shares and a score tier."""
    prof = segments.cluster_profile(_seg(spark, data_dir))
    return segments.segment_overview(segments.name_segments(segments.rank_clusters(prof)), prof)


def flag_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with its cluster and whether it belongs to the top-ranked cluster."""
    seg = _seg(spark, data_dir)
    return segments.flag_champions(seg, _ranked(seg))


def participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishable membership list: every customer with a yes/no ranker mark."""
    return report.participants(_flagged(spark, data_dir))


def program_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of champions and their share of the customer base."""
    return report.program_size(_flagged(spark, data_dir))


def champion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more champions buy than everyone else."""
    return report.champion_lift(_flagged(spark, data_dir))


def membership_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry and removal thresholds from quantiles of champions' behaviour."""
    return report.membership_thresholds(_flagged(spark, data_dir))


def apply_membership_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers meet every entry rule and which meet any removal rule."""
    flagged = _flagged(spark, data_dir)
    return report.apply_membership_rules(flagged, report.membership_thresholds(flagged))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the champions."""
    return report.executive_summary(_flagged(spark, data_dir))


def hypothesis_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven business hypotheses comparing champions with everyone else."""
    return report.hypothesis_checks(_flagged(spark, data_dir))


def relative_to_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's feature means relative to the non-champions."""
    return report.relative_to_others(_flagged(spark, data_dir))


#: The published segment table's columns; a caller may declare other types.
PUBLISHED_TYPES = {
    c: "bigint" if c in {"customer_id", "recency_days", "frequency", "customer_lifetime_days", "total_items", "unique_products", "return_orders"} else "double"
    for c in FEATURE_COLUMNS
} | {"cluster": "bigint", "is_champion": "bigint"}


def publish_typed_segments(
    spark: SparkSession, data_dir: str, column_types: dict[str, str] | None = None, table: str = "customer_segments", location: str | None = None
) -> DataFrame:
    """Replace the published segment table by one with declared column types, and read it back.

    `column_types` names all or some columns; the others keep their usual type. Champions are 1, others 0.
    """
    location = location or job_dir(spark, "typed_segments", data_dir)
    return publish_typed(_flagged(spark, data_dir), table, PUBLISHED_TYPES | (column_types or {}), location)


# Reference SQL: scored customers, cluster profile, ranking and champion flag.
_PROFILE = SCORED_CTE + r""",
prof AS (
    SELECT cluster, count(DISTINCT customer_id) AS customer_count, sum(gross_revenue) AS total_gross_revenue,
           median(avg_ticket) AS avg_ticket, avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_frequency,
           avg(unique_products) AS avg_unique_products, avg(return_rate) AS return_rate,
           avg(revenue_velocity) AS revenue_velocity
    FROM scored GROUP BY cluster
),
profile AS (
    SELECT *, 100.0 * customer_count / sum(customer_count) OVER () AS perc_customers,
           total_gross_revenue / customer_count AS revenue_per_customer,
           100.0 * total_gross_revenue / sum(total_gross_revenue) OVER () AS perc_revenue
    FROM prof
),
cvs AS (
    SELECT stddev_samp(avg_ticket) / avg(avg_ticket) AS cv_t, stddev_samp(avg_frequency) / avg(avg_frequency) AS cv_f,
           stddev_samp(avg_recency_days) / avg(avg_recency_days) AS cv_r,
           stddev_samp(avg_unique_products) / avg(avg_unique_products) AS cv_p
    FROM profile
),
pct AS (
    SELECT cluster,
           (rank() OVER (ORDER BY avg_ticket) + (count(*) OVER (PARTITION BY avg_ticket) - 1) / 2.0) / count(*) OVER () AS rank_ticket,
           (rank() OVER (ORDER BY avg_frequency) + (count(*) OVER (PARTITION BY avg_frequency) - 1) / 2.0) / count(*) OVER () AS rank_frequency,
           1 - (rank() OVER (ORDER BY avg_recency_days) + (count(*) OVER (PARTITION BY avg_recency_days) - 1) / 2.0) / count(*) OVER () AS rank_recency,
           (rank() OVER (ORDER BY avg_unique_products) + (count(*) OVER (PARTITION BY avg_unique_products) - 1) / 2.0) / count(*) OVER () AS rank_products
    FROM profile
),
scores AS (
    SELECT p.*, (cv_t * rank_ticket + cv_f * rank_frequency + cv_r * rank_recency + cv_p * rank_products)
                / (cv_t + cv_f + cv_r + cv_p) AS score
    FROM pct p, cvs
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, cluster) - 1 AS INTEGER) AS position FROM scores
),
flagged AS (
    SELECT s.*, s.cluster = (SELECT cluster FROM ranked WHERE position = 0) AS is_champion FROM scored s
)"""

CHAMPIONS_CTE = _PROFILE

CLUSTER_PROFILE_SQL = _PROFILE + "\nSELECT * FROM profile"

RANK_CLUSTERS_SQL = _PROFILE + "\nSELECT * FROM ranked"

NAME_SEGMENTS_SQL = _PROFILE + r"""
SELECT cluster, position, score,
       CASE position WHEN 0 THEN 'Champions' WHEN 1 THEN 'High Value Customers' WHEN 2 THEN 'Potential Loyalists'
                     WHEN 3 THEN 'At Risk' ELSE 'Lost' END AS segment
FROM ranked"""

CV_WEIGHTS_SQL = _PROFILE + r"""
SELECT * FROM (
  SELECT 'avg_ticket' AS metric, cv_t AS cv, cv_t / (cv_t + cv_f + cv_r + cv_p) AS weight FROM cvs UNION ALL
  SELECT 'avg_frequency', cv_f, cv_f / (cv_t + cv_f + cv_r + cv_p) FROM cvs UNION ALL
  SELECT 'avg_recency_days', cv_r, cv_r / (cv_t + cv_f + cv_r + cv_p) FROM cvs UNION ALL
  SELECT 'avg_unique_products', cv_p, cv_p / (cv_t + cv_f + cv_r + cv_p) FROM cvs)"""

FLAG_CHAMPIONS_SQL = _PROFILE + "\nSELECT customer_id, cluster, is_champion FROM flagged"

PUBLISH_TYPED_SEGMENTS_SQL = _PROFILE + "\nSELECT " + ", ".join(f"CAST({c} AS {t}) AS {c}" for c, t in PUBLISHED_TYPES.items()) + " FROM flagged"

PARTICIPANTS_SQL = _PROFILE + "\nSELECT customer_id, CASE WHEN is_champion THEN 'Sim' ELSE 'Não' END AS is_ranker FROM flagged"

PROGRAM_SIZE_SQL = _PROFILE + r"""
SELECT count(*) FILTER (WHERE is_champion) AS champions, count(*) AS customers,
       100.0 * count(*) FILTER (WHERE is_champion) / count(*) AS perc_customers
FROM flagged"""

_BASIC = SCORED_CTE + r""",
basic AS (
    SELECT cluster, count(DISTINCT customer_id) AS customer_count,
           round_even(sum(gross_revenue), 2) AS total_gross_revenue,
           round_even(avg(gross_revenue), 2) AS avg_gross_revenue,
           round_even(avg(recency_days), 2) AS avg_recency_days,
           round_even(avg(frequency), 2) AS avg_frequency,
           round_even(100.0 * sum(gross_revenue) / sum(sum(gross_revenue)) OVER (), 2) AS perc_revenue
    FROM scored GROUP BY cluster
),
mm AS (
    SELECT cluster,
        0.5 * (avg_gross_revenue - min(avg_gross_revenue) OVER ()) / nullif(max(avg_gross_revenue) OVER () - min(avg_gross_revenue) OVER (), 0)
      + 0.25 * (avg_frequency - min(avg_frequency) OVER ()) / nullif(max(avg_frequency) OVER () - min(avg_frequency) OVER (), 0)
      + 0.25 * (1 - (avg_recency_days - min(avg_recency_days) OVER ()) / nullif(max(avg_recency_days) OVER () - min(avg_recency_days) OVER (), 0))
      - 0.2 * (customer_count - min(customer_count) OVER ()) / nullif(max(customer_count) OVER () - min(customer_count) OVER (), 0) AS score
    FROM basic
),
mm_ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, cluster) - 1 AS INTEGER) AS position FROM mm
)"""

CLUSTER_PROFILE_BASIC_SQL = _BASIC + "\nSELECT * FROM basic"

MINMAX_CLUSTER_SCORE_SQL = _BASIC + "\nSELECT * FROM mm_ranked"

TOP_SEGMENTS_SQL = _BASIC + r"""
SELECT m.position, ['Rankers', 'Fortes Candidatos', 'Consideráveis'][m.position + 1] AS tier, m.cluster,
       b.avg_recency_days, b.avg_frequency, b.avg_gross_revenue, b.customer_count, m.score
FROM mm_ranked m JOIN basic b USING (cluster) WHERE m.position < 3"""

SEGMENT_OVERVIEW_SQL = _PROFILE + r"""
SELECT CASE WHEN p.cluster = -1 THEN 'Outliers' ELSE CAST(p.cluster AS VARCHAR) END AS cluster_label,
       CASE r.position WHEN 0 THEN 'Champions' WHEN 1 THEN 'High Value Customers' WHEN 2 THEN 'Potential Loyalists'
                       WHEN 3 THEN 'At Risk' ELSE 'Lost' END AS segment,
       r.score, CASE WHEN r.score >= 0.8 THEN 'top' WHEN r.score >= 0.5 THEN 'strong' ELSE 'weak' END AS tier,
       p.customer_count, p.perc_customers, p.total_gross_revenue, p.perc_revenue, p.avg_ticket, p.avg_recency_days,
       p.avg_frequency, p.avg_unique_products,
       sum(p.customer_count) OVER () AS base_customers, sum(p.total_gross_revenue) OVER () AS base_revenue
FROM profile p JOIN ranked r USING (cluster)"""

CHAMPION_LIFT_SQL = _PROFILE + "\n" + " UNION ALL ".join(
    f"""SELECT '{m}' AS metric, CAST(avg({m}) FILTER (WHERE is_champion) AS DOUBLE) AS champion_mean,
       CAST(avg({m}) FILTER (WHERE NOT is_champion) AS DOUBLE) AS other_mean,
       {lift} AS lift FROM flagged"""
    for m, lift in [
        ("gross_revenue", "avg(gross_revenue) FILTER (WHERE is_champion) / nullif(avg(gross_revenue) FILTER (WHERE NOT is_champion), 0)"),
        ("frequency", "avg(frequency) FILTER (WHERE is_champion) / nullif(avg(frequency) FILTER (WHERE NOT is_champion), 0)"),
        ("unique_products", "avg(unique_products) FILTER (WHERE is_champion) / nullif(avg(unique_products) FILTER (WHERE NOT is_champion), 0)"),
        ("recency_days", "CASE WHEN count(*) FILTER (WHERE is_champion) = 0 THEN NULL ELSE avg(recency_days) FILTER (WHERE NOT is_champion) / greatest(1, avg(recency_days) FILTER (WHERE is_champion)) END"),
    ]
)

MEMBERSHIP_THRESHOLDS_SQL = _PROFILE + r"""
SELECT quantile_cont(gross_revenue, 0.25) FILTER (WHERE is_champion) AS entry_revenue,
       quantile_cont(recency_days, 0.75) FILTER (WHERE is_champion) AS entry_recency,
       quantile_cont(frequency, 0.5) FILTER (WHERE is_champion) AS entry_frequency,
       quantile_cont(return_rate, 0.75) FILTER (WHERE is_champion) AS removal_return_rate,
       quantile_cont(recency_days, 0.85) FILTER (WHERE is_champion) AS removal_recency,
       quantile_cont(frequency, 0.25) FILTER (WHERE is_champion) AS removal_frequency,
       quantile_cont(basket_size, 0.5) FILTER (WHERE is_champion) AS basket_p50
FROM flagged"""

APPLY_MEMBERSHIP_RULES_SQL = MEMBERSHIP_THRESHOLDS_SQL.replace(
    "\nSELECT quantile_cont(gross_revenue, 0.25)", ",\nt AS (SELECT quantile_cont(gross_revenue, 0.25)"
) + r""")
SELECT customer_id, is_champion,
       coalesce(gross_revenue > entry_revenue AND frequency > entry_frequency AND recency_days < entry_recency, false) AS eligible,
       coalesce(return_rate > removal_return_rate OR recency_days > removal_recency OR frequency < removal_frequency, false) AS removable
FROM flagged, t"""

EXECUTIVE_SUMMARY_SQL = _PROFILE + r"""
SELECT count(*) FILTER (WHERE is_champion) AS champions,
       coalesce(sum(gross_revenue) FILTER (WHERE is_champion), 0) / sum(gross_revenue) AS revenue_share,
       avg(return_rate) FILTER (WHERE is_champion) AS mean_return_rate,
       coalesce(sum(revenue_velocity * 30 * exp(-recency_days / 30.0)) FILTER (WHERE is_champion), 0) AS projected_revenue_30d_adj,
       avg(frequency) FILTER (WHERE is_champion) / nullif(avg(frequency) FILTER (WHERE NOT is_champion), 0) AS frequency_lift,
       avg(gross_revenue) FILTER (WHERE is_champion) / nullif(avg(gross_revenue) FILTER (WHERE NOT is_champion), 0) AS revenue_lift
FROM flagged"""

HYPOTHESIS_CHECKS_SQL = _PROFILE + r""",
g AS (
    SELECT count(*) FILTER (WHERE is_champion) AS nc, count(*) FILTER (WHERE NOT is_champion) AS no,
           sum(gross_revenue) FILTER (WHERE is_champion) / sum(gross_revenue) AS rev_share,
           avg(frequency) FILTER (WHERE is_champion) AS cf, avg(frequency) FILTER (WHERE NOT is_champion) AS of,
           avg(avg_ticket) FILTER (WHERE is_champion) AS ct, avg(avg_ticket) FILTER (WHERE NOT is_champion) AS ot,
           avg(recency_days) FILTER (WHERE is_champion) AS cr, avg(recency_days) FILTER (WHERE NOT is_champion) AS orr,
           avg(unique_products) FILTER (WHERE is_champion) AS cp, avg(unique_products) FILTER (WHERE NOT is_champion) AS op,
           avg(revenue_velocity) FILTER (WHERE is_champion) AS cv, avg(revenue_velocity) FILTER (WHERE NOT is_champion) AS ov,
           avg(return_rate) FILTER (WHERE is_champion) AS crr, avg(return_rate) FILTER (WHERE NOT is_champion) AS orate
    FROM flagged
)
SELECT 'H1' AS hypothesis, nc / (nc + no) AS champion_value, no / (nc + no) AS other_value,
       CASE WHEN nc / (nc + no) < 0.2 AND rev_share > 0.6 THEN 'Confirmed' ELSE 'Partially Confirmed' END AS verdict FROM g
UNION ALL SELECT 'H2', cf / of, ct / ot, CASE WHEN cf / of > ct / ot THEN 'Confirmed' ELSE 'Not Confirmed' END FROM g
UNION ALL SELECT 'H3', cr, orr, CASE WHEN cr < orr THEN 'Confirmed' ELSE 'Not Confirmed' END FROM g
UNION ALL SELECT 'H4', cp, op, CASE WHEN cp > op THEN 'Confirmed' ELSE 'Not Confirmed' END FROM g
UNION ALL SELECT 'H5', cf, of, CASE WHEN cf > of AND cr < orr AND cp > op THEN 'Confirmed' ELSE 'Partially' END FROM g
UNION ALL SELECT 'H6', cv, ov, CASE WHEN cv > ov THEN 'Confirmed' ELSE 'Not Confirmed' END FROM g
UNION ALL SELECT 'H7', crr, orate, CASE WHEN crr < orate THEN 'Confirmed' ELSE 'Not Confirmed' END FROM g"""

RELATIVE_TO_OTHERS_SQL = _PROFILE + r""",
o AS (SELECT """ + ", ".join(
    f"avg({f}) FILTER (WHERE NOT is_champion) AS o_{f}" for f in report.RELATIVE_FEATURES
) + r""" FROM flagged),
c AS (SELECT cluster, """ + ", ".join(f"avg({f}) AS {f}" for f in report.RELATIVE_FEATURES) + r""" FROM flagged GROUP BY cluster)
""" + " UNION ALL ".join(
    f"SELECT cluster, '{f}' AS feature, CAST({f} AS DOUBLE) / nullif(o_{f}, 0) AS relative FROM c, o"
    for f in report.RELATIVE_FEATURES
)
