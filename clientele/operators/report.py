"""Champion reporting: membership list, programme size, lifts, thresholds,
membership rules, executive summary, hypothesis checks and relative profiles.

Input is the scored customer table with an ``is_champion`` flag. Each report is
one conditional aggregation over customers (champions C against others O),
computed in a single pass; quantiles over champions are exact with linear
interpolation and never gather the champions' values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_quantiles

# Membership list marks: yes / no in the programme's language.
RANKER_YES = "Sim"
RANKER_NO = "Não"

LIFT_METRICS = ["gross_revenue", "frequency", "unique_products", "recency_days"]
RELATIVE_FEATURES = ["gross_revenue", "frequency", "recency_days", "unique_products", "avg_ticket", "return_rate"]

# Quantiles over champions: (output column, feature, probability).
THRESHOLDS = [
    ("entry_revenue", "gross_revenue", 0.25),
    ("entry_recency", "recency_days", 0.75),
    ("entry_frequency", "frequency", 0.50),
    ("removal_return_rate", "return_rate", 0.75),
    ("removal_recency", "recency_days", 0.85),
    ("removal_frequency", "frequency", 0.25),
    ("basket_p50", "basket_size", 0.50),
]

CHAMPION_SHARE_MAX = 0.2
REVENUE_SHARE_MIN = 0.6


def _c(col: str) -> Column:
    return F.when(F.col("is_champion"), F.col(col))


def _o(col: str) -> Column:
    return F.when(~F.col("is_champion"), F.col(col))


def participants(flagged: DataFrame) -> DataFrame:
    return flagged.select(
        "customer_id", F.when(F.col("is_champion"), F.lit(RANKER_YES)).otherwise(F.lit(RANKER_NO)).alias("is_ranker")
    )


def program_size(flagged: DataFrame) -> DataFrame:
    return flagged.agg(
        F.count_if(F.col("is_champion")).alias("champions"), F.count(F.lit(1)).alias("customers")
    ).select("champions", "customers", F.try_divide(100.0 * F.col("champions"), F.col("customers")).alias("perc_customers"))


def champion_lift(flagged: DataFrame) -> DataFrame:
    """Mean per group and their ratio; recency's lift is others / max(1, champions)."""
    means = flagged.agg(*[x for m in LIFT_METRICS for x in (F.avg(_c(m)).alias(f"c_{m}"), F.avg(_o(m)).alias(f"o_{m}"))])
    rows = []
    for m in LIFT_METRICS:
        c, o = F.col(f"c_{m}"), F.col(f"o_{m}")
        lift = F.try_divide(o, F.greatest(F.lit(1.0), c)) if m == "recency_days" else F.try_divide(c, o)
        lift = F.when(c.isNull() | o.isNull(), F.lit(None).cast("double")).otherwise(lift)
        rows.append(F.struct(F.lit(m).alias("metric"), c.cast("double").alias("champion_mean"), o.cast("double").alias("other_mean"), lift.cast("double").alias("lift")))
    return means.select(F.inline(F.array(*rows)))


def membership_thresholds(flagged: DataFrame) -> DataFrame:
    """Entry and removal thresholds as exact linear-interpolation quantiles of champions' behaviour.

    All features go through one quantile job over a long (feature, value) table.
    NULL thresholds when there are no champions.
    """
    features = sorted({f for _, f, _ in THRESHOLDS})
    probs = sorted({p for _, _, p in THRESHOLDS})
    champions = flagged.filter(F.col("is_champion"))
    long = champions.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    )
    q = exact_quantiles(long, ["feature"], "value", probs, [f"p{i}" for i in range(len(probs))])
    return q.agg(
        *[F.max(F.when(F.col("feature") == f, F.col(f"p{probs.index(p)}"))).alias(name) for name, f, p in THRESHOLDS]
    )


def apply_membership_rules(flagged: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Eligible: all entry rules hold; removable: any removal rule holds. Strict; false on NULL thresholds."""
    t = thresholds.select(F.struct(*[F.col(n) for n, _, _ in THRESHOLDS]).alias("t")).scalar()
    eligible = (
        (F.col("gross_revenue") > t["entry_revenue"])
        & (F.col("frequency") > t["entry_frequency"])
        & (F.col("recency_days") < t["entry_recency"])
    )
    removable = (
        (F.col("return_rate") > t["removal_return_rate"])
        | (F.col("recency_days") > t["removal_recency"])
        | (F.col("frequency") < t["removal_frequency"])
    )
    return flagged.select(
        "customer_id",
        "is_champion",
        F.coalesce(eligible, F.lit(False)).alias("eligible"),
        F.coalesce(removable, F.lit(False)).alias("removable"),
    )


def executive_summary(flagged: DataFrame, horizon_days: int = 30, decay_days: float = 30.0) -> DataFrame:
    adj = F.col("revenue_velocity") * horizon_days * F.exp(-F.col("recency_days") / F.lit(decay_days))
    s = flagged.agg(
        F.count_if(F.col("is_champion")).alias("champions"),
        F.count_if(~F.col("is_champion")).alias("others"),
        F.sum(_c("gross_revenue")).alias("c_rev"),
        F.sum("gross_revenue").alias("all_rev"),
        F.avg(_c("return_rate")).alias("mean_return_rate"),
        F.sum(F.when(F.col("is_champion"), adj)).alias("projected_revenue_30d_adj"),
        F.avg(_c("frequency")).alias("c_f"),
        F.avg(_o("frequency")).alias("o_f"),
        F.avg(_c("gross_revenue")).alias("c_g"),
        F.avg(_o("gross_revenue")).alias("o_g"),
    )
    return s.select(
        "champions",
        F.try_divide(F.coalesce(F.col("c_rev"), F.lit(0.0)), F.col("all_rev")).alias("revenue_share"),
        "mean_return_rate",
        F.coalesce(F.col("projected_revenue_30d_adj"), F.lit(0.0)).alias("projected_revenue_30d_adj"),
        F.when(F.col("others") > 0, F.try_divide(F.col("c_f"), F.col("o_f"))).alias("frequency_lift"),
        F.when(F.col("others") > 0, F.try_divide(F.col("c_g"), F.col("o_g"))).alias("revenue_lift"),
    )


def _verdict(holds: Column, otherwise: str = "Not Confirmed") -> Column:
    return F.when(holds.isNull(), F.lit(None).cast("string")).when(holds, F.lit("Confirmed")).otherwise(F.lit(otherwise))


def hypothesis_checks(flagged: DataFrame) -> DataFrame:
    """Seven plain comparisons of champions against everyone else, with verdicts (NULL if a group is empty)."""
    s = flagged.agg(
        F.count_if(F.col("is_champion")).alias("nc"),
        F.count_if(~F.col("is_champion")).alias("no"),
        F.sum(_c("gross_revenue")).alias("c_rev"),
        F.sum("gross_revenue").alias("all_rev"),
        *[x for m in ["frequency", "avg_ticket", "recency_days", "unique_products", "revenue_velocity", "return_rate"] for x in (F.avg(_c(m)).alias(f"c_{m}"), F.avg(_o(m)).alias(f"o_{m}"))],
    )
    both = (F.col("nc") > 0) & (F.col("no") > 0)
    n = F.col("nc") + F.col("no")

    def when_both(x: Column) -> Column:
        return F.when(both, x)

    share_c = F.col("nc") / n
    share_o = F.col("no") / n
    rev_share = F.try_divide(F.col("c_rev"), F.col("all_rev"))
    freq_ratio = F.try_divide(F.col("c_frequency"), F.col("o_frequency"))
    ticket_ratio = F.try_divide(F.col("c_avg_ticket"), F.col("o_avg_ticket"))

    def lower(m: str) -> Column:
        return F.col(f"c_{m}") < F.col(f"o_{m}")

    def higher(m: str) -> Column:
        return F.col(f"c_{m}") > F.col(f"o_{m}")

    rows = [
        ("H1", share_c, share_o, _verdict(when_both((share_c < CHAMPION_SHARE_MAX) & (rev_share > REVENUE_SHARE_MIN)), "Partially Confirmed")),
        ("H2", freq_ratio, ticket_ratio, _verdict(when_both(freq_ratio > ticket_ratio))),
        ("H3", F.col("c_recency_days"), F.col("o_recency_days"), _verdict(when_both(lower("recency_days")))),
        ("H4", F.col("c_unique_products"), F.col("o_unique_products"), _verdict(when_both(higher("unique_products")))),
        (
            "H5",
            F.col("c_frequency"),
            F.col("o_frequency"),
            _verdict(when_both(higher("frequency") & lower("recency_days") & higher("unique_products")), "Partially"),
        ),
        ("H6", F.col("c_revenue_velocity"), F.col("o_revenue_velocity"), _verdict(when_both(higher("revenue_velocity")))),
        ("H7", F.col("c_return_rate"), F.col("o_return_rate"), _verdict(when_both(lower("return_rate")))),
    ]
    return s.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(h).alias("hypothesis"),
                        when_both(cv).cast("double").alias("champion_value"),
                        when_both(ov).cast("double").alias("other_value"),
                        v.alias("verdict"),
                    )
                    for h, cv, ov, v in rows
                ]
            )
        )
    )


def relative_to_others(flagged: DataFrame) -> DataFrame:
    """Each cluster's feature means divided by the non-champions' means, in long form."""
    others = flagged.agg(F.struct(*[F.avg(_o(f)).alias(f) for f in RELATIVE_FEATURES]).alias("o")).scalar()
    per = flagged.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in RELATIVE_FEATURES])
    rows = [
        F.struct(F.lit(f).alias("feature"), F.try_divide(F.col(f).cast("double"), others[f].cast("double")).alias("relative"))
        for f in RELATIVE_FEATURES
    ]
    return per.select("cluster", F.inline(F.array(*rows)))
