"""Numeric helpers: exact money, rounding and distribution shape corrections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed exactly as a decimal; prices carry at most this many decimals.
MONEY_TYPE = "decimal(20,4)"
QUANTITY_TYPE = "decimal(20,0)"


def line_value(quantity: Column, unit_price: Column) -> Column:
    """quantity × unit_price as an exact decimal, so sums do not depend on row order."""
    return quantity.cast(QUANTITY_TYPE) * unit_price.cast(MONEY_TYPE)


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round half to even at the given decimal places (0.125 → 0.12, 1.015 → 1.01).

    Matches rounding the binary double, as NumPy does: rint(x × 10^p) / 10^p.
    """
    scale = 10.0 ** places
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def corrected_skew(g1: Column, n: Column, constant: Column) -> Column:
    """Bias-corrected sample skewness from the population moment ratio g1.

    g1·√(n(n−1))/(n−2); 0 for a constant column; NULL when n < 3.
    """
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def corrected_kurtosis(g2: Column, n: Column, constant: Column) -> Column:
    """Bias-corrected excess kurtosis from the population excess g2.

    ((n+1)·g2 + 6)·(n−1)/((n−2)(n−3)); 0 for a constant column; NULL when n < 4.
    """
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )
