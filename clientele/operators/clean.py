"""Cleaning rules that turn raw invoice lines into the lines a preset aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ..functions.codes import is_digit_code, is_return
from ..functions.dates import parse_day_text, require_day_text
from ..functions.numeric import line_value


def with_customer(lines: DataFrame) -> DataFrame:
    """Drop anonymous lines (no customer account)."""
    return lines.filter(F.col("customer_id").isNotNull())


def prod_kept(lines: DataFrame) -> DataFrame:
    """Lines the production rules keep: a customer, a positive price and an all-digit stock code."""
    return lines.filter(
        F.col("customer_id").isNotNull() & (F.col("unit_price") > 0) & is_digit_code(F.col("stock_code"))
    )


def prod_lines(lines: DataFrame) -> DataFrame:
    """Production cleaning: a customer, a positive price and an all-digit stock code.

    Adds ``is_return``, the parsed ``day`` (the job fails on a date that is not
    real) and the exact decimal ``value`` of the line. Duplicated lines are kept:
    each occurrence counts.
    """
    return annotate(prod_kept(lines))


def described_lines(lines: DataFrame) -> DataFrame:
    """Early-preset cleaning: a customer and a description, no other filter."""
    kept = lines.filter(F.col("customer_id").isNotNull() & F.col("description").isNotNull())
    return annotate(kept)


def _require_date(d):
    return F.when(d.isNotNull(), d).otherwise(F.raise_error(F.lit("missing or unparseable invoice_date on a kept line")))


def annotate(lines: DataFrame) -> DataFrame:
    """Add ``is_return``, ``day`` and the exact ``value``; dates already typed are taken as they are."""
    typed = isinstance(lines.schema["invoice_date"].dataType, DateType)
    return lines.withColumns(
        {
            "is_return": is_return(F.col("invoice_no")),
            "day": _require_date(F.col("invoice_date")) if typed else require_day_text(F.col("invoice_date")),
            "value": line_value(F.col("quantity"), F.col("unit_price")),
        }
    )


def dated(lines: DataFrame, after: Column | None = None, until: Column | None = None) -> DataFrame:
    """Lines dated later than ``after`` and no later than ``until``; none if a given bound is null.

    Apply it before the cleaning rules. Spark may look at a filter's dates before it drops the lines that the
    rules drop, and those may have dates that aren't real; here such dates don't fail the job, but lie outside.
    """
    typed = isinstance(lines.schema["invoice_date"].dataType, DateType)
    day = F.col("invoice_date") if typed else parse_day_text(F.col("invoice_date"))
    if after is not None:
        lines = lines.where(day > after)
    if until is not None:
        lines = lines.where(day <= until)
    return lines
