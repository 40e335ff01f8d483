"""Day-text parsing for invoice dates such as ``1-Dec-16`` or ``23-Jun-17``.

The export format writes the day without padding (one leading zero is
tolerated), an English month abbreviation and a two-digit year. Two-digit
years from 69 up belong to the 1900s, the rest to the 2000s. Everything is a
native Spark expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Two-digit years at or above this value are read as 19yy, below it as 20yy.
CENTURY_PIVOT = 69

DAY_TEXT_PATTERN = (
    r"^(0?[1-9]|[12][0-9]|3[01])-(" + "|".join(MONTH_ABBREVIATIONS) + r")-([0-9]{2})\z"
)


def _day_parts(text: Column) -> tuple[Column, Column]:
    """(is_valid, date) for a ``d-Mon-yy`` text; the date is meaningful only when valid.

    The regular expression fixes the form; the date is built from the first of
    the month so that impossible days (``31-Feb-17``) are rejected by comparing
    with the month's last day instead of raising an error under ANSI mode.
    """
    parts = F.split(text, "-", 3)
    day = F.get(parts, 0).try_cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.get(parts, 1)).cast("int")
    yy = F.get(parts, 2).try_cast("int")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    month_start = F.make_date(year, F.greatest(month, F.lit(1)), F.lit(1))
    valid = F.coalesce(
        text.rlike(DAY_TEXT_PATTERN) & (day <= F.dayofmonth(F.last_day(month_start))), F.lit(False)
    )
    return valid, F.date_add(month_start, day - 1)


def parse_day_text(text: Column) -> Column:
    """The date named by a ``d-Mon-yy`` text, or NULL when the text is not a real date."""
    valid, date = _day_parts(text)
    return F.when(valid, date)


def day_text(date: Column) -> Column:
    """The ``d-Mon-yy`` text of a date, without a leading zero."""
    return F.date_format(date, "d-MMM-yy")


def plain_day_text(text: Column) -> Column:
    """A day text without the leading zero it may have; any other text as it is.

    Equals the ``day_text`` of a date that ``parse_day_text`` returns only if the text names that date.
    """
    return F.when(text.rlike("^0[1-9]-"), F.substr(text, F.lit(2))).otherwise(text)


def is_valid_day_text(text: Column) -> Column:
    """True when the text is a real ``d-Mon-yy`` date, false otherwise (never NULL)."""
    valid, _ = _day_parts(text)
    return valid


def require_day_text(text: Column, what: str = "invoice_date") -> Column:
    """Parse a day text and fail the job on a value that is not a real date."""
    valid, date = _day_parts(text)
    return F.when(valid, date).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), F.coalesce(text, F.lit("NULL"))))
    ).cast("date")
