"""Predicates on invoice numbers and stock codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A product code made only of decimal digits of any script (full-width digits count).
DIGIT_CODE_PATTERN = r"^\p{Nd}+\z"

# Invoice numbers of returns (cancellations) start with this upper-case letter.
RETURN_PREFIX = "C"


def is_digit_code(code: Column) -> Column:
    """True for stock codes of one or more decimal digits; service and lettered codes are false."""
    return F.coalesce(code.rlike(DIGIT_CODE_PATTERN), F.lit(False))


def is_return(invoice_no: Column) -> Column:
    """Returns are invoices whose number starts with an upper-case C, whatever the quantity's sign."""
    return F.coalesce(invoice_no.startswith(RETURN_PREFIX), F.lit(False))
