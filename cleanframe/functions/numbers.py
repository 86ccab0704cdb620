"""Numeric expressions over text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanframe.functions.text import col_of

# Fractions are read as exact decimals, so 5 / 0.4 is exactly 12.5. With ten
# integer and eighteen fractional digits, a count divided by a fraction keeps
# ten decimals, enough to tell an exact half from a value next to it.
FRACTION_TYPE = "decimal(28,18)"

# An optional minus sign, then ASCII digits only.
INTEGER_SHAPE = r"^-?[0-9]+\z"
# Digits with at most one '.', at least one digit.
DECIMAL_SHAPE = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def text_as_number(c: str | Column) -> Column:
    """Numeric text as an exact decimal; NULL when the text is not a number."""
    return col_of(c).try_cast(FRACTION_TYPE)


def text_equals_number(c: str | Column, value: int | float) -> Column:
    """``'1'``, ``'1.0'`` and ``'1.00'`` all equal 1; text that is no number never matches."""
    return text_as_number(c) == F.lit(value)


def divide_by_text(numerator: str | Column, divisor_text: str | Column) -> Column:
    """The number divided by numeric text; NULL for a zero or non-numeric divisor."""
    return F.try_divide(col_of(numerator).cast("decimal(10,0)"), text_as_number(divisor_text))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round to ``digits`` places with halves going to the even neighbour, as DOUBLE."""
    return F.bround(col_of(c), digits).cast("double")


def strict_int(c: str | Column) -> Column:
    """INT from text of the form ``-?[0-9]+`` within INT range, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("int"))
