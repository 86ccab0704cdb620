"""Date expressions: month/day/year parsing and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanframe.functions.text import col_of

# Month/day/year text: one- or two-digit month and day, four-digit year, '/' between.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MDY_FORMAT = "M/d/yyyy"


def parse_mdy(c: str | Column) -> Column:
    """Lenient ``STR_TO_DATE(x, '%m/%d/%Y')``: the date, or NULL when the text names none.

    The shape test rejects what Spark's parser would otherwise accept, such as
    three-digit months, and ``try_to_date`` rejects dates that do not exist
    (``2/30/2023``).
    """
    c = col_of(c)
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, MDY_FORMAT))


def is_unparseable_mdy(c: str | Column) -> Column:
    """True for non-NULL text that names no real month/day/year date."""
    c = col_of(c)
    return c.isNotNull() & parse_mdy(c).isNull()


def parse_mdy_strict(c: str | Column, name: str = "date") -> Column:
    """Parse month/day/year text and fail the job on text that names no date."""
    c = col_of(c)
    return F.when(
        is_unparseable_mdy(c),
        F.raise_error(F.concat(F.lit(f"unparseable {name}: '"), c, F.lit("'"))),
    ).otherwise(parse_mdy(c))


def month_label(c: str | Column) -> Column:
    """The date as 'yyyy-MM'; NULL for NULL."""
    return F.date_format(col_of(c), "yyyy-MM")


def year_of(c: str | Column) -> Column:
    """Calendar year as INT; NULL for NULL."""
    return F.year(col_of(c))
