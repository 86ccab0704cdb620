"""Column expressions used by the operators."""

from cleanframe.functions.dates import (
    MDY_FORMAT,
    MDY_SHAPE,
    is_unparseable_mdy,
    month_label,
    parse_mdy,
    parse_mdy_strict,
    year_of,
)
from cleanframe.functions.numbers import (
    divide_by_text,
    round_half_even,
    strict_int,
    text_as_number,
    text_equals_number,
)
from cleanframe.functions.text import (
    BINARY,
    CI_AI,
    ci,
    ci_equals,
    ci_startswith,
    col_of,
    has_outer_space,
    is_null_or_blank,
    trim_spaces,
    trim_trailing,
    unquote_csv,
)

__all__ = [
    "BINARY", "CI_AI", "MDY_FORMAT", "MDY_SHAPE", "ci", "ci_equals", "ci_startswith", "col_of",
    "divide_by_text", "has_outer_space", "is_null_or_blank", "is_unparseable_mdy", "month_label",
    "parse_mdy", "parse_mdy_strict", "round_half_even", "strict_int", "text_as_number",
    "text_equals_number", "trim_spaces", "trim_trailing", "unquote_csv", "year_of",
]
