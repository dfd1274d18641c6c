"""Numeric parsing and aggregation helpers.

Each parser validates the format before casting. A plain cast is too permissive ('NaN', '1f', '0x1p3')
and incurs the cost of an exception for every invalid value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    lit,
    regexp_like,
    replace,
    stddev_pop,
    substring_index,
    trim,
    try_divide,
    when,
)

UNSIGNED_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)"


def _matches_number_pattern(text: Column | str, pattern: str) -> Column:
    return regexp_like(text, lit(rf"\A\s*+[+-]?{pattern}\s*+\z"))


def number(text: Column | str) -> Column:
    """Parse a double with an optional sign, decimal point and exponent."""
    return when(
        _matches_number_pattern(text, UNSIGNED_DECIMAL + r"(?:[eE][+-]?\d++)?"),
        trim(text).try_cast("double"),
    )


def integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse an integer consisting only of an optional sign and digits; '12.0' returns null."""
    return when(_matches_number_pattern(text, r"\d++"), trim(text).try_cast(data_type))


def whole_value(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse a number without an exponent and truncate it: '0012', '12.0' and ' 12.7' all return 12."""
    integer_part = substring_index(text, ".", 1).try_cast(data_type)
    return when(_matches_number_pattern(text, r"\d++\.?+\d*+"), integer_part).when(
        _matches_number_pattern(text, r"\.\d++"), 0
    )


def normalise_decimal_separator(text: Column | str) -> Column:
    """Replace decimal commas with decimal points."""
    return replace(text, lit(","), lit("."))


def within(
    value: Column, low: float | None = None, high: float | None = None
) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null. Omitted bounds are not checked."""
    if low is None:
        return value if high is None else when(value <= high, value)
    return when(value >= low if high is None else value.between(low, high), value)


def exact_sum(rating: Column | str) -> Column:
    """Sum ratings as decimals so that row order and floating-point error cannot affect rounding."""
    return F.sum(
        (col(rating) if isinstance(rating, str) else rating).cast("decimal(24,18)")
    )


def exact_mean(rating: Column | str) -> Column:
    """Return the decimal mean of the non-null ratings, or null if there are none."""
    return try_divide(exact_sum(rating), count(rating))


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    both_have_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        both_have_variance,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )
