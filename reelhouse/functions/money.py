"""Monetary calculations using exact decimal arithmetic. Results that overflow their type are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    upper,
    when,
)

from reelhouse.functions.numbers import UNSIGNED_DECIMAL

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
RATE = "decimal(18,4)"

# Suffixes for thousand, million and billion, as powers of ten.
MAGNITUDES = {"K": 3, "M": 6, "B": 9}


def dollar_amount(text: Column | str, decimal_comma: bool = False) -> Column:
    """Parse a positive amount such as '1200000', '$1,200,000', 'USD 500' or '1.2M', rounded to cents.

    Commas are thousands separators unless ``decimal_comma`` is set. The suffix is rewritten as an exponent,
    so the string is cast directly to decimal without losing precision in an intermediate double.
    """
    cleaned = regexp_replace(upper(text), r"USD|[$\s]", "")
    cleaned = replace(cleaned, lit(","), lit("." if decimal_comma else ""))
    nonzero_lookahead = r"(?=[0.]*+[1-9])"
    amount = regexp_substr(
        cleaned,
        lit(rf"\A{nonzero_lookahead}{UNSIGNED_DECIMAL}[{''.join(MAGNITUDES)}]?\z"),
    )
    for suffix, exponent in MAGNITUDES.items():
        amount = replace(amount, lit(suffix), lit(f"E{exponent}"))
    return amount.try_cast(MONEY)


def convert_currency(amount: Column | str, rate: Column | str) -> Column:
    """Multiply the amount by the full-precision exchange rate, rounding only the result to cents."""
    return try_multiply(amount, rate).try_cast(MONEY)


def profit(revenue: Column | str, budget: Column | str) -> Column:
    """Return revenue minus budget, or null if either is null."""
    return try_subtract(revenue, budget).try_cast(MONEY)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage with two decimal places, or null if the denominator is not positive."""
    return when(
        denominator > 0,
        (F.round(try_divide(numerator, denominator), 4) * 100).try_cast(MONEY),
    )


def total(amount: Column | str, data_type: str = MONEY_TOTAL) -> Column:
    """Sum the non-null amounts in a group."""
    return try_sum(amount).try_cast(data_type)


def format_usd(amount: Column) -> Column:
    """A positive amount written like 'US$ 1,234,567.50'; null for any other."""
    return when(amount > 0, concat(lit("US$ "), format_number(amount, 2)))
