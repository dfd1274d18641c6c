"""Date parsing and UTC conversions that do not depend on the session time zone."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_like,
    struct,
    to_csv,
    trim,
    try_to_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# Validating ranges in the regex avoids a parser exception when a month-first date is tried as day-first.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": r"(?:0[1-9]|[12]\d|3[01])",
}


def parse_date_strict(text: Column | str, pattern: str) -> Column:
    """Parse a date, returning null unless the entire string matches the pattern and is a valid calendar date.

    The pattern consists of yyyy, MM, dd and separators. Year 0000 is rejected.
    """
    regex = re.sub(
        "|".join(_FIELD_PATTERNS),
        lambda match: _FIELD_PATTERNS[match[0]],
        re.escape(pattern),
    )
    return when(regexp_like(text, lit(rf"\A{regex}\z")), try_to_date(text, pattern))


def parse_date_with_fallbacks(text: Column | str, patterns: Iterable[str]) -> Column:
    """Parse a date using the first pattern that succeeds."""
    return coalesce(*(parse_date_strict(text, pattern) for pattern in patterns))


def opening_date(text: Column | str) -> Column:
    """Parse the ISO date prefix of a timestamp string."""
    return parse_date_strict(regexp_extract(trim(text), r"\A[^ T]*", 0), "yyyy-MM-dd")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because ``date_format`` does not accept a time zone."""
    return to_csv(struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"})
