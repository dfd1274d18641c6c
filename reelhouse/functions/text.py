"""Text cleaning functions for placeholders, labels, synopses and delimited lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    initcap,
    java_method,
    length,
    lit,
    lower,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    trim,
    try_element_at,
    unhex,
    upper,
    when,
)

# Missing-value placeholders used in the source data, matched case-insensitively.
PLACEHOLDERS = ("UNKNOWN", "NÃO INFORMADO", "NAO INFORMADO", "NONE", "N/A", "NULL")

WHITE_SPACE = " \t\n\v\f\r"

# Delimiters used in list columns, and the quotes and brackets left over from serialisation.
LIST_SEPARATORS = r"[,;|]"
LIST_ENCLOSING_CHARS = r"""["'\[\]{}]"""


def is_placeholder(
    text: Column | str, placeholders: Iterable[str] = PLACEHOLDERS
) -> Column:
    """Check whether the text is blank or a missing-value placeholder. Null input returns null."""
    terms = ["", *(placeholder.upper() for placeholder in placeholders)]
    trimmed = trim(text)
    # Upper-casing is expensive and never shortens a string, so skip it for strings too long to match.
    return (length(trimmed) <= max(map(len, terms))) & upper(trimmed).isin(terms)


def clean_text(
    text: Column | str, placeholders: Iterable[str] = PLACEHOLDERS
) -> Column:
    """Trim the text, returning null if it is a placeholder."""
    return when(~is_placeholder(text, placeholders), trim(text))


def trim_or_default(text: Column | str, default: str) -> Column:
    """Trim the text, returning the default if the result is empty or null."""
    return coalesce(nullif(trim(text), lit("")), lit(default))


def capitalise_words(name: Column | str) -> Column:
    """Capitalise the first letter of each space-separated word and lower-case the rest."""
    return initcap(lower(name))


def spelling_key(name: Column | str) -> Column:
    """Normalise a name to a lower-case alphanumeric matching key without accents.

    Spark has no built-in Unicode decomposition function, so this uses its bundled ICU library.
    The call requires reflection, so it is skipped for ASCII names.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), name, lit(False)
    )
    lowercased = when(octet_length(name) > length(name), lower(decomposed)).otherwise(
        lower(name)
    )
    return regexp_replace(lowercased, r"[^\p{L}0-9]+", "")


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def translate_label(
    text: Column | str, labels: Mapping[str, str], default: str
) -> Column:
    """Look up a label after trimming, upper-casing and collapsing runs of hyphens and whitespace to one space."""
    lookup_key = regexp_replace(upper(trim(text)), r"[-\s]+", " ")
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return coalesce(try_element_at(label_map, lookup_key), lit(default))


def repair_prose(text: Column | str, keep_closing_numbers: bool = False) -> Column:
    """Remove CSV escaping artefacts and any trailing number leaked from the next column.

    A legitimate trailing number ('Ends in 1984') is indistinguishable from a leaked one. With
    ``keep_closing_numbers``, a number is removed only if preceded by a stray quote or backslash.
    """
    escape_lookahead = r'(?=\s*+["\\])' if keep_closing_numbers else ""
    # The lookbehind and possessive quantifiers keep matching linear in the input length.
    trailing_number_pattern = (
        rf'(?<!["\\\s]){escape_lookahead}["\\\s]++\d++(?:\.\d++)?\z'
    )
    cleaned = regexp_replace(clean_text(text), trailing_number_pattern, "")
    unescaped = replace(regexp_replace(cleaned, r'["\\]{2,}', '"'), lit("\\"))
    return nullif(btrim(unescaped, lit('"' + WHITE_SPACE)), lit(""))


def split_delimited_list(text: Column | str) -> Column:
    """Strip quotes and brackets, then split on delimiters. Callers should trim the elements after exploding."""
    return split(regexp_replace(text, LIST_ENCLOSING_CHARS, ""), LIST_SEPARATORS)


def words(text: Column | str) -> Column:
    """Split the text into lower-case alphanumeric tokens, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def fingerprint(*columns: Column | str) -> Column:
    """Return a SHA-256 hash truncated to 128 bits, to replace long strings in shuffles and streaming state.

    The collision probability across a trillion rows is about one in 10^15. Each value is length-prefixed
    to distinguish nulls from empty strings and keep column boundaries unambiguous.
    """
    parts = [
        part
        for text in columns
        for part in (coalesce(octet_length(text), lit(-1)), text)
    ]
    return unhex(sha2(concat_ws(":", *parts), 256).substr(1, 32))
