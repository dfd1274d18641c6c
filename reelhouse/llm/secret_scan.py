"""Detect and mask credentials using only built-in Spark functions.

Matches of three known patterns are always reported. In addition, every long token is tested for randomness
and reported if it passes the cutoff fitted on the whole corpus for its encoding and length. This takes two
scans, one to fit the cutoffs and one to find spans. Only the distinct long tokens and their counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reelhouse.llm.columns import (
    document_id,
    evaluate_once,
    let,
    index_range,
    running_totals,
    unique_column_name,
    text_or_empty,
)
from reelhouse.llm.randomness import CUTOFFS, run_randomness_tests, compute_fdr_cutoffs

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"
# The randomness tests cannot distinguish shorter tokens from words.
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"

SECRET_KINDS = ("assign", "access", "hex", "random")


def find_secrets(documents: DataFrame, max_fdr: float = 0.05) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each input row. Each span has ``kind``, ``start`` and exclusive ``end``.

    Offsets are zero-based, in code points. Spans are sorted by start, then in ``SECRET_KINDS`` order. Spans of the
    same kind never overlap, and a ``random`` token is omitted if a known-pattern match covers it. ``max_fdr`` bounds
    the estimated false discovery rate among distinct ``random`` tokens, regardless of how often each occurs.

    A null or empty text has no spans, and texts are never truncated. Null ids and duplicate rows
    are preserved. Other columns are ignored. Empty input produces empty output.
    """
    spans = _find_secret_spans(text_or_empty(), _fit_thresholds(documents, max_fdr))
    return documents.select(document_id(), evaluate_once(spans).alias("spans"))


def mask_secrets(
    documents: DataFrame, mask: str = "[SECRET]", max_fdr: float = 0.05
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets in ``text`` with the mask, preserving all rows and columns.

    Null texts and texts without secrets are unchanged.
    """
    spans = _find_secret_spans(text_or_empty(), _fit_thresholds(documents, max_fdr))
    text = col("text")
    temp_col = unique_column_name(documents, "masked")
    masked = let(
        spans,
        lambda secrets: when(
            size(secrets) > 0, _mask_spans(text, secrets, mask)
        ).otherwise(text),
    )
    return (
        documents.withColumn(temp_col, evaluate_once(masked))
        .withColumn("text", col(temp_col))
        .drop(temp_col)
    )


def _fit_thresholds(documents: DataFrame, max_fdr: float) -> dict[str, float]:
    """Fit cutoffs on deduplicated tokens, because duplicates share a p-value and would look like false discoveries."""
    tokens = documents.select(
        explode(regexp_extract_all(text_or_empty(), lit(LONG_TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    return compute_fdr_cutoffs(
        tokens.distinct().select(inline(array(run_randomness_tests(col("token"))))),
        max_fdr,
    )


def _find_secret_spans(text: Column, cutoffs: Mapping[str, float]) -> Column:
    cutoff_map = create_map(*map(lit, chain.from_iterable(cutoffs.items()))).cast(
        "map<string, double>"
    )

    def is_random(token: Column) -> Column:
        return let(
            run_randomness_tests(token),
            lambda t: t.p_value >= coalesce(cutoff_map[t.stratum], lit(CUTOFFS[-1])),
        )

    def has_long_value(assignment: Column) -> Column:
        return (
            length(regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def drop_covered_random_spans(spans: Column) -> Column:
        return F.filter(
            spans,
            lambda span, idx: (span.kind != "random")
            | (span.end > _previous_max_end(spans, idx)),
        )

    candidates = concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_PATTERN),
        _find_match_spans(text, "random", LONG_TOKEN_PATTERN, is_random),
    )
    sorted_spans = let(
        _with_running_max_end(sort_array(candidates)), drop_covered_random_spans
    )
    return transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of regex matches that satisfy ``predicate``, deriving offsets from match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "rank": lit(SECRET_KINDS.index(kind)),
            "end": end,
            "kind": lit(kind),
        }
        return when(
            predicate(match) if predicate else lit(True),
            struct(*(v.alias(k) for k, v in fields.items())),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_totals(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(
            size(matches) > 0, array_compact(zip_with(matches, ends, build_span))
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _with_running_max_end(spans: Column) -> Column:
    """Add a ``reach`` field, the running maximum of ``end``, to sorted spans."""

    def add_max_end(sorted_spans: Column) -> Column:
        max_ends = running_totals(sorted_spans["end"], greatest)
        return zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: span.withField("reach", max_end),
        )

    return let(spans, add_max_end)


def _previous_max_end(spans: Column, idx: Column) -> Column:
    return coalesce(get(spans, idx - 1).reach, lit(0))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the spans with the mask. Uses a character array because taking a UTF-8 substring is O(offset)."""

    def apply_mask(chars: Column, sorted_spans: Column) -> Column:
        def get_gap_before(idx: Column, end: Column) -> Column:
            return array_join(
                transform(
                    index_range(_previous_max_end(sorted_spans, idx), end),
                    lambda pos: chars[pos],
                ),
                "",
            )

        def build_segment(span: Column, idx: Column) -> Column:
            is_run_start = (idx == 0) | (
                span.start > _previous_max_end(sorted_spans, idx)
            )
            return when(
                is_run_start, concat(get_gap_before(idx, span.start), lit(mask))
            )

        return concat(
            array_join(transform(sorted_spans, build_segment), ""),
            get_gap_before(size(sorted_spans), length(text)),
        )

    return let(
        split(text, ""),
        lambda chars: let(_with_running_max_end(spans), lambda s: apply_mask(chars, s)),
    )
