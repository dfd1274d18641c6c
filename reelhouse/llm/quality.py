"""Document quality rules, recorded as metrics and a failure bitmask.

``build_quality_metrics`` scans the texts once. Its output is a few numbers per document and is meant to be
persisted, so applying a new policy or measuring a rule's impact only takes bitwise operations on a narrow table.
Only built-in Spark functions are used, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelhouse.llm.columns import (
    document_id,
    evaluate_once,
    let,
    index_range,
    unique_column_name,
    text_or_empty,
)
from reelhouse.llm.insults import INSULTS, count_insults

# Failure condition for each rule, over the metric columns. Append only: a rule's position determines its bit.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 40 * n_lines",
    "few_letters": "100 * n_non_letters > 30 * word_chars",
    "shouting": "100 * n_capitals > 60 * (word_chars - n_non_letters)",
    "insults": "n_insults > 2 AND 1000 * n_insults > 5 * n_words",
    "short_lines": "n_words < 4 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 20 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(rule_bit(name) for name in set(self.rules))

    def accepts(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


MINIMAL = Policy("minimal-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *MINIMAL.rules,
        "odd_word_length",
        "symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
        "insults",
    ),
)
PROSE_ONLY = Policy(
    "prose-only-1", (*STANDARD.rules, "short_lines", "unfinished_lines")
)


def rule_bit(name: str) -> int:
    return 1 << list(RULES).index(name)


def build_quality_metrics(
    documents: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return ``doc_id``, all quality metrics and ``failure_bits`` for each input row.

    Words are split on ASCII whitespace, and blank lines are not counted. A null or empty text has all-zero
    metrics and fails only ``too_few_words``. Each row is evaluated independently and in full, so null ids
    and duplicate rows are preserved. Other columns are ignored. Empty input produces empty output.
    """
    return _evaluate_rules(documents, document_id(), insults)


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, the ``kept`` flag and the policy's ``failed_rules`` to the metrics."""
    failure_bits = col("failure_bits")
    failed_rules = [
        when(failure_bits.bitwiseAND(rule_bit(name)) != 0, name)
        for name in policy.rules
    ]
    return metrics.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.accepts(failure_bits),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = (MINIMAL, STANDARD, PROSE_ONLY)
) -> DataFrame:
    """Measure the impact of each rule on each policy.

    Counts the documents ``failing`` the rule, and those the policy keeps as is, with the rule and without it.
    ``failing_with`` is the bitwise OR of the failing documents' bitmasks. The metrics are first aggregated
    by distinct bitmask. Empty input produces empty output.
    """
    policy_rule_pairs = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(policy.mask).cast("long").alias("mask"),
            lit(rule_bit(rule)).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in RULES
    ]
    bitmask_counts = (
        metrics.groupBy("failure_bits")
        .count()
        .select("*", inline(array(*policy_rule_pairs)))
    )
    return bitmask_counts.groupBy("policy", "rule").agg(
        expr("sum(if(failure_bits & bit != 0, count, 0)) AS failing"),
        expr("sum(if(failure_bits & mask = 0, count, 0)) AS kept"),
        expr("sum(if(failure_bits & (mask | bit) = 0, count, 0)) AS kept_with"),
        expr("sum(if(failure_bits & mask & ~bit = 0, count, 0)) AS kept_without"),
        expr("bit_or(if(failure_bits & bit != 0, failure_bits, 0)) AS failing_with"),
    )


def filter_accepted(
    documents: DataFrame, policy: Policy = STANDARD, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return the rows that the policy accepts, preserving all input columns regardless of their names."""
    row_col = unique_column_name(documents, "row")
    evaluated = _evaluate_rules(documents, struct("*").alias(row_col), insults)
    return evaluated.where(policy.accepts(col("failure_bits"))).select(f"{row_col}.*")


def _evaluate_rules(
    documents: DataFrame, passthrough_col: Column, insults: Sequence[str]
) -> DataFrame:
    metrics = documents.select(
        passthrough_col,
        evaluate_once(_compute_text_metrics(text_or_empty(), insults)).alias(
            "measured"
        ),
    )
    rule_bits = [
        when(expr(condition), rule_bit(name)).otherwise(0).cast("long")
        for name, condition in RULES.items()
    ]
    failure_bits = reduce(lambda left, right: left.bitwiseOR(right), rule_bits)
    return metrics.select(metrics.columns[0], "measured.*").withColumn(
        "failure_bits", failure_bits
    )


def _compute_text_metrics(text: Column, insults: Sequence[str]) -> Column:
    def build_metrics(words: Column, lines: Column, chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(chars, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_finished_lines": size(F.filter(lines, _ends_a_sentence)),
            "n_non_letters": regexp_count(chars, lit(r"[^\p{IsAlphabetic}\s]")),
            "n_capitals": regexp_count(chars, lit(r"\p{Lu}")),
            "n_insults": count_insults(text, insults),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = array_remove(split(text, r"\s"), "")
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    # Strip lowercase ASCII letters and spaces: they make up most of a text and match no counted character class.
    stripped = regexp_replace(text, f"[{ascii_lowercase} ]+", "")
    return let(
        all_words,
        lambda words: let(
            nonblank_lines,
            lambda lines: let(stripped, lambda s: build_metrics(words, lines, s)),
        ),
    )


def _ends_a_sentence(line: Column) -> Column:
    return F.right(rtrim(line, lit(" \t\r")), lit(1)).isin(*".!?\"'”»。！？")


def _count_words_in_repeated_windows(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. Numbers sort much faster than strings, so the first pass sorts by
    hash, with the start index packed into the low bits. Only the remaining candidates are sorted by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    codes = transform(index_range(lit(0), size(words) - (ngram_size - 1)), encode_ngram)
    candidates = transform(
        _find_duplicates(codes, lambda code: shiftright(code, 32)), decode_ngram
    )
    starts = _find_duplicates(candidates, lambda candidate: candidate.phrase)["start"]
    covered_indices = transform(
        starts, lambda start: array(*(start + offset for offset in range(ngram_size)))
    )
    return size(array_distinct(flatten(covered_indices)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' leading sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return (key(item) == key(get(sorted_items, idx - 1))) | (
                key(item) == key(get(sorted_items, idx + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)
