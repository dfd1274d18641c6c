"""Token randomness tests with false discovery rate (FDR) control, using built-in Spark functions.

A token's encoding is the smallest common alphabet that contains its characters. Three tests check whether they
could have been sampled uniformly and independently from that alphabet. The combined p-value is spread over the
whole range from 0 to 1 for keys, and is close to 0 for words, identifiers, paths and counters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    floor,
    least,
    lit,
    log2,
    position,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from reelhouse.llm.columns import let

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"

# (label, regex, alphabet), smallest alphabet first. Upper and lower case lie in different halves of an alphabet,
# and letters without a digit count as base 62, so that a plain word forms one long run in the runs test.
ENCODINGS = (
    ("decimal", "[0-9]+", _DIGITS),
    ("hex", "[0-9a-f]+", _DIGITS + "abcdef"),
    ("hex", "[0-9A-F]+", _DIGITS + "ABCDEF"),
    ("base32", "(?=.*[2-7])[A-Z2-7]+", _UPPER + "234567"),
    ("base36", "(?=.*[0-9])[0-9a-z]+", _DIGITS + _LOWER),
    ("base36", "(?=.*[0-9])[0-9A-Z]+", _DIGITS + _UPPER),
    ("base62", "[A-Za-z0-9]+", _UPPER + _DIGITS + _LOWER),
    ("base64", "[A-Za-z0-9+/]+", _UPPER + "+" + _DIGITS + "/" + _LOWER),
)

# Candidate p-value cutoffs for a stratum, most lenient first.
CUTOFFS = (0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5)


def run_randomness_tests(token: Column) -> Column:
    """Run the randomness tests on a token of at least two letters, digits or ``+/-_``.

    Returns a struct of its ``encoding``, its ``stratum`` (the encoding and the length to within a factor of √2), the
    p-values ``uniformity``, ``runs`` and ``correlation``, and ``p_value``, their minimum after Šidák's correction.
    """

    def run_tests(symbols: Column, encoding: Column) -> Column:
        length_bucket = floor(2 * log2(F.length(symbols)))
        return let(
            _neighbour_products(symbols, encoding.alphabet),
            lambda products: struct(
                encoding.label.alias("encoding"),
                concat_ws("/", encoding.label, length_bucket).alias("stratum"),
                _uniformity_p_value(symbols, encoding.alphabet).alias("uniformity"),
                _two_sided_p_value(
                    transform(products, lambda product: signum(product))
                ).alias("runs"),
                _two_sided_p_value(products).alias("correlation"),
            ),
        )

    def combine_p_values(results: Column) -> Column:
        return results.withField(
            "p_value",
            1
            - F.pow(
                1 - least(results.uniformity, results.runs, results.correlation), 3
            ),
        )

    normalized = translate(token, "-_", "+/")
    return let(
        let(
            normalized,
            lambda symbols: let(
                _detect_encoding(symbols), lambda enc: run_tests(symbols, enc)
            ),
        ),
        combine_p_values,
    )


def compute_fdr_cutoffs(test_results: DataFrame, max_fdr: float) -> dict[str, float]:
    """Return the minimum ``p_value`` at which tokens are classified as random, per ``stratum``.

    Short ordinary tokens pass the tests more easily than long ones, so every stratum gets its own cutoff.
    Random tokens have uniform p-values, so their count is estimated from the upper half of the range (Storey's
    estimate, plus its sampling error). Tokens passing a cutoff beyond the expected count are false discoveries.
    The most lenient cutoff with an estimated false discovery rate of at most ``max_fdr`` is selected.
    All tokens are counted; there are at most 62 strata per encoding.
    """
    pass_counts = [count_if(col("p_value") >= cutoff) for cutoff in CUTOFFS]
    cutoffs = {}
    for stratum, *counts in test_results.groupBy("stratum").agg(*pass_counts).collect():
        num_random = (counts[-1] + 1 + math.sqrt(counts[-1])) / (1 - CUTOFFS[-1])
        fdr_by_cutoff = {
            cutoff: 1 - (1 - cutoff) * num_random / max(count, 1)
            for cutoff, count in zip(CUTOFFS, counts)
        }
        cutoffs[stratum] = min(
            cutoff for cutoff, fdr in fdr_by_cutoff.items() if fdr <= max_fdr
        )
    return cutoffs


def _detect_encoding(symbols: Column) -> Column:
    candidates = [
        when(
            symbols.rlike(f"^{pattern}$"),
            struct(lit(label).alias("label"), lit(alphabet).alias("alphabet")),
        )
        for label, pattern, alphabet in ENCODINGS
    ]
    return coalesce(*candidates)


def _uniformity_p_value(symbols: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test on the symbol counts, using the Wilson-Hilferty approximation."""
    length = F.length(symbols)
    alphabet_size = F.length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(length - F.length(replace(symbols, symbol)), 2),
    )
    chi_squared = _array_sum(squared_counts) * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return _normal_upper_tail(
        (cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / sqrt(variance)
    )


def _neighbour_products(symbols: Column, alphabet: Column) -> Column:
    """Return the products of adjacent symbols' standardized ranks.

    Their mean is the serial correlation, and a negative product marks the end of a run in one half of the alphabet.
    """
    alphabet_size = F.length(alphabet)
    mean = (alphabet_size + 1) / 2
    stddev = sqrt((alphabet_size * alphabet_size - 1) / 12)
    ranks = transform(
        split(symbols, ""), lambda symbol: (position(symbol, alphabet) - mean) / stddev
    )
    return let(
        ranks,
        lambda r: transform(F.slice(r, 2, size(r)), lambda rank, idx: rank * r[idx]),
    )


def _two_sided_p_value(terms: Column) -> Column:
    """Return the p-value for a sum of uncorrelated terms with mean 0 and variance 1 under the null hypothesis."""
    return least(
        lit(1.0), 2 * _normal_upper_tail(F.abs(_array_sum(terms)) / sqrt(size(terms)))
    )


def _array_sum(terms: Column) -> Column:
    return aggregate(terms, lit(0.0), lambda total, term: total + term)


def _normal_upper_tail(z_score: Column) -> Column:
    """Return the standard normal upper-tail probability, using Page's logistic approximation."""
    return let(z_score, lambda z: 1 / (1 + exp(1.5976 * z + 0.070566 * z * z * z)))
