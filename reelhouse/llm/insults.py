"""Lexicon for the ``insults`` quality rule: built-in English terms and terms learned from labelled documents."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from reelhouse.llm.columns import document_id, evaluate_once, text_or_empty
from reelhouse.operators.joins import union_by_name

# Common English insults.
INSULTS = (
    "bastard",
    "clown",
    "creep",
    "cretin",
    "disgusting",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

# Match whole words only, allowing trailing punctuation.
_WHOLE_WORD = r"\s(%s)\p{P}*+(?!\S)"
_CANDIDATE_TERM_PATTERN = r"[\p{L}\p{M}]{1,40}+"
_PHRASE_WORDS = 3
# Family-wise error rate: the accepted probability that any learned term was selected by chance.
_SIGNIFICANCE_LEVEL = 0.05


def count_insults(text: Column, terms: Iterable[str]) -> Column:
    """Count case-insensitive, whole-word matches of ``terms`` in the text."""
    pattern = _WHOLE_WORD % _build_trie_regex(
        sorted({term.lower() for term in terms if term})
    )
    return regexp_count(concat(lit(" "), text), lit(f"(?iu){pattern}"))


def learn_insults(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 3000,
    min_texts: int = 5,
    min_ratio: float = 20.0,
) -> list[str]:
    """Return a sorted list of words that distinguish documents labelled ``toxic`` from non-toxic ones.

    Up to ``sample_per_class`` labels per class are sampled by hash and broadcast, so only words from the sampled
    texts are shuffled. A word must occur in at least ``min_texts`` toxic texts, at a rate at least ``min_ratio``
    times its smoothed rate in non-toxic texts, and be significant after Bonferroni correction.

    Texts with the same MinHash over word shingles count once, so near-duplicates of a toxic text do not turn its
    rare words into insults. Labels with nulls or no matching document are ignored, and the result is empty unless
    both classes have texts. Long texts are not truncated, and other columns are ignored.
    """
    valid = labels.select(document_id(), col("toxic").cast("boolean")).dropna()
    sizes = dict(valid.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return []
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
    strata = (
        valid.where((valid.toxic == label) & (sample_key * n < 2 * sample_per_class))
        for label, n in sizes.items()
    )
    sample = union_by_name(
        df.orderBy(sample_key).limit(sample_per_class) for df in strata
    )
    texts = documents.select(document_id(), text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )

    terms = regexp_extract_all(
        concat(lit(" "), lower("text")), lit(_WHOLE_WORD % _CANDIDATE_TERM_PATTERN)
    )
    shingles = transform(
        "words", lambda _, i: xxhash64(F.slice("words", i + 1, _PHRASE_WORDS))
    )
    minhashed = texts.select("toxic", evaluate_once(terms).alias("words")).withColumn(
        "family", array_min(shingles)
    )

    # Add an empty-string sentinel to every text, so its counts give the two class sizes.
    word = explode(array_union("words", array(lit("")))).alias("word")
    class_counts = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias(
        "clean"
    )
    counts = (
        minhashed.select("family", "toxic", word)
        .distinct()
        .groupBy("word")
        .agg(*class_counts)
    )
    frequent = counts.where((col("toxic") >= min_texts) | (col("word") == ""))
    doc_freqs = {word: (toxic, clean) for word, toxic, clean in frequent.collect()}
    n_toxic, n_clean = doc_freqs.pop("", (0, 0))

    def is_discriminative(toxic: int, clean: int) -> bool:
        if toxic * n_clean < min_ratio * (clean + 0.5) * n_toxic:
            return False
        return (
            len(doc_freqs)
            * _chernoff_bound(toxic, clean, n_toxic / (n_toxic + n_clean))
            <= _SIGNIFICANCE_LEVEL
        )

    return sorted(
        term for term, freqs in doc_freqs.items() if is_discriminative(*freqs)
    )


def _chernoff_bound(toxic: int, clean: int, toxic_prior: float) -> float:
    """Return the Chernoff bound on the probability that a neutral word has class counts this skewed."""
    class_stats = ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    return math.exp(
        sum(
            count * math.log(prior * (toxic + clean) / count)
            for count, prior in class_stats
            if count
        )
    )


def _build_trie_regex(terms: list[str]) -> str:
    """Build a regex from distinct, sorted terms. It branches like a trie, so extra terms add little matching cost."""
    if len(terms) < 2:
        return re.escape(terms[0]) if terms else "(?!)"
    by_prefix = groupby(terms, lambda term: term[:1])
    branches = (
        re.escape(prefix) + _build_trie_regex([term[1:] for term in group])
        for prefix, group in by_prefix
    )
    return f"(?:{'|'.join(branches)})"
