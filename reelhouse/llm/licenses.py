"""Detect license text by diagonal voting, using only built-in Spark functions.

Each document's word k-grams are hashed and joined to an index of template k-grams. Each hit votes for its
diagonal: the text position minus the template position. An exact copy puts all its votes on one diagonal,
while an inserted or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals are
merged into bands. Each band is joined back to its document and verified using the word-level edit distance
between the full template and the closest passage within the band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    floor,
    get,
    inline,
    lag,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelhouse.llm.columns import let, row_key, text_or_empty
from reelhouse.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from reelhouse.sources.scratch import materialize

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TEMPLATES = (*LICENSE_NAMES, *LICENSE_NOTICES)

# Broadcast templates up to this total length; larger sets fall back to a shuffle join.
BROADCAST_CHARS = 4_000_000
# Limit template size because each band is verified in a single row that holds the full template.
MAX_TEMPLATE_CHARS = 100_000


def license_spans(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_shift: int = 3,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified license ``spans``, in text order, for each input row.

    Words are runs of digits, letters and non-ASCII characters, compared in lowercase. Each span contains
    ``first_word``, ``end_word`` (exclusive), ``template`` (an index into ``templates``), ``label``, ``exact``,
    ``votes`` and ``score`` (one minus the edits per template word). Diagonals at most ``max_shift`` apart are
    merged into a band, which is padded by the same amount. A span extends from its first matching word to its
    last. Every occurrence of an exact template is reported. A fuzzy match is dropped if it overlaps a
    higher-scoring fuzzy match, so a GPL notice is not also reported as LGPL; ties are kept.

    Null or empty text has no words or spans, and long texts are not truncated. Rows with null ids and
    duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    if not templates or not all(
        0 < len(template.text) <= MAX_TEMPLATE_CHARS for template in templates
    ):
        raise ValueError(
            f"there must be templates, each of 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    templates_df = _tokenize_templates(documents.sparkSession, templates, gram_words)
    gram_sizes = sorted(
        size for (size,) in templates_df.select("gram_size").distinct().collect()
    )
    index = _build_gram_index(templates_df)
    if sum(len(template.text) for template in templates) <= BROADCAST_CHARS:
        templates_df, index = broadcast(templates_df), broadcast(index)

    hits = _rolling_grams(documents, gram_sizes).join(index, "gram")
    candidates = _select_candidate_bands(
        _find_diagonal_bands(hits, max_shift).join(templates_df, "template"),
        max_shift,
        min_score,
    )
    spans = _verify_bands(
        _with_band_words(candidates, documents).join(templates_df, "template"),
        min_score,
    )
    doc_spans = spans.groupBy("key").agg(
        let(sort_array(collect_set("span")), _drop_dominated_spans).alias("spans")
    )
    n_words = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    joined = documents.select(row_key().alias("key"), n_words.alias("n_words")).join(
        doc_spans, "key", "left"
    )
    return joined.select(
        "key.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD), 0)


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    """Split templates into words. A template with fewer than ``gram_words`` words uses a single, shorter gram."""
    rows = [
        struct(*map(lit, (i, t.label, t.exact, t.text)))
        for i, t in enumerate(templates)
    ]
    templates_df = (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*rows)))
        .toDF("template", "label", "exact", "text")
    )
    tokenized = (
        templates_df.withColumn("wording", _tokenize(col("text")))
        .drop("text")
        .where(F.size("wording") > 0)
    )
    return tokenized.withColumn("gram_size", least(F.size("wording"), lit(gram_words)))


def _build_gram_index(templates_df: DataFrame) -> DataFrame:
    position = explode(sequence(lit(0), F.size("wording") - col("gram_size")))
    gram = xxhash64("gram_size", F.slice("wording", col("place") + 1, "gram_size"))
    return templates_df.withColumn("place", position).select(
        "template", "exact", "place", gram.alias("gram")
    )


def _rolling_grams(documents: DataFrame, gram_sizes: Sequence[int]) -> DataFrame:
    max_size = max(gram_sizes, default=1)
    tokenized = documents.select(
        inline(
            array(
                struct(
                    row_key().alias("key"), _tokenize(text_or_empty()).alias("words")
                )
            )
        )
    )
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(f"word_{i}")
        for i in range(max_size)
    ]
    exploded = tokenized.select(
        "key", posexplode(arrays_zip(*shifted)).alias("position", "ahead")
    )
    word_cols = [col(f"ahead.word_{i}") for i in range(max_size)]
    grams = explode(
        array(*(xxhash64(lit(size), *word_cols[:size]) for size in gram_sizes))
    )
    return exploded.withColumn("gram", grams).select("key", "position", "gram")


def _find_diagonal_bands(hits: DataFrame, max_shift: int) -> DataFrame:
    """Merge nearby diagonals into bands, each with ``low`` and ``high`` bounds and total ``votes``."""
    diagonal = (col("position") - col("place")).alias("diagonal")
    votes = F.size(collect_set("position")).alias("votes")
    diagonals = hits.groupBy("key", "template", "exact", diagonal).agg(votes)
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_band_start = col("exact") | (
        col("diagonal") - lag("diagonal").over(window) > max_shift
    )
    banded = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", count_if("opens").over(window)
    )
    bounds = (F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
    return banded.groupBy("key", "template", "band").agg(
        *bounds, F.sum("votes").cast("int").alias("votes")
    )


def _allowed_edits(min_score: float) -> Column:
    """Return the maximum edit distance. The epsilon keeps rounding from rejecting a score of exactly ``min_score``."""
    return (
        when(col("exact"), 0)
        .otherwise(floor((1 - min_score) * F.size("wording") + 1e-9))
        .cast("int")
    )


def _select_candidate_bands(
    bands: DataFrame, max_shift: int, min_score: float
) -> DataFrame:
    """Collect the padded candidate ``bands`` for each document.

    An edit changes at most k k-grams, so bands with too few votes cannot reach ``min_score`` and are pruned.
    """
    length = F.size("wording")
    gram_size = col("gram_size")
    candidates = bands.where(
        col("votes") >= length - gram_size + 1 - gram_size * _allowed_edits(min_score)
    )
    padding = when(col("exact"), 0).otherwise(max_shift)
    bounds = (
        (col("low") - padding).alias("low"),
        (col("high") + padding).alias("high"),
    )
    band = struct("template", "votes", *bounds, length.alias("length"))
    return candidates.groupBy("key").agg(collect_list(band).alias("bands"))


def _with_band_words(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each band with the document ``words`` covered by its diagonals. Out-of-bounds positions are null."""

    def attach_words(words: Column) -> Column:
        def slice_words(band: Column) -> Column:
            return transform(
                sequence(band.low, band.high + band.length - 1),
                lambda pos: get(words, pos),
            )

        return transform(
            "bands", lambda band: band.withField("words", slice_words(band))
        )

    texts = documents.select(
        row_key().alias("key"), text_or_empty().alias("text")
    ).join(materialize(candidates), "key")
    return texts.select("key", inline(let(_tokenize(col("text")), attach_words)))


def _verify_bands(bands: DataFrame, min_score: float) -> DataFrame:
    max_edits = _allowed_edits(min_score)
    matches = bands.select("*", inline(array(_closest_passage(max_edits)))).where(
        col("edits") <= max_edits
    )
    bounds = ("first_word", (-col("negated_end")).alias("end_word"))
    score = (1 - col("edits") / F.size("wording")).alias("score")
    return matches.select(
        "key",
        struct(*bounds, "template", "label", "exact", "votes", score).alias("span"),
    )


def _closest_passage(max_edits: Column) -> Column:
    """Find the passage in a band with the minimum edit distance, preferring the earliest, then the longest.

    The dynamic programming table has one row per template word and one candidate passage per diagonal in each row.
    """
    words = col("words")
    template_words = col("wording")
    low = col("low")

    def make_cell(edits: Column, start: Column, end: Column) -> Column:
        return struct(
            edits.alias("edits"), start.alias("first_word"), (-end).alias("negated_end")
        )

    def add_edits(cell: Column, edits: Column | int) -> Column:
        return cell.withField("edits", cell.edits + edits)

    def apply_insertions(row: Column) -> Column:
        def select_best_cell(_: Column, diagonal: Column) -> Column:
            counts = sequence(lit(0), least(diagonal, max_edits))
            return array_min(
                transform(counts, lambda count: add_edits(row[diagonal - count], count))
            )

        return transform(row, select_best_cell)

    def compute_next_row(row: Column, i: Column) -> Column:
        def update_cell(cell: Column, diagonal: Column) -> Column:
            text_pos = low + diagonal + i
            extended = make_cell(
                cell.edits, least(cell.first_word, text_pos), text_pos + 1
            )
            match_or_subst = when(
                words[diagonal + i] == template_words[i], extended
            ).otherwise(add_edits(cell, 1))
            return least(match_or_subst, add_edits(get(row, diagonal + 1), 1))

        return let(transform(row, update_cell), apply_insertions)

    initial_row = array_repeat(
        make_cell(lit(0), low + F.size(words), low), col("high") - low + 1
    )
    return array_min(
        aggregate(
            sequence(lit(0), F.size(template_words) - 1), initial_row, compute_next_row
        )
    )


def _drop_dominated_spans(spans: Column) -> Column:
    def should_keep(span: Column) -> Column:
        def dominates(other: Column) -> Column:
            overlaps = (other.first_word < span.end_word) & (
                span.first_word < other.end_word
            )
            return overlaps & ~other.exact & (other.score > span.score)

        return (span.score == 1) | ~exists(spans, dominates)

    return F.filter(spans, should_keep)
