"""Detect and remove evaluation benchmark contamination in a training corpus."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelhouse.llm.columns import (
    ROW_KEY_TYPE,
    row_key,
    unique_column_name,
    text_or_empty,
)
from reelhouse.llm.edit_search import ItemIndex, Match, has_words
from reelhouse.llm.tasks import Columns, map_partitions, iter_batch_rows
from reelhouse.operators.joins import union_by_name
from reelhouse.sources.scratch import materialize

_log = logging.getLogger(__name__)

_MATCHES_SCHEMA = f"key {ROW_KEY_TYPE}, item_id long, start long, end long, distance int, similarity double"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.08,
    min_item_chars: int = 30,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``contaminated`` and ``matches`` (sorted by ``item_id``).

    Documents and benchmark items (``item_id``, ``text``) are compared ignoring case, punctuation and spacing. An
    item matches if its character edit distance to some substring is at most ``error_rate`` times its length, with
    no false negatives. A match reports the ``start``, ``end``, ``distance`` and ``similarity`` of the closest
    substring, taking the first on ties.

    The benchmark is broadcast in blocks of about ``block_chars``, each requiring one scan of the documents.
    Only matches are shuffled. Items shorter than ``min_item_chars`` would produce fuzzy matches by chance, so they
    must match exactly and on word boundaries; an item that is a common word flags every document containing it.
    Only items with no letter or digit, including nulls, are skipped, and their ids are logged as a warning.
    Items are deduplicated.

    Null and empty texts are clean, and long texts are not truncated. Null ids and duplicate rows each produce
    their own output row, and other columns are ignored. Empty input returns no rows, and an empty benchmark
    marks every document as clean.
    """
    matches = _find_matches(
        documents, benchmark, error_rate, min_item_chars, block_chars
    )
    matches_by_key = matches.groupBy("key").agg(
        sort_array(collect_set(struct(*Match._fields))).alias("matches")
    )
    joined = documents.select(row_key().alias("key")).join(
        matches_by_key, "key", "left"
    )
    contaminated = isnotnull("matches").alias("contaminated")
    return joined.select(
        "key.doc_id", contaminated, coalesce("matches", array()).alias("matches")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.08,
    min_item_chars: int = 30,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    key_col = unique_column_name(documents, "key")
    matched = (
        _find_matches(documents, benchmark, error_rate, min_item_chars, block_chars)
        .select("key")
        .toDF(key_col)
    )
    keyed = documents.withColumn(key_col, row_key())
    return keyed.join(matched, key_col, "anti").drop(key_col)


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_item_chars: int,
    block_chars: int,
) -> DataFrame:
    if not 0 <= error_rate < 0.5 or min_item_chars < 1:
        raise ValueError(
            "the error rate must be below one half, and an item needs a character"
        )
    utf8_text = make_valid_utf8(text_or_empty()).alias("text")
    texts = documents.select(row_key().alias("key"), utf8_text)
    items = benchmark.select(col("item_id").cast("long"), utf8_text).distinct()
    num_blocks = (items.agg(F.sum(length("text"))).first()[0] or 0) // block_chars + 1

    def match_block(block: Broadcast) -> DataFrame:
        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            index = ItemIndex(block.value, error_rate, min_item_chars)
            for batch in batches:
                yield list(
                    zip(
                        *(
                            (key, *match)
                            for key, text in iter_batch_rows(batch)
                            for match in index.matches(text)
                        )
                    )
                )

        matches = materialize(map_partitions(texts, search_partition, _MATCHES_SCHEMA))
        block.destroy()
        return matches

    def broadcast_block(block_id: int) -> Broadcast:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).collect()
        if skipped_ids := [
            item_id for item_id, text in block_items if not has_words(text)
        ]:
            _log.warning(
                "Skipped %d benchmark items that have no letter or digit: %s",
                len(skipped_ids),
                skipped_ids,
            )
        return documents.sparkSession.sparkContext.broadcast(
            list(map(tuple, block_items))
        )

    return union_by_name(
        match_block(broadcast_block(block_id)) for block_id in range(num_blocks)
    )
