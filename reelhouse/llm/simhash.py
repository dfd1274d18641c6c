"""Near-duplicate detection with SimHash: cluster documents transitively by fingerprint Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, min_by, struct, to_json

from reelhouse.llm.columns import ROW_KEY_TYPE, row_key, text_or_empty
from reelhouse.llm.tasks import map_rows
from reelhouse.llm.vantage import find_spanning_edges
from reelhouse.operators.graphs import connected_components
from reelhouse.operators.joins import skew_aware_join
from reelhouse.sources.scratch import materialize

HASH_SEED = 42
# Each hash takes 64 bytes once unpacked into bits, so process shingles in blocks of this size to bound memory.
_BLOCK_SHINGLES = 1 << 14


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII whitespace
    and only A-Z is lowercased. Every occurrence of a shingle counts. Text shorter than ``shingle_words`` forms
    a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _BLOCK_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _BLOCK_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 16_384,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. ``shard_size`` is the target number of fingerprints per shard;
    the result is exact for any value.

    Null, empty and blank texts have fingerprint zero and are matched normally. Long texts are not truncated, and
    duplicate rows are preserved. Rows with a null id are included, but ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and empty input yields empty output.
    """
    grouped = _with_group_representatives(
        documents, shingle_words, max_distance, shard_size
    )
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 16_384,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``: the one with the smallest id.

    All columns are preserved. Ties on id are broken by a hash of the text, then by the other columns.
    """
    grouped = _with_group_representatives(
        documents, shingle_words, max_distance, shard_size
    )
    representatives = grouped.where(col("key") == col("leader")).select("key")
    # Cast before the join. Otherwise the groupBy cannot reuse the join's partitioning and reshuffles the texts.
    key = row_key().cast(ROW_KEY_TYPE).alias("key")
    candidates = documents.select(key, struct("*").alias("row")).join(
        representatives, "key", "semi"
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    return (
        candidates.groupBy("key")
        .agg(min_by("row", tiebreaker).alias("row"))
        .select("row.*")
    )


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative key (``leader``).

    Fingerprints are deduplicated before the search.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 31"
        )
    texts = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    schema = f"key {ROW_KEY_TYPE}, fingerprint long"
    fingerprints = materialize(
        map_rows(
            texts, lambda key, text: [(key, fingerprint(text, shingle_words))], schema
        )
    )

    sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(
            deduplicated.select("fingerprint"), max_distance, shard_size
        )
    )
    connected = materialize(
        deduplicated.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_keys = connected.groupBy("component").agg(F.min("first").alias("first_linked"))
    joined = deduplicated.join(
        skew_aware_join(connected.drop("first"), min_keys, "component"),
        "fingerprint",
        "left",
    )
    representatives = joined.select(
        "fingerprint", coalesce("first_linked.key", "first.key").alias("leader")
    )
    return skew_aware_join(fingerprints, representatives, "fingerprint")
