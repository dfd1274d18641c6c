"""Exact top-k maximum inner product search (MIPS) without scoring every query-item pair.

A shortlist of likely items gives each query (``asker``) a score threshold. Items with a similar first component and
norm form an item block (``shelf``), and queries with a similar norm and threshold form a query block (``party``).
The norms bound all scores between two blocks (Cauchy-Schwarz), so a query block is joined only to the item blocks
that could meet its threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    floor,
    greatest,
    lit,
    rint,
    row_number,
    size,
    sqrt,
    struct,
    transform,
)

from reelhouse.operators.joins import skew_aware_join, union_by_name
from reelhouse.operators.numbering import number_rows
from reelhouse.operators.survivors import top_per_group
from reelhouse.session import task_count
from reelhouse.sources.scratch import materialize, materialize_all, release_materialized
from reelhouse.sources.shipping import ship_library

# At this quantization scores sum without rounding error, so Python workers and the JVM agree on every tie.
_QUANTIZATION_SCALE = 2.0**20
# Norms are subject to rounding error, so upper bounds are widened by this factor.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-9
_QUERY_BLOCK_ROWS = 16_384
# The scores for this many queries fit in the CPU cache.
_QUERIES_IN_CACHE = 256


def find_top_k_items(
    queries: DataFrame,
    items: DataFrame,
    exclusions: DataFrame,
    count: int,
    shortlist: int = 512,
    branches: int = 512,
) -> DataFrame:
    """Return the top ``count`` items ``(item, vector)`` for each query ``(asker, vector)``, with their rank in ``place``.

    The ``(asker, item)`` pairs in ``exclusions`` are skipped, and ties go to the smaller item ID, a 64-bit integer.
    Bounds are tightest along the first dimension, which should be the most significant. Each item block holds
    ``shortlist`` items, and a query block searches ``branches`` item blocks at a time; both only affect performance.
    """
    ship_library(items.sparkSession)
    quantized_vector = transform(
        "vector", lambda value: rint(value * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    ).alias("vector")
    vector_stats = {"lead": col("vector")[0], "spread": _tail_norm()}
    items = materialize(
        items.select("item", quantized_vector).withColumns(vector_stats)
    )
    blocked_items = _assign_blocks(
        items, [floor(8 * col("lead")), "spread", "item"], "shelf", shortlist
    )
    queries = queries.select("asker", quantized_vector).withColumns(vector_stats)
    with_thresholds = materialize(
        _with_score_thresholds(queries, items, exclusions, count, shortlist)
    )
    blocked_queries = _assign_blocks(
        with_thresholds,
        [floor(8 * col("spread")), "bar_score", "asker"],
        "party",
        _QUERY_BLOCK_ROWS,
    )
    release_materialized(items, with_thresholds)

    item_blocks = blocked_items.groupBy("shelf").agg(
        collect_list(struct("item", "vector")).alias("content")
    )
    block_pairs = materialize(
        _find_candidate_block_pairs(blocked_queries, blocked_items, branches)
    )
    tiles = block_pairs.select("party", "tile").distinct()
    # Use an explicit partition count so that AQE does not coalesce small inputs before they fan out.
    num_partitions = max(task_count(items.sparkSession), tiles.count() // 2)
    query_groups, item_groups = (
        df.toDF(*df.columns)
        .repartition(num_partitions, "party", "tile")
        .groupBy("party", "tile")
        for df in (
            skew_aware_join(blocked_queries, tiles, "party"),
            skew_aware_join(item_blocks, block_pairs, "shelf"),
        )
    )
    schema = f"asker {queries.schema['asker'].dataType.simpleString()}, item bigint, score double"
    candidates = query_groups.cogroup(item_groups).applyInArrow(
        lambda a, b: _search_item_blocks(a, b, count), schema
    )
    return top_per_group(candidates, ["asker"], [desc("score"), "item"], count)


def _tail_norm() -> Column:
    """Return the L2 norm of ``vector``, excluding its first component."""
    return sqrt(
        aggregate(
            F.slice("vector", 2, size("vector")), lit(0.0), lambda acc, x: acc + x * x
        )
    )


def _assign_blocks(
    df: DataFrame, order_by: list[Column | str], block_col: str, block_size: int
) -> DataFrame:
    return number_rows(df, order_by, block_col, first=0).withColumn(
        block_col, expr(f"{block_col} DIV {block_size}")
    )


def _find_candidate_block_pairs(
    blocked_queries: DataFrame, blocked_items: DataFrame, branches: int
) -> DataFrame:
    """Pair each query block with the item blocks whose score upper bound (``reach``) could make the top k.

    Pairs are assigned to a ``tile`` in descending order of that bound.
    """
    min_threshold = F.max(struct((-col("bar_score")).alias("negated"), "bar_item"))
    query_stats, item_stats = materialize_all(
        blocked_queries.groupBy("party")
        .agg(F.min("lead"), F.max("lead"), F.max("spread"), min_threshold)
        .toDF("party", "lightest", "heaviest", "length", "bar"),
        blocked_items.groupBy("shelf")
        .agg(F.min("lead"), F.max("lead"), F.max("spread"), F.min("item"))
        .toDF("shelf", "low", "high", "spread", "item"),
    )
    first_dim_bound = greatest(
        *(
            col(query_col) * col(item_col)
            for query_col in ("lightest", "heaviest")
            for item_col in ("low", "high")
        )
    )
    upper_bound = (
        first_dim_bound + col("length") * col("spread") * _BOUND_TOLERANCE_FACTOR
    )
    threshold = -col("bar.negated")
    is_candidate = (upper_bound > threshold) | (
        (upper_bound == threshold) & (col("item") <= col("bar.bar_item"))
    )
    block_pairs = (
        query_stats.crossJoin(item_stats)
        .where(is_candidate)
        .select("party", "shelf", upper_bound.alias("reach"))
    )
    bound_rank = row_number().over(
        Window.partitionBy("party").orderBy(desc("reach"), "shelf")
    )
    return block_pairs.withColumn("tile", ceil(bound_rank / branches))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _find_excluded_indices(
    excluded_items: pa.ListArray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and the positions in the sorted ``ids`` of the excluded items that occur in ``ids``."""
    items = excluded_items.flatten().to_numpy()
    positions = np.searchsorted(ids, items).clip(max=len(ids) - 1)
    is_present = ids[positions] == items
    return (
        excluded_items.value_parent_indices().to_numpy()[is_present],
        positions[is_present],
    )


def _search_item_blocks(
    queries: pa.Table, item_blocks: pa.Table, count: int
) -> pa.Table:
    """Return each query's top items that meet its threshold.

    Thresholds rise as candidates are found, so later item blocks are scored against few queries.
    """
    content = item_blocks.sort_by([("reach", "descending")])["content"].combine_chunks()
    items, item_vectors = content.flatten().flatten()
    ids, id_indices = np.unique(items.to_numpy(), return_inverse=True)
    item_vectors = _to_matrix(item_vectors)
    query_vectors = _to_matrix(queries["vector"].combine_chunks())
    first_dim = queries["lead"].to_numpy()
    tail_norms = queries["spread"].to_numpy()
    thresholds, threshold_items = (
        queries[name].to_numpy().copy() for name in ("bar_score", "bar_item")
    )
    rows, positions = _find_excluded_indices(queries["left_out"].combine_chunks(), ids)
    excluded_pairs = np.append(
        np.sort(rows * len(ids) + positions), len(queries) * len(ids)
    )

    def update_top_k(
        candidates: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        pair_ids, scores = map(np.concatenate, zip(*candidates))
        allowed = np.flatnonzero(
            excluded_pairs[np.searchsorted(excluded_pairs, pair_ids)] != pair_ids
        )
        order = allowed[
            np.lexsort(
                (pair_ids[allowed], -scores[allowed], pair_ids[allowed] // len(ids))
            )
        ]
        query_idx = pair_ids[order] // len(ids)
        ranks = np.arange(len(order)) - np.searchsorted(query_idx, query_idx)
        is_kth = ranks == count - 1
        thresholds[query_idx[is_kth]], threshold_items[query_idx[is_kth]] = (
            scores[order[is_kth]],
            ids[pair_ids[order[is_kth]] % len(ids)],
        )
        return pair_ids[order[ranks < count]], scores[order[ranks < count]]

    candidates, num_pending = [(np.empty(0, np.int64), np.empty(0))], 0
    offsets = np.cumsum(content.value_lengths().to_numpy())[:-1]
    for block_items, block_vectors in zip(
        np.split(id_indices, offsets), np.split(item_vectors, offsets)
    ):
        upper_bounds = np.maximum(
            first_dim * block_vectors[:, 0].min(), first_dim * block_vectors[:, 0].max()
        )
        upper_bounds += tail_norms * (
            np.linalg.norm(block_vectors[:, 1:], axis=1).max() * _BOUND_TOLERANCE_FACTOR
        )
        active_queries = np.flatnonzero(upper_bounds >= thresholds)
        item_matrix = block_vectors.T.copy()
        for start in range(0, len(active_queries), _QUERIES_IN_CACHE):
            batch = active_queries[start : start + _QUERIES_IN_CACHE]
            scores = query_vectors[batch] @ item_matrix
            hits = np.flatnonzero(scores >= thresholds[batch, None])
            query_idx, item_idx, scores = (
                batch[hits // len(block_items)],
                block_items[hits % len(block_items)],
                scores.ravel()[hits],
            )
            qualifies = (scores > thresholds[query_idx]) | (
                ids[item_idx] <= threshold_items[query_idx]
            )
            candidates.append(
                ((query_idx * len(ids) + item_idx)[qualifies], scores[qualifies])
            )
            num_pending += qualifies.sum()
        if num_pending > count * len(queries):
            candidates, num_pending = [update_top_k(candidates)], 0
    pair_ids, scores = update_top_k(candidates)
    return pa.table(
        {
            "asker": queries["asker"].take(pair_ids // len(ids)),
            "item": ids[pair_ids % len(ids)],
            "score": scores,
        }
    )


def _with_score_thresholds(
    queries: DataFrame,
    items: DataFrame,
    exclusions: DataFrame,
    count: int,
    shortlist: int,
) -> DataFrame:
    """Add each query's excluded items (``left_out``) and its k-th best shortlist match (``bar_score``, ``bar_item``).

    The score is negative infinity if the shortlist has fewer than ``count`` eligible items for the query.
    """
    rankings = (
        items.orderBy(desc(col("lead") + weight * col("spread")), "item")
        for weight in (0.25, 1)
    )
    shortlisted = (
        union_by_name(ranked.limit(shortlist) for ranked in rankings)
        .distinct()
        .toArrow()
        .sort_by("item")
    )
    ids = shortlisted["item"].to_numpy()
    item_vectors = np.array(shortlisted["vector"].to_pylist())

    def find_kth_best(query_vectors: pa.Array, excluded_items: pa.Array) -> pa.Array:
        scores = np.full((len(query_vectors), len(ids) + count), -np.inf)
        if len(ids):
            scores[:, : len(ids)] = _to_matrix(query_vectors) @ item_vectors.T
            scores[_find_excluded_indices(excluded_items, ids)] = -np.inf
        # argmax returns the first maximum, so ties go to the smaller item ID.
        for _ in range(count - 1):
            scores[np.arange(len(scores)), scores.argmax(axis=1)] = -np.inf
        columns = [scores.max(axis=1), np.pad(ids, (0, count))[scores.argmax(axis=1)]]
        return pa.StructArray.from_arrays(columns, ["bar_score", "bar_item"])

    @arrow_udf("bar_score double, bar_item bigint")
    def compute_thresholds(
        query_vectors: pa.Array, excluded_items: pa.Array
    ) -> pa.Array:
        batches = [
            slice(start, start + _QUERIES_IN_CACHE)
            for start in range(0, len(query_vectors), _QUERIES_IN_CACHE)
        ]
        return pa.concat_arrays(
            [
                find_kth_best(query_vectors[batch], excluded_items[batch])
                for batch in batches
            ]
        )

    exclusions_by_query = exclusions.groupBy("asker").agg(
        collect_set("item").alias("left_out")
    )
    with_thresholds = queries.join(exclusions_by_query, "asker", "left").withColumn(
        "bar", compute_thresholds("vector", "left_out")
    )
    return with_thresholds.select(*queries.columns, "left_out", "bar.*")
