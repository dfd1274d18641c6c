"""Exact Hamming range search over 64-bit fingerprints using vantage-point trees.

Each node partitions fingerprints by distance to its vantage point. By the triangle inequality, two fingerprints'
distances to that point differ by at most their distance to each other. Across tasks, this bound determines which
fingerprints near a boundary must be replicated to both shards; within a task, it determines which branches to prune.

Distances between hashes concentrate around their mean, so an overlap as wide as the search radius would replicate
two fifths of a shard at every level. Shards are therefore built from a small forest. Each tree measures distance on
its own block of bits, with enough blocks that every matching pair differs by at most one bit in one of them.
The overlap is then one bit wide, and every matching pair is still co-located in at least one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    bit_count,
    ceil,
    col,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from reelhouse.operators.joins import skew_aware_join
from reelhouse.sources.scratch import materialize
from reelhouse.sources.shipping import ship_library

_LEAF_SIZE = 64

type Pairs = tuple[np.ndarray, np.ndarray]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the components formed by distinct fingerprints within ``max_distance``.

    Each shard finds its exact pairs and emits only their spanning forest, so a dense cluster's edge count
    is linear in its size.
    """
    ship_library(fingerprints.sparkSession)

    def search_tile(tile: pa.Table) -> pa.Table:
        values = np.sort(tile["fingerprint"].to_numpy())
        roots = _find_component_roots(
            len(values),
            find_pairs_within_distance(values.view(np.uint64), max_distance),
        )
        is_non_root = roots != np.arange(len(values))
        return pa.table({"a": values[is_non_root], "b": values[roots[is_non_root]]})

    tiles = _tile_skewed_shards(
        _assign_shards(fingerprints, max_distance, shard_size), 2 * shard_size
    )
    return (
        tiles.groupBy("shard", "tile")
        .applyInArrow(search_tile, "a long, b long")
        .distinct()
    )


def find_pairs_within_distance(
    values: np.ndarray, max_distance: int
) -> Iterator[Pairs]:
    """Yield the indices of every pair within ``max_distance`` exactly once, batched by leaf.

    The tree is searched as it is built. Each node holds its ``members`` and the ``candidates`` from
    earlier branches that have not yet been pruned by the triangle inequality.
    """
    stack = [(np.arange(len(values)), np.arange(0))]
    while stack:
        members, candidates = stack.pop()
        if len(members) <= _LEAF_SIZE:
            targets = np.concatenate([members, candidates])
            is_match = (
                np.bitwise_count(values[members, None] ^ values[targets])
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_match), max(len(targets), 1))
            yield members[left[left < right]], targets[right[left < right]]
            continue
        pivot = values[members[0]]
        distances = np.bitwise_count(values[members] ^ pivot).astype(np.int8)
        inner, outer = np.array_split(np.argsort(distances, kind="stable"), 2)
        inner_max = distances[inner[-1]] + max_distance
        outer_min = distances[outer[0]] - max_distance
        outer_candidates = np.concatenate([candidates, members[inner]])
        stack.append(
            (
                members[inner],
                candidates[np.bitwise_count(values[candidates] ^ pivot) <= inner_max],
            )
        )
        stack.append(
            (
                members[outer],
                outer_candidates[
                    np.bitwise_count(values[outer_candidates] ^ pivot) >= outer_min
                ],
            )
        )


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return one row for each fingerprint and ``shard`` it belongs to.

    A node's vantage point is a hash of its path, and its radius is half the block width, the median distance to
    a random point. The upper levels therefore need no fitting, and a near-duplicate cluster cannot unbalance them.
    """
    num_trees = max_distance // 2 + 1
    width = 64 // num_trees
    overlap_ratio = math.comb(width, width // 2) / 2**width
    depth = math.ceil(
        math.log(max(fingerprints.count() / shard_size, 1), 2 / (1 + overlap_ratio))
    )
    block_mask = expr(
        f"shiftleft(shiftrightunsigned(-1L, {64 - width}), tree * {width})"
    )

    def get_children(node: Column) -> Column:
        distance = bit_count(col("fingerprint").bitwiseXOR(node).bitwiseAND(block_mask))
        conditions = (distance <= width // 2, distance >= width // 2)
        return array_compact(
            array(
                *(
                    when(cond, xxhash64(node, lit(i)))
                    for i, cond in enumerate(conditions)
                )
            )
        )

    levels = array_repeat(lit(0), min(depth, width))
    root = array(xxhash64("tree"))
    leaves = aggregate(
        levels, root, lambda nodes, _: flatten(transform(nodes, get_children))
    )
    per_tree = fingerprints.withColumn(
        "tree", explode(sequence(lit(0), lit(num_trees - 1)))
    )
    return per_tree.select("fingerprint", explode(leaves).alias("shard"))


def _tile_skewed_shards(shards: DataFrame, bucket_size: int) -> DataFrame:
    """Split skewed shards into hash buckets with one ``tile`` per bucket pair, so no task gets a whole cluster."""
    bucket_counts = shards.groupBy("shard").agg(
        ceil(count("*") / bucket_size).alias("parts")
    )
    with_counts = skew_aware_join(
        shards, materialize(bucket_counts.where("parts > 1")), "shard", "left"
    ).fillna({"parts": 1})
    replicated = with_counts.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    bucket = pmod(xxhash64("fingerprint"), "parts")
    tile = least(bucket, "other") * col("parts") + greatest(bucket, "other")
    return replicated.select("shard", tile.alias("tile"), "fingerprint")


def _find_component_roots(num_nodes: int, pairs: Iterator[Pairs]) -> np.ndarray:
    """Map each index to the smallest index in its connected component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    for left, right in pairs:
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    return roots
