"""Blocked matrix factorisation using alternating least squares (ALS).

The ratings are stored twice, bucketed by user and by item, and are not shuffled again. Only factors are shuffled,
once per block that needs them. A skewed key with too many ratings for one block is split across all blocks: its
normal equations are additive, so each block sends partial sums and the receiving blocks aggregate them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from reelhouse.session import run_concurrently
from reelhouse.sources.buckets import Blocks, BucketedTable, bucket_count
from reelhouse.sources.scratch import materialize, release_materialized
from reelhouse.sources.shipping import ship_library

# Schema of the chunks sent to a block: keys with their factors, or split keys with partial normal equations.
_CHUNK_DDL = "block bigint, split boolean, keys array<bigint>, values array<double>"
_KEYS_PER_CHUNK = 1024


def factorise(
    ratings: DataFrame,
    init_factors: Callable[[str], list[Column]],
    iterations: int,
    reg_param: float,
    num_blocks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return user and item factors as ``(key, factors)``, given materialized ``(user, item, rating)`` rows.

    User and item IDs are 64-bit integers. ``init_factors`` maps an item column name to the initial factors, and
    ``reg_param`` is the L2 regularisation strength per rating. ``num_blocks`` only affects performance.
    """
    spark = ratings.sparkSession
    num_ratings = ratings.count()
    ship_library(spark)
    layout = Blocks(spark, num_blocks or bucket_count(spark, num_ratings))
    solver = _BlockSolver(len(init_factors("other")), reg_param, layout.labels)

    def build_skew_predicate(key: str) -> Column:
        skewed_keys = (
            ratings.groupBy(key)
            .count()
            .where(col("count") > num_ratings / layout.count / 2)
            .collect()
        )
        return col(key).isin([row[key] for row in skewed_keys])

    is_skewed = dict(
        zip(
            ("user", "item"),
            run_concurrently(
                spark,
                [
                    lambda: build_skew_predicate("user"),
                    lambda: build_skew_predicate("item"),
                ],
            ),
        )
    )

    def write_rating_blocks(key: str, other: str) -> BucketedTable:
        block_cols = (
            layout.of(when(is_skewed[a], col(b)).otherwise(col(a)))
            for a, b in ((key, other), (other, key))
        )
        blocked_ratings = ratings.select(
            *block_cols, is_skewed[key], key, other, "rating"
        )
        return layout.store(
            blocked_ratings.toDF("block", "opposite", "split", "key", "other", "rating")
        )

    def update_factors(rating_blocks: BucketedTable, chunks: DataFrame) -> DataFrame:
        incoming = chunks.where("block >= 0").groupBy("block")
        return (
            rating_blocks.read()
            .groupBy("block")
            .cogroup(incoming)
            .applyInArrow(lambda a, b: solver.fit(a, b), _CHUNK_DDL)
        )

    def unpack_factors(chunks: DataFrame) -> DataFrame:
        results = chunks.where("block < 0").groupBy("block")
        return results.applyInArrow(
            lambda block_chunks: solver.unpack(block_chunks),
            "key bigint, factors array<double>",
        )

    with write_rating_blocks("user", "item") as by_user, write_rating_blocks(
        "item", "user"
    ) as by_item:
        required_items = by_user.read().select("block", "other").distinct()
        item_chunks = required_items.select(
            "block", lit(False), array("other"), array(init_factors("other"))
        )
        item_chunks = item_chunks.toDF("block", "split", "keys", "values")
        for _ in range(iterations):
            item_chunks = update_factors(by_item, update_factors(by_user, item_chunks))
        item_chunks = materialize(item_chunks)
        results = [
            materialize(chunks.where("block < 0"))
            for chunks in (update_factors(by_user, item_chunks), item_chunks)
        ]
    release_materialized(item_chunks)
    return unpack_factors(results[0]), unpack_factors(results[1])


@dataclass(frozen=True)
class _BlockSolver:
    """Builds and solves the ALS normal equations for one block."""

    width: int
    shrinkage: float
    labels: list[int]

    def fit(self, ratings: pa.Table, chunks: pa.Table) -> pa.Table:
        """Fit this block's keys and return chunks for the opposite blocks, plus result copies under a negative block ID."""
        if not len(ratings):
            return chunks.slice(0, 0)
        other_keys, other_factors = self._received(chunks)
        keys, first_indices, key_indices = np.unique(
            ratings["key"].to_numpy(), return_index=True, return_inverse=True
        )
        features = other_factors.T.take(
            np.searchsorted(other_keys, ratings["other"].to_numpy()), axis=1
        )
        rating = ratings["rating"].to_numpy()
        terms = [(rating, row) for row in features] + [
            (features[a], features[b]) for a, b in zip(*np.tril_indices(self.width))
        ]
        sums = np.stack(
            [
                np.bincount(key_indices),
                *(np.bincount(key_indices, a * b) for a, b in terms),
            ]
        ).T
        is_split = ratings["split"].to_numpy()[first_indices]
        opposite_blocks = ratings["opposite"].to_numpy()
        factors = self._solved(sums)
        is_unsplit = ~is_split

        batches = list(
            _to_chunk_batches(
                -1 - ratings["block"][0].as_py(),
                False,
                keys[is_unsplit],
                factors[is_unsplit],
            )
        )
        order = np.argsort(opposite_blocks)
        block_ids, starts = np.unique(opposite_blocks[order], return_index=True)
        for block_id, required in zip(
            block_ids, np.split(key_indices[order], starts[1:])
        ):
            required = is_unsplit & (np.bincount(required, minlength=len(keys)) > 0)
            batches += _to_chunk_batches(
                block_id, False, keys[required], factors[required]
            )
        for block_id in (-1, *self.labels):
            batches += _to_chunk_batches(block_id, True, keys[is_split], sums[is_split])
        return pa.Table.from_batches(batches)

    def unpack(self, chunks: pa.Table) -> pa.Table:
        keys, factors = self._received(chunks)
        offsets = np.arange(len(keys) + 1) * self.width
        return pa.table(
            {"key": keys, "factors": pa.ListArray.from_arrays(offsets, factors.ravel())}
        )

    def _received(self, chunks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode incoming chunks into sorted keys and their factors."""

        def flatten_chunks(is_split: bool) -> list[np.ndarray]:
            selected = chunks.filter(chunks["split"].to_numpy() == is_split)
            return [
                selected[name].combine_chunks().flatten().to_numpy()
                for name in ("keys", "values")
            ]

        (unsplit_keys, factors), (split_keys, partial_sums) = flatten_chunks(
            False
        ), flatten_chunks(True)
        split_keys, key_indices = np.unique(split_keys, return_inverse=True)
        sums = np.zeros((len(split_keys), (self.width + 1) * (self.width + 2) // 2))
        np.add.at(sums, key_indices, partial_sums.reshape(-1, sums.shape[1]))
        keys = np.concatenate([unsplit_keys, split_keys])
        order = np.argsort(keys)
        return (
            keys[order],
            np.concatenate([factors.reshape(-1, self.width), self._solved(sums)])[
                order
            ],
        )

    def _solved(self, sums: np.ndarray) -> np.ndarray:
        counts, rhs, lower_triangle = np.split(sums, [1, 1 + self.width], axis=1)
        rows, columns = np.tril_indices(self.width)
        matrices = np.empty((len(sums), self.width, self.width))
        matrices[:, rows, columns] = matrices[:, columns, rows] = (
            lower_triangle + counts * self.shrinkage * (rows == columns)
        )
        return np.linalg.solve(matrices, rhs[..., None])[..., 0]


def _to_chunk_batches(
    block_id: int, is_split: bool, keys: np.ndarray, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if len(keys):
        offsets = np.append(np.arange(0, len(keys), _KEYS_PER_CHUNK), len(keys))
        yield pa.record_batch(
            {
                "block": np.full(len(offsets) - 1, block_id),
                "split": np.full(len(offsets) - 1, is_split),
                "keys": pa.ListArray.from_arrays(offsets, keys),
                "values": pa.ListArray.from_arrays(
                    offsets * values.shape[1], values.ravel()
                ),
            }
        )
