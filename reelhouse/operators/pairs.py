"""Many-to-many and similarity joins that find matching pairs without a full cross join."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelhouse.functions.text import fingerprint
from reelhouse.operators.joins import skew_aware_join, union_by_name
from reelhouse.session import task_count
from reelhouse.sources.scratch import materialize

TILE_ROWS = 1000


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting each key into tiles of about ``tile_rows`` squared matches.

    AQE detects skew from a partition's input size, so it would leave a key with few rows but a
    large fan-out in a single task. Each side is read twice and should be cheap to read.
    """
    tagged_keys = union_by_name(
        [
            left.select(*keys, lit(True).alias("_left")),
            right.select(*keys, lit(False).alias("_left")),
        ]
    )
    counts = count_if("_left"), count_if(~col("_left"))
    grid_rows, grid_columns = (
        greatest(ceil(count / tile_rows), lit(1)) for count in counts
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        grid_rows.alias("_rows"), grid_columns.alias("_columns")
    )
    skewed_keys = materialize(grid_sizes.where(greatest("_rows", "_columns") > 1))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid_size = skew_aware_join(df, skewed_keys, keys, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted = with_grid_size.withColumn(
            salt_col, pmod(xxhash64(*df.columns), salt_col)
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        # Use an explicit partition count so that AQE does not coalesce small inputs before they fan out.
        return replicated.repartition(
            2 * task_count(df.sparkSession), *keys, "_rows", "_columns"
        )

    tile_keys = [*keys, "_rows", "_columns"]
    return (
        salt_and_replicate(left, "_rows", "_columns")
        .join(salt_and_replicate(right, "_columns", "_rows"), tile_keys)
        .drop("_rows", "_columns")
    )


def find_cooccurring_pairs(links: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return member pairs ``a`` < ``b`` with at least two ``shared`` groups, along with ``degree_a`` and ``degree_b``.

    Uses prefix filtering: members who share two groups must share one that is neither member's largest.
    Each member's largest group is therefore skipped, so the largest group overall yields no pairs and
    members with only one group drop out. One lookup per candidate pair then restores the exact count.
    """
    links = materialize(links.select("member", "group"))
    group_sizes = links.groupBy("group").agg(F.count("*").alias("size"))
    members = (
        skew_aware_join(links, group_sizes, "group")
        .groupBy("member")
        .agg(
            F.count("*").alias("degree"),
            F.max(struct("size", "group")).alias("largest"),
        )
    )
    prefixes = materialize(
        skew_aware_join(links, members, "member").where(
            col("group") != col("largest.group")
        )
    )

    def build_join_side(side: str) -> DataFrame:
        return prefixes.withColumnsRenamed(
            {"member": side, "degree": f"degree_{side}", "largest": f"largest_{side}"}
        )

    # Only the smaller of the two largest groups can be shared, so check whether the other member is in it.
    candidates = (
        tiled_join(build_join_side("a"), build_join_side("b"), ["group"], tile_rows)
        .where(col("a") < col("b"))
        .groupBy(
            "a",
            "b",
            "degree_a",
            "degree_b",
            when(col("largest_a") < col("largest_b"), col("b"))
            .otherwise(col("a"))
            .alias("member"),
            least("largest_a", "largest_b")["group"].alias("group"),
        )
        .count()
    )
    with_membership = skew_aware_join(
        candidates, links.withColumn("in_largest", lit(1)), ["member", "group"], "left"
    )
    pair_counts = with_membership.withColumn(
        "shared", col("count") + zeroifnull("in_largest")
    )
    return pair_counts.where(col("shared") >= 2).select(
        "a", "b", "shared", "degree_a", "degree_b"
    )


def _filter_shared_prefix_or_suffix(distinct_texts: DataFrame) -> DataFrame:
    """Keep texts that share a prefix or suffix with another in their block. One edit always leaves one half intact."""
    half_len, shorter_half_len = (
        shiftright(length("text") - deletions, 1) for deletions in (0, 1)
    )
    affix_hashes = [
        xxhash64("block", affix_fn("text", size))
        for affix_fn in (F.left, F.right)
        for size in (half_len, shorter_half_len)
    ]
    affix_index = distinct_texts.select(
        "form", explode(array_distinct(array(affix_hashes))).alias("half")
    )
    shared_affixes = affix_index.groupBy("half").count().where(col("count") > 1)
    return distinct_texts.join(
        skew_aware_join(affix_index, shared_affixes, "half", "semi"), "form", "semi"
    )


def _wildcard_hashes(text_col: str) -> Column:
    """Hash the text with a wildcard inserted before its first character, replacing it, before the second, and so on.

    All hashes derive from the prefix sums of one polynomial hash, so the cost is linear in the text length.
    """

    def hash_variants(value: str) -> np.ndarray:
        base = np.uint64(0x9E3779B97F4A7C15)
        wildcard = np.uint64(0x200000)
        powers = np.full(len(value) + 1, base).cumprod()
        terms = (np.frombuffer(value.encode("utf-32-le"), np.uint32) + 1) * powers[:-1]
        prefix_sums = np.insert(terms.cumsum(), 0, 0)
        with_wildcard = prefix_sums + wildcard * powers
        suffix_sums = prefix_sums[-1] - prefix_sums
        return np.insert(
            with_wildcard + suffix_sums * base,
            np.arange(1, len(with_wildcard)),
            with_wildcard[:-1] + suffix_sums[1:],
        ).view(np.int64)

    @arrow_udf("array<bigint>")
    def hash_variants_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if value is None else hash_variants(value)
                for value in texts.to_pylist()
            ],
            pa.list_(pa.int64()),
        )

    return hash_variants_udf(text_col)


def find_pairs_within_one_edit(df: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` of ``(id, block, text)`` rows in the same block that are 0 or 1 ``edits`` apart.

    Each distinct candidate text is indexed by its wildcard variants, with the wildcard replacing a character
    or inserted between two. Texts join only if they match on both sides of a wildcard, which means they
    are one edit apart, so the cost scales with the number of results rather than the block size.
    """
    df = materialize(
        df.withColumn("form", fingerprint(col("block").cast("string"), "text"))
    )
    distinct_texts = df.groupBy("form", "block", "text").count()
    variants = _filter_shared_prefix_or_suffix(distinct_texts).select(
        "form", "block", posexplode(_wildcard_hashes("text"))
    )
    variant_index = materialize(
        variants.selectExpr(
            "xxhash64(block, col) AS gap", "form", "shiftright(pos, 1) AS cut"
        )
    )
    fuzzy_matches = tiled_join(
        variant_index.toDF("gap", "form_a", "cut"),
        variant_index.drop("cut").toDF("gap", "form_b"),
        ["gap"],
        tile_rows,
    )
    fuzzy_matches = (
        fuzzy_matches.where(col("form_a") < col("form_b"))
        .groupBy("form_a", "form_b")
        .agg(F.min("cut").alias("cut"))
    )
    matches = materialize(
        fuzzy_matches.union(
            distinct_texts.where(col("count") > 1).select("form", "form", lit(0))
        )
    )

    def build_join_side(side: str) -> DataFrame:
        renamed = df.withColumnsRenamed(
            {column: f"{column}_{side}" for column in df.columns}
        )
        return skew_aware_join(renamed, matches, f"form_{side}")

    pairs = tiled_join(
        build_join_side("a"),
        build_join_side("b").drop("cut"),
        ["form_a", "form_b"],
        tile_rows,
    )
    is_canonical_pair = (col("form_a") != col("form_b")) | (col("id_a") < col("id_b"))
    # Variants were matched by hash, so verify blocks and texts to rule out collisions.
    suffix_len = greatest(length("text_a"), length("text_b")) - col("cut") - 1
    a, b = (
        struct(
            f"block_{side}",
            F.left(f"text_{side}", "cut"),
            F.right(f"text_{side}", suffix_len),
        )
        for side in "ab"
    )
    return pairs.where(
        is_canonical_pair & (a == b) & (F.abs(length("text_a") - length("text_b")) <= 1)
    ).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        col("block_a").alias("block"),
        (col("text_a") != col("text_b")).cast("int").alias("edits"),
    )
