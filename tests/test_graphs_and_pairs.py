"""Compare graph algorithms, pair searches and nearest-neighbour search with brute-force results."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelhouse.operators.graphs import (
    ConvergenceError,
    connected_components,
    compute_shortest_distances,
    propagate_labels,
)
from reelhouse.operators.inner_products import find_top_k_items
from reelhouse.operators.pairs import (
    find_cooccurring_pairs,
    tiled_join,
    find_pairs_within_one_edit,
)
from reelhouse.sources.scratch import get_checkpoint_folder
from tests.support import assert_same_rows, create_df, collect_tuples


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(1).sample(range(-(10**12), 10**12), 150)
    star = [2**63 - 1, *range(40)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        (100, 101),
        (101, 100),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {100, 101},
        set(star),
        set(chain),
    ]


def test_shortest_distances_traverse_cycle_both_ways_and_omit_unreachable_nodes(spark):
    cycle_length = 27
    cycle_edges = [
        (member % cycle_length, group)
        for group in range(cycle_length)
        for member in (group, group + 1)
    ]
    hub_edges = [(member, 100) for member in (7, *range(200, 230))]
    edges_df = create_df(
        spark,
        "member int, group int",
        [*cycle_edges, *hub_edges, (300, 101), (301, 101)],
    )
    expected = {
        member: min(member, cycle_length - member) for member in range(cycle_length)
    } | dict.fromkeys(range(200, 230), 8)
    initial_checkpoint_count = len(get_checkpoint_folder(spark).entries())
    assert_same_rows(
        collect_tuples(
            compute_shortest_distances(edges_df, create_df(spark, "member int", [(0,)]))
        ),
        list(expected.items()),
    )
    assert len(get_checkpoint_folder(spark).entries()) == initial_checkpoint_count + 1


def test_label_propagation_converges_or_raises_at_iteration_limit(spark):
    edges_df = create_df(
        spark,
        "member int, group int",
        [(group + offset, group) for group in range(14) for offset in (0, 1)],
    )
    labels_df = create_df(spark, "member int, label int", [(i, i) for i in range(15)])
    assert set(
        collect_tuples(
            propagate_labels(edges_df, labels_df, lit(1), lit(1), 100), "label"
        )
    ) == {(14,)}
    with pytest.raises(ConvergenceError):
        propagate_labels(edges_df, labels_df, lit(1), lit(1), 3)


@pytest.mark.parametrize("shortlist", [2, 40])
def test_top_k_items_are_exact_with_exclusions_and_ties(spark, shortlist):
    rng = np.random.default_rng(6)
    query_vectors, item_vectors = (
        rng.integers(-2, 3, (row_count, 4)).astype(float) for row_count in (101, 100)
    )
    excluded_pairs = {
        (query_id, item)
        for query_id in range(101)
        for item in rng.permutation(100)[:query_id].tolist()
    }
    rankings = np.argsort(
        -query_vectors @ item_vectors.T, axis=1, kind="stable"
    ).tolist()
    filtered_rankings = [
        [item for item in ranking if (query_id, item) not in excluded_pairs]
        for query_id, ranking in enumerate(rankings)
    ]
    top_k_df = find_top_k_items(
        create_df(
            spark, "asker int, vector array<double>", enumerate(query_vectors.tolist())
        ),
        create_df(
            spark, "item bigint, vector array<double>", enumerate(item_vectors.tolist())
        ),
        create_df(spark, "asker int, item bigint", excluded_pairs),
        count=4,
        shortlist=shortlist,
        branches=5,
    )
    expected = [
        (query_id, rank, item)
        for query_id, ranking in enumerate(filtered_rankings)
        for rank, item in enumerate(ranking[:4], 1)
    ]
    assert sorted(collect_tuples(top_k_df, "asker", "place", "item")) == expected


def test_tiled_join_matches_inner_join(spark):
    left_df = create_df(
        spark,
        "key int, a int",
        [(i % 2 and i % 5, i // 2) for i in range(40)] + [(None, 0), (8, 0)],
    )
    right_df = create_df(
        spark, "key int, b int", [(i % 3, i) for i in range(25)] + [(None, 0), (9, 0)]
    )
    assert_same_rows(
        collect_tuples(tiled_join(left_df, right_df, ["key"], tile_rows=3)),
        collect_tuples(left_df.join(right_df, "key")),
    )


def test_cooccurrence_counts_are_exact_with_skewed_groups(spark):
    rng = Random(2)
    groups = [
        rng.sample(range(90), size)
        for size in (80, 30, 30, *(rng.randint(1, 6) for _ in range(40)))
    ]
    groups_by_member = {
        member: {group_id for group_id, group in enumerate(groups) if member in group}
        for member in range(90)
    }
    expected = [
        (
            a,
            b,
            len(groups_by_member[a] & groups_by_member[b]),
            len(groups_by_member[a]),
            len(groups_by_member[b]),
        )
        for a, b in combinations(range(90), 2)
        if len(groups_by_member[a] & groups_by_member[b]) >= 2
    ]
    memberships = [
        (member, group_id)
        for member, group_ids in groups_by_member.items()
        for group_id in group_ids
    ]
    assert_same_rows(
        collect_tuples(
            find_cooccurring_pairs(
                create_df(spark, "member int, group int", memberships), tile_rows=8
            )
        ),
        expected,
    )


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_finds_each_pair_within_one_edit_exactly_once(spark):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product("aé😀", repeat=length)
    ]
    rng = Random(3)
    rows = [
        (i, rng.choice([1, 1, 2]), text)
        for i, text in enumerate([*texts, *texts[:9], *["aa"] * 7])
    ]
    expected = [
        (a[0], b[0], a[1], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) <= 1
    ]
    pairs_df = find_pairs_within_one_edit(
        create_df(spark, "id int, block int, text string", rows), tile_rows=3
    )
    assert_same_rows(collect_tuples(pairs_df), expected)


def test_edit_distance_matching_does_not_truncate_long_strings(spark):
    text = "".join(Random(4).choices("abcé", k=100_000))
    rows = [
        (1, 1, text),
        (2, 1, text[:90_000] + text[90_001:]),
        (3, 1, text[:-2] + "xy"),
    ]
    assert collect_tuples(
        find_pairs_within_one_edit(
            create_df(spark, "id int, block int, text string", rows)
        )
    ) == [(1, 2, 1, 1)]


def unit_vectors(points: np.ndarray) -> np.ndarray:
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def exact_neighbours(vectors: np.ndarray) -> list[tuple]:
    similarities = np.round(vectors.astype(float) @ vectors.astype(float).T, 6)
    np.fill_diagonal(similarities, -2)
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :3].tolist()
    return [
        (query_id, rank, neighbour)
        for query_id, neighbours in enumerate(nearest)
        for rank, neighbour in enumerate(neighbours, 1)
    ]
