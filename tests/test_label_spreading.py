"""Tests for incremental label propagation, using synthetic graphs."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import col, lit

from reelhouse.operators import graphs
from tests.support import create_df, measure_shuffle_bytes, collect_tuples


def test_incremental_propagation_matches_full_recomputation(spark, monkeypatch):
    monkeypatch.setattr(graphs, "bucket_count", lambda *_: 3)
    rng = Random(12)
    edges = [
        (member, group, rng.randint(1, 2))
        for group in range(60)
        for member in rng.sample(range(70), 3)
    ]

    def propagate_once(labels: dict[int, int], source_index: int) -> dict[int, int]:
        votes_by_node = defaultdict(Counter)
        for edge in edges:
            votes_by_node[edge[1 - source_index]][labels[edge[source_index]]] += edge[2]
        return {
            node: max(zip(votes.values(), votes))[1]
            for node, votes in votes_by_node.items()
        }

    initial_labels = {member: member for member in range(70)}
    previous = None
    expected = propagate_once(initial_labels, 0)
    while previous != expected:
        previous = expected
        expected = propagate_once(propagate_once(expected, 1), 0)

    labels_df = create_df(spark, "member int, label int", initial_labels.items())
    input_dfs = create_df(spark, "member int, group int, votes int", edges), labels_df
    assert (
        dict(
            collect_tuples(
                graphs.propagate_labels(*input_dfs, col("votes"), col("votes"), 100)
            )
        )
        == expected
    )
    assert not spark.catalog.listTables(pattern="reelhouse_*")


def test_converged_components_are_not_reshuffled_while_chain_labels_change(spark):
    chain_edges = [(group + offset, group) for group in range(12) for offset in (0, 1)]
    converged_edges = [(i, i) for i in range(100, 20_100)]
    edges_df = create_df(
        spark, "member int, group int", [*chain_edges, *converged_edges]
    )
    labels_df = create_df(
        spark,
        "member int, label int",
        {(member, member) for member, _ in [*chain_edges, *converged_edges]},
    )
    result_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: graphs.propagate_labels(edges_df, labels_df, lit(1), lit(1), 100)
    )
    assert dict(collect_tuples(result_df)) == dict.fromkeys(range(12), 12) | dict(
        converged_edges
    )
    assert shuffle_bytes < 100 * len(converged_edges)
