"""Graph algorithms implemented as iterative joins and aggregations.

A network of people is stored as bipartite ``links`` between a ``member`` and a ``group`` (a film), never as
member pairs, so the cost of an iteration is linear in the number of links regardless of group size. Every
aggregation combines map-side, and results reused by later iterations are materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from reelhouse.operators.joins import skew_aware_join, union_by_name
from reelhouse.sources.buckets import BucketedTable, bucket_count
from reelhouse.sources.scratch import (
    materialize,
    release_materialized,
    replace_materialized,
)

# Iterations within one plan reuse the shuffled links, but a long plan is slow to optimize.
_CHECKPOINT_INTERVAL = 3
_LAYERS_PER_TABLE = 6
# Iterations between vote table compactions, and the approximate number of votes per link by that point.
_TURNS_PER_TABLE, _VOTES_PER_LINK = 8, 2


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


@dataclass(frozen=True)
class BipartiteGraph:
    """A graph of ``members`` (key columns, numeric ID, ``degree``) and ``links`` (with member degree and group ``size``)."""

    members: DataFrame
    links: DataFrame

    @classmethod
    def of(
        cls, pairs: DataFrame, member_keys: Sequence[str], group_col: str
    ) -> BipartiteGraph:
        """Build a graph from distinct member-group pairs, assigning numeric member IDs to avoid shuffling strings."""
        pairs = materialize(pairs.select(*member_keys, col(group_col).alias("group")))
        degrees = pairs.groupBy(*member_keys).agg(count("*").alias("degree"))
        members = materialize(
            degrees.withColumn("member", monotonically_increasing_id())
        )
        group_sizes = pairs.groupBy("group").agg(count("*").alias("size"))
        return cls(
            members,
            materialize(
                skew_aware_join(
                    skew_aware_join(pairs, members, member_keys), group_sizes, "group"
                ).drop(*member_keys)
            ),
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node``, given edges ``(a, b)`` with 64-bit integer endpoints.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each step merges every node into the
    neighbour with the smallest hash, which removes a constant fraction of the nodes. Even a path graph needs
    only a logarithmic number of progressively cheaper steps. xxhash64 is a bijection on 64-bit integers, so
    a hash can serve as the merged node's ID. A component is identified by its final ``step`` and node.
    """
    both_directions = inline(
        array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
    )
    edges = materialize(edges.select(both_directions))
    mappings = []
    while not mappings or not edges.isEmpty():
        seed = lit(len(mappings))
        mapping = edges.groupBy("a").agg(
            F.min(least(xxhash64(seed, "a"), xxhash64(seed, "b")))
        )
        mapping = materialize(mapping.toDF("node", "merged"))
        mappings.append(mapping)
        relabelled = skew_aware_join(
            skew_aware_join(edges, mapping.toDF("a", "new_a"), "a"),
            mapping.toDF("b", "new_b"),
            "b",
        )
        contracted_edges = (
            relabelled.select("new_a", "new_b")
            .toDF("a", "b")
            .where(col("a") != col("b"))
        )
        edges = replace_materialized(edges, contracted_edges.distinct())
    release_materialized(edges)

    components = None
    for step, mapping in reversed(list(enumerate(mappings))):
        component = struct(lit(step).alias("step"), "merged")
        if components is not None:
            mapping = skew_aware_join(
                mapping, components.toDF("merged", "component"), "merged", "left"
            )
            component = coalesce("component", component)
        components = mapping.select("node", component.alias("component"))
    return components


def compute_shortest_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` to every ``member`` reachable from a source through shared groups.

    Runs a breadth-first search until the frontier is empty. A layer's neighbours are in the previous, same
    or next layer, so each step checks only two layers. Visited layers are periodically compacted into
    one table and their links are pruned, which keeps the long tail of the search cheap.
    """
    layers = [materialize(sources.select("member", lit(0).alias("distance")))]
    remaining_links = materialize(links.select("member", "group"))
    while not layers[-1].isEmpty():
        if len(layers) > _LAYERS_PER_TABLE:
            visited_layers, layers[:-1] = layers[:-1], [
                materialize(union_by_name(layers[:-1]))
            ]
            remaining_links = replace_materialized(
                remaining_links,
                skew_aware_join(remaining_links, layers[0], "member", "anti"),
            )
            release_materialized(*visited_layers)
        groups = (
            skew_aware_join(remaining_links, layers[-1], "member")
            .select("group", "distance")
            .distinct()
        )
        neighbours = skew_aware_join(remaining_links, groups, "group").select(
            "member", (col("distance") + 1).alias("distance")
        )
        layers.append(
            materialize(
                neighbours.distinct().join(union_by_name(layers[-2:]), "member", "anti")
            )
        )
    distances = materialize(union_by_name(layers))
    release_materialized(remaining_links, *layers)
    return distances


def compute_pagerank(
    graph: BipartiteGraph, iterations: int, damping: float
) -> DataFrame:
    """Return the members with their PageRank ``score``, using a member-to-group-to-member random walk."""
    uniform_score = 1 / max(graph.members.count(), 1)
    scores = checkpoint = materialize(
        graph.members.select("member", lit(uniform_score).alias("score"))
    )
    contribution = F.sum(col("score") / col("degree") / col("size")).alias("share")
    score = ((1 - damping) * uniform_score + damping * F.sum("share")).alias("score")
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoint = replace_materialized(checkpoint, scores)
        contributions = (
            skew_aware_join(graph.links, scores, "member")
            .groupBy("group")
            .agg(contribution)
        )
        scores = (
            skew_aware_join(graph.links, contributions, "group")
            .groupBy("member")
            .agg(score)
        )
    return graph.members.join(scores, "member")


def propagate_labels(
    links: DataFrame,
    initial_labels: DataFrame,
    member_weight: Column,
    group_weight: Column,
    max_iterations: int,
) -> DataFrame:
    """Run weighted label propagation to convergence and return each group's ``label``.

    Starting from the members' ``initial_labels``, groups and members alternately adopt the highest-weighted label.
    Both weights are positive integer expressions over the links, so sums and ties are exact. Every change increases
    the weight of links with matching labels, or the label itself on a tie, so no state repeats and the algorithm
    must terminate. Raises ``ConvergenceError`` if it has not converged within ``max_iterations``.

    Each side's links and received votes are kept in bucketed tables. Only nodes whose label changed send updates,
    moving their votes from the old label to the new one, so late iterations shuffle very little data.
    """
    num_buckets = bucket_count(links.sparkSession, _VOTES_PER_LINK * links.count())

    def repartition_by_node(df: DataFrame) -> DataFrame:
        return df.repartition(num_buckets, "node")

    def compute_vote_deltas(
        changes: DataFrame, outgoing_links: BucketedTable, iteration: int
    ) -> DataFrame:
        affected_links = outgoing_links.read().join(
            changes.hint("shuffle_hash"), "node"
        )
        messages = repartition_by_node(
            affected_links.select(
                col("neighbour").alias("node"), "old", "new", "weight"
            )
        )
        votes = messages.selectExpr(
            "node", "stack(2, new, weight, old, -weight) AS (label, weight)"
        )
        return _aggregate_votes(votes.where(isnotnull("label")), iteration)

    with ExitStack() as stack:

        def write_bucketed(df: DataFrame) -> BucketedTable:
            return stack.enter_context(BucketedTable(df, ["node"], num_buckets))

        member_links, group_links = (
            write_bucketed(
                repartition_by_node(
                    links.select(*endpoints, weight.cast("bigint")).toDF(
                        "node", "neighbour", "weight"
                    )
                )
            )
            for *endpoints, weight in (
                ("member", "group", member_weight),
                ("group", "member", group_weight),
            )
        )
        # A zero-weight vote seeds each member's initial label until real votes arrive.
        member_votes = write_bucketed(
            repartition_by_node(
                initial_labels.selectExpr(
                    "member AS node", "label", "0L AS weight", "'0' AS turn"
                )
            )
        )
        group_votes = write_bucketed(
            compute_vote_deltas(_find_label_changes(member_votes, 0), member_links, 0)
        )
        for iteration in range(1, max_iterations + 1):
            member_votes.append(
                compute_vote_deltas(
                    _find_label_changes(group_votes, iteration - 1),
                    group_links,
                    iteration,
                )
            )
            if iteration % _TURNS_PER_TABLE == 0:
                group_votes.replace(_aggregate_votes(group_votes.read(), iteration - 1))
            group_votes.append(
                compute_vote_deltas(
                    _find_label_changes(member_votes, iteration),
                    member_links,
                    iteration,
                )
            )
            if iteration % _TURNS_PER_TABLE == 0:
                member_votes.replace(_aggregate_votes(member_votes.read(), iteration))
            if (
                iteration % _CHECKPOINT_INTERVAL == 0 or iteration == max_iterations
            ) and _find_label_changes(group_votes, iteration).isEmpty():
                final_labels = (
                    _aggregate_votes(group_votes.read(), iteration)
                    .groupBy("node")
                    .agg(_top_weighted_label("weight"))
                )
                return materialize(final_labels.toDF("group", "label"))
    raise ConvergenceError(
        f"labels were still changing after {max_iterations} iterations"
    )


def _aggregate_votes(votes: DataFrame, iteration: int) -> DataFrame:
    """Sum vote weights per ``node`` and ``label``, and record ``iteration`` in the ``turn`` column.

    The iteration is stored as a string: a numeric literal would be inlined by codegen and force a recompile each time.
    """
    totals = votes.groupBy("node", "label").agg(F.sum("weight").alias("weight"))
    return totals.where(col("weight") != 0).withColumn("turn", lit(str(iteration)))


def _top_weighted_label(weight_col: str) -> Column:
    return expr(
        f"max(IF({weight_col} IS NULL, NULL, struct({weight_col}, label))).label"
    )


def _find_label_changes(votes: BucketedTable, iteration: int) -> DataFrame:
    """Return each ``node`` whose label changed in the latest ``iteration``, with its ``old`` (nullable) and ``new`` label."""
    affected_nodes = (
        votes.read().where(col("turn") == str(iteration)).select("node").distinct()
    )
    totals = (
        votes.read()
        .join(affected_nodes.hint("shuffle_hash"), "node", "semi")
        .groupBy("node", "label")
        .agg(
            expr(f"sum(IF(turn = '{iteration}', NULL, weight)) AS before"),
            F.sum("weight").alias("after"),
        )
    )
    top_labels = totals.groupBy("node").agg(
        _top_weighted_label("before").alias("old"),
        _top_weighted_label("after").alias("new"),
    )
    return top_labels.where("NOT old <=> new")
