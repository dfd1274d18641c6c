"""Collaboration graph of people who worked on the same catalogue films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    struct,
    xxhash64,
)

from reelhouse.gold.catalogue import FILM_KEY, PERSON_COLUMNS, Catalogue, open_catalogue
from reelhouse.operators.graphs import (
    BipartiteGraph,
    compute_shortest_distances,
    compute_pagerank,
    propagate_labels,
)
from reelhouse.operators.joins import skew_aware_join
from reelhouse.operators.numbering import number_rows
from reelhouse.operators.pairs import find_cooccurring_pairs
from reelhouse.silver.credits import ACTOR
from reelhouse.sources.scratch import materialize

# Above these degrees, a person's or film's total vote weight is capped and divided among its edges.
# Otherwise a few high-degree nodes would merge everyone into a single community.
CAREER_SIZE_FLOOR = 10
CREW_SIZE_FLOOR = 25


def _get_actor_film_edges(catalogue: Catalogue) -> DataFrame:
    return (
        catalogue.of_films(catalogue.people([ACTOR]))
        .select("nome_pessoa", FILM_KEY)
        .toDF("member", "group")
    )


def frequent_costars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor pairs who share at least two films, with the Jaccard similarity of their filmographies."""
    shared = col("shared")
    return find_cooccurring_pairs(
        _get_actor_film_edges(open_catalogue(spark, data_dir))
    ).select(
        col("a").alias("actor_a"),
        col("b").alias("actor_b"),
        shared.alias("shared_films"),
        (shared / (col("degree_a") + col("degree_b") - shared)).alias("overlap"),
    )


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's distance, via shared films, from the actor with the most films; null if unreachable."""
    edges = materialize(_get_actor_film_edges(open_catalogue(spark, data_dir)))
    actors = edges.groupBy("member").count()
    distances = compute_shortest_distances(
        edges, actors.orderBy(desc("count"), "member").limit(1)
    )
    return actors.join(distances, "member", "left").select(
        col("member").alias("nome_pessoa"), "distance"
    )


def people_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each actor, director and writer in the collaboration graph. Scores sum to 1."""
    catalogue = open_catalogue(spark, data_dir)
    graph = BipartiteGraph.of(
        catalogue.of_films(catalogue.people()), PERSON_COLUMNS, FILM_KEY
    )
    return compute_pagerank(graph, iterations, damping).select(
        *PERSON_COLUMNS, col("degree").alias("films"), "score"
    )


def _inverse_count_weight(count_column: str, min_count: int) -> Column:
    return ceil(1_000_000 / greatest(count_column, lit(min_count)))


def collaboration_communities(
    spark: SparkSession, data_dir: str, max_iterations: int = 1000
) -> DataFrame:
    """Detect communities of frequent collaborators using label propagation over shared films.

    Return one row per name, regardless of role. ``community_id`` numbers communities by descending size, and
    ``inside_share`` is the fraction of a person's films that belong to their community. Propagation runs until no
    film changes label; the job fails if it does not converge within ``max_iterations``.
    """
    catalogue = open_catalogue(spark, data_dir)
    credits = (
        catalogue.of_films(catalogue.people())
        .select("nome_pessoa", FILM_KEY)
        .distinct()
    )
    graph = BipartiteGraph.of(credits, ["nome_pessoa"], FILM_KEY)
    person_weight = _inverse_count_weight("degree", CAREER_SIZE_FLOOR)
    film_weight = _inverse_count_weight("size", CREW_SIZE_FLOOR)

    # People with one film would only reinforce that film's label, so assign their community after propagation.
    has_multiple_films = col("degree") > 1
    initial_labels = graph.members.where(has_multiple_films).select(
        "member", xxhash64("nome_pessoa").alias("label")
    )
    film_labels = propagate_labels(
        graph.links.where(has_multiple_films),
        initial_labels,
        person_weight,
        film_weight,
        max_iterations,
    )
    assignments = (
        skew_aware_join(graph.links, film_labels, "group", "left")
        .groupBy("member", coalesce("label", xxhash64("group")).alias("label"))
        .agg(F.sum(film_weight).alias("weight"), count("*").alias("inside"))
        .groupBy("member")
        .agg(F.max(struct("weight", "label", "inside")).alias("choice"))
    )
    people = materialize(
        graph.members.join(assignments, "member").select(
            "nome_pessoa", "degree", "choice.*"
        )
    )
    communities = people.groupBy("label").agg(
        count("*").alias("community_size"), F.min("nome_pessoa").alias("name")
    )
    numbered = number_rows(
        communities, [desc("community_size"), "name"], "community_id"
    )
    return skew_aware_join(people, numbered, "label").select(
        "nome_pessoa",
        "community_id",
        "community_size",
        col("degree").alias("films"),
        (col("inside") / col("degree")).alias("inside_share"),
    )
