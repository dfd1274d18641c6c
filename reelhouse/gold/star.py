"""Build the star schema: dimensions with dense, deterministic surrogate keys, then bridge and fact tables.

Keys depend only on Silver data. A job that builds a single bridge or the fact table can therefore compute
only the keys it needs, and they will match dimensions built from the same Silver data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    format_string,
    posexplode,
    raise_error,
    sort_array,
    struct,
)

from reelhouse.bronze.tables import LOADED_AT
from reelhouse.gold import tables
from reelhouse.gold.catalogue import (
    FILM_KEY,
    PERSON_COLUMNS,
    SilverCatalogue,
    as_companies,
    as_people,
    review_scores,
)
from reelhouse.operators.joins import skew_aware_join
from reelhouse.operators.numbering import number_rows
from reelhouse.session import run_concurrently
from reelhouse.silver.credits import COMPANY, PERSON_ROLES
from reelhouse.silver.layer import Silver, open_silver
from reelhouse.sources.buckets import clustered
from reelhouse.sources.lakehouse import Lakehouse, Table


def dimension(
    mentions: DataFrame, natural_key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Deduplicate by natural key, keeping the latest ingestion timestamp, and assign surrogate keys in key order."""
    members = mentions.groupBy(*natural_key).agg(F.max(LOADED_AT).alias(LOADED_AT))
    return number_rows(members, natural_key, surrogate_key)


def dim_movies(silver: Silver) -> DataFrame:
    """Build the film dimension with surrogate keys in ascending id order. Only the ids are sorted to assign keys."""
    keys = movie_keys(silver).withColumnRenamed("id_filme", FILM_KEY)
    return (
        SilverCatalogue(silver).films(synopsis=True).join(keys, FILM_KEY).drop(FILM_KEY)
    )


def movie_keys(silver: Silver) -> DataFrame:
    """Map each ``id_filme`` to the ``sk_movie_id`` used by ``dim_movies``, without reading other columns."""
    return number_rows(
        SilverCatalogue(silver).film_ids().drop(FILM_KEY), ["id_filme"], "sk_movie_id"
    )


def dim_genres(mentions: DataFrame) -> DataFrame:
    """Build the genre dimension with keys in name order. Genres are a small fixed set, safe to collect into one row."""
    genres = mentions.groupBy("nome_genero").agg(F.max(LOADED_AT).alias(LOADED_AT))
    sorted_genres = genres.agg(
        sort_array(collect_list(struct("nome_genero", LOADED_AT))).alias("genres")
    )
    indexed_genres = sorted_genres.select(
        posexplode("genres").alias("position", "genre")
    )
    return indexed_genres.select((col("position") + 1).alias("sk_genre_id"), "genre.*")


def dim_people(mentions: DataFrame) -> DataFrame:
    """Build the people dimension with one row per role and name, assigning surrogate keys in that order."""
    return dimension(mentions, ["tipo_pessoa", "nome_pessoa"], "sk_person_id")


def dim_companies(mentions: DataFrame) -> DataFrame:
    """Build the company dimension with surrogate keys in name order."""
    return dimension(mentions, ["nome_produtora"], "sk_company_id")


def dim_reviews(silver: Silver, keys: DataFrame) -> DataFrame:
    """Compute the review count and mean rating of each reviewed film in ``keys``. Fail if a count overflows."""
    overflow_error = raise_error(
        format_string("film %d has more reviews than dim_reviews can count", "id_filme")
    )
    scores = review_scores(silver).join(keys, "id_filme")
    summaries = scores.select(
        "sk_movie_id",
        coalesce(col("reviews").try_cast("int"), overflow_error).alias(
            "qtd_avaliacoes_usuarios"
        ),
        F.round("mean_rating", 2).alias("nota_media_usuarios"),
        LOADED_AT,
    )
    return number_rows(summaries, ["sk_movie_id"], "sk_review_id")


def build_fact_performance(silver: Silver, keys: DataFrame) -> DataFrame:
    """Join financial and audience metrics to each film in ``keys``, leaving missing metrics null."""
    catalogue = SilverCatalogue(silver)
    financials = catalogue.money(reais=True).withColumnRenamed(
        LOADED_AT, "money_loaded_at"
    )
    films = keys.withColumnRenamed("id_filme", FILM_KEY)
    metrics = films.join(financials, FILM_KEY, "left").join(
        catalogue.audience(), FILM_KEY, "left"
    )
    return metrics.withColumn(LOADED_AT, coalesce("money_loaded_at", LOADED_AT)).drop(
        FILM_KEY, "money_loaded_at"
    )


def bridge(links: DataFrame, members: DataFrame, keys: DataFrame) -> DataFrame:
    """Map distinct film-to-name links to surrogate keys, replacing the long name columns before the film ids."""
    members = members.drop(LOADED_AT)
    natural_key = [name for name in members.columns if name in links.columns]
    return skew_aware_join(
        links.join(members, natural_key).drop(*natural_key), keys, "id_filme"
    ).drop("id_filme")


@dataclass(frozen=True)
class BridgedDimension:
    """Specification of a dimension and the bridge table that links it to films."""

    dimension: Table
    bridge: Table
    links: Callable[[Silver], DataFrame]
    members: Callable[[DataFrame], DataFrame]

    def links_and_members(self, silver: Silver) -> tuple[DataFrame, DataFrame]:
        links = silver.for_reuse(self.links(silver))
        return links, self.members(links)


GENRES = BridgedDimension(
    tables.DIM_GENRES, tables.BRIDGE_GENRE, lambda silver: silver.genres(), dim_genres
)
PEOPLE = BridgedDimension(
    tables.DIM_PEOPLE,
    tables.BRIDGE_PERSON,
    lambda silver: as_people(silver.credits(PERSON_ROLES)),
    dim_people,
)
COMPANIES = BridgedDimension(
    tables.DIM_COMPANIES,
    tables.BRIDGE_COMPANY,
    lambda silver: as_companies(silver.credits([COMPANY])),
    dim_companies,
)


def rebuild_star(silver: Silver, lake: Lakehouse) -> None:
    """Rebuild the star schema. Dimensions are written first and read back to ensure referential integrity.

    The build is marked complete last, so reports never join new dimensions to stale bridges after a partial failure.
    """
    lake.create_layer("gold")
    specs = (GENRES, PEOPLE, COMPANIES)

    @cache
    def get_links(spec: BridgedDimension) -> DataFrame:
        links = silver.for_reuse(spec.links(silver))
        # Genre and company cardinality is too low to fill buckets evenly.
        return (
            stack.enter_context(clustered(links, PERSON_COLUMNS))
            if spec is PEOPLE
            else links
        )

    def write_movies() -> DataFrame:
        movies = lake.build(tables.DIM_MOVIES, lambda: dim_movies(silver))
        return movies.select("sk_movie_id", col("id_filme").cast("bigint"))

    def write_dimension(spec: BridgedDimension) -> None:
        lake.build(spec.dimension, lambda: spec.members(get_links(spec)))

    def write_bridge(spec: BridgedDimension) -> None:
        lake.build(
            spec.bridge,
            lambda: bridge(get_links(spec), lake.read(spec.dimension), keys),
        )

    with ExitStack() as stack:
        keys, *_ = run_concurrently(
            lake.spark,
            [write_movies, *(partial(write_dimension, spec) for spec in specs)],
        )
        run_concurrently(
            lake.spark,
            [
                partial(
                    lake.build, tables.DIM_REVIEWS, lambda: dim_reviews(silver, keys)
                ),
                partial(
                    lake.build,
                    tables.FACT,
                    lambda: build_fact_performance(silver, keys),
                ),
                *(partial(write_bridge, spec) for spec in specs),
            ],
        )
    lake.seal(tables.STAR_TABLES)


def _rebuild_bridge(
    spec: BridgedDimension, silver: Silver, lake: Lakehouse
) -> DataFrame:
    (links, members), keys = run_concurrently(
        lake.spark,
        [partial(spec.links_and_members, silver), partial(movie_keys, silver)],
    )
    return lake.replace(spec.bridge, bridge(links, members, keys))


def gold_dim_movies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the film dimension: one row per film id, with surrogate keys in ascending id order."""
    return Lakehouse(spark, lake_dir).replace(
        tables.DIM_MOVIES, dim_movies(open_silver(spark, data_dir))
    )


def gold_dim_genres(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the dimension of genres present in the data, with surrogate keys in name order."""
    return Lakehouse(spark, lake_dir).replace(
        tables.DIM_GENRES, dim_genres(open_silver(spark, data_dir).genres())
    )


def gold_dim_people(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the dimension of actors, directors and writers, with surrogate keys in role and name order."""
    mentions = as_people(
        open_silver(spark, data_dir).credits(PERSON_ROLES, distinct=False)
    )
    return Lakehouse(spark, lake_dir).replace(tables.DIM_PEOPLE, dim_people(mentions))


def gold_dim_companies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the production company dimension, with surrogate keys in name order."""
    mentions = as_companies(
        open_silver(spark, data_dir).credits([COMPANY], distinct=False)
    )
    return Lakehouse(spark, lake_dir).replace(
        tables.DIM_COMPANIES, dim_companies(mentions)
    )


def gold_dim_reviews(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the review count and mean rating of each reviewed film."""
    silver = open_silver(spark, data_dir)
    return Lakehouse(spark, lake_dir).replace(
        tables.DIM_REVIEWS, dim_reviews(silver, movie_keys(silver))
    )


def gold_bridge_movie_genre(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the bridge table linking films to genres."""
    return _rebuild_bridge(
        GENRES, open_silver(spark, data_dir), Lakehouse(spark, lake_dir)
    )


def gold_bridge_movie_person(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the bridge table linking films to actors, directors and writers."""
    return _rebuild_bridge(
        PEOPLE, open_silver(spark, data_dir), Lakehouse(spark, lake_dir)
    )


def gold_bridge_movie_company(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the bridge table linking films to production companies."""
    return _rebuild_bridge(
        COMPANIES, open_silver(spark, data_dir), Lakehouse(spark, lake_dir)
    )


def gold_fact_performance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the fact table of financial and audience metrics, with exactly one row per film."""
    silver = open_silver(spark, data_dir)
    return Lakehouse(spark, lake_dir).replace(
        tables.FACT, build_fact_performance(silver, movie_keys(silver))
    )
