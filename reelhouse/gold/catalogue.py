"""Catalogue views of films, metrics, genres and credits, used by all reports.

All views share the join key ``film_key``, which has the same sort order as the film id. It is the surrogate
key when reading the star schema and the film id itself when reading Silver, so queries that run before
the star schema is built avoid the cost of generating surrogate keys and bridge tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnotnull, sort_array

from reelhouse.bronze.tables import LOADED_AT
from reelhouse.functions.numbers import exact_mean
from reelhouse.gold import tables
from reelhouse.operators.joins import skew_aware_join
from reelhouse.operators.survivors import keep_latest
from reelhouse.silver.credits import COMPANY, PERSON_ROLES
from reelhouse.silver.engagement import AUDIENCE_COLUMNS
from reelhouse.silver.layer import Silver, open_silver
from reelhouse.silver.tables import MOVIES
from reelhouse.sources.lakehouse import Lakehouse, Table
from reelhouse.sources.scratch import materialize

FILM_KEY = "film_key"
FILM_ATTRIBUTES = (
    "titulo",
    "data_lancamento",
    "ano_lancamento",
    "duracao_minutos",
    "idioma_original",
    "status_filme",
)
DOLLAR_COLUMNS = ("orcamento_usd", "receita_usd", "lucro_usd")
REAIS_COLUMNS = ("orcamento_brl", "receita_brl", "lucro_brl")
PERSON_COLUMNS = ("nome_pessoa", "tipo_pessoa")


class Catalogue(ABC):
    """Views keyed by ``film_key``. Views other than ``films`` and ``film_ids`` may contain orphan keys."""

    @abstractmethod
    def film_ids(self) -> DataFrame:
        """Return each film's key and numeric ``id_filme``."""

    @abstractmethod
    def films(self, synopsis: bool = False) -> DataFrame:
        """Return one row per film with its key, numeric id, attributes and ingestion timestamp."""

    @abstractmethod
    def money(self, reais: bool = False) -> DataFrame:
        """Return budget, revenue and profit, with at most one row per key."""

    @abstractmethod
    def audience(self) -> DataFrame:
        """Return popularity, site ratings and vote counts, with at most one row per key."""

    @abstractmethod
    def genres(self) -> DataFrame:
        """Return one row per key and ``nome_genero``."""

    @abstractmethod
    def people(self, roles: Iterable[str] = PERSON_ROLES) -> DataFrame:
        """Return one row per key, ``nome_pessoa`` and ``tipo_pessoa``."""

    @abstractmethod
    def companies(self) -> DataFrame:
        """Return one row per key and ``nome_produtora``."""

    def of_films(self, view: DataFrame, one_per_film: bool = False) -> DataFrame:
        """Filter a view to catalogue films. A view with one row per film has no skew and keeps its partitioning."""
        film_keys = self.film_ids().select(FILM_KEY)
        return (
            view.join(film_keys, FILM_KEY, "semi")
            if one_per_film
            else skew_aware_join(view, film_keys, FILM_KEY, "semi")
        )

    def for_reuse(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame where needed to make repeated reads cheap."""
        return materialize(df)

    def genre_lists(self) -> DataFrame:
        """Collect each key's ``genres`` into a sorted array, bounded in size by the number of known genres."""
        return (
            self.genres()
            .groupBy(FILM_KEY)
            .agg(sort_array(collect_list("nome_genero")).alias("genres"))
        )


class SilverCatalogue(Catalogue):
    """Silver-backed catalogue keyed by film id. Deduplicates equivalent ids such as '12' and '12.0'."""

    def __init__(self, silver: Silver) -> None:
        self._silver = silver

    def film_ids(self) -> DataFrame:
        return (
            _key_by_film_id(self._silver.film_ids(MOVIES))
            .distinct()
            .withColumn("id_filme", col(FILM_KEY))
        )

    def films(self, synopsis: bool = False) -> DataFrame:
        attributes = [*FILM_ATTRIBUTES, "sinopse"] if synopsis else FILM_ATTRIBUTES
        movies = _key_by_film_id(self._silver.movies(prose=synopsis)).select(
            FILM_KEY, *attributes, LOADED_AT
        )
        return keep_latest(movies, [FILM_KEY], LOADED_AT).withColumn(
            "id_filme", col(FILM_KEY)
        )

    def money(self, reais: bool = False) -> DataFrame:
        return _key_by_film_id(self._silver.best_figures(reais)).drop(
            "margem_lucro_percentual"
        )

    def audience(self) -> DataFrame:
        return keep_latest(
            _key_by_film_id(self._silver.engagement()), [FILM_KEY], LOADED_AT
        )

    def genres(self) -> DataFrame:
        return _key_by_film_id(self._silver.genres())

    def people(self, roles: Iterable[str] = PERSON_ROLES) -> DataFrame:
        return as_people(_key_by_film_id(self._silver.credits(roles)))

    def companies(self) -> DataFrame:
        return as_companies(_key_by_film_id(self._silver.credits([COMPANY])))


class StarCatalogue(Catalogue):
    """Catalogue backed by the persisted star schema."""

    def __init__(self, lake: Lakehouse) -> None:
        self._lake = lake

    def film_ids(self) -> DataFrame:
        return self.films().select(FILM_KEY, "id_filme")

    def films(self, synopsis: bool = False) -> DataFrame:
        films = self._read(tables.DIM_MOVIES).withColumn(
            "id_filme", col("id_filme").cast("bigint")
        )
        return films if synopsis else films.drop("sinopse")

    def money(self, reais: bool = False) -> DataFrame:
        return self._read(tables.FACT).select(
            FILM_KEY, *DOLLAR_COLUMNS, *(REAIS_COLUMNS if reais else ())
        )

    def audience(self) -> DataFrame:
        return self._read(tables.FACT).select(FILM_KEY, *AUDIENCE_COLUMNS)

    def genres(self) -> DataFrame:
        return self._across(tables.BRIDGE_GENRE, tables.DIM_GENRES)

    def people(self, roles: Iterable[str] = PERSON_ROLES) -> DataFrame:
        return self._across(tables.BRIDGE_PERSON, tables.DIM_PEOPLE).where(
            col("tipo_pessoa").isin(*roles)
        )

    def companies(self) -> DataFrame:
        return self._across(tables.BRIDGE_COMPANY, tables.DIM_COMPANIES)

    def of_films(self, view: DataFrame, one_per_film: bool = False) -> DataFrame:
        return view

    def for_reuse(self, df: DataFrame) -> DataFrame:
        return df

    def _read(self, table: Table) -> DataFrame:
        return self._lake.read(table).withColumnRenamed("sk_movie_id", FILM_KEY)

    def _across(self, bridge: Table, dimension: Table) -> DataFrame:
        join_keys = tables.PRIMARY_KEYS[dimension]
        return skew_aware_join(
            self._read(bridge), self._read(dimension).drop(LOADED_AT), join_keys
        ).drop(*join_keys)


def open_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Open the catalogue from the highest complete layer in ``data_dir``: Gold, Silver or Bronze."""
    lake = Lakehouse(spark, data_dir)
    if lake.is_sealed(tables.STAR_TABLES):
        return StarCatalogue(lake)
    return SilverCatalogue(open_silver(spark, data_dir))


def extend(films: DataFrame, *views: DataFrame) -> DataFrame:
    """Left join each view to the films on ``film_key``. Views must have at most one row per film."""
    for view in views:
        films = films.join(view.drop(LOADED_AT), FILM_KEY, "left")
    return films


def review_scores(silver: Silver) -> DataFrame:
    """Aggregate the ``reviews`` count, exact ``mean_rating`` and latest ingestion timestamp by ``id_filme``."""
    return (
        silver.ratings()
        .groupBy("id_filme")
        .agg(
            count("*").alias("reviews"),
            exact_mean("nota_usuario").alias("mean_rating"),
            F.max(LOADED_AT).alias(LOADED_AT),
        )
    )


def as_people(credits: DataFrame) -> DataFrame:
    """Rename Silver credit columns to match the people dimension."""
    return credits.withColumnsRenamed(
        {"nome_entidade": "nome_pessoa", "tipo_entidade": "tipo_pessoa"}
    )


def as_companies(credits: DataFrame) -> DataFrame:
    """Rename the Silver entity name column to match the company dimension and drop the entity type."""
    return credits.withColumnRenamed("nome_entidade", "nome_produtora").drop(
        "tipo_entidade"
    )


def _key_by_film_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id_filme", FILM_KEY).where(isnotnull(FILM_KEY))
