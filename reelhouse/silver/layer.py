"""Rebuild the Silver layer and read it, either from stored tables or derived from Bronze."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelhouse.bronze.tables import (
    CATALOGUE_COLUMNS,
    LOADED_AT,
    QUOTES,
    Bronze,
    film_id,
)
from reelhouse.session import run_concurrently
from reelhouse.silver import tables
from reelhouse.silver.credits import (
    CREDIT_KEY,
    ROLE_COLUMNS,
    extract_credited_names,
    credits,
    genres,
    deduplicate_credits,
)
from reelhouse.silver.engagement import engagement
from reelhouse.silver.financials import (
    dollar_figures,
    financials,
    deduplicate_financials,
    with_brl_amounts,
)
from reelhouse.silver.movies import movie_info
from reelhouse.silver.rates import get_closing_quotes, build_daily_rates, latest_rate
from reelhouse.silver.reviews import cleaned_review_columns, ratings, reviews
from reelhouse.sources.buckets import clustered
from reelhouse.sources.lakehouse import Lakehouse, Table
from reelhouse.sources.scratch import materialize

# Approximate number of names per raw credits row. Used only to size the buckets.
_TYPICAL_MENTION_COUNT = 10


def rebuild_silver(bronze: Bronze, lake: Lakehouse) -> None:
    """Rebuild the seven Silver tables concurrently, except that financials wait for this run's exchange rates.

    The layer is sealed (marked complete) last, so readers never mix tables from different runs.
    """
    lake.create_layer("silver")

    def build_rates_and_financials() -> None:
        rates = lake.build(tables.RATES, lambda: build_daily_rates(bronze[QUOTES]))
        lake.build(
            tables.FINANCIALS, lambda: financials(bronze["movies_financials"], rates)
        )

    def get_distinct_reviews() -> DataFrame:
        return reviews(
            stack.enter_context(
                clustered(bronze["movies_reviews"], CATALOGUE_COLUMNS["movies_reviews"])
            )
        )

    def get_distinct_credits() -> DataFrame:
        raw = bronze["credits_and_tags"]
        bucketed_names = clustered(
            extract_credited_names(raw),
            CREDIT_KEY,
            _TYPICAL_MENTION_COUNT * raw.count(),
        )
        return deduplicate_credits(stack.enter_context(bucketed_names))

    with ExitStack() as stack:
        run_concurrently(
            lake.spark,
            [
                build_rates_and_financials,
                partial(lake.build, tables.REVIEWS, get_distinct_reviews),
                partial(lake.build, tables.CREDITS, get_distinct_credits),
                partial(
                    lake.build,
                    tables.GENRES,
                    lambda: genres(bronze["credits_and_tags"]),
                ),
                partial(
                    lake.build, tables.MOVIES, lambda: movie_info(bronze["movies_info"])
                ),
                partial(
                    lake.build,
                    tables.ENGAGEMENT,
                    lambda: engagement(bronze["movies_metrics"]),
                ),
            ],
        )
    lake.seal(tables.SILVER_TABLES)


class Silver(ABC):
    """Common read interface for stored and derived Silver data.

    The optimizer cannot prune columns that deduplication depends on. The method options let callers
    exclude what they do not need, which avoids scanning and shuffling long text columns.
    """

    @abstractmethod
    def film_ids(self, table: Table) -> DataFrame:
        """Return the ``id_filme`` of every row in a table."""

    @abstractmethod
    def rates(self) -> DataFrame:
        """Return the daily exchange rates."""

    @abstractmethod
    def movies(self, prose: bool = True) -> DataFrame:
        """Return one row per film, including the synopsis and tagline if ``prose`` is true."""

    @abstractmethod
    def best_figures(self, reais: bool) -> DataFrame:
        """Return the top-ranked financial record per ``id_filme``, including BRL columns if ``reais`` is true."""

    @abstractmethod
    def engagement(self) -> DataFrame:
        """Return the engagement metrics for each raw ID."""

    @abstractmethod
    def reviews(self, distinct: bool = True) -> DataFrame:
        """Return the reviews. Callers that deduplicate downstream can pass ``distinct=False``."""

    @abstractmethod
    def ratings(self) -> DataFrame:
        """Return the reviews without their comments."""

    @abstractmethod
    def genres(self) -> DataFrame:
        """Return the genres for each film ID."""

    @abstractmethod
    def credits(
        self, roles: Iterable[str] = ROLE_COLUMNS, distinct: bool = True
    ) -> DataFrame:
        """Return the credits for ``roles``. Callers that deduplicate downstream can pass ``distinct=False``."""

    @abstractmethod
    def for_reuse(self, df: DataFrame) -> DataFrame:
        """Prepare a Silver DataFrame for repeated reads, materializing it if needed."""


class StoredSilver(Silver):
    """Silver data read from the tables written by the last run."""

    def __init__(self, lake: Lakehouse) -> None:
        if not lake.is_sealed(tables.SILVER_TABLES):
            raise RuntimeError(
                f"{lake.root.uri} has no Silver that one run has completed"
            )
        self._read = lake.read

    def film_ids(self, table: Table) -> DataFrame:
        return self._read(table).select("id_filme")

    def rates(self) -> DataFrame:
        return self._read(tables.RATES)

    def movies(self, prose: bool = True) -> DataFrame:
        movies_df = self._read(tables.MOVIES)
        return movies_df if prose else movies_df.drop("sinopse", "frase_divulgacao")

    def best_figures(self, reais: bool) -> DataFrame:
        financials_df = deduplicate_financials(
            self._read(tables.FINANCIALS), "id_filme"
        )
        return (
            financials_df
            if reais
            else financials_df.drop("orcamento_brl", "receita_brl", "lucro_brl")
        )

    def engagement(self) -> DataFrame:
        return self._read(tables.ENGAGEMENT)

    def reviews(self, distinct: bool = True) -> DataFrame:
        return self._read(tables.REVIEWS)

    def ratings(self) -> DataFrame:
        return self.reviews().drop("comentario_usuario")

    def genres(self) -> DataFrame:
        return self._read(tables.GENRES)

    def credits(
        self, roles: Iterable[str] = ROLE_COLUMNS, distinct: bool = True
    ) -> DataFrame:
        return self._read(tables.CREDITS).where(col("tipo_entidade").isin(*roles))

    def for_reuse(self, df: DataFrame) -> DataFrame:
        return df


class DerivedSilver(Silver):
    """Silver data computed from Bronze as part of the caller's query plan."""

    def __init__(self, bronze: Bronze) -> None:
        self._bronze = bronze

    def film_ids(self, table: Table) -> DataFrame:
        def get_film_id_per_raw_id(source: str) -> DataFrame:
            return self._bronze[source].select("id").distinct().select(film_id())

        id_query_by_table = {
            tables.MOVIES: lambda: movie_info(
                self._bronze["movies_info"].select("id", "tconst", LOADED_AT)
            ),
            tables.FINANCIALS: lambda: get_film_id_per_raw_id("movies_financials"),
            tables.ENGAGEMENT: lambda: get_film_id_per_raw_id("movies_metrics"),
            tables.REVIEWS: self.ratings,
            tables.GENRES: self.genres,
            tables.CREDITS: self.credits,
        }
        return id_query_by_table[table]().select("id_filme")

    def rates(self) -> DataFrame:
        return build_daily_rates(self._bronze[QUOTES])

    def movies(self, prose: bool = True) -> DataFrame:
        # Overview and tagline are the last tie-breakers, so dropping them does not affect the other columns.
        raw = self._bronze["movies_info"]
        return movie_info(raw if prose else raw.drop("overview", "tagline"))

    def best_figures(self, reais: bool) -> DataFrame:
        # Deduplicating directly by film gives the same result as deduplicating by raw ID first, in a single shuffle.
        financials_df = dollar_figures(
            self._bronze["movies_financials"], "id_filme"
        ).drop("raw_id")
        return (
            with_brl_amounts(
                financials_df, latest_rate(get_closing_quotes(self._bronze[QUOTES]))
            )
            if reais
            else financials_df
        )

    def engagement(self) -> DataFrame:
        return engagement(self._bronze["movies_metrics"])

    def reviews(self, distinct: bool = True) -> DataFrame:
        raw = self._bronze["movies_reviews"]
        return (
            reviews(raw)
            if distinct
            else raw.select(*cleaned_review_columns(), LOADED_AT)
        )

    def ratings(self) -> DataFrame:
        return ratings(self._bronze["movies_reviews"])

    def genres(self) -> DataFrame:
        return genres(self._bronze["credits_and_tags"])

    def credits(
        self, roles: Iterable[str] = ROLE_COLUMNS, distinct: bool = True
    ) -> DataFrame:
        raw = self._bronze["credits_and_tags"]
        return credits(raw, roles) if distinct else extract_credited_names(raw, roles)

    def for_reuse(self, df: DataFrame) -> DataFrame:
        return materialize(df)


def open_silver(spark: SparkSession, data_dir: str) -> Silver:
    """Open the stored Silver layer if it is complete; otherwise derive it from the Bronze data in ``data_dir``."""
    lake = Lakehouse(spark, data_dir)
    if lake.is_sealed(tables.SILVER_TABLES):
        return StoredSilver(lake)
    return DerivedSilver(Bronze.open(spark, data_dir))
