"""Gold table schemas, keys and the data quality checks logged on each run."""

from __future__ import annotations

from reelhouse.operators.checks import ConditionCheck, UniquenessCheck
from reelhouse.sources.lakehouse import Table


def _gold(name: str, columns: str) -> Table:
    return Table("gold", name, f"{columns}, ingestion_datetime timestamp")


DIM_MOVIES = _gold(
    "dim_movies",
    """sk_movie_id bigint NOT NULL, id_filme string, titulo string, data_lancamento date, ano_lancamento int,
    duracao_minutos int, idioma_original string, status_filme string, sinopse string""",
)
DIM_GENRES = _gold("dim_genres", "sk_genre_id bigint NOT NULL, nome_genero string")
DIM_PEOPLE = _gold(
    "dim_people", "sk_person_id bigint NOT NULL, nome_pessoa string, tipo_pessoa string"
)
DIM_COMPANIES = _gold(
    "dim_companies", "sk_company_id bigint NOT NULL, nome_produtora string"
)
DIM_REVIEWS = _gold(
    "dim_reviews",
    """sk_review_id bigint NOT NULL, sk_movie_id bigint NOT NULL, qtd_avaliacoes_usuarios int,
    nota_media_usuarios double""",
)
BRIDGE_GENRE = _gold(
    "bridge_movie_genre", "sk_movie_id bigint NOT NULL, sk_genre_id bigint NOT NULL"
)
BRIDGE_PERSON = _gold(
    "bridge_movie_person", "sk_movie_id bigint NOT NULL, sk_person_id bigint NOT NULL"
)
BRIDGE_COMPANY = _gold(
    "bridge_movie_company", "sk_movie_id bigint NOT NULL, sk_company_id bigint NOT NULL"
)
FACT = _gold(
    "fact_movies_performance",
    """sk_movie_id bigint, orcamento_usd decimal(18,2), receita_usd decimal(18,2), lucro_usd decimal(18,2),
    orcamento_brl decimal(18,2), receita_brl decimal(18,2), lucro_brl decimal(18,2), popularidade double,
    nota_media_tmdb double, qtd_votos_tmdb int, nota_media_imdb double, qtd_votos_imdb int""",
)
DOCUMENTS = _gold(
    "gold_genai_movies_context",
    "movie_id string, title string, llm_context_document string",
)

PRIMARY_KEYS = {
    DIM_MOVIES: ("sk_movie_id",),
    DIM_GENRES: ("sk_genre_id",),
    DIM_PEOPLE: ("sk_person_id",),
    DIM_COMPANIES: ("sk_company_id",),
    DIM_REVIEWS: ("sk_review_id",),
    FACT: ("sk_movie_id",),
    BRIDGE_GENRE: ("sk_movie_id", "sk_genre_id"),
    BRIDGE_PERSON: ("sk_movie_id", "sk_person_id"),
    BRIDGE_COMPANY: ("sk_movie_id", "sk_company_id"),
}
# Foreign key relationships: the dimensions whose primary keys each table references.
PARENTS = {
    DIM_REVIEWS: (DIM_MOVIES,),
    FACT: (DIM_MOVIES,),
    BRIDGE_GENRE: (DIM_MOVIES, DIM_GENRES),
    BRIDGE_PERSON: (DIM_MOVIES, DIM_PEOPLE),
    BRIDGE_COMPANY: (DIM_MOVIES, DIM_COMPANIES),
}
STAR_TABLES = tuple(PRIMARY_KEYS)
GOLD_TABLES = (*STAR_TABLES, DOCUMENTS)

GOLD_CHECKS = {
    table: [UniquenessCheck(f"unicidade_{key[0]}", key)]
    for table, key in PRIMARY_KEYS.items()
    if len(key) == 1
}
GOLD_CHECKS[FACT].append(
    ConditionCheck("contagem_registros_valida", "sk_movie_id IS NOT NULL")
)
