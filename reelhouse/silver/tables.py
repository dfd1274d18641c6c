"""Silver table schemas and the data quality checks logged on each run."""

from __future__ import annotations

from reelhouse.operators.checks import ConditionCheck, UniquenessCheck
from reelhouse.sources.lakehouse import Table

RATES = Table(
    "silver",
    "tb_cotacao_dolar",
    "data_cotacao date NOT NULL, cotacao_compra decimal(18,4), ingestion_datetime timestamp",
)
MOVIES = Table(
    "silver",
    "tb_info_filmes",
    """id_filme bigint, titulo string, titulo_original string, data_lancamento date, ano_lancamento int,
    duracao_minutos int, idioma_original string, status_filme string, sinopse string, frase_divulgacao string,
    ingestion_datetime timestamp""",
)
FINANCIALS = Table(
    "silver",
    "tb_financeiro_filmes",
    """id_filme bigint, orcamento_usd decimal(18,2), receita_usd decimal(18,2), orcamento_brl decimal(18,2),
    receita_brl decimal(18,2), lucro_usd decimal(18,2), lucro_brl decimal(18,2),
    margem_lucro_percentual decimal(18,2), ingestion_datetime timestamp""",
)
ENGAGEMENT = Table(
    "silver",
    "tb_metricas_engajamento",
    """id_filme bigint, popularidade double, nota_media_tmdb double, qtd_votos_tmdb int, nota_media_imdb double,
    qtd_votos_imdb int, ingestion_datetime timestamp""",
)
REVIEWS = Table(
    "silver",
    "tb_avaliacoes_usuarios",
    """id_filme bigint, nome_usuario string, nota_usuario double, comentario_usuario string,
    ingestion_datetime timestamp""",
)
GENRES = Table(
    "silver",
    "tb_generos",
    "id_filme bigint, nome_genero string, ingestion_datetime timestamp",
)
CREDITS = Table(
    "silver",
    "tb_pessoas_empresas",
    "id_filme bigint, nome_entidade string, tipo_entidade string, ingestion_datetime timestamp",
)

_UNIQUE_FILM_ID_CHECK = UniquenessCheck("unicidade_id_filme", ("id_filme",))

SILVER_CHECKS = {
    RATES: [
        UniquenessCheck("unicidade_data_cotacao", ("data_cotacao",)),
        ConditionCheck("cotacao_compra_positiva", "cotacao_compra > 0"),
    ],
    MOVIES: [
        _UNIQUE_FILM_ID_CHECK,
        ConditionCheck("titulo_obrigatorio", "titulo IS NOT NULL"),
    ],
    FINANCIALS: [
        _UNIQUE_FILM_ID_CHECK,
        ConditionCheck("lucro_consistente", "lucro_usd = receita_usd - orcamento_usd"),
    ],
    ENGAGEMENT: [
        _UNIQUE_FILM_ID_CHECK,
        ConditionCheck("faixa_nota_tmdb", "nota_media_tmdb BETWEEN 0 AND 10"),
    ],
    REVIEWS: [
        ConditionCheck("faixa_nota_usuario", "nota_usuario BETWEEN 0 AND 10"),
        ConditionCheck("comentario_preenchido", "comentario_usuario IS NOT NULL"),
    ],
    GENRES: [ConditionCheck("genero_canonico_preenchido", "nome_genero IS NOT NULL")],
    CREDITS: [ConditionCheck("nome_entidade_obrigatorio", "nome_entidade IS NOT NULL")],
}
SILVER_TABLES = tuple(SILVER_CHECKS)
