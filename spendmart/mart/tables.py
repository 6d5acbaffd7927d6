"""Table definitions for the data mart, shared by loading, validation and the catalog."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from spendmart.functions.text import COMPANY, PERSON
from spendmart.sources.definitions import Field, Table

SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)

DESCRIPTION = "Star schema of public budget commitments"

CALENDAR = Table(
    "dim_tempo",
    "Calendar with one row per day, used for both issue and posting dates",
    (
        Field(
            "sk_tempo", INT, required=True, description="The day as the number YYYYMMDD"
        ),
        Field("data_completa", DateType(), required=True),
        Field("dia", SMALLINT, required=True),
        Field("mes_num", SMALLINT, required=True),
        Field("mes_nome", required=True, width=20),
        Field("trimestre", SMALLINT, required=True, allowed=(1, 2, 3, 4)),
        Field("semestre", SMALLINT, required=True, allowed=(1, 2)),
        Field("ano", SMALLINT, required=True),
        Field("dia_semana", required=True, width=20),
        Field(
            "flag_fds",
            SMALLINT,
            required=True,
            allowed=(0, 1),
            default=0,
            description="1 on weekends, else 0",
        ),
    ),
    keys=(("sk_tempo",), ("data_completa",)),
)

UNITS = Table(
    "dim_unidade_gestora",
    "Spending units, from the registry or, if unregistered, from their commitments",
    (
        Field("sk_ug", INT, required=True),
        Field("codigo_ug", required=True, width=20),
        Field("nome_ug", required=True, width=200),
        Field("sigla_ug", width=30),
        Field("tipo_ug", width=50),
        Field("poder", width=50),
        Field("orgao_superior", width=200),
        Field("municipio", width=100),
    ),
    keys=(("sk_ug",), ("codigo_ug",)),
)

CREDITORS = Table(
    "dim_credor",
    "Creditors under their latest name; a new name overwrites the old one",
    (
        Field("sk_credor", INT, required=True),
        Field(
            "documento",
            required=True,
            width=20,
            description="Tax id as delivered; 11 digits mark a person",
        ),
        Field("nome_credor", required=True, width=200),
        Field("tipo_pessoa", width=10, allowed=(PERSON, COMPANY), default=COMPANY),
        Field("uf_credor", width=2),
    ),
    keys=(("sk_credor",), ("documento",)),
)

NATURES = Table(
    "dim_natureza_despesa",
    "Expense natures: category, group, mode of application and element",
    (
        Field("sk_natureza", INT, required=True),
        Field("codigo_natureza", required=True, width=20),
        Field("categoria", width=1),
        Field("grupo", width=1),
        Field("modalidade_aplicacao", width=5),
        Field("elemento", width=5),
        Field("descricao_categoria", width=80),
        Field("descricao_grupo", width=80),
        Field("descricao_elemento", width=80),
    ),
    keys=(("sk_natureza",), ("codigo_natureza",)),
)

FUNDING_SOURCES = Table(
    "dim_fonte_recurso",
    "Where the money for a commitment comes from",
    (
        Field("sk_fonte", INT, required=True),
        Field("codigo_fonte", required=True, width=10),
        Field("tipo_fonte", width=1),
        Field("subtipo_fonte", width=5),
        Field("descricao_fonte", width=100),
    ),
    keys=(("sk_fonte",), ("codigo_fonte",)),
)

PROGRAMMES = Table(
    "dim_programa_trabalho",
    "Budget work programmes with their seven levels, from sphere down to action",
    (
        Field("sk_programa", INT, required=True),
        Field("codigo_programa", required=True, width=60),
        Field("esfera", width=5),
        Field("orgao", width=15),
        Field("unidade_orcamentaria", width=15),
        Field("funcao", width=5),
        Field("subfuncao", width=5),
        Field("programa", width=10),
        Field("acao", width=10),
    ),
    keys=(("sk_programa",), ("codigo_programa",)),
)

PRODUCTS = Table(
    "dim_produto",
    "Goods and services bought through commitments, under their latest name",
    (
        Field("sk_produto", INT, required=True),
        Field("id_produto_origem", INT),
        Field("nome_produto", required=True, width=300),
        Field("unidade_fornecimento", width=30),
    ),
    keys=(("sk_produto",), ("id_produto_origem",)),
)

FACT = Table(
    "fato_empenho",
    "One row per commitment or instalment that has a spending unit",
    (
        Field("sk_empenho", BIGINT, required=True),
        Field(
            "id_empenho_origem",
            BIGINT,
            required=True,
            description="Id in the source; each is loaded once",
        ),
        Field("sk_tempo_emissao", INT, references=CALENDAR),
        Field("sk_tempo_contabilizacao", INT, references=CALENDAR),
        Field("sk_ug", INT, references=UNITS),
        Field("sk_credor", INT, references=CREDITORS),
        Field("sk_natureza", INT, references=NATURES),
        Field("sk_fonte", INT, references=FUNDING_SOURCES),
        Field("sk_programa", INT, references=PROGRAMMES),
        Field("sk_produto", INT, references=PRODUCTS),
        Field(
            "codigo_empenho",
            required=True,
            width=20,
            description="Code in the source; instalments share it",
        ),
        Field("modalidade", width=20),
        Field("status_documento", width=30),
        Field("tipo_alteracao", width=20),
        Field("cod_parcela", width=20, description="Instalment code"),
        Field(
            "valor_empenhado",
            MONEY,
            description="Amount committed; it adds up along every dimension",
        ),
        Field(
            "ano_exercicio",
            SMALLINT,
            required=True,
            description="Fiscal year; it may differ from the issue year",
        ),
    ),
    keys=(("sk_empenho",), ("id_empenho_origem",)),
    partition_by="ano_exercicio",
    searched_by=("sk_credor", "sk_natureza", "sk_fonte", "sk_programa"),
)

PAYMENT_FACT = Table(
    "fato_pagamento",
    "One row per payment order, with the keys of the one commitment that it pays",
    (
        Field(
            "id_pagamento",
            BIGINT,
            required=True,
            description="Id in the source; each is loaded once",
        ),
        Field("sk_empenho", BIGINT, references=FACT),
        Field("sk_tempo_pagamento", INT, references=CALENDAR),
        *map(
            FACT.field, ("sk_ug", "sk_credor", "sk_natureza", "sk_fonte", "sk_programa")
        ),
        Field("status_documento"),
        Field(
            "valor_pago",
            MONEY,
            description="Amount paid; it adds up along every dimension",
        ),
        Field("ano_pagamento", SMALLINT, description="Year of the payment date"),
    ),
    keys=(("id_pagamento",),),
    partition_by="ano_pagamento",
)

SUMMARY = Table(
    "mv_empenho_ug_mes",
    "Posted commitments per issue month, spending unit and expense nature, as of the last refresh",
    (
        Field("ano", SMALLINT),
        Field("mes_num", SMALLINT),
        Field("mes_nome"),
        Field("trimestre", SMALLINT),
        Field("codigo_ug"),
        Field("nome_ug"),
        Field("codigo_natureza"),
        Field("qtd_empenhos", BIGINT),
        Field("total_empenhado", TOTAL),
        Field("media_valor", DoubleType()),
        Field("menor_valor", MONEY),
        Field("maior_valor", MONEY),
    ),
    keys=(("ano", "mes_num", "codigo_ug", "codigo_natureza"),),
)

STAR_TABLES = (
    CALENDAR,
    UNITS,
    CREDITORS,
    NATURES,
    FUNDING_SOURCES,
    PROGRAMMES,
    PRODUCTS,
    FACT,
    SUMMARY,
)

_REASONS_FIELD = Field(
    "motivos",
    ArrayType(StringType()),
    description="Every reason for which the row was set aside",
)

REJECTED_COMMITMENTS = Table(
    "quarentena_empenhos",
    "Commitments that a load set aside, exactly as they were delivered",
    (
        Field("id", BIGINT),
        Field("codigo"),
        Field("ano", INT),
        *map(
            Field,
            (
                "codigoug",
                "nomeug",
                "codigocredor",
                "nomecredor",
                "dataemissao",
                "datacontabilizacao",
            ),
        ),
        *map(Field, ("modalidade", "statusdocumento", "tipoalteracao", "codparcela")),
        Field("valor", MONEY),
        *map(Field, ("classificadores", "itens", "produto")),
        _REASONS_FIELD,
    ),
)

REJECTED_REGISTRY = Table(
    "quarentena_unidade_gestora",
    "Registry rows that a load set aside, exactly as they were delivered",
    (
        Field("codigo"),
        Field("ano", INT),
        *map(Field, ("titulo", "sigla", "tipoug", "nomepoder", "nomemunicipio")),
        _REASONS_FIELD,
    ),
)

ALL_TABLES = (*STAR_TABLES, PAYMENT_FACT, REJECTED_COMMITMENTS, REJECTED_REGISTRY)
