"""Jobs that extend, query, repair and compact a mart. Each first builds a mart at ``location`` from the source.

For an existing mart, call the ``Mart`` method named in the job's docstring, or the corresponding command.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
)

from spendmart.functions.columns import decode
from spendmart.mart.compaction import TARGET_FILE_BYTES
from spendmart.mart.dimensions import (
    CREDITOR_DIMENSION,
    DIMENSIONS,
    FUNDING_DIMENSION,
    NATURE_DIMENSION,
    PROGRAMME_DIMENSION,
    UNIT_DIMENSION,
    Batch,
    Dimension,
)
from spendmart.mart.fact import (
    SOURCE_ID,
    join_dimension_attributes,
    facts_with_natural_keys,
)
from spendmart.mart.load import LoadPolicy
from spendmart.mart.star import DEFAULT_LOAD_POLICY, Mart
from spendmart.mart.tables import FACT, PAYMENT_FACT, REJECTED_COMMITMENTS, STAR_TABLES
from spendmart.operators.parallel import run_in_parallel
from spendmart.operators.rows import union_all
from spendmart.plans.warehouse import load_without_quarantine, open_mart
from spendmart.sources.tables import Source, read_table
from spendmart.sources.views import PAYMENTS

SEARCHED_DIMENSIONS = {
    "credor": CREDITOR_DIMENSION,
    "natureza": NATURE_DIMENSION,
    "fonte": FUNDING_DIMENSION,
    "programa": PROGRAMME_DIMENSION,
}


def fact_payment(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the payment fact table (``load_payments``) and return it with the natural keys of the shared dimensions."""
    mart = load_without_quarantine(
        open_mart(spark, location), Batch.read(spark, source), *DIMENSIONS
    )
    mart.load_payments(read_table(spark, source, PAYMENTS))
    shared_dimensions = [UNIT_DIMENSION, *SEARCHED_DIMENSIONS.values()]
    attributes_by_key = {
        "sk_empenho": [SOURCE_ID],
        **{
            dimension.surrogate_key: [dimension.natural_key]
            for dimension in shared_dimensions
        },
    }
    return join_dimension_attributes(
        mart.store.latest(), attributes_by_key, PAYMENT_FACT
    ).select(
        "id_pagamento",
        SOURCE_ID,
        "sk_tempo_pagamento",
        *[dimension.natural_key for dimension in shared_dimensions],
        "status_documento",
        "valor_pago",
    )


def fact_selective_read(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Read fact rows for the most and least frequent creditor, nature, funding source and programme (``facts_of``)."""
    mart = load_without_quarantine(
        open_mart(spark, location), Batch.read(spark, source), *DIMENSIONS
    )

    def read_facts_for_code(
        dimension_name: str, dimension: Dimension, query_type: str, code: str | None
    ) -> DataFrame:
        return mart.facts_of(dimension, code, {"sk_ug": ["codigo_ug"]}).select(
            lit(dimension_name).alias("dimensao"),
            lit(query_type).alias("consulta"),
            lit(code).cast("string").alias("codigo"),
            SOURCE_ID,
            "codigo_empenho",
            "codigo_ug",
            "sk_tempo_emissao",
            "status_documento",
            "valor_empenhado",
            "ano_exercicio",
        )

    def read_most_and_least_frequent(
        dimension_name: str, dimension: Dimension
    ) -> DataFrame:
        natural_key = dimension.natural_key
        sort_keys = {"comum": -col("count"), "rara": col("count")}
        counts_df = mart.read(FACT).groupBy(dimension.surrogate_key).count()
        agg_exprs = [
            min_by(natural_key, struct(sort_key, natural_key)).alias(query_type)
            for query_type, sort_key in sort_keys.items()
        ]
        selected_codes = (
            counts_df.join(mart.read(dimension.table), dimension.surrogate_key)
            .agg(*agg_exprs)
            .first()
        )
        return union_all(
            read_facts_for_code(dimension_name, dimension, *query)
            for query in selected_codes.asDict().items()
        )

    return union_all(
        run_in_parallel(
            spark,
            [
                partial(read_most_and_least_frequent, *entry)
                for entry in SEARCHED_DIMENSIONS.items()
            ],
        )
    )


def quarantine_replay(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the source, repair and reload quarantined rows (``replay_quarantine``), and report each row's outcome."""
    mart = open_mart(spark, location)
    mart.load(Batch.read(spark, source))
    quarantined_df = mart.pending_rejects().select(
        "id", sort_array("motivos").alias("motivos_antes")
    )
    mart.replay_quarantine()

    pending_df = mart.read(REJECTED_COMMITMENTS).select("id", "motivos")
    facts_df = facts_with_natural_keys(
        mart.store.latest(), [UNIT_DIMENSION, CREDITOR_DIMENSION, NATURE_DIMENSION]
    ).withColumnRenamed(SOURCE_ID, "id")
    outcome = when(isnotnull("motivos"), "pendente").when(
        isnull("sk_empenho"), "sem_unidade"
    )
    return (
        quarantined_df.join(pending_df, "id", "left")
        .join(facts_df, "id", "left")
        .select(
            "id",
            "motivos_antes",
            coalesce(sort_array("motivos"), array()).alias("motivos_depois"),
            outcome.otherwise("carregado").alias("situacao"),
            "sk_tempo_emissao",
            "sk_tempo_contabilizacao",
            "codigo_ug",
            "documento",
            "codigo_natureza",
            "valor_empenhado",
            "ano_exercicio",
        )
    )


def mart_compaction(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    deliveries: int = 4,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load the source in ``deliveries`` batches, compact the files (``compact``) and report the results per table."""
    mart = open_mart(spark, location)
    batch = Batch.read(spark, source)
    for batch_index in range(deliveries):
        mart.load(
            Batch(
                batch.commitments.where(pmod("id", deliveries) == batch_index),
                batch.registry,
            )
        )
        mart.refresh_summary()
    table_labels = {table.name: table.name for table in STAR_TABLES} | {
        REJECTED_COMMITMENTS.name: "quarentena"
    }
    report_df = mart.compact(file_bytes, free_own_files=True).withColumn(
        "tabela", decode("tabela", table_labels)
    )
    return report_df.dropna(subset="tabela").withColumnsRenamed(
        {"ano": "ano_exercicio", "total": "total_empenhado"}
    )


def restate_and_compare(
    mart: Mart, extract: Batch, policy: LoadPolicy = DEFAULT_LOAD_POLICY
) -> DataFrame:
    """Apply a newer full extract (``restate``) and compare each fact row's key, status and amount before and after."""

    def read_fact_snapshot(key_alias: str, suffix: str) -> DataFrame:
        facts_df = mart.read(FACT).select(
            SOURCE_ID, "sk_empenho", "status_documento", "valor_empenhado"
        )
        return facts_df.toDF(
            SOURCE_ID, key_alias, f"status_{suffix}", f"valor_{suffix}"
        )

    before_df = read_fact_snapshot("sk_anterior", "antes")
    mart.restate(extract, policy)
    is_unchanged = expr(
        "status_antes <=> status_depois AND valor_antes <=> valor_depois"
    )
    change_type = (
        when(isnull("sk_anterior"), "inserido")
        .when(isnull("sk_empenho"), "removido")
        .when(is_unchanged, "mantido")
    )
    return before_df.join(
        read_fact_snapshot("sk_empenho", "depois"), SOURCE_ID, "full"
    ).select(
        SOURCE_ID,
        change_type.otherwise("atualizado").alias("acao"),
        "sk_anterior",
        "sk_empenho",
        "status_antes",
        "status_depois",
        "valor_antes",
        "valor_depois",
    )
