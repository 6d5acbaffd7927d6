"""Jobs that build the mart, or one of its tables, from a full source and return the stored result.

Each job writes to ``location``, defaulting to a new directory under the shared checkpoint directory.
``mart_load`` is the production load and quarantines invalid rows. The single-table jobs keep every
row so that a table can be inspected before its source is fixed; run them against a separate location.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from spendmart.functions.numbers import money_sum
from spendmart.mart import dimensions, tables
from spendmart.mart.calendar import year_span
from spendmart.mart.dimensions import DIMENSIONS, Batch, Dimension
from spendmart.mart.fact import join_dimension_attributes, facts_with_natural_keys
from spendmart.mart.fitness import screen_commitments
from spendmart.mart.load import LoadPolicy, Unfit, quarantine_commitments
from spendmart.mart.star import DEFAULT_LOAD_POLICY, Mart
from spendmart.sources.catalog import describe_namespace
from spendmart.sources.scratch import scratch_location
from spendmart.sources.tables import Source, read_for_parsing, read_table

# Dimension attributes included in the denormalized export, keyed by the fact table's foreign key column.
EXPORTED_ATTRIBUTES = {
    "sk_tempo_emissao": {
        "data_completa": "data_emissao",
        "trimestre": "trimestre_emissao",
    },
    "sk_tempo_contabilizacao": {
        "data_completa": "data_contabilizacao",
        "flag_fds": "flag_fds_contabilizacao",
    },
    "sk_ug": {"nome_ug": "nome_ug", "poder": "poder"},
    "sk_credor": {"nome_credor": "nome_credor", "tipo_pessoa": "tipo_pessoa"},
    "sk_natureza": {"descricao_grupo": "descricao_grupo"},
    "sk_fonte": {"descricao_fonte": "descricao_fonte"},
    "sk_programa": {"funcao": "funcao"},
    "sk_produto": {"nome_produto": "nome_produto"},
}


def mart_create(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the mart and its catalog namespace, load the calendar dimension, and list the registered tables."""
    mart = open_mart(spark, location, namespace or generate_scratch_namespace())
    mart.load_calendar(year_span(read_table(spark, source, "empenhos")))
    return describe_namespace(spark, mart.create().namespace)


def mart_load(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    namespace: str | None = None,
    policy: LoadPolicy = DEFAULT_LOAD_POLICY,
    job: str | None = None,
) -> DataFrame:
    """Create the mart if needed, load the source, refresh the summary and return each table's row count."""
    mart = open_mart(spark, location, namespace)
    mart.load(Batch.read(spark, source), policy, job)
    mart.refresh_summary()
    return mart.audit()


def load_rejects(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Quarantine the commitments that ``mart_load`` would reject, and return one row per commitment and reason."""
    commitments = read_for_parsing(spark, source)
    draft = open_mart(spark, location).store.draft()
    quarantine_commitments(
        draft, screen_commitments(commitments, year_span(commitments))
    )
    draft.publish()
    rejected_df = draft.read(tables.REJECTED_COMMITMENTS)
    return rejected_df.select(
        "id", explode("motivos").alias("motivo"), "codigo", "codigoug", "ano"
    )


def dim_calendar(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load one row per day for the years in which commitments were issued."""
    mart = open_mart(spark, location)
    mart.load_calendar(year_span(read_table(spark, source, "empenhos")))
    return mart.read(tables.CALENDAR)


def dim_spending_unit(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load one row per spending unit from its latest registry entry, falling back to the name on its commitments."""
    batch = Batch(
        read_table(spark, source, "empenhos"),
        read_table(spark, source, "unidade_gestora"),
    )
    return open_mart(spark, location).load_dimension(dimensions.UNIT_DIMENSION, batch)


def dim_creditor(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load one row per raw tax ID, with its latest name and person type."""
    return open_mart(spark, location).load_dimension(
        dimensions.CREDITOR_DIMENSION, Batch(read_table(spark, source, "empenhos"))
    )


def dim_expense_nature(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load one row per expense nature, with its four hierarchy levels and their labels."""
    return open_mart(spark, location).load_dimension(
        dimensions.NATURE_DIMENSION, Batch(read_for_parsing(spark, source))
    )


def dim_funding_source(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load one row per funding source, with its two hierarchy levels and label."""
    return open_mart(spark, location).load_dimension(
        dimensions.FUNDING_DIMENSION, Batch(read_for_parsing(spark, source))
    )


def dim_work_programme(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load one row per work programme, with its seven hierarchy levels."""
    return open_mart(spark, location).load_dimension(
        dimensions.PROGRAMME_DIMENSION, Batch(read_for_parsing(spark, source))
    )


def dim_product(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load one row per purchased product, with its latest name and supply unit."""
    return open_mart(spark, location).load_dimension(
        dimensions.PRODUCT_DIMENSION, Batch(read_for_parsing(spark, source))
    )


def fact_commitment(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the dimensions and fact table, and return the facts with dimension keys resolved to natural keys."""
    mart = load_without_quarantine(
        open_mart(spark, location), Batch.read(spark, source), *DIMENSIONS
    )
    return facts_with_natural_keys(mart.store.latest(), DIMENSIONS).select(
        "id_empenho_origem",
        "sk_empenho",
        "sk_tempo_emissao",
        "sk_tempo_contabilizacao",
        *[dimension.natural_key for dimension in DIMENSIONS],
        "codigo_empenho",
        "modalidade",
        "status_documento",
        "tipo_alteracao",
        "cod_parcela",
        "valor_empenhado",
        "ano_exercicio",
    )


def fact_clustered_write(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write facts partitioned by fiscal year and sorted by status, unit and issue date, and summarize each group."""
    mart = load_without_quarantine(
        open_mart(spark, location),
        Batch(read_table(spark, source, "empenhos")),
        dimensions.UNIT_DIMENSION,
    )
    return (
        facts_with_natural_keys(mart.store.latest(), [dimensions.UNIT_DIMENSION])
        .groupBy("ano_exercicio", "status_documento", "codigo_ug")
        .agg(
            count("*").alias("fatos"),
            money_sum("valor_empenhado").alias("total_empenhado"),
            F.min("sk_tempo_emissao").alias("primeira_emissao"),
            F.max("sk_tempo_emissao").alias("ultima_emissao"),
        )
    )


def monthly_unit_summary(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Aggregate posted commitments from the fact table by issue month, unit and expense nature, and store the totals."""
    mart = load_without_quarantine(
        open_mart(spark, location),
        Batch.read(spark, source),
        dimensions.UNIT_DIMENSION,
        dimensions.NATURE_DIMENSION,
    )
    mart.refresh_summary()
    return mart.read(tables.SUMMARY)


def mart_flat_export(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Build the star schema from all source rows and write it to ``location`` as one denormalized table."""
    mart = load_without_quarantine(
        open_mart(spark, None), Batch.read(spark, source), *DIMENSIONS
    )
    return export_flat(mart, location or scratch_location(spark, "flat-export"))


def export_flat(mart: Mart, location: str) -> DataFrame:
    """Join the facts to ``EXPORTED_ATTRIBUTES`` and write them to a new table partitioned by fiscal year."""
    attributes = [
        alias for aliases in EXPORTED_ATTRIBUTES.values() for alias in aliases.values()
    ]
    facts = join_dimension_attributes(mart.store.latest(), EXPORTED_ATTRIBUTES)
    flat_df = facts.select(
        "id_empenho_origem", "ano_exercicio", "valor_empenhado", *attributes
    )
    # Rebalancing splits large years across tasks and coalesces small ones, producing evenly sized files.
    flat_df.hint("rebalance", "ano_exercicio").write.parquet(
        location, partitionBy="ano_exercicio"
    )
    return (
        mart.store.spark.read.schema(flat_df.schema)
        .parquet(location)
        .select(*flat_df.columns)
    )


def open_mart(
    spark: SparkSession, location: str | None, namespace: str | None = None
) -> Mart:
    """Open the mart at ``location``, or a new one in the shared checkpoint directory, creating any missing tables."""
    return Mart(spark, location or scratch_location(spark, "mart"), namespace).create()


def generate_scratch_namespace() -> str:
    """Generate a unique catalog namespace name."""
    return f"dm_{uuid4().hex[:12]}"


def load_without_quarantine(
    mart: Mart, batch: Batch, *selected_dimensions: Dimension
) -> Mart:
    """Load the calendar, the selected dimensions and the fact table without quarantining invalid rows."""
    mart.load(batch, LoadPolicy(Unfit.KEEP, dimensions=selected_dimensions))
    return mart
