"""Reports on a persisted mart.

Each report reads the mart at ``location``. If none is given, it first builds the required tables from all source rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from spendmart.functions.commitments import POSTED
from spendmart.functions.numbers import money_sum
from spendmart.mart.dimensions import (
    DIMENSIONS,
    FUNDING_DIMENSION,
    UNIT_DIMENSION,
    Batch,
    Dimension,
)
from spendmart.mart.fact import join_dimension_attributes
from spendmart.mart.star import Mart
from spendmart.mart.tables import FACT, STAR_TABLES
from spendmart.mart.validation import build_constraint_report
from spendmart.plans.warehouse import (
    load_without_quarantine,
    open_mart,
    generate_scratch_namespace,
)
from spendmart.sources.catalog import describe_columns
from spendmart.sources.tables import Source


def spending_by_branch_and_source(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Aggregate posted spending by issue year, half-year, government branch and funding type."""
    attributes_by_key = {
        "sk_tempo_emissao": ["ano", "semestre"],
        "sk_ug": ["poder"],
        "sk_fonte": ["descricao_fonte"],
    }
    return (
        join_dimension_attributes(
            _load_mart(
                spark, source, location, UNIT_DIMENSION, FUNDING_DIMENSION
            ).store.latest(),
            attributes_by_key,
        )
        .where(col("status_documento") == POSTED)
        .dropna(subset=list(attributes_by_key))
        .groupBy("ano", "semestre", "poder", "descricao_fonte")
        .agg(
            count("*").alias("qtd_empenhos"),
            money_sum("valor_empenhado").alias("total_empenhado"),
        )
    )


def fact_key_coverage(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Count fact rows per fiscal year, and how many have a non-null surrogate key for each dimension."""
    key_counts = [
        count(dimension.surrogate_key).alias(dimension.table.name)
        for dimension in DIMENSIONS
    ]
    facts_df = _load_mart(spark, source, location, *DIMENSIONS).read(FACT)
    return facts_df.groupBy("ano_exercicio").agg(count("*").alias("fatos"), *key_counts)


def mart_row_counts(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Return the row count of each of the nine mart tables, by table name."""
    return _load_full_mart(spark, source, location).audit()


def mart_constraint_report(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Report the number of rows checked and the number of violations for each declared mart constraint."""
    release = _load_full_mart(spark, source, location).store.latest()
    return build_constraint_report(
        release, {table: release.read(table) for table in STAR_TABLES}
    )


def mart_dictionary(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Build a data dictionary from the catalog, with each column's type, descriptions and populated row count."""
    mart_location = _load_full_mart(spark, source, location).store.folder.location
    return describe_columns(
        spark,
        open_mart(
            spark, mart_location, namespace or generate_scratch_namespace()
        ).namespace,
    )


def _load_mart(
    spark: SparkSession,
    source: Source,
    location: str | None,
    *required_dimensions: Dimension
) -> Mart:
    if location:
        return Mart(spark, location)
    return load_without_quarantine(
        open_mart(spark, None), Batch.read(spark, source), *required_dimensions
    )


def _load_full_mart(spark: SparkSession, source: Source, location: str | None) -> Mart:
    mart = _load_mart(spark, source, location, *DIMENSIONS)
    if not location:
        mart.refresh_summary()
    return mart
