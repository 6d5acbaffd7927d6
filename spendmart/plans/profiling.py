"""Profile the source data for size, completeness and value formats. Duplicate rows are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    struct,
)

from spendmart.functions.commitments import (
    CLASSIFIER_TYPE,
    elements_as_text,
    has_creditor,
)
from spendmart.functions.numbers import parse_integer
from spendmart.functions.text import normalize_tax_id
from spendmart.mart.fitness import COMMITMENT_WIDTHS
from spendmart.operators.rows import union_all
from spendmart.sources.tables import SCHEMAS, Source, read_for_parsing, read_table


def source_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the column and row counts of each source table."""
    tables = {name: read_table(spark, source, name) for name in SCHEMAS}
    return union_all(
        df.selectExpr(
            f"'{name}' AS tabela", f"{len(df.columns)} AS colunas", "count(*) AS linhas"
        )
        for name, df in tables.items()
    )


def commitments_preview(
    spark: SparkSession, source: Source, rows: int = 100
) -> DataFrame:
    """Return up to ``rows`` arbitrary raw commitment rows."""
    return read_table(spark, source, "empenhos").limit(rows)


def redelivered_commitments(spark: SparkSession, source: Source) -> DataFrame:
    """Count commitments per fiscal year by the number of times their id occurs in the source."""
    id_counts = (
        read_table(spark, source, "empenhos")
        .groupBy("id", "ano")
        .agg(count("*").alias("entregas"))
    )
    return id_counts.groupBy("ano", "entregas").agg(count("*").alias("qtd_empenhos"))


def column_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and the non-null count of each scalar column, per fiscal year."""
    columns = [*COMMITMENT_WIDTHS, "dataemissao", "datacontabilizacao", "valor"]
    by_year = read_table(spark, source, "empenhos").groupBy("ano")
    return by_year.agg(
        count("*").alias("linhas"), *[count(column).alias(column) for column in columns]
    )


def longest_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mart's length limit and the maximum observed length, in characters, for each limited column."""
    length_stats = [
        struct(
            lit(column).alias("coluna"),
            lit(width).alias("limite"),
            F.max(length(column)).alias("maior"),
        )
        for column, width in COMMITMENT_WIDTHS.items()
    ]
    return (
        read_table(spark, source, "empenhos")
        .agg(array(*length_stats).alias("columns"))
        .select(inline("columns"))
    )


def tax_id_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Find tax ids with inconsistent punctuation, padding or leading zeros, which duplicate creditors in the mart."""
    return (
        read_table(spark, source, "empenhos")
        .where(has_creditor())
        .groupBy(normalize_tax_id("codigocredor").alias("digitos"))
        .agg(
            count_distinct("codigocredor").alias("grafias"), count("*").alias("linhas")
        )
        .where(isnotnull("digitos") & (col("grafias") > 1))
    )


def classifier_type_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct raw classifier type with its frequency and its parsed integer value, if any."""
    raw_types = explode(
        elements_as_text("classificadores", CLASSIFIER_TYPE)[CLASSIFIER_TYPE]
    ).alias("texto")
    type_counts = (
        read_for_parsing(spark, source)
        .select(raw_types)
        .groupBy("texto")
        .agg(count("*").alias("ocorrencias"))
    )
    return type_counts.withColumn("cod_tipo", parse_integer(col("texto")))
