"""Flatten the JSON array columns of the commitments into rows.

Source rows are not deduplicated, and a null, empty or malformed array produces no rows.
Each job parses a single column once, and only the keys it returns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc, explode, inline

from spendmart.functions.commitments import (
    EXPENSE_NATURE,
    FUNDING_SOURCE,
    CLASSIFIER_NAME,
    PRODUCT_DESCRIPTION,
    PRODUCT_NAME,
    CLASSIFIER_SEGMENTS,
    SUPPLY_UNIT,
    CLASSIFIER_TYPE,
    CLASSIFIER_TYPE_NAME,
    classifiers,
    items,
    products,
)
from spendmart.sources.tables import Source, read_for_parsing, read_table

_COMMITMENT_COLUMNS = ("id", "codigo", "nomecredor")


def commitment_classifiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per classifier of each commitment."""
    commitments = read_for_parsing(spark, source)
    exploded = commitments.select(
        *_COMMITMENT_COLUMNS,
        inline(classifiers(commitments, CLASSIFIER_TYPE_NAME, CLASSIFIER_NAME)),
    )
    return exploded.select(*_COMMITMENT_COLUMNS, *classifier_columns())


def classifier_usage(
    spark: SparkSession,
    source: Source,
    types: Sequence[int] = (EXPENSE_NATURE, FUNDING_SOURCE),
) -> DataFrame:
    """Return the exact distinct commitment count for each classifier of the given types, highest first."""
    return (
        explode_classifiers(read_for_parsing(spark, source), types)
        .groupBy("nome_tipo", "valor_classificador")
        .agg(count_distinct("id").alias("qtde_empenhos"))
        .orderBy(desc("qtde_empenhos"), "nome_tipo", "valor_classificador")
    )


def classifier_parts(
    spark: SparkSession, source: Source, classifier_type: int = EXPENSE_NATURE
) -> DataFrame:
    """Return one row per code segment of each classifier of the given type, including duplicate segments."""
    commitments = read_for_parsing(spark, source)
    exploded = commitments.select(
        "id", "codigo", inline(classifiers(commitments, types=[classifier_type]))
    )
    return exploded.select(
        "id",
        "codigo",
        col(CLASSIFIER_TYPE_NAME).alias("nome_tipo_classificador"),
        col(CLASSIFIER_NAME).alias("valor_classificador"),
        explode(CLASSIFIER_SEGMENTS).alias("parcela_valor"),
    )


def commitment_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per item, with its commitment's total amount."""
    return flatten_items(read_for_parsing(spark, source))


def commitment_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per purchased product, with quantity and prices as recorded in the source."""
    return flatten_products(read_for_parsing(spark, source))


def item_classifiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per classifier of each commitment item."""
    return flatten_item_classifiers(read_for_parsing(spark, source))


def commitment_items_preview(
    spark: SparkSession, source: Source, rows: int = 100
) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of ``commitment_items``. With no sort or shuffle, the scan stops early."""
    return flatten_items(read_table(spark, source, "empenhos")).limit(rows)


def commitment_products_preview(
    spark: SparkSession, source: Source, rows: int = 100
) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of ``commitment_products``, stopping the scan at the limit."""
    return flatten_products(read_table(spark, source, "empenhos")).limit(rows)


def item_classifiers_preview(
    spark: SparkSession, source: Source, rows: int = 100
) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of ``item_classifiers``, stopping the scan at the limit."""
    return flatten_item_classifiers(read_table(spark, source, "empenhos")).limit(rows)


def classifier_columns() -> list[Column]:
    """Return the classifier fields aliased to their column names in the flat tables."""
    aliases = {
        CLASSIFIER_TYPE: "cod_tipo",
        CLASSIFIER_TYPE_NAME: "nome_tipo",
        CLASSIFIER_NAME: "valor_classificador",
    }
    return [col(key).alias(name) for key, name in aliases.items()]


def explode_classifiers(commitments: DataFrame, types: Sequence[int]) -> DataFrame:
    """Return one row per classifier of the given types, with its commitment's id and creditor."""
    exploded = commitments.select(
        "id",
        "codigocredor",
        inline(
            classifiers(commitments, CLASSIFIER_TYPE_NAME, CLASSIFIER_NAME, types=types)
        ),
    )
    return exploded.select("id", "codigocredor", *classifier_columns())


def flatten_items(commitments: DataFrame) -> DataFrame:
    """Apply the ``commitment_items`` transformation to a batch or streaming DataFrame."""
    exploded = commitments.withColumn(
        "item", explode(items(commitments, "valor", "classificadoresStr"))
    )
    return exploded.select(
        *_COMMITMENT_COLUMNS,
        col("valor").alias("valor_total_empenho"),
        col("item.valor").alias("valor_item"),
        col("item.classificadoresStr").alias("classificadores_resumo"),
    )


def flatten_products(commitments: DataFrame) -> DataFrame:
    """Apply the ``commitment_products`` transformation to a batch or streaming DataFrame."""
    aliases = {
        PRODUCT_NAME: "produto",
        PRODUCT_DESCRIPTION: "descricao",
        SUPPLY_UNIT: "unidade",
        "quantidade": "quantidade",
        "precoUnitario": "preco_unitario",
        "precoTotal": "preco_total",
    }
    exploded = commitments.withColumn(
        "product", explode(products(commitments, *aliases))
    )
    return exploded.select(
        *_COMMITMENT_COLUMNS,
        *[col("product")[key].alias(name) for key, name in aliases.items()],
    )


def flatten_item_classifiers(commitments: DataFrame) -> DataFrame:
    """Apply the ``item_classifiers`` transformation to a batch or streaming DataFrame."""
    item_rows = commitments.withColumn(
        "item", explode(items(commitments, "valor", "classificadores"))
    )
    classifier_rows = item_rows.select(
        *_COMMITMENT_COLUMNS,
        col("item.valor").alias("valor_item"),
        inline("item.classificadores"),
    )
    return classifier_rows.select(
        *_COMMITMENT_COLUMNS, "valor_item", *classifier_columns()
    )
