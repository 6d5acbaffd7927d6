"""Common queries over the nested fields of commitments: classifier codes, items and products.

Duplicate rows of a commitment are counted once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    split,
    try_element_at,
    zeroifnull,
)

from spendmart.functions.columns import decode
from spendmart.functions.commitments import (
    EXPENSE_NATURE,
    FUNDING_SOURCE,
    CLASSIFIER_NAME,
    PRODUCT_NAME,
    CLASSIFIER_SEGMENTS,
    SUPPLY_UNIT,
    CLASSIFIER_TYPE,
    CLASSIFIER_TYPE_NAME,
    WORK_PROGRAMME,
    classifier_code,
    classifiers,
    is_posted,
    items,
    lowest_product_id,
    products,
)
from spendmart.functions.numbers import AMOUNT_TOTAL_TYPE, money_sum
from spendmart.functions.text import null_if_empty
from spendmart.mart.dimensions import GROUP_LABELS, NATURE_LEVELS, PROGRAMME_LEVELS
from spendmart.operators.rows import deduplicate_by_id, with_computed_columns
from spendmart.plans.flatten import classifier_columns
from spendmart.sources.tables import Source, read_for_parsing

_CODE_CLASSIFIER_TYPES = {
    "codigo_natureza": EXPENSE_NATURE,
    "codigo_fonte": FUNDING_SOURCE,
    "codigo_programa": WORK_PROGRAMME,
}


def commitment_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each commitment's expense nature, funding source and work programme codes into columns."""
    commitments = read_for_parsing(spark, source)
    parsed = with_computed_columns(
        commitments,
        classificadores=classifiers(
            commitments, CLASSIFIER_NAME, types=list(_CODE_CLASSIFIER_TYPES.values())
        ),
    )
    return deduplicate_by_id(
        parsed,
        **{
            name: classifier_code(parsed, type_code)
            for name, type_code in _CODE_CLASSIFIER_TYPES.items()
        },
    )


def spending_by_expense_group(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate posted spending by fiscal year and expense group name. Unknown groups get a null name."""
    posted = read_for_parsing(spark, source).where(is_posted())
    group_code = get(
        split(classifier_code(posted, EXPENSE_NATURE), r"\."),
        NATURE_LEVELS.index("grupo"),
    )
    labelled = deduplicate_by_id(
        posted, "ano", "valor", descricao_grupo=decode(group_code, GROUP_LABELS)
    )
    grouped = labelled.groupBy("ano", "descricao_grupo")
    return grouped.agg(
        count("*").alias("qtd_empenhos"), money_sum("valor").alias("total")
    )


def government_function_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count commitments per government function and subfunction, taken from their work programme segments."""
    commitments = read_for_parsing(spark, source)
    programmes = commitments.select(
        "id",
        inline(classifiers(commitments, CLASSIFIER_SEGMENTS, types=[WORK_PROGRAMME])),
    )
    level_cols = [
        get(CLASSIFIER_SEGMENTS, PROGRAMME_LEVELS.index(level)).alias(level)
        for level in ("funcao", "subfuncao")
    ]
    return programmes.groupBy(*level_cols).agg(_commitment_count())


def programme_segment_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count commitments per work programme level (1-based) and segment value."""
    commitments = read_for_parsing(spark, source)
    programmes = commitments.select(
        "id",
        inline(classifiers(commitments, CLASSIFIER_SEGMENTS, types=[WORK_PROGRAMME])),
    )
    segments = programmes.select(
        "id", posexplode(CLASSIFIER_SEGMENTS).alias("position", "segmento")
    )
    return segments.groupBy((col("position") + 1).alias("nivel"), "segmento").agg(
        _commitment_count()
    )


def classifier_type_names(spark: SparkSession, source: Source) -> DataFrame:
    """List the names of each classifier type, with the first and last fiscal year each name was used."""
    commitments = read_for_parsing(spark, source)
    classifier_rows = commitments.select(
        "ano", inline(classifiers(commitments, CLASSIFIER_TYPE_NAME))
    )
    grouped = classifier_rows.groupBy(
        col(CLASSIFIER_TYPE).alias("cod_tipo"),
        col(CLASSIFIER_TYPE_NAME).alias("nome_tipo"),
    )
    return grouped.agg(
        F.min("ano").alias("primeiro_ano"), F.max("ano").alias("ultimo_ano")
    )


def commitment_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count commitments by number of items and products. A missing or malformed array has a null size."""
    commitments = read_for_parsing(spark, source)
    arrays = {
        "n_itens": items(commitments, "valor"),
        "n_produtos": products(commitments, "id"),
    }
    sizes = {name: array_size(array) for name, array in arrays.items()}
    return (
        deduplicate_by_id(commitments, **sizes)
        .groupBy(*sizes)
        .agg(count("*").alias("qtd_empenhos"))
    )


def unclassified_items(spark: SparkSession, source: Source) -> DataFrame:
    """Find items with no item-level classifier, identified by commitment id and 0-based position."""
    commitments = read_for_parsing(spark, source)
    parsed_items = items(commitments, "valor", "classificadores")
    exploded = commitments.select(
        "id", posexplode(parsed_items).alias("posicao", "item")
    )
    unclassified = exploded.where(zeroifnull(array_size("item.classificadores")) == 0)
    return unclassified.select(
        "id", "posicao", col("item.valor").alias("valor_item")
    ).distinct()


def item_classifier_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct commitments per item-level classifier."""
    commitments = read_for_parsing(spark, source)
    exploded = commitments.select(
        "id", explode(items(commitments, "classificadores")).alias("item")
    )
    return (
        exploded.select("id", inline("item.classificadores"))
        .groupBy(*classifier_columns())
        .agg(_commitment_count())
    )


def fact_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return each commitment's lowest product id, to which the mart attributes its full amount."""
    commitments = read_for_parsing(spark, source)
    return deduplicate_by_id(
        commitments, "valor", id_produto=lowest_product_id(commitments)
    ).where(isnotnull("id_produto"))


def commitment_headlines(spark: SparkSession, source: Source) -> DataFrame:
    """Return each commitment with the name of its first product as a short description."""
    commitments = read_for_parsing(spark, source)
    first_product_name = try_element_at(
        products(commitments, PRODUCT_NAME)[PRODUCT_NAME], lit(1)
    )
    return deduplicate_by_id(commitments, "codigo", primeiro_produto=first_product_name)


def unit_product_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the purchase count and total amount by unit and product."""
    grouped = _explode_product_field(
        read_for_parsing(spark, source), "precoTotal"
    ).groupBy("codigoug", "id_produto")
    return grouped.agg(
        count("*").alias("compras"),
        F.sum("precoTotal").cast(AMOUNT_TOTAL_TYPE).alias("total"),
    )


def product_price_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum and maximum unit price of each product, without rounding."""
    grouped = _explode_product_field(
        read_for_parsing(spark, source), "precoUnitario"
    ).groupBy("id_produto")
    return grouped.agg(
        F.min("precoUnitario").alias("menor_preco"),
        F.max("precoUnitario").alias("maior_preco"),
    )


def supply_unit_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count purchases and distinct products per supply unit. An empty unit is treated as null."""
    supply_unit = null_if_empty(SUPPLY_UNIT).alias("unidade")
    grouped = _explode_product_field(
        read_for_parsing(spark, source), SUPPLY_UNIT
    ).groupBy(supply_unit)
    return grouped.agg(
        count("*").alias("compras"), count_distinct("id_produto").alias("qtd_produtos")
    )


def _commitment_count() -> Column:
    return count_distinct("id").alias("qtd_empenhos")


def _explode_product_field(commitments: DataFrame, field: str) -> DataFrame:
    """Explode products to one row per commitment and position, selecting ``field`` and dropping null product ids."""
    parsed_products = products(commitments, "id", field)
    exploded = commitments.select(
        "id", "codigoug", posexplode(parsed_products).alias("position", "product")
    )
    purchases = exploded.select(
        "id",
        "codigoug",
        "position",
        col("product.id").alias("id_produto"),
        f"product.{field}",
    )
    return purchases.where(isnotnull("id_produto")).distinct()
