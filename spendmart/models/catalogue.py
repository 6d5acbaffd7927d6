"""Consolidate matching product ids into product groups and compare the prices that spending units pay for them.

``operators.matching`` determines which ids refer to the same product. Purchases are deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnotnull,
    max_by,
    posexplode,
    struct,
    trim,
    upper,
)

from spendmart.functions.commitments import (
    PRODUCT_DESCRIPTION,
    PRODUCT_NAME,
    SUPPLY_UNIT,
    has_unit,
    is_posted,
    products,
)
from spendmart.functions.numbers import safe_divide
from spendmart.functions.text import null_if_empty
from spendmart.operators.joins import lookup_join
from spendmart.operators.matching import match_products
from spendmart.operators.rows import union_all
from spendmart.operators.running import lower_medians
from spendmart.sources.scratch import materialize
from spendmart.sources.tables import Source, read_for_parsing, read_table

# Purchase columns needed only for the price comparison.
_PRICING_COLUMNS = ("codigoug", "statusdocumento", "unidade", "price")


def product_catalog_consolidation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product id with its most frequent name and its group, named after the group's most purchased id."""
    return consolidate_products(
        _read_committed_purchases(spark, source, without=_PRICING_COLUMNS)
    )


def direct_purchase_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Like ``product_catalog_consolidation``, but also include products from the units' direct purchase catalogs."""
    purchases = [
        read(spark, source, without=_PRICING_COLUMNS)
        for read in (_read_committed_purchases, _read_direct_purchases)
    ]
    return consolidate_products(union_all(purchases))


def unit_price_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each spending unit's median price per product group and supply unit with the overall median.

    Includes products on commitments and posted direct purchases.
    """
    purchases = union_all(
        [
            _read_committed_purchases(spark, source),
            _read_direct_purchases(spark, source).where(is_posted()),
        ]
    )
    product_groups = materialize(
        consolidate_products(purchases).select("id_produto", "grupo", "nome_grupo"),
        "goods",
    )
    prices = lookup_join(
        purchases.where(has_unit() & (col("price") > 0)),
        product_groups.drop("nome_grupo"),
        "id_produto",
    ).select(
        struct("grupo", "unidade").alias("good"),
        col("codigoug").alias("codigo_ug"),
        "price",
    )
    prices = materialize(prices, "prices")
    # Join group names after aggregating, once per supply unit, to keep them out of the price sort.
    group_names = product_groups.where(col("id_produto") == col("grupo")).drop(
        "id_produto"
    )
    overall_medians = lower_medians(prices, ["good"], "price").toDF(
        "good", "compras_geral", "preco_mediano_geral"
    )
    overall_medians = overall_medians.withColumn("grupo", col("good.grupo")).join(
        group_names, "grupo"
    )
    return (
        lower_medians(prices, ["good", "codigo_ug"], "price")
        .join(overall_medians, "good")
        .select(
            "grupo",
            "nome_grupo",
            "good.unidade",
            "codigo_ug",
            col("rows").alias("compras"),
            col("median").alias("preco_mediano"),
            "compras_geral",
            "preco_mediano_geral",
            safe_divide("median", "preco_mediano_geral").alias("razao"),
        )
    )


def consolidate_products(purchases: DataFrame) -> DataFrame:
    """Group matching products, given one ``(id_produto, name, description)`` row per purchase."""
    product_groups = match_products(
        purchases.select("id_produto", "name", "description")
    ).toDF("id_produto", "good")
    most_frequent_name = max_by("name", struct(isnotnull("name"), "count", "name"))
    members = materialize(
        purchases.groupBy("id_produto", "name")
        .count()
        .groupBy("id_produto")
        .agg(most_frequent_name.alias("nome_produto"), F.sum("count").alias("compras"))
        .join(product_groups, "id_produto"),
        "members",
    )
    popularity_key = struct("compras", bitwise_not("id_produto"))
    canonical_products = members.groupBy("good").agg(
        max_by("id_produto", popularity_key).alias("grupo"),
        max_by("nome_produto", popularity_key).alias("nome_grupo"),
        count("*").alias("produtos_no_grupo"),
    )
    return lookup_join(members, canonical_products, "good").drop("good")


def _read_committed_purchases(
    spark: SparkSession, source: Source, without: Sequence[str] = ()
) -> DataFrame:
    commitments = read_for_parsing(spark, source)
    product = col("product")
    product_array = products(
        commitments,
        "id",
        PRODUCT_NAME,
        PRODUCT_DESCRIPTION,
        SUPPLY_UNIT,
        "precoUnitario",
    )
    purchases = commitments.select(
        "id", "codigoug", posexplode(product_array).alias("position", "product")
    ).select(
        "id",
        "position",
        "codigoug",
        product["id"].alias("id_produto"),
        product[PRODUCT_NAME].alias("name"),
        product[PRODUCT_DESCRIPTION].alias("description"),
        _normalize_supply_unit(product[SUPPLY_UNIT]),
        product["precoUnitario"].alias("price"),
    )
    purchases = purchases.where(isnotnull("id_produto")).drop(*without)
    return materialize(
        purchases.dropDuplicates(["id", "position"]).drop("id", "position"), "purchases"
    )


def _read_direct_purchases(
    spark: SparkSession, source: Source, without: Sequence[str] = ()
) -> DataFrame:
    purchases = read_table(spark, source, "compra_direta").select(
        "id",
        "codigoug",
        "statusdocumento",
        "id_produto",
        col("nome").alias("name"),
        col("descricao").alias("description"),
        _normalize_supply_unit(col("unidade")),
        col("preco_unitario").alias("price"),
    )
    purchases = purchases.where(isnotnull("id_produto")).drop(*without)
    return materialize(purchases.dropDuplicates(["id"]).drop("id"), "direct-purchases")


def _normalize_supply_unit(text: Column) -> Column:
    return null_if_empty(upper(trim(text))).alias("unidade")
