"""Approximate counts and quantiles, computed with bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
    year,
)

from spendmart.functions.commitments import (
    EXPENSE_NATURE,
    FUNDING_SOURCE,
    classifier_code,
    creditor_id,
    has_creditor,
    has_unit,
    is_posted,
    issue_date,
    products,
)
from spendmart.operators.rows import deduplicate_by_id
from spendmart.plans.flatten import explode_classifiers
from spendmart.sources.scratch import scratch_location
from spendmart.sources.tables import Source, read_for_parsing, read_table

# 2 ** 14 registers: at most 16 kB per sketch, for a standard error below 1%.
HLL_LG_CONFIG_K = 14
MERGE_GROUPS = 128


def approx_classifier_usage(
    spark: SparkSession,
    source: Source,
    types: Sequence[int] = (EXPENSE_NATURE, FUNDING_SOURCE),
) -> DataFrame:
    """Estimate distinct commitments and creditors per classifier. Only sketches are shuffled, not ids."""
    return (
        explode_classifiers(read_for_parsing(spark, source), types)
        .groupBy("nome_tipo", "valor_classificador")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("id", HLL_LG_CONFIG_K)).alias(
                "qtde_empenhos"
            ),
            hll_sketch_estimate(_creditor_sketch()).alias("qtde_credores"),
        )
    )


def approx_creditor_rollup(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write a creditor sketch per unit and month to ``location``, then roll up estimates from the stored sketches."""
    location = location or scratch_location(spark, "creditor-sketches")
    sketches = monthly_creditor_sketches(read_table(spark, source, "empenhos"))
    sketches.write.parquet(location)
    return roll_up_creditor_sketches(
        spark.read.schema(sketches.schema).parquet(location)
    )


def approx_amount_quantiles(
    spark: SparkSession, source: Source, relative_error: float = 0.001
) -> DataFrame:
    """Compute the count, min, max and approximate p50, p90 and p99 of posted amounts per expense nature."""
    posted = read_for_parsing(spark, source).where(
        is_posted() & col("valor").isNotNull()
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "valor", list(quantiles.values()), math.ceil(1 / relative_error)
    )
    return (
        deduplicate_by_id(
            posted, "valor", codigo_natureza=classifier_code(posted, EXPENSE_NATURE)
        )
        .groupBy("codigo_natureza")
        .agg(
            count("*").alias("qtd_empenhos"),
            F.min("valor").alias("menor_valor"),
            F.max("valor").alias("maior_valor"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def approx_heavy_products(
    spark: SparkSession, source: Source, min_share: float = 0.004
) -> DataFrame:
    """Return products with an estimated share of at least ``min_share`` of all purchases.

    The count error is below a tenth of that threshold. Duplicate rows are counted, because deduplication
    would require the shuffle that the sketch is meant to avoid.
    """
    commitments = read_for_parsing(spark, source)
    # The sketch's error is at most 3.5 / max_items_tracked of the total.
    max_items_tracked = lit(math.ceil(35 / min_share))
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    # Merge sketches in two stages so that no single task has to read one from every scan task.
    return (
        commitments.select(explode(products(commitments, "id")["id"]).alias("product"))
        .where(col("product").isNotNull())
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("*").alias("purchases"),
            call_function(
                "approx_top_k_accumulate", "product", max_items_tracked
            ).alias("sketch"),
        )
        # Unlike a global aggregate, grouping by a constant returns no row (and so no empty sketch) for empty input.
        .groupBy(lit(True))
        .agg(
            F.sum("purchases").alias("total_compras"),
            call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
        )
        .select(inline(top_k).alias("id_produto", "compras_estimadas"), "total_compras")
        .where(col("compras_estimadas") >= col("total_compras") * min_share)
    )


def monthly_creditor_sketches(commitments: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of the creditors of posted commitments, per unit and issue month."""
    return (
        commitments.where(is_posted() & has_unit() & has_creditor())
        .groupBy(
            col("codigoug").alias("codigo_ug"),
            trunc(issue_date(), "month").alias("mes"),
        )
        .agg(_creditor_sketch().alias("credores"))
        .where(col("mes").isNotNull())
    )


def roll_up_creditor_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct creditors per unit and year, per unit, per year and overall."""
    grouping_level = get(
        lit(["unidade_ano", "unidade", "ano", "total"]), grouping_id().cast("int")
    )
    return (
        sketches.withColumn("ano", year("mes"))
        .cube("codigo_ug", "ano")
        .agg(
            grouping_level.alias("nivel"),
            hll_sketch_estimate(hll_union_agg("credores")).alias("qtd_credores"),
        )
        .select("nivel", "codigo_ug", "ano", "qtd_credores")
    )


def _creditor_sketch() -> Column:
    # Hash the ids first: the sketch ignores empty strings, which must still count as a creditor.
    return hll_sketch_agg(
        when(creditor_id().isNotNull(), xxhash64("codigocredor")), HLL_LG_CONFIG_K
    )
