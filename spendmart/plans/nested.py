"""Materialize the commitments with their JSON columns parsed into typed arrays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size, col, flatten, zeroifnull

from spendmart.functions.commitments import (
    CLASSIFIER_SEGMENTS,
    CLASSIFIER_TYPE,
    classifiers,
    items,
    products,
)
from spendmart.functions.numbers import sum_amount_array
from spendmart.operators.rows import deduplicate_wide_rows
from spendmart.sources.scratch import scratch_location
from spendmart.sources.tables import Source, read_for_parsing


def commitments_nested_table(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write the nested table to ``location`` and return the array sizes and totals of each stored commitment."""
    nested = write_nested(
        read_for_parsing(spark, source), location or scratch_location(spark, "nested")
    )

    def count_nested_elements(arrays: Column) -> Column:
        return zeroifnull(array_size(flatten(array_compact(arrays))))

    return nested.select(
        "id",
        array_size("classificadores").alias("n_classificadores"),
        array_size("itens").alias("n_itens"),
        array_size("produto").alias("n_produtos"),
        col("classificadores")[CLASSIFIER_TYPE].alias("tipos"),
        count_nested_elements(col("classificadores")[CLASSIFIER_SEGMENTS]).alias(
            "n_segmentos"
        ),
        count_nested_elements(col("itens.classificadores")).alias(
            "n_classificadores_itens"
        ),
        sum_amount_array("itens.valor").alias("soma_itens"),
        sum_amount_array("produto.precoTotal").alias("soma_produtos"),
    )


def write_nested(commitments: DataFrame, location: str) -> DataFrame:
    """Write deduplicated commitments with typed arrays, partitioned by fiscal year, and return the written table.

    Pass the result to other jobs as ``{"empenhos": table}`` to skip JSON parsing. Only loads and quality
    checks, which validate the raw text, need the original extract.
    """
    deduplicated = deduplicate_wide_rows(commitments)
    arrays = {
        "classificadores": classifiers(deduplicated),
        "itens": items(deduplicated),
        "produto": products(deduplicated),
    }
    nested = deduplicated.withColumns(arrays)
    nested.write.parquet(location, partitionBy="ano")
    return (
        commitments.sparkSession.read.schema(nested.schema)
        .parquet(location)
        .select(*commitments.columns)
    )
