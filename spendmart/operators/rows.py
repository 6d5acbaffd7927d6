"""DataFrame helpers for computed columns, deduplication and selecting one row per key."""

from collections.abc import Iterable, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from spendmart.functions.columns import alias_columns, sql_literal, sql_name
from spendmart.sources.scratch import materialize

MAX_FILTER_WORDS = 4 * 1024 * 1024


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression once per row regardless of downstream operations.

    The optimizer inlines a projected expression into every filter on it, including filters inferred from
    joins and explodes, which would parse the same JSON repeatedly. It does not inline a generator's output.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return (
        df.select(*passthrough_cols, inline(array(struct(*alias_columns(columns)))))
        if columns
        else df
    )


def deduplicate_by_id(df: DataFrame, *columns: str, **computed: Column) -> DataFrame:
    """Return ``id``, ``columns`` and ``computed`` for each distinct id.

    Rows that share an id are exact duplicates, so a ``distinct`` after the projection removes them. Only
    the selected columns are shuffled, and duplicates within a partition are removed before the shuffle.
    """
    return (
        with_computed_columns(df, **computed)
        .select("id", *columns, *computed)
        .distinct()
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one complete row per key, including the null key. Each task keeps one row per key before the shuffle.

    ``dropDuplicates`` would instead compute one aggregate per column, on both sides of the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def max_row_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return ``key`` and ``order_cols`` from each key's maximum row, compared column by column with nulls lowest.

    All values, including nulls, come from that one row. Partial aggregation leaves one row per key in each task before the shuffle.
    """
    return (
        df.groupBy(key)
        .agg(F.max(struct(*order_cols)).alias("greatest"))
        .select(key, "greatest.*")
    )


def row_salt(df: DataFrame, *columns: str) -> Column:
    """Return a 64-bit hash that distributes rows evenly and is deterministic across task retries.

    Rows that map one-to-one to a Parquet scan are hashed by file path and row index, so even duplicates get different salts.
    Other rows are hashed by ``columns``, which defaults to all columns.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in (
        "Project",
        "Filter",
        "SubqueryAlias",
        "RepartitionByExpression",
    ):
        plan = plan.child()
    if plan.nodeName() == "LogicalRelation":
        with suppress(AnalysisException):
            metadata = df.metadataColumn("_metadata")
            if "row_index" in df.select(metadata).schema[0].dataType.names:
                return xxhash64(metadata.file_path, metadata.row_index)
    return xxhash64(*(columns or map(sql_name, df.columns)))


def deduplicate_wide_rows(df: DataFrame) -> DataFrame:
    """Keep one complete row per ``id`` in a wide table with few duplicates, without shuffling most rows.

    Duplicate ids are added to a broadcast Bloom filter of at most ``MAX_FILTER_WORDS`` 64-bit words.
    A row whose bit is unset is unique and passes through; only the rest are shuffled and deduplicated by id.
    """
    duplicate_ids = materialize(
        df.groupBy("id").count().where(col("count") > 1).select("id"), "repeated-ids"
    )
    word_index = pmod(xxhash64("id"), min(duplicate_ids.count() + 1, MAX_FILTER_WORDS))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), pmod(F.hash("id"), 64))
    bloom_filter = materialize(
        duplicate_ids.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        ),
        "id-filter",
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_be_duplicate = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    unique_rows, possible_duplicates = (
        joined.where(condition).select(*df.columns)
        for condition in (~may_be_duplicate, may_be_duplicate)
    )
    return unique_rows.union(possible_duplicates.dropDuplicates(["id"]))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prepend ``prefix`` to every column name."""
    return df.toDF(*[prefix + name for name in df.columns])


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants, such as report labels, without starting Python workers."""
    values = ", ".join(f"struct({', '.join(map(sql_literal, row))})" for row in rows)
    return spark.sql(f"SELECT inline(CAST(array({values}) AS array<struct<{schema}>>))")
