"""Corpus table readers and DataFrame helpers shared by the operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from spendmart.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents.parquet`` in ``folder``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``pages.parquet`` from ``folder``."""
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{folder}/pages.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    """Sanitize text for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any column of the same name.

    The struct goes through ``explode`` so that a downstream filter on one of its fields doesn't evaluate it twice.
    """
    temp_name = temp_column_name()
    struct_df = docs.withColumn(temp_name, explode(array(struct_col)))
    fields = {
        field: col(temp_name)[field]
        for field in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_name)


def row_key() -> Column:
    """Build a key shared only by identical rows, even when ``doc_id`` is null or duplicated."""
    content_hash = xxhash64(struct("*").cast("string"))
    return struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", content_hash.alias("content")
    )


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per row of ``keys_df``, whose only column holds ``row_key`` values."""
    join_key = temp_column_name()
    return (
        docs.withColumn(join_key, row_key())
        .dropDuplicates([join_key])
        .join(keys_df.toDF(join_key), join_key)
        .drop(join_key)
    )


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and immediately clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
