"""Losslessly ingest CSV dumps of the source tables into typed Parquet tables.

The dialect matches a database CSV export: UTF-8 with a header, quotes doubled inside quoted values, null as an
empty field and the empty string as ``""``. Backslashes, line feeds and carriage returns in a value are
backslash-escaped, so every record is one line and files are splittable across tasks. A dump with unescaped line
breaks in its values can be read with ``multi_line``, but each file is then read by a single task.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from spendmart.sources.tables import SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
ROWS_PER_COMPRESSED_FILE = 25_000
_LINE_BREAK_ESCAPES = {"\n": r"\n", "\r": r"\r"}
_STRICT_READ_OPTIONS = {
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # The default is the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
}


def write_dump(df: DataFrame, dump_path: str, compressed: bool = False) -> None:
    """Write ``df`` to a new directory of CSV files that round-trip through ``read_dump``.

    With ``compressed``, files are gzipped. Gzip is not splittable, so the number of rows per file is capped.
    """
    escaped_columns = {
        name: _escape_text(col(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    compression_options = (
        {"compression": "gzip", "maxRecordsPerFile": ROWS_PER_COMPRESSED_FILE}
        if compressed
        else {}
    )
    df.withColumns(escaped_columns).write.options(
        **CSV_OPTIONS, **compression_options
    ).csv(dump_path)


def read_dump(
    spark: SparkSession, dump_path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read a dump with the table's declared schema, failing on any invalid header, record or value."""
    schema = StructType.fromDDL(SCHEMAS[table])
    # Spark reads values equal to nullValue as null. A random sentinel keeps "" distinct from null.
    reader = spark.read.options(
        **CSV_OPTIONS,
        **_STRICT_READ_OPTIONS,
        multiLine=multi_line,
        nullValue=uuid4().hex,
    )
    raw_df = reader.schema(
        StructType([StructField(field.name, StringType()) for field in schema])
    ).csv(dump_path)
    if not multi_line:
        string_columns = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]
        raw_df = raw_df.withColumns(
            {name: _unescape_text(col(name)) for name in string_columns}
        )
    return raw_df.select(*[_strict_cast(field).alias(field.name) for field in schema])


def ingest_dump(
    spark: SparkSession,
    dump_path: str,
    table: str,
    source_folder: str,
    multi_line: bool = False,
) -> DataFrame:
    """Write the dump as a new Parquet table under ``source_folder`` and return that table."""
    df = read_dump(spark, dump_path, table, multi_line)
    location = f"{source_folder}/{table}.parquet"
    df.write.parquet(location, compression="zstd")
    return spark.read.schema(df.schema).parquet(location)


def _escape_text(text: Column) -> Column:
    for character, escape in {"\\": r"\\", **_LINE_BREAK_ESCAPES}.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape_text(text: Column) -> Column:
    def unescape_line_breaks(segment: Column) -> Column:
        for character, escape in _LINE_BREAK_ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    segments = split(text, r"\\\\")
    unescaped = array_join(transform(segments, unescape_line_breaks), "\\")
    return when(text.contains("\\"), unescaped).otherwise(text)


def _strict_cast(field: StructField) -> Column:
    """Cast a column, failing on invalid values. The CSV reader itself would round ``1.005`` and read ``1,5`` as 15."""
    text = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    elif isinstance(data_type, DecimalType):
        pattern = rf"[+-]?[0-9]+(\.[0-9]{{0,{data_type.scale}}}0*)?"
    else:
        pattern = "[+-]?[0-9]+"
    value = when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    error_message = concat(
        lit(f"{field.name} must be {data_type.simpleString()}, but is "), text
    )
    return coalesce(value, when(text.isNotNull(), raise_error(error_message)))
