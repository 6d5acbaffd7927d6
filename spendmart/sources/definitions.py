"""Table definitions: columns, constraints, descriptions and storage layout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructType

from spendmart.functions.columns import sql_literal, sql_name


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is in characters; ``references`` is a foreign key to that table's first column."""

    name: str
    type: DataType = StringType()
    required: bool = False
    width: int | None = None
    allowed: tuple = ()
    default: str | int | None = None
    references: "Table | None" = None
    description: str = ""


@dataclass(frozen=True)
class Table:
    """A table definition. ``keys`` lists the column sets that must be unique.

    The ``searched_by`` columns get Parquet Bloom filters, so point lookups can skip non-matching row groups.
    """

    name: str
    description: str
    fields: tuple[Field, ...]
    keys: tuple[tuple[str, ...], ...] = ()
    partition_by: str | None = None
    searched_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema, with descriptions as column comments."""
        schema = StructType()
        for field in self.fields:
            schema.add(
                field.name,
                field.type,
                metadata={"comment": field.description} if field.description else {},
            )
        return schema

    @property
    def write_options(self) -> dict[str, bool]:
        """The Parquet writer options. Bloom filters are sized adaptively from the values written."""
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in self.searched_by
        }
        return bloom_options and {
            **bloom_options,
            "parquet.bloom.filter.adaptive.enabled": True,
        }

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with their default or null."""
        input_columns = set(df.columns)

        def build_cast_expr(field: Field) -> str:
            value = (
                sql_name(field.name)
                if field.name in input_columns
                else sql_literal(field.default)
            )
            return f"CAST({value} AS {field.type.simpleString()}) AS {sql_name(field.name)}"

        return df.selectExpr(*map(build_cast_expr, self.fields))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, which the optimizer can prune from joins and unions."""
        return self.conform(spark.range(0).select()).limit(0)
