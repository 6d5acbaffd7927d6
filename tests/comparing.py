"""Run a job's reference SQL in DuckDB and compare the result with Spark's output."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from spendmart.statements import inline_dependencies, get_job_sql

# Surrogate key values are arbitrary, so the reference SQL omits them.
SURROGATE_KEYS = {
    "sk_ug",
    "sk_credor",
    "sk_natureza",
    "sk_fonte",
    "sk_programa",
    "sk_produto",
    "sk_empenho",
}
PREVIOUS_KEY_COLUMN = "sk_anterior"


def run_sql(
    source: str, statement: str, where: dict[str, str] | None = None
) -> pa.Table:
    """Run a statement in DuckDB against a source directory, with optional per-table filters in ``where``."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(str(path)).filter(
                (where or {}).get(path.stem, "true")
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as plain tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_sizes = Counter(dict(to_tuples(df.groupBy(spark_partition_id()).count())))
    return max(partition_sizes.values()) / partition_sizes.total()


def run_reference_query(source: str, statement: str) -> list[tuple]:
    """Return the rows of a query that may reference the library's SQL statements as well as the source tables."""
    return to_tuples(run_sql(source, inline_dependencies(statement)))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, all other values exactly."""

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert left == right or (
            len(left) == len(right) and all(map(values_match, left, right))
        ), (left, right)


def assert_matches_statement(job: Callable, result: DataFrame, source: str) -> None:
    """Assert that the schema and rows match the job's SQL, and that surrogate keys are positive, unique and stable."""
    actual = result.toArrow()
    expected = run_sql(source, get_job_sql(job))
    for key in SURROGATE_KEYS.intersection(actual.column_names):
        active_rows = (
            actual.filter(pc.field("acao") != "removido")
            if "acao" in actual.column_names
            else actual
        )
        values = active_rows[key].to_pylist()
        assert len(set(values)) == len(values) and all(value > 0 for value in values)
        if PREVIOUS_KEY_COLUMN in actual.column_names:
            assert all(
                previous in (None, value)
                for previous, value in to_tuples(
                    active_rows.select([PREVIOUS_KEY_COLUMN, key])
                )
            )
    comparable = actual.select(
        [
            name
            for name in actual.column_names
            if name not in {*SURROGATE_KEYS, PREVIOUS_KEY_COLUMN}
        ]
    )
    assert (comparable.schema.names, comparable.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(comparable), to_tuples(expected))
