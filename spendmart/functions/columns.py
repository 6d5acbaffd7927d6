"""General helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return transform(array(value), func)[0]


def value_counts(values: Column) -> Column:
    """Return a ``(value, count)`` struct for each distinct array element. The array must not contain nulls."""

    def run_length_encode(sorted_values: Column) -> Column:
        def encode_run(ends: Column, index: Column) -> Column:
            count = ends[index] - zeroifnull(get(ends, index - 1))
            return struct(
                sorted_values[ends[index] - 1].alias("value"), count.alias("count")
            )

        run_ends = transform(
            sorted_values,
            lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i + 1),
        )
        return evaluate_once(
            array_compact(run_ends),
            lambda ends: transform(ends, lambda _, index: encode_run(ends, index)),
        )

    return evaluate_once(sort_array(values), run_length_encode)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with ``OR``."""
    return reduce(or_, conditions)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the keys whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def decode(
    code: Column | str, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map a code to its label, or to ``default`` if the code is null or unmapped."""
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return coalesce(try_element_at(label_map, code), lit(default).cast("string"))


def sql_name(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | bool | None) -> str:
    """Format a value as a SQL literal."""
    if isinstance(value, str):
        # Escape "$" because Spark treats "${" as the start of a variable substitution.
        return (
            "'"
            + value.translate({ord("\\"): "\\\\", ord("'"): "\\'", ord("$"): "\\u0024"})
            + "'"
        )
    return "NULL" if value is None else str(value)
