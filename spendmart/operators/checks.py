"""Data quality checks. Parquet does not enforce constraints, so each check counts the rows that violate a rule.

Every check returns one row per rule, including rules with no violations: ``tabela``, ``regra``, ``verificadas``
(rows the rule applies to) and ``violacoes``. Rules of the same type share a pass and a shuffle, and rows are
pre-aggregated by key before the shuffle, so hot keys add no extra cost.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, get, lit, when, zeroifnull
from pyspark.sql.types import IntegralType

from spendmart.functions.columns import alias_columns, sql_literal, sql_name
from spendmart.operators.rows import union_all


@dataclass(frozen=True)
class RowRule:
    """A SQL condition (``holds``) required of every row matching ``applies``. As in a ``CHECK`` constraint, null passes."""

    name: str
    holds: str
    applies: str = "true"


@dataclass(frozen=True)
class Key:
    """The columns of a unique or foreign key. Rows with a null in any key column are skipped."""

    table: str
    rows: DataFrame
    columns: Sequence[str]


def check_rows(table: str, df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Count the rows that violate each rule."""
    counts_sql = ", ".join(
        f"struct({sql_literal(table)} AS tabela, {sql_literal(rule.name)} AS regra, "
        f"count_if({rule.applies}) AS verificadas, "
        f"count_if(({rule.applies}) AND NOT ({rule.holds})) AS violacoes)"
        for rule in rules
    )
    return df.selectExpr(f"inline(array({counts_sql}))")


def check_keys(keys: Sequence[Key]) -> DataFrame:
    """Count duplicate rows beyond the first per key value, and the duplicated values in ``chaves_repetidas``."""
    key_values = union_all(
        _select_key_values(key, rule=rule_id) for rule_id, key in enumerate(keys)
    )
    row_count = col("count")
    metrics = {
        "verificadas": row_count,
        "chaves_repetidas": (row_count > 1).cast("bigint"),
        "violacoes": row_count - 1,
    }
    return _build_report(keys, key_values.groupBy(*key_values.columns).count(), metrics)


def check_references(references: Sequence[tuple[Key, Key]]) -> DataFrame:
    """For each ``(child, parent)`` pair, count the orphaned child rows whose key is missing from the parent."""
    key_values = union_all(
        _select_key_values(key, rule=rule_id, is_child=is_child)
        for rule_id, (child, parent) in enumerate(references)
        for key, is_child in ((child, True), (parent, False))
    )
    value_counts = key_values.groupBy(*key_values.drop("is_child").columns).agg(
        count_if("is_child").alias("children"), bool_and("is_child").alias("orphaned")
    )
    metrics = {
        "verificadas": col("children"),
        "violacoes": when(col("orphaned"), col("children")),
    }
    return _build_report([child for child, _ in references], value_counts, metrics)


def _select_key_values(key: Key, **tags: int | bool) -> DataFrame:
    """Select non-null key values into columns named by type and position, so the keys of all rules can be unioned."""
    columns = [f"{sql_literal(value)} AS {name}" for name, value in tags.items()]
    for position, name in enumerate(key.columns):
        sql_type = (
            "bigint"
            if isinstance(key.rows.schema[name].dataType, IntegralType)
            else "string"
        )
        columns.append(f"CAST({sql_name(name)} AS {sql_type}) AS {sql_type}_{position}")
    return key.rows.where(
        " AND ".join(f"{sql_name(name)} IS NOT NULL" for name in key.columns)
    ).selectExpr(*columns)


def _build_report(
    keys: Sequence[Key], value_counts: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Sum the metrics per rule. A placeholder row per rule ensures that rules with no input rows still appear."""
    placeholders = value_counts.sparkSession.range(len(keys), numPartitions=1).select(
        col("id").cast("int").alias("rule")
    )
    labels = {
        "tabela": [key.table for key in keys],
        "regra": [",".join(key.columns) for key in keys],
    }
    return (
        union_all([value_counts.select("rule", *alias_columns(metrics)), placeholders])
        .groupBy("rule")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in metrics])
        .select(
            *[get(lit(values), "rule").alias(name) for name, values in labels.items()],
            *metrics,
        )
    )
