"""Validate written rows against their tables' declared constraints as the final step before publishing."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, greatest, lit, zeroifnull
from pyspark.sql.types import IntegralType

from spendmart.functions.columns import sql_literal, sql_name
from spendmart.operators.checks import RowRule, check_rows
from spendmart.operators.rows import union_all
from spendmart.sources.definitions import Table
from spendmart.sources.store import Release

_MAX_LONG = str(2**63 - 1)


class BatchRefused(Exception):
    """Raised when a batch fails validation. No part of the batch is published."""

    def __init__(self, broken_rules: Mapping[str, int], unfit_commitments: int = 0):
        summary = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(broken_rules.items())
        )
        super().__init__(f"batch refused: {summary}")
        self.broken_rules = dict(broken_rules)
        self.unfit_commitments = unfit_commitments


def build_constraint_report(
    release: Release, written_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one ``(tabela, regra, verificadas, violacoes)`` row per constraint of the tables in ``written_dfs``.

    Row-level rules are counted during the scan. Only unique and foreign key checks need to group by value.
    """
    row_reports = [
        check_rows(table.name, df, rules)
        for table, df in written_dfs.items()
        if (rules := _build_row_rules(table))
    ]
    return union_all([_check_key_constraints(release, written_dfs), *row_reports])


def raise_on_violations(report: DataFrame) -> None:
    """Collect a report with one row per rule and raise ``BatchRefused`` if any rule is violated."""
    if violations := {
        f"{row.tabela}.{row.regra}": row.violacoes
        for row in report.collect()
        if row.violacoes
    }:
        raise BatchRefused(violations)


def _check_key_constraints(
    release: Release, written_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count unique key and foreign key violations in one aggregation, so both checks share a shuffle.

    Each row emits a key value per rule, and each rule limits the row count per value: one for a unique key, and
    for a foreign key unlimited if the value exists in the parent table, otherwise zero. Integer unique keys are
    packed into 64-bit bitmaps, one bit per value, so a range of consecutive keys is shuffled as only a few rows.
    """
    rules = []
    table_structs = defaultdict(list)
    parent_structs = defaultdict(list)
    for table in written_dfs:
        for key in table.keys:
            number_sql, text_sql = _key_value_sql(table, key)
            bucket_sql = f"shiftright(bigint({number_sql}), 6)"
            bitmask_sql = f"shiftleft(1L, int(zeroifnull(bigint({number_sql}) & 63)))"
            table_structs[table].append(
                _rule_struct_sql(len(rules), bucket_sql, text_sql, 1, "0", bitmask_sql)
            )
            rules.append((table.name, ",".join(key)))
        for field in table.fields:
            if parent := field.references:
                table_structs[table].append(
                    _rule_struct_sql(
                        len(rules), *_key_value_sql(table, [field.name]), 1, "0"
                    )
                )
                parent_structs[parent].append(
                    _rule_struct_sql(
                        len(rules),
                        *_key_value_sql(parent, parent.columns[:1]),
                        0,
                        _MAX_LONG,
                    )
                )
                rules.append((table.name, field.name))

    # Add a zero-count placeholder per rule so that rules with no input rows still appear in the report.
    scans = [
        (
            release.store.spark.range(len(rules), numPartitions=1),
            [_rule_struct_sql("CAST(id AS int)", "0", "NULL", 0, "0")],
        )
    ]
    scans += [(written_dfs[table], structs) for table, structs in table_structs.items()]
    scans += [
        (release.read(table), structs) for table, structs in parent_structs.items()
    ]
    table_name_sql, rule_name_sql = (
        f"array({', '.join(map(sql_literal, labels))})[rule]"
        for labels in zip(*rules, strict=True)
    )
    max_rows = greatest(F.max("allowed"), bit_count(bit_or("bit")))
    return (
        union_all(
            df.selectExpr(f"inline(array({', '.join(structs)}))")
            for df, structs in scans
        )
        .where("number IS NOT NULL OR text IS NOT NULL")
        # Each rule uses only one of the two columns. Fill the other, since non-null grouping keys are faster.
        .groupBy("rule", zeroifnull("number"), coalesce("text", lit("")))
        .agg(
            F.sum("rows").alias("rows"),
            greatest(F.sum("rows") - max_rows, lit(0)).alias("excess"),
        )
        .groupBy("rule")
        .agg(F.sum("rows").alias("verificadas"), F.sum("excess").alias("violacoes"))
        .selectExpr(
            f"{table_name_sql} AS tabela",
            f"{rule_name_sql} AS regra",
            "verificadas",
            "violacoes",
        )
    )


def _rule_struct_sql(
    rule_id: int | str,
    number_sql: str,
    text_sql: str,
    row_count: int,
    max_rows_sql: str,
    bitmask_sql: str = "0L",
) -> str:
    value_sql = (
        f"CAST({number_sql} AS bigint) AS number, CAST({text_sql} AS string) AS text"
    )
    return f"struct({rule_id} AS rule, {value_sql}, {row_count} AS rows, CAST({max_rows_sql} AS bigint) AS allowed, {bitmask_sql} AS bit)"


def _key_value_sql(table: Table, columns: Sequence[str]) -> tuple[str, str]:
    """Return ``(number, text)`` SQL expressions for a key. Only one is used, and both are null if any key column is."""
    names = list(map(sql_name, columns))
    if len(names) > 1:
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in names)
        return "NULL", f"IF({all_not_null}, to_json(struct({', '.join(names)})), NULL)"
    return (
        (names[0], "NULL")
        if isinstance(table.field(columns[0]).type, IntegralType)
        else ("NULL", names[0])
    )


def _build_row_rules(table: Table) -> list[RowRule]:
    rules = {}
    for field in table.fields:
        column = sql_name(field.name)
        if field.required:
            rules[f"{field.name}:obrigatorio"] = f"{column} IS NOT NULL"
        if field.width:
            rules[f"{field.name}:largura"] = f"length({column}) <= {field.width}"
        if field.allowed:
            rules[f"{field.name}:dominio"] = (
                f"{column} IN ({', '.join(map(sql_literal, field.allowed))})"
            )
    return [RowRule(name, condition) for name, condition in rules.items()]
