"""Register stored tables in the Spark catalog for SQL users and reporting tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spendmart.functions.columns import sql_literal, sql_name
from spendmart.operators.rows import union_all
from spendmart.sources.definitions import Table
from spendmart.sources.store import Release


def register_tables(
    release: Release, tables: Sequence[Table], namespace: str, description: str
) -> None:
    """Create the namespace and its external tables if missing, and point each table at the release's files.

    Each table is switched atomically, in the order given, so list dimensions before their fact table.
    Treat the catalog tables as read-only: rows inserted through them would not be part of any release.
    """
    spark = release.store.spark
    root = release.store.folder
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {sql_name(namespace)} "
        f"COMMENT {sql_literal(description)} LOCATION {sql_literal(root.path('_namespace'))}"
    )
    for table in tables:
        qualified_name = f"{sql_name(namespace)}.{sql_name(table.name)}"
        location = _get_table_location(release, table)
        if spark.catalog.tableExists(qualified_name):
            spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {sql_literal(location)}"
            )
        else:
            options = release.store.read_options(table)
            spark.catalog.createTable(
                qualified_name,
                location,
                "parquet",
                table.schema,
                table.description,
                **options,
            )


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """List each table in the namespace with its column count, whether it has a description, and its row count."""
    return union_all(
        df.select(
            lit(name).alias("tabela"),
            lit(len(df.columns)).alias("colunas"),
            lit(bool(description)).alias("descrita"),
            count("*").alias("linhas"),
        )
        for name, description, df in _list_tables(spark, namespace)
    )


def describe_columns(spark: SparkSession, namespace: str) -> DataFrame:
    """List each column in the namespace with its type, table and column descriptions, and non-null count."""

    def describe_table(name: str, description: str | None, df: DataFrame) -> DataFrame:
        struct_exprs = []
        column_metadata = spark.sql(
            f"DESCRIBE TABLE {sql_name(namespace)}.{sql_name(name)}"
        ).collect()[: len(df.columns)]
        for column, data_type, comment in column_metadata:
            values = (name, description or "", column, data_type, comment or "")
            struct_exprs.append(
                f"struct({', '.join(map(sql_literal, values))}, count({sql_name(column)}))"
            )
        return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")

    columns_df = union_all(
        describe_table(*table) for table in _list_tables(spark, namespace)
    )
    return columns_df.toDF(
        "tabela",
        "descricao_tabela",
        "coluna",
        "tipo",
        "descricao_coluna",
        "preenchidas",
    )


def _get_table_location(release: Release, table: Table) -> str:
    """Return the table's data directory, or a glob matching all of them if its appends are not yet compacted."""
    root = release.store.folder
    folders = release.folders(table)
    if not folders:
        folders = ["empty"]
        root.make_folder(f"{table.name}/empty")
    pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
    return root.path(f"{table.name}/{pattern}")


def _list_tables(
    spark: SparkSession, namespace: str
) -> list[tuple[str, str | None, DataFrame]]:
    persistent_tables = [
        table for table in spark.catalog.listTables(namespace) if not table.isTemporary
    ]
    prefix = f"{sql_name(namespace)}."
    return [
        (table.name, table.description, spark.table(prefix + sql_name(table.name)))
        for table in persistent_tables
    ]
