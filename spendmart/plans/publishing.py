"""The nightly workload: read source tables from the catalog and publish reports and mart tables to it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendmart.functions.columns import sql_literal, sql_name
from spendmart.mart.dimensions import Batch
from spendmart.mart.tables import DESCRIPTION, STAR_TABLES
from spendmart.operators.parallel import run_in_parallel
from spendmart.operators.rows import union_all
from spendmart.plans import retail
from spendmart.plans.warehouse import open_mart, generate_scratch_namespace
from spendmart.sources.catalog import register_tables
from spendmart.sources.definitions import Field, Table
from spendmart.sources.scratch import scratch_location
from spendmart.sources.tables import named_source

REPORTS = (
    retail.product_catalog,
    retail.invoice_statement,
    retail.seller_ranking,
    retail.category_gross_profit,
    retail.customers_by_city,
)
# The workload's source tables, grouped by default namespace.
SOURCE_NAMESPACES = {
    "vendas": ("produto", "categoria", "nota_fiscal", "item_nota_fiscal"),
    "geral": ("pessoa_fisica", "endereco", "bairro", "cidade", "estado"),
    "public": ("empenhos", "unidade_gestora"),
}
# The column summed for each table's control total.
CONTROL_COLUMNS = {
    "product_catalog": "venda_produto",
    "seller_ranking": "valor_total_vendido",
    "category_gross_profit": "lucro_bruto",
    "customers_by_city": "qtde_clientes",
    "fato_empenho": "valor_empenhado",
    "mv_empenho_ug_mes": "total_empenhado",
}


def named_table_workload(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Register a source directory's tables, publish the workload to ``<prefix>dm`` and return its control totals."""
    prefix = f"{generate_scratch_namespace()}_" if prefix is None else prefix
    catalog_names = {}
    for namespace, tables in SOURCE_NAMESPACES.items():
        schema = sql_name(prefix + namespace)
        placeholder_dir = scratch_location(spark, "namespace")
        spark.sql(f"CREATE SCHEMA {schema} LOCATION {sql_literal(placeholder_dir)}")
        for table in tables:
            catalog_names[table] = f"{schema}.{table}"
            spark.catalog.createTable(
                catalog_names[table], f"{source}/{table}.parquet", "parquet"
            )
    return publish_workload(spark, catalog_names, f"{prefix}dm", location)


def publish_workload(
    spark: SparkSession,
    catalog_names: Mapping[str, str],
    namespace: str,
    location: str | None = None,
) -> DataFrame:
    """Load the mart and run the retail ``REPORTS`` from catalog tables, publishing all outputs to ``namespace``.

    ``catalog_names`` maps each source table to its catalog name; omitted tables default to their own name.
    All sources are validated before anything is written. Returns each published table's row count and
    control total, read back through the catalog.
    """
    required_tables = [
        table for tables in SOURCE_NAMESPACES.values() for table in tables
    ]
    source = named_source(
        spark, {table: catalog_names.get(table, table) for table in required_tables}
    )
    mart = open_mart(spark, location, namespace)
    mart.load(Batch.read(spark, source))
    mart.refresh_summary()

    reports, draft = {}, mart.store.draft()
    for job in REPORTS:
        df = job(spark, source)
        fields = tuple(Field(field.name, field.dataType) for field in df.schema)
        reports[Table(job.__name__, job.__doc__.splitlines()[0], fields)] = df
    run_in_parallel(
        spark, [partial(draft.replace, table, df) for table, df in reports.items()]
    )
    draft.publish()
    register_tables(draft, list(reports), namespace, DESCRIPTION)

    return union_all(
        spark.table(f"{sql_name(namespace)}.{table.name}").selectExpr(
            f"'{table.name}' AS tabela",
            "count(*) AS linhas",
            f"CAST(sum({CONTROL_COLUMNS.get(table.name, 'NULL')}) AS decimal(38,4)) AS total",
        )
        for table in (*reports, *STAR_TABLES)
    )
