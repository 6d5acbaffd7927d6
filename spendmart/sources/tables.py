"""Source table schemas and readers.

A *source* is either a directory containing ``<table>.parquet`` for each table, or a mapping from table
names to DataFrames, for tables stored elsewhere.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendmart.functions.columns import sql_name
from spendmart.operators.sizing import repartition_if_small

Source = str | Mapping[str, DataFrame]

SCHEMAS = {
    "empenhos": (
        "id bigint, codigo string, ano int, codigoug string, nomeug string, codigocredor string, nomecredor string, "
        "dataemissao string, datacontabilizacao string, modalidade string, statusdocumento string, "
        "tipoalteracao string, codparcela string, valor decimal(18,2), classificadores string, itens string, "
        "produto string"
    ),
    "unidade_gestora": (
        "codigo string, ano int, titulo string, sigla string, tipoug string, nomepoder string, nomemunicipio string"
    ),
    "ordem_bancaria_orcamentaria": (
        "id bigint, codigo string, ano int, codigone string, codigoug string, dataemissao string, "
        "statusdocumento string, valor decimal(18,2)"
    ),
    "compra_direta": (
        "id bigint, codigoug string, data_compra date, statusdocumento string, id_produto bigint, nome string, "
        "descricao string, unidade string, quantidade decimal(18,2), preco_unitario decimal(18,2)"
    ),
    "nota_fiscal": (
        "id bigint, numero_nf bigint, data_venda date, id_cliente bigint, id_vendedor bigint, "
        "id_forma_pagto bigint, valor decimal(18,2)"
    ),
    "item_nota_fiscal": (
        "id_nota_fiscal bigint, id_produto bigint, quantidade decimal(18,2), valor_unitario decimal(18,2), "
        "valor_venda_real decimal(18,2)"
    ),
    "produto": "id bigint, nome string, id_categoria bigint, valor_custo decimal(18,2), valor_venda decimal(18,2)",
    "pessoa_fisica": "id bigint, nome string",
    "endereco": "id_pessoa bigint, id_bairro bigint",
    "categoria": "id bigint, descricao string",
    "bairro": "id bigint, id_cidade bigint",
    "cidade": "id bigint, descricao string, id_estado bigint",
    "estado": "id bigint, sigla string",
}


def read_table(
    spark: SparkSession, source: Source, name: str, *, extra_columns: bool = False
) -> DataFrame:
    """Read a source table with its declared columns, or with all columns if ``extra_columns`` is set."""
    if isinstance(source, Mapping):
        declared_columns = [
            column
            for column in StructType.fromDDL(SCHEMAS[name]).names
            if column in source[name].columns
        ]
        return source[name] if extra_columns else source[name].select(declared_columns)
    reader = spark.read if extra_columns else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{source}/{name}.parquet")


def read_for_parsing(spark: SparkSession, source: Source) -> DataFrame:
    """Read the commitments for a job that parses their JSON columns.

    The JSON compresses about 20x in Parquet, so a small extract has only one or two splits but is expensive to
    parse. Small inputs are repartitioned by id, which also co-locates duplicates. Large inputs are not shuffled.
    """
    return repartition_if_small(read_table(spark, source, "empenhos"), "id")


def catalog_source(spark: SparkSession, *namespaces: str) -> dict[str, DataFrame]:
    """Build a source from catalog tables, searching ``namespaces`` in order, or the current namespace by default."""
    catalog_names = {}
    for table in SCHEMAS:
        candidates = [f"{namespace}.{table}" for namespace in namespaces] or [table]
        if resolved_name := next(filter(spark.catalog.tableExists, candidates), None):
            catalog_names[table] = resolved_name
    return named_source(spark, catalog_names)


def named_source(
    spark: SparkSession, catalog_names: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Build a source from a mapping of source tables to qualified or unqualified catalog table or view names.

    Storage format, column order and extra columns don't matter. A missing column or type mismatch raises ``ValueError``.
    """
    return {
        table: _conform_to_schema(spark.table(name), table, name)
        for table, name in catalog_names.items()
    }


def _conform_to_schema(df: DataFrame, table: str, catalog_name: str) -> DataFrame:
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[table])
    }
    actual_types = dict.fromkeys(expected_types, "missing") | {
        column.lower(): dtype for column, dtype in df.dtypes
    }
    mismatches = [
        f"{column} is {actual_types[column]}, not {dtype}"
        for column, dtype in expected_types.items()
        if actual_types[column] != dtype
    ]
    if mismatches:
        raise ValueError(
            f"{catalog_name} can't serve as {table}: {'; '.join(mismatches)}"
        )
    return df.select(
        *expected_types,
        *[
            sql_name(column)
            for column in df.columns
            if column.lower() not in expected_types
        ],
    )
