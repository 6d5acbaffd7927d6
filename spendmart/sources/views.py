"""Reusable views of the source tables, prepared for joins shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendmart.operators.joins import lookup_join
from spendmart.sources.tables import Source, read_table

PAYMENTS = "ordem_bancaria_orcamentaria"

# Join key from a payment to its commitment. Not unique: instalments share the same key.
DOCUMENT_KEY = ["codigoug", "codigo"]


def read_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Read the payment orders, with ``codigo`` set to the code of the commitment being paid."""
    return rekey_by_commitment_code(read_table(spark, source, PAYMENTS))


def rekey_by_commitment_code(payments: DataFrame) -> DataFrame:
    """Replace each payment's code with its commitment's code, so both tables can be joined on ``DOCUMENT_KEY``."""
    return payments.drop("codigo").withColumnRenamed("codigone", "codigo")


def read_people(spark: SparkSession, source: Source, role: str) -> DataFrame:
    """Read the people table with its columns aliased to ``id_<role>`` and ``nome_<role>``."""
    return read_table(spark, source, "pessoa_fisica").select(
        col("id").alias(f"id_{role}"), col("nome").alias(f"nome_{role}")
    )


def read_resolved_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Read the addresses that have a matching district, city and state, adding ``estado`` and ``cidade``."""
    lookup_columns = {
        "bairro": {"id": "id_bairro", "id_cidade": "id_cidade"},
        "cidade": {"id": "id_cidade", "descricao": "cidade", "id_estado": "id_estado"},
        "estado": {"id": "id_estado", "sigla": "estado"},
    }
    addresses = read_table(spark, source, "endereco")
    for table, aliases in lookup_columns.items():
        lookup_df = (
            read_table(spark, source, table).select(*aliases).toDF(*aliases.values())
        )
        addresses = lookup_join(addresses, lookup_df, aliases["id"])
    return addresses


def read_customer_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer in the people table and city in which they have an address."""
    return (
        read_resolved_addresses(spark, source)
        .select(col("id_pessoa").alias("id_cliente"), "estado", "cidade")
        .distinct()
        .join(read_people(spark, source, "cliente").select("id_cliente"), "id_cliente")
    )
