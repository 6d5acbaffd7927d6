"""Incrementally match payments to commitments, regardless of which arrives first.

A stream-stream join without a watermark would keep both tables in executor state indefinitely. Instead, incoming
rows are appended to a narrow Parquet ledger partitioned by year, and each micro-batch is joined only with the
partitions that overlap its match window. The ledger and matches are committed together, so replays are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType

from spendmart.functions.commitments import issue_date
from spendmart.mart.tables import BIGINT, INT, MONEY
from spendmart.operators.joins import join_within_days
from spendmart.operators.merge import filter_new_rows
from spendmart.operators.rows import union_all
from spendmart.sources.definitions import Field, Table
from spendmart.sources.store import TableStore
from spendmart.sources.views import DOCUMENT_KEY, rekey_by_commitment_code
from spendmart.streaming.batches import each_batch

LEDGER = Table(
    "documentos_recebidos",
    "Every commitment and payment that has arrived and could be matched",
    (
        Field("pagamento", BooleanType()),
        Field("id", BIGINT),
        Field("codigoug"),
        Field("codigo"),
        Field("emissao", DateType()),
        Field("valor_pago", MONEY),
        Field("ano_emissao", INT),
    ),
    keys=(("pagamento", "id"),),
    partition_by="ano_emissao",
)

MATCHES = Table(
    "empenho_pagamento",
    "Each commitment with each payment of its code that followed it in time",
    (
        Field("id_empenho", BIGINT),
        Field("id_pagamento", BIGINT),
        Field("codigoug"),
        Field("codigo"),
        Field("data_emissao", DateType()),
        Field("data_pagamento", DateType()),
        Field("dias", INT),
        Field("valor_pago", MONEY),
    ),
    keys=(("id_empenho", "id_pagamento"),),
)


def match_payments(
    commitments: DataFrame,
    payments: DataFrame,
    store: TableStore,
    checkpoint: str,
    max_days: int = 90,
) -> DataStreamWriter:
    """Append each commitment-payment pair with the same unit and code to ``MATCHES`` exactly once.

    The payment must be made 0 to ``max_days`` days after the commitment.
    """
    issue_date_col = issue_date().alias("emissao")
    incoming_df = union_all(
        [
            commitments.select(
                lit(False).alias("pagamento"), "id", *DOCUMENT_KEY, issue_date_col
            ),
            rekey_by_commitment_code(payments).select(
                lit(True).alias("pagamento"),
                "id",
                *DOCUMENT_KEY,
                issue_date_col,
                col("valor").alias("valor_pago")
            ),
        ]
    )
    incoming_df = incoming_df.dropna(subset=[*DOCUMENT_KEY, "emissao"]).withColumn(
        "ano_emissao", F.year("emissao")
    )
    return each_batch(
        incoming_df, lambda batch_df: match_batch(store, batch_df, max_days), checkpoint
    )


def match_batch(store: TableStore, batch_df: DataFrame, max_days: int) -> None:
    """Append the batch's new rows to the ledger and publish the matches in which at least one side is new."""
    draft = store.draft()
    batch_df = draft.stage(LEDGER.name, batch_df.distinct())
    year_range = sequence(
        F.year(date_sub("emissao", max_days)), F.year(date_add("emissao", max_days))
    )
    years = [
        year for (year,) in batch_df.select(explode(year_range)).distinct().collect()
    ]
    existing_df = draft.read(LEDGER).where(col("ano_emissao").isin(years))
    new_df = draft.append(
        LEDGER,
        filter_new_rows(batch_df, existing_df, LEDGER.keys[0]).hint(
            "rebalance", "ano_emissao"
        ),
    )
    draft.append(
        MATCHES,
        _matches(new_df, existing_df.union(new_df), max_days).unionByName(
            _matches(existing_df, new_df, max_days)
        ),
    )
    draft.publish()


def _matches(
    left_ledger_df: DataFrame, right_ledger_df: DataFrame, max_days: int
) -> DataFrame:
    """Join the commitments in ``left_ledger_df`` to the payments in ``right_ledger_df`` made within ``max_days``."""
    commitments = left_ledger_df.where(~col("pagamento")).select(
        *DOCUMENT_KEY,
        col("id").alias("id_empenho"),
        col("emissao").alias("data_emissao")
    )
    payments = right_ledger_df.where("pagamento").select(
        *DOCUMENT_KEY,
        col("id").alias("id_pagamento"),
        col("emissao").alias("data_pagamento"),
        "valor_pago"
    )
    matched_df = join_within_days(
        commitments, payments, DOCUMENT_KEY, "data_emissao", "data_pagamento", max_days
    )
    return matched_df.withColumn("dias", datediff("data_pagamento", "data_emissao"))
