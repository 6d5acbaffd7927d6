"""Flatten the classifiers of streamed commitments into an append-only table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.streaming import DataStreamWriter

from spendmart.functions.commitments import (
    CLASSIFIER_NAME,
    CLASSIFIER_TYPE_NAME,
    classifiers,
)
from spendmart.mart.tables import BIGINT, INT
from spendmart.plans.flatten import classifier_columns
from spendmart.sources.definitions import Field, Table
from spendmart.sources.store import TableStore
from spendmart.streaming.batches import each_batch, first_arrivals

CLASSIFIERS = Table(
    "classificadores_empenho",
    "One row per classifier of each commitment that has arrived",
    (
        Field("id", BIGINT),
        Field("posicao", INT),
        Field("ano", INT),
        Field("codigoug"),
        Field("cod_tipo", INT),
        Field("nome_tipo"),
        Field("valor_classificador"),
    ),
    keys=(("id", "posicao"),),
)


def append_classifiers(
    commitments: DataFrame, store: TableStore, checkpoint: str
) -> DataStreamWriter:
    """Append the classifiers of each new commitment to ``CLASSIFIERS``. The JSON is parsed before any shuffle."""

    def append_batch(batch_df: DataFrame) -> None:
        draft = store.draft()
        exploded_df = first_arrivals(draft, batch_df, CLASSIFIERS).select(
            "*", posexplode("tags").alias("posicao", "tag")
        )
        flattened_df = exploded_df.select("*", "tag.*").select(
            "id", "posicao", "ano", "codigoug", *classifier_columns()
        )
        draft.append(CLASSIFIERS, flattened_df)
        draft.publish()

    parsed_df = commitments.select(
        "id",
        "ano",
        "codigoug",
        classifiers(commitments, CLASSIFIER_TYPE_NAME, CLASSIFIER_NAME).alias("tags"),
    )
    return each_batch(parsed_df, append_batch, checkpoint)
