"""Load a stream of commitments into the full mart or into the creditor dimension only."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from spendmart.mart.dimensions import (
    CREDITOR_DIMENSION,
    Batch,
    creditor_offers,
    latest_creditor_names,
    merge_dimension,
)
from spendmart.mart.load import CalendarGrowth, LoadPolicy
from spendmart.mart.star import Mart
from spendmart.mart.tables import CREDITORS
from spendmart.operators.rows import union_all
from spendmart.sources.definitions import Field
from spendmart.sources.store import TableStore
from spendmart.streaming.batches import each_batch

DATED_CREDITORS = replace(
    CREDITORS,
    name="dim_credor_corrente",
    description="Creditors under the name on their latest commitment, whatever order commitments arrive in",
    fields=(
        *CREDITORS.fields,
        Field(
            "ultima_emissao",
            DateType(),
            description="Issue date that the name comes from",
        ),
    ),
)
_DATED_CREDITOR = replace(
    CREDITOR_DIMENSION,
    table=DATED_CREDITORS,
    overwrite=("nome_credor", "ultima_emissao"),
)


def stream_to_mart(
    commitments: DataFrame, registry: DataFrame, mart: Mart, checkpoint: str
) -> DataStreamWriter:
    """Load each micro-batch into the mart atomically, quarantining invalid rows.

    The years in future batches are unknown, so the calendar is extended to cover posting dates too.
    The fact table already records which ids are loaded, so the stream itself is stateless.
    """
    policy = LoadPolicy(calendar=CalendarGrowth.ALL_DATES)
    mart.create()
    return each_batch(
        commitments,
        lambda batch_df: mart.load(Batch(batch_df, registry), policy),
        checkpoint,
    )


def upsert_creditors(
    commitments: DataFrame, store: TableStore, checkpoint: str
) -> DataStreamWriter:
    """Upsert each micro-batch into ``DATED_CREDITORS`` by latest issue date, so late data can't revert a name change."""

    def upsert_batch(batch_df: DataFrame) -> None:
        draft = store.draft()
        updates_df = draft.stage(DATED_CREDITORS.name, creditor_offers(Batch(batch_df)))
        existing_df = draft.read(DATED_CREDITORS).join(
            updates_df, "documento", "left_semi"
        )
        merge_dimension(
            draft,
            _DATED_CREDITOR,
            latest_creditor_names(union_all([updates_df, existing_df])),
        )
        draft.publish()

    return each_batch(
        commitments.select("codigocredor", "nomecredor", "dataemissao"),
        upsert_batch,
        checkpoint,
    )
