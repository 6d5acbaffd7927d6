"""Synchronize the mart with a newer full extract by inserting, updating and deleting facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from spendmart.mart import fitness
from spendmart.mart.fact import (
    SOURCE_ID,
    append_with_surrogate_keys,
    clustered,
    build_keyed_facts,
    save_key_high_water_mark,
)
from spendmart.mart.load import BatchLoader, Unfit
from spendmart.mart.tables import FACT
from spendmart.operators.merge import filter_new_rows

_KEYS = FACT.columns[:2]
_VALUES = FACT.columns[2:]


class Restatement(BatchLoader):
    """Merges the dimensions like a regular load, then updates the fact table to match the batch.

    Facts keep their surrogate keys, and deleted keys are never reused. Only files that contain an outdated fact
    are rewritten. If a previously loaded commitment is now quarantined, its fact is left unchanged.
    """

    def _write_facts(self) -> DataFrame:
        draft = self._draft
        incoming = build_keyed_facts(
            draft, self._accepted.commitments, self._policy.dimensions
        )
        is_quarantined = (
            lit(False) if self._policy.unfit is Unfit.KEEP else fitness.is_rejected()
        )
        quarantined_ids = self._staged.commitments.where(is_quarantined).select(
            col("id").alias(SOURCE_ID)
        )

        def find_outdated_facts(existing: DataFrame) -> DataFrame:
            incoming_values = incoming.select(
                SOURCE_ID, struct(*_VALUES).alias("wanted")
            )
            joined = filter_new_rows(existing, quarantined_ids, [SOURCE_ID]).join(
                incoming_values, SOURCE_ID, "left"
            )
            return joined.where(~struct(*_VALUES).eqNullSafe(col("wanted")))

        affected_files = draft.files_holding(FACT, find_outdated_facts)
        written = append_with_surrogate_keys(
            draft, filter_new_rows(incoming, draft.read(FACT), [SOURCE_ID])
        )
        if affected_files:
            existing = draft.store.open(FACT, *affected_files)
            restated = existing.select(_KEYS).join(
                incoming.select(SOURCE_ID, *_VALUES), SOURCE_ID
            )
            restated = draft.stage(
                "restated",
                restated.unionByName(
                    existing.join(quarantined_ids, SOURCE_ID, "left_semi")
                ),
            )
            save_key_high_water_mark(draft)
            written = written.union(
                draft.replace_files(FACT, affected_files, clustered(restated))
            )
        return written
