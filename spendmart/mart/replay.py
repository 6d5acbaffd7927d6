"""Reprocess quarantined commitments after repairing the errors that have an unambiguous fix."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, regexp_replace, when, year

from spendmart.functions.commitments import issue_date
from spendmart.functions.dates import parse_date
from spendmart.functions.text import null_if_marker
from spendmart.mart import fitness
from spendmart.mart.dimensions import DIMENSIONS, Batch
from spendmart.mart.fact import SOURCE_ID
from spendmart.mart.load import CalendarGrowth, BatchLoader, LoadPolicy
from spendmart.mart.tables import FACT, REJECTED_COMMITMENTS
from spendmart.operators.merge import filter_new_rows
from spendmart.sources.store import Draft, Release

RepairFunction = Callable[[DataFrame], DataFrame]

# Replayed rows are older than the data loaded since, so they insert dimension rows but never update existing ones.
_REPLAY_POLICY = LoadPolicy(
    calendar=CalendarGrowth.ALL_DATES,
    dimensions=tuple(
        replace(dimension, overwrite=(), keep_if_null=()) for dimension in DIMENSIONS
    ),
)


def pending_commitments(release: Release) -> DataFrame:
    """Return the quarantined commitments that are not in the fact table."""
    return filter_new_rows(
        release.read(REJECTED_COMMITMENTS),
        release.read(FACT).withColumnRenamed(SOURCE_ID, "id"),
        ["id"],
    )


def repair_dates(commitments: DataFrame) -> DataFrame:
    """Normalize ``DD/MM/YYYY`` and ``NULL`` issue dates, then derive missing or overflowing fiscal years from the date."""
    day_first_pattern = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
    iso_date = regexp_replace("dataemissao", day_first_pattern, "$3-$2-$1")
    repaired_date = when(parse_date(iso_date).isNotNull(), iso_date).otherwise(
        null_if_marker("dataemissao")
    )
    issue_year = when(isnull("ano") | fitness.year_overflows(), year(issue_date()))
    return commitments.withColumn("dataemissao", repaired_date).withColumn(
        "ano", coalesce(issue_year, "ano")
    )


class QuarantineReplay(BatchLoader):
    """Loads the pending commitments that are valid after repair. The rest keep their raw values, with updated reasons."""

    def __init__(self, draft: Draft, repair: RepairFunction):
        super().__init__(
            draft,
            Batch(repair(pending_commitments(draft).drop("motivos"))),
            _REPLAY_POLICY,
        )

    def _set_aside(self) -> None:
        draft, table = self._draft, REJECTED_COMMITMENTS
        rejected = self._staged.commitments.where(fitness.is_rejected()).select(
            "id", "motivos"
        )
        if files := draft.files_holding(
            table,
            lambda existing: filter_new_rows(existing, rejected, ["id", "motivos"]),
        ):
            draft.replace_files(
                table,
                files,
                draft.store.open(table, *files).drop("motivos").join(rejected, "id"),
            )
