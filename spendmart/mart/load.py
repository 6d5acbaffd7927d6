"""Orchestrate a batch load of the mart. No writes are visible until the final publish step."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from spendmart.functions.commitments import JSON_COLUMNS, classifiers, products
from spendmart.mart import fitness
from spendmart.mart.calendar import extend_calendar, year_span
from spendmart.mart.dimensions import (
    DIMENSIONS,
    HIERARCHIES,
    PRODUCT_DIMENSION,
    Batch,
    Dimension,
    distinct_classifiers,
    merge_dimension,
)
from spendmart.mart.fact import append_facts
from spendmart.mart.merging import upsert_rows
from spendmart.mart.tables import (
    CALENDAR,
    FACT,
    REJECTED_COMMITMENTS,
    REJECTED_REGISTRY,
)
from spendmart.mart.validation import (
    BatchRefused,
    build_constraint_report,
    raise_on_violations,
)
from spendmart.operators.parallel import run_in_parallel
from spendmart.sources.definitions import Table
from spendmart.sources.store import Draft

log = logging.getLogger(__name__)


class Unfit(Enum):
    """How a load handles rows that fail the data quality rules."""

    SET_ASIDE = "set-aside"
    REFUSE_BATCH = "refuse-batch"
    KEEP = "keep"


class CalendarGrowth(Enum):
    """Which years a load adds to the calendar. A row with a posting date outside them is invalid."""

    ISSUE_YEARS = "issue-years"
    ALL_DATES = "all-dates"
    NONE = "none"


@dataclass(frozen=True)
class LoadPolicy:
    """Options for loading a batch.

    ``Unfit.KEEP`` is for analysis copies that must retain every row: it skips screening and validation.
    Omitted dimensions are not populated, and the facts' foreign keys to them stay null.
    """

    unfit: Unfit = Unfit.SET_ASIDE
    calendar: CalendarGrowth = CalendarGrowth.ISSUE_YEARS
    dimensions: Sequence[Dimension] = DIMENSIONS


class BatchLoader:
    """Loads one batch into one draft release."""

    def __init__(self, draft: Draft, batch: Batch, policy: LoadPolicy):
        draft.expect_input(batch.fingerprint)
        self._draft = draft
        self._batch = batch
        self._policy = policy
        self._classifiers_lock = Lock()

    def run(self) -> None:
        """Publish the whole batch, or raise ``BatchRefused`` and publish nothing."""
        try:
            if self._policy.unfit is Unfit.REFUSE_BATCH:
                self._refuse_if_unfit()
            dimensions = self.write_dimensions()
            steps = [
                lambda: self._validate({FACT: self._write_facts()}),
                lambda: self._validate(dimensions),
            ]
            run_in_parallel(self._draft.store.spark, steps)
        except BatchRefused:
            self._draft.abandon()
            raise
        self._draft.publish()
        log.info(
            "published release %d of %s",
            self._draft.number,
            self._draft.store.folder.location,
        )

    def write_dimensions(self) -> dict[Table, DataFrame]:
        """Write the dimension and quarantine tables in parallel, and return the rows written to each dimension."""
        policy, accepted = self._policy, self._accepted
        classifier_extractors = {
            dimension.offers for dimension, _ in HIERARCHIES.values()
        }

        def merge(dimension: Dimension) -> DataFrame:
            source = accepted
            if dimension.offers in classifier_extractors:
                with self._classifiers_lock:
                    source = self._classifiers
            return merge_dimension(self._draft, dimension, dimension.offers(source))

        merges = {
            dimension.table: partial(merge, dimension)
            for dimension in policy.dimensions
        }
        if policy.calendar is not CalendarGrowth.NONE:
            span = year_span(
                self._staged.commitments,
                with_posting_dates=policy.calendar is CalendarGrowth.ALL_DATES,
            )
            merges[CALENDAR] = partial(extend_calendar, self._draft, span)
        steps = list(merges.values())
        if policy.unfit is Unfit.SET_ASIDE:
            steps.append(self._set_aside)
            if self._staged.registry is not None:
                steps.append(
                    partial(quarantine_registry, self._draft, self._staged.registry)
                )
        return dict(
            zip(merges, run_in_parallel(self._draft.store.spark, steps), strict=False)
        )

    def _set_aside(self) -> None:
        quarantine_commitments(self._draft, self._staged.commitments)

    def _write_facts(self) -> DataFrame:
        return append_facts(
            self._draft, self._accepted.commitments, self._policy.dimensions
        )

    def _validate(self, written: Mapping[Table, DataFrame]) -> None:
        if written and self._policy.unfit is not Unfit.KEEP:
            raise_on_violations(build_constraint_report(self._draft, written))

    @cached_property
    def _staged(self) -> Batch:
        """The batch with its JSON parsed once and staged. All steps read this copy, which is far smaller than the source."""
        commitments = self._batch.commitments
        registry = self._batch.registry
        if self._policy.unfit is Unfit.KEEP:
            return Batch(
                self._draft.stage("empenhos", self._parsed_only(commitments)), registry
            )
        screened = fitness.screen_commitments(
            commitments, self._allowed_posting_years()
        )
        screened_registry = (
            None if registry is None else fitness.screen_registry(registry)
        )
        return Batch(self._draft.stage("empenhos", screened), screened_registry)

    @cached_property
    def _accepted(self) -> Batch:
        return (
            self._staged
            if self._policy.unfit is Unfit.KEEP
            else self._staged.where(~fitness.is_rejected())
        )

    @cached_property
    def _classifiers(self) -> Batch:
        """The distinct classifiers of the accepted rows, computed in one pass for all the dimensions they populate."""
        return Batch(
            self._draft.stage(
                "classificadores", distinct_classifiers(self._accepted.commitments)
            )
        )

    def _parsed_only(self, commitments: DataFrame) -> DataFrame:
        dimensions, arrays = self._policy.dimensions, {}
        if types := [
            code
            for code, (dimension, _) in HIERARCHIES.items()
            if dimension in dimensions
        ]:
            arrays["classificadores"] = classifiers(
                commitments, *fitness.CLASSIFIER_FIELDS, types=types
            )
        if PRODUCT_DIMENSION in dimensions:
            arrays["produto"] = products(commitments, *fitness.PRODUCT_FIELDS)
        return commitments.withColumns(arrays).drop(
            *[name for name in JSON_COLUMNS if name not in arrays]
        )

    def _allowed_posting_years(self) -> DataFrame | None:
        if self._policy.calendar is CalendarGrowth.ISSUE_YEARS:
            return year_span(self._batch.commitments)
        if self._policy.calendar is CalendarGrowth.NONE:
            return self._draft.read(CALENDAR).agg(
                F.min("ano").alias("first_year"), F.max("ano").alias("last_year")
            )
        return None

    def _refuse_if_unfit(self) -> None:
        rejected = self._staged.where(fitness.is_rejected())
        commitments = rejected.commitments.select("id", "motivos").distinct()
        violations = _count_rows_by_reason("empenhos", commitments)
        if rejected.registry is not None:
            violations |= _count_rows_by_reason("unidade_gestora", rejected.registry)
        if violations:
            raise BatchRefused(violations, commitments.count())


def quarantine_commitments(draft: Draft, screened: DataFrame) -> None:
    """Upsert the rejected commitments into the quarantine table by id. Existing rows get the latest values and reasons."""
    table = REJECTED_COMMITMENTS
    upsert_rows(
        draft,
        table,
        "id",
        table.conform(fitness.rejected_commitments(screened)),
        overwrite=table.columns[1:],
    )


def quarantine_registry(draft: Draft, screened: DataFrame) -> None:
    """Append the rejected registry rows that are not already in their quarantine table."""
    rejected = REJECTED_REGISTRY.conform(screened.where(fitness.is_rejected()))
    draft.append(REJECTED_REGISTRY, rejected.subtract(draft.read(REJECTED_REGISTRY)))


def _count_rows_by_reason(table_name: str, rejected: DataFrame) -> dict[str, int]:
    reason_counts = (
        rejected.select(explode("motivos").alias("reason")).groupBy("reason").count()
    )
    return {
        f"{table_name}.{reason}": count for reason, count in reason_counts.collect()
    }
