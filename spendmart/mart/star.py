"""Public API for creating, loading, maintaining and querying the mart."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spendmart.mart.calendar import extend_calendar
from spendmart.mart.compaction import TARGET_FILE_BYTES, compact
from spendmart.mart.dimensions import Batch, Dimension, merge_dimension
from spendmart.mart.fact import facts_of
from spendmart.mart.load import BatchLoader, LoadPolicy
from spendmart.mart.payment_fact import append_payments
from spendmart.mart.replay import (
    RepairFunction,
    QuarantineReplay,
    pending_commitments,
    repair_dates,
)
from spendmart.mart.restatement import Restatement
from spendmart.mart.summary import monthly_summary
from spendmart.mart.tables import DESCRIPTION, PAYMENT_FACT, STAR_TABLES, SUMMARY
from spendmart.mart.validation import build_constraint_report, raise_on_violations
from spendmart.operators.checks import Key, check_keys
from spendmart.operators.rows import create_literal_df, union_all
from spendmart.sources.catalog import register_tables
from spendmart.sources.definitions import Table
from spendmart.sources.store import Draft, TableStore

DEFAULT_LOAD_POLICY = LoadPolicy()


class Mart:
    """The star schema stored at a given location.

    If ``namespace`` is set, its tables are also registered and kept up to date in the Spark catalog, so that
    ``SELECT ... FROM <namespace>.fato_empenho`` works.
    """

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        self.store = TableStore(spark, location)
        self.namespace = namespace

    def create(self) -> "Mart":
        """Create any of the nine tables that don't exist yet. Existing tables keep their rows."""
        draft = self.store.draft()
        missing_tables = [table for table in STAR_TABLES if not draft.has(table)]
        for table in missing_tables:
            draft.create(table)
        if missing_tables:
            draft.publish()
        self._update_catalog()
        return self

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table. Use ``store.latest()`` for a consistent snapshot of several tables."""
        return self.store.read(table)

    def load(
        self,
        batch: Batch,
        policy: LoadPolicy = DEFAULT_LOAD_POLICY,
        job: str | None = None,
    ) -> None:
        """Atomically merge a batch into the dimensions and append its new facts.

        Loading is idempotent. If a load with the same ``job`` name was interrupted before
        publishing, the tables that it completed are reused.
        """
        BatchLoader(self.store.draft(job), batch, policy).run()
        self._update_catalog()

    def restate(
        self,
        extract: Batch,
        policy: LoadPolicy = DEFAULT_LOAD_POLICY,
        job: str | None = None,
    ) -> None:
        """Atomically synchronize the facts with a full extract, then refresh the summary. This is idempotent."""
        Restatement(self.store.draft(job), extract, policy).run()
        self.refresh_summary()

    def replay_quarantine(self, repair: RepairFunction = repair_dates) -> None:
        """Atomically load the quarantined commitments that are valid after ``repair``, then refresh the summary."""
        QuarantineReplay(self.store.draft(), repair).run()
        self.refresh_summary()

    def load_payments(self, payments: DataFrame) -> None:
        """Atomically append the payment orders that are not yet in the payment fact table."""
        with self._next_release() as draft:
            append_payments(draft, payments)

    def load_dimension(self, dimension: Dimension, batch: Batch) -> DataFrame:
        """Merge a batch into a single dimension without data quality checks, and return the stored dimension."""
        with self._next_release() as draft:
            merge_dimension(draft, dimension, dimension.offers(batch))
        return draft.read(dimension.table)

    def merge(self, dimension: Dimension, incoming: DataFrame) -> DataFrame:
        """Merge prepared rows into a dimension and return it. Duplicate natural keys fail validation."""
        with self._next_release() as draft:
            merge_dimension(draft, dimension, incoming)
            merged = draft.read(dimension.table)
            raise_on_violations(
                check_keys([Key(dimension.table.name, merged, [dimension.natural_key])])
            )
        return merged

    def load_calendar(self, span: DataFrame) -> None:
        """Add the missing calendar dates for the years from the span's ``first_year`` to its ``last_year``."""
        with self._next_release() as draft:
            extend_calendar(draft, span)

    def refresh_summary(self) -> None:
        """Recompute the monthly summary. Readers see the old version until the new one is written and validated."""
        with self._next_release() as draft:
            draft.replace(SUMMARY, monthly_summary(draft))
            raise_on_violations(
                build_constraint_report(draft, {SUMMARY: draft.read(SUMMARY)})
            )

    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES, free_own_files: bool = False
    ) -> DataFrame:
        """Atomically compact small files to a target size of ``file_bytes``, and return a per-table report.

        With ``free_own_files``, replaced files that this instance wrote are deleted after publishing. Files from
        other runs are never deleted; ``store.unused_folders`` lists them.
        """
        report, replaced = compact(self.store, file_bytes)
        self._update_catalog()
        if free_own_files:
            self.store.folder.discard_temporary(replaced)
        return report

    def facts_of(
        self,
        dimension: Dimension,
        natural_key: str | int,
        attributes: Mapping[str, Sequence[str]] | None = None,
    ) -> DataFrame:
        """Return the facts for one creditor, expense nature, funding source or programme, using row group pruning."""
        return facts_of(self.store.latest(), dimension, natural_key, attributes or {})

    def pending_rejects(self) -> DataFrame:
        """Return the quarantined commitments that are not yet in the fact table."""
        return pending_commitments(self.store.latest())

    def audit(self) -> DataFrame:
        """Return the row count of each of the nine tables, ordered by table name."""
        release = self.store.latest()
        rows = [
            release.read(table).select(
                lit(table.name).alias("tabela"), lit(1).alias("row")
            )
            for table in STAR_TABLES
        ]
        table_names = create_literal_df(
            self.store.spark, [(table.name,) for table in STAR_TABLES], "tabela string"
        )
        counts = (
            union_all([table_names, *rows])
            .groupBy("tabela")
            .agg(count("row").alias("linhas"))
        )
        return counts.coalesce(1).orderBy("tabela")

    @contextmanager
    def _next_release(self) -> Iterator[Draft]:
        """Yield a draft and publish it on success. If the block raises, the draft never becomes visible."""
        draft = self.store.draft()
        yield draft
        draft.publish()
        self._update_catalog()

    def _update_catalog(self) -> None:
        if self.namespace:
            release = self.store.latest()
            register_tables(
                release,
                list(filter(release.has, [*STAR_TABLES, PAYMENT_FACT])),
                self.namespace,
                DESCRIPTION,
            )
