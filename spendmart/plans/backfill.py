"""Staged backfills that load the closed fiscal years, then the rest, and report what each stage changed.

These jobs perform a mart's initial historical load and show, before go-live, how incremental loads will
affect existing rows. Each job creates its own mart at ``location``, or in the shared checkpoint directory.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from spendmart.functions.columns import any_of
from spendmart.functions.commitments import posting_date
from spendmart.functions.numbers import money_sum
from spendmart.mart.calendar import year_span
from spendmart.mart.dimensions import (
    CREDITOR_DIMENSION,
    NATURE_DIMENSION,
    PRODUCT_DIMENSION,
    PROGRAMME_DIMENSION,
    PROGRAMME_LEVELS,
    UNIT_DIMENSION,
    Batch,
    Dimension,
)
from spendmart.mart.fact import SOURCE_ID, join_dimension_attributes
from spendmart.mart.load import CalendarGrowth, BatchLoader, LoadPolicy, Unfit
from spendmart.mart.star import DEFAULT_LOAD_POLICY, Mart
from spendmart.mart.tables import CREDITORS, FACT, STAR_TABLES, SUMMARY, UNITS
from spendmart.mart.validation import BatchRefused
from spendmart.operators.rows import create_literal_df, union_all
from spendmart.plans.warehouse import load_without_quarantine, mart_load, open_mart
from spendmart.sources.definitions import Table
from spendmart.sources.scratch import materialize
from spendmart.sources.store import Release
from spendmart.sources.tables import Source, read_for_parsing, read_table

log = logging.getLogger(__name__)

LAST_CLOSED_YEAR = 2022


def creditor_upsert(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    last_closed_year: int = LAST_CLOSED_YEAR,
) -> DataFrame:
    """Upsert open-year creditors into the closed-year dimension, overwriting names and preserving surrogate keys."""
    batch = Batch(read_table(spark, source, "empenhos"))
    merged = _merge_in_stages(
        open_mart(spark, location), CREDITOR_DIMENSION, batch, last_closed_year
    )
    return merged.select(
        "documento",
        "sk_credor",
        "sk_anterior",
        "nome_credor",
        "tipo_pessoa",
        _merge_action(),
    )


def product_upsert(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    last_closed_year: int = LAST_CLOSED_YEAR,
) -> DataFrame:
    """Upsert open-year products into the closed-year dimension, overwriting name and unit even with nulls."""
    batch = Batch(read_for_parsing(spark, source))
    merged = _merge_in_stages(
        open_mart(spark, location), PRODUCT_DIMENSION, batch, last_closed_year
    )
    return merged.select(
        "id_produto_origem",
        "sk_produto",
        "sk_anterior",
        *PRODUCT_DIMENSION.overwrite,
        _merge_action(),
    )


def spending_unit_upsert(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    last_closed_year: int = LAST_CLOSED_YEAR,
) -> DataFrame:
    """Upsert open-year units into the closed-year dimension, keeping the existing value for a missing attribute."""
    batch = Batch(
        read_table(spark, source, "empenhos"),
        read_table(spark, source, "unidade_gestora"),
    )
    merged = _merge_in_stages(
        open_mart(spark, location), UNIT_DIMENSION, batch, last_closed_year
    )
    return merged.select(
        "codigo_ug",
        "sk_ug",
        "sk_anterior",
        *UNIT_DIMENSION.overwrite,
        *UNIT_DIMENSION.keep_if_null,
        _merge_action(),
    )


def work_programme_insert_missing(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    last_closed_year: int = LAST_CLOSED_YEAR,
) -> DataFrame:
    """Insert new open-year work programmes into the closed-year dimension, leaving existing rows unchanged."""
    batch = Batch(read_for_parsing(spark, source))
    merged = _merge_in_stages(
        open_mart(spark, location), PROGRAMME_DIMENSION, batch, last_closed_year
    )
    return merged.select(
        "codigo_programa",
        "sk_programa",
        "sk_anterior",
        *PROGRAMME_LEVELS,
        _first_seen_batch(),
    )


def fact_incremental_append(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    last_closed_year: int = LAST_CLOSED_YEAR,
) -> DataFrame:
    """Load facts in two overlapping batches; the second rereads the last closed year for late-arriving rows."""
    mart = open_mart(spark, location)
    batch = Batch(read_table(spark, source, "empenhos"))
    facts_only_policy = LoadPolicy(Unfit.KEEP, CalendarGrowth.NONE, dimensions=())
    mart.load(batch.where(_is_closed_year(last_closed_year)), facts_only_policy)
    previous_keys = mart.read(FACT).select(
        SOURCE_ID, col("sk_empenho").alias("sk_anterior")
    )
    mart.load(batch.where(~_is_closed_year(last_closed_year - 1)), facts_only_policy)
    return (
        mart.read(FACT)
        .join(previous_keys, SOURCE_ID, "left")
        .select(
            SOURCE_ID,
            "sk_empenho",
            "sk_anterior",
            _first_seen_batch(),
            "codigo_empenho",
            "valor_empenhado",
        )
    )


def summary_refresh(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    last_closed_year: int = LAST_CLOSED_YEAR,
) -> DataFrame:
    """Compare the monthly summary of closed-year postings with the summary refreshed after loading the rest."""
    mart = open_mart(spark, location)
    batch = Batch(read_for_parsing(spark, source))
    posted_by_cutoff = (F.year(posting_date()) <= last_closed_year).eqNullSafe(True)
    key_cols = list(SUMMARY.keys[0])

    def load_and_refresh(stage_batch: Batch, suffix: str) -> DataFrame:
        load_without_quarantine(
            mart, stage_batch, UNIT_DIMENSION, NATURE_DIMENSION
        ).refresh_summary()
        measures = col("qtd_empenhos").alias(f"qtd_{suffix}"), col(
            "total_empenhado"
        ).alias(f"total_{suffix}")
        return mart.read(SUMMARY).select(*key_cols, *measures)

    before = load_and_refresh(batch.where(posted_by_cutoff), "antes")
    after = load_and_refresh(batch.where(~posted_by_cutoff), "depois")
    return before.join(after, key_cols, "right").fillna(0, ["qtd_antes"])


def mart_reload(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    last_closed_year: int = LAST_CLOSED_YEAR,
) -> DataFrame:
    """Load the closed years, then the full source twice, and report added and rekeyed rows per load and table."""
    mart = open_mart(spark, location)
    batch = Batch.read(spark, source)
    reports = []
    for load_number, stage_batch in enumerate(
        [batch.where(_is_closed_year(last_closed_year)), batch, batch], start=1
    ):
        before = mart.store.latest()
        mart.load(stage_batch)
        mart.refresh_summary()
        reports.append(
            release_changes(before, mart.store.latest()).select(
                lit(load_number).alias("carga"), "*"
            )
        )
    return union_all(reports)


def mart_load_atomic(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    cutoff_years: Sequence[int] = (2019, LAST_CLOSED_YEAR),
) -> DataFrame:
    """Load the years up to each of ``cutoff_years``, then the rest, rejecting any batch that contains an invalid row.

    Later batches run even if earlier ones were rejected. Validation failures are logged.
    """
    mart = open_mart(spark, location)
    commitments = read_for_parsing(spark, source)
    mart.load_calendar(year_span(commitments))
    batch_number_col = 1 + sum(
        (~_is_closed_year(year)).cast("int") for year in cutoff_years
    )
    results = []
    for batch_number in range(1, len(cutoff_years) + 2):
        batch_df = commitments.where(lit(batch_number) == batch_number_col)
        validation_error = None
        try:
            mart.load(
                Batch(batch_df), LoadPolicy(Unfit.REFUSE_BATCH, CalendarGrowth.NONE)
            )
        except BatchRefused as error:
            log.warning("batch %d: %s", batch_number, error)
            validation_error = error
        else:
            mart.refresh_summary()
        tables_to_count = {"fatos": FACT, "credores": CREDITORS, "unidades": UNITS}
        results.append(
            batch_df.agg(count_distinct("id").alias("empenhos")).select(
                lit(batch_number).alias("lote"),
                "empenhos",
                lit(validation_error.unfit_commitments if validation_error else 0)
                .cast("bigint")
                .alias("invalidos"),
                lit(validation_error is None).alias("aceito"),
                *[
                    mart.read(table).agg(count("*")).scalar().alias(name)
                    for name, table in tables_to_count.items()
                ],
            )
        )
    return union_all(results)


def mart_load_restart(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Simulate recovery: abandon a load after writing its dimensions, rerun it, and report fact table integrity."""
    mart = open_mart(spark, location)
    job = "first-load"
    BatchLoader(
        mart.store.draft(job), Batch.read(spark, source), DEFAULT_LOAD_POLICY
    ).write_dimensions()
    audit = mart_load(spark, source, mart.store.folder.location, job=job)
    log.info("stored after the restart: %s", dict(audit.collect()))
    return fact_integrity(mart.store.latest())


def fact_integrity(release: Release) -> DataFrame:
    """Report the fact count, distinct source ids, total amount and orphaned rows per fiscal year and unit."""
    foreign_keys = {
        field.name: field.references.columns[0]
        for field in FACT.fields
        if field.references
    }
    attributes = {
        key: {parent_key: f"found_{key}"} for key, parent_key in foreign_keys.items()
    }
    attributes["sk_ug"]["codigo_ug"] = "codigo_ug"
    is_orphan = any_of(isnotnull(key) & isnull(f"found_{key}") for key in foreign_keys)
    return (
        join_dimension_attributes(release, attributes)
        .groupBy("ano_exercicio", "codigo_ug")
        .agg(
            count("*").alias("fatos"),
            count_distinct(SOURCE_ID).alias("ids_distintos"),
            money_sum("valor_empenhado").alias("total_empenhado"),
            count_if(is_orphan).alias("orfaos"),
        )
    )


def release_changes(before: Release, after: Release) -> DataFrame:
    """Report each mart table's row count, net new rows, and deleted or rekeyed rows between two releases."""

    def may_have_lost_rows(table: Table) -> bool:
        # Data files are immutable, so a table that retains all its files also retains every row and key.
        return table is not SUMMARY and not set(before.folders(table)) <= set(
            after.folders(table)
        )

    def read_row_keys(release: Release, side: str) -> list[DataFrame]:
        key_dfs = []
        for table in filter(release.folders, STAR_TABLES):
            # A dimension or fact row is identified by its first two columns, the surrogate and the natural key.
            key_cols = table.columns[:2] if may_have_lost_rows(table) else []
            key_exprs = [
                f"CAST({name} AS string) AS key_{position}"
                for position, name in enumerate(key_cols)
            ]
            key_dfs.append(
                release.read(table).selectExpr(
                    f"'{table.name}' AS tabela", f"1 AS {side}", *key_exprs
                )
            )
        return key_dfs

    placeholder_rows = [(table.name, None, None, None, None) for table in STAR_TABLES]
    placeholder_df = create_literal_df(
        after.store.spark,
        placeholder_rows,
        "tabela string, key_0 string, key_1 string, before int, after int",
    )
    is_key_missing = isnotnull("key_0") & (col("after") == 0)
    return (
        union_all(
            [
                placeholder_df,
                *read_row_keys(before, "before"),
                *read_row_keys(after, "after"),
            ]
        )
        .groupBy("tabela", "key_0", "key_1")
        .agg(count("before").alias("before"), count("after").alias("after"))
        .groupBy("tabela")
        .agg(
            F.sum("after").alias("linhas"),
            (F.sum("after") - F.sum("before")).alias("novas"),
            count_if(is_key_missing).alias("chaves_alteradas"),
        )
    )


def _is_closed_year(last_closed_year: int) -> Column:
    """Return whether a row's fiscal year is non-null and at most ``last_closed_year``. The result is never null."""
    return isnotnull("ano") & (col("ano") <= last_closed_year)


def _merge_in_stages(
    mart: Mart, dimension: Dimension, batch: Batch, last_closed_year: int
) -> DataFrame:
    """Load a dimension from the closed years, merge in the rest, and return the result.

    ``sk_anterior`` is the surrogate key after the first stage, and ``offered`` flags rows in the second stage's input.
    """
    is_closed = _is_closed_year(last_closed_year)
    natural_key = dimension.natural_key
    before = mart.load_dimension(dimension, batch.where(is_closed))
    updates = materialize(dimension.offers(batch.where(~is_closed)), "offers")
    return (
        mart.merge(dimension, updates)
        .join(
            before.select(
                natural_key, col(dimension.surrogate_key).alias("sk_anterior")
            ),
            natural_key,
            "left",
        )
        .join(
            updates.select(natural_key, lit(True).alias("offered")), natural_key, "left"
        )
    )


def _merge_action() -> Column:
    action = (
        when(isnull("sk_anterior"), "inserido")
        .when(col("offered"), "atualizado")
        .otherwise("mantido")
    )
    return action.alias("acao")


def _first_seen_batch() -> Column:
    return when(isnull("sk_anterior"), 2).otherwise(1).alias("lote")
