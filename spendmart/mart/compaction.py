"""Compact the small files left by repeated loads, without changing any values or keys."""

import math
from collections import Counter, defaultdict
from functools import partial
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from spendmart.functions.numbers import money_sum
from spendmart.mart.fact import clustered, save_key_high_water_mark
from spendmart.mart.tables import ALL_TABLES, FACT, PAYMENT_FACT, SUMMARY
from spendmart.mart.validation import BatchRefused
from spendmart.operators.parallel import run_in_parallel
from spendmart.operators.rows import create_literal_df, union_all
from spendmart.sources.definitions import Table
from spendmart.sources.scratch import materialize
from spendmart.sources.store import Draft, Release, TableStore

TARGET_FILE_BYTES = 256 * 1024 * 1024
# Files that reach this fraction of the target size are not worth rewriting.
MIN_FILL_RATIO = 0.75
YEARS_PER_BATCH = 16

_AMOUNT_COLUMNS = {
    FACT: "valor_empenhado",
    SUMMARY: "total_empenhado",
    PAYMENT_FACT: "valor_pago",
}


def compact(store: TableStore, file_bytes: int) -> tuple[DataFrame, list[str]]:
    """Compact all tables and publish atomically; return a reconciliation report and the names of the replaced files.

    The report has one row per table and year partition, with ``linhas`` (row count), ``total`` (sum of amounts),
    ``arquivos_antes`` and ``arquivos_depois`` (file counts before and after), and ``alteradas`` (rows that differ
    between the old and new files). If any row differs, ``BatchRefused`` is raised and the mart is unchanged.
    """
    before = store.latest()
    label = f"compaction-{file_bytes}-"
    draft = store.draft(label + uuid4().hex[:8])
    jobs = [
        partial(_compact_files, draft, table, file_bytes, label) for table in ALL_TABLES
    ]
    replaced_files = [
        file for files in run_in_parallel(store.spark, jobs) for file in files
    ]
    report = materialize(_build_reconciliation_report(before, draft), "compaction")
    if mismatches := report.where(col("alteradas") > 0).collect():
        draft.abandon()
        raise BatchRefused(
            {f"{row.tabela}.alteradas": row.alteradas for row in mismatches}
        )
    draft.publish()
    return report, replaced_files


def _compact_files(
    draft: Draft, table: Table, file_bytes: int, label: str
) -> list[str]:
    def rewrite_files(files: list[str], target_count: int) -> None:
        df = draft.store.open(table, *files)
        draft.replace_files(
            table,
            files,
            (
                clustered(df, target_count)
                if table is FACT
                else df.repartition(target_count)
            ),
        )

    small_files_by_year = defaultdict(dict)
    jobs = []
    replaced_files = []
    for file, size in draft.files(table).items():
        if size < MIN_FILL_RATIO * file_bytes:
            small_files_by_year[_partition_year(file)][file] = size
    for files in small_files_by_year.values():
        target_count, write_dirs = math.ceil(sum(files.values()) / file_bytes), set(
            map(dirname, files)
        )
        # Compacted files compress better than estimated; don't let that trigger another rewrite on the next run.
        already_compacted = len(write_dirs) == 1 and label in write_dirs.pop()
        if len(files) > target_count and not already_compacted:
            jobs.append(partial(rewrite_files, list(files), target_count))
            replaced_files += [f"{table.name}/{file}" for file in files]
    if table is FACT and jobs:
        save_key_high_water_mark(draft)
    # Each output file is written by a single task, so compacting one year at a time would leave most of the cluster idle.
    for start in range(0, len(jobs), YEARS_PER_BATCH):
        run_in_parallel(draft.store.spark, jobs[start : start + YEARS_PER_BATCH])
    return replaced_files


def _partition_year(file: str) -> int | None:
    """Parse the partition year from a file path; return ``None`` for the null partition or an unpartitioned table."""
    value = basename(dirname(file)).partition("=")[2]
    return int(value) if value.removeprefix("-").isdigit() else None


def _build_reconciliation_report(before: Release, after: Release) -> DataFrame:
    def hash_rows(release: Release, table: Table, sign: int) -> DataFrame:
        return release.read(table).selectExpr(
            f"'{table.name}' AS tabela",
            f"CAST({table.partition_by or 'NULL'} AS smallint) AS ano",
            "unhex(md5(to_json(struct(*)))) AS digest",
            f"{sign} AS sign",
            f"CAST({_AMOUNT_COLUMNS.get(table, 'NULL')} AS decimal(28,2)) AS amount",
        )

    file_counts = []
    for table in ALL_TABLES:
        old, new = (
            Counter(map(_partition_year, release.files(table)))
            for release in (before, after)
        )
        file_counts += [
            (table.name, year, old[year], new[year])
            for year in (old | new if table.partition_by else [None])
        ]
    schema = (
        "tabela string, ano smallint, arquivos_antes bigint, arquivos_depois bigint"
    )
    is_new = col("sign") > 0
    diff_df = (
        union_all(
            hash_rows(before, table, -1).union(hash_rows(after, table, 1))
            for table in ALL_TABLES
        )
        .groupBy("tabela", "ano", "digest")
        .agg(
            count_if(is_new).alias("linhas"),
            F.sum(when(is_new, col("amount"))).alias("total"),
            F.abs(F.sum("sign")).alias("alteradas"),
        )
    )
    count_columns = ("linhas", "alteradas", "arquivos_antes", "arquivos_depois")
    count_aggs = [zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    combined_df = union_all(
        [diff_df, create_literal_df(after.store.spark, file_counts, schema)]
    )
    return combined_df.groupBy("tabela", "ano").agg(
        count_aggs[0], money_sum("total").alias("total"), *count_aggs[1:]
    )
