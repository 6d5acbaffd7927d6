"""Tests for payments, data skipping, restatement, replay, compaction and publishing. Invalid rows are synthetic."""

from pathlib import Path
from threading import Barrier

import duckdb
import pytest
from pyspark.sql.functions import lit

from spendmart.cli import main
from spendmart.mart import tables
from spendmart.mart.dimensions import (
    CREDITOR_DIMENSION,
    NATURE_DIMENSION,
    UNIT_DIMENSION,
    Batch,
)
from spendmart.mart.fact import clustered
from spendmart.mart.load import LoadPolicy, Unfit
from spendmart.mart.star import Mart
from spendmart.mart.validation import BatchRefused
from spendmart.plans import publishing, upkeep
from tests.building import make_commitment, make_df, make_payment
from tests.comparing import to_tuples

DIMENSION_SUBSET_POLICY = LoadPolicy(
    dimensions=(UNIT_DIMENSION, CREDITOR_DIMENSION, NATURE_DIMENSION)
)


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, tmp_path / "mart").create()


def batch(spark, commitments):
    return Batch(make_df(spark, commitments, "empenhos").coalesce(1))


def files(mart):
    release = mart.store.latest()
    return {
        table.name: set(release.files(table))
        for table in tables.ALL_TABLES
        if table is not tables.SUMMARY
    }


def get_fact_surrogate_keys(mart):
    return dict(
        to_tuples(mart.read(tables.FACT).select("id_empenho_origem", "sk_empenho"))
    )


def test_row_with_changed_reject_reasons_is_quarantined_once_and_reload_is_noop(
    spark, mart, tmp_path
):
    invalid_row = make_commitment(
        1, codigo=None, dataemissao="2022-12-30", datacontabilizacao="2023-01-02"
    )
    mart.load(batch(spark, [invalid_row]), DIMENSION_SUBSET_POLICY)
    mart.load(batch(spark, [invalid_row, make_commitment(2)]), DIMENSION_SUBSET_POLICY)
    release_files = files(mart)
    paths_on_disk = set(tmp_path.glob("mart/[a-z]*/**"))
    mart.load(batch(spark, [invalid_row, make_commitment(2)]), DIMENSION_SUBSET_POLICY)
    assert (files(mart), set(tmp_path.glob("mart/[a-z]*/**"))) == (
        release_files,
        paths_on_disk,
    )
    assert to_tuples(mart.pending_rejects().select("id", "motivos")) == [
        (1, ["obrigatorio"])
    ]


def test_single_row_upsert_rewrites_one_dimension_file(spark, mart, as_if_large):
    rows = [make_commitment(n, codigocredor=str(n)) for n in range(200)]
    mart.load_dimension(CREDITOR_DIMENSION, Batch(make_df(spark, rows, "empenhos")))
    files_before = files(mart)["dim_credor"]
    creditors_df = mart.load_dimension(
        CREDITOR_DIMENSION,
        batch(spark, [make_commitment(7, codigocredor="7", nomecredor="New")]),
    )
    assert len(files_before) > 4 and len(files_before - files(mart)["dim_credor"]) == 1
    assert dict(to_tuples(creditors_df.groupBy("nome_credor").count())) == {
        "Credor Um": 199,
        "New": 1,
    }


def test_payment_matches_latest_instalment_as_of_its_date_and_is_loaded_once(
    spark, mart
):
    issue_dates = {5: "2024-01-10", 3: "2024-02-10", 4: "2024-02-10", 2: None}
    mart.load(
        batch(
            spark,
            [
                make_commitment(n, codigo="A", dataemissao=day)
                for n, day in issue_dates.items()
            ],
        ),
        DIMENSION_SUBSET_POLICY,
    )
    payment_dates = ["2024-01-09", "2024-01-10", "2024-02-09", "2026-01-01", "NULL"]
    payments = [
        *[make_payment(n, "A", day) for n, day in enumerate(payment_dates)],
        make_payment(5, "B", None),
        make_payment(6, None, None),
    ]
    for _ in range(2):
        mart.load_payments(make_df(spark, payments * 2, "ordem_bancaria_orcamentaria"))
    payments_df = mart.read(tables.PAYMENT_FACT).select("id_pagamento", "sk_empenho")
    surrogate_keys = get_fact_surrogate_keys(mart)
    assert sorted(to_tuples(payments_df)) == list(
        enumerate(map(surrogate_keys.get, [2, 5, 5, 3, 2, None, None]))
    )
    assert mart.read(tables.CALENDAR).count() == 366 + 365


def test_creditor_lookup_can_skip_row_groups_with_bloom_filters(spark, mart, capsys):
    rows = [
        make_commitment(n, ano=2020 + n % 4, codigocredor=str(n)) for n in range(2_000)
    ]
    mart.load(
        batch(spark, rows), LoadPolicy(Unfit.KEEP, dimensions=(CREDITOR_DIMENSION,))
    )
    facts_df = mart.facts_of(CREDITOR_DIMENSION, "77")
    ((source_id, creditor_key),) = to_tuples(
        facts_df.select("id_empenho_origem", "sk_credor")
    )
    facts_df.explain("formatted")
    assert (
        source_id == 77
        and f"EqualTo(sk_credor,{creditor_key})" in capsys.readouterr().out
    )
    probe_sql = "SELECT count_if(bloom_filter_excludes) FROM parquet_bloom_probe(?, 'sk_credor', ?)"
    paths = [file.removeprefix("file://") for file in facts_df.inputFiles()]
    assert duckdb.execute(probe_sql, [paths, creditor_key]).fetchone() == (3,)
    assert mart.facts_of(CREDITOR_DIMENSION, "unknown").collect() == []


def test_restatement_syncs_with_extract_and_never_reuses_surrogate_keys(spark, mart):
    unchanged_row = make_commitment(1, ano=2020)
    deleted_row = make_commitment(4, ano=2025)
    mart.load(
        batch(
            spark, [unchanged_row, make_commitment(2), make_commitment(3), deleted_row]
        ),
        DIMENSION_SUBSET_POLICY,
    )
    surrogate_keys = get_fact_surrogate_keys(mart)
    fact_files_before = files(mart)["fato_empenho"]
    updated_row = make_commitment(
        2, ano=2023, codigocredor="new", statusdocumento="CANCELADO"
    )
    newly_invalid_row = make_commitment(3, codigo=None)
    extract = batch(spark, [unchanged_row, updated_row, updated_row, newly_invalid_row])
    changes_df = upkeep.restate_and_compare(
        mart, extract, DIMENSION_SUBSET_POLICY
    ).select("id_empenho_origem", "acao")
    assert dict(to_tuples(changes_df)) == {
        1: "mantido",
        2: "atualizado",
        3: "mantido",
        4: "removido",
    }
    assert to_tuples(
        mart.facts_of(CREDITOR_DIMENSION, "new").select("sk_empenho", "ano_exercicio")
    ) == [(surrogate_keys[2], 2023)]
    assert to_tuples(mart.read(tables.SUMMARY).select("qtd_empenhos")) == [(2,)]
    files_after = files(mart)
    assert [
        Path(file).parent.name
        for file in fact_files_before & files_after["fato_empenho"]
    ] == ["ano_exercicio=2020"]

    mart.restate(extract, DIMENSION_SUBSET_POLICY)
    assert files(mart) == files_after
    mart.restate(batch(spark, [make_commitment(5)]), DIMENSION_SUBSET_POLICY)
    assert list(get_fact_surrogate_keys(mart)) == [5] and get_fact_surrogate_keys(mart)[
        5
    ] > max(surrogate_keys.values())


def test_replay_loads_repairable_rows_and_is_idempotent(spark, source_of, mart, capsys):
    rows = [
        make_commitment(1, nomecredor="Current"),
        make_commitment(2, dataemissao="05/03/2021", ano=None),
        make_commitment(3, dataemissao="30/02/2021"),
        make_commitment(4, dataemissao="NULL", ano=202_300),
        make_commitment(5, datacontabilizacao="2025-01-02"),
        make_commitment(6, dataemissao="NULL", codigoug=None),
    ]
    result_df = upkeep.quarantine_replay(
        spark, source_of(empenhos=rows * 2), mart.store.folder.location
    )
    assert sorted(
        to_tuples(result_df.select(*result_df.columns[:5], "ano_exercicio"))
    ) == [
        (2, ["data", "obrigatorio"], [], "carregado", 20210305, 2021),
        (3, ["data"], ["data"], "pendente", None, None),
        (4, ["data", "largura"], ["largura"], "pendente", None, None),
        (5, ["calendario"], [], "carregado", 20240303, 2024),
        (6, ["data"], [], "sem_unidade", None, None),
    ]
    assert to_tuples(mart.read(tables.CREDITORS).select("nome_credor")) == [
        ("Current",)
    ]
    files_before = files(mart)
    assert main(["replay", "--mart", mart.store.folder.location]) == 0
    assert (
        files(mart) == files_before
        and "2 commitments still pending" in capsys.readouterr().out
    )


def test_compaction_merges_files_deletes_old_ones_and_keeps_mart_usable(
    spark, source_of, mart, tmp_path
):
    rows = [
        make_commitment(n, ano=2023 + n // 4, codigocredor=str(n))
        for n in (0, 1, 2, 3, 5)
    ]
    rows += [make_commitment(n, codigo=None) for n in (8, 9)]
    report_df = upkeep.mart_compaction(
        spark, source_of(empenhos=rows), mart.store.folder.location, deliveries=2
    )
    assert len(to_tuples(report_df)) == 11 and set(to_tuples(report_df)) > {
        ("fato_empenho", 2023, 4, 400, 0, 2, 1),
        ("fato_empenho", 2024, 1, 100, 0, 1, 1),
        ("dim_credor", None, 5, None, 0, 2, 1),
        ("quarentena", None, 2, None, 0, 2, 1),
        ("mv_empenho_ug_mes", None, 1, 500, 0, 1, 1),
    }
    assert len(list(tmp_path.glob("mart/fato_empenho/**/*.parquet"))) == 2
    compacted_files = files(mart)
    mart.compact()
    assert files(mart) == compacted_files
    mart.load(batch(spark, [make_commitment(10)]), DIMENSION_SUBSET_POLICY)
    assert len(set(get_fact_surrogate_keys(mart).values())) == 6
    Mart(spark, mart.store.folder.location, "compacted").create()
    assert spark.table("compacted.fato_empenho").count() == 6


def test_fact_year_partitions_are_compacted_in_parallel(spark, mart, monkeypatch):
    years = (2022, 2023, 2024)
    for batch_number in (1, 2):
        rows = [make_commitment(10 * year + batch_number, ano=year) for year in years]
        mart.load(batch(spark, rows), LoadPolicy(Unfit.KEEP, dimensions=()))
    surrogate_keys = get_fact_surrogate_keys(mart)
    start_barrier = Barrier(len(years), timeout=60)

    def cluster_after_barrier(df, num_files):
        start_barrier.wait()
        return clustered(df, num_files)

    monkeypatch.setattr("spendmart.mart.compaction.clustered", cluster_after_barrier)
    mart.compact(free_own_files=True)
    assert (
        len(files(mart)[tables.FACT.name]) == len(years)
        and get_fact_surrogate_keys(mart) == surrogate_keys
    )


def test_compaction_that_modifies_rows_is_not_published(spark, mart, monkeypatch):
    for commitment_id in (1, 2):
        mart.load(
            batch(spark, [make_commitment(commitment_id)]),
            LoadPolicy(Unfit.KEEP, dimensions=()),
        )
    files_before = files(mart)
    monkeypatch.setattr(
        "spendmart.mart.compaction.clustered",
        lambda df, _: df.withColumn("sk_empenho", lit(1)),
    )
    with pytest.raises(BatchRefused, match="fato_empenho.alteradas"):
        mart.compact(free_own_files=True)
    assert files(mart) == files_before and get_fact_surrogate_keys(mart) == {1: 1, 2: 2}


def test_source_schema_mismatch_fails_workload_before_any_write(spark, tmp_path):
    spark.sql("SELECT 1 AS id").createOrReplaceTempView("few_products")
    with pytest.raises(ValueError, match="few_products"):
        publishing.publish_workload(
            spark, {"produto": "few_products"}, "never", str(tmp_path / "mart")
        )
    assert not (tmp_path / "mart").exists() and not spark.catalog.databaseExists(
        "never"
    )
