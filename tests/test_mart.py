"""Tests for loading the star schema. The tax IDs and invalid rows are synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from spendmart.mart import dimensions, fitness, tables
from spendmart.mart.dimensions import DIMENSIONS, Batch
from spendmart.mart.fact import (
    CLUSTERING_COLUMNS,
    facts_with_natural_keys,
    build_keyed_facts,
)
from spendmart.mart.load import CalendarGrowth, BatchLoader, LoadPolicy, Unfit
from spendmart.mart.star import DEFAULT_LOAD_POLICY, Mart
from spendmart.mart.validation import BatchRefused, build_constraint_report
from spendmart.plans import backfill, star_reports, warehouse
from spendmart.sources.definitions import Field, Table
from spendmart.statements import get_job_sql
from tests.building import make_commitment, make_df, product, tag
from tests.comparing import assert_same_rows, run_sql, to_tuples

STRICT_POLICY = LoadPolicy(Unfit.REFUSE_BATCH)


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, tmp_path / "mart").create()


def batch(spark, commitments, registry=()):
    return Batch(
        make_df(spark, commitments, "empenhos"),
        make_df(spark, list(registry), "unidade_gestora"),
    )


def content(mart):
    stored_tables = (
        *tables.STAR_TABLES,
        tables.REJECTED_COMMITMENTS,
        tables.REJECTED_REGISTRY,
    )
    return {
        table.name: sorted(to_tuples(mart.read(table)), key=repr)
        for table in stored_tables
    }


def read_rows_without_key(mart, table):
    return sorted(row[1:] for row in to_tuples(mart.read(table)))


class TestTwoDeliveries:
    """Tests that share one mart loaded with two consecutive batches."""

    BROKEN = make_commitment(4, classificadores="[{", ano=None)
    FIRST = [
        make_commitment(
            1,
            classificadores=[
                tag(33, "3.3.90.39"),
                tag("33", "5.4.90.52"),
                tag(28, "4.10"),
                tag(67, "01.2.3.04.122"),
            ],
            produto=[product(10), product(None), product("9", unit="CX")],
        ),
        make_commitment(
            2,
            classificadores=None,
            codigocredor="NULL",
            datacontabilizacao="NULL",
            produto=[product(5, None)],
        ),
        make_commitment(
            3,
            codigoug=None,
            codigocredor="000.000.001-00",
            dataemissao=None,
            classificadores=[],
        ),
        BROKEN,
    ]
    SECOND = [
        *FIRST[1:],
        make_commitment(
            5,
            nomecredor="Renamed",
            dataemissao="2024-01-05",
            produto=[product(9, "LÁPIS", "")],
        ),
    ]
    SECOND_REGISTRY = [("010", 2024, "Saúde II", None, "DIRETA"), ("020", 2024, None)]

    @pytest.fixture(scope="class")
    @classmethod
    def loaded(cls, spark, tmp_path_factory):
        mart = Mart(spark, tmp_path_factory.mktemp("mart"), "deliveries").create()
        mart.load(batch(spark, cls.FIRST + cls.FIRST, [("010", 2023, "Saúde", "SAU")]))
        first_release = mart.store.latest()
        mart.load(batch(spark, cls.SECOND, cls.SECOND_REGISTRY))
        mart.refresh_summary()
        return mart, first_release

    def test_facts_use_max_code_and_min_product_id(self, loaded):
        facts = facts_with_natural_keys(loaded[0].store.latest(), DIMENSIONS)
        keys = facts.select(
            "id_empenho_origem", "documento", "codigo_natureza", "id_produto_origem"
        )
        assert sorted(to_tuples(keys)) == [
            (1, "00000000000100", "5.4.90.52", 9),
            (2, None, None, None),
            (5, "00000000000100", "3.3.90.30", 9),
        ]

    def test_unknown_codes_get_null_or_default_label(self, loaded):
        mart, _ = loaded
        assert (
            "5.4.90.52",
            "5",
            "4",
            "90",
            "52",
            None,
            "Investimentos",
            None,
        ) in read_rows_without_key(mart, tables.NATURES)
        assert ("4.10", "4", "10", "Outros Recursos") in read_rows_without_key(
            mart, tables.FUNDING_SOURCES
        )
        assert (
            "01.2.3.04.122",
            "01",
            "2",
            "3",
            "04",
            "122",
            None,
            None,
        ) in read_rows_without_key(mart, tables.PROGRAMMES)

    def test_each_dimension_applies_its_own_upsert_rules(self, loaded):
        mart, _ = loaded
        assert read_rows_without_key(mart, tables.UNITS) == [
            ("010", "Saúde II", "SAU", "DIRETA", None, None, None)
        ]
        assert read_rows_without_key(mart, tables.PRODUCTS) == [
            (9, "LÁPIS", None),
            (10, "CANETA", "UN"),
        ]
        assert read_rows_without_key(mart, tables.CREDITORS) == [
            ("000.000.001-00", "Credor Um", "FISICA", None),
            ("00000000000100", "Renamed", "JURIDICA", None),
        ]

    def test_surrogate_keys_are_stable_and_new_facts_get_higher_keys(self, loaded):
        mart, first_release = loaded
        assert {
            row.chaves_alteradas
            for row in backfill.release_changes(
                first_release, mart.store.latest()
            ).collect()
        } == {0}
        surrogate_keys = dict(
            to_tuples(mart.read(tables.FACT).select("id_empenho_origem", "sk_empenho"))
        )
        assert surrogate_keys[5] > max(surrogate_keys[1], surrogate_keys[2])

    def test_release_changes_reports_deleted_rows(self, loaded):
        mart, first_release = loaded
        changes = {
            row.tabela: row[1:]
            for row in backfill.release_changes(
                mart.store.latest(), first_release
            ).collect()
        }
        assert changes[tables.FACT.name] == (2, -1, 1)

    def test_invalid_rows_are_quarantined_once_and_unchanged(self, loaded):
        mart, _ = loaded
        (rejected,) = mart.read(tables.REJECTED_COMMITMENTS).collect()
        assert rejected.asDict() == {
            **self.BROKEN,
            "codparcela": None,
            "motivos": ["json", "obrigatorio"],
        }
        assert to_tuples(
            mart.read(tables.REJECTED_REGISTRY).select("codigo", "motivos")
        ) == [("020", ["obrigatorio"])]

    def test_catalog_exposes_latest_release_with_descriptions(self, spark, loaded):
        assert (
            spark.sql(
                "SELECT count(*) FROM deliveries.fato_empenho WHERE ano_exercicio = 2024"
            ).first()[0]
            == 3
        )
        assert (
            spark.sql(
                "SELECT sum(qtd_empenhos) FROM deliveries.mv_empenho_ug_mes"
            ).first()[0]
            == 2
        )
        assert spark.catalog.getDatabase("deliveries").description == tables.DESCRIPTION
        data_dictionary = star_reports.mart_dictionary(
            spark, {}, loaded[0].store.folder.location, "deliveries"
        ).collect()
        assert sorted(row[:5] for row in data_dictionary) == sorted(
            (
                table.name,
                table.description,
                field.name,
                field.type.simpleString(),
                field.description,
            )
            for table in tables.STAR_TABLES
            for field in table.fields
        )
        assert [
            row.preenchidas
            for row in data_dictionary
            if row.coluna == "sk_tempo_contabilizacao"
        ] == [2]

    def test_reload_and_compaction_leave_data_unchanged(self, spark, loaded):
        mart, _ = loaded
        before = content(mart)
        mart.load(batch(spark, self.SECOND, self.SECOND_REGISTRY))
        mart.compact()
        assert content(mart) == before
        assert len(mart.read(tables.FACT).inputFiles()) == 1
        active_files = [
            file
            for table in tables.STAR_TABLES
            for file in mart.read(table).inputFiles()
        ]
        unused_folders = [
            folder.removeprefix("file:") for folder in mart.store.unused_folders()
        ]
        assert unused_folders and not any(
            folder in file for folder in unused_folders for file in active_files
        )


def test_strict_policy_rejects_batch_with_posting_after_last_issue_year(spark, mart):
    late_posting = make_commitment(
        2, dataemissao="2024-12-31", datacontabilizacao="2025-01-02"
    )
    with pytest.raises(BatchRefused) as exc_info:
        mart.load(
            batch(
                spark,
                [make_commitment(1), late_posting, late_posting],
                [("020", 2024, "x" * 201)],
            ),
            STRICT_POLICY,
        )
    assert exc_info.value.broken_rules == {
        "empenhos.calendario": 1,
        "unidade_gestora.largura": 1,
    }
    assert {row_count for _, row_count in mart.audit().collect()} == {0}


def test_validation_catches_violations_missed_by_screening(spark, mart):
    no_calendar_policy = LoadPolicy(calendar=CalendarGrowth.NONE, dimensions=())
    with pytest.raises(BatchRefused) as exc_info:
        mart.load(
            batch(spark, [make_commitment(1, datacontabilizacao=None)]),
            no_calendar_policy,
        )
    assert exc_info.value.broken_rules == {"fato_empenho.sk_tempo_emissao": 1}
    assert mart.read(tables.FACT).isEmpty()


def test_backfill_continues_after_rejected_batch(spark, source_of):
    rows = [
        make_commitment(1, ano=2019),
        make_commitment(2, ano=2021, codigo=None),
        make_commitment(3, ano=2022),
        make_commitment(4, codigoug="020"),
    ]
    assert sorted(
        to_tuples(backfill.mart_load_atomic(spark, source_of(empenhos=rows)))
    ) == [
        (1, 1, 0, True, 1, 1, 1),
        (2, 2, 1, False, 1, 1, 1),
        (3, 1, 0, True, 2, 1, 2),
    ]


def test_restarted_load_reuses_written_dimensions(spark, mart, tmp_path):
    input_batch = batch(spark, [make_commitment(1)])
    BatchLoader(
        mart.store.draft("night"), input_batch, DEFAULT_LOAD_POLICY
    ).write_dimensions()
    dimension_files = set(tmp_path.glob("mart/dim_*/**/*.parquet"))
    assert dimension_files and {
        row_count for _, row_count in mart.audit().collect()
    } == {0}
    mart.load(input_batch, job="night")
    assert set(tmp_path.glob("mart/dim_*/**/*.parquet")) == dimension_files
    assert to_tuples(backfill.fact_integrity(mart.store.latest())) == [
        (2024, "010", 1, 1, 100, 0)
    ]


def test_failed_refresh_preserves_previous_summary(spark, mart, monkeypatch):
    warehouse.load_without_quarantine(
        mart,
        batch(spark, [make_commitment(1)]),
        dimensions.UNIT_DIMENSION,
        dimensions.NATURE_DIMENSION,
    ).refresh_summary()
    before = mart.read(tables.SUMMARY)
    monkeypatch.setattr(
        "spendmart.mart.star.monthly_summary", lambda _: before.union(before)
    )
    with pytest.raises(BatchRefused):
        mart.refresh_summary()
    assert to_tuples(mart.read(tables.SUMMARY)) == to_tuples(before) != []


def test_fact_keys_keep_increasing_after_no_op_load(spark, mart):
    facts_only_policy = LoadPolicy(Unfit.KEEP, CalendarGrowth.NONE, dimensions=())
    for ids in ([5], [5], [], [4, 5]):
        mart.load(
            batch(spark, [make_commitment(commitment_id) for commitment_id in ids]),
            facts_only_policy,
        )
    (first_key, first_id), (second_key, second_id) = sorted(
        row[:2] for row in to_tuples(mart.read(tables.FACT))
    )
    assert (first_id, second_id) == (5, 4) and first_key < second_key


def test_merge_with_duplicate_key_leaves_dimension_unchanged(spark, mart):
    before = to_tuples(
        mart.load_dimension(
            dimensions.CREDITOR_DIMENSION, batch(spark, [make_commitment(1)])
        )
    )
    with pytest.raises(BatchRefused, match="dim_credor.documento"):
        mart.merge(
            dimensions.CREDITOR_DIMENSION,
            make_df(
                spark, [("7", "a"), ("7", "b")], "documento string, nome_credor string"
            ),
        )
    assert to_tuples(mart.read(tables.CREDITORS)) == before


def test_load_calendar_inserts_only_missing_dates(spark, mart):
    for year_range in ((2024, 2024), (2023, 2024)):
        mart.load_calendar(
            make_df(spark, [year_range], "first_year int, last_year int")
        )
    dates = sorted(row.data_completa for row in mart.read(tables.CALENDAR).collect())
    assert (dates[0], dates[-1], len(dates)) == (
        date(2023, 1, 1),
        date(2024, 12, 31),
        731,
    )


def test_fact_files_are_partitioned_by_year_and_sorted(
    spark, sample, tmp_path, as_if_large
):
    warehouse.fact_clustered_write(spark, sample, str(tmp_path))
    files = list(
        Path(tmp_path).glob(f"{tables.FACT.name}/*/*/ano_exercicio=*/*.parquet")
    )
    assert len(files) > 7
    for file in files:
        rows = to_tuples(
            pq.ParquetFile(file)
            .read(CLUSTERING_COLUMNS[1:])
            .select(CLUSTERING_COLUMNS[1:])
        )
        assert rows == sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )
    for file in files:
        if file.parent.name != "ano_exercicio=2021":
            file.write_text("a read of another year would fail on this")
    assert (
        Mart(spark, tmp_path)
        .read(tables.FACT)
        .where(col("ano_exercicio") == 2021)
        .count()
        > 0
    )


def test_each_reload_matches_initial_load_of_same_input(spark, sample):
    closed_year_filters = dict.fromkeys(["empenhos", "unidade_gestora"], "ano <= 2022")
    initial_counts, full_counts = (
        dict(to_tuples(run_sql(sample, get_job_sql(warehouse.mart_load), filters)))
        for filters in (closed_year_filters, None)
    )
    expected = [
        (load_number, table, after[table], after[table] - before.get(table, 0), 0)
        for load_number, before, after in (
            (1, {}, initial_counts),
            (2, initial_counts, full_counts),
            (3, full_counts, full_counts),
        )
        for table in full_counts
    ]
    assert_same_rows(to_tuples(backfill.mart_reload(spark, sample)), expected)


def test_screening_uses_fast_path_for_simple_arrays(spark, monkeypatch):
    failing_columns = dict.fromkeys(
        ["tags", "products"], raise_error("took the slow route")
    )
    monkeypatch.setattr(fitness, "_general_readings", lambda: failing_columns)
    rows = [
        make_commitment(
            1,
            classificadores=[tag(5, "x" * 99), tag("28", "1.00")],
            produto=[product("9", "LÁPIS")],
        ),
        make_commitment(2, classificadores=[tag(28, "11.00")]),
    ]
    screened = fitness.screen_commitments(make_df(spark, rows, "empenhos"), None)
    assert sorted(
        screened.select("id", "classificadores", "produto", "motivos").collect()
    ) == [
        (1, [(28, "1.00", ["1", "00"])], [(9, "LÁPIS", "UN")], []),
        (2, [(28, "11.00", ["11", "00"])], [], ["largura"]),
    ]


def test_reload_builds_facts_only_for_new_commitments(spark, mart):
    mart.load(
        batch(spark, [make_commitment(1)]),
        LoadPolicy(Unfit.KEEP, CalendarGrowth.NONE, [dimensions.UNIT_DIMENSION]),
    )
    guarded_key = when(
        col("id") == 1, raise_error("keyed a stored commitment again")
    ).otherwise(col("codigoug"))
    guarded_policy = LoadPolicy(
        Unfit.KEEP,
        CalendarGrowth.NONE,
        [replace(dimensions.UNIT_DIMENSION, key_of_commitment=lambda _: guarded_key)],
    )
    mart.load(
        batch(
            spark, [make_commitment(commitment_id) for commitment_id in (1, 2, 2, None)]
        ),
        guarded_policy,
    )
    assert_same_rows(
        to_tuples(mart.read(tables.FACT).select("id_empenho_origem")),
        [(1,), (2,), (None,)],
    )


def test_release_changes_compares_keys_only_for_replaced_files(spark, mart, capsys):
    creditors_df = mart.load_dimension(
        dimensions.CREDITOR_DIMENSION, batch(spark, [make_commitment(1)])
    )
    before = mart.store.latest()
    draft = mart.store.draft()
    backfill.release_changes(before, before).explain()
    assert "sk_credor" not in capsys.readouterr().out
    draft.replace(
        tables.CREDITORS, creditors_df.withColumn("sk_credor", col("sk_credor") + 1)
    )
    assert (tables.CREDITORS.name, 1, 0, 1) in to_tuples(
        backfill.release_changes(before, draft)
    )


def test_constraint_report_lists_violations_from_unscreened_load(spark, source_of):
    rows = [
        make_commitment(1, nomecredor=None),
        make_commitment(
            2, codigocredor=None, codigo="x" * 21, datacontabilizacao="2025-01-01"
        ),
    ]
    report = star_reports.mart_constraint_report(spark, source_of(empenhos=rows))
    assert sorted(to_tuples(report.where("violacoes > 0"))) == [
        ("dim_credor", "nome_credor:obrigatorio", 1, 1),
        ("fato_empenho", "codigo_empenho:largura", 2, 1),
        ("fato_empenho", "sk_tempo_contabilizacao", 2, 1),
    ]


def test_build_keyed_facts_avoids_sort_aggregate(spark, mart, capsys):
    input_batch = batch(
        spark, [make_commitment(1), make_commitment(1), make_commitment(2)]
    )
    mart.load(input_batch)
    draft = mart.store.draft()
    facts = build_keyed_facts(
        draft,
        draft.stage("rows", fitness.screen_commitments(input_batch.commitments, None)),
        DIMENSIONS,
    )
    facts.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert_same_rows(
        to_tuples(facts.drop("sk_empenho")),
        to_tuples(mart.read(tables.FACT).drop("sk_empenho")),
    )


def test_duplicate_key_counts_are_exact_for_adjacent_values(spark, mart):
    table = Table(
        "keyed",
        "",
        (Field("n", tables.BIGINT, required=True), Field("t")),
        keys=(("n",), ("t",)),
    )
    key_values = [
        *range(-130, 130),
        -(2**63),
        2**63 - 1,
        None,
        None,
        -64,
        -1,
        0,
        63,
        63,
        64,
        2**63 - 1,
    ]
    df = make_df(
        spark,
        [(n, None if n is None else str(n or "")) for n in key_values],
        "n bigint, t string",
    )
    assert sorted(
        to_tuples(build_constraint_report(mart.store.latest(), {table: df}))
    ) == [
        ("keyed", "n", 269, 7),
        ("keyed", "n:obrigatorio", 271, 2),
        ("keyed", "t", 269, 7),
    ]
