"""Tests for report sort order, thresholds and hand-calculated results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from spendmart.plans import (
    audit,
    flatten,
    nested,
    profiling,
    quality,
    retail,
    sales_desk,
    spending,
    warehouse,
)
from spendmart.sources.tables import read_table
from tests.building import make_commitment, tag
from tests.comparing import assert_matches_statement, assert_same_rows, to_tuples


@pytest.mark.parametrize(
    ("job", "columns", "descending"),
    [
        (retail.product_catalog, ["categoria_produto", "nome_produto"], False),
        (retail.invoice_statement, ["data_venda"], True),
        (retail.seller_ranking, ["valor_total_vendido"], True),
        (retail.category_gross_profit, ["lucro_bruto"], True),
        (retail.customers_by_city, ["qtde_clientes"], True),
        (flatten.classifier_usage, ["qtde_empenhos"], True),
        (sales_desk.people_directory, ["nome", "id"], False),
        (sales_desk.invoices_by_value, ["valor"], True),
    ],
)
def test_rows_are_sorted_with_nulls_highest(
    spark, sample, as_if_large, job, columns, descending
):
    sort_keys = [
        [(row[column] is None, row[column]) for column in columns]
        for row in job(spark, sample).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=descending)


def test_product_catalog_supports_locale_collation(spark, source_of):
    source = source_of(produto=[(1, "Zinco"), (2, "Água"), (3, "bala")])
    assert [row[0] for row in retail.product_catalog(spark, source).collect()] == [
        "Zinco",
        "bala",
        "Água",
    ]
    assert [
        row[0] for row in retail.product_catalog(spark, source, "pt").collect()
    ] == ["Água", "bala", "Zinco"]


def test_seller_ranking_groups_by_name_and_sums_but_does_not_count_unnumbered_invoices(
    spark, source_of
):
    invoices = [
        {"id": 1, "numero_nf": 7, "id_vendedor": 1, "valor": 10},
        {"id": 2, "id_vendedor": 2, "valor": 30},
    ]
    source = source_of(nota_fiscal=invoices, pessoa_fisica=[(1, "Ana"), (2, "Ana")])
    assert to_tuples(retail.seller_ranking(spark, source)) == [("Ana", 1, 40, 20.0)]


def test_profit_must_exceed_the_threshold(spark, source_of):
    source = source_of(
        categoria=[(1, "At"), (2, "Above")],
        produto=[(1, None, 1, 50), (2, None, 2, 50), (3, None, None, 0)],
        item_nota_fiscal=[
            (1, 1, 2, None, 600),
            (1, 2, 2, None, Decimal("600.01")),
            (1, 3, 1, None, 999),
        ],
    )
    assert to_tuples(retail.category_gross_profit(spark, source)) == [
        ("Above", 2, Decimal("500.01"))
    ]


def test_customers_by_city_requires_fifty_distinct_customers(spark, source_of):
    source = source_of(
        estado=[(1, "AA")],
        cidade=[(1, "Small", 1), (2, "Large", 1)],
        bairro=[(1, 1), (2, 2)],
        pessoa_fisica=[(person_id,) for person_id in range(50)],
        endereco=[(max(person_id, 1), 1) for person_id in range(50)]
        + [(person_id, 2) for person_id in range(50)],
    )
    assert to_tuples(retail.customers_by_city(spark, source)) == [("AA", "Large", 50)]


def test_classifier_parts_preserves_duplicate_segments(spark, source_of):
    classifiers = [tag("33", "n", ["3", "3", 90, None]), tag(28, "1.00")]
    source = source_of(empenhos=[make_commitment(1, classificadores=classifiers)])
    assert [
        row.parcela_valor for row in flatten.classifier_parts(spark, source).collect()
    ] == ["3", "3", "90", None]


@pytest.mark.parametrize(
    ("preview", "whole"),
    [
        (flatten.commitment_items_preview, flatten.commitment_items),
        (flatten.commitment_products_preview, flatten.commitment_products),
        (flatten.item_classifiers_preview, flatten.item_classifiers),
        (
            profiling.commitments_preview,
            lambda spark, source: read_table(spark, source, "empenhos"),
        ),
    ],
)
def test_preview_returns_100_rows_of_full_result(spark, sample, preview, whole):
    preview_counts = Counter(to_tuples(preview(spark, sample)))
    assert preview_counts.total() == 100 and preview_counts <= Counter(
        to_tuples(whole(spark, sample))
    )


def test_duplicate_commitments_match_within_seven_days_and_exclude_instalments(
    spark, source_of
):
    issue_dates = {1: "2024-03-01", 2: "2024-03-08", 3: "2024-03-16"}
    rows = [
        make_commitment(commitment_id, dataemissao=issue_date)
        for commitment_id, issue_date in issue_dates.items()
    ]
    instalments = [
        make_commitment(commitment_id, codigo="NE3", dataemissao=issue_dates[3])
        for commitment_id in range(4, 3_000)
    ]
    duplicates_df = audit.duplicate_commitments(
        spark, source_of(empenhos=rows + instalments)
    )
    assert to_tuples(duplicates_df.select("id_a", "id_b", "dias")) == [(1, 2, 7)]


def test_audit_sample_intervals_include_upper_bound(spark, source_of):
    source = source_of(
        empenhos=[
            make_commitment(1, valor=1),
            make_commitment(2, valor=1),
            make_commitment(3, valor=198),
        ]
    )
    assert_same_rows(
        to_tuples(audit.audit_sample(spark, source).select("id", "pontos")),
        [(1, 1), (3, 99)],
    )


def test_forecast_extrapolates_trend_and_seasonality(spark, source_of):
    def compute_amount(month):
        return 1_000 + 10 * month + 500 * (month % 12 == 11)

    rows = [
        make_commitment(
            n,
            dataemissao=str(date(2020 + n // 12, n % 12 + 1, 1)),
            valor=compute_amount(n),
        )
        for n in range(36)
    ]
    expected = [
        ("010", 2023, month - 35, 10.0, float(compute_amount(month)))
        for month in range(36, 48)
    ]
    assert_same_rows(
        to_tuples(spending.monthly_spend_forecast(spark, source_of(empenhos=rows))),
        expected,
    )


def test_jobs_return_same_results_from_preparsed_nested_table(spark, awkward, tmp_path):
    source = {
        "empenhos": nested.write_nested(
            read_table(spark, awkward, "empenhos"), str(tmp_path / "nested")
        )
    }
    jobs = (
        flatten.classifier_usage,
        spending.nature_rollup,
        spending.item_spend_by_classifier,
        audit.item_total_reconciliation,
    )
    for job in jobs:
        assert_matches_statement(job, job(spark, source), awkward)


@pytest.mark.parametrize(
    "setting",
    [
        ("spark.sql.session.timeZone", "Pacific/Apia"),
        ("spark.sql.ansi.enabled", "false"),
    ],
)
def test_results_do_not_depend_on_session_config(spark, awkward, setting):
    session = spark.newSession()
    session.conf.set(*setting)
    jobs = (
        retail.customer_cohort_retention,
        spending.posting_lag,
        quality.check_type_fit,
        quality.json_key_profile,
    )
    for job in (*jobs, warehouse.dim_calendar, warehouse.load_rejects):
        assert_matches_statement(job, job(session, awkward), awkward)
