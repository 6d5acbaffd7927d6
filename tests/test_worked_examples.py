"""Test spending and payment reports against hand-calculated results on small synthetic datasets."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from spendmart.plans import (
    associations,
    audit,
    nested,
    payments,
    profiling,
    quality,
    star_reports,
    treasury,
    warehouse,
)
from tests.building import make_commitment, make_payment, tag, write_source
from tests.comparing import assert_same_rows, to_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    """Write source data: code A has two instalments and two payments, one of each duplicated; others are edge cases."""
    first_commitment = make_commitment(1, codigo="A")
    first_payment = make_payment(1, "A", "2024-05-01", 30)
    commitments = [
        *[first_commitment] * 2,
        make_commitment(
            2, codigo="A", ano=2025, valor=50, datacontabilizacao="2024-03-09"
        ),
        make_commitment(3, codigo="B", valor=10, datacontabilizacao="NULL"),
        make_commitment(4, codigo="C", valor=None),
        make_commitment(5, codigo="D", valor=7, tipoalteracao="ANULACAO"),
        make_commitment(6, codigo="E", statusdocumento="CANCELADO"),
        make_commitment(7, codigo="A", codigoug=None, valor=1_000),
    ]
    payment_orders = [
        *[first_payment] * 2,
        make_payment(2, "A", "2025-01-01", 20),
        make_payment(3, "B", "2024-12-31", 15),
        make_payment(4, "E", None, 5),
        make_payment(5, "C", "2024-05-01", 9, statusdocumento="CANCELADO"),
        make_payment(6, "A", "2024-05-01", 2, codigoug=None),
    ]
    units = [("010", 2024, "Saúde"), ("010", 2023, "Antiga")]
    source_dir = tmp_path_factory.mktemp("books")
    return write_source(
        source_dir,
        empenhos=commitments,
        ordem_bancaria_orcamentaria=payment_orders,
        unidade_gestora=units,
    )


def test_payment_join_keeps_duplicates_and_requires_registered_unit_year(spark, books):
    pairs_df = payments.commitment_payments(spark, books).select("e_id", "obo_id")
    assert sorted(to_tuples(pairs_df)) == [(1, 1)] * 4 + [(1, 2)] * 2 + [
        (3, 3),
        (4, 5),
        (6, 4),
    ]


def test_join_profile_matches_payment_join_row_counts(spark, books):
    assert sorted(to_tuples(payments.payment_join_profile(spark, books))) == [
        ("pagamentos", 8, 7, 12, 2, 1, 9),
        ("unidades", 12, 2, 9, 3, 1, 9),
    ]


def test_balances_do_not_double_count_instalments_or_duplicates(spark, books):
    assert sorted(to_tuples(payments.commitment_payment_balance(spark, books))) == [
        ("010", "A", 2, 150, 2, 50, 100, "parcial"),
        ("010", "B", 1, 10, 1, 15, -5, "pago_a_maior"),
        ("010", "C", 1, 0, 0, 0, 0, "sem_pagamento"),
        ("010", "E", 0, 0, 1, 5, -5, "sem_empenho"),
    ]


def test_overpayment_does_not_reduce_carryover_of_other_documents(spark, books):
    assert to_tuples(payments.unpaid_carryover(spark, books)) == [
        ("010", 2024, 3, 160, 45, 20, 100)
    ]


def test_monthly_summary_includes_null_amounts_and_annulments(spark, books):
    assert to_tuples(warehouse.monthly_unit_summary(spark, books)) == [
        (2024, 3, "Março", 1, "010", "Saúde", "3.3.90.30", 5, 167, 41.75, 7, 100)
    ]


def test_constraint_report_validates_non_empty_summary(spark, books):
    report_df = star_reports.mart_constraint_report(spark, books).where(
        "tabela = 'mv_empenho_ug_mes'"
    )
    assert to_tuples(report_df.select("verificadas", "violacoes")) == [(1, 0)]


def test_cash_flow_includes_null_units_and_payment_only_years(spark, books):
    daily_rows = sorted(to_tuples(treasury.daily_cash_flow(spark, books)))
    assert len(daily_rows) == 366 + 365
    assert [row for row in daily_rows if any(row[1:])] == [
        (date(2024, 3, 3), 1_167, 0),
        (date(2024, 5, 1), 0, 32),
        (date(2024, 12, 31), 0, 15),
        (date(2025, 1, 1), 0, 20),
    ]


def test_payments_by_period_includes_null_units(spark, books):
    assert sorted(to_tuples(treasury.payments_by_period(spark, books))) == [
        (2024, 2, 5, 1, 2, 32),
        (2024, 4, 12, 31, 1, 15),
        (2025, 1, 1, 1, 1, 20),
    ]


def test_unposted_commitments_sort_last(spark, books):
    assert [
        row.id for row in treasury.commitments_by_posting(spark, books).collect()
    ] == [2, 1, 4, 5, 6, 7, 3]


def test_tax_id_without_leading_zeros_counts_as_format_variant(spark, source_of):
    tax_ids = [
        "01234567890",
        "1234567890",
        "012.345.678-90",
        "00001234567890",
        "1222333000181",
        "01222333000181",
        "",
        " ",
    ]
    rows = [
        make_commitment(row_id, codigocredor=tax_id)
        for row_id, tax_id in enumerate(tax_ids)
    ]
    result_df = profiling.tax_id_spellings(spark, source_of(empenhos=rows))
    assert sorted(to_tuples(result_df)) == [
        ("01222333000181", 2, 2),
        ("01234567890", 3, 3),
    ]


def test_first_digit_profile_includes_positive_amounts_below_one(spark, source_of):
    rows = [
        make_commitment(row_id, valor=amount)
        for row_id, amount in enumerate([Decimal("0.07"), 7, 700, 0, -1])
    ]
    expected = [("010", 3, 2 * (1 - math.log10(8 / 7)) / 9, 7)]
    assert_same_rows(
        to_tuples(audit.first_digit_profile(spark, source_of(empenhos=rows))), expected
    )


def test_json_keys_are_counted_per_object_and_per_commitment(spark, source_of):
    duplicate = make_commitment(
        1,
        ano=2020,
        classificadores=[],
        itens=[{"a:b": 1}, {"a:b": 2, "": None}, {"a:b": "3"}, 4],
    )
    rows = [
        duplicate,
        duplicate,
        make_commitment(2, classificadores="[", itens=[{"a:b": 5}]),
    ]
    assert sorted(
        to_tuples(quality.json_key_profile(spark, source_of(empenhos=rows)))
    ) == [
        ("itens", "", "null", 1, 1, 2020, 2020),
        ("itens", "a:b", "number", 3, 2, 2020, 2024),
        ("itens", "a:b", "string", 1, 1, 2020, 2020),
    ]


def test_cooccurrence_keeps_only_frequent_pairs_of_different_types(spark, source_of):
    a, b, c = tag(9, "a"), tag(9, "b"), tag(10, "c")
    rows = [
        make_commitment(n, classificadores=tags)
        for n, tags in enumerate([[a, a, c], [c, b, a], [a, b], [c], []])
    ]
    result_df = associations.classifier_cooccurrence(
        spark, source_of(empenhos=rows * 2), Fraction(1, 2)
    )
    assert_same_rows(to_tuples(result_df), [(9, "a", 10, "c", 2, 3, 3, 8 / 9)])


@pytest.mark.parametrize("filter_words", [1, 1_000])
def test_nested_table_deduplicates_ids_regardless_of_filter_saturation(
    spark, source_of, monkeypatch, filter_words
):
    monkeypatch.setattr("spendmart.operators.rows.MAX_FILTER_WORDS", filter_words)
    rows = [
        make_commitment(row_id)
        for row_id in [*range(300), *range(0, 300, 7), *[5] * 100]
    ]
    nested_df = nested.commitments_nested_table(spark, source_of(empenhos=rows))
    assert sorted(to_tuples(nested_df.select("id", "tipos"))) == [
        (row_id, [33, 28, 67]) for row_id in range(300)
    ]
