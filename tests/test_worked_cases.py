"""One small test case per job, with hand-calculated expected results. All rows are synthetic.

Each case is a function named after its job. It returns the source tables and the expected rows without surrogate keys.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from spendmart.jobs import discover_batch_jobs
from tests.building import make_commitment, make_payment, product, tag, write_source
from tests.comparing import (
    PREVIOUS_KEY_COLUMN,
    SURROGATE_KEYS,
    assert_same_rows,
    to_tuples,
)

CASES = {}
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
SAMPLE_CPF = "000.000.001-00"


def case(function):
    CASES[function.__name__] = function
    return function


def commitments(*overrides):
    """Build a source with one commitment per dict of overrides (IDs start at 1), plus a duplicate of the first."""
    rows = [
        make_commitment(commitment_id, **fields)
        for commitment_id, fields in enumerate(overrides, start=1)
    ]
    return {"empenhos": rows + rows[:1]}


@case
def check_not_null():
    null_creditor = {"codigocredor": "NULL", "nomecredor": None}
    tables = commitments(
        {"codigo": None}, {"codigoug": None, "ano": None}, null_creditor
    )
    counts = [
        ("codigoug", 4, 1),
        ("codigo", 3, 2),
        ("ano", 3, 0),
        ("nomeug", 3, 0),
        ("nomecredor", 3, 0),
    ]
    expected = [
        *[("empenhos", *count) for count in counts],
        ("unidade_gestora", "titulo", 1, 1),
    ]
    return tables | {"unidade_gestora": [("010",), (None,)]}, expected


@case
def check_unique():
    tables = commitments({}, *[{"codigo": "A", "codparcela": "1"}] * 3) | {
        "endereco": [(1, None), (1, None), (1, 2)]
    }
    return tables, [
        ("empenhos", "id", 5, 1, 1),
        ("empenhos", "codigoug,codigo,codparcela", 3, 1, 2),
        ("unidade_gestora", "codigo,ano", 0, 0, 0),
        ("ordem_bancaria_orcamentaria", "id", 0, 0, 0),
        ("nota_fiscal", "numero_nf", 0, 0, 0),
        ("endereco", "id_pessoa,id_bairro", 1, 0, 0),
    ]


@case
def check_foreign_key():
    tables = commitments(
        {"ano": 2023},
        {"datacontabilizacao": "2025-01-01"},
        {"datacontabilizacao": "NULL"},
    ) | {
        "unidade_gestora": [("010", 2024)] * 2,
        "ordem_bancaria_orcamentaria": [
            make_payment(1, "NE1", None),
            make_payment(2, "NULL", None),
            make_payment(3, None, None),
        ],
        "item_nota_fiscal": [(7, None)],
    }
    return tables, [
        ("empenhos", "codigoug,ano", 4, 2),
        ("empenhos", "datacontabilizacao", 3, 1),
        ("ordem_bancaria_orcamentaria", "codigone,codigoug", 2, 1),
        ("nota_fiscal", "id_cliente", 0, 0),
        ("nota_fiscal", "id_vendedor", 0, 0),
        ("item_nota_fiscal", "id_produto", 0, 0),
        ("item_nota_fiscal", "id_nota_fiscal", 1, 1),
        ("produto", "id_categoria", 0, 0),
    ]


@case
def check_domain():
    tables = commitments(
        {"modalidade": "Global"},
        {"ano": 23, "codigocredor": "1"},
        {"codigocredor": SAMPLE_CPF},
    )
    return tables, [
        ("modalidade", "Global", 2),
        ("ano", "23", 1),
        ("codigocredor", "1", 1),
    ]


@case
def load_rejects():
    late_posting = {"datacontabilizacao": "2025-01-01", "produto": [product("S/N")]}
    tables = commitments(
        {"produto": "[", "dataemissao": "NULL"},
        late_posting,
        {"itens": "[", "datacontabilizacao": "NULL"},
    )
    reasons = [(1, "json"), (1, "data"), (2, "inteiro"), (2, "calendario")]
    return tables, [
        (commitment_id, reason, f"NE{commitment_id}", "010", 2024)
        for commitment_id, reason in reasons
    ]


@case
def source_summary_reconciliation():
    tables = commitments(
        {},
        {"codigoug": None, "dataemissao": None},
        {"classificadores": "[", "valor": None},
    )
    totals = {"copia": 100, "no_resumo": 100, "sem_unidade": 100, "sem_natureza": 0}
    return tables, [
        (2024, destination, 1, total) for destination, total in totals.items()
    ]


@case
def commitment_classifiers():
    tables = commitments(
        {"classificadores": [tag("33", "a")]}, {"classificadores": [tag("33A", None)]}
    )
    return tables, [(1, "NE1", "Credor Um", 33, "Tipo 33", "a")] * 2 + [
        (2, "NE2", "Credor Um", None, "Tipo 33A", None)
    ]


@case
def classifier_usage():
    tables = commitments(
        {"classificadores": [tag(33, "3.3.90.30")] * 2},
        {"statusdocumento": "CANCELADO"},
    )
    return tables, [("Tipo 33", "3.3.90.30", 2), ("Tipo 28", "1.00", 1)]


@case
def commitment_items():
    tables = commitments(
        {}, {"itens": [{"valor": "0.1", "classificadoresStr": "é"}, {"valor": "12,50"}]}
    )
    return tables, [
        (2, "NE2", "Credor Um", 100, Decimal("0.1"), "é"),
        (2, "NE2", "Credor Um", 100, None, None),
    ]


@case
def commitment_products():
    tables = commitments(
        {},
        {
            "produto": [
                product(9, "SAL", "", quantidade=2, precoUnitario="3", precoTotal=7)
            ]
        },
    )
    return tables, [(2, "NE2", "Credor Um", "SAL", None, "", 2, 3, 7)]


@case
def item_classifiers():
    tables = commitments(
        {},
        {"itens": [{"valor": 5, "classificadores": [tag(141, "x")] * 2}, {"valor": 6}]},
    )
    return tables, [(2, "NE2", "Credor Um", 5, 141, "Tipo 141", "x")] * 2


@case
def item_spend_by_classifier():
    classified_item = {"valor": 5, "classificadores": [tag(141, "x")] * 2}
    return commitments({"itens": [classified_item, classified_item, {}]}), [
        (2024, 141, "x", 2, 1, 10),
        (2024, None, None, 1, 1, None),
    ]


@case
def item_total_reconciliation():
    mismatched_product = product(1, quantidade=3, precoUnitario=33, precoTotal=100)
    tables = commitments(
        {"itens": [{"valor": 99.98}]},
        {"itens": [{"valor": 99.99}]},
        {"produto": [mismatched_product]},
    )
    return tables, [
        (1, 100, Decimal("99.98"), None, True, False, 0),
        (3, 100, None, 100, False, False, 1),
    ]


@case
def product_price_outliers():
    products = [product(1, precoUnitario=price) for price in (0, 1, 2, 2, 4, 6, 7)]
    return commitments({"produto": products}), [(1, 6, 1, "UN", 7, 2, 6, 3.5)]


@case
def nature_rollup():
    partial_nature = {
        "classificadores": [tag(33, "3.1")],
        "codigocredor": "NULL",
        "valor": None,
    }
    return commitments({}, partial_nature), [
        (2024, 0, None, None, None, None, 2, 100, 1),
        (2024, 1, "3", None, None, None, 2, 100, 1),
        (2024, 2, "3", "3", None, None, 1, 100, 1),
        (2024, 3, "3", "3", "90", None, 1, 100, 1),
        (2024, 4, "3", "3", "90", "30", 1, 100, 1),
        *[(2024, level, "3", "1", None, None, 1, None, 0) for level in (2, 3, 4)],
    ]


@case
def programme_drilldown():
    tables = commitments(
        *[{"classificadores": [tag(67, code)]} for code in ("01.2", "01", "01", "02")]
    )
    return tables, [
        ("01", 1, None, 3, 300, 0.75),
        ("01.2", 2, "01", 1, 100, 1 / 3),
        ("02", 1, None, 1, 100, 0.25),
    ]


@case
def spending_cube():
    values_by_bit = {8: 2024, 4: 1, 2: "1", 1: None}
    expected = [
        (
            grouping_id,
            *[
                None if grouping_id & bit else value
                for bit, value in values_by_bit.items()
            ],
            1,
            100,
        )
        for grouping_id in range(16)
    ]
    return commitments({"modalidade": None}, {"codigoug": None}), expected


@case
def net_commitments():
    tables = commitments(
        {"tipoalteracao": None},
        {"tipoalteracao": "ANULACAO", "valor": 125},
        {"valor": None},
    )
    return tables, [("010", 2024, "3.3.90.30", 1, 100, 125, -25, 1.25)]


@case
def posting_lag():
    posting_dates = ["2024-03-04", "2024-03-10 23:00:00", "2024-03-02", "NULL"]
    return commitments(*[{"datacontabilizacao": day} for day in posting_dates]), [
        ("010", 2024, 1, 1, 2, 4.0, 1, 7, 3.0)
    ]


@case
def unit_monthly_trend():
    rows_2023 = [
        ("010", 2023, month, 0, 0, 80 * (month > 3), None, None)
        for month in range(1, 13)
        if month != 3
    ]
    rows_2024 = [
        ("010", 2024, month, 0, 0, 100 * (month > 3), 0, None)
        for month in range(1, 13)
        if month != 3
    ]
    march_rows = [
        ("010", 2023, 3, 1, 80, 80, None, None),
        ("010", 2024, 3, 1, 100, 100, 80, 0.25),
    ]
    return (
        commitments({}, {"dataemissao": "2023-03-31", "valor": 80}),
        rows_2023 + rows_2024 + march_rows,
    )


@case
def top_creditors_by_unit():
    renamed_creditor = {
        "codigocredor": "b",
        "nomecredor": "New",
        "dataemissao": "2024-12-01",
        "statusdocumento": "CANCELADO",
    }
    tables = commitments(
        {"codigocredor": "b"},
        {"codigocredor": "a"},
        renamed_creditor,
        {"codigocredor": "NULL"},
    )
    return tables, [
        ("010", 2024, 1, "a", "Credor Um", 1, 100),
        ("010", 2024, 2, "b", "New", 1, 100),
    ]


@case
def creditor_concentration():
    tables = commitments(
        {"valor": 80},
        {"codigocredor": SAMPLE_CPF, "valor": 20},
        {"codigocredor": "c", "valor": 0},
    )
    return tables, [("010", 2024, 2, 100, 0.8, 0.68, 1, 0.2)]


@case
def creditor_name_history():
    names = [
        ("A", "2024-01-01"),
        ("A", "2024-01-05"),
        ("A", "2024-02-01"),
        ("B", "2024-02-01"),
        ("A", "2024-03-01"),
    ]
    tables = commitments(
        *[
            {"codigocredor": "1", "nomecredor": name, "dataemissao": day}
            for name, day in names
        ]
    )
    return tables, [
        ("1", 1, "A", JANUARY, date(2024, 1, 31), False),
        ("1", 2, "B", date(2024, 2, 1), date(2024, 2, 29), False),
        ("1", 3, "A", MARCH, None, True),
    ]


@case
def creditor_upsert():
    late_arriving_row = {
        "codigocredor": SAMPLE_CPF,
        "nomecredor": None,
        "dataemissao": "2019-01-01",
    }
    closed_year_rows = [
        {"codigocredor": tax_id, "ano": 2022} for tax_id in (SAMPLE_CPF, "1")
    ]
    return commitments(
        *closed_year_rows, late_arriving_row, {"codigocredor": "", "ano": None}
    ), [
        (SAMPLE_CPF, None, "FISICA", "atualizado"),
        ("1", "Credor Um", "JURIDICA", "mantido"),
        ("", "Credor Um", "JURIDICA", "inserido"),
    ]


@case
def product_upsert():
    incoming_products = [product("1", "LÁPIS", ""), product(2, None)]
    tables = commitments(
        {"ano": 2022, "produto": [product(1), product(2)]},
        {"produto": incoming_products},
    )
    return tables, [(1, "LÁPIS", None, "atualizado"), (2, "CANETA", "UN", "mantido")]


@case
def spending_unit_upsert():
    registry = [("020", 2022, "Old", "O", "DIRETA"), ("020", 2023, "New", None, "")]
    return commitments({}) | {"unidade_gestora": registry}, [
        ("020", "New", "O", "", None, None, "atualizado"),
        ("010", "Unidade Dez", None, None, None, None, "inserido"),
    ]


@case
def work_programme_insert_missing():
    incoming_classifiers = [tag(67, "p", ["9", "9"]), tag(67, "q", ["01", "2"])]
    tables = commitments(
        {"ano": 2022, "classificadores": [tag(67, "p", ["1"])]},
        {"classificadores": incoming_classifiers},
    )
    return tables, [("p", "1", *[None] * 6, 1), ("q", "01", "2", *[None] * 5, 2)]


@case
def invoice_statement():
    invoices = [(1, 7, MARCH, 1, 1, 3), (2, 7, None, 2, 1), (3, 8, MARCH, 9, 1)]
    tables = {"nota_fiscal": invoices, "pessoa_fisica": [(1, "Ana"), (2, None)]}
    return tables, [(7, MARCH, "Ana", "Ana", 3), (7, None, None, "Ana", None)]


@case
def invoice_line_reconciliation():
    invoices = [{"id": invoice_id, "valor": 10} for invoice_id in (1, 2, 3, 4)]
    amounts = [(1, 5), (1, 5), (2, 9), (3, 10), (3, None), (None, 1)]
    lines = [
        {"id_nota_fiscal": invoice_id, "valor_venda_real": amount}
        for invoice_id, amount in amounts
    ]
    return {"nota_fiscal": invoices, "item_nota_fiscal": lines}, [
        (2, "divergente", 1, 10, 9, 1),
        (3, "valor_nulo", 2, 10, 10, 0),
        (4, "sem_itens", 0, 10, None, None),
        (None, "sem_nota", 1, None, 1, None),
    ]


@case
def customer_cohort_retention():
    sales = [
        (1, date(2024, 3, 31), None),
        (1, date(2024, 1, 31), 5),
        (2, JANUARY, 7),
        (2, JANUARY, 1),
        (9, JANUARY, 1),
    ]
    invoices = [
        (invoice_id, None, day, customer_id, None, None, amount)
        for invoice_id, (customer_id, day, amount) in enumerate(sales)
    ]
    tables = {"nota_fiscal": invoices, "pessoa_fisica": [(1,), (2,)]}
    return tables, [(JANUARY, 0, 2, 2, 1.0, 13), (JANUARY, 2, 2, 1, 0.5, None)]


@case
def sales_by_city_month():
    tables = {
        "nota_fiscal": [
            (invoice_id, None, date(2024, 3, 9), 1, None, None, 10)
            for invoice_id in (1, 2)
        ],
        "pessoa_fisica": [(1,)],
        "endereco": [(1, 1), (1, 1), (1, 2), (1, None)],
        "bairro": [(1, 1), (2, 2)],
        "cidade": [(1, "Vale", 1), (2, None, 1)],
        "estado": [(1, "AA")],
    }
    return tables, [("AA", city, MARCH, 2, 1, 20) for city in ("Vale", None)]


@case
def seller_monthly_margin():
    tables = {
        "nota_fiscal": [
            (seller_id, None, MARCH, None, seller_id) for seller_id in (1, 2, 3)
        ],
        "item_nota_fiscal": [
            (1, 1, 1, None, 10),
            (2, 1, 3, None, 20),
            (3, 1, 1, None, 0),
        ],
        "produto": [(1, None, None, 5)],
        "pessoa_fisica": [(seller_id, "Ana") for seller_id in (1, 2, 3)],
    }
    return tables, [
        (MARCH, 1, "Ana", 1, 10, 5, 0.5, 1),
        (MARCH, 2, "Ana", 1, 20, 5, 0.25, 1),
        (MARCH, 3, "Ana", 1, 0, -5, None, 3),
    ]


@case
def product_abc_classes():
    lines = [
        (1, product_id, 1, None, amount)
        for product_id, amount in [(1, 80), (2, 15), (3, 5), (4, -2), (9, 50)]
    ]
    return {
        "produto": [(product_id,) for product_id in range(1, 6)],
        "item_nota_fiscal": lines,
    }, [
        (1, 80, 1, 0.8, "A"),
        (2, 15, 2, 0.95, "B"),
        (3, 5, 3, 1.0, "C"),
        (4, -2, None, None, "sem_receita"),
        (5, 0, None, None, "sem_receita"),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool and yield their futures, keyed by job name."""

    def run_case(name, source_dir):
        source = write_source(source_dir, **CASES[name]()[0])
        return to_tuples(
            discover_batch_jobs()[name](spark, source).drop(
                *SURROGATE_KEYS, PREVIOUS_KEY_COLUMN
            )
        )

    selected_cases = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name]()[1])
