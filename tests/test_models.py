"""Tests for model accuracy on held-out data and model behaviour on hand-crafted inputs."""

import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from spendmart.models import anomalies, catalogue, predictions
from spendmart.models.recommendations import PRIOR_PURCHASES, product_recommendations
from spendmart.models.segments import CLUSTERING_FEATURES, creditor_segments
from spendmart.sources.tables import read_table
from tests.building import make_commitment, make_payment, product, tag
from tests.comparing import assert_same_rows, run_reference_query, to_tuples


def labels(source, query):
    """Return the training labels (through 2023) and the ``(id, label)`` pairs of the later holdout rows."""
    rows = run_reference_query(source, query)
    train_labels = [label for _, year, label in rows if year <= 2023]
    return train_labels, [
        (row_id, label) for row_id, year, label in rows if year > 2023
    ]


def test_expense_element_prediction_beats_majority_class_baseline(spark, large_sample):
    train_labels, holdout = labels(
        large_sample,
        """SELECT id, ano, string_split(nature, '.')[4] AS label FROM coded_commitments
           WHERE ano IS NOT NULL AND label IS NOT NULL
             AND id IN (SELECT id FROM purchases WHERE product_name IS NOT NULL)""",
    )
    predicted = to_tuples(predictions.nature_prediction(spark, large_sample))
    assert_same_rows([row[:2] for row in predicted], holdout)
    majority_class = statistics.mode(train_labels)
    baseline_accuracy = statistics.mean(label == majority_class for _, label in holdout)
    assert (
        statistics.mean(label == prediction for _, label, prediction in predicted)
        > baseline_accuracy + 0.25
    )


def test_cancelled_commitments_get_higher_risk_scores(spark, large_sample):
    scored = predictions.cancellation_risk(spark, large_sample).toPandas()
    positive_scores, negative_scores = (
        scored.risco[scored.cancelado == label].to_numpy() for label in (True, False)
    )
    assert scored.risco.between(0, 1).all() and scored.id.is_unique
    assert (positive_scores[:, None] > negative_scores).mean() > 0.72


def test_holdout_labels_do_not_leak_into_risk_scores(spark, sample):
    commitments = read_table(spark, sample, "empenhos")
    status = col("statusdocumento")
    masked = commitments.withColumn(
        "statusdocumento", when(col("ano") > 2023, "CANCELADO").otherwise(status)
    )
    risks, masked_risks = (
        dict(
            to_tuples(
                predictions.cancellation_risk(spark, {"empenhos": df}).drop("cancelado")
            )
        )
        for df in (commitments, masked)
    )
    assert {row_id: masked_risks[row_id] for row_id in risks} == pytest.approx(risks)


def test_payment_delay_model_beats_median_baseline(spark, large_sample):
    train_labels, holdout = labels(
        large_sample,
        """SELECT c.id, c.ano, min(p.issued - c.issued) AS days
           FROM commitments c JOIN payments p ON p.codigoug = c.codigoug AND p.codigone = c.codigo
           WHERE c.is_posted AND p.is_posted AND c.ano IS NOT NULL GROUP BY ALL HAVING days >= 0""",
    )
    predicted = to_tuples(predictions.payment_delay_model(spark, large_sample))
    assert_same_rows([row[:2] for row in predicted], holdout)
    median = statistics.median(train_labels)
    assert sum(abs(days - prediction) for _, days, prediction in predicted) < 0.8 * sum(
        abs(days - median) for _, days in holdout
    )


def test_predictions_without_training_rows(spark, source_of):
    source = source_of(
        empenhos=[make_commitment(1, produto=[product(1)])],
        ordem_bancaria_orcamentaria=[make_payment(1, "NE1", "2024-03-10")],
    )
    assert to_tuples(predictions.nature_prediction(spark, source)) == [(1, "30", None)]
    assert to_tuples(predictions.cancellation_risk(spark, source)) == [(1, False, 0.0)]
    assert to_tuples(predictions.payment_delay_model(spark, source)) == [(1, 7, 0.0)]


def test_predictions_with_single_training_row(spark, source_of):
    rows = [
        make_commitment(1, ano=2020, produto=[product(1)]),
        make_commitment(
            2, classificadores=[tag(33, "4.4.90.")], produto=[product(2, "")]
        ),
    ]
    payments = [
        make_payment(1, "NE1", "2024-03-10"),
        make_payment(2, "NE2", "2024-03-03"),
    ]
    source = source_of(empenhos=rows, ordem_bancaria_orcamentaria=payments)
    assert to_tuples(predictions.nature_prediction(spark, source)) == [(2, "", "30")]
    assert_same_rows(
        to_tuples(predictions.payment_delay_model(spark, source)), [(2, 0, 7.0)]
    )


@pytest.mark.parametrize(
    "job",
    [
        predictions.nature_prediction,
        predictions.cancellation_risk,
        predictions.payment_delay_model,
    ],
)
def test_edge_case_rows_get_valid_predictions(spark, awkward, job):
    predicted = [row[2] for row in job(spark, awkward).collect()]
    assert predicted and all(
        isinstance(value, str) or 0 <= value < float("inf") for value in predicted
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    creditors = creditor_segments(spark, sample)
    features_sql = """SELECT creditor, count(*), sum(valor), count(DISTINCT codigoug) FROM commitments
                  WHERE is_posted AND valor > 0 AND creditor IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        to_tuples(creditors.drop("segmento")), run_reference_query(sample, features_sql)
    )
    creditors = creditors.toPandas()
    points = np.log1p(creditors[list(CLUSTERING_FEATURES)].to_numpy(float))
    points = (points - points.mean(0)) / points.std(0)
    assignments = creditors.segmento.to_numpy()
    assert set(assignments) == set(range(5))
    squared_distances = (
        (
            points[:, None]
            - [points[assignments == segment_id].mean(0) for segment_id in range(5)]
        )
        ** 2
    ).sum(2)
    assert (
        squared_distances[np.arange(len(points)), assignments].sum()
        < 0.35 * (points**2).sum()
    )
    assert (squared_distances.argmin(1) == assignments).mean() > 0.9


def test_fewer_creditors_than_segments(spark, source_of):
    rows = [
        make_commitment(n, codigocredor=str(n), valor=amount)
        for n, amount in enumerate([5, 5, 900])
    ]
    first, second, third = [
        row.segmento
        for row in sorted(creditor_segments(spark, source_of(empenhos=rows)).collect())
    ]
    assert first == second != third


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    sales_sql = """SELECT id_cliente, id_produto, year(data_venda) < 2025
               FROM item_nota_fiscal JOIN nota_fiscal ON id = id_nota_fiscal
               WHERE quantidade > 0 AND id_produto IS NOT NULL AND id_cliente IS NOT NULL AND data_venda IS NOT NULL"""
    for customer, item, is_train in run_reference_query(sample, sales_sql):
        (train_items if is_train else holdout_items)[customer].add(item)
    recommended = defaultdict(list)
    for customer, _, item, score in sorted(
        to_tuples(product_recommendations(spark, sample))
    ):
        recommended[customer].append((score, item))
    assert recommended.keys() == train_items.keys()

    buyer_counts = Counter(item for items in train_items.values() for item in items)
    bestsellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    hits = baseline_hits = 0
    for customer, ranked in recommended.items():
        scores, items = zip(*ranked)
        assert len(set(items) - train_items[customer]) == 5 and list(scores) == sorted(
            scores, reverse=True
        )
        hits += bool(holdout_items[customer].intersection(items))
        unseen_items = [
            item for item in bestsellers if item not in train_items[customer]
        ]
        baseline_hits += bool(holdout_items[customer].intersection(unseen_items[:5]))
    assert hits > 1.2 * baseline_hits


def test_recommends_remaining_products_when_customer_bought_nearly_all(
    spark, source_of, as_if_large
):
    invoices = [
        (1, None, date(2024, 1, 1), 1),
        (2, None, date(2024, 1, 1), 2),
        (3, None, date(2025, 1, 1), 3),
    ]
    lines = (
        [(1, item, 1) for item in range(3_000)]
        + [(2, item, 1) for item in range(2, 3_000)]
        + [(3, 9_999, 1)]
    )
    result_df = product_recommendations(
        spark, source_of(nota_fiscal=invoices, item_nota_fiscal=lines)
    )
    assert sorted(to_tuples(result_df.select("id_cliente", "id_produto"))) == [
        (2, 0),
        (2, 1),
    ]


def test_candidate_count_is_bounded_for_fragmented_purchase_history(
    spark, source_of, intermediates
):
    # One cluster of 200 equally popular products, in which each customer has bought all but every third product.
    lines = [
        (customer, item, 1)
        for customer in range(3)
        for item in range(200)
        if item % 3 != customer
    ]
    lines += [(10 + item % 50, 1_000 + item, 1) for item in range(5_000)]
    invoices = [
        (customer, None, date(2024, 1, 1), customer)
        for customer in {line[0] for line in lines}
    ]
    result_df = product_recommendations(
        spark, source_of(nota_fiscal=invoices, item_nota_fiscal=lines)
    )
    recommended = sorted(
        to_tuples(result_df.where("id_cliente = 0").select("posicao", "id_produto"))
    )
    assert recommended == [(1, 0), (2, 3), (3, 6), (4, 9), (5, 12)]
    assert (
        5
        <= sum(df.where("id_cliente = 0").count() for df in intermediates("candidates"))
        <= 15
    )


def test_long_and_short_purchase_histories_use_same_score_formula(spark, source_of):
    # Two clusters, of 30 and 3,000 products. In each, four customers bought every product and a fifth bought all but one.
    clusters = {0: range(30), 10: range(100, 3_100)}
    lines = [
        (first_customer + n, item, 1)
        for first_customer, items in clusters.items()
        for n in range(5)
        for item in items[n // 4 :]
    ]
    lines += [(100 + item % 5_000, 10_000 + item, 1) for item in range(100_000)]
    invoices = [
        (customer, None, date(2024, 1, 1), customer)
        for customer in {line[0] for line in lines}
    ]
    result_df = product_recommendations(
        spark, source_of(nota_fiscal=invoices, item_nota_fiscal=lines)
    )
    top_ranked_df = result_df.where("posicao = 1 AND id_cliente IN (4, 14)").select(
        "id_produto", "pontuacao"
    )

    def expected_score(size):
        return ((size - 1) * 4 / (5 * size - 1) + PRIOR_PURCHASES * 4 / len(lines)) / (
            size - 1 + PRIOR_PURCHASES
        )

    assert dict(to_tuples(top_ranked_df)) == pytest.approx(
        {0: expected_score(30), 100: expected_score(3_000)}
    )


def test_anomalies_rank_by_severity_even_without_peer_group(spark, source_of):
    unseen_categories = {
        "codigoug": "new",
        "codigocredor": "new",
        "classificadores": [tag(33, "new")],
    }
    outliers = [
        make_commitment(100, valor=400),
        make_commitment(101, valor=90_000),
        make_commitment(102, valor=9_000_000_000),
    ]
    outliers.append(
        make_commitment(
            103,
            valor=9_000_000_000,
            datacontabilizacao="2021-03-03",
            **unseen_categories,
        )
    )
    rows = [make_commitment(i, valor=110 + i) for i in range(60)] + outliers
    scored = anomalies.commitment_anomaly_scores(spark, source_of(empenhos=rows))
    scores = dict(to_tuples(scored.select("id", "pontuacao")))
    assert (
        max(scores[i] for i in range(60))
        < scores[100]
        < scores[101]
        < scores[102]
        < scores[103]
    )


def test_injected_anomalies_score_highest_with_expected_reason(
    spark, source_of, as_if_large
):
    outliers = [
        make_commitment(100, valor=9_000_000),
        make_commitment(101, modalidade=None),
        make_commitment(102, codigocredor="7"),
    ]
    rows = [make_commitment(i, valor=110 + i) for i in range(60)] + outliers + outliers
    scored = sorted(
        anomalies.commitment_anomaly_scores(spark, source_of(empenhos=rows)).collect()
    )
    assert {(row.pontuacao, row.motivo) for row in scored[:60]} == {(0.0, None)}
    assert [row.motivo for row in scored[60:]] == [
        "valor_na_natureza",
        "modalidade_na_natureza",
        "credor_na_unidade",
    ]
    assert all(row.pontuacao > 5 for row in scored[60:])


@pytest.fixture
def purchases(source_of):
    purchased_items = [
        ("010", product(1, "FEIJÃO PRETO 1KG", precoUnitario=8)),
        ("010", product(1, "FEIJÃO PRETO 1KG", precoUnitario=10)),
        ("020", product(2, "feijao, 1kg preto II", " un", precoUnitario=20)),
        (None, product(3, "FEIJÃO PRETU 1KG")),
        (None, product(4, None, descricaoProdutoGenerico="Feijão preto 1kg, tipo 1")),
        (None, product(5, "FEIJÃO PRETO 5KG")),
        (None, product(6, "SAL")),
        (None, product(7, "CAL")),
        (None, product(8, None)),
        (None, product(9, "")),
    ]
    return source_of(
        empenhos=[
            make_commitment(n, codigoug=unit, produto=[item])
            for n, (unit, item) in enumerate(purchased_items)
        ]
    )


def test_groups_spelling_variants_but_not_different_sizes_or_short_names(
    spark, purchases
):
    groups_df = catalogue.product_catalog_consolidation(spark, purchases)
    assert dict(to_tuples(groups_df.select("id_produto", "grupo"))) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 5,
        6: 6,
        7: 7,
        8: 8,
        9: 9,
    }


def test_prices_are_compared_across_matched_product_ids(spark, purchases):
    assert sorted(to_tuples(catalogue.unit_price_comparison(spark, purchases))) == [
        (1, "FEIJÃO PRETO 1KG", "UN", "010", 2, 8, 3, 10, 0.8),
        (1, "FEIJÃO PRETO 1KG", "UN", "020", 1, 20, 3, 10, 2.0),
    ]


def test_sample_commitments_have_no_duplicate_products(spark, large_sample):
    groups_df = catalogue.product_catalog_consolidation(spark, large_sample)
    assert to_tuples(groups_df.select("produtos_no_grupo").distinct()) == [(1,)]


def test_direct_purchases_are_matched_to_commitment_products(spark, sample):
    group_by_product = dict(
        to_tuples(
            catalogue.direct_purchase_catalog(spark, sample).select(
                "id_produto", "grupo"
            )
        )
    )
    same_description_sql = """
        SELECT list(DISTINCT id_produto) FROM (
            SELECT id_produto, descricao FROM compra_direta
            UNION SELECT product_id, element ->> 'descricaoProdutoGenerico' FROM purchases)
        WHERE id_produto IS NOT NULL AND length(descricao) > 10 GROUP BY strip_accents(lower(descricao))"""
    expected_groups = [
        ids for (ids,) in run_reference_query(sample, same_description_sql)
    ]
    assert sum(
        len({group_by_product[product_id] for product_id in ids}) - 1
        for ids in expected_groups
    ) <= 0.01 * sum(len(ids) - 1 for ids in expected_groups)
    assert (
        max(
            Counter(
                group_id
                for product_id, group_id in group_by_product.items()
                if product_id < 2**31
            ).values()
        )
        == 1
    )
