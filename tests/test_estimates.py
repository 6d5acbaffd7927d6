"""Test sketch-based approximate aggregations against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, format_string, when

from spendmart.plans import estimates
from tests.comparing import run_reference_query, to_tuples


@pytest.fixture(params=["large_sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact, keys):
    estimated, exact = (
        {row[:keys]: row[keys:] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05), key


def test_classifier_usage(spark, source):
    exact_sql = """
        SELECT type_name, tag_name, count(DISTINCT id), count(DISTINCT creditor)
        FROM tags JOIN commitments USING (id) WHERE tag_type IN (28, 33) GROUP BY ALL
    """
    assert_close(
        to_tuples(estimates.approx_classifier_usage(spark, source)),
        run_reference_query(source, exact_sql),
        keys=2,
    )


def test_creditor_rollup(spark, source):
    exact_sql = """
        SELECT ['unidade_ano', 'unidade', 'ano', 'total'][1 + grouping(codigoug, year)], codigoug, year,
               count(DISTINCT creditor)
        FROM (SELECT *, year(issued) AS year FROM posted_commitments WHERE creditor IS NOT NULL)
        GROUP BY CUBE (codigoug, year)
    """
    assert_close(
        to_tuples(estimates.approx_creditor_rollup(spark, source)),
        run_reference_query(source, exact_sql),
        keys=3,
    )


def test_quantiles_are_observed_amounts_within_rank_error(spark, source):
    amounts_by_nature = defaultdict(list)
    posted_sql = "SELECT nature, valor FROM coded_commitments WHERE is_posted AND valor IS NOT NULL"
    for nature, amount in run_reference_query(source, posted_sql):
        amounts_by_nature[nature].append(amount)
    for nature, count, min_amount, max_amount, *quantiles in to_tuples(
        estimates.approx_amount_quantiles(spark, source)
    ):
        amounts = amounts_by_nature.pop(nature)
        assert (count, min_amount, max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(amounts)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(amount < quantile for amount in amounts)
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(amount <= quantile for amount in amounts)
                >= (probability - 0.01) * count - 1
            )
    assert not amounts_by_nature


def test_heavy_hitter_products(spark, source):
    with_duplicates_sql = "SELECT product_id FROM empenhos JOIN purchases USING (id) WHERE product_id IS NOT NULL"
    purchase_counts = Counter(
        product for (product,) in run_reference_query(source, with_duplicates_sql)
    )
    total = purchase_counts.total()
    heavy_hitters = to_tuples(estimates.approx_heavy_products(spark, source))
    assert {
        product for product, count in purchase_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in heavy_hitters}
    for product, estimate, reported_total in heavy_hitters:
        assert reported_total == total and purchase_counts[product] >= 0.003 * total
        assert abs(estimate - purchase_counts[product]) <= 0.001 * total


def test_heavy_hitter_products_when_cardinality_far_exceeds_sketch_size(spark):
    num_rows, bucket = 400_000, col("id") % 1_000
    product_id = (
        when(bucket < 300, 1)
        .when(bucket < 305, 2)
        .when(bucket < 307, 3)
        .otherwise(col("id"))
    )
    commitments_df = spark.range(num_rows).withColumn(
        "produto", format_string('[{"id": %d}]', product_id)
    )
    heavy_hitters = dict(
        row[:2]
        for row in to_tuples(
            estimates.approx_heavy_products(spark, {"empenhos": commitments_df})
        )
    )
    assert heavy_hitters == pytest.approx(
        {1: 0.3 * num_rows, 2: 0.005 * num_rows}, abs=0.0004 * num_rows
    )
