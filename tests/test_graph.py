"""Test connected components and PageRank against reference results. Names and tax IDs are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from spendmart.operators.graph import connected_components
from spendmart.plans.creditors import creditor_identity_groups, unit_creditor_rank
from tests.building import make_commitment, make_df
from tests.comparing import assert_same_rows, run_sql, to_tuples


def test_connected_components_of_long_chain_star_and_pair(spark, as_if_large):
    chain = random.Random(1).sample(range(300), 300)
    star = [(1_000, leaf) for leaf in range(1_001, 1_200)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (2_000, 2_001),
        (2_001, 2_000),
        (3_000, 3_000),
        (None, 4_000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in to_tuples(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(300)),
        set(range(1_000, 1_200)),
        {2_000, 2_001},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_identity_groups_link_by_tax_id_digits_and_name_ignoring_placeholders(
    spark, source_of
):
    creditors = [
        ("00000000100", "Ana"),
        ("000.000.001-00", "Bia"),
        ("00000000200", "Bia"),
        ("00000000000100", "NULL"),
        ("00000000300", "NULL"),
        ("123", "Ana"),
    ]
    rows = [
        make_commitment(n, codigocredor=tax_id, nomecredor=name)
        for n, (tax_id, name) in enumerate(creditors)
    ]
    groups_df = creditor_identity_groups(spark, source_of(empenhos=rows))
    groups = {
        row.documento: (row.grupo, row.tamanho_grupo) for row in groups_df.collect()
    }
    assert groups == {
        **dict.fromkeys(
            ["00000000100", "000.000.001-00", "00000000200"], ("000.000.001-00", 3)
        ),
        "00000000000100": ("00000000000100", 1),
        "00000000300": ("00000000300", 1),
    }


def reference_pagerank(source, iterations):
    edges_sql = """
        SELECT codigoug, codigocredor, sum(valor)::DOUBLE FROM (SELECT DISTINCT * FROM empenhos)
        WHERE statusdocumento = 'CONTABILIZADO' AND codigoug IS NOT NULL AND codigocredor <> 'NULL' AND valor > 0
        GROUP BY ALL
    """
    weights = defaultdict(dict)
    for unit, creditor, weight in to_tuples(run_sql(source, edges_sql)):
        weights["unidade", unit]["credor", creditor] = weights["credor", creditor][
            "unidade", unit
        ] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        contributions = Counter()
        for node, neighbors in weights.items():
            total_weight = sum(neighbors.values())
            contributions.update(
                {
                    neighbor: scores[node] * weight / total_weight
                    for neighbor, weight in neighbors.items()
                }
            )
        scores = {
            node: 0.15 / len(weights) + 0.85 * contributions[node] for node in weights
        }
    return [(*node, len(weights[node]), score) for node, score in scores.items()]


def test_pagerank_matches_reference_after_twenty_iterations(spark, sample):
    assert_same_rows(
        to_tuples(unit_creditor_rank(spark, sample)), reference_pagerank(sample, 20)
    )


@pytest.mark.parametrize("iterations", [1, 2, 3])
def test_pagerank_matches_reference_on_edge_cases_after_few_iterations(
    spark, awkward, as_if_large, iterations
):
    assert_same_rows(
        to_tuples(unit_creditor_rank(spark, awkward, iterations)),
        reference_pagerank(awkward, iterations),
    )
