"""Test consolidating the commitments' products into a single catalog. All purchases are synthetic."""

from spendmart.models.catalogue import product_catalog_consolidation
from tests.building import make_commitment, product
from tests.comparing import to_tuples


def test_materializes_only_id_and_text_columns_for_grouping(
    spark, source_of, intermediates
):
    rows = [
        make_commitment(1, produto=[product(7), product(7), product(8, "caneta")])
    ] * 2
    catalog_df = product_catalog_consolidation(spark, source_of(empenhos=rows))
    assert sorted(to_tuples(catalog_df.select("id_produto", "compras", "grupo"))) == [
        (7, 2, 7),
        (8, 1, 7),
    ]
    assert [df.columns for df in intermediates("purchases")] == [
        ["id_produto", "name", "description"]
    ]
