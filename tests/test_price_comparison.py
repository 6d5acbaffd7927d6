"""Tests for comparing the prices that spending units pay for the same product. All purchases are synthetic."""

from spendmart.models.catalogue import unit_price_comparison
from tests.comparing import assert_same_rows, to_tuples


def test_price_ranking_intermediates_exclude_product_names(
    spark, source_of, intermediates
):
    purchases = [
        ("A", 1, "CANETA AZUL", "UN", 2),
        ("B", 2, "caneta, azul", "UN", 4),
        ("A", 3, None, None, 5),
    ]
    rows = [
        (
            purchase_id,
            unit,
            None,
            "CONTABILIZADO",
            item,
            name,
            None,
            supply_unit,
            1,
            price,
        )
        for purchase_id, (unit, item, name, supply_unit, price) in enumerate(purchases)
    ]
    assert_same_rows(
        to_tuples(unit_price_comparison(spark, source_of(compra_direta=rows))),
        [
            (1, "CANETA AZUL", "UN", "A", 1, 2, 2, 2, 1.0),
            (1, "CANETA AZUL", "UN", "B", 1, 4, 2, 2, 2.0),
            (3, None, None, "A", 1, 5, 1, 5, 1.0),
        ],
    )
    assert [
        "CANETA" in repr(ranked_df.collect()) for ranked_df in intermediates("ranges")
    ] == [False, False]
