"""Test frequent itemset mining against a brute-force count of each basket's subsets."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from spendmart.operators.itemsets import frequent_sets
from tests.building import make_df
from tests.comparing import assert_same_rows, to_tuples


def entries(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, rows, "basket bigint, item bigint")


@pytest.mark.parametrize("min_baskets", [1, 4])
def test_support_counts_match_brute_force(spark, as_if_large, min_baskets):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(18), rng.choice([1, 2, 3, 5, 12]))) for _ in range(60)
    ]
    counts = Counter(
        subset
        for items in baskets
        for size in (1, 2, 3, 4)
        for subset in combinations(items, size)
    )
    expected = [
        (list(subset), count, float(math.prod(counts[item,] for item in subset)))
        for subset, count in counts.items()
        if len(subset) > 1 and count >= min_baskets
    ]
    assert_same_rows(
        to_tuples(frequent_sets(entries(spark, baskets), min_baskets, max_size=4)),
        expected,
    )


def test_large_baskets_count_toward_support_without_pair_explosion(spark):
    baskets = [range(30_000)] * 4 + [[item] for item in range(30_000)] + [[1, 2, 3]]
    itemsets_df = frequent_sets(
        entries(spark, baskets), min_baskets=5, max_size=4
    ).select("items", "baskets")
    assert_same_rows(
        to_tuples(itemsets_df), [([1, 2], 5), ([1, 3], 5), ([2, 3], 5), ([1, 2, 3], 5)]
    )
