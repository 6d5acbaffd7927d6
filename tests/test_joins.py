"""Skew-aware joins return the same rows as plain joins and spread hot keys across tasks."""

import random
from datetime import date, timedelta

import pytest

from spendmart.operators.joins import (
    join_many_to_many,
    join_profile,
    join_within_days,
    lookup_join,
)
from spendmart.operators.rows import row_salt
from spendmart.plans.audit import duplicate_commitments
from spendmart.plans.payments import commitment_payments
from spendmart.sources.tables import read_table
from tests.building import make_commitment, make_df, make_payment
from tests.comparing import assert_same_rows, largest_task_share, to_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a third have a null key."""
    return make_df(
        spark, [(i, [0, None, i][i % 3]) for i in range(3_000)], "row int, key int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = make_df(
        spark,
        [(key, -key) for key in range(0, 2_000, 2)] + [(0, 1), (None, 2)],
        "key int, value int",
    )
    assert_same_rows(
        to_tuples(lookup_join(skewed, lookup_df, "key", how)),
        to_tuples(skewed.join(lookup_df, "key", how)),
    )


def test_lookup_join_matches_int_and_bigint_keys(spark, skewed, as_if_large):
    lookup_df = make_df(spark, [(0, "zero")], "key bigint, value string")
    assert lookup_join(skewed, lookup_df, "key").count() == 1_000


def test_lookup_join_spreads_hot_and_null_keys(spark, skewed, as_if_large):
    lookup_df = make_df(spark, [(key,) for key in range(3_000)], "key int")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(skewed, lookup_df, "key", "left")) < 1 / 4


def test_join_many_to_many_tiles_high_fanout_key(spark, as_if_large):
    left = make_df(
        spark,
        [(max(i - 200, 0), i) for i in range(300)] + [(0, 0), (None, 1)],
        "key int, l int",
    )
    right = left.withColumnRenamed("l", "r")
    joined = join_many_to_many(left, right, ["key"], tile_rows=20)
    assert_same_rows(to_tuples(joined), to_tuples(left.join(right, "key")))
    assert largest_task_share(joined) < 1 / 4


def test_tiling_is_preserved_with_broadcast_and_partition_coalescing(spark):
    left = make_df(spark, [(0, i) for i in range(200)], "key int, l int").coalesce(1)
    assert (
        largest_task_share(
            join_many_to_many(
                left, left.withColumnRenamed("l", "r"), ["key"], tile_rows=20
            )
        )
        < 1 / 4
    )


def test_commitment_payments_spreads_duplicate_rows_across_tasks(spark, source_of):
    source = source_of(
        empenhos=[make_commitment(1, classificadores=[])] * 3_500,
        ordem_bancaria_orcamentaria=[make_payment(1, "NE1", None)] * 3_500,
        unidade_gestora=[("010", 2024)],
    )
    pairs = commitment_payments(spark, source)
    assert pairs.count() == 3_500**2 and largest_task_share(pairs) < 0.4


def test_duplicate_commitments_spreads_hot_key_across_tasks(spark, source_of):
    pairs = duplicate_commitments(
        spark, source_of(empenhos=[make_commitment(i) for i in range(2_500)])
    )
    assert pairs.count() == 2_500 * 2_499 // 2 and largest_task_share(pairs) < 0.5


def test_row_salt_after_join_uses_row_values_not_file_metadata(
    spark, source_of, skewed
):
    states = read_table(spark, source_of(estado=[(0, "AA")]), "estado")
    joined = states.join(skewed, states.id == skewed.key)
    assert joined.select(row_salt(joined)).distinct().count() == 1_000


@pytest.mark.parametrize("max_days", [0, 7])
def test_join_within_days_returns_exactly_the_pairs_in_range(spark, max_days):
    rng = random.Random(max_days)
    rows = [
        (rng.randrange(3), date(1969, 12, 1) + timedelta(rng.randrange(60)))
        for _ in range(90)
    ]
    left = make_df(spark, [*rows, (0, None)], "key int, a date")
    right = make_df(spark, rows, "key int, b date")
    expected = [
        (key, a, b)
        for key, a in rows
        for right_key, b in rows
        if key == right_key and 0 <= (b - a).days <= max_days
    ]
    assert_same_rows(
        to_tuples(join_within_days(left, right, ["key"], "a", "b", max_days)), expected
    )


def test_join_profile_counts_pairs_and_unmatched_rows(spark):
    left = make_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    right = make_df(spark, [(1,), (1,), (1,), (3,), (None,), (None,)], "key int")
    assert join_profile(left, right, ["key"]).first() == (4, 6, 6, 2, 3, 6)
