"""Tests for running totals, ranks and medians over groups that span multiple range partitions."""

import random
import statistics

import pytest
from pyspark.sql.functions import asc, col, lit

from spendmart.operators.running import lower_medians, with_rank, with_running_totals
from tests.building import make_df
from tests.comparing import assert_same_rows, largest_task_share, to_tuples

RNG = random.Random(5)
ROWS = [
    (
        RNG.choice(["hot", "hot", None, f"g{RNG.randrange(40)}"]),
        n,
        RNG.randrange(-5, 30),
    )
    for n in range(600)
]


@pytest.fixture
def rows(spark, as_if_large):
    return make_df(spark, ROWS, "group string, row int, value int")


def get_running_values(group, max_row=len(ROWS)):
    return [
        value for row_group, row, value in ROWS if row_group == group and row <= max_row
    ]


def test_running_totals_accumulate_across_range_partitions(rows):
    totals_df = with_running_totals(rows, ["group"], [asc("row")], value=col("value"))
    expected = [
        (
            group,
            row,
            value,
            sum(get_running_values(group, row)),
            sum(get_running_values(group)),
        )
        for group, row, value in ROWS
    ]
    assert_same_rows(to_tuples(totals_df), expected)


def test_ties_share_a_rank(rows):
    expected = [
        (
            group,
            row,
            value,
            1 + sum(other > value for other in get_running_values(group)),
        )
        for group, row, value in ROWS
    ]
    assert_same_rows(to_tuples(with_rank(rows, ["group"], "value", "rank")), expected)


def test_rank_avoids_task_skew_when_all_rows_tie(rows):
    ranked_df = with_rank(
        rows.withColumns({"group": lit("one"), "value": lit(0)}),
        ["group"],
        "value",
        "rank",
    )
    assert largest_task_share(ranked_df) < 0.5


def test_lower_medians(rows):
    values_by_group = {group: get_running_values(group) for group, _, _ in ROWS}
    expected = [
        (group, len(values), statistics.median_low(values))
        for group, values in values_by_group.items()
    ]
    assert_same_rows(to_tuples(lower_medians(rows, ["group"], "value")), expected)
