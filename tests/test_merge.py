"""Tests for row updates, per-key row selection and surrogate key generation."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from spendmart.operators.merge import apply_updates, with_surrogate_keys
from spendmart.operators.rows import max_row_per_key
from tests.building import make_df
from tests.comparing import assert_same_rows, to_tuples


def test_null_update_replaces_overwrite_column_but_not_coalesce_column(spark):
    schema = "key int, name string, city string, other string"
    existing_df = make_df(
        spark,
        [(1, "old", "old", "old"), (2, "old", "old", "old"), (3, "old", "old", "old")],
        schema,
    )
    updates_df = make_df(
        spark,
        [(1, None, None, "new"), (2, "new", "", "new"), (4, "new", "new", "new")],
        schema,
    )
    expected = [
        (1, None, "old", "old"),
        (2, "new", "", "old"),
        (3, "old", "old", "old"),
    ]
    assert_same_rows(
        to_tuples(apply_updates(existing_df, updates_df, "key", ["name"], ["city"])),
        expected,
    )


def test_surrogate_keys_are_unique_compact_and_independent_of_partitioning(spark):
    new_df = spark.range(20_000)
    existing_df = make_df(spark, [(500,)], "sk int")
    keys, repartitioned_keys = (
        dict(
            to_tuples(
                with_surrogate_keys(new_df.repartition(n), "sk", "id", existing_df)
            )
        )
        for n in (3, 7)
    )
    assert keys == repartitioned_keys
    assert len(set(keys.values())) == 20_000
    assert 500 < min(keys.values()) and max(keys.values()) < 30_000


def test_surrogate_key_int32_overflow_raises(spark):
    existing_df = make_df(spark, [(2**31 - 1,)], "sk int")
    with pytest.raises(PySparkException, match="run out"):
        with_surrogate_keys(spark.range(1), "sk", "id", existing_df).collect()


OPTIONAL_STRINGS = st.none() | st.sampled_from(["", "a", "B", "é", "😀", "\uffff"])


@given(
    st.lists(
        st.tuples(st.integers(0, 5), OPTIONAL_STRINGS, OPTIONAL_STRINGS),
        min_size=10,
        max_size=40,
    )
)
def test_max_row_per_key_orders_by_code_point_with_nulls_lowest(spark, rows):
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    result_df = max_row_per_key(
        make_df(spark, rows, "key int, a string, b string"), "key", ["a", "b"]
    )
    assert_same_rows(
        to_tuples(result_df), list({row[0]: row for row in sorted_rows}.values())
    )
