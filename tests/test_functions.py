"""Test date, number and text column expressions. The tax IDs are synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from spendmart.functions import dates, numbers, text
from spendmart.functions.columns import decode, sql_literal
from tests.building import make_df
from tests.comparing import to_tuples


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(to_tuples(df.withColumn("result", function(col("value")))))


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            dates.parse_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2024-02-29T23:59-03:00": date(2024, 2, 29),
            },
        ),
        (
            dates.parse_date,
            dict.fromkeys(
                ["2023-02-29", "2024-2-9", " 2024-02-09", "2024", "0000-01-01"]
            ),
        ),
        (dates.parse_date, dict.fromkeys(["NULL", "", None])),
        (
            numbers.parse_integer,
            {
                "+033": 33,
                "-2147483648": -(2**31),
                "2147483648": None,
                "33\n": None,
                "3.0": None,
            },
        ),
        (
            numbers.parse_amount,
            {
                "0.000000005": Decimal("1e-8"),
                "1e3": 1000,
                "1e20": None,
                "1,5": None,
                " 1": None,
            },
        ),
        (
            numbers.parse_amount,
            dict.fromkeys(
                ["1e-400", "1e-10000", "0e10000", "-.0E" + "9" * 400, "4.9e-9"], 0
            ),
        ),
        (
            numbers.parse_amount,
            {
                "5e-9": Decimal("1e-8"),
                "1e999999999": None,
                f"0.{'0' * 10_000}25e10001": 2.5,
            },
        ),
        (
            text.person_kind,
            {
                "000.000.001-00": "FISICA",
                "00000000000100": "JURIDICA",
                "٠٠٠٠٠٠٠٠١٠٠": "JURIDICA",
            },
        ),
        (
            text.has_valid_check_digits,
            dict.fromkeys(["12345678909", "11222333000181"], True),
        ),
        (
            text.has_valid_check_digits,
            dict.fromkeys(
                ["12345678900", "11222333000171", "11111111111", "1", ""], False
            ),
        ),
        (text.null_if_marker, {"NULL": None, "null": "null", "": ""}),
        (text.null_if_empty, {"": None, " ": " "}),
        (text.fold, {"  FEIJÃO-Preto, 1kg ": "feijao preto 1kg", "Feijão": "feijao"}),
        (
            lambda code: decode(code, {"1": "um"}, "outro"),
            {"1": "um", "2": "outro", None: "outro"},
        ),
    ],
)
def test_column_function_returns_expected_values(spark, function, expected):
    assert apply_column_function(spark, function, expected) == expected


def test_calendar_attributes_for_sunday(spark):
    day = lit(date(2024, 3, 3))
    date_functions = (
        dates.date_key,
        dates.month_name,
        dates.weekday_name,
        dates.iso_weekday,
        dates.is_weekend,
        dates.half_year,
    )
    assert spark.range(1).select(*[func(day) for func in date_functions]).first() == (
        20240303,
        "Março",
        "Domingo",
        7,
        True,
        1,
    )


def test_working_days_match_brute_force_count(spark):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(25)]
    date_ranges_df = make_df(
        spark,
        [(start, end) for start in days for end in days if start <= end],
        "start date, end date",
    )
    for start, end, actual in date_ranges_df.withColumn(
        "days", dates.working_days_between("start", "end")
    ).collect():
        assert actual == sum(start < day <= end and day.weekday() < 5 for day in days)


AMOUNTS = st.decimals(-(10**19), 10**19, places=8) | st.decimals(-100, 100, places=8)


@given(
    st.lists(st.tuples(AMOUNTS, AMOUNTS, st.integers(-2, 2)), min_size=30, max_size=60)
)
def test_product_differs_is_exact_at_tolerance_boundary(spark, factors):
    def total_near_tolerance(quantity, price, offset):
        unscaled_total = (
            round(Fraction(quantity) * Fraction(price) * 10**8) + 10**6 + offset
        )
        return (
            Decimal(f"{unscaled_total}e-8")
            if abs(unscaled_total) < 10**28
            else Decimal(1)
        )

    rows = [
        (quantity, price, total_near_tolerance(quantity, price, offset))
        for quantity, price, offset in factors
    ]
    amounts_df = make_df(
        spark, rows, "q decimal(28,8), p decimal(28,8), t decimal(28,8)"
    )
    differs = numbers.product_differs(
        col("q"), col("p"), col("t"), lit(Decimal("0.01"))
    )
    for quantity, price, total, actual in to_tuples(
        amounts_df.withColumn("differs", differs)
    ):
        assert actual == (
            abs(Fraction(quantity) * Fraction(price) - Fraction(total))
            > Fraction(1, 100)
        )


def test_sql_literals_round_trip(spark):
    values = ["it's", "back\\slash\\", "${spark.master}", "{x}", 7, True, None]
    assert (
        list(spark.sql("SELECT " + ", ".join(map(sql_literal, values))).first())
        == values
    )
