"""Numeric parsing, decimal arithmetic and the decimal types used for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    count,
    floor,
    length,
    lit,
    log10,
    regexp_extract,
    signum,
    try_divide,
    try_multiply,
    when,
)
from pyspark.sql.types import DecimalType

from spendmart.functions.columns import as_column

AMOUNT = DecimalType(28, 8)
AMOUNT_TOTAL_TYPE = "decimal(38,8)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
PROFIT_TYPE = "decimal(38,4)"

# Spark's casts also accept padded strings and non-ASCII digits, so validate the format first.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_MANTISSA_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer. Return null for anything else."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_amount(text: Column, decimal: DecimalType = AMOUNT) -> Column:
    """Parse a number as ``decimal``, rounding half up. Return null on overflow or invalid input such as ``1,5``."""
    rounded = text.try_cast(decimal.simpleString())
    # A large exponent makes even ``try_cast`` hang or throw, so check for zero and overflow before casting.
    integer_digits = _count_integer_digits(text)
    is_zero = ~text.rlike(r"\A[^eE]*[1-9]") | (integer_digits < -decimal.scale)
    scientific_value = when(is_zero, lit(0).cast(decimal.simpleString())).when(
        integer_digits <= decimal.precision, rounded
    )
    return when(text.rlike(rf"{_MANTISSA_PATTERN}\z"), rounded).when(
        text.rlike(rf"{_MANTISSA_PATTERN}[eE][+-]?[0-9]+\z"), scientific_value
    )


def _count_integer_digits(scientific_text: Column) -> Column:
    """Count the integer digits of a number such as ``0.05e3``. Below 1, return minus its leading fractional zeros."""
    digits_before_point = length(
        regexp_extract(scientific_text, r"\A[+-]?0*([0-9]*)", 1)
    )
    zeros_after_point = length(regexp_extract(scientific_text, r"\A[+-]?0*\.(0*)", 1))
    return (
        digits_before_point
        - zeros_after_point
        + regexp_extract(scientific_text, "[eE](.*)", 1).try_cast("double")
    )


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_or_zero(total: Column | str) -> Column:
    """Cast a total to ``MONEY_TOTAL_TYPE``, replacing null with 0.00."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is null or zero.

    Dividing or averaging high-precision decimals directly would keep as few as six decimal places.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def money_mean(amount: Column | str) -> Column:
    """Aggregate function: return the mean of the non-null amounts, computed from their exact sum."""
    return safe_divide(F.sum(amount), count(amount))


def magnitude_bucket(value: Column | str) -> Column:
    """Return the value's signed log-scale bucket: 0 for zero, then one bucket per factor of about three."""
    return (signum(value) * ceil(2 * log10(F.abs(value) + 1))).cast("int")


def sum_amount_array(amounts: Column | str) -> Column:
    """Return the exact sum of an array of amounts, ignoring nulls, or null if it has no non-null values."""
    # Stay one digit below the maximum precision so that addition never reduces the scale.
    accumulator_type = "decimal(37,8)"
    return aggregate(
        amounts,
        lit(None).cast(accumulator_type),
        lambda acc, amount: coalesce(acc + amount, acc, amount).cast(accumulator_type),
    ).cast(AMOUNT_TOTAL_TYPE)


def product_differs(
    quantity: Column, price: Column, total: Column, tolerance: Column
) -> Column:
    """Return whether ``quantity * price`` differs from ``total`` by more than ``tolerance``, which must be below 1.

    The result is null if ``quantity``, ``price`` or ``total`` is null.

    The product of two amounts can have 56 digits, and Spark rounds it to six decimal places to fit 38.
    Multiplying the integer and fractional parts separately keeps every term exact.
    """
    quantity_int, price_int = (
        floor(value).cast("decimal(21,0)") for value in (quantity, price)
    )
    quantity_frac = (quantity - quantity_int).cast("decimal(8,8)")
    price_frac = (price - price_int).cast("decimal(8,8)")
    high_order_terms = (
        try_multiply(quantity_int, price_int).try_cast("decimal(22,0)")
        + quantity_int * price_frac
        + price_int * quantity_frac
    )
    difference = (high_order_terms - total).try_cast(
        "decimal(10,8)"
    ) + quantity_frac * price_frac
    # A term that overflows its cast becomes null, which means the difference far exceeds the tolerance.
    exceeds_tolerance = coalesce(F.abs(difference) > tolerance, lit(True))
    return when(
        quantity.isNotNull() & price.isNotNull() & total.isNotNull(), exceeds_tolerance
    )
