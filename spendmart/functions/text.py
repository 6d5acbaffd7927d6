"""Column functions for null markers, tax ids and name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    sequence,
    substring,
    translate,
    trim,
    when,
)

NULL_MARKER = "NULL"
PERSON_ID_DIGITS = 11
COMPANY_ID_DIGITS = 14
PERSON = "FISICA"
COMPANY = "JURIDICA"

_ACCENTED_CHARS = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_UNACCENTED_CHARS = "aaaaaeeeeiiiiooooouuuucn"


def null_if_marker(text: Column | str) -> Column:
    """Replace the exact string ``NULL``, which the extract uses for some missing values, with null."""
    return nullif(text, lit(NULL_MARKER))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace is not trimmed."""
    return nullif(text, lit(""))


def digits_only(text: Column | str) -> Column:
    """Remove all characters other than the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def is_tax_id(text: Column | str) -> Column:
    """Check whether the digit count matches that of a person or company tax id."""
    return F.length(digits_only(text)).isin(PERSON_ID_DIGITS, COMPANY_ID_DIGITS)


def normalize_tax_id(text: Column | str) -> Column:
    """Strip non-digits and left-pad with zeros to the next valid length. Return null if there are no digits."""
    digits = digits_only(text)
    lengths = (PERSON_ID_DIGITS, COMPANY_ID_DIGITS)
    padded = [
        when(F.length(digits).between(1, length), lpad(digits, length, "0"))
        for length in lengths
    ]
    return coalesce(*padded, null_if_empty(digits))


def has_valid_check_digits(digits: Column) -> Column:
    """Validate the two modulo-11 check digits of a tax id. Ids made of one repeated digit are invalid."""
    length = F.length(digits)

    def is_valid_check_digit(position: Column) -> Column:
        def weighted_digit(distance: Column) -> Column:
            # Weights increase from 2, moving left from the check digit. For companies they wrap around after 9.
            weight = when(length == PERSON_ID_DIGITS, distance + 1).otherwise(
                (distance - 1) % 8 + 2
            )
            return weight * digit_at(position - distance)

        remainder = (
            aggregate(
                sequence(lit(1), position - 1),
                lit(0),
                lambda acc, x: acc + weighted_digit(x),
            )
            % 11
        )
        return digit_at(position) == when(remainder < 2, 0).otherwise(11 - remainder)

    def digit_at(position: Column) -> Column:
        return substring(digits, position, 1).cast("int")

    is_well_formed = length.isin(PERSON_ID_DIGITS, COMPANY_ID_DIGITS) & ~digits.rlike(
        r"\A(.)\1*\z"
    )
    return when(
        is_well_formed, is_valid_check_digit(length - 1) & is_valid_check_digit(length)
    ).otherwise(False)


def person_kind(tax_id: Column | str) -> Column:
    """Return ``FISICA`` for a tax id with exactly 11 digits, otherwise ``JURIDICA``."""
    return when(F.length(digits_only(tax_id)) == PERSON_ID_DIGITS, PERSON).otherwise(
        COMPANY
    )


def fold(text: Column | str) -> Column:
    """Normalize text for matching: lowercase, strip accents, and collapse punctuation and whitespace to one space."""
    unaccented = translate(
        regexp_replace(lower(text), r"\p{M}+", ""), _ACCENTED_CHARS, _UNACCENTED_CHARS
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
