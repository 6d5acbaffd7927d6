"""Date parsing, date keys and calendar arithmetic, all independent of time zone and locale."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    dayofmonth,
    element_at,
    floor,
    least,
    lit,
    make_date,
    month,
    sequence,
    substring,
    trunc,
    unix_date,
    weekday,
    when,
)

from spendmart.functions.columns import as_column

# Display names for the calendar dimension. Months start at January and weekdays at Monday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: Column | str) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date, ignoring any time after it. Return null if missing or invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def date_key(day: Column | str) -> Column:
    """Return the date as a ``YYYYMMDD`` integer key."""
    return F.year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return iso_weekday(day) >= 6


def half_year(day: Column | str) -> Column:
    """Return 1 for January to June and 2 for July to December."""
    return ceil(month(day) / 6).cast("int")


def month_name(day: Column | str, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the name of the date's month."""
    return element_at(lit(list(names)), month(day))


def weekday_name(day: Column | str, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Return the name of the day of the week."""
    return element_at(lit(list(names)), iso_weekday(day))


def year_start(day: Column | str) -> Column:
    """Return 1 January of the date's year."""
    return trunc(day, "year")


def year_end(day: Column | str) -> Column:
    """Return 31 December of the date's year."""
    return make_date(F.year(day), lit(12), lit(31))


def days_of_year(year: Column | str) -> Column:
    """Return an array of all dates in the year, in ascending order."""
    first_day = make_date(year, lit(1), lit(1))
    return sequence(first_day, year_end(first_day))


def working_days_between(start: Column | str, end: Column | str) -> Column:
    """Count Mondays to Fridays from ``start`` (exclusive) to ``end`` (inclusive). Holidays are not excluded."""

    def cumulative_working_days(day: Column | str) -> Column:
        # Day 0 of ``unix_date`` is a Thursday, so adding 3 makes weeks start on Mondays.
        full_weeks = floor((unix_date(day) + 3) / 7)
        return full_weeks * 5 + least(iso_weekday(day), lit(5))

    return cumulative_working_days(end) - cumulative_working_days(start)
