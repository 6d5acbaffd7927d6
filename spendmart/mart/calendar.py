"""The calendar dimension. It always covers whole years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    greatest,
    least,
    month,
    quarter,
    sequence,
    year,
)

from spendmart.functions import dates
from spendmart.functions.commitments import issue_date, posting_date
from spendmart.mart.tables import CALENDAR
from spendmart.operators.merge import filter_new_rows
from spendmart.sources.store import Draft


def year_span(commitments: DataFrame, with_posting_dates: bool = False) -> DataFrame:
    """Return one row with the ``first_year`` and ``last_year`` of the valid issue dates, or nulls if there are none."""
    earliest = latest = issue_date()
    if with_posting_dates:
        earliest = least(earliest, posting_date())
        latest = greatest(latest, posting_date())
    return commitments.agg(
        year(F.min(earliest)).alias("first_year"),
        year(F.max(latest)).alias("last_year"),
    )


def calendar_years(span: DataFrame) -> DataFrame:
    """Return one row per year in the span, in a single ``ano`` column."""
    return span.select(explode(sequence("first_year", "last_year")).alias("ano"))


def calendar_days(
    span: DataFrame,
    month_names: Sequence[str] = dates.MONTH_NAMES,
    weekday_names: Sequence[str] = dates.WEEKDAY_NAMES,
) -> DataFrame:
    """Build a calendar row for every day in the span."""
    day = col("data_completa")
    days = calendar_years(span).select(
        "ano", explode(dates.days_of_year("ano")).alias("data_completa")
    )
    return days.withColumns(
        {
            "sk_tempo": dates.date_key(day),
            "dia": dayofmonth(day),
            "mes_num": month(day),
            "mes_nome": dates.month_name(day, month_names),
            "trimestre": quarter(day),
            "semestre": dates.half_year(day),
            "dia_semana": dates.weekday_name(day, weekday_names),
            "flag_fds": dates.is_weekend(day).cast("int"),
        }
    )


def extend_calendar(draft: Draft, span: DataFrame) -> DataFrame:
    """Append the days in the span that are missing from the calendar table, and return the new rows."""
    return draft.append(
        CALENDAR,
        filter_new_rows(calendar_days(span), draft.read(CALENDAR), ["sk_tempo"]),
    )
