"""The payment fact table. Each payment order is matched to one commitment, so paid amounts sum without fan-out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    last,
    lit,
    struct,
    when,
    year,
)

from spendmart.functions.commitments import issue_date
from spendmart.functions.dates import date_key
from spendmart.mart.calendar import extend_calendar
from spendmart.mart.fact import SOURCE_ID, join_dimension_attributes
from spendmart.mart.tables import CALENDAR, FACT, PAYMENT_FACT
from spendmart.mart.validation import build_constraint_report, raise_on_violations
from spendmart.operators.joins import lookup_join
from spendmart.operators.merge import filter_new_rows, filter_to_id_range
from spendmart.operators.rows import union_all
from spendmart.sources.store import Draft

_COMMITMENT_JOIN_KEYS = ["codigo_ug", "codigo_empenho"]
_SHARED_KEYS = [
    name
    for name in PAYMENT_FACT.columns
    if name.startswith("sk_") and name in FACT.columns
]
# Sentinel for a missing date; sorts before every date key.
_UNDATED_KEY = 0


def append_payments(draft: Draft, payments: DataFrame) -> None:
    """Append and validate a fact for each payment that isn't stored yet, and add its year to the calendar.

    A payment matches the latest commitment with the same unit and code issued on or before the payment date,
    falling back to the one with the smallest id. Load the commitments first: stored payments are not rematched.
    """
    incoming = payments.select(
        col("id").alias("id_pagamento"),
        col("codigoug").alias("codigo_ug"),
        col("codigone").alias("codigo_empenho"),
        date_key(issue_date()).alias("sk_tempo_pagamento"),
        col("statusdocumento").alias("status_documento"),
        col("valor").alias("valor_pago"),
        year(issue_date()).alias("ano_pagamento"),
    )
    existing = filter_to_id_range(
        draft.read(PAYMENT_FACT), "id_pagamento", payments.select("id")
    )
    new_rows = filter_new_rows(incoming.distinct(), existing, ["id_pagamento"])
    new_rows = draft.stage(
        PAYMENT_FACT.name,
        new_rows.withColumn("day", coalesce("sk_tempo_pagamento", lit(_UNDATED_KEY))),
    )

    years = (
        new_rows.select("ano_pagamento", "ano_pagamento")
        .toDF("first_year", "last_year")
        .distinct()
    )
    calendar_rows = extend_calendar(draft, years)
    payment_facts = lookup_join(
        new_rows,
        _match_paid_commitments(draft, new_rows),
        [*_COMMITMENT_JOIN_KEYS, "day"],
        "left",
    )
    written = draft.append(
        PAYMENT_FACT, payment_facts.hint("rebalance", "ano_pagamento")
    )
    raise_on_violations(
        build_constraint_report(draft, {CALENDAR: calendar_rows, PAYMENT_FACT: written})
    )


def _match_paid_commitments(draft: Draft, payments: DataFrame) -> DataFrame:
    """Return the keys of the matching commitment for each unit, code and day with a payment, using an as-of join.

    Both sides are first aggregated to one row per join key and day, so window partitions stay small for skewed keys.
    """
    day = coalesce("sk_tempo_emissao", lit(_UNDATED_KEY)).alias("day")
    fact_keys = struct(SOURCE_ID, *_SHARED_KEYS).alias("fact")
    commitments = join_dimension_attributes(draft, {"sk_ug": ["codigo_ug"]}).select(
        *_COMMITMENT_JOIN_KEYS, day, fact_keys
    )
    window = Window.partitionBy(_COMMITMENT_JOIN_KEYS).orderBy("day")
    as_of_match = last(
        when(col("day") != _UNDATED_KEY, col("fact")), ignorenulls=True
    ).over(window)
    fallback_match = F.min("fact").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        union_all([commitments, payments.select(*_COMMITMENT_JOIN_KEYS, "day")])
        .dropna(subset=_COMMITMENT_JOIN_KEYS)
        .groupBy(*_COMMITMENT_JOIN_KEYS, "day")
        .agg(F.min("fact").alias("fact"), bool_or(isnull("fact")).alias("has_payment"))
        .withColumn("paid", coalesce(as_of_match, fallback_match))
        .where("has_payment")
        .select(*_COMMITMENT_JOIN_KEYS, "day", "paid.*")
    )
