"""Reconcile commitments with their payment orders.

A payment references its commitment by unit and code, not by id. Instalments share a code, so a row-level
join fans out; the amount reports therefore aggregate each side per code before joining.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from spendmart.functions.commitments import (
    has_unit,
    is_annulment,
    is_posted,
    issue_date,
)
from spendmart.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero
from spendmart.operators.joins import (
    join_many_to_many,
    join_profile,
    lookup_join,
    join_profile_from_counts,
)
from spendmart.operators.rows import (
    deduplicate_by_id,
    prefix_columns,
    row_salt,
    union_all,
)
from spendmart.sources.scratch import materialize
from spendmart.sources.tables import Source, read_table
from spendmart.sources.views import DOCUMENT_KEY, PAYMENTS, read_payments


def commitment_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Join each commitment to its payment orders and to its unit's registry entry for the same year.

    Every source column is passed through with the prefix ``e_``, ``obo_`` or ``ug_``.
    """
    commitments = prefix_columns(
        read_table(spark, source, "empenhos", extra_columns=True), "e_"
    )
    payments = prefix_columns(
        read_table(spark, source, PAYMENTS, extra_columns=True), "obo_"
    )
    registry = prefix_columns(
        read_table(spark, source, "unidade_gestora", extra_columns=True), "ug_"
    )

    # Join the registry first: it only filters the wide commitment rows or causes minimal fan-out.
    unit_key = {"e_codigoug": col("ug_codigo"), "e_ano": col("ug_ano")}
    salted = commitments.withColumn("salt", row_salt(commitments, "e_id"))
    with_units = lookup_join(salted, registry.withColumns(unit_key), list(unit_key))
    document_key = {"e_codigoug": col("obo_codigoug"), "e_codigo": col("obo_codigone")}
    joined = join_many_to_many(
        with_units,
        payments.withColumns(document_key),
        list(document_key),
        left_salt=col("salt"),
    )
    return joined.select(*commitments.columns, *payments.columns, *registry.columns)


def payment_join_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile both joins of ``commitment_payments``: input, output and unmatched rows, and the most skewed key."""
    commitments = read_table(spark, source, "empenhos")
    payments = read_payments(spark, source)
    registry = read_table(spark, source, "unidade_gestora").select(
        col("codigo").alias("codigoug"), "ano"
    )
    # Scan each large table once and reuse the per-code counts for both join profiles.
    yearly_counts = commitments.groupBy(*DOCUMENT_KEY, "ano").agg(
        count("*").alias("left")
    )
    grouped = union_all(
        [yearly_counts, payments.select(*DOCUMENT_KEY, lit(1).alias("right"))]
    ).groupBy(DOCUMENT_KEY)
    years = collect_list(
        when(isnotnull("left"), struct("ano", col("left").alias("commitments")))
    )
    totals = [zeroifnull(F.sum(side)).alias(side) for side in ("left", "right")]
    key_counts = materialize(
        grouped.agg(*totals, years.alias("years")), "document-counts"
    )
    matched = (
        key_counts.dropna()
        .where(col("right") > 0)
        .select("codigoug", "right", inline("years"))
    )
    matched = matched.withColumn("pairs", col("commitments") * col("right"))
    profiles = {
        "pagamentos": join_profile_from_counts(key_counts, DOCUMENT_KEY),
        "unidades": join_profile(
            matched, registry, ["codigoug", "ano"], left_weight="pairs"
        ),
    }
    return union_all(
        profile.select(lit(stage).alias("etapa"), "*")
        for stage, profile in profiles.items()
    )


def commitment_payment_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the committed amount, paid amount, balance and payment status per unit and commitment code."""
    commitment_totals = (
        deduplicate_by_id(
            _read_payable_commitments(spark, source), *DOCUMENT_KEY, "valor"
        )
        .groupBy(DOCUMENT_KEY)
        .agg(count("*").alias("commitments"), F.sum("valor").alias("committed"))
    )
    payment_totals = (
        deduplicate_by_id(_read_posted_payments(spark, source), *DOCUMENT_KEY, "valor")
        .groupBy(DOCUMENT_KEY)
        .agg(count("*").alias("payments"), F.sum("valor").alias("paid"))
    )
    balance = (money_or_zero("committed") - money_or_zero("paid")).cast(
        MONEY_TOTAL_TYPE
    )
    return commitment_totals.join(payment_totals, DOCUMENT_KEY, "full").select(
        *DOCUMENT_KEY,
        zeroifnull("commitments").alias("qtd_empenhos"),
        money_or_zero("committed").alias("valor_empenhado"),
        zeroifnull("payments").alias("qtd_pagamentos"),
        money_or_zero("paid").alias("valor_pago"),
        balance.alias("saldo"),
        when(isnull("commitments"), "sem_empenho")
        .when(isnull("payments"), "sem_pagamento")
        .when(balance < 0, "pago_a_maior")
        .when(balance == 0, "quitado")
        .otherwise("parcial")
        .alias("situacao"),
    )


def unpaid_carryover(spark: SparkSession, source: Source) -> DataFrame:
    """Break down committed amounts per unit and fiscal year into paid by year end, paid later and outstanding.

    Instalments are grouped into one document, which is assigned to their earliest fiscal year.
    """
    documents = (
        deduplicate_by_id(
            _read_payable_commitments(spark, source).where(col("ano").isNotNull()),
            *DOCUMENT_KEY,
            "ano",
            "valor",
        )
        .groupBy(DOCUMENT_KEY)
        .agg(F.min("ano").alias("ano"), F.sum("valor").alias("committed"))
    )
    yearly_payments = (
        deduplicate_by_id(
            _read_posted_payments(spark, source),
            *DOCUMENT_KEY,
            "valor",
            paid_in=year(issue_date()),
        )
        .where(col("paid_in").isNotNull())
        .groupBy(*DOCUMENT_KEY, "paid_in")
        .agg(F.sum("valor").alias("paid"))
    )
    is_paid_by_year_end = col("paid_in") <= col("ano")
    outstanding = (
        zeroifnull("committed") - zeroifnull("paid_in_time") - zeroifnull("paid_later")
    )
    return (
        documents.join(yearly_payments, DOCUMENT_KEY, "left")
        .groupBy(*DOCUMENT_KEY, "ano", "committed")
        .agg(
            F.sum(when(is_paid_by_year_end, col("paid"))).alias("paid_in_time"),
            F.sum(when(~is_paid_by_year_end, col("paid"))).alias("paid_later"),
        )
        .groupBy(col("codigoug").alias("codigo_ug"), "ano")
        .agg(
            count("*").alias("documentos"),
            money_or_zero(F.sum("committed")).alias("valor_empenhado"),
            money_or_zero(F.sum("paid_in_time")).alias("pago_no_ano"),
            money_or_zero(F.sum("paid_later")).alias("pago_depois"),
            money_or_zero(F.sum(when(outstanding > 0, outstanding))).alias("a_pagar"),
        )
    )


def _read_payable_commitments(spark: SparkSession, source: Source) -> DataFrame:
    commitments = read_table(spark, source, "empenhos")
    return commitments.where(
        is_posted() & ~is_annulment() & has_unit() & col("codigo").isNotNull()
    )


def _read_posted_payments(spark: SparkSession, source: Source) -> DataFrame:
    return read_payments(spark, source).where(
        is_posted() & has_unit() & col("codigo").isNotNull()
    )
