"""Routine treasury reports built from the flat columns of commitments and payments.

Duplicate commitments and payments are counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    dayofmonth,
    desc_nulls_last,
    lit,
    month,
    quarter,
    when,
)

from spendmart.functions import dates
from spendmart.functions.commitments import (
    CANCELLED,
    PROCUREMENT_LIMIT,
    creditor_id,
    has_creditor,
    has_unit,
    is_annulment,
    is_posted,
    issue_date,
    posting_date,
)
from spendmart.functions.numbers import money_or_zero, money_sum, safe_divide
from spendmart.functions.text import null_if_marker
from spendmart.mart.calendar import calendar_days
from spendmart.operators.joins import lookup_join
from spendmart.operators.rows import max_row_per_key, deduplicate_by_id, union_all
from spendmart.sources.scratch import materialize
from spendmart.sources.tables import Source, read_table
from spendmart.sources.views import DOCUMENT_KEY, read_payments


def commitment_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return each commitment's identifying columns, converting the extract's ``NULL`` strings to nulls."""
    cleaned_cols = {
        "documento": creditor_id(),
        "cod_parcela": null_if_marker("codparcela"),
        "contabilizacao": posting_date(),
    }
    return deduplicate_by_id(
        _read_commitments(spark, source), *DOCUMENT_KEY, "valor", **cleaned_cols
    )


def payment_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct payments with columns renamed to match the mart schema."""
    column_mapping = {
        "id": "id_pagamento",
        "codigoug": "codigo_ug",
        "codigo": "codigo_empenho",
        "statusdocumento": "status_documento",
        "valor": "valor_pago",
    }
    return (
        read_payments(spark, source)
        .select(*column_mapping)
        .distinct()
        .withColumnsRenamed(column_mapping)
    )


def budget_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Union posted commitments, annulments and payments into one ledger, negating annulments and payments."""
    amount = col("valor")
    commitments_df = _read_commitments(spark, source).withColumns(
        {
            "movimento": when(is_annulment(), "anulacao").otherwise("empenho"),
            "valor": when(is_annulment(), -amount).otherwise(amount),
        }
    )
    payments_df = read_payments(spark, source).withColumns(
        {"movimento": lit("pagamento"), "valor": -amount}
    )
    return union_all(
        deduplicate_by_id(
            df.where(is_posted()),
            "movimento",
            *DOCUMENT_KEY,
            "valor",
            emissao=issue_date(),
        )
        for df in (commitments_df, payments_df)
    )


def open_ended_commitments(spark: SparkSession, source: Source) -> DataFrame:
    """Return posted commitments that are estimated or paid in instalments, which need tracking until fully spent."""
    open_ended_df = _read_commitments(spark, source).where(
        is_posted() & col("modalidade").isin("ESTIMATIVO", "GLOBAL")
    )
    return deduplicate_by_id(open_ended_df, *DOCUMENT_KEY, "modalidade", "valor")


def commitment_stages(spark: SparkSession, source: Source) -> DataFrame:
    """Count and sum commitments by fiscal year and lifecycle stage."""
    stage = (
        when(col("statusdocumento") == CANCELLED, "cancelado")
        .when(is_annulment(), "anulacao")
        .when(is_posted() & posting_date().isNotNull(), "contabilizado")
        .when(is_posted(), "sem_data_contabil")
    )
    commitments_df = deduplicate_by_id(
        _read_commitments(spark, source), "ano", "valor", etapa=stage
    )
    return commitments_df.groupBy("ano", "etapa").agg(
        count("*").alias("qtd_empenhos"), money_sum("valor").alias("total")
    )


def commitments_by_posting(spark: SparkSession, source: Source) -> DataFrame:
    """Return all commitments sorted by posting date descending, nulls last."""
    commitments_df = deduplicate_by_id(
        _read_commitments(spark, source), *DOCUMENT_KEY, contabilizacao=posting_date()
    )
    return commitments_df.orderBy(desc_nulls_last("contabilizacao"), "id")


def backdated_commitments(spark: SparkSession, source: Source) -> DataFrame:
    """Return commitments whose posting date is before their issue date, ignoring the time of day."""
    backdated_df = _read_commitments(spark, source).where(posting_date() < issue_date())
    return deduplicate_by_id(
        backdated_df, *DOCUMENT_KEY, emissao=issue_date(), contabilizacao=posting_date()
    )


def commitments_near_limit(
    spark: SparkSession,
    source: Source,
    limit: int = PROCUREMENT_LIMIT,
    margin: int = 5_000,
) -> DataFrame:
    """Return posted commitments at most ``margin`` below a procurement limit, a possible sign of limit avoidance."""
    near_limit_df = _read_commitments(spark, source).where(
        is_posted() & col("valor").between(limit - margin, limit)
    )
    return deduplicate_by_id(
        near_limit_df, *DOCUMENT_KEY, "valor", documento=creditor_id()
    )


def payments_before_issue(spark: SparkSession, source: Source) -> DataFrame:
    """Return posted payments dated before the earliest commitment with the same unit and code."""
    first_issue_dates_df = (
        _read_commitments(spark, source)
        .groupBy(DOCUMENT_KEY)
        .agg(F.min(issue_date()).alias("emissao"))
    )
    payments_df = (
        read_payments(spark, source)
        .where(is_posted())
        .withColumn("pagamento", issue_date())
    )
    early_payments_df = lookup_join(
        payments_df, first_issue_dates_df, DOCUMENT_KEY
    ).where(col("pagamento") < col("emissao"))
    return deduplicate_by_id(
        early_payments_df, *DOCUMENT_KEY, "emissao", "pagamento", "valor"
    )


def weekend_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return posted payments dated on a Saturday or Sunday (ISO weekday 6 or 7), when banks are closed."""
    payments_df = read_payments(spark, source).where(
        is_posted() & dates.is_weekend(issue_date())
    )
    return deduplicate_by_id(
        payments_df,
        *DOCUMENT_KEY,
        "valor",
        pagamento=issue_date(),
        dia_iso=dates.iso_weekday(issue_date()),
    )


def payments_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Count and sum posted payments by year, quarter, month and day of the month."""
    date_part_fns = {
        "ano": F.year,
        "trimestre": quarter,
        "mes_num": month,
        "dia": dayofmonth,
    }
    grouped = _filter_posted_with_day(read_payments(spark, source)).groupBy(
        *[fn("day").alias(name) for name, fn in date_part_fns.items()]
    )
    return grouped.agg(
        count("*").alias("qtd_pagamentos"), money_sum("valor").alias("total")
    )


def unit_daily_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count and sum posted commitments by unit and issue date key, the join key of the calendar dimension."""
    grouped = _read_dated_unit_commitments(spark, source).groupBy(
        "codigoug", dates.date_key("day").alias("sk_tempo")
    )
    return grouped.agg(
        count("*").alias("qtd_empenhos"), money_sum("valor").alias("total")
    )


def commitments_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count and sum posted commitments by unit and weekday name."""
    grouped = _read_dated_unit_commitments(spark, source).groupBy(
        "codigoug", dates.weekday_name("day").alias("dia_semana")
    )
    return grouped.agg(
        count("*").alias("qtd_empenhos"), money_sum("valor").alias("total")
    )


def daily_cash_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Sum posted commitments and payments per day, zero-filled from the first to the last year with activity."""
    dfs_by_measure = {
        "empenhado": _read_commitments(spark, source),
        "pago": read_payments(spark, source),
    }
    transactions_df = union_all(
        _filter_posted_with_day(df).withColumnRenamed("valor", name)
        for name, df in dfs_by_measure.items()
    )
    daily_df = transactions_df.groupBy(col("day").alias("data_completa")).agg(
        *[F.sum(name).alias(name) for name in dfs_by_measure]
    )
    daily_df = materialize(daily_df, "daily-totals")
    year = F.year("data_completa")
    date_spine_df = calendar_days(
        daily_df.agg(F.min(year).alias("first_year"), F.max(year).alias("last_year"))
    )
    amount_cols = [money_or_zero(name).alias(name) for name in dfs_by_measure]
    return date_spine_df.join(daily_df, "data_completa", "left").select(
        "data_completa", *amount_cols
    )


def budget_opening_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the days from 1 January to the issue date of each unit's first posted commitment of the year."""
    grouped = _read_dated_unit_commitments(spark, source).groupBy(
        "codigoug", dates.year_start("day").alias("inicio_do_ano")
    )
    return grouped.agg(F.min(datediff("day", dates.year_start("day"))).alias("dias"))


def year_end_rush(
    spark: SparkSession, source: Source, last_days: int = 15
) -> DataFrame:
    """Compute the share of each unit's annual spending committed in the final ``last_days`` days of the budget year."""
    is_year_end = datediff(dates.year_end("day"), "day") < last_days
    return (
        _read_dated_unit_commitments(spark, source)
        .groupBy("codigoug", dates.year_end("day").alias("fim_do_ano"))
        .agg(
            money_sum("valor").alias("total"),
            money_or_zero(F.sum(when(is_year_end, col("valor")))).alias("total_no_fim"),
        )
        .withColumn("fatia_no_fim", safe_divide("total_no_fim", "total"))
    )


def unit_activity_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum and maximum issue date, commitment code and amount for each unit."""
    cols_by_name = {
        "emissao": issue_date(),
        "codigo": col("codigo"),
        "valor": col("valor"),
    }
    min_max_exprs = [
        agg_fn(column).alias(f"{prefix}_{name}")
        for name, column in cols_by_name.items()
        for prefix, agg_fn in (("menor", F.min), ("maior", F.max))
    ]
    return (
        _read_commitments(spark, source)
        .where(has_unit())
        .groupBy("codigoug")
        .agg(*min_max_exprs)
    )


def latest_unit_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each unit's name from its latest commitment, even if that name is null."""
    commitments_df = (
        _read_commitments(spark, source)
        .where(has_unit())
        .withColumn("emissao", issue_date())
    )
    return max_row_per_key(commitments_df, "codigoug", ["emissao", "nomeug"])


def unit_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct supplier tax ids and names on each unit's commitments."""
    commitments_df = _read_commitments(spark, source).where(has_unit() & has_creditor())
    return commitments_df.select("codigoug", "codigocredor", "nomecredor").distinct()


def creditor_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct units and fiscal years in which each creditor has commitments."""
    grouped = (
        _read_commitments(spark, source)
        .where(has_creditor())
        .groupBy(col("codigocredor").alias("documento"))
    )
    return grouped.agg(
        count_distinct("codigoug").alias("qtd_unidades"),
        count_distinct("ano").alias("qtd_anos"),
    )


def _read_commitments(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "empenhos")


def _filter_posted_with_day(df: DataFrame) -> DataFrame:
    """Return deduplicated posted commitments or payments that have a valid issue date, exposed as ``day``."""
    return deduplicate_by_id(
        df.where(is_posted() & issue_date().isNotNull()),
        "codigoug",
        "valor",
        day=issue_date(),
    )


def _read_dated_unit_commitments(spark: SparkSession, source: Source) -> DataFrame:
    return _filter_posted_with_day(_read_commitments(spark, source).where(has_unit()))
