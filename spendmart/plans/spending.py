"""Spending reports that aggregate commitments by hierarchy, time and unit.

Commitments are deduplicated. Annulments are summed with no sign change, except in ``net_commitments``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    grouping_id,
    lag,
    least,
    lit,
    posexplode,
    quarter,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    year,
    zeroifnull,
)

from spendmart.functions.commitments import (
    EXPENSE_NATURE,
    FUNDING_SOURCE,
    CLASSIFIER_NAME,
    CLASSIFIER_TYPE,
    WORK_PROGRAMME,
    classifier_code,
    creditor_id,
    has_unit,
    is_annulment,
    is_posted,
    issue_date,
    items,
    posting_date,
)
from spendmart.functions.dates import working_days_between
from spendmart.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    money_or_zero,
    money_sum,
    safe_divide,
)
from spendmart.mart.dimensions import NATURE_LEVELS, PROGRAMME_LEVELS
from spendmart.operators.joins import lookup_join
from spendmart.operators.rows import deduplicate_by_id
from spendmart.sources.scratch import materialize
from spendmart.sources.tables import Source, read_for_parsing, read_table


def nature_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the count, total and distinct creditors of posted commitments by year and expense nature level."""
    posted_df = _filter_posted(read_for_parsing(spark, source))
    code_parts = split("code", r"\.")
    grouping_sets = [
        ["ano", *NATURE_LEVELS[:depth]] for depth in range(len(NATURE_LEVELS) + 1)
    ]
    return (
        deduplicate_by_id(
            posted_df,
            "ano",
            "valor",
            creditor=creditor_id(),
            code=classifier_code(posted_df, EXPENSE_NATURE),
        )
        .where(col("code").isNotNull())
        .withColumns(
            {level: get(code_parts, index) for index, level in enumerate(NATURE_LEVELS)}
        )
        .groupingSets(grouping_sets, "ano", *NATURE_LEVELS)
        .agg(
            (len(NATURE_LEVELS) - bit_count(grouping_id())).alias("nivel"),
            count("*").alias("qtd_empenhos"),
            money_sum("valor").alias("total_empenhado"),
            count_distinct("creditor").alias("qtd_credores"),
        )
        .select(
            "ano",
            "nivel",
            *NATURE_LEVELS,
            "qtd_empenhos",
            "total_empenhado",
            "qtd_credores"
        )
    )


def programme_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Return posted spending for each node of the work-programme hierarchy, with its share of the parent's total."""
    posted_df = _filter_posted(read_for_parsing(spark, source))
    code_parts = split("code", r"\.")
    level = col("nivel")
    nodes_df = (
        deduplicate_by_id(
            posted_df, "valor", code=classifier_code(posted_df, WORK_PROGRAMME)
        )
        .where(col("code").isNotNull())
        .groupBy("code")
        .agg(count("*").alias("commitments"), F.sum("valor").alias("total"))
        .withColumn(
            "nivel",
            explode(
                sequence(lit(1), least(size(code_parts), lit(len(PROGRAMME_LEVELS))))
            ),
        )
        .groupBy(
            array_join(F.slice(code_parts, 1, level), ".").alias("caminho"),
            "nivel",
            when(level > 1, array_join(F.slice(code_parts, 1, level - 1), ".")).alias(
                "caminho_pai"
            ),
        )
        .agg(
            F.sum("commitments").alias("qtd_empenhos"),
            money_or_zero(F.sum("total")).alias("total_empenhado"),
        )
    )
    nodes_df = materialize(nodes_df, "programme-nodes")
    parents_df = nodes_df.select(
        col("caminho").alias("caminho_pai"),
        col("total_empenhado").alias("parent_total"),
    )
    grand_total = nodes_df.where(level == 1).agg(F.sum("total_empenhado")).scalar()
    share_of_parent = safe_divide(
        "total_empenhado", coalesce("parent_total", grand_total)
    )
    return lookup_join(nodes_df, parents_df, "caminho_pai", "left").select(
        *nodes_df.columns, share_of_parent.alias("fatia_do_pai")
    )


def spending_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of posted spending over fiscal year, quarter, funding-source type and modality.

    ``agregado`` is the grouping id, a bitmask of the rolled-up columns: 8, 4, 2 and 1 in that order.
    """
    posted_df = _filter_posted(read_for_parsing(spark, source))
    cube_cols = ("ano", "trimestre", "tipo_fonte", "modalidade")
    funding_source_type = substring_index(
        classifier_code(posted_df, FUNDING_SOURCE), ".", 1
    )
    # The cube expands each input row 16 times, so pre-aggregate to the finest grain first.
    return (
        deduplicate_by_id(
            posted_df,
            "ano",
            "modalidade",
            "valor",
            trimestre=quarter(issue_date()),
            tipo_fonte=funding_source_type,
        )
        .groupBy(*cube_cols)
        .agg(count("*").alias("commitments"), F.sum("valor").alias("total"))
        .cube(*cube_cols)
        .agg(
            grouping_id().cast("int").alias("agregado"),
            F.sum("commitments").alias("qtd_empenhos"),
            money_sum("total").alias("total_empenhado"),
        )
        .select("agregado", *cube_cols, "qtd_empenhos", "total_empenhado")
    )


def net_commitments(spark: SparkSession, source: Source) -> DataFrame:
    """Compute posted amounts net of annulments by unit, fiscal year and expense nature."""
    posted_df = _filter_posted(read_for_parsing(spark, source))
    annulment_flag = col("annuls")
    amount = col("valor")
    nature_code = classifier_code(posted_df, EXPENSE_NATURE)
    return (
        deduplicate_by_id(
            posted_df,
            "codigoug",
            "ano",
            "valor",
            annuls=is_annulment(),
            codigo_natureza=nature_code,
        )
        .groupBy(col("codigoug").alias("codigo_ug"), "ano", "codigo_natureza")
        .agg(
            count_if(annulment_flag).alias("qtd_anulacoes"),
            money_or_zero(F.sum(when(~annulment_flag, amount))).alias("valor_bruto"),
            money_or_zero(F.sum(when(annulment_flag, amount))).alias("valor_anulado"),
        )
        .withColumn(
            "valor_liquido",
            (col("valor_bruto") - col("valor_anulado")).cast(MONEY_TOTAL_TYPE),
        )
        .withColumn("taxa_anulacao", safe_divide("valor_anulado", "valor_bruto"))
    )


def item_spend_by_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the items of posted commitments by fiscal year and item-level classifier.

    An item counts under each of its classifiers, or under a null type and name if it has none.
    """
    posted_df = read_for_parsing(spark, source).where(is_posted())
    classifiers = transform(
        "item.classificadores",
        lambda classifier: struct(
            classifier[CLASSIFIER_TYPE].alias("cod_tipo"),
            classifier[CLASSIFIER_NAME].alias("valor_classificador"),
        ),
    )
    # Include the item position so distinct() drops duplicate commitments but keeps identical items within one.
    return (
        posted_df.select(
            "id",
            "ano",
            posexplode(items(posted_df, "valor", "classificadores")).alias(
                "position", "item"
            ),
        )
        .select(
            "id",
            "ano",
            "position",
            "item.valor",
            explode_outer(classifiers).alias("tag"),
        )
        .select("id", "ano", "position", "valor", "tag.*")
        .distinct()
        .groupBy("ano", "cod_tipo", "valor_classificador")
        .agg(
            count("*").alias("qtd_itens"),
            count_distinct("id").alias("qtd_empenhos"),
            F.sum("valor").cast(AMOUNT_TOTAL_TYPE).alias("total_itens"),
        )
    )


def posting_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the lag from issue to posting, in calendar and working days, by unit and issue year."""
    commitments_df = read_table(spark, source, "empenhos").where(has_unit())
    lag_days = datediff("posted", "issued")
    # An exact percentile keeps one counter per distinct lag, so its state is bounded by the date range.
    return (
        deduplicate_by_id(
            commitments_df, "codigoug", issued=issue_date(), posted=posting_date()
        )
        .where(col("issued").isNotNull())
        .withColumn("lag", when(lag_days >= 0, lag_days))
        .groupBy(col("codigoug").alias("codigo_ug"), year("issued").alias("ano"))
        .agg(
            count_if(lag_days.isNull()).alias("sem_data"),
            count_if(lag_days < 0).alias("antecipados"),
            count("lag").alias("medidos"),
            avg("lag").alias("media_dias"),
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)")
            .cast("int")
            .alias("mediana_dias"),
            expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lag)")
            .cast("int")
            .alias("p90_dias"),
            avg(when(lag_days >= 0, working_days_between("issued", "posted"))).alias(
                "media_dias_uteis"
            ),
        )
    )


def unit_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Build a zero-filled monthly series per unit, with year-to-date totals and year-over-year change."""
    monthly_df = unit_months(read_table(spark, source, "empenhos"))
    month_spine_df = (
        monthly_df.select("codigo_ug", "first_year", "last_year")
        .distinct()
        .select("codigo_ug", explode(sequence("first_year", "last_year")).alias("ano"))
        .withColumn("mes_num", explode(sequence(lit(1), lit(12))))
    )
    unit_window = Window.partitionBy("codigo_ug").orderBy("ano", "mes_num")
    ytd_window = Window.partitionBy("codigo_ug", "ano").orderBy("mes_num")
    return (
        month_spine_df.join(monthly_df, ["codigo_ug", "ano", "mes_num"], "left")
        .select(
            *month_spine_df.columns,
            zeroifnull("commitments").alias("qtd_empenhos"),
            money_or_zero("total").alias("total_mes")
        )
        .withColumn(
            "acumulado_ano", F.sum("total_mes").over(ytd_window).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("total_ano_anterior", lag("total_mes", 12).over(unit_window))
        .withColumn(
            "variacao_anual",
            safe_divide(
                col("total_mes") - col("total_ano_anterior"), "total_ano_anterior"
            ),
        )
    )


def monthly_spend_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast next year's monthly spending per unit from a least-squares trend with an intercept per calendar month.

    The series covers whole years, so the fit has a closed-form solution using exact sums. No matrix solve
    is needed, and months without spending contribute zero, so they need no rows.
    """
    monthly_df = unit_months(read_table(spark, source, "empenhos"))
    total = col("total")
    num_years = (col("last_year") - col("first_year") + 1).cast("bigint")
    twice_centred_year = 2 * col("ano") - col("first_year") - col("last_year")
    totals_by_month = array(
        *[F.sum(when(col("mes_num") == month, total)) for month in range(1, 13)]
    )
    slope = coalesce(
        safe_divide("moment", 24 * num_years * (num_years * num_years - 1)), lit(0.0)
    )
    months_from_midpoint = 6 * (num_years + 1)
    forecast = (
        safe_divide(zeroifnull("month_total"), num_years) + slope * months_from_midpoint
    )
    return (
        monthly_df.groupBy("codigo_ug", "first_year", "last_year")
        .agg(
            F.sum(twice_centred_year * total).alias("moment"),
            totals_by_month.alias("by_month"),
        )
        .select("*", posexplode("by_month").alias("month_index", "month_total"))
        .select(
            "codigo_ug",
            (col("last_year") + 1).alias("ano"),
            (col("month_index") + 1).alias("mes_num"),
            slope.alias("tendencia_mensal"),
            greatest(forecast, lit(0.0)).alias("valor_previsto"),
        )
    )


def unit_months(commitments_df: DataFrame) -> DataFrame:
    """Count and sum posted commitments by unit and issue month, adding the global first and last year."""
    monthly_df = (
        deduplicate_by_id(
            _filter_posted(commitments_df), "codigoug", "valor", issued=issue_date()
        )
        .where(col("issued").isNotNull())
        .withColumns(
            {
                "codigo_ug": col("codigoug"),
                "ano": year("issued"),
                "mes_num": F.month("issued"),
            }
        )
        .groupBy("codigo_ug", "ano", "mes_num")
        .agg(count("*").alias("commitments"), F.sum("valor").alias("total"))
    )
    monthly_df = materialize(monthly_df, "unit-months")
    year_range = monthly_df.agg(
        struct(F.min("ano").alias("first_year"), F.max("ano").alias("last_year"))
    ).scalar()
    return monthly_df.withColumn("span", year_range).select(
        *monthly_df.columns, "span.*"
    )


def _filter_posted(commitments_df: DataFrame) -> DataFrame:
    return commitments_df.where(is_posted() & has_unit())
