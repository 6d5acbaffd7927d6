"""Audit reports: total reconciliation, price outliers, duplicate entries, split purchases and sampling.

Duplicate rows of a commitment are counted once.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    asc,
    call_function,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    regexp_substr,
    struct,
    when,
    zeroifnull,
)

from spendmart.functions.commitments import (
    EXPENSE_NATURE,
    PROCUREMENT_LIMIT,
    SUPPLY_UNIT,
    classifier_code,
    has_creditor,
    has_unit,
    is_annulment,
    is_posted,
    issue_date,
    items,
    products,
)
from spendmart.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_amount_array,
    money_sum,
    product_differs,
    safe_divide,
)
from spendmart.functions.text import null_if_empty
from spendmart.operators.joins import join_many_to_many, join_within_days, lookup_join
from spendmart.operators.rows import deduplicate_by_id, with_computed_columns
from spendmart.operators.running import lower_medians, with_running_totals
from spendmart.sources.scratch import materialize
from spendmart.sources.tables import Source, read_for_parsing, read_table


def item_total_reconciliation(
    spark: SparkSession, source: Source, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find commitments whose items or products don't sum to their amount, or whose product totals are miscalculated."""
    commitments = read_for_parsing(spark, source)
    parsed = with_computed_columns(
        commitments,
        itens=items(commitments, "valor"),
        produto=products(commitments, "quantidade", "precoUnitario", "precoTotal"),
    )

    def has_price_mismatch(product: Column) -> Column:
        return product_differs(
            product["quantidade"],
            product["precoUnitario"],
            product["precoTotal"],
            lit(tolerance),
        )

    def has_total_mismatch(total_col: str) -> Column:
        # Compare against bounds to stay exact; subtracting from a maximum-precision decimal would round.
        within_tolerance = col(total_col).between(
            col("valor") - tolerance, col("valor") + tolerance
        )
        return within_tolerance.eqNullSafe(False)

    totals = with_computed_columns(
        parsed,
        soma_itens=sum_amount_array("itens.valor"),
        soma_produtos=sum_amount_array("produto.precoTotal"),
        precos_divergentes=zeroifnull(
            array_size(F.filter("produto", has_price_mismatch))
        ),
    )
    return (
        totals.select(
            "id",
            "valor",
            "soma_itens",
            "soma_produtos",
            has_total_mismatch("soma_itens").alias("itens_divergem"),
            has_total_mismatch("soma_produtos").alias("produtos_divergem"),
            "precos_divergentes",
        )
        .where(
            col("itens_divergem")
            | col("produtos_divergem")
            | (col("precos_divergentes") > 0)
        )
        .distinct()
    )


def product_price_outliers(
    spark: SparkSession, source: Source, factor: int = 3, min_purchases: int = 5
) -> DataFrame:
    """Find purchases priced above ``factor`` times the median for the same product and supply unit."""
    commitments = read_for_parsing(spark, source)
    parsed_products = products(commitments, "id", SUPPLY_UNIT, "precoUnitario")
    # Use a struct as the join key so that rows with a null supply unit still match.
    supply_unit = null_if_empty(col("product")[SUPPLY_UNIT])
    product_key = struct(
        col("product.id").alias("id_produto"), supply_unit.alias("unidade")
    )
    purchases = materialize(
        commitments.select(
            "id", posexplode(parsed_products).alias("posicao", "product")
        )
        .where(col("product.id").isNotNull() & (col("product.precoUnitario") > 0))
        .select(
            "id",
            "posicao",
            product_key.alias("good"),
            col("product.precoUnitario").alias("preco_unitario"),
        )
        .distinct(),
        "purchases",
    )
    median_prices = lower_medians(purchases, ["good"], "preco_unitario").where(
        col("rows") >= min_purchases
    )
    return (
        lookup_join(purchases, materialize(median_prices, "usual-prices"), "good")
        .where(col("preco_unitario") > col("median") * factor)
        .select(
            "id",
            "posicao",
            "good.*",
            "preco_unitario",
            col("median").alias("preco_mediano"),
            col("rows").alias("compras"),
            safe_divide("preco_unitario", "median").alias("razao"),
        )
    )


def duplicate_commitments(
    spark: SparkSession, source: Source, max_days: int = 7
) -> DataFrame:
    """Find posted commitment pairs within ``max_days`` with the same unit, creditor and amount but different codes.

    Only rows in the same or the next date bucket are compared, and instalments with the same code and
    date are compared as one row, so the cost stays proportional to the number of pairs returned.
    """
    join_keys = ["codigoug", "codigocredor", "valor"]
    commitments = read_table(spark, source, "empenhos").where(_is_purchase())
    commitments = materialize(
        deduplicate_by_id(commitments, *join_keys, "codigo", day=issue_date()).dropna(),
        "dated",
    )
    early, late = (
        commitments.withColumnsRenamed(
            {column: f"{side}_{column}" for column in ("id", "codigo", "day")}
        )
        for side in ("early", "late")
    )
    days_apart = datediff("late_day", "early_day")
    early_code = col("early_codigo")
    late_code = col("late_codigo")
    # Same-day pairs match in both directions, so break the tie by code to keep only one.
    is_ordered_pair = when(days_apart == 0, early_code < late_code).otherwise(
        early_code != late_code
    )
    matches = join_within_days(
        early.drop("early_id").distinct(),
        late,
        join_keys,
        "early_day",
        "late_day",
        max_days,
    )
    matches = materialize(matches.where(is_ordered_pair), "close-entries")
    return join_many_to_many(
        matches, early, [*join_keys, "early_codigo", "early_day"]
    ).select(
        least("early_id", "late_id").alias("id_a"),
        greatest("early_id", "late_id").alias("id_b"),
        *join_keys,
        days_apart.alias("dias"),
    )


def split_purchases(
    spark: SparkSession, source: Source, limit: int = PROCUREMENT_LIMIT
) -> DataFrame:
    """Find groups of purchases that are each within the no-tender procurement ``limit`` but exceed it in total.

    Groups are keyed by unit, fiscal year, creditor and expense nature. Instalments of one code count as one purchase.
    """
    posted = read_for_parsing(spark, source).where(_is_purchase() & isnotnull("codigo"))
    group_keys = ["codigoug", "ano", "codigocredor", "codigo_natureza"]
    nature_code = classifier_code(posted, EXPENSE_NATURE)
    return (
        deduplicate_by_id(
            posted,
            "codigoug",
            "ano",
            "codigocredor",
            "codigo",
            "valor",
            codigo_natureza=nature_code,
        )
        .dropna(subset=group_keys)
        .groupBy(*group_keys, "codigo")
        .agg(money_sum("valor").alias("purchase"))
        .where(col("purchase") <= limit)
        .groupBy(group_keys)
        .agg(
            count("*").alias("compras"),
            money_sum("purchase").alias("total"),
            F.max("purchase").alias("maior"),
        )
        .where(col("total") > limit)
    )


def first_digit_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how far each unit's posted amounts deviate from Benford's law, as fabricated amounts tend to.

    ``desvio_medio`` is the mean absolute deviation between the observed and expected frequencies of the nine digits.
    Every positive amount is included, using its first non-zero digit.
    """
    posted = read_table(spark, source, "empenhos").where(
        is_posted() & has_unit() & (col("valor") > 0)
    )
    first_digit = regexp_substr(col("valor").cast("string"), lit("[1-9]")).cast("int")
    digit_shares = {
        digit: count_if(col("digit") == digit) / count("*") for digit in range(1, 10)
    }
    deviations = array(
        *[share - math.log10(1 + 1 / digit) for digit, share in digit_shares.items()]
    )
    return (
        deduplicate_by_id(posted, "codigoug", digit=first_digit)
        .groupBy("codigoug")
        .agg(count("*").alias("qtd_empenhos"), deviations.alias("excess"))
        .select(
            "codigoug",
            "qtd_empenhos",
            (aggregate("excess", lit(0.0), lambda acc, x: acc + F.abs(x)) / 9).alias(
                "desvio_medio"
            ),
            array_position("excess", array_max("excess"))
            .cast("int")
            .alias("digito_em_excesso"),
        )
    )


def audit_sample(
    spark: SparkSession, source: Source, num_points: int = 100
) -> DataFrame:
    """Draw a systematic monetary-unit sample of each fiscal year's posted commitments.

    The sampling points are the midpoints of ``num_points`` equal intervals of the year's total. A commitment is
    selected if its range of the running total, ordered by id, contains at least one of them.
    """
    is_eligible = is_posted() & col("ano").isNotNull() & (col("valor") > 0)
    commitments = deduplicate_by_id(
        read_table(spark, source, "empenhos").where(is_eligible),
        "ano",
        "codigoug",
        "valor",
    )
    running_total = col("valor_so_far").cast(MONEY_TOTAL_TYPE)
    year_total = col("valor_total").cast(MONEY_TOTAL_TYPE)

    def count_points_up_to(amount: Column) -> Column:
        return call_function(
            "div", amount * (2 * num_points) + year_total, year_total * 2
        )

    return (
        with_running_totals(commitments, ["ano"], [asc("id")], valor=col("valor"))
        .select(
            *commitments.columns,
            running_total.alias("valor_acumulado"),
            (
                count_points_up_to(running_total)
                - count_points_up_to(running_total - col("valor"))
            )
            .cast("int")
            .alias("pontos"),
        )
        .where(col("pontos") > 0)
    )


def _is_purchase() -> Column:
    """Return whether a commitment is posted, is not an annulment, and has a unit, a creditor and a positive amount."""
    return (
        is_posted() & ~is_annulment() & has_unit() & has_creditor() & (col("valor") > 0)
    )
