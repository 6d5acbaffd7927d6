"""Reports on the retail database: products, invoices, sellers and customers.

Where possible, invoices and invoice lines are pre-aggregated by join key, so that hot keys such as the
best-selling product or the busiest seller don't skew the joins.

The first docstring line of each job in ``publishing.REPORTS`` is used at runtime as its table description.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collate,
    count,
    desc,
    desc_nulls_first,
    greatest,
    isnull,
    lit,
    months_between,
    trunc,
    when,
    zeroifnull,
)

from spendmart.functions.numbers import (
    MONEY_TOTAL_TYPE,
    PROFIT_TYPE,
    money_or_zero,
    money_sum,
    safe_divide,
)
from spendmart.operators.joins import lookup_join, apply_lookups
from spendmart.operators.running import with_rank, with_running_totals
from spendmart.sources.tables import Source, read_table
from spendmart.sources.views import read_customer_cities, read_people


def product_catalog(
    spark: SparkSession, source: Source, collation: str = "UTF8_BINARY"
) -> DataFrame:
    """Every product with its category, cost and price, by category and name; uncategorized products come last.

    Strings sort by code point by default. Pass ``collation="pt"`` for Portuguese dictionary order.
    """
    products = read_table(spark, source, "produto")
    catalog = lookup_join(
        products, _read_categories(spark, source), "id_categoria", "left"
    )
    sort_keys = [
        collate(name, collation).asc_nulls_last() for name in ("categoria", "nome")
    ]
    # Using id as the last sort key lets many rows with the same name be split across partitions.
    return catalog.orderBy(*sort_keys, "id").select(
        col("nome").alias("nome_produto"),
        col("categoria").alias("categoria_produto"),
        col("valor_custo").alias("custo_produto"),
        col("valor_venda").alias("venda_produto"),
    )


def invoice_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Invoices whose customer and seller are both known people, with their names; undated first, then newest."""
    invoices = read_table(spark, source, "nota_fiscal").drop("valor")
    lookups = [
        (read_people(spark, source, role), f"id_{role}", "inner")
        for role in ("cliente", "vendedor")
    ]
    return (
        apply_lookups(invoices, lookups)
        .orderBy(desc_nulls_first("data_venda"), "id")
        .select(
            col("numero_nf").alias("numero_nota_fiscal"),
            "data_venda",
            "nome_cliente",
            "nome_vendedor",
            col("id_forma_pagto").alias("forma_pagamento"),
        )
    )


def seller_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Numbered invoices, total sales and average sale per seller name, highest total first. Namesakes merge."""
    seller_totals = (
        read_table(spark, source, "nota_fiscal")
        .groupBy("id_vendedor")
        .agg(
            count("numero_nf").alias("numbered"),
            F.sum("valor").alias("sold"),
            count("valor").alias("priced"),
        )
    )
    return (
        seller_totals.join(read_people(spark, source, "vendedor"), "id_vendedor")
        .groupBy("nome_vendedor")
        .agg(
            F.sum("numbered").alias("qtde_notas_fiscais"),
            money_sum("sold").alias("valor_total_vendido"),
            safe_divide(F.sum("sold"), F.sum("priced")).alias("ticket_medio"),
        )
        .orderBy(desc_nulls_first("valor_total_vendido"), "nome_vendedor")
    )


def category_gross_profit(
    spark: SparkSession, source: Source, min_profit: Decimal = Decimal(500)
) -> DataFrame:
    """Units sold and gross profit per category name, for profits strictly above ``min_profit``, highest first."""
    quantity = col("quantidade")
    revenue = col("valor_venda_real")
    is_complete = quantity.isNotNull() & revenue.isNotNull()
    product_totals = (
        read_table(spark, source, "item_nota_fiscal")
        .groupBy(col("id_produto").alias("id"))
        .agg(
            F.sum(quantity).alias("units"),
            F.sum(when(is_complete, quantity)).alias("complete_units"),
            F.sum(when(is_complete, revenue)).alias("complete_revenue"),
        )
    )
    profit = col("complete_revenue") - col("valor_custo") * col("complete_units")
    return (
        product_totals.join(read_table(spark, source, "produto"), "id")
        .groupBy("id_categoria")
        .agg(F.sum("units").alias("units"), F.sum(profit).alias("profit"))
        .join(_read_categories(spark, source), "id_categoria")
        .groupBy("categoria")
        .agg(
            money_sum("units").alias("quantidade_vendida"),
            F.sum("profit").cast(PROFIT_TYPE).alias("lucro_bruto"),
        )
        .where(col("lucro_bruto") > min_profit)
        .orderBy(desc("lucro_bruto"), "categoria")
    )


def customers_by_city(
    spark: SparkSession, source: Source, min_customers: int = 50
) -> DataFrame:
    """Distinct people with an address in each state and city, for cities with at least ``min_customers``."""
    return (
        read_customer_cities(spark, source)
        .groupBy("estado", "cidade")
        .agg(count("*").alias("qtde_clientes"))
        .where(col("qtde_clientes") >= min_customers)
        .orderBy(desc("qtde_clientes"), "estado", "cidade")
    )


def sales_by_city_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice count, active customers and total sales per month and customer city.

    An invoice is counted once in each city where its customer has an address.
    """
    return (
        _aggregate_customer_months(spark, source)
        .join(read_customer_cities(spark, source), "id_cliente")
        .groupBy("estado", "cidade", "mes")
        .agg(
            F.sum("invoices").alias("qtde_notas"),
            count("*").alias("qtde_clientes"),
            money_sum("spent").alias("valor_total"),
        )
    )


def seller_monthly_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue, gross profit, margin and profit rank per seller, grouped by id rather than name."""
    lines = (
        read_table(spark, source, "item_nota_fiscal").drop("valor_unitario").dropna()
    )
    costs = (
        read_table(spark, source, "produto")
        .select(col("id").alias("id_produto"), "valor_custo")
        .dropna()
    )
    invoices = read_table(spark, source, "nota_fiscal").select(
        col("id").alias("id_nota_fiscal"),
        trunc("data_venda", "month").alias("mes"),
        "id_vendedor",
    )
    profit = col("valor_venda_real") - col("valor_custo") * col("quantidade")
    seller_totals = (
        lookup_join(lines, costs, "id_produto")
        .groupBy("id_nota_fiscal")
        .agg(F.sum("valor_venda_real").alias("revenue"), F.sum(profit).alias("profit"))
        .join(invoices.dropna(), "id_nota_fiscal")
        .groupBy("mes", "id_vendedor")
        .agg(
            count("*").alias("qtde_notas"),
            money_sum("revenue").alias("receita"),
            F.sum("profit").cast(PROFIT_TYPE).alias("lucro_bruto"),
        )
        .join(read_people(spark, source, "vendedor"), "id_vendedor")
    )
    return with_rank(seller_totals, ["mes"], "lucro_bruto", "posicao").select(
        "mes",
        "id_vendedor",
        "nome_vendedor",
        "qtde_notas",
        "receita",
        "lucro_bruto",
        safe_divide("lucro_bruto", "receita").alias("margem"),
        col("posicao").cast("int"),
    )


def product_abc_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class based on the cumulative revenue share of the products ranked above it."""
    lines = read_table(spark, source, "item_nota_fiscal")
    product_sales = lines.groupBy("id_produto").agg(
        F.sum("valor_venda_real").alias("sold")
    )
    products = (
        read_table(spark, source, "produto")
        .select(col("id").alias("id_produto"))
        .join(product_sales, "id_produto", "left")
        .select("id_produto", money_or_zero("sold").alias("receita"))
    )
    revenue = col("receita")
    has_revenue = revenue > 0
    ranked = with_running_totals(
        products,
        [],
        [revenue.desc(), asc("id_produto")],
        revenue=greatest(revenue, lit(0)),
        products=lit(1),
    )
    preceding_revenue_x100 = (col("revenue_so_far") - revenue) * 100
    total_revenue = col("revenue_total")
    return ranked.select(
        "id_produto",
        "receita",
        when(has_revenue, col("products_so_far")).alias("posicao"),
        when(has_revenue, safe_divide("revenue_so_far", total_revenue)).alias(
            "fatia_acumulada"
        ),
        when(~has_revenue, "sem_receita")
        .when(preceding_revenue_x100 < total_revenue * a_percent, "A")
        .when(preceding_revenue_x100 < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("classe"),
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by the month of first purchase."""
    # Both windows run over monthly aggregates, so each window partition has at most one row per month.
    cohort = F.min("mes").over(Window.partitionBy("id_cliente"))
    cohort_size = F.max("clientes_ativos").over(Window.partitionBy("coorte"))
    return (
        _aggregate_customer_months(spark, source)
        .join(read_people(spark, source, "cliente"), "id_cliente", "left_semi")
        .withColumn("coorte", cohort)
        .groupBy("coorte", months_between("mes", "coorte").cast("int").alias("meses"))
        .agg(
            count("*").alias("clientes_ativos"), money_sum("spent").alias("valor_total")
        )
        .withColumn("clientes_coorte", cohort_size)
        .select(
            "coorte",
            "meses",
            "clientes_coorte",
            "clientes_ativos",
            safe_divide("clientes_ativos", "clientes_coorte").alias("retencao"),
            "valor_total",
        )
    )


def invoice_line_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoices with no lines, null amounts or a total that differs from their lines, and orphaned lines."""
    line_totals = (
        read_table(spark, source, "item_nota_fiscal")
        .groupBy("id_nota_fiscal")
        .agg(
            count("*").alias("lines"),
            count("valor_venda_real").alias("priced_lines"),
            money_sum("valor_venda_real").alias("soma_itens"),
        )
    )
    invoices = read_table(spark, source, "nota_fiscal").select(
        "id", col("id").alias("id_nota_fiscal"), col("valor").alias("valor_nota")
    )
    difference = (col("valor_nota") - col("soma_itens")).cast(MONEY_TOTAL_TYPE)
    discrepancy_type = (
        when(isnull("id"), "sem_nota")
        .when(isnull("lines"), "sem_itens")
        .when(isnull("valor_nota") | (col("priced_lines") < col("lines")), "valor_nulo")
        .when(difference != 0, "divergente")
    )
    return (
        invoices.join(line_totals, "id_nota_fiscal", "full")
        .where(discrepancy_type.isNotNull())
        .select(
            "id_nota_fiscal",
            discrepancy_type.alias("problema"),
            zeroifnull("lines").alias("qtde_itens"),
            "valor_nota",
            "soma_itens",
            difference.alias("diferenca"),
        )
    )


def _read_categories(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "categoria").select(
        col("id").alias("id_categoria"), col("descricao").alias("categoria")
    )


def _aggregate_customer_months(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "nota_fiscal")
        .where(col("data_venda").isNotNull())
        .groupBy("id_cliente", trunc("data_venda", "month").alias("mes"))
        .agg(count("*").alias("invoices"), F.sum("valor").alias("spent"))
    )
