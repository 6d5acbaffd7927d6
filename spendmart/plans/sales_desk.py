"""Routine sales reports covering pricing, customers and accounting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_first,
    isnotnull,
    lit,
    month,
    struct,
    trunc,
    year,
)

from spendmart.functions.dates import month_name
from spendmart.functions.numbers import (
    MONEY_TOTAL_TYPE,
    PROFIT_TYPE,
    money_mean,
    money_sum,
)
from spendmart.operators.joins import lookup_join, apply_lookups
from spendmart.operators.rows import max_row_per_key, prefix_columns
from spendmart.sources.tables import Source, read_table
from spendmart.sources.views import read_resolved_addresses, read_people


def products_priced_at_a_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Return products whose price is less than or equal to their cost."""
    return (
        _read_products(spark, source)
        .where(col("valor_venda") <= col("valor_custo"))
        .drop("id_categoria")
    )


def complete_invoice_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice lines that can be booked: invoice id, product id, quantity and total are all non-null."""
    return _read_invoice_lines(spark, source).dropna(
        subset=["id_nota_fiscal", "id_produto", "quantidade", "valor_venda_real"]
    )


def invoice_line_details(spark: SparkSession, source: Source) -> DataFrame:
    """Join invoice lines to their invoices, keeping all columns and prefixing the invoice's with ``nota_``."""
    lines_df = read_table(spark, source, "item_nota_fiscal", extra_columns=True)
    invoices_df = prefix_columns(
        read_table(spark, source, "nota_fiscal", extra_columns=True), "nota_"
    )
    return lookup_join(
        lines_df,
        invoices_df.withColumnRenamed("nota_id", "id_nota_fiscal"),
        "id_nota_fiscal",
    )


def discounted_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice lines sold below the product's catalogue price, with the discount amount."""
    discount = (col("valor_venda") * col("quantidade") - col("valor_venda_real")).cast(
        PROFIT_TYPE
    )
    sales_df = lookup_join(
        _read_invoice_lines(spark, source).where(col("quantidade") > 0),
        _read_products(spark, source),
        "id_produto",
    )
    return sales_df.where(discount > 0).select(
        "id_nota_fiscal", "id_produto", "nome", discount.alias("desconto")
    )


def line_profits(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact gross profit of each invoice line; null if its total, quantity or cost is missing."""
    profit = (col("valor_venda_real") - col("valor_custo") * col("quantidade")).cast(
        PROFIT_TYPE
    )
    lines_with_cost_df = lookup_join(
        _read_invoice_lines(spark, source),
        _read_products(spark, source),
        "id_produto",
        "left",
    )
    return lines_with_cost_df.select(
        "id_nota_fiscal", "id_produto", profit.alias("lucro_bruto")
    )


def product_sales_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate invoice lines by product id into units sold, actual revenue and revenue at list price."""
    return (
        _read_invoice_lines(spark, source)
        .groupBy("id_produto")
        .agg(
            money_sum("quantidade").alias("quantidade_vendida"),
            money_sum("valor_venda_real").alias("receita"),
            F.sum(col("valor_unitario") * col("quantidade"))
            .cast(PROFIT_TYPE)
            .alias("receita_de_tabela"),
        )
    )


def invoices_with_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return all invoices with the customer name, which is null if no person record matches."""
    invoices_df = _read_invoices(spark, source).select("id", "id_cliente", "valor")
    enriched_df = lookup_join(
        invoices_df, read_people(spark, source, "cliente"), "id_cliente", "left"
    )
    return enriched_df.select("id", "id_cliente", "nome_cliente", "valor")


def invoice_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's value, falling back to the sum of its lines when the value is null."""
    lines_by_invoice = _read_invoice_lines(spark, source).groupBy(
        col("id_nota_fiscal").alias("id")
    )
    invoices_df = _read_invoices(spark, source).join(
        lines_by_invoice.agg(F.sum("valor_venda_real").alias("lines")), "id", "left"
    )
    return invoices_df.select(
        "id", coalesce("valor", "lines").cast(MONEY_TOTAL_TYPE).alias("valor")
    )


def invoices_by_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return all invoices sorted for review: by value descending, nulls first."""
    return (
        _read_invoices(spark, source)
        .select("id", "numero_nf", "valor")
        .orderBy(desc_nulls_first("valor"), "id")
    )


def above_average_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices whose value exceeds the average invoice value."""
    invoices_df = _read_invoices(spark, source)
    # Compare value * count with the total to avoid rounding the average.
    global_stats = invoices_df.agg(
        struct(F.sum("valor").alias("total"), count("valor").alias("count"))
    ).scalar()
    return invoices_df.where(
        col("valor") * global_stats["count"] > global_stats["total"]
    ).select("id", "data_venda", "valor")


def repeated_invoice_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate invoice numbers with their count and first and last sale dates."""
    return (
        _read_invoices(spark, source)
        .where(isnotnull("numero_nf"))
        .groupBy("numero_nf")
        .agg(
            count("*").alias("qtde_notas"),
            F.min("data_venda").alias("primeira"),
            F.max("data_venda").alias("ultima"),
        )
        .where(col("qtde_notas") > 1)
    )


def sales_journal(
    spark: SparkSession,
    source: Source,
    account: str = "VENDAS",
    cost_centre: str | None = None,
) -> DataFrame:
    """Aggregate sales into one general ledger journal entry per day."""
    daily_sales_df = (
        _read_invoices(spark, source)
        .groupBy("data_venda")
        .agg(money_sum("valor").alias("credito"))
    )
    return daily_sales_df.withColumns(
        {"conta": lit(account), "centro_de_custo": lit(cost_centre).cast("string")}
    )


def sales_by_payment_method(spark: SparkSession, source: Source) -> DataFrame:
    """Count invoices and sum sales by year and payment method. Null keys form their own groups."""
    grouped = _read_invoices(spark, source).groupBy(
        year("data_venda").alias("ano"), "id_forma_pagto"
    )
    return grouped.agg(
        count("*").alias("qtde_notas"), money_sum("valor").alias("valor_total")
    )


def sales_by_season(spark: SparkSession, source: Source) -> DataFrame:
    """Count invoices and sum sales by month number and name, across all years."""
    month_cols = month("data_venda").alias("mes_num"), month_name("data_venda").alias(
        "mes_nome"
    )
    grouped = (
        _read_invoices(spark, source)
        .where(isnotnull("data_venda"))
        .groupBy(*month_cols)
    )
    return grouped.agg(
        count("*").alias("qtde_notas"), money_sum("valor").alias("valor_total")
    )


def best_month_per_seller(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month with the highest sales for each seller, breaking ties by the latest month."""
    monthly_sales_df = (
        _read_invoices(spark, source)
        .dropna(subset=["id_vendedor", "data_venda"])
        .groupBy("id_vendedor", trunc("data_venda", "month").alias("mes"))
        .agg(money_sum("valor").alias("valor_total"))
    )
    return max_row_per_key(monthly_sales_df, "id_vendedor", ["valor_total", "mes"])


def seller_portfolios(spark: SparkSession, source: Source) -> DataFrame:
    """Return total sales per seller and customer, with the names of both."""
    totals_df = (
        _read_invoices(spark, source)
        .groupBy("id_vendedor", "id_cliente")
        .agg(money_sum("valor").alias("valor_total"))
    )
    lookups = [
        (read_people(spark, source, role), f"id_{role}", "inner")
        for role in ("vendedor", "cliente")
    ]
    enriched_df = apply_lookups(totals_df, lookups)
    return enriched_df.select(
        "id_vendedor", "nome_vendedor", "id_cliente", "nome_cliente", "valor_total"
    )


def customer_average_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean invoice value per customer, ignoring null values."""
    invoices_by_customer = (
        _read_invoices(spark, source)
        .where(isnotnull("id_cliente"))
        .groupBy("id_cliente")
    )
    return invoices_by_customer.agg(money_mean("valor").alias("ticket_medio"))


def latest_invoice_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest invoice for each customer, breaking ties by highest id. Null dates rank lowest."""
    invoices_df = _read_invoices(spark, source).where(isnotnull("id_cliente"))
    return max_row_per_key(
        invoices_df, "id_cliente", ["data_venda", "id", "id_vendedor", "valor"]
    )


def customer_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Build a mailing list with one row per address that resolves to a person, district, city and state."""
    addresses_df = read_resolved_addresses(spark, source).withColumnRenamed(
        "id_pessoa", "id_cliente"
    )
    enriched_df = lookup_join(
        addresses_df, read_people(spark, source, "cliente"), "id_cliente"
    )
    return enriched_df.select(
        "id_cliente", "nome_cliente", "id_bairro", "cidade", "estado"
    )


def people_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all people sorted by name, nulls last."""
    return read_table(spark, source, "pessoa_fisica").orderBy(
        asc_nulls_last("nome"), "id"
    )


def _read_invoices(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "nota_fiscal")


def _read_invoice_lines(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "item_nota_fiscal")


def _read_products(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "produto").withColumnRenamed("id", "id_produto")
