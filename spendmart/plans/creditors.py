"""Creditor analytics: rankings, spending concentration and entity resolution.

Creditors are identified by their raw, unnormalized tax id. Duplicate rows of a commitment are counted once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_sub,
    desc,
    isnotnull,
    lag,
    lead,
    length,
    lit,
    row_number,
    when,
)

from spendmart.functions.commitments import (
    has_creditor,
    has_unit,
    is_posted,
    issue_date,
)
from spendmart.functions.numbers import money_sum, safe_divide
from spendmart.functions.text import (
    PERSON,
    digits_only,
    has_valid_check_digits,
    is_tax_id,
    null_if_empty,
    null_if_marker,
    person_kind,
)
from spendmart.mart.dimensions import Batch, creditor_offers
from spendmart.operators.graph import (
    bipartite_pagerank,
    connected_components,
    edges_by_shared_value,
)
from spendmart.operators.joins import lookup_join
from spendmart.operators.rows import deduplicate_by_id, with_computed_columns
from spendmart.operators.running import with_running_totals
from spendmart.operators.similarity import find_similar_pairs
from spendmart.sources.scratch import materialize
from spendmart.sources.tables import Source, read_table


def top_creditors_by_unit(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the ``top`` creditors per unit and fiscal year by posted amount, with their latest names."""
    commitments = read_table(spark, source, "empenhos")
    # Spark also applies the row_number limit within each task, so a large unit shuffles only its top-ranked rows.
    rank = row_number().over(
        Window.partitionBy("codigo_ug", "ano").orderBy(
            desc("total_empenhado"), "documento"
        )
    )
    return (
        _aggregate_posted_totals(commitments.where(isnotnull("valor")), "ano")
        .withColumn("posicao", rank)
        .where(col("posicao") <= top)
        .join(creditor_offers(Batch(commitments)), "documento")
        .select(
            "codigo_ug",
            "ano",
            "posicao",
            "documento",
            "nome_credor",
            "qtd_empenhos",
            "total_empenhado",
        )
    )


def creditor_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how concentrated each unit's yearly spending is across creditors.

    ``indice_hhi`` is the Herfindahl-Hirschman index (the sum of squared shares), and ``credores_80`` is
    the minimum number of creditors that account for 80% of the total.
    """
    totals = _aggregate_posted_totals(
        read_table(spark, source, "empenhos").where(col("valor") > 0), "ano"
    )
    amount = col("total_empenhado")
    group_total = col("amount_total")
    ranked = with_running_totals(
        totals, ["codigo_ug", "ano"], [amount.desc(), asc("documento")], amount=amount
    )
    share = safe_divide(amount, group_total)
    amount_to_individuals = when(person_kind("documento") == PERSON, amount).otherwise(
        0
    )
    return ranked.groupBy("codigo_ug", "ano").agg(
        count("*").alias("qtd_credores"),
        money_sum(amount).alias("total_empenhado"),
        F.max(share).alias("maior_fatia"),
        F.sum(share * share).alias("indice_hhi"),
        count_if((col("amount_so_far") - amount) * 100 < group_total * 80).alias(
            "credores_80"
        ),
        safe_divide(F.sum(amount_to_individuals), F.sum(amount)).alias(
            "fatia_pessoa_fisica"
        ),
    )


def creditor_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 history of creditor names, which the creditor dimension overwrites."""
    # Rows are aggregated to one per creditor and day first, so window partitions are bounded by the number of days.
    date_window = Window.partitionBy("documento").orderBy("valido_de")
    next_valid_from = lead("valido_de").over(date_window)
    return (
        read_table(spark, source, "empenhos")
        .where(has_creditor() & isnotnull("nomecredor") & issue_date().isNotNull())
        .groupBy(
            col("codigocredor").alias("documento"), issue_date().alias("valido_de")
        )
        .agg(F.max("nomecredor").alias("nome_credor"))
        .withColumn("previous_name", lag("nome_credor").over(date_window))
        .where(~col("nome_credor").eqNullSafe(col("previous_name")))
        .select(
            "documento",
            row_number().over(date_window).alias("versao"),
            "nome_credor",
            "valido_de",
            date_sub(next_valid_from, 1).alias("valido_ate"),
            next_valid_from.isNull().alias("atual"),
        )
    )


def invalid_tax_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return posted totals per unit and creditor for tax ids with an invalid length or check digits."""
    totals = _aggregate_posted_totals(read_table(spark, source, "empenhos"))
    totals = with_computed_columns(totals, digits=digits_only("documento"))
    return totals.where(~has_valid_check_digits(col("digits"))).drop("digits")


def similar_creditor_names(
    spark: SparkSession, source: Source, min_length: int = 10
) -> DataFrame:
    """Find pairs of creditor names at edit distance 1 or 2, as candidates for data cleaning."""
    names = (
        read_table(spark, source, "empenhos")
        .select("nomecredor")
        .where(length("nomecredor") >= min_length)
    )
    return find_similar_pairs(names).toDF("nome_a", "nome_b", "distancia")


def creditor_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster tax ids linked transitively by equal digits or shared names, labelling each cluster by its minimum id."""
    # Tax ids with the same digits map to one node. Prefixing a 1 preserves leading zeros in the bigint cast.
    node_id = concat(lit("1"), digits_only("documento")).cast("bigint")
    creditor_names = (
        read_table(spark, source, "empenhos")
        .select(
            col("codigocredor").alias("documento"),
            null_if_empty(null_if_marker("nomecredor")).alias("name"),
        )
        .where(is_tax_id("documento"))
        .distinct()
    )
    creditor_names = materialize(
        creditor_names.withColumn("node", node_id), "creditor-names"
    )
    components = connected_components(
        edges_by_shared_value(creditor_names, "node", "name")
    )
    component_id = coalesce("component", "node").alias("component")
    members = lookup_join(creditor_names, components, "node", "left").select(
        "documento", component_id
    )
    members = materialize(members.distinct(), "members")
    groups = members.groupBy("component").agg(
        F.min("documento").alias("grupo"), count("*").alias("tamanho_grupo")
    )
    return lookup_join(members, groups, "component").drop("component")


def unit_creditor_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the bipartite graph of units and creditors, with edges weighted by posted amount."""
    totals = _aggregate_posted_totals(
        read_table(spark, source, "empenhos").where(col("valor") > 0)
    )
    return bipartite_pagerank(
        totals.select("codigo_ug", "documento", "total_empenhado"), iterations, damping
    ).select(
        when(col("is_hub"), "unidade").otherwise("credor").alias("tipo"),
        col("node").alias("codigo"),
        col("degree").alias("vizinhos"),
        col("score").alias("pontuacao"),
    )


def _aggregate_posted_totals(commitments: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the count and total of posted commitments by unit, creditor and ``group_cols``."""
    posted = commitments.where(is_posted() & has_unit() & has_creditor())
    return (
        deduplicate_by_id(posted, "codigoug", "codigocredor", "valor", *group_cols)
        .groupBy(
            col("codigoug").alias("codigo_ug"),
            *group_cols,
            col("codigocredor").alias("documento")
        )
        .agg(
            count("*").alias("qtd_empenhos"),
            money_sum("valor").alias("total_empenhado"),
        )
    )
