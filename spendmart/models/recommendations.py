"""Product recommendations based on community detection in the customer-product graph.

A community (the ``taste`` column) is a set of products bought by the same customers. A product's score is the
probability that it is the customer's next purchase, assuming they pick a community in proportion to their purchase
history and then a product within it by popularity. All purchases have equal weight regardless of history length,
and no pairwise self-join of purchases is needed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from spendmart.operators.communities import bipartite_communities
from spendmart.operators.joins import lookup_join
from spendmart.operators.running import with_running_totals
from spendmart.sources.scratch import materialize
from spendmart.sources.tables import Source, read_table

# Smoothing prior: pseudo-purchases added to each customer's history, distributed by global popularity.
PRIOR_PURCHASES = 10


def product_recommendations(
    spark: SparkSession,
    source: Source,
    before: date = date(2025, 1, 1),
    per_customer: int = 5,
) -> DataFrame:
    """Return each customer's top-scoring unpurchased products, using sales dated earlier than ``before``.

    Scores follow popularity both within a community and outside all of a customer's communities. Scoring only the
    top unpurchased products of those rankings therefore gives the same result as scoring the whole catalog.
    """
    purchases = _read_customer_purchases(spark, source, before)
    products = _rank_products(purchases)
    history = materialize(
        lookup_join(purchases, products.drop("share", "taste_share"), "id_produto"),
        "owned",
    )
    purchase_count = count("*").over(Window.partitionBy("id_cliente"))
    history = history.drop("id_produto").withColumn("in_all", purchase_count)
    community_candidates = _top_unpurchased_products(
        history, products, ["taste", "taste_place"], per_customer
    )
    global_candidates = _top_unpurchased_products(
        history, products, ["place"], per_customer
    )

    # A global candidate in one of the customer's communities is also a community candidate, whose full score is higher.
    candidates = community_candidates.unionByName(
        global_candidates.withColumn("in_list", lit(0))
    )
    unnormalized_score = col("in_list") * col("taste_share") + PRIOR_PURCHASES * col(
        "share"
    )
    score = unnormalized_score / (col("in_all") + PRIOR_PURCHASES)
    rank = F.row_number().over(
        Window.partitionBy("id_cliente").orderBy(desc("pontuacao"), "place")
    )
    return (
        candidates.select("id_cliente", "id_produto", "place", score.alias("pontuacao"))
        .repartition("id_cliente")
        .groupBy("id_cliente", "id_produto", "place")
        .agg(F.max("pontuacao").alias("pontuacao"))
        .select("id_cliente", rank.alias("posicao"), "id_produto", "pontuacao")
        .where(col("posicao") <= per_customer)
    )


def _read_customer_purchases(
    spark: SparkSession, source: Source, before: date
) -> DataFrame:
    """Return the distinct product-customer pairs from sales dated earlier than ``before``."""
    invoices = (
        read_table(spark, source, "nota_fiscal")
        .where(isnotnull("id_cliente") & (col("data_venda") < before))
        .select(col("id").alias("id_nota_fiscal"), "id_cliente")
    )
    line_items = read_table(spark, source, "item_nota_fiscal").where(
        col("quantidade") > 0
    )
    sales = lookup_join(
        line_items.select("id_nota_fiscal", "id_produto").dropna(),
        invoices,
        "id_nota_fiscal",
    )
    return materialize(sales.select("id_produto", "id_cliente").distinct(), "purchases")


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Return each product's community, with its rank and share by buyer count, globally and within the community."""
    communities = bipartite_communities(purchases).toDF("id_produto", "taste")
    products = purchases.groupBy("id_produto").count().join(communities, "id_produto")
    buyer_count = col("count")
    order_by = [buyer_count.desc(), asc("id_produto")]
    for prefix, partition_cols in {"": [], "taste_": ["taste"]}.items():
        ranked = with_running_totals(
            products, partition_cols, order_by, ones=lit(1), buyers=buyer_count
        )
        rank = col("ones_so_far")
        share = buyer_count / col("buyers_total")
        products = ranked.select(
            *products.columns,
            rank.alias(f"{prefix}place"),
            share.alias(f"{prefix}share"),
        )
    return materialize(products.drop("count"), "products")


def _top_unpurchased_products(
    history: DataFrame, products: DataFrame, ranking_cols: list[str], top_n: int
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products per ranking, with their purchase count in it (``in_list``).

    The last of ``ranking_cols`` is the rank, and the others identify the ranking. Candidates that follow a customer's
    k-th purchased product have a rank of at most k + ``top_n``, so their ranks can be generated without a search.
    """

    def rank_range(start: Column, end: Column) -> Column:
        return when(start <= end, sequence(start, end)).otherwise(array())

    rank = col(ranking_cols[-1])
    window = Window.partitionBy("id_cliente", *ranking_cols[:-1])
    row_number, next_rank = (
        function.over(window.orderBy(rank)) for function in (F.row_number(), lead(rank))
    )
    ranked = history.withColumns(
        {"in_list": count("*").over(window), "turn": row_number, "following": next_rank}
    )
    ranks_before_first = rank_range(
        lit(1), when(col("turn") == 1, least(rank - 1, lit(top_n)))
    )
    ranks_after = rank_range(rank + 1, least(col("following") - 1, col("turn") + top_n))
    candidates = ranked.withColumn(
        ranking_cols[-1], explode(concat(ranks_before_first, ranks_after))
    )
    candidates = materialize(
        candidates.select("id_cliente", "in_all", "in_list", *ranking_cols),
        "candidates",
    )
    # Only top-ranked products are needed, and that subset can often be broadcast when the full catalog can't.
    top_products = materialize(
        products.join(
            candidates.select(*ranking_cols).distinct(), ranking_cols, "left_semi"
        ),
        "list-tops",
    )
    return lookup_join(candidates, top_products, ranking_cols)
