"""Co-occurrence analysis of products on invoices and classifiers on commitments."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from spendmart.functions.commitments import (
    CLASSIFIER_NAME,
    CLASSIFIER_TYPE,
    classifiers,
)
from spendmart.operators.itemsets import frequent_sets
from spendmart.operators.rows import deduplicate_by_id, with_computed_columns
from spendmart.operators.sizing import repartition_if_small
from spendmart.sources.scratch import materialize
from spendmart.sources.tables import Source, read_for_parsing, read_table


def frequent_product_sets(
    spark: SparkSession, source: Source, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Find sets of products sold together on at least ``min_baskets`` invoices, with their support and lift."""
    sold_items = read_table(spark, source, "item_nota_fiscal").where(
        col("quantidade") > 0
    )
    basket_items = sold_items.select(
        col("id_nota_fiscal").alias("basket"), col("id_produto").alias("item")
    )
    basket_items = materialize(basket_items.dropna().distinct(), "baskets")
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    itemset_size = size("items")
    return frequent_sets(basket_items, min_baskets, max_size).select(
        col("items").alias("produtos"),
        itemset_size.alias("tamanho"),
        col("baskets").alias("cestas"),
        (col("baskets") / basket_count).alias("suporte"),
        (
            col("baskets") * F.pow(basket_count, itemset_size - 1) / col("item_baskets")
        ).alias("lift"),
    )


def classifier_cooccurrence(
    spark: SparkSession, source: Source, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Compute lift for classifier pairs of different types found on at least ``min_share`` of tagged commitments.

    A pair can only be frequent if both classifiers are (Apriori pruning), so only frequent classifiers are paired.
    Regardless of table size, their number is at most the average tag count per commitment divided by ``min_share``.
    """
    commitments = read_for_parsing(spark, source)
    labels = transform(
        classifiers(commitments, CLASSIFIER_NAME),
        lambda tag: concat(tag[CLASSIFIER_TYPE], lit(":"), tag[CLASSIFIER_NAME]),
    )
    tagged = deduplicate_by_id(
        commitments, labels=array_distinct(array_compact(labels))
    ).where(size("labels") > 0)
    tagged = materialize(tagged, "tags")
    tagged_count = tagged.count()
    is_frequent = col("count") >= math.ceil(tagged_count * min_share)

    exploded_labels = tagged.select(explode("labels").alias("label"))
    frequent_counts = materialize(
        exploded_labels.groupBy("label").count().where(is_frequent), "common-tags"
    )
    frequent_labels = [label for (label,) in frequent_counts.select("label").collect()]
    # Pair frequent classifiers within each commitment's row, using hashes because they aggregate faster than strings.
    label_hashes = transform(
        F.filter("labels", lambda label: label.isin(frequent_labels)),
        lambda label: xxhash64(label),
    )
    pairs = (
        with_computed_columns(
            repartition_if_small(tagged, "id"), numbers=sort_array(label_hashes)
        )
        .select("numbers", posexplode("numbers").alias("position", "one"))
        .select(
            "one",
            explode(F.slice("numbers", col("position") + 2, size("numbers"))).alias(
                "other"
            ),
        )
        .groupBy("one", "other")
        .count()
        .where(is_frequent)
    )

    label_parts = split("label", ":", 2)
    tag = struct(
        label_parts[0].cast("int").alias("tipo"),
        label_parts[1].alias("valor"),
        col("count").alias("qtd"),
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            frequent_counts.select(
                xxhash64("label").alias(side), tag.alias(f"{side}_tag")
            ),
            side,
        )
    a = least("one_tag", "other_tag")
    b = greatest("one_tag", "other_tag")
    return pairs.where(a["tipo"] != b["tipo"]).select(
        a["tipo"].alias("tipo_a"),
        a["valor"].alias("valor_a"),
        b["tipo"].alias("tipo_b"),
        b["valor"].alias("valor_b"),
        col("count").alias("qtd_ambos"),
        a["qtd"].alias("qtd_a"),
        b["qtd"].alias("qtd_b"),
        (col("count") / a["qtd"] * tagged_count / b["qtd"]).alias("lift"),
    )
