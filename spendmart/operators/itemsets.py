"""Exact level-wise (Apriori-style) mining of frequent itemsets up to a maximum size.

MLlib's FP-growth has no size limit, so a few large, similar baskets make it enumerate exponentially many
itemsets. Here a k-itemset is only a candidate in a basket that contains two frequent (k-1)-itemsets
differing in their last item. Infrequent items and itemsets are never extended.

The largest baskets are excluded from candidate generation. There are fewer of them than the minimum support, so every
frequent itemset also occurs in a regular basket. A per-item bitmask of the large baskets adds them to the support count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    desc,
    lit,
    when,
)

from spendmart.operators.joins import join_many_to_many, lookup_join
from spendmart.operators.rows import union_all
from spendmart.operators.sizing import repartition_if_small
from spendmart.sources.scratch import materialize

_MASK_BITS = 62


def frequent_sets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return the itemsets of 2 to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    ``basket_items`` is a materialized table of distinct, non-null ``(basket, item)`` rows. The result has ``items``
    (sorted ascending), ``baskets`` (the support count) and ``item_baskets`` (the product of the items' own support counts).
    """
    basket_sizes = basket_items.groupBy("basket").count()
    large_baskets = [
        row.basket
        for row in basket_sizes.orderBy(desc("count"), "basket").take(
            min(min_baskets - 1, _MASK_BITS)
        )
    ]
    is_large = col("basket").isin(large_baskets)
    bit_position = array_position(lit(large_baskets), col("basket")).cast("int")
    basket_bit = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    items = basket_items.groupBy("item").agg(
        count("*").cast("double").alias("item_baskets"),
        bit_or(when(is_large, basket_bit).otherwise(0)).alias("in_large"),
    )
    items = materialize(
        items.where(col("item_baskets") >= min_baskets), "frequent-items"
    )

    # One row per occurrence of a frequent itemset in a basket. The itemset is ``prefix_cols`` followed by ``item``.
    occurrences = lookup_join(basket_items.where(~is_large), items, "item").withColumn(
        "prefix_baskets", lit(1.0)
    )
    prefix_cols, results = [], []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(
            materialize(occurrences, "occurrences"), prefix_cols
        )
        prefix_cols = [*prefix_cols, f"item_{size - 1}"]
        item_cols = [*prefix_cols, "item"]
        support_counts = candidates.groupBy(*item_cols).agg(
            (count("*") + bit_count(F.max("in_large"))).alias("baskets"),
            F.max(col("prefix_baskets") * col("item_baskets")).alias("item_baskets"),
        )
        frequent = support_counts.where(col("baskets") >= min_baskets)
        if size < max_size:
            frequent = materialize(frequent, "frequent-sets")
            occurrences = lookup_join(
                candidates, frequent.select(*item_cols), item_cols, "left_semi"
            )
        results.append(
            frequent.select(array(*item_cols).alias("items"), "baskets", "item_baskets")
        )
    return union_all(results)


def _extend_itemsets(occurrences: DataFrame, prefix_cols: list[str]) -> DataFrame:
    """Self-join the occurrences on basket and prefix to generate candidate itemsets one item larger."""
    left_item_col = f"item_{len(prefix_cols) + 1}"
    left = repartition_if_small(occurrences, "basket").select(
        "basket",
        *prefix_cols,
        col("item").alias(left_item_col),
        col("in_large").alias("prefix_in_large"),
        (col("prefix_baskets") * col("item_baskets")).alias("prefix_baskets"),
    )
    return (
        join_many_to_many(
            left, occurrences.drop("prefix_baskets"), ["basket", *prefix_cols]
        )
        .where(col(left_item_col) < col("item"))
        .withColumn("in_large", col("in_large").bitwiseAND(col("prefix_in_large")))
        .drop("prefix_in_large")
    )
