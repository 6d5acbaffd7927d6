"""Running totals, ranks and medians over groups of any size.

A plain window sorts each group in a single task. Here the rows are range-partitioned into roughly equal sizes,
the window runs within each partition, and the group's sums from other partitions are added as offsets. Only the
first and last group of a partition can cross its boundaries, so the offset table has at most two rows per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from spendmart.operators.joins import lookup_join
from spendmart.sources.scratch import materialize

_SLICE_KEY = ("_range", "_group")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    **amounts: Column,
) -> DataFrame:
    """Add the inclusive running total ``<name>_so_far`` and the group total ``<name>_total`` for each amount.

    ``order_by`` must uniquely order the rows within a group, and the amounts must not be null.
    """
    with_offsets = _with_slice_offsets(df, group_cols, order_by, amounts)
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name, amount in amounts.items():
        totals.append(
            (F.sum(amount).over(running_window) + zeroifnull(f"_{name}_before")).alias(
                f"{name}_so_far"
            )
        )
        totals.append(
            coalesce(f"_{name}_total", F.sum(amount).over(full_window)).alias(
                f"{name}_total"
            )
        )
    return with_offsets.select(*df.columns, *totals)


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a greater ``value_col``. Nulls rank last.

    The distinct values are ranked using their counts and joined back, so tied rows need not share a partition.
    """
    # Wrap the join key in a struct to make the join null-safe.
    df = materialize(
        df.withColumn("_tie", struct(*group_cols, value_col)), "ranked-rows"
    )
    value_counts = (
        df.groupBy("_tie").agg(F.count("*").alias("_tied")).select("*", "_tie.*")
    )
    running_counts = with_running_totals(
        value_counts, group_cols, [desc(value_col)], tied=col("_tied")
    )
    ranks = running_counts.select(
        "_tie", (col("tied_so_far") - col("_tied") + 1).alias(rank_col)
    )
    return lookup_join(df, ranks, "_tie").drop("_tie")


def lower_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's row count (``rows``) and exact lower ``median``: the smallest value that covers half of the rows."""
    count = col("count")
    running_count = col("count_so_far")
    total = col("count_total")
    return (
        with_running_totals(
            df.groupBy(*group_cols, value_col).count(),
            group_cols,
            [asc(value_col)],
            count=count,
        )
        .where((2 * running_count >= total) & (2 * (running_count - count) < total))
        .select(*group_cols, total.alias("rows"), col(value_col).alias("median"))
    )


def _with_slice_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    # Materialize because range boundaries are sampled and could change on recomputation.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    # Wrap the group columns in a struct to make the join below null-safe.
    partitioned = partitioned.withColumn(
        "_group", struct(*group_cols) if group_cols else lit(0)
    )

    slice_totals = partitioned.groupBy(*_SLICE_KEY).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_totals.select(
        *_SLICE_KEY,
        F.count("*").over(full_window).alias("_slices"),
        *[
            F.sum(name).over(preceding_window).alias(f"_{name}_before")
            for name in amounts
        ],
        *[F.sum(name).over(full_window).alias(f"_{name}_total") for name in amounts],
    ).where(col("_slices") > 1)
    return partitioned.join(broadcast(offsets), list(_SLICE_KEY), "left")
