"""Skew-resistant equi-joins and join cardinality profiling.

The right side is broadcast only after a size check. If it is too large, the joins first profile the key
distribution and salt the hot keys, so pass stored or materialized tables rather than expensive query plans.
Salt buckets are derived from ``row_salt``, so a retried task assigns each row to the same bucket.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from spendmart.operators.rows import row_salt
from spendmart.operators.sizing import fits_broadcast, get_shuffle_partitions
from spendmart.sources.scratch import materialize

# Keys outside the top 100 each hold under 1% of the rows and are left to adaptive query execution (AQE).
MAX_HOT_KEYS = 100
TILE_ROWS = 1_000
# A join with at most this fan-out can keep its input partitioning.
MAX_UNSALTED_FAN_OUT = 8
MAX_TILES_PER_SIDE = 4_096


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` that has one or a few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If the lookup table is too large to
    broadcast, each hot key (including null) is salted into a number of buckets proportional to its
    frequency, and the lookup rows for that key are replicated to every bucket.
    """
    return apply_lookups(df, [(lookup_df, on, how)])


def apply_lookups(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, str | Sequence[str], str]],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Apply several ``(lookup_df, on, how)`` joins on columns of ``df``, detecting all hot keys in one pass.

    If ``df`` is expensive to compute, ``keys_like`` can be a cheaper table with a similar key distribution to profile instead.
    """
    join_specs = [
        (lookup_df, (on,) if isinstance(on, str) else tuple(on), how)
        for lookup_df, on, how in lookups
    ]
    broadcast_flags = [fits_broadcast(lookup_df) for lookup_df, _, _ in join_specs]
    shuffle_keys = [
        on
        for (_, on, _), can_broadcast in zip(join_specs, broadcast_flags, strict=True)
        if not can_broadcast
    ]
    bucket_counts = _hot_key_bucket_counts(
        df if keys_like is None else keys_like, shuffle_keys
    )
    if bucket_counts:
        df = df.withColumn("_salt", row_salt(df))
    for (lookup_df, on, how), can_broadcast in zip(
        join_specs, broadcast_flags, strict=True
    ):
        if can_broadcast:
            df = df.join(broadcast(lookup_df), list(on), how)
        elif on in bucket_counts:
            salted = df.withColumn("_part", _assign_salt_bucket(bucket_counts[on]))
            df = salted.join(
                lookup_df.withColumn("_part", _explode_salt_buckets(bucket_counts[on])),
                [*on, "_part"],
                how,
            ).drop("_part")
        else:
            df = df.join(lookup_df, list(on), how)
    return df.drop("_salt") if bucket_counts else df


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_rows: int = TILE_ROWS,
    left_salt: Column | None = None,
) -> DataFrame:
    """Inner join two DataFrames whose join keys may repeat on both sides.

    Broadcast and AQE decisions use input size, so they miss keys with small input but huge output. This join
    measures the fan-out first. If it is large, both sides are repartitioned to an explicit partition count, and any
    key with more than ``tile_rows`` squared matches is salted into a grid of tiles. ``left_salt`` can distinguish
    duplicate left rows that no longer come directly from a file scan.
    """
    on = list(on)
    key_counts = count_rows_per_key(left, right, on).dropna()
    pair_count = col("left").cast("double") * col("right")
    max_pairs, output_rows, input_rows = key_counts.agg(
        *map(zeroifnull, [F.max(pair_count), F.sum(pair_count), F.sum("left")])
    ).first()
    if (
        max_pairs <= tile_rows**2
        and output_rows <= tile_rows**2 + MAX_UNSALTED_FAN_OUT * input_rows
    ):
        return left.join(broadcast(right) if fits_broadcast(right) else right, on)

    def tile_count(side: str) -> Column:
        return least(ceil(col(side) / tile_rows), lit(MAX_TILES_PER_SIDE)).alias(
            f"_{side}_tiles"
        )

    hot_key_tiles = materialize(
        key_counts.where(pair_count > tile_rows**2).select(
            *on, tile_count("left"), tile_count("right")
        ),
        "heavy-keys",
    )
    tile_cols = ["_left_tile", "_right_tile"]

    def assign_tiles(
        df: DataFrame, salt: Column | None, side: str, other_side: str
    ) -> DataFrame:
        salted = df.withColumn("_row", row_salt(df) if salt is None else salt)
        with_tile_counts = lookup_join(salted, hot_key_tiles, on, "left").fillna(
            1, ["_left_tiles", "_right_tiles"]
        )
        return with_tile_counts.select(
            *df.columns,
            pmod("_row", f"_{side}_tiles").cast("int").alias(f"_{side}_tile"),
            _explode_salt_buckets(col(f"_{other_side}_tiles")).alias(
                f"_{other_side}_tile"
            ),
        ).repartition(get_shuffle_partitions(df), *on, *tile_cols)

    return (
        assign_tiles(left, left_salt, "left", "right")
        .join(assign_tiles(right, None, "right", "left"), on + tile_cols)
        .drop(*tile_cols)
    )


def join_within_days(
    start_df: DataFrame,
    end_df: DataFrame,
    on: Sequence[str],
    start_date_col: str,
    end_date_col: str,
    max_days: int,
) -> DataFrame:
    """Inner join rows with equal keys whose ``end_date_col`` is 0 to ``max_days`` days after ``start_date_col``.

    Dates are grouped into bins the width of that range, and the bin is added to the join key. A row is compared
    only with its own bin and the next, which avoids comparing it with the key's entire history.
    """

    def date_bin(day: Column) -> Column:
        return floor(day / (max_days + 1))

    start = unix_date(start_date_col)
    end = unix_date(end_date_col)
    binned = start_df.withColumn(
        "_stretch", explode(sequence(date_bin(start), date_bin(start + max_days)))
    )
    pairs = join_many_to_many(
        binned, end_df.withColumn("_stretch", date_bin(end)), [*on, "_stretch"]
    )
    return pairs.where((end - start).between(0, max_days)).drop("_stretch")


def count_rows_per_key(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_weight: str | None = None
) -> DataFrame:
    """Count the ``left`` and ``right`` rows for every key on either side, using a single shuffle."""
    left_count = col(left_weight) if left_weight else lit(1)
    combined = left.select(
        *on, left_count.alias("left"), lit(0).alias("right")
    ).unionByName(right.select(*on, lit(0).alias("left"), lit(1).alias("right")))
    return combined.groupBy(*on).agg(
        F.sum("left").alias("left"), F.sum("right").alias("right")
    )


def join_profile(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_weight: str | None = None
) -> DataFrame:
    """Return one row with the input, output and unmatched row counts of an inner join, without running the join.

    It multiplies row counts per key, so the cost is independent of the join's fan-out.
    ``left_weight`` names a column with the number of rows that each left row represents.
    """
    return join_profile_from_counts(
        count_rows_per_key(left, right, on, left_weight), on
    )


def join_profile_from_counts(key_counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Compute the ``join_profile`` from a table with one row per key and its ``left`` and ``right`` row counts."""
    has_null_key = array_contains(array(*[col(name).isNull() for name in on]), True)
    pair_count = when(has_null_key, 0).otherwise(col("left") * col("right"))
    return key_counts.agg(
        F.sum("left").alias("linhas_esquerda"),
        F.sum("right").alias("linhas_direita"),
        F.sum(pair_count).alias("linhas_saida"),
        F.sum(when(pair_count == 0, col("left"))).alias("sem_par_esquerda"),
        F.sum(when(pair_count == 0, col("right"))).alias("sem_par_direita"),
        F.max(pair_count).alias("maior_saida_por_chave"),
    ).fillna(0)


def _assign_salt_bucket(num_buckets: Column) -> Column:
    return when(num_buckets > 1, pmod("_salt", num_buckets)).otherwise(0).cast("int")


def _explode_salt_buckets(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), (num_buckets - 1).cast("int")))


def _hot_key_bucket_counts(
    df: DataFrame, join_keys: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], Column]:
    """Map each join key that has hot values to an expression for the number of salt buckets per value."""
    if not join_keys:
        return {}
    sketches = [
        call_function(
            "approx_top_k", xxhash64(*on), lit(MAX_HOT_KEYS), lit(5 * MAX_HOT_KEYS)
        )
        for on in join_keys
    ]
    total, *top_values_per_key = df.agg(F.count("*"), *sketches).first()
    num_partitions = get_shuffle_partitions(df)
    bucket_counts = {}
    for on, top_values in zip(join_keys, top_values_per_key, strict=True):
        hot_values = {
            value: math.ceil(2 * num_partitions * count / total)
            for value, count in top_values
            if 2 * num_partitions * count > total
        }
        if hot_values:
            buckets_by_hash = map_from_arrays(
                lit(list(hot_values)).cast("array<bigint>"),
                lit(list(hot_values.values())),
            )
            # Cast before hashing: the hash depends on the data type, which may be wider or narrower on the other side of the join.
            cast_keys = [
                col(name).try_cast(df.schema[name].dataType.simpleString())
                for name in on
            ]
            bucket_counts[on] = coalesce(
                try_element_at(buckets_by_hash, xxhash64(*cast_keys)), lit(1)
            )
    return bucket_counts
