"""Building blocks for upserts on immutable files: finding new rows, applying updates and assigning surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    when,
    xxhash64,
)

from spendmart.functions.columns import any_of
from spendmart.operators.sizing import is_known_empty

# A 32-bit key allows 2 ** 31 rows, so each bucket has to number at most about eight million.
SURROGATE_KEY_BUCKETS = 256


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``."""
    return incoming.join(existing.select(*key_cols), list(key_cols), "left_anti")


def filter_to_id_range(
    existing: DataFrame, id_col: str, incoming_ids: DataFrame
) -> DataFrame:
    """Filter ``existing`` to the min/max range of ``incoming_ids``. Ids increase over time, so this skips data from old loads."""
    if is_known_empty(existing):
        return existing
    # Literal bounds are pushed down to the Parquet reader; subqueries would not be.
    min_id, max_id = incoming_ids.toDF("id").agg(F.min("id"), F.max("id")).first()
    return existing.where(col(id_col).between(min_id, max_id))


def apply_updates(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    overwrite_cols: Sequence[str],
    coalesce_cols: Sequence[str] = (),
) -> DataFrame:
    """Return all existing rows, updated where the key matches ``incoming``, which must have one row per key.

    ``overwrite_cols`` take the incoming value even if it is null; ``coalesce_cols`` take it
    only if it is not null. All other columns are unchanged.
    """
    joined = _join_incoming(
        existing, incoming, key, [*overwrite_cols, *coalesce_cols], "left"
    )
    return joined.withColumns(
        _build_update_columns(overwrite_cols, coalesce_cols)
    ).select(*existing.columns)


def find_outdated_rows(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    overwrite_cols: Sequence[str],
    coalesce_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the existing rows that ``apply_updates`` would change."""
    has_changes = any_of(
        ~value.eqNullSafe(col(name))
        for name, value in _build_update_columns(overwrite_cols, coalesce_cols).items()
    )
    return (
        _join_incoming(
            existing, incoming, key, [*overwrite_cols, *coalesce_cols], "inner"
        )
        .where(has_changes)
        .drop("_offer")
    )


def with_surrogate_keys(
    df: DataFrame, key: str, natural_key: str, existing: DataFrame
) -> DataFrame:
    """Assign new dimension rows unique 32-bit surrogate keys greater than every existing key.

    Rows are hashed into buckets that are numbered independently, and the sequences are interleaved. This avoids a
    global sort, leaves only small gaps, and is deterministic across task retries.
    Key overflow fails the write.
    """
    bucket = pmod(xxhash64(natural_key), lit(SURROGATE_KEY_BUCKETS))
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(natural_key))
        .cast("bigint")
        - 1
    )
    surrogate_key = (
        next_surrogate_key(existing, key) + row_index * SURROGATE_KEY_BUCKETS + bucket
    ).try_cast("int")
    return df.withColumn(
        key, coalesce(surrogate_key, raise_error(f"{key} has run out of 32-bit keys"))
    )


def next_surrogate_key(existing: DataFrame, key: str) -> Column:
    """Return the maximum existing key plus one, or 1 for an empty table."""
    if is_known_empty(existing):
        return lit(1)
    return coalesce(existing.agg(F.max(key)).scalar().cast("bigint") + 1, lit(1))


def _join_incoming(
    existing: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str], how: str
) -> DataFrame:
    return existing.join(
        incoming.select(key, struct(*columns).alias("_offer")), key, how
    )


def _build_update_columns(
    overwrite_cols: Sequence[str], coalesce_cols: Sequence[str]
) -> dict[str, Column]:
    incoming_row = col("_offer")
    return {
        **{
            name: when(incoming_row.isNotNull(), incoming_row[name]).otherwise(
                col(name)
            )
            for name in overwrite_cols
        },
        **{name: coalesce(incoming_row[name], name) for name in coalesce_cols},
    }
