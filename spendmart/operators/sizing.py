"""Size estimates for choosing join and partitioning strategies."""

from pyspark.sql import DataFrame

# Spark's minimum split size is 4 MB, so inputs below this threshold are read by fewer than eight tasks.
SMALL_INPUT_BYTES = 32 * 1024 * 1024
SMALL_INPUT_SETTING = "spark.spendmart.smallInputBytes"
ROWS_PER_PARTITION = 1_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a table on disk."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the optimized plan proves the DataFrame is empty, without running a job."""
    max_rows = df._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. AQE doesn't coalesce a ``repartition`` that passes it explicitly."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_cache_partitions(df: DataFrame) -> int:
    """Return the partition count for caching a stored table: at least one per core, since AQE can't resize it."""
    return max(
        df.count() // ROWS_PER_PARTITION + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before work that is expensive relative to its input size.

    Inputs of ``SMALL_INPUT_BYTES`` or more are returned unchanged, which bounds the skew a hot key can cause.
    The threshold can be overridden per session with the ``SMALL_INPUT_SETTING`` config key.
    """
    if estimate_size_bytes(df) >= int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    ):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
