"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spendmart.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_process_folders: dict[str, Folder] = {}
_active_folders: ContextVar[dict[str, Folder]] = ContextVar(
    "folders_in_use", default=_process_folders
)
_local_default: str | None = None


def set_local_scratch_dir(folder: str | None) -> None:
    """Set the fallback for local-mode sessions with no checkpoint directory. Clusters must configure their own."""
    global _local_default
    _local_default = folder


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``<checkpoint dir>/spendmart``."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    folders = _active_folders.get()
    if checkpoint_dir not in folders:
        folders.setdefault(checkpoint_dir, Folder(spark, f"{checkpoint_dir}/spendmart"))
    return folders[checkpoint_dir].path(
        folders[checkpoint_dir].temporary_name(f"{label}-")
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage and freezes the result. Unlike a checkpoint, it allows column pruning
    downstream and gives the optimizer accurate size statistics for broadcast decisions.
    """
    spark = df.sparkSession
    location = scratch_location(spark, label)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def discard_scratch() -> None:
    """Delete the scratch tables written by this process, or by the current ``scratch_scope``.

    Result DataFrames may still read from them, so save any results first.
    """
    for folder in _active_folders.get().values():
        folder.discard_temporary()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete only the scratch tables created within this scope on exit. Usable as a context manager or decorator."""
    token = _active_folders.set({})
    try:
        yield
    finally:
        discard_scratch()
        _active_folders.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    is_local = sc.master == "local" or sc.master.startswith("local[")
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or (is_local and _local_default)
    )
    if not folder:
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return folder
