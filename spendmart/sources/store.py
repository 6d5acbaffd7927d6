"""Parquet table store with atomic multi-table commits.

Data files are immutable. Each write goes to a new directory, and a small numbered JSON manifest, the
*release*, lists the directories or files that make up every table. A change becomes visible only when the next
manifest is created, so readers never see a partial load and a failed job needs no cleanup::

    <location>/_releases/7.json
    <location>/dim_credor/7-<job>-1/<attempt>/part-....parquet
    <location>/fato_empenho/7-<job>-1/<attempt>/ano_exercicio=2024/part-....parquet

Concurrency control is optimistic: if two writers change the same table, the second to publish is rejected.
This requires a file system with atomic renames. On object stores, run one writer at a time.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Collection
from functools import lru_cache
from posixpath import basename
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from spendmart.sources.definitions import Table
from spendmart.sources.files import Folder

# Staging data is short-lived. Low-level zstd keeps it small at a lower cost than dictionary encoding.
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


class WriteConflictError(Exception):
    """Raised when a concurrent writer changed a table that the draft also changed."""


class InputChangedError(Exception):
    """Raised when a named job is resumed with different input than its interrupted run."""


class TableStore:
    """A set of versioned tables under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._known_release = max(
            map(_parse_leading_number, self.folder.children("_releases")), default=0
        )
        # Data directories are immutable, so their file listings can be cached.
        self.open = lru_cache(maxsize=32)(self._open)

    def latest(self) -> "Release":
        """Return the latest release, or an empty release 0 if nothing has been published."""
        number = self._known_release
        while self.folder.exists(_release_file_path(number + 1)):
            number += 1
        self._known_release = number
        return Release(
            self,
            number,
            (
                json.loads(self.folder.read_text(_release_file_path(number)))
                if number
                else {}
            ),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later releases do not affect the result."""
        return self.latest().read(table)

    def draft(self, job: str | None = None) -> "Draft":
        """Start a draft of the next release.

        If a draft with the same ``job`` name was interrupted since the last release, its completed writes
        are reused rather than repeated. ``Draft.expect_input`` verifies that the input has not changed.
        """
        if job is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", job):
            raise ValueError(
                f"A job name may only have letters, digits, '_', '.' and '-': {job!r}"
            )
        base = self.latest()
        resumable = job and not self.folder.exists(
            _abandoned_marker_path(base.number + 1, job)
        )
        return Draft(base, job if resumable else None)

    def unused_folders(self) -> list[str]:
        """List directories and files from earlier releases and failed writes that the latest release doesn't reference.

        Deletion is left to an operator, who can confirm that no job that started earlier is still running.
        """
        release, root = self.latest(), self.folder
        referenced_attempts = {
            (table, *folder.split("/")[:2])
            for table, entry in release.entries.items()
            for folder in entry["folders"]
        }
        written_attempts = [
            (table, step, attempt)
            for table in [*release.entries, "_staging"]
            for step in root.children(table)
            if _parse_leading_number(step) <= release.number
            for attempt in root.children(f"{table}/{step}")
        ]
        unused_paths = [
            "/".join(folder)
            for folder in written_attempts
            if folder not in referenced_attempts
        ]
        for table, step, attempt in sorted(referenced_attempts):
            manifest_paths = tuple(
                f"{table}/{folder}" for folder in release.entries[table]["folders"]
            )
            if (folder := f"{table}/{step}/{attempt}") not in manifest_paths:
                unused_paths += [
                    file
                    for file in root.data_files(folder)
                    if not file.startswith(manifest_paths)
                ]
        return list(map(root.path, unused_paths))

    def read_options(self, table: Table) -> dict[str, str]:
        """Return the reader options for partition discovery across the directories of multiple writes."""
        return {
            "basePath": self.folder.path(table.name),
            "ignoreInvalidPartitionPaths": "true",
        }

    def _open(self, table: Table, *folders: str) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        paths = [self.folder.path(f"{table.name}/{folder}") for folder in folders]
        df = (
            self.spark.read.schema(table.schema)
            .options(**self.read_options(table))
            .parquet(*paths)
        )
        # Spark puts the partition column last, so restore the declared column order.
        return df.to(table.schema) if table.partition_by else df


class Release:
    """A point-in-time snapshot of all tables."""

    def __init__(self, store: TableStore, number: int, entries: dict[str, dict]):
        self.store = store
        self.number = number
        self.entries = entries

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this release."""
        return table.name in self.entries

    def folders(self, table: Table) -> list[str]:
        """Return the table's data directories, relative to the table root."""
        return self.entries[table.name]["folders"] if self.has(table) else []

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it hasn't been written yet."""
        return self.store.open(table, *self.folders(table))

    def files(self, table: Table) -> dict[str, int]:
        """Map each data file's path, relative to the table root, to its size in bytes."""
        return {
            file: size
            for folder in self.folders(table)
            for file, size in self._files(table, folder).items()
        }

    def files_holding(
        self, table: Table, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the data files containing the rows selected by ``filter_rows``, which must preserve all columns."""
        files = self.files(table)
        if not files:
            return []
        path_suffix = substring_index("_metadata.file_path", "/", -2)
        matched_files_df = (
            filter_rows(self.read(table).withColumn("_file", path_suffix))
            .select("_file")
            .distinct()
        )
        suffixes = tuple(suffix for (suffix,) in matched_files_df.collect())
        return [file for file in files if file.endswith(suffixes)]

    def retired_key(self, table: Table) -> int:
        """Return the key high-water mark last recorded by ``Draft.retire_keys``, or 0 if there is none."""
        return self.entries.get(table.name, {}).get("retired_key", 0)

    def _files(self, table: Table, folder: str) -> dict[str, int]:
        file_sizes = self.store.folder.data_files(f"{table.name}/{folder}")
        return {
            file.removeprefix(f"{table.name}/"): size
            for file, size in file_sizes.items()
        }


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until ``publish``.

    Threads may concurrently write different tables, or replace different files of the same table.
    """

    def __init__(self, base: Release, job: str | None):
        super().__init__(base.store, base.number + 1, dict(base.entries))
        self._base = base
        self._is_named = job is not None
        self._job = job or uuid4().hex[:12]
        self._writes = Counter()
        self._lock = Lock()
        self._staging = Folder(self.store.spark, self.store.folder.path("_staging"))

    def expect_input(self, compute_fingerprint: Callable[[], str]) -> None:
        """Record a named job's input fingerprint, or raise ``InputChangedError`` if its interrupted run's differs."""
        if self._is_named:
            root = self.store.folder
            fingerprint_path = f"_inputs/{self.number}-{self._job}"
            fingerprint = compute_fingerprint()
            if not root.exists(fingerprint_path):
                root.create_text(fingerprint_path, fingerprint)
            elif root.read_text(fingerprint_path) != fingerprint:
                raise InputChangedError(
                    f"The job {self._job!r} was started on other input. Run it under a new name."
                )

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.store.folder.make_folder(table.name)
        self._record(table, self.folders(table))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``, which may be derived from the table itself."""
        self._record(table, self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing data and return the written rows. Empty input adds no directory."""
        new_folders = self._write(table, df)
        self._record(table, self.folders(table) + new_folders)
        return self.store.open(table, *new_folders)

    def replace_files(
        self, table: Table, files: Collection[str], df: DataFrame
    ) -> DataFrame:
        """Replace the given data files with ``df``, keep the other files, and return the written rows."""
        new_folders = self._write(table, df)
        replaced_files = set(files)
        retained_paths = []
        with self._lock:
            for folder in self.folders(table):
                folder_files = self._files(table, folder)
                retained_paths += (
                    [folder]
                    if replaced_files.isdisjoint(folder_files)
                    else [file for file in folder_files if file not in replaced_files]
                )
            self._record(table, retained_paths + new_folders)
        return self.store.open(table, *new_folders)

    def retire_keys(self, table: Table, max_key: int) -> None:
        """Record ``max_key`` as the high-water mark of assigned keys, even if their rows are later deleted."""
        self.entries[table.name] = {**self.entries[table.name], "retired_key": max_key}

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_partitions = [
            partition
            for folder in self._write(table, df)
            for partition in self._partitions(table, folder)
        ]
        replaced_names = set(map(basename, new_partitions))
        existing_partitions = [
            partition
            for folder in self.folders(table)
            for partition in self._partitions(table, folder)
        ]
        self._record(
            table,
            [
                partition
                for partition in existing_partitions
                if basename(partition) not in replaced_names
            ]
            + new_partitions,
        )

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write staging data that a restarted job can reuse. It is readable until this draft is published."""
        step = f"{self._next_step(f'_staging/{name}')}-{name}"
        attempt = _find_successful_attempt(self._staging, step)
        folder = (
            f"{step}/{attempt}" if attempt else self._staging.temporary_name(f"{step}/")
        )
        if not attempt:
            df.write.options(**_STAGING_WRITE_OPTIONS).parquet(
                self._staging.path(folder)
            )
        return self.store.spark.read.schema(df.schema).parquet(
            self._staging.path(folder)
        )

    def publish(self) -> None:
        """Commit all writes atomically, preserving concurrent changes to other tables."""
        changed_entries = {
            name: entry
            for name, entry in self.entries.items()
            if entry != self._base.entries.get(name)
        }
        latest = self.store.latest()
        conflicts = [
            name
            for name in changed_entries
            if latest.entries.get(name) != self._base.entries.get(name)
        ]
        if conflicts:
            raise WriteConflictError(
                f"changed since release {self._base.number}: {', '.join(conflicts)}"
            )
        self.number, self.entries = latest.number + 1, latest.entries | changed_entries
        manifest = json.dumps(self.entries, ensure_ascii=False, indent=1)
        self.store.folder.create_text(_release_file_path(self.number), manifest)
        self._staging.discard_temporary()

    def abandon(self) -> None:
        """Abort the draft permanently, so that rerunning the same job name with corrected input starts from scratch."""
        self.store.folder.make_folder(_abandoned_marker_path(self.number, self._job))
        self._staging.discard_temporary()

    def _record(self, table: Table, folders: list[str]) -> None:
        definition = {
            "description": table.description,
            "schema": table.schema.jsonValue(),
        }
        self.entries[table.name] = {
            **self.entries.get(table.name, {}),
            **definition,
            "folders": folders,
        }

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        """Write ``df`` and return its output directory in a list, or an empty list if it has no rows."""
        root = self.store.folder
        step = self._next_step(table.name)
        if attempt := _find_successful_attempt(root, f"{table.name}/{step}"):
            return [f"{step}/{attempt}"]
        folder = root.temporary_name(f"{table.name}/{step}/")
        writer = table.conform(df).write.options(**table.write_options)
        writer.parquet(root.path(folder), partitionBy=table.partition_by)
        if root.has_rows(folder):
            return [folder.removeprefix(f"{table.name}/")]
        root.discard_temporary([folder])
        return []

    def _partitions(self, table: Table, folder: str) -> list[str]:
        """List the partition directories under ``folder``, or ``folder`` itself if it is already a partition."""
        if "=" in basename(folder):
            return [folder]
        return [
            f"{folder}/{partition}"
            for partition in self.store.folder.children(f"{table.name}/{folder}")
        ]

    def _next_step(self, target: str) -> str:
        """Return a name for the next write to ``target`` that is stable across reruns of the job."""
        with self._lock:
            self._writes[target] += 1
            return f"{self.number}-{self._job}-{self._writes[target]}"


def _find_successful_attempt(root: Folder, step: str) -> str | None:
    return next(
        (
            name
            for name in root.children(step)
            if root.exists(f"{step}/{name}/_SUCCESS")
        ),
        None,
    )


def _parse_leading_number(name: str) -> int:
    return int(re.match("[0-9]*", name)[0] or 0)


def _release_file_path(number: int) -> str:
    return f"_releases/{number}.json"


def _abandoned_marker_path(number: int, job: str) -> str:
    return f"_abandoned/{number}-{job}"
