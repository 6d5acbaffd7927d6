"""File operations that PySpark does not expose, for any Hadoop-compatible file system."""

from collections.abc import Iterable, Iterator
from contextlib import closing
from posixpath import basename, dirname
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(root).toString()
        self._temporary: set[str] = set()
        self._made_parents: set[str] = set()

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name``."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """List a subdirectory in sorted order, excluding hidden and marker files; empty if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def data_files(self, name: str) -> dict[str, int]:
        """Map each file at or below ``name`` to its size in bytes, excluding hidden and marker files."""
        return {file: status.getLen() for file, status in self._walk(name)}

    def has_rows(self, name: str) -> bool:
        """Return whether any Parquet file under ``name`` has rows. Reads only footers, up to the first non-empty file."""
        parquet = self._jvm.org.apache.parquet.hadoop
        for _, status in self._walk(name):
            input_file = parquet.util.HadoopInputFile.fromStatus(
                status, self._fs.getConf()
            )
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                if reader.getRecordCount():
                    return True
        return False

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        parent, _, _ = name.rpartition("/")
        temp_file = f"{parent}/.{uuid4().hex}"
        with closing(self._fs.create(self._at(temp_file), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.rename(temp_file, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def make_folder(self, name: str) -> None:
        """Create a subdirectory and its parents if they do not exist."""
        self._fs.mkdirs(self._at(name))

    def temporary_name(self, prefix: str) -> str:
        """Generate a random subdirectory name and register it for cleanup by ``discard_temporary``."""
        name = prefix + uuid4().hex[:16]
        if dirname(name) and not self.exists(dirname(name)):
            self._made_parents.add(dirname(name))
        self._temporary.add(name)
        return name

    def discard_temporary(self, paths: Iterable[str] | None = None) -> None:
        """Delete the subdirectories that this instance registered with ``temporary_name``, never any other data.

        ``paths`` limits deletion to some of those directories, or to files inside them; other paths are ignored.
        """
        temp_prefixes = tuple(f"{name}/" for name in self._temporary.copy())
        for name in self._temporary.copy() if paths is None else paths:
            if f"{name}/".startswith(temp_prefixes) and ".." not in name.split("/"):
                self._fs.delete(self._at(name), True)
                self._temporary.discard(name)
                parent = dirname(name)
                if (
                    parent in self._made_parents
                    and self.exists(parent)
                    and not self._fs.listStatus(self._at(parent))
                ):
                    self._fs.delete(self._at(parent), False)

    def _walk(self, name: str) -> Iterator[tuple[str, JavaObject]]:
        for status in self._fs.listStatus(self._at(name)):
            relative_path = (
                status.getPath().toString().removeprefix(f"{self.location}/")
            )
            if not basename(relative_path).startswith(("_", ".")):
                yield from (
                    self._walk(relative_path)
                    if status.isDirectory()
                    else [(relative_path, status)]
                )

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
