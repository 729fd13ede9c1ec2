"""Manage paths, marker files and small metadata files on any Spark file system. Does not read or write table data."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

# Paths named and created by this process. No other paths are ever deleted.
_OWN_PATHS: set[str] = set()


class Folder:
    """A folder, which need not exist yet, on any Hadoop file system."""

    BACKUPS = "_backups"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self / name)

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._fs.makeQualified(self._entry(name)).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children."""
        statuses = self._fs.listStatus(self._entry("")) if self.has("") else []
        if not statuses:
            return []
        # Fetch the listing as a single string, {path,path,...}, to avoid one JVM call per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        parent = paths[0].toString().rpartition("/")[0]
        return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])

    def count_data_files(self, name: str) -> int:
        """Count the Parquet files directly in a subfolder."""
        return len(self._fs.globStatus(self._entry(f"{name}/*.parquet")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file with the same guarantees as `write_bytes`."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises FileExistsError if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_in(self / temp_name, name)

    def touch(self, name: str) -> None:
        """Create an empty file, which must not already exist."""
        self._fs.create(self._entry(name), False).close()

    def move_in(self, source: str, name: str) -> None:
        """Move the file or folder at `source` to `name` in this folder. Raises FileExistsError if the target exists."""
        target = self._entry(name)
        if self._fs.exists(target):
            raise FileExistsError(self / name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._hadoop_path(source), target):
            raise OSError(f"could not move {source} to {self / name}")
        if source in _OWN_PATHS:
            _OWN_PATHS.remove(source)
            _OWN_PATHS.add(self / name)

    def make_folder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def set_aside(self, name: str) -> None:
        """Move an entry, if it exists, to `_backups`, where it is hidden from readers but still recoverable."""
        if self.has(name):
            suffix = f"{datetime.now(UTC):%Y%m%d%H%M%S}-{uuid.uuid4().hex}"
            self.move_in(self / name, f"{self.BACKUPS}/{name}-{suffix}")

    def swap_in(self, source: str, name: str) -> None:
        """Move the file or folder at `source` to `name` in this folder, backing up any existing entry first."""
        self.set_aside(name)
        self.move_in(source, name)

    def new_name(self, prefix: str) -> str:
        """Generate a unique file or folder name and register it so that `remove_own` can delete it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _OWN_PATHS.add(self / name)
        return name

    def remove_own(self, name: str) -> bool:
        """Delete an entry only if this process created it using `new_name`. Return whether it was deleted."""
        if self / name not in _OWN_PATHS:
            return False
        self._fs.delete(self._entry(name), True)
        _OWN_PATHS.remove(self / name)
        return True

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging subfolder, and delete it with any remaining contents on exit."""
        name = self.new_name("_staging")
        try:
            yield Folder(self.spark, self / name)
        finally:
            self.remove_own(name)


class CommitLog:
    """An append-only log of JSON entries, numbered consecutively from 1. Each append is atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the log is empty. Uses binary search because logs can be long."""

        def is_unused(number: int) -> bool:
            return not self.folder.has(self._name(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def read(self, number: int) -> dict[str, Any]:
        """Read the entry with the given number."""
        return json.loads(self.folder.read_text(self._name(number)))

    def add(self, number: int, entry: dict[str, Any]) -> None:
        """Append an entry. Raises FileExistsError if another writer has used the number."""
        self.folder.write_text(self._name(number), json.dumps(entry))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
