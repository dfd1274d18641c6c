"""Marker file and directory operations on the tables' file system (HDFS, an object store or a local disk)."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system. Used for metadata, not for reading or writing rows."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way in any application."""
        return self._file_system.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or authority."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    def pattern(self) -> str:
        """Return the URI with glob characters escaped, so Spark readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._path)
        return self

    def entries(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return sorted(self.modification_times())

    def has_entry(self, predicate: Callable[[str], bool]) -> bool:
        """Return whether any entry name in this directory satisfies ``predicate``."""
        entries = self._file_system.listStatus(self._path) if self.exists() else ()
        return any(predicate(entry.getPath().getName()) for entry in entries)

    def modification_times(self) -> dict[str, float]:
        """Map each entry name in this directory to its modification time in epoch seconds."""
        if not self.exists():
            return {}
        entries = self._file_system.listStatus(self._path)
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_bytes(self, num_bytes: int) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller created in the current run."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._path)
