"""Path utilities for any Hadoop-compatible file system, and atomic publishing by rename."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

STAGING_PREFIX = "_draft_"

# Matches the file names that Spark treats as data (no leading underscore or dot).
VISIBLE_FILES_GLOB = "[!_.]*"


class Location:
    """A file or directory path, which may not exist."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path.rstrip('/')}/{name}")
        child._fs, child._path_class = self._fs, self._path_class
        return child

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _hadoop_path(self):
        return self._path_class(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _absolute(self):
        return self._fs.makeQualified(self._hadoop_path)

    @cached_property
    def name(self) -> str:
        """The final path component."""
        return self._absolute.getName()

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self._absolute.getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified URI."""
        return self._absolute.toUri().toString()

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._absolute.depth()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._fs.isFile(self._hadoop_path)

    def _entries(self, pattern: str):
        if not self._fs.isDirectory(self._hadoop_path):
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return self._fs.listStatus(self._hadoop_path, glob_filter)

    def has(self, pattern: str) -> bool:
        """Return whether this is a directory with an entry matching the glob, without fetching names from the JVM."""
        return len(self._entries(pattern)) > 0

    def find(self, pattern: str) -> Iterator[Location]:
        """Iterate over the direct children matching the glob, fetching each lazily from the JVM."""
        return (self / entry.getPath().getName() for entry in self._entries(pattern))

    def names(self, pattern: str = VISIBLE_FILES_GLOB) -> list[str]:
        """Return the sorted child names matching the glob. For large directories, use a DataFrame listing instead."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def write_listing(self, target: Location, recursive: bool = False) -> None:
        """Write each entry's ``FileStatus`` to a new JSON Lines file, without fetching entries from the JVM.

        If ``recursive`` is set, list the files at any depth instead of the direct children.
        """
        jvm = self.spark._jvm
        accessor = getattr(jvm, "com.fasterxml.jackson.annotation.PropertyAccessor")
        visibility = getattr(
            jvm, "com.fasterxml.jackson.annotation.JsonAutoDetect$Visibility"
        )
        # Serialize fields rather than getters, because some getters make an OS call per file.
        mapper = getattr(jvm, "com.fasterxml.jackson.databind.ObjectMapper")()
        mapper.setVisibility(accessor.ALL, visibility.NONE).setVisibility(
            accessor.FIELD, visibility.ANY
        )
        writer = mapper.writerFor(
            getattr(jvm, "org.apache.hadoop.fs.FileStatus")._java_lang_class
        )
        sequence_writer = writer.withRootValueSeparator("\n").writeValues(
            jvm.java.io.OutputStreamWriter(
                target._fs.create(target._hadoop_path, False), "UTF-8"
            )
        )
        try:
            if recursive:
                files = self._fs.listFiles(self._hadoop_path, True)
                sequence_writer.writeAll(
                    getattr(
                        jvm, "org.apache.hadoop.util.functional.RemoteIterators"
                    ).toList(files)
                )
            else:
                entries = getattr(jvm, "scala.Predef").genericWrapArray(
                    self._fs.listStatus(self._hadoop_path)
                )
                sequence_writer.writeAll(
                    getattr(
                        jvm, "scala.jdk.javaapi.CollectionConverters"
                    ).asJavaCollection(entries)
                )
        finally:
            sequence_writer.close()

    def make_folder(self) -> Location:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``. The target must not exist, but its parent directory must."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")


class TempDirectory(Location):
    """A new, uniquely named temporary directory. This is the only kind of path the library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}{uuid4().hex}")
        self._fs = parent._fs
        self._path_class = parent._path_class
        self.make_folder()

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._hadoop_path, True)

    def discard_on_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._hadoop_path)


@contextmanager
def draft_of(target: Location) -> Iterator[Location]:
    """Yield a hidden staging path next to ``target``, which the caller can publish with a single rename.

    Readers skip hidden paths, so a partial write is never read as data.
    """
    staging_dir = TempDirectory(target.parent, STAGING_PREFIX)
    try:
        yield staging_dir / "data"
    finally:
        staging_dir.discard()


def glob_escaped(path: object) -> str:
    """Escape glob metacharacters in a path so that it matches literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", str(path))


def utc_timestamp() -> str:
    """Return the current UTC time as a path-safe string that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")
