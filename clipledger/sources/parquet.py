"""Parquet readers and writers for single outputs, append-only directories and versioned tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipledger.filesystem import VISIBLE_FILES_GLOB, Location, draft_of, glob_escaped
from clipledger.plans.constants import empty_table

_VERSION_NAME = re.compile(r"v([0-9]{8})(\.parquet)?")
_ENTRIES = f"{VISIBLE_FILES_GLOB}.parquet"

# Each version is a full copy of the table and all versions are retained, so favor a high compression ratio.
_CODEC = "zstd"


def is_parquet_path(location: Location) -> bool:
    """Return whether a path is a Parquet file or a directory of them, based on file extensions."""
    return location.name.endswith(".parquet") or location.has(_ENTRIES)


def read_parquet(
    location: Location, schema: StructType, pattern: str | None = None
) -> DataFrame:
    """Read a table, or the directory entries matching a glob. Missing columns raise instead of being null-filled."""
    path = f"{glob_escaped(location)}/{pattern}" if pattern else glob_escaped(location)
    return location.spark.read.parquet(path).select(*schema.names).to(schema)


def write_parquet(
    df: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write to a path that does not exist yet and return a DataFrame backed by the written files."""
    with draft_of(target) as staging_dir:
        df.write.parquet(
            staging_dir.path, partitionBy=list(partition_by) or None, compression=_CODEC
        )
        staging_dir.move_to(target)
    return (
        df.sparkSession.read.schema(df.schema).parquet(target.path).select(*df.columns)
    )


def append_parquet(df: DataFrame, folder: Location, name: str) -> int:
    """Append ``df`` to a directory as ``<name>.parquet`` and return the row count. Empty input adds no entry."""
    target = folder / f"{name}.parquet"
    observation = Observation()
    with draft_of(target) as staging_dir:
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            staging_dir.path
        )
        if observation.get["rows"]:
            staging_dir.move_to(target)
    return observation.get["rows"]


def read_appended_parquet(folder: Location, schema: StructType) -> DataFrame:
    """Read all ``*.parquet`` entries in a directory. Return an empty DataFrame if it is missing or has none."""
    return (
        read_parquet(folder, schema, _ENTRIES)
        if folder.has(_ENTRIES)
        else empty_table(folder.spark, schema)
    )


class VersionedTable:
    """A table stored as a directory of numbered full snapshots, where the latest version is current.

    Versions are immutable, so a job can read the table it is replacing, and an interrupted job leaves the
    previous version current. Unversioned files at the path are used as a fallback until the first version exists.
    """

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.folder = Location(spark, path)

    def _versions(self) -> list[re.Match]:
        return list(
            filter(None, map(_VERSION_NAME.fullmatch, self.folder.names("v[0-9]*")))
        )

    def version_no(self) -> int:
        """Return the current version number, or 0 if no version has been published."""
        return max((int(version.group(1)) for version in self._versions()), default=0)

    def current(self) -> Location | None:
        """Return the location of the current data, or None if the table does not exist."""
        if versions := self._versions():
            return self.folder / versions[-1].group()
        return (
            self.folder
            if self.folder.has(VISIBLE_FILES_GLOB) or self.folder.is_file()
            else None
        )

    def check_writable(self) -> None:
        """Fail fast if the table path is a file, since no version could be published under it."""
        if self.folder.is_file():
            raise NotADirectoryError(
                f"{self.folder} is a file; put it in a folder, or name another output"
            )

    def next_version(self, suffix: str) -> Location:
        """Return the output path for the next version."""
        self.check_writable()
        return self.folder / f"v{self.version_no() + 1:08d}{suffix}"

    def read(self, schema: StructType) -> DataFrame:
        """Read the current version. A missing table reads as empty; an unreadable one raises an error."""
        current = self.current()
        return (
            read_parquet(current, schema)
            if current
            else empty_table(self.spark, schema)
        )


def publish_version(
    df: DataFrame, path: object, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return the written data."""
    return write_parquet(
        df, VersionedTable(df.sparkSession, path).next_version(".parquet"), partition_by
    )
