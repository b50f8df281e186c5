"""List very large folders as DataFrames, and replace their contents with a small number of renames."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipledger.filesystem import STAGING_PREFIX, Location, draft_of, glob_escaped
from clipledger.plans.constants import empty_table
from clipledger.plans.scratch import scratch_path

_FILE_STATUS_SCHEMA = "path STRUCT<uri STRING>, length BIGINT, isdir BOOLEAN"
_DRAFT_PATTERN = rf"(?s)\A((?:.*?/)??{STAGING_PREFIX}[0-9a-f]{{32}})(/|\z)"


def decode_uri_path(uri: Column) -> Column:
    """Percent-decode a file URI. Plus signs are preserved, since they do not encode spaces in a URI."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def strip_path_prefix(depth: int, uri: Column) -> Column:
    """Apply ``decode_uri_path``, then strip the scheme, authority and first ``depth`` path segments."""
    return F.regexp_replace(
        decode_uri_path(uri), rf"\A[^:/]+:(//[^/]*)?(/[^/]+){{{max(depth, 0)}}}/", ""
    )


def list_folder(folder: Location, recursive: bool = False) -> DataFrame:
    """Eagerly list the ``name``, ``size`` and ``is_file`` of a folder's direct children, including hidden ones.

    With ``recursive``, list files at any depth, using the relative path as the name. A missing
    folder returns no entries, and a file path returns just that file.
    """
    if folder.exists():
        listing = Location(folder.spark, scratch_path(folder.spark))
        folder.write_listing(listing, recursive)
        entries_df = folder.spark.read.schema(_FILE_STATUS_SCHEMA).json(listing.path)
    else:
        entries_df = empty_table(folder.spark, StructType.fromDDL(_FILE_STATUS_SCHEMA))
    name = strip_path_prefix(folder.depth - folder.is_file(), F.col("path.uri"))
    return entries_df.select(
        name.alias("name"),
        F.col("length").alias("size"),
        (~F.col("isdir")).alias("is_file"),
    )


def is_hidden() -> Column:
    """Match entries that Spark readers skip because a path segment starts with an underscore or a dot."""
    return F.col("name").rlike(r"(\A|/)[_.]")


def is_csv_file() -> Column:
    """Match entries that are CSV files, excluding those in this library's staging directories."""
    return (
        F.col("is_file")
        & F.col("name").endswith(".csv")
        & ~F.col("name").rlike(_DRAFT_PATTERN)
    )


def is_parquet_batch() -> Column:
    """Match non-hidden entries that are Parquet files or folders."""
    return F.col("name").endswith(".parquet") & ~is_hidden()


@dataclass(frozen=True)
class FolderMetadata:
    """Folder statistics that readers use to plan their scans."""

    parquet_batches: int = 0
    csv_files: int = 0
    empty_csv_files: int = 0
    hidden_csv_files: int = 0  # Excludes empty files
    largest_csv: int | None = None
    drafts: Sequence[str] = ()


@dataclass(frozen=True)
class Listing:
    """A point-in-time folder listing. The folder is listed once and the result is reused for every query."""

    folder: Location
    entries: DataFrame
    existed: bool
    recursive: bool
    globs: Sequence[str] | None = (
        None  # Name patterns of the selected entries, if the listing is filtered
    )

    @classmethod
    def of(cls, folder: Location, recursive: bool = False) -> Listing:
        """List the folder's current contents."""
        return cls(folder, list_folder(folder, recursive), folder.exists(), recursive)

    def named(self, names: Sequence[str]) -> Listing:
        """Filter the listing to entries with the given names."""
        names_df = self.folder.spark.range(1).select(
            F.explode(F.from_json(F.lit(json.dumps(names)), "array<string>"))
        )
        entries_df = self.entries.join(names_df.toDF("name"), "name", "left_semi")
        return replace(self, entries=entries_df, globs=list(map(glob_escaped, names)))

    def between(self, prefix: str, suffix: str) -> Listing:
        """Filter the listing to entries whose names start with ``prefix`` and end with ``suffix``."""
        entries_df = self.entries.where(
            F.col("name").startswith(prefix) & F.col("name").endswith(suffix)
        )
        return replace(
            self,
            entries=entries_df,
            globs=[f"{glob_escaped(prefix)}*{glob_escaped(suffix)}"],
        )

    def chosen_paths(self, suffix: str) -> list[str]:
        """Return Spark path globs for the selected non-hidden entries ending in ``suffix``; empty if unfiltered."""
        visible_globs = (
            glob
            for glob in self.globs or ()
            if glob.endswith(suffix) and not glob.startswith(("_", "."))
        )
        return [f"{glob_escaped(self.folder)}/{glob}" for glob in visible_globs]

    @cached_property
    def facts(self) -> FolderMetadata:
        """Folder metadata, aggregated in a single pass over the entries."""
        if not self.existed:
            return FolderMetadata()
        is_csv = is_csv_file()
        is_non_empty = F.col("size") > 0
        summary_df = self.entries.agg(
            F.count_if(is_parquet_batch()).alias("parquet_batches"),
            F.count_if(is_csv).alias("csv_files"),
            F.count_if(is_csv & ~is_non_empty).alias("empty_csv_files"),
            F.count_if(is_csv & is_non_empty & is_hidden()).alias("hidden_csv_files"),
            F.max(F.when(is_csv, F.col("size"))).alias("largest_csv"),
            F.collect_set(
                F.nullif(F.regexp_extract("name", _DRAFT_PATTERN, 1), F.lit(""))
            ).alias("drafts"),
        )
        return FolderMetadata(**summary_df.collect()[0].asDict())


def replace_entries(
    live_dir: Location,
    replaced_df: DataFrame,
    archive_dir: Location,
    write_fn: Callable[[Location], object],
) -> None:
    """Replace the entries whose ``name`` is in ``replaced_df`` with the files written by ``write_fn``.

    The new content is staged next to the live folder, which is then moved to ``archive_dir`` in a fixed number
    of renames, regardless of its file count. Entries that are not replaced, such as concurrently appended
    batches, are moved back. After an interruption, ``finish_replacement`` resumes from the staged state.
    """
    if (
        archive_dir.uri.startswith(f"{live_dir.uri}/")
        or urlsplit(archive_dir.uri)[:2] != urlsplit(live_dir.uri)[:2]
    ):
        raise ValueError(
            f"the archive {archive_dir} must lie outside {live_dir}, on the same file system"
        )
    if archive_dir.exists():
        raise FileExistsError(f"{archive_dir} already exists")
    archive_dir.parent.make_folder()
    with draft_of(_replacement_staging_dir(live_dir)) as temp_dir:
        write_fn((temp_dir / "next").make_folder())
        replaced_df.select(
            "name", F.lit(archive_dir.uri).alias("archive")
        ).write.parquet((temp_dir / "replaced").path)
        temp_dir.move_to(_replacement_staging_dir(live_dir))
    finish_replacement(live_dir)


def finish_replacement(live_dir: Location) -> None:
    """Complete the folder's staged replacement, if there is one. Each step is idempotent."""
    staging_dir = _replacement_staging_dir(live_dir)
    if not staging_dir.exists():
        return
    next_dir = staging_dir / "next"
    previous_dir = staging_dir / "previous"
    replaced_df = live_dir.spark.read.schema("name STRING, archive STRING").parquet(
        (staging_dir / "replaced").path
    )
    archive_dir = Location(
        live_dir.spark, replaced_df.select(decode_uri_path(F.col("archive"))).first()[0]
    )

    if next_dir.exists() and not previous_dir.exists() and not archive_dir.exists():
        live_dir.move_to(previous_dir)
    if next_dir.exists() and not live_dir.exists():
        next_dir.move_to(live_dir)
    # Entries remain here only if a concurrent writer recreated the live folder between the two renames.
    for entry in next_dir.find("*"):
        entry.move_to(live_dir / entry.name)
    if previous_dir.exists():
        for (name,) in (
            list_folder(previous_dir)
            .join(replaced_df, "name", "left_anti")
            .select("name")
            .toLocalIterator()
        ):
            (previous_dir / name).move_to(live_dir / name)
        previous_dir.move_to(archive_dir)
    staging_dir.move_to(archive_dir / "_replacement")


def _replacement_staging_dir(live_dir: Location) -> Location:
    return live_dir.parent / f"_{live_dir.name}.replacement"
