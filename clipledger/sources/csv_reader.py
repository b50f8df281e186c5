"""Read CSV files with differing headers into a single table.

Columns are resolved from each file's own header, and a file is accepted or skipped as a whole. Small
files are parsed entirely by the task that reads them. Files larger than ``spark.clipledger.wholeFileBytes``
are read in splits and their records are reassembled from lines, so no task has to hold the whole file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from posixpath import dirname

from pyarrow.fs import FileSystem, copy_files
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clipledger.filesystem import Location, glob_escaped
from clipledger.functions.csv_text import (
    cell_text,
    ends_inside_quotes,
    split_cells,
    split_records,
)
from clipledger.functions.values import (
    LIST_SEPARATOR,
    with_pushdown_barrier,
    or_default,
)
from clipledger.plans.constants import empty_table
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.scratch import (
    materialize,
    materialize_with_metric,
    scratch_folder,
)
from clipledger.schemas import CATALOG_FILES
from clipledger.sources.csv_splits import assemble_records
from clipledger.sources.csv_writer import is_published
from clipledger.sources.folders import (
    Listing,
    is_csv_file,
    is_hidden,
    strip_path_prefix,
)
from clipledger.sources.text_lines import read_lines

log = logging.getLogger(__name__)

WHOLE_FILE_BYTES_SETTING = "spark.clipledger.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 64 * 1024 * 1024

OK = "ok"
EMPTY = "empty"
OPEN_QUOTE = "open_quote"
LONG_RECORD = "long_record"
MISSING_COLUMN = "missing_column"

# Batch files are direct children of their folder.
BATCH_FILE_PATTERN = r"[^/]*\.csv"

_FILE_ROW_SEQ = -1
_COPY_PREFIX = "copy"


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files. ``records`` has one metadata row per file, plus one row per record of each readable file.

    ``headers`` maps each output column to its CSV header.
    """

    records: DataFrame
    headers: Mapping[str, str]

    def rows(self) -> DataFrame:
        """Return data rows with ``path``, ``row_seq`` (zero-based per file) and a string column per requested header."""
        return self.records.where(F.col("row_seq") != _FILE_ROW_SEQ).select(
            "path", "row_seq", *self.headers
        )

    def skipped(self) -> DataFrame:
        """Return the ``path`` and ``reason`` of each file skipped as empty or invalid."""
        return self.records.where(F.col("status") != OK).select(
            "path", F.col("status").alias("reason")
        )

    def summaries(self) -> DataFrame:
        """Return each file's ``status``, plus record counts and missing headers for readable files."""
        is_ok = F.col("status") == OK
        is_record = F.col("row_seq") != _FILE_ROW_SEQ
        missing_headers = [
            F.when(self._lacks(column), header)
            for column, header in self.headers.items()
        ]
        return (
            self.records.groupBy("path", "status", "places")
            .agg(
                F.when(is_ok, F.count_if(is_record)).alias("record_count"),
                F.when(is_ok, F.count_if("is_short")).alias("short_records"),
                F.when(is_ok, F.concat_ws(LIST_SEPARATOR, *missing_headers)).alias(
                    "missing_columns"
                ),
            )
            .drop("places")
        )

    def requiring(self, column: str) -> CsvFiles:
        """Return a copy that also skips files whose header lacks the given column."""
        is_missing_column = (F.col("status") == OK) & self._lacks(column)
        records_df = self.records.where(
            ~is_missing_column | (F.col("row_seq") == _FILE_ROW_SEQ)
        )
        status = F.when(is_missing_column, MISSING_COLUMN).otherwise(F.col("status"))
        return replace(self, records=records_df.withColumn("status", status))

    def loaded(self, strict: bool = False) -> CsvFiles:
        """Materialize the records so files are parsed only once, and log a warning for each skipped file.

        If ``strict`` is set, an unreadable non-empty file raises an error instead.
        """
        # Most batches are tiny, so coalesce into fewer partitions to avoid writing many small files.
        spark = self.records.sparkSession
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        records_df, skipped_count = materialize_with_metric(
            self.records.coalesce(num_partitions), F.count_if(F.col("status") != OK)
        )
        files = replace(self, records=records_df)
        for path, reason in (
            files.skipped().hint("rebalance").toLocalIterator() if skipped_count else ()
        ):
            if strict and reason != EMPTY:
                raise ValueError(f"cannot read {path}: {reason}")
            log.warning("skipped %s: %s", path, reason)
        return files

    def where(self, path_filter: Column) -> CsvFiles:
        """Filter files by a predicate on ``path``. If applied before loading, excluded files are never opened."""
        return replace(self, records=self.records.where(path_filter))

    def _lacks(self, column: str) -> Column:
        return F.col("places")[list(self.headers).index(column)] < 0


def parse_csv(files_df: DataFrame, headers: Mapping[str, str]) -> CsvFiles:
    """Parse a DataFrame of ``path`` and ``content``. ``headers`` maps each output column to its CSV header."""
    sized_df = files_df.withColumn("file_size", F.octet_length("content"))
    large_files_df = sized_df.where(
        F.col("file_size") > _whole_file_bytes(files_df.sparkSession)
    )
    line = F.explode(F.split(F.regexp_replace("content", r"\A\uFEFF|\n\z", ""), "\n"))
    lines_df = large_files_df.select(
        "path", "file_size", F.lit(0).alias("split_start"), line.alias("line")
    )
    return _parse_files(
        sized_df, None if large_files_df.isEmpty() else lines_df, headers
    )


def read_csv_folder(folder: Location, headers: Mapping[str, str]) -> CsvFiles:
    """Parse the ``*.csv`` files directly in a folder, including hidden files but excluding unfinished batches.

    Paths start with the folder name. A missing folder is read as empty, and a file path reads just that file.
    """
    return read_listed_csv(Listing.of(folder), headers)


def read_csv_tree(folder: Location, headers: Mapping[str, str]) -> CsvFiles:
    """Like ``read_csv_folder``, but read subfolders recursively."""
    return read_listed_csv(Listing.of(folder, recursive=True), headers)


def read_listed_csv(listing: Listing, headers: Mapping[str, str]) -> CsvFiles:
    """Like ``read_csv_folder``, but read the CSV files of an existing listing."""
    folder = listing.folder
    metadata = listing.facts
    csv_entries_df = listing.entries.where(is_csv_file())
    if not metadata.csv_files:
        return _parse_files(empty_table(folder.spark, CATALOG_FILES), None, headers)
    base_dir, prefix = (
        (folder.parent, "") if folder.is_file() else (folder, f"{folder.name}/")
    )
    has_large_files = metadata.largest_csv > _whole_file_bytes(folder.spark)

    # Spark scans skip hidden and zero-byte files, so use the listing to find those.
    dfs = []
    if metadata.csv_files > metadata.hidden_csv_files + metadata.empty_csv_files:
        paths = listing.chosen_paths(".csv") or [glob_escaped(folder)]
        visible_pattern = f"(/[^_./][^/]*){'*' if listing.recursive else '?'}"
        dfs.append(
            _scan_csv_files(folder, paths, visible_pattern, has_large_files, headers)
        )
    if metadata.hidden_csv_files:
        scratch_dir = _copy_to_scratch(
            base_dir, csv_entries_df.where(is_hidden() & (F.col("size") > 0))
        )
        records_df = _scan_csv_files(
            scratch_dir,
            [glob_escaped(scratch_dir)],
            "(/[^/]+)+",
            has_large_files,
            headers,
        )
        original_name = F.replace(
            F.regexp_replace("path", rf"\A[^/]+/{_COPY_PREFIX}", ""),
            F.lit(f"/{_COPY_PREFIX}"),
            F.lit("/"),
        )
        dfs.append(
            records_df.withColumn("path", F.concat(F.lit(prefix), original_name))
        )
    if metadata.empty_csv_files:
        path = F.concat(F.lit(prefix), "name").alias("path")
        file_row = [
            path,
            F.lit(EMPTY).alias("status"),
            F.lit(_FILE_ROW_SEQ).alias("row_seq"),
        ]
        dfs = dfs or [
            _parse_files(
                empty_table(folder.spark, CATALOG_FILES), None, headers
            ).records
        ]
        dfs.append(csv_entries_df.where(F.col("size") == 0).select(*file_row))

    files = CsvFiles(union_all(*dfs), headers)
    staging_dirs = [base_dir / name for name in metadata.drafts]
    return (
        files.where(is_published(F.col("path"), staging_dirs))
        if staging_dirs
        else files
    )


def _copy_to_scratch(folder: Location, entries_df: DataFrame) -> Location:
    """Use the executors to copy listed files to a scratch folder, prefixing each path segment so none is hidden."""
    scratch_dir = scratch_folder(folder.spark)
    source_uri = folder.uri
    target_uri = scratch_dir.uri

    def copy_partition(entries: Iterable[Row]) -> None:
        (source_fs, source_root), (target_fs, target_root) = map(
            FileSystem.from_uri, (source_uri, target_uri)
        )
        for (name,) in entries:
            target_path = target_root + f"/{name}".replace("/", f"/{_COPY_PREFIX}")
            target_fs.create_dir(dirname(target_path))
            copy_files(f"{source_root}/{name}", target_path, source_fs, target_fs)

    entries_df.select("name").hint("rebalance").foreachPartition(copy_partition)
    return scratch_dir


def _scan_csv_files(
    folder: Location,
    paths: Sequence[str],
    pattern: str,
    has_large_files: bool,
    headers: Mapping[str, str],
) -> DataFrame:
    """Read records from the CSV files at or under ``paths`` whose path after the folder name matches ``pattern``."""
    spark = folder.spark
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

    def extract_matching_path(metadata_column: str) -> Column:
        path = strip_path_prefix(folder.depth - 1, F.col(metadata_column)["file_path"])
        return F.when(path.rlike(rf"\A[^/]+{pattern}\z"), path).alias("path")

    # Filters on file metadata are pushed down to file listing, so excluded files are never opened.
    files_df = spark.read.load(list(paths), "binaryFile", **options)
    files_df = files_df.select(
        extract_matching_path("_metadata"),
        "_metadata.file_size",
        F.col("content").cast("string"),
    )
    lines_df = None
    if has_large_files:
        lines_df = read_lines(spark, paths, **options).where(
            F.col("file.file_size") > _whole_file_bytes(spark)
        )
        lines_df = lines_df.select(
            extract_matching_path("file"), "file.file_size", "split_start", "line"
        ).dropna(subset="path")
    return _parse_files(files_df.dropna(subset="path"), lines_df, headers).records


def _whole_file_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)))


def _parse_files(
    files_df: DataFrame,
    large_file_lines_df: DataFrame | None,
    headers: Mapping[str, str],
) -> CsvFiles:
    """Parse small files whole and large files from their lines, depending on ``file_size``."""
    if large_file_lines_df is None:
        records_df = _tokenize_whole_files(files_df, headers)
    else:
        small_files_df = files_df.where(
            F.col("file_size") <= _whole_file_bytes(files_df.sparkSession)
        )
        records_df = _tokenize_whole_files(small_files_df, headers).unionByName(
            _tokenize_split_files(large_file_lines_df, headers)
        )
    return CsvFiles(_map_cells_to_columns(records_df, headers), headers)


def _file_metadata_columns(
    header: Column,
    has_unclosed_quote: Column,
    max_width: Column,
    headers: Mapping[str, str],
) -> list[Column]:
    """Build a file's ``status``, ``width`` (column count) and ``places`` (requested header indexes, -1 if absent)."""
    header_names = F.transform(header, lambda cell: F.trim(cell_text(cell)))
    header_indexes = F.transform(
        F.lit(list(headers.values())),
        lambda name: F.array_position(header_names, name) - 1,
    )
    status = (
        F.when(has_unclosed_quote, OPEN_QUOTE)
        .when(header.isNull(), EMPTY)
        .when(max_width > F.size(header), LONG_RECORD)
    )
    return [
        status.otherwise(OK).alias("status"),
        F.size(header).alias("width"),
        header_indexes.cast("array<int>").alias("places"),
    ]


def _tokenize_whole_files(files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return file metadata, ``record_no`` (0 for the header) and ``cells``. Unreadable files get one metadata-only row."""
    tokenized_df = files_df.select(
        "path", split_records(F.col("content")).alias("records")
    ).select(
        "path",
        ends_inside_quotes(F.try_element_at("records", F.lit(-1))).alias("is_open"),
        F.transform("records", split_cells).alias("table"),
    )
    max_width = F.array_max(F.transform("table", lambda cells: F.size(cells)))
    validated_df = tokenized_df.select(
        "path",
        "table",
        *_file_metadata_columns(
            F.get("table", 0), F.col("is_open"), max_width, headers
        ),
    )
    exploded_records = F.posexplode_outer(F.when(F.col("status") == OK, F.col("table")))
    return validated_df.select(
        "path",
        "status",
        "width",
        "places",
        exploded_records.alias("record_no", "cells"),
    )


def _tokenize_split_files(lines_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Like ``_tokenize_whole_files``, for files whose lines are distributed across multiple tasks."""
    files_df, records_df = assemble_records(lines_df)
    file_stats_df = records_df.groupBy("path").agg(
        F.min_by("cells", "record_no").alias("header"),
        F.max(F.size("cells")).alias("widest"),
    )
    metadata_columns = _file_metadata_columns(
        F.col("header"), F.col("is_open"), F.col("widest"), headers
    )
    validated_df = materialize(
        files_df.join(file_stats_df, "path", "left").select("path", *metadata_columns)
    )
    is_ok = F.col("status") == OK
    readable_df = spread_join(records_df, validated_df.where(is_ok), "path")
    return readable_df.unionByName(validated_df.where(~is_ok), allowMissingColumns=True)


def _map_cells_to_columns(
    records_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    cell_values = F.transform(
        F.transform("places", lambda cell_index: F.get("cells", cell_index)), cell_text
    )
    return records_df.withColumn("texts", with_pushdown_barrier(cell_values)).select(
        "path",
        "status",
        "places",
        (or_default("record_no", 0) - 1).cast("long").alias("row_seq"),
        (F.size("cells") < F.col("width")).alias("is_short"),
        *[F.col("texts")[index].alias(column) for index, column in enumerate(headers)],
    )
