"""Read, append to and rewrite the stored video catalog."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.filesystem import (
    STAGING_PREFIX,
    VISIBLE_FILES_GLOB,
    Location,
    glob_escaped,
    utc_timestamp,
)
from clipledger.plans.constants import empty_table
from clipledger.plans.joins import union_all
from clipledger.plans.ordered import row_number, with_window_measures
from clipledger.schemas import (
    CATALOG_COLUMNS,
    VIDEO_LOOKUP_ITEMS,
    LOOKUP_ITEM_ORDER,
    STORED_ORDER,
    VIDEO_HEADERS,
    VIDEOS,
)
from clipledger.sources.csv_reader import CsvFiles, read_listed_csv
from clipledger.sources.csv_writer import is_batch_published, write_csv
from clipledger.sources.folders import (
    Listing,
    finish_replacement,
    strip_path_prefix,
    replace_entries,
)
from clipledger.sources.keyed_table import KeyedTable
from clipledger.sources.parquet import append_parquet, read_parquet, write_parquet
from clipledger.sources.video_csv import (
    get_required_headers,
    to_catalog_rows,
    to_csv_records,
    parse_video_records,
)

CSV, PARQUET = "csv", "parquet"

# Sort keys across file formats. Rows in a Parquet snapshot keep their original batch IDs but sort before
# everything ingested after the snapshot. Ties between Parquet and CSV rows are broken in favor of Parquet.
MIXED_ORDER = ["is_later", *STORED_ORDER, "is_csv"]
RECORD_ORDER = ["is_later", "path", "row_seq", "is_csv"]

_STREAM_TABLE_NAME = "_streamed"


def batch_name(timestamp: str | None = None) -> str:
    """Return the batch name for an ingestion timestamp, which defaults to now."""
    return f"metadata_{timestamp or utc_timestamp()}"


def snapshot_name(timestamp: str) -> str:
    """Return the name of the snapshot produced by a rewrite."""
    return f"deduplicated_{timestamp}"


def archive_name(timestamp: str) -> str:
    """Return the name of the archive folder for the files replaced by a rewrite."""
    return f"archive_{timestamp}"


@dataclass(frozen=True)
class Batches:
    """The batches in one listing of a catalog folder, plus the streaming lookup table if there is one."""

    listing: Listing
    streamed: KeyedTable | None = None

    @property
    def is_all_csv(self) -> bool:
        """Whether there are no Parquet batches and no streaming table."""
        return not (self.listing.facts.parquet_batches or self.streamed)

    def typed_rows(self) -> DataFrame | None:
        """Return Parquet and streamed rows with their source folder ``entry``, or None if neither source exists.

        Each streamed lookup is treated as its own batch.
        """
        folder, dfs = self.listing.folder, []
        if self.listing.facts.parquet_batches:
            paths = self.listing.chosen_paths(".parquet") or [
                f"{glob_escaped(folder)}/{VISIBLE_FILES_GLOB}.parquet"
            ]
            entry = F.substring_index(
                strip_path_prefix(folder.depth, F.col("_metadata.file_path")), "/", 1
            )
            dfs.append(
                folder.spark.read.parquet(*paths)
                .select(*VIDEOS.names)
                .to(VIDEOS)
                .withColumn("entry", entry)
            )
        if self.streamed:
            batch_id = F.format_string("streamed_%019d", "response_id")
            row_seq = F.col("pos").cast("long")
            streamed_df = self.streamed.read().withColumns(
                {"batch_id": batch_id, "row_seq": row_seq}
            )
            dfs.append(
                streamed_df.select(
                    *VIDEOS.names, F.lit(_STREAM_TABLE_NAME).alias("entry")
                )
            )
        sort_columns = {
            "is_later": ~F.col("entry").startswith(snapshot_name("")),
            "is_csv": F.lit(False),
        }
        return union_all(*dfs).withColumns(sort_columns) if dfs else None

    def csv_files(self, columns: Sequence[str] = CATALOG_COLUMNS) -> CsvFiles | None:
        """Return the CSV files, not yet materialized, or None if there are none."""
        return (
            read_listed_csv(self.listing, get_required_headers(columns))
            if self.listing.facts.csv_files
            else None
        )

    def rows(
        self,
        columns: Sequence[str] = CATALOG_COLUMNS,
        required_column: str | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Return the same rows as ``Catalog.read_mixed``, plus each row's source folder ``entry``."""
        dfs = [self.typed_rows()]
        if files := self.csv_files(columns):
            loaded_files = (
                files.requiring(required_column) if required_column else files
            ).loaded(strict)
            file_name = F.substring_index("batch_id", "/", -1)
            dfs.append(
                to_catalog_rows(_csv_records(loaded_files)).withColumns(
                    {"batch_id": file_name, "entry": file_name}
                )
            )
        projected_dfs = [
            df.select(*columns, *MIXED_ORDER, "entry") for df in self._or_nothing(dfs)
        ]
        return union_all(*projected_dfs)

    def ids(self) -> DataFrame:
        """Return the ``video_id`` of every row. See ``Catalog.ids``."""
        files = self.csv_files(["video_id"])
        dfs = self._or_nothing([self.typed_rows(), files and files.loaded().rows()])
        return union_all(*[df.select("video_id") for df in dfs])

    def records(self, path_filter: Column | None = None) -> DataFrame:
        """Return CSV records with their raw cell text and ``RECORD_ORDER`` columns, optionally filtered on ``path``."""
        path_filter = F.lit(True) if path_filter is None else path_filter
        path = F.concat(F.lit(f"{self.listing.folder.name}/"), "batch_id")
        typed_df = self.typed_rows()
        files = self.csv_files()
        dfs = [_csv_records(files.where(path_filter).loaded())] if files else []
        if typed_df is not None or not files:
            (typed_df,) = self._or_nothing([typed_df])
            dfs.append(
                to_csv_records(typed_df.withColumn("path", path), *RECORD_ORDER).where(
                    path_filter
                )
            )
        return union_all(*dfs).select(*RECORD_ORDER, *VIDEO_HEADERS)

    def _or_nothing(self, dfs: Sequence[DataFrame | None]) -> list[DataFrame]:
        if available_dfs := [df for df in dfs if df is not None]:
            return available_dfs
        metadata_columns = {
            "entry": F.lit(""),
            "is_later": F.lit(True),
            "is_csv": F.lit(False),
        }
        return [
            empty_table(self.listing.folder.spark, VIDEOS).withColumns(metadata_columns)
        ]


def _csv_records(files: CsvFiles) -> DataFrame:
    return parse_video_records(files).withColumns(
        {"is_later": F.lit(True), "is_csv": F.lit(True)}
    )


class Catalog:
    """The live catalog folder shared by all jobs and collectors.

    It contains ``*.csv`` files, ``*.parquet`` batches and the streaming lookup table. Data is appended one
    batch at a time, and a ``Rewrite`` replaces only the data it has read. Opening the catalog completes any
    interrupted rewrite. A single Parquet file is treated as a read-only catalog.
    """

    def __init__(self, spark: SparkSession, path: object):
        self.folder = Location(spark, path)
        self.streamed = KeyedTable(
            self.folder / _STREAM_TABLE_NAME,
            VIDEO_LOOKUP_ITEMS,
            ["video_id"],
            LOOKUP_ITEM_ORDER,
        )
        finish_replacement(self.folder)

    def check_writable(self) -> None:
        """Fail fast if the catalog is a single file and therefore read-only."""
        if self.folder.is_file():
            raise NotADirectoryError(
                f"{self.folder} is a file; put it in a folder, or name another output"
            )

    def holds(self, name: str, file_format: str) -> bool:
        """Return whether the named batch has already been appended."""
        return (
            is_batch_published(self.folder, name)
            if file_format == CSV
            else (self.folder / f"{name}.parquet").exists()
        )

    def read(
        self,
        columns: Sequence[str] = CATALOG_COLUMNS,
        required_column: str | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Read the given catalog columns plus ``STORED_ORDER``. A missing catalog is read as empty.

        CSV files that are malformed or lack ``required_column`` are skipped with a warning, or raise an
        error if ``strict`` is set.
        """
        return self.read_mixed(columns, required_column, strict).select(
            *columns, *STORED_ORDER
        )

    def read_mixed(
        self,
        columns: Sequence[str] = CATALOG_COLUMNS,
        required_column: str | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Like ``read``, but include all ``MIXED_ORDER`` columns. CSV rows use their file name as the batch ID."""
        if self.folder.is_file():
            df = read_parquet(self.folder, VIDEOS).withColumns(
                {"is_later": F.lit(True), "is_csv": F.lit(False)}
            )
            return df.select(*columns, *MIXED_ORDER)
        return self.batches().rows(columns, required_column, strict).drop("entry")

    def ids(self, include_streamed: bool = True) -> DataFrame:
        """Return every row's ``video_id``, for detecting new videos. An explicitly empty ID is not read as null."""
        if self.folder.is_file():
            return self.read(["video_id"]).select("video_id")
        return self.batches(include_streamed).ids()

    def batches(self, include_streamed: bool = True) -> Batches:
        """List the batches currently in the catalog folder."""
        return Batches(
            Listing.of(self.folder),
            (
                self.streamed
                if include_streamed and self.streamed.folder.exists()
                else None
            ),
        )

    def append(
        self, df: DataFrame, order_by: Sequence[str], name: str, file_format: str
    ) -> None:
        """Append materialized rows with the catalog columns as one batch. ``order_by`` must have no ties."""
        if file_format == CSV:
            write_csv(
                to_csv_records(df.orderBy(*order_by), keep_empty_id=True),
                VIDEO_HEADERS,
                self.folder,
                name,
            )
        elif file_format == PARQUET:
            self.append_batches(df.withColumn("batch_id", F.lit(name)), order_by, name)
        else:
            raise ValueError(
                f"a catalog is stored as {CSV!r} or {PARQUET!r}, not as {file_format!r}"
            )

    def append_batches(self, df: DataFrame, order_by: Sequence[str], name: str) -> None:
        """Like ``append``, for rows that already have a ``batch_id``. All batches share one set of Parquet files."""
        # Compute row numbers on the keys only, to avoid materializing the wide rows again.
        join_key = F.struct("batch_id", *order_by).alias("place")
        numbered_df = with_window_measures(
            df.select("batch_id", *order_by),
            ["batch_id"],
            order_by,
            row_no=row_number(),
        )
        row_seq_df = numbered_df.select(
            join_key, (F.col("row_no") - 1).alias("row_seq")
        )
        joined_df = df.select(*CATALOG_COLUMNS, "batch_id", join_key).join(
            row_seq_df, "place"
        )
        append_parquet(joined_df.select(*VIDEOS.names), self.folder, name)


class Rewrite:
    """Replaces the catalog's current contents, or only the given ``batches``, with a single snapshot.

    Create it before reading the catalog, or read from its ``batches``. Batches that arrive later stay live alongside
    the snapshot. Replaced files, including unreadable ones, move to a timestamped folder under ``archive_root``,
    which defaults to ``<catalog>.history``.
    """

    def __init__(
        self,
        catalog: Catalog,
        archive_root: object | None = None,
        timestamp: str | None = None,
        batches: Batches | None = None,
    ):
        catalog.check_writable()
        self.live = catalog.folder
        self.batches = batches or catalog.batches()
        timestamp = timestamp or utc_timestamp()
        self.name = snapshot_name(timestamp)
        self.archive = Location(
            self.live.spark, archive_root or f"{self.live}.history"
        ) / archive_name(timestamp)

    def publish_rows(self, df: DataFrame) -> DataFrame:
        """Publish catalog rows as a Parquet snapshot and return a scan of it, valid until the next rewrite."""
        df, entry = df.select(*VIDEOS.names), f"{self.name}.parquet"
        self._publish(lambda folder: write_parquet(df, folder / entry))
        return self.live.spark.read.schema(df.schema).parquet((self.live / entry).path)

    def publish_records(self, records_df: DataFrame) -> None:
        """Publish records as a CSV snapshot."""
        self._publish(
            lambda folder: write_csv(records_df, VIDEO_HEADERS, folder, self.name)
        )

    def _publish(self, write_fn: Callable[[Location], object]) -> None:
        is_data = F.col("is_file") | F.col("name").rlike(
            rf"\.parquet\z|\A{_STREAM_TABLE_NAME}\z|\A{STAGING_PREFIX}"
        )
        listing = self.batches.listing
        replaced_df = listing.entries.where(is_data)
        if (
            listing.facts.csv_files
            or listing.facts.parquet_batches
            or (listing.existed and not replaced_df.isEmpty())
        ):
            replace_entries(self.live, replaced_df, self.archive, write_fn)
        else:
            write_fn(self.live)


def read_videos(
    spark: SparkSession, path: object, columns: Sequence[str] = CATALOG_COLUMNS
) -> DataFrame:
    """Read the ``Catalog`` at the given path."""
    return Catalog(spark, path).read(columns)


def read_archive(
    spark: SparkSession, path: object, columns: Sequence[str] = CATALOG_COLUMNS
) -> DataFrame:
    """Read and union all catalog versions that rewrites have moved to an archive folder."""
    archived_dfs = [
        read_videos(spark, folder, columns)
        for folder in Location(spark, path).find(archive_name("*"))
    ]
    return union_all(
        empty_table(spark, VIDEOS).select(*columns, *STORED_ORDER), *archived_dfs
    )
