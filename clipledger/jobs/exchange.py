"""Jobs that import CSV files from other collectors and export the catalog for them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.filesystem import Location, utc_timestamp
from clipledger.operators.exchange import (
    match_incoming_videos,
    merge_videos,
    migrate_raw_records,
)
from clipledger.operators.quality import audit_files
from clipledger.plans.scratch import materialize
from clipledger.schemas import STORED_ORDER, VIDEO_HEADERS, VIDEOS
from clipledger.sources.catalog import Catalog, Rewrite, read_videos
from clipledger.sources.csv_reader import (
    CsvFiles,
    read_csv_folder,
    read_csv_tree,
    read_listed_csv,
)
from clipledger.sources.csv_writer import write_csv_folder
from clipledger.sources.folders import Listing, is_csv_file
from clipledger.sources.inputs import read_categories
from clipledger.sources.parquet import publish_version
from clipledger.sources.video_csv import (
    to_catalog_rows,
    to_csv_records,
    parse_video_records,
)


def audit_catalog_files(
    spark: SparkSession, csv_folder: str, audit_table: str
) -> DataFrame:
    """Publish and return an audit of whether the jobs would read, skip or ignore each directory entry."""
    listing = Listing.of(Location(spark, csv_folder))
    path = F.concat(F.lit(f"{listing.folder.name}/"), "name").alias("path")
    ignored_paths = listing.entries.where(~is_csv_file()).select(path)
    summaries = read_listed_csv(listing, VIDEO_HEADERS).loaded().summaries()
    return publish_version(audit_files(summaries, ignored_paths), audit_table)


def import_catalog_files(
    spark: SparkSession, csv_folder: str, output: str
) -> DataFrame:
    """Load a directory of CSV batches into one table and return it.

    The table is published as ``records`` in the output directory. Skipped files are listed in
    ``skipped_files``, each with the reason it was skipped.
    """
    files = read_csv_folder(Location(spark, csv_folder), VIDEO_HEADERS).loaded()
    publish_version(files.skipped().hint("rebalance"), f"{output}/skipped_files")
    return publish_version(parse_video_records(files), f"{output}/records")


def export_catalog_csv(
    spark: SparkSession, catalog: str, export_folder: str
) -> DataFrame:
    """Export all catalog rows as CSV to a new timestamped directory and return the records read back from it."""
    export_dir = Location(spark, export_folder) / f"catalog_{utc_timestamp()}"
    write_csv_folder(
        to_csv_records(read_videos(spark, catalog)),
        VIDEO_HEADERS,
        export_dir,
        "catalog",
    )
    return parse_video_records(read_csv_folder(export_dir, VIDEO_HEADERS)).select(
        *VIDEO_HEADERS
    )


def publish_merged(videos: DataFrame, files: CsvFiles, rewrite: Rewrite) -> DataFrame:
    """Merge new videos from the files into ``videos`` and publish the result as the rewrite's snapshot.

    Return the merged rows with their ``action``: ``inserted``, ``matched``, or ``kept`` if absent from the files.
    """
    incoming = materialize(
        match_incoming_videos(to_catalog_rows(parse_video_records(files)), videos)
    )
    merged = rewrite.publish_rows(merge_videos(videos, incoming))
    return merged.join(
        incoming.select("video_id", "action"), "video_id", "left"
    ).fillna("kept", "action")


def merge_files_into_catalog(
    spark: SparkSession, catalog: str, csv_folder: str, output: str | None = None
) -> DataFrame:
    """Merge a directory of CSV batches into the catalog, or into a copy of it that replaces ``output``."""
    rewrite = Rewrite(Catalog(spark, output or catalog))
    files = read_csv_folder(Location(spark, csv_folder), VIDEO_HEADERS).loaded()
    return publish_merged(read_videos(spark, catalog), files, rewrite)


def publish_migrated(files: CsvFiles, categories: DataFrame, output: str) -> DataFrame:
    """Migrate legacy-format files and publish ``videos`` and ``malformed_lists`` in the output directory.

    Return the migrated rows with a ``bad_list`` flag marking those that had a malformed topic or tag list.
    """
    has_malformed_list = F.coalesce("malformed_topics", "malformed_tags").isNotNull()
    migrated = materialize(migrate_raw_records(parse_video_records(files), categories))
    malformed = migrated.where(has_malformed_list).select(
        "video_id", *STORED_ORDER, "malformed_topics", "malformed_tags"
    )
    publish_version(malformed, f"{output}/malformed_lists")
    Rewrite(Catalog(migrated.sparkSession, f"{output}/videos")).publish_rows(migrated)
    return migrated.select(*VIDEOS.names, has_malformed_list.alias("bad_list"))


def migrate_raw_files(
    spark: SparkSession, raw_folder: str, output: str, categories: str | None = None
) -> DataFrame:
    """Convert all legacy-format CSV files in a directory tree into deduplicated standard catalog rows."""
    files = read_csv_tree(Location(spark, raw_folder), VIDEO_HEADERS).loaded()
    return publish_migrated(files, read_categories(spark, categories), output)
