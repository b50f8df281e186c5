"""CSV queries: files submitted by other collectors, and the catalog export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.jobs import exchange
from clipledger.operators.quality import audit_files
from clipledger.plans.scratch import scratch_path
from clipledger.schemas import VIDEO_HEADERS
from clipledger.sources.catalog import Catalog, Rewrite
from clipledger.sources.csv_reader import parse_csv
from clipledger.sources.dataset import read_table, read_tables, table_path
from clipledger.sources.video_csv import is_batch_file, is_raw_file, with_joined_lists


def audit_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate submitted files before any job reads them, returning one row per file with any problems found."""
    files_df = read_table(spark, data_dir, "catalog_files")
    batches = parse_csv(files_df.where(is_batch_file()), VIDEO_HEADERS)
    return audit_files(batches.summaries(), files_df.where(~is_batch_file()))


def migrate_raw_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert legacy-format files, write them in the standard format and return one row per video."""
    files_df, categories_df = read_tables(
        spark, data_dir, "catalog_files", "categories"
    )
    raw_files = parse_csv(files_df.where(is_raw_file()), VIDEO_HEADERS)
    migrated_df = exchange.publish_migrated(
        raw_files, categories_df, output or scratch_path(spark)
    )
    return with_joined_lists(
        migrated_df.withColumn("tag_count", F.size("tags"))
    ).select(
        "video_id",
        "title",
        "channel_id",
        "category",
        "audio_language",
        "length_seconds",
        "views",
        "topics",
        "tags",
        "tag_count",
        "bad_list",
    )


def merge_files_into_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge submitted batches into the catalog, write the result and return each video with its source."""
    videos_df, files_df = read_tables(spark, data_dir, "videos", "catalog_files")
    batches = parse_csv(files_df.where(is_batch_file()), VIDEO_HEADERS)
    rewrite = Rewrite(Catalog(spark, output or scratch_path(spark)))
    return exchange.publish_merged(videos_df, batches, rewrite).select(
        "video_id",
        "action",
        F.col("batch_id").alias("source"),
        "row_seq",
        "title",
        "channel_id",
        "audio_language",
        "length_seconds",
        "views",
    )


def export_catalog_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalog to CSV and read it back, returning every row exactly as a consumer would see it."""
    return exchange.export_catalog_csv(
        spark, table_path(data_dir, "videos"), output or scratch_path(spark)
    )
