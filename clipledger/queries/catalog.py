"""Video catalog queries: reports, duplicates, trends and data quality."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.jobs import upkeep
from clipledger.operators import dedup, reports, tags, trends
from clipledger.plans.scratch import scratch_path
from clipledger.schemas import STORED_ORDER
from clipledger.sources.dataset import read_table, read_tables, table_path
from clipledger.sources.video_csv import with_joined_lists


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate video duration, row count and views by audio language."""
    return reports.distribution(read_table(spark, data_dir, "videos"), "audio_language")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate video duration, row count and views by category."""
    return reports.distribution(read_table(spark, data_dir, "videos"), "category")


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate videos by topic. A video with multiple topics counts toward each of them."""
    return reports.topic_distribution(read_table(spark, data_dir, "videos"))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the catalog's durations, size and duplicates."""
    return reports.catalog_summary(read_table(spark, data_dir, "videos")).drop(
        "total_views"
    )


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog report as one table, with rows numbered in display order."""
    return reports.full_report(read_table(spark, data_dir, "videos"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicated video ID, to check for conflicts before deduplication."""
    return dedup.duplicate_rows(read_table(spark, data_dir, "videos"))


def dedup_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a deduplicated catalog snapshot, keeping the first row for each video."""
    snapshot_df = upkeep.dedup_videos(
        spark, table_path(data_dir, "videos"), output or scratch_path(spark)
    )
    return with_joined_lists(snapshot_df)


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run deduplication and report what would be dropped and retained, per batch and overall."""
    return dedup.dedup_audit(read_table(spark, data_dir, "videos"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the video count, channel count and total hours of the deduplicated catalog."""
    return dedup.ingest_summary(
        dedup.dedup_keep_first(read_table(spark, data_dir, "videos"))
    )


def reupload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video that also exists under another ID, which double-counts its duration."""
    return dedup.find_reupload_groups(read_table(spark, data_dir, "videos"))


def validate_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return rows with missing or invalid values, and write valid and quarantined rows separately."""
    videos_path = table_path(data_dir, "videos")
    categories_path = table_path(data_dir, "categories")
    quarantined_df = upkeep.validate_videos(
        spark, videos_path, output or scratch_path(spark), categories_path
    )
    return quarantined_df.select(*STORED_ORDER, "video_id", "problems")


def refresh_video_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each video's stored and latest fetched view counts, and write the updated catalog as a new version."""
    videos_path = table_path(data_dir, "videos")
    responses_path = table_path(data_dir, "responses")
    refreshed_df = upkeep.refresh_video_views(
        spark, videos_path, responses_path, output or scratch_path(spark)
    )
    return refreshed_df.select(
        "video_id", *STORED_ORDER, "old_views", "views", "refreshed_at"
    )


def language_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct videos by language and category; ``level`` distinguishes detail rows from subtotals."""
    return trends.language_category_totals(read_table(spark, data_dir, "videos"))


def publishing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publishing volume by language and month, to show growth or decline."""
    return trends.publishing_trend(read_table(spark, data_dir, "videos"))


def top_channels_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 channels per language by total video duration, with each channel's share."""
    return trends.top_channels_by_language(
        *read_tables(spark, data_dir, "videos", "channels")
    )


def top_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five most-viewed videos per channel, with each video's share of the channel's views."""
    return trends.top_videos_per_channel(read_table(spark, data_dir, "videos"))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur on at least five videos; ``lift`` above 1 indicates related tags."""
    return tags.tag_pairs(read_table(spark, data_dir, "videos"))
