"""Streaming queries that process all available data in a directory. Reuse the same ``output`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.plans.scratch import scratch_path
from clipledger.schemas import PROFILE_COLUMNS
from clipledger.sources.dataset import read_table, read_tables
from clipledger.sources.video_csv import with_joined_lists
from clipledger.streaming.arrivals import read_table_stream
from clipledger.streaming.monitoring import ErrorRates, LookupDelay, QuotaOutages
from clipledger.streaming.tables import ChannelProfiles, VideoIngest
from clipledger.streaming.totals import ChannelTotals, LanguageTotals


def stream_ingest_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the stream of lookup responses and return one row per added video."""
    stream = VideoIngest(
        spark,
        output or scratch_path(spark),
        *read_tables(spark, data_dir, "videos", "categories")
    )
    return with_joined_lists(
        stream.run(read_table_stream(spark, data_dir, "responses"))
    )


def stream_channel_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest profile received for each channel, by fetch time."""
    stream = ChannelProfiles(
        spark, output or scratch_path(spark), read_table(spark, data_dir, "channels")
    )
    channels_df = stream.run(read_table_stream(spark, data_dir, "responses"))
    return channels_df.select(
        "channel_id", *PROFILE_COLUMNS, "total_views", "updated_at"
    )


def stream_catalog_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return running totals per channel over all CSV batches received so far."""
    return ChannelTotals(spark, output or scratch_path(spark)).run(
        read_table_stream(spark, data_dir, "catalog_files")
    )


def stream_language_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return running totals per language over the distinct videos received so far."""
    return LanguageTotals(spark, output or scratch_path(spark)).run(
        read_table_stream(spark, data_dir, "videos")
    )


def stream_error_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the fraction of failed attempts per endpoint and hour."""
    return ErrorRates(spark, output or scratch_path(spark)).run(
        read_table_stream(spark, data_dir, "responses")
    )


def stream_quota_outages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize quota errors into one row per outage, spanning its first to its last error."""
    return QuotaOutages(spark, output or scratch_path(spark)).run(
        read_table_stream(spark, data_dir, "responses")
    )


def stream_lookup_delay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each newly discovered video to its lookup, or to null if none followed within an hour."""
    stream = LookupDelay(
        spark, output or scratch_path(spark), read_table(spark, data_dir, "videos")
    )
    return stream.run(read_table_stream(spark, data_dir, "responses"))
