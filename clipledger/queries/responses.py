"""Queries over stored API responses: video metadata and fetch outcomes."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.jobs import responses as response_jobs
from clipledger.operators import history, lookups, responses
from clipledger.plans.scratch import scratch_path
from clipledger.sources.dataset import read_table, read_tables, table_path
from clipledger.sources.video_csv import with_joined_lists


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each lookup item into a catalog row, exactly as ingestion would store it."""
    responses_df, categories_df = read_tables(
        spark, data_dir, "responses", "categories"
    )
    return with_joined_lists(
        lookups.flatten_videos(responses_df, categories_df, once=True)
    )


def flatten_videos_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each lookup item into a legacy-format row, as ``ingest-videos-distinct`` would store it."""
    responses_df = read_table(spark, data_dir, "responses")
    return with_joined_lists(lookups.flatten_videos_raw(responses_df, once=True))


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per duration string, to show where the standard and legacy formats would differ."""
    return lookups.normalize_durations(read_table(spark, data_dir, "responses"))


def unavailable_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video that is no longer available, with the affected catalog rows."""
    return lookups.find_unavailable_videos(
        *read_tables(spark, data_dir, "responses", "videos")
    )


def view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count delta for each pair of consecutive lookups of a video."""
    return history.view_growth(read_table(spark, data_dir, "responses"))


def video_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the video metadata history (SCD Type 2): one row per version with its validity interval."""
    return response_jobs.record_video_history(
        spark, table_path(data_dir, "responses"), output or scratch_path(spark)
    )


def views_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views per subscriber for each lookup item; a high ``ratio`` indicates reach beyond subscribers."""
    return history.views_per_subscriber(read_table(spark, data_dir, "responses"))


def fetch_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each failed attempt with its reason, and append new failures to the error log."""
    return response_jobs.log_fetch_errors(
        spark, table_path(data_dir, "responses"), output or scratch_path(spark)
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request outcomes and retry overhead by endpoint and day, to measure retry effectiveness."""
    return responses.retry_outcomes(read_table(spark, data_dir, "responses"))
