"""Playlist and channel listing queries."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.jobs.responses import plan_listing_restarts
from clipledger.operators import listings, playlists, quota
from clipledger.plans.scratch import scratch_path
from clipledger.sources.dataset import read_table, read_tables, table_path


def playlist_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per playlist entry, numbered consecutively across pages."""
    return listings.playlist_videos(read_table(spark, data_dir, "responses"))


def channel_search_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video in each channel's search results."""
    return listings.channel_search_videos(read_table(spark, data_dir, "responses"))


def channel_upload_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each channel's uploads playlist."""
    return listings.channel_upload_videos(read_table(spark, data_dir, "responses"))


def listing_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the fetch progress of each listing and write incomplete listings to a work list."""
    return plan_listing_restarts(
        spark, table_path(data_dir, "responses"), output or scratch_path(spark)
    )


def playlist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per playlist with its size and the catalog totals for its videos."""
    return playlists.playlist_totals(
        *read_tables(spark, data_dir, "responses", "videos")
    )


def playlist_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlist pairs with at least 50% video overlap, to identify redundant playlists."""
    return playlists.playlist_overlap(read_table(spark, data_dir, "responses"))


def playlist_channel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each channel to a community based on shared playlists."""
    return playlists.playlist_channel_groups(
        *read_tables(spark, data_dir, "responses", "videos")
    )


def best_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 20 listings in order of marginal gain, to make the most of a limited API quota."""
    return quota.select_best_sources(
        *read_tables(spark, data_dir, "responses", "videos")
    )
