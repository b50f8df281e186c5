"""Channel queries: totals, profiles, tags and links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.functions.values import join_list
from clipledger.jobs import channels as channel_jobs
from clipledger.operators import channels, links, tags, trends
from clipledger.plans.scratch import scratch_path
from clipledger.sources.dataset import read_table, read_tables, table_path
from clipledger.sources.video_csv import with_joined_lists


def channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalog's views, distinct videos and hours by channel."""
    return channels.channel_rollup(read_table(spark, data_dir, "videos")).drop(
        "row_count"
    )


def channel_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per channel with its sorted, distinct tags and topics and their counts."""
    return channels.channel_term_sets(read_table(spark, data_dir, "videos")).select(
        "channel_id",
        join_list("tags").alias("tags"),
        F.size("tags").cast("long").alias("tag_count"),
        join_list("topics").alias("topics"),
        F.size("topics").cast("long").alias("topic_count"),
    )


def flatten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's latest API profile: name, subscribers, video count and creation date."""
    return channels.flatten_channels(read_table(spark, data_dir, "responses"))


def enrich_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a refresh would insert: channels with stored videos but no row in the channel table."""
    videos, existing, responses = read_tables(
        spark, data_dir, "videos", "channels", "responses"
    )
    return with_joined_lists(
        channels.enrich_channels(
            channels.filter_new_channel_videos(videos, existing), responses
        )
    )


def upsert_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all channels that have videos, then write and return the new version of the channel table."""
    input_paths = [
        table_path(data_dir, name) for name in ("videos", "responses", "channels")
    ]
    return with_joined_lists(
        channel_jobs.upsert_channels(spark, *input_paths, output or scratch_path(spark))
    )


def channel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift in each channel's stored metrics, to show whether an upsert is needed."""
    return channels.channel_drift(*read_tables(spark, data_dir, "videos", "channels"))


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of videos still to be collected for each channel with a profile."""
    return channels.channel_coverage(
        *read_tables(spark, data_dir, "responses", "videos")
    )


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's upload gaps and streaks, for choosing its polling interval."""
    return trends.upload_cadence(read_table(spark, data_dir, "videos"))


def distinctive_channel_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten tags per channel that are frequent in that channel and rare in others."""
    return tags.distinctive_channel_tags(read_table(spark, data_dir, "videos"))


def channel_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's PageRank. High-scoring channels outside the catalog are candidates for ingestion."""
    return links.channel_link_rank(read_table(spark, data_dir, "videos"))


def channel_discovery_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel reachable by links from the seed URLs, with its hop count."""
    return links.channel_discovery_hops(
        *read_tables(spark, data_dir, "videos", "source_urls")
    )


def spread_channel_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's language, propagated from its neighbours in the link graph when unknown."""
    return links.propagate_channel_language(read_table(spark, data_dir, "videos"))
