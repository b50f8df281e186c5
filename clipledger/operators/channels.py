"""Build the channel table by joining catalog aggregates with channel profiles from the API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.times import parse_leading_date
from clipledger.functions.values import (
    with_pushdown_barrier,
    is_non_empty,
    join_list,
    or_default,
    or_empty_list,
    parse_count,
    total,
    total_hours,
    trimmed_terms,
)
from clipledger.operators.listings import channel_search_videos, channel_upload_videos
from clipledger.operators.responses import (
    ATTEMPT_ORDER,
    CHANNEL_STATS,
    parse_first_item,
    latest_per_group,
    filter_successful,
)
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.screens import bloom_semi_join
from clipledger.schemas import CHANNELS

# Catalog columns required to compute a channel row.
ROLLUP_COLUMNS = ["video_id", "channel_id", "topics", "length_seconds", "views", "tags"]

_PROFILE_FIELDS = """
    snippet STRUCT<title STRING, publishedAt STRING>,
    statistics STRUCT<subscriberCount STRING, videoCount STRING>
"""


def filter_with_channel_id(videos: DataFrame) -> DataFrame:
    """Return the rows with a non-empty ``channel_id``."""
    return videos.where(is_non_empty("channel_id"))


def channel_rollup(videos: DataFrame) -> DataFrame:
    """Aggregate row count, views and hours (including duplicates) and distinct video count per channel."""
    return (
        filter_with_channel_id(videos)
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("row_count"),
            total("views").alias("total_views"),
            F.count_distinct("video_id").alias("catalog_videos"),
            total_hours().alias("total_hours"),
        )
    )


def channel_term_sets(videos: DataFrame, untrimmed: bool = False) -> DataFrame:
    """Collect each channel's distinct ``tags`` and ``topics`` into sorted, possibly empty arrays.

    Terms are deduplicated before they are collected, so the task that builds a channel's arrays only
    receives distinct terms, regardless of video count. ``untrimmed`` matches legacy channel files: it
    splits the serialized lists on commas, preserving whitespace and empty terms.
    """
    tags, topics = (
        or_empty_list(F.split(join_list(name), ",") if untrimmed else name)
        for name in ("tags", "topics")
    )
    is_term = F.lit(True) if untrimmed else is_non_empty("term")
    terms = (
        filter_with_channel_id(videos)
        .select(
            "channel_id",
            F.size(tags).alias("tag_count"),
            F.concat(tags, topics).alias("terms"),
        )
        .select(
            "channel_id",
            "tag_count",
            F.posexplode_outer("terms").alias("index", "term"),
        )
        .select(
            "channel_id", (F.col("index") < F.col("tag_count")).alias("is_tag"), "term"
        )
    )
    agg_exprs = [
        F.sort_array(
            F.collect_list(F.when(matches_type & is_term, F.col("term")))
        ).alias(name)
        for name, matches_type in (
            ("tags", F.col("is_tag")),
            ("topics", ~F.col("is_tag")),
        )
    ]
    return terms.distinct().groupBy("channel_id").agg(*agg_exprs)


def parse_channel_profiles(responses: DataFrame) -> DataFrame:
    """Parse each successful channel lookup into a ``profile``, which is null if the response is incomplete."""
    snippet = F.col("item.snippet")
    statistics = F.col("item.statistics")
    subscribers = parse_count(statistics["subscriberCount"])
    reported_videos = parse_count(statistics["videoCount"])
    is_complete = (
        snippet["title"].isNotNull()
        & snippet["publishedAt"].isNotNull()
        & statistics.isNotNull()
        & subscribers.isNotNull()
        & reported_videos.isNotNull()
    )
    profile = F.struct(
        snippet["title"].alias("channel_name"),
        subscribers.alias("subscribers"),
        reported_videos.alias("reported_videos"),
        parse_leading_date(snippet["publishedAt"]).alias("created_date"),
    )
    item = with_pushdown_barrier(parse_first_item(_PROFILE_FIELDS))
    return (
        filter_successful(responses, CHANNEL_STATS)
        .select(
            F.col("request_key").alias("channel_id"), *ATTEMPT_ORDER, item.alias("item")
        )
        .select(
            "channel_id", *ATTEMPT_ORDER, F.when(is_complete, profile).alias("profile")
        )
    )


def flatten_channels(responses: DataFrame) -> DataFrame:
    """Return each channel's latest profile, dropping channels whose latest lookup is incomplete."""
    latest = latest_per_group(parse_channel_profiles(responses), ["channel_id"])
    return latest.where(F.col("profile").isNotNull()).select("channel_id", "profile.*")


def filter_new_channel_videos(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the video rows whose channel is not in the channel table.

    New channel IDs are computed first. There are usually few, which avoids shuffling the videos.
    """
    new_channels = (
        filter_with_channel_id(videos)
        .select("channel_id")
        .distinct()
        .join(channels, "channel_id", "left_anti")
    )
    return bloom_semi_join(videos, new_channels, "channel_id")


def enrich_channels(
    videos: DataFrame, responses: DataFrame, untrimmed: bool = False
) -> DataFrame:
    """Build a channel table row for each channel in ``videos``. API columns are null if it has no profile."""
    totals = channel_rollup(videos).join(
        channel_term_sets(videos, untrimmed), "channel_id"
    )
    return totals.join(flatten_channels(responses), "channel_id", "left").select(
        *CHANNELS.names
    )


def upsert_channels(channels: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``channels`` by ``channel_id`` and label each row with its ``action``."""

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("channel_id", F.struct(*CHANNELS.names).alias(name))

    action = F.when(F.col("fresh").isNull(), "kept").when(
        F.col("stored").isNull(), "inserted"
    )
    return (
        pack_as_struct(channels, "stored")
        .join(pack_as_struct(updates, "fresh"), "channel_id", "full")
        .select(
            F.coalesce("fresh", "stored").alias("row"),
            action.otherwise("replaced").alias("action"),
        )
        .select("row.*", "action")
    )


def channel_drift(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Compare each channel's stored totals and tags with the current catalog."""

    def explode_tags(df: DataFrame) -> DataFrame:
        return df.select("channel_id", F.explode(trimmed_terms("tags")).alias("tag"))

    new_tags = (
        explode_tags(filter_with_channel_id(videos))
        .distinct()
        .join(explode_tags(channels), ["channel_id", "tag"], "left_anti")
        .groupBy("channel_id")
        .count()
    )
    stored = channels.select(
        "channel_id",
        F.lit(True).alias("is_stored"),
        F.col("total_views").alias("stored_views"),
        F.col("total_hours").alias("stored_hours"),
    )
    current = channel_rollup(videos).select(
        "channel_id",
        F.col("total_views").alias("current_views"),
        F.col("total_hours").alias("current_hours"),
    )
    status = F.when(F.col("is_stored").isNull(), "catalog_only").when(
        F.col("current_views").isNull(), "table_only"
    )
    return stored.join(
        current.join(new_tags, "channel_id", "left"), "channel_id", "full"
    ).select(
        "channel_id",
        status.otherwise("both").alias("status"),
        "stored_views",
        "current_views",
        (F.col("current_views") - F.col("stored_views")).alias("view_change"),
        "stored_hours",
        "current_hours",
        or_default("count", 0).alias("new_tags"),
    )


def channel_coverage(responses: DataFrame, videos: DataFrame) -> DataFrame:
    """Compare API-reported, listed and stored video counts for each channel with a profile."""
    uploads = channel_upload_videos(responses).select(
        "channel_id", "video_id", F.lit(True).alias("by_uploads")
    )
    search_hits = channel_search_videos(responses).select(
        "channel_id", "video_id", F.lit(False).alias("by_uploads")
    )
    listed_videos = (
        union_all(uploads, search_hits)
        .groupBy("channel_id", "video_id")
        .agg(
            F.bool_or("by_uploads").alias("in_uploads"),
            F.bool_and("by_uploads").alias("only_in_uploads"),
        )
    )
    stored_ids = videos.select("video_id", F.lit(True).alias("is_stored")).distinct()
    listing_counts = (
        spread_join(listed_videos, stored_ids, "video_id", "left")
        .groupBy("channel_id")
        .agg(
            F.count_if("in_uploads").alias("upload_videos"),
            F.count_if("only_in_uploads").alias("missed_by_search"),
            F.count_if(F.col("is_stored").isNull()).alias("missing_videos"),
        )
    )
    catalog_counts = videos.groupBy("channel_id").agg(
        F.count_distinct("video_id").alias("catalog_videos")
    )
    metric_columns = [
        "upload_videos",
        "missed_by_search",
        "catalog_videos",
        "missing_videos",
    ]
    reported_videos = F.col("reported_videos")
    return (
        flatten_channels(responses)
        .join(listing_counts, "channel_id", "left")
        .join(catalog_counts, "channel_id", "left")
        .select(
            "channel_id",
            reported_videos,
            *[or_default(name, 0).alias(name) for name in metric_columns]
        )
        .withColumn(
            "coverage",
            F.when(reported_videos > 0, F.col("catalog_videos") / reported_videos),
        )
    )
