"""Playlist aggregates, pairwise overlap, and channel groups connected by shared playlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import total, total_hours
from clipledger.operators.channels import filter_with_channel_id
from clipledger.operators.dedup import unique_videos
from clipledger.operators.graphs import connected_components
from clipledger.operators.listings import playlist_entries
from clipledger.operators.similarity import find_similar_sets
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import materialize
from clipledger.schemas import UNKNOWN


def playlist_totals(responses: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each playlist's size and the hours, views and most common known language of its stored videos."""
    playlist_videos = (
        playlist_entries(responses)
        .groupBy("playlist_id", "video_id")
        .agg(F.count("*").alias("entries"))
    )
    language = F.when(
        ~F.col("audio_language").isin("", UNKNOWN), F.col("audio_language")
    )
    stored_videos = unique_videos(videos).select(
        "video_id",
        "length_seconds",
        "views",
        language.alias("language"),
        F.lit(True).alias("is_stored"),
    )
    by_language = (
        spread_join(playlist_videos, stored_videos, "video_id", "left")
        .groupBy("playlist_id", "language")
        .agg(
            F.sum("entries").alias("entries"),
            F.count("*").alias("videos"),
            F.count("is_stored").alias("stored"),
            F.sum("length_seconds").alias("length_seconds"),
            F.sum("views").alias("views"),
        )
    )
    language_sort_key = F.when(
        F.col("language").isNotNull(), F.struct(-F.col("videos"), "language")
    )
    return by_language.groupBy("playlist_id").agg(
        F.sum("entries").alias("entry_count"),
        F.sum("videos").alias("video_count"),
        F.sum("stored").alias("stored_videos"),
        total_hours().alias("total_hours"),
        total("views").alias("total_views"),
        F.min(language_sort_key)["language"].alias("main_language"),
    )


def playlist_overlap(responses: DataFrame, min_jaccard: float = 0.5) -> DataFrame:
    """Return all playlist pairs whose video sets have a Jaccard similarity of at least ``min_jaccard``."""
    members = (
        playlist_entries(responses)
        .select("playlist_id", "video_id")
        .toDF("set_id", "item")
    )
    pairs = find_similar_sets(members, min_jaccard)
    return pairs.toDF(
        "playlist_a", "playlist_b", "videos_a", "videos_b", "shared_videos", "jaccard"
    )


def playlist_channel_groups(responses: DataFrame, videos: DataFrame) -> DataFrame:
    """Group channels into connected components, where channels are linked if they share a playlist."""
    video_channels = materialize(
        filter_with_channel_id(unique_videos(videos)).select("video_id", "channel_id")
    )
    playlist_channels = materialize(
        spread_join(playlist_entries(responses), video_channels, "video_id")
        .select("playlist_id", "channel_id")
        .distinct()
    )
    # Linking a playlist's channels to one anchor channel gives the same components as linking all pairs.
    anchors = playlist_channels.groupBy("playlist_id").agg(
        F.min("channel_id").alias("anchor")
    )
    edges = (
        spread_join(playlist_channels, anchors, "playlist_id")
        .select("anchor", "channel_id")
        .toDF("source", "target")
    )
    channel_components = materialize(
        video_channels.select("channel_id")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "channel_id"),
            "channel_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "channel_id"))
    )
    groups = channel_components.groupBy("component").agg(
        F.min("channel_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return spread_join(channel_components, groups, "component").select(
        "channel_id", "group_id", "group_size"
    )
