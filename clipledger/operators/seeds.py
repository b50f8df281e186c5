"""Classify the lines of the seed URL list and expand them into videos.

A line's *target* is the listing it refers to, identified by ``endpoint`` and ``request_key``. For a
single-video URL, the target is the lookup endpoint and the video id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions import urls as rules
from clipledger.functions.urls import (
    CHANNEL,
    DEFAULT_SITE,
    HANDLE,
    PLAYLIST,
    VIDEO,
    Site,
)
from clipledger.functions.values import with_pushdown_barrier, or_default, total_hours
from clipledger.operators.dedup import unique_videos
from clipledger.operators.listings import (
    LISTING_KEY,
    parse_listing_pages,
    explode_page_entries,
)
from clipledger.operators.responses import (
    PLAYLIST_ITEMS,
    SEARCH_CHANNEL,
    SEARCH_VIDEOS,
    VIDEO_LOOKUP,
    parse_first_page_item,
)
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import materialize


def _with_classification(urls: DataFrame, source: Column) -> DataFrame:
    return urls.withColumn("source", with_pushdown_barrier(source)).select(
        "line_id", "url", "source.kind", "source.identifier"
    )


def classify_urls(urls: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``kind`` and ``identifier`` using the general ingest's marker-based rules."""
    return _with_classification(urls, rules.source_by_marker(F.col("url"), site))


def classify_urls_by_host(urls: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``kind`` and ``identifier`` using the distinct ingest's host-based rules."""
    return _with_classification(urls, rules.source_by_host(F.col("url"), site))


def screen_urls(
    urls: DataFrame, accepted_kinds: Sequence[str] = (PLAYLIST, CHANNEL)
) -> DataFrame:
    """Add ``kind``, ``identifier`` and an ``accepted`` flag using the collection ingest's pattern-based rules."""
    classified = _with_classification(urls, rules.source_by_pattern(F.col("url")))
    return classified.withColumn(
        "accepted", or_default(F.col("kind").isin(*accepted_kinds), False)
    )


def canonical_sources(urls: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each distinct source with its first line id, line count and number of URL variants."""
    return (
        _with_classification(urls, rules.canonical_source(F.col("url"), site))
        .dropna(subset="kind")
        .groupBy("kind", "identifier")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count("*").alias("line_count"),
            F.count_distinct(F.trim("url")).alias("spellings"),
        )
    )


def _parse_handle_searches(responses: DataFrame) -> DataFrame:
    """Return ``identifier`` and the first result's ``channel_id`` for each handle with a successful search response."""
    searches = parse_first_page_item(
        responses, SEARCH_CHANNEL, "snippet STRUCT<channelId STRING>"
    )
    return searches.select(
        F.col("request_key").alias("identifier"),
        F.col("item.snippet.channelId").alias("channel_id"),
    )


def resolve_handles(
    urls: DataFrame, responses: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Resolve each distinct handle to the channel of its first search result, or report why it is unresolved."""
    handles = (
        classify_urls(urls, site)
        .where(F.col("kind") == HANDLE)
        .select("identifier")
        .distinct()
    )
    outcome = F.when(F.col("channel_id").isNotNull(), "resolved").otherwise("no_hit")
    searches = _parse_handle_searches(responses).withColumn("outcome", outcome)
    return handles.join(searches, "identifier", "left").select(
        F.col("identifier").alias("handle"),
        "channel_id",
        or_default("outcome", "not_fetched").alias("outcome"),
    )


def target_endpoint(channel_endpoint: str = SEARCH_VIDEOS) -> Column:
    """Map a classified line's ``kind`` to its target endpoint."""
    kind = F.col("kind")
    return (
        F.when(kind == VIDEO, VIDEO_LOOKUP)
        .when(kind == PLAYLIST, PLAYLIST_ITEMS)
        .when(kind.isin(CHANNEL, HANDLE), channel_endpoint)
    )


def resolve_line_targets(
    urls: DataFrame, responses: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Add each line's target to the output of ``classify_urls``. Channels and handles use the video search endpoint."""
    lines = spread_join(
        classify_urls(urls, site),
        _parse_handle_searches(responses),
        "identifier",
        "left",
    )
    request_key = F.when(F.col("kind") == HANDLE, F.col("channel_id")).otherwise(
        F.col("identifier")
    )
    return lines.withColumns(
        {"endpoint": target_endpoint(), "request_key": request_key}
    ).drop("channel_id")


def materialize_line_targets(
    urls: DataFrame, responses: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Materialize the ``line_id``, ``kind`` and target of each line."""
    return materialize(
        resolve_line_targets(urls, responses, site).select(
            "line_id", "kind", *LISTING_KEY
        )
    )


def deduplicate_targets(targets: DataFrame) -> DataFrame:
    """Deduplicate targets so each is expanded only once, adding ``first_line_id`` and ``line_count``."""
    return targets.groupBy(*LISTING_KEY).agg(
        F.min("line_id").alias("first_line_id"), F.count("*").alias("line_count")
    )


def expand_targets(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Explode each target into one row per listed video, adding ``page_no``, ``pos`` and ``video_id``."""
    is_video = F.col("endpoint") == VIDEO_LOOKUP
    target_pages = spread_join(targets.where(~is_video), pages, LISTING_KEY)
    single_videos = targets.where(is_video).withColumns(
        {"page_no": F.lit(0), "video_ids": F.array("request_key")}
    )
    # A long listing referenced by many lines fans out in the join, so rebalance its pages before exploding them.
    return explode_page_entries(
        target_pages.hint("rebalance").unionByName(single_videos)
    )


def expand_urls(
    urls: DataFrame, responses: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Expand each line into its videos and their listing positions, keeping duplicates within and across lines."""
    expanded = expand_targets(
        materialize_line_targets(urls, responses, site), parse_listing_pages(responses)
    )
    return expanded.select("line_id", "kind", "page_no", "pos", "video_id")


def get_reachable_videos(
    urls: DataFrame, responses: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each distinct video from ``expand_urls`` with its ``first_line_id`` and number of ``mentions``."""
    expanded = expand_targets(
        deduplicate_targets(materialize_line_targets(urls, responses, site)),
        parse_listing_pages(responses),
    )
    return expanded.groupBy("video_id").agg(
        F.min("first_line_id").alias("first_line_id"),
        F.sum("line_count").alias("mentions"),
    )


def source_yield(
    urls: DataFrame, responses: DataFrame, videos: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count each line's videos: all listed, already stored, new and first listed by it, and exclusive to it."""
    lines = materialize_line_targets(urls, responses, site)
    target_videos = (
        expand_targets(deduplicate_targets(lines), parse_listing_pages(responses))
        .drop("page_no", "pos")
        .distinct()
    )
    stored_videos = unique_videos(videos).select(
        "video_id", "length_seconds", F.lit(True).alias("is_stored")
    )
    video_line_stats = target_videos.groupBy("video_id").agg(
        F.min("first_line_id").alias("finder_line_id"),
        F.sum("line_count").alias("reaching_lines"),
    )
    is_new_video = F.col("is_stored").isNull() & (
        F.col("finder_line_id") == F.col("first_line_id")
    )
    target_metrics = (
        spread_join(
            target_videos,
            video_line_stats.join(stored_videos, "video_id", "left"),
            "video_id",
        )
        .groupBy(*LISTING_KEY, "first_line_id")
        .agg(
            F.count("*").alias("listed_videos"),
            F.count("is_stored").alias("stored_videos"),
            total_hours().alias("stored_hours"),
            F.count_if(is_new_video).alias("new_videos"),
            F.count_if(F.col("reaching_lines") == 1).alias("sole_videos"),
        )
    )
    metric_columns = [
        "listed_videos",
        "stored_videos",
        "stored_hours",
        "new_videos",
        "sole_videos",
    ]
    return (
        spread_join(lines, target_metrics, LISTING_KEY, "left")
        .withColumn(
            "new_videos",
            F.when(F.col("line_id") == F.col("first_line_id"), F.col("new_videos")),
        )
        .select(
            "line_id",
            "kind",
            *[or_default(name, 0).alias(name) for name in metric_columns]
        )
    )
