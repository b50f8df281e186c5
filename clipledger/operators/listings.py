"""Parse paginated listings: playlist items and channel search results.

Response bodies are reduced to video IDs before any shuffle. Unless stated otherwise, every successfully
fetched page is included, even if an earlier page is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.bodies import parse_body_items, parse_body
from clipledger.functions.values import empty_to_null, or_default, total
from clipledger.operators.responses import (
    ATTEMPT_ORDER,
    CHANNEL_UPLOADS,
    PLAYLIST_ITEMS,
    REQUEST_KEY_COLUMNS,
    SEARCH_VIDEOS,
    parse_first_page_item,
    is_success,
    latest_per_group,
    filter_successful,
)
from clipledger.plans.joins import spread_join
from clipledger.plans.ordered import running_sum, with_window_measures

LISTING_KEY = ["endpoint", "request_key"]
LISTING_ENDPOINTS = (PLAYLIST_ITEMS, SEARCH_VIDEOS)

_PLAYLIST_ITEM_FIELDS = "contentDetails STRUCT<videoId STRING>, snippet STRUCT<resourceId STRUCT<videoId STRING>>"
_SEARCH_HIT_FIELDS = "id STRUCT<videoId STRING>"
_CHANNEL_DETAILS_FIELDS = (
    "contentDetails STRUCT<relatedPlaylists STRUCT<uploads STRING>>"
)


def extract_video_ids(endpoint: str) -> Column:
    """Extract an array of video IDs from a page's ``body``, with null for items that have no video ID."""
    if endpoint == SEARCH_VIDEOS:
        return parse_body_items(F.col("body"), _SEARCH_HIT_FIELDS)["id"]["videoId"]
    return F.transform(
        parse_body_items(F.col("body"), _PLAYLIST_ITEM_FIELDS),
        lambda item: F.coalesce(
            item["contentDetails"]["videoId"], item["snippet"]["resourceId"]["videoId"]
        ),
    )


def parse_listing_pages(
    responses: DataFrame, endpoints: Sequence[str] = LISTING_ENDPOINTS
) -> DataFrame:
    """Return one row per successfully fetched page, with each item's video ID (or null) in ``video_ids``."""
    video_ids = F.coalesce(
        *[
            F.when(F.col("endpoint") == name, extract_video_ids(name))
            for name in endpoints
        ]
    )
    pages = filter_successful(responses, *endpoints).select(
        *REQUEST_KEY_COLUMNS, *ATTEMPT_ORDER, video_ids.alias("video_ids")
    )
    return latest_per_group(pages, REQUEST_KEY_COLUMNS).select(
        *REQUEST_KEY_COLUMNS, "video_ids"
    )


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode ``video_ids`` into one row per non-null ``video_id``, with its index in the page as ``pos``."""
    entries = pages.select("*", F.posexplode("video_ids").alias("pos", "video_id"))
    return entries.where(F.col("video_id").isNotNull()).drop("video_ids")


def _parse_playlist_pages(responses: DataFrame) -> DataFrame:
    pages = parse_listing_pages(responses, [PLAYLIST_ITEMS])
    return pages.select(
        F.col("request_key").alias("playlist_id"), "page_no", "video_ids"
    )


def playlist_entries(responses: DataFrame) -> DataFrame:
    """Return ``playlist_id``, ``page_no``, ``pos`` and ``video_id`` per playlist entry, including duplicates."""
    return explode_page_entries(_parse_playlist_pages(responses))


def playlist_videos(responses: DataFrame) -> DataFrame:
    """Return the ``playlist_entries`` with a consecutive, 1-based ``position`` within each playlist."""
    items = F.transform(
        "video_ids",
        lambda video_id, pos: F.struct(pos.alias("pos"), video_id.alias("video_id")),
    )
    entries = F.filter(items, lambda item: item["video_id"].isNotNull())
    page_size = or_default(F.array_size(F.array_compact("video_ids")), 0)
    pages = with_window_measures(
        _parse_playlist_pages(responses),
        ["playlist_id"],
        ["page_no"],
        listed=running_sum(page_size),
    )
    return (
        pages.withColumn("earlier", F.col("listed") - page_size)
        .select(
            "playlist_id",
            "page_no",
            "earlier",
            F.posexplode(entries).alias("index", "entry"),
        )
        .withColumn("position", F.col("earlier") + F.col("index") + 1)
        .select("playlist_id", "page_no", "entry.pos", "position", "entry.video_id")
    )


def channel_search_videos(responses: DataFrame) -> DataFrame:
    """Return the videos in each channel's search results, dropping non-video hits."""
    hits = explode_page_entries(parse_listing_pages(responses, [SEARCH_VIDEOS]))
    return hits.select(
        F.col("request_key").alias("channel_id"), "page_no", "pos", "video_id"
    )


def uploads_playlists(responses: DataFrame) -> DataFrame:
    """Map each ``channel_id`` to its uploads ``playlist_id``, which is null if missing from the response."""
    return parse_first_page_item(
        responses, CHANNEL_UPLOADS, _CHANNEL_DETAILS_FIELDS
    ).select(
        F.col("request_key").alias("channel_id"),
        F.col("item.contentDetails.relatedPlaylists.uploads").alias("playlist_id"),
    )


def channel_upload_videos(responses: DataFrame) -> DataFrame:
    """Return the videos in each channel's uploads playlist, which unlike search has no result limit."""
    pages = spread_join(
        _parse_playlist_pages(responses), uploads_playlists(responses), "playlist_id"
    )
    return explode_page_entries(pages).select(
        "channel_id", "playlist_id", "page_no", "pos", "video_id"
    )


def listing_progress(responses: DataFrame) -> DataFrame:
    """Report whether each listing has every page from 0 through the last, and where to resume if not."""
    page = parse_body(F.col("body"), "nextPageToken STRING, items ARRAY<STRING>")
    attempts = (
        responses.where(F.col("endpoint").isin(*LISTING_ENDPOINTS))
        .withColumn("page", F.when(is_success() & (F.col("page_no") >= 0), page))
        .select(
            *REQUEST_KEY_COLUMNS,
            *ATTEMPT_ORDER,
            is_success().alias("succeeded"),
            F.col("page").isNotNull().alias("is_good"),
            empty_to_null("page.nextPageToken").alias("token"),
            F.array_size("page.items").alias("item_count"),
        )
    )
    pages = latest_per_group(
        attempts, REQUEST_KEY_COLUMNS, ["succeeded", *ATTEMPT_ORDER]
    ).drop("succeeded", *ATTEMPT_ORDER)

    # Page n is reachable from page 0 if and only if n earlier pages each have a next-page token.
    has_next_page = F.col("token").isNotNull().cast("int")
    is_reachable = F.col("is_good") & (
        F.col("pointers") - has_next_page == F.col("page_no")
    )
    progress = (
        with_window_measures(
            pages, LISTING_KEY, ["page_no"], pointers=running_sum(has_next_page)
        )
        .groupBy(*LISTING_KEY)
        .agg(
            F.bool_or(is_reachable & F.col("token").isNull()).alias("complete"),
            F.count_if(is_reachable).alias("pages_done"),
            total(F.when(is_reachable, F.col("item_count"))).alias("items_done"),
            F.max_by("token", F.when(is_reachable, F.col("page_no"))).alias(
                "resume_token"
            ),
        )
    )
    resume_page_no = F.when(~F.col("complete"), F.col("pages_done").cast("int")).alias(
        "resume_page_no"
    )
    return progress.select(
        *LISTING_KEY,
        "complete",
        "pages_done",
        "items_done",
        resume_page_no,
        "resume_token",
    )
