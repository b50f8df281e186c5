"""Find pending API requests for the next collection run and track the progress of each line in the URL list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.bodies import is_json_object
from clipledger.functions.urls import DEFAULT_SITE, HANDLE, VIDEO, Site
from clipledger.functions.values import floor_divide, is_non_empty, or_default
from clipledger.operators import seeds
from clipledger.operators.ingest import IDS_PER_LOOKUP, new_video_ids, with_progress
from clipledger.operators.listings import (
    LISTING_KEY,
    LISTING_ENDPOINTS,
    parse_listing_pages,
    listing_progress,
)
from clipledger.operators.lookups import (
    get_latest_items_for_ids,
    extract_lookup_video_ids,
    parse_lookup_items,
    find_unavailable_videos,
)
from clipledger.operators.responses import (
    ATTEMPT_ORDER,
    CHANNEL_STATS,
    SEARCH_CHANNEL,
    VIDEO_LOOKUP,
    latest_per_group,
    filter_successful,
)
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.ordered import row_number, with_window_measures
from clipledger.plans.scratch import materialize

REJECTED = "rejected"
LISTING_OPEN = "listing_open"
VIDEOS_OPEN = "videos_open"
PROCESSED = "processed"


def find_pending_requests(
    urls: DataFrame,
    responses: DataFrame,
    videos: DataFrame,
    channels: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return one row per pending ``endpoint`` and ``target``, with the ``page_no`` and ``page_token`` to request.

    This covers listed handles, partially fetched listings, listed videos that are neither stored nor looked up,
    and channels of stored or ingestible videos that are missing from the channel table.
    """
    targets = materialize(
        seeds.deduplicate_targets(seeds.materialize_line_targets(urls, responses, site))
    )
    listings = with_progress(
        targets.where(F.col("endpoint").isin(*LISTING_ENDPOINTS)),
        listing_progress(responses),
    )

    reachable_ids = (
        seeds.expand_targets(targets, parse_listing_pages(responses))
        .select("video_id")
        .distinct()
    )
    pending_ids = materialize(new_video_ids(reachable_ids, videos))
    ids_to_fetch = pending_ids.join(
        extract_lookup_video_ids(responses).select("video_id").distinct(),
        "video_id",
        "left_anti",
    )

    ingestible = get_latest_items_for_ids(
        parse_lookup_items(responses, "snippet STRUCT<channelId STRING>"), pending_ids
    )
    channel_ids = videos.select("channel_id").union(
        ingestible.select("snippet.channelId")
    )
    new_channels = channel_ids.distinct().join(channels, "channel_id", "left_anti")
    handles = (
        seeds.classify_urls(urls, site)
        .where(F.col("kind") == HANDLE)
        .select("identifier")
        .distinct()
    )
    single_page_requests = _build_request_keys(SEARCH_CHANNEL, handles).union(
        _build_request_keys(CHANNEL_STATS, new_channels)
    )
    pending_pages = single_page_requests.join(
        _get_completed_requests(responses, SEARCH_CHANNEL, CHANNEL_STATS),
        LISTING_KEY,
        "left_anti",
    )

    requests = union_all(
        listings.where(~F.col("complete")),
        _build_request_keys(VIDEO_LOOKUP, ids_to_fetch),
        pending_pages,
    )
    return requests.where(is_non_empty("request_key")).select(
        "endpoint",
        F.col("request_key").alias("target"),
        or_default("resume_page_no", 0).alias("page_no"),
        F.col("resume_token").alias("page_token"),
    )


def line_progress(
    urls: DataFrame, responses: DataFrame, videos: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each line's ``kind``, ``status`` and count of ``missing_videos`` (neither stored nor unavailable).

    A line with no identifier, or a handle with no search results, is ``rejected`` with a ``reason``. Other lines
    are ``listing_open`` until their listing is fully fetched, ``videos_open`` while videos are missing, and
    then ``processed``.
    """
    lines = materialize(seeds.resolve_line_targets(urls, responses, site))
    targets = materialize(seeds.deduplicate_targets(lines))
    processed_ids = videos.select("video_id").union(
        find_unavailable_videos(responses, videos).select("video_id")
    )
    target_videos = (
        seeds.expand_targets(targets, parse_listing_pages(responses))
        .select(*LISTING_KEY, "video_id")
        .distinct()
    )
    missing_counts = (
        new_video_ids(target_videos, processed_ids).groupBy(*LISTING_KEY).count()
    )
    target_progress = with_progress(targets, listing_progress(responses)).join(
        missing_counts, LISTING_KEY, "left"
    )
    completed_searches = _get_completed_requests(responses, SEARCH_CHANNEL).select(
        F.col("request_key").alias("identifier"), "readable"
    )
    enriched_lines = spread_join(
        spread_join(lines, target_progress, LISTING_KEY, "left"),
        completed_searches,
        "identifier",
        "left",
    )

    is_unknown_handle = (
        (F.col("kind") == HANDLE) & F.col("request_key").isNull() & F.col("readable")
    )
    reason = F.when(or_default("identifier", "") == "", "no_identifier").when(
        is_unknown_handle, "unknown_handle"
    )
    status = (
        F.when(reason.isNotNull(), REJECTED)
        .when((F.col("kind") != VIDEO) & ~or_default("complete", False), LISTING_OPEN)
        .when(F.col("count") > 0, VIDEOS_OPEN)
        .otherwise(PROCESSED)
    )
    status_columns = [
        status.alias("status"),
        or_default("count", 0).alias("missing_videos"),
        reason.alias("reason"),
    ]
    return enriched_lines.select("line_id", "url", "kind", *status_columns)


def batch_requests(requests: DataFrame, batch_size: int = IDS_PER_LOOKUP) -> DataFrame:
    """Batch the output of ``find_pending_requests`` into API calls.

    Each call has a list of ``targets``: up to ``batch_size`` for video lookups, and one for other endpoints.
    """
    is_video = F.col("endpoint") == VIDEO_LOOKUP
    numbered = with_window_measures(
        requests.where(is_video), [], ["target"], number=row_number()
    )
    batches = numbered.groupBy(
        "endpoint",
        "page_no",
        "page_token",
        floor_divide(F.col("number") - 1, batch_size),
    )
    calls = union_all(
        batches.agg(F.sort_array(F.collect_list("target")).alias("targets")),
        requests.where(~is_video).withColumn("targets", F.array("target")),
    )
    request_key = F.array_join("targets", ",").alias("request_key")
    return calls.select("endpoint", request_key, "page_no", "page_token", "targets")


def _build_request_keys(endpoint: str, keys: DataFrame) -> DataFrame:
    return keys.toDF("request_key").select(
        F.lit(endpoint).alias("endpoint"), "request_key"
    )


def _get_completed_requests(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the requests whose latest successful first page is parseable."""
    pages = filter_successful(responses, *endpoints).where(F.col("page_no") == 0)
    flagged_pages = pages.select(
        *LISTING_KEY, *ATTEMPT_ORDER, is_json_object(F.col("body")).alias("readable")
    )
    return latest_per_group(flagged_pages, LISTING_KEY).where("readable")
