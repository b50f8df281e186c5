"""Build the rows to ingest: videos reachable from the URL list that are not yet in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.urls import CHANNEL, DEFAULT_SITE, Site
from clipledger.functions.values import floor_divide, or_default
from clipledger.operators import seeds
from clipledger.operators.listings import (
    LISTING_KEY,
    parse_listing_pages,
    explode_page_entries,
    uploads_playlists,
)
from clipledger.operators.lookups import (
    flatten_videos,
    flatten_videos_raw,
    lookup_distinct_videos,
    lookup_videos,
)
from clipledger.operators.responses import PLAYLIST_ITEMS
from clipledger.plans.joins import spread_join
from clipledger.plans.ordered import row_number, with_window_measures
from clipledger.plans.scratch import materialize
from clipledger.schemas import CATALOG_COLUMNS

# Processing order of ingest candidates.
CANDIDATE_ORDER = ["line_id", "page_no", "pos"]

# Maximum number of IDs the API accepts per lookup request.
IDS_PER_LOOKUP = 50


def new_video_ids(candidates: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the candidate rows whose ``video_id`` is not in the catalog, preserving duplicates."""
    return spread_join(
        candidates, videos.select("video_id").distinct(), "video_id", "left_anti"
    )


def _filter_new_distinct_ids(candidates: DataFrame, videos: DataFrame) -> DataFrame:
    """Like ``new_video_ids`` for one row per video. With no key skew, the join reuses both sides' partitioning."""
    return candidates.join(
        videos.select("video_id").distinct(), "video_id", "left_anti"
    )


def pending_video_ids(
    urls: DataFrame, responses: DataFrame, videos: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the distinct videos that are reachable from the URL list but missing from the catalog."""
    return _filter_new_distinct_ids(
        seeds.get_reachable_videos(urls, responses, site), videos
    )


def build_lookup_batches(
    candidates: DataFrame, batch_size: int = IDS_PER_LOOKUP
) -> DataFrame:
    """Batch each line's candidates, in listing order, into lookup requests of at most ``batch_size`` IDs."""
    numbered = with_window_measures(
        candidates.select(*CANDIDATE_ORDER, "video_id"),
        ["line_id"],
        ["page_no", "pos"],
        number=row_number(),
    )
    batch_no = floor_divide(F.col("number") - 1, batch_size).cast("int")
    ordered_ids = F.sort_array(F.collect_list(F.struct("number", "video_id")))[
        "video_id"
    ]
    return numbered.groupBy("line_id", batch_no.alias("batch_no")).agg(
        F.count("*").cast("int").alias("id_count"),
        F.array_join(ordered_ids, ",").alias("request_key"),
    )


def build_ingest_rows(
    urls: DataFrame,
    responses: DataFrame,
    videos: DataFrame,
    categories: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Build the rows for the general ingest.

    Candidates are only checked against the catalog, so duplicates within the input are preserved.
    """
    candidates = new_video_ids(seeds.expand_urls(urls, responses, site), videos)
    rows = lookup_videos(candidates, flatten_videos(responses, categories))
    return rows.select(*CANDIDATE_ORDER, *CATALOG_COLUMNS)


def build_missing_rows(
    urls: DataFrame,
    responses: DataFrame,
    videos: DataFrame,
    categories: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Like ``build_ingest_rows``, but return one row per video and include its source ``response_id``."""
    pending = pending_video_ids(urls, responses, videos, site)
    rows = lookup_distinct_videos(pending, flatten_videos(responses, categories))
    return rows.select("first_line_id", "response_id", *CATALOG_COLUMNS)


def build_raw_ingest_rows(
    urls: DataFrame, responses: DataFrame, videos: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Build one legacy-format row per video for the distinct ingest, expanding channels via uploads playlists."""
    uploads = uploads_playlists(responses).withColumnRenamed("channel_id", "identifier")
    sources = (
        seeds.classify_urls_by_host(urls, site).select("kind", "identifier").distinct()
    )
    request_key = F.when(F.col("kind") == CHANNEL, F.col("playlist_id")).otherwise(
        F.col("identifier")
    )
    targets = sources.join(uploads, "identifier", "left").select(
        seeds.target_endpoint(channel_endpoint=PLAYLIST_ITEMS).alias("endpoint"),
        request_key.alias("request_key"),
    )
    candidates = seeds.expand_targets(
        materialize(targets.distinct()),
        parse_listing_pages(responses, [PLAYLIST_ITEMS]),
    )
    pending = _filter_new_distinct_ids(candidates.select("video_id").distinct(), videos)
    return lookup_distinct_videos(pending, flatten_videos_raw(responses)).select(
        *CATALOG_COLUMNS
    )


def collection_targets(validated_urls: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the distinct listings for the accepted URL lines, with their pagination progress."""
    targets = validated_urls.where("accepted").select(
        "line_id",
        seeds.target_endpoint().alias("endpoint"),
        F.col("identifier").alias("request_key"),
    )
    return with_progress(seeds.deduplicate_targets(targets), progress)


def with_progress(targets: DataFrame, progress: DataFrame) -> DataFrame:
    """Add the ``complete`` flag and resume position to distinct targets. Unrequested targets are incomplete."""
    return (
        targets.join(progress, LISTING_KEY, "left")
        .withColumn("complete", or_default("complete", False))
        .withColumn(
            "resume_page_no",
            F.when(~F.col("complete"), or_default("resume_page_no", 0)),
        )
        .select(
            *LISTING_KEY, "first_line_id", "complete", "resume_page_no", "resume_token"
        )
    )


def build_collection_ingest_rows(
    targets: DataFrame, responses: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the rows for the collection ingest from the complete listings in ``collection_targets``.

    Equivalent to processing the lines sequentially: each video is assigned to the first line that
    lists it, and duplicates within that line's listing are preserved.
    """
    complete_targets = targets.where("complete").select(
        *LISTING_KEY, F.col("first_line_id").alias("line_id")
    )
    entries = explode_page_entries(
        spread_join(parse_listing_pages(responses), complete_targets, LISTING_KEY)
    )
    candidates = materialize(
        new_video_ids(entries.select(*CANDIDATE_ORDER, "video_id"), videos)
    )
    first_lines = candidates.groupBy("video_id").agg(F.min("line_id").alias("line_id"))
    video_details = lookup_distinct_videos(
        first_lines, flatten_videos(responses, categories)
    )
    return spread_join(candidates, video_details, ["video_id", "line_id"]).select(
        *CANDIDATE_ORDER, *CATALOG_COLUMNS
    )
