"""Ingest jobs that build new catalog batches from a URL list and saved responses.

All of them treat a missing catalog as empty, write each batch atomically, never write an empty
batch, and are idempotent.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipledger.filesystem import Location, utc_timestamp
from clipledger.functions.csv_text import bracketed_text
from clipledger.functions.urls import DEFAULT_SITE, Site
from clipledger.functions.values import empty_to_null
from clipledger.operators import ingest, seeds
from clipledger.operators.dedup import (
    dedup_keep_first,
    deduplicate_videos,
    ingest_summary,
)
from clipledger.operators.listings import listing_progress
from clipledger.operators.requests import (
    PROCESSED,
    REJECTED,
    batch_requests,
    line_progress,
    find_pending_requests,
)
from clipledger.plans.constants import empty_table
from clipledger.plans.joins import union_all
from clipledger.plans.scratch import materialize, materialize_with_count
from clipledger.schemas import RESPONSES, SOURCE_URLS, VIDEO_HEADERS
from clipledger.sources.catalog import (
    CSV,
    PARQUET,
    Catalog,
    Rewrite,
    batch_name,
    read_videos,
)
from clipledger.sources.channel_table import read_channels
from clipledger.sources.csv_reader import read_csv_folder, read_csv_tree
from clipledger.sources.csv_writer import write_csv
from clipledger.sources.inputs import (
    publish_url_list,
    read_categories,
    read_responses,
    read_url_list,
)
from clipledger.sources.parquet import (
    append_parquet,
    publish_version,
    read_appended_parquet,
)
from clipledger.sources.video_csv import to_csv_records, parse_video_records

log = logging.getLogger(__name__)


def ingest_videos(
    spark: SparkSession,
    url_list: str,
    responses: str,
    catalog: str,
    categories: str | None = None,
    file_format: str = CSV,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Ingest video, playlist, channel and handle URLs as one timestamped batch and return the new rows."""
    store = Catalog(spark, catalog)
    new_rows, row_count = materialize_with_count(
        ingest.build_ingest_rows(
            read_url_list(spark, url_list),
            read_responses(spark, responses),
            store.ids(),
            read_categories(spark, categories),
            site,
        )
    )
    if row_count:
        store.append(new_rows, ingest.CANDIDATE_ORDER, batch_name(), file_format)
    log.info("added %d rows to %s", row_count, catalog)
    return new_rows


def ingest_collections(
    spark: SparkSession,
    url_list: str,
    responses: str,
    catalog: str,
    log_folder: str,
    categories: str | None = None,
) -> DataFrame:
    """Ingest each playlist and channel URL as a separate batch and return the new rows.

    Other URL kinds are written to ``rejected_urls`` in the log directory. Incompletely fetched listings
    add no rows and are written to ``broken_listings``.
    """
    store = Catalog(spark, catalog)
    responses_df = read_responses(spark, responses)
    batch_prefix = batch_name()
    screened_urls = screen_urls(spark, url_list, f"{log_folder}/rejected_urls")
    targets = materialize(
        ingest.collection_targets(screened_urls, listing_progress(responses_df))
    )
    publish_version(
        targets.where(~F.col("complete")).drop("complete"),
        f"{log_folder}/broken_listings",
    )

    new_rows, row_count = materialize_with_count(
        ingest.build_collection_ingest_rows(
            targets, responses_df, store.ids(), read_categories(spark, categories)
        )
    )
    if row_count:
        batches = new_rows.withColumn(
            "batch_id", F.format_string(f"{batch_prefix}_%019d", "line_id")
        )
        store.append_batches(batches, ["page_no", "pos"], batch_prefix)
    log.info("added %d rows to %s", row_count, catalog)
    return new_rows


def ingest_videos_distinct(
    spark: SparkSession,
    url_list: str,
    responses: str,
    catalog: str,
    snapshot: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Append each new video once in the legacy format, then publish and summarise a deduplicated snapshot.

    Return the snapshot with an ``is_new`` flag marking the rows added by this run.
    """
    store = Catalog(spark, catalog)
    batch_id = batch_name()
    urls = read_url_list(spark, url_list)
    responses_df = read_responses(spark, responses)
    store.append(
        materialize(
            ingest.build_raw_ingest_rows(urls, responses_df, store.ids(), site)
        ),
        ["video_id"],
        batch_id,
        PARQUET,
    )
    snapshot_df = Rewrite(Catalog(spark, snapshot)).publish_rows(
        deduplicate_videos(store.read())
    )
    _log_summary(snapshot_df)
    return snapshot_df.withColumn("is_new", F.col("batch_id") == batch_id)


def extend_raw_catalog(
    spark: SparkSession,
    url_list: str,
    responses: str,
    raw_table: str,
    snapshot: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Run the distinct ingest on a legacy-format CSV catalog, which uses category codes and bracketed lists.

    ``raw_table`` is a directory tree of CSV files or a single file. Existing files are never modified: new
    records are written to the ``appended`` subdirectory or to ``<file>.appended``. The CSV snapshot replaces the
    previous one. Return the records read back from it, with an ``is_new`` flag marking those appended by this run.
    """
    table = Location(spark, raw_table)
    rewrite = Rewrite(Catalog(spark, snapshot))
    append_dir = (
        Location(spark, f"{table}.appended") if table.is_file() else table / "appended"
    )
    files = read_csv_tree(table, VIDEO_HEADERS)
    if table.is_file():
        files = replace(
            files,
            records=files.records.unionByName(
                read_csv_tree(append_dir, VIDEO_HEADERS).records
            ),
        )
    files = files.loaded()

    new_rows = ingest.build_raw_ingest_rows(
        read_url_list(spark, url_list),
        read_responses(spark, responses),
        files.rows(),
        site,
    )
    new_records, row_count = materialize_with_count(
        to_csv_records(new_rows, keep_empty_id=True, list_text=bracketed_text)
    )
    if row_count:
        write_csv(new_records, VIDEO_HEADERS, append_dir, batch_name())

    was_appended = F.col("path").startswith(
        f"{append_dir.name}/" if table.is_file() else f"{table.name}/appended/"
    )
    records = union_all(
        parse_video_records(files).withColumns(
            {"is_new": F.lit(False), "was_appended": was_appended}
        ),
        new_records.withColumns(
            {"is_new": F.lit(True), "video_id": empty_to_null("video_id")}
        ),
    )
    deduplicated = materialize(
        dedup_keep_first(records, order=["is_new", "was_appended", "path", "row_seq"])
    )
    rewrite.publish_records(deduplicated)
    _log_summary(deduplicated)

    null_safe_key = F.struct("video_id").alias("same_id")
    published = parse_video_records(
        read_csv_folder(rewrite.live, VIDEO_HEADERS)
    ).select(*VIDEO_HEADERS, null_safe_key)
    flagged = published.join(
        deduplicated.where("is_new").select(null_safe_key, "is_new"), "same_id", "left"
    )
    return flagged.drop("same_id").fillna(False, "is_new")


def _log_summary(snapshot: DataFrame) -> None:
    log.info(
        "the snapshot has %d videos, %d channels and %.2f hours",
        *ingest_summary(snapshot).first(),
    )


def resume_ingest(
    spark: SparkSession,
    url_list: str,
    responses: str,
    catalog: str,
    categories: str | None = None,
    fetched_until: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Backfill the videos that earlier runs missed, without duplicates, and return the new rows.

    Progress is derived from the catalog alone, so it does not matter how the previous run ended.
    Set ``fetched_until`` to an ISO 8601 timestamp to replay a run as of that time.
    """
    store = Catalog(spark, catalog)
    responses_df = read_responses(spark, responses)
    if fetched_until is not None:
        responses_df = responses_df.where(
            F.col("fetched_at") <= F.lit(fetched_until).cast("timestamp")
        )
    new_rows, row_count = materialize_with_count(
        ingest.build_missing_rows(
            read_url_list(spark, url_list),
            responses_df,
            store.ids(),
            read_categories(spark, categories),
            site,
        )
    )
    if row_count:
        store.append(new_rows, ["first_line_id", "video_id"], batch_name(), PARQUET)
    log.info("added %d rows to %s", row_count, catalog)
    return new_rows


def screen_urls(spark: SparkSession, url_list: str, rejects: str) -> DataFrame:
    """Publish the lines rejected by the collection ingest and return all lines with an ``accepted`` flag."""
    screened_urls = seeds.screen_urls(read_url_list(spark, url_list))
    publish_version(
        screened_urls.where(~F.col("accepted")).select("line_id", "url", "kind"),
        rejects,
    )
    return screened_urls


def plan_lookups(
    spark: SparkSession,
    url_list: str,
    responses: str,
    catalog: str,
    work_list: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Publish and return the lookup requests for listed videos that are not yet in the catalog."""
    listed_videos = seeds.expand_urls(
        read_url_list(spark, url_list), read_responses(spark, responses), site
    )
    candidates = ingest.new_video_ids(listed_videos, Catalog(spark, catalog).ids())
    return publish_version(ingest.build_lookup_batches(candidates), work_list)


def plan_next_requests(
    spark: SparkSession,
    url_list: str,
    responses: str,
    catalog: str,
    channel_table: str,
    work_list: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Publish all pending API requests for the next collection run and return them with one row per target.

    In the work list, videos are batched into lookups of at most 50. Missing responses and tables are treated
    as empty, so this also plans the initial run.
    """
    responses_df = _read_existing_responses(spark, responses)
    videos = read_videos(spark, catalog, ["video_id", "channel_id"])
    channels = read_channels(spark, channel_table)
    requests = materialize(
        find_pending_requests(
            read_url_list(spark, url_list), responses_df, videos, channels, site
        )
    )
    publish_version(batch_requests(requests), work_list)
    return requests


def retire_processed_urls(
    spark: SparkSession,
    url_list: str,
    responses: str,
    catalog: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Split the URL list into processed, pending and rejected lines, so that processed sources use no more quota.

    In the output directory, ``next_urls`` lists the pending lines for the next ingest or the next run of this job,
    ``processed_urls`` accumulates distinct processed URLs, and ``rejected_urls`` holds the rest with the reason.
    The input list is not modified and the next list is written last, so an interruption loses no lines. Missing
    responses and a missing catalog are treated as empty. Return all lines with their status.
    """
    urls = read_url_list(spark, url_list)
    responses_df = _read_existing_responses(spark, responses)
    output_dir = Location(spark, output)
    lines = materialize(
        line_progress(urls, responses_df, Catalog(spark, catalog).ids(), site)
    )
    status = F.col("status")
    existing = read_appended_parquet(
        output_dir / "processed_urls", StructType([SOURCE_URLS["url"]])
    )
    processed = lines.where(status == PROCESSED).select("url").distinct()
    append_parquet(
        processed.join(existing, "url", "left_anti"),
        output_dir / "processed_urls",
        utc_timestamp(),
    )
    publish_version(
        lines.where(status == REJECTED).select("line_id", "url", "reason"),
        output_dir / "rejected_urls",
    )
    publish_url_list(
        lines.where(~status.isin(PROCESSED, REJECTED)),
        output_dir / "next_urls",
        like=url_list,
    )
    return lines.drop("reason")


def _read_existing_responses(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_responses(spark, path)
        if Location(spark, path).exists()
        else empty_table(spark, RESPONSES)
    )
