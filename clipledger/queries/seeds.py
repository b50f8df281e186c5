"""Seed URL queries: classification, expansion and ingestion planning."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.jobs import ingest as ingest_jobs
from clipledger.jobs import refresh
from clipledger.operators import ingest, seeds
from clipledger.plans.scratch import scratch_path
from clipledger.schemas import PROFILE_COLUMNS
from clipledger.sources.dataset import read_table, read_tables, table_path


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line, as ``ingest-videos`` understands it."""
    return seeds.classify_urls(read_table(spark, data_dir, "source_urls")).drop("url")


def classify_urls_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line, as ``ingest-videos-distinct`` understands it."""
    return seeds.classify_urls_by_host(read_table(spark, data_dir, "source_urls")).drop(
        "url"
    )


def screen_urls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each line of the URL list using the ``ingest-collections`` rules, and write the rejected lines."""
    urls_path = table_path(data_dir, "source_urls")
    return ingest_jobs.screen_urls(
        spark, urls_path, output or scratch_path(spark)
    ).drop("url")


def canonical_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate the URL list, returning one row per source."""
    return seeds.canonical_sources(read_table(spark, data_dir, "source_urls"))


def resolve_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each handle in the URL list to the channel that ingestion would use."""
    return seeds.resolve_handles(
        *read_tables(spark, data_dir, "source_urls", "responses")
    )


def expand_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each line of the URL list into one row per video, in listing order."""
    return seeds.expand_urls(*read_tables(spark, data_dir, "source_urls", "responses"))


def new_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion candidates: ``expand_urls`` rows whose video is not in the catalog, including duplicates."""
    candidates_df = expand_urls(spark, data_dir)
    return ingest.new_video_ids(
        candidates_df, read_table(spark, data_dir, "videos")
    ).select(*candidates_df.columns)


def pending_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion backlog: one row per listed video that is missing from the catalog."""
    return ingest.pending_video_ids(
        *read_tables(spark, data_dir, "source_urls", "responses", "videos")
    )


def lookup_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per pending lookup request and write the requests to the collector's work list."""
    input_paths = [
        table_path(data_dir, name) for name in ("source_urls", "responses", "videos")
    ]
    return ingest_jobs.plan_lookups(spark, *input_paths, output or scratch_path(spark))


def plan_next_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per pending handle, listing, video or channel, and write the API calls to a work list."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("source_urls", "responses", "videos", "channels")
    ]
    return ingest_jobs.plan_next_requests(
        spark, *input_paths, output or scratch_path(spark)
    )


def retire_processed_urls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the collection progress of each line and write incomplete lines as the next URL list."""
    input_paths = [
        table_path(data_dir, name) for name in ("source_urls", "responses", "videos")
    ]
    return ingest_jobs.retire_processed_urls(
        spark, *input_paths, output or scratch_path(spark)
    )


def source_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contribution of each line of the URL list, so zero-yield lines can be removed."""
    return seeds.source_yield(
        *read_tables(spark, data_dir, "source_urls", "responses", "videos")
    )


def bootstrap_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the initial catalog and channel table from the URL list and responses, and return the channels."""
    output_dir = output or scratch_path(spark)
    channels_df = refresh.bootstrap_catalog(
        spark,
        url_list=table_path(data_dir, "source_urls"),
        responses=table_path(data_dir, "responses"),
        categories=table_path(data_dir, "categories"),
        catalog=f"{output_dir}/catalog",
        channel_table=f"{output_dir}/channels",
        archive_folder=f"{output_dir}/archive",
    )
    return channels_df.select(
        "channel_id",
        *PROFILE_COLUMNS,
        "ingested_rows",
        "catalog_videos",
        "total_views",
        "total_hours",
    )
