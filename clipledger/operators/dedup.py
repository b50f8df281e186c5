"""Detect and remove duplicate videos.

IDs are compared exactly. The first occurrence is the row with the lowest ``(batch_id, row_seq)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import is_non_empty, or_default, total, total_hours
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.ordered import (
    group_first,
    group_size,
    row_number,
    with_window_measures,
)
from clipledger.plans.scratch import materialize, materialize_with_count
from clipledger.plans.screens import split_by_keys
from clipledger.plans.top import first_per_group
from clipledger.schemas import CATALOG_COLUMNS, STORED_ORDER

# Maximum number of duplicate IDs for a broadcast join. Above this, a Bloom filter is used instead.
MAX_BROADCAST_IDS = 500_000


def dedup_keep_first(
    rows: DataFrame, key: str = "video_id", order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Keep the first row per key, treating null keys as equal. No-op if the key column is missing."""
    return first_per_group(rows, [key], order) if key in rows.columns else rows


def unique_videos(videos: DataFrame) -> DataFrame:
    """Return the first row per non-null ``video_id``. Used by all analyses that need deduplicated input."""
    return dedup_keep_first(videos.where(F.col("video_id").isNotNull()))


def _find_duplicate_ids(videos: DataFrame) -> DataFrame:
    return (
        videos.groupBy("video_id")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def _null_safe_id_key() -> Column:
    """Wrap ``video_id`` in a struct for use as a null-safe join key."""
    return F.struct("video_id").alias("same_id")


def deduplicate_videos(
    videos: DataFrame, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Deduplicate like ``dedup_keep_first``, optimized for rewriting a stored table with all its columns.

    A regularly compacted table has few duplicate IDs. In that case only their rows are shuffled, and
    the rest go straight from the scan to the writer.
    """
    duplicate_ids, duplicate_id_count = materialize_with_count(
        _find_duplicate_ids(videos).select(_null_safe_id_key())
    )
    if duplicate_id_count > MAX_BROADCAST_IDS:
        unique_rows, rows_to_dedup = split_by_keys(
            videos, duplicate_ids.select("same_id.video_id"), "video_id"
        )
    else:
        unique_rows, rows_to_dedup = (
            videos.select("*", _null_safe_id_key())
            .join(F.broadcast(duplicate_ids), "same_id", how)
            .drop("same_id")
            for how in ("left_anti", "left_semi")
        )
    return unique_rows.unionByName(dedup_keep_first(rows_to_dedup, order=order))


def duplicate_summary(videos: DataFrame) -> DataFrame:
    """Return one row counting the rows that share an ID (including null) and the duplicated non-null IDs."""
    return _find_duplicate_ids(videos).agg(
        total("copies").alias("duplicate_entries"),
        F.count("video_id").alias("duplicate_videos"),
    )


def duplicate_rows(videos: DataFrame) -> DataFrame:
    """Number the rows of each duplicate ID and flag those that match the first in all catalog columns."""
    # Compare rows by hash to avoid shuffling descriptions and array columns.
    hash_columns = [
        F.unix_micros(name).alias(name) if name == "published_at" else name
        for name in CATALOG_COLUMNS
    ]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*hash_columns)), 256))
    output_columns = [*STORED_ORDER, "video_id", "title", "views"]
    rows = videos.select(*output_columns, digest.alias("digest"), _null_safe_id_key())
    duplicates = spread_join(
        rows,
        _find_duplicate_ids(videos).select(_null_safe_id_key()),
        "same_id",
        "left_semi",
    ).drop("same_id")
    numbered = with_window_measures(
        duplicates,
        ["video_id"],
        STORED_ORDER,
        copies=group_size(),
        copy_no=row_number(),
        first_digest=group_first("digest"),
    )
    same_as_first = F.col("digest") == F.col("first_digest")
    return numbered.select(
        *output_columns, "copies", "copy_no", same_as_first.alias("same_as_first")
    )


def _null_safe_channel_key() -> Column:
    """Replace a null ``channel_id`` with an empty string, so videos without one count as one extra channel."""
    return or_default("channel_id", "")


def ingest_summary(snapshot: DataFrame) -> DataFrame:
    """Return one row with the video count, channel count and total hours of a deduplicated table."""
    return snapshot.agg(
        F.count("*").alias("video_count"),
        F.count_distinct(_null_safe_channel_key()).alias("channel_count"),
        total_hours().alias("total_hours"),
    )


def dedup_audit(videos: DataFrame) -> DataFrame:
    """Report rows before and after deduplication, and the retained channels and hours, per batch and overall."""
    stored = videos.select("batch_id", F.lit(1).alias("stored"))
    deduplicated = dedup_keep_first(videos).select(
        "batch_id",
        _null_safe_channel_key().alias("channel"),
        F.lit(1).alias("kept"),
        "length_seconds",
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("stored", "kept", "length_seconds")
    ]
    subtotals = (
        union_all(stored, deduplicated).groupBy("batch_id", "channel").agg(*sum_exprs)
    )
    metrics = [
        total("stored").alias("rows_before"),
        total("kept").alias("rows_after"),
        (total("stored") - total("kept")).alias("rows_removed"),
        F.count("channel").alias("channel_count"),
        total_hours().alias("total_hours"),
    ]
    per_batch = subtotals.groupBy("batch_id").agg(*metrics)
    overall = subtotals.groupBy("channel").agg(*sum_exprs).agg(*metrics)
    return union_all(
        per_batch.select(F.lit("batch").alias("scope"), "*"),
        overall.select(F.lit("all").alias("scope"), F.lit("").alias("batch_id"), "*"),
    )


def find_reupload_groups(videos: DataFrame) -> DataFrame:
    """Find distinct videos with the same title and length, and map each to the earliest in its group.

    Titles are normalized for case and whitespace before comparison.
    """
    normalized_title = F.lower(F.trim(F.regexp_replace("title", r"[ \t\r\n]+", " ")))
    candidates = materialize(
        unique_videos(videos)
        .where(
            (F.col("length_seconds") > 0)
            & is_non_empty(F.btrim("title", F.lit(" \t\r\n")))
        )
        .select(
            "video_id",
            "channel_id",
            "length_seconds",
            "published_at",
            normalized_title.alias("title"),
        )
    )
    sort_key = F.struct(F.col("published_at").isNull(), "published_at", "video_id")
    groups = (
        candidates.groupBy("title", "length_seconds")
        .agg(
            F.min(sort_key)["video_id"].alias("original_video_id"),
            F.count("*").alias("group_size"),
        )
        .where(F.col("group_size") > 1)
    )
    members = spread_join(candidates, groups, ["title", "length_seconds"])
    return members.select(
        "video_id", "channel_id", "length_seconds", "original_video_id", "group_size"
    )
