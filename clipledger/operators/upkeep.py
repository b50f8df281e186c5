"""Recompute channel aggregates after video removals, and backfill missing or invalid values in stored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import is_non_empty, or_default, or_empty_list
from clipledger.operators.channels import (
    channel_rollup,
    channel_term_sets,
    filter_with_channel_id,
)
from clipledger.operators.dedup import unique_videos
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.scratch import materialize
from clipledger.schemas import CHANNELS, UNKNOWN

# Missing or invalid values in these columns exclude a video from reports or distort the results.
REPAIRED_COLUMNS = ["channel_id", "category", "length_seconds", "audio_language"]


def update_channels_after_removal(
    channels: DataFrame, retained: DataFrame, removed: DataFrame
) -> DataFrame:
    """Return every channel found in any input, with its ``action``, ``removed_rows`` and ``kept_rows``.

    Stored channels with removed rows are ``updated``: their totals and terms are recomputed from the
    retained rows. Other stored channels are ``kept`` unchanged. Channels missing from ``channels`` are
    ``not_stored`` and have null attributes.
    """
    is_removed = F.col("is_removed")
    videos = union_all(
        retained.withColumn("is_removed", F.lit(False)),
        removed.withColumn("is_removed", F.lit(True)),
    )
    count_exprs = F.count_if(is_removed).alias("removed_rows"), F.count_if(
        ~is_removed
    ).alias("kept_rows")
    counts = materialize(
        filter_with_channel_id(videos).groupBy("channel_id").agg(*count_exprs)
    )
    affected = spread_join(
        retained, counts.where(F.col("removed_rows") > 0), "channel_id", "left_semi"
    )
    new_aggregates = channel_rollup(affected).join(
        channel_term_sets(affected), "channel_id"
    )

    action = F.when(F.col("is_stored").isNull(), "not_stored").when(
        F.col("removed_rows") > 0, "updated"
    )
    recomputed = {
        name: or_default(f"fresh.{name}", 0) for name in ("total_views", "total_hours")
    }
    recomputed |= {name: or_empty_list(f"fresh.{name}") for name in ("tags", "topics")}
    updates = {
        name: F.when(action == "updated", value).otherwise(F.col(name))
        for name, value in recomputed.items()
    }
    return (
        channels.withColumn("is_stored", F.lit(True))
        .join(counts, "channel_id", "full")
        .join(
            new_aggregates.select("channel_id", F.struct(*recomputed).alias("fresh")),
            "channel_id",
            "left",
        )
        .fillna(0, ["removed_rows", "kept_rows"])
        .withColumn("action", action.otherwise("kept"))
        .withColumns(updates)
        .select(*CHANNELS.names, "action", "removed_rows", "kept_rows")
    )


def _nullify_invalid_values(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace invalid values in ``REPAIRED_COLUMNS`` with null."""
    valid_categories = categories.select(
        "category", F.lit(True).alias("is_listed")
    ).distinct()
    checks = {
        "channel_id": is_non_empty("channel_id"),
        "category": F.col("is_listed"),
        "length_seconds": F.col("length_seconds") > 0,
        "audio_language": ~F.col("audio_language").isin("", UNKNOWN),
    }
    cleaned_cols = {
        name: F.when(is_valid, F.col(name)) for name, is_valid in checks.items()
    }
    return (
        spread_join(df, valid_categories, "category", "left")
        .withColumns(cleaned_cols)
        .drop("is_listed")
    )


def find_repairs(
    videos: DataFrame,
    lookups: DataFrame,
    external_records: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Find replacements for missing or invalid values in each video's first row.

    Returns one row per affected video: ``video_id``, ``filled``, ``unfilled`` and ``<column>_fix``.
    The first valid value is taken from the video's lookups (latest first), then its stored rows, then
    other collectors' records. A fix is a struct of that ``value`` and its ``source``, or null if there is none.
    """
    null_checks = {name: F.col(name).isNull() for name in REPAIRED_COLUMNS}
    missing_columns = F.array_compact(
        F.array(*[F.when(is_null, name) for name, is_null in null_checks.items()])
    )
    incomplete = materialize(
        _nullify_invalid_values(unique_videos(videos), categories)
        .select("video_id", missing_columns.alias("gaps"))
        .where(F.size("gaps") > 0)
    )

    def build_candidates(
        df: DataFrame,
        priority: int,
        source: Column,
        sort_key: Column,
        *tiebreakers: Column,
    ) -> DataFrame:
        rank = F.struct(
            F.lit(priority).alias("tier"),
            sort_key.alias("name"),
            F.array(*tiebreakers).alias("numbers"),
        )
        return df.select(
            "video_id", *REPAIRED_COLUMNS, rank.alias("rank"), source.alias("source")
        )

    latest_first = map(
        F.bitwise_not, [F.unix_micros("fetched_at"), F.col("response_id"), F.col("pos")]
    )
    candidates = union_all(
        build_candidates(
            lookups,
            0,
            F.format_string("lookup %d", "response_id"),
            F.lit(""),
            *latest_first,
        ),
        build_candidates(
            videos,
            1,
            F.format_string("batch %s", "batch_id"),
            F.col("batch_id"),
            F.col("row_seq"),
        ),
        build_candidates(
            external_records,
            2,
            F.format_string("file %s", "path"),
            F.col("path"),
            F.col("row_seq"),
        ),
    )
    best_values = [
        F.min(F.when(~is_null, F.struct("rank", F.col(name).alias("value"), "source")))
        .dropFields("rank")
        .alias(name)
        for name, is_null in null_checks.items()
    ]
    repairs = (
        _nullify_invalid_values(
            spread_join(candidates, incomplete, "video_id"), categories
        )
        .groupBy("video_id", "gaps")
        .agg(*best_values)
    )

    def list_columns(is_filled: bool) -> Column:
        names = [
            F.when(F.array_contains("gaps", name) & (is_null != is_filled), name)
            for name, is_null in null_checks.items()
        ]
        return F.concat_ws(",", *names)

    fixes = [
        F.when(F.array_contains("gaps", name), F.col(name)).alias(f"{name}_fix")
        for name in REPAIRED_COLUMNS
    ]
    return repairs.select(
        "video_id",
        list_columns(True).alias("filled"),
        list_columns(False).alias("unfilled"),
        *fixes,
    )


def apply_repairs(first_rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the fixes from ``find_repairs`` to ``first_rows``."""
    repaired_cols = {
        name: F.coalesce(f"{name}_fix.value", name) for name in REPAIRED_COLUMNS
    }
    return (
        first_rows.join(repairs, "video_id", "left")
        .withColumns(repaired_cols)
        .select(*first_rows.columns)
    )


def build_repair_log(first_rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """Build an audit log with one row per repaired value.

    The columns are ``video_id``, ``column``, ``old_value`` and ``new_value`` (both as strings), and ``source``.
    """
    log_entries = [
        F.struct(
            F.lit(name).alias("column"),
            F.col(name).cast("string").alias("old_value"),
            F.col(f"{name}_fix.value").cast("string").alias("new_value"),
            F.col(f"{name}_fix.source").alias("source"),
        )
        for name in REPAIRED_COLUMNS
    ]
    return (
        first_rows.join(repairs, "video_id")
        .select("video_id", F.inline(F.array(*log_entries)))
        .dropna(subset="source")
    )
