"""Totals, rankings and upload patterns. Videos are deduplicated by keeping the first row of each."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clipledger.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    period_index,
    utc_date,
)
from clipledger.functions.values import (
    SECONDS_PER_HOUR,
    empty_to_null,
    floor_divide,
    is_non_empty,
    or_default,
    total,
    total_hours,
)
from clipledger.operators.channels import filter_with_channel_id
from clipledger.operators.dedup import unique_videos
from clipledger.plans.constants import constant_table
from clipledger.plans.joins import union_all
from clipledger.plans.ordered import (
    lower_median,
    previous_non_null,
    with_window_measures,
)
from clipledger.plans.scratch import materialize
from clipledger.plans.top import top_per_group
from clipledger.schemas import UNKNOWN, table_schema

_SUBTOTAL_KEY_SCHEMA = table_schema(
    level=StringType(), audio_language=StringType(), category=StringType()
)
_SUBTOTAL_KEY_COLUMNS = _SUBTOTAL_KEY_SCHEMA.names


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row for four grouping sets: (language, category), language, category and the grand total."""
    language = F.col("audio_language")
    category = F.col("category")
    rolled_up = F.lit("")
    levels = {
        "pair": (language, category),
        "language": (language, rolled_up),
        "category": (rolled_up, category),
        "all": (rolled_up, rolled_up),
    }
    subtotal_keys = [
        F.struct(
            *[
                key.alias(name)
                for key, name in zip((F.lit(level), *keys), _SUBTOTAL_KEY_COLUMNS)
            ]
        )
        for level, keys in levels.items()
    ]
    return df.select(
        F.inline(F.array(*subtotal_keys)),
        *[name for name in df.columns if name not in _SUBTOTAL_KEY_COLUMNS]
    )


def language_category_totals(videos: DataFrame) -> DataFrame:
    """Aggregate videos, channels, hours, views and the exact median length by language and category, with subtotals.

    Videos are pre-aggregated into a length histogram and a set of channels per (language, category),
    so only those aggregates are replicated for the subtotals.
    """
    dimensions = ["audio_language", "category"]
    dimension_exprs = [
        or_default(empty_to_null(name), UNKNOWN).alias(name) for name in dimensions
    ]
    by_length = [*dimensions, "length_seconds"]
    by_channel = [*dimensions, "channel_id"]
    partial_aggs = materialize(
        unique_videos(videos)
        .select(
            *dimension_exprs,
            "length_seconds",
            empty_to_null("channel_id").alias("channel_id"),
            "views"
        )
        .groupingSets([by_length, by_channel], *by_length, "channel_id")
        .agg(
            (F.grouping("channel_id") == 1).alias("in_histogram"),
            F.count("*").alias("videos"),
            F.sum("views").alias("views"),
        )
    )
    grand_total = constant_table(
        videos.sparkSession, [("all", "", "")], _SUBTOTAL_KEY_SCHEMA
    )
    partial_aggs = union_all(_expand_grouping_sets(partial_aggs), grand_total)
    totals = partial_aggs.groupBy(*_SUBTOTAL_KEY_COLUMNS).agg(
        total(F.when(F.col("in_histogram"), F.col("videos"))).alias("video_count"),
        F.count_distinct("channel_id").alias("channel_count"),
        total_hours(F.col("length_seconds") * F.col("videos")).alias("total_hours"),
        total(F.when(F.col("in_histogram"), F.col("views"))).alias("total_views"),
    )
    histogram = (
        partial_aggs.where(F.col("length_seconds").isNotNull())
        .groupBy(*_SUBTOTAL_KEY_COLUMNS, "length_seconds")
        .agg(F.sum("videos").alias("videos"))
    )
    medians = lower_median(histogram, _SUBTOTAL_KEY_COLUMNS, "length_seconds", "videos")
    return totals.join(medians, _SUBTOTAL_KEY_COLUMNS, "left").withColumnRenamed(
        "median", "median_seconds"
    )


def publishing_trend(videos: DataFrame) -> DataFrame:
    """Return videos and hours published per language and UTC month, with cumulative and trailing 12-month hours."""
    monthly_totals = (
        unique_videos(videos)
        .where(F.col("published_at").isNotNull() & is_non_empty("audio_language"))
        .groupBy(
            "audio_language",
            F.trunc(utc_date("published_at"), "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("video_count"), total("length_seconds").alias("seconds")
        )
    )
    # There is only one row per language and month, so the window partitions stay small.
    month_window = Window.partitionBy("audio_language").orderBy("month_no")
    return monthly_totals.withColumn(
        "month_no", F.year("month_start") * 12 + F.month("month_start")
    ).select(
        "audio_language",
        "month_start",
        "video_count",
        (F.col("seconds") / SECONDS_PER_HOUR).alias("total_hours"),
        (F.sum("seconds").over(month_window) / SECONDS_PER_HOUR).alias("running_hours"),
        (
            F.sum("seconds").over(month_window.rangeBetween(-11, 0)) / SECONDS_PER_HOUR
        ).alias("trailing_hours"),
    )


def top_channels_by_language(
    videos: DataFrame, channels: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each language's top channels by total video duration, with their share of the language total."""
    channel_totals = materialize(
        filter_with_channel_id(unique_videos(videos))
        .where(is_non_empty("audio_language"))
        .groupBy("audio_language", "channel_id")
        .agg(
            F.count("*").alias("video_count"),
            total("length_seconds").alias("sum_seconds"),
        )
    )
    language_totals = channel_totals.groupBy("audio_language").agg(
        F.sum("sum_seconds").alias("language_seconds")
    )
    return (
        top_per_group(
            channel_totals,
            ["audio_language"],
            [F.desc("sum_seconds"), "channel_id"],
            limit,
        )
        .join(language_totals, "audio_language")
        .join(channels.select("channel_id", "channel_name"), "channel_id", "left")
        .withColumn("share", F.try_divide("sum_seconds", "language_seconds"))
        .select(
            "audio_language",
            "place",
            "channel_id",
            "channel_name",
            "video_count",
            "sum_seconds",
            "share",
        )
    )


def top_videos_per_channel(videos: DataFrame, limit: int = 5) -> DataFrame:
    """Return each channel's most viewed videos, with their share of the channel's total views."""
    video_views = materialize(
        filter_with_channel_id(unique_videos(videos))
        .where(F.col("views").isNotNull())
        .select("channel_id", "video_id", "title", "views")
    )
    channel_views = video_views.groupBy("channel_id").agg(
        F.sum("views").alias("channel_views")
    )
    return (
        top_per_group(video_views, ["channel_id"], [F.desc("views"), "video_id"], limit)
        .join(channel_views, "channel_id")
        .withColumn("view_share", F.try_divide("views", "channel_views"))
        .select("channel_id", "place", "video_id", "title", "views", "view_share")
    )


def upload_cadence(videos: DataFrame) -> DataFrame:
    """Return each channel's last upload time, median and longest gap between uploads, and longest daily streak."""
    uploads = (
        filter_with_channel_id(unique_videos(videos))
        .select("channel_id", "published_at", "video_id")
        .dropna()
    )
    uploads = with_window_measures(
        uploads,
        ["channel_id"],
        ["published_at", "video_id"],
        previous_at=previous_non_null("published_at"),
    )
    gap_seconds = floor_divide(
        micros_between("previous_at", "published_at"), MICROS_PER_SECOND
    )
    gap_counts = (
        uploads.where(F.col("previous_at").isNotNull())
        .groupBy("channel_id", gap_seconds.alias("gap"))
        .count()
    )
    gap_stats = lower_median(
        gap_counts,
        ["channel_id"],
        "gap",
        "count",
        F.max("gap").alias("longest_gap_seconds"),
    )

    # There is only one row per channel and day, so the window partitions stay small.
    daily_uploads = uploads.groupBy(
        "channel_id", period_index("published_at", SECONDS_PER_DAY).alias("day")
    ).agg(
        F.count("*").alias("video_count"),
        F.max("published_at").alias("last_published_at"),
    )
    streak_id = F.col("day") - F.row_number().over(
        Window.partitionBy("channel_id").orderBy("day")
    )
    activity_aggs = [
        F.sum("video_count").alias("video_count"),
        F.max("last_published_at").alias("last_published_at"),
    ]
    return (
        daily_uploads.withColumn("streak", streak_id)
        .groupBy("channel_id", "streak")
        .agg(*activity_aggs, F.count("*").alias("days"))
        .groupBy("channel_id")
        .agg(*activity_aggs, F.max("days").alias("longest_streak_days"))
        .join(gap_stats, "channel_id", "left")
        .select(
            "channel_id",
            "video_count",
            "last_published_at",
            F.col("median").alias("median_gap_seconds"),
            "longest_gap_seconds",
            "longest_streak_days",
        )
    )
