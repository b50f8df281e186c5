"""Track video metrics and metadata over time using repeated lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.times import SECONDS_PER_DAY, seconds_between
from clipledger.functions.values import parse_integer
from clipledger.operators.lookups import get_latest_lookup_items, parse_lookup_items
from clipledger.operators.responses import (
    ATTEMPT_ORDER,
    CHANNEL_STATS,
    parse_first_item,
    latest_per_group,
    filter_successful,
)
from clipledger.plans.joins import union_all
from clipledger.plans.ordered import (
    next_non_null,
    group_size,
    previous_non_null,
    row_number,
    with_window_measures,
)
from clipledger.schemas import LOOKUP_ITEM_ORDER

_VIEW_COUNT_FIELDS = "statistics STRUCT<viewCount STRING>"


def _parse_view_counts(responses: DataFrame) -> DataFrame:
    """Parse view counts from lookup items, dropping items without a valid count."""
    counts = parse_lookup_items(responses, _VIEW_COUNT_FIELDS).withColumn(
        "views", parse_integer(F.col("statistics.viewCount"))
    )
    return counts.where(F.col("views").isNotNull()).select(
        "video_id", *LOOKUP_ITEM_ORDER, "views"
    )


def _deduplicate_by_fetch_time(rows: DataFrame) -> DataFrame:
    return latest_per_group(
        rows, ["video_id", "fetched_at"], ["response_id", "pos"]
    ).drop("response_id", "pos")


def view_growth(responses: DataFrame) -> DataFrame:
    """Compute each video's total and per-day view growth between consecutive lookups."""
    counts = _deduplicate_by_fetch_time(_parse_view_counts(responses))
    lagged_counts = with_window_measures(
        counts,
        ["video_id"],
        ["fetched_at"],
        before=previous_non_null(F.struct("fetched_at", "views")),
    )
    view_delta = F.try_subtract("views", "before.views")
    elapsed_days = seconds_between("before.fetched_at", "fetched_at") / SECONDS_PER_DAY
    return lagged_counts.where(F.col("before").isNotNull()).select(
        "video_id",
        "fetched_at",
        F.col("before.fetched_at").alias("previous_at"),
        "views",
        view_delta.alias("gained_views"),
        (view_delta / elapsed_days).alias("views_per_day"),
    )


def video_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title, category and language."""
    state = F.struct(
        F.col("snippet.title").alias("title"),
        F.col("snippet.categoryId").alias("category_id"),
        F.col("snippet.defaultAudioLanguage").alias("audio_language"),
    )
    observations = (
        parse_lookup_items(
            responses,
            "snippet STRUCT<title STRING, categoryId STRING, defaultAudioLanguage STRING>",
        )
        .where(F.col("snippet").isNotNull())
        .select("video_id", *LOOKUP_ITEM_ORDER, state.alias("state"))
    )
    timeline = with_window_measures(
        _deduplicate_by_fetch_time(observations),
        ["video_id"],
        ["fetched_at"],
        earlier_state=previous_non_null("state"),
        sighting_no=row_number(),
        all_sightings=group_size(),
    )
    changes = timeline.where(~F.col("state").eqNullSafe(F.col("earlier_state"))).drop(
        "earlier_state"
    )
    versions = with_window_measures(
        changes,
        ["video_id"],
        ["fetched_at"],
        version_no=row_number(),
        next_change=next_non_null(F.struct("fetched_at", "sighting_no")),
    )
    end_row_no = F.coalesce("next_change.sighting_no", F.col("all_sightings") + 1)
    return versions.select(
        "video_id",
        F.col("version_no").cast("int"),
        "state.*",
        F.col("fetched_at").alias("valid_from"),
        F.col("next_change.fetched_at").alias("valid_to"),
        (end_row_no - F.col("sighting_no")).alias("sightings"),
    )


def views_per_subscriber(responses: DataFrame) -> DataFrame:
    """Divide each video observation's views by its channel's last known subscriber count at that time.

    This as-of join unions observations and subscriber counts into one timeline per channel, so each
    observation matches at most one subscriber count.
    """
    observations = parse_lookup_items(
        responses, f"snippet STRUCT<channelId STRING>, {_VIEW_COUNT_FIELDS}"
    ).select(
        *LOOKUP_ITEM_ORDER,
        "video_id",
        F.col("snippet.channelId").alias("channel_id"),
        parse_integer(F.col("statistics.viewCount")).alias("views"),
        F.lit(True).alias("is_sighting"),
    )
    raw_subscribers = parse_first_item("statistics STRUCT<subscriberCount STRING>")[
        "statistics"
    ]["subscriberCount"]
    subscriber_counts = (
        filter_successful(responses, CHANNEL_STATS)
        .select(
            *ATTEMPT_ORDER,
            F.col("request_key").alias("channel_id"),
            raw_subscribers.alias("subscribers"),
        )
        .withColumns(
            {
                "subscribers": parse_integer(F.col("subscribers")),
                "is_sighting": F.lit(False),
            }
        )
    )
    subscriber_snapshot = F.when(
        F.col("subscribers").isNotNull(), F.struct("subscribers", "fetched_at")
    )
    timeline = with_window_measures(
        union_all(observations, subscriber_counts).distinct(),
        ["channel_id"],
        ["fetched_at", "is_sighting", "response_id", "pos"],
        reading=previous_non_null(subscriber_snapshot),
    )
    subscribers = F.col("reading.subscribers")
    return timeline.where("is_sighting").select(
        "response_id",
        "pos",
        "video_id",
        "channel_id",
        "fetched_at",
        "views",
        subscribers,
        F.col("reading.fetched_at").alias("subscribers_at"),
        F.when(subscribers > 0, F.col("views") / subscribers).alias("ratio"),
    )


def latest_view_counts(responses: DataFrame) -> DataFrame:
    """Return each video's latest view count as ``latest_views`` and its fetch time as ``refreshed_at``."""
    return get_latest_lookup_items(_parse_view_counts(responses)).select(
        "video_id",
        F.col("views").alias("latest_views"),
        F.col("fetched_at").alias("refreshed_at"),
    )


def with_latest_views(videos: DataFrame, latest_counts: DataFrame) -> DataFrame:
    """Update ``views`` from ``latest_view_counts`` where available, keeping the previous value in ``old_views``.

    Expects deduplicated videos.
    """
    return (
        videos.join(latest_counts, "video_id", "left")
        .withColumn("old_views", F.col("views"))
        .withColumn("views", F.coalesce("latest_views", "views"))
        .select(*videos.columns, "old_views", "refreshed_at")
    )
