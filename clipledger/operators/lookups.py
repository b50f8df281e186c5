"""Parse the items in saved video lookup responses into catalog rows.

A *lookup item* is an item with a non-null id in a parseable lookup response with status 200.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.bodies import parse_body_items
from clipledger.functions.durations import clock_seconds, duration_label, full_seconds
from clipledger.functions.times import parse_instant
from clipledger.functions.values import or_default, or_empty_list, parse_count
from clipledger.operators.responses import (
    ATTEMPT_ORDER,
    VIDEO_LOOKUP,
    latest_per_group,
    filter_successful,
)
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import materialize
from clipledger.plans.top import first_per_group
from clipledger.schemas import CATALOG_COLUMNS, LOOKUP_ITEM_ORDER, UNKNOWN

# Schema of the item fields used to build a catalog row. The API returns counts as strings.
_CATALOG_FIELDS = """
    snippet STRUCT<
        title STRING, channelId STRING, channelTitle STRING, description STRING, categoryId STRING,
        publishedAt STRING, defaultAudioLanguage STRING, tags ARRAY<STRING>
    >,
    contentDetails STRUCT<duration STRING>,
    statistics STRUCT<viewCount STRING>,
    topicDetails STRUCT<topicCategories ARRAY<STRING>>
"""


def parse_lookup_items(
    responses: DataFrame, item_fields: str | None = None, once: bool = False
) -> DataFrame:
    """Return ``response_id``, ``pos``, ``fetched_at``, ``video_id`` and ``item_fields`` for each lookup item.

    If ``once`` is set, deduplicate responses by ``response_id``. This shuffles the parsed fields (but not
    the bodies), so operators that already deduplicate by video skip it.
    """
    items = parse_body_items(
        F.col("body"), f"id STRING, {item_fields}" if item_fields else "id STRING"
    )
    parsed = filter_successful(responses, VIDEO_LOOKUP).select(
        *ATTEMPT_ORDER, items.alias("items")
    )
    if once:
        parsed = first_per_group(parsed, ["response_id"], ["fetched_at"])
    # Use an outer explode: an inner one makes Spark infer a filter on the array, which parses each body again.
    return (
        parsed.select(*ATTEMPT_ORDER, F.posexplode_outer("items").alias("pos", "item"))
        .select("response_id", "pos", "fetched_at", "item.*")
        .withColumnRenamed("id", "video_id")
        .where(F.col("video_id").isNotNull())
    )


def _parse_catalog_rows(
    responses: DataFrame, once: bool, **format_columns: Column
) -> DataFrame:
    columns = {
        "title": F.col("snippet.title"),
        "channel_id": F.col("snippet.channelId"),
        "author": F.col("snippet.channelTitle"),
        "topics": or_empty_list("topicDetails.topicCategories"),
        "published_at": parse_instant(F.col("snippet.publishedAt")),
        "views": parse_count(F.col("statistics.viewCount")),
        "tags": or_empty_list("snippet.tags"),
        **format_columns,
    }
    catalog_rows = parse_lookup_items(responses, _CATALOG_FIELDS, once).withColumns(
        columns
    )
    return catalog_rows.select("response_id", "pos", "fetched_at", *CATALOG_COLUMNS)


def label_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace the code in ``category`` with its name, or ``Unknown`` if it is not in ``categories``."""
    joined = spread_join(
        df.withColumnRenamed("category", "category_id"),
        categories,
        "category_id",
        "left",
    )
    return joined.withColumn("category", or_default("category", UNKNOWN)).select(
        *df.columns
    )


def flatten_videos(
    responses: DataFrame, categories: DataFrame, once: bool = False
) -> DataFrame:
    """Return one catalog row per lookup item, with category names and ``Unknown`` for a missing language."""
    catalog_rows = _parse_catalog_rows(
        responses,
        once,
        description=F.col("snippet.description"),
        category=F.col("snippet.categoryId"),
        length_seconds=full_seconds("contentDetails.duration"),
        audio_language=or_default("snippet.defaultAudioLanguage", UNKNOWN),
    )
    return label_categories(catalog_rows, categories)


def flatten_videos_raw(responses: DataFrame, once: bool = False) -> DataFrame:
    """Return one legacy-format row per lookup item: category codes, empty defaults and time-only durations."""
    return _parse_catalog_rows(
        responses,
        once,
        description=or_default("snippet.description", ""),
        category=or_default("snippet.categoryId", ""),
        length_seconds=clock_seconds("contentDetails.duration"),
        audio_language=or_default("snippet.defaultAudioLanguage", ""),
    )


def get_latest_lookup_items(lookup_items: DataFrame) -> DataFrame:
    """Return the latest lookup item for each video."""
    return latest_per_group(lookup_items, ["video_id"], LOOKUP_ITEM_ORDER)


def get_latest_items_for_ids(
    lookup_items: DataFrame, video_ids: DataFrame
) -> DataFrame:
    """Return the latest lookup item for each video in ``video_ids``, a materialized table of distinct ids.

    Other videos are filtered out first. Spark knows the table's size, so it can broadcast a day's ids
    and filter the full response history without a shuffle.
    """
    return get_latest_lookup_items(
        spread_join(lookup_items, video_ids.select("video_id"), "video_id", "left_semi")
    )


def lookup_distinct_videos(df: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Add the latest catalog columns and ``response_id`` to ``df`` (one row per video), dropping unmatched rows."""
    df = materialize(df)
    return df.join(
        get_latest_items_for_ids(catalog_rows, df).select(
            "response_id", *CATALOG_COLUMNS
        ),
        "video_id",
    )


def lookup_videos(df: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Like ``lookup_distinct_videos``, but ``df`` may contain duplicate video ids."""
    df = materialize(df)
    latest = get_latest_items_for_ids(
        catalog_rows, materialize(df.select("video_id").distinct())
    )
    return spread_join(df, latest.select("response_id", *CATALOG_COLUMNS), "video_id")


def normalize_durations(responses: DataFrame) -> DataFrame:
    """Return each distinct duration string in the lookups, with its count and its seconds under both parsing rules."""
    durations = parse_body_items(
        F.col("body"), "contentDetails STRUCT<duration STRING>"
    )["contentDetails"]["duration"]
    return (
        filter_successful(responses, VIDEO_LOOKUP)
        .select("response_id", F.posexplode(durations).alias("pos", "duration"))
        .where(F.col("duration").isNotNull())
        .groupBy("duration")
        .agg(F.count_distinct("response_id", "pos").alias("item_count"))
        .withColumns(
            {
                "full_seconds": full_seconds("duration"),
                "clock_seconds": clock_seconds("duration"),
            }
        )
        .withColumn("label", duration_label("full_seconds"))
    )


def extract_lookup_video_ids(responses: DataFrame) -> DataFrame:
    """Return one row per parseable lookup and ``video_id`` in it, with ``was_asked`` and ``was_returned`` flags."""
    lookups = filter_successful(responses, VIDEO_LOOKUP).select(
        *ATTEMPT_ORDER,
        F.array_remove(F.split("request_key", ","), "").alias("asked"),
        F.array_compact(parse_body_items(F.col("body"), "id STRING")["id"]).alias(
            "returned"
        ),
    )

    def build_lookup_status(video_id: Column) -> Column:
        return F.struct(
            video_id.alias("video_id"),
            F.array_contains("asked", video_id).alias("was_asked"),
            F.array_contains("returned", video_id).alias("was_returned"),
        )

    # An unparseable body yields a null array, which makes the union null, so it produces no rows.
    return lookups.select(
        *ATTEMPT_ORDER,
        F.inline(F.transform(F.array_union("asked", "returned"), build_lookup_status)),
    )


def find_unavailable_videos(responses: DataFrame, videos: DataFrame) -> DataFrame:
    """Find private or removed videos: those missing from the latest parseable lookup that requested them."""
    unavailable = (
        extract_lookup_video_ids(responses)
        .groupBy("video_id")
        .agg(
            F.max(
                F.when(F.col("was_asked"), F.struct(*ATTEMPT_ORDER, "was_returned"))
            ).alias("last_check"),
            F.max(F.when(F.col("was_returned"), F.col("fetched_at"))).alias(
                "last_seen_at"
            ),
        )
        .where(~F.col("last_check.was_returned"))
    )
    return unavailable.join(
        videos.groupBy("video_id").count(), "video_id", "left"
    ).select(
        "video_id",
        F.col("last_check.fetched_at").alias("checked_at"),
        "last_seen_at",
        or_default("count", 0).alias("stored_rows"),
    )
