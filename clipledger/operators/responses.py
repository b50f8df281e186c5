"""Select the current saved API response for each request and report on failed attempts.

A request is identified by endpoint, request key and page number. It may have several attempts, and an
attempt may have been delivered twice. A request's *current response* is its latest attempt with
status 200, even if the body cannot be parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.bodies import (
    parse_body_items,
    extract_error_reason,
    is_quota_error,
)
from clipledger.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from clipledger.plans.joins import spread_join
from clipledger.plans.top import first_per_group

VIDEO_LOOKUP = "videos"
CHANNEL_STATS = "channel_stats"
CHANNEL_UPLOADS = "channel_uploads"
PLAYLIST_ITEMS = "playlist_items"
SEARCH_VIDEOS = "search_videos"
SEARCH_CHANNEL = "search_channel"

REQUEST_KEY_COLUMNS = ["endpoint", "request_key", "page_no"]
ATTEMPT_ORDER = ["fetched_at", "response_id"]


def is_success() -> Column:
    """Return whether an attempt has status 200; never null."""
    return F.col("http_status").eqNullSafe(200)


def filter_successful(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the attempts with status 200 for the given endpoints."""
    return responses.where(F.col("endpoint").isin(*endpoints) & is_success())


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ATTEMPT_ORDER
) -> DataFrame:
    """Keep the most recently fetched row of each group."""
    return first_per_group(df, keys, [F.desc(name) for name in order_by])


def parse_first_item(item_fields: str) -> Column:
    """Parse ``item_fields`` from the body's first item; null if the body is unparseable or has no items."""
    return F.get(parse_body_items(F.col("body"), item_fields), 0)


def parse_first_page_item(
    responses: DataFrame, endpoint: str, item_fields: str
) -> DataFrame:
    """Return ``request_key`` and the first ``item`` for each key that has a current response for page 0."""
    pages = filter_successful(responses, endpoint).where(F.col("page_no") == 0)
    items = pages.select(
        "request_key", *ATTEMPT_ORDER, parse_first_item(item_fields).alias("item")
    )
    return latest_per_group(items, ["request_key"]).select("request_key", "item")


def get_current_responses(responses: DataFrame) -> DataFrame:
    """Return each request's current response with its ``attempts`` count, ``readable`` flag and ``item_count``."""
    attempt_counts = responses.groupBy(*REQUEST_KEY_COLUMNS).agg(
        F.count_distinct("response_id").alias("attempts")
    )
    return (
        latest_per_group(responses.where(is_success()), REQUEST_KEY_COLUMNS)
        .join(attempt_counts, REQUEST_KEY_COLUMNS)
        .withColumn(
            "item_count", F.array_size(parse_body_items(F.col("body"), "kind STRING"))
        )
        .withColumn("readable", F.col("item_count").isNotNull())
    )


def fetch_errors(responses: DataFrame) -> DataFrame:
    """Return distinct failed attempts with their error reasons. Bodies are omitted as they may contain credentials."""
    failures = responses.where(~is_success()).select(
        "response_id",
        *REQUEST_KEY_COLUMNS,
        "fetched_at",
        "http_status",
        is_quota_error(F.col("http_status"), F.col("body")).alias("is_quota"),
        extract_error_reason(F.col("body")).alias("reason"),
    )
    return failures.distinct()


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests that succeeded immediately, on retry or never, by endpoint and UTC date of first attempt."""
    attempts = responses.select(
        *REQUEST_KEY_COLUMNS, *ATTEMPT_ORDER, is_success().alias("succeeded")
    ).distinct()
    sort_key = F.struct(*ATTEMPT_ORDER)
    first_success = F.col("first_success")
    first_successes = attempts.groupBy(*REQUEST_KEY_COLUMNS).agg(
        F.min(F.when(F.col("succeeded"), sort_key)).alias("first_success")
    )
    requests = (
        spread_join(attempts, first_successes, REQUEST_KEY_COLUMNS)
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.min(first_success["fetched_at"]).alias("succeeded_at"),
            F.count_if(first_success.isNull() | (sort_key < first_success)).alias(
                "wasted"
            ),
        )
    )
    is_recovered = F.col("succeeded_at").isNotNull() & (F.col("wasted") > 0)
    recovery_micros = F.when(is_recovered, micros_between("started_at", "succeeded_at"))
    return requests.groupBy("endpoint", utc_date("started_at").alias("first_day")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("wasted") == 0).alias("first_try"),
        F.count_if(is_recovered).alias("recovered"),
        F.count_if(F.col("succeeded_at").isNull()).alias("given_up"),
        F.sum("wasted").alias("wasted_attempts"),
        (F.avg(recovery_micros) / MICROS_PER_SECOND).alias("mean_recovery_seconds"),
    )
