"""Import rows from other collectors into the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.csv_text import bracketed_list
from clipledger.functions.times import parse_utc_time
from clipledger.functions.values import or_default, or_empty_list
from clipledger.operators.dedup import deduplicate_videos, unique_videos
from clipledger.operators.lookups import label_categories
from clipledger.schemas import UNKNOWN, VIDEOS


def migrate_raw_records(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Convert legacy records to the catalog schema, with one row per video.

    A malformed list becomes an empty array, and its raw text is kept in ``malformed_topics`` or ``malformed_tags``.
    """
    rows = label_categories(
        unique_videos(records.withColumnRenamed("path", "batch_id")), categories
    )
    rows = rows.withColumns(
        {f"parsed_{name}": bracketed_list(F.col(name)) for name in ("topics", "tags")}
    )
    columns = {
        "published_at": parse_utc_time(F.col("published")),
        "audio_language": or_default("audio_language", UNKNOWN),
    }
    for name in ("topics", "tags"):
        columns[f"malformed_{name}"] = F.when(
            F.col(f"parsed_{name}").isNull(), F.col(name)
        )
        columns[name] = or_empty_list(f"parsed_{name}")
    return rows.withColumns(columns).select(
        *VIDEOS.names, "malformed_topics", "malformed_tags"
    )


def match_incoming_videos(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first incoming row per video, with ``action`` set to ``matched`` if stored, else ``inserted``."""
    stored_ids = (
        stored.select("video_id").distinct().withColumn("action", F.lit("matched"))
    )
    joined = unique_videos(incoming).join(stored_ids, "video_id", "left")
    return joined.withColumn("action", or_default("action", "inserted"))


def merge_videos(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the first stored row per video and append the ``inserted`` rows from ``match_incoming_videos``."""
    deduplicated = deduplicate_videos(stored.where(F.col("video_id").isNotNull()))
    return deduplicated.unionByName(
        incoming.where(F.col("action") == "inserted").drop("action")
    )
