"""Data quality checks for stored rows and input files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import ID_PATTERN, is_non_empty, or_default, split_list
from clipledger.plans.joins import spread_join, union_all
from clipledger.schemas import UNKNOWN, VIDEO_HEADERS


def flag_invalid_columns(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``problems``, a comma-separated list of the columns that fail validation (empty for a valid row).

    These failures would exclude the row from reports or distort their results.
    """
    known_categories = categories.select(
        "category", F.lit(True).alias("is_listed")
    ).distinct()
    checks = {
        "video_id": F.col("video_id").rlike(rf"\A{ID_PATTERN}\z"),
        "channel_id": is_non_empty("channel_id"),
        "category": F.col("is_listed") | (F.col("category") == UNKNOWN),
        "length_seconds": F.col("length_seconds") >= 0,
        "published_at": F.col("published_at").isNotNull(),
        "audio_language": is_non_empty("audio_language"),
        "views": F.col("views") >= 0,
    }
    problems = F.concat_ws(
        ",",
        *[
            F.when(~or_default(is_valid, False), name)
            for name, is_valid in checks.items()
        ],
    )
    return spread_join(videos, known_categories, "category", "left").select(
        *videos.columns, problems.alias("problems")
    )


def audit_files(summaries: DataFrame, ignored_files: DataFrame) -> DataFrame:
    """Return one audit row per file, combining the ``summaries`` of parsed batches with the paths no job reads."""
    has_language = ~F.array_contains(
        split_list("missing_columns"), VIDEO_HEADERS["audio_language"]
    )
    files = union_all(
        summaries, ignored_files.select("path", F.lit("ignored").alias("status"))
    )
    return files.withColumn("in_report", or_default(has_language, False))
