"""Jobs whose only input is the saved responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.filesystem import Location, utc_timestamp
from clipledger.functions.values import or_default
from clipledger.operators.history import video_history
from clipledger.operators.listings import listing_progress
from clipledger.operators.responses import get_current_responses, fetch_errors
from clipledger.plans.scratch import materialize
from clipledger.sources.inputs import read_responses
from clipledger.sources.parquet import (
    append_parquet,
    publish_version,
    read_appended_parquet,
)


def load_responses(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Publish and return the current response for each request.

    The table is partitioned by ``verdict``, which is ``readable`` or ``quarantined``, then by endpoint.
    """
    verdict = F.when(F.col("readable"), "readable").otherwise("quarantined")
    current_responses = get_current_responses(
        read_responses(spark, responses)
    ).withColumn("verdict", verdict)
    published = publish_version(
        current_responses, output, partition_by=["verdict", "endpoint"]
    )
    # Empty partition values are read back as null.
    return published.withColumn("endpoint", or_default("endpoint", "")).drop("verdict")


def log_fetch_errors(spark: SparkSession, responses: str, error_log: str) -> DataFrame:
    """Append failed attempts not yet in the error log, and return all failed attempts."""
    log_dir = Location(spark, error_log)
    errors = materialize(fetch_errors(read_responses(spark, responses)))
    append_parquet(
        errors.join(
            read_appended_parquet(log_dir, errors.schema), "response_id", "left_anti"
        ),
        log_dir,
        utc_timestamp(),
    )
    return errors


def plan_listing_restarts(
    spark: SparkSession, responses: str, work_list: str
) -> DataFrame:
    """Publish incomplete listings with their resume points, and return the progress of all listings."""
    progress = materialize(listing_progress(read_responses(spark, responses)))
    publish_version(progress.where(~F.col("complete")).drop("complete"), work_list)
    return progress


def record_video_history(
    spark: SparkSession, responses: str, history_table: str
) -> DataFrame:
    """Publish and return the history of each video's title, category and language."""
    return publish_version(
        video_history(read_responses(spark, responses)), history_table
    )
