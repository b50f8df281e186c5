"""Streaming file sources that process each new file in a directory once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clipledger.schemas import RESPONSES, VIDEOS
from clipledger.sources.dataset import TABLES

# Limit the micro-batch size so that progress through a large backlog is checkpointed and survives a restart.
FILES_PER_BATCH = 10_000

_LISTING_JOB_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@contextmanager
def without_listing_jobs(spark: SparkSession) -> Iterator[None]:
    """Make Spark list a micro-batch's files on the driver, as it does for a single directory.

    Above 32 paths, Spark would otherwise run one task per file, each with a result far larger than the file status.
    """
    original_threshold = spark.conf.get(_LISTING_JOB_THRESHOLD)
    spark.conf.set(
        _LISTING_JOB_THRESHOLD, max(int(original_threshold), FILES_PER_BATCH)
    )
    try:
        yield
    finally:
        spark.conf.set(_LISTING_JOB_THRESHOLD, original_threshold)


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # The default maxFileAge ignores files over a week older than the newest one, even if they have just arrived.
    return spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


def read_response_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream responses from the JSON Lines files in a directory."""
    return (
        _create_stream_reader(spark)
        .schema(RESPONSES)
        .json(str(source_dir), mode="FAILFAST")
    )


def read_video_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream catalog rows from the Parquet batches in a directory."""
    return (
        _create_stream_reader(spark)
        .schema(VIDEOS)
        .parquet(str(source_dir), pathGlobFilter="*.parquet")
    )


def read_batch_file_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ``path`` of each CSV or Parquet file in a directory without reading its contents."""
    reader = _create_stream_reader(spark).schema(
        "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    )
    return reader.load(
        str(source_dir), format="binaryFile", pathGlobFilter="*.{csv,parquet}"
    ).select("path")


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream one table from a data directory, file by file."""
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return (
        _create_stream_reader(spark)
        .schema(TABLES[table_name])
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )
