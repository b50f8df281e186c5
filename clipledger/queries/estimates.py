"""Sketch and similarity queries that avoid a full catalog shuffle or an all-pairs comparison."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.jobs import reporting
from clipledger.operators import sketches, tags
from clipledger.plans.scratch import scratch_path
from clipledger.sources.dataset import read_table, table_path


def approx_catalog_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct video, channel and tag counts per language, and save the sketches."""
    return reporting.add_count_summaries(
        spark, table_path(data_dir, "videos"), output or scratch_path(spark)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six duration percentiles per category, since a few very long videos skew the mean."""
    return sketches.length_quantiles(read_table(spark, data_dir, "videos"))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags that account for roughly 0.1% or more of all tag occurrences."""
    return sketches.frequent_tags(read_table(spark, data_dir, "videos"))


def approx_known_id_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of video IDs and check each playlist video against it instead of the catalog."""
    bloom_filter_path = output or scratch_path(spark)
    reporting.save_id_summary(spark, table_path(data_dir, "videos"), bloom_filter_path)
    return reporting.screen_listed_ids(
        spark, table_path(data_dir, "responses"), bloom_filter_path
    )


def approx_similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel pairs with at least 50% tag overlap. There are no false negatives."""
    return tags.similar_channels(read_table(spark, data_dir, "videos"))
