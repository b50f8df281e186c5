"""Approximate aggregations using sketches, for queries whose exact results would shuffle the whole catalog."""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from clipledger.functions.values import (
    distinct_terms,
    empty_to_null,
    is_non_empty,
    or_default,
    bit_mask,
    total,
)
from clipledger.plans.joins import spread_join
from clipledger.schemas import table_schema

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 10_000

DEFAULT_PERCENTILES = (10, 25, 50, 75, 90, 99)

# A Bloom filter with 12 bits per ID, in blocks of eight 64-bit words, has a false positive rate of about 0.4%.
BITS_PER_ID = 12
WORDS_PER_BLOCK = 8

_SKETCH_COLUMNS = ("videos", "channels", "tags")
_WORD_COLUMNS = [f"word_{i}" for i in range(WORDS_PER_BLOCK)]

COUNT_SKETCH_SCHEMA = table_schema(
    audio_language=StringType(),
    row_count=LongType(),
    **dict.fromkeys(_SKETCH_COLUMNS, BinaryType()),
)
BLOOM_FILTER_SCHEMA = table_schema(
    **dict.fromkeys(["block", *_WORD_COLUMNS, "block_count"], LongType())
)


def build_count_sketches(videos: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of videos, channels and tags for each language.

    Rows without a language are grouped under null. Sketches from different batches can be unioned
    and passed to ``estimate_counts``.
    """
    is_first = or_default("tag_no", 0) == 0
    values = [
        F.when(is_first, F.col("video_id")),
        F.when(is_first, F.col("channel_id")),
        F.col("tag"),
    ]
    sketches = [
        F.hll_sketch_agg(empty_to_null(value), HLL_PRECISION).alias(name)
        for name, value in zip(_SKETCH_COLUMNS, values)
    ]
    return (
        videos.select(
            "audio_language",
            "video_id",
            "channel_id",
            F.posexplode_outer("tags").alias("tag_no", "tag"),
        )
        .groupBy(empty_to_null("audio_language").alias("audio_language"))
        .agg(F.count_if(is_first).alias("row_count"), *sketches)
    )


def estimate_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos, channels and tags per language, with a grand total under the language ``''``."""
    agg_exprs = [total("row_count").alias("row_count")] + [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_COLUMNS
    ]
    language_counts = (
        sketches.dropna(subset="audio_language")
        .groupBy("audio_language")
        .agg(*agg_exprs)
    )
    return language_counts.unionByName(
        sketches.agg(F.lit("").alias("audio_language"), *agg_exprs)
    )


def length_quantiles(
    videos: DataFrame, percentiles: tuple[int, ...] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute approximate video length percentiles per category, without interpolating between values."""
    quantiles = F.percentile_approx(
        "length_seconds", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        videos.where(is_non_empty("category") & F.col("length_seconds").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("video_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("lengths"),
        )
        .select(
            "category",
            "video_count",
            F.explode("lengths").alias("percent", "approx_seconds"),
        )
        .select("category", "percent", "video_count", "approx_seconds")
    )


def frequent_tags(videos: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every tag with at least ``min_share`` of all tag occurrences, and none below half that share.

    A fixed-size frequent-items sketch is built in one pass, so the long tail is never shuffled. The
    sketch is sized to keep the count error within a quarter of ``min_share`` of all occurrences.
    """
    k = ceil(2 / min_share)
    max_items_tracked = ceil(16 / min_share)
    top_tags = F.call_function(
        "approx_top_k", F.col("tag"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        videos.select(F.explode(distinct_terms("tags")).alias("tag"))
        .agg(top_tags.alias("leaders"), F.count("*").alias("uses"))
        .select("uses", F.inline("leaders").alias("tag", "approx_count"))
        .where(F.col("approx_count") >= 0.75 * min_share * F.col("uses"))
        .drop("uses")
    )


def _bloom_block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64("video_id"), F.lit(block_count)).alias("block")


def _bloom_bitmasks() -> dict[str, Column]:
    """Return a single-bit mask for each word of an ID's block, each derived from six bits of a second hash."""
    bit_hash = F.xxhash64(F.lit(1), "video_id")
    return {
        word: bit_mask(F.shiftright(bit_hash, 6 * i))
        for i, word in enumerate(_WORD_COLUMNS)
    }


def build_id_bloom_filter(videos: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the stored video IDs, using under two bytes per ID.

    The filter is a DataFrame with one row per block, so it is built and probed with ordinary
    aggregations and joins, and does not have to fit on a single machine.
    """
    (id_count,) = videos.select(F.approx_count_distinct("video_id")).first()
    block_count = max(1, ceil(id_count * BITS_PER_ID / (64 * WORDS_PER_BLOCK)))
    return (
        videos.where(F.col("video_id").isNotNull())
        .groupBy(_bloom_block_index(block_count))
        .agg(*[F.bit_or(mask).alias(word) for word, mask in _bloom_bitmasks().items()])
        .withColumn("block_count", F.lit(block_count).cast("long"))
    )


def probe_id_bloom_filter(candidates: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` by probing a ``build_id_bloom_filter`` result. False means the video is definitely new."""
    first_block = bloom_filter.select("block_count").first()
    with_block = candidates.select(
        "*", _bloom_block_index(first_block.block_count if first_block else 1)
    )
    all_bits_set = reduce(
        and_,
        [F.col(word).bitwiseAND(mask) != 0 for word, mask in _bloom_bitmasks().items()],
    )
    joined = spread_join(with_block, bloom_filter, "block", "left")
    return joined.select(
        *candidates.columns, or_default(all_bits_set, False).alias("maybe_stored")
    )
