"""Tag co-occurrence, per-channel TF-IDF scores and tag-based channel similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import distinct_terms, normalized_terms, or_default
from clipledger.operators.channels import filter_with_channel_id
from clipledger.operators.dedup import unique_videos
from clipledger.operators.similarity import find_similar_sets
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.scratch import materialize, materialize_with_metric
from clipledger.plans.top import top_per_group

# Tag lists are paired in chunks, so one row never explodes into more than TAGS_PER_PIECE**2 pairs.
TAGS_PER_PIECE = 64

# For lists at least this long, looking up candidate pairs is cheaper than generating every pair.
LONG_LIST = 256


def tag_pairs(videos: DataFrame, min_videos: int = 5) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_videos`` videos, with their ``lift``.

    Videos are deduplicated, and tags are trimmed and compared case-insensitively. A pair cannot be more
    frequent than either of its tags, so infrequent tags are pruned before pairs are generated.
    """
    video_tags, (tagged_count, max_list_length) = materialize_with_metric(
        unique_videos(videos).select(
            "video_id", normalized_terms("tags").alias("tags")
        ),
        F.struct(F.count_if(F.size("tags") > 0), or_default(F.max(F.size("tags")), 0)),
    )
    uses = (
        video_tags.withColumn("list_length", F.size("tags"))
        .withColumn("tag", F.explode("tags"))
        .drop("tags")
    )
    frequent_tags = materialize(
        uses.groupBy("tag").count().where(F.col("count") >= min_videos)
    )
    uses = spread_join(uses, frequent_tags, "tag", "left_semi")

    pairs = (
        _count_tag_pairs(uses)
        if max_list_length < LONG_LIST
        else _count_tag_pairs_with_skew(uses, min_videos)
    )
    pairs = pairs.where(F.col("pair_videos") >= min_videos)
    for side in "ab":
        pairs = spread_join(
            pairs, frequent_tags.toDF(f"tag_{side}", f"{side}_videos"), f"tag_{side}"
        )
    lift = (
        F.col("pair_videos")
        * float(tagged_count)
        / (F.col("a_videos").cast("double") * F.col("b_videos"))
    )
    return pairs.select(
        "tag_a", "tag_b", "pair_videos", "a_videos", "b_videos", lift.alias("lift")
    )


def _count_tag_pairs_with_skew(uses: DataFrame, min_videos: int) -> DataFrame:
    """Count tag pairs exactly without expanding the longest lists. Pairs below ``min_videos`` may be omitted.

    Each tag is excluded from its ``min_videos - 1`` longest lists. A frequent pair is still generated
    by the shortest list containing it, and is then looked up in the few lists its tags were excluded from.
    """
    long_list_uses = materialize(uses.where(F.col("list_length") >= LONG_LIST))
    excluded = top_per_group(
        long_list_uses, ["tag"], [F.desc("list_length"), "video_id"], min_videos - 1
    )
    pairs = materialize(
        _count_tag_pairs(uses.join(excluded, ["video_id", "tag"], "left_anti"))
    )

    def find_missed(tag_col: str, other_col: str) -> DataFrame:
        candidates = spread_join(
            pairs, excluded.select("video_id", F.col("tag").alias(tag_col)), tag_col
        )
        return candidates.join(
            long_list_uses.withColumnRenamed("tag", other_col),
            ["video_id", other_col],
            "left_semi",
        )

    missed = (
        union_all(find_missed("tag_a", "tag_b"), find_missed("tag_b", "tag_a"))
        .distinct()
        .withColumn("pair_videos", F.lit(1))
    )
    return (
        union_all(pairs, missed)
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("pair_videos").alias("pair_videos"))
    )


def _count_tag_pairs(uses: DataFrame) -> DataFrame:
    """Count the videos that use each pair of tags. Identical tag lists are expanded into pairs only once."""

    def explode_chunk_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size("tags"), F.lit(TAGS_PER_PIECE)))

    chunk_pairs = (
        uses.groupBy("video_id")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
        .where(F.size("tags") > 1)
        .select("tags", explode_chunk_starts(F.lit(1)).alias("start_a"))
        .select("*", explode_chunk_starts(F.col("start_a")).alias("start_b"))
        .groupBy(
            *[
                F.slice("tags", F.col(f"start_{side}"), TAGS_PER_PIECE).alias(
                    f"tags_{side}"
                )
                for side in "ab"
            ]
        )
        .count()
    )
    return (
        chunk_pairs.select("count", "tags_b", F.explode("tags_a").alias("tag_a"))
        .select("count", "tag_a", F.explode("tags_b").alias("tag_b"))
        .where(F.col("tag_a") < F.col("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("pair_videos"))
    )


def distinctive_channel_tags(videos: DataFrame, limit: int = 10) -> DataFrame:
    """Return each channel's top tags by TF-IDF score, treating each channel as a document.

    Videos are deduplicated, and tags are trimmed and compared case-insensitively.
    """
    uses = materialize(
        filter_with_channel_id(unique_videos(videos))
        .select("channel_id", F.explode(normalized_terms("tags")).alias("tag"))
        .groupBy("channel_id", "tag")
        .agg(F.count("*").alias("video_count"))
    )
    tagged_channel_count = uses.select(F.count_distinct("channel_id")).scalar()
    document_frequencies = uses.groupBy("tag").agg(F.count("*").alias("channel_count"))
    scored = spread_join(uses, document_frequencies, "tag").withColumn(
        "score",
        F.col("video_count") * F.log(tagged_channel_count / F.col("channel_count")),
    )
    # Round the scores so that floating-point error does not break ties.
    top_tags = top_per_group(
        scored, ["channel_id"], [F.round("score", 9).desc(), "tag"], limit
    )
    return top_tags.select(
        "channel_id", "place", "tag", "video_count", "channel_count", "score"
    )


def similar_channels(
    videos: DataFrame,
    min_jaccard: float = 0.5,
    min_tags: int = 10,
    recall: float = 0.98,
) -> DataFrame:
    """Find channel pairs with similar tag sets. Sets smaller than ``min_tags`` are skipped as uninformative.

    Tag frequencies grow with the catalog, so the search uses MinHash. Reported metrics are exact and identical
    sets are always found, but a pair right at ``min_jaccard`` is found only with probability ``recall``.
    """
    uses = (
        filter_with_channel_id(videos)
        .select("channel_id", F.explode(distinct_terms("tags")))
        .toDF("set_id", "item")
    )
    pairs = find_similar_sets(uses, min_jaccard, min_tags, recall).select(
        "set_a", "set_b", "shared", "jaccard"
    )
    return pairs.toDF("channel_a", "channel_b", "shared_tags", "jaccard")
