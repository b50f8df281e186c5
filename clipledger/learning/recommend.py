"""Recommend videos for playlists based on existing playlist membership.

A video's score for a playlist is its channel's share of the playlist, multiplied by the video's
share of its channel's popularity. The order within a channel is the same for every playlist, so a
playlist only needs each of its channels' top videos, plus enough extra to skip those it already contains.
Cost therefore scales with the number of memberships, with no pairwise comparison of videos or playlists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import empty_to_null, or_default
from clipledger.operators.dedup import unique_videos
from clipledger.operators.listings import playlist_entries
from clipledger.plans.joins import spread_join
from clipledger.plans.ordered import group_sum, row_number, with_window_measures
from clipledger.plans.scratch import materialize
from clipledger.plans.top import top_per_group

# Key of the ranking over all videos, the fallback when a playlist's channels yield too few candidates.
_GLOBAL_RANKING_KEY = ""

_RANKS_PER_ROW = 1000


def recommend_videos(
    memberships: DataFrame, videos: DataFrame, playlists: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` videos not already in each of the ``playlists``, ranked by ``place``.

    ``memberships`` holds the distinct (``playlist_id``, ``video_id``) pairs of all training playlists.
    """
    rankings = materialize(_rank_by_popularity(memberships, videos))
    existing = spread_join(
        memberships, playlists.select("playlist_id"), "playlist_id", "left_semi"
    )
    affinities = (
        spread_join(existing, rankings, "video_id")
        .groupBy("playlist_id", "chart")
        .agg(F.count("*").alias("held"))
    )

    # Explode ranks in two steps, so that a very large playlist does not build a long array in a single task.
    max_rank = F.col("held") + limit
    first_rank = F.col("first_rank")
    candidate_ranks = (
        affinities.withColumn(
            "first_rank",
            F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW))),
        )
        .hint("rebalance")
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    first_rank, F.least(first_rank + _RANKS_PER_ROW - 1, max_rank)
                )
            ),
        )
    )
    score = F.struct(
        F.col("chart") != _GLOBAL_RANKING_KEY,
        F.col("held") * F.col("share"),
        -F.col("rank"),
    )
    candidates = (
        spread_join(candidate_ranks, rankings, ["chart", "rank"])
        .groupBy("playlist_id", "video_id")
        .agg(F.max(score).alias("merit"))
        .join(memberships, ["playlist_id", "video_id"], "left_anti")
    )
    top_videos = top_per_group(
        candidates, ["playlist_id"], [F.desc("merit"), "video_id"], limit
    )
    return top_videos.select("playlist_id", "place", "video_id")


def _rank_by_popularity(memberships: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute each known video's popularity ``rank`` and ``share``, per channel and globally, keyed by ``chart``."""
    playlist_counts = memberships.groupBy("video_id").count()
    catalog_videos = unique_videos(videos).select("video_id", "channel_id", "views")
    entries = catalog_videos.join(playlist_counts, "video_id", "full").select(
        "video_id",
        F.explode(
            F.array_compact(
                F.array(F.lit(_GLOBAL_RANKING_KEY), empty_to_null("channel_id"))
            )
        ).alias("chart"),
        (or_default("count", 0) + 1).alias("popularity"),
        F.struct(-or_default("count", 0), -F.greatest("views", F.lit(0))).alias(
            "obscurity"
        ),
    )
    ranked = with_window_measures(
        entries,
        ["chart"],
        ["obscurity", "video_id"],
        rank=row_number(),
        whole=group_sum("popularity"),
    )
    return ranked.select(
        "chart",
        "rank",
        "video_id",
        (F.col("popularity") / F.col("whole")).alias("share"),
    )


def recommend_playlist_videos(
    responses: DataFrame, videos: DataFrame, limit: int = 10, min_videos: int = 5
) -> DataFrame:
    """Recommend videos for each playlist with at least ``min_videos`` videos, holding out its maximum video id.

    The held-out id is returned as ``hidden_video_id``, so the model can be evaluated by leave-one-out hit rate.
    """
    memberships = materialize(
        playlist_entries(responses).select("playlist_id", "video_id").distinct()
    )
    holdout = materialize(
        memberships.groupBy("playlist_id")
        .agg(F.max("video_id").alias("video_id"), F.count("*").alias("size"))
        .where(F.col("size") >= min_videos)
        .drop("size")
    )
    train = memberships.join(holdout, ["playlist_id", "video_id"], "left_anti")
    recommendations = recommend_videos(train, videos, holdout, limit)
    return recommendations.join(
        holdout.withColumnRenamed("video_id", "hidden_video_id"), "playlist_id"
    )
