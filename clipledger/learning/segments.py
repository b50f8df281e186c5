"""Segment channels by their category distribution using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.learning.vectors import sparse_vectors
from clipledger.operators.channels import filter_with_channel_id
from clipledger.operators.dedup import unique_videos
from clipledger.plans.joins import spread_join
from clipledger.plans.ordered import row_number, with_window_measures
from clipledger.plans.scratch import materialize, materialize_with_metric


def cluster_channels(
    videos: DataFrame, categories: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each channel's ``cluster_no`` and the squared ``distance`` from its category shares to the centroid.

    Videos are deduplicated and counted only if their category is in ``categories``. Feature vectors are
    sparse, so any number of categories is supported.
    """
    category_indices = with_window_measures(
        categories.select("category").distinct(), [], ["category"], index=row_number()
    )
    category_counts = (
        filter_with_channel_id(unique_videos(videos))
        .groupBy("channel_id", "category")
        .count()
    )
    counts, max_index = materialize_with_metric(
        spread_join(category_counts, category_indices, "category"), F.max("index")
    )
    totals = counts.groupBy("channel_id").agg(F.sum("count").alias("video_count"))
    if max_index is None:
        return totals.select(
            "*", F.lit(0).alias("cluster_no"), F.lit(0.0).alias("distance")
        )

    shares = spread_join(counts, totals, "channel_id").withColumn(
        "value", F.col("count") / F.col("video_count")
    )
    vectors = sparse_vectors(shares, ["channel_id", "video_count"], max_index + 1)
    # The block solver fails if there are fewer distinct vectors than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, tol=0.01, solver="row", predictionCol="cluster_no"
    ).fit(vectors)
    assignments = model.transform(vectors).withColumn(
        "stored", F.unwrap_udt("features")
    )
    assignments = materialize(
        assignments.select(
            "channel_id", "video_count", "cluster_no", "stored.indices", "stored.values"
        )
    )
    entries = assignments.select(
        "*", F.inline(F.arrays_zip("indices", "values")).alias("index", "share")
    )
    entries = entries.drop("indices", "values")

    # Recompute the centroids, because the fitted ones lag one iteration behind the final assignments.
    sums = entries.groupBy("cluster_no", "index").agg(F.sum("share").alias("sum"))
    centroids = spread_join(
        sums, assignments.groupBy("cluster_no").count(), "cluster_no"
    )
    centroids = materialize(
        centroids.select(
            "cluster_no", "index", (F.col("sum") / F.col("count")).alias("mean")
        )
    )

    # Start from the centroid's squared norm (its squared distance from zero), then correct for each non-zero share.
    share, mean = F.col("share"), F.col("mean")
    squared_norms = centroids.groupBy("cluster_no").agg(
        F.sum(mean * mean).alias("from_zero")
    )
    by_channel = spread_join(entries, centroids, ["cluster_no", "index"]).groupBy(
        "channel_id", "video_count", "cluster_no"
    )
    corrections = by_channel.agg(F.sum(share * (share - 2 * mean)).alias("correction"))
    distance = F.greatest(F.col("from_zero") + F.col("correction"), F.lit(0.0)).alias(
        "distance"
    )
    return spread_join(corrections, squared_norms, "cluster_no").select(
        "channel_id", "video_count", "cluster_no", distance
    )
