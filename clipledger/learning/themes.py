"""Cluster video text to discover themes that are more granular than categories and topics."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import (
    is_non_empty,
    join_list,
    or_default,
    total,
    total_hours,
)
from clipledger.learning.examples import video_words
from clipledger.learning.vectors import sparse_vectors
from clipledger.operators.dedup import unique_videos
from clipledger.plans.joins import spread_join
from clipledger.plans.ordered import row_number, with_window_measures
from clipledger.plans.scratch import materialize, materialize_with_count
from clipledger.plans.top import top_per_group

# Words are hashed into this many features, which bounds the model size: one weight per theme and feature.
NUM_FEATURES = 2**14

# A word that occurs in only one video says nothing about similarity between videos.
MIN_DOC_FREQUENCY = 2

# Maximum number of word weights to broadcast. Only occurrences of the remaining, rarer words need a shuffle join.
MAX_BROADCAST_WORDS = 250_000

# Weight of a word that is equally common in all categories, relative to one that discriminates between them.
STOP_WORD_WEIGHT = 0.05

MIN_VIDEOS_PER_THEME = 20
KEYWORDS_PER_THEME = 8


def discover_themes(
    videos: DataFrame, themes: int = 100, seed: int = 1, iterations: int = 10
) -> DataFrame:
    """Cluster the deduplicated videos into at most ``themes`` themes by title and description.

    Returns one row per theme: ``theme_no``, ``keywords``, ``video_count``, ``total_hours``, ``total_views``,
    ``main_category`` and that category's ``category_share``. Videos with no informative words are
    counted under a null theme, so the totals cover the whole catalog.
    """
    tokenized, video_count = materialize_with_count(
        unique_videos(videos).select(
            "video_id",
            video_words().alias("words"),
            or_default("category", "").alias("category"),
            "length_seconds",
            "views",
        )
    )
    weights, vocab_size = materialize_with_count(
        _compute_word_weights(tokenized, video_count)
    )
    themes = min(themes, video_count // MIN_VIDEOS_PER_THEME)
    if vocab_size and themes > 1:
        assignments = _cluster_videos(
            _join_word_weights(tokenized, _add_feature_indices(weights), vocab_size),
            themes,
            seed,
            iterations,
        )
    else:
        assignments = tokenized.select("video_id", F.lit(0).alias("theme_no")).limit(0)

    category_stats = (
        tokenized.join(assignments, "video_id", "left")
        .groupBy("theme_no", "category")
        .agg(
            F.count("*").alias("videos"),
            F.sum("length_seconds").alias("seconds"),
            F.sum("views").alias("views"),
        )
    )
    main_category = F.min(
        F.when(
            is_non_empty("category"), F.struct(-F.col("videos"), "category", "videos")
        )
    )
    return (
        category_stats.join(
            _extract_keywords(tokenized, weights, assignments), "theme_no", "left"
        )
        .groupBy("theme_no", "keywords")
        .agg(
            F.sum("videos").alias("video_count"),
            total_hours("seconds").alias("total_hours"),
            total("views").alias("total_views"),
            main_category["category"].alias("main_category"),
            (main_category["videos"] / F.sum("videos")).alias("category_share"),
        )
    )


def _compute_word_weights(tokenized: DataFrame, video_count: int) -> DataFrame:
    """Return each informative ``word`` with its document frequency (``videos``) and IDF-based ``weight``.

    A catalog mixes too many languages for stop word lists. Instead, words are downweighted when their
    category distribution is close to that of all videos, as measured by Kullback-Leibler divergence.
    """
    shares = tokenized.groupBy("category").agg(
        (F.count("*") / video_count).alias("share")
    )
    word_counts = (
        tokenized.select("category", F.explode("words").alias("word"))
        .groupBy("category", "word")
        .count()
    )
    count = F.col("count")
    doc_frequency = F.sum("count")
    divergence = F.sum(count * F.log(count / F.col("share"))) / doc_frequency - F.log(
        doc_frequency
    )
    weight = F.log(video_count / doc_frequency) * (
        STOP_WORD_WEIGHT + F.least(divergence, F.lit(1))
    )
    return (
        spread_join(word_counts, shares, "category")
        .groupBy("word")
        .agg(doc_frequency.alias("videos"), weight.alias("weight"))
        .where((F.col("videos") >= MIN_DOC_FREQUENCY) & (F.col("weight") > 0))
    )


def _add_feature_indices(weights: DataFrame) -> DataFrame:
    """Add each word's feature ``index``, ordering features by descending frequency for memory locality."""
    hashed = weights.withColumn(
        "feature", F.pmod(F.xxhash64("word"), F.lit(NUM_FEATURES))
    )
    features = hashed.groupBy("feature").agg((-F.sum("videos")).alias("rarity"))
    ranked = with_window_measures(
        features, [], ["rarity", "feature"], place=row_number()
    )
    indices = ranked.select("feature", (F.col("place") - 1).alias("index"))
    return hashed.join(F.broadcast(indices), "feature").drop("feature")


def _join_word_weights(
    tokenized: DataFrame, weights: DataFrame, vocab_size: int
) -> DataFrame:
    """Return ``video_id``, ``word``, ``weight`` and ``index`` for each occurrence of an informative word."""
    occurrences = tokenized.select("video_id", F.explode("words").alias("word"))
    if vocab_size <= MAX_BROADCAST_WORDS:
        return occurrences.join(F.broadcast(weights.drop("videos")), "word")
    frequent = weights.orderBy(F.desc("videos"), "word").limit(MAX_BROADCAST_WORDS)
    frequent = F.broadcast(materialize(frequent.drop("videos")))
    rare = spread_join(
        occurrences.join(frequent, "word", "left_anti"), weights.drop("videos"), "word"
    )
    return occurrences.join(frequent, "word").unionByName(rare)


def _cluster_videos(
    uses: DataFrame, themes: int, seed: int, iterations: int
) -> DataFrame:
    """Assign a ``theme_no`` to each ``video_id`` using spherical k-means on the word weights."""
    entries = uses.select("video_id", "index", F.col("weight").alias("value"))
    vectors = sparse_vectors(entries, ["video_id"], NUM_FEATURES, unit_length=True)
    model = KMeans(
        k=themes,
        seed=seed,
        initMode="random",
        distanceMeasure="cosine",
        # Compare each block of videos with one centroid at a time: one fits in the CPU cache, the full set does not.
        solver="block",
        maxIter=iterations,
        predictionCol="theme_no",
    ).fit(vectors)
    return materialize(model.transform(vectors).select("video_id", "theme_no"))


def _extract_keywords(
    tokenized: DataFrame, weights: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return ``theme_no`` and ``keywords``, the words with the highest total weight across the theme's videos."""
    occurrences = tokenized.join(assignments, "video_id").select(
        "theme_no", F.explode("words").alias("word")
    )
    word_counts = spread_join(
        occurrences.groupBy("theme_no", "word").count(), weights, "word"
    )
    scored = word_counts.select(
        "theme_no", "word", (F.col("count") * F.col("weight")).alias("weight")
    )
    top_words = top_per_group(
        scored, ["theme_no"], [F.round("weight", 6).desc(), "word"], KEYWORDS_PER_THEME
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("theme_no").agg(join_list(sorted_words).alias("keywords"))
