"""Predict a video's language, category and topics from its text using multinomial naive Bayes."""

from math import isqrt, log

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import (
    base_language,
    with_pushdown_barrier,
    distinct_terms,
    normalized_terms,
    or_empty_list,
)
from clipledger.learning.examples import is_train, assign_split, video_words
from clipledger.operators.dedup import unique_videos
from clipledger.plans.joins import spread_join
from clipledger.plans.ordered import row_number, with_window_measures
from clipledger.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release,
)

# Maximum number of hash buckets for tokens, regardless of the number of labels.
MAX_BUCKETS = 2**17

# Labels are trained in blocks, sized to keep labels x buckets within this limit (64 MB of weights).
BLOCK_WEIGHTS = 2**23

SMOOTHING = 0.05

# Categories and topics are curated, so each gets the weight of this many words.
CURATED_WEIGHT = 8


def _field_tokens(terms: Column, field: str, weight: int = 1) -> Column:
    """Prefix terms with ``field`` to avoid collisions with words or other fields, and repeat them ``weight`` times."""
    tokens = F.transform(
        or_empty_list(terms), lambda term: F.concat(F.lit(f"{field}:"), term)
    )
    return F.flatten(F.array_repeat(tokens, weight))


def _text_tokens() -> Column:
    return F.concat(video_words(), _field_tokens(normalized_terms("tags"), "tag"))


def rank_labels(
    videos: DataFrame, labels: Column, tokens: Column, limit: int
) -> DataFrame:
    """Train on ``tokens`` to predict ``labels`` (an array per video), and rank the learned labels for every video.

    Returns ``video_id``, ``role``, ``labels`` and ``ranking``: an array of up to ``limit``
    ``struct(probability, label)`` entries, most probable first, or empty if there is no training data.
    """
    examples, train_token_count = materialize_with_metric(
        videos.select(
            "video_id", "row_seq", labels.alias("labels"), tokens.alias("tokens")
        ).select("video_id", assign_split(F.size("labels") > 0), "labels", "tokens"),
        F.sum(F.when(is_train(), F.size("tokens"))),
    )
    empty_ranking = F.array().cast("array<struct<score:double,label:string>>")
    ranked = examples.withColumns(
        {"best": empty_ranking, "log_total": F.lit(float("-inf"))}
    )
    if train_token_count is not None:
        train = examples.where(is_train()).select(
            "tokens", F.explode("labels").alias("name")
        )
        indexed_labels, label_count = materialize_with_count(
            with_window_measures(
                train.groupBy("name").count(), [], ["name"], label_no=row_number()
            )
        )
        # Vocabulary size grows roughly with the square root of the token count (Heaps' law).
        num_buckets = min(128 * (isqrt(train_token_count) + 1), MAX_BUCKETS)
        hasher = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=num_buckets
        )
        block_size = max(BLOCK_WEIGHTS // num_buckets, 1)
        materialized = []
        for offset in range(0, label_count, block_size):
            if offset:
                ranked = materialize(ranked)
                release(*materialized)
                materialized = [ranked]
            block = indexed_labels.where(
                F.col("label_no").between(offset + 1, offset + block_size)
            )
            ranked = _score_label_block(
                ranked,
                train,
                dict(sorted(block.select("name", "count").collect())),
                hasher,
                limit,
            )

    def with_probability(entry: Column) -> Column:
        probability = F.least(F.exp(entry["score"] - F.col("log_total")), F.lit(1.0))
        return F.struct(probability.alias("probability"), entry["label"].alias("label"))

    return ranked.select(
        "video_id",
        "role",
        "labels",
        F.transform("best", with_probability).alias("ranking"),
    )


def _score_label_block(
    ranked: DataFrame,
    train: DataFrame,
    counts_by_label: dict[str, int],
    hasher: HashingTF,
    limit: int,
) -> DataFrame:
    """Train on one block of labels, and merge their scores into each video's ``best`` and ``log_total``.

    A label's weights depend only on its own examples, so training in blocks is equivalent to training one model.
    """
    label_names = F.lit(list(counts_by_label))
    block_train = train.withColumn(
        "label", F.array_position(label_names, F.col("name")) - 1
    ).where("label >= 0")
    model = NaiveBayes(smoothing=SMOOTHING, probabilityCol="", predictionCol="").fit(
        hasher.transform(block_train)
    )

    # The model normalizes priors by the block's example count. Undo that so scores are comparable across blocks.
    log_normalizer = log(
        sum(counts_by_label.values()) + SMOOTHING * len(counts_by_label)
    )
    scores = F.transform(
        vector_to_array("rawPrediction"), lambda score: score + log_normalizer
    )
    scored = model.transform(hasher.transform(ranked)).withColumn(
        "score", with_pushdown_barrier(scores)
    )
    scored = scored.withColumns(
        {"label": label_names, "peak": F.greatest(F.array_max("score"), "log_total")}
    )
    # Rank by log score, because the probabilities of all but the top label can underflow to 0.
    top_labels = F.slice(
        F.sort_array(F.concat("best", F.arrays_zip("score", "label")), asc=False),
        1,
        limit,
    )
    max_score = F.col("peak")
    sum_exp = F.aggregate(
        "score",
        F.exp(F.col("log_total") - max_score),
        lambda acc, x: acc + F.exp(x - max_score),
    )
    return scored.withColumns(
        {"best": top_labels, "log_total": max_score + F.log(sum_exp)}
    ).select(*ranked.columns)


def _classify(videos: DataFrame, label: Column, tokens: Column) -> DataFrame:
    top_prediction = F.get("ranking", 0)
    return rank_labels(videos, F.array_compact(F.array(label)), tokens, limit=1).select(
        "video_id",
        "role",
        F.get("labels", 0).alias("label"),
        top_prediction["label"].alias("predicted"),
        top_prediction["probability"].alias("confidence"),
    )


def predict_audio_language(videos: DataFrame) -> DataFrame:
    """Return each video's declared base language as ``label``, if any, and the language ``predicted`` from its text."""
    # Character features identify the title's script even when all of its words are out of vocabulary.
    letters = _field_tokens(
        F.array_distinct(
            F.regexp_extract_all("title", F.lit(r"[\p{L}&&[^A-Za-z]]"), 0)
        ),
        "letter",
    )
    tokens = F.concat(_text_tokens(), letters)
    return _classify(
        unique_videos(videos), base_language("audio_language"), tokens
    ).drop("confidence")


def predict_category(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each video's category as ``label``, if in ``categories``, and the ``predicted`` one with ``confidence``.

    Naive Bayes is overconfident, so use the confidence to rank predictions, not as a calibrated probability.
    """
    known_categories = categories.select(
        "category", F.col("category").alias("listed_category")
    ).distinct()
    labelled = spread_join(unique_videos(videos), known_categories, "category", "left")
    tokens = F.concat(
        _text_tokens(), _field_tokens(distinct_terms("topics"), "topic", CURATED_WEIGHT)
    )
    return _classify(labelled, F.col("listed_category"), tokens)


def suggest_topics(videos: DataFrame, limit: int = 3) -> DataFrame:
    """Return each video's most likely topics, one per row, with a 1-based rank in ``place``."""
    tokens = F.concat(
        _text_tokens(),
        _field_tokens(distinct_terms(F.array("category")), "category", CURATED_WEIGHT),
    )
    ranked = rank_labels(unique_videos(videos), distinct_terms("topics"), tokens, limit)
    ranked = ranked.withColumn("topics", with_pushdown_barrier(F.col("ranking.label")))
    suggestions = ranked.select(
        "video_id", "role", F.posexplode("topics").alias("index", "topic")
    )
    return suggestions.select(
        "video_id", (F.col("index") + 1).alias("place"), "role", "topic"
    )
