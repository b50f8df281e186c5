"""Cluster an unlabelled corpus into topics, using all of its words and only DataFrame functions.

A document's words are hashed into a few buckets. Its signature holds each bucket count's deviation from
the expected count for its language, in standard deviations, which removes the effect of common words and
of the language itself. Spherical k-means (Dhillon and Modha, 2001) then clusters the signatures. The texts
are read once and never shuffled.

Topics are integer ids. Languages share the ids but not their vocabularies, so the same topic may cover
different subjects in different languages.
"""

import json
from collections.abc import Sequence
from math import hypot

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import with_pushdown_barrier
from clipledger.llm.documents import select_texts, deterministic_uniform
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import materialize, release

TOPICS, BUCKETS, PASSES = 8, 64, 4

# Documents sampled per topic. The most dissimilar ones become the initial centroids.
CANDIDATES_PER_TOPIC = 16

# The L2 norm of a signature. Its components are integers, so their sums do not depend on row order.
SIGNATURE_LENGTH = 1000


def learn_topics(
    documents: DataFrame,
    keep: Sequence[str] = (),
    num_topics: int = TOPICS,
    num_buckets: int = BUCKETS,
    passes: int = PASSES,
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, ``n_words`` and a zero-based ``topic`` for each row.

    Words are split on ASCII whitespace. K-means runs for ``passes`` iterations, each over all documents.
    A null language is treated as its own language. Identical texts in the same language get the same topic,
    and texts without words get topic 0.
    """
    language = F.struct(F.col("lang").cast("string")).alias("language")
    texts = select_texts(documents, language, F.struct("doc_id", *keep).alias("row"))
    bucket_counts = materialize(_count_words_by_bucket(texts, num_buckets))
    signatures = materialize(_compute_signatures(bucket_counts))
    release(bucket_counts)

    candidates = signatures.where("n_words > 0").orderBy(
        deterministic_uniform("topics", 0, "row.doc_id"), "signature"
    )
    centroids = _select_initial_centroids(
        [
            row[0]
            for row in candidates.select("signature").take(
                CANDIDATES_PER_TOPIC * num_topics
            )
        ],
        num_topics,
    )
    for _ in range(passes):
        sums = _sum_arrays_by_key(
            signatures.withColumn("topic", _nearest_centroid(centroids)),
            "topic",
            "signature",
        )
        centroids = [centroid for _, centroid in sorted(sums.collect())]
    assignments = materialize(
        signatures.select(
            "row.*", "n_words", _nearest_centroid(centroids).alias("topic")
        )
    )
    release(signatures)
    return assignments


def _array_sum(values: Column | str, data_type: str = "double") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def _sum_arrays_by_key(df: DataFrame, key: str, array_col: str) -> DataFrame:
    """Return the element-wise sum of ``array_col`` for each key as ``sums``."""
    element_sums = (
        df.select(key, F.posexplode(array_col))
        .groupBy(key, "pos")
        .agg(F.sum("col").alias("sum"))
    )
    return element_sums.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("sums")
    )


def _count_words_by_bucket(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Replace ``text`` with ``counts``, the number of words in each hash bucket.

    Words are hashed to odd numbers and sorted between even sentinels, so the gaps between sentinels are the counts.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)
    word_codes = F.transform(
        words, lambda word: 2 * F.pmod(F.hash(word), F.lit(num_buckets)) + 1
    )
    sorted_codes = F.sort_array(
        F.concat(word_codes, F.sequence(F.lit(0), F.lit(2 * num_buckets), F.lit(2)))
    )
    boundaries = F.array_compact(
        F.transform(sorted_codes, lambda code, index: F.when(code % 2 == 0, index))
    )
    counts = F.zip_with(
        F.slice("borders", 1, num_buckets),
        F.slice("borders", 2, num_buckets),
        lambda low, high: high - low - 1,
    )
    return texts.withColumn("borders", with_pushdown_barrier(boundaries)).select(
        "row", "language", counts.alias("counts")
    )


def _compute_signatures(bucket_counts: DataFrame) -> DataFrame:
    """Return ``row``, ``n_words`` and ``signature``, the counts' Pearson residuals scaled to ``SIGNATURE_LENGTH``."""
    language_totals = _sum_arrays_by_key(
        bucket_counts, "language", "counts"
    ).withColumn("all_words", _array_sum("sums"))

    def pearson_residual(count: Column, language_count: Column) -> Column:
        expected = F.try_divide(language_count, "all_words") * F.col("n_words")
        return F.coalesce(F.try_divide(count - expected, F.sqrt(expected)), F.lit(0.0))

    scale = F.try_divide(
        F.lit(SIGNATURE_LENGTH),
        F.sqrt(_array_sum(F.transform("residuals", lambda value: value * value))),
    )
    signature = F.transform(
        "residuals", lambda value: F.rint(value * F.col("scale")).cast("int")
    )
    return (
        spread_join(bucket_counts, language_totals, "language")
        .withColumn("n_words", with_pushdown_barrier(_array_sum("counts", "long")))
        .withColumn(
            "residuals",
            with_pushdown_barrier(F.zip_with("counts", "sums", pearson_residual)),
        )
        .withColumn("scale", with_pushdown_barrier(F.coalesce(scale, F.lit(0.0))))
        .select("row", "n_words", signature.alias("signature"))
    )


def _select_initial_centroids(
    candidates: list[list[int]], num_centroids: int
) -> list[list[int]]:
    """Select centroids farthest-first: take the first candidate, then repeatedly add the least similar one."""

    def max_similarity(candidate: list[int]) -> int:
        return max(
            sum(a * b for a, b in zip(candidate, centroid)) for centroid in centroids
        )

    centroids = candidates[:1]
    while len(centroids) < min(num_centroids, len(candidates)):
        centroids.append(min(candidates, key=max_similarity))
    return centroids


def _nearest_centroid(centroids: list[list[int]]) -> Column:
    """Return the index of the centroid with the highest cosine similarity to ``signature``. Ties go to the first."""
    unit_centroids = [
        [value / (hypot(*centroid) or 1) for value in centroid]
        for centroid in centroids
    ]
    centroids_col = F.from_json(
        F.lit(json.dumps(unit_centroids)), "array<array<double>>"
    )

    def sort_key(centroid: Column, index: Column) -> Column:
        return F.struct(
            -_array_sum(F.zip_with(centroid, "signature", lambda a, b: a * b)),
            index.alias("number"),
        )

    return F.array_min(F.transform(centroids_col, sort_key))["number"]
