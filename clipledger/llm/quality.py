"""Classify document quality by perplexity under a language model trained on trusted text.

Perplexities are not comparable across languages, so each language gets its own threshold: a
quantile over all its documents (following Wenzek et al., "CCNet", 2019).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipledger.llm.documents import drop_null_ids, select_texts, deterministic_uniform
from clipledger.llm.kneser_ney import KneserNeyModel
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.scratch import materialize, release
from clipledger.plans.screens import bloom_semi_join, bloom_anti_join

# Thresholds lie on a log-scale grid with this many steps per power of ten, bounding the state of an exact quantile.
STEPS_PER_DECADE = 2_000

# Minimum number of labelled documents per class (good and bad) needed to tune a language's quantile.
MIN_LABELS = 5


def _drawn(
    documents: DataFrame, trusted: DataFrame, max_documents: int | None, seed: int
) -> DataFrame:
    ids = trusted.select("doc_id").intersect(drop_null_ids(documents).select("doc_id"))
    if max_documents is not None:
        ids = ids.orderBy(
            deterministic_uniform("trusted", seed, "doc_id"), "doc_id"
        ).limit(max_documents)
    return materialize(ids.select(F.col("doc_id").cast("long")))


def _select_texts_by_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    return bloom_semi_join(select_texts(documents), ids, "doc_id")


def fit_trusted_model(
    documents: DataFrame,
    trusted: DataFrame,
    max_documents: int | None = None,
    order: int = 3,
    seed: int = 0,
) -> KneserNeyModel:
    """Train on the documents whose ``doc_id`` is in ``trusted``, or a seeded sample of ``max_documents`` if set."""
    return KneserNeyModel.fit(
        _select_texts_by_id(documents, _drawn(documents, trusted, max_documents, seed)),
        order,
    )


def cross_fit_perplexities(
    documents: DataFrame,
    trusted: DataFrame,
    max_documents: int | None = None,
    order: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return out-of-fold ``KneserNeyModel.score`` results for a corpus that includes the trusted documents.

    The trusted documents are split into two folds, each used to train a model as in ``fit_trusted_model``. The
    first model scores everything except its own training documents, which the second model scores.
    """
    in_first = deterministic_uniform("half", seed, "doc_id") < 0.5
    first_ids, second_ids = (
        _drawn(documents, trusted.where(fold), max_documents, seed)
        for fold in (in_first, ~in_first)
    )
    second_model = KneserNeyModel.fit(_select_texts_by_id(documents, second_ids), order)
    first_fold_scores = second_model.score(_select_texts_by_id(documents, first_ids))
    release(second_model.parcels)
    first_model = KneserNeyModel.fit(_select_texts_by_id(documents, first_ids), order)
    remaining_scores = first_model.score(
        bloom_anti_join(select_texts(documents), first_ids, "doc_id")
    )
    release(first_model.parcels)
    return remaining_scores.union(first_fold_scores)


def classify_quality(
    documents: DataFrame, model: KneserNeyModel, quantile: float = 0.9
) -> DataFrame:
    """Score the documents with ``model`` and classify them with ``apply_thresholds``."""
    return apply_thresholds(documents, model.score(documents), quantile)


def apply_thresholds(
    documents: DataFrame,
    scores: DataFrame,
    quantile: float = 0.9,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Add each document's ``lang``, that language's ``quantile`` and ``threshold``, and a ``keep`` flag to the scores.

    The threshold is the lowest grid point that at least ``quantile`` of the language's perplexities do not exceed,
    so ties are kept or dropped together and a language's only document is kept. A language with enough ``labels``
    (``doc_id``, ``quality``) instead uses the highest quantile that minimizes misclassifications. Null is treated
    as its own language. Documents and labels are deduplicated by ``doc_id``, using the minimum language and label.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and up to 1")
    metadata = drop_null_ids(documents).select(
        "doc_id", F.col("lang").cast("string"), F.lit(None).cast("int").alias("label")
    )
    if labels is not None:
        metadata = union_all(
            metadata,
            labels.select("doc_id", F.col("quality").cast("int").alias("label")),
        )
    language = F.struct(F.min("lang").alias("lang")).alias("language")
    label = F.min("label").alias("label")
    step = F.ceil(F.log10("perplexity") * STEPS_PER_DECADE)
    scores = materialize(
        scores.join(
            metadata.groupBy("doc_id").agg(language, label), "doc_id"
        ).withColumn("step", step)
    )
    return spread_join(
        scores, materialize(_compute_thresholds(scores, quantile)), "language"
    ).select(
        "doc_id",
        "language.lang",
        "n_tokens",
        "log10_probability",
        "perplexity",
        "limit.quantile",
        F.pow(10.0, F.col("limit.step") / STEPS_PER_DECADE).alias("threshold"),
        (F.col("step") <= F.col("limit.step")).alias("keep"),
    )


def _compute_thresholds(scores: DataFrame, quantile: float) -> DataFrame:
    """Return a ``limit`` struct per ``language`` with the highest ``step`` to keep and its actual ``quantile``."""
    filters = {
        "rows": F.lit(True),
        "good": F.col("label") != 0,
        "bad": F.col("label") == 0,
    }
    histogram = scores.groupBy("language", "step").agg(
        *[F.count_if(cond).alias(name) for name, cond in filters.items()]
    )
    by_lang = Window.partitionBy("language")
    cumulative, total = (
        {name: F.sum(name).over(window) for name in filters}
        for window in (by_lang.orderBy("step"), by_lang)
    )
    errors = cumulative["bad"] + total["good"] - cumulative["good"]
    has_enough_labels = F.least(total["good"], total["bad"]) >= MIN_LABELS
    below_quantile = (cumulative["rows"] / total["rows"] < quantile).cast("long")
    sort_key = F.when(has_enough_labels, F.array(errors, -F.col("step"))).otherwise(
        F.array(below_quantile, "step")
    )
    candidates = histogram.withColumns(
        {"quantile": cumulative["rows"] / total["rows"], "preference": sort_key}
    )
    return candidates.groupBy("language").agg(
        F.min_by(F.struct("step", "quantile"), "preference").alias("limit")
    )
