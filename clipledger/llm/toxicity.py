"""A toxicity classifier trained by weak supervision.

1. Labeling functions (lexicons and patterns) vote on every training document. Additional lexicons are
   mined from gold labels, if there are any.
2. A label model learns the labeling functions' accuracies and correlations from all those votes.
3. A logistic regression on words, stems, bigrams and the supplied labeling functions' flags is trained on
   the label model's posterior probabilities. It generalizes to terms that no labeling function lists, and
   is the only model used to score documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm.batches import (
    CHUNK_BYTES,
    Columns,
    byte_lengths,
    map_chunks,
    chunk_slices,
)
from clipledger.llm.documents import drop_null_ids, select_texts, text
from clipledger.llm.examples import TrainingExamples, sample_examples
from clipledger.llm.label_model import (
    LabelModel,
    flags_to_votes,
    fit_label_model,
    soft_labels,
)
from clipledger.llm.terms import TermCounts, TokenizedTexts
from clipledger.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
    mine_lexicons,
)
from clipledger.plans.scratch import materialize, release

THRESHOLD = 0.7
MAX_EXAMPLES = 15_000

# L2 regularization strength: scales half the weights' squared distance from their priors, added to the summed log loss.
L2_PENALTY = 0.3
TRAINING_STEPS = 500

# Fraction of an example's features dropped at each step, so that co-occurring terms are also predictive on their own.
DROPOUT = 0.5

# Class weight for toxic examples, which are the minority class.
POSITIVE_WEIGHT = 3

# Prior odds that a short text flagged by one labeling function is toxic.
PRIOR_ODDS = 4


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_sparse_features(
    term_counts: TermCounts, flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a COO matrix (rows, columns, values) with one column per term, then one per labeling function.

    Values are counts, scaled down in long texts, where a match may be coincidental, and capped.
    """
    flagged_rows, lf_indices = np.nonzero(flags)
    rows = np.append(term_counts.rows, flagged_rows)
    counts = np.append(term_counts.counts, np.ones(len(flagged_rows)))
    values = np.minimum(counts / np.sqrt(1 + term_counts.lengths[rows] / 100), 2)
    return (
        rows,
        np.append(term_counts.terms, len(term_counts.vocabulary) + lf_indices),
        values,
    )


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic regression with non-negative weights, so benign filler terms cannot cancel out toxic ones."""

    vocabulary: pa.Array
    voters: Sequence[LabelingFunction]
    weights: np.ndarray  # one per term, then one per labeling function
    bias: float

    @classmethod
    def fit(
        cls, examples: TrainingExamples, labeling_functions: Sequence[LabelingFunction]
    ) -> LinearClassifier:
        """Fit to soft labels by projected gradient descent, using RMSProp with a decaying learning rate.

        Terms have a prior weight of 0. A labeling function's prior weight yields ``PRIOR_ODDS``, so abuse
        that is missing from the sample is still detected.
        """
        (rows, columns, features), vocabulary = (
            _build_sparse_features(examples.found, examples.flags),
            examples.found.vocabulary,
        )
        is_lf_feature = np.arange(len(vocabulary) + len(labeling_functions)) >= len(
            vocabulary
        )
        # The bias is the last parameter. A featureless negative pseudo-example defines it even if the sample is empty.
        targets, (parameters, squared_grads) = np.append(
            examples.targets, 0.0
        ), np.zeros((2, len(is_lf_feature) + 1))
        parameters[-1] = np.log((targets.sum() + 0.1) / (len(targets) - targets.sum()))
        rng = np.random.default_rng(0)
        for learning_rate in np.linspace(1, 0, TRAINING_STEPS):
            weights = parameters[:-1]
            bias = parameters[-1]
            values = features * (rng.random(len(rows)) >= DROPOUT)
            predictions = _sigmoid(
                bias + np.bincount(rows, weights[columns] * values, len(targets))
            )
            errors = (1 - targets) * predictions - POSITIVE_WEIGHT * targets * (
                1 - predictions
            )
            l2_grad = L2_PENALTY * (
                weights - is_lf_feature * (np.log(PRIOR_ODDS) - bias)
            )
            gradient = np.append(
                np.bincount(columns, errors[rows] * values, len(weights)) + l2_grad,
                errors.sum(),
            )
            squared_grads = 0.98 * squared_grads + gradient**2
            parameters -= learning_rate * gradient / np.sqrt(squared_grads + 1e-9)
            np.maximum(weights, 0, out=weights)
        return cls(
            vocabulary, labeling_functions, parameters[:-1], float(parameters[-1])
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text. Texts must be non-null."""
        logits = np.full(len(texts), self.bias)
        for chunk in chunk_slices(byte_lengths(texts), CHUNK_BYTES):
            tokenized = TokenizedTexts(texts[chunk])
            rows, columns, values = _build_sparse_features(
                tokenized.count(self.vocabulary),
                apply_labeling_functions(tokenized, self.voters),
            )
            logits[chunk] += np.bincount(
                rows, self.weights[columns] * values, len(tokenized.texts)
            )
        return _sigmoid(logits)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier together with the labeling functions and label model used to train it."""

    voters: Sequence[LabelingFunction]
    label_model: LabelModel
    classifier: LinearClassifier

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame | None = None,
        labeling_functions: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
        max_examples: int = MAX_EXAMPLES,
    ) -> ToxicityModel:
        """Train on the documents' texts and optional ``labels`` (``doc_id``, ``toxic``) for any subset of them.

        Votes and the label model cover all documents. Lexicon mining and classifier training use seeded samples
        of ``max_examples`` that favour the rare toxic rows. There is no limit on the number of labeling functions
        or predictive terms. Null labels and labels for unknown documents are ignored; a document with
        conflicting labels counts as toxic.
        """
        ids = drop_null_ids(documents).select("doc_id")
        labels = (
            ids.limit(0).withColumn("toxic", F.lit(0)) if labels is None else labels
        )
        label = F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("label")
        gold_labels = (
            labels.where(F.col("toxic").isNotNull())
            .groupBy("doc_id")
            .agg(label)
            .join(ids, "doc_id", "left_semi")
        )
        gold_labels = materialize(gold_labels)
        gold_examples = sample_examples(
            documents, gold_labels.toDF("doc_id", "target"), max_examples
        )
        all_lfs = [
            *labeling_functions,
            *mine_lexicons(gold_examples.found, gold_examples.targets > 0.5),
        ]

        def compute_votes(chunk: pa.RecordBatch) -> Columns:
            return {
                "doc_id": chunk["doc_id"],
                "votes": flags_to_votes(
                    apply_labeling_functions(TokenizedTexts(chunk["text"]), all_lfs)
                ),
            }

        lf_votes = map_chunks(
            select_texts(documents), compute_votes, "doc_id long, votes array<int>"
        )
        votes = materialize(lf_votes.join(gold_labels, "doc_id", "left"))
        label_model = fit_label_model(votes, len(all_lfs))

        def predict_soft_labels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                targets = soft_labels(batch, len(all_lfs), label_model.posterior)
                yield pa.record_batch({"doc_id": batch["doc_id"], "target": targets})

        posteriors = materialize(
            votes.mapInArrow(predict_soft_labels, "doc_id long, target double")
        )
        # The mined lexicons need no features of their own, since their predictive terms are features already.
        classifier = LinearClassifier.fit(
            sample_examples(documents, posteriors, max_examples, labeling_functions),
            labeling_functions,
        )
        release(gold_labels, votes, posteriors)
        return cls(all_lfs, label_model, classifier)

    def _score(self) -> Column:
        classifier = self.classifier

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(classifier.probabilities(texts))

        return toxicity(text())

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

        The score depends only on the text. Null and empty texts get the lowest possible score.
        """
        scores = drop_null_ids(documents).select("doc_id", self._score().alias("score"))
        return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged and including duplicates. Requires no shuffle."""
        return drop_null_ids(documents).where(self._score() < threshold)
