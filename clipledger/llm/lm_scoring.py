"""Score documents with a unigram subword language model, marginalizing over all segmentations.

The subword pieces come from an existing vocabulary and stay fixed. Their scores initialize the
probabilities, which expectation-maximisation (EM) then fits to the corpus (Kudo, "Subword
Regularization", 2018). Pieces never cross word boundaries, so a document's marginal probability is the
product of its word probabilities and one end token's, and each distinct word's lattice is built only once.
"""

from dataclasses import dataclass
from itertools import repeat
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm.batches import (
    Columns,
    EncodedWords,
    as_bytes,
    byte_lengths,
    map_chunks,
)
from clipledger.llm.documents import select_texts
from clipledger.llm.lattice import Lattice, Vocabulary
from clipledger.llm.weight_sums import (
    merge_partial_sums,
    build_partial_sums,
    collect_most_frequent,
    partial_sums_schema,
    quantize_weight,
)
from clipledger.plans.scratch import materialize, materialize_with_metric, release

# End-of-document token. It cannot collide with a word because words are never empty.
END_TOKEN = ""

# Weight of the vocabulary's prior relative to the corpus, as a total pseudo-count of pieces.
PRIOR_WEIGHT = 1000.0

# Count and size limits for the frequent words broadcast to every task (at most 16 MB of words).
FREQUENT_WORDS, FREQUENT_WORD_BYTES = 2**18, 64

# Larger than the usual chunk size because the work per distinct word is repeated in every chunk.
TEXT_CHUNK_BYTES = 2**22

_SCORE_COLUMNS = ["n_known", "base_score", "score"]


@dataclass(frozen=True)
class SubwordModel:
    """A probability distribution over a vocabulary's pieces and the end token, stored as natural logs."""

    vocabulary: Vocabulary
    piece_scores: np.ndarray
    end_score: float

    @classmethod
    def estimate(
        cls, vocabulary: Vocabulary, piece_counts: np.ndarray, ends: int
    ) -> "SubwordModel":
        """Return the maximum a posteriori (MAP) model for the given piece and end token counts."""
        weights = piece_counts + PRIOR_WEIGHT * vocabulary.prior
        total = weights.sum() + ends + 1
        return cls(vocabulary, np.log(weights / total), log((ends + 1) / total))

    def log10_probabilities(self, tokens: pa.Array) -> np.ndarray:
        """Return the log10 marginal probability of each word or end token."""
        word_log_probs = Lattice(self.vocabulary, tokens).log_probabilities(
            self.piece_scores
        )
        return np.where(byte_lengths(tokens) > 0, word_log_probs, self.end_score) / log(
            10
        )


def count_tokens(documents: DataFrame, is_training: Column) -> DataFrame:
    """Return each distinct token in the documents as ``key``, with its ``occurrences`` in the training rows."""

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        words = EncodedWords.of(pc.ascii_lower(chunk["text"]))
        train_mask = chunk["training"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            words.codes[np.repeat(train_mask, words.counts)],
            minlength=len(words.distinct),
        )
        tokens = pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        )
        return {"key": tokens, "occurrences": np.append(counts, train_mask.sum())}

    texts = select_texts(
        documents, F.coalesce(is_training, F.lit(False)).alias("training")
    ).select("text", "training")
    partial_counts = map_chunks(
        texts,
        count_chunk_tokens,
        "key string, occurrences long",
        chunk_bytes=TEXT_CHUNK_BYTES,
    )
    return partial_counts.groupBy("key").agg(F.sum("occurrences").alias("occurrences"))


def fit_model(
    vocabulary: Vocabulary, token_counts: DataFrame, ends: int, passes: int
) -> SubwordModel:
    """Fit piece probabilities by EM on materialized ``count_tokens`` output. Only per-piece sums are collected."""
    train_words = token_counts.where(
        (F.col("occurrences") > 0) & (F.col("key") != END_TOKEN)
    )

    def run_em_step(model: SubwordModel) -> SubwordModel:
        def compute_expected_counts(chunk: pa.RecordBatch) -> Columns:
            lattice = Lattice(vocabulary, chunk["key"])
            expected_counts = lattice.expected_counts(
                model.piece_scores, chunk["occurrences"].to_numpy()
            )
            return {
                "piece": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts != 0],
            }

        partial_counts = map_chunks(
            train_words,
            compute_expected_counts,
            "piece int, uses double",
            sized_by="key",
        )
        piece_ids, expected_counts = (
            partial_counts.groupBy("piece").agg(F.sum("uses")).toArrow().columns
        )
        piece_counts = np.bincount(
            piece_ids.to_numpy(), expected_counts.to_numpy(), len(vocabulary.pieces)
        )
        return SubwordModel.estimate(vocabulary, piece_counts, ends)

    model = SubwordModel.estimate(vocabulary, np.zeros(len(vocabulary.pieces)), 0)
    for _ in range(passes):
        model = run_em_step(model)
    return model


def score_documents(
    documents: DataFrame, vocabulary: Vocabulary, is_training: Column, passes: int = 3
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended; null or empty text
    yields only the end token. With ``passes=0`` the vocabulary's scores are used without fitting. Duplicate
    rows each count in training but are scored once. Words of any length are scored exactly, using memory that is
    a small multiple of their size; a long run of one character takes a few seconds per megabyte per pass.
    The result contains ``doc_id`` and:

    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` tokens of the training rows;
    - ``base_score``: the baseline log10 probability under word frequencies with add-0.5 smoothing;
    - ``score``: the log10 probability under the subword model.
    """
    occurrences = F.col("occurrences")
    metrics = F.struct(
        F.sum(occurrences),
        F.count_if(occurrences > 0),
        F.sum(F.when(F.col("key") == END_TOKEN, occurrences)),
    )
    token_counts, metric_values = materialize_with_metric(
        count_tokens(documents, is_training), metrics
    )
    train_tokens, n_distinct, ends = (value or 0 for value in metric_values)
    model = fit_model(vocabulary, token_counts, ends, passes)

    def score_tokens(chunk: pa.RecordBatch) -> Columns:
        scores = model.log10_probabilities(chunk["key"])
        return {
            "key": chunk["key"],
            "occurrences": chunk["occurrences"],
            "score": scores,
        }

    scored_tokens = map_chunks(
        token_counts,
        score_tokens,
        "key string, occurrences long, score double",
        sized_by="key",
    )
    weight_columns = {
        "n_known": (occurrences > 0).cast("double"),
        "base_score": quantize_weight(
            F.log10((occurrences + 0.5) / (train_tokens + 0.5 * (n_distinct + 1)))
        ),
        "score": quantize_weight(F.col("score")),
    }
    token_weights = materialize(scored_tokens.withColumns(weight_columns))
    release(token_counts)
    return _sum_over_tokens(documents, token_weights).select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _sum_over_tokens(documents: DataFrame, token_weights: DataFrame) -> DataFrame:
    top_tokens = collect_most_frequent(
        token_weights.where(F.octet_length("key") <= FREQUENT_WORD_BYTES),
        "occurrences",
        FREQUENT_WORDS,
    )
    # Append a zero to each weight column so that tokens missing from the broadcast (index -1) contribute nothing.
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        (
            dict(
                zip(
                    as_bytes(top_tokens["key"].combine_chunks()), range(len(top_tokens))
                )
            ),
            [np.append(top_tokens[name].to_numpy(), 0.0) for name in _SCORE_COLUMNS],
        )
    )

    def compute_partial_sums(chunk: pa.RecordBatch) -> Columns:
        token_to_index, weight_columns = broadcast_lookup.value
        words = EncodedWords.of(pc.ascii_lower(chunk["text"]))
        distinct_tokens = pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        )
        codes = np.append(words.codes, np.full(len(chunk), len(words.distinct)))
        rows = np.append(words.rows, np.arange(len(chunk)))
        indices = np.fromiter(
            map(token_to_index.get, as_bytes(distinct_tokens), repeat(-1)),
            np.int64,
            len(distinct_tokens),
        )
        frequent_sums = [
            np.bincount(rows, column[indices][codes], len(chunk))
            for column in weight_columns
        ]
        is_rare = (indices < 0)[codes]
        return build_partial_sums(
            chunk,
            [words.counts + 1, *frequent_sums],
            rows[is_rare],
            distinct_tokens.take(codes[is_rare]),
        )

    partial_sums = map_chunks(
        select_texts(documents),
        compute_partial_sums,
        partial_sums_schema("string"),
        chunk_bytes=TEXT_CHUNK_BYTES,
    )
    return merge_partial_sums(
        partial_sums, token_weights, ["n_tokens", *_SCORE_COLUMNS]
    )
