"""Bounded training samples of documents, featurized with every term that discriminates between the two classes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm.batches import Columns, as_lists, map_chunks
from clipledger.llm.documents import select_keyed_texts, deterministic_uniform
from clipledger.llm.label_model import votes_to_flags, flags_to_votes
from clipledger.llm.terms import (
    MAX_TERM_COUNT,
    TermCounts,
    TokenizedTexts,
    drop_redundant_terms,
)
from clipledger.llm.voters import LabelingFunction, apply_labeling_functions
from clipledger.plans.scratch import materialize, release
from clipledger.plans.top import first_per_group

# Thresholds for a discriminative term: positive examples, occurrences in them, and their share of all its occurrences.
MIN_EXAMPLES = 1.5
MIN_SUPPORT = 3.5
MIN_PRECISION = 0.6

# Phrases far outnumber words, so they need a higher threshold or some would be selected by chance.
MIN_PHRASE_EXAMPLES = 5.5

# Candidate terms come from examples with at least this positive-class probability.
MIN_CANDIDATE_TARGET = 0.1

# A rarer positive class is upweighted to make up this fraction of the sample, provided it has enough rows.
MIN_POSITIVE_SHARE = 0.1

# Join examples to the corpus with a broadcast join up to this many rows (16 MB), and with a shuffle join above it.
MAX_BROADCAST_EXAMPLES = 1_000_000


@dataclass(frozen=True)
class TrainingExamples:
    """Discriminative term counts, labeling function flags and positive-class probability for each example."""

    found: TermCounts
    flags: np.ndarray
    targets: np.ndarray


def sample_examples(
    documents: DataFrame,
    targets: DataFrame,
    sample_size: int,
    labeling_functions: Sequence[LabelingFunction] = (),
) -> TrainingExamples:
    """Collect a deterministic sample of up to ``sample_size`` documents as counts of terms indicating the positive class.

    ``targets`` has ``doc_id`` and ``target``, the positive-class probability. Term statistics are aggregated
    in Spark, and every discriminative term is kept.
    """
    sample = _deduplicated_sample(documents, targets, sample_size)
    vocabulary = _select_discriminative_terms(sample)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        tokenized = TokenizedTexts(batch["text"])
        term_counts = tokenized.count(vocabulary)
        terms_per_row = np.bincount(term_counts.rows, minlength=len(batch))
        return {
            **{name: batch[name] for name in ("sketch", "target")},
            **{
                name: as_lists(getattr(term_counts, name), terms_per_row)
                for name in ("terms", "counts")
            },
            "length": term_counts.lengths,
            "votes": flags_to_votes(
                apply_labeling_functions(tokenized, labeling_functions)
            ),
        }

    schema = "sketch long, target double, terms array<int>, counts array<int>, length int, votes array<int>"
    table = map_chunks(sample, extract_features, schema).toArrow().sort_by("sketch")
    release(sample)
    terms, counts, votes = (
        table[name].combine_chunks() for name in ("terms", "counts", "votes")
    )
    coo_arrays = (
        values.to_numpy()
        for values in (pc.list_parent_indices(terms), terms.flatten(), counts.flatten())
    )
    term_counts = TermCounts(vocabulary, *coo_arrays, table["length"].to_numpy())
    return TrainingExamples(
        term_counts,
        votes_to_flags(votes, len(labeling_functions)),
        table["target"].to_numpy(),
    )


def _select_discriminative_terms(sample: DataFrame) -> pa.Array:
    """Select terms by taking candidates from the few likely positives and counting only those over the full sample."""
    min_examples = F.when(F.col("term").contains(" "), MIN_PHRASE_EXAMPLES).otherwise(
        MIN_EXAMPLES
    )
    has_min_support = (F.col("examples") >= min_examples) & (
        F.col("support") >= MIN_SUPPORT
    )
    candidates = _compute_term_support(
        sample.where(F.col("target") >= MIN_CANDIDATE_TARGET), None, has_min_support
    )
    has_min_precision = F.col("support") >= MIN_PRECISION * F.col("occurrences")
    support_by_term = _compute_term_support(
        sample, pa.array(list(candidates), pa.string()), has_min_precision
    )
    return pa.array(drop_redundant_terms(support_by_term), pa.string())


def _compute_term_support(
    examples: DataFrame, vocabulary: pa.Array | None, condition: Column
) -> dict[str, float]:
    """Return the support of each term that meets ``condition``, highest first, limited to ``vocabulary`` if given."""

    def compute_partial_stats(batch: pa.RecordBatch) -> Columns:
        term_counts = TokenizedTexts(batch["text"]).count(vocabulary)
        targets = batch["target"].to_numpy()[term_counts.rows]
        capped_counts = np.minimum(term_counts.counts, MAX_TERM_COUNT)
        metrics = {
            "examples": targets,
            "support": targets * capped_counts,
            "occurrences": capped_counts,
        }
        observed_terms = np.flatnonzero(np.bincount(term_counts.terms))
        sums = {
            name: np.bincount(term_counts.terms, values)[observed_terms]
            for name, values in metrics.items()
        }
        return {"term": term_counts.vocabulary.take(observed_terms), **sums}

    term_stats = (
        map_chunks(
            examples,
            compute_partial_stats,
            "term string, examples double, support double, occurrences double",
        )
        .groupBy("term")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("examples", "support", "occurrences")
            ]
        )
    )
    selected = term_stats.where(condition).select("term", "support").toArrow()
    terms, supports = selected.sort_by(
        [("support", "descending"), ("term", "ascending")]
    ).columns
    return dict(zip(terms.to_pylist(), supports.to_pylist()))


def _deduplicated_sample(
    documents: DataFrame, targets: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``sketch``, ``text`` and ``target`` for up to ``sample_size`` documents, with most near-duplicates removed.

    Every rare word in a heavily duplicated text would look discriminative, so documents are deduplicated
    within each class on the minimum hash of their long sentences.
    """
    is_positive = F.col("target") > 0.5
    num_positive, num_negative = targets.agg(
        F.count_if(is_positive), F.count_if(~is_positive)
    ).first()
    positive_weight = max(
        num_negative
        / max(num_positive, 1)
        * MIN_POSITIVE_SHARE
        / (1 - MIN_POSITIVE_SHARE),
        1.0,
    )
    sort_key = deterministic_uniform("examples", 0, "doc_id") / F.when(
        is_positive, positive_weight
    ).otherwise(1.0)
    # Round to multiples of 1/1024 so that floating-point sums do not depend on row order.
    sampled_targets = targets.select(
        "doc_id", (F.rint(F.col("target") * 1024) / 1024).alias("target")
    )
    sampled_targets = sampled_targets.orderBy(sort_key, "doc_id", "target").limit(
        sample_size
    )
    long_sentences = F.filter(
        F.split("text", r"[.!?\n]"), lambda sentence: F.octet_length(sentence) >= 40
    )
    min_hash = F.coalesce(
        F.array_min(F.transform(long_sentences, lambda sentence: F.xxhash64(sentence))),
        "version",
    )
    sample = select_keyed_texts(documents).join(
        (
            F.broadcast(sampled_targets)
            if sample_size <= MAX_BROADCAST_EXAMPLES
            else sampled_targets
        ),
        "doc_id",
    )
    with_sketch = sample.withColumn("sketch", F.xxhash64(min_hash, is_positive))
    return materialize(
        first_per_group(with_sketch, ["sketch"], ["doc_id", "version"]).select(
            "sketch", "text", "target"
        )
    )
