"""Generative label model of noisy voters conditioned on a latent label (based on Ratner et al., 2016).

Each voter flags a row with a probability that depends on the label and on at most one other voter. The
dependency structure is learned as the forest that maximises mutual information given the label
(Chow and Liu, 1968), so voters with correlated errors are not double-counted. The model is fitted by
expectation-maximisation (EM) on vote pattern counts. Known labels help but are optional.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clipledger.llm.batches import as_lists
from clipledger.plans.scratch import materialize_with_count

# Maximum number of distinct patterns to collect to the driver. Above this, Spark aggregates them in every EM step.
FETCHED_PATTERNS = 100_000
MAX_STEPS, TOLERANCE = 500, 1e-5

# Pseudocounts indexed by [label, vote], encoding the prior that a voter is better than chance.
_PRIOR_COUNTS = np.array([[1.0, 0.1], [1.0, 1.0]])

Posterior = Callable[[np.ndarray], np.ndarray]


def flags_to_votes(flags: np.ndarray) -> pa.ListArray:
    """Convert a row-by-voter flag matrix to lists of the voter indices that flag each row."""
    return as_lists(
        np.nonzero(flags)[1].astype(np.int32), np.count_nonzero(flags, axis=1)
    )


def votes_to_flags(votes: pa.ListArray, voters: int) -> np.ndarray:
    """Convert lists of voter indices to a 0/1 flag matrix. Inverse of ``flags_to_votes``."""
    flags = np.zeros((len(votes), voters), np.int8)
    flags[pc.list_parent_indices(votes).to_numpy(), votes.flatten().to_numpy()] = 1
    return flags


def _initial_posterior(flags: np.ndarray) -> np.ndarray:
    return 1 - 0.99 * 0.2 ** flags.sum(axis=1)


def soft_labels(rows: pa.RecordBatch, voters: int, posterior: Posterior) -> np.ndarray:
    """Return each row's ``label`` if known, otherwise the posterior probability of label 1 given its ``votes``."""
    labels = rows["label"].fill_null(-1).to_numpy()
    return np.where(
        labels >= 0, labels, posterior(votes_to_flags(rows["votes"], voters))
    )


def _moments(patterns: pa.RecordBatch, voters: int, posterior: Posterior) -> np.ndarray:
    """Compute expected pairwise flag co-occurrence counts per label. A trailing all-ones column gives the marginals."""
    flags = np.column_stack(
        [votes_to_flags(patterns["votes"], voters), np.ones(len(patterns))]
    )
    positive_prob = soft_labels(patterns, voters, posterior)
    counts = patterns["count"].to_numpy()
    return np.stack(
        [
            flags.T * (counts * prob) @ flags
            for prob in (1 - positive_prob, positive_prob)
        ]
    )


@dataclass(frozen=True)
class LabelModel:
    """The fitted model; arrays are indexed by label first and then by voter."""

    prior: np.ndarray  # [label]
    parents: (
        np.ndarray
    )  # [voter]: parent in the dependency forest, or itself for a root
    behaviour: (
        np.ndarray
    )  # [label, voter, parent's vote, own vote]: conditional probability table (CPT)
    flag_rates: (
        np.ndarray
    )  # [label, voter]: false positive rate for label 0, recall for label 1
    correlations: np.ndarray  # [label, voter, voter]

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability that a row it flags has label 1."""
        joint = self.prior[:, None] * self.flag_rates
        return joint[1] / joint.sum(axis=0)

    def posterior(self, flags: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of a 0/1 flag matrix."""
        log_likelihoods = np.log(self.behaviour)[
            :, np.arange(len(self.parents)), flags[:, self.parents], flags
        ]
        log_negative, log_positive = np.log(self.prior)[:, None] + log_likelihoods.sum(
            axis=2
        )
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))

    @classmethod
    def estimate(cls, moments: np.ndarray) -> LabelModel:
        """Estimate the most likely model from the expected counts (the M-step)."""
        totals = moments[:, -1, -1]
        flagged = moments[:, -1, :-1]
        both = moments[:, :-1, :-1]
        first_only = flagged[:, :, None] - both
        second_only = flagged[:, None, :] - both
        neither = totals[:, None, None] - first_only - second_only - both
        # Contingency tables indexed by [label, voter i, voter j, vote i, vote j].
        joint = (
            np.stack([neither, second_only, first_only, both], axis=-1)
            .reshape(*both.shape, 2, 2)
            .clip(min=1e-12)
        )
        independent = (
            joint.sum(axis=3, keepdims=True)
            * joint.sum(axis=4, keepdims=True)
            / joint.sum((3, 4), keepdims=True)
        )
        # Each dependency adds two parameters, penalised by the Bayesian information criterion (BIC).
        parents = _maximum_spanning_forest(
            (joint * np.log(joint / independent)).sum(axis=(0, 3, 4))
            - np.log(totals.sum() + 2)
        )

        marginals = (
            np.stack([totals[:, None] - flagged, flagged], axis=-1)
            + _PRIOR_COUNTS[:, None]
        )
        marginals /= marginals.sum(axis=-1, keepdims=True)
        voters = np.arange(len(parents))
        cpt = (
            joint[:, parents, voters] * (parents != voters)[:, None, None]
            + marginals[:, :, None]
        )
        flag_rates = marginals[..., 1]
        means = flagged / np.maximum(totals, 1e-12)[:, None]
        stddevs = np.sqrt(means * (1 - means).clip(min=0)).clip(min=1e-9)
        covariances = (
            both / np.maximum(totals, 1e-12)[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        correlations = covariances / (stddevs[:, :, None] * stddevs[:, None, :])
        prior = (totals + _PRIOR_COUNTS[0]) / (totals + _PRIOR_COUNTS[0]).sum()
        return cls(
            prior,
            parents,
            cpt / cpt.sum(axis=-1, keepdims=True),
            flag_rates,
            correlations,
        )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest over positive gains. A root is its own parent."""
    parents = np.arange(len(gains))
    components = np.arange(len(gains))
    for parent, child in sorted(
        combinations(range(len(gains)), 2), key=lambda edge: -gains[edge]
    ):
        if gains[parent, child] > 0 and components[parent] != components[child]:
            components[components == components[child]] = components[parent]
            # Re-root the child's tree at this edge by reversing the path to its old root.
            while child != parent:
                old_parent = parents[child]
                parents[child] = parent
                parent, child = child, old_parent
    return parents


def fit_label_model(votes: DataFrame, voters: int) -> LabelModel:
    """Fit the model by EM on rows of ``votes`` (indices of flagging voters) and ``label`` (0, 1 or null if unknown)."""
    patterns, pattern_count = materialize_with_count(
        votes.groupBy("votes", "label").count()
    )
    fits_driver = pattern_count <= FETCHED_PATTERNS
    collected = (
        patterns.orderBy("votes", "label").toArrow().combine_chunks().to_batches(10_000)
        if fits_driver
        else None
    )
    shape = 2, voters + 1, voters + 1

    def run_e_step(posterior: Posterior) -> np.ndarray:
        if fits_driver:
            return sum(
                (_moments(batch, voters, posterior) for batch in collected),
                np.zeros(shape),
            )

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = _moments(batch, voters, posterior).ravel()
                yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

        sums = (
            patterns.mapInArrow(compute_moments, "cell long, value double")
            .groupBy("cell")
            .sum("value")
            .collect()
        )
        return np.array([value for _, value in sorted(sums)]).reshape(shape)

    moments = run_e_step(_initial_posterior)
    for _ in range(MAX_STEPS):
        prev_moments = moments
        moments = run_e_step(LabelModel.estimate(moments).posterior)
        if np.abs(moments - prev_moments).max() <= TOLERANCE * moments[1, -1, -1]:
            break
    return LabelModel.estimate(moments)
