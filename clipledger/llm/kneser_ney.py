"""Interpolated modified Kneser-Ney word language model with sharded training and scoring (Chen and Goodman, 1998).

With ``discounted`` the discounted probability of an n-gram and ``backoff`` the backoff weight of its context,

    p(word | context) = discounted + backoff * p(word | shorter context).

The log probability is the lower-order log probability, plus ``log(backoff)`` if the context was seen, plus a
correction if the full n-gram was. Each n-gram therefore has one additive weight (see Heafield et al.,
"Language Model Rest Costs and Space-Efficient Storage", 2012), and scoring reduces to a join and a sum.

N-grams take several times the space of their source text, so they are recomputed on demand and only
their weights are materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm import gram_weights, grams
from clipledger.llm.batches import Columns, map_chunks
from clipledger.llm.documents import select_texts, shuffle_partitions
from clipledger.llm.gram_weights import KEY_SLICES, LOOKUPS, SUMMARIES
from clipledger.llm.parcels import BLOCK_SCHEMA, pack_blocks, hash_to_shard
from clipledger.llm.saving import load_tables, save_tables
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.scratch import materialize, materialize_with_metric, release

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Broadcast size limits: the most frequent n-grams (up to 16 MB) and a Bloom filter of all n-grams (up to 32 MB).
# A larger model only sends more lookups through the join.
FREQUENT_GRAMS = 2**20
GRAMS_PER_SCREEN_WORD, MAX_SCREEN_WORDS = 4, 2**22

# Number of passes over the text for models too large to broadcast. Each pass joins a subset of the keys, so only
# one pass's shuffle files exist at a time.
SCORING_PASSES = 3

# Kinds of cross-shard aggregate: unigram counts, context statistics and counts of counts.
_WORD, _CONTEXT, _COUNT_OF_COUNTS = range(3)

# Per-context statistics: total n-gram count and frequency, and the number of n-grams with counts of 1, 2 and 3+.
_CONTEXT_STATS = ["count", "frequency", "once", "twice", "more"]


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = [0, *counts_of_counts]
    if not all(counts_of_counts):
        return DEFAULT_DISCOUNTS
    estimates = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else DEFAULT_DISCOUNTS


def _aggregate_contexts(
    level: grams.NgramCounts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted context keys, their last words, shard-local ``_CONTEXT_STATS`` and each n-gram's context index."""
    keys, words, context_idx = grams.distinct(level.words[:-1])
    stats = (
        level.count,
        level.frequency,
        level.count == 1,
        level.count == 2,
        level.count >= 3,
    )
    return (
        keys,
        words[-1],
        np.stack([np.bincount(context_idx, stat).astype(np.int64) for stat in stats]),
        context_idx,
    )


def _compute_partial_sums(
    texts: DataFrame, sharding: grams.Sharding, order: int
) -> DataFrame:
    """Compute per-``shard`` partial sums of the cross-shard aggregates, by ``kind``, n-gram ``length`` and ``key``."""
    names = ["shard", "kind", "length", "key", *_CONTEXT_STATS]

    def aggregate_shard(blocks: pa.Table) -> pa.Table:
        def build_table(
            kind: int, length: int, keys: np.ndarray, *sums: np.ndarray
        ) -> pa.Table:
            columns = (
                blocks["shard"][0].as_py(),
                kind,
                length,
                keys,
                *sums,
                *[0] * (len(_CONTEXT_STATS) - len(sums)),
            )
            return pa.table(
                [np.full(len(keys), column, np.int64) for column in columns], names
            )

        unigrams, *higher_orders = grams.count_shard(blocks, order)
        tables = [
            build_table(_WORD, 1, unigrams.keys, unigrams.count, unigrams.frequency)
        ]
        for length, level in enumerate(higher_orders, start=2):
            keys, last_words, stats, _ = _aggregate_contexts(level)
            is_cross_shard = np.isin(last_words, sharding.common)
            tables.append(
                build_table(
                    _CONTEXT, length, keys[is_cross_shard], *stats[:, is_cross_shard]
                )
            )
            tables.append(
                build_table(
                    _COUNT_OF_COUNTS,
                    length,
                    *np.unique(np.minimum(level.count, 5), return_counts=True),
                )
            )
        return pa.concat_tables(tables)

    schema = ", ".join(f"{name} long" for name in names)
    return materialize(
        sharding.deal(texts, order)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, schema),
        compact=True,
    )


def _estimate_unigrams(partial_sums: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the materialized unigram probabilities and weights, the vocabulary size and the unseen-word weight."""
    count = F.col("count")
    totals = (
        partial_sums.where(F.col("kind") == _WORD)
        .groupBy("key")
        .agg(*[F.sum(c).alias(c) for c in _CONTEXT_STATS[:2]])
    )
    metrics = F.struct(
        F.count("*"), F.sum(count), *[F.count_if(count == k) for k in (1, 2, 3, 4)]
    )
    counts_df, (vocab_size, total, *histogram) = materialize_with_metric(
        totals, metrics
    )
    d1, d2, d3 = discounts(histogram)
    backoff = (
        (histogram[0] * d1 + histogram[1] * d2 + (vocab_size - sum(histogram[:2])) * d3)
        / total
        if vocab_size
        else 1.0
    )
    # Unigrams back off to a uniform distribution over the vocabulary plus one out-of-vocabulary token.
    backoff_prob = backoff * (1 / (vocab_size + 1))
    discounted = (count - F.when(count == 1, d1).when(count == 2, d2).otherwise(d3)) / (
        total or 1
    )
    unigrams = materialize(
        counts_df.select(
            "key",
            (discounted + backoff_prob).alias("probability"),
            F.log10(1 + discounted / backoff_prob).alias("log10_probability"),
            (8 * F.col("frequency") - 1).alias("demand"),
        )
    )
    release(counts_df)
    return unigrams, vocab_size, log10(backoff_prob)


def _build_shard_lookups(partial_sums: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Look up each shard's unigram probabilities and its cross-shard contexts' global statistics and ``home`` shard."""
    contexts = partial_sums.where(F.col("kind") == _CONTEXT).groupBy("length", "key")
    stats = contexts.agg(
        *[F.sum(c).alias(c) for c in _CONTEXT_STATS], F.min("shard").alias("home")
    )
    global_stats = union_all(
        unigrams.select(F.lit(1).cast("long").alias("length"), "key", "probability"),
        stats,
    )
    shard_keys = partial_sums.where(F.col("kind") != _COUNT_OF_COUNTS).select(
        "shard", "length", "key"
    )
    return materialize(
        spread_join(shard_keys, global_stats, ["length", "key"]), compact=True
    )


def _merge_singleton_backoffs(
    level: grams.NgramCounts, weights: np.ndarray, next_discounts: tuple[float, ...]
) -> np.ndarray:
    """Add each singleton n-gram's backoff weight to its own weight, so it needs no separate context row.

    Most n-grams are singletons. Unless one ends a text, it has one continuation, so its backoff is the count-1 discount.
    """
    log_backoff = np.where(
        level.words[-1] == grams.END, 0.0, np.log10(next_discounts[0])
    )
    return np.where(
        level.frequency == 1, gram_weights.round_weights(weights + log_backoff), weights
    )


def _interpolate(
    blocks: DataFrame, lookups: DataFrame, order_discounts: Sequence[tuple[float, ...]]
) -> DataFrame:
    """Compute the weights of all contexts and of n-grams of order 2 and above, given the discounts for those orders."""

    def to_batch(
        keys: np.ndarray, weights: np.ndarray, frequency: np.ndarray, length: int
    ) -> pa.RecordBatch:
        # Break frequency ties in favour of shorter n-grams, which are more likely to recur in other text.
        return gram_weights.pack_weights(keys, weights, 8 * frequency - min(length, 7))

    def interpolate_shard(shard_blocks: pa.Table, shard_lookups: pa.Table) -> pa.Table:
        lower_order, *higher_orders = grams.count_shard(
            shard_blocks, len(order_discounts) + 1
        )
        probability = (
            shard_lookups.filter(pc.equal(shard_lookups["length"], 1))
            .sort_by("key")["probability"]
            .to_numpy()
        )
        batches = []
        for length, (level, discount) in enumerate(
            zip(higher_orders, order_discounts), start=2
        ):
            contexts, last_words, stats, context_idx = _aggregate_contexts(level)
            global_stats = shard_lookups.filter(
                pc.equal(shard_lookups["length"], length)
            )
            cross_shard = np.searchsorted(contexts, global_stats["key"].to_numpy())
            is_home = np.ones(len(contexts), bool)
            stats[:, cross_shard] = np.stack(
                [global_stats[c].to_numpy() for c in _CONTEXT_STATS]
            )
            is_home[cross_shard] = (
                global_stats["home"].to_numpy() == shard_blocks["shard"][0].as_py()
            )

            total, frequency, *counts_of_counts = stats
            backoff = sum(n * d for n, d in zip(counts_of_counts, discount)) / total
            discounted = (
                level.count - np.take(discount, np.minimum(level.count, 3) - 1)
            ) / total[context_idx]
            backoff_prob = backoff[context_idx] * probability[lower_order.of_longer]
            probability = discounted + backoff_prob
            weight = np.log10(1 + discounted / backoff_prob)
            # Rounding saves space, and highest-order weights never have a backoff weight added later.
            weight = (
                gram_weights.round_weights(weight)
                if level is higher_orders[-1]
                else _merge_singleton_backoffs(
                    level, weight, order_discounts[length - 1]
                )
            )
            if length > 2:
                # Singleton contexts are already merged into their n-gram rows, except start tokens, which have none.
                is_home &= (frequency > 1) | (last_words == grams.START)
            batches.append(to_batch(level.keys, weight, level.frequency, length))
            batches.append(
                to_batch(
                    contexts[is_home],
                    np.log10(backoff[is_home]),
                    frequency[is_home],
                    length - 1,
                )
            )
            lower_order = level
        return pa.Table.from_batches(batches)

    cogrouped = blocks.groupBy("shard").cogroup(lookups.groupBy("shard"))
    return cogrouped.applyInArrow(interpolate_shard, BLOCK_SCHEMA)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. ``parcels`` stores the ``weights`` as packed blocks; every token also adds ``unseen_weight``."""

    parcels: DataFrame
    gram_count: int
    unseen_weight: float
    order: int

    @classmethod
    def fit(cls, documents: DataFrame, order: int = 3) -> KneserNeyModel:
        """Fit the model on all documents. With an empty corpus, every text has probability 1."""
        if order < 2:
            raise ValueError("the order must be at least 2")
        texts = materialize(select_texts(documents).select("text"), compact=True)
        sharding = grams.Sharding.of(texts)
        partial_sums = _compute_partial_sums(texts, sharding, order)
        unigrams, vocab_size, unseen_weight = _estimate_unigrams(partial_sums)
        lookups = _build_shard_lookups(partial_sums, unigrams)
        histogram_df = (
            partial_sums.where(F.col("kind") == _COUNT_OF_COUNTS)
            .groupBy("length", "key")
            .sum("count")
        )
        histogram = {
            (length, count): num_ngrams
            for length, count, num_ngrams in histogram_df.collect()
        }
        release(partial_sums)

        order_discounts = [
            discounts([histogram.get((n, k), 0) for k in (1, 2, 3, 4)])
            for n in range(2, order + 1)
        ]
        ngram_blocks = _interpolate(
            sharding.deal(texts, order), lookups, order_discounts
        )
        blocks = materialize(
            union_all(ngram_blocks, gram_weights.rows_to_blocks(unigrams)), compact=True
        )
        release(texts, unigrams, lookups)
        # Runs of start tokens are the only contexts that are not also n-grams.
        gram_count = (
            vocab_size + sum(histogram.values()) + order - 1 if vocab_size else 0
        )
        return cls(blocks, gram_count, unseen_weight, order)

    @property
    def weights(self) -> DataFrame:
        """The unpacked weights, with columns ``key``, ``log10_probability`` and ``demand``.

        A key may have two additive rows: its n-gram weight and its backoff weight as a context. Its frequency
        is the same in both roles, so both rows have the same ``demand``.
        """
        return gram_weights.blocks_to_rows(self.parcels)

    def save(self, path: str) -> None:
        """Write the model atomically to a new directory."""
        settings = {
            "gram_count": self.gram_count,
            "unseen_weight": self.unseen_weight,
            "order": self.order,
        }
        save_tables(path, settings, weights=self.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KneserNeyModel:
        """Load a saved model."""
        settings, (weights,) = load_tables(spark, path, "weights")
        return cls(gram_weights.rows_to_blocks(weights), **settings)

    def score(self, documents: DataFrame, broadcast_halvings: int = 0) -> DataFrame:
        """Return a materialized DataFrame of ``doc_id``, ``n_tokens``, ``log10_probability`` and ``perplexity``.

        ``n_tokens`` counts the words plus the end token; a null or empty text has only the end token. Rows that
        share a ``doc_id`` are averaged. The input may be scanned several times and must be deterministic.
        For small inputs, ``broadcast_halvings`` shrinks the broadcast and sends more lookups through the join.
        """
        num_passes = SCORING_PASSES if self.gram_count > FREQUENT_GRAMS else 1
        num_shards = max(
            grams.shard_count(self.gram_count),
            num_passes * shuffle_partitions(documents),
        )
        bloom_words = min(
            1 << (self.gram_count // GRAMS_PER_SCREEN_WORD).bit_length(),
            MAX_SCREEN_WORDS,
        )
        bloom = gram_weights.build_bloom_filter(
            self.parcels, max(bloom_words >> broadcast_halvings, 1), num_shards
        )
        hot_entries = gram_weights.collect_hot_weights(
            self.parcels, FREQUENT_GRAMS >> broadcast_halvings
        )
        shared = documents.sparkSession.sparkContext.broadcast((*hot_entries, bloom))
        bounds = pairwise(KEY_SLICES * i // num_passes for i in range(num_passes + 1))
        partial_sums = [
            materialize(self._sum_slices(documents, shared, range(*span), num_shards))
            for span in bounds
        ]
        shared.destroy()

        means = [
            (F.sum(name) / F.sum("rows")).alias(name) for name in ("n_tokens", "weight")
        ]
        sums = union_all(*partial_sums).groupBy("doc_id").agg(*means)
        log_prob = F.col("weight") + F.col("n_tokens") * self.unseen_weight
        perplexity = F.pow(10.0, -log_prob / F.col("n_tokens")).alias("perplexity")
        n_tokens = F.col("n_tokens").cast("long")
        scores = materialize(
            sums.select(
                "doc_id", n_tokens, log_prob.alias("log10_probability"), perplexity
            )
        )
        release(*partial_sums)
        return scores

    def _sum_slices(
        self, documents: DataFrame, shared: Broadcast, slices: range, num_shards: int
    ) -> DataFrame:
        """Sum each document's weights over the given key slices. Rows and tokens are counted only with slice 0."""
        order = self.order

        def build_requests(chunk: pa.RecordBatch) -> Columns:
            hot_keys, hot_weights, bloom = shared.value
            tokens, positions, sizes = grams.hash_and_pad(chunk["text"], order)
            doc_ids = chunk["doc_id"].to_numpy()
            token_rows = np.repeat(np.arange(len(chunk)), sizes)
            keys = np.zeros_like(tokens)
            hot_sums = np.zeros(len(chunk))
            misses = []
            for length in range(1, order + 1):
                keys = grams.extended(np.roll(keys, 1), tokens)
                slice_ids = hash_to_shard(keys, KEY_SLICES)
                is_complete = positions >= max(length - 1, order - 2)
                selected = np.flatnonzero(
                    (slice_ids >= slices.start)
                    & (slice_ids < slices.stop)
                    & is_complete
                )
                candidates = selected[gram_weights.might_contain(bloom, keys[selected])]
                hot_idx = hot_keys.get_indexer(keys[candidates].view(np.int64))
                hot_sums += np.bincount(
                    token_rows[candidates], hot_weights[hot_idx], len(chunk)
                )
                misses.append(
                    (token_rows[candidates[hot_idx < 0]], keys[candidates[hot_idx < 0]])
                )
            rows, cold_keys = map(np.concatenate, zip(*misses))
            by_id = np.argsort(doc_ids[rows], kind="stable")
            lookups = pack_blocks(
                hash_to_shard(cold_keys[by_id], num_shards),
                doc_ids[rows[by_id]],
                cold_keys[by_id],
            )
            # Summaries need no weight lookup, so they can go to any shard.
            shard_ids = np.full(len(chunk), hash(tuple(doc_ids.tolist())) % num_shards)
            summaries = pack_blocks(
                shard_ids,
                doc_ids,
                (sizes.astype(np.int64) - (order - 1)) * (0 in slices),
                hot_sums,
            )
            kinds = [LOOKUPS] * len(lookups["shard"]) + [SUMMARIES]
            return {
                name: pa.concat_arrays([lookups[name], summaries[name]])
                for name in lookups
            } | {"kind": kinds}

        schema = f"{BLOCK_SCHEMA}, kind int"
        requests = map_chunks(
            select_texts(documents),
            build_requests,
            schema,
            chunk_bytes=grams.TEXT_CHUNK_BYTES,
        )
        return gram_weights.aggregate_document_weights(
            requests, self.parcels, slices, num_shards
        )
