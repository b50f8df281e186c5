"""N-gram extraction and sharding, arranged so that each shard can count all orders at once.

N-grams are sharded by their second-to-last word, which co-locates all n-grams that share a context or end in the
same two words. To limit skew, a word too frequent for one shard is split across several, salted by the next word.

Text is split on ASCII whitespace, with A-Z lowercased. Words and n-grams are represented as 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.llm.batches import (
    Columns,
    EncodedWords,
    as_bytes,
    map_chunks,
    positions_in_runs,
)
from clipledger.llm.parcels import BLOCK_SCHEMA, pack_blocks, hash_to_shard, unpack
from clipledger.plans.scratch import materialize_with_metric, release

# Arbitrary hash values for the start-of-text and end-of-text tokens.
START = 0x243F6A8885A308D3
END = 0x13198A2E03707344

# Average number of n-grams per shard, which a task holds in memory. The shard count grows with the input.
SHARD_GRAMS = 2**19

# Larger than the usual chunk size, to amortize the per-distinct-word and per-shard work repeated in every chunk.
TEXT_CHUNK_BYTES = 2**22

_ROTATION = 21


def hash_and_pad(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened word hashes padded with ``START`` and ``END``, their positions in each text, and padded lengths."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.distinct)),
        np.uint64,
        len(words.distinct),
    )
    lengths = words.counts + order
    positions = positions_in_runs(lengths)
    tokens = np.full(len(positions), START, np.uint64)
    is_word = positions >= order - 1
    tokens[np.cumsum(lengths) - 1], is_word[np.cumsum(lengths) - 1] = END, False
    tokens[is_word] = hashes[words.codes]
    return tokens, positions, lengths


def extended(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys after appending one word to each n-gram. The empty n-gram has key 0."""
    return (keys << _ROTATION | keys >> 64 - _ROTATION) ^ words


def distinct(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate n-grams given as columns of words. Return the sorted unique keys, their words and inverse indices."""
    keys, inverse = np.unique(
        reduce(extended, words.view(np.uint64)).view(np.int64), return_inverse=True
    )
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return keys, words.take(unique_indices, axis=1), inverse


def shard_count(num_ngrams: int) -> int:
    """Return the number of shards needed for ``num_ngrams`` n-grams."""
    return num_ngrams // SHARD_GRAMS + 1


@dataclass(frozen=True)
class Sharding:
    """Sharding plan: the number of ``shards``, a smaller number of hot words (``common``), and their split counts (``pieces``)."""

    shards: int
    common: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> Sharding:
        """Build a sharding plan from the word frequencies in a non-null ``text`` column."""

        def count_words(batch: pa.RecordBatch) -> Columns:
            tokens = hash_and_pad(batch["text"], order=2)[0]
            return dict(
                zip(
                    ["word", "uses"],
                    np.unique(tokens[tokens != END].view(np.int64), return_counts=True),
                )
            )

        partial_counts = map_chunks(
            texts, count_words, "word long, uses long", chunk_bytes=TEXT_CHUNK_BYTES
        )
        word_counts, num_tokens = materialize_with_metric(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")),
            F.sum("uses"),
        )
        hot_words, frequencies = (
            column.to_numpy()
            for column in word_counts.where(F.col("uses") > SHARD_GRAMS)
            .toArrow()
            .columns
        )
        release(word_counts)
        return cls(
            shard_count(num_tokens or 0), hot_words, frequencies // SHARD_GRAMS + 1
        )

    def deal(self, texts: DataFrame, order: int) -> DataFrame:
        """Shard the highest-order n-grams into packed blocks of their words and per-chunk counts."""

        def pack_ngrams(batch: pa.RecordBatch) -> Columns:
            tokens, positions, _ = hash_and_pad(batch["text"], order)
            end_indices = np.flatnonzero(positions >= order - 1)
            _, words, inverse = distinct(
                tokens.view(np.int64)[
                    np.add.outer(np.arange(1 - order, 1), end_indices)
                ]
            )
            num_splits = np.append(self.pieces, 1)[
                pd.Index(self.common).get_indexer(words[-2])
            ]
            shard_ids = (
                hash_to_shard(words[-2], self.shards) + words[-1] % num_splits
            ) % self.shards
            # Sort so that runs of the same word compress to almost nothing within a block.
            sort_indices = np.argsort(words[-2])
            return pack_blocks(
                shard_ids[sort_indices],
                *words[:, sort_indices],
                np.bincount(inverse)[sort_indices],
                by_byte=False,
            )

        return map_chunks(
            texts, pack_ngrams, BLOCK_SCHEMA, chunk_bytes=TEXT_CHUNK_BYTES
        )


@dataclass(frozen=True)
class NgramCounts:
    """Counts for a shard's n-grams of one order. Only unigrams can also appear in other shards."""

    keys: np.ndarray
    words: np.ndarray
    count: (
        np.ndarray
    )  # raw count at the highest order; continuation count (distinct preceding words) at lower orders
    frequency: np.ndarray  # raw occurrence count
    of_longer: (
        np.ndarray
    )  # for each n-gram of the next higher order, the index of its suffix at this order


def count_shard(blocks: pa.Table, order: int) -> list[NgramCounts]:
    """Count the n-grams of every order across all blocks of a shard, returning unigrams first."""
    columns = unpack(blocks.to_pylist(), order + 1, by_byte=False)
    words, count, frequency, counts_by_order = (
        columns[:-1],
        columns[-1],
        columns[-1],
        [],
    )
    for _ in range(order):
        keys, words, inverse = distinct(words)
        count, frequency = (
            np.bincount(inverse, weights).astype(np.int64)
            for weights in (count, frequency)
        )
        counts_by_order.insert(0, NgramCounts(keys, words, count, frequency, inverse))
        words, count = words[1:], None
    return counts_by_order
