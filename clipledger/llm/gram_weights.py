"""An n-gram weight table stored as packed blocks of keys and weights, and its join with document n-grams.

The ``shard`` of a stored block encodes both the demand for its keys and the slice of the key space they fall in.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.llm.batches import Columns, map_chunks
from clipledger.llm.documents import shuffle_partitions
from clipledger.llm.parcels import (
    BLOCK_SCHEMA,
    pack_blocks,
    hash_to_shard,
    unpack,
    unpack_in_batches,
)
from clipledger.plans.joins import union_all
from clipledger.plans.scratch import materialize, release

KEY_SLICES = 24

# Block kinds in the join, in the order a shard reads them. Lookup blocks hold document ids and their
# n-gram keys. Summary blocks hold document ids, token counts and precomputed partial sums.
WEIGHTS, LOOKUPS, SUMMARIES = range(3)

# Number of documents whose sums a task buffers before flushing, and the batch size for adding partial sums.
HELD_SUMS = 2**18

# Document ids and three totals for each: row count, token count and weight.
_Sums = tuple[np.ndarray, np.ndarray]

_CHUNK_BYTES = 2**22
_BLOOM_SHIFTS = (0, 6, 12, 18)


def round_weights(weights: np.ndarray) -> np.ndarray:
    """Round to a multiple of 2^-32 so that sums below a million do not depend on summation order."""
    return np.rint(weights * 2.0**32) / 2.0**32


def pack_weights(
    keys: np.ndarray, weights: np.ndarray, demand: np.ndarray
) -> pa.RecordBatch:
    """Pack weights into their storage format. Demand is truncated to its six leading bits to limit the block count."""
    shift = np.maximum(np.frexp(demand)[1] - 6, 0)
    return pa.record_batch(
        pack_blocks(
            (demand >> shift << shift) * KEY_SLICES + hash_to_shard(keys, KEY_SLICES),
            keys,
            weights,
        )
    )


def rows_to_blocks(rows: DataFrame) -> DataFrame:
    """Pack rows of ``key``, ``log10_probability`` and ``demand`` into blocks."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_weights(*(column.to_numpy() for column in batch.columns))
            for batch in batches
        )

    sorted_rows = rows.select(
        "key", "log10_probability", "demand"
    ).sortWithinPartitions("demand", "key")
    return sorted_rows.mapInArrow(pack_partition, BLOCK_SCHEMA)


def blocks_to_rows(blocks: DataFrame) -> DataFrame:
    """Unpack blocks into rows, reversing ``rows_to_blocks``."""

    def unpack_batch(batch: pa.RecordBatch) -> Columns:
        keys, weights = unpack(batch.to_pylist(), 2)
        demand = np.repeat(
            batch["shard"].to_numpy() // KEY_SLICES, batch["size"].to_numpy()
        )
        return {"key": keys, "log10_probability": weights.view(float), "demand": demand}

    return map_chunks(
        blocks, unpack_batch, "key long, log10_probability double, demand long", "data"
    )


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[pd.Index, np.ndarray]:
    """Return the distinct keys and their summed weights, with a trailing zero for missing keys (index -1)."""
    codes, unique_keys = pd.factorize(keys)
    return pd.Index(unique_keys), round_weights(
        np.bincount(codes, weights.view(float), len(unique_keys) + 1)
    )


def collect_hot_weights(blocks: DataFrame, limit: int) -> tuple[pd.Index, np.ndarray]:
    """Collect up to ``limit`` of the highest-demand weights, summed by key and with a trailing zero."""
    histogram = (
        blocks.groupBy("shard").sum("size").toArrow().sort_by([("shard", "descending")])
    )
    shard_ids, sizes = (column.to_numpy() for column in histogram.columns)
    hot_shards = shard_ids[np.cumsum(sizes) <= limit]
    hot_blocks = (
        blocks.where(F.col("shard") >= int(hot_shards[-1])).toArrow().to_pylist()
        if len(hot_shards)
        else []
    )
    return _sum_by_key(*unpack(hot_blocks, 2))


def _partition_by_key_range(
    blocks: DataFrame, num_shards: int, num_columns: int
) -> DataFrame:
    """Repack blocks by key range, keeping only the keys (``num_columns`` is 1) or keys and weights (2)."""

    def reshard(batch: pa.RecordBatch) -> Columns:
        columns = unpack(batch.to_pylist(), 2)
        return pack_blocks(
            hash_to_shard(columns[0], num_shards), *columns[:num_columns]
        )

    return map_chunks(blocks, reshard, BLOCK_SCHEMA, "data", _CHUNK_BYTES)


def _bloom_masks(keys: np.ndarray) -> np.ndarray:
    return reduce(
        np.bitwise_or,
        (
            np.uint64(1) << (keys.view(np.uint64) >> shift & 63)
            for shift in _BLOOM_SHIFTS
        ),
    )


def build_bloom_filter(blocks: DataFrame, size: int, num_shards: int) -> np.ndarray:
    """Build a Bloom filter of ``size`` 64-bit words, where each key sets four bits in a single word."""

    def build_partial_filter(shard: pa.Table) -> pa.Table:
        keys = np.sort(unpack(shard.to_pylist(), 1)[0])
        positions = hash_to_shard(keys, size)
        starts = np.flatnonzero(np.diff(positions, prepend=-1))
        masks = np.bitwise_or.reduceat(_bloom_masks(keys), starts)
        return pa.table(pack_blocks(np.zeros_like(starts), positions[starts], masks))

    # Materialize first so that this shuffle is freed before the join's shuffle starts.
    partial_filters = materialize(
        _partition_by_key_range(blocks, num_shards, 1)
        .groupBy("shard")
        .applyInArrow(build_partial_filter, BLOCK_SCHEMA)
    )
    bloom_filter = np.zeros(size, np.int64)
    for block in partial_filters.toArrow().to_pylist():
        positions, masks = unpack([block], 2)
        bloom_filter[positions] |= masks
    release(partial_filters)
    return bloom_filter.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return whether each key may be in the Bloom filter. Most n-grams from unseen text are rejected."""
    masks = _bloom_masks(keys)
    return bloom_filter[hash_to_shard(keys, len(bloom_filter))] & masks == masks


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (block.as_py() for batch in batches for block in batch.to_struct_array())


def _parts(blocks: Iterator[dict]) -> Iterator[_Sums]:
    """Yield each request's partial sums from blocks sorted by shard and kind, keeping one shard's weights in memory."""
    for _, shard_blocks in groupby(blocks, itemgetter("shard")):
        index, weights = _sum_by_key(*unpack([], 2))
        for kind, kind_blocks in groupby(shard_blocks, itemgetter("kind")):
            if kind == WEIGHTS:
                index, weights = _sum_by_key(*unpack(kind_blocks, 2))
            elif kind == LOOKUPS:
                for ids, keys in unpack_in_batches(kind_blocks, 2, HELD_SUMS):
                    yield ids, np.vstack(
                        [np.zeros((2, len(ids))), weights[index.get_indexer(keys)]]
                    )
            else:
                for ids, token_counts, partial_weights in unpack_in_batches(
                    kind_blocks, 3, HELD_SUMS
                ):
                    yield ids, np.stack(
                        [token_counts > 0, token_counts, partial_weights.view(float)]
                    )


def _sum_by_document(partial_sums: Iterator[_Sums]) -> Iterator[_Sums]:
    """Aggregate partial sums by document, flushing them sorted by id whenever ``HELD_SUMS`` documents are buffered."""
    ids, sums = empty = np.empty(0, np.int64), np.empty((3, 0))
    for batch_ids, batch_sums in partial_sums:
        codes, ids = pd.factorize(np.append(ids, batch_ids), sort=True)
        sums = np.stack(
            [
                np.bincount(codes, np.append(*addends))
                for addends in zip(sums, batch_sums)
            ]
        )
        if len(ids) >= HELD_SUMS:
            yield ids, sums
            ids, sums = empty
    if len(ids):
        yield ids, sums


def aggregate_document_weights(
    requests: DataFrame, weight_blocks: DataFrame, key_slices: range, num_shards: int
) -> DataFrame:
    """Return ``doc_id``, its total ``n_tokens`` and ``weight``, and ``rows``, the count of its summaries with tokens.

    ``requests`` holds blocks with a ``kind`` column, whose keys fall in ``key_slices`` and span ``num_shards`` shards.
    A document's fan-out grows with the shard count, so partial sums are shuffled in packed blocks to a single reducer.
    Each document gets one row, or several rows to be summed if its reducer has more than ``HELD_SUMS`` documents.
    """
    num_partitions = shuffle_partitions(requests)

    def look_up_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sums in _sum_by_document(_parts(_iter_blocks(batches))):
            yield pa.record_batch(
                pack_blocks(
                    hash_to_shard(pd.util.hash_array(ids), num_partitions), ids, *sums
                )
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unpacked = unpack_in_batches(_iter_blocks(batches), 4, HELD_SUMS)
        for ids, sums in _sum_by_document(
            (columns[0], columns[1:].view(float)) for columns in unpacked
        ):
            yield pa.record_batch(
                [ids, *sums[:2].astype(np.int64), sums[2]],
                ["doc_id", "rows", "n_tokens", "weight"],
            )

    slice_blocks = weight_blocks.where(
        (F.col("shard") % KEY_SLICES).between(key_slices.start, key_slices.stop - 1)
    )
    join_input = union_all(
        requests,
        _partition_by_key_range(slice_blocks, num_shards, 2).withColumn(
            "kind", F.lit(WEIGHTS)
        ),
    )
    partial_sums = (
        join_input.repartition("shard")
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(look_up_weights, BLOCK_SCHEMA)
    )
    shuffled_sums = partial_sums.repartition("shard").sortWithinPartitions("shard")
    return shuffled_sums.mapInArrow(
        merge_partial_sums, "doc_id long, rows long, n_tokens long, weight double"
    )
