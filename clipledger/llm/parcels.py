"""Store 64-bit numeric columns in compressed blocks, for tables where per-row overhead would exceed the data."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

BLOCK_SCHEMA = "shard long, size long, data binary"


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_shards`` equal-width hash ranges."""
    return ((hashes.view(np.uint64) >> 32) * num_shards >> 32).view(np.int64)


def pack_blocks(
    shard_ids: np.ndarray, *columns: np.ndarray, by_byte: bool = True
) -> dict[str, pa.Array]:
    """Compress rows into one block per shard, preserving row order, and return the ``BLOCK_SCHEMA`` columns.

    ``by_byte`` applies byte-stream splitting, which suits small or rounded values but not repeated hashes. It also
    delta-encodes the first column, giving small deltas if that column is sorted.
    """
    codes, unique_shards = pd.factorize(shard_ids)
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(unique_shards))), kind="stable"
    )
    values, sizes = np.stack(
        [column.view(np.int64)[order] for column in columns]
    ), np.bincount(codes)
    if by_byte:
        previous = np.roll(values[0], 1)
        previous[np.cumsum(sizes) - sizes] = 0
        values[0] -= previous
        values = np.ascontiguousarray(values[:, :, None].view(np.uint8).swapaxes(1, 2))
    buffers = (
        values[..., end - size : end].tobytes()
        for size, end in zip(sizes, np.cumsum(sizes))
    )
    data = pa.array(
        [pa.compress(buffer, "zstd", asbytes=True) for buffer in buffers], pa.binary()
    )
    return {
        "shard": pa.array(unique_shards, pa.int64()),
        "size": pa.array(sizes, pa.int64()),
        "data": data,
    }


def unpack(
    blocks: Iterable[dict], num_columns: int, by_byte: bool = True
) -> np.ndarray:
    """Decompress and concatenate blocks into ``num_columns`` columns, reinterpreting the bits as int64."""
    buffers = (
        pa.decompress(
            block["data"], 8 * num_columns * block["size"], "zstd", asbytes=True
        )
        for block in blocks
    )
    num_streams = 8 if by_byte else 1
    arrays = [
        np.frombuffer(buffer, np.uint8).reshape(num_columns, num_streams, -1)
        for buffer in buffers
    ]
    combined = np.concatenate(
        [np.empty((num_columns, num_streams, 0), np.uint8), *arrays], axis=2
    )
    values = (
        np.stack(list(combined.swapaxes(0, 1)), axis=2)
        .reshape(num_columns, -1)
        .view(np.int64)
    )
    if by_byte:
        sizes = np.array([array.shape[2] for array in arrays], np.int64)
        prefix_sums = np.append(0, np.cumsum(values[0]))
        values[0] = prefix_sums[1:] - np.repeat(
            prefix_sums[np.cumsum(sizes) - sizes], sizes
        )
    return values


def unpack_in_batches(
    blocks: Iterable[dict], num_columns: int, batch_size: int
) -> Iterator[np.ndarray]:
    """Unpack blocks in batches of about ``batch_size`` rows, exceeding that by at most one block."""
    batch, num_rows = [], 0
    for block in blocks:
        batch.append(block)
        num_rows += block["size"]
        if num_rows >= batch_size:
            yield unpack(batch, num_columns)
            batch, num_rows = [], 0
    if batch:
        yield unpack(batch, num_columns)
