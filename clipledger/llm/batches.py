"""Helpers for running NumPy and Arrow code over texts in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text per chunk. A task's working memory is a small multiple of this, or of a single text if that is larger.
CHUNK_BYTES = 2**20

Columns = Mapping[str, Any]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices with a total size of about ``limit``, exceeding it by at most one item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if end > start
    )


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its run, for consecutive runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts, sizes) + positions_in_runs(sizes)


def as_lists(items: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), items
    )


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list. Lists must be non-null."""
    return pc.list_value_length(lists).to_numpy()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text. Texts must be non-null."""
    return pc.binary_length(texts).to_numpy()


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert non-null texts to Python bytes."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _row_bytes(column: pa.Array) -> np.ndarray:
    is_list = pa.types.is_list(column.type)
    return (
        list_sizes(column) * np.int64(column.type.value_type.byte_width)
        if is_list
        else byte_lengths(column)
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of whole rows to produce the columns of ``schema``. Chunks are never empty.

    ``sized_by`` names the column that determines row size. It must hold non-null strings or numeric lists.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(_row_bytes(batch[sized_by]), chunk_bytes):
                yield pa.RecordBatch.from_pydict(
                    func(batch[chunk]), schema=arrow_schema
                )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain everything it allocated.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


@dataclass(frozen=True)
class EncodedWords:
    """Texts split on ASCII whitespace and dictionary-encoded, so that each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray  # index into ``distinct`` for each word, in text order
    counts: np.ndarray  # number of words per text

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split and encode non-null texts."""
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            pc.list_value_length(words).fill_null(0).to_numpy(),
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text, in text order."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
