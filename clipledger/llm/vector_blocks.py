"""Cogroup queries with their candidate vectors, with a bounded number of each per group.

Vectors are assigned to a bounded number of *cells*. The cells are concatenated and split into *blocks*,
so small cells share a block and a skewed cell spans many. Each query *probes* some of the blocks.
Hot blocks are replicated, and their queries are salted across the replicas.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipledger.llm.batches import Columns, list_sizes, map_chunks, concat_ranges
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import materialize
from clipledger.plans.top import first_per_group

# Maximum number of query-by-vector matrix entries that a task holds in memory at once (16 MB).
MAX_MATRIX_ENTRIES = 2**21


def is_valid_vector() -> Column:
    """Check that a row has a ``vec_id`` and an ``embedding`` without null or non-finite components."""
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return F.col("vec_id").isNotNull() & all_finite


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, keeping the lexicographically smallest vector for each id."""
    return first_per_group(
        vectors.select(F.col("vec_id").cast("long"), "embedding"),
        ["vec_id"],
        ["embedding"],
    )


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    embeddings = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    matrix = np.zeros((len(embeddings), width), dtype)
    matrix[np.arange(width) < list_sizes(embeddings)[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def row_slices(num_rows: int, num_columns: int) -> list[slice]:
    """Split the rows of a matrix into slices of about ``MAX_MATRIX_ENTRIES`` entries."""
    step = max(MAX_MATRIX_ENTRIES // max(num_columns, 1), 1)
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def with_computed_columns(
    vectors: DataFrame, compute: Callable[[pa.RecordBatch], Columns], columns_ddl: str
) -> DataFrame:
    """Add columns that are computed from a bounded chunk of vectors at a time."""

    def append_columns(chunk: pa.RecordBatch) -> Columns:
        return dict(zip(chunk.schema.names, chunk.columns)) | compute(chunk)

    return map_chunks(
        vectors,
        append_columns,
        StructType([*vectors.schema, *StructType.fromDDL(columns_ddl)]),
        "embedding",
    )


@dataclass(frozen=True)
class BlockLayout:
    """Maps each cell to the blocks that hold its vectors."""

    sizes: np.ndarray  # number of vectors per cell
    block_rows: int

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def place(self, vectors: DataFrame) -> DataFrame:
        """Assign each row a ``block`` based on its ``vec_id`` and ``cell``."""
        cells = pa.table(
            {
                "cell": np.arange(len(self.sizes)),
                "_start": self._starts,
                "_size": self.sizes,
            }
        )
        position = F.col("_start") + F.pmod(F.xxhash64("vec_id"), "_size")
        joined = vectors.join(
            F.broadcast(vectors.sparkSession.createDataFrame(cells)), "cell"
        )
        return joined.withColumn("block", F.floor(position / self.block_rows)).drop(
            "_start", "_size"
        )

    def blocks_of(
        self, cells: np.ndarray, offset_fraction: float | None = None
    ) -> np.ndarray:
        """Return the distinct blocks that hold ``cells``.

        If given, ``offset_fraction`` in [0, 1) selects a range of at most ``block_rows`` positions within each cell.
        """
        cells = cells[self.sizes[cells] > 0]
        starts = self._starts[cells]
        sizes = self.sizes[cells]
        if offset_fraction is not None:
            excess_rows = np.maximum(sizes - self.block_rows, 0)
            starts = starts + (offset_fraction * excess_rows).astype(np.int64)
            sizes = sizes - excess_rows
        first = starts // self.block_rows
        last = (starts + sizes - 1) // self.block_rows
        return np.unique(concat_ranges(first, last - first + 1))

    def holding(self, cells: np.ndarray, num_vectors: int) -> int:
        """Return how many leading ``cells`` are needed to exceed ``num_vectors`` vectors, at most ``len(cells)``."""
        return min(
            np.searchsorted(np.cumsum(self.sizes[cells]), num_vectors, side="right")
            + 1,
            len(cells),
        )


def visit(
    placed: DataFrame,
    visitors: DataFrame,
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    visitors_at_once: int,
) -> DataFrame:
    """Apply ``work`` to each block of vectors in ``placed`` and the queries in ``visitors`` that list it in ``blocks``.

    A block's queries are split into batches of up to roughly ``visitors_at_once``.
    """
    probes = (
        materialize(visitors).withColumn("block", F.explode("blocks")).drop("blocks")
    )
    replica_counts = materialize(
        probes.groupBy("block").agg(
            F.ceil(F.count("*") / visitors_at_once).alias("copies")
        )
    )
    query_salt = F.pmod(F.xxhash64("vec_id", "block"), "copies")
    all_salts = F.sequence(F.lit(0), F.col("copies") - 1)
    vector_groups, query_groups = (
        spread_join(df, replica_counts, "block")
        .withColumn("copy", salt)
        .drop("copies")
        .groupBy("block", "copy")
        for df, salt in ((placed, F.explode(all_salts)), (probes, query_salt))
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_block(block: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(block) or not len(queries):
            return arrow_schema.empty_table()
        # Sort so that task retries give the same result regardless of input row order.
        return pa.Table.from_pydict(
            work(block.sort_by("vec_id"), queries.sort_by("vec_id")), arrow_schema
        )

    return vector_groups.cogroup(query_groups).applyInArrow(process_block, schema)
