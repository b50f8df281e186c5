"""Approximate nearest neighbour search over an inverted file (IVF) index of one-bit codes.

Vectors are partitioned into cells, whose count grows with the square root of the vector count, and quantized
relative to their cell's centroid (see ``one_bit_codes``). A search has three steps:

1. Run a brute-force search on a sample of the queries to calibrate how many cells must be probed to reach
   the target recall. Clustered data needs only a few; unclustered data needs most of them.
2. Compute exact distances to the best candidates in each query's closest cells to get a distance threshold.
3. Estimate distances from the codes in all probed cells, and compute exact distances for the vectors whose
   lower bound is within the threshold.

Queries are compared only against codes and scalars. The original vectors are joined in only to rerank candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import blake2b
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.batches import Columns, as_bytes, list_sizes, map_chunks
from clipledger.llm.documents import shuffle_partitions, deterministic_uniform
from clipledger.llm.one_bit_codes import Quantizer, fit_centres, squared_distances
from clipledger.llm.saving import load_tables, save_tables
from clipledger.llm.vector_blocks import (
    BlockLayout,
    as_matrix,
    is_valid_vector,
    deduplicate_vectors,
    row_slices,
    visit,
    with_computed_columns,
)
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import materialize, release
from clipledger.plans.top import top_per_group

# Number of codes, and of queries, that a task holds at once. Blocks shrink if they would leave tasks idle.
BLOCK_ROWS, MIN_BLOCK_ROWS = 8192, 256

# Cells per square root of the vector count, and the target and minimum samples per cell for fitting centroids.
CELLS_PER_ROOT = 4
SAMPLED_PER_CELL = 32
MIN_SAMPLED_PER_CELL = 8

# Caps the training sample at 64 MB.
MAX_SAMPLED_COMPONENTS = 2**23

# Maximum number of queries sampled to measure recall.
MAX_CALIBRATION_QUERIES = 256

# Fraction of the probed cells used to set a query's distance threshold.
INITIAL_PROBE_FRACTION = 0.25

_CODE_COLUMNS = {
    "cell": "long",
    "code": "binary",
    "length": "double",
    "alignment": "double",
    "digest": "binary",
}
_PAIR_KEY = ["query_id", "vec_id"]

Quantizers = Mapping[int, Quantizer]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and vectors that are null, all zero or not fully finite, then apply ``deduplicate_vectors``."""
    return deduplicate_vectors(
        vectors.where(
            is_valid_vector() & F.exists("embedding", lambda value: value != 0)
        )
    )


def _group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(dimension, row indices, embedding matrix)`` for each distinct vector dimension."""
    dims = list_sizes(embeddings)
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        yield dim, rows, as_matrix(embeddings.take(rows), dim)


def _build_quantizers(
    centroids: Mapping[int, np.ndarray], min_bits: int, seed: int
) -> Quantizers:
    cell_offsets = np.cumsum(
        [0, *(len(centroids[dim]) for dim in sorted(centroids))]
    ).tolist()
    return {
        dim: Quantizer(centroids[dim], offset, min_bits, seed)
        for dim, offset in zip(sorted(centroids), cell_offsets)
    }


def _fit_cells(
    vectors: DataFrame, seed: int, max_components: int
) -> dict[int, np.ndarray]:
    """Fit cell centroids per vector dimension. A dimension too rare to be sampled gets one cell at the origin."""
    counts_by_dim = dict(vectors.groupBy(F.size("embedding")).count().collect())
    n_rows = sum(counts_by_dim.values()) or 1
    n_components = sum(dim * count for dim, count in counts_by_dim.items()) or 1
    sample_fraction = min(
        SAMPLED_PER_CELL * CELLS_PER_ROOT / sqrt(n_rows), max_components / n_components
    )
    sample = vectors.where(
        deterministic_uniform("cells", seed, "vec_id") < sample_fraction
    ).toArrow()
    centroids = {dim: np.zeros((1, dim)) for dim in counts_by_dim}
    for dim, _, points in _group_by_dimension(sample["embedding"]):
        n_cells = min(
            CELLS_PER_ROOT * sqrt(counts_by_dim[dim]),
            len(points) / MIN_SAMPLED_PER_CELL,
        )
        centroids[dim] = fit_centres(points, ceil(n_cells))
    return centroids


@dataclass(frozen=True)
class OneBitIndex:
    """An index holding every valid vector with its cell and code, and one quantizer per vector dimension."""

    quantizers: Quantizers
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        min_bits: int = 256,
        seed: int = 0,
        max_components: int = MAX_SAMPLED_COMPONENTS,
    ) -> OneBitIndex:
        """Index the output of ``filter_valid_vectors``. Extra bits tighten the bounds of low-dimensional vectors.

        Distance is undefined between vectors of different dimensions, so each is indexed and searched separately.
        Centroids are fitted on at most roughly ``max_components`` components, which also limits the cell count.
        """
        vectors = materialize(filter_valid_vectors(vectors))
        quantizers = _build_quantizers(
            _fit_cells(vectors, seed, max_components), min_bits, seed
        )

        def encode(chunk: pa.RecordBatch) -> Columns:
            columns = {name: np.empty(len(chunk), object) for name in _CODE_COLUMNS}
            for dim, rows, points in _group_by_dimension(chunk["embedding"]):
                encoded = quantizers[dim].encode(points)
                encoded["code"] = np.array(list(map(bytes, encoded["code"])), object)
                encoded["digest"] = np.array(
                    [blake2b(point, digest_size=16).digest() for point in points],
                    object,
                )
                for name, values in encoded.items():
                    columns[name][rows] = values
            return columns

        entries = materialize(
            with_computed_columns(
                vectors, encode, ", ".join(map(" ".join, _CODE_COLUMNS.items()))
            )
        )
        release(vectors)
        return cls(quantizers, entries)

    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        recall: float = 0.98,
        confidence: float = 2.5,
    ) -> DataFrame:
        """Return neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact Euclidean distance ``score``.

        ``queries`` has ``vec_id`` and ``embedding`` and is filtered like the indexed rows. A query never matches
        its own id, and returns all other vectors of its dimension if there are fewer than ``count``. Ties go to the
        smaller id. ``recall`` is the fraction of true neighbours the probed cells must contain; 1 probes every cell.
        ``confidence`` is the error bound's width in standard errors; 2.5 misses fewer than one neighbour in 150.
        """
        search = NeighbourSearch(self, queries, count)
        return search.run(search.measure_probes(recall), confidence)

    def save(self, path: str) -> None:
        """Write the index atomically to a new directory."""
        centroids = [
            centroid
            for quantizer in self.quantizers.values()
            for centroid in quantizer.centres
        ]
        cells = pa.table(
            {
                "cell": np.arange(len(centroids)),
                "centre": pa.array(centroids, pa.list_(pa.float64())),
            }
        )
        min_bits, seed = next(
            (
                (quantizer.min_bits, quantizer.seed)
                for quantizer in self.quantizers.values()
            ),
            (0, 0),
        )
        tables = {
            "entries": self.entries,
            "cells": self.entries.sparkSession.createDataFrame(cells),
        }
        save_tables(path, {"min_bits": min_bits, "seed": seed}, **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OneBitIndex:
        """Load a saved index."""
        settings, (entries, cells) = load_tables(spark, path, "entries", "cells")
        centroids = {
            dim: points
            for dim, _, points in _group_by_dimension(
                cells.toArrow().sort_by("cell")["centre"]
            )
        }
        return cls(_build_quantizers(centroids, **settings), entries)


class NeighbourSearch:
    """The stages of one search. Probe counts are keyed by vector dimension; a missing key means probe every cell."""

    def __init__(self, index: OneBitIndex, queries: DataFrame, count: int):
        if count < 1:
            raise ValueError("ask for at least one neighbour per query")
        self.index, self.count = index, count
        self.queries = materialize(
            filter_valid_vectors(queries).where(
                F.size("embedding").isin(list(index.quantizers))
            )
        )
        # Duplicate vectors always tie, so only the lowest ids can be returned. Keep one extra in case it is the query.
        eligible_entries = top_per_group(
            index.entries.drop("embedding"), ["digest"], ["vec_id"], count + 1
        )
        codes = materialize(eligible_entries.drop("digest", "place"))
        cells, counts = (
            column.to_numpy()
            for column in codes.groupBy("cell").count().toArrow().columns
        )
        cell_sizes = np.zeros(
            sum(len(quantizer.centres) for quantizer in index.quantizers.values()),
            np.int64,
        )
        cell_sizes[cells] = counts
        rows_per_task = ceil(cell_sizes.sum() / shuffle_partitions(codes))
        self.layout = BlockLayout(
            cell_sizes, min(max(rows_per_task, MIN_BLOCK_ROWS), BLOCK_ROWS)
        )
        self.codes = self.layout.place(codes)

    def measure_probes(self, recall: float) -> dict[int, int]:
        """Return the probe count per dimension that reaches ``recall`` plus three standard errors on a query sample."""
        if recall >= 1:
            return {}
        queries_with_dim = self.queries.withColumn("size", F.size("embedding"))
        stratified_sample = top_per_group(
            queries_with_dim,
            ["size"],
            [deterministic_uniform("recall", 0, "vec_id")],
            MAX_CALIBRATION_QUERIES,
        )
        sample = (
            stratified_sample.orderBy("place", "size")
            .limit(MAX_CALIBRATION_QUERIES)
            .toArrow()
        )
        query_rows, cells = (
            column.to_numpy()
            for column in self._true_neighbours(sample).toArrow().columns
        )
        probes = {}
        for dim, rows, points in _group_by_dimension(sample["embedding"]):
            quantizer = self.index.quantizers[dim]
            dim_mask = np.isin(query_rows, rows)
            cell_ranks = (
                squared_distances(points, quantizer.centres)
                .argsort(axis=1)
                .argsort(axis=1)
                + 1
            )
            required_probes = cell_ranks[
                np.searchsorted(rows, query_rows[dim_mask]),
                cells[dim_mask] - quantizer.first_cell,
            ]
            if len(required_probes):
                quantile = min(
                    recall + 3 * sqrt(recall * (1 - recall) / len(required_probes)), 1
                )
                probes[dim] = int(
                    np.quantile(required_probes, quantile, method="higher")
                )
        return probes

    def _true_neighbours(self, sample: pa.Table) -> DataFrame:
        """Return the cells of each query's exact neighbours, keyed by its row index in the small sample."""
        queries_by_dim = {
            dim: (rows, points)
            for dim, rows, points in _group_by_dimension(sample["embedding"])
        }
        query_ids = sample["vec_id"].to_numpy()
        count = self.count

        def find_nearest(chunk: pa.RecordBatch) -> Columns:
            vec_ids, matches = chunk["vec_id"].to_numpy(), []
            for dim, rows, points in _group_by_dimension(chunk["embedding"]):
                query_rows, query_points = queries_by_dim[dim]
                sq_dists = np.where(
                    query_ids[query_rows, None] == vec_ids[rows],
                    np.inf,
                    squared_distances(query_points, points),
                )
                top_k = _smallest_k_indices(sq_dists, count)
                matches.append((query_rows[top_k[0]], rows[top_k[1]], sq_dists[top_k]))
            query_rows, rows, sq_dists = map(np.concatenate, zip(*matches))
            return {
                "asker": query_rows,
                "cell": chunk["cell"].take(rows),
                "square": sq_dists,
            }

        entries = self.index.entries.where(
            F.size("embedding").isin(list(queries_by_dim))
        ).select("vec_id", "embedding", "cell")
        candidates = map_chunks(
            entries, find_nearest, "asker long, cell long, square double", "embedding"
        )
        return top_per_group(candidates, ["asker"], ["square", "cell"], count).select(
            "asker", "cell"
        )

    def routes(
        self, queries: DataFrame, probes: Mapping[int, int], probe_fraction: float = 1.0
    ) -> DataFrame:
        """Add the probed cells' ``blocks`` and ``n_codes``, and the squared distance ``reach`` to the farthest one.

        Each query probes ``probe_fraction`` of its probe count, or more if those cells hold too few vectors.
        """
        quantizers = self.index.quantizers
        layout = self.layout
        count = self.count

        def route_queries(chunk: pa.RecordBatch) -> Columns:
            query_routes = [None] * len(chunk)
            for dim, rows, points in _group_by_dimension(chunk["embedding"]):
                centroids = quantizers[dim].centres
                first_cell = quantizers[dim].first_cell
                min_probes = ceil(probe_fraction * probes.get(dim, len(centroids)))
                for batch in row_slices(len(rows), len(centroids)):
                    for row, sq_dists in zip(
                        rows[batch], squared_distances(points[batch], centroids)
                    ):
                        cells = first_cell + np.argsort(sq_dists)
                        cells = cells[: max(min_probes, layout.holding(cells, count))]
                        sq_radius = sq_dists[cells[-1] - first_cell]
                        query_routes[row] = (
                            sq_radius,
                            layout.blocks_of(cells),
                            layout.sizes[cells].sum(),
                        )
            return dict(
                zip(("reach", "blocks", "n_codes"), map(list, zip(*query_routes)))
            )

        return with_computed_columns(
            queries, route_queries, "reach double, blocks array<long>, n_codes long"
        )

    def run(self, probes: Mapping[int, int], confidence: float) -> DataFrame:
        """Run the search. See ``OneBitIndex.search`` for the output schema."""
        initial_neighbours = materialize(self._nearest_of(self._likeliest(probes)))
        thresholds = (
            initial_neighbours.where(F.col("rank") == self.count)
            .select("query_id", "score")
            .toDF("vec_id", "limit")
        )
        candidates = self.survivors(
            self.queries.join(thresholds, "vec_id", "left"), probes, confidence
        )
        return self._nearest_of(
            candidates.union(initial_neighbours.select(*_PAIR_KEY)).distinct()
        )

    def _likeliest(self, probes: Mapping[int, int]) -> DataFrame:
        """Pair each query with the top ``2 * count`` candidates in its nearest cells, by estimated distance."""
        quantizers = self.index.quantizers
        n_candidates = 2 * self.count

        def select_candidates(block: pa.Table, query_batch: pa.Table) -> Columns:
            best_dists = np.full((len(query_batch), n_candidates), np.inf)
            best_ids = np.zeros((len(query_batch), n_candidates), np.int64)
            for rows, vec_ids, estimates in _probe(
                quantizers, block, query_batch, confidence=0
            ):
                merged_dists = np.hstack([best_dists[rows], estimates])
                merged_ids = np.hstack(
                    [best_ids[rows], np.broadcast_to(vec_ids, estimates.shape)]
                )
                top_k = (
                    np.arange(len(rows))[:, None],
                    np.argpartition(merged_dists, n_candidates)[:, :n_candidates],
                )
                best_dists[rows], best_ids[rows] = (
                    merged_dists[top_k],
                    merged_ids[top_k],
                )
            filled = np.nonzero(best_dists < np.inf)
            return {
                "query_id": query_batch["vec_id"].take(filled[0]),
                "vec_id": best_ids[filled],
                "estimate": best_dists[filled],
            }

        routed_queries = self.routes(self.queries, probes, INITIAL_PROBE_FRACTION)
        candidates = visit(
            self.codes,
            routed_queries,
            select_candidates,
            "query_id long, vec_id long, estimate double",
            BLOCK_ROWS,
        )
        return top_per_group(
            candidates, ["query_id"], ["estimate", "vec_id"], n_candidates
        ).select(*_PAIR_KEY)

    def survivors(
        self, queries: DataFrame, probes: Mapping[int, int], confidence: float
    ) -> DataFrame:
        """Pair each query with the probed vectors whose distance lower bound is within its ``limit``."""
        quantizers = self.index.quantizers

        def filter_candidates(block: pa.Table, query_batch: pa.Table) -> Columns:
            # Add a small tolerance, because the bound has no margin for a vector exactly at its centroid.
            sq_thresholds = np.square(
                query_batch["limit"].fill_null(np.inf).to_numpy()
            ) * (1 + 1e-9)
            query_ids = query_batch["vec_id"].to_numpy()
            pairs = [np.zeros((2, 0), np.int64)]
            for rows, vec_ids, lower_bounds in _probe(
                quantizers, block, query_batch, confidence
            ):
                query_idx, vec_idx = np.nonzero(
                    (lower_bounds <= sq_thresholds[rows, None])
                    & (lower_bounds < np.inf)
                )
                pairs.append(np.stack([query_ids[rows[query_idx]], vec_ids[vec_idx]]))
            return dict(zip(_PAIR_KEY, np.hstack(pairs)))

        return visit(
            self.codes,
            self.routes(queries, probes),
            filter_candidates,
            "query_id long, vec_id long",
            BLOCK_ROWS,
        )

    def _nearest_of(self, pairs: DataFrame) -> DataFrame:
        """Rerank candidate pairs by exact distance on the original vectors, keeping the top ``count`` per query."""
        candidates = spread_join(
            pairs, self.index.entries.select("vec_id", "embedding"), "vec_id"
        )
        vector_pairs = spread_join(
            candidates, self.queries.toDF("query_id", "wanted"), "query_id"
        )
        diffs = F.zip_with(
            "embedding", "wanted", lambda a, b: a.cast("double") - b.cast("double")
        )
        distance = F.sqrt(
            F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
        )
        top_k = top_per_group(
            vector_pairs.select(*_PAIR_KEY, distance.alias("score")),
            ["query_id"],
            ["score", "vec_id"],
            self.count,
        )
        return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _smallest_k_indices(
    values: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``count`` smallest finite values in each row."""
    columns = np.argpartition(values, min(count, values.shape[1]) - 1)[:, :count]
    rows, positions = np.nonzero(np.take_along_axis(values, columns, axis=1) < np.inf)
    return rows, columns[rows, positions]


def _probe(
    quantizers: Quantizers, block: pa.Table, query_batch: pa.Table, confidence: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each cell, yield batches of ``(probing query rows, vector ids, estimated squared distances)``.

    The estimate between a query and its own id is set to infinity to exclude self-matches.
    """
    query_ids = query_batch["vec_id"].to_numpy()
    sq_radii = query_batch["reach"].to_numpy()
    for dim, rows, points in _group_by_dimension(query_batch["embedding"]):
        quantizer = quantizers[dim]
        centroid_idx = block["cell"].to_numpy() - quantizer.first_cell
        entries = block.filter(
            (centroid_idx >= 0) & (centroid_idx < len(quantizer.centres))
        ).sort_by("cell")
        vec_ids, norms, alignments = (
            entries[name].to_numpy() for name in ("vec_id", "length", "alignment")
        )
        codes = np.frombuffer(
            b"".join(as_bytes(entries["code"].combine_chunks())), np.uint8
        )
        unpacked = quantizer.unpack(
            codes.reshape(-1, quantizer.bits // 8), norms, alignments, confidence
        )

        cells, starts, counts = np.unique(
            entries["cell"].to_numpy(), return_index=True, return_counts=True
        )
        # Add a tolerance, because the same distances were rounded differently when the queries were routed.
        padded_sq_radii = sq_radii[rows] + 1e-12 * (
            np.abs(sq_radii[rows]) + np.square(points).sum(axis=1)
        )
        is_probed = (
            squared_distances(quantizer.centres[cells - quantizer.first_cell], points)
            <= padded_sq_radii
        )
        for cell, cell_slice, query_idx in zip(
            cells, map(slice, starts, starts + counts), map(np.flatnonzero, is_probed)
        ):
            for batch in row_slices(len(query_idx), cell_slice.stop - cell_slice.start):
                query_rows = rows[query_idx[batch]]
                estimates = quantizer.estimate(
                    points[query_idx[batch]], cell, unpacked[cell_slice]
                )
                estimates[query_ids[query_rows, None] == vec_ids[cell_slice]] = np.inf
                yield query_rows, vec_ids[cell_slice], estimates
