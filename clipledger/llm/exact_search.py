"""Exact maximum inner product search over integer vectors, using dual-tree traversal of cover trees.

The trees share their top level: a single net built from a bounded sample of both queries and vectors.
Spark assigns each vector to the cell with the nearest centre and computes each cell's covering radius. Below
that level, each task indexes one block of vectors and the queries routed to it, then traverses both trees.

The first pass searches about one block of each query's most promising cell. The k-th score found is a lower
bound (``floor``), and the second pass searches only cells whose bounding ball can reach it. Pruning depends on the
data: with vectors spread uniformly over many dimensions, nothing is pruned and every query searches every block.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.llm.batches import Columns
from clipledger.llm.cover_tree import (
    NO_SCORE,
    BoundingBalls,
    CoverTree,
    DualTreeSearch,
    net,
)
from clipledger.llm.documents import deterministic_uniform
from clipledger.llm.vector_blocks import (
    BlockLayout,
    as_matrix,
    is_valid_vector,
    deduplicate_vectors,
    row_slices,
    visit,
    with_computed_columns,
)
from clipledger.plans.scratch import materialize, materialize_with_metric, release
from clipledger.plans.top import top_per_group

# Number of vectors, and of queries, that a task indexes at a time.
BLOCK_ROWS = 4096

# The top level has several cells per block and is built from a sample of at most 32 MB.
CELLS_PER_BLOCK, MAX_CELLS = 8, 2**13
SAMPLED_PER_CELL = 8
MAX_SAMPLED_COMPONENTS = 2**22


def quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, quantizing each component x to ``floor(scale * x)`` clamped to a long.

    Drops rows with a null id, a null vector, or a null or non-finite component.
    """
    components = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    return vectors.where(is_valid_vector()).select(
        "vec_id", components.alias("embedding")
    )


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, count: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``count`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize_vectors``. A query never matches its own id, and
    matches all other vectors if there are fewer than ``count``. Ties are broken by the smaller id. Duplicate ids
    are resolved by keeping the smallest vector. Zero vectors are included, and shorter vectors are zero-padded.
    Scores that overflow a long are clamped to its range, where they tie.
    """
    if count < 1:
        raise ValueError("ask for at least one result per query")
    shape = F.struct(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0)))
    # Identical vectors always tie, so only the lowest ids can be returned. Keep one extra in case of a self-match.
    eligible_vectors = top_per_group(
        deduplicate_vectors(vectors), ["embedding"], ["vec_id"], count + 1
    ).drop("place")
    vectors, (vector_count, vector_dim) = materialize_with_metric(
        eligible_vectors, shape
    )
    queries, (query_count, query_dim) = materialize_with_metric(
        deduplicate_vectors(queries), shape
    )

    dim = max(vector_dim, query_dim, 1)
    cell_count = min(CELLS_PER_BLOCK * ceil(vector_count / block_rows), MAX_CELLS)
    fraction = min(SAMPLED_PER_CELL * cell_count, MAX_SAMPLED_COMPONENTS / dim) / max(
        vector_count + query_count, 1
    )
    sample = (
        vectors.union(queries)
        .where(deterministic_uniform("net", 0, "vec_id") < fraction)
        .toArrow()
        .sort_by("vec_id")
    )
    points = as_matrix(sample["embedding"], dim) if len(sample) else np.zeros((1, dim))
    index = _CellIndex(vectors, points[net(points, 0, cell_count)[0]], block_rows)
    release(vectors)

    initial_matches = index.search(index.first_visits(queries, count), count)
    lower_bound = F.get(
        F.sort_array(F.collect_list("score"), asc=False), count - 1
    ).alias("floor")
    lower_bounds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        lower_bound
    )
    matches = index.search(
        index.visits_within_reach(queries.join(lower_bounds, "vec_id", "left")), count
    )
    top_matches = top_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], count
    )
    return top_matches.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


class _CellIndex:
    """Top level of the vector tree: one bounding ball per centre, with the vectors partitioned into blocks."""

    def __init__(self, vectors: DataFrame, centres: np.ndarray, block_rows: int):
        half_sq_norms = np.square(centres).sum(axis=1) / 2

        def assign_cells(batch: pa.RecordBatch) -> Columns:
            points = as_matrix(batch["embedding"], centres.shape[1])
            slice_scores = (
                points[rows] @ centres.T - half_sq_norms
                for rows in row_slices(len(points), len(centres))
            )
            cells = np.concatenate([scores.argmax(axis=1) for scores in slice_scores])
            return {
                "cell": cells,
                "distance": np.linalg.norm(points - centres[cells], axis=1),
            }

        assigned = materialize(
            with_computed_columns(vectors, assign_cells, "cell long, distance double")
        )
        cell_ids, counts, max_distances = (
            assigned.groupBy("cell")
            .agg(F.count("*"), F.max("distance"))
            .toArrow()
            .columns
        )
        sizes = np.zeros(len(centres), np.int64)
        self.radii = np.zeros(len(centres))
        sizes[cell_ids.to_numpy()], self.radii[cell_ids.to_numpy()] = (
            counts.to_numpy(),
            max_distances.to_numpy(),
        )
        self.centres = centres
        self.layout = BlockLayout(sizes, block_rows)
        self.placed = self.layout.place(assigned).select("block", "vec_id", "embedding")

    def first_visits(self, queries: DataFrame, count: int) -> DataFrame:
        """Route each query, with a null ``floor``, to more than ``count`` vectors in the cells with top-scoring centres."""
        centres, layout = self.centres, self.layout

        def route_queries(batch: pa.RecordBatch) -> Columns:
            points = as_matrix(batch["embedding"], centres.shape[1])
            blocks = []
            for point, random_value in zip(points, batch["draw"].to_numpy()):
                ranked_cells = np.argsort(-(centres @ point))
                blocks.append(
                    layout.blocks_of(
                        ranked_cells[: layout.holding(ranked_cells, count)],
                        random_value,
                    )
                )
            return {"blocks": blocks}

        initial_queries = queries.withColumns(
            {
                "draw": deterministic_uniform("visit", 0, "vec_id"),
                "floor": F.lit(None).cast("long"),
            }
        )
        return with_computed_columns(
            initial_queries, route_queries, "blocks array<long>"
        ).drop("draw")

    def visits_within_reach(self, queries: DataFrame) -> DataFrame:
        """Route each query to every block of the cells whose score upper bound is at least its ``floor``."""
        cell_balls = BoundingBalls.around(self.centres, self.radii)
        layout = self.layout
        dim = self.centres.shape[1]

        def route_queries(batch: pa.RecordBatch) -> Columns:
            query_balls = BoundingBalls.around(as_matrix(batch["embedding"], dim), 0.0)
            lower_bounds = batch["floor"].fill_null(NO_SCORE).to_numpy()
            slices = row_slices(len(batch), len(layout.sizes))
            cell_masks = (
                query_balls.bounds(rows, cell_balls) >= lower_bounds[rows, None]
                for rows in slices
            )
            return {
                "blocks": [
                    layout.blocks_of(np.flatnonzero(row))
                    for mask in cell_masks
                    for row in mask
                ]
            }

        return with_computed_columns(queries, route_queries, "blocks array<long>")

    def search(self, routed_queries: DataFrame, count: int) -> DataFrame:
        """Return the top ``count`` matches per query and block that score at least the query's ``floor``."""
        dim = self.centres.shape[1]

        def search_block(block: pa.Table, block_queries: pa.Table) -> Columns:
            vector_tree, query_tree = (
                CoverTree.build(
                    table["vec_id"].to_numpy(),
                    as_matrix(table["embedding"], dim, np.int64),
                )
                for table in (block, block_queries)
            )
            tree_order = np.searchsorted(
                block_queries["vec_id"].to_numpy(), query_tree.ids
            )
            lower_bounds = (
                block_queries["floor"].fill_null(NO_SCORE).to_numpy()[tree_order]
            )
            top_k = DualTreeSearch(query_tree, vector_tree, count, lower_bounds).run()
            hits = np.nonzero(top_k.scores > NO_SCORE)
            return {
                "query_id": query_tree.ids[hits[0]],
                "vec_id": top_k.found[hits],
                "score": top_k.scores[hits],
            }

        return visit(
            self.placed,
            routed_queries,
            search_block,
            "query_id long, vec_id long, score long",
            self.layout.block_rows,
        )
