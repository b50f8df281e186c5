"""Cover trees (Beygelzimer, Kakade and Langford, 2006) and dual-tree maximum inner product search.

A node is a ball centred on one of its points. Its children form a net of its points at the next smaller
scale: they cover the points within that scale, are more than that far apart, and the first shares the node's
centre. For a query within ``s`` of ``p`` and a vector within ``t`` of ``q``, the inner product is at
most ``p.q + s|q| + t|p| + s t`` (Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search", 2014). A pair
of nodes is pruned if this bound is below the lowest k-th best score among the query node's queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np

from clipledger.llm.batches import concat_ranges
from clipledger.llm.vector_blocks import row_slices

# Ratio between consecutive scales. It is below the textbook value of 2 to reduce fan-out in high dimensions.
BASE = 1.3

# Nodes with at most ``LEAF_POINTS`` points are not split. One matrix product bounds up to ``SIBLINGS_AT_ONCE`` nodes.
LEAF_POINTS, SIBLINGS_AT_ONCE = 32, 256

# Radii are padded by this fraction of (centre norm + radius), which far exceeds the rounding error of a bound.
EPSILON = 1e-9

MAX_SCORE = 2**63 - 1
NO_SCORE = -MAX_SCORE - 1


def net(
    points: np.ndarray, scale: float, max_centres: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Select centres farthest-first from row 0 until all points are within ``scale`` of one, up to ``max_centres``.

    Returns the row indices of the centres and, for each point, the index of its nearest centre in that array.
    """
    offsets = points - points[0]
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    centres = [0]
    labels = np.zeros(len(points), np.int64)
    min_sq_dists = sq_norms.copy()
    while (
        min_sq_dists[farthest := min_sq_dists.argmax()] > scale**2
        and len(centres) != max_centres
    ):
        sq_dists = sq_norms + sq_norms[farthest] - 2 * (offsets @ offsets[farthest])
        sq_dists[farthest] = -np.inf
        labels[sq_dists < min_sq_dists] = len(centres)
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
        centres.append(farthest)
    return np.array(centres), labels


@dataclass(frozen=True)
class BoundingBalls:
    """Balls stored as two matrices, so that one matrix product bounds the inner products of many pairs of balls."""

    as_queries: np.ndarray
    as_vectors: np.ndarray

    @classmethod
    def around(cls, centres: np.ndarray, radii: np.ndarray | float) -> BoundingBalls:
        """Build one ball per centre."""
        norms = np.linalg.norm(centres, axis=1)
        radii = radii + EPSILON * (norms + radii)
        return cls(
            np.column_stack([centres, radii, norms]),
            np.column_stack([centres, norms + radii, radii]),
        )

    def bounds(
        self,
        query_rows: np.ndarray | slice,
        vectors: BoundingBalls,
        vector_rows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return an upper bound on the score for each pair of a ``query_rows`` ball and a ``vector_rows`` ball."""
        return np.maximum(
            self.as_queries[query_rows] @ vectors.as_vectors[vector_rows].T, -MAX_SCORE
        )


@dataclass(frozen=True)
class CoverTree:
    """Integer points and their ids, ordered so that each node is a contiguous range starting with its centre."""

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray  # indexed by node; the root is node 0
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray
    balls: BoundingBalls

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        """Build a tree over one or more points."""
        coords = points.astype(float)
        order = np.arange(len(points))
        # Every internal node has at least two children, so there are fewer than 2n nodes.
        starts, sizes, first_children, child_counts = np.zeros(
            (4, 2 * len(points)), np.int64
        )
        radii = np.zeros(2 * len(points))
        sizes[0], radii[0] = (
            len(points),
            np.linalg.norm(coords - coords[0], axis=1).max(),
        )
        node_count, stack = 1, [0]
        while stack:
            node = stack.pop()
            if sizes[node] <= LEAF_POINTS or radii[node] == 0:
                continue
            members = order[starts[node] : starts[node] + sizes[node]]
            node_coords = coords[members]
            centres, labels = net(
                node_coords, BASE ** (ceil(log(radii[node], BASE) - EPSILON) - 1)
            )
            children = node_count + np.arange(len(centres))
            first_children[node], child_counts[node], node_count = (
                node_count,
                len(centres),
                node_count + len(centres),
            )
            sizes[children] = np.bincount(labels)
            starts[children] = (
                starts[node] + np.cumsum(sizes[children]) - sizes[children]
            )
            np.maximum.at(
                radii,
                children[labels],
                np.linalg.norm(node_coords - node_coords[centres[labels]], axis=1),
            )
            members[:] = members[
                np.lexsort((centres[labels] != np.arange(len(members)), labels))
            ]
            stack += children[sizes[children] > LEAF_POINTS].tolist()
        node_columns = [
            column[:node_count]
            for column in (starts, sizes, radii, first_children, child_counts)
        ]
        balls = BoundingBalls.around(
            coords[order[starts[:node_count]]], radii[:node_count]
        )
        return cls(ids[order], points[order], *node_columns, balls)

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of all points in the given nodes."""
        return concat_ranges(self.starts[nodes], self.sizes[nodes])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all the given nodes."""
        return concat_ranges(self.first_children[nodes], self.child_counts[nodes])


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clipped to +/- ``MAX_SCORE``. Use float64 when it cannot lose precision."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, -MAX_SCORE, MAX_SCORE
    ).astype(np.int64)


class DualTreeSearch:
    """Search a vector tree for the top ``count`` matches of each point in a query tree, excluding its own id.

    ``floors`` holds each query's minimum score, in query tree order. After ``run``, ``scores`` and ``found``
    hold each query's results by descending score, with ties broken by id. Unfilled slots score ``NO_SCORE``.
    """

    def __init__(
        self, queries: CoverTree, vectors: CoverTree, count: int, floors: np.ndarray
    ):
        self.queries = queries
        self.vectors = vectors
        self.floors = floors.copy()
        self.scores = np.full((len(queries.ids), count), NO_SCORE)
        self.found = np.zeros_like(self.scores)
        self.products_computed = 0

    def run(self) -> DualTreeSearch:
        """Traverse both trees together, depth first."""
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            stack += self._step(*stack.pop())
        return self

    def _step(
        self, groups: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Prune (query node, vector node) pairs, score the leaves and yield the child pairs, most promising last."""
        queries, vectors = self.queries, self.vectors
        bounds = queries.balls.bounds(groups, vectors.balls, nodes)
        is_candidate = bounds >= self._worst_floors(groups)[:, None]

        # Descend first on the side with the larger radius.
        should_split = (queries.child_counts[groups] > 0) & (
            queries.radii[groups] > vectors.radii[nodes].max()
        )
        if (split_pairs := is_candidate & should_split[:, None]).any():
            yield queries.children(groups[split_pairs.any(axis=1)]), nodes[
                split_pairs.any(axis=0)
            ]
        is_candidate[should_split] = False

        is_leaf = vectors.child_counts[nodes] == 0
        if (leaf_pairs := is_candidate & is_leaf).any():
            self._score(
                queries.rows(groups[leaf_pairs.any(axis=1)]),
                vectors.rows(nodes[leaf_pairs.any(axis=0)]),
            )
        internal_nodes = nodes[~is_leaf]
        is_candidate = is_candidate[:, ~is_leaf]
        bounds = bounds[:, ~is_leaf]
        is_best = bounds == bounds.max(axis=1, keepdims=True, initial=-np.inf)
        for mask in (is_candidate & ~is_best, is_candidate & is_best):
            for index in np.flatnonzero(mask.any(axis=0)):
                children = vectors.children(internal_nodes[[index]])
                for siblings in np.array_split(
                    children, ceil(len(children) / SIBLINGS_AT_ONCE)
                ):
                    yield groups[mask[:, index]], siblings

    def _worst_floors(self, groups: np.ndarray) -> np.ndarray:
        sizes = self.queries.sizes[groups]
        return np.minimum.reduceat(
            self.floors[self.queries.rows(groups)], np.cumsum(sizes) - sizes
        )

    def _score(self, query_rows: np.ndarray, vector_rows: np.ndarray) -> None:
        vector_rows = vector_rows[np.argsort(self.vectors.ids[vector_rows])]
        ids = self.vectors.ids[vector_rows]
        points = self.vectors.points[vector_rows]
        self.products_computed += len(query_rows) * len(ids)
        for chunk in row_slices(len(query_rows), len(ids)):
            rows = query_rows[chunk]
            products = _exact_inner_products(self.queries.points[rows], points)
            products[
                (products < self.floors[rows, None])
                | (self.queries.ids[rows, None] == ids)
            ] = NO_SCORE
            has_candidates = products.max(axis=1) > NO_SCORE
            self._merge(rows[has_candidates], products[has_candidates], ids)

    def _merge(self, rows: np.ndarray, products: np.ndarray, ids: np.ndarray) -> None:
        """Merge ``products`` into the top-k results. ``ids`` must be ascending so that ties go to the lowest id."""
        count = self.scores.shape[1]
        row_indices = np.arange(len(rows))
        scores = [self.scores[rows]]
        match_ids = [self.found[rows]]
        for _ in range(min(count, len(ids))):
            best = products.argmax(axis=1)
            scores.append(products[row_indices, best])
            match_ids.append(ids[best])
            products[row_indices, best] = NO_SCORE
        scores = np.column_stack(scores)
        match_ids = np.column_stack(match_ids)
        top_k = row_indices[:, None], np.lexsort((match_ids, ~scores))[:, :count]
        self.scores[rows], self.found[rows] = scores[top_k], match_ids[top_k]
        self.floors[rows] = np.maximum(self.floors[rows], self.scores[rows, -1])
