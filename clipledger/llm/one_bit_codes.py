"""One-bit quantization of randomly rotated residuals from cell centroids (Gao and Long, "RaBitQ", 2024).

A vector's residual from its centroid is normalized and randomly rotated, and the sign bits form its code.
Together with two scalars (the residual norm and the alignment between the signs and the rotated residual),
the code gives an unbiased estimate of any inner product and a bound on the error.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from hashlib import shake_128
from math import ceil, sqrt

import numpy as np

from clipledger.llm.vector_blocks import row_slices

POWER_STEPS = 8
LLOYD_STEPS = 4
ROTATION_ROUNDS = 3


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances using a matrix product, which loses some precision."""
    sq_dists = points @ (-2 * other_points.T)
    sq_dists += np.square(other_points).sum(axis=1)
    sq_dists += np.square(points).sum(axis=1, keepdims=True)
    return sq_dists


def nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point. ``points`` must not be empty."""
    batches = row_slices(len(points), len(centroids))
    return np.concatenate(
        [
            squared_distances(points[batch], centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def _init_balanced_centres(points: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Return centroids of equal-sized groups by recursively bisecting along the direction of greatest spread."""
    mean = points.mean(axis=0)
    if min(n_cells, len(points)) == 1:
        return [mean]
    residuals = points - mean
    projections = residuals @ residuals[0]
    for _ in range(POWER_STEPS):
        projections = residuals @ (np.sign(projections) @ residuals)
    halves = np.split(
        points[np.argsort(projections)],
        [max(len(points) * (n_cells // 2) // n_cells, 1)],
    )
    return _init_balanced_centres(halves[0], n_cells // 2) + _init_balanced_centres(
        halves[1], n_cells - n_cells // 2
    )


def fit_centres(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Run k-means on the distinct rows of a sample. Nearby centroids get nearby indices.

    Initialization uses equal-sized cells. With random rows, a few cells would be oversized in high dimensions.
    """
    sample = np.unique(sample, axis=0)
    centroids = np.array(_init_balanced_centres(sample, n_cells))
    for _ in range(LLOYD_STEPS):
        labels = nearest_centres(sample, centroids)
        sizes = np.bincount(labels)
        sizes = sizes[sizes > 0]
        centroids = (
            np.add.reduceat(
                sample[np.argsort(labels, kind="stable")], np.cumsum(sizes) - sizes
            )
            / sizes[:, None]
        )
    return centroids


def _hartley_transform(rows: np.ndarray) -> np.ndarray:
    """Apply the discrete Hartley transform, which is orthogonal, mixes all components and is its own inverse."""
    spectrum = np.fft.fft(rows, norm="ortho")
    return spectrum.real - spectrum.imag


@dataclass(frozen=True)
class Quantizer:
    """The cell centroids and random rotation for vectors of a given dimension.

    The rotation alternates random sign flips with a fast transform (after Ailon and Chazelle, 2006), so it needs
    no matrix. Codes have one bit per dimension, with a minimum of ``min_bits``, rounded up to a multiple of 64.
    """

    centres: np.ndarray
    first_cell: int
    min_bits: int
    seed: int

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return 64 * ceil(max(self.centres.shape[1], self.min_bits) / 64)

    @cached_property
    def _flips(self) -> np.ndarray:
        random_bytes = np.frombuffer(
            shake_128(str(self.seed).encode()).digest(ROTATION_ROUNDS * self.bits // 8),
            np.uint8,
        )
        return (
            np.unpackbits(random_bytes).reshape(ROTATION_ROUNDS, -1).astype(np.float32)
            * 2
            - 1
        )

    def encode(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's ``cell``, bit-packed ``code``, residual ``length`` and ``alignment``."""
        cells = nearest_centres(vectors, self.centres)
        residuals = vectors - self.centres[cells]
        norms = np.linalg.norm(residuals, axis=1)
        rotated = np.zeros((len(vectors), self.bits), np.float32)
        rotated[:, : vectors.shape[1]] = (
            residuals / np.where(norms > 0, norms, 1)[:, None]
        )
        for sign_flips in self._flips:
            rotated = _hartley_transform(rotated * sign_flips)
        alignments = np.where(
            norms > 0, np.abs(rotated).sum(axis=1, dtype=float) / sqrt(self.bits), 1
        )
        codes = np.packbits(rotated > 0, axis=1)
        return {
            "cell": self.first_cell + cells,
            "code": codes,
            "length": norms,
            "alignment": alignments,
        }

    def unpack(
        self,
        codes: np.ndarray,
        norms: np.ndarray,
        alignments: np.ndarray,
        confidence: float,
    ) -> np.ndarray:
        """Unpack codes into coefficient rows for ``estimate``, lowering its result by ``confidence`` standard errors.

        The inverse rotation is applied once here, so an estimate costs one multiplication per dimension, not per bit.
        """
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        for sign_flips in self._flips[::-1]:
            signs = _hartley_transform(signs) * sign_flips
        residuals = (
            signs[:, : self.centres.shape[1]]
            * (norms / alignments / sqrt(self.bits))[:, None]
        )
        std_errors = norms * np.sqrt(
            np.maximum(alignments**-2 - 1, 0) / (self.bits - 1)
        )
        return np.column_stack(
            [
                -2 * residuals,
                -2 * confidence * std_errors,
                np.ones(len(codes)),
                norms**2,
            ]
        )

    def estimate(
        self, queries: np.ndarray, cell: int, unpacked: np.ndarray
    ) -> np.ndarray:
        """Estimate squared distances between queries and vectors in a cell from their unpacked codes."""
        residuals = queries - self.centres[cell - self.first_cell]
        sq_norms = np.einsum("ij,ij->i", residuals, residuals)
        return (
            np.column_stack(
                [residuals, np.sqrt(sq_norms), sq_norms, np.ones(len(queries))]
            )
            @ unpacked.T
        )
