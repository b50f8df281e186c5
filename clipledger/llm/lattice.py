"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from numpy.lib.stride_tricks import sliding_window_view

from clipledger.llm.batches import (
    as_bytes,
    byte_lengths,
    positions_in_runs,
    chunk_slices,
)

# Bytes of text whose edges are held in memory at once. Edges take about 300 bytes per input byte, and up to five
# times that in runs of a repeated character, where a piece of every length ends at every byte.
BATCH_BYTES = 2**16

# Spans longer than LONG_STRETCH bytes are processed individually, one window at a time.
LONG_STRETCH, WINDOW_BYTES = 512, 2**13


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as UTF-8 bytes, indexed by a trie of the reversed pieces. A space marks the start of a word."""

    pieces: list[bytes]
    prior: np.ndarray  # per piece: probability derived from the vocabulary's scores
    branches: (
        pd.Index
    )  # ``256 * node + byte`` at index n leads to node n + 1; the root is node 0
    piece_at: np.ndarray  # per node: piece ID, or -1 for a non-terminal node
    joins: np.ndarray  # per byte pair: whether the bytes are adjacent in any piece

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> Vocabulary:
        """Build a vocabulary from positive piece weights, adding missing single bytes so any text can be segmented."""
        weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        ) | dict(weights)
        branches: dict[int, int] = {}
        terminal_nodes = []
        adjacency = np.zeros((256, 256), bool)
        for piece in weights:
            for pair in pairwise(piece):
                adjacency[pair] = True
            node = 0
            for byte in reversed(piece):
                node = branches.setdefault(256 * node + byte, len(branches) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(branches) + 1, -1)
        piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        prior = np.array(list(weights.values()))
        return cls(
            list(weights),
            prior / prior.sum(),
            pd.Index(list(branches)),
            piece_at,
            adjacency,
        )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are only ranks,
        so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [
            n
            for n in range(len(model))
            if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
        ]
        scores = np.array(model.get_score(ids))
        are_ranks = np.array_equal(scores, np.round(scores))
        probabilities = (
            1 / (10 + np.argsort(np.argsort(-scores, kind="stable")))
            if are_ranks
            else np.exp(scores)
        )
        weights: dict[bytes, float] = defaultdict(float)
        for piece, probability in zip(model.id_to_piece(ids), probabilities):
            weights[
                piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            ] += probability
        return cls.of(weights)

    @cached_property
    def longest(self) -> int:
        """The maximum piece length in bytes."""
        return max(map(len, self.pieces))

    def occurrences(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, end offsets, piece IDs) for the pieces that end at ``ends`` and fit within ``max_lengths``."""
        nodes = np.zeros(len(ends), np.int64)
        for length in count(1):
            nodes = self.branches.get_indexer(256 * nodes + data[ends - length + 1]) + 1
            pieces = self.piece_at[nodes]
            yield length, ends[pieces >= 0], pieces[pieces >= 0]
            is_active = (max_lengths > length) & (nodes > 0)
            if not is_active.any():
                return
            ends = ends[is_active]
            max_lengths = max_lengths[is_active]
            nodes = nodes[is_active]


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space.

    Two bytes that are not adjacent in any piece force a boundary in every segmentation, so words are split
    there into independent spans whose probabilities multiply. Spans stay short even in scripts without
    whitespace, but a run of one repeated character is a single span of unbounded length.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        lengths = byte_lengths(words).astype(np.int64) + 1
        data = np.frombuffer(b" " + b" ".join(as_bytes(words)), np.uint8)
        is_boundary = np.concatenate(
            [[True], ~vocabulary.joins[data[:-1], data[1:]], [True]]
        )
        self._word_ends = np.cumsum(lengths)
        is_boundary[self._word_ends] = True
        self._vocabulary = vocabulary
        self._data = data
        self._bounds = np.flatnonzero(is_boundary)

    def _parts(self) -> Iterator[tuple[_SpanBatch | _WindowedSpan, np.ndarray]]:
        """Yield batches of spans along with each span's word index."""
        span_lengths = np.diff(self._bounds)
        for chunk in chunk_slices(span_lengths, BATCH_BYTES):
            starts = self._bounds[chunk]
            lengths = span_lengths[chunk]
            word_idx = np.searchsorted(self._word_ends, starts, side="right")
            is_short = lengths <= LONG_STRETCH
            if is_short.any():
                data = self._data[starts[0] : self._bounds[chunk.stop]][
                    np.repeat(is_short, lengths)
                ]
                yield _SpanBatch(self._vocabulary, data, lengths[is_short]), word_idx[
                    is_short
                ]
            for i in np.flatnonzero(~is_short):
                yield _WindowedSpan(
                    self._vocabulary, self._data[starts[i] :][: lengths[i]]
                ), word_idx[[i]]

    def log_probabilities(self, piece_scores: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all segmentations."""
        totals = np.zeros(len(self._word_ends))
        for spans, word_idx in self._parts():
            np.add.at(totals, word_idx, spans.log_probabilities(piece_scores))
        return totals

    def expected_counts(
        self, piece_scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        return sum(
            spans.expected_counts(piece_scores, word_counts[word_idx])
            for spans, word_idx in self._parts()
        )


class _SpanBatch:
    """Vectorised forward-backward over a batch of consecutive byte spans.

    State n follows the n-th byte, and state 0 is the start of every span. An edge is an occurrence
    of a piece. Edges are grouped by their end offset within the span, so each recursion step
    advances all spans at once.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray):
        depths = positions_in_runs(lengths) + 1
        edges = [
            ((ends + 1 - length) * (depths[ends] > length), ends + 1, pieces)
            for length, ends, pieces in vocabulary.occurrences(
                data, np.arange(len(data)), depths
            )
        ]
        origins, targets, pieces = map(np.concatenate, zip(*edges))
        order = np.argsort(
            depths[targets - 1] * (len(data) + 1) + targets, kind="stable"
        )
        self.origins = origins[order]
        self.targets = targets[order]
        self.pieces = pieces[order]
        self.ends = np.cumsum(lengths)
        self._first_edges = np.flatnonzero(np.diff(self.targets, prepend=0))
        self._state_steps = np.cumsum(np.bincount(depths))
        self._edge_steps = np.append(self._first_edges, len(order))[
            self._state_steps
        ].tolist()

    def _forward(self, edge_scores: np.ndarray) -> np.ndarray:
        """Return each state's forward score: the log of the total probability of all paths to it."""
        states = self.targets[self._first_edges]
        log_alpha = np.zeros(len(states) + 1)
        for (first, last), (start, end) in zip(
            pairwise(self._state_steps.tolist()), pairwise(self._edge_steps)
        ):
            path_scores = log_alpha[self.origins[start:end]] + edge_scores[start:end]
            log_alpha[states[first:last]] = np.logaddexp.reduceat(
                path_scores, self._first_edges[first:last] - start
            )
        return log_alpha

    def log_probabilities(self, piece_scores: np.ndarray) -> np.ndarray:
        """Return each span's log probability, which is the forward score of its final state."""
        return self._forward(piece_scores[self.pieces])[self.ends]

    def expected_counts(
        self, piece_scores: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by propagating each span's count backward from its final state."""
        edge_scores = piece_scores[self.pieces]
        log_alpha = self._forward(edge_scores)
        edge_counts = np.exp(
            log_alpha[self.origins] + edge_scores - log_alpha[self.targets]
        )
        state_counts = np.zeros_like(log_alpha)
        state_counts[self.ends] = counts
        for end, start in pairwise(reversed(self._edge_steps)):
            edge_counts[start:end] *= state_counts[self.targets[start:end]]
            state_counts[self.origins[start:end]] += edge_counts[start:end]
        return np.bincount(self.pieces, edge_counts, len(piece_scores))


class _WindowedSpan:
    """Forward-backward over one span of any length, holding only one window's edges in memory at a time.

    No edge is longer than the longest piece, so only that many states carry over a window boundary.
    Within a window, matrix row n holds the edges that end at the n-th byte, ordered by ascending origin.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray):
        self._vocabulary = vocabulary
        self._data = data
        self._reach = vocabulary.longest
        self._window_starts = range(0, len(data), WINDOW_BYTES)

    def _forward(
        self, start: int, checkpoint: np.ndarray, piece_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a window's edge piece IDs (-1 if none), edge scores and forward scores prefixed by ``checkpoint``."""
        ends = np.arange(start, min(start + WINDOW_BYTES, len(self._data)))
        max_len = self._reach
        pieces = np.full((len(ends), max_len), -1)
        for length, match_ends, piece_ids in self._vocabulary.occurrences(
            self._data, ends, ends + 1
        ):
            pieces[match_ends - start, max_len - length] = piece_ids
        scores = np.append(piece_scores, -np.inf)[pieces]
        log_alpha = np.append(checkpoint, np.zeros(len(ends)))
        for row, edge_scores in enumerate(scores):
            log_alpha[row + max_len] = np.logaddexp.reduce(
                log_alpha[row : row + max_len] + edge_scores
            )
        return pieces, scores, log_alpha

    def _borders(self, piece_scores: np.ndarray) -> list[np.ndarray]:
        """Return checkpoints of the trailing forward scores before each window and at the end of the span."""
        checkpoints = [np.append(np.full(self._reach - 1, -np.inf), 0.0)]
        for start in self._window_starts:
            checkpoints.append(
                self._forward(start, checkpoints[-1], piece_scores)[2][
                    -self._reach :
                ].copy()
            )
        return checkpoints

    def log_probabilities(self, piece_scores: np.ndarray) -> np.ndarray:
        """Return the span's log probability, which is the forward score of its final state."""
        return self._borders(piece_scores)[-1][-1:]

    def expected_counts(
        self, piece_scores: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts in a backward pass, recomputing each window from its checkpoint."""
        max_len = self._reach
        totals = np.zeros(len(piece_scores))
        state_counts = np.append(np.zeros(max_len - 1), counts)
        for start, checkpoint in reversed(
            list(zip(self._window_starts, self._borders(piece_scores)))
        ):
            pieces, scores, log_alpha = self._forward(start, checkpoint, piece_scores)
            probs = np.exp(
                sliding_window_view(log_alpha[:-1], max_len)
                + scores
                - log_alpha[max_len:, None]
            )
            # Log magnitudes grow large in long spans, so renormalise to keep rounding errors from accumulating.
            probs /= probs.sum(axis=1, keepdims=True)
            state_counts = np.append(np.zeros(len(probs)), state_counts[:max_len])
            for row in reversed(range(len(probs))):
                state_counts[row : row + max_len] += (
                    probs[row] * state_counts[row + max_len]
                )
            totals += np.bincount(
                pieces[pieces >= 0],
                (probs * state_counts[max_len:, None])[pieces >= 0],
                len(totals),
            )
        return totals
