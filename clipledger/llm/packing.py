"""Pack tokenized documents into fixed-size sequences using the minimum bin slack heuristic.

A document is split only if it exceeds the sequence capacity. Sequences are planned from a histogram
of piece lengths, which has at most one entry per possible length regardless of corpus size: each
sequence starts with the longest remaining piece, and a subset-sum search fills it as far as possible
(Gupta and Ho, 1999; Fleszar and Hindi, 2002). Pieces are then joined with the plan to get their positions.
"""

import re
import struct
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clipledger.llm.batches import (
    Columns,
    EncodedWords,
    byte_lengths,
    map_chunks,
    positions_in_runs,
)
from clipledger.llm.documents import select_texts, deterministic_uniform
from clipledger.llm.ranking import rank_by_range_buckets
from clipledger.plans.scratch import materialize

TOKEN_DTYPE = np.dtype("<u4")

# Limits of the per-task word cache: number of entries, and total size (word characters plus token id bytes).
REMEMBERED_WORDS, REMEMBERED_SIZE = 500_000, 2**24

# Most words are Latin letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(0xC0, 0x100)])))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([!-&(-/:;=?@]*)")

_POSITION_COLUMNS = ["sequence_id", "offset"]
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


class _CachingEncoder(dict):
    """Encodes texts as token ids. The mapping is a lazily populated cache of token ids per word."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = 0

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in full and return the concatenated token ids and the token count per text."""
        ids = [self._encode(text) for text in texts.tolist()]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``whole``, but assemble the result from cached per-word token ids."""
        words = EncodedWords.of(texts)
        distinct = words.distinct.to_numpy(zero_copy_only=False)
        if len(self) > REMEMBERED_WORDS or self.size > REMEMBERED_SIZE:
            self.clear()
            self.size = 0
        encoded = pa.array(
            list(map(self.__getitem__, distinct)), pa.large_binary()
        ).take(words.codes)
        token_offsets = (
            np.append(0, np.cumsum(byte_lengths(encoded))) // TOKEN_DTYPE.itemsize
        )
        ids = np.frombuffer(encoded.buffers()[2], TOKEN_DTYPE, token_offsets[-1])
        return ids, np.diff(token_offsets[np.cumsum(words.counts)], prepend=0)

    def __missing__(self, word: str) -> bytes:
        plain_match = _PLAIN_WORD.fullmatch(word)
        if not plain_match:
            ids = self._encode(word).tobytes()
        elif plain_match[2]:
            ids = self[plain_match[1]] + self[plain_match[2]]
        else:
            # Normalization and pre-tokenization dominate tokenizer time, and letter-only words need neither.
            tokens = self.tokenizer.model.tokenize(word.translate(self._spellings))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        self[word] = ids
        self.size += len(word) + len(ids)
        return ids

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each letter to its normalized, pre-tokenized form."""
        normalize = (
            self.tokenizer.normalizer.normalize_str
            if self.tokenizer.normalizer
            else str
        )
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize, append ``eos_id`` and split into pieces of at most ``capacity`` tokens, without a shuffle.

    Each piece has ``doc_id``, ``start``, ``length``, its document's ``doc_tokens``, and its ``ids`` as
    little-endian 32-bit integers. Null or empty text yields only the EOS token, and duplicate rows yield
    duplicate pieces. ``by_word`` encodes each distinct word once, which is many times faster, and is exact
    for tokenizers that drop whitespace and split both on whitespace and between letters and punctuation.
    """
    encoder = _CachingEncoder(tokenizer_path)

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, counts = (encoder.by_word if by_word else encoder.whole)(chunk["text"])
        ids, doc_tokens = np.insert(ids, np.cumsum(counts), eos_id), counts + 1
        num_pieces = -(-doc_tokens // capacity)
        row_indices = np.repeat(np.arange(len(chunk)), num_pieces)
        starts = positions_in_runs(num_pieces) * capacity
        lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[row_indices],
            "ids": [
                piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
            ],
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_chunks(select_texts(documents), tokenize_chunk, schema)


class _PiecePool:
    """Tracks the number of unassigned pieces of each length."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = Counter(counts)
        self.lengths = sorted(counts)
        self.bits = sum(1 << length for length in counts)

    def remove(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if count and not self.counts[length]:
            self.lengths.pop(bisect_right(self.lengths, length) - 1)
            self.bits ^= 1 << length

    def closest_fill(self, capacity: int) -> Counter[int]:
        """Return the piece counts per length with the largest total that fits in ``capacity``.

        Bit n of ``reachable`` is set if some subset sums to n. Longer pieces are tried first, and the search
        stops at an exact fit, which leaves short pieces available for later gaps.
        """
        mask, half = (2 << capacity) - 1, capacity // 2
        # No two pieces longer than half the capacity fit together, so add them all in one step.
        reachable = 1 | (self.bits >> half + 1 << half + 1) & mask
        steps = []
        for length in reversed(self.lengths[: bisect_right(self.lengths, half)]):
            if reachable >> capacity:
                break
            # Binary splitting: groups of 1, 2, 4, ... pieces can represent any count.
            remaining = min(self.counts[length], capacity // length)
            group_size = 1
            while remaining:
                group_size = min(group_size, remaining)
                steps.append((reachable, length, group_size))
                reachable |= reachable << length * group_size & mask
                remaining = remaining - group_size
                group_size = 2 * group_size

        selected = Counter()
        total = reachable.bit_length() - 1
        for prev_reachable, length, group_size in reversed(steps):
            if not prev_reachable >> total & 1:
                selected[length] += group_size
                total -= length * group_size
        if total:
            selected[total] += 1
        return selected


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns and the number of sequences using each, given the piece count per length.

    A pattern is repeated until too few pieces of one of its lengths remain, so there are few patterns per length.
    """
    pool = _PiecePool(counts)
    while pool.lengths:
        longest = pool.lengths[-1]
        pool.remove(longest, 1)
        fill_counts = pool.closest_fill(capacity - longest)
        pattern = fill_counts + Counter([longest])
        repeats = min(
            (pool.counts[length] - fill_counts[length]) // count
            for length, count in pattern.items()
        )
        for length, count in pattern.items():
            pool.remove(length, fill_counts[length] + repeats * count)
        yield pattern, 1 + repeats


def _slots(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the packing plan: one row per pattern and length, mapping a range of piece ranks to positions."""
    rows, assigned, sequence_id = [], Counter(), 0
    for pattern, repeats in plan_sequences(counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add or replace ``sequence_id`` and the ``offset`` within the sequence, both zero-based and without gaps.

    ``pieces`` requires ``doc_id``, ``start`` and ``length``; other columns are passed through. Pieces of equal
    length are assigned in seeded random order, and each duplicate piece gets its own position.
    """
    df = materialize(
        pieces.drop(*_POSITION_COLUMNS).select(
            F.col("length").cast("long"), F.struct("*").alias("piece")
        )
    )
    counts = dict(
        df.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"every piece must have 1 to {capacity} ids")
    slots = pieces.sparkSession.createDataFrame(_slots(counts, capacity))

    key_columns = ["piece.doc_id", "piece.start"]
    ranked = rank_by_range_buckets(
        df,
        F.col("length"),
        deterministic_uniform("packing", seed, *key_columns),
        key_columns,
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .select(
            "piece.*",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Aggregate ``pack_pieces`` output into ``sequence_id``, ``n_tokens``, piece ``offsets`` and padded ``ids``."""
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
