"""Count words and one-word extensions of selected phrases, each in a single pass over the corpus.

Text is lowercased (A-Z only), split into segments on punctuation and line breaks, and split into words on
spaces and tabs. A phrase is a sequence of consecutive words within a segment, joined by single spaces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.llm.batches import (
    Columns,
    EncodedWords,
    as_bytes,
    byte_lengths,
    map_chunks,
    chunk_slices,
)

SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Per-phrase Bloom filter flags: the phrase is frequent, its extensions have not been counted yet, and
# its extensions are requested in this pass.
PHRASE_FLAGS = ["is_frequent", "is_open", "is_asked"]

# Caps the Bloom filter at 32 MB. Exceeding its capacity only causes more extensions to be counted.
MAX_SLOTS = 2**22

# Work per distinct word is repeated for every text chunk, so use larger chunks than usual.
TEXT_CHUNK_BYTES = 2**22

# Bytes of per-chunk counts that a task buffers before merging and flushing them.
MERGED_BYTES = 2**26

_NORMALIZATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS, b"\n" * len(SEGMENT_DELIMITERS)
).lower()

# Distinct phrases and their counts.
PhraseCounts = tuple[pa.Array, np.ndarray]


def _hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def _extend_keys(keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each phrase's hash key by one word. The key of the empty phrase is the language hash."""
    return (keys ^ keys >> 29) * 0x9E3779B97F4A7C15 + word_hashes


def _bit_offsets(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Return the three bit offsets at which each key's flags are stored in its slot."""
    return (
        keys.view(np.uint8)[byte::8] % (65 - len(PHRASE_FLAGS)) for byte in (5, 6, 7)
    )


def _split_segments(texts: pa.Array) -> EncodedWords:
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in as_bytes(texts)], pa.binary()
    )
    return EncodedWords.of(
        pc.split_pattern(normalized.view(pa.string()), "\n").flatten()
    )


def _count_phrases(words: EncodedWords, starts: np.ndarray, size: int) -> PhraseCounts:
    """Count the phrases of ``size`` words that begin at ``starts``. Only distinct phrases are decoded to strings."""
    occurrences = pa.table(
        {f"word_{offset}": words.codes[starts + offset] for offset in range(size)}
    )
    aggregated = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    *codes, counts = (
        aggregated[name].combine_chunks()
        for name in (*occurrences.column_names, "count_all")
    )
    return (
        pc.binary_join_element_wise(*map(words.distinct.take, codes), " "),
        counts.to_numpy(),
    )


@dataclass(frozen=True)
class PhraseBloomFilter:
    """A Bloom filter of ``PHRASE_FLAGS`` that tasks use to select which phrases to count.

    False positives only cause extra phrases to be counted, and selection depends only on a phrase's own words,
    so every reported count is exact.
    """

    slots: np.ndarray

    @classmethod
    def build(cls, phrases: DataFrame, phrase_count: int) -> PhraseBloomFilter:
        """Build from about ``phrase_count`` rows of ``lang``, ``phrase`` and ``PHRASE_FLAGS``.

        A flag is set for a phrase if any of its rows sets it.
        """
        num_slots = min(1 << phrase_count.bit_length(), MAX_SLOTS)

        def compute_slot_bits(chunk: pa.RecordBatch) -> Columns:
            words, keys = EncodedWords.of(chunk["phrase"]), _hash_texts(chunk["lang"])
            hashes = _hash_texts(words.distinct)[words.codes]
            starts = np.cumsum(words.counts) - words.counts
            for offset in range(words.counts.max()):
                keys = np.where(
                    offset < words.counts,
                    _extend_keys(keys, hashes.take(starts + offset, mode="clip")),
                    keys,
                )
            bits = reduce(
                np.bitwise_or,
                (chunk["facts"].to_numpy() << shift for shift in _bit_offsets(keys)),
            )
            return {"slot": keys.view(np.int64) & num_slots - 1, "bits": bits}

        flags = sum(
            F.when(F.col(flag), 1 << bit).otherwise(0)
            for bit, flag in enumerate(PHRASE_FLAGS)
        )
        flagged = phrases.select("lang", "phrase", flags.cast("long").alias("facts"))
        slot_bits = map_chunks(
            flagged, compute_slot_bits, "slot int, bits long", sized_by="phrase"
        )
        indices, bits = (
            column.to_numpy()
            for column in slot_bits.groupBy("slot")
            .agg(F.bit_or("bits"))
            .toArrow()
            .columns
        )
        slots = np.zeros(num_slots, np.int64)
        slots[indices] = bits
        return cls(slots.view(np.uint64))

    def _facts(self, keys: np.ndarray) -> np.ndarray:
        """Return a bitmask of the flags that may be set for each key."""
        slots = self.slots[keys.view(np.int64) & len(self.slots) - 1]
        return reduce(
            np.bitwise_and,
            ((slots >> shift).astype(np.uint8) for shift in _bit_offsets(keys)),
        )

    def extensions(
        self, language: str, words: EncodedWords, max_words: int
    ) -> Iterator[PhraseCounts]:
        """Yield counts of new, possibly frequent one-word extensions of requested phrases, by phrase length."""
        hashes = _hash_texts(words.distinct)
        continues_segment = np.ones(len(words.codes) + 1, bool)
        continues_segment[np.cumsum(words.counts)] = False
        keys = _extend_keys(_hash_texts(pa.array([language])), hashes)
        keys, flags = keys[words.codes], self._facts(keys)[words.codes]
        starts = np.arange(len(keys), dtype=np.int32)
        is_uncounted = np.zeros(len(keys), bool)
        for size in range(2, max_words + 1):
            is_frequent, is_unexpanded, is_requested = (
                flags & 1 << bit > 0 for bit in range(len(PHRASE_FLAGS))
            )
            may_be_frequent = is_frequent | is_uncounted
            # Apriori pruning: an n-gram is no more frequent than either of its two overlapping (n-1)-grams.
            overlap = (np.diff(starts) == 1) & continues_segment[starts[1:]]
            prefix_idx = np.flatnonzero(
                overlap & may_be_frequent[:-1] & may_be_frequent[1:]
            )
            starts = starts[prefix_idx]
            is_uncounted = (is_unexpanded | is_uncounted)[prefix_idx]
            is_extension = (
                is_requested[prefix_idx] | is_requested[prefix_idx + 1]
                if size > 2
                else is_requested[prefix_idx]
            )
            yield _count_phrases(words, starts[is_uncounted & is_extension], size)
            keys = _extend_keys(
                keys[prefix_idx], hashes[words.codes[starts + size - 1]]
            )
            flags = self._facts(keys)


def _words_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, EncodedWords]]:
    """Yield ``(language, words)`` for each language in each text chunk."""
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in chunk_slices(byte_lengths(batch["text"]), TEXT_CHUNK_BYTES)
        ):
            for language in chunk["lang"].unique().tolist():
                yield language, _split_segments(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )


def _flush_counts(buffer: dict[str, list[pa.Table]]) -> Iterator[pa.RecordBatch]:
    """Drain the buffer and yield summed counts per ``key``: the language and phrase joined by a newline."""
    while buffer:
        language, counts = buffer.popitem()
        counts = (
            pa.concat_tables(counts)
            .group_by("phrase", use_threads=False)
            .aggregate([("count", "sum")])
        )
        for batch in counts.to_batches():
            key = pc.binary_join_element_wise(language, batch["phrase"], "\n")
            yield pa.record_batch({"key": key, "count": batch["count_sum"]})


def _aggregate_counts(
    texts: DataFrame, count: Callable[[str, EncodedWords], Iterable[PhraseCounts]]
) -> DataFrame:
    """Apply ``count`` per chunk and language, and aggregate the results into ``lang``, ``phrase`` and ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = defaultdict(list), 0
        for language, words in _words_by_language(batches):
            for phrases, counts in count(language, words):
                buffer[language].append(pa.table({"phrase": phrases, "count": counts}))
                buffered_bytes += phrases.nbytes + counts.nbytes
            if buffered_bytes > MERGED_BYTES:
                yield from _flush_counts(buffer)
                buffered_bytes = 0
        yield from _flush_counts(buffer)
        pa.default_memory_pool().release_unused()

    # Counts are already pre-aggregated per task. Repartition first to avoid a redundant map-side hash aggregation.
    partial = texts.mapInArrow(count_partition, "key string, count long").repartition(
        "key"
    )
    totals = partial.groupBy("key").agg(F.sum("count").alias("count"))
    phrase = F.substring_index("key", "\n", -1)
    language = F.left("key", F.length("key") - F.length(phrase) - 1)
    return totals.select(language.alias("lang"), phrase.alias("phrase"), "count")


def count_words(texts: DataFrame) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for every word. The empty phrase holds each language's total."""

    def count_chunk(language: str, words: EncodedWords) -> list[PhraseCounts]:
        return [
            (words.distinct, np.bincount(words.codes)),
            (pa.array([""]), np.array([len(words.codes)])),
        ]

    return _aggregate_counts(texts, count_chunk)


def count_extensions(
    texts: DataFrame, bloom_filter: Broadcast[PhraseBloomFilter], max_words: int
) -> DataFrame:
    """Return exact counts for a superset of the new frequent one-word extensions of the requested phrases.

    Phrases are extended by appending a word and, for multi-word phrases, also by prepending one.
    """
    return _aggregate_counts(
        texts,
        lambda language, words: bloom_filter.value.extensions(
            language, words, max_words
        ),
    )
