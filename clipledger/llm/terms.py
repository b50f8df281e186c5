"""Count words, stems and bigrams in texts.

A term is a lowercase alphanumeric word; a stem such as ``idio*``, which matches every longer word with
that prefix and so generalizes across a word's forms; or a bigram of two space-separated words.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipledger.llm.batches import EncodedWords, as_bytes

STEM_LENGTHS = range(3, 9)

# Maximum number of occurrences of a term that count as evidence in one example.
MAX_TERM_COUNT = 3

REDUNDANT_STEM_SHARE = 0.85

# Non-ASCII punctuation to trim from words.
_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—·、。！？，"
_WORD_BYTES = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix, sorted by document, and each document's word count."""

    vocabulary: pa.Array
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class TokenizedTexts:
    """Non-null texts, tokenized once so that terms can be counted against multiple vocabularies."""

    def __init__(self, texts: pa.Array):
        normalized = pa.array(
            [text.translate(_WORD_BYTES) for text in as_bytes(texts)], pa.binary()
        )
        self.texts = texts
        self._words = EncodedWords.of(normalized.view(pa.string()))
        self._rows = self._words.rows
        self._whole = words = pc.utf8_lower(
            pc.utf8_trim(self._words.distinct, _PUNCTUATION)
        )
        word_lengths = pc.utf8_length(words).to_numpy()
        word_ids = [
            np.flatnonzero(word_lengths > length) for length in (0, *STEM_LENGTHS)
        ]
        stems = [
            pc.utf8_replace_slice(words.take(ids), n, 2**30, "*")
            for n, ids in zip(STEM_LENGTHS, word_ids[1:])
        ]
        self._forms = pa.concat_arrays([words.take(word_ids[0]), *stems])
        self._form_places = np.concatenate(word_ids), np.repeat(
            np.arange(len(word_ids)), list(map(len, word_ids))
        )

    def count(self, vocabulary: pa.Array | None = None) -> TermCounts:
        """Count the terms in ``vocabulary``, or all terms if it is ``None``."""
        starts, bigrams = self._phrases(vocabulary)
        vocabulary = (
            pa.concat_arrays([self._forms, bigrams]).unique()
            if vocabulary is None
            else vocabulary
        )
        term_ids = (
            pc.index_in(pa.concat_arrays([self._forms, bigrams]), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        terms_by_word = np.full((len(self._whole), len(STEM_LENGTHS) + 1), -1, np.int32)
        terms_by_word[self._form_places], bigram_terms = np.split(
            term_ids, [len(self._forms)]
        )

        has_term = (terms_by_word >= 0).any(axis=1)[self._words.codes]
        vocab_size = max(len(vocabulary), 1)
        word_terms = terms_by_word[self._words.codes[has_term]]
        matches = (
            (self._rows[has_term, None], word_terms),
            (self._rows[starts], bigram_terms),
        )
        occurrences = np.concatenate(
            [(rows * vocab_size + terms)[terms >= 0] for rows, terms in matches]
        )
        flat_indices, counts = np.unique(occurrences, return_counts=True)
        return TermCounts(
            vocabulary,
            flat_indices // vocab_size,
            flat_indices % vocab_size,
            counts,
            self._words.counts,
        )

    def _phrases(self, vocabulary: pa.Array | None) -> tuple[np.ndarray, pa.Array]:
        """Return the start positions and text of the bigrams that may be in the vocabulary."""
        codes = self._words.codes
        is_candidate = pc.not_equal(self._whole, "")
        if vocabulary is not None:
            bigram_words = pc.split_pattern(
                vocabulary.filter(pc.match_substring(vocabulary, " ")), " "
            ).flatten()
            is_candidate = pc.is_in(self._whole, bigram_words)
        is_candidate = is_candidate.to_numpy(zero_copy_only=False)[codes]
        starts = np.flatnonzero(
            is_candidate[:-1] & is_candidate[1:] & (self._rows[:-1] == self._rows[1:])
        )
        first, second = (self._whole.take(codes[starts + offset]) for offset in (0, 1))
        return starts, pc.binary_join_element_wise(first, second, " ")


def drop_redundant_terms(supports: Mapping[str, float]) -> list[str]:
    """Drop bigrams that contain a listed word, and stems whose support comes almost entirely from one longer form.

    Otherwise ``wor*`` would flag both "world" and "work", even if only one matching word provided the evidence.
    """
    redundant = set()
    for term, support in supports.items():
        if " " not in term:
            stems = {
                f"{term[:length]}*" for length in STEM_LENGTHS if length < len(term)
            } - {term}
            redundant.update(
                stem
                for stem in stems
                if support >= REDUNDANT_STEM_SHARE * supports.get(stem, 0)
            )
        elif any(word in supports for word in term.split(" ")):
            redundant.add(term)
    return [term for term in supports if term not in redundant]
