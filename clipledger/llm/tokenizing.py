"""Encode Arrow arrays of texts with tokenizers whose tokens map to known byte sequences."""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from clipledger.llm.batches import (
    as_bytes,
    as_lists,
    byte_lengths,
    list_sizes,
    chunk_slices,
)

# Size limits for the per-task cache of token ids, and for the text passed to a tokenizer in one call.
REMEMBERED_BYTES, ENCODED_BYTES = 2**25, 2**16

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# The byte-level pre-tokenization pattern, and the texts that it splits identically in every regex engine.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PLAIN_TEXT = re.compile(r"[\n\x20-\x7E\xA1-\u024F]{1,200}")


class ByteTokenizer(Protocol):
    """A tokenizer that exposes the byte sequence of each token id."""

    spellings: pa.BinaryArray

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return token ids for texts that begin with a space. Special tokens are neither added nor recognized."""


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` file.

    Short Latin texts use ``tiktoken``, which is five times as fast, if both libraries give the same ids for this file.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()
        tokenizer = Tokenizer.from_buffer(self._definition)
        # Visible bytes map to themselves; the others map, in order, to code points starting at 256.
        escaped_bytes = [
            byte
            for byte in range(256)
            if chr(byte) == " " or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, start=256))
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.spellings = pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ]
        )
        self._rank_count = _rank_count(tokenizer, json.loads(self._definition))

    @cached_property
    def _by_merges(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_ranks(self) -> Encoding:
        ranks = dict(zip(self.spellings.tolist(), range(self._rank_count)))
        return Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return list(map(self._encode, texts))

    def _encode(self, text: str) -> list[int]:
        if self._rank_count and _PLAIN_TEXT.fullmatch(text):
            return self._by_ranks.encode_ordinary(text)
        # Set here because the flag is lost when the tokenizer is serialized for a task.
        self._by_merges.encode_special_tokens = True
        return self._by_merges.encode(text, add_special_tokens=False).ids


def _rank_count(tokenizer: Tokenizer, config: dict) -> int:
    """Return the number of non-special tokens if the tokenizer is equivalent to rank-based BPE, otherwise 0.

    Rank-based BPE merges the adjacent pair that forms the token with the lowest id. The two are equivalent
    if ids follow the merge order and each merged token's text encodes back to that token.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merged = ["".join(merge).replace(" ", "") for merge in model.get("merges", [])]
    is_compatible = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and not (config["normalizer"] or model.get("ignore_merges"))
        and all(token["special"] for token in config["added_tokens"])
        and all(
            [token.id for token in tokenizer.model.tokenize(entry)] == [n]
            for n, entry in enumerate(merged, 256)
        )
    )
    return 256 + len(merged) if merged and is_compatible else 0


class SentencePieceTokenizer:
    """A SentencePiece tokenizer whose model adds the leading space itself, as is the default."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        self.spellings = pa.array(
            map(self._spelling, range(len(self._model))), pa.binary()
        )

    def _spelling(self, number: int) -> bytes:
        piece = self._model.id_to_piece(number)
        if self._model.is_byte(number):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        space_ids = [self._model.piece_to_id(_SPACE_MARK)]
        return [
            ids or space_ids
            for ids in self._model.encode([text[1:] for text in texts], num_threads=1)
        ]


def _encode_lossless(tokenizer: ByteTokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, or null if they do not decode back to the text."""
    batches = (
        texts[chunk].to_numpy(zero_copy_only=False).tolist()
        for chunk in chunk_slices(byte_lengths(texts), ENCODED_BYTES)
    )
    ids = pa.chunked_array(
        map(tokenizer.encode, batches), _TOKEN_IDS_TYPE
    ).combine_chunks()
    decoded = pc.binary_join(
        as_lists(tokenizer.spellings.take(ids.flatten()), list_sizes(ids)), b""
    )
    return pc.if_else(pc.equal(decoded, texts.cast(pa.binary())), ids, None)


def _words(texts: pa.Array) -> pa.ListArray:
    """Split non-empty texts before each space that does not follow whitespace."""
    joined = b"".join(as_bytes(texts))
    text_offsets = np.append(0, np.cumsum(byte_lengths(texts)))
    data = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (
        data.take(spaces - lag, mode="clip").astype(np.int32) for lag in (1, 2, 3)
    )
    preceding_bytes = np.where(prev2 >= 0xC0, 0, prev3 << 16) | prev2 << 8 | prev1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (prev1 > ord(" ")) & ~np.isin(
        preceding_bytes, _MULTIBYTE_SPACES
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
    )
    return as_lists(words, np.diff(np.searchsorted(word_offsets, text_offsets)))


class JointEncoder:
    """Encodes texts with multiple tokenizers, prepending a space to each text.

    ``by_word`` encodes each distinct word once and caches it per task, which is several times faster. It is
    exact for tokenizers in which no token contains a visible character followed by a space.
    """

    def __init__(self, tokenizers: Sequence[ByteTokenizer], by_word: bool):
        self._tokenizers = tokenizers
        self._by_word = by_word
        self._forget()

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return each text's token ids per tokenizer. A text gets no ids if it is empty or any encoding is lossy."""
        prefixed = pc.binary_join_element_wise(" ", texts, "")
        parts = (
            _words(prefixed)
            if self._by_word
            else as_lists(prefixed, np.ones(len(texts)))
        )
        dict_encoded = parts.flatten().dictionary_encode()
        rows = pc.list_parent_indices(parts).to_numpy()
        distinct_ids = self._ids_of(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()

        is_lossy = np.logical_or.reduce(
            [ids.is_null().to_numpy(zero_copy_only=False) for ids in distinct_ids]
        )
        is_valid = byte_lengths(texts) > 0
        is_valid[rows[is_lossy[codes]]] = False
        part_offsets = np.append(0, np.cumsum(list_sizes(parts) * is_valid))
        part_ids = (ids.take(codes[is_valid[rows]]) for ids in distinct_ids)
        return [
            pa.ListArray.from_arrays(ids.offsets.take(part_offsets), ids.values)
            for ids in part_ids
        ]

    def _ids_of(self, parts: pa.Array) -> list[pa.ListArray]:
        if (
            sum(column.nbytes for column in (self._parts, *self._ids))
            > REMEMBERED_BYTES
        ):
            self._forget()
        # The cache is the larger side, so build the hash table from the requested parts.
        request_indices = pc.index_in(self._parts, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(len(misses))
        self._parts = pa.concat_arrays([self._parts, misses])
        self._ids = [
            pa.concat_arrays([ids, _encode_lossless(tok, misses)])
            for ids, tok in zip(self._ids, self._tokenizers)
        ]
        return [ids.take(cache_indices) for ids in self._ids]

    def _forget(self) -> None:
        self._parts, self._ids = pa.array([], pa.string()), [
            pa.array([], _TOKEN_IDS_TYPE) for _ in self._tokenizers
        ]
