"""Tests that sequence packing round-trips token ids exactly and that each pattern minimizes padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clipledger.llm import packing, queries, recipe
from clipledger.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_sequences,
)
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    drop_null_ids,
    make_edge_case_documents,
)
from tests.rows import read_table_rows


def _ids(tokenizer: str, texts: list[str | None]) -> list[list[int]]:
    encoder = Tokenizer.from_file(recipe.tokenizer_file(tokenizer))
    return [
        [*encoding.ids, 2]
        for encoding in encoder.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def _assert_contiguous_packing(pieces: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_pieces in sequences.values():
        *offsets, size = accumulate(
            [piece["length"] for piece in sequence_pieces], initial=0
        )
        assert (
            offsets == [piece["offset"] for piece in sequence_pieces]
            and size <= capacity
        )
    return len(sequences)


@settings(deadline=None, max_examples=200, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9), max_size=10))
def test_each_pattern_minimizes_padding_and_all_pieces_are_packed(counts):
    remaining = Counter(counts)
    for pattern, repeats in plan_sequences(counts, 40):
        longest, *other_lengths = sorted(remaining.elements(), reverse=True)
        subset_sums = {longest}
        for length in other_lengths:
            subset_sums |= {
                total + length for total in subset_sums if total + length <= 40
            }
        assert pattern[longest] and sum(pattern.elements()) == max(subset_sums)
        remaining.subtract(
            {length: count * repeats for length, count in pattern.items()}
        )
        assert repeats > 0 and min(remaining.values()) >= 0
    assert not +remaining


def test_packing_plan_stays_small_for_large_corpus():
    counts = {length: 10**12 // length for length in range(1, 513)}
    plan = list(plan_sequences(counts, 512))
    assert len(plan) < 3 * 512
    assert sum(length * count for length, count in counts.items()) > 0.999 * 512 * sum(
        repeats for _, repeats in plan
    )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    encoder = packing._CachingEncoder(recipe.tokenizer_file(recipe.PACKING_TOKENIZER))
    alphabet = [
        *map(chr, range(0x100)),
        *"   aeinst.,'",
        "\u0301",
        "\u2003",
        "Σ",
        "'ll",
        "<|endoftext|>",
    ]
    texts = pa.array(
        ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(30_000)]
    )
    for per_word_ids, full_text_ids in zip(
        encoder.by_word(texts), encoder.whole(texts)
    ):
        assert np.array_equal(per_word_ids, full_text_ids)


def test_encoder_cache_stays_bounded_with_long_words(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_SIZE", 50_000)
    encoder = packing._CachingEncoder(recipe.tokenizer_file(recipe.PACKING_TOKENIZER))
    for number in range(100):
        texts = pa.array([f"{number}," * 500])
        assert np.array_equal(encoder.by_word(texts)[0], encoder.whole(texts)[0])
        assert sum(map(len, encoder.values())) < 60_000


@pytest.mark.parametrize(
    "tokenizer, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packing(spark, tokenizer, by_word):
    rows = [
        *make_edge_case_documents(),
        make_document(50, "It's  ΟΔΟΣ ́a b 's 12,5   "),
    ]
    pieces = tokenize_and_split(
        make_documents_df(spark, rows, clashing=True),
        recipe.tokenizer_file(tokenizer),
        2,
        200,
        by_word,
    )
    packed_df = pack_pieces(pieces, 200)
    packed_rows = collect_dicts(packed_df)
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(assemble_sequences(packed_df, 200, pad_id=7))
    }
    assert _assert_contiguous_packing(packed_rows, 200) == len(sequences)
    for row in sequences.values():
        assert np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :].tolist() == [7] * (
            200 - row["n_tokens"]
        )

    def read_token_ids(piece: dict) -> list[int]:
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")
        return ids[piece["offset"] :][: piece["length"]].tolist()

    expected = [
        (row["doc_id"], start, len(ids), ids[start : start + 200])
        for row, ids in zip(
            drop_null_ids(rows),
            _ids(tokenizer, [row["text"] for row in drop_null_ids(rows)]),
        )
        for start in range(0, len(ids), 200)
    ]
    actual = [
        (row["doc_id"], row["start"], row["doc_tokens"], read_token_ids(row))
        for row in packed_rows
    ]
    assert sorted(actual) == sorted(expected)


def test_query_preserves_token_ids_with_low_padding(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    pieces = collect_dicts(queries.packed_pieces(spark, sample_dir))
    expected = [
        (row["doc_id"], start, zlib.crc32(np.array(ids[start : start + 4096], "<u4")))
        for row, ids in zip(
            rows, _ids(recipe.PACKING_TOKENIZER, [row["text"] for row in rows])
        )
        for start in range(0, len(ids), 4096)
    ]
    assert sorted(
        (piece["doc_id"], piece["start"], piece["ids_crc32"]) for piece in pieces
    ) == sorted(expected)
    assert sum(
        piece["length"] for piece in pieces
    ) > 0.99 * 4096 * _assert_contiguous_packing(pieces, 4096)


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([make_document(1, None), make_document(2, " ")], [(1, 0), (1, 1)])],
)
def test_handles_empty_input_and_blank_documents(spark, rows, expected):
    assert (
        collect_sorted_tuples(
            pack_pieces(recipe.build_token_pieces(make_documents_df(spark, rows)), 8),
            "length",
            "offset",
        )
        == expected
    )


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8 ids"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            8,
        )
