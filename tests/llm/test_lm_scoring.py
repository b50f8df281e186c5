"""Test the lattice against brute-force segmentation, and document scores against a pure-Python reference."""

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipledger.llm import lattice as lattices
from clipledger.llm import lm_scoring, queries, recipe
from clipledger.llm.lattice import Lattice, Vocabulary
from clipledger.llm.lm_scoring import SubwordModel, score_documents
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    drop_null_ids,
    make_edge_case_documents,
    words,
)
from tests.rows import read_table_rows

PIECES = [" ", " a", "a", "b", "ab", "ba", "aba", " ab", "é", "aé"]
SMALL_VOCABULARY = Vocabulary.of(
    {piece.encode(): weight for weight, piece in enumerate(PIECES, start=1)}
)


def _enumerate_segmentations(word_bytes: bytes) -> list[list[int]]:
    if not word_bytes:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces)
        if word_bytes.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in _enumerate_segmentations(word_bytes[len(piece) :])
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text("abéz", max_size=6), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(input_words):
    lattice = Lattice(SMALL_VOCABULARY, pa.array(input_words))
    scores = np.log(SMALL_VOCABULARY.prior)
    marginals = []
    piece_counts = np.zeros(len(scores))
    for count, word in enumerate(input_words, start=1):
        paths = _enumerate_segmentations(f" {word}".encode())
        marginals.append(sum(SMALL_VOCABULARY.prior[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                piece_counts,
                path,
                count * SMALL_VOCABULARY.prior[path].prod() / marginals[-1],
            )
    assert lattice.log_probabilities(scores) == pytest.approx(np.log(marginals))
    assert lattice.expected_counts(
        scores, np.arange(len(input_words)) + 1
    ) == pytest.approx(piece_counts)


def test_long_text_without_whitespace_is_fully_scored_in_bounded_memory():
    repeats = 400_000
    scores = np.log(SMALL_VOCABULARY.prior)
    initial_prob, repeat_prob = (
        sum(
            SMALL_VOCABULARY.prior[path].prod()
            for path in _enumerate_segmentations(part)
        )
        for part in (b" abaz", b"abaz")
    )
    tracemalloc.start()
    lattice = Lattice(SMALL_VOCABULARY, pa.array(["abaz", "abaz" * repeats, "abaz"]))
    log_probs = lattice.log_probabilities(scores)
    piece_counts = lattice.expected_counts(scores, np.array([1, 2, 4]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert log_probs == pytest.approx(
        math.log(initial_prob) + np.array([0, repeats - 1, 0]) * math.log(repeat_prob)
    )
    assert piece_counts[SMALL_VOCABULARY.pieces.index(b"z")] == pytest.approx(
        5 + 2 * repeats
    )
    assert peak_bytes < 100 * 2**20


@pytest.mark.parametrize("window_bytes", [1, 7, 64])
def test_windowed_results_match_unwindowed_results(monkeypatch, window_bytes):
    vocabulary = Vocabulary.load(recipe.tokenizer_file(recipe.SCORING_VOCABULARY))
    lattice = Lattice(
        vocabulary,
        pa.array(
            ["-" * 300, "short", "=" * 150 + "x" * 200, "understanding" * 30, "é"]
        ),
    )
    scores = np.log(vocabulary.prior)
    counts = np.arange(1, 6)
    expected = lattice.log_probabilities(scores), lattice.expected_counts(
        scores, counts
    )
    monkeypatch.setattr(lattices, "LONG_STRETCH", 5)
    monkeypatch.setattr(lattices, "WINDOW_BYTES", window_bytes)
    np.testing.assert_allclose(
        lattice.log_probabilities(scores), expected[0], rtol=1e-12
    )
    np.testing.assert_allclose(
        lattice.expected_counts(scores, counts), expected[1], rtol=1e-9
    )


def test_long_run_of_one_character_is_fully_scored_in_bounded_memory():
    vocabulary = Vocabulary.load(recipe.tokenizer_file(recipe.SCORING_VOCABULARY))
    sizes = np.array([10_000, 20_000, 250_000])
    tracemalloc.start()
    log_probs = Lattice(
        vocabulary, pa.array(["-" * size for size in sizes])
    ).log_probabilities(np.log(vocabulary.prior))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Far from the start of the run, each additional character changes the log probability by the same amount.
    first_slope, second_slope = np.diff(log_probs) / np.diff(sizes)
    assert second_slope == pytest.approx(first_slope, rel=1e-9)
    assert peak_bytes < 20 * 2**20


def _reference_word_metrics(rows: list[dict], is_training) -> dict[int, tuple]:
    counts = Counter(
        token
        for row in rows
        if is_training(row["doc_id"])
        for token in [*words(row["text"]), None]
    )
    total, metrics = counts.total(), {}
    for row in rows:
        token_counts = [counts[token] for token in [*words(row["text"]), None]]
        base_score = math.fsum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        metrics[row["doc_id"]] = (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(base_score, rel=1e-9),
        )
    return metrics


def _extract_metrics(result: list[dict]) -> dict[int, tuple]:
    return {
        row["doc_id"]: (
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
            row["base_score"],
        )
        for row in result
    }


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_edge_case_scores_are_independent_of_frequent_word_limit(
    spark, monkeypatch, frequent_words
):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent_words)
    rows = drop_null_ids(make_edge_case_documents())
    result = collect_dicts(
        score_documents(
            make_documents_df(spark, make_edge_case_documents(), clashing=True),
            SMALL_VOCABULARY,
            F.col("doc_id") > 6,
            passes=1,
        )
    )
    assert len(result) == len(rows) - 1
    assert _extract_metrics(result) == _reference_word_metrics(
        rows, lambda doc_id: doc_id > 6
    )

    train_rows = [row for row in rows if row["doc_id"] > 6]
    counts = Counter(word for row in train_rows for word in words(row["text"]))
    initial_model = SubwordModel.estimate(
        SMALL_VOCABULARY, np.zeros(len(SMALL_VOCABULARY.pieces)), 0
    )
    piece_counts = Lattice(SMALL_VOCABULARY, pa.array(list(counts))).expected_counts(
        initial_model.piece_scores, np.array(list(counts.values()))
    )
    model = SubwordModel.estimate(SMALL_VOCABULARY, piece_counts, len(train_rows))
    assert np.exp(model.piece_scores).sum() + math.exp(
        model.end_score
    ) == pytest.approx(1)
    expected = {
        row["doc_id"]: model.log10_probabilities(
            pa.array([*words(row["text"]), ""])
        ).sum()
        for row in rows
    }
    assert {row["doc_id"]: row["score"] for row in result} == pytest.approx(
        expected, rel=1e-9
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        collect_sorted_tuples(
            score_documents(
                make_documents_df(spark, []), SMALL_VOCABULARY, F.lit(True), passes=1
            )
        )
        == []
    )
    (row,) = collect_dicts(
        score_documents(
            make_documents_df(spark, [make_document(1, "ab")]),
            SMALL_VOCABULARY,
            F.lit(None),
            passes=1,
        )
    )
    assert _extract_metrics([row]) == {1: (2, 0, 0, 0.0)}
    assert -math.inf < row["score"] < 0


def test_query_metrics_match_reference_and_training_improves_held_out_score(
    spark, sample_dir
):
    rows = read_table_rows(sample_dir, "documents")
    result = collect_dicts(queries.lattice_scores(spark, sample_dir))
    held_out_ids = {
        row["doc_id"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1
    }
    assert {row["doc_id"] for row in result if row["held_out"]} == held_out_ids
    assert _extract_metrics(result) == _reference_word_metrics(
        rows, lambda doc_id: doc_id not in held_out_ids
    )

    vocabulary = Vocabulary.load(recipe.tokenizer_file(recipe.SCORING_VOCABULARY))
    initial_model = SubwordModel.estimate(
        vocabulary, np.zeros(len(vocabulary.pieces)), 0
    )
    tokens = [
        token
        for row in rows
        if row["doc_id"] in held_out_ids
        for token in [*words(row["text"]), ""]
    ]
    trained_score = sum(row["score"] for row in result if row["held_out"])
    assert (
        0.8 * initial_model.log10_probabilities(pa.array(tokens)).sum()
        < trained_score
        < 0
    )
