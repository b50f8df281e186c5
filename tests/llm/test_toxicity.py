"""Tests for label model parameter recovery and toxicity classifier quality on held-out rows.

The insults in this module are synthetic test data.
"""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from clipledger.llm import label_model, queries
from clipledger.llm.label_model import flags_to_votes, fit_label_model
from clipledger.llm.terms import TokenizedTexts, drop_redundant_terms
from clipledger.llm.toxicity import ToxicityModel
from clipledger.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    Lexicon,
    Pattern,
    apply_labeling_functions,
)
from tests.comparing import collect_dicts, collect_sorted_tuples, values
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    drop_null_ids,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.rows import read_table_rows


def _make_document_with_words(doc_id: int, extra_words: list[str]) -> dict:
    rng = random.Random(doc_id)
    words = generate_text(doc_id).split(" ")
    for word in rng.choices(extra_words, k=4) if extra_words else []:
        words.insert(rng.randrange(len(words)), word)
    return make_document(doc_id, " ".join(words))


def _simulate_votes(spark, num_rows: int):
    """Simulate votes from four independent labeling functions and a fifth highly correlated with the fourth."""
    rng = np.random.default_rng(0)
    true_labels = rng.random(num_rows) < 0.2
    flags = rng.random((num_rows, 4)) < np.where(
        true_labels[:, None], [0.9, 0.7, 0.6, 0.5], [0.01, 0.03, 0.02, 0.1]
    )
    flags = np.column_stack([flags, flags[:, 3] ^ (rng.random(num_rows) < 0.02)])
    return spark.createDataFrame(
        pa.table(
            {"votes": flags_to_votes(flags), "label": pa.nulls(num_rows, pa.int32())}
        )
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels(spark):
    model = fit_label_model(_simulate_votes(spark, 20_000), voters=5)
    assert model.prior[1] == pytest.approx(0.2, abs=0.02)
    assert model.flag_rates[:, :4] == pytest.approx(
        np.array([[0.01, 0.03, 0.02, 0.1], [0.9, 0.7, 0.6, 0.5]]), abs=0.03
    )
    assert model.accuracies[0] > 0.9 > 0.6 > model.accuracies[3]
    assert sorted(
        {
            frozenset(pair)
            for pair in enumerate(model.parents.tolist())
            if pair[0] != pair[1]
        }
    ) == [{3, 4}]
    assert model.correlations[0, 3, 4] > 0.8 > 0.1 > abs(model.correlations[0, 1, 2])
    # Two correlated votes are weak evidence, while two independent votes are strong evidence.
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 1], [1, 1, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_distributed_label_model_fit_matches_driver_fit(spark, monkeypatch):
    monkeypatch.setattr(label_model, "MAX_STEPS", 2)
    driver_model = fit_label_model(_simulate_votes(spark, 2000), voters=5)
    monkeypatch.setattr(label_model, "FETCHED_PATTERNS", 0)
    assert fit_label_model(
        _simulate_votes(spark, 2000), voters=5
    ).behaviour == pytest.approx(driver_model.behaviour)


def test_terms_ignore_case_and_punctuation():
    tokenized = TokenizedTexts(pa.array(["«Ärger», ÄRGER!!ärgern", "", "ärg"]))
    term_counts = tokenized.count(pa.array(["ärger", "ärg*", "ärger*"]))
    assert list(zip(term_counts.rows, term_counts.terms, term_counts.counts)) == [
        (0, 0, 2),
        (0, 1, 3),
        (0, 2, 1),
    ]


def test_drops_stems_dominated_by_a_single_word():
    supports = {
        "wor*": 21,
        "worthless": 20,
        "zor*": 12,
        "zorg*": 12,
        "zorgel": 6,
        "zorgan": 5,
    }
    assert drop_redundant_terms(supports) == ["worthless", "zorg*", "zorgel", "zorgan"]


def test_drops_phrases_redundant_with_their_words():
    assert drop_redundant_terms({"zorgel": 9, "you zorgel": 6, "go away": 6}) == [
        "zorgel",
        "go away",
    ]


def test_labeling_functions_match_whole_words_and_phrases():
    texts = ["An idiom about scumbling.", "IDIOT, shut up", "what an 1d1ot"]
    flagged = [
        [lf.name for lf, flag in zip(DEFAULT_LABELING_FUNCTIONS, flags) if flag]
        for flags in apply_labeling_functions(
            TokenizedTexts(pa.array(texts)), DEFAULT_LABELING_FUNCTIONS
        )
    ]
    assert flagged == [[], ["name-calling", "dismissal"], ["masked profanity"]]


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    rows = [
        _make_document_with_words(
            n, ["idiot", "stupid", "scum", "grubnik"] if n % 5 == 0 else []
        )
        for n in range(100, 500)
    ]
    model = ToxicityModel.fit(make_documents_df(spark, rows))
    test_rows = [
        _make_document_with_words(50, ["grubnik"]),
        _make_document_with_words(51, ["idiot"]),
        *make_edge_case_documents(),
    ]
    documents = make_documents_df(spark, test_rows, clashing=True)
    scores = collect_dicts(model.score(documents))
    assert sorted(row["doc_id"] for row in scores) == sorted(
        row["doc_id"] for row in drop_null_ids(test_rows)
    )
    assert sorted(row["doc_id"] for row in scores if row["predicted"]) == [50, 51]
    non_toxic_df = model.drop_toxic(documents)
    assert (non_toxic_df.dtypes, non_toxic_df.count()) == (
        documents.dtypes,
        len(drop_null_ids(make_edge_case_documents())),
    )


def _extract_terms(text: str) -> tuple[Counter, int]:
    """Return the counts of a text's words, stems and bigrams, along with its total word count."""
    words = [
        word.strip("¡¿«»").lower()
        for word in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text)
    ]
    stems = [
        f"{word[:size]}*" for word in words for size in range(3, min(len(word), 9))
    ]
    return Counter([*words, *stems, *map(" ".join, pairwise(words))]), len(words)


def _compute_votes(text: str, labeling_functions) -> list[int]:
    def matches(lf) -> bool:
        if isinstance(lf, Pattern):
            return bool(re.search(lf.expression, text, re.IGNORECASE | re.ASCII))
        return any(term in term_counts for term in lf.terms)

    term_counts = _extract_terms(text)[0]
    return [int(matches(lf)) for lf in labeling_functions]


def _compute_posterior(flags: list[int], model) -> float:
    p_clean, p_toxic = (
        model.prior[label]
        * math.prod(
            probs[flags[parent], flag]
            for probs, parent, flag in zip(prob_tables, model.parents, flags)
        )
        for label, prob_tables in enumerate(model.behaviour)
    )
    return p_toxic / (p_clean + p_toxic)


def _score(text: str, classifier) -> float:
    term_counts, word_count = _extract_terms(text)
    counts = [
        *(term_counts[term] for term in classifier.vocabulary.tolist()),
        *_compute_votes(text, classifier.voters),
    ]
    features = [min(count / math.sqrt(1 + word_count / 100), 2) for count in counts]
    return 1 / (1 + math.exp(-classifier.bias - sum(classifier.weights * features)))


def test_model_matches_python_reference_and_flags_unseen_abuse(spark):
    words_by_group = {
        0: ["idiot", "scum", "zorgel", "zorgan"],
        1: ["red herring"],
        2: ["red", "lo"],
        3: ["herring", "lo"],
    }
    rows = [
        _make_document_with_words(
            n, words_by_group.get(n % 12 if n % 12 < 2 else n % 4 + 2, [])
        )
        for n in range(100, 700)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 12 < 2)) for n in range(100, 700)], "doc_id long, toxic int"
    )
    model = ToxicityModel.fit(make_documents_df(spark, rows), labels)

    unseen = [
        "kill yourself, you deserve to die",
        "I will kill you. Shut up",
        "bullshit",
        "what a stup1d 1d1ot",
    ]
    abusive = [*unseen, "¡Red Herring! A red herring."]
    harmless = ["", "a red car and a herring"]
    texts = [*abusive, *harmless, *(row["text"] for row in rows[:36])]
    scores = [
        score
        for _, score, _ in collect_sorted_tuples(
            model.score(
                make_documents_df(
                    spark, [make_document(*row) for row in enumerate(texts)]
                )
            )
        )
    ]
    assert min(scores[:5]) >= 0.7 and scores[5] == scores[6] < 0.2

    flags = [_compute_votes(text, model.voters) for text in texts]
    assert (
        apply_labeling_functions(TokenizedTexts(pa.array(texts)), model.voters).tolist()
        == flags
    )
    posteriors = [
        _compute_posterior(text_flags, model.label_model) for text_flags in flags
    ]
    assert model.label_model.posterior(np.array(flags)) == pytest.approx(posteriors)
    assert scores == pytest.approx([_score(text, model.classifier) for text in texts])


def test_scales_to_large_vocabulary_and_many_labeling_functions(spark):
    rng = random.Random(0)
    slurs = ["".join(rng.choices("bcdfghjpqwxz", k=10)) for _ in range(1300)]
    rows = [
        _make_document_with_words(n, [slurs[n // 12]] if n % 12 < 3 else [])
        for n in range(14_400)
    ]
    labels = spark.range(len(rows)).selectExpr(
        "id AS doc_id", "int(id % 12 < 3) AS toxic"
    )
    labeling_functions = [Lexicon(slur, [slur]) for slur in slurs[1200:]]
    model = ToxicityModel.fit(
        make_documents_df(spark, rows), labels, labeling_functions
    )
    test_rows = [
        _make_document_with_words(-1 - n, slurs[n : n + 1]) for n in range(1500)
    ]
    assert values(
        model.score(make_documents_df(spark, test_rows)).where("predicted = 1"),
        "doc_id",
    ) == list(range(-1300, 0))


def test_classifier_learns_rare_toxic_class_from_small_sample(spark):
    slang = ["zorgel", "grubnik", "flerb"]
    rows = [
        _make_document_with_words(n, slang if n % 1000 == 0 else [])
        for n in range(20_000)
    ]
    labels = spark.range(len(rows)).selectExpr(
        "id AS doc_id", "int(id % 1000 = 0) AS toxic"
    )
    model = ToxicityModel.fit(make_documents_df(spark, rows), labels, max_examples=400)
    test_rows = [
        _make_document_with_words(-n, slang if n <= 100 else []) for n in range(1, 1101)
    ]
    flagged = values(
        model.score(make_documents_df(spark, test_rows)).where("predicted = 1"),
        "doc_id",
    )
    assert (
        sum(doc_id >= -100 for doc_id in flagged) >= 90
        and sum(doc_id < -100 for doc_id in flagged) <= 5
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        _make_document_with_words(
            n, ["zorgel", "zorgan", "zorgum"] if n % 6 == 0 else []
        )
        for n in range(100, 280)
    ]
    labels = [
        {"doc_id": n, "toxic": None if n % 7 == 0 else int(n % 6 == 0)}
        for n in range(100, 300)
    ]
    rows += make_edge_case_documents()
    result = collect_dicts(
        queries.toxicity_scores(
            spark, write_corpus(tmp_path, rows, labels, clashing=True)
        )
    )
    assert {row["doc_id"] for row in result if row["predicted"]} == set(
        range(102, 280, 6)
    )

    held_out_ids = {row["doc_id"] for row in result if row["held_out"]}
    flipped_labels = [
        (
            {**row, "toxic": 1 - (row["toxic"] or 0)}
            if row["doc_id"] in held_out_ids
            else row
        )
        for row in labels
    ]
    rescored_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, rows, flipped_labels)
    )
    assert collect_sorted_tuples(rescored_df, "doc_id", "score") == sorted(
        (row["doc_id"], row["score"]) for row in result
    )


def test_model_fitted_on_empty_corpus_predicts_non_toxic(spark):
    model = ToxicityModel.fit(make_documents_df(spark, []))
    assert collect_sorted_tuples(model.score(make_documents_df(spark, []))) == []
    assert values(
        model.score(make_documents_df(spark, [make_document(1, "words")])), "predicted"
    ) == [0]


def test_held_out_recall_and_precision(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(large_sample_dir, "labels")
    }
    result = collect_dicts(queries.toxicity_scores(spark, large_sample_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in result
    )
    outcomes = [
        (labels.get(row["doc_id"]), row["predicted"])
        for row in result
        if row["held_out"]
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives / (true_positives + false_negatives) >= 0.9
    assert true_positives / (true_positives + false_positives) >= 0.97
