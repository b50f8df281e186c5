"""Tests for the Kneser-Ney model against a recursive reference, and for quality thresholds on held-out labels."""

import math
import zlib
from collections import Counter, defaultdict
from statistics import median

import pytest

from clipledger.llm import kneser_ney, queries, recipe
from clipledger.llm.kneser_ney import KneserNeyModel, discounts
from clipledger.llm.quality import classify_quality, fit_trusted_model
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    make_document,
    draw,
    make_documents_df,
    drop_null_ids,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.rows import read_table_rows


class ReferenceKneserNey:
    """Pure-Python reference implementation of word-level interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = (
                0,
                *discounts([Counter(counts.values())[k] for k in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [" start"] * (self.order - 1) + words(text) + [" end"]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        if ngram[:-1] not in self.masses:
            return self.probability(ngram[1:])
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * self.probability(ngram[1:])
        ) / total


def test_discounts():
    assert discounts([100, 25, 10, 5]) == pytest.approx((2 / 3, 1.2, 5 / 3))
    assert (
        discounts([9, 2, 0, 0])
        == discounts([1, 1, 50, 1])
        == kneser_ney.DEFAULT_DISCOUNTS
    )


@pytest.mark.parametrize("order, frequent_grams", [(2, 0), (4, 300)])
def test_edge_case_probabilities_match_reference(
    spark, monkeypatch, order, frequent_grams
):
    monkeypatch.setattr(kneser_ney, "FREQUENT_GRAMS", frequent_grams)
    trusted_rows = [make_document(n, generate_text(n)) for n in range(30, 90)] + [
        make_document(0, None)
    ]
    reference = ReferenceKneserNey([row["text"] for row in trusted_rows], order)
    context = reference.grams(trusted_rows[0]["text"])[5][:-1]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.followers[()], "?"]
    ) == pytest.approx(1)

    model = KneserNeyModel.fit(
        make_documents_df(spark, trusted_rows, clashing=True), order
    )
    expected = {}
    for row in drop_null_ids(make_edge_case_documents()):
        ngrams = reference.grams(row["text"])
        log_prob = math.fsum(
            math.log10(reference.probability(ngram)) for ngram in ngrams
        )
        expected[row["doc_id"]] = (
            len(ngrams),
            pytest.approx(log_prob),
            pytest.approx(10 ** (-log_prob / len(ngrams))),
        )
    actual = collect_sorted_tuples(
        model.score(make_documents_df(spark, make_edge_case_documents(), clashing=True))
    )
    assert actual == [(doc_id, *expected[doc_id]) for doc_id in sorted(expected)]


def test_quantile_threshold_is_applied_per_language(spark):
    rows = [make_document(n, generate_text(n), "en") for n in range(40)]
    rows += [
        make_document(n, generate_text(n, vocabulary=10**6), None)
        for n in range(40, 60)
    ]
    rows += [make_document(n, "all alike", "de") for n in range(60, 64)] + [
        make_document(64, "zzz", "fr"),
        rows[0],
    ]
    documents = make_documents_df(spark, rows, clashing=True)
    model = fit_trusted_model(
        documents, spark.range(-50, 20).toDF("doc_id"), max_documents=10, order=2
    )
    predictions = collect_dicts(classify_quality(documents, model, quantile=0.75))
    assert Counter(row["lang"] for row in predictions if row["keep"]) == {
        "en": 30,
        None: 15,
        "de": 4,
        "fr": 1,
    }
    assert len(predictions) == 65
    assert all(
        row["keep"] == (row["perplexity"] <= row["threshold"]) for row in predictions
    )


def test_keeps_all_documents_when_training_set_is_empty(spark):
    model = KneserNeyModel.fit(make_documents_df(spark, []), order=2)
    assert collect_sorted_tuples(
        classify_quality(make_documents_df(spark, [make_document(1, "a b")]), model),
        "perplexity",
        "keep",
    ) == [(1.0, True)]
    assert (
        collect_sorted_tuples(classify_quality(make_documents_df(spark, []), model))
        == []
    )


def test_trains_on_all_trusted_documents_in_large_corpus(spark):
    texts = {n: f"own{n} shared{n % 7}" for n in range(18_000)}
    trusted_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 3 != 1}
    first_fold = {n for n in trusted_ids if draw("half", n) < 0.5}
    models = [
        ReferenceKneserNey([texts[n] for n in fold], order=3)
        for fold in (first_fold, trusted_ids - first_fold)
    ]
    expected = {}
    for n, text in texts.items():
        model = models[n in first_fold]
        expected[n] = math.fsum(
            math.log10(model.probability(ngram)) for ngram in model.grams(text)
        )

    documents = make_documents_df(
        spark, [make_document(n, text) for n, text in texts.items()]
    )
    predictions = recipe.predict_quality(
        documents, documents.selectExpr("doc_id", "1 AS quality")
    )
    assert dict(
        collect_sorted_tuples(predictions, "doc_id", "log10_probability")
    ) == pytest.approx(expected)


@pytest.fixture(scope="module")
def result(spark, sample_dir) -> list[dict]:
    return collect_dicts(queries.perplexity_quality(spark, sample_dir))


def _find_best_cutoff_step(steps: dict[int, int], labels: dict[int, int]) -> int:
    labelled = [
        (step, labels[doc_id]) for doc_id, step in steps.items() if doc_id in labels
    ]
    if (
        min(
            sum(label == class_label for _, label in labelled) for class_label in (0, 1)
        )
        < 5
    ):
        return next(
            step
            for rank, step in enumerate(sorted(steps.values()), start=1)
            if rank / len(steps) >= 0.9
        )
    return min(
        steps.values(),
        key=lambda cutoff: (
            sum((step <= cutoff) != label for step, label in labelled),
            -cutoff,
        ),
    )


def test_query_matches_python_reference(sample_dir, result):
    rows = {row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")}
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    labels = {
        doc_id: label
        for doc_id, label in labels.items()
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    }
    trusted_ids = {doc_id for doc_id, label in labels.items() if label == 1}
    first_fold = {doc_id for doc_id in trusted_ids if draw("half", doc_id) < 0.5}
    models = [
        ReferenceKneserNey([rows[doc_id]["text"] for doc_id in fold], order=3)
        for fold in (first_fold, trusted_ids - first_fold)
    ]

    perplexities, steps = {}, defaultdict(dict)
    for doc_id, row in rows.items():
        model = models[doc_id in first_fold]
        ngrams = model.grams(row["text"])
        perplexities[doc_id] = 10 ** -(
            math.fsum(math.log10(model.probability(ngram)) for ngram in ngrams)
            / len(ngrams)
        )
        steps[row["lang"]][doc_id] = math.ceil(2000 * math.log10(perplexities[doc_id]))
    assert {row["doc_id"]: row["perplexity"] for row in result} == pytest.approx(
        perplexities
    )
    cutoffs = {
        lang: _find_best_cutoff_step(lang_steps, labels)
        for lang, lang_steps in steps.items()
    }
    assert all(
        row["keep"] == (steps[row["lang"]][row["doc_id"]] <= cutoffs[row["lang"]])
        for row in result
    )

    english_ids = [doc_id for doc_id, row in rows.items() if row["lang"] == "en"]
    seen_median, unseen_median = (
        median(perplexities[n] for n in english_ids if (n in trusted_ids) == is_trusted)
        for is_trusted in (True, False)
    )
    assert seen_median == pytest.approx(unseen_median, rel=0.25)


def test_held_out_accuracy(sample_dir, result):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    assert len(result) == len(read_table_rows(sample_dir, "documents"))
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["keep"]) for row in result if row["held_out"]
    )
    assert confusion_matrix[1, True] >= 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]
