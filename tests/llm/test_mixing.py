"""Tests that raking satisfies all margins, matches a reference implementation, and samples at the fitted rates."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clipledger.llm import mixing, queries, recipe
from clipledger.llm.mixing import Margin, MissedTargets, calibrate
from clipledger.llm.topics import learn_topics
from tests.comparing import collect_dicts, collect_sorted_tuples, values
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    drop_null_ids,
    make_edge_case_documents,
    generate_text,
    words,
)

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 3, "de": 2},
    "topic": {"x": 1, "y": 1},
}
MARGINS = {name: Margin(name, weights) for name, weights in TARGETS.items()}


@pytest.fixture
def corpus(spark):
    """Build a corpus with correlated attributes, so weighting each one independently would miss the targets."""
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 2, 1])[0]
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.5) else "de"
        rows.append(
            (
                doc_id,
                source,
                lang,
                "x" if rng.random() < (0.7 if lang == "en" else 0.4) else "y",
                doc_id % 50,
            )
        )
    return spark.createDataFrame(
        rows, "doc_id long, source string, lang string, topic string, size long"
    )


def _count_tokens(
    rows: list[dict], group_col: str, weight_col: str, size_col: str = "size"
) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[group_col]] += row[size_col] * row[weight_col]
    return +totals


def test_expected_and_sampled_token_counts_match_all_margins(corpus):
    mixture = calibrate(corpus, MARGINS, "size", token_share=0.55, tolerance=1e-5)
    rows = collect_dicts(mixture.draw(corpus))
    budget = 0.55 * sum(row["size"] for row in rows)
    assert max(row["probability"] for row in rows) <= 1 and mixture.error <= 1e-5
    for column, weights in TARGETS.items():
        targets = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        assert _count_tokens(rows, column, "probability") == pytest.approx(
            targets, rel=1e-3
        )
        assert _count_tokens(rows, column, "selected") == pytest.approx(
            targets, rel=0.06
        )
    selected_ids = sorted(row["doc_id"] for row in rows if row["selected"])
    assert values(mixture.sample(corpus.repartition(3)), "doc_id") == selected_ids
    assert values(mixture.sample(corpus, seed=1), "doc_id") != selected_ids


@pytest.mark.parametrize("single_task_cells", [0, 100])
def test_distributed_and_single_task_raking_match_reference(
    corpus, monkeypatch, single_task_cells
):
    monkeypatch.setattr(mixing, "SINGLE_TASK_CELLS", single_task_cells)
    with pytest.warns(MissedTargets):
        mixture = calibrate(
            corpus, MARGINS, "size", token_share=0.1, tolerance=1e-9, max_sweeps=2
        )
    cells = collect_dicts(mixture.cells.select("*", "cell.*"))
    budget = 0.1 * sum(cell["tokens"] for cell in cells)
    cells = [{**cell, "weight": 0.1} for cell in cells]
    for column, weights in [*TARGETS.items()] * 2:
        totals = _count_tokens(cells, column, "weight", "tokens")
        for cell in filter(lambda cell: cell["weight"], cells):
            cell["weight"] *= (
                budget
                * weights.get(cell[column], 0)
                / sum(weights.values())
                / totals[cell[column]]
            )
    assert [cell["probability"] for cell in cells] == pytest.approx(
        [cell["weight"] for cell in cells]
    )


def test_undersized_level_is_fully_sampled(corpus):
    margins = {"source": Margin("source", {"web": 1, "spam": 1, "absent": 5})}
    with pytest.warns(MissedTargets, match="source 'spam'"):
        cells = calibrate(corpus, margins, "size", token_share=0.5).cells
    probabilities = dict(collect_sorted_tuples(cells, "cell.source", "probability"))
    assert probabilities == {
        "spam": 1,
        "books": 0,
        None: 0,
        "web": pytest.approx(0.25 / (6 / 11), rel=0.05),
    }


def test_conflicting_margins_warn_and_report_shares(spark):
    rows = [
        make_document(n, "word", *(("en", "web") if n % 2 else ("de", "books")))
        for n in range(200)
    ]
    margins = {
        "source": Margin("source", {"web": 9, "books": 1}),
        "lang": Margin("lang", {"en": 1, "de": 9}),
    }
    with pytest.warns(
        MissedTargets, match="source 'books' gets 90 tokens instead of 10"
    ):
        mixture = calibrate(
            make_documents_df(spark, rows), margins, F.lit(1), token_share=0.5
        )
    assert mixture.error == pytest.approx(8)
    shares = {
        level: pair
        for level, *pair in collect_sorted_tuples(
            mixture.shares, "level", "target_share", "reached_share"
        )
    }
    expected = {
        "web": [0.9, 0.1],
        "books": [0.1, 0.9],
        "en": [0.1, 0.1],
        "de": [0.9, 0.9],
    }
    assert shares == {level: pytest.approx(pair) for level, pair in expected.items()}


def test_recovers_synthetic_topics_in_each_language(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        lang, true_topic = ["en", None][doc_id % 2], doc_id % 3
        topic_words = [
            f"{lang}{true_topic}x{rng.randrange(30)}" for _ in range(40 + doc_id % 50)
        ]
        rows.append(
            make_document(
                doc_id, " ".join([generate_text(doc_id, 120), *topic_words]), lang
            )
        )
    assignments = collect_dicts(
        learn_topics(make_documents_df(spark, rows, clashing=True), keep=["lang"])
    )
    assert all(
        row["n_words"] == len(words(rows[row["doc_id"]]["text"])) for row in assignments
    )
    counts = Counter(
        (row["lang"], row["topic"], row["doc_id"] % 3) for row in assignments
    )
    topics = {(lang, topic) for lang, topic, _ in counts}
    assert sum(
        max(counts[*topic, true_topic] for true_topic in range(3)) for topic in topics
    ) >= 0.95 * len(rows)


def test_query_applies_temperature_sampling_without_python_udfs(
    spark, sample_dir, plans
):
    result = queries.calibrated_mixture(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans(result))
    rows = collect_dicts(result.withColumn("all", F.lit(1)))
    budget = recipe.MIXTURE_SHARE * sum(row["n_tokens"] for row in rows)
    assert max(Counter(row["topic"] for row in rows).values()) < len(rows) / 3
    for column, margin in recipe.MIXTURE_MARGINS.items():
        sizes = _count_tokens(rows, column, "all", "n_tokens")
        weights = {
            name: size ** (1 / margin.temperature) for name, size in sizes.items()
        }
        targets = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        assert _count_tokens(rows, column, "probability", "n_tokens") == pytest.approx(
            targets, rel=0.01
        )


@pytest.mark.filterwarnings("ignore::clipledger.llm.mixing.MissedTargets")
@pytest.mark.parametrize(
    "rows",
    [[], [make_document(1, None), make_document(2, "")], make_edge_case_documents()],
)
def test_edge_case_documents_get_topic_and_probability(spark, rows):
    documents = make_documents_df(spark, rows, clashing=True)
    ids = sorted(row["doc_id"] for row in drop_null_ids(rows))
    assignments = collect_sorted_tuples(learn_topics(documents, passes=1))
    assert [doc_id for doc_id, _, _ in assignments] == ids
    assert all(topic in range(8 if n_words else 1) for _, n_words, topic in assignments)

    mixture = calibrate(
        documents,
        recipe.MIXTURE_MARGINS,
        mixing.word_count(F.col("text")),
        0.5,
        tolerance=0.1,
    )
    annotated_rows = collect_dicts(mixture.draw(documents))
    assert sorted(row["doc_id"] for row in annotated_rows) == ids
    assert all(
        0 < row["probability"] <= 1 and row["cell"] == "extra" for row in annotated_rows
    )
    assert mixture.sample(documents).dtypes == documents.dtypes
