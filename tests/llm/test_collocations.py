"""Test the branch-and-bound collocation search against brute-force n-gram counting."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clipledger.llm import collocations, phrase_counts, queries, ranking, sql
from clipledger.llm.collocations import (
    CollocationRules,
    PhraseSearch,
    association_score,
    mine_collocations,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    drop_null_ids,
    lower,
    make_edge_case_documents,
    generate_text,
    query_sorted_tuples,
    write_corpus,
)
from tests.rows import read_table_rows


def _generate_ngrams(words: tuple, max_words: int):
    return (
        words[start : start + size]
        for size in range(1, max_words + 1)
        for start in range(len(words) - size + 1)
    )


def _count_ngrams(rows: list[dict], rules: CollocationRules) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for row in drop_null_ids(rows):
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(row["text"])):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts["und" if row["lang"] is None else row["lang"]].update(
                _generate_ngrams(words, rules.max_words)
            )
    return counts


def _brute_force_collocations(rows: list[dict], rules: CollocationRules) -> list[tuple]:
    expected = []
    for lang, counts in sorted(_count_ngrams(rows, rules).items()):
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= rules.min_count
        }
        nested_pairs = (
            (subphrase, phrase)
            for phrase in candidates
            for subphrase in _generate_ngrams(phrase, len(phrase) - 1)
        )
        scored = []
        for words in candidates - {
            subphrase
            for subphrase, phrase in nested_pairs
            if 100 * counts[phrase] >= rules.cover_percent * counts[subphrase]
        }:
            phrase_count = counts[words]
            score, split = min(
                (
                    1000
                    * phrase_count
                    * total_words
                    // (counts[words[:split]] * counts[words[split:]]),
                    split,
                )
                for split in range(1, len(words))
            )
            scored.append(
                (
                    " ".join(words),
                    phrase_count,
                    counts[words[:split]],
                    counts[words[split:]],
                    total_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        expected += [
            (lang, rank, *row) for rank, row in enumerate(scored[: rules.top], start=1)
        ]
    return expected


def _make_collocation_documents(seed: int) -> list[dict]:
    """Generate documents with injected phrases of rare and common words, including nested phrases."""
    rng = random.Random(seed)
    rare_words = [f"w{i}" for i in range(150)]
    phrases = [" ".join(rng.sample(rare_words, rng.randint(2, 7))) for _ in range(25)]
    phrases += [f"lo {phrase}" for phrase in phrases[:5]] + [
        "lo only here",
        "ab ab ab ab",
        "mid lo dle",
        "end of lo",
    ]
    rows = []
    for doc_id in range(300):
        parts = generate_text((seed, doc_id), 80, vocabulary=40).split(" ")
        for phrase in rng.choices(
            phrases, [1 / rank for rank in range(3, len(phrases) + 3)], k=3
        ):
            parts.insert(rng.randrange(len(parts)), phrase)
        rows.append(
            make_document(
                doc_id, " ".join(parts), rng.choice(["en", "en", None, "und", "de"])
            )
        )
    return rows


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    expected = _brute_force_collocations(
        read_table_rows(sample_dir, "documents"), CollocationRules()
    )
    assert (
        expected
        and collect_sorted_tuples(queries.top_collocations(spark, sample_dir))
        == expected
    )
    assert query_sorted_tuples(sql.TOP_COLLOCATIONS, sample_dir) == expected


def test_bounds_prune_most_candidates_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr(collocations, "WAVE_GROWTH", 1.5)
    monkeypatch.setattr(collocations, "FIRST_WAVE", 20)
    rows = _make_collocation_documents(0)
    rules = CollocationRules(min_count=4, top=6)
    search = PhraseSearch(make_documents_df(spark, rows), rules)
    assert collect_sorted_tuples(search.run()) == _brute_force_collocations(rows, rules)

    counts = _count_ngrams(rows, rules)
    counted_phrases = collect_sorted_tuples(search.known, "lang", "phrase", "count")
    assert all(
        counts[lang][tuple(phrase.split(" "))] == count
        for lang, phrase, count in counted_phrases
    )
    num_candidates = sum(
        len(words) > 1 and count >= 4
        for lang_counts in counts.values()
        for words, count in lang_counts.items()
    )
    assert sum(" " in phrase for _, phrase, _ in counted_phrases) < num_candidates / 2


def test_saturated_prefilter_and_multilevel_top_k_merge_preserve_results(
    spark, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "MAX_SLOTS", 16)
    monkeypatch.setattr(ranking, "SHORTLISTS_AT_ONCE", 3)
    rows = _make_collocation_documents(1)
    rules = CollocationRules(min_count=3, max_words=4, cover_percent=70, top=25)
    assert collect_sorted_tuples(
        mine_collocations(make_documents_df(spark, rows), rules)
    ) == _brute_force_collocations(rows, rules)


def test_ties_at_top_k_cutoff_are_broken_by_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "FIRST_WAVE", 1)
    # All three phrases tie on score. The one with the most frequent first word is found last but ranks first on count.
    rows = [make_document(1, "z y. z y. x y. x y. " + "é b. " * 4)]
    rules = CollocationRules(min_count=2, max_words=2, top=1)
    assert collect_sorted_tuples(
        mine_collocations(make_documents_df(spark, rows), rules)
    ) == [("en", 1, "é b", 4, 4, 4, 16, 4000)]


@pytest.mark.parametrize("merged_bytes", [1, 2**20])
def test_word_counts_are_independent_of_flush_threshold(
    spark, monkeypatch, merged_bytes
):
    monkeypatch.setattr(phrase_counts, "MERGED_BYTES", merged_bytes)
    languages = ["en", "", "\n", "two\nlines", "ü"]
    rows = [
        make_document(doc_id, generate_text(doc_id, 30, vocabulary=20), lang)
        for doc_id, lang in enumerate(languages * 4)
    ]
    expected = []
    for lang, counts in _count_ngrams(rows, CollocationRules()).items():
        word_counts = {
            ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1
        }
        expected += [
            (lang, *entry)
            for entry in (word_counts | {"": sum(word_counts.values())}).items()
        ]
    result = phrase_counts.count_words(
        make_documents_df(spark, rows).select("lang", "text")
    )
    assert sorted(collect_sorted_tuples(result)) == sorted(expected)


def test_collocations_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_documents(),
        *[make_document(50, "Ä\tB\xa0c \x1c😀 \x00\x0bd e\x0cf\rg h;i", lang="")] * 2,
    ]
    rules = CollocationRules(min_count=2, max_words=3, top=5000)
    assert collect_sorted_tuples(
        mine_collocations(make_documents_df(spark, rows, clashing=True), rules)
    ) == _brute_force_collocations(rows, rules)


@pytest.mark.parametrize(
    "rows", [[], [make_document(1, None), make_document(2, " . ")]]
)
def test_returns_empty_result_when_corpus_has_no_words(spark, tmp_path, rows):
    result = queries.top_collocations(spark, write_corpus(tmp_path, rows, []))
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert collect_sorted_tuples(result) == []


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**13 + 1, 10**15 - 1, 10**13 + 3, 10**13 + 7),
        (10**14 - 1, 10**14 + 1, 10**14, 10**14),
    ]
    scores = (
        spark.range(1)
        .select(*[association_score(*map(F.lit, case)) for case in cases])
        .first()
    )
    assert list(scores) == [
        1000 * count * total_words // (left * right)
        for count, total_words, left, right in cases
    ]
