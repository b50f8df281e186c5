"""Tests that models beat their baselines on held-out data, avoid data leakage, and handle edge cases."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from clipledger.functions.values import distinct_terms
from clipledger.learning import classify, recommend, segments, themes, uploads, views
from clipledger.learning.examples import video_words
from clipledger.learning.vectors import sparse_vectors
from clipledger.operators.dedup import unique_videos
from clipledger.queries import predictions
from tests.comparing import (
    collect_dicts,
    run_reference_query,
    collect_sorted_tuples,
    values,
)
from tests.rows import (
    CATEGORY_ROWS,
    timestamp_at,
    make_playlist_page,
    read_table_rows,
    make_table_df,
    make_video,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assign_split(row: dict, is_labelled: bool) -> str:
    return (
        "unlabelled" if not is_labelled else "train" if row["row_seq"] % 5 else "test"
    )


def _assert_classifies_well(predictions_df, videos: list[dict], get_label) -> None:
    expected = sorted(
        (row["video_id"], _assign_split(row, bool(get_label(row))), get_label(row))
        for row in videos
    )
    rows = collect_sorted_tuples(
        predictions_df, "video_id", "role", "label", "predicted"
    )
    assert [row[:3] for row in rows] == expected

    train_label_counts = Counter(
        label for _, split, label, _ in rows if split == "train"
    )
    held_out = [
        (label, predicted) for _, split, label, predicted in rows if split == "test"
    ]
    assert {row[3] for row in rows} <= train_label_counts.keys()
    if len(held_out) >= 500:
        baseline_errors = sum(
            label != train_label_counts.most_common(1)[0][0] for label, _ in held_out
        )
        assert (
            sum(label != predicted for label, predicted in held_out)
            <= baseline_errors / 2
        )


def test_audio_language(spark, data_dir):
    def get_label(row):
        language = (row["audio_language"] or "").strip(" ").lower().split("-")[0]
        return None if language in ("", "unknown") else language

    predictions_df = predictions.predict_audio_language(spark, data_dir)
    _assert_classifies_well(
        predictions_df, run_reference_query("unique_videos", data_dir), get_label
    )


def test_category(spark, data_dir):
    category_names = {
        row["category"]: row["category"]
        for row in read_table_rows(data_dir, "categories")
    }
    predictions_df = predictions.predict_category(spark, data_dir)
    _assert_classifies_well(
        predictions_df,
        run_reference_query("unique_videos", data_dir),
        lambda row: category_names.get(row["category"]),
    )
    assert all(
        0 <= confidence <= 1 for confidence in values(predictions_df, "confidence")
    )


def test_topics(spark, data_dir):
    videos = {
        row["video_id"]: row for row in run_reference_query("unique_videos", data_dir)
    }
    labels = {
        video_id: set(row["topics"] or []) - {None, ""}
        for video_id, row in videos.items()
    }
    splits = {
        video_id: _assign_split(row, bool(labels[video_id]))
        for video_id, row in videos.items()
    }
    train_topic_counts = Counter(
        topic
        for video_id in videos
        if splits[video_id] == "train"
        for topic in labels[video_id]
    )

    rows = collect_sorted_tuples(predictions.suggest_topics(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (key, rank, splits[key]) for key in sorted(videos) for rank in (1, 2, 3)
    ]
    suggested = defaultdict(set)
    for video_id, _, _, topic in rows:
        suggested[video_id].add(topic)
    assert all(
        len(topics) == 3 and topics <= train_topic_counts.keys()
        for topics in suggested.values()
    )

    held_out = [video_id for video_id in videos if splits[video_id] == "test"]
    if len(held_out) >= 500:
        top_topics = dict(train_topic_counts.most_common(3))
        baseline_misses = sum(
            labels[video_id].isdisjoint(top_topics) for video_id in held_out
        )
        assert (
            sum(
                labels[video_id].isdisjoint(suggested[video_id])
                for video_id in held_out
            )
            <= baseline_misses / 2
        )


def test_views(spark, data_dir):
    videos = {
        row["video_id"]: row for row in run_reference_query("unique_videos", data_dir)
    }
    rows = collect_dicts(predictions.predict_views(spark, data_dir))
    assert sorted(row["video_id"] for row in rows) == sorted(videos)
    for row in rows:
        view_count = videos[row["video_id"]]["views"]
        assert row["label"] == (
            None
            if view_count is None or view_count < 0
            else pytest.approx(math.log1p(view_count))
        )
        assert row["role"] == _assign_split(
            videos[row["video_id"]], row["label"] is not None
        )
        assert 0 <= row["predicted"] < math.inf

    train_mean = np.mean([row["label"] for row in rows if row["role"] == "train"])
    labels, predicted = np.array(
        [(row["label"], row["predicted"]) for row in rows if row["role"] == "test"]
    ).T
    if len(labels) >= 500:
        assert np.linalg.norm(labels - predicted) <= 0.85 * np.linalg.norm(
            labels - train_mean
        )


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir):
    rows = read_table_rows(odd_dir, "videos")
    label_overrides = {"audio_language": "xx", "topics": ["t/Leak"], "views": 10**15}
    altered_rows = [
        row if row["row_seq"] % 5 else {**row, **label_overrides} for row in rows
    ]
    original_df = make_table_df(spark, "videos", rows)
    altered_df = make_table_df(spark, "videos", altered_rows)
    for model, output_columns in (
        (classify.predict_audio_language, ["predicted"]),
        (classify.suggest_topics, ["place", "topic"]),
    ):
        assert collect_sorted_tuples(
            model(original_df), "video_id", *output_columns
        ) == collect_sorted_tuples(model(altered_df), "video_id", *output_columns)
    categories_df = make_table_df(spark, "categories", CATEGORY_ROWS)
    relabelled_rows = [
        row if row["row_seq"] % 5 else {**row, "category": CATEGORY_ROWS[0]["category"]}
        for row in rows
    ]
    results = [
        classify.predict_category(videos_df, categories_df)
        for videos_df in (original_df, make_table_df(spark, "videos", relabelled_rows))
    ]
    assert collect_sorted_tuples(
        results[0], "video_id", "predicted"
    ) == collect_sorted_tuples(results[1], "video_id", "predicted")
    expected = dict(
        collect_sorted_tuples(views.predict_views(original_df), "video_id", "predicted")
    )
    assert dict(
        collect_sorted_tuples(views.predict_views(altered_df), "video_id", "predicted")
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "row_seq, language, log_views", [(1, "te", 0.0), (5, None, None)]
)
def test_models_fit_one_row_without_text_and_predict_null_without_training_data(
    spark, row_seq, language, log_views
):
    videos_df = make_table_df(
        spark,
        "videos",
        [
            make_video("a", row_seq=row_seq, audio_language="te", views=0),
            make_video("b", row_seq=2),
        ],
    )
    assert values(classify.predict_audio_language(videos_df), "predicted") == [
        language,
        language,
    ]
    assert values(views.predict_views(videos_df), "predicted") == [log_views, log_views]


def test_classifier_is_robust_to_long_tail_of_noisy_labels(spark):
    titles = {"en": "good morning", "de": "guten Morgen"}
    rows = [
        make_video(f"{code}{n}", audio_language=code, title=title)
        for code, title in titles.items()
        for n in range(50)
    ]
    rows += [make_video(f"odd{n}", audio_language=f"typo{n}") for n in range(1024)]
    predictions_df = classify.predict_audio_language(
        make_table_df(spark, "videos", rows)
    )
    assert predictions_df.count() == len(rows)
    assert set(
        collect_sorted_tuples(
            predictions_df.where("label IN ('en', 'de')"), "label", "predicted"
        )
    ) == {("en", "en"), ("de", "de")}


def _make_word(number: int) -> str:
    return "".join("abcdefghij"[int(digit)] for digit in f"{number:05d}")


def test_classifier_learns_all_600_labels(spark):
    rows = [
        make_video(
            f"{n}-{copy}",
            row_seq=5 * n + copy,
            title=f"x{_make_word(n)} y{_make_word(n)}",
            audio_language=_make_word(n),
        )
        for n in range(600)
        for copy in range(5)
    ]
    predictions_df = classify.predict_audio_language(
        make_table_df(spark, "videos", rows)
    ).where("role = 'test'")
    assert collect_sorted_tuples(predictions_df, "label", "predicted") == [
        (_make_word(n), _make_word(n)) for n in range(600)
    ]


def test_blockwise_label_ranking_matches_single_model(spark, odd_dir, monkeypatch):
    def compute_label_probabilities() -> dict:
        videos_df = unique_videos(
            make_table_df(spark, "videos", read_table_rows(odd_dir, "videos"))
        )
        ranked_rows = collect_dicts(
            classify.rank_labels(
                videos_df, distinct_terms("topics"), video_words(), limit=9
            )
        )
        return {
            (row["video_id"], entry["label"]): entry["probability"]
            for row in ranked_rows
            for entry in row["ranking"]
        }

    expected = compute_label_probabilities()
    monkeypatch.setattr(classify, "BLOCK_WEIGHTS", 1)
    assert compute_label_probabilities() == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_upload_forecast(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    dated_videos = [
        row
        for row in run_reference_query("unique_videos", data_dir)
        if row["channel_id"] and row["published_at"]
    ]
    cutoff = max(row["published_at"] for row in dated_videos) - timedelta(days=90)
    train_counts = Counter(
        row["channel_id"] for row in dated_videos if row["published_at"] <= cutoff
    )
    held_out_counts = Counter(
        row["channel_id"] for row in dated_videos if row["published_at"] > cutoff
    )

    rows = collect_sorted_tuples(predictions.forecast_channel_uploads(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (channel, count, held_out_counts[channel])
        for channel, count in train_counts.items()
    )
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    if len(rows) >= 1000:
        assert sum(abs(actual - predicted) for *_, actual, predicted in rows) < sum(
            actual for *_, actual, _ in rows
        )


def test_uploads_after_cutoff_do_not_leak_into_forecast(spark):
    def make_uploads(channel: str, days) -> list[dict]:
        return [
            make_video(
                f"{channel}{day}",
                channel_id=channel,
                published_at=timestamp_at(day * 1440),
            )
            for day in days
        ]

    base_rows = (
        make_uploads("a", range(-400, -89, 10))
        + make_uploads("b", [-300, -90])
        + make_uploads("c", [0])
    )
    forecasts = [
        dict(
            collect_sorted_tuples(
                uploads.forecast_channel_uploads(make_table_df(spark, "videos", rows)),
                "channel_id",
                "predicted_uploads",
            )
        )
        for rows in (base_rows, base_rows + make_uploads("b", range(-89, 0)))
    ]
    assert forecasts[1] == pytest.approx(forecasts[0])
    assert forecasts[0]["a"] == pytest.approx(9, abs=1)


def test_channel_clusters(spark, data_dir):
    category_names = sorted(
        {row["category"] for row in read_table_rows(data_dir, "categories")}
    )
    counts = defaultdict(lambda: np.zeros(len(category_names)))
    for row in run_reference_query("unique_videos", data_dir):
        if row["channel_id"] and row["category"] in category_names:
            counts[row["channel_id"]][category_names.index(row["category"])] += 1

    channel_ids, video_counts, clusters, distances = zip(
        *collect_sorted_tuples(predictions.cluster_channels(spark, data_dir))
    )
    assert list(zip(channel_ids, video_counts)) == sorted(
        (channel, category_counts.sum()) for channel, category_counts in counts.items()
    )
    profiles = np.array(
        [counts[channel] / counts[channel].sum() for channel in channel_ids]
    )
    centroids = np.array(
        [profiles[np.equal(clusters, cluster)].mean(axis=0) for cluster in clusters]
    )
    assert set(clusters) <= set(range(8))
    assert len(set(zip(map(tuple, profiles), clusters))) == len(
        set(map(tuple, profiles))
    )
    assert distances == pytest.approx(((profiles - centroids) ** 2).sum(axis=1))
    assert sum(distances) <= 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_channel_clustering_supports_over_1000_categories(spark):
    categories_df = make_table_df(
        spark,
        "categories",
        [{"category_id": str(n), "category": _make_word(n)} for n in range(1200)],
    )
    rows = [
        make_video(f"{c}{n}", channel_id=f"{n // 600}{c}", category=_make_word(n))
        for n in range(1200)
        for c in "ab"
    ]
    assignments = collect_sorted_tuples(
        segments.cluster_channels(make_table_df(spark, "videos", rows), categories_df)
    )
    assert [
        (count, pytest.approx(distance)) for _, count, _, distance in assignments
    ] == [(600, 0)] * 4
    assert (
        assignments[0][2] == assignments[1][2] != assignments[2][2] == assignments[3][2]
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_playlist_recommendations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_ids = defaultdict(set)
    for entry in run_reference_query("playlist_videos", data_dir):
        train_ids[entry["playlist_id"]].add(entry["video_id"])
    held_out = {
        playlist: max(ids) for playlist, ids in train_ids.items() if len(ids) >= 5
    }
    for playlist, video_id in held_out.items():
        train_ids[playlist].remove(video_id)
    known_ids = {
        row["video_id"] for row in run_reference_query("unique_videos", data_dir)
    }.union(*train_ids.values())

    rows = collect_sorted_tuples(predictions.recommend_playlist_videos(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (playlist, rank) for playlist in sorted(held_out) for rank in range(1, 11)
    ]
    assert len({(playlist, video_id) for playlist, _, video_id, _ in rows}) == len(rows)
    for playlist, _, video_id, held_out_id in rows:
        assert held_out_id == held_out[playlist]
        assert video_id in known_ids and video_id not in train_ids[playlist]
    if len(held_out) >= 1000:
        assert sum(
            video_id == held_out_id for *_, video_id, held_out_id in rows
        ) >= 0.05 * len(held_out)


def test_held_out_video_does_not_leak_into_recommender(spark):
    videos_df = make_table_df(
        spark,
        "videos",
        [
            make_video(video_id, channel_id="own" if video_id < "y" else "other")
            for video_id in "abcdwxyz"
        ],
    )
    for held_out_id in "xz":
        responses_df = make_table_df(
            spark,
            "responses",
            [
                make_playlist_page("P", f"abcd{held_out_id}"),
                make_playlist_page("small", "y"),
            ],
        )
        recommendations_df = recommend.recommend_playlist_videos(
            responses_df, videos_df
        )
        assert collect_sorted_tuples(recommendations_df, "place", "video_id") == [
            (1, "w"),
            (2, "x"),
            (3, "y"),
            (4, "z"),
        ]


def test_theme_totals_match_catalog_totals(spark, data_dir):
    videos = run_reference_query("unique_videos", data_dir)
    rows = collect_dicts(predictions.discover_title_themes(spark, data_dir))
    assert len({row["theme_no"] for row in rows}) == len(rows)
    assert sum(row["video_count"] for row in rows) == len(videos)
    assert sum(row["total_views"] for row in rows) == sum(
        row["views"] or 0 for row in videos
    )
    assert sum(row["total_hours"] for row in rows) == pytest.approx(
        sum(row["length_seconds"] or 0 for row in videos) / 3600
    )


@pytest.mark.parametrize("categories", ["AAABB", "AAAAA"])
def test_themes_recover_subjects_within_categories(spark, categories):
    rng = random.Random(0)
    subjects = dict(zip(("cook", "hike", "code", "sing", "knit"), categories))
    rows = [
        make_video(
            f"{name}{n}",
            category=category,
            title=" the ".join(name + suffix for suffix in rng.sample("abcdefghij", 5)),
        )
        for name, category in subjects.items()
        for n in range(80)
    ]
    theme_rows = collect_dicts(
        themes.discover_themes(
            make_table_df(spark, "videos", [*rows, make_video("mute")]), themes=12
        )
    )
    video_counts = Counter()
    for row in theme_rows:
        subject = (row["keywords"] or "")[:4]
        video_counts[subject] += row["video_count"]
        assert row["main_category"] == subjects.get(subject)
    assert video_counts == {"": 1, **dict.fromkeys(subjects, 80)}


def test_themes_avoid_materializing_exploded_words_and_keep_non_broadcast_words(
    spark, monkeypatch, plans
):
    rng = random.Random(0)
    rows = [
        make_video(
            f"{name}{n}",
            title=" ".join(name + suffix for suffix in rng.sample("abcdefghij", 5)),
        )
        for name in ("cook", "hike")
        for n in range(40)
    ]
    vectors = []

    def capture_vectors(*args, **kwargs):
        vectors_df = sparse_vectors(*args, **kwargs)
        vectors.append(dict(vectors_df.collect()))
        return vectors_df

    monkeypatch.setattr(themes, "sparse_vectors", capture_vectors)
    themes_df = themes.discover_themes(make_table_df(spark, "videos", rows), themes=4)
    assert not re.search(
        r"FileScan parquet \[(word#\d+,video_id#|video_id#\d+,word#)", plans(themes_df)
    )
    monkeypatch.setattr(themes, "MAX_BROADCAST_WORDS", 3)
    assert (
        sum(
            values(
                themes.discover_themes(make_table_df(spark, "videos", rows), themes=4),
                "video_count",
            )
        )
        == 80
    )
    assert vectors[0] == vectors[1]
    assert [len(vector.indices) for vector in vectors[1].values()] == [5] * 80


def test_sparse_vectors_sum_values_at_duplicate_indices(spark):
    rows = [("a", 3, 1.0), ("a", 0, 2.0), ("a", 3, 3.0), ("a", 0, 1.0), ("b", 1, 2.0)]
    entries_df = spark.createDataFrame(rows, "key string, index int, value double")
    for options, expected_a, expected_b in (
        ({}, [3, 0, 0, 4], [0, 2, 0, 0]),
        ({"unit_length": True}, [0.6, 0, 0, 0.8], [0, 1, 0, 0]),
    ):
        vectors = sparse_vectors(entries_df, ["key"], 4, **options).collect()
        assert {key: features.toArray().tolist() for key, features in vectors} == {
            "a": expected_a,
            "b": expected_b,
        }


def test_themes_cover_subject_with_words_outside_top_5000(spark):
    rows = [
        make_video(
            f"big{n}",
            title=" ".join(map(_make_word, range(n % 10, 5000, 10))),
            category="A",
        )
        for n in range(100)
    ]
    rows += [
        make_video(f"small{n}", title=f"rare{_make_word(n // 2)}", category="A")
        for n in range(20)
    ]
    theme_rows = collect_dicts(
        themes.discover_themes(make_table_df(spark, "videos", rows), iterations=2)
    )
    assert sum(row["video_count"] for row in theme_rows if row["keywords"]) == len(rows)
