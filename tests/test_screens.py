"""Test that filtering by key is exact and happens before any shuffle, regardless of the number of keys."""

import re

import pytest

from clipledger.operators import channels, dedup
from clipledger.plans import screens
from tests.comparing import collect_sorted_tuples, values
from tests.rows import make_table_df, make_video


@pytest.fixture
def rows(spark):
    """Return a DataFrame with two rows for each of 500 keys, including a null key."""
    return spark.range(1000).selectExpr("id", "string(nullif(id % 500, 0)) AS key")


@pytest.mark.parametrize("words, most_passing", [(2, 250), (screens.SCREEN_WORDS, 40)])
def test_split_by_keys_preserves_all_rows_and_keeps_each_key_together(
    rows, monkeypatch, words, most_passing
):
    monkeypatch.setattr(screens, "SCREEN_WORDS", words)
    unmatched_ids, candidate_ids = (
        values(split_df, "id")
        for split_df in screens.split_by_keys(rows, rows.where("id < 40"), "key")
    )
    assert sorted(unmatched_ids + candidate_ids) == list(range(1000))
    candidate_keys = {row_id % 500 for row_id in candidate_ids}
    assert set(range(40)) <= candidate_keys and len(candidate_keys) <= most_passing
    assert len(candidate_ids) == 2 * len(candidate_keys)


@pytest.mark.parametrize("broadcast_limit", [39, 40])
def test_bloom_semi_join_is_exact_at_and_above_broadcast_limit(
    rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(screens, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(screens, "SCREEN_WORDS", 2)
    matched_df = screens.bloom_semi_join(rows, rows.where("id < 40"), "key")
    assert values(matched_df, "id") == [*range(1, 40), *range(501, 540)]


@pytest.mark.parametrize("broadcast_limit", [39, 40])
def test_bloom_anti_join_is_exact_at_and_above_broadcast_limit(
    rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(screens, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(screens, "SCREEN_WORDS", 2)
    unmatched_df = screens.bloom_anti_join(rows, rows.where("id < 40"), "key")
    assert values(unmatched_df, "id") == [0, *range(40, 501), *range(540, 1000)]


def test_deduplication_above_broadcast_limit_avoids_full_catalog_shuffle(
    spark, monkeypatch, plans
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_IDS", 1)
    videos_df = make_table_df(
        spark,
        "videos",
        [make_video(video_id, views=views) for views, video_id in enumerate("abcab")],
    )
    deduped_df = dedup.deduplicate_videos(videos_df)
    _, before_shuffle = (
        plans(deduped_df)
        .split("== Physical Plan ==")[-1]
        .split("Exchange hashpartitioning")
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", before_shuffle)
    assert collect_sorted_tuples(deduped_df, "video_id", "views") == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
    ]


def test_filter_new_channel_videos_avoids_shuffle(spark, configure, plans):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    videos_df = make_table_df(
        spark,
        "videos",
        [
            make_video("a", channel_id="old"),
            make_video("b", channel_id="new"),
            make_video("c"),
        ],
    )
    filtered_df = channels.filter_new_channel_videos(
        videos_df, make_table_df(spark, "channels", [{"channel_id": "old"}])
    )
    assert "hashpartitioning" not in plans(filtered_df).split("== Physical Plan ==")[-1]
    assert values(filtered_df, "video_id") == ["b"]
