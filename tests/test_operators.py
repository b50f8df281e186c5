"""Test operators against hand-computed results to catch logic errors shared with the reference SQL."""

import pytest

from clipledger.operators import (
    channels,
    dedup,
    history,
    ingest,
    listings,
    lookups,
    responses,
    seeds,
    tags,
    trends,
)
from tests.comparing import collect_dicts, collect_sorted_tuples, values
from tests.rows import (
    CATEGORY_ROWS,
    SITE,
    timestamp_at,
    make_video_item,
    make_url_rows,
    make_lookup_response,
    make_playlist_page,
    make_channel_stats_response,
    make_quota_error,
    make_response,
    make_search_page,
    make_table_df,
    make_video,
)

COLUMNS = [
    "batch_id",
    "row_seq",
    "video_id",
    "channel_id",
    "topics",
    "length_seconds",
    "audio_language",
    "views",
    "tags",
]
CATALOG = [
    ("b2", 0, "v1", "c1", ["T1", "T2"], 30, "te", 15, ["a", "b"]),
    ("b1", 0, "v1", "c1", ["T1", "T2"], 30, "te", 10, ["a", "b"]),
    ("b1", 1, "v2", "c1", ["T2", "T2"], 4050, "en", 20, ["b", "a, z"]),
    ("b1", 2, "v3", "c2", None, 0, "Unknown", 0, None),
    ("b2", 1, "v4", None, ["T1"], 90, None, 3_000_000_000, ["c"]),
]


@pytest.fixture
def catalog(spark):
    return make_table_df(spark, "videos", [dict(zip(COLUMNS, row)) for row in CATALOG])


def test_deduplication_keeps_first_stored_row_and_is_idempotent(catalog):
    deduped_df = dedup.dedup_keep_first(catalog.repartition(3))
    assert collect_sorted_tuples(deduped_df, "video_id", "views") == [
        ("v1", 10),
        ("v2", 20),
        ("v3", 0),
        ("v4", 3_000_000_000),
    ]
    assert collect_sorted_tuples(
        dedup.dedup_keep_first(deduped_df)
    ) == collect_sorted_tuples(deduped_df)
    assert collect_sorted_tuples(dedup.ingest_summary(deduped_df)) == [
        (4, 3, 4170 / 3600)
    ]
    assert collect_sorted_tuples(
        dedup.duplicate_rows(catalog), "copy_no", "views", "same_as_first"
    ) == [(1, 10, True), (2, 15, False)]
    assert dedup.dedup_keep_first(catalog.drop("video_id")).count() == 5


@pytest.mark.parametrize("broadcast_limit", [1, 2])
def test_removes_duplicates_at_and_above_broadcast_limit(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_IDS", broadcast_limit)
    rows = [
        make_video(video_id, views=views)
        for views, video_id in enumerate(["a", None, "", "a", None, "A"])
    ]
    deduped_df = dedup.deduplicate_videos(
        make_table_df(spark, "videos", [*rows[::-1], rows[0]])
    )
    assert collect_sorted_tuples(deduped_df, "video_id", "views") == [
        (None, 1),
        ("", 2),
        ("A", 5),
        ("a", 0),
    ]


def test_enrich_channels_sums_duplicates_and_keeps_channels_with_failed_lookups(
    spark, catalog
):
    responses_df = make_table_df(
        spark,
        "responses",
        [
            make_channel_stats_response("c1", "One"),
            make_channel_stats_response("c2", "Old"),
            make_channel_stats_response("c2", None, minute=1),
        ],
    )
    enriched_df = channels.enrich_channels(catalog, responses_df)
    assert collect_sorted_tuples(
        enriched_df,
        "channel_id",
        "channel_name",
        "total_views",
        "total_hours",
        "tags",
        "topics",
    ) == [
        ("c1", "One", 45, 4110 / 3600, ["a", "a, z", "b"], ["T1", "T2"]),
        ("c2", None, 0, 0.0, [], []),
    ]


def test_id_only_item_gets_format_specific_defaults(spark):
    responses_df = make_table_df(
        spark,
        "responses",
        [
            make_lookup_response(
                {"id": None},
                {"id": "bare"},
                make_video_item("full", "x", "P1D", categoryId="10"),
            )
        ],
    )
    columns = [
        "pos",
        "video_id",
        "description",
        "category",
        "length_seconds",
        "audio_language",
        "views",
        "tags",
    ]
    assert collect_sorted_tuples(
        lookups.flatten_videos(
            responses_df, make_table_df(spark, "categories", CATEGORY_ROWS)
        ),
        *columns,
    ) == [
        (1, "bare", None, "Unknown", 0, "Unknown", 0, []),
        (2, "full", None, "Songs", 86400, "Unknown", None, []),
    ]
    assert collect_sorted_tuples(
        lookups.flatten_videos_raw(responses_df), *columns
    ) == [
        (1, "bare", "", "", 0, "", 0, []),
        (2, "full", "", "10", 0, "", None, []),
    ]


def test_quota_error_requires_status_403_and_quota_reason(spark):
    attempts = [
        make_quota_error(0),
        {**make_quota_error(1), "http_status": 500},
        make_response("videos", "k", "denied", 2, status=403),
    ]
    errors_df = responses.fetch_errors(
        make_table_df(
            spark,
            "responses",
            [*attempts, attempts[0], make_lookup_response(make_video_item("a"))],
        )
    )
    assert collect_sorted_tuples(errors_df, "fetched_at", "is_quota", "reason") == [
        (timestamp_at(0), True, "quotaExceeded"),
        (timestamp_at(1), False, "quotaExceeded"),
        (timestamp_at(2), False, None),
    ]
    assert "body" not in errors_df.columns


def test_listing_is_complete_only_if_pages_are_contiguous(spark):
    pages = [
        make_playlist_page("whole", ["a", None], 0, "t0"),
        make_playlist_page("whole", ["b"], 1),
        make_playlist_page("whole", ["stray"], 2),
        make_playlist_page("gap", ["a"], 0, "t0"),
        make_playlist_page("gap", ["c"], 2),
        make_playlist_page("spoilt", ["a"]),
        make_response("playlist_items", "spoilt", "<html>", minute=1),
    ]
    responses_df = make_table_df(spark, "responses", pages)
    assert collect_sorted_tuples(
        listings.listing_progress(responses_df).drop("endpoint")
    ) == [
        ("gap", False, 1, 1, 1, "t0"),
        ("spoilt", False, 0, 0, 0, None),
        ("whole", True, 2, 3, None, None),
    ]
    assert collect_sorted_tuples(
        listings.playlist_videos(responses_df), "playlist_id", "position", "video_id"
    ) == [
        ("gap", 1, "a"),
        ("gap", 2, "c"),
        ("whole", 1, "a"),
        ("whole", 2, "b"),
        ("whole", 3, "stray"),
    ]


def test_expands_all_url_types_and_preserves_duplicates(spark):
    urls = make_url_rows(
        f"{SITE}/watch?v=a",
        f"{SITE}/playlist?list=P",
        f"{SITE}/channel/C",
        f"{SITE}/@h",
        "nonsense",
    )
    handle_response = make_response(
        "search_channel", "h", {"items": [{"snippet": {"channelId": "C"}}]}
    )
    response_rows = [
        make_playlist_page("P", "aab"),
        make_search_page("C", "c"),
        handle_response,
    ]
    inputs = make_table_df(spark, "source_urls", urls), make_table_df(
        spark, "responses", response_rows
    )
    catalog_df = make_table_df(spark, "videos", [make_video("b", length_seconds=1800)])

    expected = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (3, "c"), (4, "c")]
    assert (
        collect_sorted_tuples(seeds.expand_urls(*inputs), "line_id", "video_id")
        == expected
    )
    assert collect_sorted_tuples(ingest.pending_video_ids(*inputs, catalog_df)) == [
        ("a", 1, 3),
        ("c", 3, 2),
    ]
    assert collect_sorted_tuples(seeds.source_yield(*inputs, catalog_df)) == [
        (1, "video", 1, 0, 0.0, 1, 0),
        (2, "playlist", 2, 1, 0.5, 0, 1),
        (3, "channel", 1, 0, 0.0, 1, 0),
        (4, "handle", 1, 0, 0.0, 0, 0),
        (5, None, 0, 0, 0.0, 0, 0),
    ]


def test_lookup_batches_contain_each_candidate_once_in_order(spark):
    counts_by_line = {1: 50, 2: 51, 3: 120}
    candidates = [
        (line_id, n // 7, n % 7, f"v{n}")
        for line_id, count in counts_by_line.items()
        for n in range(count)
    ]
    batches_df = ingest.build_lookup_batches(
        spark.createDataFrame(
            candidates, "line_id LONG, page_no INT, pos INT, video_id STRING"
        )
    )
    rows = collect_sorted_tuples(batches_df)
    assert [row[:3] for row in rows] == [
        (1, 0, 50),
        (2, 0, 50),
        (2, 1, 1),
        (3, 0, 50),
        (3, 1, 50),
        (3, 2, 20),
    ]
    assert ",".join(row[3] for row in rows) == ",".join(
        candidate[3] for candidate in candidates
    )


def test_reverted_edit_creates_new_version(spark):
    titles = ["old", "old", "new", "old"]
    responses_df = make_table_df(
        spark,
        "responses",
        [
            make_lookup_response(make_video_item("v", title=title), minute=n)
            for n, title in enumerate(titles)
        ],
    )
    assert collect_sorted_tuples(
        history.video_history(responses_df),
        "version_no",
        "title",
        "valid_from",
        "valid_to",
        "sightings",
    ) == [
        (1, "old", timestamp_at(0), timestamp_at(2), 2),
        (2, "new", timestamp_at(2), timestamp_at(3), 1),
        (3, "old", timestamp_at(3), None, 1),
    ]


def test_views_per_subscriber_uses_subscriber_count_as_of_fetch_time(spark):
    video_responses = [
        make_lookup_response(make_video_item("v", "100", channelId="c"), minute=minute)
        for minute in (0, 10, 25)
    ]
    channel_responses = [
        make_channel_stats_response("c", "C", count, minute)
        for count, minute in (("4", 10), ("5", 10), (None, 20), ("50", 30))
    ]
    ratios_df = history.views_per_subscriber(
        make_table_df(spark, "responses", video_responses + channel_responses)
    )
    assert collect_sorted_tuples(ratios_df, "fetched_at", "subscribers", "ratio") == [
        (timestamp_at(0), None, None),
        (timestamp_at(10), 5, 20.0),
        (timestamp_at(25), 5, 20.0),
    ]


def test_upload_cadence_uses_lower_median_and_utc_days(spark):
    minutes = [-1, 0, 0, 1440, 7200]
    videos_df = make_table_df(
        spark,
        "videos",
        [
            make_video(f"v{n}", channel_id="c", published_at=timestamp_at(m))
            for n, m in enumerate(minutes)
        ],
    )
    assert collect_sorted_tuples(trends.upload_cadence(videos_df)) == [
        ("c", 5, timestamp_at(7200), 60, 4 * 86400, 3)
    ]


def test_tag_pairs_counts_all_pairs_in_long_tag_lists(spark):
    common_tags = [f"t{n:03d}" for n in range(2 * tags.TAGS_PER_PIECE + 3)]
    rows = [make_video(f"v{n}", tags=[*common_tags, f"rare{n}"]) for n in range(5)] + [
        make_video("other", tags=[" T000", "t000"])
    ]
    pairs_df = tags.tag_pairs(make_table_df(spark, "videos", rows))
    assert values(pairs_df, "pair_videos") == [5] * (
        len(common_tags) * (len(common_tags) - 1) // 2
    )
    assert collect_dicts(pairs_df.where("tag_b = 't001'")) == [
        {
            "tag_a": "t000",
            "tag_b": "t001",
            "pair_videos": 5,
            "a_videos": 6,
            "b_videos": 5,
            "lift": 1.0,
        }
    ]
