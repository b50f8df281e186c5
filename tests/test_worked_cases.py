"""Test named queries against hand-computed results on small inputs covering ties, nulls and boundary values."""

from datetime import UTC, date, datetime
from math import log

import pytest

from clipledger.queries import catalog, channels, listings, responses, seeds
from tests.comparing import collect_sorted_tuples
from tests.rows import (
    SITE,
    timestamp_at,
    make_video_item,
    make_url_rows,
    make_lookup_response,
    make_playlist_page,
    make_channel_stats_response,
    make_response,
    make_search_page,
    make_video,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_tuples(
        query(spark, write_tables(tmp_path, **tables))
    )


def _make_uploads_response(
    channel_id: str, playlist_id: str | None, minute: float = 0
) -> dict:
    body = {
        "items": [{"contentDetails": {"relatedPlaylists": {"uploads": playlist_id}}}]
    }
    return make_response("channel_uploads", channel_id, body, minute)


def _make_video_with_channel_links(channel_id: str, target_ids: str, **columns) -> dict:
    return make_video(
        None,
        channel_id=channel_id,
        description=" ".join(f"/channel/{target_id}." for target_id in target_ids),
        **columns,
    )


def test_dedup_audit(run):
    videos = [
        make_video("v", batch_id="a", channel_id="lost", length_seconds=9),
        make_video("v", batch_id="B", channel_id="C", length_seconds=1800),
        make_video("V", batch_id="B", channel_id=""),
        make_video(None, batch_id="B", length_seconds=3600),
        make_video(None, batch_id="a"),
    ]
    assert run(catalog.dedup_audit, videos=videos) == [
        ("all", "", 5, 3, 2, 2, 1.5),
        ("batch", "B", 3, 3, 0, 2, 1.5),
        ("batch", "a", 2, 0, 2, 0, 0.0),
    ]


def test_reupload_groups(run):
    videos = [
        make_video("a", title=" My\t\r\nSONG ", length_seconds=5),
        make_video(
            "c",
            title="my song",
            length_seconds=5,
            published_at=timestamp_at(1),
            channel_id="C",
        ),
        make_video(
            "b", title="My Song", length_seconds=5, published_at=timestamp_at(1)
        ),
        make_video(
            "b", title="My Song", length_seconds=5, published_at=timestamp_at(0)
        ),
        make_video("longer", title="my song", length_seconds=6),
        *[make_video(f"zero{n}", title="x", length_seconds=0) for n in range(2)],
        *[make_video(f"blank{n}", title=" ", length_seconds=5) for n in range(2)],
    ]
    assert run(catalog.reupload_groups, videos=videos) == [
        ("a", None, 5, "b", 3),
        ("b", None, 5, "b", 3),
        ("c", "C", 5, "b", 3),
    ]


def test_language_category_totals(run):
    videos = [
        make_video(
            "a",
            audio_language="te",
            category="X",
            channel_id="C",
            length_seconds=900,
            views=1,
        ),
        make_video(
            "b", audio_language="te", category="X", channel_id="C", length_seconds=2700
        ),
        make_video("c", audio_language="", category="X", channel_id="", views=4),
        make_video("a", audio_language="en"),
        make_video(None, audio_language="en"),
    ]
    assert run(catalog.language_category_totals, videos=videos) == [
        ("all", "", "", 3, 1, 1.0, 5, 900),
        ("category", "", "X", 3, 1, 1.0, 5, 900),
        ("language", "Unknown", "", 1, 0, 0.0, 4, None),
        ("language", "te", "", 2, 1, 1.0, 1, 900),
        ("pair", "Unknown", "X", 1, 0, 0.0, 4, None),
        ("pair", "te", "X", 2, 1, 1.0, 1, 900),
    ]


def test_publishing_trend(run):
    publish_times = [
        (2020, 1, 31, 23, 59),
        (2020, 2, 1),
        (2020, 12, 1),
        (2021, 1, 1),
        (2021, 1, 2),
    ]
    videos = [
        make_video(
            f"v{n}",
            audio_language="te",
            published_at=datetime(*publish_time, tzinfo=UTC),
            length_seconds=seconds,
        )
        for n, (publish_time, seconds) in enumerate(
            zip(publish_times, [3600, 7200, 14400, 28800, None])
        )
    ]
    videos += [
        make_video("undated", audio_language="te"),
        make_video("mute", audio_language="", published_at=timestamp_at(0)),
    ]
    assert run(catalog.publishing_trend, videos=videos) == [
        ("te", date(2020, 1, 1), 1, 1.0, 1.0, 1.0),
        ("te", date(2020, 2, 1), 1, 2.0, 3.0, 3.0),
        ("te", date(2020, 12, 1), 1, 4.0, 7.0, 7.0),
        ("te", date(2021, 1, 1), 2, 8.0, 15.0, 14.0),
    ]


def test_top_channels_by_language(run):
    videos = [
        make_video(
            f"v{n}", audio_language="te", channel_id=f"c{n:02d}", length_seconds=1
        )
        for n in range(22)
    ]
    videos += [
        make_video("big", audio_language="te", channel_id="c21", length_seconds=3)
    ]
    videos += [make_video("none", audio_language="en", channel_id="c00")]
    videos += [make_video("stray", audio_language="te", length_seconds=9)]
    channel_rows = [{"channel_id": "c21", "channel_name": "N"}]
    assert run(
        catalog.top_channels_by_language, videos=videos, channels=channel_rows
    ) == [
        ("en", 1, "c00", None, 1, 0, None),
        ("te", 1, "c21", "N", 2, 4, 0.16),
        *[("te", n + 2, f"c{n:02d}", None, 1, 1, 0.04) for n in range(19)],
    ]


def test_top_videos_per_channel(run):
    videos = [
        make_video(video_id, channel_id="C", views=1) for video_id in "edcbaZ"
    ] + [make_video("top", channel_id="C", views=4)]
    videos += [make_video("a", channel_id="C", views=99)]
    videos += [
        make_video("unseen", channel_id="D"),
        make_video("zero", channel_id="D", views=0),
    ]
    assert run(catalog.top_videos_per_channel, videos=videos) == [
        ("C", 1, "top", None, 4, 0.4),
        *[
            ("C", rank, video_id, None, 1, 0.1)
            for rank, video_id in enumerate("Zabc", start=2)
        ],
        ("D", 1, "zero", None, 0, None),
    ]


def test_channel_drift(run):
    videos = [
        make_video(
            "v",
            channel_id="C",
            views=5,
            length_seconds=1800,
            tags=[" a", "A", "b ", "b", "", None],
        )
    ] * 2
    channel_rows = [
        {"channel_id": "C", "total_views": 12, "total_hours": 3.0, "tags": ["a "]},
        {"channel_id": "T"},
    ]
    assert run(
        channels.channel_drift,
        videos=[*videos, make_video("w", channel_id="N"), make_video("x")],
        channels=channel_rows,
    ) == [
        ("C", "both", 12, 10, -2, 3.0, 1.0, 2),
        ("N", "catalog_only", None, 0, None, None, 0.0, 0),
        ("T", "table_only", None, None, None, None, None, 0),
    ]


def test_channel_coverage(run):
    response_rows = [
        make_channel_stats_response("C", "c"),
        make_channel_stats_response("D", "d"),
        make_channel_stats_response("E", None),
    ]
    response_rows += [
        _make_uploads_response("C", "U"),
        make_playlist_page("U", "abca"),
        make_search_page("C", "ad"),
    ]
    videos = [
        make_video("a", channel_id="C"),
        make_video("a", channel_id="C"),
        make_video("b", channel_id="other"),
    ]
    assert run(channels.channel_coverage, responses=response_rows, videos=videos) == [
        ("C", 3, 3, 2, 1, 2, 1 / 3),
        ("D", 3, 0, 0, 0, 0, 0.0),
    ]


def test_distinctive_channel_tags(run):
    videos = [
        make_video("a", channel_id="C", tags=["Own", " own", "both", None]),
        make_video("b", channel_id="C", tags=["OWN"]),
        make_video("c", channel_id="D", tags=["both", *"kjihgfedcba"]),
        make_video("d", channel_id="E", tags=[" "]),
    ]
    assert run(channels.distinctive_channel_tags, videos=videos) == [
        ("C", 1, "own", 2, 1, pytest.approx(2 * log(2))),
        ("C", 2, "both", 1, 2, 0.0),
        *[
            ("D", rank, tag, 1, 1, pytest.approx(log(2)))
            for rank, tag in enumerate("abcdefghij", start=1)
        ],
    ]


def test_channel_discovery_hops(run):
    videos = [
        _make_video_with_channel_links("S", "bBS"),
        _make_video_with_channel_links("b", "D"),
        _make_video_with_channel_links("B", "DS"),
        _make_video_with_channel_links("X", "S"),
    ]
    urls = make_url_rows("/channel/S?x", "/channel/T", "@X")
    assert run(channels.channel_discovery_hops, videos=videos, source_urls=urls) == [
        ("B", 1, "S", True),
        ("D", 2, "B", False),
        ("S", 0, None, True),
        ("T", 0, None, False),
        ("b", 1, "S", True),
    ]


def test_spread_channel_language(run):
    videos = [
        _make_video_with_channel_links("A", "M", audio_language=" TE-in"),
        _make_video_with_channel_links("B", "M", audio_language="te"),
        _make_video_with_channel_links("B", "", audio_language="en"),
        _make_video_with_channel_links("M", "AN", audio_language="Unknown"),
        _make_video_with_channel_links("X", "Y"),
    ]
    assert run(channels.spread_channel_language, videos=videos) == [
        ("A", "te", 0),
        ("B", "en", 0),
        ("M", "en", 1),
        ("N", "en", 2),
        ("X", None, None),
        ("Y", None, None),
    ]


def test_unavailable_videos(run):
    response_rows = [
        make_response(
            "videos", "gone,back,,never", {"items": [make_video_item("gone")]}
        ),
        make_response(
            "videos", "gone,back", {"items": [make_video_item("back")]}, minute=5
        ),
        make_response("videos", "back,failed", {}, minute=6, status=500),
        make_response("videos", "back,cut", "{", minute=7),
    ]
    videos = [make_video("gone"), make_video("gone"), make_video("Never")]
    assert run(
        responses.unavailable_videos, responses=response_rows, videos=videos
    ) == [
        ("gone", timestamp_at(5), timestamp_at(0), 2),
        ("never", timestamp_at(0), None, 0),
    ]


def test_view_growth(run):
    response_rows = [
        make_lookup_response(make_video_item("v", "10"), make_video_item("once")),
        make_lookup_response(
            make_video_item("v", None), make_video_item("v", "1.5"), minute=60
        ),
        make_lookup_response(make_video_item("v", "99"), minute=720),
        make_lookup_response(
            make_video_item("v", "98"), make_video_item("v", "16"), minute=720
        ),
        make_lookup_response(make_video_item("v", "15"), minute=2160),
    ]
    assert run(responses.view_growth, responses=response_rows * 2) == [
        ("v", timestamp_at(720), timestamp_at(0), 16, 6, 12.0),
        ("v", timestamp_at(2160), timestamp_at(720), 15, -1, -1.0),
    ]


def test_retry_outcomes(run):
    attempts = {
        "at once": [(0, 200), (1, 500)],
        "later": [(1439, None), (1440, 403), (1440.5, 200)],
        "never": [(1440, 404)],
    }
    response_rows = [
        make_response("videos", key, None, minute, status=code)
        for key in attempts
        for minute, code in attempts[key]
    ]
    assert run(responses.retry_outcomes, responses=response_rows * 2) == [
        ("videos", date(2025, 1, 1), 2, 1, 1, 0, 2, 90.0),
        ("videos", date(2025, 1, 2), 1, 0, 0, 1, 1, None),
    ]


def test_channel_upload_videos(run):
    snippet_body = {"items": [{}, {"snippet": {"resourceId": {"videoId": "c"}}}]}
    response_rows = [
        _make_uploads_response("C", "stale"),
        _make_uploads_response("C", "U", minute=1),
        _make_uploads_response("D", None),
        make_playlist_page("stale", "x"),
    ]
    response_rows += [
        make_playlist_page("U", "z"),
        make_playlist_page("U", "aa"),
        make_response("playlist_items", "U", snippet_body, page_no=2),
    ]
    assert run(listings.channel_upload_videos, responses=response_rows) == [
        ("C", "U", 0, 0, "a"),
        ("C", "U", 0, 1, "a"),
        ("C", "U", 2, 1, "c"),
    ]


def test_playlist_totals(run):
    response_rows = [
        make_playlist_page("P", "aabcdx"),
        make_playlist_page("Q", "x"),
        make_playlist_page("bare", [None]),
    ]
    videos = [
        make_video("a", audio_language="te", length_seconds=1800, views=2),
        make_video("b", audio_language="en", views=3),
    ]
    videos += [
        make_video(video_id, audio_language="Unknown", length_seconds=900)
        for video_id in "acd"
    ]
    assert run(listings.playlist_totals, responses=response_rows, videos=videos) == [
        ("P", 6, 5, 4, 1.0, 5, "en"),
        ("Q", 1, 1, 0, 0.0, 0, None),
    ]


def test_playlist_channel_groups(run):
    videos = [
        make_video(video_id, channel_id=channel_id)
        for video_id, channel_id in zip("abcdea", ["a", "B", "c", "d", "", "d"])
    ]
    response_rows = [
        make_playlist_page("P", "ab"),
        make_playlist_page("Q", "bcex"),
        make_playlist_page("R", "dex"),
    ]
    assert run(
        listings.playlist_channel_groups, responses=response_rows, videos=videos
    ) == [
        ("B", "B", 3),
        ("a", "B", 3),
        ("c", "B", 3),
        ("d", "d", 1),
    ]


def test_canonical_sources(run):
    urls = [
        f"{SITE}/watch?t=1&v=a#x",
        f" {SITE}/watch?t=1&v=a#x",
        "https://rl.example/a?si",
        f"{SITE}/shorts/A",
    ]
    urls += [
        f"{SITE}/watch?v=&list=P",
        f"{SITE}/playlist?x&list=P",
        "@me/videos",
        "mail@me",
    ]
    assert run(seeds.canonical_sources, source_urls=make_url_rows(*urls)) == [
        ("handle", "me", 7, 1, 1),
        ("playlist", "P", 6, 1, 1),
        ("video", "A", 4, 1, 1),
        ("video", "a", 1, 3, 2),
    ]


def test_resolve_handles(run):
    def make_search_response(handle: str, *channel_ids: str | None, **kwargs) -> dict:
        hits = [{"snippet": {"channelId": channel_id}} for channel_id in channel_ids]
        return make_response("search_channel", handle, {"items": hits}, **kwargs)

    response_rows = [
        make_search_response("a", "old"),
        make_search_response("a", "C", "D"),
        make_search_response("b", None, "D"),
        make_search_response("c", "C", status=403),
    ]
    response_rows += [
        make_search_response("d", "C"),
        make_response("search_channel", "d", "{", minute=1),
        make_search_response("A", "C", page_no=1),
    ]
    urls = make_url_rows(*[f"{SITE}/@{handle}" for handle in "aabcdA"])
    assert run(seeds.resolve_handles, responses=response_rows, source_urls=urls) == [
        ("A", None, "not_fetched"),
        ("a", "C", "resolved"),
        ("b", None, "no_hit"),
        ("c", None, "not_fetched"),
        ("d", None, "no_hit"),
    ]
