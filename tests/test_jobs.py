"""End-to-end job tests covering output files, idempotency and crash recovery.

The malformed files and response bodies in this module are synthetic.
"""

import csv
import logging
from pathlib import Path

import pytest

from clipledger.cli import JOBS, build_parser, main
from clipledger.filesystem import Location
from clipledger.jobs import exchange, ingest, responses
from clipledger.schemas import VIDEO_HEADERS, VIDEOS
from clipledger.sources.catalog import read_videos
from tests.comparing import collect_sorted_tuples, values
from tests.rows import (
    SITE,
    timestamp_at,
    to_csv_text,
    make_video_item,
    to_json_lines,
    make_lookup_response,
    make_playlist_page,
    make_channel_stats_response,
    make_quota_error,
    make_response,
    make_search_page,
    make_video,
    write_files,
    write_table,
)

URLS = [
    f"{SITE}/watch?v=a",
    "",
    f"{SITE}/playlist?list=P",
    f"{SITE}/channel/C",
    f"{SITE}/playlist?list=broken",
]
SAVED_RESPONSES = [
    make_playlist_page("P", ["a", "b", "old"]),
    make_search_page("C", ["b", "c", "removed"]),
    make_playlist_page("broken", ["d"], token="more"),
    make_response(
        "channel_uploads",
        "C",
        {"items": [{"contentDetails": {"relatedPlaylists": {"uploads": "P"}}}]},
    ),
    make_lookup_response(
        *[
            make_video_item(
                name, "10", channelId="C", categoryId="10", defaultAudioLanguage="te"
            )
            for name in ("a", "b", "old")
        ]
    ),
    make_lookup_response(
        make_video_item("b", "20", channelId="C"),
        make_video_item("c", "30", channelId="C"),
        make_video_item("d", "40", channelId="D"),
        minute=60,
    ),
    make_channel_stats_response("C", "Channel C"),
    make_quota_error(30),
    make_response("videos", "cut", '{"items":['),
]


class Stop(Exception):
    """Raised to simulate a job being killed."""


def _stop(*arguments):
    raise Stop


@pytest.fixture
def home(tmp_path) -> Path:
    """Create a URL list, saved responses, and a catalog with two rows for the video ``old``."""
    write_files(
        tmp_path,
        {
            "urls.txt": "\n".join(URLS),
            "saved/day.jsonl": to_json_lines(SAVED_RESPONSES),
        },
    )
    existing_rows = [
        make_video("old", channel_id="O", views=views, batch_id="b", row_seq=views)
        for views in (1, 2)
    ]
    write_table(tmp_path / "catalog/first.parquet", "videos", existing_rows)
    return tmp_path


def _prepare_inputs(home: Path, catalog: str = "catalog") -> list[Path]:
    return [home / "urls.txt", home / "saved", home / catalog]


def _list_visible_names(directory: Path) -> list[str]:
    return sorted(
        path.name
        for path in directory.iterdir()
        if not path.name.startswith(("_", "."))
    )


def _read_latest_version(spark, table_path: Path):
    return spark.read.parquet(str(table_path / _list_visible_names(table_path)[-1]))


def test_ingest_appends_one_csv_batch_and_is_idempotent(spark, home):
    added_df = ingest.ingest_videos(spark, *_prepare_inputs(home))
    expected = [
        (1, "a", 10),
        (3, "a", 10),
        (3, "b", 20),
        (4, "b", 20),
        (4, "c", 30),
        (5, "d", 40),
    ]
    assert collect_sorted_tuples(added_df, "line_id", "video_id", "views") == expected

    initial_batch, new_batch = _list_visible_names(home / "catalog")
    header, *records = csv.reader(
        (home / "catalog" / new_batch).read_text().splitlines()
    )
    assert (initial_batch, new_batch[:9], header) == (
        "first.parquet",
        "metadata_",
        list(VIDEO_HEADERS.values()),
    )
    assert [(record[0], record[5]) for record in records] == list(
        zip("aabbcd", ["Music"] * 2 + ["Unknown"] * 4)
    )

    assert ingest.ingest_videos(spark, *_prepare_inputs(home)).isEmpty()
    assert _list_visible_names(home / "catalog") == [initial_batch, new_batch]


def test_interrupted_ingest_commits_no_batch(spark, home, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "move_to", _stop)
        ingest.ingest_videos(spark, *_prepare_inputs(home, "new"))
    assert read_videos(spark, home / "new").isEmpty()
    assert values(
        ingest.ingest_videos(spark, *_prepare_inputs(home, "new")), "video_id"
    ) == [*"aabbcd", "old"]


def test_collection_ingest_assigns_one_batch_per_line_and_logs_broken_listings(
    spark, home
):
    added_df = ingest.ingest_collections(spark, *_prepare_inputs(home), home / "log")
    assert collect_sorted_tuples(added_df, "line_id", "video_id") == [
        (3, "a"),
        (3, "b"),
        (4, "c"),
    ]
    stored_rows = collect_sorted_tuples(
        read_videos(spark, home / "catalog").where("video_id <> 'old'"),
        "batch_id",
        "row_seq",
        "video_id",
    )
    assert [(batch_id[-1], *rest) for batch_id, *rest in stored_rows] == [
        ("3", 0, "a"),
        ("3", 1, "b"),
        ("4", 0, "c"),
    ]
    assert collect_sorted_tuples(
        _read_latest_version(spark, home / "log/rejected_urls")
    ) == [(1, URLS[0], "video"), (2, "", None)]
    assert collect_sorted_tuples(
        _read_latest_version(spark, home / "log/broken_listings")
    ) == [("playlist_items", "broken", 5, 1, "more")]

    assert ingest.ingest_collections(
        spark, *_prepare_inputs(home), home / "log"
    ).isEmpty()
    assert len(_list_visible_names(home / "catalog")) == 2


def test_distinct_ingest_appends_to_table_and_replaces_snapshot(spark, home, caplog):
    caplog.set_level(logging.INFO, "clipledger")
    snapshot_df = ingest.ingest_videos_distinct(
        spark, *_prepare_inputs(home), home / "snapshot"
    )
    expected = [
        ("a", True, "10", 10),
        ("b", True, "", 20),
        ("d", True, "", 40),
        ("old", False, None, 1),
    ]
    assert (
        collect_sorted_tuples(snapshot_df, "video_id", "is_new", "category", "views")
        == expected
    )
    assert "the snapshot has 4 videos, 3 channels and 0.05 hours" in caplog.messages

    assert (
        values(
            ingest.ingest_videos_distinct(
                spark, *_prepare_inputs(home), home / "snapshot"
            ),
            "is_new",
        )
        == [False] * 4
    )
    assert (
        read_videos(spark, home / "catalog").count(),
        read_videos(spark, home / "snapshot").count(),
    ) == (5, 4)
    assert len(_list_visible_names(home / "catalog")) == 2


def test_resumed_ingest_adds_missing_videos_and_ignores_uncommitted_write(spark, home):
    first_run_df = ingest.resume_ingest(
        spark, *_prepare_inputs(home), fetched_until=timestamp_at(30).isoformat()
    )
    write_table(
        home / "catalog/_draft_killed/data/part-0.parquet", "videos", [make_video("c")]
    )
    second_run_df = ingest.resume_ingest(spark, *_prepare_inputs(home))
    assert collect_sorted_tuples(first_run_df, "video_id", "views") == [
        ("a", 10),
        ("b", 10),
    ]
    assert collect_sorted_tuples(second_run_df, "video_id", "views") == [
        ("c", 30),
        ("d", 40),
    ]
    assert ingest.resume_ingest(spark, *_prepare_inputs(home)).isEmpty()
    assert len(_list_visible_names(home / "catalog")) == 3


BATCHES = {
    "metadata_2.csv": to_csv_text(
        {
            "video_id": "v1",
            "channel_id": "C",
            "length_seconds": 30,
            "audio_language": "te",
            "views": 15,
            "tags": "b, a",
        },
        {
            "video_id": "v2",
            "channel_id": "K",
            "length_seconds": 4050,
            "category": "News, live",
            "topics": "T1, T2",
        },
    ),
    "deduplicated_1.csv": to_csv_text(
        {"video_id": "v1", "channel_id": "C", "views": 12},
        columns=["video_id", "channel_id", "views"],
    ),
    "deduplicated_0.csv": to_csv_text(
        {
            "video_id": "v1",
            "audio_language": "te",
            "views": "10.0",
            "published": "05/06/2024",
        }
    ),
    "metadata_3.csv": to_csv_text({"video_id": "lost"}) + '"cut off',
    "notes.txt": "not a batch",
    "old/metadata_0.csv": to_csv_text({"video_id": "below"}),
}
METRICS_HEADER = "sum,min,max,mean,Total Duration,Min Duration,Max Duration,Avg Duration,Video Count,Total Views"
LONG_VIDEO_METRICS = (
    "4050,4050,4050,4050.0,1.12 hours,1.12 hours,1.12 hours,1.12 hours,1,0"
)
EXPECTED_REPORT = f"""Total Duration of All Videos: 1.13 hours
Total Videos: 3
Unique Channels: 2
Min Duration: 30.00 seconds
Max Duration: 1.12 hours
Average Duration: 34.00 minutes
Total Duplicate Entries: 2
Unique Duplicate Videos: 1

Language Analysis:
Audio Language,{METRICS_HEADER}
te,30,30,30,30.0,30.00 seconds,30.00 seconds,30.00 seconds,30.00 seconds,2,25


Domain Analysis:
Category,{METRICS_HEADER}
"News, live",{LONG_VIDEO_METRICS}


Topic Analysis:
Topics,{METRICS_HEADER}
T1,{LONG_VIDEO_METRICS}
T2,{LONG_VIDEO_METRICS}


"""


@pytest.fixture
def live(home) -> Path:
    return Path(write_files(home / "live", BATCHES))


REFRESH_TOTALS = [
    ("channels", "C", 5, 300, 90),
    ("channels", "D", 1, 60, 40),
    ("channels", "O", 2, 0, 3),
    ("compact", "", 5, 240, 101),
    ("ingest", "", 6, 360, 130),
    ("report", "Unknown", 4, 240, 110),
    ("report", "te", 2, 120, 20),
]


def test_audit_reports_status_for_every_directory_entry(spark, home, live):
    (live / "nothing.csv").touch()
    audit_df = exchange.audit_catalog_files(spark, live, home / "audit")
    assert collect_sorted_tuples(
        audit_df, "path", "status", "record_count", "in_report"
    ) == [
        ("live/deduplicated_0.csv", "ok", 1, True),
        ("live/deduplicated_1.csv", "ok", 1, False),
        ("live/metadata_2.csv", "ok", 2, True),
        ("live/metadata_3.csv", "open_quote", None, False),
        ("live/notes.txt", "ignored", None, False),
        ("live/nothing.csv", "empty", None, False),
        ("live/old", "ignored", None, False),
    ]


def test_import_reports_skipped_files(spark, home, live):
    (live / "nothing.csv").touch()
    assert values(
        exchange.import_catalog_files(spark, live, home / "out"), "video_id"
    ) == ["v1", "v1", "v1", "v2"]
    assert _read_latest_version(spark, home / "out/records").count() == 4
    skipped = collect_sorted_tuples(
        _read_latest_version(spark, home / "out/skipped_files")
    )
    assert skipped == [
        ("live/metadata_3.csv", "open_quote"),
        ("live/nothing.csv", "empty"),
    ]


def test_each_export_writes_to_unique_path(spark, home):
    exports = [
        exchange.export_catalog_csv(spark, home / "catalog", home / "exports")
        for _ in range(2)
    ]
    assert [values(export_df, "views") for export_df in exports] == [[1, 2], [1, 2]]
    assert len(_list_visible_names(home / "exports")) == 2


def test_merge_is_idempotent(spark, home, live):
    first_run_df = exchange.merge_files_into_catalog(
        spark, home / "catalog", live, home / "merged"
    )
    assert collect_sorted_tuples(first_run_df, "video_id", "action") == [
        ("old", "kept"),
        ("v1", "inserted"),
        ("v2", "inserted"),
    ]
    second_run_df = exchange.merge_files_into_catalog(
        spark, home / "merged", live, home / "merged"
    )
    assert collect_sorted_tuples(second_run_df, "video_id", "action") == [
        ("old", "kept"),
        ("v1", "matched"),
        ("v2", "matched"),
    ]
    merged_df = _read_latest_version(spark, home / "merged")
    assert merged_df.schema.simpleString() == VIDEOS.simpleString()
    assert collect_sorted_tuples(merged_df, "video_id", "views", "topics") == [
        ("old", 1, None),
        ("v1", 10, None),
        ("v2", None, ["T1", "T2"]),
    ]


def test_migration_writes_arrays_and_quarantines_malformed_lists(spark, home):
    records = [
        {
            "video_id": "x",
            "category": "10",
            "tags": "['a, b', \"it's\"]",
            "topics": "['cut",
        },
        {"video_id": "y"},
    ]
    exchange.migrate_raw_files(
        spark,
        write_files(home / "raw", {"2024/a/metadata.csv": to_csv_text(*records)}),
        home / "out",
    )
    assert collect_sorted_tuples(
        read_videos(spark, home / "out/videos"),
        "video_id",
        "category",
        "audio_language",
        "tags",
        "topics",
    ) == [
        ("x", "Music", "Unknown", ["a, b", "it's"], []),
        ("y", "Unknown", "Unknown", [], []),
    ]
    assert collect_sorted_tuples(
        _read_latest_version(spark, home / "out/malformed_lists")
    ) == [("x", "raw/2024/a/metadata.csv", 0, "['cut", None)]


def test_load_responses_partitions_by_endpoint_and_quarantines_malformed_bodies(
    spark, home
):
    responses.load_responses(spark, home / "saved", home / "answers")
    version_path = home / "answers/v00000001.parquet"
    assert (
        spark.read.parquet(
            str(version_path / "verdict=readable/endpoint=videos")
        ).count()
        == 2
    )
    assert values(
        spark.read.parquet(str(version_path / "verdict=quarantined")), "body"
    ) == ['{"items":[']
    added_df = ingest.ingest_videos(
        spark, home / "urls.txt", home / "answers", home / "catalog"
    )
    assert values(added_df, "video_id") == [*"aabbcd"]


def test_error_log_records_each_failure_once(spark, home):
    for new_responses in ([], [], [make_quota_error(90)]):
        write_files(home, {"saved/later.jsonl": to_json_lines(new_responses)})
        responses.log_fetch_errors(spark, home / "saved", home / "errors")
    assert values(spark.read.parquet(str(home / "errors/*.parquet")), "fetched_at") == [
        timestamp_at(30),
        timestamp_at(90),
    ]
    assert len(_list_visible_names(home / "errors")) == 2


def test_fetch_plans_list_pending_requests(spark, home):
    responses.plan_listing_restarts(spark, home / "saved", home / "restarts")
    ingest.plan_lookups(spark, *_prepare_inputs(home), home / "lookups")
    assert collect_sorted_tuples(
        _read_latest_version(spark, home / "restarts"), "request_key", "resume_page_no"
    ) == [("broken", 1)]
    assert values(_read_latest_version(spark, home / "lookups"), "request_key") == [
        "a",
        "a,b",
        "b,c,removed",
        "d",
    ]


def test_cli_runs_jobs_and_queries(spark, home, odd_dir, capsys):
    write_files(home, {"urls.txt": "https://c.test/c"})
    main(
        [
            "ingest-videos",
            *map(str, _prepare_inputs(home)),
            "--site",
            "clips.test,c.test",
            "--file-format",
            "parquet",
        ]
    )
    assert values(read_videos(spark, home / "catalog"), "video_id") == [
        "c",
        "old",
        "old",
    ]

    main(["query", "catalog_summary", odd_dir, "--save", str(home / "summary")])
    assert "unique_channels" in capsys.readouterr().out
    assert _read_latest_version(spark, home / "summary").count() == 1
    assert all(
        job.__name__.replace("_", "-") in build_parser().format_help() for job in JOBS
    )
