"""Tests that directory reads include every stored file and list the directory at most twice."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from clipledger.filesystem import Location
from clipledger.jobs import exchange, ingest
from clipledger.sources.catalog import read_videos
from clipledger.sources.csv_reader import WHOLE_FILE_BYTES_SETTING, read_csv_tree
from tests.comparing import collect_sorted_tuples, values
from tests.rows import to_csv_text, write_files

STORED_PATHS = [
    "a/metadata.csv",
    "_old/metadata.csv",
    "a/_more.csv",
    ".b/copy/metadata.csv",
]
DRAFT_PATH = f"a/_draft_{'0' * 32}/data/part.csv"


@pytest.fixture
def raw(tmp_path) -> Path:
    """Create a legacy-format table with one video per file, using the file path as the video ID."""
    return Path(
        write_files(
            tmp_path / "raw",
            {
                path: to_csv_text({"video_id": path})
                for path in (*STORED_PATHS, DRAFT_PATH)
            },
        )
    )


def test_snapshot_and_migration_include_hidden_paths(spark, tmp_path, raw):
    write_files(tmp_path, {"urls.txt": "", "saved/day.jsonl": ""})
    snapshot_df = ingest.extend_raw_catalog(
        spark, tmp_path / "urls.txt", tmp_path / "saved", raw, tmp_path / "snapshot"
    )
    assert values(snapshot_df, "video_id") == sorted(STORED_PATHS)
    assert values(
        exchange.migrate_raw_files(spark, raw, tmp_path / "migrated"), "video_id"
    ) == sorted(STORED_PATHS)


@pytest.mark.parametrize("whole_file_bytes", [0, 10_000])
def test_hidden_files_keep_their_paths(spark, configure, raw, whole_file_bytes):
    configure({WHOLE_FILE_BYTES_SETTING: whole_file_bytes})
    write_files(raw, {"_old/nothing.csv": ""})
    files = read_csv_tree(Location(spark, raw), {"id": "Video ID"})
    assert collect_sorted_tuples(files.rows(), "id", "path") == [
        (path, f"raw/{path}") for path in sorted(STORED_PATHS)
    ]
    assert collect_sorted_tuples(files.skipped()) == [("raw/_old/nothing.csv", "empty")]

    single_file = read_csv_tree(
        Location(spark, raw / "a/_more.csv"), {"id": "Video ID"}
    )
    assert collect_sorted_tuples(single_file.rows(), "id", "path") == [
        ("a/_more.csv", "_more.csv")
    ]


def test_read_lists_directory_once_for_discovery_and_once_for_scan(
    spark, tmp_path, monkeypatch
):
    contents = {
        "a.csv": to_csv_text({"video_id": "a"}),
        "_b.csv": to_csv_text({"video_id": "b"}),
        "c.csv": "",
    }
    live_dir = write_files(tmp_path / "live", contents)
    listed_paths = []

    def record_calls(target_class: type, method: str, get_path) -> None:
        original = getattr(target_class, method)

        def wrapper(*args, **kwargs):
            listed_paths.append(get_path(*args))
            return original(*args, **kwargs)

        monkeypatch.setattr(target_class, method, wrapper)

    for method in ("_entries", "write_listing"):
        record_calls(Location, method, lambda location, *rest: location.path)
    for method in ("load", "text", "parquet"):
        record_calls(DataFrameReader, method, lambda reader, paths, *rest: str(paths))
    assert values(read_videos(spark, live_dir), "video_id") == ["a", "b"]
    assert sum(live_dir in path for path in listed_paths) == 2
