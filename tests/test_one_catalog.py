"""All jobs share one catalog, with no data loss across rewrites, late-arriving files, streams and both formats.

The malformed files and lists in this module are synthetic test data.
"""

import csv
import io
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clipledger.filesystem import Location
from clipledger.jobs import ingest
from clipledger.plans.scratch import scratch_path, scratch_scope
from clipledger.sources.catalog import Catalog, Rewrite, read_archive, read_videos
from tests.comparing import collect_sorted_tuples, values
from tests.rows import (
    SITE,
    to_csv_text,
    make_video_item,
    to_json_lines,
    make_lookup_response,
    make_playlist_page,
    write_files,
    write_table,
)


def _prepare_collection_inputs(
    base_dir: Path, video_ids, response_rows: list[dict]
) -> list[Path]:
    urls = "\n".join(f"{SITE}/watch?v={video_id}" for video_id in video_ids)
    write_files(
        base_dir, {"urls.txt": urls, "saved/day.jsonl": to_json_lines(response_rows)}
    )
    return [base_dir / "urls.txt", base_dir / "saved"]


def _read_csv_rows(directory: Path, *headers: str) -> list[tuple]:
    """Read the given columns from a directory's CSV files as sorted tuples, using the standard CSV reader."""
    readers = [
        csv.DictReader(io.StringIO(file.read_bytes().decode(), newline=""))
        for file in directory.glob("*.csv")
    ]
    return sorted(
        tuple(record[header] for header in headers)
        for reader in readers
        for record in reader
    )


def test_files_arriving_during_rewrite_remain_in_live_catalog(
    spark, tmp_path, monkeypatch
):
    live_dir = tmp_path / "live"
    original_move_to = Location.move_to
    catalog = Catalog(
        spark, write_files(live_dir, {"a.csv": to_csv_text({"video_id": "read"})})
    )
    rewrite = Rewrite(catalog, tmp_path / "old files")
    videos_df = catalog.read()
    write_files(live_dir, {"b.csv": to_csv_text({"video_id": "late"})})

    def move_then_write_file(source: Location, target: Location) -> None:
        original_move_to(source, target)
        if not live_dir.exists():
            write_files(live_dir, {"c.csv": to_csv_text({"video_id": "midway"})})

    monkeypatch.setattr(Location, "move_to", move_then_write_file)
    rewrite.publish_rows(videos_df)
    assert values(read_videos(spark, live_dir), "video_id") == [
        "late",
        "midway",
        "read",
    ]
    assert values(read_archive(spark, tmp_path / "old files"), "video_id") == ["read"]


def test_empty_video_id_is_ingested_only_once(spark, tmp_path):
    inputs = _prepare_collection_inputs(
        tmp_path, [""], [make_lookup_response(make_video_item(""))]
    )
    assert [
        ingest.ingest_videos(spark, *inputs, tmp_path / "catalog").count()
        for _ in range(2)
    ] == [1, 0]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_videos,
        ingest.ingest_collections,
        ingest.ingest_videos_distinct,
        ingest.resume_ingest,
    ],
)
def test_ingest_filters_videos_before_shuffle_and_materializes_wide_rows_once(
    spark, tmp_path, plans, job
):
    response_rows = [
        make_playlist_page("P", "a"),
        make_lookup_response(make_video_item("a"), make_video_item("unwanted")),
    ]
    write_files(
        tmp_path,
        {
            "urls.txt": f"{SITE}/playlist?list=P",
            "saved/day.jsonl": to_json_lines(response_rows),
        },
    )
    extra_args = (
        [tmp_path / "output"]
        if job in (ingest.ingest_collections, ingest.ingest_videos_distinct)
        else []
    )
    with scratch_scope(spark):
        explain_output = plans(
            job(
                spark,
                tmp_path / "urls.txt",
                tmp_path / "saved",
                tmp_path / "catalog",
                *extra_args,
            )
        )
        scratch_files = Path(scratch_path(spark)).parent.glob("*/*.parquet")
        assert (
            len(
                {
                    file.parent
                    for file in scratch_files
                    if "description" in pq.read_schema(file).names
                }
            )
            == 1
        )

    (plan,) = [
        plan
        for plan in explain_output.split("== Physical Plan ==")
        if "snippet.description" in plan
    ]
    below_window = plan.rpartition("WindowGroupLimit [video_id")[2].partition(
        "Generate posexplode"
    )[0]
    assert (
        re.search("BroadcastHashJoin.*LeftSemi", below_window)
        and "Exchange" not in below_window
    )


def test_extend_raw_catalog_leaves_legacy_file_unchanged(spark, tmp_path):
    original_csv = to_csv_text(
        {"video_id": "old", "tags": "['cut", "category": "10"}, {"video_id": "old"}
    )
    response_rows = [
        make_lookup_response(
            make_video_item("old"),
            make_video_item("new", categoryId="27", tags=["it's", "a"]),
        )
    ]
    inputs = _prepare_collection_inputs(tmp_path, ["old", "new"], response_rows)
    csv_path = (
        Path(write_files(tmp_path, {"metadata.csv": original_csv})) / "metadata.csv"
    )
    for is_new in (True, False):
        snapshot_df = ingest.extend_raw_catalog(
            spark, *inputs, csv_path, tmp_path / "snapshot"
        )
        assert collect_sorted_tuples(snapshot_df, "video_id", "is_new") == [
            ("new", is_new),
            ("old", False),
        ]
        assert _read_csv_rows(tmp_path / "snapshot", "Category", "Tags", "Topics") == [
            ("10", "['cut", ""),
            ("27", "[\"it's\", 'a']", "[]"),
        ]
    assert csv_path.read_bytes().decode() == original_csv


def test_plan_next_requests_on_initial_and_subsequent_runs(spark, tmp_path):
    write_files(tmp_path, {"urls.txt": f"{SITE}/playlist?list=P\n{SITE}/@name"})
    paths = [
        tmp_path / name for name in ("urls.txt", "saved", "catalog", "channels", "work")
    ]
    handle_request = ("search_channel", "name", 0, None)
    assert collect_sorted_tuples(ingest.plan_next_requests(spark, *paths)) == [
        ("playlist_items", "P", 0, None),
        handle_request,
    ]

    video_ids = [f"v{n:03d}" for n in range(121)]
    response_rows = [
        make_playlist_page("P", video_ids, token="more"),
        make_lookup_response(make_video_item("v000", channelId="C")),
    ]
    write_files(tmp_path, {"saved/day.jsonl": to_json_lines(response_rows)})
    requests = collect_sorted_tuples(ingest.plan_next_requests(spark, *paths))
    assert requests[:3] == [
        ("channel_stats", "C", 0, None),
        ("playlist_items", "P", 1, "more"),
        handle_request,
    ]
    lookups_df = spark.read.parquet(str(tmp_path / "work/v00000002.parquet")).where(
        "endpoint = 'videos'"
    )
    assert values(lookups_df, "request_key") == [
        ",".join(video_ids[start : start + 50]) for start in (1, 51, 101)
    ]
