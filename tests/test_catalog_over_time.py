"""Tests for jobs that use catalog history: monitoring, batch withdrawal, report diffs and URL retirement.

The malformed files in this module are synthetic test data.
"""

from pathlib import Path

import pytest

from clipledger.filesystem import Location
from clipledger.jobs import ingest
from clipledger.jobs.withdrawal import withdraw_batches
from clipledger.schemas import table_schema
from clipledger.sources.inputs import read_url_list
from clipledger.sources.keyed_table import KeyedTable
from clipledger.streaming.totals import CHANNEL_TOTALS
from tests.comparing import collect_sorted_tuples, values
from tests.rows import (
    SITE,
    to_csv_text,
    make_video_item,
    to_json_lines,
    make_lookup_response,
    make_playlist_page,
    make_response,
    write_files,
    write_table,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def _simulate_crash(*args, **kwargs):
    raise SimulatedCrash("stopped")


def _make_batch_csv(**views_by_video: int) -> str:
    return to_csv_text(
        *(
            {"video_id": video_id, "channel_id": "C", "views": views}
            for video_id, views in views_by_video.items()
        )
    )


def test_keyed_table_reset_persists_across_compactions(spark, tmp_path):
    schema = table_schema(
        **{name: CHANNEL_TOTALS[name].dataType for name in ("channel_id", "row_count")}
    )
    table = KeyedTable(Location(spark, tmp_path), schema, ["channel_id"], merge_every=2)
    for epoch in range(6):
        table.add(
            spark.createDataFrame([("all", 1), (f"only{epoch}", 1)], schema),
            epoch,
            anew=epoch == 4,
        )
    assert collect_sorted_tuples(table.read()) == [
        ("all", 2),
        ("only4", 1),
        ("only5", 1),
    ]


def _withdraw(spark, base_dir: Path, *batch_names: str) -> list[tuple]:
    write_files(base_dir, {"faulty.txt": "\n".join(batch_names)})
    outcomes = withdraw_batches(
        spark, base_dir / "live", base_dir / "archive", base_dir / "faulty.txt"
    )
    return collect_sorted_tuples(
        outcomes, "video_id", "action", "old_path", "path", "views"
    )


def test_urls_are_retired_after_ingestion(spark, tmp_path):
    url_paths = [
        "watch?v=a",
        "playlist?list=P",
        "playlist?list=broken",
        "@nobody",
        "watch?v=removed",
        "watch?v=a",
    ]
    urls = [*(f"{SITE}/{url_path}" for url_path in url_paths), "no url"]
    write_files(tmp_path, {"urls.txt": "\n".join(urls)})
    responses_dir, catalog_dir, output_dir = (
        tmp_path / name for name in ("saved", "catalog", "output")
    )

    def retire_urls(url_list: Path) -> list[str]:
        status_df = ingest.retire_processed_urls(
            spark, url_list, responses_dir, catalog_dir, output_dir
        )
        return [
            status
            for _, status in collect_sorted_tuples(status_df, "line_id", "status")
        ]

    assert retire_urls(tmp_path / "urls.txt") == [
        "videos_open",
        *["listing_open"] * 3,
        *["videos_open"] * 2,
        "rejected",
    ]
    pages = [
        make_playlist_page("P", ["a", "b"]),
        make_playlist_page("broken", ["a"], token="more"),
    ]
    empty_responses = [
        make_response("search_channel", "nobody", {"items": []}),
        make_response("videos", "removed", {"items": []}),
    ]
    write_files(
        responses_dir,
        {
            "day.jsonl": to_json_lines(
                [*pages, *empty_responses, make_lookup_response(make_video_item("a"))]
            )
        },
    )
    ingest.ingest_videos(spark, output_dir / "next_urls", responses_dir, catalog_dir)

    expected_statuses = [
        "processed",
        "videos_open",
        "listing_open",
        "rejected",
        "processed",
        "processed",
    ]
    assert retire_urls(output_dir / "next_urls") == expected_statuses
    assert retire_urls(tmp_path / "urls.txt") == [*expected_statuses, "rejected"]
    assert collect_sorted_tuples(read_url_list(spark, output_dir / "next_urls")) == [
        (1, urls[1]),
        (2, urls[2]),
    ]
    assert values(spark.read.parquet(str(output_dir / "processed_urls/*")), "url") == [
        urls[0],
        urls[4],
    ]
    rejected_df = spark.read.parquet(
        str(output_dir / "rejected_urls/v00000003.parquet")
    )
    assert collect_sorted_tuples(rejected_df, "url", "reason") == [
        (urls[3], "unknown_handle"),
        ("no url", "no_identifier"),
    ]
    assert (tmp_path / "urls.txt").read_text() == "\n".join(urls)
