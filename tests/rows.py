"""Helpers for building test rows and converting them to DataFrames and files."""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clipledger.schemas import VIDEO_HEADERS
from clipledger.sources.dataset import TABLES

START = datetime(2025, 1, 1, tzinfo=UTC)
SITE = "https://www.reel.example"
CATEGORY_ROWS = [
    {"category_id": "10", "category": "Songs"},
    {"category_id": "27", "category": "Lessons, live"},
]

_sequence_counter = count(1)


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_video(video_id: str | None, **columns) -> dict:
    """Build a catalog row. By default, its `row_seq` is higher than that of all previously built rows."""
    return {
        "video_id": video_id,
        "batch_id": "batch",
        "row_seq": next(_sequence_counter),
        **columns,
    }


def make_url_rows(*urls: str) -> list[dict]:
    return [
        {"line_id": line_id, "url": url} for line_id, url in enumerate(urls, start=1)
    ]


def make_response(
    endpoint: str,
    key: str,
    body,
    minute: float = 0,
    page_no: int = 0,
    status: int | None = 200,
) -> dict:
    """Build a response row for one API attempt, serializing `body` as JSON unless it is a string or None."""
    return {
        "response_id": next(_sequence_counter),
        "endpoint": endpoint,
        "request_key": key,
        "page_no": page_no,
        "fetched_at": timestamp_at(minute),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_video_item(
    video_id: str | None,
    views: str | None = "1",
    duration: str | None = "PT1M",
    **snippet,
) -> dict:
    return {
        "id": video_id,
        "snippet": snippet,
        "contentDetails": {"duration": duration},
        "statistics": {"viewCount": views},
    }


def make_lookup_response(*items: dict, minute: float = 0) -> dict:
    return make_response(
        "videos", ",".join(item["id"] or "" for item in items), {"items": items}, minute
    )


def make_playlist_page(
    playlist_id: str,
    video_ids,
    page_no: int = 0,
    token: str | None = None,
    minute: float = 0,
) -> dict:
    items = [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]
    return make_response(
        "playlist_items",
        playlist_id,
        {"items": items, "nextPageToken": token},
        minute,
        page_no,
    )


def make_search_page(
    channel_id: str,
    video_ids,
    page_no: int = 0,
    token: str | None = None,
    minute: float = 0,
) -> dict:
    items = [{"id": {"videoId": video_id}} for video_id in video_ids]
    return make_response(
        "search_videos",
        channel_id,
        {"items": items, "nextPageToken": token},
        minute,
        page_no,
    )


def make_channel_stats_response(
    channel_id: str, title: str | None, subscribers: str | None = "7", minute: float = 0
) -> dict:
    item = {
        "snippet": {"title": title, "publishedAt": "2020-02-29T23:59:59Z"},
        "statistics": {"subscriberCount": subscribers, "videoCount": "3"},
    }
    return make_response("channel_stats", channel_id, {"items": [item]}, minute)


def make_quota_error(minute: float, endpoint: str = "videos") -> dict:
    return make_response(
        endpoint,
        "key",
        {"error": {"errors": [{"reason": "quotaExceeded"}]}},
        minute,
        status=403,
    )


def to_csv_text(
    *records: dict, columns=tuple(VIDEO_HEADERS), line_end: str = "\r\n"
) -> str:
    """Serialize records as the contents of a batch file using Python's CSV writer."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow([VIDEO_HEADERS.get(column, column) for column in columns])
    writer.writerows([record.get(column) for column in columns] for record in records)
    return buffer.getvalue()


def _make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), TABLES[table_name]
    )


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every table as Parquet. Omitted tables are empty, except for the category lookup table."""
    rows.setdefault("categories", CATEGORY_ROWS)
    for table_name in TABLES:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(data_dir)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def to_json_lines(responses: list[dict]) -> str:
    return "".join(
        json.dumps(row, default=datetime.isoformat) + "\n" for row in responses
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
