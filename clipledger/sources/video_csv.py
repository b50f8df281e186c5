"""Conversions to and from the catalog's twelve-column CSV format.

A *record* is a video as stored in a CSV file, with lists and the publication time as strings. A *catalog row*
is the typed representation defined by ``schemas.VIDEOS``.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.csv_text import cell_integer
from clipledger.functions.times import parse_instant, format_utc_timestamp
from clipledger.functions.values import empty_to_null, join_list, split_list
from clipledger.schemas import VIDEO_HEADERS
from clipledger.sources.csv_reader import BATCH_FILE_PATTERN, CsvFiles

_NUMERIC_COLUMNS = ("length_seconds", "views")
_LIST_COLUMNS = ("topics", "tags")


def is_batch_file() -> Column:
    """Return a predicate matching input files whose ``path`` is a batch in the live catalog directory."""
    return F.col("path").rlike(rf"\Ametadata/{BATCH_FILE_PATTERN}\z")


def is_raw_file() -> Column:
    """Return a predicate matching input files whose ``path`` is a legacy-format CSV file."""
    return F.col("path").startswith("raw/") & F.col("path").endswith(".csv")


def get_required_headers(columns: Iterable[str]) -> dict[str, str]:
    """Return the CSV headers required for the given catalog columns, so jobs can skip parsing other fields."""
    required_columns = {
        "published" if column == "published_at" else column for column in columns
    }
    return {
        column: header
        for column, header in VIDEO_HEADERS.items()
        if column in required_columns
    }


def parse_video_records(files: CsvFiles) -> DataFrame:
    """Parse CSV files into records with ``path`` and ``row_seq``. Empty fields and invalid numbers become null."""

    def parse_column(column: str) -> Column:
        return (
            cell_integer(F.col(column))
            if column in _NUMERIC_COLUMNS
            else empty_to_null(column)
        )

    return files.rows().withColumns(
        {column: parse_column(column) for column in files.headers}
    )


def to_catalog_rows(records: DataFrame) -> DataFrame:
    """Convert records to catalog rows by parsing lists and publication times. The file path becomes ``batch_id``."""
    parse_exprs = {column: split_list(column) for column in _LIST_COLUMNS}
    parse_exprs["published"] = parse_instant(F.col("published"))
    applicable_exprs = {
        column: expr
        for column, expr in parse_exprs.items()
        if column in records.columns
    }
    return records.withColumns(applicable_exprs).withColumnsRenamed(
        {"path": "batch_id", "published": "published_at"}
    )


def to_csv_records(
    videos: DataFrame,
    *leading_columns: Column | str,
    keep_empty_id: bool = False,
    list_text: Callable[[str], Column] = join_list,
) -> DataFrame:
    """Convert catalog rows to records, prepending ``leading_columns``. Nulls and empty strings become empty fields.

    If ``keep_empty_id`` is set, an empty ID is written as ``""`` so that ingestion can detect it is already stored.
    """

    def format_column(column: str) -> Column:
        if column == "published":
            return format_utc_timestamp("published_at")
        if column in _NUMERIC_COLUMNS or (keep_empty_id and column == "video_id"):
            return F.col(column)
        return empty_to_null(list_text(column) if column in _LIST_COLUMNS else column)

    return videos.select(
        *leading_columns,
        *[format_column(column).alias(column) for column in VIDEO_HEADERS],
    )


def with_joined_lists(df: DataFrame) -> DataFrame:
    """Format ``topics`` and ``tags`` as the delimited strings used in CSV files."""
    return df.withColumns({column: join_list(column) for column in _LIST_COLUMNS})
