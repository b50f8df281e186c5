"""Inputs supplied by a collector: the URL list, saved responses and the category lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.filesystem import Location, draft_of
from clipledger.plans.constants import constant_table
from clipledger.plans.ordered import row_number, with_window_measures
from clipledger.schemas import CATEGORIES, RESPONSES, SOURCE_URLS
from clipledger.sources.parquet import VersionedTable, is_parquet_path, publish_version
from clipledger.sources.text_lines import LINE_ORDER, read_lines, with_line_keys

# Default mapping of API category codes to names, used when no lookup table is provided.
STANDARD_CATEGORIES = {
    "1": "Film & Animation",
    "2": "Autos & Vehicles",
    "10": "Music",
    "15": "Pets & Animals",
    "17": "Sports",
    "19": "Travel & Events",
    "20": "Gaming",
    "22": "People & Blogs",
    "23": "Comedy",
    "24": "Entertainment",
    "25": "News & Politics",
    "26": "How-to & Style",
    "27": "Education",
    "28": "Science & Technology",
    "29": "Nonprofits & Activism",
}


def _resolve_current_location(spark: SparkSession, path: object) -> Location:
    return VersionedTable(spark, path).current() or Location(spark, path)


def read_url_list(spark: SparkSession, path: object) -> DataFrame:
    """Read ``line_id`` and ``url`` from text files with one URL per line, or from a Parquet table.

    Lines are kept verbatim and numbered from 1 across all files in a folder, in file name order.
    If the list is versioned, the latest version is read.
    """
    location = _resolve_current_location(spark, path)
    if is_parquet_path(location):
        return spark.read.schema(SOURCE_URLS).parquet(location.path)
    lines_df = with_line_keys(read_lines(spark, [location.path])).select(
        "file.file_path",
        *LINE_ORDER,
        F.regexp_replace("line", r"\r\z", "").alias("url")
    )
    return with_window_measures(
        lines_df, [], ["file_path", *LINE_ORDER], line_id=row_number()
    ).select(*SOURCE_URLS.names)


def publish_url_list(lines_df: DataFrame, path: object, like: object) -> None:
    """Publish the next version of a URL list, sorted by ``line_id``, in the same format as the list at ``like``."""
    spark = lines_df.sparkSession
    sorted_df = lines_df.select(*SOURCE_URLS.names).orderBy("line_id")
    if is_parquet_path(_resolve_current_location(spark, like)):
        publish_version(sorted_df, path)
        return
    version = VersionedTable(spark, path).next_version("")
    with draft_of(version) as staging_dir:
        sorted_df.select("url").write.text(staging_dir.path, lineSep="\r\n")
        staging_dir.move_to(version)


def read_file_names(spark: SparkSession, path: object) -> DataFrame:
    """Read each distinct file ``name`` from a manifest: text with one path per line, or Parquet with a ``path`` column."""
    location = _resolve_current_location(spark, path)
    file_format, column = (
        ("parquet", "path") if is_parquet_path(location) else ("text", "value")
    )
    name = F.substring_index(column, "/", -1).alias("name")
    return (
        spark.read.load(location.path, file_format)
        .select(name)
        .where("name != ''")
        .distinct()
    )


def read_responses(spark: SparkSession, path: object) -> DataFrame:
    """Read saved responses from JSON Lines files, or from a plain or versioned Parquet table.

    A malformed ``body`` is passed through unchanged, but a line that cannot be parsed as a response raises an error.
    """
    location = _resolve_current_location(spark, path)
    reader = spark.read.schema(RESPONSES).option("mode", "FAILFAST")
    return reader.load(
        location.path, "parquet" if is_parquet_path(location) else "json"
    ).select(*RESPONSES.names)


def read_categories(spark: SparkSession, path: object | None = None) -> DataFrame:
    """Read the category lookup table from Parquet, or return the standard categories if no path is given."""
    if path is not None:
        return spark.read.schema(CATEGORIES).parquet(str(path))
    return constant_table(spark, STANDARD_CATEGORIES.items(), CATEGORIES)
