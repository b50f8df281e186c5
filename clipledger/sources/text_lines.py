"""Read text files in parallel while tracking the original line order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sort keys that restore the original line order within a file.
LINE_ORDER = ["split_start", "line_key"]


def read_lines(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    """Read one row per line, with columns ``file`` (file metadata), ``split_start`` and ``line``.

    Lines are split on LF only, so CRLF input leaves a trailing CR in ``line``.
    """
    return (
        spark.read.options(**options)
        .text(list(paths), lineSep="\n")
        .select(
            F.col("_metadata").alias("file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line"),
        )
    )


def with_line_keys(lines: DataFrame) -> DataFrame:
    """Add a unique ``line_key`` that increases monotonically within each split. Must be called before any shuffle."""
    return lines.withColumn("line_key", F.monotonically_increasing_id())
