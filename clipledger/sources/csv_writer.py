"""Write CSV batches, preserving free text exactly.

Regardless of size, a batch is a sequence of plain ``<name>_<n>.csv`` part files, each with a header. Parts are
written to a hidden staging directory and moved into place one at a time. Readers skip the whole batch
while any part is still staged, so the final move commits it.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.filesystem import (
    STAGING_PREFIX,
    Location,
    TempDirectory,
    draft_of,
    glob_escaped,
)

# Escape quotes by doubling them and preserve leading and trailing whitespace; Spark's defaults do neither.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Keeps typical files below the reader's size threshold for whole-file parsing.
RECORDS_PER_FILE = 20_000

# The suffix that follows the batch name in each part file name.
PART_SUFFIX_PATTERN = r"_[0-9]+\.csv"

_STAGING_SUFFIX = ".parts"
_SPARK_PART_PATTERN = re.compile(r"part-([0-9]+)-.*-c([0-9]+)\.csv")


def write_csv(
    df: DataFrame, headers: Mapping[str, str], folder: Location, batch_name: str
) -> None:
    """Write the columns in ``headers`` as one UTF-8 batch. Reading its files in name order preserves row order.

    The batch name must be unused. If an interrupted run left this batch unfinished, it is completed instead.
    """
    if parts_dir := find_unfinished_batches(folder).get(batch_name):
        _publish_staged_parts(parts_dir, folder, batch_name)
        return
    if _has_parts(folder, batch_name):
        raise FileExistsError(f"{folder} already holds the batch {batch_name}")

    renamed_df = df.select(
        *[F.col(column).alias(header) for column, header in headers.items()]
    )
    staging_dir = TempDirectory(folder, STAGING_PREFIX)
    output_dir = staging_dir / "data"
    parts_dir = staging_dir / f"{batch_name}{_STAGING_SUFFIX}"
    try:
        renamed_df.write.options(
            header=True, maxRecordsPerFile=RECORDS_PER_FILE, **CSV_DIALECT
        ).csv(output_dir.path)
        output_dir.move_to(parts_dir)
        _publish_staged_parts(parts_dir, folder, batch_name)
    finally:
        if not (parts_dir.has("part-*") and _has_parts(folder, batch_name)):
            staging_dir.discard()


def write_csv_folder(
    df: DataFrame, headers: Mapping[str, str], target: Location, batch_name: str
) -> None:
    """Publish a new folder containing a single batch."""
    with draft_of(target) as staging_dir:
        write_csv(df, headers, staging_dir, batch_name)
        staging_dir.move_to(target)


def find_unfinished_batches(folder: Location) -> dict[str, Location]:
    """Map the name of each in-progress or interrupted batch to the directory containing its staged parts."""
    return _find_staged_batches(folder.find(f"{STAGING_PREFIX}*"))


def is_published(path: Column, staging_dirs: Iterable[Location]) -> Column:
    """Return a predicate that excludes files whose batch still has parts in any of ``staging_dirs``."""
    return ~F.regexp_extract(path, rf"([^/]*){PART_SUFFIX_PATTERN}\z", 1).isin(
        list(_find_staged_batches(staging_dirs))
    )


def _find_staged_batches(staging_dirs: Iterable[Location]) -> dict[str, Location]:
    parts_dirs = [
        parts_dir
        for staging_dir in staging_dirs
        for parts_dir in staging_dir.find(f"*{_STAGING_SUFFIX}")
    ]
    return {
        parts_dir.name.removesuffix(_STAGING_SUFFIX): parts_dir
        for parts_dir in parts_dirs
        if parts_dir.has("part-*")
    }


def is_batch_published(folder: Location, batch_name: str) -> bool:
    """Return whether the named batch has been fully published."""
    return _has_parts(folder, batch_name) and batch_name not in find_unfinished_batches(
        folder
    )


def _has_parts(folder: Location, batch_name: str) -> bool:
    return folder.has(f"{glob_escaped(batch_name)}_{'[0-9]' * 11}.csv")


def _publish_staged_parts(
    parts_dir: Location, folder: Location, batch_name: str
) -> None:
    for part in parts_dir.find("part-*"):
        partition_id, file_index = map(
            int, _SPARK_PART_PATTERN.fullmatch(part.name).groups()
        )
        part.move_to(folder / f"{batch_name}_{partition_id:07d}{file_index:04d}.csv")
