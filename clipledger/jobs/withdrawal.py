"""Roll back faulty batches from a compacted catalog.

Snapshots do not store row lineage, but the archive retains every source batch. Replaying the archived
records in compaction order recovers each row's origin, as well as the duplicate that would have been
kept in its place.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clipledger.filesystem import Location, utc_timestamp
from clipledger.operators.dedup import dedup_keep_first
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.scratch import materialize, materialize_with_metric
from clipledger.schemas import VIDEO_HEADERS, table_schema
from clipledger.sources.catalog import (
    RECORD_ORDER,
    Batches,
    Catalog,
    Rewrite,
    archive_name,
    snapshot_name,
)
from clipledger.sources.folders import Listing
from clipledger.sources.inputs import read_file_names
from clipledger.sources.parquet import append_parquet, read_appended_parquet

log = logging.getLogger(__name__)

# An archived file is identified by its name and the timestamp of the rewrite that replaced it.
WITHDRAWN_FILES = table_schema(
    archived=StringType(), name=StringType(), withdrawn=StringType()
)

_FILE_KEY = ["archived", "name"]
_ARCHIVE_ORDER = ["precedence", *RECORD_ORDER]


def withdraw_batches(
    spark: SparkSession, live_folder: str, archive_folder: str, file_list: str
) -> DataFrame:
    """Rebuild the CSV snapshot as if the listed files had never been compacted into it.

    ``file_list`` is a text file with one path per line, or Parquet with a ``path`` column; only file names are matched.
    The files are recorded in the archive's ``withdrawn`` table, so later withdrawals never restore their rows and an
    interrupted run is completed by the next. The old snapshot is archived unless none of its rows are affected.
    Batches that arrived after it are left unchanged.

    Returns each video in the old snapshot with its ``action`` (``kept``, ``restored`` or ``dropped``), its original
    source file (``old_path``), and its record in the new snapshot with that record's ``path`` and ``row_seq``.
    """
    catalog = Catalog(spark, live_folder)
    archive = Location(spark, archive_folder)
    timestamp = utc_timestamp()
    rewrite_timestamps = [
        name.removeprefix(archive_name("")) for name in archive.names(archive_name("*"))
    ]
    snapshot = _snapshot_batches(
        catalog, rewrite_timestamps[-1] if rewrite_timestamps else timestamp
    )
    if rewrite_timestamps and not snapshot.listing.facts.csv_files:
        raise ValueError(
            f"{live_folder} lacks the CSV snapshot of the last rewrite in {archive}; compact it first"
        )
    originals = _get_original_records(
        archive, rewrite_timestamps or [timestamp], catalog.folder.name
    )
    withdrawn = _save_withdrawn_files(
        read_file_names(spark, file_list), originals, archive / "withdrawn", timestamp
    )
    originals = spread_join(originals, withdrawn, _FILE_KEY, "left").withColumn(
        "same_id", _null_safe_join_key()
    )

    # The snapshot reflects every withdrawal up to the last one that rewrote it.
    last_applied = max(
        (
            ts
            for ts in rewrite_timestamps
            if (archive / "withdrawn" / f"{ts}.parquet").exists()
        ),
        default="",
    )
    is_valid = F.col("withdrawn").isNull()
    lineage = dedup_keep_first(
        originals.where(is_valid | (F.col("withdrawn") > last_applied)),
        order=_ARCHIVE_ORDER,
    )
    lineage = lineage.select(
        "same_id",
        F.struct("path", "row_seq").alias("old"),
        (~is_valid).alias("is_affected"),
    )
    old_records = new_records = snapshot.records().select(
        _null_safe_join_key(), *VIDEO_HEADERS
    )
    videos, affected_count = materialize_with_metric(
        old_records.select("same_id")
        .join(lineage, "same_id", "left")
        .fillna(False, "is_affected"),
        F.count_if("is_affected"),
    )

    affected_keys = videos.where("is_affected").select("same_id")
    candidates = spread_join(
        originals.where(is_valid), affected_keys, "same_id", "left_semi"
    )
    restored = materialize(dedup_keep_first(candidates, order=_ARCHIVE_ORDER))
    if affected_count:
        rewrite = Rewrite(catalog, archive, timestamp, snapshot)
        rewrite.publish_records(
            union_all(old_records.join(affected_keys, "same_id", "left_anti"), restored)
        )
        new_records = (
            _snapshot_batches(catalog, timestamp)
            .records()
            .select(_null_safe_join_key(), *VIDEO_HEADERS)
        )
    log.info("withdrew %d rows from %s", affected_count, live_folder)
    return _build_change_report(videos, restored, new_records)


def _null_safe_join_key() -> Column:
    """Wrap the video id in a struct to use it as a null-safe join key."""
    return F.struct("video_id").alias("same_id")


def _snapshot_batches(catalog: Catalog, timestamp: str) -> Batches:
    return Batches(
        Listing.of(catalog.folder).between(f"{snapshot_name(timestamp)}_", ".csv")
    )


def _get_original_records(
    archive: Location, timestamps: Sequence[str], live_folder_name: str
) -> DataFrame:
    """Return archived records with their original live folder paths, excluding snapshots produced by rewrites.

    A batch that sorted before the existing snapshot overrode all older rows; any other batch was overridden by them.
    So ``precedence`` decreases with each rewrite for the former and increases for the latter.
    """
    file_name = F.substring_index("path", "/", -1)
    is_snapshot = reduce(
        or_, [file_name.startswith(f"{snapshot_name(ts)}_") for ts in timestamps]
    )
    generations = []
    for i, (prev_ts, ts) in enumerate(zip(["", *timestamps], timestamps)):
        precedes_snapshot = ~F.col("is_later") | (file_name < snapshot_name(prev_ts))
        metadata = {
            "archived": F.lit(ts),
            "name": file_name,
            "precedence": F.when(precedes_snapshot, -i).otherwise(i),
        }
        records = (
            Catalog(archive.spark, archive / archive_name(ts))
            .batches()
            .records(~is_snapshot)
        )
        generations.append(
            records.withColumns(
                {**metadata, "path": F.concat(F.lit(f"{live_folder_name}/"), file_name)}
            )
        )
    return union_all(*generations)


def _save_withdrawn_files(
    file_names: DataFrame, originals: DataFrame, table: Location, timestamp: str
) -> DataFrame:
    """Save new and previously withdrawn files under ``timestamp``; return each with its first withdrawal timestamp."""
    files = materialize(
        originals.select(*_FILE_KEY).distinct().join(file_names, "name", "right")
    )
    for (name,) in (
        files.where(F.col("archived").isNull()).select("name").toLocalIterator()
    ):
        log.warning("no archived rows of %s", name)
    existing = read_appended_parquet(table, WITHDRAWN_FILES).select(*_FILE_KEY)
    append_parquet(
        existing.unionByName(files.dropna())
        .distinct()
        .withColumn("withdrawn", F.lit(timestamp)),
        table,
        timestamp,
    )
    return (
        read_appended_parquet(table, WITHDRAWN_FILES)
        .groupBy(*_FILE_KEY)
        .agg(F.min("withdrawn").alias("withdrawn"))
    )


def _build_change_report(
    videos: DataFrame, restored: DataFrame, new_records: DataFrame
) -> DataFrame:
    lineage = videos.join(
        restored.select("same_id", F.struct("path", "row_seq").alias("new")),
        "same_id",
        "left",
    )
    action = (
        F.when(~F.col("is_affected"), "kept")
        .when(F.col("new").isNotNull(), "restored")
        .otherwise("dropped")
    )
    origin = F.when(F.col("is_affected"), F.col("new")).otherwise(F.col("old"))
    return lineage.join(new_records.drop("video_id"), "same_id", "left").select(
        "same_id.video_id",
        action.alias("action"),
        F.col("old.path").alias("old_path"),
        *[origin[name].alias(name) for name in ("path", "row_seq")],
        *[name for name in VIDEO_HEADERS if name != "video_id"],
    )
