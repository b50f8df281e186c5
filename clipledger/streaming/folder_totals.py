"""Channel totals for a live catalog directory that remain correct when the directory is rewritten."""

from dataclasses import replace
from math import ceil

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from clipledger.filesystem import Location, draft_of, glob_escaped
from clipledger.plans.constants import constant_table
from clipledger.plans.scratch import materialize_with_count, scratch_scope
from clipledger.schemas import table_schema
from clipledger.sources.catalog import Batches
from clipledger.sources.csv_writer import is_published
from clipledger.sources.folders import Listing, is_csv_file, is_parquet_batch
from clipledger.sources.keyed_table import KeyedTable
from clipledger.streaming.arrivals import FILES_PER_BATCH, without_listing_jobs
from clipledger.streaming.totals import CHANNEL_INPUT_COLUMNS, ChannelTotals

_BATCH_NAME_SCHEMA = table_schema(name=StringType())

# Step modes: an incremental update adds to the totals, and a full refresh replaces them.
_MORE, _ANEW = "more", "anew"


class FolderChannelTotals(ChannelTotals):
    """Maintain ``ChannelTotals`` over the CSV and Parquet batches in a directory, tracking batches by name.

    The ``read_batch_file_stream`` stream only acts as a trigger. Processed batches are reconciled against a
    directory listing, which also reveals hidden files, incomplete batches and deletions. New batches are added
    incrementally. If a processed batch has been removed, for example by compaction, the totals are recomputed
    and replaced in one atomic rename, so a snapshot and the files it replaced are never double-counted.

    Each step persists its input before applying it, so an interrupted step resumes with the same data
    even if the directory has since changed.
    """

    def __init__(self, spark: SparkSession, folder: str, source_dir: str):
        super().__init__(spark, folder)
        self.watched = Location(spark, source_dir)
        self.counted = KeyedTable(
            self.folder / "counted_batches", _BATCH_NAME_SCHEMA, ["name"]
        )
        self._keeps_running = True
        self._has_caught_up = False

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        # Without a trigger interval the stream only reports files present at startup, so one catch-up covers them all.
        if self._keeps_running or not self._has_caught_up:
            self._catch_up()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self._keeps_running, self._has_caught_up = bool(trigger_interval), False
        return super().start(stream_df, trigger_interval)

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        with without_listing_jobs(self.spark):
            self.start(stream_df, trigger_interval).awaitTermination()
            if not self._has_caught_up:
                # Hidden files and deleted batches do not trigger a micro-batch.
                self._catch_up()
        return self.result()

    def _catch_up(self) -> None:
        has_backlog = True
        while has_backlog:
            with scratch_scope(self.spark):
                self._finish_step()
                has_backlog = self._count_listed()
        self._has_caught_up = True

    def _step(self, epoch: int, mode: str) -> Location:
        return self.folder / "steps" / f"{epoch:012d}.{mode}"

    def _stored_step(self, epoch: int) -> Location | None:
        return next(
            filter(
                Location.exists, (self._step(epoch, mode) for mode in (_MORE, _ANEW))
            ),
            None,
        )

    def _count_listed(self) -> bool:
        """List the directory once, process pending batches in steps, and return whether more may remain."""
        # The directory is briefly missing during a rewrite.
        if not self.watched.exists():
            return False
        # Both sides grow with the directory, so use a sort-merge join to avoid a broadcast on every micro-batch.
        listing = Listing.of(self.watched)
        processed = self.counted.read().hint("merge")
        listed = listing.entries.where(is_csv_file() | is_parquet_batch())
        full_refresh = not processed.join(listed, "name", "left_anti").isEmpty()
        pending = (
            listed if full_refresh else listed.join(processed, "name", "left_anti")
        )
        pending = pending.where(
            is_published(
                F.col("name"), [self.watched / name for name in listing.facts.drafts]
            )
        )
        pending, pending_count = materialize_with_count(pending)

        batch_names: list[str] = []
        for step_index in range(
            max(ceil(pending_count / FILES_PER_BATCH), int(full_refresh))
        ):
            remaining = (
                pending.where(F.col("name") > batch_names[-1])
                if batch_names
                else pending
            )
            batch_names = [
                row.name
                for row in remaining.select("name")
                .orderBy("name")
                .take(FILES_PER_BATCH)
            ]
            with scratch_scope(self.spark):
                if not self._store_step(
                    replace(listing, entries=pending),
                    batch_names,
                    full_refresh and not step_index,
                ):
                    return True
                self._finish_step()
        return pending_count >= FILES_PER_BATCH

    def _store_step(
        self, listing: Listing, batch_names: list[str], full_refresh: bool
    ) -> bool:
        """Persist the given batches as the next step's input. Return False if a removed batch made the read fail."""
        step_dir = self._step(
            self.counted.next_epoch(), _ANEW if full_refresh else _MORE
        )
        try:
            with draft_of(step_dir) as staging_dir:
                df = Batches(listing.named(batch_names)).rows(CHANNEL_INPUT_COLUMNS)
                df.select(
                    *CHANNEL_INPUT_COLUMNS, F.col("entry").alias("path")
                ).write.parquet((staging_dir / "records").path)
                constant_table(
                    self.spark, zip(batch_names), _BATCH_NAME_SCHEMA
                ).write.parquet((staging_dir / "names").path)
                staging_dir.move_to(step_dir)
        except (PySparkException, Py4JJavaError):
            # A rewrite may have archived the batches since they were listed.
            if all((self.watched / name).exists() for name in batch_names):
                raise
            return False
        return True

    def _finish_step(self) -> None:
        """Apply the next step to the tables if its input has been persisted."""
        epoch = self.counted.next_epoch()
        if step_dir := self._stored_step(epoch):
            records, names = (
                self.spark.read.parquet(glob_escaped(step_dir / subdir))
                for subdir in ("records", "names")
            )
            self.count(records, epoch, anew=step_dir.name.endswith(_ANEW))
            self.counted.upsert(names, epoch, anew=step_dir.name.endswith(_ANEW))
