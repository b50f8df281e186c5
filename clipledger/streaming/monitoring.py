"""Streaming jobs that monitor collector health from API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from clipledger.functions.bodies import is_quota_error
from clipledger.functions.times import period_index, period_start, seconds_between
from clipledger.functions.values import SECONDS_PER_HOUR
from clipledger.operators.listings import extract_video_ids
from clipledger.operators.lookups import parse_lookup_items
from clipledger.operators.responses import (
    SEARCH_VIDEOS,
    VIDEO_LOOKUP,
    is_success,
    filter_successful,
)
from clipledger.plans.joins import union_all
from clipledger.plans.ordered import next_non_null, with_window_measures
from clipledger.plans.scratch import materialize
from clipledger.schemas import table_schema
from clipledger.sources.keyed_table import KeyedTable
from clipledger.sources.parquet import VersionedTable, publish_version
from clipledger.streaming.base import TableStream
from clipledger.streaming.known_ids import KnownIds

HOURLY_ATTEMPTS = table_schema(
    endpoint=StringType(),
    hour_start=TimestampType(),
    attempts=LongType(),
    failures=LongType(),
    quota_errors=LongType(),
)
OUTAGES = table_schema(
    started_at=TimestampType(),
    ended_at=TimestampType(),
    error_count=LongType(),
    lookup_errors=LongType(),
)
LOOKUP_TIMES = table_schema(
    video_id=StringType(), fetched_at=TimestampType(), slot=LongType()
)
MATCHES = table_schema(
    response_id=LongType(),
    video_id=StringType(),
    found_at=TimestampType(),
    looked_up_at=TimestampType(),
    slot=LongType(),
)


class ErrorRates(TableStream):
    """Count attempts, failures and quota errors per endpoint and UTC hour, deduplicating by response ID."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = KeyedTable(
            self.folder / "hours", HOURLY_ATTEMPTS, ["endpoint", "hour_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        attempts = stream_df.select(
            "response_id",
            "endpoint",
            period_start("fetched_at", SECONDS_PER_HOUR).alias("hour_start"),
            (~is_success()).alias("failed"),
            is_quota_error(F.col("http_status"), F.col("body")).alias("over_quota"),
        )
        return (
            attempts.dropDuplicates(["response_id"])
            .groupBy("endpoint", "hour_start")
            .agg(
                F.count("*").alias("attempts"),
                F.count_if("failed").alias("failures"),
                F.count_if("over_quota").alias("quota_errors"),
            )
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        self.hours.upsert(batch_df, epoch)

    def result(self) -> DataFrame:
        return self.hours.read().withColumn(
            "failure_rate", F.col("failures") / F.col("attempts")
        )


class QuotaOutages(TableStream):
    """Sessionize quota errors into outages separated by gaps of more than ``gap_seconds``.

    Errors are pre-aggregated into time slots of that length, so a slot never spans two outages. Session windows
    then run over the slots, whose count is bounded by the time range regardless of error volume.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 1800):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.where(is_quota_error(F.col("http_status"), F.col("body")))
            .select("response_id", "endpoint", "fetched_at")
            .dropDuplicates(["response_id"])
            .groupBy(period_index("fetched_at", self.gap_seconds).alias("slot"))
            .agg(
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
                F.count("*").alias("error_count"),
                F.count_if(F.col("endpoint") == VIDEO_LOOKUP).alias("lookup_errors"),
            )
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        slot_bounds = batch_df.select(
            "*",
            F.posexplode(F.array("started_at", "ended_at")).alias("edge_no", "time"),
        )
        count_exprs = [
            F.sum(F.when(F.col("edge_no") == 0, F.col(name))).alias(name)
            for name in ("error_count", "lookup_errors")
        ]
        outages = slot_bounds.groupBy(
            F.session_window("time", f"{self.gap_seconds} seconds")
        ).agg(
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            *count_exprs,
        )
        publish_version(outages.select(*OUTAGES.names), self.folder / "outages")

    def result(self) -> DataFrame:
        return VersionedTable(self.spark, self.folder / "outages").read(OUTAGES)


class LookupDelay(TableStream):
    """Match each search hit for a new video to its first lookup within ``max_delay_seconds``, if any.

    Search hits and lookups can arrive out of order, so both are stored by video and by time slot of that
    length. Each micro-batch is combined with stored events from the same and adjacent slots, and each hit is
    matched to the next lookup. If a hit matches different lookups across micro-batches, the earliest is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        videos: DataFrame,
        max_delay_seconds: int = SECONDS_PER_HOUR,
    ):
        super().__init__(spark, folder)
        self.known = KnownIds(videos)
        self.patience_seconds = max_delay_seconds
        earliest_first = [F.asc_nulls_last("looked_up_at")]
        bucket_keys = ["video_id", "slot"]
        self.lookups = KeyedTable(
            self.folder / "lookups",
            LOOKUP_TIMES,
            ["video_id", "fetched_at"],
            found_by=bucket_keys,
        )
        self.matches = KeyedTable(
            self.folder / "matches",
            MATCHES,
            ["video_id", "response_id"],
            earliest_first,
            bucket_keys,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        search_hits = filter_successful(stream_df, SEARCH_VIDEOS).select(
            F.explode(F.array_compact(extract_video_ids(SEARCH_VIDEOS))).alias(
                "video_id"
            ),
            "fetched_at",
            "response_id",
        )
        events = union_all(
            search_hits, parse_lookup_items(stream_df).select("video_id", "fetched_at")
        )
        return events.withColumn(
            "slot", period_index("fetched_at", self.patience_seconds)
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        is_lookup = F.col("response_id").isNull()
        slot = F.col("slot")
        events = materialize(self.known.unknown(batch_df.distinct()))
        candidate_slots = events.select(
            "video_id", F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
        ).distinct()
        timeline = union_all(
            events,
            self.lookups.read(before=epoch, matching=candidate_slots),
            self.matches.read(before=epoch, matching=candidate_slots).withColumnRenamed(
                "found_at", "fetched_at"
            ),
        )
        timeline = with_window_measures(
            timeline.select(*events.columns, is_lookup.alias("is_lookup")).distinct(),
            ["video_id"],
            ["fetched_at", "is_lookup", "response_id"],
            next_lookup=next_non_null(F.when(is_lookup, F.col("fetched_at"))),
        )
        within_max_delay = (
            seconds_between("fetched_at", "next_lookup") <= self.patience_seconds
        )
        matches = timeline.where(~is_lookup).withColumn(
            "looked_up_at", F.when(within_max_delay, F.col("next_lookup"))
        )
        self.matches.upsert(matches.withColumnRenamed("fetched_at", "found_at"), epoch)
        self.lookups.upsert(events.where(is_lookup), epoch)

    def result(self) -> DataFrame:
        delay = seconds_between("found_at", "looked_up_at")
        return self.matches.read().drop("slot").withColumn("delay_seconds", delay)
