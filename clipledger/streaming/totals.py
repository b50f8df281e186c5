"""Streaming jobs that maintain catalog totals incrementally by applying each micro-batch's deltas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from clipledger.functions.values import SECONDS_PER_HOUR, is_non_empty
from clipledger.operators.channels import filter_with_channel_id
from clipledger.operators.dedup import unique_videos
from clipledger.plans.joins import union_all
from clipledger.plans.scratch import materialize
from clipledger.schemas import STORED_ORDER, VIDEOS, table_schema
from clipledger.sources.csv_reader import parse_csv
from clipledger.sources.keyed_table import KeyedTable
from clipledger.sources.video_csv import (
    get_required_headers,
    is_batch_file,
    parse_video_records,
)
from clipledger.streaming.base import TableStream

COUNTED_VIDEOS = StructType(
    [
        VIDEOS[name]
        for name in (
            "video_id",
            *STORED_ORDER,
            "audio_language",
            "length_seconds",
            "views",
        )
    ]
)
LANGUAGE_TOTALS = table_schema(
    audio_language=StringType(),
    video_count=LongType(),
    sum_seconds=LongType(),
    total_views=LongType(),
)
CHANNEL_VIDEOS = table_schema(channel_id=StringType(), video_id=StringType())
CHANNEL_TOTALS = table_schema(
    channel_id=StringType(),
    row_count=LongType(),
    file_count=LongType(),
    catalog_videos=LongType(),
    total_views=LongType(),
    sum_seconds=LongType(),
)

CHANNEL_INPUT_COLUMNS = ["video_id", "channel_id", "length_seconds", "views"]


class LanguageTotals(TableStream):
    """Aggregate video counts, hours and views per language, using each video's first catalog row in stored order.

    If that row arrives after a duplicate, the duplicate's contribution is retracted, even if its language differs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counted = KeyedTable(
            self.folder / "counted_videos", COUNTED_VIDEOS, ["video_id"]
        )
        self.totals = KeyedTable(
            self.folder / "totals", LANGUAGE_TOTALS, ["audio_language"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*COUNTED_VIDEOS.names)

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        # Structs compare field by field, so rows for the same video compare by stored order.
        row_struct = F.struct(*COUNTED_VIDEOS.names)
        incoming = unique_videos(batch_df).select("video_id", row_struct.alias("new"))
        existing = self.counted.read(before=epoch, matching=incoming.select("video_id"))
        changes = materialize(
            incoming.join(
                existing.select("video_id", row_struct.alias("old")), "video_id", "left"
            ).where(F.col("old").isNull() | (F.col("new") < F.col("old")))
        )
        deltas = [
            changes.select(
                f"{struct_name}.audio_language",
                F.lit(sign).alias("video_count"),
                (sign * F.col(f"{struct_name}.length_seconds")).alias("sum_seconds"),
                (sign * F.col(f"{struct_name}.views")).alias("total_views"),
            )
            for struct_name, sign in (("new", 1), ("old", -1))
        ]
        self.totals.add(union_all(*deltas).where(is_non_empty("audio_language")), epoch)
        self.counted.upsert(changes.select("new.*"), epoch)

    def result(self) -> DataFrame:
        hours = (F.col("sum_seconds") / SECONDS_PER_HOUR).alias("total_hours")
        non_empty_totals = self.totals.read().where(F.col("video_count") > 0)
        return non_empty_totals.select(
            "audio_language", "video_count", "sum_seconds", hours, "total_views"
        )


class ChannelTotals(TableStream):
    """Aggregate rows, files, distinct videos, views and hours per channel from a stream of CSV files.

    Each input row holds a whole file as ``path`` and ``content``. Malformed files are logged and skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = KeyedTable(
            self.folder / "channel_videos", CHANNEL_VIDEOS, CHANNEL_VIDEOS.names
        )
        self.totals = KeyedTable(self.folder / "totals", CHANNEL_TOTALS, ["channel_id"])

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        files = parse_csv(
            batch_df.where(is_batch_file()), get_required_headers(CHANNEL_INPUT_COLUMNS)
        )
        self.count(parse_video_records(files.loaded()), epoch)

    def count(self, records: DataFrame, epoch: int, anew: bool = False) -> None:
        """Add records, each with its source file ``path``, to the totals. If ``anew`` is set, replace the totals."""
        records = filter_with_channel_id(records)
        videos = (
            records.select(*CHANNEL_VIDEOS.names)
            .where(is_non_empty("video_id"))
            .distinct()
        )
        existing_videos = self.seen.read(before=0 if anew else epoch, matching=videos)
        new_videos = materialize(
            videos.join(existing_videos, CHANNEL_VIDEOS.names, "left_anti")
        )
        file_totals = records.groupBy("channel_id", "path").agg(
            F.count("*").alias("row_count"),
            F.lit(1).alias("file_count"),
            F.sum("views").alias("total_views"),
            F.sum("length_seconds").alias("sum_seconds"),
        )
        self.totals.add(
            union_all(file_totals, new_videos.withColumn("catalog_videos", F.lit(1))),
            epoch,
            anew,
        )
        self.seen.upsert(new_videos, epoch, anew)

    def result(self) -> DataFrame:
        hours = F.col("sum_seconds") / SECONDS_PER_HOUR
        return self.totals.read().withColumn("total_hours", hours).drop("sum_seconds")
