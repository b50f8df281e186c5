"""Hash-bucketed storage, so that key lookups read only the matching buckets.

The bucket count scales with the row count. Buckets are numbered like the nodes of a binary tree
over the hash's leading bits, so datasets with different bucket counts can be queried together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipledger.filesystem import Location, TempDirectory, draft_of
from clipledger.plans.constants import empty_table
from clipledger.plans.scratch import scratch_folder

# Session config: the row count threshold for bucketing, and the approximate maximum rows per bucket.
BUCKET_ROWS_SETTING = "spark.clipledger.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000

# Caps both the buckets per dataset and the bucket IDs that a lookup collects to the driver at 65,536.
MAX_BITS = 16


def _hash_bucket(keys: Sequence[str], bits: int) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*keys), 64 - bits) + 2**bits).alias(
        "bucket"
    )


def write_buckets(df: DataFrame, keys: Sequence[str], target: Location) -> int:
    """Write ``df``, bucketed if large enough, and return its row count. ``target`` must not already exist."""
    spark = df.sparkSession
    observation = Observation()
    with draft_of(target) as staging:
        df.observe(observation, F.count("*").alias("rows")).write.parquet(staging.path)
        full_buckets = observation.get["rows"] // int(
            spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        if bits := min(full_buckets.bit_length(), MAX_BITS):
            bucketed = (
                spark.read.schema(df.schema)
                .parquet(staging.path)
                .select("*", _hash_bucket(keys, bits))
            )
            staging = staging.parent / "divided"
            bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
                staging.path
            )
        staging.move_to(target)
    return observation.get["rows"]


def read_buckets(
    spark: SparkSession,
    locations: Sequence[Location],
    schema: StructType,
    lookup_keys: DataFrame | None = None,
) -> DataFrame:
    """Read the output of ``write_buckets``, pruning to the buckets of ``lookup_keys`` if given.

    The columns of ``lookup_keys`` must be in the same order as the keys used for the write.
    """
    paths, bucket_ids = [], None
    for location in locations:
        if lookup_keys is None or not location.has("bucket=*"):
            paths.append(location)
            continue
        if bucket_ids is None:
            bucket_ids = [
                row.bucket
                for row in lookup_keys.select(
                    _hash_bucket(lookup_keys.columns, MAX_BITS)
                )
                .distinct()
                .collect()
            ]
        bits = (
            int(next(location.find("bucket=*")).name.partition("=")[2]).bit_length() - 1
        )
        bucket_paths = (
            location / f"bucket={bucket}"
            for bucket in sorted(
                {bucket_id >> MAX_BITS - bits for bucket_id in bucket_ids}
            )
        )
        paths += filter(Location.exists, bucket_paths)
    if not paths:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*map(str, paths))
    )


@dataclass(frozen=True)
class ScratchBuckets:
    """A bucketed intermediate table in scratch storage."""

    folder: TempDirectory
    schema: StructType
    size: int

    @classmethod
    def store(cls, df: DataFrame, keys: Sequence[str]) -> "ScratchBuckets":
        """Materialize ``df`` in scratch storage, bucketed by ``keys``."""
        folder = scratch_folder(df.sparkSession)
        return cls(folder, df.schema, write_buckets(df, keys, folder / "rows"))


def read_bucketed_tables(
    tables: Sequence[ScratchBuckets], lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read one or more intermediate tables with the same schema using ``read_buckets``."""
    return read_buckets(
        tables[0].folder.spark,
        [table.folder / "rows" for table in tables],
        tables[0].schema,
        lookup_keys,
    )
