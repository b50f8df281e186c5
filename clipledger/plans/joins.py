"""Skew-resistant joins and union helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TILE = 1000


def spread_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys that may be heavily skewed in ``left``. The join key types must match on both sides.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides are
    shuffled for the join and nothing downstream relies on the partitioning. Neither holds when the
    join is adjacent to an aggregation on the same key, which is the usual case. Adding the key hash
    as a join key gives the join its own partitioning, so a hot key can always be split. A side
    that Spark measures as small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left, right = (
        df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (left, right)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, key_count_col: str
) -> DataFrame:
    """Inner join with salting, for many-to-many keys whose output is much larger than their input.

    Input size does not reveal this kind of skew, so the key is salted explicitly. Both sides must have
    the column ``key_count_col``, an upper bound on the key's row count per side. Each key's matches are
    split into blocks of about ``ROWS_PER_TILE`` rows per side, which are distributed across the cluster.
    """
    num_salts = F.ceil(F.col(key_count_col) / ROWS_PER_TILE)
    join_keys = [key, key_count_col, "_left_band", "_right_band"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            df.withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), num_salts))
            .withColumn(other_salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1)))
            .repartition(num_partitions, *join_keys)
        )

    joined = add_salt(left, "_left_band", "_right_band").join(
        add_salt(right, "_right_band", "_left_band"), join_keys
    )
    return joined.drop("_left_band", "_right_band")


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the rows per key in two materialized tables, then join them with ``salted_join``."""
    all_keys = union_all(
        left.select(key, F.lit(True).alias("_is_left")), right.select(key)
    )
    max_side_count = F.greatest(F.count("_is_left"), F.count("*") - F.count("_is_left"))
    key_counts = (
        all_keys.groupBy(key)
        .agg(max_side_count.alias("_key_rows"), F.count("*").alias("_all"))
        .where("_key_rows < _all")
    )
    left, right = (
        spread_join(df, key_counts.drop("_all"), key) for df in (left, right)
    )
    return salted_join(left, right, key, "_key_rows").drop("_key_rows")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summary_columns(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(*summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
