"""Distributed row numbering and top-k selection for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipledger.llm.documents import shuffle_partitions
from clipledger.plans.top import top_per_group

RANGES_PER_PARTITION = 8

# Merge fan-in: the number of partial top-k results that one task combines.
SHORTLISTS_AT_ONCE = 256


def rank_by_range_buckets(
    rows: DataFrame,
    group: Column,
    sort_key: Column,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Add ``group_rows`` and a zero-based ``rank`` within each group, ordered by ``sort_key``, then ``tiebreakers``.

    ``sort_key`` should be roughly uniform on [0, 1), so that equal-width buckets are balanced without
    sampling. Rows are numbered within each bucket, and only the bucket counts are summed per group.
    The result does not depend on the number of buckets. ``rows`` is read twice.
    """
    num_buckets = RANGES_PER_PARTITION * shuffle_partitions(rows)
    keys = ["_group", "_range"]
    # Struct equality treats null fields as equal, so wrapping the group makes the join key null-safe.
    bucketed = rows.withColumns(
        {
            "_group": F.struct(group.alias("value")),
            "_range": F.floor(sort_key * num_buckets),
        }
    )
    running_window = Window.partitionBy("_group").orderBy("_range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.sum("count").over(running_window) - F.col("count")
    counts = bucketed.groupBy(*keys).count()
    offsets = counts.select(
        *keys,
        offset.alias("_before"),
        F.sum("count").over(group_window).alias("group_rows")
    )
    rank = (
        F.col("_before")
        + F.row_number().over(Window.partitionBy(*keys).orderBy(sort_key, *tiebreakers))
        - 1
    )
    return bucketed.join(offsets, keys).select(
        *rows.columns, rank.alias("rank"), "group_rows"
    )


def salted_top_per_group(
    rows: DataFrame, key: str, order: Sequence[Column | str], limit: int, salt: str
) -> DataFrame:
    """Run ``top_per_group`` with salting, for limits over 1,000, which Spark does not push below the shuffle.

    Each group is bucketed by a hash of the ``salt`` column, and the partial results are merged by tree reduction.
    """
    num_buckets = shuffle_partitions(rows)
    while num_buckets > 1:
        salted = rows.withColumn(
            "_shortlist", F.pmod(F.xxhash64(salt), F.lit(num_buckets))
        )
        rows = top_per_group(salted, [key, "_shortlist"], order, limit).drop(
            "_shortlist", "place"
        )
        num_buckets //= SHORTLISTS_AT_ONCE
    return top_per_group(rows, [key], order, limit)
