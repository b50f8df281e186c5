"""Skew-resistant window functions for groups of any size.

A plain window sends a whole group to one task, and one channel, playlist or duplicate ID can account for
a third of a table. ``with_window_measures`` range-partitions such groups into slices at sampled boundaries,
evaluates the window per slice, and merges in one-row partial aggregates of the group's other slices.
Sampling only affects slice balance: results are exact for any choice of boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipledger.functions.values import as_column, or_default
from clipledger.plans.scratch import materialize_with_count, materialize_with_metric

# Session config: the number of rows from one group that a task may process before the group is sliced.
SLICE_ROWS_SETTING = "spark.clipledger.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Maximum slice boundaries per table. Bounds the size of the two broadcasts below regardless of data volume.
MAX_SLICE_BOUNDARIES = 16_384
SAMPLES_PER_SLICE = 20


class _WindowFrames:
    """Window frames relative to the current row of an ordered group."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        window = Window.partitionBy(*keys)
        ascending = window.orderBy(*order)
        descending = window.orderBy(*map(F.desc, order))
        self.before = ascending.rowsBetween(Window.unboundedPreceding, -1)
        self.so_far = ascending.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.whole = ascending.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        self.after = descending.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and merged across slices."""

    within_slice: Callable[[_WindowFrames], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, _WindowFrames], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the group's cumulative sum, including the current row. ``value`` must be non-null."""
    return WindowMeasure(
        within_slice=lambda frames: F.sum(value).over(frames.so_far),
        slice_summary=lambda sort_key: F.sum(value),
        across_slices=lambda summary, frames: F.sum(summary).over(frames.before),
        combine=lambda slice_sum, offset: slice_sum + or_default(offset, 0),
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over the whole group."""
    return WindowMeasure(
        within_slice=lambda frames: F.sum(value).over(frames.whole),
        slice_summary=lambda sort_key: F.sum(value),
        across_slices=lambda summary, frames: F.sum(summary).over(frames.whole),
        combine=lambda slice_total, group_total: F.coalesce(group_total, slice_total),
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_size() -> WindowMeasure:
    """Return a measure for the number of rows in the group."""
    return group_sum(F.lit(1))


def group_first(value: Column | str) -> WindowMeasure:
    """Return a measure for the value in the group's first row. ``value`` must be non-null."""
    return WindowMeasure(
        within_slice=lambda frames: F.first(value).over(frames.so_far),
        slice_summary=lambda sort_key: F.min_by(value, sort_key),
        across_slices=lambda summary, frames: F.first(summary).over(frames.so_far),
        combine=lambda slice_value, group_value: F.coalesce(group_value, slice_value),
    )


def previous_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the nearest preceding non-null value in the group."""
    return WindowMeasure(
        within_slice=lambda frames: F.last(value, ignorenulls=True).over(frames.before),
        slice_summary=lambda sort_key: F.max_by(
            value, F.when(as_column(value).isNotNull(), sort_key)
        ),
        across_slices=lambda summary, frames: F.last(summary, ignorenulls=True).over(
            frames.before
        ),
        combine=F.coalesce,
    )


def next_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the nearest following non-null value in the group."""
    return WindowMeasure(
        within_slice=lambda frames: F.last(value, ignorenulls=True).over(frames.after),
        slice_summary=lambda sort_key: F.min_by(
            value, F.when(as_column(value).isNotNull(), sort_key)
        ),
        across_slices=lambda summary, frames: F.last(summary, ignorenulls=True).over(
            frames.after
        ),
        combine=F.coalesce,
    )


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, partitioning by ``keys`` and sorting by ``order`` ascending.

    Rows that tie on ``order`` share a slice and are ordered arbitrarily. Without keys, the whole table is
    one group. The input is materialized eagerly, so pass only the columns that are needed.
    """
    columns = df.columns
    if not keys:
        df = df.withColumn("_everything", F.lit(0))
        keys = ["_everything"]
    df, row_count = materialize_with_count(df)
    sliced = _slice_large_groups(df, row_count, keys, order)
    if sliced is None:
        frames = _WindowFrames(keys, order)
        return df.select(
            *columns,
            *[
                measure.within_slice(frames).alias(name)
                for name, measure in measures.items()
            ],
        )

    summary_frames, frames = _WindowFrames(["_group"], ["_slice"]), _WindowFrames(
        [*keys, "_slice"], order
    )
    summary_exprs = [
        measure.slice_summary(F.struct(*order)).alias(name)
        for name, measure in measures.items()
    ]
    carry_exprs = [
        measure.across_slices(F.col(name), summary_frames).alias(f"_carried_{name}")
        for name, measure in measures.items()
    ]
    combined_exprs = [
        measure.combine(measure.within_slice(frames), F.col(f"_carried_{name}")).alias(
            name
        )
        for name, measure in measures.items()
    ]
    slice_aggs = sliced.where("_is_cut").groupBy("_group", "_slice").agg(*summary_exprs)
    slice_aggs = slice_aggs.select("_group", "_slice", *carry_exprs)
    return sliced.join(F.broadcast(slice_aggs), ["_group", "_slice"], "left").select(
        *columns, *combined_exprs
    )


def _slice_large_groups(
    df: DataFrame, row_count: int, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add ``_group``, ``_is_cut`` and an ordered ``_slice`` index, or return None if no group needs slicing."""
    configured_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    rows_per_slice = max(configured_rows, 2 * row_count // MAX_SLICE_BOUNDARIES)
    if row_count <= rows_per_slice:
        return None

    # Struct equality is null-safe for each field, so groups with null keys are sliced too.
    grouped = df.withColumn("_group", F.struct(*keys))
    sort_key = F.struct(*order)
    step = min(SAMPLES_PER_SLICE, rows_per_slice)
    boundaries, max_boundary_count = materialize_with_metric(
        grouped.select("_group", sort_key.alias("_cut"))
        .sample(step / rows_per_slice, seed=0)
        .withColumn(
            "_sample_no",
            F.row_number().over(Window.partitionBy("_group").orderBy("_cut")),
        )
        .where(F.col("_sample_no") % step == 0)
        .limit(MAX_SLICE_BOUNDARIES)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts")),
        F.max(F.size("_cuts")),
    )
    if not max_boundary_count:
        return None

    # A row's slice index is the number of boundaries at or before its sort key, found by binary search.
    sliced = grouped.join(F.broadcast(boundaries), "_group", "left").withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(range(max_boundary_count.bit_length())):
        candidate_slice = F.col("_slice") + 2**bit
        boundary_reached = F.get("_cuts", candidate_slice - 1) <= sort_key
        sliced = sliced.withColumn(
            "_slice",
            F.when(boundary_reached, candidate_slice).otherwise(F.col("_slice")),
        )
    return sliced.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop("_cuts")


def lower_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's exact ``median``, taking the lower middle value if the count is even.

    ``histogram`` has one row per group and non-null value, with the value's frequency in ``weight_col``.
    ``extra_aggs`` are additional aggregates over the histogram, computed in the same pass.
    """
    cumulative = with_window_measures(
        histogram,
        keys,
        [value_col],
        reached=running_sum(weight_col),
        overall=group_sum(weight_col),
    )
    upper_half = F.when(2 * F.col("reached") >= F.col("overall"), F.col(value_col))
    return cumulative.groupBy(*keys).agg(F.min(upper_half).alias("median"), *extra_aggs)
