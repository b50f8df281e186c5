"""Sum the weights of each document's words or n-grams, using a weight table of any size.

A bounded number of the most frequent keys are broadcast and summed map-side, which keeps hot keys
out of the shuffle. The remaining keys are joined with the table, partition by partition.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm.batches import Columns

# Keys of equal frequency are hashed into this many buckets, so that a large tie is not excluded entirely.
TIE_BREAK_BUCKETS = 16


def quantize_weight(weight: Column) -> Column:
    """Round to a multiple of 2^-32, so that sums below a million do not depend on summation order."""
    return F.rint(weight * 2.0**32) / 2.0**32


def collect_most_frequent(df: DataFrame, frequency_col: str, limit: int) -> pa.Table:
    """Collect the top rows by the integer column ``frequency_col``: close to ``limit`` rows, and never more."""
    # There are at most sqrt(2 n) distinct frequencies among n occurrences, so their histogram is small.
    priority = F.col(frequency_col) * TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64("key"), F.lit(TIE_BREAK_BUCKETS)
    )
    histogram = (
        df.groupBy(priority.alias("grade"))
        .count()
        .orderBy(F.desc("grade"))
        .limit(limit)
        .toArrow()
    )
    priorities, row_counts = (column.to_numpy() for column in histogram.columns)
    top_priorities = priorities[np.cumsum(row_counts) <= limit]
    return df.where(
        priority >= int(top_priorities[-1]) if len(top_priorities) else F.lit(False)
    ).toArrow()


def partial_sums_schema(key_type: str) -> str:
    """Return the output schema of ``build_partial_sums``."""
    return f"doc_id long, key {key_type}, known array<double>"


def build_partial_sums(
    chunk: pa.RecordBatch,
    local_sums: Sequence[np.ndarray],
    key_rows: np.ndarray,
    keys: pa.Array,
) -> Columns:
    """Build one row per document with its map-side sums in ``known``, and one per key that still needs a lookup."""
    row_indices = np.concatenate([np.arange(len(chunk)), key_rows])
    offsets = np.arange(len(chunk) + 1, dtype=np.int32) * len(local_sums)
    sums = pa.ListArray.from_arrays(
        offsets, np.column_stack(local_sums).astype(float).ravel()
    )
    return {
        "doc_id": chunk["doc_id"].take(row_indices),
        "key": pa.concat_arrays([pa.nulls(len(chunk), keys.type), keys]),
        "known": pa.concat_arrays([sums, pa.nulls(len(keys), sums.type)]),
    }


def merge_partial_sums(
    partial_sums: DataFrame, weight_table: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Return ``doc_id`` and a total for each of ``sum_cols``.

    A total is the map-side sum plus that column of ``weight_table`` for each matching ``key``.
    Documents that share a ``doc_id`` are averaged into one row.
    """
    is_sum_row = F.col("known").isNotNull()
    # Sum rows need no lookup. Salt their null join keys so that they do not all land in one partition.
    salted = partial_sums.withColumn(
        "key",
        F.coalesce(
            "key", F.xxhash64("doc_id").cast(weight_table.schema["key"].dataType)
        ),
    )
    weights = weight_table.select(
        "key", *[name for name in sum_cols if name in weight_table.columns]
    )

    def build_sum_expr(index: int, name: str) -> Column:
        weight = F.col(name) if name in weight_table.columns else F.lit(0.0)
        return (
            F.sum(F.when(is_sum_row, F.get("known", index)).otherwise(weight))
            / F.count("known")
        ).alias(name)

    sum_exprs = [build_sum_expr(index, name) for index, name in enumerate(sum_cols)]
    return salted.join(weights, "key", "left").groupBy("doc_id").agg(*sum_exprs)
