"""Build sparse feature vectors from one row per non-zero entry."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import with_pushdown_barrier
from clipledger.plans.scratch import scratch_path


def sparse_vectors(
    entries: DataFrame, keys: Sequence[str], size: int, unit_length: bool = False
) -> DataFrame:
    """Build a materialized table of ``keys`` and ``features`` from rows with an ``index`` and a non-zero ``value``.

    Values with the same index are summed. If ``unit_length`` is set, each vector is L2-normalized.
    """
    entry = F.struct(
        F.col("index").cast("int").alias("index"),
        F.col("value").cast("double").alias("value"),
    )
    df = entries.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    df = _sum_by_index(df.select(*keys, "entries.index", "entries.value"))
    if unit_length:
        norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x))
        df = df.withColumn("length", with_pushdown_barrier(norm))
        df = df.withColumn(
            "values", F.transform("values", lambda value: value / F.col("length"))
        )
    # No built-in function creates a sparse vector, so write its underlying struct and read it back as a VectorUDT.
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        "indices",
        "values",
    )
    path = scratch_path(entries.sparkSession)
    df.select(*keys, vector_struct.alias("features")).write.parquet(path)
    return entries.sparkSession.read.schema(
        df.select(*keys).schema.add("features", VectorUDT())
    ).parquet(path)


def _sum_by_index(df: DataFrame) -> DataFrame:
    """Add distinct ``indices`` and their summed ``values`` from the ``index`` (sorted) and ``value`` arrays."""
    entry_count = F.size("index")

    def is_run_boundary(position: Column) -> Column:
        return ~F.get("index", position).eqNullSafe(F.get("index", position - 1))

    def sum_run(index: Column, run: Column) -> Column:
        start = F.get("borders", run)
        end = F.get("borders", run + 1)
        return F.aggregate(
            F.slice("value", start + 1, end - start), F.lit(0.0), lambda acc, x: acc + x
        )

    has_duplicates = F.size("indices") < entry_count
    return (
        df.withColumn("indices", with_pushdown_barrier(F.array_distinct("index")))
        .withColumn(
            "borders",
            with_pushdown_barrier(
                F.when(
                    has_duplicates,
                    F.filter(F.sequence(F.lit(0), entry_count), is_run_boundary),
                )
            ),
        )
        .withColumn(
            "values",
            F.when(has_duplicates, F.transform("indices", sum_run)).otherwise(
                F.col("value")
            ),
        )
    )
