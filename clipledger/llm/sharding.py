"""Build training shards that preserve the corpus's source distribution, using proportional stratified interleaving.

Each source's rows are randomly ordered and spaced evenly over [0, 1). Sorting all rows by that
fraction interleaves the sources proportionally, so every contiguous range has the same mixture, and the
shards are equal-sized ranges. Only DataFrame functions are used, and no task processes a whole source or shard.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.llm.documents import (
    drop_null_ids,
    select_keyed_rows,
    deterministic_uniform,
)
from clipledger.llm.ranking import rank_by_range_buckets
from clipledger.plans.scratch import materialize, release
from clipledger.plans.top import first_per_group


def assign_shards(documents: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add or replace ``shard`` and a consecutive ``slot`` within the shard, both zero-based.

    Shard row counts differ by at most one. A null ``source`` is treated as its own source, ties are
    broken by ascending ``doc_id``, and each duplicate row gets its own slot. All columns pass through
    two shuffles, so drop the text column first or use ``write_shards``.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    valid_docs = drop_null_ids(documents).drop("shard", "slot")
    df = materialize(
        valid_docs.select(
            "doc_id", F.col("source").cast("string"), F.struct("*").alias("document")
        )
    )
    ranked = rank_by_range_buckets(
        df,
        F.col("source"),
        deterministic_uniform("shuffle", seed, "doc_id"),
        ["doc_id"],
    )

    # Give each source its own random offset; otherwise all small sources would land in the middle shard.
    fraction = (F.col("rank") + deterministic_uniform("phase", seed, "source")) / F.col(
        "group_rows"
    )
    with_fraction = materialize(
        ranked.select("doc_id", "document", fraction.alias("fraction"))
    )
    release(df)

    return (
        rank_by_range_buckets(with_fraction, F.lit(0), F.col("fraction"), ["doc_id"])
        .withColumn("shard", F.expr(f"rank * {num_shards} div group_rows").cast("int"))
        .withColumn(
            "slot",
            F.expr(f"rank - (shard * group_rows + {num_shards - 1}) div {num_shards}"),
        )
        .select("document.*", "shard", "slot")
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, seed: int = 0
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with rows in slot order when files are sorted by name.

    The texts are shuffled twice. Rows are deduplicated by ``doc_id``.
    """
    doc_sources = (
        drop_null_ids(documents).groupBy("doc_id").agg(F.min("source").alias("source"))
    )
    assignments = assign_shards(doc_sources, num_shards, seed).drop("source")
    deduplicated = first_per_group(
        select_keyed_rows(documents.drop("shard", "slot")), ["doc_id"], ["version"]
    )
    sharded = deduplicated.join(assignments, "doc_id").select(
        "document.*", "shard", "slot"
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
