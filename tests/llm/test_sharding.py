"""Tests that shards are balanced, contiguous, stratified by source, and independent of Spark partitioning."""

import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clipledger.llm import queries
from clipledger.llm.sharding import assign_shards, write_shards
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    make_document,
    draw,
    make_documents_df,
    drop_null_ids,
    make_edge_case_documents,
    write_corpus,
)
from tests.rows import read_table_rows


def _assert_balanced_contiguous_shards(rows: list[dict], num_shards: int) -> None:
    sizes = [sum(row["shard"] == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots


@pytest.fixture
def skewed(spark):
    """Build a skewed DataFrame: one hot source with a third of the rows, a null source, and a few small sources."""
    source = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, (F.col("id") % 7).cast("string")
    )
    return spark.range(5003).select(F.col("id").alias("doc_id"), source.alias("source"))


def test_each_shard_matches_corpus_source_distribution(skewed):
    rows = collect_dicts(assign_shards(skewed, 16))
    _assert_balanced_contiguous_shards(rows, 16)
    counts = Counter((row["shard"], row["source"]) for row in rows)
    for source, size in Counter(row["source"] for row in rows).items():
        assert all(abs(counts[shard, source] - size / 16) < 2 for shard in range(16))
    first_shard_ids = [row["doc_id"] for row in rows if row["shard"] == 0]
    assert sum(first_shard_ids) / len(first_shard_ids) == pytest.approx(2500, abs=300)


def test_query_matches_reference_interleaving(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    by_source = defaultdict(list)
    keyed_rows = []
    for row in sorted(rows, key=lambda row: draw("shuffle", row["doc_id"])):
        by_source[row["source"]].append(row)
    for source, source_rows in by_source.items():
        keyed_rows += [
            ((rank + draw("phase", source)) / len(source_rows), row["doc_id"], row)
            for rank, row in enumerate(source_rows)
        ]
    shard_sizes, expected = Counter(), []
    for position, (_, doc_id, row) in enumerate(sorted(keyed_rows)):
        shard = position * 16 // len(rows)
        text_bytes = (row["text"] or "").encode()
        expected.append(
            (
                doc_id,
                len(text_bytes) + 1,
                zlib.crc32(text_bytes),
                "rows",
                shard,
                shard_sizes[shard],
                None,
                row["source"],
            )
        )
        shard_sizes[shard] += 1
    assert collect_sorted_tuples(
        queries.stratified_shards(spark, sample_dir)
    ) == sorted(expected)


def test_assignment_depends_on_seed_but_not_partitioning(configure, skewed):
    expected = collect_sorted_tuples(assign_shards(skewed, 5, seed=1))
    configure(
        {
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    sharded_df = assign_shards(skewed.repartition(5), 5, seed=1)
    assert (
        collect_sorted_tuples(sharded_df)
        == expected
        != collect_sorted_tuples(assign_shards(skewed, 5, seed=2))
    )
    assert (
        max(
            Counter(
                row["task"]
                for row in collect_dicts(
                    sharded_df.withColumn("task", F.spark_partition_id())
                )
            ).values()
        )
        < 600
    )


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [
        make_document(n, "", source=f"single{n}" if n < 200 else "large")
        for n in range(800)
    ]
    singleton_counts = Counter(
        row["shard"]
        for row in collect_dicts(assign_shards(make_documents_df(spark, rows), 4))
        if row["doc_id"] < 200
    )
    assert min(singleton_counts[shard] for shard in range(4)) > 30


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_documents()[:3], make_edge_case_documents()]
)
def test_handles_edge_case_documents_and_fewer_rows_than_shards(spark, rows):
    sharded_rows = collect_dicts(
        assign_shards(make_documents_df(spark, rows, clashing=True), 16)
    )
    assert sorted(row["doc_id"] for row in sharded_rows) == sorted(
        row["doc_id"] for row in drop_null_ids(rows)
    )
    assert all(row["rank"] == "extra" for row in sharded_rows)
    _assert_balanced_contiguous_shards(sharded_rows, 16)


def test_query_computes_sizes_and_checksums_without_python_udfs(spark, tmp_path, plans):
    result = queries.stratified_shards(
        spark,
        write_corpus(tmp_path, [make_document(1, None), make_document(2, "é")], []),
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans(result))
    assert collect_sorted_tuples(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (1, 1, 0, "rows", None),
        (2, 3, 235179326, "rows", None),
    ]


def test_written_shards_contain_each_document_once_in_slot_order(spark, tmp_path):
    write_shards(
        make_documents_df(spark, make_edge_case_documents(), clashing=True),
        str(tmp_path / "out"),
        3,
    )
    texts = {}
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        assert texts.keys().isdisjoint(row["doc_id"] for row in rows)
        texts |= {row["doc_id"]: row["text"] for row in rows}
    assert texts == {
        row["doc_id"]: row["text"] for row in drop_null_ids(make_edge_case_documents())
    }
