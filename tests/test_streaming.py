"""Test that streaming results match batch results regardless of arrival order, batching and restarts."""

import os
import random
import shutil

import pytest
from pyspark.sql.types import LongType, StringType

from clipledger.filesystem import Location
from clipledger.plans.buckets import BUCKET_ROWS_SETTING
from clipledger.schemas import CHANNELS, table_schema
from clipledger.sources.keyed_table import KeyedTable
from tests.comparing import collect_sorted_tuples, values
from tests.rows import (
    timestamp_at,
    to_json_lines,
    write_files,
    write_table,
)


def _write_input_batch(
    input_dir, table_name: str, batch_number: int, rows: list[dict]
) -> None:
    if table_name == "responses":
        write_files(input_dir, {f"{batch_number}.jsonl": to_json_lines(rows)})
    elif table_name == "videos":
        write_table(input_dir / f"{batch_number}.parquet", "videos", rows)
    else:
        write_files(input_dir.parent, {file["path"]: file["content"] for file in rows})


def test_keyed_table_reads_are_consistent_across_compactions_and_replays(
    spark, tmp_path
):
    schema = table_schema(key=StringType(), amount=LongType())
    table = KeyedTable(Location(spark, tmp_path), schema, ["key"], merge_every=2)
    for epoch in (0, 1, 1, 2, 2):
        table.add(
            spark.createDataFrame(
                [("all", 1), ("all", 1), (f"only{epoch}", 1)], schema
            ),
            epoch,
        )
    assert collect_sorted_tuples(table.read()) == [
        ("all", 6),
        ("only0", 1),
        ("only1", 1),
        ("only2", 1),
    ]
    assert collect_sorted_tuples(table.read(before=1)) == [("all", 2), ("only0", 1)]
    assert {uri.split("/")[-2] for uri in table.read().inputFiles()} == {
        "000000000001.merged",
        "000000000002.changes",
    }


def test_keyed_table_point_lookup_prunes_files(spark, configure, tmp_path):
    configure({BUCKET_ROWS_SETTING: 200})
    schema = table_schema(key=LongType(), amount=LongType())
    table = KeyedTable(Location(spark, tmp_path), schema, ["key"], merge_every=2)
    table.upsert(spark.range(5000).selectExpr("id AS key", "id AS amount"), 0)
    single_key_df = spark.createDataFrame([(77, 1)], schema)
    for epoch in range(1, 6):
        table.add(single_key_df, epoch)

    matched_df = table.read(matching=single_key_df)
    assert collect_sorted_tuples(matched_df) == [(77, 82)]
    assert (
        spark.read.parquet(
            *[uri for uri in matched_df.inputFiles() if str(tmp_path) in uri]
        ).count()
        < 250
    )
    # The latest compaction merged only the two epochs written since the previous compaction.
    assert (
        spark.read.parquet(str(tmp_path / "000000000005.merged")).count(),
        table.read().count(),
    ) == (1, 5000)
