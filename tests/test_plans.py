"""Test that query plan helpers return exact results and distribute hot keys across tasks."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clipledger.plans import joins, ordered, scratch
from clipledger.plans.top import top_per_group
from tests.comparing import collect_sorted_tuples

ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(ROWS, numPartitions=16).select(
        "id", key.alias("key"), F.sha1(F.hex("id")).alias("payload")
    )


def _count_rows_per_partition(df) -> list[int]:
    return list(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 60, 10_000])
@pytest.mark.parametrize("keys", [[], ["key"], ["key", "side"]])
def test_window_measures_match_native_window_functions(
    spark, configure, slice_rows, keys
):
    rng = random.Random(slice_rows)
    data = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 40}"]),
            n % 2,
            rng.choice([None, "a", "b"]),
            n,
            rng.randint(-3, 9),
        )
        for n in rng.sample(range(1000), 400)
    ]
    df = spark.createDataFrame(
        data, "key STRING, side INT, major STRING, minor INT, amount INT"
    )
    order_columns = ["major", "minor"]
    sparse_column = F.when(F.col("amount") == 9, F.col("minor"))

    configure({ordered.SLICE_ROWS_SETTING: slice_rows})
    actual_df = ordered.with_window_measures(
        df,
        keys,
        order_columns,
        number=ordered.row_number(),
        size=ordered.group_size(),
        so_far=ordered.running_sum("amount"),
        first=ordered.group_first("minor"),
        before=ordered.previous_non_null(sparse_column),
        after=ordered.next_non_null(sparse_column),
    )

    group_window = Window.partitionBy(*keys or [F.lit(0)])
    ordered_window = group_window.orderBy(*order_columns)
    expected_df = df.select(
        "*",
        F.row_number().over(ordered_window),
        F.count("*").over(group_window),
        F.sum("amount").over(ordered_window),
        F.first("minor").over(ordered_window),
        F.last(sparse_column, True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first(sparse_column, True).over(
            ordered_window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        expected_df.toDF(*actual_df.columns)
    )


def test_window_measures_distribute_hot_key_across_partitions(configure, skewed):
    configure(
        {
            ordered.SLICE_ROWS_SETTING: 500,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    hot_key_df = ordered.with_window_measures(
        skewed, ["key"], ["id"], number=ordered.row_number()
    ).where("key = 'hot'")
    assert hot_key_df.where(F.col("number") != F.col("id") / 3 + 1).isEmpty()
    assert max(_count_rows_per_partition(hot_key_df)) < ROWS / 3 / 3


def test_lower_median(spark):
    histogram_df = spark.createDataFrame(
        [
            ("even", 1, 2),
            ("even", 9, 2),
            ("odd", 1, 1),
            ("odd", 5, 1),
            ("odd", 9, 1),
            ("heavy", 1, 1),
            ("heavy", 9, 5),
        ],
        "key STRING, value INT, weight INT",
    )
    assert collect_sorted_tuples(
        ordered.lower_median(histogram_df, ["key"], "value", "weight")
    ) == [
        ("even", 1),
        ("heavy", 9),
        ("odd", 5),
    ]


def test_top_per_group_applies_limit_before_shuffle(skewed, capsys):
    top_df = top_per_group(skewed, ["key"], [F.desc("id")], 2)
    top_df.explain()
    before_shuffle = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in before_shuffle
    assert collect_sorted_tuples(top_df.where("key = 'hot'"), "place", "id") == [
        (1, ROWS - 3),
        (2, ROWS - 6),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    configure, skewed, capsys, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    key_counts_df = skewed.groupBy("key").count()

    def collect_rows_and_plan(join_fn):
        joined_df = join_fn(skewed, key_counts_df, "key", how)
        result_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))
        rows = sorted(result_df.collect())
        result_df.explain()
        return rows, capsys.readouterr().out

    baseline_rows, baseline_plan = collect_rows_and_plan(type(skewed).join)
    skew_join_rows, skew_join_plan = collect_rows_and_plan(joins.spread_join)
    assert skew_join_rows == baseline_rows
    assert "skew=true" in skew_join_plan
    assert "skew=true" not in baseline_plan


def test_salted_join_matches_native_join_and_distributes_hot_key(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    left_df = spark.createDataFrame(
        [("hot", 90, n) for n in range(90)] + [("cold", 1, 0)],
        "key STRING, size INT, a INT",
    )
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = joins.salted_join(left_df, right_df, "key", "size")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, ["key", "size"])
    )
    assert max(_count_rows_per_partition(joined_df)) < 90 * 90 / 3


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": tmp_path,
        }
    )
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_df, row_count = scratch.materialize_with_count(spark.range(5))
        scoped_files = [
            Path(uri.removeprefix("file://")) for uri in scoped_df.inputFiles()
        ]
        assert row_count == 5
        assert all(
            file.exists() and file.is_relative_to(tmp_path) for file in scoped_files
        )
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3
