"""Tests that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from clipledger.operators import sketches
from clipledger.queries import estimates
from clipledger.sources.parquet import publish_version
from tests.comparing import collect_dicts, run_reference_query, collect_sorted_tuples
from tests.rows import read_table_rows, write_table


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_counts_are_close(approx_df, videos):
    videos_by_language = defaultdict(list, {"": list(videos)})
    for row in videos:
        if row["audio_language"]:
            videos_by_language[row["audio_language"]].append(row)
    actual = {
        language: counts for language, *counts in collect_sorted_tuples(approx_df)
    }
    assert actual.keys() == videos_by_language.keys()
    for language, rows in videos_by_language.items():
        tags = {tag for row in rows for tag in row["tags"] or []}
        distinct_sets = [
            {row["video_id"] for row in rows},
            {row["channel_id"] for row in rows},
            tags,
        ]
        assert actual[language][0] == len(rows)
        assert actual[language][1:] == pytest.approx(
            [len(terms - {None, ""}) for terms in distinct_sets], rel=0.05
        )


def test_distinct_counts(spark, data_dir):
    _assert_counts_are_close(
        estimates.approx_catalog_counts(spark, data_dir),
        read_table_rows(data_dir, "videos"),
    )


def test_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    for row in read_table_rows(data_dir, "videos"):
        if row["category"] and row["length_seconds"] is not None:
            lengths[row["category"]].append(row["length_seconds"])
    rows = collect_sorted_tuples(estimates.approx_length_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (name, percentile)
        for name in sorted(lengths)
        for percentile in sketches.DEFAULT_PERCENTILES
    ]
    for category, percentile, count, seconds in rows:
        sorted_lengths = sorted(lengths[category])
        min_rank = bisect_left(sorted_lengths, seconds) + 1
        max_rank = bisect_right(sorted_lengths, seconds)
        tolerance = 0.005 * count + 1
        assert count == len(sorted_lengths)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def _assert_frequent_tags_are_close(approx_df, exact_counts: Counter):
    approx_counts = dict(collect_sorted_tuples(approx_df))
    total_count = exact_counts.total()
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.001 * total_count
    } <= approx_counts.keys()
    for tag, count in approx_counts.items():
        assert exact_counts[tag] >= 0.0005 * total_count
        assert abs(count - exact_counts[tag]) <= 0.0005 * total_count


def test_frequent_tags(spark, data_dir):
    exact_counts = Counter(
        tag
        for row in read_table_rows(data_dir, "videos")
        for tag in set(row["tags"] or [])
        if tag
    )
    _assert_frequent_tags_are_close(
        estimates.approx_frequent_tags(spark, data_dir), exact_counts
    )


def test_frequent_tags_when_cardinality_far_exceeds_sketch_size(spark):
    skewed_tag = F.floor(400_000 / (F.pmod(F.xxhash64("id"), F.lit(400_000)) + 1))
    videos_df = spark.range(400_000).select(
        F.array(F.col("id") + 10**6, skewed_tag).cast("array<string>").alias("tags")
    )
    exact_counts = Counter(
        videos_df.select(F.explode("tags").alias("tag")).toArrow()["tag"].to_pylist()
    )
    _assert_frequent_tags_are_close(sketches.frequent_tags(videos_df), exact_counts)


def test_similar_channels_has_high_recall_and_finds_all_identical_sets(spark, data_dir):
    exact_pairs = {
        tuple(row.values()) for row in run_reference_query("similar_channels", data_dir)
    }
    approx_pairs = collect_sorted_tuples(
        estimates.approx_similar_channels(spark, data_dir)
    )
    missed_pairs = exact_pairs - set(approx_pairs)
    assert exact_pairs and len(approx_pairs) == len(exact_pairs) - len(missed_pairs)
    assert len(missed_pairs) <= len(exact_pairs) / 10 and all(
        jaccard < 1 for *_, jaccard in missed_pairs
    )


def test_id_bloom_filter_has_no_false_negatives(spark, data_dir):
    stored_ids = {row["video_id"] for row in read_table_rows(data_dir, "videos")}
    mentions = Counter(
        entry["video_id"] for entry in run_reference_query("playlist_videos", data_dir)
    )
    rows = collect_dicts(estimates.approx_known_id_screen(spark, data_dir))
    assert {row["video_id"]: row["mentions"] for row in rows} == mentions
    assert all(row["maybe_stored"] for row in rows if row["video_id"] in stored_ids)
    false_positive_flags = [
        row["maybe_stored"] for row in rows if row["video_id"] not in stored_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags)


def test_id_bloom_filter_uses_under_two_bytes_per_id(spark, tmp_path):
    ids_df = spark.range(400_000).select(
        F.md5(F.hex("id")).alias("video_id"), (F.col("id") < 200_000).alias("stored")
    )
    bloom_filter_df = publish_version(
        sketches.build_id_bloom_filter(ids_df.where("stored")), tmp_path
    )
    positive_rate = F.avg(F.col("maybe_stored").cast("int")).alias("share")
    rates_df = (
        sketches.probe_id_bloom_filter(ids_df, bloom_filter_df)
        .groupBy("stored")
        .agg(positive_rate)
    )
    assert dict(collect_sorted_tuples(rates_df)) == {
        True: 1.0,
        False: pytest.approx(0.005, abs=0.003),
    }
    assert (
        sum(
            Path(uri.removeprefix("file://")).stat().st_size
            for uri in bloom_filter_df.inputFiles()
        )
        < 2 * 200_000
    )
