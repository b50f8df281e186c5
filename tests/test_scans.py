"""Test file scans, JSON parsing and shuffles in the query plans for the largest tables."""

import re

import pytest

from clipledger.queries import catalog, responses


def test_catalog_summary_uses_two_scans_with_disjoint_columns(spark, odd_dir, plans):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plans(catalog.catalog_summary(spark, odd_dir))
    )
    assert sorted(re.sub(r"#\d+L?", "", scan) for scan in scans) == [
        "channel_id,length_seconds",
        "video_id",
    ]


@pytest.mark.parametrize(
    "query", [responses.flatten_videos, responses.flatten_videos_raw]
)
def test_response_bodies_are_parsed_in_one_step_before_deduplication(
    spark, odd_dir, plans, query
):
    after_shuffle, shuffle, before_shuffle = plans(query(spark, odd_dir)).partition(
        "Exchange hashpartitioning(response_id"
    )
    assert shuffle and "body#" not in after_shuffle
    assert (
        sum("from_json" in plan_node for plan_node in before_shuffle.splitlines()) == 1
    )
