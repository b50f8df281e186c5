"""Test that each named query matches its reference SQL, where a SQL equivalent exists."""

import re

import pytest

from clipledger.plans.ordered import SLICE_ROWS_SETTING
from clipledger.queries import discover_queries
from tests.comparing import STATEMENTS, assert_matches_sql

QUERIES = discover_queries()
QUERY_NAMES_WITH_SQL = sorted(QUERIES.keys() & STATEMENTS.keys())


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), STATEMENTS[name], sample_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_edge_case_tables_with_large_scale_plans(
    spark, configure, odd_dir, plans, name
):
    configure({SLICE_ROWS_SETTING: 4, "spark.sql.autoBroadcastJoinThreshold": -1})
    result_df = QUERIES[name](spark, odd_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow", plans(result_df)
    )
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], empty_dir)
    else:
        assert result_df.collect() == (
            [("", 0, 0, 0, 0)] if name == "approx_catalog_counts" else []
        )


@pytest.mark.parametrize(
    "name, scan_detail",
    [
        (
            "language_distribution",
            "ReadSchema: struct<length_seconds:bigint,audio_language:string,views:bigint>",
        ),
        (
            "publishing_trend",
            "ReadSchema: struct<video_id:string,length_seconds:bigint,published_at:timestamp,",
        ),
        (
            "channel_search_videos",
            "EqualTo(endpoint,search_videos), EqualNullSafe(http_status,200)",
        ),
    ],
)
def test_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys, name, scan_detail
):
    QUERIES[name](spark, sample_dir).explain("formatted")
    assert scan_detail in capsys.readouterr().out
