"""Tests comparing the iterative and pruning algorithms with brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipledger.operators import graphs, quota, similarity, tags
from clipledger.operators.similarity import find_similar_sets
from clipledger.plans import joins
from clipledger.plans.buckets import BUCKET_ROWS_SETTING
from clipledger.queries.channels import channel_link_rank
from clipledger.queries.listings import best_sources
from clipledger.sources.dataset import read_table
from tests.comparing import (
    STATEMENTS,
    assert_matches_sql,
    collect_dicts,
    run_reference_query,
    collect_sorted_tuples,
)
from tests.rows import read_table_rows, make_table_df, make_video


def _make_edges_df(spark, edges):
    return spark.createDataFrame(
        sorted(set(edges)), "source STRING, target STRING"
    ).coalesce(2)


def _exact_page_rank(nodes: list[str], edges: set[tuple[str, str]]) -> dict[str, float]:
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_page_rank_with_hub_chain_and_closed_cycles(spark):
    edges = {(f"fan{n}", "hub") for n in range(40)} | {("hub", "chain0")}
    edges |= {(f"chain{n}", f"chain{n + 1}") for n in range(15)}
    for length in (2, 4, 5):
        edges |= {
            (f"ring{length}_{n}", f"ring{length}_{(n + 1) % length}")
            for n in range(length)
        }
        edges.add(("fan0", f"ring{length}_0"))
    nodes = sorted({node for edge in edges for node in edge} | {"alone"})

    scores = dict(
        collect_sorted_tuples(
            graphs.page_rank(
                spark.createDataFrame(zip(nodes), "node STRING"),
                _make_edges_df(spark, edges),
            )
        )
    )
    assert scores == pytest.approx(_exact_page_rank(nodes, edges), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1, rel=1e-12)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_channel_link_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = {
        (link["source"], link["target"])
        for link in run_reference_query("channel_links", data_dir)
    }
    catalog_channel_ids = {
        row["channel_id"]
        for row in read_table_rows(data_dir, "videos")
        if row["channel_id"]
    }
    expected_scores = _exact_page_rank(
        sorted(catalog_channel_ids | {target for _, target in edges}), edges
    )

    rows = collect_dicts(channel_link_rank(spark, data_dir))
    assert {row["channel_id"]: row["score"] for row in rows} == pytest.approx(
        expected_scores, rel=0.01
    )
    for row in rows:
        assert row["out_links"] == sum(
            source == row["channel_id"] for source, _ in edges
        )
        assert row["in_links"] == sum(
            target == row["channel_id"] for _, target in edges
        )
        assert row["in_catalog"] == (row["channel_id"] in catalog_channel_ids)


def test_label_propagation_on_long_cycle_bounds_checkpoints_and_prunes_buckets(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": tmp_path,
            BUCKET_ROWS_SETTING: 100,
        }
    )
    cycle_edges = [(f"n{n:02d}", f"n{(n + 1) % 40:02d}") for n in range(40)]
    edges_df = _make_edges_df(
        spark, cycle_edges + [(f"outside{n}", "n00") for n in range(3000)]
    )
    checkpoint_counts, buckets_read = [], []

    def select_min_label(candidates_df):
        checkpoint_counts.append(len(list(tmp_path.glob("*/table-*"))))
        buckets_read.append(
            sum("bucket=" in path for path in candidates_df.inputFiles())
        )
        return candidates_df.groupBy("node").agg(F.min("label").alias("label"))

    labeled_df = graphs.propagate_labels(
        spark.createDataFrame([("n00", "start")], "node STRING, label STRING"),
        edges_df,
        select_min_label,
    )
    assert collect_sorted_tuples(labeled_df) == [
        (f"n{n:02d}", "start", n) for n in range(40)
    ]
    assert (max(checkpoint_counts), set(buckets_read)) == (
        graphs.MAX_UNMERGED_FRONTIERS + 2,
        {1},
    )


def test_connected_components_with_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(300)] + [
        ("hub", f"ray{n}") for n in range(200)
    ]
    edges += [
        (f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(80)
    ] + [("loop", "loop")]
    expected_by_node = defaultdict(frozenset)
    for source, target in edges:
        merged = expected_by_node[source] | expected_by_node[target] | {source, target}
        expected_by_node.update(dict.fromkeys(merged, merged))

    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(
        graphs.connected_components(_make_edges_df(spark, edges))
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == {
        members for members in expected_by_node.values() if len(members) > 1
    }
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8])
def test_find_similar_sets_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 8)
    rng = random.Random(threshold)
    sets = {}
    for i in range(150):
        base_set = rng.choice([*sets.values(), set()]) if i % 3 else {"everywhere"}
        sampled_items = {item for item in sorted(base_set) if rng.random() < 0.9}
        sets[f"s{i}"] = sampled_items | {
            f"i{rng.randrange(80)}" for _ in range(rng.choice([0, 0, 1, 2, 8]))
        } or {"i0"}
    members = [(set_id, item) for set_id, items in sets.items() for item in items]

    similar_df = find_similar_sets(
        spark.createDataFrame(members + members[:40], "set_id STRING, item STRING"),
        threshold,
    )
    all_pairs = [
        (id_a, id_b, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(sorted(sets.items()), 2)
    ]
    assert collect_sorted_tuples(similar_df) == [
        pair for pair in all_pairs if pair[-1] >= threshold
    ]


def test_item_shared_by_all_sets_does_not_cause_quadratic_join(spark):
    # An all-pairs comparison of these sets would evaluate five billion pairs.
    items = F.array(F.lit(-1), F.col("id"), F.col("id") + 1, F.col("id") + 1_000_000)
    members = spark.range(100_000).select(
        F.col("id").alias("set_id"), F.explode(items).alias("item")
    )
    assert find_similar_sets(members, 0.5).count() == 0


def test_lsh_candidates_scale_linearly_with_set_count_for_fixed_vocabulary(
    spark, monkeypatch
):
    generate_candidates = similarity.band_meetings
    candidate_counts = []

    def record_candidate_count(*args):
        pairs = generate_candidates(*args)
        candidate_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(similarity, "band_meetings", record_candidate_count)
    for num_sets in (400, 4000):
        # Each set draws 20 items from a vocabulary of 1,000; sets 2k and 2k + 1 share 15 of them.
        hash_key = F.when(F.col("n") < 15, F.floor(F.col("id") / 2)).otherwise(
            -1 - F.col("id")
        )
        members = spark.range(num_sets).withColumn(
            "n", F.explode(F.sequence(F.lit(0), F.lit(19)))
        )
        members = members.select(
            F.col("id").alias("set_id"),
            F.pmod(F.xxhash64(hash_key, "n"), F.lit(1000)).alias("item"),
        )
        assert (
            0.98 * num_sets / 2
            <= find_similar_sets(members, 0.5, recall=0.98).count()
            <= num_sets / 2
        )
    assert candidate_counts[1] < 11 * candidate_counts[0]


def test_tag_pairs_match_sql_with_low_long_list_threshold(
    spark, monkeypatch, odd_dir, sample_dir
):
    monkeypatch.setattr(tags, "LONG_LIST", 4)
    monkeypatch.setattr(tags, "TAGS_PER_PIECE", 3)
    for data_dir in (odd_dir, sample_dir):
        assert_matches_sql(
            tags.tag_pairs(read_table(spark, data_dir, "videos")),
            STATEMENTS["tag_pairs"],
            data_dir,
        )


def test_videos_with_every_tag_do_not_cause_pair_explosion(spark):
    # Every tag is frequent, and expanding just one of the four full lists would produce 200 million pairs.
    all_tags = [f"t{n:05d}" for n in range(20_000)]
    rows = [make_video(f"full{n}", tags=all_tags) for n in range(4)]
    rows += [
        make_video(f"two{n}", tags=all_tags[n : n + 2])
        for n in range(0, len(all_tags), 2)
    ]
    pairs = tags.tag_pairs(make_table_df(spark, "videos", rows))
    assert collect_sorted_tuples(pairs, "tag_a", "tag_b", "pair_videos") == [
        (a, b, 5) for a, b in zip(all_tags[::2], all_tags[1::2])
    ]


def _reference_greedy_selection(data_dir: str) -> list[tuple]:
    stored_ids = {row["video_id"] for row in read_table_rows(data_dir, "videos")}
    ids_by_source = defaultdict(set)
    for entry in run_reference_query("listing_entries", data_dir):
        ids_by_source[entry["endpoint"], entry["request_key"]] |= {
            entry["video_id"]
        } - stored_ids
    selected, covered_ids = [], set()
    while len(selected) < 20:
        best_source = min(
            ids_by_source,
            key=lambda source: (-len(ids_by_source[source] - covered_ids), source),
        )
        new_ids = ids_by_source[best_source] - covered_ids
        if not new_ids:
            break
        covered_ids |= new_ids
        selected.append(
            (len(selected) + 1, *best_source, len(new_ids), len(covered_ids))
        )
    return selected


@pytest.mark.parametrize(
    "tables, contenders",
    [("sample_dir", quota.CONTENDERS), ("odd_dir", quota.CONTENDERS), ("odd_dir", 2)],
)
def test_best_sources_matches_greedy_reference(
    spark, request, monkeypatch, tables, contenders
):
    monkeypatch.setattr(quota, "CONTENDERS", contenders)
    data_dir = request.getfixturevalue(tables)
    assert collect_sorted_tuples(
        best_sources(spark, data_dir)
    ) == _reference_greedy_selection(data_dir)
