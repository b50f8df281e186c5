"""Test cover tree invariants and compare search results against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipledger.llm import cover_tree, exact_search, queries, sql
from clipledger.llm.cover_tree import (
    BASE,
    MAX_SCORE,
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
)
from clipledger.llm.exact_search import quantize_vectors, top_inner_products
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import query_sorted_tuples, make_vector_table
from tests.rows import read_table_rows


def _brute_force_top_k(
    vectors: dict[int, list[int]], query_ids, count: int = 5
) -> list[tuple]:
    top_k = []
    for query_id in sorted(query_ids):
        products = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        scores = sorted(
            (-max(-MAX_SCORE, min(products[vec_id], MAX_SCORE)), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        top_k += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:count], start=1)
        ]
    return top_k


def _make_clustered_points(num_points: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(num_clusters, 12))
    centers *= 1000 / np.linalg.norm(centers, axis=1, keepdims=True)
    return (
        centers[rng.integers(num_clusters, size=num_points)]
        + 20 * rng.normal(size=(num_points, 12))
    ).astype(np.int64)


def _run_search(
    points: np.ndarray, query_ids: np.ndarray, count: int
) -> tuple[DualTreeSearch, list[tuple]]:
    trees = CoverTree.build(query_ids, points[query_ids]), CoverTree.build(
        np.arange(len(points)), points
    )
    search = DualTreeSearch(*trees, count, np.full(len(query_ids), NO_SCORE)).run()
    match_indices = zip(*np.nonzero(search.scores > NO_SCORE))
    return search, sorted(
        (trees[0].ids[idx[0]], idx[1] + 1, search.found[idx], search.scores[idx])
        for idx in match_indices
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(2000), _make_clustered_points(2000, 10))
    assert sorted(tree.ids) == list(range(2000))
    for node in np.arange(len(tree.starts))[:, None]:
        node_points = tree.points[tree.rows(node)]
        children = tree.children(node)
        radius = tree.radii[node[0]]
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(radius)
        if len(children):
            assert tree.rows(children).tolist() == tree.rows(node).tolist()
            centers = tree.points[tree.starts[children]]
            separation = np.linalg.norm(centers[:, None] - centers, axis=2)[
                ~np.eye(len(centers), dtype=bool)
            ].min()
            assert (
                tree.radii[children].max() < separation and separation >= radius / BASE
            )


@settings(deadline=None, max_examples=120, database=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=60),
    st.sampled_from([1, 2**28 + 1, 2**40]),
)
def test_search_is_exact_with_ties_and_large_values(rows, scale):
    points = np.array(rows) * scale
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cover_tree, "LEAF_POINTS", 1)
        patch.setattr(cover_tree, "SIBLINGS_AT_ONCE", 3)
        _, actual = _run_search(points, np.arange(0, len(points), 2), count=3)
    assert actual == _brute_force_top_k(
        dict(enumerate(points.tolist())), range(0, len(points), 2), count=3
    )


def test_clusters_are_pruned():
    points = _make_clustered_points(4000, 40)
    query_ids = np.arange(0, 4000, 2)
    search, actual = _run_search(points, query_ids, count=5)
    assert actual[:100] == _brute_force_top_k(
        dict(enumerate(points.tolist())), query_ids[:20]
    )
    assert search.products_computed < 0.2 * len(points) * len(query_ids)


def test_query_matches_reference_on_sample_embeddings(spark, large_sample_dir):
    rows = read_table_rows(large_sample_dir, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    expected = _brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    assert (
        collect_sorted_tuples(queries.highest_inner_products(spark, large_sample_dir))
        == expected
    )
    assert (
        query_sorted_tuples(sql.HIGHEST_INNER_PRODUCTS, large_sample_dir, "embeddings")
        == expected
    )


def test_search_is_exact_and_prunes_most_blocks_on_skewed_data(spark, monkeypatch):
    points = _make_clustered_points(1800, 20)
    original_visit = exact_search.visit
    visit_ratios = []
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))

    def visit_spy(partitioned_df, queries_df, *args):
        visit_ratios.append(
            queries_df.agg(F.avg(F.size("blocks"))).first()[0]
            / partitioned_df.select("block").distinct().count()
        )
        return original_visit(partitioned_df, queries_df, *args)

    monkeypatch.setattr(exact_search, "visit", visit_spy)
    vectors_df = quantize_vectors(
        spark.createDataFrame(make_vector_table(vectors)), scale=1
    )
    actual = collect_sorted_tuples(
        top_inner_products(
            vectors_df, vectors_df.where("vec_id % 7 = 0"), count=5, block_rows=40
        )
    )
    assert actual == _brute_force_top_k(vectors, range(0, 1800, 7))
    assert max(visit_ratios) < 0.3


def test_query_matches_reference_on_edge_cases(spark, tmp_path):
    valid_vectors = {
        0: [1.0, -0.001],
        50: [0.0, -0.0],
        -50: [],
        100: [1e30, 1.0],
        150: [-1e30],
        7: [0.5, 0.5, 9.0],
        8: [1.0],
    }
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [
        *valid_vectors.items(),
        (8, [1.0]),
        (8, [2.0]),
        (None, [1.0, 1.0]),
        *zip(range(200, 400, 50), invalid_vectors),
    ]
    table = make_vector_table(rows)
    for name in ("score", "cell", "block", "floor", "place"):
        table = table.append_column(name, table["vec_id"])
    pq.write_table(table, tmp_path / "embeddings.parquet")
    quantized = {
        vec_id: [max(NO_SCORE, min(math.floor(256 * x), MAX_SCORE)) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert collect_sorted_tuples(
        queries.highest_inner_products(spark, str(tmp_path))
    ) == _brute_force_top_k(quantized, range(-50, 200, 50))


@pytest.mark.parametrize("vectors", [{}, {0: [3]}, {0: [3], 1: [-2]}])
def test_handles_fewer_than_k_candidates(spark, vectors):
    vectors_df = quantize_vectors(
        spark.createDataFrame(make_vector_table(vectors)), scale=1
    )
    result = top_inner_products(vectors_df, vectors_df, count=5)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(result) == _brute_force_top_k(vectors, vectors)
