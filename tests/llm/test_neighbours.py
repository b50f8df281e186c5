"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipledger.llm import neighbours, queries
from clipledger.llm.neighbours import NeighbourSearch, OneBitIndex
from clipledger.llm.one_bit_codes import Quantizer
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import make_vector_table
from tests.rows import read_table_rows


def _brute_force_neighbours(vectors: dict[int, list[float]], query_ids) -> list[tuple]:
    nearest = []
    for query_id in sorted(query_ids):
        candidates = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        nearest += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:10], start=1)
        ]
    return nearest


def _assert_recall(result, expected: list[tuple], recall: float) -> None:
    actual = collect_sorted_tuples(result)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    distances = {
        (query_id, vec_id): distance for query_id, _, vec_id, distance in expected
    }
    hits = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in distances
    }
    assert len(hits) >= recall * len(expected)
    assert hits == pytest.approx({pair: distances[pair] for pair in hits}, rel=1e-12)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))


def test_query_meets_recall_target(spark, large_sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(large_sample_dir, "embeddings")
    }
    expected = _brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    _assert_recall(
        queries.nearest_neighbours(spark, large_sample_dir), expected, recall=0.98
    )


def test_search_handles_uneven_clusters_and_duplicates_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(0)
    points = (
        50
        + (
            rng.normal(size=(6, 20))[rng.integers(6, size=900)]
            + 0.2 * rng.normal(size=(900, 20))
        )
        ** 3
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(make_vector_table(vectors))
    result = OneBitIndex.build(vectors_df).search(vectors_df.where("vec_id % 7 = 0"))
    _assert_recall(
        result, _brute_force_neighbours(vectors, range(0, 900, 7)), recall=0.98
    )
    assert [
        row[0] for row in collect_sorted_tuples(result.where("query_id = 21"), "vec_id")
    ] == [0, 3, 6, 9, 12, 15, 18, 24, 27, 30]


def test_lower_bounds_prune_most_exact_distance_computations():
    points = np.random.default_rng(1).normal(size=(4020, 64))
    query_vectors = points[:20]
    indexed_vectors = points[20:]
    quantizer = Quantizer(
        indexed_vectors.mean(axis=0, keepdims=True), first_cell=0, min_bits=256, seed=0
    )
    _, *encoded = quantizer.encode(indexed_vectors).values()
    estimates, lower_bounds = (
        quantizer.estimate(query_vectors, 0, quantizer.unpack(*encoded, width))
        for width in (0, 3.0)
    )
    exact = np.square(query_vectors[:, None] - indexed_vectors).sum(axis=2)
    assert (estimates - exact).mean(axis=1) == pytest.approx(0, abs=0.5)
    assert (lower_bounds <= np.sort(exact)[:, 9:10]).mean() < 0.1 and (
        lower_bounds > exact
    ).mean() < 0.003


def test_probing_all_cells_gives_exact_neighbours_per_dimensionality(spark):
    rng = np.random.default_rng(2)
    ids_by_dim = {8: range(300), 16: range(300, 500), 3000: range(500, 503)}
    vector_groups = [
        {n: rng.normal(size=dim).tolist() for n in ids}
        for dim, ids in ids_by_dim.items()
    ]
    vectors_df = spark.createDataFrame(
        make_vector_table(
            [pair for vectors in vector_groups for pair in vectors.items()]
        )
    )
    expected = [
        row
        for vectors in vector_groups
        for row in _brute_force_neighbours(vectors, [n for n in vectors if n % 20 == 0])
    ]
    result = OneBitIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 20 = 0"), recall=1, confidence=5
    )
    _assert_recall(result, expected, recall=1)


def test_distance_estimate_count_scales_subquadratically_on_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    estimate_counts = []
    for size in (4000, 40_000):
        points = rng.normal(size=(size // 50, 64))[rng.integers(size // 50, size=size)]
        points += 0.3 * rng.normal(size=points.shape)
        vectors_df = spark.createDataFrame(make_vector_table(list(enumerate(points))))
        search = NeighbourSearch(
            OneBitIndex.build(vectors_df),
            vectors_df.where("vec_id % 100 = 0"),
            count=10,
        )
        probes = search.measure_probes(recall=0.98)
        estimate_counts.append(
            search.routes(search.queries, probes).agg(F.sum("n_codes")).first()[0]
        )
    assert (
        estimate_counts[1] < 50 * estimate_counts[0]
        and estimate_counts[1] < 0.03 * size * size / 100
    )

    exact_neighbours = {
        n: np.square(points - points[n]).sum(axis=1).argsort()[1:11]
        for n in range(0, size, 100)
    }
    expected = {
        (n, vec_id)
        for n, neighbour_ids in exact_neighbours.items()
        for vec_id in neighbour_ids
    }
    assert len(
        expected
        & set(
            collect_sorted_tuples(
                search.run(probes, confidence=2.5), "query_id", "vec_id"
            )
        )
    ) >= 0.9 * len(expected)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, -1.0], 3: [-1e30, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid.items(),
        (1, valid[1]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, start=10),
    ]
    vectors_df = spark.createDataFrame(make_vector_table(rows)).selectExpr(
        "*", "'x' AS code", "'x' AS block", "'x' AS score"
    )
    _assert_recall(
        OneBitIndex.build(vectors_df).search(vectors_df),
        _brute_force_neighbours(valid, valid),
        recall=1,
    )


@pytest.mark.parametrize("vectors", [{}, {0: [1.0, 2.0]}])
def test_search_without_candidates_returns_no_rows(spark, vectors):
    vectors_df = spark.createDataFrame(make_vector_table(vectors))
    result = OneBitIndex.build(vectors_df).search(vectors_df)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted_tuples(result) == []
