"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from clipledger.llm import anchors, queries
from clipledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.comparing import collect_dicts, collect_sorted_tuples, values
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    drop_null_ids,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.rows import read_table_rows


def _reference_simhash(text: str | None) -> int:
    tokens = words(text)
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def _find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _brute_force_clusters(rows: list[dict]) -> list[tuple]:
    fingerprints = {row["doc_id"]: _reference_simhash(row["text"]) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = _find_connected_components(fingerprints, edges)
    return sorted(
        (row["doc_id"], fingerprints[row["doc_id"]], component_ids[row["doc_id"]])
        for row in rows
    )


def _assert_links_match_brute_force(
    spark, fingerprints: set[int], max_distance: int
) -> int:
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(sorted(fingerprints), np.uint64).view(np.int64)}
        )
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_sorted_tuples(
            anchors.build_fingerprint_edges(
                fingerprints_df, len(fingerprints), max_distance
            )
        )
    ]
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert _find_connected_components(
        fingerprints, edges
    ) == _find_connected_components(fingerprints, expected_edges)
    return len(edges)


def _flip_random_bits(
    rng: random.Random, value: int, count: int, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), count))


def test_covering_code_is_perfect():
    assert [
        len(flips) for flips in anchors.flips_by_syndrome(anchors.COVERING_RADIUS)
    ] == [1] * 32


@pytest.mark.parametrize("distance", [0, 1, 4, 5])
def test_connects_all_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 + 2**31}
    for i in range(500):
        value = rng.getrandbits(64)
        fingerprints |= {value, _flip_random_bits(rng, value, distance + (i % 5 == 0))}
    _assert_links_match_brute_force(spark, fingerprints, distance)


def test_skewed_anchors_are_tiled_and_produce_few_edges(spark, monkeypatch):
    monkeypatch.setattr(anchors, "TILE_ROWS", 150)
    monkeypatch.setattr(anchors, "CENSUS_STEP", 2)
    rng = random.Random(0)
    # Identical low 32 bits give all fingerprints the same anchor: a dense cluster, plus pairs only that anchor can link.
    upper_halves = [_flip_random_bits(rng, 0, 3, among=12) for _ in range(400)]
    for value in (rng.getrandbits(32) for _ in range(200)):
        upper_halves += [value, _flip_random_bits(rng, value, 4, among=31)]
    fingerprints = {upper << 32 | 0x12345678 for upper in upper_halves}
    assert _assert_links_match_brute_force(spark, fingerprints, 4) < 20 * len(
        fingerprints
    )

    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(sorted(fingerprints), np.uint64).view(np.int64)}
        )
    )
    assert (
        max(
            Counter(
                values(anchors._replicate_with_tiling(fingerprints_df, 4), "anchor")
            ).values()
        )
        < 400
    )


def test_query_matches_brute_force_clusters(spark, sample_dir):
    expected = _brute_force_clusters(read_table_rows(sample_dir, "documents"))
    assert collect_sorted_tuples(queries.simhash_groups(spark, sample_dir)) == [
        (a, f"{value:016x}", b) for a, value, b in expected
    ]


def test_deduplicates_edge_case_documents_and_transitive_near_duplicates(spark):
    tokens = generate_text("chain", 1400, vocabulary=10**5).split(" ")
    rows = [
        *make_edge_case_documents(),
        *[
            make_document(160 - step, " ".join(tokens[3 * step :][:1000]))
            for step in range(60)
        ],
    ]
    documents = make_documents_df(spark, rows, clashing=True)
    expected = _brute_force_clusters(drop_null_ids(rows))
    assert [
        (a, value % 2**64, b)
        for a, value, b in collect_sorted_tuples(near_duplicate_groups(documents))
    ] == expected
    fingerprints = {doc_id: value for doc_id, value, _ in expected}
    assert any(
        (value ^ fingerprints[component]).bit_count() > 4
        for _, value, component in expected
    )

    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert sorted(row["doc_id"] for row in collect_dicts(deduplicated_df)) == sorted(
        {component for *_, component in expected}
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_tuples(near_duplicate_groups(make_documents_df(spark, []))) == []
    )
