"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor points algorithm.

Anchors are the codewords of a covering code. Each fingerprint is indexed at its nearest (home) anchor and
probes the anchors within the covering radius plus the threshold. By the triangle inequality, this finds
every match at that match's home anchor (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

A code over all 64 bits would need thousands of probes per fingerprint to be selective. Instead, each half
is covered separately by the perfect 31-bit Hamming code, with radius 1 and 2^26 anchors. Two fingerprints
within distance 4 are within 2 in the first half or within 1 in the second. This takes about 86 probes
per fingerprint, and two random fingerprints are compared with a probability of 1 in 400,000.
"""

import json
from functools import reduce
from itertools import combinations
from math import ceil
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.llm.batches import positions_in_runs, chunk_slices
from clipledger.llm.documents import shuffle_partitions
from clipledger.plans.joins import union_all
from clipledger.plans.scratch import materialize_with_count

CODE_BITS, CHECK_BITS, COVERING_RADIUS = 31, 5, 1

# Anchors with more than ``TILE_ROWS`` home rows or probe rows are split into tiles. The counts are estimated
# from a 1-in-``CENSUS_STEP`` sample of fingerprints; sampling error affects only load balancing.
TILE_ROWS, CENSUS_STEP = 2048, 64

# The number of probe rows and of candidate pairs that a task holds in memory at once.
ROWS_PER_GROUP, PAIRS_AT_ONCE = 500_000, 2**20
GROUPS_PER_TASK = 4


def flips_by_syndrome(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks of up to ``radius`` bits that yield a codeword, lowest weight first."""
    flips: list[list[int]] = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            flips[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return flips


def _probe_radii(max_distance: int) -> list[int]:
    """Return each half's probe radius. A pair exceeding both thresholds differs in over ``max_distance`` bits."""
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    return [COVERING_RADIUS + threshold for threshold in thresholds if threshold >= 0]


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``anchor``, ``fingerprint``, ``resides``) rows: one per home anchor and one per probe, home included.

    Probes skip anchors that sort before the home anchor, so that a pair is not compared at both of its homes.
    """
    parities = [
        sum(1 << bit for bit in range(CODE_BITS) if bit + 1 >> check & 1)
        for check in range(CHECK_BITS)
    ]
    parts = []
    for half, radius in enumerate(_probe_radii(max_distance)):
        # The bit above the codeword distinguishes the anchors of the two halves.
        word = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(
            2**CODE_BITS - 1
        ) + (half << CODE_BITS)
        syndrome = sum(
            F.bit_count(word.bitwiseAND(mask)) % 2 * 2**check
            for check, mask in enumerate(parities)
        )
        flips = F.get(
            F.from_json(
                F.lit(json.dumps(flips_by_syndrome(radius))), "array<array<long>>"
            ),
            syndrome,
        )
        homes = fingerprints.select(
            "fingerprint", word.bitwiseXOR(F.get(flips, 0)).alias("home")
        )
        probes = homes.withColumn("flip", F.explode(flips)).withColumn(
            "anchor", word.bitwiseXOR(F.col("flip"))
        )
        parts += [
            homes.select(
                F.col("home").alias("anchor"),
                "fingerprint",
                F.lit(True).alias("resides"),
            ),
            probes.where("anchor >= home").select(
                "anchor", "fingerprint", F.lit(False).alias("resides")
            ),
        ]
    return union_all(*parts)


def _replicate_with_tiling(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Like ``replicate_to_anchors``, but split skewed anchors into tiles that cover each (home, probe) pair once."""
    sample = replicate_to_anchors(
        fingerprints.where(F.xxhash64("fingerprint") % CENSUS_STEP == 0), max_distance
    )
    grid_dims = [
        F.greatest(
            F.ceil(F.count_if(F.col("resides") == is_home) * CENSUS_STEP / TILE_ROWS),
            F.lit(1),
        ).alias(name)
        for name, is_home in (("rows", True), ("columns", False))
    ]
    skewed, skewed_count = materialize_with_count(
        sample.groupBy("anchor").agg(*grid_dims).where("`rows` * `columns` > 1")
    )
    replicas = replicate_to_anchors(fingerprints, max_distance)
    if not skewed_count:
        return replicas

    rows = F.col("rows")
    columns = F.col("columns")
    salt = F.xxhash64("fingerprint", "anchor")
    other_axis = F.sequence(
        F.lit(0), F.when(F.col("resides"), columns).otherwise(rows) - 1
    )
    tile = F.when(F.col("resides"), F.pmod(salt, rows) * columns + F.col("other"))
    tile = tile.otherwise(F.col("other") * columns + F.pmod(salt, columns))
    return (
        replicas.join(skewed, "anchor", "left")
        .fillna(1, ["rows", "columns"])
        .withColumn("other", F.explode(other_axis))
        .select(
            (F.col("anchor") + F.shiftleft(tile, CODE_BITS + 1)).alias("anchor"),
            "fingerprint",
            "resides",
        )
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find). ``roots`` maps every node directly to its set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_spanning_edges(replicas: pa.Table, max_distance: int) -> pa.Table:
    """Compare home rows with probe rows at each anchor and return a spanning forest of the matching pairs."""
    anchors, values, is_home = (
        replicas[name].to_numpy() for name in ("anchor", "fingerprint", "resides")
    )
    order = np.argsort(anchors[is_home])
    home_anchors = anchors[is_home][order]
    home_values = values[is_home][order]
    has_candidates = ~is_home & np.isin(anchors, home_anchors)
    starts = np.searchsorted(home_anchors, anchors[has_candidates])
    pair_counts = (
        np.searchsorted(home_anchors, anchors[has_candidates], side="right") - starts
    )

    nodes, node_ids = np.unique(
        np.concatenate([home_values, values[has_candidates]]), return_inverse=True
    )
    probe_ids = node_ids[len(home_values) :]
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    for chunk in chunk_slices(pair_counts, PAIRS_AT_ONCE):
        left = np.repeat(probe_ids[chunk], pair_counts[chunk])
        right = node_ids[
            np.repeat(starts[chunk], pair_counts[chunk])
            + positions_in_runs(pair_counts[chunk])
        ]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        _union_sets(roots, left[is_match], right[is_match])
    is_child = roots != np.arange(len(nodes))
    return pa.table({"source": nodes[roots[is_child]], "target": nodes[is_child]})


def build_fingerprint_edges(
    fingerprints: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return (``source``, ``target``) edges that connect the near-duplicates among ``count`` distinct fingerprints.

    The connected components equal those of all matching pairs, but a cluster of n yields far fewer than n^2 edges.
    """
    avg_probes = (
        sum(len(flips_by_syndrome(radius)[1]) for radius in _probe_radii(max_distance))
        / 2
    )
    group_count = max(
        ceil(count * avg_probes / ROWS_PER_GROUP),
        GROUPS_PER_TASK * shuffle_partitions(fingerprints),
    )
    replicas = _replicate_with_tiling(fingerprints, max_distance).withColumn(
        "group", F.pmod(F.xxhash64("anchor"), F.lit(group_count))
    )
    # Scale the partition count with the number of groups, regardless of the session's shuffle partitions.
    by_group = replicas.repartition(
        ceil(group_count / GROUPS_PER_TASK), "group"
    ).groupBy("group")
    return by_group.applyInArrow(
        lambda table: find_spanning_edges(table, max_distance),
        "source long, target long",
    )
