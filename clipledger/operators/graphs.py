"""Graph algorithms on a DataFrame of distinct edges with ``source`` and ``target`` columns.

Each algorithm runs to convergence, with no iteration limit, and writes intermediate state to the shared
checkpoint directory. Neighbours are always aggregated rather than collected into lists, so high-degree
nodes need no special handling.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.plans.buckets import ScratchBuckets, read_bucketed_tables
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release,
)

# PageRank steps between checkpoints. Six is a multiple of the common cycle lengths two and three.
STEPS_PER_PASS = 6

# Above this many stored frontiers, ``propagate_labels`` compacts the smallest to keep query plans small.
MAX_UNMERGED_FRONTIERS = 4

# Hops taken to find a node's representative. Each hop joins only node tables but saves passes over the edges.
WALK_STEPS = 4


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse. Edges already present in both directions are duplicated."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(F.inline(F.array(forward, backward)))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance`` of the fixed point.

    Dangling nodes distribute their score uniformly, which only scales the solution, so this solves
    ``rank = 1 + damping * inflow`` and normalizes the ranks to sum to 1 at the end. The convergence check
    uses this bound: if a step changes no rank by more than ``e``, every relative error is at most ``e``.
    """
    weights = edges.groupBy("source").agg((damping / F.count("*")).alias("share"))
    # Zero-weight self-loops preserve each node and its previous ranks through every step.
    self_loops = nodes.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0.0).alias("share"),
    )
    weighted_edges = materialize(
        spread_join(edges, weights, "source").unionByName(self_loops)
    )
    is_self_loop = F.col("source") == F.col("target")

    state = ranks = nodes.select("node", F.lit(1.0).alias("rank"))
    for pass_no in count(1):
        ranks = ranks.withColumn("before_pass", F.col("rank"))
        for _ in range(STEPS_PER_PASS):
            ranks = (
                spread_join(
                    weighted_edges, ranks.withColumnRenamed("node", "source"), "source"
                )
                .groupBy(F.col("target").alias("node"))
                .agg(
                    (1 + F.sum(F.col("share") * F.col("rank"))).alias("rank"),
                    F.max(F.when(is_self_loop, F.col("rank"))).alias("before_step"),
                    F.max(F.when(is_self_loop, F.col("before_pass"))).alias(
                        "before_pass"
                    ),
                )
            )
        previous_state = state
        state, max_delta = materialize_with_metric(
            ranks, F.max(F.abs(F.col("rank") - F.col("before_step")))
        )
        release(previous_state)
        # Tighten the threshold because normalization divides by a sum with the same relative error bound.
        if max_delta is None or max_delta <= tolerance / (2 + tolerance):
            return state.select(
                "node",
                (F.col("rank") / state.select(F.sum("rank")).scalar()).alias("score"),
            )

        # The slowest-decaying error comes from closed cycles and shrinks by a known factor per pass, so it
        # can be cancelled (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003).
        # Extrapolating on every pass could amplify other errors; every second pass is safe.
        decay = damping**STEPS_PER_PASS
        correction_factor = decay if pass_no % 2 == 0 and decay < 0.5 else 0.0
        extrapolated = (F.col("rank") - correction_factor * F.col("before_pass")) / (
            1 - correction_factor
        )
        ranks = state.select("node", extrapolated.alias("rank"))


def propagate_labels(
    seeds: DataFrame, edges: DataFrame, select_label: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate labels breadth-first, returning ``node``, ``label`` and ``wave`` (the depth, 0 for seeds).

    ``seeds`` has ``node`` and ``label`` columns. In each iteration, frontier nodes send their labels along
    their edges. ``select_label`` reduces the messages (``node``, ``source``, ``label``) to one ``label`` per ``node``.
    Edges and visited nodes are bucketed, so a small frontier scans only a small part of them.
    """
    bucketed_edges = ScratchBuckets.store(edges.select("source", "target"), ["source"])
    frontier = ScratchBuckets.store(
        seeds.select("node", "label", F.lit(0).alias("wave")), ["node"]
    )
    previous_frontiers: list[ScratchBuckets] = []
    for depth in count(1):
        if not frontier.size:
            bucketed_edges.folder.discard()
            return read_bucketed_tables([frontier, *previous_frontiers])
        senders = read_bucketed_tables([frontier]).select(
            F.col("node").alias("source"), "label"
        )
        messages = spread_join(
            read_bucketed_tables([bucketed_edges], senders.select("source")),
            senders,
            "source",
        )
        selected_labels = select_label(messages.withColumnRenamed("target", "node"))
        visited = read_bucketed_tables(
            [frontier, *previous_frontiers], messages.select("target")
        ).select("node")
        new_nodes = selected_labels.join(visited, "node", "left_anti").select(
            "node", "label", F.lit(depth).alias("wave")
        )
        frontier, previous_frontiers = ScratchBuckets.store(
            new_nodes, ["node"]
        ), _compact_frontiers([frontier, *previous_frontiers])


def _compact_frontiers(frontiers: list[ScratchBuckets]) -> list[ScratchBuckets]:
    """Merge the smallest frontiers if there are too many.

    A larger frontier is included only if it is no bigger than the smaller ones combined.
    """
    if len(frontiers) <= MAX_UNMERGED_FRONTIERS:
        return frontiers
    frontiers, merge_count = sorted(frontiers, key=lambda frontier: frontier.size), 3
    while merge_count < len(frontiers) and frontiers[merge_count].size <= sum(
        frontier.size for frontier in frontiers[:merge_count]
    ):
        merge_count += 1
    merged = ScratchBuckets.store(
        read_bucketed_tables(frontiers[:merge_count]), ["node"]
    )
    for frontier in frontiers[:merge_count]:
        frontier.folder.discard()
    return [merged, *frontiers[merge_count:]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` linked to another node to its ``component``, identified by an arbitrary member.

    Each pass contracts every node into a nearby representative, chosen using a new random ordering. This
    shrinks any graph by a constant factor on average, including long chains (based on Bögeholz et al.,
    "In-database connected component analysis", 2020).
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        endpoints = F.least("source", "target").alias("source"), F.greatest(
            "source", "target"
        ).alias("target")
        return (
            pairs.where(F.col("source") != F.col("target"))
            .select(*endpoints)
            .distinct()
        )

    contractions = []
    edges, edge_count = materialize_with_count(normalize_edges(edges))
    while edge_count:
        representatives = _find_representatives(edges, seed=len(contractions))
        previous_edges = edges
        for side in ("source", "target"):
            edges = (
                spread_join(edges, representatives.toDF(side, "leader"), side)
                .drop(side)
                .withColumnRenamed("leader", side)
            )
        edges, edge_count = materialize_with_count(normalize_edges(edges))
        release(previous_edges)
        contractions.append(representatives)

    components = edges.toDF("node", "component")
    for representatives in reversed(contractions):
        joined = spread_join(
            representatives, components.toDF("leader", "component"), "leader", "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a representative (``leader``) by repeatedly following the lowest-hash neighbour.

    The walk eventually alternates between two nodes, so the lower-hash node of the last two is used.
    This merges a hub with all its leaves in one pass, regardless of its position in the ordering.
    """

    def build_sort_key(node_column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_column), F.col(node_column).alias("node")
        )

    next_hops = materialize(
        add_reverse_edges(edges)
        .groupBy("source")
        .agg(F.min(build_sort_key("target"))["node"].alias("stop"))
    )
    walks = next_hops.toDF("node", "stop")
    for _ in range(WALK_STEPS - 1):
        current_positions = walks.select("node", F.col("stop").alias("source"))
        walks = spread_join(current_positions, next_hops, "source")
    representatives = materialize(
        walks.select(
            "node",
            F.least(build_sort_key("source"), build_sort_key("stop"))["node"].alias(
                "leader"
            ),
        )
    )
    release(next_hops)
    return representatives
