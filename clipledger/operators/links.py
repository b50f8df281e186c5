"""Channel link graph: each channel has an edge to every channel linked in its video descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.urls import extract_linked_channels
from clipledger.functions.values import base_language, or_default
from clipledger.operators.channels import filter_with_channel_id
from clipledger.operators.graphs import add_reverse_edges, propagate_labels, page_rank
from clipledger.plans.joins import union_all
from clipledger.plans.scratch import materialize
from clipledger.plans.top import first_per_group


def build_link_graph(videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the channels and their distinct links, excluding self-loops, from one scan of the descriptions.

    A channel is included if it has videos or is linked to. The channel columns are ``node``,
    ``in_links``, ``out_links`` and ``in_catalog``.
    """
    targets = F.array_remove(
        extract_linked_channels("description"), F.col("channel_id")
    )
    mentions = materialize(
        filter_with_channel_id(videos)
        .select(
            F.col("channel_id").alias("source"),
            F.explode_outer(targets).alias("target"),
        )
        .distinct()
    )
    links = mentions.dropna()
    link_endpoints = union_all(
        mentions.withColumnRenamed("source", "node"),
        links.withColumnRenamed("target", "node"),
    )
    channels = link_endpoints.groupBy("node").agg(
        F.count("source").alias("in_links"),
        F.count("target").alias("out_links"),
        F.bool_or(F.col("source").isNull()).alias("in_catalog"),
    )
    return channels, links


def channel_link_rank(videos: DataFrame) -> DataFrame:
    """Compute each channel's PageRank to within 1%, with its link counts and ``in_catalog`` flag."""
    channels, links = build_link_graph(videos)
    channels = materialize(channels)
    ranked = page_rank(channels, links).join(channels, "node")
    return ranked.select(
        F.col("node").alias("channel_id"),
        "score",
        "in_links",
        "out_links",
        "in_catalog",
    )


def channel_discovery_hops(videos: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the channels reachable from those in the URL list, each with its hop count and predecessor."""
    channels, links = build_link_graph(videos)
    seeds = urls.select(
        F.explode(extract_linked_channels("url")).alias("node"),
        F.lit(None).cast("string").alias("label"),
    )
    reachable = propagate_labels(
        seeds.distinct(),
        links,
        lambda messages: messages.groupBy("node").agg(F.min("source").alias("label")),
    )
    return reachable.join(channels, "node", "left").select(
        F.col("node").alias("channel_id"),
        F.col("wave").alias("hops"),
        F.col("label").alias("via_channel_id"),
        or_default("in_catalog", False).alias("in_catalog"),
    )


def _most_frequent_label(votes: DataFrame) -> DataFrame:
    return first_per_group(
        votes.groupBy("node", "label").count(), ["node"], [F.desc("count"), "label"]
    )


def propagate_channel_language(videos: DataFrame) -> DataFrame:
    """Assign each channel its most frequent language, falling back to that of its nearest labelled neighbours.

    Links are treated as undirected. ``round_no`` is the number of hops the language was propagated.
    """
    channels, links = build_link_graph(videos)
    declared_languages = filter_with_channel_id(videos).select(
        F.col("channel_id").alias("node"),
        base_language("audio_language").alias("label"),
    )
    undirected_links = materialize(add_reverse_edges(links).distinct())
    labelled = propagate_labels(
        _most_frequent_label(declared_languages.dropna()),
        undirected_links,
        _most_frequent_label,
    )
    return channels.join(labelled, "node", "left").select(
        F.col("node").alias("channel_id"),
        F.col("label").alias("language"),
        F.col("wave").alias("round_no"),
    )
