"""Shared helpers for the near-duplicate operators: exact deduplication and per-item link aggregation.

Tasks never emit individual links, whose number is quadratic in the group size. They emit link
counts instead: a ``node``, the number of ``links`` found for it, and a ``root`` it is connected to.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.operators.graphs import connected_components
from chatledger.operators.joins import lookup_join

LINK_COUNT_SCHEMA = "node long, links long, root long"


def distinct_items(rows: DataFrame, *content_columns: str) -> DataFrame:
    """Return one ``node`` per non-null ``digest``, with its row count (``weight``) and ``smallest`` id.

    Node ids are only stable once the result is materialized.
    """
    content_aggs = [F.first(column).alias(column) for column in content_columns]
    return (
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.count("*").alias("weight"), F.min("id").alias("smallest"), *content_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )


def label_components(link_counts: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the ``label`` of its connected component."""
    return connected_components(
        link_counts.filter("node != root").select("node", "root").toDF("src", "dst")
    )


def summarize_links(items: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return ``links``, component ``label`` and its ``smallest`` id for each duplicated or linked ``digest``."""
    members = (
        items.select("node", "digest", "weight", "smallest")
        .join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(label_components(link_counts), "node", "left")
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("weight") - 1)
        .withColumn("label", F.coalesce("label", "node"))
        .filter("links > 0")
    )
    min_ids = members.groupBy("label").agg(F.min("smallest").alias("smallest"))
    return lookup_join(members.select("digest", "links", "label"), min_ids, ["label"])


def find_component_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component.

    ``left`` and ``right`` hold the edge endpoints as indices into ``nodes``.
    """
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(unique_nodes))
    left = inverse[left]
    right = inverse[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return unique_nodes[parent[inverse]]
