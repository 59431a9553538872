"""Tests comparing the graph algorithms with single-machine reference implementations."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatledger.operators import graphs
from chatledger.queries import networks
from chatledger.queries.audience import AUDIENCE_MIGRATION_SQL, AUDIENCE_OVERLAP_SQL
from chatledger.queries.channels import BUILD_CHANNEL_INDEX_SQL
from tests.builders import create_df, collect_sorted_tuples
from tests.comparison import run_sql_to_pandas

EDGE_SCHEMA = "src string, dst string, weight bigint"


def build_adjacency_matrix(edges: list[tuple]) -> tuple[list[str], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    return nodes, weights


def compute_reference_pagerank(
    edges: list[tuple], damping: float = 0.85
) -> dict[str, float]:
    nodes, weights = build_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transition_matrix, teleport),
        )
    )


def compute_reference_modularity(weights: np.ndarray, labels: np.ndarray) -> float:
    degrees = weights.sum(axis=1)
    # Divide last so intermediate values stay integral and a true zero has no rounding error.
    scaled_modularity_matrix = weights * degrees.sum() - np.outer(degrees, degrees)
    return (
        scaled_modularity_matrix[labels[:, None] == labels].sum() / degrees.sum() ** 2
    )


def test_connected_components_handles_long_chain_large_star_and_self_loop(spark):
    node = F.col("id")
    chain = spark.range(0, 500).select(node.alias("src"), (node + 1).alias("dst"))
    star = spark.range(1000, 6000).select(F.lit(3000), node)
    self_loop = spark.range(9000, 9001).select(node, node)

    labels = graphs.connected_components(chain.union(star).union(self_loop))

    assert collect_sorted_tuples(labels.groupBy("label").count()) == [
        (0, 501),
        (1000, 5000),
        (9000, 1),
    ]


def test_pagerank_handles_sink_source_and_closed_cycle(spark):
    edges = [
        ("source", "a", 3),
        ("source", "sink", 1),
        ("a", "b", 2),
        ("b", "a", 5),
        ("", "sink", 1),
    ]
    scores = dict(
        collect_sorted_tuples(
            graphs.pagerank(create_df(spark, EDGE_SCHEMA, edges), damping=0.5)
        )
    )
    assert scores == pytest.approx(
        compute_reference_pagerank(edges, damping=0.5), rel=1e-7
    )


def test_channel_influence_matches_reference_pagerank(spark, export_dir):
    migrations = run_sql_to_pandas(AUDIENCE_MIGRATION_SQL, export_dir).drop(
        columns="period"
    )
    scores = dict(collect_sorted_tuples(networks.channel_influence(spark, export_dir)))
    assert scores == pytest.approx(
        compute_reference_pagerank(list(migrations.itertuples(False))), rel=1e-7
    )


def test_communities_separates_loosely_connected_cliques_and_isolated_pair(spark):
    cliques = [[f"{name}{i}" for i in range(5)] for name in "abc"]
    edges = [
        (*pair, 4) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges += [("a0", "b1", 1), ("b2", "c3", 1), ("x0", "x1", 2)]

    actual = collect_sorted_tuples(
        graphs.communities(create_df(spark, EDGE_SCHEMA, edges))
    )

    assert len(actual) == 17 and all(label == f"{node[0]}0" for node, label in actual)


def test_channel_communities_are_connected_with_modularity_comparable_to_baseline(
    spark, export_dir
):
    overlap = run_sql_to_pandas(AUDIENCE_OVERLAP_SQL, export_dir)[
        ["channelA", "channelB", "shared"]
    ]
    nodes, weights = build_adjacency_matrix(list(overlap.itertuples(False)))
    weights += weights.T
    channels = run_sql_to_pandas(BUILD_CHANNEL_INDEX_SQL, export_dir).set_index(
        "channelId"
    )
    baseline = compute_reference_modularity(
        weights, channels.affiliation.reindex(nodes).fillna("Unlisted").to_numpy()
    )

    actual = (
        networks.channel_communities(spark, export_dir)
        .toPandas()
        .sort_values("channelId")
    )
    labels = actual.community.to_numpy()
    intra_community_adjacency = ((weights > 0) & (labels[:, None] == labels)) | np.eye(
        len(nodes), dtype=bool
    )
    min_reachable_indices = np.linalg.matrix_power(
        intra_community_adjacency, len(nodes)
    ).argmax(axis=1)

    assert list(actual.channelId) == nodes
    assert list(labels) == [nodes[i] for i in min_reachable_indices]
    np.testing.assert_allclose(
        actual.modularity, compute_reference_modularity(weights, labels)
    )
    np.testing.assert_allclose(actual.baselineModularity, baseline)
    assert compute_reference_modularity(weights, labels) >= max(0.9 * baseline, 0)


@pytest.mark.parametrize(
    "algorithm", [graphs.connected_components, graphs.pagerank, graphs.communities]
)
def test_empty_edge_list_returns_no_nodes(spark, algorithm):
    assert algorithm(create_df(spark, EDGE_SCHEMA, [])).isEmpty()
