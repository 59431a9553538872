"""Tests that cover tree traversal finds exactly the same embedding pairs as brute force."""

import numpy as np

from chatledger.llm.cover_tree import CoverTree, find_linked_nodes
from chatledger.llm.embedding_dedup import find_embedding_pairs, link_embeddings
from tests.llm.corpus import collect_by_id, compute_degrees_and_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate clusters of unit vectors with similarities both above and below the threshold."""
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(6, dimensions))[rng.integers(6, size=count)]
    points += rng.normal(size=points.shape) * rng.choice(
        [0.001, 0.05, 0.15, 1], (count, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(generate_clustered_vectors(300, 3))
    for level in range(1, len(tree.centres) - 1):
        radius = 2.0 ** (1 - level)
        centres = np.unique(tree.centres[level])
        parents = tree.centres[level - 1]
        assert (
            set(parents) <= set(centres)
            and (parents[tree.centres[level]] == parents).all()
        )
        assert tree.radii(level).max() <= radius + 1e-9
        distances = np.linalg.norm(
            tree.points[centres, None] - tree.points[centres], axis=2
        )
        assert (
            distances[np.triu(parents[centres, None] == parents[centres], 1)]
            > radius - 1e-9
        ).all()


def test_dense_cluster_is_linked_as_single_node_pair():
    points = 1 + np.random.default_rng(0).normal(0, 0.01, (500, 16))
    tree = CoverTree.build(points / np.linalg.norm(points, axis=1, keepdims=True))
    assert sum(len(left) for _, left, _ in find_linked_nodes(tree, tree, 0.98)) == 1


def test_links_and_components_match_brute_force_across_many_cells(spark):
    points = generate_clustered_vectors(400, 8)
    points = np.vstack([points, points[:20], points[:1] * np.arange(1, 81)[:, None]])
    labels = (np.arange(len(points)) % 5 == 4).astype(int)
    normalised = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (normalised @ normalised.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    vectors_df = spark.createDataFrame(
        list(zip(range(len(points)), points.tolist(), labels.tolist())), SCHEMA
    )
    linked_df = link_embeddings(vectors_df, cell_rows=60)
    assert collect_by_id(
        linked_df, "n_links", "component_id", id="vec_id"
    ) == compute_degrees_and_components(adjacency.tolist())
    pairs = find_embedding_pairs(
        vectors_df.filter("vec_id < 400"), cell_rows=200
    ).collect()
    assert (
        sorted(map(list, pairs)) == np.argwhere(np.triu(adjacency[:400, :400])).tolist()
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 0.0], None)] * 2
        + [([1.0, 0.0, 0.0], 1), ([1.0, 0.0], 2)]
    )
    singletons = [(0, vec_id, True) for vec_id in range(len(rows))]
    rows += [([1e300, 0.0], 1), ([1e-300, 0.0], 1)]
    vectors_df = spark.createDataFrame(
        [(vec_id, *row) for vec_id, row in enumerate(rows)] + [(None, [2.0, 0.0], 1)],
        SCHEMA,
    )
    actual = collect_by_id(
        link_embeddings(vectors_df), "n_links", "component_id", "kept", id="vec_id"
    )
    assert actual == [*singletons, (2, 16, True), (2, 16, False), (2, 16, False)]
