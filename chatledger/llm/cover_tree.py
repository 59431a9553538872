"""Cover trees over one cell of unit vectors, with dual-tree traversal (Beygelzimer et al., 2006)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Distances derived from dot products have rounding error, so bounds are only trusted outside this tolerance.
DISTANCE_TOLERANCE = 1e-6
# Radii halve from 2, which covers the whole sphere, to 1/128. Below that every point is a leaf.
_RADII = [2.0**-level for level in range(8)]
NUM_LEVELS = len(_RADII) + 2


def cosine_to_distance(cosine: float) -> float:
    """Convert the cosine similarity of two unit vectors to their Euclidean distance."""
    return math.sqrt(2 - 2 * cosine)


@dataclass(frozen=True, eq=False)
class CoverTree:
    """A cover tree in which ``centres[level, point]`` is the point's representative and node id at that level.

    Centres remain centres at all deeper levels (nesting), points lie within the level's radius of their
    centre (covering), and sibling centres are further apart than that radius (separation).
    """

    points: np.ndarray
    centres: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        """Build the tree top-down, halving the radius and greedily choosing new centres for uncovered points."""
        levels = [np.zeros(len(points), np.int32)]
        for radius in _RADII:
            parent = levels[-1]
            centre = levels[-1].copy()
            min_cosine = 1 - radius**2 / 2
            is_uncovered = np.einsum("ij,ij->i", points, points[parent]) < min_cosine
            for node in np.unique(parent[is_uncovered]):
                uncovered = np.flatnonzero(is_uncovered & (parent == node))
                centre[uncovered] = uncovered[
                    _build_greedy_net(
                        points[uncovered] @ points[uncovered].T >= min_cosine
                    )
                ]
            levels.append(centre)
        return cls(points, np.stack([*levels, np.arange(len(points), dtype=np.int32)]))

    def radii(self, level: int) -> np.ndarray:
        """Return the maximum distance from each centre to the points in its node, indexed by centre."""
        radii = np.zeros(len(self.points))
        centre = self.centres[level]
        np.maximum.at(
            radii, centre, np.linalg.norm(self.points - self.points[centre], axis=1)
        )
        return radii

    def children(
        self, level: int, parents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the children at ``level`` of the sorted ``parents``, and each child's index into ``parents``."""
        parent_centres = self.centres[max(level - 1, 0)]
        nodes = np.unique(self.centres[level][np.isin(parent_centres, parents)])
        return nodes, np.searchsorted(parents, parent_centres[nodes])


def find_linked_nodes(
    a: CoverTree, b: CoverTree, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Traverse both trees and yield, per level, the node pairs in which all point pairs meet the threshold.

    Every pair of points with cosine similarity of at least ``threshold`` lies in exactly one yielded pair. Node
    pairs are pruned or accepted as a whole using their covering radii; only undecided pairs are expanded.
    """
    rows = columns = np.zeros(1, np.int32)
    undecided = np.ones((1, 1), bool)
    max_distance = cosine_to_distance(threshold)
    for level in range(NUM_LEVELS):
        (rows, row_parents), (columns, column_parents) = a.children(
            level, rows
        ), b.children(level, columns)
        undecided = undecided[row_parents][:, column_parents]
        cosine = a.points[rows] @ b.points[columns].T
        if a is b:
            cosine[rows[:, None] == columns] = 1
        distance = np.sqrt(np.maximum(2 - 2 * cosine, 0))
        radius_sum = a.radii(level)[rows, None] + b.radii(level)[columns]
        linked = undecided & np.where(
            radius_sum == 0,
            cosine >= threshold,
            distance + radius_sum <= max_distance - DISTANCE_TOLERANCE,
        )
        undecided &= (
            ~linked
            & (radius_sum > 0)
            & (distance - radius_sum <= max_distance + DISTANCE_TOLERANCE)
        )
        left, right = np.nonzero(linked)
        yield level, rows[left], columns[right]
        row_mask = undecided.any(axis=1)
        column_mask = undecided.any(axis=0)
        if not row_mask.any():
            return
        rows = rows[row_mask]
        columns = columns[column_mask]
        undecided = undecided[row_mask][:, column_mask]


def _build_greedy_net(adjacency: np.ndarray) -> np.ndarray:
    """Assign each point to the first existing centre that covers it, or make it a new centre."""
    centre = np.full(len(adjacency), -1)
    for point, covered in enumerate(adjacency):
        if centre[point] < 0:
            centre[covered & (centre < 0)] = point
    return centre
