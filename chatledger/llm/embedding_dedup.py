"""Exact near-duplicate search over embeddings using dual-tree traversal of cover trees.

The top levels of the tree are built in Spark. Oversized cells are split around sampled centres until
each fits in a task. After each split, candidate cell pairs are expanded to their children and pruned
by covering radius. A cover tree is then built per cell, and tasks traverse the remaining tree pairs.

Pruning is data-dependent and has little effect on uniformly distributed high-dimensional vectors.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_linked_nodes,
)
from chatledger.llm.frames import digest, restore_columns, stash_columns
from chatledger.llm.links import (
    LINK_COUNT_SCHEMA,
    distinct_items,
    find_component_roots,
    summarize_links,
)
from chatledger.llm.tasks import iter_groups, map_batches, map_groups
from chatledger.operators.joins import lookup_join, union_by_name, anti_join
from chatledger.workspace import IntermediateTables, materialize

_FANOUT = 16


@dataclass(frozen=True, eq=False)
class _Cell:
    """A cover tree with the node id and occurrence count of each point."""

    tree: CoverTree
    nodes: np.ndarray
    weights: np.ndarray

    def pack(self) -> bytes:
        buffer = io.BytesIO()
        for array in (self.tree.points, self.tree.centres, self.nodes, self.weights):
            np.save(buffer, array)
        return buffer.getvalue()

    @classmethod
    def unpack(cls, serialized: bytes) -> "_Cell":
        buffer = io.BytesIO(serialized)
        points, centres, nodes, weights = (np.load(buffer) for _ in range(4))
        return cls(CoverTree(points, centres), nodes, weights)


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    cell_rows: int = 1536,
) -> DataFrame:
    """Link vectors with the same label and a double-precision cosine similarity of at least ``threshold``.

    Adds or replaces ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum
    id in the row's connected component) and ``kept`` (whether that is the row's own id). With ``label=None``
    all rows are compared. No task holds more than ``2 * cell_rows`` distinct vectors.

    Returns one row per input row. A row has no links if its label is null, or if its vector is null,
    empty, zero or contains a null or non-finite element. Vectors of different dimensions are never
    linked. Duplicate rows link to each other, and null ids are ignored when taking the minimum id.
    """
    prepared = _prepare_vectors(vectors, id, embedding, label)
    with IntermediateTables(vectors.sparkSession) as tables:
        items = tables.store(distinct_items(prepared, "cell", "vector"))
        cell_pairs = _find_candidate_cell_pairs(tables, items, threshold, cell_rows)
        link_counts = tables.store(
            map_batches(cell_pairs, partial(_count_links, threshold), LINK_COUNT_SCHEMA)
        )
        linked = lookup_join(
            prepared, materialize(summarize_links(items, link_counts)), ["digest"]
        )
    component_id = F.coalesce("smallest", "id")
    result_columns = {
        "n_links": F.coalesce("links", F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("id")),
    }
    return restore_columns(linked, vectors, result_columns)


def find_embedding_pairs(
    vectors: DataFrame,
    threshold: float = 0.98,
    id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    cell_rows: int = 1536,
) -> DataFrame:
    """Return each pair linked by ``link_embeddings`` once, as ``left_id`` and ``right_id``.

    Identical vectors are represented by their minimum id. Note that the number of pairs is quadratic
    in the size of a cluster of distinct near-duplicates.
    """
    with IntermediateTables(vectors.sparkSession) as tables:
        items = tables.store(
            distinct_items(
                _prepare_vectors(vectors, id, embedding, label), "cell", "vector"
            )
        )
        cell_pairs = _find_candidate_cell_pairs(tables, items, threshold, cell_rows)
        pairs = map_batches(
            cell_pairs, partial(_list_pairs, threshold), "left long, right long"
        )
        for side in ("left", "right"):
            pairs = lookup_join(
                pairs, items.select("node", "smallest").toDF(side, f"{side}_id"), [side]
            )
        id_columns = ["left_id", "right_id"]
        return materialize(
            pairs.select(F.least(*id_columns), F.greatest(*id_columns)).toDF(
                *id_columns
            )
        )


def _prepare_vectors(
    vectors: DataFrame, id: str, embedding: str, label: str | None
) -> DataFrame:
    vector = F.col(embedding).cast("array<double>")
    group_key = F.col(label) if label else F.lit(0)
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = group_key.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    content = F.to_json(F.struct(group_key.alias("label"), vector.alias("vector")))
    return stash_columns(
        vectors,
        id=F.col(id).cast("long"),
        digest=F.when(is_valid, digest(content)),
        cell=F.xxhash64(group_key, F.array_size(vector)),
        vector=vector,
    )


def _normalize_vectors(points: DataFrame) -> DataFrame:
    # Scale by the maximum absolute value first to avoid overflow or underflow when squaring.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    for scale in (max_abs, _l2_norm(F.col("vector"))):
        scaled = F.transform("vector", lambda x: x / F.col("scale"))
        points = points.withColumn("scale", scale).withColumn("vector", scaled)
    return points


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(a: Column, b: Column) -> Column:
    return _l2_norm(F.zip_with(a, b, lambda x, y: x - y))


def _find_candidate_cell_pairs(
    tables: IntermediateTables, items: DataFrame, threshold: float, cell_rows: int
) -> DataFrame:
    """Return serialized cells ``left`` and ``right`` that may contain links. ``right`` is null for a self-pair."""
    points = tables.store(
        _normalize_vectors(items.select("node", "weight", "cell", "vector"))
    ).drop("scale")
    root_cells = points.groupBy("cell").agg(
        F.count("*").alias("size"), F.first("vector").alias("centre")
    )
    cells, maxima = tables.store_with(
        root_cells.withColumn("radius", F.lit(2.0)), size=F.max("size")
    )
    pairs = cells.select(F.col("cell").alias("left"), F.col("cell").alias("right"))
    leaf_points = []
    while (maxima["size"] or 0) > cell_rows:
        oversized_cells = cells.filter(F.col("size") > cell_rows)
        leaf_points.append(anti_join(points, oversized_cells, ["cell"]))
        assigned = tables.store(
            _split_oversized_cells(points, oversized_cells, cell_rows)
        )
        child_cells = assigned.groupBy("parent", "cell").agg(
            F.count("*").alias("size"),
            F.first("centre").alias("centre"),
            F.max("distance").alias("radius"),
        )
        leaf_cells = cells.filter(F.col("size") <= cell_rows).withColumn(
            "parent", F.col("cell")
        )
        cells, maxima = tables.store_with(
            union_by_name([leaf_cells, child_cells]), size=F.max("size")
        )
        pairs = tables.store(_expand_cell_pairs(pairs, cells, threshold))
        points = assigned.select(*points.columns)

    trees = tables.store(
        map_groups(
            union_by_name([*leaf_points, points]),
            ["cell"],
            _build_cell_trees,
            "cell long, tree binary",
        )
    )
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs, trees.toDF(side, f"{side}Tree").hint("merge"), [side], "inner"
        )
    return pairs.select(
        "leftTree", F.when(F.col("left") != F.col("right"), F.col("rightTree"))
    ).toDF("left", "right")


def _split_oversized_cells(
    points: DataFrame, oversized_cells: DataFrame, cell_rows: int
) -> DataFrame:
    """Assign each point in an oversized cell to the nearest of the centres sampled from that cell."""
    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("cell", "node"))
    )
    centres = (
        points.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= _FANOUT)
        .join(oversized_cells.select("cell", "size"), "cell")
        .filter(F.col("draw") <= F.ceil(2 * F.col("size") / cell_rows))
        .groupBy("cell")
        .agg(F.collect_list(F.struct("node", "vector")).alias("centres"))
    )

    def score_centre(centre: Column) -> Column:
        return F.struct(
            _euclidean_distance(F.col("vector"), centre["vector"]).alias("distance"),
            # Break ties by hash so that equidistant points are still distributed across centres.
            F.xxhash64("node", centre["node"]).alias("lot"),
            F.xxhash64("cell", centre["node"]).alias("cell"),
            centre["vector"].alias("centre"),
        )

    nearest = F.array_min(F.transform("centres", score_centre)).alias("nearest")
    return (
        lookup_join(points, centres, ["cell"], "inner")
        .select("node", "weight", "vector", F.col("cell").alias("parent"), nearest)
        .select("node", "weight", "vector", "parent", "nearest.*")
    )


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Expand cell pairs into pairs of their children, pruning by covering radius."""
    for side in ("left", "right"):
        children = cells.select(
            F.col("parent").alias(side), F.struct("*").alias(f"{side}Child")
        )
        pairs = lookup_join(pairs, children, [side], "inner")
    left = F.col("leftChild")
    right = F.col("rightChild")
    min_distance = (
        _euclidean_distance(left["centre"], right["centre"])
        - left["radius"]
        - right["radius"]
    )
    is_canonical = (F.col("left") != F.col("right")) | (left["cell"] <= right["cell"])
    candidates = pairs.filter(
        is_canonical
        & (min_distance <= cosine_to_distance(threshold) + DISTANCE_TOLERANCE)
    )
    return candidates.select(left["cell"], right["cell"]).toDF("left", "right")


def _build_cell_trees(batch: pa.RecordBatch):
    for cell in iter_groups(batch, ["cell"]):
        tree = CoverTree.build(
            cell["vector"].flatten().to_numpy().reshape(len(cell), -1)
        )
        serialized = _Cell(
            tree, cell["node"].to_numpy(), cell["weight"].to_numpy()
        ).pack()
        yield {"cell": cell["cell"][:1], "tree": [serialized]}


def _unpack_cell_pairs(batch: pa.RecordBatch) -> Iterator[tuple[_Cell, _Cell]]:
    for left, right in zip(batch["left"], batch["right"]):
        cell = _Cell.unpack(left.as_py())
        yield cell, _Cell.unpack(right.as_py()) if right.is_valid else cell


def _count_links(threshold: float, batch: pa.RecordBatch):
    """Count the links in each cell pair from its linked tree nodes, without enumerating point pairs."""
    for a, b in _unpack_cell_pairs(batch):
        nodes = np.concatenate([a.nodes, b.nodes])
        weights = np.concatenate([a.weights, b.weights])
        link_counts = np.zeros(len(nodes))
        edges = []
        offset = len(a.nodes)
        for level, left, right in find_linked_nodes(a.tree, b.tree, threshold):
            centres = np.concatenate(
                [a.tree.centres[level], b.tree.centres[level] + offset]
            )
            src = np.concatenate([left, right + offset])
            dst = np.concatenate([right + offset, left])
            level_counts = np.bincount(
                src, np.bincount(centres, weights)[dst], len(nodes)
            )[centres]
            link_counts += level_counts
            edges += [
                (left, right + offset),
                (np.flatnonzero(level_counts), centres[level_counts > 0]),
            ]
        roots = find_component_roots(nodes, *map(np.concatenate, zip(*edges)))
        if a is b:
            link_counts = link_counts[:offset] - a.weights
        linked_idx = np.flatnonzero(link_counts)
        yield {
            "node": nodes[linked_idx],
            "links": link_counts[linked_idx].astype(np.int64),
            "root": roots[linked_idx],
        }


def _list_pairs(threshold: float, batch: pa.RecordBatch):
    for a, b in _unpack_cell_pairs(batch):
        for level, left, right in find_linked_nodes(a.tree, b.tree, threshold):
            adjacency = np.zeros((len(a.nodes), len(b.nodes)), bool)
            adjacency[left, right] = True
            adjacency = adjacency[a.tree.centres[level]][:, b.tree.centres[level]]
            rows, columns = np.nonzero(np.triu(adjacency, 1) if a is b else adjacency)
            yield {"left": a.nodes[rows], "right": b.nodes[columns]}
