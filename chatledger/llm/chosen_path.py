"""Approximate set similarity join using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each set is embedded as its MinHash sketch, so a token is a (coordinate, value) pair. A run partitions
the sets recursively: each bucket samples ``1 / threshold`` coordinates on average and assigns its sets
to one child bucket per sampled token. A similar pair therefore shares one path in expectation, while
dissimilar pairs diverge quickly. Small buckets are compared by brute force.

Only connectivity matters here, so sets that match a bucket's pivot (its first set) needn't be compared with
each other and don't count towards its size. A large cluster of near-duplicates therefore takes linear time.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.links import find_component_roots
from chatledger.llm.tasks import (
    map_batches,
    map_groups,
    concat_ranges,
    run_bounds,
    slice_by_budget,
)
from chatledger.llm.words import combine_hashes, strings_from_bytes, text_bytes
from chatledger.operators.joins import lookup_join, union_by_name, semi_join
from chatledger.workspace import IntermediateTables

SKETCH_SIZE = 128
_MULTIPLIERS = (
    combine_hashes(np.arange(SKETCH_SIZE, dtype=np.uint64), 1).astype(np.uint32) | 1
)
# The initial number of runs assumes paths of this length. Sets with longer paths get additional runs.
_EXPECTED_DEPTH = 6
_PAIR_BATCH_SIZE = 4096
_EDGE_SCHEMA = "src long, dst long, depth int"


def sketch_sets(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compute the MinHash sketch of each set ``hashes[bounds[i]:bounds[i + 1]]``. Empty sets get all zeros."""
    non_empty = np.diff(bounds) > 0
    hashes32 = hashes.astype(np.uint32)
    sketches = np.zeros((len(non_empty), SKETCH_SIZE), np.uint32)
    min_hashes = [
        np.minimum.reduceat(hashes32 * multiplier, bounds[:-1][non_empty])
        for multiplier in _MULTIPLIERS
    ]
    sketches[non_empty] = np.column_stack(min_hashes)
    return strings_from_bytes(
        sketches, np.arange(len(bounds)) * sketches.strides[0], pa.binary()
    )


@dataclass(frozen=True)
class ChosenPathJoin:
    """A similarity join that connects a pair with Jaccard similarity ``threshold`` with probability ``recall``.

    Buckets of up to ``brute_rows`` sets are compared by brute force. Buckets of up to ``task_rows`` are split
    further within a single task, and larger ones are split across tasks by Spark.
    """

    threshold: float = 0.8
    recall: float = 0.999
    brute_rows: int = 256
    task_rows: int = 20_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1], and the recall in (0, 1)."
            )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed for the target recall if a pair must share a path of length ``depth``."""
        frac_part, int_part = math.modf(1 / self.threshold)
        p_shared = 1.0
        for _ in range(depth):
            p_miss = 1 - self.threshold * p_shared
            p_shared = 1 - p_miss**int_part * (1 - frac_part + frac_part * p_miss)
        return next(runs for runs in count(1) if (1 - p_shared) ** runs <= self._misses)

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching coordinates for two sketches to be similar: a low binomial quantile."""
        cdf, p = 0.0, self.threshold
        for matches in range(SKETCH_SIZE):
            cdf += (
                math.comb(SKETCH_SIZE, matches)
                * p**matches
                * (1 - p) ** (SKETCH_SIZE - matches)
            )
            if cdf > self._misses / 10:
                return matches
        return SKETCH_SIZE

    @property
    def _misses(self) -> float:
        # False negative rate allowed for the path search. Sketch comparison is allowed a tenth of this.
        return (1 - self.recall) / 1.1

    def connect(
        self, intermediates: IntermediateTables, sketches: DataFrame
    ) -> DataFrame:
        """Return edges (``src``, ``dst``) connecting similar rows in a table of ``node`` and ``sketch``."""
        edge_dfs = []
        pending = sketches
        completed_runs = 0
        planned_depth = _EXPECTED_DEPTH
        while completed_runs < (required_runs := self.runs_needed(planned_depth)):
            edges = self._follow(
                intermediates,
                self._first_step(pending, completed_runs, required_runs),
                sketches,
            )
            deeper_nodes = edges.filter(
                F.col("depth") > planned_depth
            ).withColumnRenamed("src", "node")
            edge_dfs.append(edges.drop("depth"))
            pending = semi_join(sketches, deeper_nodes, ["node"])
            completed_runs = required_runs
            planned_depth = deeper_nodes.agg(F.max("depth")).first()[0] or planned_depth
        return union_by_name(edge_dfs).filter("src != dst").distinct()

    def _follow(
        self, intermediates: IntermediateTables, members: DataFrame, sketches: DataFrame
    ) -> DataFrame:
        """Split the initial buckets until resolved, and return edges with the ``depth`` each ``src`` reached."""
        edge_dfs = []
        for depth in count(1):
            bucketed, max_stats = intermediates.store_with(
                _filter_unresolved_buckets(members), size=F.max("size")
            )
            fits_in_task = F.col("size") <= self.task_rows
            small = (
                bucketed.filter(fits_in_task)
                .select("bucket", "node")
                .join(sketches, "node")
            )
            edge_dfs.append(
                intermediates.store(
                    map_groups(
                        small, ["bucket"], partial(self._explore, depth), _EDGE_SCHEMA
                    )
                )
            )
            if (max_stats["size"] or 0) <= self.task_rows:
                return union_by_name(edge_dfs)
            members = intermediates.store(
                self._split_large(bucketed.filter(~fits_in_task), sketches)
            )
            edge_dfs.append(
                members.select("node", "leader", F.lit(depth + 1)).toDF(
                    "src", "dst", "depth"
                )
            )

    def _first_step(
        self, sketches: DataFrame, start_run: int, end_run: int
    ) -> DataFrame:
        draws = range(
            math.ceil(start_run / self.threshold), math.ceil(end_run / self.threshold)
        )
        tokens = [
            F.xxhash64(
                F.lit(draw), F.substring("sketch", draw % SKETCH_SIZE * 4 + 1, 4)
            )
            for draw in draws
        ]
        return sketches.select(
            F.explode(F.array(*tokens)).alias("bucket"),
            "node",
            F.col("node").alias("leader"),
        )

    def _split_large(self, bucketed: DataFrame, sketches: DataFrame) -> DataFrame:
        """Split buckets too large for a single task by one level. Sets that match the pivot use it as ``leader``."""

        def split_batch(batch: pa.RecordBatch):
            matrix = _to_sketch_matrix(batch["sketch"])
            is_similar = (
                _count_matching_coordinates(
                    matrix, _to_sketch_matrix(batch["pivotSketch"])
                )
                >= self.least_agreement
            )
            leader = np.where(
                is_similar, batch["pivot"].to_numpy(), batch["leader"].to_numpy()
            )
            row, bucket = self._step(
                matrix, np.arange(len(batch)), batch["bucket"].to_numpy()
            )
            yield {
                "bucket": bucket,
                "node": batch["node"].take(row),
                "leader": leader[row],
            }

        joined = lookup_join(
            bucketed.join(sketches, "node"),
            sketches.toDF("pivot", "pivotSketch"),
            ["pivot"],
        )
        return map_batches(joined, split_batch, "bucket long, node long, leader long")

    def _step(
        self, sketches: np.ndarray, row: np.ndarray, bucket: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each member of a bucket to one child bucket per sampled coordinate."""
        path = bucket.view(np.uint64)
        fanout = (1 / self.threshold + combine_hashes(path, 0) / 2.0**64).astype(
            np.int64
        )
        draw = combine_hashes(
            np.repeat(path, fanout),
            concat_ranges(np.ones_like(fanout), fanout).view(np.uint64),
        )
        row = np.repeat(row, fanout)
        return row, combine_hashes(draw, sketches[row, draw % SKETCH_SIZE]).view(
            np.int64
        )

    def _explore(self, depth: int, batch: pa.RecordBatch):
        """Split complete buckets in memory until resolved, and yield a spanning forest of the similar sets."""
        sketches = _to_sketch_matrix(batch["sketch"])
        nodes = batch["node"].to_numpy()
        min_matches = self.least_agreement
        row = np.arange(len(batch))
        bucket = batch["bucket"].to_numpy()
        edges = []

        def link_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_similar = (
                _count_matching_coordinates(sketches[left], sketches[right])
                >= min_matches
            )
            edges.append((left[is_similar], right[is_similar]))
            return is_similar

        max_depth = np.zeros(len(batch), np.int32)
        while len(row):
            max_depth[row], depth = depth, depth + 1
            _, pivots, bucket_idx = np.unique(
                bucket, return_index=True, return_inverse=True
            )
            unmatched = ~link_similar(row, row[pivots[bucket_idx]])
            order = np.lexsort([~unmatched, bucket])
            row = row[order]
            bucket = bucket[order]
            bucket_idx = bucket_idx[order]
            unmatched = unmatched[order]
            needs_split = (np.bincount(bucket_idx, unmatched) > self.brute_rows)[
                bucket_idx
            ]
            idx = np.flatnonzero(unmatched & ~needs_split)
            num_pairs = run_bounds(bucket)[bucket_idx[idx] + 1] - idx - 1
            for chunk in slice_by_budget(num_pairs, _PAIR_BATCH_SIZE):
                link_similar(
                    np.repeat(row[idx[chunk]], num_pairs[chunk]),
                    row[concat_ranges(idx[chunk] + 1, num_pairs[chunk])],
                )
            row, bucket = self._step(sketches, row[needs_split], bucket[needs_split])
        roots = find_component_roots(nodes, *map(np.concatenate, zip(*edges)))
        should_emit = (nodes != roots) | (max_depth > _EXPECTED_DEPTH)
        yield {
            "src": nodes[should_emit],
            "dst": roots[should_emit],
            "depth": max_depth[should_emit],
        }


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one leader, adding the bucket's ``size`` and ``pivot``."""
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("pivot"),
        (F.min("leader") < F.max("leader")).alias("open"),
    )
    return lookup_join(
        members, buckets.filter("open").drop("open"), ["bucket"], "inner"
    )


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return text_bytes(sketches)[0].view(np.uint32).reshape(-1, SKETCH_SIZE)


def _count_matching_coordinates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left == right).view(np.uint64)).sum(axis=1)
