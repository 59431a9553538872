"""Find maximal repeated word sequences using a prefix-partitioned suffix tree.

As in ERA (Mansour et al., 2011), frequent prefixes are extended until each is shared by few enough
suffixes. A single task then builds each prefix's subtree top-down, comparing progressively longer
prefixes of the suffixes that still share a node. The tree is truncated at the minimum repeat length:
every suffix below an internal node at that depth starts a repeat.

Suffixes are shuffled as fingerprints of their prefixes at doubling depths rather than as words. A
false match requires a collision of at least 64 bits below a common parent.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.frames import get_shuffle_partitions
from chatledger.llm.tasks import iter_groups, map_batches, map_groups, run_bounds
from chatledger.llm.words import (
    combine_hashes,
    doubling_lengths,
    prefix_hashes,
    split_words,
    strings_from_bytes,
    text_bytes,
)

# Also caps the number of frequent prefixes of each length, limiting their lookup table to 32 MB per length.
_MAX_GROUPS = 1 << 22
_GROUPS_PER_PARTITION = 8
_LEAVES_PER_SUFFIX = 4
_LEAF_DTYPE = np.dtype([("passage", np.int64), ("start", np.int32)])


def find_maximal_repeats(
    passages: DataFrame, depth: int, num_suffixes: int, group_suffixes: int
) -> DataFrame:
    """Return the spans (``passage``, ``start``, ``end``) covered by repeats of at least ``depth`` words.

    The input has the columns ``passage`` (a numeric ID), ``text`` and ``copied`` (whether the passage
    occurs more than once), and about ``num_suffixes`` suffixes in total. Each task builds subtrees for
    about ``group_suffixes`` suffixes at a time.
    """
    min_groups = _GROUPS_PER_PARTITION * get_shuffle_partitions(passages)
    partitioner = _SuffixPartitioner(
        depth,
        min(max(math.ceil(num_suffixes / group_suffixes), min_groups), _MAX_GROUPS),
    )
    for _ in doubling_lengths(depth):
        counts = map_batches(
            passages, partitioner.count_prefixes, "prefix long, suffixes long"
        ).groupBy("prefix")
        frequent = counts.sum("suffixes").filter(
            F.col("sum(suffixes)") > math.ceil(num_suffixes / partitioner.groups)
        )
        prefixes = (
            frequent.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
        )
        if not len(prefixes):
            break
        partitioner.crowded.append(np.sort(prefixes))
    packed_schema = "group long, records binary"
    groups = map_batches(passages, partitioner.deal_suffixes, packed_schema)
    leaves = map_groups(groups, ["group"], partitioner.deep_leaves, packed_schema)
    return map_groups(
        leaves,
        ["group"],
        partial(_merge_repeated_suffixes, depth),
        "passage long, start int, end int",
    )


@dataclass
class _SuffixPartitioner:
    """Assigns each suffix to a group by its shortest infrequent prefix.

    ``crowded`` holds the sorted fingerprints of the frequent prefixes at each level.
    """

    depth: int
    groups: int
    crowded: list[np.ndarray] = field(default_factory=list)

    @property
    def _suffix(self) -> np.dtype:
        n_inner = len(doubling_lengths(self.depth)) - 1
        return np.dtype(
            [
                ("leaf", _LEAF_DTYPE),
                ("copied", bool),
                ("path", np.uint16, (n_inner,)),
                ("last", np.uint64),
            ]
        )

    def count_prefixes(self, batch: pa.RecordBatch):
        """Count the prefixes that extend the longest frequent prefixes found so far."""
        _, _, fingerprints = self._suffixes(batch)
        level = len(self.crowded)
        prefixes, counts = np.unique(
            fingerprints[level, self._levels(fingerprints) == level], return_counts=True
        )
        yield {"prefix": prefixes.view(np.int64), "suffixes": counts}

    def deal_suffixes(self, batch: pa.RecordBatch):
        """Assign suffixes to groups and pack each group into one row."""
        row_indices, starts, fingerprints = self._suffixes(batch)
        levels = self._levels(fingerprints)
        suffixes = np.empty(len(row_indices), self._suffix)
        suffixes["leaf"]["passage"], suffixes["leaf"]["start"] = (
            batch["passage"].to_numpy()[row_indices],
            starts,
        )
        suffixes["path"], suffixes["last"] = fingerprints[:-1].T, fingerprints[-1]
        # A prefix that is still frequent at full depth is a known repeat, so its suffixes can go to any group.
        is_known_repeat = levels == len(fingerprints)
        suffixes["copied"] = (
            is_known_repeat
            | batch["copied"].to_numpy(zero_copy_only=False)[row_indices]
        )
        partition_keys = fingerprints[
            levels - is_known_repeat, np.arange(len(row_indices))
        ]
        partition_keys[is_known_repeat] = _hash_positions(
            suffixes["leaf"][is_known_repeat], 0
        )
        yield _pack(suffixes, partition_keys % self.groups)

    def deep_leaves(self, batch: pa.RecordBatch):
        """Build each group's subtrees and pack the leaves of repeated suffixes, regrouped by position."""
        leaves = np.concatenate(
            [
                _find_repeated_suffixes(suffixes)
                for suffixes in _unpack(batch, self._suffix)
            ]
        )
        # Leaf records are much smaller than suffix records, so they need fewer groups.
        yield _pack(
            leaves,
            _hash_positions(leaves, 16) % math.ceil(self.groups / _LEAVES_PER_SUFFIX),
        )

    def _suffixes(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, word offset and per-level fingerprints of each suffix of at least ``depth`` words."""
        words = split_words(batch["text"])
        positions = np.flatnonzero(words.room() >= self.depth)
        row_indices = words.owners()[positions]
        fingerprints = np.stack(
            [hashes[positions] for hashes in prefix_hashes(words.hashes(), self.depth)]
        )
        return row_indices, positions - words.bounds[row_indices], fingerprints

    def _levels(self, fingerprints: np.ndarray) -> np.ndarray:
        """Count the frequent prefixes of each suffix."""
        levels = np.zeros(fingerprints.shape[1], np.int64)
        active = np.arange(fingerprints.shape[1])
        for prefixes, frequent in zip(fingerprints, self.crowded):
            active_prefixes = prefixes[active]
            active = active[
                frequent[np.searchsorted(frequent, active_prefixes) % len(frequent)]
                == active_prefixes
            ]
            levels[active] += 1
        return levels


def _find_repeated_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Build one group's subtrees level by level and return the positions of suffixes repeated at full depth."""
    active = np.arange(len(suffixes))
    node_ids = np.zeros(len(suffixes), np.uint64)
    for edge_labels in [
        *suffixes["path"].T,
        suffixes["last"] >> 32,
        suffixes["last"].astype(np.uint32),
    ]:
        _, node_ids, counts = np.unique(
            node_ids << 32 | edge_labels[active],
            return_inverse=True,
            return_counts=True,
        )
        # A child with a single suffix is a leaf and can be pruned, unless its passage is duplicated.
        is_repeated = (counts[node_ids] > 1) | suffixes["copied"][active]
        active = active[is_repeated]
        node_ids = node_ids[is_repeated].astype(np.uint64)
    return suffixes["leaf"][active]


def _merge_repeated_suffixes(depth: int, batch: pa.RecordBatch):
    """Merge repeated suffixes at consecutive positions in a passage into spans."""
    for leaves in _unpack(batch, _LEAF_DTYPE):
        leaves = leaves[np.lexsort([leaves["start"], leaves["passage"]])]
        bounds = run_bounds(leaves["passage"], leaves["start"] - np.arange(len(leaves)))
        first = leaves[bounds[:-1]]
        last = leaves[bounds[1:] - 1]
        yield {
            "passage": first["passage"].copy(),
            "start": first["start"].copy(),
            "end": last["start"] + depth,
        }


def _hash_positions(leaves: np.ndarray, block_bits: int) -> np.ndarray:
    return combine_hashes(
        leaves["passage"].astype(np.uint64),
        (leaves["start"] >> block_bits).astype(np.uint64),
    )


def _pack(records: np.ndarray, group_ids: np.ndarray) -> dict:
    """Pack each group's records into one binary value to reduce Spark's per-row overhead."""
    order = np.argsort(group_ids, kind="stable")
    bounds = run_bounds(group_ids[order])
    packed = strings_from_bytes(
        records.take(order).view(np.uint8), bounds * records.itemsize, pa.binary()
    )
    return {"group": group_ids[order[bounds[:-1]]].astype(np.int64), "records": packed}


def _unpack(batch: pa.RecordBatch, dtype: np.dtype) -> Iterator[np.ndarray]:
    return (
        text_bytes(group["records"])[0].view(dtype)
        for group in iter_groups(batch, ["group"])
    )
