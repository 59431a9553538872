"""Near-duplicate document detection by Jaccard similarity of word n-gram sets.

Exact duplicates are collapsed, and the chosen-path join clusters the sketches of the distinct
texts. Candidates in each cluster are then verified on the n-grams themselves, in tiles (pairs of
blocks) of bounded size, so there are no false positives and each link is counted once.

Large clusters skip most tiles. When counting links, texts close enough to the cluster's consensus
are guaranteed to form a clique, so only pairs with an outlier are compared. When only classes are
needed, adjacent blocks are compared in a ring, followed by the tiles of texts left unconnected.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.llm.chosen_path import ChosenPathJoin, sketch_sets
from chatledger.llm.frames import (
    digest,
    restore_columns,
    stash_columns,
    get_shuffle_partitions,
    sanitize_text,
)
from chatledger.llm.links import (
    LINK_COUNT_SCHEMA,
    label_components,
    distinct_items,
    find_component_roots,
    summarize_links,
)
from chatledger.llm.tasks import (
    sizes_to_bounds,
    iter_groups,
    group_bounds,
    map_groups,
    run_bounds,
    slice_by_budget,
    make_text_udf,
)
from chatledger.llm.words import ngram_hashes, split_words
from chatledger.operators.graphs import connected_components
from chatledger.operators.joins import lookup_join, union_by_name
from chatledger.workspace import IntermediateTables, materialize

_TILE = ["label", "low", "high"]
_BLOCK_SHINGLES = 400_000
_MATRIX_COLUMNS = 4096
# Maximum ring size at which every block is adjacent to every other.
_RING_BLOCKS = 3


def link_documents(
    docs: DataFrame,
    path_join: ChosenPathJoin = ChosenPathJoin(),
    words: int = 5,
    id: str = "doc_id",
    text: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the threshold of ``path_join``.

    Similarity is computed on n-grams of ``words`` lowercased words. Adds or replaces ``class_id``
    (the minimum id in the row's connected component) and ``n_links`` (the number of other rows
    linked directly). Exact verification uses tiles of ``block_rows`` texts per side.

    Returns one row per input row. A text shorter than an n-gram is treated as a single n-gram, and
    null or blank texts have no links. Duplicate rows link to each other, and null ids are ignored
    when taking a class's minimum.
    """
    linked = _linked(docs, path_join, words, id, text, block_rows, counting=True)
    results = {
        "class_id": F.coalesce("smallest", "id"),
        "n_links": F.coalesce("links", F.lit(0)),
    }
    return restore_columns(linked, docs, results)


def drop_near_duplicates(
    docs: DataFrame,
    path_join: ChosenPathJoin = ChosenPathJoin(),
    words: int = 5,
    id: str = "doc_id",
    text: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Keep exactly one row per ``link_documents`` class, choosing the smallest id.

    Identical blank texts, including nulls, are also deduplicated.
    """
    rows = _linked(docs, path_join, words, id, text, block_rows, counting=False)
    is_singleton = F.col("links").isNull()
    has_min_id = F.col("smallest").eqNullSafe(F.col("id"))
    representatives = rows.filter(~is_singleton & has_min_id)
    # Tie-breaking shuffles the texts a second time, so only do it when there are duplicate ids.
    if representatives.groupBy("label").count().filter("count > 1").isEmpty():
        return restore_columns(rows.filter(is_singleton | has_min_id), docs, {})
    return restore_columns(
        union_by_name(
            [rows.filter(is_singleton), representatives.dropDuplicates(["label"])]
        ),
        docs,
        {},
    )


def hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased word n-grams, and each text's offsets into them."""
    words = split_words(pc.utf8_lower(texts))
    hashes = words.hashes()
    is_valid = words.room() >= length
    shingles = ngram_hashes(hashes, length)
    for short_idx in np.flatnonzero((words.counts > 0) & (words.counts < length)):
        start, end = words.bounds[short_idx : short_idx + 2]
        shingles[start], is_valid[start] = (
            xxhash.xxh3_64_intdigest(hashes[start:end]),
            True,
        )
    return shingles[is_valid], sizes_to_bounds(is_valid)[words.bounds]


def _linked(
    docs: DataFrame,
    path_join: ChosenPathJoin,
    words: int,
    id: str,
    text: str,
    block_rows: int,
    counting: bool,
) -> DataFrame:
    """Add the ``summarize_links`` columns to each row. Without ``counting``, ``links`` is only a lower bound."""
    rows = stash_columns(
        docs,
        id=F.col(id).cast("long"),
        text=sanitize_text(text),
        digest=digest(sanitize_text(text)),
    )
    sketch_udf = make_text_udf(
        docs.sparkSession, partial(_sketch_texts, words), "sketch binary, shingles long"
    )

    def verify_candidates(members: DataFrame, partners: Column) -> DataFrame:
        tiles = _tiles(texts, members, partners)
        return tables.store(
            map_groups(
                tiles,
                _TILE,
                partial(_count_exact_links, words, path_join.threshold),
                LINK_COUNT_SCHEMA,
            )
        )

    with IntermediateTables(docs.sparkSession) as tables:
        sketched = rows.select("id", "digest", sketch_udf("text").alias("made")).select(
            "*", "made.*"
        )
        items = tables.store(distinct_items(sketched, "sketch", "shingles"))
        non_empty = items.filter("shingles > 0")
        clusters = connected_components(
            path_join.connect(tables, non_empty.select("node", "sketch"))
        )
        clustered = clusters.join(non_empty.drop("sketch"), "node")
        members, max_stats = tables.store_with(
            _assign_blocks(clustered, ["label"], block_rows), blocks=F.max("blocks")
        )
        texts = tables.store(_get_member_texts(rows, members))
        block = F.col("block")
        num_blocks = F.col("blocks")
        ring_neighbours = F.array_distinct(
            F.array(*[F.pmod(block + offset, num_blocks) for offset in (-1, 0, 1)])
        )
        link_counts = verify_candidates(
            members.filter(num_blocks <= _RING_BLOCKS) if counting else members,
            ring_neighbours,
        )
        if (max_stats["blocks"] or 0) > _RING_BLOCKS:
            large_clusters = members.filter(num_blocks > _RING_BLOCKS)
            if counting:
                flagged = tables.store(
                    _flag_consensus_outliers(
                        texts, large_clusters, words, path_join.threshold
                    )
                )
                link_counts = union_by_name(
                    [link_counts, _count_clique_links(flagged.filter("NOT loose"))]
                )
            else:
                flagged = _flag_outside_largest_component(large_clusters, link_counts)
            reassigned, remaining_stats = tables.store_with(
                _reassign_outlier_blocks(flagged, block_rows), texts=F.count("*")
            )
            if remaining_stats["texts"]:
                link_counts = union_by_name(
                    [
                        link_counts,
                        verify_candidates(
                            reassigned, _index_sequence(F.col("partners"))
                        ),
                    ]
                )
        summary = materialize(
            summarize_links(non_empty if counting else items, link_counts)
        )
    return lookup_join(rows, summary.hint("merge"), ["digest"])


def _sketch_texts(words: int, texts: pa.Array) -> pa.Array:
    shingles, bounds = hash_shingles(texts, words)
    return pa.StructArray.from_arrays(
        [sketch_sets(shingles, bounds), np.diff(bounds)], ["sketch", "shingles"]
    )


def _assign_blocks(members: DataFrame, group: list[str], block_rows: int) -> DataFrame:
    """Hash-partition each group into enough ``blocks`` to limit the texts and n-grams per ``block``."""
    required_blocks = F.greatest(
        F.count("*") / block_rows, F.sum("shingles") / _BLOCK_SHINGLES
    )
    block_counts = members.groupBy(*group).agg(
        F.least(F.ceil(required_blocks), F.count("*")).alias("blocks")
    )
    return lookup_join(members, block_counts, group).withColumn(
        "block", F.pmod(F.xxhash64("digest"), "blocks")
    )


def _get_member_texts(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct (``node``, ``text``) pairs of the members."""
    # Members grow with the corpus, so never broadcast them, even when the table happens to be small.
    nodes = members.select("digest", "node").hint("merge")
    return (
        lookup_join(rows.select("digest", "text"), nodes, ["digest"], "inner")
        .select("node", "text")
        .distinct()
    )


def _flag_consensus_outliers(
    texts: DataFrame, members: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Flag outliers as ``loose``, so that the rest of each cluster is guaranteed to form a clique.

    The consensus is computed from the cluster's first block. Any n-gram set would give correct
    results; a representative one yields fewer outliers.
    """
    with_text = members.join(texts.hint("merge"), "node")
    num_salts = get_shuffle_partitions(members)
    first_blocks = with_text.filter("block = 0").select("label", "blocks", "text")
    consensus = map_groups(
        first_blocks,
        ["label"],
        partial(_compute_consensus, words),
        "label long, blocks long, agreed binary",
    )
    salted = consensus.select(
        "label",
        "agreed",
        F.explode(_index_sequence(F.least("blocks", F.lit(num_salts)))).alias("salt"),
    )
    with_consensus = lookup_join(
        with_text.withColumn("salt", F.col("block") % num_salts),
        salted.hint("merge"),
        ["label", "salt"],
    )
    is_outlier_udf = make_text_udf(
        members.sparkSession,
        partial(_is_consensus_outlier, words, threshold),
        "boolean",
    )
    return with_consensus.select(
        *members.columns,
        is_outlier_udf("text", F.coalesce("agreed", F.lit(b""))).alias("loose"),
    )


def _compute_consensus(words: int, batch: pa.RecordBatch):
    """Yield, for each cluster, the n-grams that occur in a majority of the given texts."""
    for block in iter_groups(batch, ["label"]):
        shingles, doc_freq = np.unique(
            np.concatenate(_shingle_sets(block["text"], words)), return_counts=True
        )
        consensus = shingles[2 * doc_freq > len(block)]
        yield {
            "label": block["label"][:1],
            "blocks": block["blocks"][:1],
            "agreed": [consensus.tobytes()],
        }


def _is_consensus_outlier(
    words: int, threshold: float, texts: pa.Array, consensus: pa.Array
) -> pa.Array:
    """Return whether each text could miss the threshold against another equally far from the consensus.

    In the worst case, their missing and extra n-grams are disjoint. The worst-case similarity of two
    different texts lies between their individual bounds, so all non-outliers link to each other.
    """
    lower_bounds = []
    for shingles, serialized in zip(_shingle_sets(texts, words), consensus):
        consensus_shingles = np.frombuffer(serialized.as_py(), np.uint64)
        num_shared = len(
            np.intersect1d(shingles, consensus_shingles, assume_unique=True)
        )
        num_missing = len(consensus_shingles) - num_shared
        num_extra = len(shingles) - num_shared
        lower_bounds.append(
            (len(consensus_shingles) - 2 * num_missing)
            / (len(consensus_shingles) + 2 * num_extra)
        )
    return pa.array(np.array(lower_bounds) < threshold)


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    shingles, bounds = hash_shingles(texts, words)
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in pairwise(bounds))
    return [hashes[run_bounds(hashes)[:-1]] for hashes in sorted_shingles]


def _count_clique_links(members: DataFrame) -> DataFrame:
    """Return link counts for members known to form a clique within their label."""
    cliques = members.groupBy("label").agg(
        F.sum("weight").alias("rows"), F.min("node").alias("root")
    )
    num_links = (F.col("rows") - F.col("weight")).alias("links")
    return lookup_join(members, cliques, ["label"]).select("node", num_links, "root")


def _flag_outside_largest_component(
    members: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Flag members outside their cluster's largest connected component in ``link_counts`` as ``loose``."""
    components = label_components(link_counts.join(members, "node", "left_semi")).toDF(
        "node", "part"
    )
    with_component = members.join(components, "node", "left").withColumn(
        "part", F.coalesce("part", "node")
    )
    sizes = with_component.groupBy("label", "part").count()
    largest = sizes.groupBy("label").agg(
        F.max_by("part", F.struct("count", "part")).alias("main")
    )
    return lookup_join(with_component, largest, ["label"]).withColumn(
        "loose", F.col("part") != F.col("main")
    )


def _reassign_outlier_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Reassign blocks in clusters that have outliers (``loose``), numbering the outlier blocks first.

    Outliers get all of the cluster's blocks as ``partners``; other members get only the outlier blocks.
    """
    assigned = _assign_blocks(
        members.drop("block", "blocks"), ["label", "loose"], block_rows
    )
    is_outlier = F.col("loose")
    outlier_blocks = F.col("front")
    inlier_blocks = F.col("back")
    block_counts = assigned.groupBy("label").agg(
        F.max(F.when(is_outlier, F.col("blocks"))).alias("front"),
        F.max(F.when(is_outlier, 0).otherwise(F.col("blocks"))).alias("back"),
    )
    return lookup_join(assigned, block_counts.dropna(), ["label"], "inner").withColumns(
        {
            "block": F.col("block") + F.when(is_outlier, 0).otherwise(outlier_blocks),
            "partners": F.when(is_outlier, outlier_blocks + inlier_blocks).otherwise(
                outlier_blocks
            ),
        }
    )


def _index_sequence(end: Column) -> Column:
    return F.sequence(F.lit(0), end - 1)


def _tiles(texts: DataFrame, members: DataFrame, partners: Column) -> DataFrame:
    """Replicate each member's text to every tile (``low``, ``high``) pairing its block with a partner block."""
    with_text = members.join(texts.hint("merge"), "node")
    paired = with_text.select(
        "label", "block", "node", "weight", "text", F.explode(partners).alias("other")
    )
    return paired.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _count_exact_links(words: int, threshold: float, batch: pa.RecordBatch):
    """Yield link counts for a batch of complete tiles, using exact Jaccard similarity."""
    tile_bounds = group_bounds(batch, _TILE)
    for tile_slice in slice_by_budget(
        np.add.reduceat(pc.binary_length(batch["text"]).to_numpy(), tile_bounds[:-1])
    ):
        chunk = batch[tile_bounds[tile_slice.start] : tile_bounds[tile_slice.stop]]
        node, weight, block, low, high = (
            chunk[name].to_numpy()
            for name in ("node", "weight", "block", "low", "high")
        )
        shingles, bounds = hash_shingles(chunk["text"], words)
        pairs = []
        for start, end in pairwise(group_bounds(chunk, _TILE)):
            rows, columns = (
                np.flatnonzero(block[start:end] == side[start]) for side in (low, high)
            )
            is_linked = (
                _jaccard_matrix(shingles, bounds[start : end + 1], rows, columns)
                >= threshold
            )
            left, right = np.nonzero(
                np.triu(is_linked, 1) if low[start] == high[start] else is_linked
            )
            pairs.append((start + rows[left], start + columns[right]))
        left, right = map(np.concatenate, zip(*pairs))
        links = np.bincount(left, weight[right], len(chunk)) + np.bincount(
            right, weight[left], len(chunk)
        )
        roots = find_component_roots(node, left, right)
        has_links = links > 0
        yield {
            "node": node[has_links],
            "links": links[has_links].astype(np.int64),
            "root": roots[has_links],
        }


def _jaccard_matrix(
    shingles: np.ndarray, bounds: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarities by multiplying incidence matrices.

    ``rows`` and ``columns`` index the sets delimited by ``bounds``.
    """
    num_sets = len(bounds) - 1
    _, element_ids = np.unique(shingles[bounds[0] : bounds[-1]], return_inverse=True)
    entries = np.sort(
        element_ids * num_sets + np.repeat(np.arange(num_sets), np.diff(bounds))
    )
    element_idx, set_idx = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], num_sets
    )
    sizes = np.bincount(set_idx, minlength=num_sets)
    # Elements that occur in only one set don't contribute to any intersection.
    is_shared = np.bincount(element_idx) > 1
    element_idx, set_idx = (
        sizes_to_bounds(is_shared)[element_idx[is_shared[element_idx]]],
        set_idx[is_shared[element_idx]],
    )
    intersections = np.zeros((len(rows), len(columns)))
    for offset in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        start, end = np.searchsorted(element_idx, [offset, offset + _MATRIX_COLUMNS])
        incidence = np.zeros((num_sets, element_idx[end - 1] - offset + 1), np.float32)
        incidence[set_idx[start:end], element_idx[start:end] - offset] = 1
        intersections += incidence[rows] @ incidence[columns].T
    return intersections / (sizes[rows, None] + sizes[columns] - intersections)
