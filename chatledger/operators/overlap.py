"""Pairwise overlap counts between the groups of a many-to-many relation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.operators.joins import lookup_join, union_by_name
from chatledger.workspace import materialize

_WORD_BITS = 64
_PACKING_SHARDS = 1024
# The masks already form one matrix per shard and word, so each needs only a few blocks.
_TILES_PER_WORD = 4


def tiled_pairs(
    df: DataFrame, key: str, within: Sequence[str] = (), tiles: int | None = None
) -> DataFrame:
    """Return all pairs of rows with equal ``within`` columns, as structs ``a`` and ``b`` ordered by ``key``.

    Intended for aggregations that produce a full pairwise matrix. The matrix is split into ``tiles`` by
    ``tiles`` blocks (two per core by default), and each task holds only the rows and columns of its blocks.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    tiles = tiles or math.ceil(math.sqrt(2 * num_partitions))
    hashed_tile = F.pmod(F.hash(key), F.lit(tiles))
    all_tiles = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    block_keys = [*within, "tileA", "tileB"]

    def replicate_rows(alias: str, hashed_col: str, exploded_col: str) -> DataFrame:
        row_struct = F.struct(*df.columns).alias(alias)
        return df.select(
            *within,
            row_struct,
            hashed_tile.alias(hashed_col),
            all_tiles.alias(exploded_col)
        )

    # Set an explicit partition count, or Spark would coalesce the partitions because their input is small.
    return (
        replicate_rows("a", "tileA", "tileB")
        .repartition(num_partitions, *block_keys)
        .join(replicate_rows("b", "tileB", "tileA"), block_keys)
        .filter(F.col("a")[key] < F.col("b")[key])
        .select("a", "b")
    )


def count_shared_members(
    df: DataFrame,
    group_col: str,
    member_col: str,
    min_shared: int = 2,
    narrow: int = 64,
) -> DataFrame:
    """Return the exact ``shared`` member count, ``sizeA`` and ``sizeB`` for group pairs ``a`` < ``b``.

    This is a sparse matrix product with map-side aggregation, so only per-pair totals are shuffled.
    A member's cost would be quadratic in its degree (the number of groups it belongs to), so:

    * members with degree up to ``narrow`` are exploded into pairs, at a bounded cost each;
    * higher-degree members are packed into bit masks and counted 64 at a time, in tiles;
    * the highest-degree member can't reach ``min_shared`` alone, so it is only added to existing pairs.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2.")
    memberships = materialize(
        df.groupBy(member_col).agg(
            F.sort_array(F.collect_set(group_col)).alias("groups")
        )
    )
    degree = F.size("groups")
    is_top_member = (
        F.col(member_col) == memberships.agg(F.max_by(member_col, degree)).first()[0]
    )
    other_members = memberships.filter(~is_top_member)
    partial_counts = [
        _count_pairs_by_explode(other_members.filter(degree <= narrow)),
        _count_pairs_by_bitmap(other_members.filter(degree > narrow), member_col),
    ]
    pairs = (
        union_by_name(partial_counts)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
    group_stats = (
        memberships.select(
            F.explode("groups").alias("group"), is_top_member.alias("widest")
        )
        .groupBy("group")
        .agg(F.count("*"), F.max("widest"))
    )
    pairs = lookup_join(
        pairs, group_stats.toDF("a", "sizeA", "widestA"), ["a"], "inner"
    )
    pairs = lookup_join(
        pairs, group_stats.toDF("b", "sizeB", "widestB"), ["b"], "inner"
    )
    shared_count = F.col("shared") + (F.col("widestA") & F.col("widestB")).cast("int")
    overlaps = pairs.select("a", "b", shared_count.alias("shared"), "sizeA", "sizeB")
    return overlaps.filter(F.col("shared") >= min_shared)


def _count_pairs_by_explode(memberships: DataFrame) -> DataFrame:
    following_groups = F.slice("groups", F.col("place") + 2, F.size("groups"))
    return memberships.select(
        "groups", F.posexplode("groups").alias("place", "a")
    ).select("a", F.explode(following_groups).alias("b"), F.lit(1).alias("shared"))


def _count_pairs_by_bitmap(memberships: DataFrame, member_col: str) -> DataFrame:
    member_index = (
        F.row_number().over(Window.partitionBy("shard").orderBy(member_col)) - 1
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("seat") % _WORD_BITS
    )
    masks = (
        memberships.withColumn(
            "shard", F.pmod(F.hash(member_col), F.lit(_PACKING_SHARDS))
        )
        .withColumn("seat", member_index)
        .select("shard", "seat", F.explode("groups").alias("group"))
        .groupBy("shard", F.floor(F.col("seat") / _WORD_BITS).alias("word"), "group")
        .agg(F.bit_or(bit_mask).alias("mask"))
    )
    shared_count = F.bit_count(F.col("a.mask").bitwiseAND(F.col("b.mask")))
    return (
        tiled_pairs(masks, "group", within=["shard", "word"], tiles=_TILES_PER_WORD)
        .select(
            F.col("a.group").alias("a"),
            F.col("b.group").alias("b"),
            shared_count.alias("shared"),
        )
        .filter(F.col("shared") > 0)
    )
