"""Skew-tolerant joins between a large table and a lookup table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the broadcast bitmap of key hashes.
_SIEVE_WORDS = 2**19


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with few rows per key.

    No join strategy is forced: Spark broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed partitions across tasks. Skew handling only applies to a join directly after its
    shuffles, which isn't the case if the lookup was just grouped by the same keys. Adding the key
    hash to the join keys forces a separate shuffle of the lookup.
    """
    key_hash = _join_key_hash(rows, lookup, keys)
    joined = rows.withColumn("_keyHash", key_hash).join(
        lookup.withColumn("_keyHash", key_hash), ["_keyHash", *keys], how
    )
    is_filtering_join = how in ("left_semi", "left_anti")
    lookup_cols = (
        []
        if is_filtering_join
        else [column for column in lookup.columns if column not in keys]
    )
    return joined.select(*rows.columns, *lookup_cols)


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in ``other``. Tolerates key skew on both sides."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys don't exist in ``other``. Tolerates key skew on both sides."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_anti")


def flag_matching_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether a row's keys exist in ``other``, without duplicating rows."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(rows, flagged_keys, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def split_by_key_bitmap(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible key matches with ``other`` and definite non-matches.

    Rows are tested against a bitmap of key hashes, whose size is bounded regardless of the size of ``other``.
    The first result therefore has false positives (about 3% of all rows per million keys) and needs an exact check.
    """
    key_hash = _join_key_hash(rows, other, keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), _SIEVE_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join_key_hash(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> Column:
    types = dict(rows.dtypes)
    other_types = dict(other.dtypes)
    if any(types[key] != other_types[key] for key in keys):
        raise TypeError(
            f"The keys {keys} must have the same types on both sides to hash alike."
        )
    return F.xxhash64(*keys)
