"""Ranking and row numbering that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.workspace import materialize

# Each band is an integer range with at most 2 ** 16 distinct values.
_BAND_BITS = 16


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark also applies this window group limit before the shuffle, so each task shuffles at most ``k``
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order_by, 1, "_rank").drop("_rank")


def sum_before(column: str, keys: Sequence[str], *order_by: Column | str) -> Column:
    """Return a running sum per group, excluding the current row. Groups must be of bounded size."""
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rank the distinct integers in ``value_col`` within each group, for exact order statistics.

    Returns each value's frequency (``copies``), the count of smaller values (``below``) and the group's
    ``size``. Values are ranked within narrow bands, so only a group's band totals go to a single task.
    """
    band_keys = [*keys, "_band"]
    counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("_band", F.shiftright(value_col, _BAND_BITS))
    )
    band_offsets = (
        counts.groupBy(*band_keys)
        .agg(F.sum("copies").alias("copies"))
        .select(
            *band_keys,
            sum_before("copies", keys, "_band").alias("_offset"),
            F.sum("copies").over(Window.partitionBy(*keys)).alias("size"),
        )
    )
    count_below = F.col("_offset") + sum_before("copies", band_keys, value_col)
    return counts.join(band_offsets, band_keys).select(
        *keys, value_col, "copies", count_below.alias("below"), "size"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number in the given order, using a distributed sort.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions.
    The sorted rows are materialized first, since recomputing them would sample different range boundaries.
    """
    sorted_df = materialize(
        # Break ties by input partition so that heavily duplicated sort keys also spread across partitions.
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per range partition.
    offsets = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.min("_serial").alias("first"))
        .select(
            "_range",
            (sum_before("rows", [], "_range") + 1 - F.col("first")).alias("_shift"),
        )
    )
    row_number = F.col("_serial") + F.col("_shift")
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        row_number.alias(output_col), *df.columns
    )
