"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NUM_HASH_RANGES = 64


def hash_sample(
    df: DataFrame, size: int, per: str | None = None, most_groups: int = 1
) -> DataFrame:
    """Return the ``size`` distinct rows with the smallest hashes, overall or for each value of column ``per``.

    A first pass estimates the sampling fraction that yields twice the requested size. Only about that
    many rows are shuffled, whereas a top-k would take ``size`` rows from every task. Rows are ranked
    within hash ranges to avoid sending them all to one task. Raises ``ValueError`` if ``per`` has more
    than ``most_groups`` distinct values.
    """
    group_key = F.xxhash64(per or F.lit(0))
    hashed = df.select(
        "*",
        group_key.alias("_group"),
        (F.xxhash64(*df.columns) / 2.0**64 + 0.5).alias("_lot"),
    )
    counts = (
        hashed.groupBy("_group")
        .agg(F.approx_count_distinct("_lot"))
        .take(most_groups + 1)
    )
    if len(counts) > most_groups:
        raise ValueError(f"{per} has more than {most_groups} values.")
    fractions = [
        F.when(F.col("_group") == value, 2 * (size + 25) / count)
        for value, count in counts
    ]
    fraction = F.least(F.coalesce(*fractions, F.lit(1.0)), F.lit(1.0))
    keys = ["_group", "_range"]
    sampled = (
        hashed.filter(F.col("_lot") <= fraction)
        .distinct()
        .withColumn("_range", F.floor(F.col("_lot") / fraction * _NUM_HASH_RANGES))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - F.col("count")
    # Small enough to broadcast: one row per hash range for at most ``most_groups`` groups.
    offsets = F.broadcast(
        sampled.groupBy(*keys).count().select(*keys, rank_offset.alias("_before"))
    )
    ranked = sampled.withColumn(
        "_draw", F.row_number().over(Window.partitionBy(*keys).orderBy("_lot"))
    )
    return (
        ranked.join(offsets, keys)
        .filter(F.col("_before") + F.col("_draw") <= size)
        .select(*df.columns)
    )
