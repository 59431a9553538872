"""Approximate aggregations based on mergeable sketches.

Audiences are summarised by theta sketches, which keep the smallest viewer hashes. They are exact
until they reach capacity, and are unaffected by row order or duplicate chats.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.functions.text import normalize_body
from chatledger.operators.overlap import tiled_pairs

# A sketch keeps up to 2 ** 13 hashes (64 KB), for a standard error of 1.1%.
SKETCH_LG_K = 13
# Top-k sketches are pre-aggregated in this many groups so that no single task merges them all.
_MERGE_GROUPS = 64


def build_audience_sketches(chats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a theta ``sketch`` of the viewers in each group."""
    # Hash the id first, because the sketch ignores empty strings.
    viewer_hash = F.xxhash64("authorChannelId")
    return chats.groupBy(*keys).agg(
        F.theta_sketch_agg(viewer_hash, SKETCH_LG_K).alias("sketch")
    )


def estimate_chatters(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct chatters by month, year and all time ('all'), per channel and overall ('*')."""
    merged_sketch = F.theta_union_agg("sketch", SKETCH_LG_K)
    return (
        monthly_sketches.withColumn(
            "channelId", F.explode(F.array("channelId", F.lit("*")))
        )
        .withColumn(
            "span",
            F.explode(F.array("period", F.substring("period", 1, 4), F.lit("all"))),
        )
        .groupBy("channelId", "span")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("estimate"))
    )


def estimate_overlap(channel_sketches: DataFrame, min_viewers: int = 10) -> DataFrame:
    """Estimate the audience Jaccard index for each pair of channels with at least ``min_viewers`` each."""
    with_viewer_counts = channel_sketches.withColumn(
        "viewers", F.theta_sketch_estimate("sketch")
    )
    a, b = F.col("a"), F.col("b")
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection(a["sketch"], b["sketch"])
    )
    return (
        tiled_pairs(
            with_viewer_counts.filter(F.col("viewers") >= min_viewers), "channelId"
        )
        .withColumn("shared", F.least(intersection_size, a["viewers"], b["viewers"]))
        .select(
            a["channelId"].alias("channelA"),
            b["channelId"].alias("channelB"),
            (F.col("shared") / (a["viewers"] + b["viewers"] - F.col("shared"))).alias(
                "jaccard"
            ),
        )
    )


def estimate_payment_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the yen amount per month and overall ('all'), within 0.1% rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        payments.filter(F.col("amountJPY").isNotNull())
        .withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("period")
        .agg(
            F.count("*").alias("payments"),
            F.percentile_approx("amountJPY", probabilities, 1000).alias("amountJPY"),
        )
        .withColumn("percent", F.lit(list(percentiles)))
        .select("period", "payments", F.inline(F.arrays_zip("percent", "amountJPY")))
        .select("period", "percent", "payments", "amountJPY")
    )


def estimate_frequent_messages(
    chats: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find the messages that make up at least ``min_share`` of a month's chats, with estimated counts.

    Counts are off by at most ``max_error`` of the month's chats, so messages within that margin of the
    threshold may also appear. Only fixed-size sketches are shuffled, never the long tail of messages.
    """
    # A sketch of m items miscounts by at most 3.5 / m of its input; size it for half of max_error.
    max_items_tracked = int(7 / max_error)
    k = int(1 / (min_share - max_error)) + 1
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    return (
        chats.withColumn("text", normalize_body("body"))
        .filter(F.col("text") != "")
        .groupBy("period", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(text, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("chats"),
        )
        .groupBy("period")
        .agg(F.expr(top_k_expr).alias("texts"), F.sum("chats").alias("periodChats"))
        .select("period", F.inline("texts").alias("text", "estimate"), "periodChats")
        .filter(F.col("estimate") >= (min_share - max_error / 2) * F.col("periodChats"))
    )
