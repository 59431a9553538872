"""Tests that approximate queries stay within their error bounds of the exact results."""

import numpy as np
from pyspark.sql import functions as F

from chatledger.plans import sketches
from chatledger.queries import estimates
from tests.builders import collect_sorted_tuples
from tests.comparison import run_sql_to_pandas


def test_chatter_estimates_cover_every_span_and_are_exact_for_small_audiences(
    spark, export_dir
):
    exact = run_sql_to_pandas(
        """SELECT channelId, span, count(DISTINCT authorChannelId)
           FROM (SELECT authorChannelId, period, unnest([channelId, '*']) AS channelId FROM chats),
                unnest([period, period[:4], 'all']) spans(span)
           GROUP BY ALL ORDER BY ALL""",
        export_dir,
    )
    assert collect_sorted_tuples(
        estimates.approx_unique_chatters(spark, export_dir)
    ) == list(exact.itertuples(False))


def test_saturated_sketches_stay_small_and_accurate_and_ignore_duplicates(spark):
    def create_chats(channel: str, period: str, start: int, end: int):
        return spark.range(start, end).select(
            F.lit(channel).alias("channelId"),
            F.lit(period).alias("period"),
            F.col("id").cast("string").alias("authorChannelId"),
        )

    chats = (
        create_chats("A", "2022-01", 0, 60_000)
        .union(create_chats("A", "2022-02", 30_000, 100_000))
        .union(create_chats("B", "2022-02", 50_000, 200_000))
    )
    monthly_sketches = sketches.build_audience_sketches(chats, ["channelId", "period"])
    sketches_with_duplicates = sketches.build_audience_sketches(
        chats.union(chats).repartition(5), ["channelId", "period"]
    )
    counts = collect_sorted_tuples(sketches.estimate_chatters(monthly_sketches))
    totals = [estimate for _, span, estimate in counts if span == "all"]
    [(_, _, jaccard)] = collect_sorted_tuples(
        sketches.estimate_overlap(
            sketches.build_audience_sketches(chats, ["channelId"])
        )
    )

    assert monthly_sketches.agg(F.max(F.length("sketch"))).first()[0] < 66_000
    np.testing.assert_allclose(totals, [200_000, 100_000, 150_000], rtol=0.05)
    assert (
        collect_sorted_tuples(sketches.estimate_chatters(sketches_with_duplicates))
        == counts
    )
    assert abs(jaccard - 0.25) < 0.02


def test_overlap_estimates_cover_all_channel_pairs_meeting_min_audience_size(
    spark, export_dir
):
    chat_authors = run_sql_to_pandas(
        "SELECT channelId, authorChannelId FROM chats", export_dir
    )
    audiences = chat_authors.groupby("channelId").authorChannelId.agg(set)
    large_audiences = audiences[audiences.map(len) >= 10]
    exact = {
        (a, b): len(x & y) / len(x | y)
        for a, x in large_audiences.items()
        for b, y in large_audiences.items()
        if a < b
    }
    actual = collect_sorted_tuples(estimates.approx_audience_overlap(spark, export_dir))

    assert [(a, b) for a, b, _ in actual] == sorted(exact)
    assert all(
        abs(jaccard - exact[a, b]) <= 0.01 + 0.2 * exact[a, b]
        for a, b, jaccard in actual
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, export_dir):
    amounts_by_period = (
        run_sql_to_pandas(
            "SELECT unnest([period, 'all']) AS period, amountJPY FROM payments WHERE amountJPY NOT NULL",
            export_dir,
        )
        .groupby("period")
        .amountJPY
    )
    actual = collect_sorted_tuples(
        estimates.approx_superchat_quantiles(spark, export_dir)
    )

    assert [row[:2] for row in actual] == [
        (p, q) for p in sorted(amounts_by_period.groups) for q in (25, 50, 90, 99)
    ]
    for period, percentile, payment_count, amount in actual:
        amounts = amounts_by_period.get_group(period)
        target_rank = payment_count * percentile / 100
        tolerance = 0.005 * payment_count + 1
        assert payment_count == len(amounts) and (amounts == amount).any()
        assert (amounts < amount).sum() + 1 <= target_rank + tolerance and (
            amounts <= amount
        ).sum() >= target_rank - tolerance


def test_frequent_messages_have_full_recall_and_bounded_count_error(spark, export_dir):
    exact = run_sql_to_pandas(
        """SELECT period, text, count(*) AS n, sum(count(*)) OVER (PARTITION BY period)::INT AS total
           FROM (SELECT period, lower(trim(body, ' ')) AS text FROM chats)
           WHERE text <> '' GROUP BY period, text""",
        export_dir,
    )
    actual = estimates.approx_frequent_messages(spark, export_dir).toPandas()
    joined = exact.merge(actual, "outer", ["period", "text"], validate="1:1")
    reported = joined[joined.estimate.notna()]
    unreported = joined[joined.estimate.isna()]

    assert (unreported.n < 0.005 * unreported.total).all() and (
        reported.n >= 0.004 * reported.total
    ).all()
    assert ((reported.estimate - reported.n).abs() <= 0.001 * reported.total).all()
    assert (reported.periodChats == reported.total).all()


def test_frequent_messages_are_detected_when_long_tail_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 2000
    body = (
        F.when(bucket < 10, " 草😀 Lol")
        .when(bucket < 17, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    chats = spark.range(0, 400_000, 1, 3).select(
        F.lit("2022-01").alias("period"), body.alias("body")
    )

    [(_, text, estimate, total)] = collect_sorted_tuples(
        sketches.estimate_frequent_messages(chats)
    )

    assert (text, total) == ("草😀 lol", 400_000)
    assert abs(estimate - 2000) <= 400
