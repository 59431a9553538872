"""Channel recommendations from chat activity (item-to-item collaborative filtering)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions.times import utc_timestamp
from chatledger.models.training import ModelResult
from chatledger.operators.joins import lookup_join, union_by_name, semi_join
from chatledger.operators.overlap import count_shared_members
from chatledger.operators.ranking import top_k
from chatledger.plans.audience import VIEWER, main_channel
from chatledger.plans.moderation import VIEWER_CHANNEL_KEYS
from chatledger.sources.reports import report_metrics
from chatledger.workspace import materialize


def recommend_channels(
    chats: DataFrame, holdout_start: str, output_dir: str, k: int = 5
) -> ModelResult:
    """Recommend the top ``k`` channels that each viewer had not chatted on before ``holdout_start``.

    A channel's score is the fraction of the audience of the viewer's main channel that also chats there,
    or its share of all visits if that is higher. Held-out chats are only used to report the hit rate
    against a popularity baseline.
    """
    visits = materialize(
        chats.groupBy(*VIEWER_CHANNEL_KEYS).agg(
            F.count_if(F.col("timestamp") < utc_timestamp(holdout_start)).alias("chats")
        )
    )
    history = visits.filter(F.col("chats") > 0)
    popularity = materialize(_rank_by_popularity(history))
    candidates = materialize(
        _generate_candidates(history, _compute_affinities(history), popularity, k)
    )
    recommended = top_k(candidates, [VIEWER], [F.desc("score"), "channelId"], k)
    baseline = top_k(candidates, [VIEWER], [F.asc_nulls_last("place")], k)

    test_visits = semi_join(
        visits.filter(F.col("chats") == 0), popularity, ["channelId"]
    )
    metrics = _compute_hit_rates(
        semi_join(test_visits, history, [VIEWER]), recommended, baseline
    )
    report_metrics(chats.sparkSession, metrics, output_dir)
    return ModelResult(
        recommended.select(VIEWER, "rank", "channelId", "score"), metrics
    )


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    # These unpartitioned windows process only one row per channel.
    rank_window = Window.orderBy(F.desc("count"), "channelId")
    return (
        history.groupBy("channelId")
        .count()
        .select(
            "channelId",
            F.row_number().over(rank_window).cast("bigint").alias("place"),
            (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("score"),
        )
    )


def _compute_affinities(history: DataFrame) -> DataFrame:
    """For each ``main`` channel, rank the other channels by the fraction of its audience they share."""
    directed_pairs = [
        F.struct(
            F.col(source_col).alias("main"),
            F.col(target_col).alias("channelId"),
            (F.col("shared") / F.col(size_col)).alias("score"),
        )
        for source_col, target_col, size_col in (
            ("a", "b", "sizeA"),
            ("b", "a", "sizeB"),
        )
    ]
    rank_window = Window.partitionBy("main").orderBy(F.desc("score"), "channelId")
    related = count_shared_members(history, "channelId", VIEWER).select(
        F.inline(F.array(*directed_pairs))
    )
    return related.withColumn("place", F.row_number().over(rank_window).cast("bigint"))


def _generate_candidates(
    history: DataFrame, affinities: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Generate unseen channels guaranteed to include each viewer's top ``k``, without scoring every pair.

    For a viewer with n visited channels, the top k unseen ones are within the first n + k of either ranking.
    """
    viewer_ranks = (
        history.groupBy(VIEWER)
        .agg(main_channel().alias("main"), F.count("*").alias("known"))
        .select(
            VIEWER,
            "main",
            F.explode(F.sequence(F.lit(1), F.col("known") + k)).alias("place"),
        )
    )
    affinity_candidates = lookup_join(
        viewer_ranks, affinities, ["main", "place"], "inner"
    ).drop("place")
    popularity_candidates = lookup_join(viewer_ranks, popularity, ["place"], "inner")
    return (
        union_by_name([affinity_candidates, popularity_candidates, history])
        .groupBy(*VIEWER_CHANNEL_KEYS)
        .agg(
            F.max("score").alias("score"),
            F.min("place").alias("place"),
            F.sum("chats").alias("chats"),
        )
        .filter(F.col("chats").isNull())
        .drop("chats")
    )


def _compute_hit_rates(
    test_visits: DataFrame, recommended: DataFrame, baseline: DataFrame
) -> dict:
    recs_by_metric = {"hitRate": recommended, "popularityHitRate": baseline}
    for name, recs in recs_by_metric.items():
        hit_flags = recs.select(*VIEWER_CHANNEL_KEYS, F.lit(1.0).alias(name))
        test_visits = test_visits.join(hit_flags, VIEWER_CHANNEL_KEYS, "left")
    hits = (
        test_visits.fillna(0.0)
        .groupBy(VIEWER)
        .agg(*[F.max(name).alias(name) for name in recs_by_metric])
    )
    rates = [F.avg(name).alias(name) for name in recs_by_metric]
    return hits.agg(F.count("*").alias("testViewers"), *rates).first().asDict()
