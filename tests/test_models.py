"""Tests for model output rows, holdout performance and absence of label leakage."""

import itertools
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chatledger.events import Events
from chatledger.functions.times import utc_timestamp
from chatledger.models.membership import impute_membership
from chatledger.models.moderation import score_ban_risk, score_toxicity
from chatledger.models.recommendations import recommend_channels
from chatledger.models.revenue import predict_video_revenue
from chatledger.models.segments import segment_viewers
from chatledger.models.topics import infer_stream_topics
from chatledger.models.training import area_under_roc
from chatledger.models.training import area_under_roc, load_model
from chatledger.queries import models
from chatledger.queries.defaults import HELD_OUT_FROM, HELD_OUT_MONTH
from chatledger.queries.moderation import FLAG_BANNED_CHATS_SQL, FLAG_DELETED_CHATS_SQL
from tests.builders import (
    at,
    chat,
    deletion,
    create_df,
    collect_sorted_tuples,
    write_export,
)
from tests.comparison import assert_matches_sql, run_sql_to_pandas


@pytest.fixture(scope="module")
def events(spark, sample_dir) -> Events:
    return Events(spark, sample_dir)


def compute_pairwise_auc(scored: pd.DataFrame) -> float:
    positives, negatives = (
        scored.score[scored.label.eq(label)].to_numpy() for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def assert_same_scores(
    left: pd.DataFrame, right: pd.DataFrame, keys: list[str], score_col: str
) -> None:
    aligned_scores = [pdf.sort_values(keys)[score_col] for pdf in (left, right)]
    np.testing.assert_allclose(*aligned_scores, rtol=1e-5)


def test_area_under_roc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 0.7)]
    assert (
        area_under_roc(create_df(spark, "label boolean, score double", rows)) == 0.875
    )


def test_toxicity_model_meets_min_auc_without_leakage(events, sample_dir, tmp_path):
    scored_df, metrics = score_toxicity(
        events.chats, events.deletions, HELD_OUT_FROM, tmp_path / "a"
    )
    train_deletions_df = events.deletions.join(scored_df, "id", "left_anti")
    rescored_df = score_toxicity(
        events.chats, train_deletions_df, HELD_OUT_FROM, tmp_path / "b"
    ).rows
    expected_sql = f"""
        SELECT id, bool_or(deleted_by_mod) AS label FROM ({FLAG_DELETED_CHATS_SQL})
        GROUP BY id HAVING min(timestamp) >= '{HELD_OUT_FROM}'"""

    assert_matches_sql(scored_df.drop("score"), expected_sql, sample_dir)
    assert metrics["areaUnderROC"] == pytest.approx(
        compute_pairwise_auc(scored_df.toPandas()), abs=1e-9
    )
    assert metrics["areaUnderROC"] >= 0.75
    assert_same_scores(scored_df.toPandas(), rescored_df.toPandas(), ["id"], "score")


def test_saved_toxicity_model_scores_raw_text(spark, tmp_path):
    # Synthetic messages: one spam and one benign.
    chats = [
        chat(id=f"{text}{n}", message=text)
        for text in ("buy coins", "nice song")
        for n in range(20)
    ]
    deletions = [deletion(spam["id"]) for spam in chats[:20]]
    train_events = Events(
        spark,
        write_export(tmp_path / "export", raw_chats=chats, raw_deletions=deletions),
    )
    score_toxicity(train_events.chats, train_events.deletions, HELD_OUT_FROM, tmp_path)

    texts_df = create_df(spark, "body string", [("BUYCOINS",), ("such a nice song",)])
    assert collect_sorted_tuples(
        load_model(tmp_path).transform(texts_df), "body", "prediction"
    ) == [
        ("BUYCOINS", 1.0),
        ("such a nice song", 0.0),
    ]


def test_ban_risk_model_meets_min_auc_without_leakage(events, sample_dir, tmp_path):
    keys = ["authorChannelId", "videoId"]
    scored_df = score_ban_risk(
        events.chats, events.bans, HELD_OUT_FROM, tmp_path / "a"
    ).rows
    train_bans_df = events.bans.join(scored_df, keys, "left_anti")
    rescored_df = score_ban_risk(
        events.chats, train_bans_df, HELD_OUT_FROM, tmp_path / "b"
    ).rows
    expected_sql = f"""
        SELECT authorChannelId, videoId, count(*) AS chats, banned AS label
        FROM ({FLAG_BANNED_CHATS_SQL}) GROUP BY ALL HAVING min(timestamp) >= '{HELD_OUT_FROM}'"""

    assert_matches_sql(scored_df.drop("score"), expected_sql, sample_dir)
    assert compute_pairwise_auc(scored_df.toPandas()) >= 0.7
    assert_same_scores(scored_df.toPandas(), rescored_df.toPandas(), keys, "score")


def test_membership_imputation_meets_min_auc_without_leakage(
    events, sample_dir, tmp_path
):
    keys = ["kind", "authorChannelId", "channelId", "period"]
    scored = impute_membership(
        events.chats, HELD_OUT_MONTH, tmp_path / "a"
    ).rows.toPandas()
    altered_membership = F.when(F.col("period") == HELD_OUT_MONTH, "new").otherwise(
        F.col("membership")
    )
    rerun = impute_membership(
        events.chats.withColumn("membership", altered_membership),
        HELD_OUT_MONTH,
        tmp_path / "b",
    )
    expected = run_sql_to_pandas(
        f"""SELECT if(membership = 'unknown', 'outage', 'check') AS kind, authorChannelId, channelId,
                   period, bool_or(nullif(membership, 'unknown') <> 'non-member') AS label
            FROM chats WHERE kind = 'outage' OR period = '{HELD_OUT_MONTH}' GROUP BY ALL ORDER BY ALL""",
        sample_dir,
    )

    pd.testing.assert_frame_equal(
        scored.sort_values(keys, ignore_index=True).drop(columns="score"), expected
    )
    assert scored.score.between(0, 1).all() and compute_pairwise_auc(scored) >= 0.7
    assert_same_scores(scored, rerun.rows.toPandas(), keys, "score")


def test_video_revenue_model_beats_baseline_without_leakage(
    events, sample_dir, tmp_path
):
    scored_df, metrics = predict_video_revenue(
        events.chats, events.payments, HELD_OUT_FROM, tmp_path / "a"
    )
    train_payments_df = events.payments.join(
        scored_df.select("videoId"), "videoId", "left_anti"
    )
    rescored_df = predict_video_revenue(
        events.chats, train_payments_df, HELD_OUT_FROM, tmp_path / "b"
    ).rows
    videos = run_sql_to_pandas(
        f"""SELECT videoId, min(timestamp) >= '{HELD_OUT_FROM}' AS later,
                   (SELECT coalesce(sum(amountJPY), 0)::BIGINT FROM payments p
                    WHERE p.videoId = chats.videoId AND amountJPY > 0) AS totalSC
            FROM chats GROUP BY videoId HAVING min(timestamp) >= '2021-03-16' ORDER BY videoId""",
        sample_dir,
    )
    predictions = scored_df.toPandas().sort_values("videoId")
    log_revenue = np.log1p(predictions.totalSC)
    mse = ((np.log1p(predictions.predictedSC) - log_revenue) ** 2).mean()
    baseline_mse = (
        (np.log1p(videos.totalSC[~videos.later]).mean() - log_revenue) ** 2
    ).mean()

    assert list(predictions.videoId) == list(videos.videoId[videos.later])
    assert list(predictions.totalSC) == list(videos.totalSC[videos.later])
    assert metrics == pytest.approx(
        {"meanSquaredError": mse, "baselineMeanSquaredError": baseline_mse}
    )
    assert mse <= 0.95 * baseline_mse
    assert_same_scores(predictions, rescored_df.toPandas(), ["videoId"], "predictedSC")


def test_viewer_segments_are_compact_and_match_report(spark, events, tmp_path):
    viewers = segment_viewers(events.chats, events.payments, tmp_path).toPandas()
    log_features = np.log1p(viewers[["chats", "channels", "totalSC"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled_features.groupby(viewers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_distances = squared_distances[np.arange(len(viewers)), viewers.segment]
    report_df = spark.read.csv(
        str(tmp_path / "segments.csv"), header=True, inferSchema=True
    )

    assert (
        viewers.authorChannelId.is_unique
        and viewers.chats.sum() == events.chats.count()
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances <= squared_distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    assert (
        dict(collect_sorted_tuples(report_df, "segment", "viewers"))
        == viewers.segment.value_counts().to_dict()
    )


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    events, sample_dir, tmp_path
):
    scored_df, metrics = recommend_channels(events.chats, HELD_OUT_FROM, tmp_path / "a")
    train_chats_df = events.chats.where(
        F.col("timestamp") < utc_timestamp(HELD_OUT_FROM)
    )
    rescored_df = recommend_channels(train_chats_df, HELD_OUT_FROM, tmp_path / "b").rows
    visits = run_sql_to_pandas(
        f"SELECT DISTINCT authorChannelId, channelId, timestamp < '{HELD_OUT_FROM}' AS past FROM chats",
        sample_dir,
    )
    train_channels = visits[visits.past].groupby("authorChannelId").channelId.agg(set)
    holdout_channels = (
        visits[~visits.past].groupby("authorChannelId").channelId.agg(set)
    )
    viewer_counts = visits[visits.past].channelId.value_counts()
    popular_channels = sorted(
        viewer_counts.index, key=lambda channel: (-viewer_counts[channel], channel)
    )
    recs_by_viewer = (
        scored_df.toPandas().sort_values("rank").groupby("authorChannelId").agg(list)
    )
    hits = []
    for viewer, recs in recs_by_viewer.iterrows():
        eligible = [
            channel
            for channel in popular_channels
            if channel not in train_channels[viewer]
        ]
        assert recs["rank"] == [1, 2, 3, 4, 5] and recs.score == sorted(
            recs.score, reverse=True
        )
        assert len(set(recs.channelId) & set(eligible)) == 5
        if relevant := holdout_channels.get(viewer, set()) & set(eligible):
            hits.append(
                [
                    bool(relevant & set(recs.channelId)),
                    bool(relevant & set(eligible[:5])),
                ]
            )

    assert list(recs_by_viewer.index) == list(train_channels.index)
    assert list(metrics.values()) == pytest.approx([len(hits), *np.mean(hits, axis=0)])
    assert metrics["hitRate"] > metrics["popularityHitRate"]
    assert_same_scores(
        scored_df.toPandas(),
        rescored_df.toPandas(),
        ["authorChannelId", "rank"],
        "score",
    )


def test_topics_separate_streams_with_different_subjects(spark):
    # Synthetic chat messages, one per subject.
    subjects = {
        "game": "boss level jump sword http://a.example/x",
        "song": "歌声が素敵です",
    }
    rows = [
        (f"{name}{n}", body)
        for name, body in subjects.items()
        for n in range(30)
        for _ in range(7)
    ]
    chats_df = create_df(
        spark,
        "videoId string, body string",
        [*rows, ("silent", ""), ("silent", "😀 1")],
    )

    topic_weights = infer_stream_topics(chats_df, topics=2).toPandas()
    dominant_terms = (
        topic_weights[topic_weights.weight > 0.9].set_index("videoId").topTerms
    )

    np.testing.assert_allclose(topic_weights.groupby("videoId").weight.sum(), 1)
    assert list(topic_weights.weight[topic_weights.videoId == "silent"]) == [0.5, 0.5]
    assert len(dominant_terms) == 60 and "example" not in " ".join(dominant_terms)
    for video_id, terms in dominant_terms.items():
        assert terms.split()[0] in subjects[video_id[:4]]


def test_topics_separate_streams_that_differ_only_in_rare_words(spark):
    # Synthetic vocabulary: 2,200 shared words, plus 1,000 per group, of which each stream samples 500.
    words = ["".join(letters) for letters in itertools.product("abcdefghij", repeat=4)]
    rare_words = {"a": words[2200:3200], "b": words[3200:4200]}
    rows = [
        (f"{group}{n}", " ".join(words[:2200]))
        for group in rare_words
        for n in range(12)
    ]
    rows += [
        (f"{group}{n}", " ".join(random.Random(n).sample(rare_words[group], 500)))
        for group in rare_words
        for n in range(12)
    ] * 16

    topic_weights = infer_stream_topics(
        create_df(spark, "videoId string, body string", rows), topics=2
    ).toPandas()

    dominant_topics = topic_weights.loc[
        topic_weights.groupby("videoId").weight.idxmax()
    ]
    assert (
        len(set(zip(dominant_topics.videoId.str[0], dominant_topics.topic)))
        == dominant_topics.topic.nunique()
        == 2
    )


def test_area_under_roc_distinguishes_near_equal_scores(spark):
    df = create_df(
        spark,
        "label boolean, score double",
        [(False, 1e-9), (True, 2e-9), (False, 2e-9), (None, 1.0)],
    )
    assert area_under_roc(df) == 0.75 and area_under_roc(df.where("NOT label")) is None


def test_models_return_unique_keys_and_finite_values_on_edge_cases(spark, awkward_dir):
    keys_by_query = {
        models.toxic_chat_classifier: ["id"],
        models.ban_risk_model: ["authorChannelId", "videoId"],
        models.impute_outage_membership: [
            "kind",
            "authorChannelId",
            "channelId",
            "period",
        ],
        models.video_revenue_model: ["videoId"],
        models.viewer_segments: ["authorChannelId"],
        models.channel_recommendations: ["authorChannelId", "channelId"],
        models.chat_topics: ["videoId", "topic"],
    }
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda query: query(spark, awkward_dir).toPandas(), keys_by_query
        )

    for result, keys in zip(results, keys_by_query.values()):
        assert len(result) and not result.duplicated(keys).any()
        assert np.isfinite(result.select_dtypes("number")).all(axis=None)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (models.toxic_chat_classifier, 1),
        (models.ban_risk_model, 1),
        (models.impute_outage_membership, 1),
        (models.video_revenue_model, 1),
        (models.viewer_segments, 1),
        (models.channel_recommendations, 0),
        (models.chat_topics, 0),
    ],
)
def test_models_handle_insufficient_training_data(spark, tmp_path, query, rows):
    holdout_chat = chat(timestamp=at(HELD_OUT_FROM), message="", membership="unknown")
    result_df = query(
        spark, write_export(tmp_path, raw_chats=[holdout_chat, chat(id=None)])
    )
    assert result_df.drop("label").dropna().count() == rows
