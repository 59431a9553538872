"""Scoring, prediction and clustering queries. Models and metrics are saved to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from chatledger.events import Events
from chatledger.models.membership import impute_membership
from chatledger.models.moderation import score_ban_risk, score_toxicity
from chatledger.models.recommendations import recommend_channels
from chatledger.models.revenue import predict_video_revenue
from chatledger.models.segments import segment_viewers
from chatledger.models.topics import infer_stream_topics
from chatledger.queries.defaults import HELD_OUT_FROM, HELD_OUT_MONTH
from chatledger.workspace import create_scratch_dir


def toxic_chat_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on moderator deletions and score later chats for toxicity or spam."""
    events = Events(spark, data_dir)
    model_dir = create_scratch_dir(spark, "toxicity")
    return score_toxicity(events.chats, events.deletions, HELD_OUT_FROM, model_dir).rows


def ban_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on bans to detect spammers from their behaviour in a stream."""
    events = Events(spark, data_dir)
    model_dir = create_scratch_dir(spark, "ban-risk")
    return score_ban_risk(events.chats, events.bans, HELD_OUT_FROM, model_dir).rows


def impute_outage_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute membership status for outages in which the collector recorded no badges."""
    chats = Events(spark, data_dir).chats
    model_dir = create_scratch_dir(spark, "membership")
    return impute_membership(chats, HELD_OUT_MONTH, model_dir).rows


def video_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict a stream's revenue from its chat activity."""
    events = Events(spark, data_dir)
    model_dir = create_scratch_dir(spark, "revenue")
    return predict_video_revenue(
        events.chats, events.payments, HELD_OUT_FROM, model_dir
    ).rows


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into five segments by activity, viewing breadth and spending."""
    events = Events(spark, data_dir)
    return segment_viewers(
        events.chats, events.payments, create_scratch_dir(spark, "segments")
    )


def channel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new channels to each viewer."""
    chats = Events(spark, data_dir).chats
    model_dir = create_scratch_dir(spark, "recommendations")
    return recommend_channels(chats, HELD_OUT_FROM, model_dir).rows


def chat_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on chat messages and return each stream's topic distribution."""
    return infer_stream_topics(Events(spark, data_dir).chats)
