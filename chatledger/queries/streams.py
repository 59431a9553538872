"""Streaming queries that replay an export in three batches, restarting the job between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatledger.functions.times import DAY
from chatledger.plans.standard import PrivacyConfig
from chatledger.queries.defaults import TEST_SALT, create_scratch_dataset
from chatledger.queries.editions import PUBLISH_STANDARD_SUPERCHATS_SQL
from chatledger.queries.extraction import EVENTS_SQL, EXTRACT_CHATS_SQL
from chatledger.queries.statistics import (
    CHAT_STATS_SQL,
    IS_MEMBER_SQL,
    SUPERCHAT_STATS_SQL,
)
from chatledger.sources.editions import complete_edition, standard_edition
from chatledger.sources.export import Export
from chatledger.streaming.activity import LiveChatRate, LiveMemberships, LiveSessions
from chatledger.streaming.inbox import replay
from chatledger.streaming.ingest import ingest, ingest_and_publish
from chatledger.streaming.moderation import LiveDeletedChats, LiveFloodAlerts
from chatledger.streaming.statistics import LiveChatStats, LiveSuperchatStats
from chatledger.workspace import create_scratch_dir

# Daily partitions suit live micro-batches, but would create many small files here, where each batch spans months.
_PARTITION_WIDTH_MS = 30 * DAY


def stream_ingest_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise incoming chats into the monthly Complete table without reprocessing historical data."""
    folders = create_scratch_dataset(spark)
    replay(
        Export(spark, data_dir),
        ["chats"],
        partial(ingest, folders=folders, collection="chats"),
    )
    return complete_edition(spark, folders.complete)["chats"].read()


STREAM_INGEST_CHATS_SQL = EXTRACT_CHATS_SQL


def stream_dedupe_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming chats by ID, since the collector delivers some of them twice."""
    folders = create_scratch_dataset(spark)
    job = partial(ingest, folders=folders, collection="chats", unique_ids=True)
    replay(Export(spark, data_dir), ["chats"], job)
    return complete_edition(spark, folders.complete)["chats"].read()


def stream_publish_superchats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream superchats into the Complete and Standard editions, and return the public Standard table."""
    folders = create_scratch_dataset(spark)
    privacy = PrivacyConfig(TEST_SALT)
    job = partial(
        ingest_and_publish, folders=folders, collection="superchats", privacy=privacy
    )
    replay(Export(spark, data_dir), ["superchats"], job)
    return standard_edition(spark, folders.standard)["superchats"].read()


STREAM_PUBLISH_SUPERCHATS_SQL = PUBLISH_STANDARD_SUPERCHATS_SQL


def stream_chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly chat statistics from streams of chats, bans and deletions."""
    stats = LiveChatStats(spark, create_scratch_dir(spark, "chat-stats"))
    replay(Export(spark, data_dir), ["chats", "bans", "deletions"], stats.start)
    return stats.read()


STREAM_CHAT_STATS_SQL = CHAT_STATS_SQL


def stream_superchat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly revenue statistics from a stream of superchats."""
    stats = LiveSuperchatStats(spark, create_scratch_dir(spark, "superchat-stats"))
    replay(Export(spark, data_dir), ["superchats"], stats.start)
    return stats.read()


STREAM_SUPERCHAT_STATS_SQL = SUPERCHAT_STATS_SQL


def stream_chat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's chat rate over five-minute windows that slide every minute."""
    rates = LiveChatRate(spark, create_scratch_dir(spark, "chat-rate"))
    replay(Export(spark, data_dir), ["chats"], rates.start)
    return rates.read()


STREAM_CHAT_RATE_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT videoId, date_trunc('minute', timestamp) - to_minutes(back) AS spanStart,
           count(*) AS chats, count(*) FILTER ({IS_MEMBER_SQL}) AS memberChats
    FROM (SELECT *, unnest(range(5)) AS back FROM chats) GROUP BY ALL
"""


def stream_viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming chats into sessions per viewer and channel, using a 30-minute inactivity gap."""
    sessions = LiveSessions(
        spark, create_scratch_dir(spark, "sessions"), partition=_PARTITION_WIDTH_MS
    )
    replay(Export(spark, data_dir), ["chats"], sessions.start)
    return sessions.read()


STREAM_VIEWER_SESSIONS_SQL = f"""
    WITH {EVENTS_SQL},
    marked AS (
        SELECT *, timestamp > INTERVAL 30 MINUTE + lag(timestamp) OVER (
            PARTITION BY authorChannelId, channelId ORDER BY timestamp) AS opens
        FROM chats),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (
            PARTITION BY authorChannelId, channelId ORDER BY timestamp) AS visit
        FROM marked)
    SELECT authorChannelId, channelId, min(timestamp) AS firstChat, max(timestamp) AS lastChat,
           count(*) AS chats
    FROM numbered GROUP BY authorChannelId, channelId, visit
"""


def stream_membership_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each viewer's latest known membership per channel."""
    memberships = LiveMemberships(spark, create_scratch_dir(spark, "memberships"))
    replay(Export(spark, data_dir), ["chats"], memberships.start)
    return memberships.read()


STREAM_MEMBERSHIP_STATE_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT authorChannelId, channelId,
           first(membership ORDER BY timestamp DESC, id DESC, membership DESC) AS membership,
           max(timestamp) AS lastSeen, min(timestamp) FILTER ({IS_MEMBER_SQL}) AS firstMemberAt
    FROM chats WHERE membership <> 'unknown' GROUP BY authorChannelId, channelId
"""


def stream_deleted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stream of moderator deletions to the chat stream on chat ID."""
    deleted_chats = LiveDeletedChats(
        spark, create_scratch_dir(spark, "deleted-chats"), partition=_PARTITION_WIDTH_MS
    )
    replay(Export(spark, data_dir), ["chats", "deletions"], deleted_chats.start)
    return deleted_chats.read()


STREAM_DELETED_CHATS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT DISTINCT id, c.timestamp, authorChannelId, c.videoId, c.channelId, body,
           d.timestamp AS deletedAt
    FROM chats c JOIN deletions d USING (id)
    WHERE NOT retracted
      AND d.timestamp BETWEEN c.timestamp - INTERVAL 1 MINUTE AND c.timestamp + INTERVAL 1 HOUR
"""


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a viewer posts the same text five times within a minute."""
    alerts = LiveFloodAlerts(
        spark, create_scratch_dir(spark, "floods"), partition=_PARTITION_WIDTH_MS
    )
    replay(Export(spark, data_dir), ["chats"], alerts.start)
    return alerts.read()


STREAM_FLOOD_ALERTS_SQL = f"""
    WITH {EVENTS_SQL},
    posts AS (
        SELECT DISTINCT authorChannelId, videoId, lower(trim(body, ' ')) AS text, id, timestamp
        FROM chats WHERE text <> '')
    SELECT authorChannelId, videoId, text, min(moment) AS alertAt
    FROM (SELECT authorChannelId, videoId, text, a.timestamp AS moment
          FROM posts a JOIN posts b USING (authorChannelId, videoId, text)
          WHERE b.timestamp BETWEEN a.timestamp - INTERVAL 1 MINUTE AND a.timestamp
          GROUP BY ALL HAVING count(DISTINCT b.id) >= 5)
    GROUP BY ALL
"""
