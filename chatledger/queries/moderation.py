"""Moderation queries on bans and deletions."""

from pyspark.sql import DataFrame, SparkSession

from chatledger.events import Events
from chatledger.plans import moderation
from chatledger.queries.extraction import EVENTS_SQL


def flag_deleted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag chats deleted by a moderator."""
    events = Events(spark, data_dir)
    return moderation.flag_deleted(events.chats, events.deletions)


FLAG_DELETED_CHATS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT *, id IN (SELECT id FROM deletions WHERE NOT retracted) AS deleted_by_mod FROM chats
"""


def flag_banned_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag chats whose author was banned in the same video."""
    events = Events(spark, data_dir)
    return moderation.flag_banned(events.chats, events.bans)


FLAG_BANNED_CHATS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT *, EXISTS (FROM bans b WHERE b.authorChannelId = c.authorChannelId
                                    AND b.videoId = c.videoId) AS banned
    FROM chats c
"""


def first_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bans logged by multiple moderators, keeping the earliest per viewer and video."""
    return moderation.first_bans(Events(spark, data_dir).bans)


FIRST_BANS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT *, count(*) OVER (PARTITION BY authorChannelId, videoId) AS logged FROM bans
    QUALIFY row_number() OVER (
        PARTITION BY authorChannelId, videoId ORDER BY timestamp NULLS LAST, channelId) = 1
"""


def first_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deletions logged by multiple moderators, keeping the earliest per chat."""
    return moderation.first_deletions(Events(spark, data_dir).deletions)


FIRST_DELETIONS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT *, count(*) OVER (PARTITION BY id) AS logged FROM deletions
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY timestamp NULLS LAST, retracted NULLS LAST, videoId, channelId) = 1
"""


def deletion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p90 and maximum moderator deletion latency per channel."""
    events = Events(spark, data_dir)
    return moderation.deletion_latency(events.chats, events.deletions)


DELETION_LATENCY_SQL = f"""
    WITH {EVENTS_SQL},
    delays AS (
        SELECT c.channelId, id, epoch_ms(min(d.timestamp)) - epoch_ms(min(c.timestamp)) AS delay
        FROM chats c JOIN deletions d USING (id)
        WHERE NOT retracted AND d.timestamp IS NOT NULL GROUP BY ALL)
    SELECT channelId, n AS deletedChats, ordered[(n + 1) // 2] AS medianMs,
           ordered[(9 * n + 9) // 10] AS p90Ms, ordered[n] AS maxMs
    FROM (SELECT channelId, count(*) AS n, list(delay ORDER BY delay) AS ordered
          FROM delays GROUP BY ALL)
"""


def ban_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each banned viewer's last three chats before the ban."""
    events = Events(spark, data_dir)
    return moderation.ban_context(events.chats, events.bans)


BAN_CONTEXT_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT authorChannelId, videoId,
           row_number() OVER (PARTITION BY authorChannelId, videoId
                              ORDER BY timestamp DESC, id, body)::INT AS recency,
           bannedAt, timestamp, id, body
    FROM (SELECT DISTINCT authorChannelId, videoId, timestamp, id, body FROM chats)
    JOIN (SELECT authorChannelId, videoId, min(timestamp) AS bannedAt FROM bans GROUP BY ALL)
         USING (authorChannelId, videoId)
    WHERE timestamp <= bannedAt QUALIFY recency <= 3
"""


def ban_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify bans as timeouts or likely permanent from later chat activity; identify repeat offenders."""
    events = Events(spark, data_dir)
    return moderation.ban_outcomes(events.chats, events.bans)


BAN_OUTCOMES_SQL = f"""
    WITH {EVENTS_SQL},
    banned AS (
        SELECT authorChannelId, channelId, count(DISTINCT videoId) AS bannedVideos,
               max(timestamp) AS lastBan
        FROM bans WHERE timestamp IS NOT NULL GROUP BY ALL)
    SELECT *, if(returnedAt IS NULL, 'silent', 'timeout') AS outcome,
           count(*) OVER (PARTITION BY authorChannelId) AS bannedChannels
    FROM (SELECT banned.*, min(timestamp) FILTER (timestamp > lastBan) AS returnedAt
          FROM banned LEFT JOIN chats USING (authorChannelId, channelId) GROUP BY ALL)
"""


def moderated_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms most associated with deletion, as candidates for a blocklist."""
    events = Events(spark, data_dir)
    return moderation.moderated_terms(events.chats, events.deletions)


MODERATED_TERMS_SQL = rf"""
    WITH flagged AS ({FLAG_DELETED_CHATS_SQL}),
    totals AS (
        SELECT count(*) FILTER (deleted_by_mod) AS allDeleted,
               count(*) FILTER (NOT deleted_by_mod) AS allKept
        FROM flagged),
    counts AS (
        SELECT term, count(*) FILTER (deleted_by_mod) AS d, count(*) FILTER (NOT deleted_by_mod) AS k
        FROM (SELECT unnest(list_distinct(regexp_split_to_array(lower(body), '[ \t\n\r]'))) AS term,
                     deleted_by_mod
              FROM flagged)
        WHERE term <> '' GROUP BY ALL)
    SELECT term, d AS deletedChats, k AS keptChats,
           ((d + 0.5) / (allDeleted - d + 0.5)) / ((k + 0.5) / (allKept - k + 0.5)) AS oddsRatio
    FROM counts, totals WHERE d >= 3
"""
