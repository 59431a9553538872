"""Queries on chat content and activity patterns."""

from pyspark.sql import DataFrame, SparkSession

from chatledger.events import Events
from chatledger.plans import content
from chatledger.plans.normalize import normalize_chats
from chatledger.queries.extraction import EVENTS_SQL, USABLE_CHAT_SQL
from chatledger.sources.export import Export


def script_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience languages per channel and month from the Unicode scripts used in chat."""
    return content.script_mix(Events(spark, data_dir).chats)


SCRIPT_MIX_SQL = rf"""
    WITH {EVENTS_SQL}
    SELECT *, chats / sum(chats) OVER (PARTITION BY channelId, period) AS share
    FROM (SELECT channelId, period,
                 CASE WHEN regexp_matches(body, '[\x{{3040}}-\x{{30FF}}]') THEN 'kana'
                      WHEN regexp_matches(body, '[\x{{AC00}}-\x{{D7A3}}]') THEN 'hangul'
                      WHEN regexp_matches(body, '[\x{{4E00}}-\x{{9FFF}}]') THEN 'han'
                      WHEN regexp_matches(body, '[\x{{0400}}-\x{{04FF}}]') THEN 'cyrillic'
                      WHEN regexp_matches(body, '[A-Za-z]') THEN 'latin' ELSE 'other' END AS script,
                 count(*) AS chats, count(DISTINCT authorChannelId) AS uniqueChatters
          FROM chats GROUP BY ALL)
"""


def custom_emoji_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count custom emoji usage per channel from raw messages, before the emoji are scrubbed."""
    raw_chats = Export(spark, data_dir).read("raw_chats")
    return content.custom_emoji_usage(
        normalize_chats(raw_chats, keep=["message"]).accepted
    )


CUSTOM_EMOJI_USAGE_SQL = rf"""
    SELECT channelId, label, count(*) AS uses, count(DISTINCT chat) AS chats,
           count(DISTINCT authorChannelId) AS users
    FROM (SELECT originChannelId AS channelId, authorChannelId, row_number() OVER () AS chat,
                 unnest(regexp_extract_all(message, '\x{{FFF9}}([^\n]+?)\x{{FFFB}}', 1)) AS label
          FROM raw_chats WHERE {USABLE_CHAT_SQL})
    GROUP BY ALL
"""


def chat_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's top three minutes by chat volume."""
    return content.chat_peaks(Events(spark, data_dir).chats)


CHAT_PEAKS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT videoId, row_number() OVER (stream ORDER BY n DESC, start)::INT AS rank,
           start AS minute, n AS chats,
           n / (sum(n) OVER stream
                / (date_diff('minute', min(start) OVER stream, max(start) OVER stream) + 1)) AS lift
    FROM (SELECT videoId, date_trunc('minute', timestamp) AS start, count(*) AS n
          FROM chats GROUP BY ALL)
    WINDOW stream AS (PARTITION BY videoId) QUALIFY rank <= 3
"""


def superchat_chat_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the chat volume in the minute before and after each superchat."""
    events = Events(spark, data_dir)
    return content.superchat_response(events.superchats, events.chats)


SUPERCHAT_CHAT_RESPONSE_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT s.id, s.videoId, s.timestamp, count(*) FILTER (c.timestamp < s.timestamp) AS chatsBefore,
           count(*) FILTER (c.timestamp >= s.timestamp) AS chatsAfter
    FROM (SELECT DISTINCT id, videoId, timestamp FROM superchats) s
    LEFT JOIN chats c ON c.videoId = s.videoId AND c.timestamp >= s.timestamp - INTERVAL 1 MINUTE
                                               AND c.timestamp < s.timestamp + INTERVAL 1 MINUTE
    GROUP BY s.id, s.videoId, s.timestamp
"""


def copy_paste_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which five or more viewers paste the same long text into one stream."""
    return content.copy_paste_waves(Events(spark, data_dir).chats)


COPY_PASTE_WAVES_SQL = f"""
    WITH {EVENTS_SQL},
    marked AS (
        SELECT *, timestamp > INTERVAL 1 MINUTE + lag(timestamp) OVER (
            PARTITION BY videoId, text ORDER BY timestamp) AS opens
        FROM (SELECT *, lower(trim(body, ' ')) AS text FROM chats) WHERE length(text) >= 20),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY videoId, text ORDER BY timestamp) AS wave
        FROM marked)
    SELECT videoId, text, min(timestamp) AS firstChat, max(timestamp) AS lastChat, count(*) AS chats,
           count(DISTINCT authorChannelId) AS authors
    FROM numbered GROUP BY videoId, text, wave HAVING authors >= 5
"""


def missed_spam_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undeleted messages that are near-duplicates of messages moderators deleted elsewhere."""
    events = Events(spark, data_dir)
    return content.missed_spam_variants(events.chats, events.deletions)
