"""Statistics per channel and month, and per video."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.events import Events
from chatledger.jobs import publication
from chatledger.jobs.incremental import ChatStatsStore
from chatledger.months import Months
from chatledger.operators.joins import union_by_name
from chatledger.plans import statistics
from chatledger.queries.defaults import FIRST_LATE_ID, create_scratch_dataset
from chatledger.queries.extraction import EVENTS_SQL, exclude_late_arrivals
from chatledger.sources.export import Export
from chatledger.workspace import create_scratch_dir


def chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish chat, chatter, member, ban and deletion counts per channel and month."""
    events = Events(spark, data_dir)
    elements_dir = create_scratch_dataset(spark).elements
    return publication.publish_chat_stats(
        events.chats, events.bans, events.deletions, elements_dir
    ).read()


IS_MEMBER_SQL = "membership NOT IN ('non-member', 'unknown')"
CHAT_STATS_SQL = f"""
    WITH {EVENTS_SQL},
    chatted AS (
        SELECT channelId, period, count(*) AS chats, count(*) FILTER ({IS_MEMBER_SQL}) AS memberChats,
               count(DISTINCT authorChannelId) AS uniqueChatters,
               count(DISTINCT authorChannelId) FILTER ({IS_MEMBER_SQL}) AS uniqueMembers
        FROM chats GROUP BY ALL),
    banned AS (
        SELECT channelId, strftime(timestamp, '%Y-%m') AS period, count(DISTINCT authorChannelId) AS n
        FROM bans GROUP BY ALL),
    deleted AS (
        SELECT channelId, strftime(timestamp, '%Y-%m') AS period, count(DISTINCT id) AS n
        FROM deletions WHERE NOT retracted GROUP BY ALL)
    SELECT chatted.*, coalesce(banned.n, 0) AS bannedChatters, coalesce(deleted.n, 0) AS deletedChats
    FROM chatted LEFT JOIN banned USING (channelId, period) LEFT JOIN deleted USING (channelId, period)
"""


def superchat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish payment and payer counts, yen revenue and message lengths per channel and month."""
    payments = Events(spark, data_dir).payments
    folders = create_scratch_dataset(spark)
    return publication.publish_superchat_stats(
        payments, folders.elements, folders.reports
    ).read()


SUPERCHAT_STATS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT channelId, period, count(*) AS superChats,
           count(DISTINCT authorChannelId) AS uniqueSuperChatters,
           coalesce(sum(amountJPY), 0)::BIGINT AS totalSC,
           coalesce(trunc(avg(amountJPY)), 0)::BIGINT AS averageSC,
           coalesce(sum(length(body)), 0)::BIGINT AS totalMessageLength,
           coalesce(trunc(avg(length(body))), 0)::BIGINT AS averageMessageLength,
           first(currency ORDER BY sameCurrency DESC, currency) AS mostFrequentCurrency,
           first(color ORDER BY sameColor DESC, color) AS mostFrequentColor
    FROM (SELECT *, count(currency) OVER (PARTITION BY channelId, period, currency) AS sameCurrency,
                 count(color) OVER (PARTITION BY channelId, period, color) AS sameColor
          FROM payments)
    GROUP BY ALL
"""


def combined_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published chat and superchat statistics on channel and month."""
    elements = publication.publish_statistics(
        Events(spark, data_dir), create_scratch_dataset(spark)
    )
    return statistics.combined_stats(
        elements["chat_stats"].read(), elements["superchat_stats"].read()
    )


COMBINED_STATS_SQL = f"""
    SELECT * FROM ({CHAT_STATS_SQL}) LEFT JOIN ({SUPERCHAT_STATS_SQL}) USING (channelId, period)
"""


def append_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statistics for 2021, append those for 2022, and return the union of both statistics tables."""
    events = Events(spark, data_dir)
    folders = create_scratch_dataset(spark)
    publication.publish_statistics(events, folders, Months("2021-*"))
    elements = publication.publish_statistics(
        events, folders, Months("2022-*"), append_only=True
    )

    def read_stats(
        name: str, message_count_col: str, viewer_count_col: str, extra_col: str
    ) -> DataFrame:
        metric_cols = (
            F.col(message_count_col).alias("messages"),
            F.col(viewer_count_col).alias("people"),
            extra_col,
        )
        return (
            elements[name]
            .read()
            .select(F.lit(name).alias("tableName"), "channelId", "period", *metric_cols)
        )

    return union_by_name(
        [
            read_stats("chat_stats", "chats", "uniqueChatters", "deletedChats"),
            read_stats(
                "superchat_stats", "superChats", "uniqueSuperChatters", "totalSC"
            ),
        ]
    )


APPEND_MONTHLY_STATS_SQL = f"""
    SELECT * FROM (
        SELECT 'chat_stats' AS tableName, channelId, period, chats AS messages,
               uniqueChatters AS people, deletedChats, NULL::BIGINT AS totalSC
        FROM ({CHAT_STATS_SQL})
        UNION ALL
        SELECT 'superchat_stats', channelId, period, superChats, uniqueSuperChatters, NULL, totalSC
        FROM ({SUPERCHAT_STATS_SQL}))
    WHERE period[:4] IN ('2021', '2022')
"""


def upsert_late_chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert chat statistics from new and late events, and label rows as inserted, updated or unchanged."""
    store = ChatStatsStore(spark, create_scratch_dir(spark, "store"))
    store.add(Export(spark, data_dir, before_id=FIRST_LATE_ID), load=0)
    store.add(Export(spark, data_dir, from_id=FIRST_LATE_ID), load=1)
    return store.changes(load=1)


UPSERT_LATE_CHAT_STATS_SQL = f"""
    SELECT later.*, CASE WHEN earlier.chats IS NULL THEN 'inserted'
                         WHEN earlier = later THEN 'unchanged' ELSE 'updated' END AS change
    FROM ({CHAT_STATS_SQL}) later
    LEFT JOIN ({exclude_late_arrivals(CHAT_STATS_SQL)}) earlier USING (channelId, period)
"""


def video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's chat time range and its audience, revenue and moderation metrics."""
    events = Events(spark, data_dir)
    return statistics.video_stats(
        events.chats, events.payments, events.bans, events.deletions
    )


VIDEO_STATS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT channelId, videoId, min(chatAt) AS firstChat, max(chatAt) AS lastChat,
           count(chatAt) AS chats, count(DISTINCT chatter) AS uniqueChatters,
           count(payer) AS superChats, coalesce(sum(amountJPY), 0)::BIGINT AS totalSC,
           count(DISTINCT banned) AS bannedChatters,
           count(DISTINCT id) FILTER (NOT retracted) AS deletedChats
    FROM (SELECT channelId, videoId, timestamp AS chatAt, authorChannelId AS chatter FROM chats
          UNION ALL BY NAME
          SELECT channelId, videoId, authorChannelId AS payer, amountJPY FROM payments
          UNION ALL BY NAME SELECT channelId, videoId, authorChannelId AS banned FROM bans
          UNION ALL BY NAME SELECT channelId, videoId, id, retracted FROM deletions)
    GROUP BY ALL
"""
