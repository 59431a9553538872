"""Viewer and audience queries."""

from pyspark.sql import DataFrame, SparkSession

from chatledger.events import Events
from chatledger.plans import audience
from chatledger.queries.channels import BUILD_CHANNEL_INDEX_SQL
from chatledger.queries.extraction import EVENTS_SQL
from chatledger.queries.statistics import IS_MEMBER_SQL


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each channel's chat activity by weekday and hour."""
    return audience.activity_by_hour(Events(spark, data_dir).chats)


ACTIVITY_BY_HOUR_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT *, chats / sum(chats) OVER (PARTITION BY channelId) AS share
    FROM (SELECT channelId, isodow(timestamp)::INT AS weekday, hour(timestamp)::INT AS hour,
                 count(*) AS chats, count(DISTINCT authorChannelId) AS uniqueChatters
          FROM chats GROUP BY ALL)
"""


def affiliation_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's distinct chatters per group, per affiliation and overall."""
    events = Events(spark, data_dir)
    return audience.affiliation_audience(events.chats, events.channels)


AFFILIATION_AUDIENCE_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT CASE grouping(a, g) WHEN 0 THEN 'group' WHEN 1 THEN 'affiliation' ELSE 'all' END AS level,
           period, coalesce(a, '*') AS affiliation, coalesce(g, '*') AS "group", count(*) AS chats,
           count(DISTINCT authorChannelId) AS uniqueChatters,
           count(DISTINCT authorChannelId) FILTER ({IS_MEMBER_SQL}) AS uniqueMembers
    FROM (SELECT chats.*, coalesce(affiliation, 'Unlisted') AS a, coalesce("group", 'No Group') AS g
          FROM chats LEFT JOIN ({BUILD_CHANNEL_INDEX_SQL}) USING (channelId))
    GROUP BY period, ROLLUP (a, g)
"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact shared viewer count for each pair of channels with at least two in common."""
    return audience.audience_overlap(Events(spark, data_dir).chats)


AUDIENCE_OVERLAP_SQL = f"""
    WITH {EVENTS_SQL},
    visits AS (
        SELECT authorChannelId, channelId, count(*) OVER (PARTITION BY channelId) AS viewers
        FROM chats GROUP BY authorChannelId, channelId)
    SELECT *, shared / (viewersA + viewersB - shared) AS jaccard
    FROM (SELECT a.channelId AS channelA, b.channelId AS channelB, count(*) AS shared,
                 a.viewers AS viewersA, b.viewers AS viewersB
          FROM visits a JOIN visits b USING (authorChannelId)
          WHERE a.channelId < b.channelId GROUP BY ALL)
    WHERE shared >= 2
"""


def audience_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewers who switch their main channel from one month to the next."""
    return audience.audience_migration(Events(spark, data_dir).chats)


AUDIENCE_MIGRATION_SQL = f"""
    WITH {EVENTS_SQL},
    mains AS (
        SELECT authorChannelId, period, strptime(period, '%Y-%m') AS start,
               first(channelId ORDER BY n DESC, channelId) AS channelId
        FROM (SELECT authorChannelId, period, channelId, count(*) AS n FROM chats GROUP BY ALL)
        GROUP BY ALL)
    SELECT b.period, a.channelId AS fromChannelId, b.channelId AS toChannelId, count(*) AS viewers
    FROM mains a JOIN mains b USING (authorChannelId)
    WHERE a.start + INTERVAL 1 MONTH = b.start AND a.channelId <> b.channelId GROUP BY ALL
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each channel's cohorts of new chatters."""
    return audience.retention_cohorts(Events(spark, data_dir).chats)


RETENTION_COHORTS_SQL = f"""
    WITH {EVENTS_SQL},
    counts AS (
        SELECT channelId, strftime(arrived, '%Y-%m') AS cohort,
               date_diff('month', arrived, timestamp)::INT AS monthsSince,
               count(DISTINCT authorChannelId) AS viewers
        FROM (SELECT *, min(timestamp) OVER (PARTITION BY authorChannelId, channelId) AS arrived
              FROM chats)
        GROUP BY ALL)
    SELECT later.*, opening.viewers AS cohortSize, later.viewers / opening.viewers AS retention
    FROM counts later JOIN counts opening USING (channelId, cohort) WHERE opening.monthsSince = 0
"""


def rolling_active_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's distinct chatters over rolling 1-, 7- and 28-day windows."""
    return audience.rolling_active_chatters(Events(spark, data_dir).chats)


ROLLING_ACTIVE_CHATTERS_SQL = f"""
    WITH {EVENTS_SQL},
    visits AS (SELECT DISTINCT channelId, authorChannelId, timestamp::DATE AS day FROM chats)
    SELECT channelId, d.day, count(DISTINCT authorChannelId) FILTER (v.day = d.day) AS daily,
           count(DISTINCT authorChannelId) FILTER (v.day >= d.day - 6) AS weekly,
           count(DISTINCT authorChannelId) AS fourWeekly
    FROM (SELECT DISTINCT channelId, day FROM visits) d JOIN visits v USING (channelId)
    WHERE v.day BETWEEN d.day - 27 AND d.day GROUP BY channelId, d.day
"""


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each viewer's membership history per channel from the badges on their chats."""
    return audience.membership_spells(Events(spark, data_dir).chats)


MEMBERSHIP_SPELLS_SQL = f"""
    WITH {EVENTS_SQL},
    marked AS (
        SELECT *, membership IS DISTINCT FROM lag(membership) OVER (
            PARTITION BY authorChannelId, channelId ORDER BY timestamp, id, membership) AS opens
        FROM chats WHERE membership <> 'unknown'),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (
            PARTITION BY authorChannelId, channelId ORDER BY timestamp, id, membership)::INT AS spell
        FROM marked)
    SELECT authorChannelId, channelId, spell, membership, min(timestamp) AS validFrom,
           max(timestamp) AS lastSeen,
           lead(min(timestamp)) OVER (
               PARTITION BY authorChannelId, channelId ORDER BY spell) AS validTo,
           count(*) AS chats
    FROM numbered GROUP BY authorChannelId, channelId, spell, membership
"""


def viewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per viewer from their chats, payments and bans."""
    events = Events(spark, data_dir)
    return audience.viewer_profiles(events.chats, events.payments, events.bans)


VIEWER_PROFILES_SQL = f"""
    WITH {EVENTS_SQL},
    acts AS (
        SELECT authorChannelId, timestamp, channelId, membership,
               count(*) OVER (PARTITION BY authorChannelId, channelId) AS chatsThere
        FROM chats
        UNION ALL BY NAME SELECT authorChannelId, timestamp, id AS paymentId, amountJPY FROM payments)
    SELECT authorChannelId, min(timestamp) AS firstSeen, max(timestamp) AS lastSeen,
           count(channelId) AS chats, count(DISTINCT channelId) AS channels,
           first(channelId ORDER BY chatsThere DESC NULLS LAST, channelId) AS mainChannelId,
           coalesce(bool_or({IS_MEMBER_SQL}), false) AS everMember, count(paymentId) AS superChats,
           coalesce(sum(amountJPY), 0)::BIGINT AS totalSC,
           (SELECT count(DISTINCT videoId) FROM bans
            WHERE bans.authorChannelId = acts.authorChannelId) AS bannedVideos
    FROM acts GROUP BY authorChannelId
"""
