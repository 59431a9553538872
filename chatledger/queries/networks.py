"""Graph queries on viewer and channel networks."""

from pyspark.sql import DataFrame, SparkSession

from chatledger.events import Events
from chatledger.plans import audience, networks
from chatledger.queries.extraction import EVENTS_SQL


def spam_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spam rings as connected components of accounts that post the same URLs."""
    events = Events(spark, data_dir)
    return networks.spam_rings(events.chats, events.bans)


SPAM_RINGS_SQL = rf"""
    WITH RECURSIVE {EVENTS_SQL},
    posts AS (
        SELECT DISTINCT authorChannelId AS viewer,
               unnest(regexp_extract_all(body, 'https?://[^ \t\n\r]*')) AS link
        FROM chats WHERE isModerator IS NOT TRUE AND isOwner IS NOT TRUE),
    ties AS (SELECT DISTINCT a.viewer, b.viewer AS other FROM posts a JOIN posts b USING (link)),
    reached AS (
        SELECT viewer, viewer AS origin FROM posts
        UNION SELECT other, origin FROM reached JOIN ties USING (viewer) WHERE origin < other)
    SELECT viewer AS authorChannelId, ringId, count(*) OVER ring AS ringSize,
           count(*) FILTER (viewer IN (SELECT authorChannelId FROM bans)) OVER ring AS bannedInRing
    FROM (SELECT viewer, min(origin) AS ringId FROM reached GROUP BY ALL)
    WINDOW ring AS (PARTITION BY ringId) QUALIFY ringSize >= 2
"""


def channel_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by centrality, based on inbound viewer migration."""
    return networks.channel_influence(
        audience.audience_migration(Events(spark, data_dir).chats)
    )


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect channel communities based on audience overlap."""
    events = Events(spark, data_dir)
    return networks.channel_communities(
        audience.audience_overlap(events.chats), events.channels
    )
