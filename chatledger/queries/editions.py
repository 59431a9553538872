"""Queries that build, publish and validate the Complete, Standard and Elements editions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatledger.events import Events
from chatledger.jobs import build, extraction, publication, release
from chatledger.jobs.publication import publish_standard
from chatledger.months import Months
from chatledger.plans import standard, statistics
from chatledger.plans.moderation import flag_deleted
from chatledger.plans.standard import PrivacyConfig
from chatledger.queries.channels import BUILD_CHANNEL_INDEX_SQL
from chatledger.queries.defaults import TEST_SALT, create_scratch_dataset
from chatledger.queries.extraction import (
    EVENT_TIME_SQL,
    EVENTS_SQL,
    EXTRACT_DELETIONS_SQL,
    STORED_ROWS_SQL,
    USABLE_CHAT_SQL,
)
from chatledger.queries.statistics import CHAT_STATS_SQL, SUPERCHAT_STATS_SQL
from chatledger.session import write_concurrently
from chatledger.sources.editions import standard_edition
from chatledger.sources.export import Export
from chatledger.workspace import create_scratch_dir

_PRIVACY = PrivacyConfig(TEST_SALT)
_PSEUDONYM_SQL = f"sha1(authorChannelId || '{TEST_SALT}') AS authorChannelId"
_CHAT_SUMMARY_SQL = """
    nullif(membership, 'unknown') <> 'non-member' AS isMember, length(body)::INT AS bodyLength
"""
_MANIFEST_SQL = """
    SELECT edition, tableName, period, count(*) AS rowCount, count(DISTINCT channelId) AS channels
    FROM written GROUP BY ALL
"""


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the private Complete edition, resume to build the other two, and return the manifest."""
    export = Export(spark, data_dir)
    folders = create_scratch_dataset(spark)
    build.build_dataset(export, folders, _PRIVACY, complete_only=True)
    return build.build_dataset(export, folders, _PRIVACY)


BUILD_DATASET_SQL = f"""
    WITH written AS (
        SELECT unnest(['complete', 'standard']) AS edition, * FROM ({STORED_ROWS_SQL})
        UNION ALL SELECT 'elements', 'channels', 'all', channelId FROM ({BUILD_CHANNEL_INDEX_SQL})
        UNION ALL SELECT 'elements', 'chat_stats', 'all', channelId FROM ({CHAT_STATS_SQL})
        UNION ALL SELECT 'elements', 'superchat_stats', 'all', channelId FROM ({SUPERCHAT_STATS_SQL}))
    {_MANIFEST_SQL}
"""


def publish_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all events, publish the months of 2022 to every edition, and return the manifest."""
    export = Export(spark, data_dir)
    folders = create_scratch_dataset(spark)
    staging_tables = extraction.extract(export, folders.staging, folders.quarantine)
    rates = export.read("exchange_rates")
    return publication.publish_editions(
        staging_tables, rates, folders, _PRIVACY, Months("2022-*")
    )


PUBLISH_EDITIONS_SQL = f"""
    WITH written AS (
        FROM (SELECT unnest(['complete', 'standard']) AS edition, * FROM ({STORED_ROWS_SQL})
              UNION ALL
              SELECT 'elements', 'chat_stats', period, channelId FROM ({CHAT_STATS_SQL})
              UNION ALL
              SELECT 'elements', 'superchat_stats', period, channelId FROM ({SUPERCHAT_STATS_SQL}))
        WHERE period = 'all' OR period LIKE '2022-%')
    {_MANIFEST_SQL}
"""


def publish_standard_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pseudonymized chats without message text, names, chat IDs or roles."""
    chats = Events(spark, data_dir).chats
    return publish_standard(
        "chats", chats, create_scratch_dataset(spark).standard, _PRIVACY
    ).read()


PUBLISH_STANDARD_CHATS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT timestamp, {_PSEUDONYM_SQL}, videoId, channelId, {_CHAT_SUMMARY_SQL}, period FROM chats
"""


def publish_standard_superchats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pseudonymized superchats without message text, names, chat IDs or colour."""
    superchats = Events(spark, data_dir).superchats
    return publish_standard(
        "superchats", superchats, create_scratch_dataset(spark).standard, _PRIVACY
    ).read()


PUBLISH_STANDARD_SUPERCHATS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT timestamp, amount, currency, significance, {_PSEUDONYM_SQL}, videoId, channelId,
           coalesce(length(body), 0) AS bodylength, period
    FROM superchats
"""


def publish_standard_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ban events using the same author pseudonyms as the chats."""
    bans = Events(spark, data_dir).bans
    return publish_standard(
        "ban_events", bans, create_scratch_dataset(spark).standard, _PRIVACY
    ).read()


PUBLISH_STANDARD_BANS_SQL = f"""
    WITH {EVENTS_SQL} SELECT timestamp, {_PSEUDONYM_SQL}, videoId, channelId FROM bans
"""


def publish_standard_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Complete edition's deletion events to the Standard edition."""
    folders = create_scratch_dataset(spark)
    export = Export(spark, data_dir)
    complete_tables = extraction.extract(
        export, folders.complete, folders.quarantine, ["deletions"]
    )
    deletions = complete_tables["deletion_events"].read()
    return publish_standard(
        "deletion_events", deletions, folders.standard, _PRIVACY
    ).read()


PUBLISH_STANDARD_DELETIONS_SQL = EXTRACT_DELETIONS_SQL


def publish_linkable_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish chats and deletions with hashed chat IDs and minute-level timestamps, then join them."""
    events = Events(spark, data_dir)
    folder = create_scratch_dataset(spark).standard
    privacy = PrivacyConfig(TEST_SALT, linkable=True, time_unit="minute")
    writes = [
        partial(publish_standard, "chats", events.chats, folder, privacy),
        partial(publish_standard, "deletion_events", events.deletions, folder, privacy),
    ]
    chats, deletions = write_concurrently(spark, writes)
    return flag_deleted(chats.read().drop("period"), deletions.read())


PUBLISH_LINKABLE_CHATS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT date_trunc('minute', timestamp) AS timestamp, sha1(id || '{TEST_SALT}') AS id,
           {_PSEUDONYM_SQL}, videoId, channelId, {_CHAT_SUMMARY_SQL},
           chats.id IN (SELECT id FROM deletions WHERE NOT retracted) AS deleted_by_mod
    FROM chats
"""


def reconcile_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a release's chat tables and reconcile their monthly counts against the raw chats."""
    events = Events(spark, data_dir)
    folders = create_scratch_dataset(spark)
    complete_tables = extraction.extract(
        events.export, folders.complete, folders.quarantine, ["chats"]
    )
    chats = complete_tables["chats"].read()
    writes = [
        partial(publish_standard, "chats", chats, folders.standard, _PRIVACY),
        partial(
            publication.publish_chat_stats,
            chats,
            events.bans,
            events.deletions,
            folders.elements,
        ),
    ]
    write_concurrently(spark, writes)
    return release.reconcile(events.export, folders)


RECONCILE_EDITIONS_SQL = f"""
    SELECT period, rawRows, rawRows - kept AS rejectedRows, kept AS completeRows,
           kept AS standardRows, kept AS statsChats, viewers AS completeViewers,
           viewers AS standardViewers, true AS balanced
    FROM (SELECT coalesce(strftime({EVENT_TIME_SQL}, '%Y-%m'), 'none') AS period,
                 count(*) AS rawRows, count(*) FILTER ({USABLE_CHAT_SQL}) AS kept,
                 count(DISTINCT authorChannelId) FILTER ({USABLE_CHAT_SQL}) AS viewers
          FROM raw_chats GROUP BY ALL)
"""


def package_standard_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset, package the Standard tables by month, and return the file manifest."""
    folders = create_scratch_dataset(spark)
    build.build_dataset(Export(spark, data_dir), folders, _PRIVACY)
    return release.package(
        standard_edition(spark, folders.standard), create_scratch_dir(spark, "download")
    )


PACKAGE_STANDARD_EDITION_SQL = f"""
    SELECT concat_ws('_', tableName, nullif(period, 'all')) || '.parquet' AS fileName,
           count(*) AS rowCount, count(DISTINCT channelId) AS channels
    FROM ({STORED_ROWS_SQL}) GROUP BY ALL
"""


def public_chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the chat statistics using only the public Standard edition."""
    events = Events(spark, data_dir)
    folder = create_scratch_dataset(spark).standard
    private_dfs = {
        "chats": events.chats,
        "ban_events": events.bans,
        "deletion_events": events.deletions,
    }
    writes = [
        partial(publish_standard, name, df, folder, _PRIVACY)
        for name, df in private_dfs.items()
    ]
    chats, bans, deletions = (
        table.read() for table in write_concurrently(spark, writes)
    )
    return statistics.chat_stats(standard.with_membership(chats), bans, deletions)


PUBLIC_CHAT_STATS_SQL = CHAT_STATS_SQL


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewers who could be re-identified at each granularity of published timestamps."""
    return standard.reidentification_risk(Events(spark, data_dir).chats)


REIDENTIFICATION_RISK_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT period, timeUnit, count(*) AS chats, count(*) FILTER (authors = 1) AS exposedChats,
           count(DISTINCT authorChannelId) FILTER (authors = 1) AS exposedViewers
    FROM (SELECT *, count(DISTINCT authorChannelId) OVER (
                     PARTITION BY timeUnit, videoId, date_trunc(timeUnit, timestamp), length(body)
                 ) AS authors
          FROM chats, unnest(['millisecond', 'second', 'minute', 'hour', 'day']) units(timeUnit))
    GROUP BY ALL
"""
