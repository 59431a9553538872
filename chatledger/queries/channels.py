"""Queries that build and refresh the channel index."""

from pyspark.sql import DataFrame, SparkSession

from chatledger.events import Events
from chatledger.jobs import merges, publication
from chatledger.queries.defaults import create_scratch_dataset
from chatledger.sources.editions import channel_history
from chatledger.sources.export import Export


def build_channel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw channel listing as the channel index, filling missing values with defaults."""
    channels = Events(spark, data_dir).channels
    return publication.publish_channels(
        channels, create_scratch_dataset(spark).elements
    ).read()


_INDEX_COLUMNS_SQL = """
    id AS channelId, nullif(name, '') AS name,
    coalesce(nullif(english_name, ''), nullif(name, '')) AS englishName,
    coalesce(nullif(org, ''), 'Independents') AS affiliation, nullif("group", '') AS "group",
    if(subscriber_count SIMILAR TO '[0-9]{1,9}', subscriber_count::INT, 0) AS subscriptionCount,
    if(video_count SIMILAR TO '[0-9]{1,9}', video_count::INT, 0) AS videoCount,
    nullif(photo, '') AS photo
"""
BUILD_CHANNEL_INDEX_SQL = f"""
    SELECT {_INDEX_COLUMNS_SQL} FROM raw_channels WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY listIndex) = 1
"""


def ingest_channel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel index from crawled pages, handling retried fetches and malformed pages."""
    pages = Export(spark, data_dir).read("channel_pages")
    return merges.ingest_channel_pages(pages, create_scratch_dataset(spark).quarantine)


INGEST_CHANNEL_PAGES_SQL = f"""
    WITH pages AS (
        SELECT fetchId, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS entries
        FROM channel_pages),
    listed AS (
        SELECT fetchId, generate_subscripts(entries, 1) AS place, unnest(entries) AS e FROM pages),
    listing AS (
        SELECT fetchId, place, e ->> 'id' AS id, e ->> 'name' AS name,
               e ->> 'english_name' AS english_name, e ->> 'org' AS org, e ->> 'group' AS "group",
               e ->> 'subscriber_count' AS subscriber_count, e ->> 'video_count' AS video_count,
               e ->> 'photo' AS photo
        FROM listed)
    SELECT {_INDEX_COLUMNS_SQL} FROM listing WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetchId, place) = 1
"""


def refresh_channel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the channel index with a newer crawl and return each channel's change type."""
    events = Events(spark, data_dir)
    folders = create_scratch_dataset(spark)
    index = channel_history(spark, folders.staging)
    index.replace(events.channels)
    crawled_channels = merges.ingest_channel_pages(
        events.export.read("channel_pages"), folders.quarantine
    )
    return merges.refresh_channel_index(index, crawled_channels)


REFRESH_CHANNEL_INDEX_SQL = f"""
    WITH stored AS ({BUILD_CHANNEL_INDEX_SQL}), crawled AS ({INGEST_CHANNEL_PAGES_SQL})
    SELECT *, 'unchanged' AS change FROM (FROM crawled INTERSECT FROM stored)
    UNION ALL
    SELECT *, if(channelId IN (SELECT channelId FROM stored), 'changed', 'added')
    FROM (FROM crawled EXCEPT FROM stored)
    UNION ALL
    SELECT *, 'dropped' FROM stored ANTI JOIN crawled USING (channelId)
"""
