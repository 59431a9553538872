"""Queries that analyse the agency's talents using the Elements edition files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.events import Events
from chatledger.jobs import analysis, publication, release
from chatledger.months import ALL_MONTHS, Months
from chatledger.plans import roster
from chatledger.queries.channels import BUILD_CHANNEL_INDEX_SQL
from chatledger.queries.defaults import AGENCY, LAST_FULL_MONTH, create_scratch_dataset
from chatledger.queries.statistics import COMBINED_STATS_SQL
from chatledger.session import write_concurrently
from chatledger.sources.editions import elements_edition
from chatledger.workspace import materialize, create_scratch_dir


def channel_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agency's channel-by-month table from the published index and statistics."""
    return _build_panel(Events(spark, data_dir), ALL_MONTHS)


CHANNEL_PANEL_SQL = f"""
    WITH roster AS (
        SELECT * REPLACE (coalesce("group", 'No Group') AS "group")
        FROM ({BUILD_CHANNEL_INDEX_SQL}) ANTI JOIN excluded_channels USING (channelId)
        WHERE affiliation = 'Agency' AND "group" IS DISTINCT FROM 'INACTIVE'),
    stats AS (
        SELECT channelId, period,
               coalesce(COLUMNS(* EXCLUDE (
                   channelId, period, mostFrequentCurrency, mostFrequentColor)), 0),
               mostFrequentCurrency, mostFrequentColor
        FROM ({COMBINED_STATS_SQL}))
    SELECT *, if("group" LIKE 'Knights%', 'Male', 'Female') AS sex,
           CASE WHEN "group" LIKE 'English%' OR englishName = 'Velmira' THEN 'English'
                WHEN "group" LIKE 'Indonesia%' THEN 'Indonesian' ELSE 'Japanese' END AS language
    FROM roster LEFT JOIN stats USING (channelId)
"""


def preview_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the panel in a deterministic order."""
    preview_cols = [
        "channelId",
        "period",
        "englishName",
        "group",
        "chats",
        "uniqueChatters",
        "totalSC",
    ]
    return roster.preview(channel_panel(spark, data_dir).select(*preview_cols))


PREVIEW_PANEL_SQL = f"""
    SELECT row_number() OVER (ORDER BY channelId, period NULLS FIRST)::INT AS position,
           channelId, period, englishName, "group", chats, uniqueChatters, totalSC
    FROM ({CHANNEL_PANEL_SQL}) QUALIFY position <= 5
"""


def talent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each talent over all months: audience, moderation, revenue and chats per viewer."""
    return roster.talent_rollup(channel_panel(spark, data_dir))


TALENT_ROLLUP_SQL = f"""
    SELECT englishName, arg_min(subscriptionCount, place) AS subscriptionCount,
           arg_min(videoCount, place) AS videoCount, coalesce(sum(chats), 0)::BIGINT AS chats,
           avg(uniqueChatters) AS uniqueChatters, avg(bannedChatters) AS bannedChatters,
           coalesce(sum(deletedChats), 0)::BIGINT AS deletedChats,
           coalesce(sum(superChats), 0)::BIGINT AS superChats,
           avg(uniqueSuperChatters) AS uniqueSuperChatters,
           coalesce(sum(totalSC), 0)::BIGINT AS totalSC, arg_max(averageSC, place) AS averageSC,
           arg_min(affiliation, place) AS affiliation, arg_min("group", place) AS "group",
           arg_min(name, place) AS name, arg_min(sex, place) AS sex,
           arg_min(language, place) AS language, arg_min(photo, place) AS photo,
           sum(chats) / avg(uniqueChatters) AS chatCountPerUser
    FROM (SELECT *, row_number() OVER (ORDER BY channelId, period) AS place FROM ({CHANNEL_PANEL_SQL}))
    WHERE englishName IS NOT NULL GROUP BY englishName
"""


def top_talent_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top talent by average monthly unique chatters."""
    top_talents = roster.top_talents(talent_rollup(spark, data_dir))
    return top_talents.select(
        "group", "englishName", "uniqueChatters", "subscriptionCount"
    )


TOP_TALENT_PER_GROUP_SQL = f"""
    SELECT "group", englishName, uniqueChatters, subscriptionCount FROM ({TALENT_ROLLUP_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY "group" ORDER BY uniqueChatters DESC NULLS LAST, englishName) = 1
"""


def population_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last full month's subscriber and chatter counts per channel and language cohort, flagging outliers."""
    panel = _build_panel(Events(spark, data_dir), Months(LAST_FULL_MONTH))
    return roster.population_points(panel, AGENCY, LAST_FULL_MONTH)


POPULATION_POINTS_SQL = f"""
    SELECT cohort, channelId, englishName, subscriptionCount, uniqueChatters,
           uniqueChatters > 40600 AS standout
    FROM (SELECT *, unnest(['English', 'Indonesian', 'Japanese']) AS cohort FROM ({CHANNEL_PANEL_SQL}))
    WHERE period = '{LAST_FULL_MONTH}' AND CASE cohort
        WHEN 'English' THEN "group" LIKE '%English%'
        WHEN 'Indonesian' THEN "group" LIKE '%Indonesia%'
        ELSE NOT regexp_matches("group", 'English|Indonesia') END
"""


def population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic regression of unique chatters on subscribers for each language cohort."""
    return roster.population_trend(materialize(population_points(spark, data_dir)))


def analyze_elements_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full roster analysis on the three packaged CSV files and summarise it per channel and cohort."""
    events, download_dir, output_dir = Events(spark, data_dir), *(
        create_scratch_dir(spark, n) for n in ("download", "roster")
    )
    release.package_elements(
        elements_edition(spark, _publish_elements(events, ALL_MONTHS)), download_dir
    )
    excluded_channels = events.export.read("excluded_channels")
    tables = analysis.analyze_elements(
        download_dir, output_dir, excluded_channels, AGENCY, LAST_FULL_MONTH
    )

    channels = (
        tables["panel"]
        .groupBy("channelId", "englishName", "language")
        .agg(F.count("period").alias("months"))
    )
    rollup_cols = ["talentChats", "talentSC", "chatCountPerUser"]
    talents = tables["rollup"].select(
        "englishName", "chats", "totalSC", "chatCountPerUser"
    )
    join_keys = ["channelId", "cohort"]
    metric_cols = ["uniqueChatters", "standout", "fitted"]
    points = (
        tables["points"]
        .join(tables["trend"].select(*join_keys, "fitted"), join_keys)
        .select(*join_keys, *metric_cols)
    )
    return (
        channels.join(talents.toDF("englishName", *rollup_cols), "englishName", "left")
        .join(points, "channelId", "left")
        .fillna({"cohort": "none"})
        .select(
            *join_keys, "englishName", "language", "months", *rollup_cols, *metric_cols
        )
    )


def _build_panel(events: Events, months: Months) -> DataFrame:
    return analysis.read_panel(
        _publish_elements(events, months),
        events.export.read("excluded_channels"),
        AGENCY,
    )


def _publish_elements(events: Events, months: Months) -> str:
    folders = create_scratch_dataset(events.export.spark)
    writes = [
        partial(publication.publish_statistics, events, folders, months),
        partial(publication.publish_channels, events.channels, folders.elements),
    ]
    write_concurrently(events.export.spark, writes)
    return folders.elements
