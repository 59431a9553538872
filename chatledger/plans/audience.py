"""Audience metrics: activity, overlap, migration, retention and viewer profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions import times
from chatledger.functions.membership import has_badge, is_membership_known
from chatledger.operators.joins import lookup_join, union_by_name
from chatledger.operators.overlap import count_shared_members
from chatledger.operators.timeline import rolling_distinct_count, find_value_runs
from chatledger.plans.moderation import VIEWER_CHANNEL_KEYS
from chatledger.plans.roster import NO_GROUP

VIEWER = "authorChannelId"
# Default affiliation for channels that have events but are missing from the directory.
UNLISTED = "Unlisted"
ACTIVITY_WINDOW_DAYS = {"daily": 1, "weekly": 7, "fourWeekly": 28}


def main_channel() -> Column:
    """Return an aggregate selecting the channel with the most ``chats``, breaking ties by smallest ID."""
    return F.min_by(
        "channelId", F.when(F.col("chats") > 0, F.struct(-F.col("chats"), "channelId"))
    )


def audience_shares(
    chats: DataFrame, group_keys: list[str], dimensions: list[Column]
) -> DataFrame:
    """Break down each group's chats, unique chatters and chat ``share`` by low-cardinality ``dimensions``."""
    return (
        chats.groupBy(*group_keys, *dimensions)
        .agg(
            F.count("*").alias("chats"),
            F.count_distinct(VIEWER).alias("uniqueChatters"),
        )
        .withColumn(
            "share",
            F.col("chats") / F.sum("chats").over(Window.partitionBy(*group_keys)),
        )
    )


def activity_by_hour(chats: DataFrame) -> DataFrame:
    """Count chats and unique chatters per channel, UTC weekday (Monday = 1) and hour."""
    weekday = F.weekday(times.utc_date("timestamp")) + 1
    hour = F.pmod(times.slot("timestamp", times.HOUR), F.lit(24)).cast("int")
    return audience_shares(
        chats, ["channelId"], [weekday.alias("weekday"), hour.alias("hour")]
    )


def affiliation_audience(chats: DataFrame, channels: DataFrame) -> DataFrame:
    """Roll up exact monthly audience counts at each ``level``: 'group', 'affiliation' and 'all'.

    A viewer of several channels counts once per row, so the counts are not additive across channels.
    """
    affiliation = F.coalesce("affiliation", F.lit(UNLISTED))
    group = F.coalesce("group", F.lit(NO_GROUP))
    wildcard = F.lit("*")
    levels = {
        "group": (affiliation, group),
        "affiliation": (affiliation, wildcard),
        "all": (wildcard, wildcard),
    }
    grouping_sets = [
        F.struct(
            F.lit(level).alias("level"),
            affiliation_col.alias("affiliation"),
            group_col.alias("group"),
        )
        for level, (affiliation_col, group_col) in levels.items()
    ]
    rollup_keys = ["level", "period", "affiliation", "group"]
    return (
        lookup_join(chats, channels, ["channelId"])
        .groupBy("period", "affiliation", "group", VIEWER)
        .agg(
            F.count("*").alias("chats"),
            F.max(has_badge(F.col("membership"))).alias("member"),
        )
        .select("period", VIEWER, "chats", "member", F.inline(F.array(*grouping_sets)))
        .groupBy(*rollup_keys, VIEWER)
        .agg(F.sum("chats").alias("chats"), F.max("member").alias("member"))
        .groupBy(*rollup_keys)
        .agg(
            F.sum("chats").alias("chats"),
            F.count("*").alias("uniqueChatters"),
            F.count_if("member").alias("uniqueMembers"),
        )
    )


def audience_overlap(chats: DataFrame, min_shared: int = 2) -> DataFrame:
    """Compute the exact overlap and Jaccard index of channel pairs sharing at least ``min_shared`` viewers."""
    shared = F.col("shared")
    return (
        count_shared_members(chats, "channelId", VIEWER, min_shared)
        .toDF("channelA", "channelB", "shared", "viewersA", "viewersB")
        .withColumn(
            "jaccard", shared / (F.col("viewersA") + F.col("viewersB") - shared)
        )
    )


def audience_migration(chats: DataFrame) -> DataFrame:
    """Count viewers whose main channel (the one they chat on most) changed from the previous month."""
    month = times.to_month_index("period")
    viewer_window = Window.partitionBy(VIEWER).orderBy("period")
    return (
        chats.groupBy(VIEWER, "period", "channelId")
        .agg(F.count("*").alias("chats"))
        .repartition(VIEWER)
        .groupBy(VIEWER, "period")
        .agg(main_channel().alias("toChannelId"))
        .withColumn("fromChannelId", F.lag("toChannelId").over(viewer_window))
        .withColumn("consecutive", F.lag(month).over(viewer_window) == month - 1)
        .filter(F.col("consecutive") & (F.col("fromChannelId") != F.col("toChannelId")))
        .groupBy("period", "fromChannelId", "toChannelId")
        .agg(F.count("*").alias("viewers"))
    )


def retention_cohorts(chats: DataFrame) -> DataFrame:
    """Compute monthly retention per channel, with cohorts defined by a viewer's first month chatting there."""
    months_since = times.to_month_index("period") - times.to_month_index("cohort")
    cohort_window = Window.partitionBy("channelId", "cohort")
    return (
        chats.select(*VIEWER_CHANNEL_KEYS, "period")
        .distinct()
        .withColumn(
            "cohort", F.min("period").over(Window.partitionBy(*VIEWER_CHANNEL_KEYS))
        )
        .groupBy("channelId", "cohort", months_since.alias("monthsSince"))
        .agg(F.count("*").alias("viewers"))
        .withColumn("cohortSize", F.max("viewers").over(cohort_window))
        .withColumn("retention", F.col("viewers") / F.col("cohortSize"))
    )


def rolling_active_chatters(chats: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day distinct chatter counts per channel and active day."""
    return rolling_distinct_count(chats, ["channelId"], VIEWER, ACTIVITY_WINDOW_DAYS)


def membership_spells(chats: DataFrame) -> DataFrame:
    """Build SCD Type 2 membership history per viewer and channel, as numbered spells with the same badge."""
    known_membership_chats = chats.filter(is_membership_known(F.col("membership")))
    return find_value_runs(
        known_membership_chats, VIEWER_CHANNEL_KEYS, "membership", ties=["id"]
    ).select(
        *VIEWER_CHANNEL_KEYS,
        F.col("run").cast("int").alias("spell"),
        "membership",
        F.col("start").alias("validFrom"),
        F.col("end").alias("lastSeen"),
        F.col("next").alias("validTo"),
        F.col("events").alias("chats"),
    )


def viewer_profiles(
    chats: DataFrame, payments: DataFrame, bans: DataFrame
) -> DataFrame:
    """Summarize activity, main channel, spending and bans for each viewer with a chat or payment."""
    seen_aggs = [
        F.min("timestamp").alias("firstSeen"),
        F.max("timestamp").alias("lastSeen"),
    ]
    ever_member = F.max(has_badge(F.col("membership"))).alias("everMember")
    spending_aggs = [
        F.count("*").alias("superChats"),
        F.sum("amountJPY").alias("totalSC"),
    ]
    partial_profiles = [
        chats.groupBy(*VIEWER_CHANNEL_KEYS).agg(
            *seen_aggs, F.count("*").alias("chats"), ever_member
        ),
        payments.groupBy(VIEWER).agg(*seen_aggs, *spending_aggs),
        bans.select(VIEWER, "videoId").distinct(),
    ]
    return (
        union_by_name(partial_profiles)
        .groupBy(VIEWER)
        .agg(
            F.min("firstSeen").alias("firstSeen"),
            F.max("lastSeen").alias("lastSeen"),
            F.sum("chats").alias("chats"),
            F.count("channelId").alias("channels"),
            main_channel().alias("mainChannelId"),
            F.max("everMember").alias("everMember"),
            F.sum("superChats").alias("superChats"),
            F.sum("totalSC").alias("totalSC"),
            F.count("videoId").alias("bannedVideos"),
        )
        .filter(F.col("firstSeen").isNotNull())
        .fillna({"chats": 0, "everMember": False, "superChats": 0, "totalSC": 0})
    )
