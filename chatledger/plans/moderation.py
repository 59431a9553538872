"""Analysis of bans, deletions and the chats they affect.

Several moderators may log the same action, so logs are always deduplicated by join key before being
joined to chats.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions.text import terms
from chatledger.operators.joins import flag_matching_keys, lookup_join
from chatledger.operators.ranking import top_k, rank_distinct_values
from chatledger.workspace import materialize

VIEWER_VIDEO_KEYS = ["authorChannelId", "videoId"]
VIEWER_CHANNEL_KEYS = ["authorChannelId", "channelId"]


def filter_timestamped(events: DataFrame) -> DataFrame:
    """Return moderation events with a non-null timestamp."""
    return events.filter(F.col("timestamp").isNotNull())


def filter_moderator_deletions(deletions: DataFrame) -> DataFrame:
    """Return moderator deletions, excluding author retractions and rows where ``retracted`` is null."""
    return deletions.filter(~F.col("retracted"))


def flag_deleted(chats: DataFrame, deletions: DataFrame) -> DataFrame:
    """Add a ``deleted_by_mod`` flag to chats. Requires the ``id`` column."""
    return flag_matching_keys(
        chats, filter_moderator_deletions(deletions), ["id"], "deleted_by_mod"
    )


def flag_banned(chats: DataFrame, bans: DataFrame) -> DataFrame:
    """Add a ``banned`` flag, true if the author was banned in that video before or after the chat."""
    return flag_matching_keys(chats, bans, VIEWER_VIDEO_KEYS, "banned")


def first_bans(bans: DataFrame) -> DataFrame:
    """Return the earliest ban per viewer and video, with the number of log entries in ``logged``."""
    return _earliest_per_key(bans, VIEWER_VIDEO_KEYS)


def first_deletions(deletions: DataFrame) -> DataFrame:
    """Return the earliest deletion per chat, with the number of log entries in ``logged``."""
    return _earliest_per_key(deletions, ["id"])


def deletion_latency(chats: DataFrame, deletions: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and maximum latency from chat to deletion for each channel."""
    deletion_times = (
        filter_timestamped(filter_moderator_deletions(deletions))
        .groupBy("id")
        .agg(F.min("timestamp").alias("deletedAt"))
    )
    delays = (
        lookup_join(chats, deletion_times, ["id"], "inner")
        .groupBy("channelId", "id")
        .agg(
            F.max(F.unix_millis("deletedAt") - F.unix_millis("timestamp")).alias(
                "delay"
            )
        )
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (F.col("below") + F.col("copies")) * 100 >= F.col(
            "size"
        ) * percent
        return F.min(F.when(reaches_percentile, F.col("delay")))

    return (
        rank_distinct_values(delays, ["channelId"], "delay")
        .groupBy("channelId")
        .agg(
            F.sum("copies").alias("deletedChats"),
            percentile(50).alias("medianMs"),
            percentile(90).alias("p90Ms"),
            F.max("delay").alias("maxMs"),
        )
    )


def ban_context(chats: DataFrame, bans: DataFrame, num_chats: int = 3) -> DataFrame:
    """Return each viewer's last ``num_chats`` chats in a video at or before their first ban there."""
    ban_times = (
        filter_timestamped(bans)
        .groupBy(*VIEWER_VIDEO_KEYS)
        .agg(F.min("timestamp").alias("bannedAt"))
    )
    context_cols = ["bannedAt", "timestamp", "id", "body"]
    pre_ban_chats = (
        lookup_join(chats, ban_times, VIEWER_VIDEO_KEYS, "inner")
        .filter(F.col("timestamp") <= F.col("bannedAt"))
        .select(*VIEWER_VIDEO_KEYS, *context_cols)
        .distinct()
    )
    latest_chats = top_k(
        pre_ban_chats,
        VIEWER_VIDEO_KEYS,
        [F.desc("timestamp"), "id", "body"],
        num_chats,
        "recency",
    )
    return latest_chats.select(*VIEWER_VIDEO_KEYS, "recency", *context_cols)


def ban_outcomes(chats: DataFrame, bans: DataFrame) -> DataFrame:
    """Determine whether each viewer chatted on a channel again after their last ban there.

    The log doesn't distinguish timeouts from permanent bans, but only a timeout lets the viewer return.
    """
    ban_stats = (
        filter_timestamped(bans)
        .groupBy(*VIEWER_CHANNEL_KEYS)
        .agg(
            F.count_distinct("videoId").alias("bannedVideos"),
            F.max("timestamp").alias("lastBan"),
        )
    )
    return_times = (
        lookup_join(chats, ban_stats, VIEWER_CHANNEL_KEYS, "inner")
        .filter(F.col("timestamp") > F.col("lastBan"))
        .groupBy(*VIEWER_CHANNEL_KEYS)
        .agg(F.min("timestamp").alias("returnedAt"))
    )
    channel_counts = ban_stats.groupBy("authorChannelId").agg(
        F.count("*").alias("bannedChannels")
    )
    outcome = F.when(F.col("returnedAt").isNotNull(), "timeout").otherwise("silent")
    outcomes = ban_stats.join(return_times, VIEWER_CHANNEL_KEYS, "left").withColumn(
        "outcome", outcome
    )
    return lookup_join(outcomes, channel_counts, ["authorChannelId"])


def moderated_terms(
    chats: DataFrame, deletions: DataFrame, min_deleted: int = 3
) -> DataFrame:
    """Compute the deletion odds ratio for each term found in at least ``min_deleted`` deleted chats."""
    deleted_count = F.col("deletedChats")
    kept_count = F.col("keptChats")
    term = F.col("term")
    # Append an empty-string sentinel to every chat to get totals in the same pass; real terms are never empty.
    counts = materialize(
        flag_deleted(chats, deletions)
        .select(
            F.explode(F.array_append(terms("body"), "")).alias("term"), "deleted_by_mod"
        )
        .groupBy(term)
        .agg(
            F.count_if("deleted_by_mod").alias("deletedChats"),
            F.count_if(~F.col("deleted_by_mod")).alias("keptChats"),
        )
        .filter((deleted_count >= min_deleted) | (term == ""))
    )

    def smoothed_odds(count: Column) -> Column:
        total = counts.filter(term == "").select(count).scalar()
        return (count + 0.5) / (total - count + 0.5)

    return counts.filter(term != "").withColumn(
        "oddsRatio", smoothed_odds(deleted_count) / smoothed_odds(kept_count)
    )


def _earliest_per_key(events: DataFrame, keys: list[str]) -> DataFrame:
    # Order by the non-key columns, starting with the timestamp, nulls last.
    non_key_cols = [column for column in events.columns if column not in keys]
    sort_exprs = [
        expr
        for c in non_key_cols
        for expr in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))
    ]
    return (
        events.groupBy(*keys)
        .agg(F.min(F.struct(*sort_exprs)).alias("first"), F.count("*").alias("logged"))
        .select(*keys, "first.*", "logged")
        .select(*events.columns, "logged")
    )
