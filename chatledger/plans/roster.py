"""Analysis of one agency's talents: the channel-by-month panel, totals per talent, and audience trends."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.operators.ranking import top_k
from chatledger.operators.regression import with_quadratic_fit

INACTIVE = "INACTIVE"
NO_GROUP = "No Group"
# Unique chatter threshold above which a channel is flagged as a standout.
STANDOUT_CHATTERS = 40600


@dataclass(frozen=True)
class Agency:
    """The affiliation to analyse and the rules for labelling its talents.

    ``languages`` maps each language, in order of precedence, to the keyword in its group names.
    ``speakers`` maps a language to the talents who use it although their group name doesn't indicate it.
    """

    affiliation: str
    male_group_prefix: str | None = None
    speakers: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    languages: Mapping[str, str] = field(
        default_factory=lambda: {"English": "English", "Indonesian": "Indonesia"}
    )
    home_language: str = "Japanese"


def active_roster(
    channels: DataFrame, excluded_channels: DataFrame, affiliation: str
) -> DataFrame:
    """Return an affiliation's active channels that are not in ``excluded_channels``."""
    is_active = (F.col("affiliation") == affiliation) & ~F.col("group").eqNullSafe(
        INACTIVE
    )
    return (
        channels.filter(is_active)
        .join(excluded_channels, "channelId", "left_anti")
        .fillna({"group": NO_GROUP})
    )


def channel_panel(
    channels: DataFrame,
    combined_stats: DataFrame,
    excluded_channels: DataFrame,
    agency: Agency,
) -> DataFrame:
    """Build one row per roster channel and month, labelled with the talent's ``sex`` and ``language``.

    Months without payments are zero-filled; a channel without statistics gets one row with null metrics.
    """
    group, name = F.col("group"), F.col("englishName")
    language_matches = [
        F.when(
            group.startswith(keyword) | name.isin(*agency.speakers.get(language, ())),
            language,
        )
        for language, keyword in agency.languages.items()
    ]
    labels = {
        "sex": F.when(
            group.startswith(F.lit(agency.male_group_prefix)), "Male"
        ).otherwise("Female"),
        "language": F.coalesce(*language_matches, F.lit(agency.home_language)),
    }
    roster = active_roster(channels, excluded_channels, agency.affiliation)
    return roster.join(combined_stats.fillna(0), "channelId", "left").withColumns(
        labels
    )


def preview(panel: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of the panel in a deterministic order."""
    sort_columns = ["channelId", "period"]
    position = F.row_number().over(Window.orderBy(*sort_columns))
    return (
        panel.orderBy(*sort_columns)
        .limit(num_rows)
        .select(position.alias("position"), "*")
    )


def talent_rollup(panel: DataFrame) -> DataFrame:
    """Aggregate the panel to one row per talent; channels that share an English name are one talent.

    Additive metrics are summed. Distinct viewer counts are averaged, since viewers recur across months.
    """

    def pick_non_null(agg_func, column: str) -> Column:
        sort_key = F.when(F.col(column).isNotNull(), F.struct("channelId", "period"))
        return agg_func(column, sort_key).alias(column)

    profile_columns = ["affiliation", "group", "name", "sex", "language", "photo"]
    return (
        panel.filter(F.col("englishName").isNotNull())
        .groupBy("englishName")
        .agg(
            *[
                pick_non_null(F.min_by, column)
                for column in ("subscriptionCount", "videoCount")
            ],
            F.coalesce(F.sum("chats"), F.lit(0)).alias("chats"),
            F.avg("uniqueChatters").alias("uniqueChatters"),
            F.avg("bannedChatters").alias("bannedChatters"),
            F.coalesce(F.sum("deletedChats"), F.lit(0)).alias("deletedChats"),
            F.coalesce(F.sum("superChats"), F.lit(0)).alias("superChats"),
            F.avg("uniqueSuperChatters").alias("uniqueSuperChatters"),
            F.coalesce(F.sum("totalSC"), F.lit(0)).alias("totalSC"),
            pick_non_null(F.max_by, "averageSC"),
            *[pick_non_null(F.min_by, column) for column in profile_columns],
        )
        .withColumn("chatCountPerUser", F.try_divide("chats", "uniqueChatters"))
    )


def top_talents(rollup: DataFrame, limit: int = 1) -> DataFrame:
    """Return each group's top ``limit`` talents by average monthly unique chatters, with their ``rank``."""
    return top_k(
        rollup, ["group"], [F.desc_nulls_last("uniqueChatters"), "englishName"], limit
    )


def population_points(
    panel: DataFrame,
    agency: Agency,
    period: str,
    standout_chatters: int = STANDOUT_CHATTERS,
) -> DataFrame:
    """Return one month's subscriber and chatter counts per channel and language ``cohort``.

    Cohort keywords match anywhere in the group name, so a mixed group belongs to several cohorts.
    """
    cohort_matches = [
        F.when(F.col("group").contains(keyword), language)
        for language, keyword in agency.languages.items()
    ]
    return (
        panel.filter(F.col("period") == period)
        .select(
            F.explode_outer(F.array_compact(F.array(*cohort_matches))).alias("cohort"),
            "channelId",
            "englishName",
            "subscriptionCount",
            "uniqueChatters",
            (F.col("uniqueChatters") > standout_chatters).alias("standout"),
        )
        .fillna({"cohort": agency.home_language})
    )


def population_trend(points: DataFrame) -> DataFrame:
    """Fit a quadratic trend of unique chatters on subscribers per cohort and add it to each point."""
    xy_columns = ["subscriptionCount", "uniqueChatters"]
    return with_quadratic_fit(
        points.select("cohort", "channelId", *xy_columns), ["cohort"], *xy_columns
    )
