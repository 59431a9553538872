"""The monthly statistics per channel that make up the Elements edition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions.membership import has_badge
from chatledger.functions.times import to_period
from chatledger.operators.joins import union_by_name
from chatledger.plans.moderation import filter_timestamped, filter_moderator_deletions

CHANNEL_MONTH_KEYS = ["channelId", "period"]

# Bit flags describing an event's subject, which is a viewer or, for a deletion, a chat id.
CHATTED = 1
CHATTED_AS_MEMBER = 2
BANNED = 4
DELETED = 8
# Maps each distinct-count metric to the flag a subject must have to be counted.
DISTINCT_COUNTS = {
    "uniqueChatters": CHATTED,
    "uniqueMembers": CHATTED_AS_MEMBER,
    "bannedChatters": BANNED,
    "deletedChats": DELETED,
}


def build_chat_facts(
    chats: DataFrame, bans: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Build one row per qualifying event with its channel, month, ``subject`` and ``facts`` bitmask.

    Bans and deletions are assigned to the month of their own timestamp, and dropped if it is null.
    """

    def select_facts(
        events: DataFrame, period: Column, subject_column: str, flags: Column
    ) -> DataFrame:
        return events.select(
            "channelId",
            period.alias("period"),
            F.col(subject_column).alias("subject"),
            flags.alias("facts"),
        )

    chat_flags = F.when(
        has_badge(F.col("membership")), CHATTED | CHATTED_AS_MEMBER
    ).otherwise(CHATTED)
    event_period = to_period("timestamp")
    return union_by_name(
        [
            select_facts(chats, F.col("period"), "authorChannelId", chat_flags),
            select_facts(
                filter_timestamped(bans), event_period, "authorChannelId", F.lit(BANNED)
            ),
            select_facts(
                filter_timestamped(filter_moderator_deletions(deletions)),
                event_period,
                "id",
                F.lit(DELETED),
            ),
        ]
    )


def has_fact(flag: int | Column) -> Column:
    """Check whether ``flag`` is set in the row's ``facts`` bitmask."""
    return F.col("facts").bitwiseAND(flag) != 0


def chat_stats(chats: DataFrame, bans: DataFrame, deletions: DataFrame) -> DataFrame:
    """Count chats, chatters, members, bans and deletions for each channel and month that has chats.

    Events are pre-aggregated per subject, which avoids skew from busy channels and turns the
    four exact distinct counts into plain counts. The plan has two shuffles and no join.
    """
    subject_stats = (
        build_chat_facts(chats, bans, deletions)
        .groupBy(*CHANNEL_MONTH_KEYS, "subject")
        .agg(
            F.count_if(has_fact(CHATTED)).alias("chats"),
            F.count_if(has_fact(CHATTED_AS_MEMBER)).alias("memberChats"),
            F.bit_or("facts").alias("facts"),
        )
    )
    return (
        subject_stats.groupBy(*CHANNEL_MONTH_KEYS)
        .agg(
            F.sum("chats").alias("chats"),
            F.sum("memberChats").alias("memberChats"),
            *[
                F.count_if(has_fact(flag)).alias(name)
                for name, flag in DISTINCT_COUNTS.items()
            ],
        )
        .filter(F.col("chats") > 0)
    )


def total_and_average(total: Column, count: Column, measure: str) -> list[Column]:
    """Return a measure's total and its average, truncated toward zero; both are 0 if there are no values."""
    average = F.when(count > 0, F.call_function("div", total, count)).otherwise(0)
    return [
        F.coalesce(total, F.lit(0)).alias(f"total{measure}"),
        average.alias(f"average{measure}"),
    ]


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Pre-aggregate payments by channel, month, currency and colour for all revenue statistics.

    Expects superchats with ``rate`` and ``amountJPY``. Each channel-month's distinct ``payers`` count is
    on the row with null currency and colour. The plan has one scan and two hash aggregations.
    """
    aggregations = {
        "rows": F.count("*"),
        "rated": F.count("rate"),
        "priced": F.count("amountJPY"),
        "yen": F.sum("amountJPY"),
        "messages": F.count("length"),
        "length": F.sum("length"),
    }
    group_keys = [*CHANNEL_MONTH_KEYS, "currency", "color"]
    is_payer_row = F.col("byPayer")
    return (
        payments.withColumn("length", F.length("body"))
        .groupingSets(
            [group_keys, [*CHANNEL_MONTH_KEYS, "authorChannelId"]],
            *group_keys,
            "authorChannelId",
        )
        .agg(
            (F.grouping("currency") == 1).alias("byPayer"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .groupBy(*group_keys)
        .agg(
            F.count("authorChannelId").alias("payers"),
            *[
                F.sum(F.when(~is_payer_row, F.col(name))).alias(name)
                for name in aggregations
            ],
        )
    )


def superchat_stats(payments: DataFrame) -> DataFrame:
    """Compute counts, yen revenue, message lengths and most frequent currency and colour per channel-month.

    Payments without a rate or without text are excluded from the respective average. Ties for
    most frequent are broken by the smallest value.
    """
    return stats_from_payment_aggregates(aggregate_payments(payments))


def stats_from_payment_aggregates(aggregates: DataFrame) -> DataFrame:
    """Compute ``superchat_stats`` from the output of ``aggregate_payments``."""

    def frequency_sort_key(column: str) -> Column:
        frequency = F.sum("rows").over(Window.partitionBy(*CHANNEL_MONTH_KEYS, column))
        return F.when(F.col(column).isNotNull(), F.struct(-frequency, column))

    with_sort_keys = aggregates.repartition(*CHANNEL_MONTH_KEYS).withColumns(
        {
            "currencyStanding": frequency_sort_key("currency"),
            "colorStanding": frequency_sort_key("color"),
        }
    )
    return with_sort_keys.groupBy(*CHANNEL_MONTH_KEYS).agg(
        F.sum("rows").alias("superChats"),
        F.sum("payers").alias("uniqueSuperChatters"),
        *total_and_average(F.sum("yen"), F.sum("priced"), "SC"),
        *total_and_average(F.sum("length"), F.sum("messages"), "MessageLength"),
        F.min_by("currency", "currencyStanding").alias("mostFrequentCurrency"),
        F.min_by("color", "colorStanding").alias("mostFrequentColor"),
    )


def missing_rates_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Count payments without an exchange rate per currency, from the output of ``aggregate_payments``."""
    without_rate = aggregates.filter(F.col("rated") < F.col("rows"))
    return without_rate.groupBy("currency").agg(
        F.sum(F.col("rows") - F.col("rated")).alias("superChats")
    )


def combined_stats(chat_stats: DataFrame, superchat_stats: DataFrame) -> DataFrame:
    """Left-join superchat statistics onto chat statistics, keeping the channel-months that have chats."""
    return chat_stats.join(superchat_stats, CHANNEL_MONTH_KEYS, "left")


def video_stats(
    chats: DataFrame, payments: DataFrame, bans: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Compute the chat time range and audience, revenue and moderation metrics of each video with events."""
    video_keys = ["channelId", "videoId"]
    viewer = F.col("authorChannelId").alias("subject")
    deleted_flag = F.when(~F.col("retracted"), DELETED)
    events = union_by_name(
        [
            chats.select(
                *video_keys, viewer, F.lit(CHATTED).alias("facts"), "timestamp"
            ),
            payments.select(*video_keys, F.lit(1).alias("paid"), "amountJPY"),
            bans.select(*video_keys, viewer, F.lit(BANNED).alias("facts")),
            deletions.select(
                *video_keys, F.col("id").alias("subject"), deleted_flag.alias("facts")
            ),
        ]
    )
    subject_stats = events.groupBy(*video_keys, "subject").agg(
        F.min("timestamp").alias("firstChat"),
        F.max("timestamp").alias("lastChat"),
        F.count("timestamp").alias("chats"),
        F.count("paid").alias("superChats"),
        F.sum("amountJPY").alias("totalSC"),
        F.bit_or("facts").alias("facts"),
    )
    return subject_stats.groupBy(*video_keys).agg(
        F.min("firstChat").alias("firstChat"),
        F.max("lastChat").alias("lastChat"),
        F.sum("chats").alias("chats"),
        F.count_if(has_fact(CHATTED)).alias("uniqueChatters"),
        F.sum("superChats").alias("superChats"),
        F.coalesce(F.sum("totalSC"), F.lit(0)).alias("totalSC"),
        F.count_if(has_fact(BANNED)).alias("bannedChatters"),
        F.count_if(has_fact(DELETED)).alias("deletedChats"),
    )
