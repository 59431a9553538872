"""Analysis of chat content and activity peaks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions import text
from chatledger.functions.times import MINUTE, slot
from chatledger.operators.joins import lookup_join
from chatledger.operators.ranking import top_k
from chatledger.operators.similarity import find_near_duplicates
from chatledger.operators.timeline import (
    count_events_around,
    assign_session_numbers,
    aggregate_slot_spans,
)
from chatledger.plans.audience import VIEWER, audience_shares
from chatledger.plans.moderation import flag_deleted
from chatledger.workspace import materialize


def script_mix(chats: DataFrame) -> DataFrame:
    """Break down each channel's monthly chats by writing system, as a proxy for audience language."""
    script = text.detect_script(F.col("body")).alias("script")
    return audience_shares(chats, ["channelId", "period"], [script])


def custom_emoji_usage(chats: DataFrame) -> DataFrame:
    """Count uses, chats and users per channel and custom emoji. Requires the raw ``message`` column."""
    labels = text.extract_custom_emoji_labels("message")

    def tag_labels(label_array: Column, per_chat: bool) -> Column:
        tag = F.lit(per_chat).alias("perChat")
        return F.transform(
            label_array, lambda label: F.struct(label.alias("label"), tag)
        )

    mentions = F.concat(
        tag_labels(labels, False), tag_labels(F.array_distinct(labels), True)
    )
    return (
        chats.filter(text.may_have_custom_emoji(F.col("message")))
        .select("channelId", VIEWER, F.inline(mentions))
        .groupBy("channelId", "label")
        .agg(
            F.count_if(~F.col("perChat")).alias("uses"),
            F.count_if("perChat").alias("chats"),
            F.count_distinct(VIEWER).alias("users"),
        )
    )


def chat_peaks(chats: DataFrame, num_peaks: int = 3) -> DataFrame:
    """Return each stream's busiest minutes and their ``lift`` over its mean, which includes empty minutes."""
    minute_counts = aggregate_slot_spans(chats, ["videoId"], MINUTE).withColumnRenamed(
        "events", "chats"
    )
    duration_minutes = F.max("slot") - F.min("slot") + 1
    means = minute_counts.groupBy("videoId").agg(
        (F.sum("chats") / duration_minutes).alias("mean")
    )
    minute = F.timestamp_millis(F.col("slot") * MINUTE).alias("minute")
    return (
        top_k(minute_counts, ["videoId"], [F.desc("chats"), "slot"], num_peaks)
        .join(means, "videoId")
        .select(
            "videoId",
            "rank",
            minute,
            "chats",
            (F.col("chats") / F.col("mean")).alias("lift"),
        )
    )


def superchat_response(
    superchats: DataFrame, chats: DataFrame, width_ms: int = MINUTE
) -> DataFrame:
    """Count chats in the same stream within ``width_ms`` before and after each payment."""
    payments = superchats.select("id", "videoId", "timestamp").distinct()
    chat_counts = count_events_around(payments, chats, ["videoId"], width_ms)
    return chat_counts.withColumnsRenamed(
        {"before": "chatsBefore", "after": "chatsAfter"}
    )


def copy_paste_waves(
    chats: DataFrame, min_length: int = 20, gap_ms: int = MINUTE, min_authors: int = 5
) -> DataFrame:
    """Find bursts where many viewers post the same long text in a stream, with no gap over ``gap_ms``."""
    keys = ["videoId", "text"]
    long_chats = _filter_long_texts(chats, text.normalize_body("body"), min_length)
    session_window = Window.partitionBy(*keys, "session")
    session_stats = {
        "firstChat": F.min("start").over(session_window),
        "lastChat": F.max("end").over(session_window),
        "chats": F.sum("events").over(session_window),
    }
    # Authors are counted in a second pass, and only for waves with enough chats to qualify.
    wave_slots = materialize(
        assign_session_numbers(
            aggregate_slot_spans(long_chats, keys, gap_ms), keys, gap_ms
        )
        .withColumns(session_stats)
        .filter(F.col("chats") >= min_authors)
    )
    return (
        lookup_join(
            long_chats.withColumn("slot", slot("timestamp", gap_ms)),
            wave_slots,
            [*keys, "slot"],
            "inner",
        )
        .groupBy(*keys, *session_stats)
        .agg(F.count_distinct(VIEWER).alias("authors"))
        .filter(F.col("authors") >= min_authors)
    )


def missed_spam_variants(
    chats: DataFrame, deletions: DataFrame, min_length: int = 30
) -> DataFrame:
    """Match long texts that moderators never deleted to a near-duplicate that they did delete."""
    texts = (
        flag_deleted(_filter_long_texts(chats, F.lower("body"), min_length), deletions)
        .groupBy("text")
        .agg(F.max("deleted_by_mod").alias("target"))
    )
    return find_near_duplicates(texts).withColumnRenamed("match", "deletedText")


def _filter_long_texts(
    chats: DataFrame, normalized_text: Column, min_length: int
) -> DataFrame:
    # Byte length is a cheap prefilter: lowercasing can add characters, but never beyond the original byte count.
    may_be_long = F.octet_length("body") >= min_length
    return chats.withColumn("text", normalized_text).filter(
        may_be_long & (F.length("text") >= min_length)
    )
