"""Streaming tables of video and viewer activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatledger.functions.membership import has_badge, is_membership_known
from chatledger.functions.times import DAY, MINUTE, to_period, slot
from chatledger.operators.joins import union_by_name
from chatledger.operators.timeline import merge_spans, aggregate_slot_spans
from chatledger.plans.moderation import VIEWER_CHANNEL_KEYS
from chatledger.sources.loads import KeyedTable
from chatledger.streaming.inbox import Inbox
from chatledger.streaming.runner import Runner
from chatledger.workspace import cached

_VIEWER_CHANNEL_SCHEMA = dict.fromkeys(VIEWER_CHANNEL_KEYS, "string")


class LiveChatRate:
    """Chat and member chat counts per video over sliding windows."""

    SCHEMA = {
        "videoId": "string",
        "spanStart": "timestamp",
        "chats": "bigint",
        "memberChats": "bigint",
        "period": "string",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, self.SCHEMA, ("videoId", "spanStart", "period")
        )

    def start(
        self,
        inbox: Inbox,
        runner: Runner,
        length: str = "5 minutes",
        slide_duration: str = "1 minute",
        give_up_after: str | None = None,
    ) -> list[StreamingQuery]:
        """Start updating the table. The ``give_up_after`` watermark, e.g. "90 days", evicts older window state."""
        chats = inbox.events("chats").accepted
        if give_up_after:
            chats = chats.withWatermark("timestamp", give_up_after)
        member_chat_count = F.count_if(has_badge(F.col("membership")))
        rates = (
            chats.groupBy("videoId", F.window("timestamp", length, slide_duration))
            .agg(F.count("*").alias("chats"), member_chat_count.alias("memberChats"))
            .withColumns(
                {
                    "spanStart": F.col("window.start"),
                    "period": to_period("window.start"),
                }
            )
        )
        return [runner.upsert("chat_rate", rates, self.table)]

    def read(self) -> DataFrame:
        """Return the current counts for each video and window."""
        return self.table.read().drop("period")


class LiveMemberships:
    """Latest known membership badge and first member chat time per viewer and channel."""

    SCHEMA = {
        **_VIEWER_CHANNEL_SCHEMA,
        "membership": "string",
        "lastSeen": "timestamp",
        "firstMemberAt": "timestamp",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, self.SCHEMA, tuple(VIEWER_CHANNEL_KEYS))

    def start(self, inbox: Inbox, runner: Runner) -> list[StreamingQuery]:
        """Start updating the table. Ordering is by event time, so a late chat never overwrites a newer one."""
        membership = F.col("membership")
        latest = F.max(F.struct("timestamp", "id", "membership"))
        badges = (
            inbox.events("chats")
            .accepted.filter(is_membership_known(membership))
            .groupBy(*VIEWER_CHANNEL_KEYS)
            .agg(
                latest["membership"].alias("membership"),
                latest["timestamp"].alias("lastSeen"),
                F.min(F.when(has_badge(membership), F.col("timestamp"))).alias(
                    "firstMemberAt"
                ),
            )
        )
        return [runner.upsert("memberships", badges, self.table)]

    def read(self) -> DataFrame:
        """Return the current memberships."""
        return self.table.read()


class LiveSessions:
    """Chat sessions per viewer and channel, split by inactivity longer than ``gap`` milliseconds.

    Spark finalizes session windows at the watermark. This job uses the stored sessions as state, so
    an arbitrarily late chat can still extend a session or merge two. Stored sessions are split every
    ``partition`` milliseconds, so a batch reads only the partitions that contain its chats.
    """

    SCHEMA = {
        **_VIEWER_CHANNEL_SCHEMA,
        "start": "timestamp",
        "end": "timestamp",
        "period": "string",
        "events": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: int = 30 * MINUTE,
        partition: int = DAY,
    ) -> None:
        self.table = KeyedTable(
            spark, path, self.SCHEMA, (*VIEWER_CHANNEL_KEYS, "start", "end", "period")
        )
        self.gap, self.partition = gap, partition

    def start(self, inbox: Inbox, runner: Runner) -> list[StreamingQuery]:
        """Start updating the table."""
        chats = inbox.events("chats").accepted.select(*VIEWER_CHANNEL_KEYS, "timestamp")
        return [runner.each_batch("sessions", chats, self.add)]

    def add(self, chats: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch with the stored sessions it may affect, and write only the changes."""
        keys = [*VIEWER_CHANNEL_KEYS, "period"]
        period = slot("timestamp", self.partition).cast("string")
        with cached(
            aggregate_slot_spans(chats.withColumn("period", period), keys, self.gap)
        ) as spans:
            if periods := [
                row.period for row in spans.select("period").distinct().collect()
            ]:
                stored_sessions = self.table.read(
                    periods, before=batch_id, only=spans.select(*keys)
                )
                self.table.exchange(
                    stored_sessions,
                    merge_spans(
                        union_by_name([spans, stored_sessions]), keys, self.gap
                    ),
                    batch_id,
                )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        sessions = merge_spans(self.table.read(), VIEWER_CHANNEL_KEYS, self.gap)
        return sessions.toDF(*VIEWER_CHANNEL_KEYS, "firstChat", "lastChat", "chats")
