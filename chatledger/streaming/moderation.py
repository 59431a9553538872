"""Streaming feeds for moderators.

Both feeds correlate each event with others that may have arrived at any earlier time. This needs the
full chat history, so it is stored in Parquet logs instead of streaming state. The logs have one partition
per ``partition`` milliseconds, and a batch reads only the time ranges around its own events.
"""

from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatledger.functions.text import normalize_body
from chatledger.functions.times import DAY, HOUR, MINUTE, slot
from chatledger.operators.joins import (
    lookup_join,
    split_by_key_bitmap,
    union_by_name,
    semi_join,
)
from chatledger.operators.timeline import find_first_burst
from chatledger.plans.moderation import filter_timestamped, filter_moderator_deletions
from chatledger.sources import files
from chatledger.sources.loads import LoadLog
from chatledger.streaming.inbox import Inbox
from chatledger.streaming.runner import Runner
from chatledger.workspace import cached

_EVENT_SCHEMA = {"id": "string", "timestamp": "timestamp", "period": "string"}
_CHAT_SCHEMA = {
    **_EVENT_SCHEMA,
    "authorChannelId": "string",
    "videoId": "string",
    "channelId": "string",
    "body": "string",
}
_FLOOD_KEY_SCHEMA = {"authorChannelId": "string", "videoId": "string", "text": "string"}
# Maximum number of time ranges per filter. Above this, the closest ranges are merged.
_MAX_TIME_RANGES = 32


class LiveDeletedChats:
    """Chats joined to their moderator deletion times. Either event may arrive first.

    A deletion matches from ``early`` milliseconds before its chat to ``late`` milliseconds after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        early: int = MINUTE,
        late: int = HOUR,
        partition: int = DAY,
    ) -> None:
        self.chats = LoadLog(spark, files.join(base_dir, "chats"), _CHAT_SCHEMA)
        self.deletions = LoadLog(
            spark, files.join(base_dir, "deletions"), _EVENT_SCHEMA
        )
        self.matches = LoadLog(
            spark,
            files.join(base_dir, "matches"),
            {**_CHAT_SCHEMA, "deletedAt": "timestamp"},
        )
        self.early = early
        self.late = late
        self.partition = partition

    def start(self, inbox: Inbox, runner: Runner) -> list[StreamingQuery]:
        """Start the feed. Both inputs share one query so that they stay in sync."""
        chats = inbox.events("chats").accepted.withColumn("isChat", F.lit(True))
        deletions = filter_timestamped(
            filter_moderator_deletions(inbox.events("deletions").accepted)
        )
        combined = union_by_name([chats, deletions.withColumn("isChat", F.lit(False))])
        events = _with_period_column(combined, self.partition).select(
            *_CHAT_SCHEMA, "isChat"
        )
        return [runner.each_batch("deleted_chats", events, self.add)]

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the logs and append any new matches."""
        with cached(events):
            self.chats.write(events.filter("isChat"), batch_id)
            self.deletions.write(events.filter(~F.col("isChat")), batch_id)
        chats = self.chats.read_load(batch_id)
        deletions = self.deletions.read_load(batch_id)
        margin_ms = max(self.early, self.late)
        chat_ranges, deletion_ranges = (
            _EventTimeRanges(df, margin_ms, self.partition) for df in (chats, deletions)
        )
        match_dfs = [
            self._match(chats, chat_ranges.read(self.deletions, before=batch_id + 1)),
            self._match(deletion_ranges.read(self.chats, before=batch_id), deletions),
        ]
        existing_matches = self.matches.read(
            chat_ranges.periods | deletion_ranges.periods, before=batch_id
        )
        self.matches.write(
            union_by_name(match_dfs).subtract(existing_matches.drop("load")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the distinct matches found so far."""
        return self.matches.read().drop("period", "load")

    def _match(self, chats: DataFrame, deletions: DataFrame) -> DataFrame:
        # Bucketed range join: a deletion covers two time slots, so even a hot id is only compared with nearby events.
        join_keys = ["id", "slot"]
        slot_ms = self.early + self.late
        first_slot = F.floor((F.unix_millis("deletedAt") - self.late) / slot_ms)
        bucketed_deletions = (
            deletions.select("id", F.col("timestamp").alias("deletedAt"))
            .distinct()
            .withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))
        )
        bucketed_chats = chats.select(
            *_CHAT_SCHEMA, slot("timestamp", slot_ms).alias("slot")
        )
        delay_ms = F.unix_millis("deletedAt") - F.unix_millis("timestamp")
        return (
            lookup_join(
                semi_join(bucketed_chats, bucketed_deletions, join_keys).distinct(),
                bucketed_deletions,
                join_keys,
                "inner",
            )
            .filter(delay_ms.between(-self.early, self.late))
            .select(*self.matches.schema)
        )


class LiveFloodAlerts:
    """Alerts for viewers who post the same text ``repeats`` times on a video within ``width`` milliseconds."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        repeats: int = 5,
        width: int = MINUTE,
        partition: int = DAY,
    ) -> None:
        self.posts = LoadLog(
            spark, files.join(base_dir, "posts"), {**_FLOOD_KEY_SCHEMA, **_EVENT_SCHEMA}
        )
        self.alerts = LoadLog(
            spark,
            files.join(base_dir, "alerts"),
            {**_FLOOD_KEY_SCHEMA, "timestamp": "timestamp"},
        )
        self.repeats = repeats
        self.width = width
        self.partition = partition

    def start(self, inbox: Inbox, runner: Runner) -> list[StreamingQuery]:
        """Start the feed."""
        posts = inbox.events("chats").accepted.withColumn(
            "text", normalize_body("body")
        )
        posts = _with_period_column(
            posts.filter(F.col("text") != ""), self.partition
        ).select(*self.posts.schema)
        return [runner.each_batch("flood_alerts", posts, self.add)]

    def add(self, posts: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the log and append an alert for each flood involving its posts."""
        self.posts.write(posts, batch_id)
        new_posts = self.posts.read_load(batch_id)
        boundary_posts = new_posts.filter(
            F.col("period").isin(self._bordering_periods(batch_id))
        )
        prior_posts = _EventTimeRanges(boundary_posts, self.width, self.partition).read(
            self.posts, before=batch_id
        )
        new_posts, boundary_posts, prior_posts = (
            df.withColumn("thread", F.xxhash64(*_FLOOD_KEY_SCHEMA))
            for df in (new_posts, boundary_posts, prior_posts)
        )
        # Few viewers repeat a message. Finding them shuffles only hashes, and the bitmap prefilter keeps
        # nearly all other messages out of the join.
        post_counts = (
            union_by_name(
                [new_posts, semi_join(prior_posts, boundary_posts, ["thread"])]
            )
            .groupBy("thread")
            .count()
        )
        with cached(
            post_counts.filter(F.col("count") >= self.repeats)
        ) as candidate_keys:
            prefiltered_posts, _ = split_by_key_bitmap(
                union_by_name([new_posts, prior_posts]), candidate_keys, ["thread"]
            )
            candidate_posts = lookup_join(
                prefiltered_posts, candidate_keys, ["thread"], "left_semi"
            )
            self.alerts.write(
                find_first_burst(
                    candidate_posts,
                    list(_FLOOD_KEY_SCHEMA),
                    "id",
                    self.repeats,
                    self.width,
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the time each flood first reached the threshold. A late chat can move it earlier."""
        return (
            self.alerts.read()
            .groupBy(*_FLOOD_KEY_SCHEMA)
            .agg(F.min("timestamp").alias("alertAt"))
        )

    def _bordering_periods(self, batch_id: int) -> list[str]:
        """Return the batch's periods within range of earlier batches' posts. Lists directories without scanning data."""
        max_offset = ceil(self.width / self.partition)
        neighbours_by_period = {
            period: {
                str(int(period) + offset)
                for offset in range(-max_offset, max_offset + 1)
            }
            for period in self.posts.periods(batch_id)
        }
        existing_periods = self.posts.begun(
            set().union(*neighbours_by_period.values()), before=batch_id
        )
        return [
            period
            for period, neighbours in neighbours_by_period.items()
            if neighbours & existing_periods
        ]


class _EventTimeRanges:
    """Time ranges within ``margin_ms`` of the given events, as partition ``periods`` and a filter predicate."""

    def __init__(self, events: DataFrame, margin_ms: int, partition: int) -> None:
        event_ms, ranges = F.unix_millis("timestamp"), []
        # Collects at most one row per calendar hour.
        hourly_bounds = events.groupBy(slot("timestamp", HOUR)).agg(
            F.min(event_ms) - margin_ms, F.max(event_ms) + margin_ms
        )
        spans = sorted((start, end) for _, start, end in hourly_bounds.collect())
        self.periods = {
            str(n)
            for start, end in spans
            for n in range(start // partition, end // partition + 1)
        }
        gaps = sorted(
            (start - end for (_, end), (start, _) in pairwise(spans)), reverse=True
        )
        merge_threshold = max([0, *gaps[_MAX_TIME_RANGES - 1 :]])
        for start, end in spans:
            ranges.append(
                (
                    (
                        ranges.pop()[0]
                        if ranges and start - ranges[-1][1] <= merge_threshold
                        else start
                    ),
                    end,
                )
            )
        predicates = [
            f"timestamp BETWEEN timestamp_millis({start}) AND timestamp_millis({end})"
            for start, end in ranges
        ]
        self._within = F.expr(" OR ".join(["false", *predicates]))

    def read(self, log: LoadLog, before: int) -> DataFrame:
        """Read the log's rows in these time ranges. The periods prune partitions, and the ranges prune row groups."""
        return log.read(self.periods, before).filter(self._within)


def _with_period_column(events: DataFrame, partition_ms: int) -> DataFrame:
    return events.withColumn("period", slot("timestamp", partition_ms).cast("string"))
