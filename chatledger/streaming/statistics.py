"""Incremental monthly statistics, with a per-batch cost that doesn't grow with history.

Spark does not support exact distinct counts on streams. Each job instead unions the events with a
deduplicated stream of keys, then counts both in a single streaming aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatledger import schemas
from chatledger.operators.joins import union_by_name
from chatledger.plans.revenue import with_yen
from chatledger.plans.statistics import (
    CHANNEL_MONTH_KEYS,
    CHATTED,
    CHATTED_AS_MEMBER,
    DISTINCT_COUNTS,
    build_chat_facts,
    has_fact,
    total_and_average,
)
from chatledger.sources.loads import KeyedTable
from chatledger.streaming.distinct import deduplicate_stream
from chatledger.streaming.inbox import Inbox
from chatledger.streaming.runner import Runner


class LiveChatStats:
    """Chat statistics aggregated from the chat, ban and deletion streams."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, schemas.CHAT_STATS, tuple(CHANNEL_MONTH_KEYS)
        )

    def start(self, inbox: Inbox, runner: Runner) -> list[StreamingQuery]:
        """Start updating the table. Moderation counts are held in state until their channel and month have a chat."""
        facts = build_chat_facts(
            *(inbox.events(name).accepted for name in ("chats", "bans", "deletions"))
        )
        fact_flag = F.explode(F.lit(list(DISTINCT_COUNTS.values()))).alias("first")
        exploded_facts = (
            facts.select("*", fact_flag).filter(has_fact(F.col("first"))).drop("facts")
        )
        stats = (
            union_by_name(
                [facts, deduplicate_stream(exploded_facts, exploded_facts.columns)]
            )
            .groupBy(*CHANNEL_MONTH_KEYS)
            .agg(
                F.count_if(has_fact(CHATTED)).alias("chats"),
                F.count_if(has_fact(CHATTED_AS_MEMBER)).alias("memberChats"),
                *[
                    F.count_if(F.col("first") == fact).alias(name)
                    for name, fact in DISTINCT_COUNTS.items()
                ],
            )
        )
        return [
            runner.upsert("chat_stats", stats.filter(F.col("chats") > 0), self.table)
        ]

    def read(self) -> DataFrame:
        """Return the current statistics."""
        return self.table.read()


class LiveSuperchatStats:
    """Revenue statistics aggregated from the superchat stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, schemas.SUPERCHAT_STATS, tuple(CHANNEL_MONTH_KEYS)
        )

    def start(self, inbox: Inbox, runner: Runner) -> list[StreamingQuery]:
        """Start updating the table."""
        superchats = inbox.events("superchats").accepted
        payers = superchats.select(
            *CHANNEL_MONTH_KEYS, F.col("authorChannelId").alias("newPayer")
        )
        stats = (
            union_by_name(
                [
                    with_yen(superchats, inbox.exchange_rates()),
                    deduplicate_stream(payers, payers.columns),
                ]
            )
            .groupBy(*CHANNEL_MONTH_KEYS)
            .agg(
                F.count("id").alias("superChats"),
                F.count("newPayer").alias("uniqueSuperChatters"),
                *total_and_average(F.sum("amountJPY"), F.count("amountJPY"), "SC"),
                *total_and_average(
                    F.sum(F.length("body")), F.count("body"), "MessageLength"
                ),
                F.mode("currency", deterministic=True).alias("mostFrequentCurrency"),
                F.mode("color", deterministic=True).alias("mostFrequentColor"),
            )
        )
        return [runner.upsert("superchat_stats", stats, self.table)]

    def read(self) -> DataFrame:
        """Return the current statistics."""
        return self.table.read()
