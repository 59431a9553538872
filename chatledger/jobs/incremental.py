"""Incrementally update chat statistics as events arrive in numbered loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger import schemas
from chatledger.functions.times import UNDATED, to_period_or_undated
from chatledger.plans import statistics
from chatledger.plans.normalize import COLLECTIONS, COVERAGE, Coverage
from chatledger.plans.statistics import CHANNEL_MONTH_KEYS
from chatledger.session import write_concurrently
from chatledger.sources import files
from chatledger.sources.export import Export
from chatledger.sources.loads import KeyedTable, LoadLog

_EVENT_SCHEMAS = {
    "chats": schemas.CHATS,
    "bans": schemas.BANS,
    "deletions": schemas.DELETIONS,
}


class ChatStatsStore:
    """File-based store for chats, bans, deletions and their monthly statistics.

    Distinct counts aren't additive, so the months affected by a load are recomputed from their
    stored events. Other months are neither read nor written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.events = {
            name: LoadLog(
                spark, files.join(folder, name), {**schema, "period": "string"}
            )
            for name, schema in _EVENT_SCHEMAS.items()
        }
        path = files.join(folder, "chat_stats")
        self.stats = KeyedTable(
            spark, path, schemas.CHAT_STATS, tuple(CHANNEL_MONTH_KEYS)
        )

    def add(self, export: Export, load: int, coverage: Coverage = COVERAGE) -> None:
        """Ingest a load and upsert its statistics. Load numbers must increase; retry a failure with the same number."""
        writes = []
        for name, log in self.events.items():
            spec = COLLECTIONS[name]
            events = spec.normalize(export.read(spec.raw_table), coverage).accepted
            events_with_period = events.withColumn(
                "period", to_period_or_undated("timestamp")
            )
            writes.append(partial(log.write, events_with_period, load))
        write_concurrently(export.spark, writes)

        logs = self.events.values()
        affected_months = {period for log in logs for period in log.periods(load)} - {
            UNDATED
        }
        recomputed = statistics.chat_stats(
            *(log.read(affected_months, before=load + 1) for log in logs)
        )
        previous = self.stats.read(affected_months, before=load)
        self.stats.upsert(recomputed.subtract(previous), load)

    def changes(self, load: int) -> DataFrame:
        """Return the statistics as of a load, with each row labeled inserted, updated or unchanged."""
        stats_struct = F.struct(*schemas.CHAT_STATS)
        previous = self.stats.read(before=load).select(
            *CHANNEL_MONTH_KEYS, stats_struct.alias("previous")
        )
        change_type = (
            F.when(F.col("previous").isNull(), "inserted")
            .when(F.col("previous") == stats_struct, "unchanged")
            .otherwise("updated")
        )
        current = self.stats.read(before=load + 1).join(
            previous, CHANNEL_MONTH_KEYS, "left"
        )
        return current.select(*schemas.CHAT_STATS, change_type.alias("change"))
