"""Checkpoint, trigger and sink setup for streaming queries."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatledger.session import WRITE_SETTINGS, session_settings
from chatledger.sources import files
from chatledger.sources.loads import KeyedTable
from chatledger.sources.tables import MonthlyTable

_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# Unbounded state outgrows the heap, so keep it on disk in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CHECKPOINTING_KEY: "true",
}


@dataclass(frozen=True)
class Runner:
    """Starts a job's streaming queries with a shared checkpoint root and trigger.

    Without an ``interval`` such as "1 minute", the job processes the available input and stops.
    ``state_partitions`` cannot be changed after the first run, so size it for future traffic. It
    defaults to the session's number of shuffle partitions.
    """

    checkpoints: str
    interval: str | None = None
    state_partitions: int | None = None

    def append(self, name: str, df: DataFrame, table: MonthlyTable) -> StreamingQuery:
        """Append every row exactly once. Batch jobs must not write to the same table."""
        writer = (
            df.select(*table.schema).writeStream.format("parquet").partitionBy("period")
        )
        # Changelog checkpointing speeds up commits, but a restart must replay the changelogs. A job that stops
        # after each delivery checkpoints incremental snapshots instead, which the next run can open directly.
        defaults = (
            _STATE_STORE_DEFAULTS
            if self.interval
            else {**_STATE_STORE_DEFAULTS, _CHANGELOG_CHECKPOINTING_KEY: "false"}
        )
        return self._start(
            df.sparkSession, name, writer.option("path", table.path), defaults
        )

    def upsert(
        self, name: str, aggregates: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation after each micro-batch."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution, but the write needs it to size its output files.
            with session_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                table.upsert(batch_df, batch_id)

        writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return self._start(aggregates.sparkSession, name, writer)

    def each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its id. The last batch may be replayed after a failure."""
        return self._start(
            df.sparkSession, name, df.writeStream.foreachBatch(process_batch)
        )

    def _start(
        self,
        spark: SparkSession,
        name: str,
        writer: DataStreamWriter,
        defaults: Mapping[str, str] = _STATE_STORE_DEFAULTS,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", files.join(self.checkpoints, name)
        )
        state_conf = {
            key: spark.conf.get(key, value) for key, value in defaults.items()
        }
        if self.state_partitions:
            state_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session configuration when it starts.
        with session_settings(spark, {**WRITE_SETTINGS, **state_conf}):
            return writer.start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
