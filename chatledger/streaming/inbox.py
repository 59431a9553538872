"""Streaming source for the raw events that the collector writes to a landing directory as Parquet."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatledger.functions.times import object_id_to_timestamp
from chatledger.plans.normalize import COLLECTIONS, COVERAGE, Coverage, ValidationResult
from chatledger.schemas import RAW_TABLES, to_ddl
from chatledger.session import write_concurrently
from chatledger.sources import files
from chatledger.sources.export import Export
from chatledger.streaming.runner import Runner, await_all
from chatledger.workspace import create_scratch_dir


@dataclass(frozen=True)
class Inbox:
    """A landing directory with one subdirectory of incoming files per raw table.

    The ``exchange_rates`` table is read from ``rates_folder`` if set, otherwise from ``folder``.
    ``batch_bytes`` limits the input size of each micro-batch.
    """

    spark: SparkSession
    folder: str
    rates_folder: str | None = None
    coverage: Coverage = COVERAGE
    batch_bytes: int = 64 * 2**30

    def events(self, collection: str) -> ValidationResult:
        """Stream a collection's events normalized to the Complete schema, along with the rejected rows."""
        spec = COLLECTIONS[collection]
        raw_df = (
            self.spark.readStream.schema(to_ddl(RAW_TABLES[spec.raw_table]))
            .options(recursiveFileLookup=True, maxBytesPerTrigger=self.batch_bytes)
            .parquet(files.join(self.folder, spec.raw_table))
        )
        return spec.normalize(raw_df, self.coverage)

    def exchange_rates(self) -> DataFrame:
        """Read the static exchange rate table."""
        return Export(self.spark, self.rates_folder or self.folder).read(
            "exchange_rates"
        )


Job = Callable[[Inbox, Runner], Iterable[StreamingQuery]]


def replay(
    export: Export, collections: Sequence[str], job: Job, num_deliveries: int = 3
) -> None:
    """Replay an export through a streaming job in ingestion order.

    The job starts and stops once per delivery, as it would under a scheduler.
    """
    spark = export.spark
    raw_tables = {
        name: export.read(name)
        for name in (COLLECTIONS[c].raw_table for c in collections)
    }
    delivery_col = _delivery_index(next(iter(raw_tables.values())), num_deliveries)
    # State is only needed during the replay, so use one partition per core unless the session overrides it.
    num_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    runner = Runner(
        create_scratch_dir(spark, "replay"), state_partitions=int(num_partitions)
    )
    with files.temporary_folder(spark, runner.checkpoints, "deliveries") as temp_dir:
        inbox = Inbox(spark, files.join(temp_dir, "inbox"), export.folder)

        def stage_deliveries(name: str) -> None:
            deliveries_df = raw_tables[name].withColumn("delivery", delivery_col)
            deliveries_df.write.parquet(
                files.join(temp_dir, "held", name), partitionBy="delivery"
            )
            files.make_folder(spark, files.join(inbox.folder, name))

        write_concurrently(
            spark, [partial(stage_deliveries, name) for name in raw_tables]
        )
        for index in range(num_deliveries):
            for name in raw_tables:
                staged_path = files.join(temp_dir, "held", name, f"delivery={index}")
                if files.exists(spark, staged_path):
                    files.rename(
                        spark, staged_path, files.join(inbox.folder, name, str(index))
                    )
            await_all(job(inbox, runner))


def _delivery_index(raw_df: DataFrame, num_deliveries: int) -> Column:
    """Return each document's delivery index, based on approximate ingestion time quantiles of ``raw_df``."""
    ingestion_time = F.coalesce(
        F.unix_seconds(object_id_to_timestamp(F.col("_id"))), F.lit(0)
    )
    probabilities = [index / num_deliveries for index in range(1, num_deliveries)]
    boundaries = raw_df.select(ingestion_time.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    return sum(
        ((ingestion_time > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
