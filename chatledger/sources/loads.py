"""Incrementally loaded tables for streaming and batch jobs.

A load is a numbered batch of rows, such as a micro-batch. Each load is written to its own partitions,
so write cost doesn't grow with history, earlier files are never modified, and retrying a failed load
is idempotent. A ``period`` here can be any time interval, not only a month.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.operators.joins import union_by_name, semi_join
from chatledger.operators.ranking import first_per_key
from chatledger.schemas import Schema, to_ddl
from chatledger.session import WRITE_SETTINGS, session_settings
from chatledger.sources import files
from chatledger.sources.tables import balanced_by_month, empty_dataframe

COMPACT_AFTER = 32
# Placeholder partition value for tables without a period column.
_UNPARTITIONED_PERIOD = "all"


@dataclass(frozen=True)
class LoadLog:
    """A log of the rows from every load, partitioned by ``period`` and ``load``.

    Once a period accumulates ``compact_after`` loads, their rows are passed through ``merge`` and compacted
    into a single load under the last load ID covered. Reads use the compacted load instead of the originals.
    """

    spark: SparkSession
    path: str
    schema: Schema
    compact_after: int = COMPACT_AFTER
    merge: Callable[[DataFrame], DataFrame] | None = None

    def write(self, df: DataFrame, load_id: int) -> None:
        """Write one load, then compact earlier loads in any of its periods that have reached the threshold."""
        if load_id == 0 and any(
            files.glob_paths(
                self.spark, files.join(self.path, "period=*", "load=[1-9]*")
            )
        ):
            raise ValueError(
                f"{self.path} is past its first load. Was its job's checkpoint lost?"
            )
        self._store(df, self.path, load_id)
        if load_id < self.compact_after:
            return
        _, loads = self._live(self.periods(load_id), before=load_id)
        if periods_to_compact := [
            period for period, ids in loads.items() if len(ids) >= self.compact_after
        ]:
            history_df = self.read(periods_to_compact, before=load_id)
            merged_df = self.merge(history_df) if self.merge else history_df
            # Sort by time so that timestamp range filters can skip most row groups.
            sort_columns = [
                column for column in ("period", "timestamp") if column in self.schema
            ]
            self._store(
                merged_df.orderBy(*sort_columns) if sort_columns else merged_df,
                self._compacted,
                load_id - 1,
            )

    def periods(self, load_id: int | None = None) -> list[str]:
        """List the periods written by the given load, or all periods if no load is given."""
        if load_id is None:
            return files.list_partition_values(self.spark, self.path, "period")
        paths = files.glob_paths(
            self.spark, files.join(self.path, "period=*", f"load={load_id}")
        )
        return [path.split("/")[-2].removeprefix("period=") for path in paths]

    def begun(self, periods: Iterable[str], before: int) -> set[str]:
        """Return the subset of ``periods`` that contain rows from loads earlier than ``before``."""
        compacted_loads, loads = self._live(sorted(periods), before)
        return {*compacted_loads, *loads}

    def read(
        self, periods: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read rows with their ``load`` ID, optionally limited to ``periods`` or loads earlier than ``before``."""
        compacted_loads, loads = self._live(
            self.periods() if periods is None else sorted(periods), before
        )
        recent_df = self._scan(self.path, loads)
        return (
            recent_df.union(self._scan(self._compacted, compacted_loads))
            if compacted_loads
            else recent_df
        )

    def read_load(self, load_id: int) -> DataFrame:
        """Read the rows of a single load."""
        return self._scan(
            self.path, {period: [load_id] for period in self.periods(load_id)}
        )

    @property
    def _compacted(self) -> str:
        return files.join(self.path, "compacted")

    def _live(self, periods: Sequence[str], before: int | None) -> tuple[dict, dict]:
        """Return the latest compacted load ID and the IDs of subsequent loads, each keyed by period."""
        compacted_loads = defaultdict(list)
        loads = defaultdict(list)
        for folder, ids_by_period in (
            (self._compacted, compacted_loads),
            (self.path, loads),
        ):
            for path in files.glob_paths(
                self.spark,
                files.join(folder, f"period={{{','.join(periods)}}}", "load=*"),
            ):
                period, load_id = (
                    part.partition("=")[2] for part in path.split("/")[-2:]
                )
                if before is None or int(load_id) < before:
                    ids_by_period[period].append(int(load_id))
        last_compacted = {period: max(ids) for period, ids in compacted_loads.items()}
        uncompacted = {
            period: [n for n in ids if n > last_compacted.get(period, -1)]
            for period, ids in loads.items()
        }
        return {
            period: [load_id] for period, load_id in last_compacted.items()
        }, uncompacted

    def _scan(self, folder: str, loads: dict[str, list[int]]) -> DataFrame:
        schema = {**self.schema, "load": "bigint"}
        paths = [
            files.join(folder, f"period={period}", f"load={n}")
            for period in loads
            for n in loads[period]
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", folder)
            .parquet(*paths)
            .select(*schema)
        )

    def _store(self, df: DataFrame, folder: str, load_id: int) -> None:
        df = df.select(*self.schema, F.lit(load_id).alias("load"))
        if "period" not in self.schema:
            df = df.withColumn("period", F.lit(_UNPARTITIONED_PERIOD))
        writer = df.write.partitionBy("period", "load").option(
            "partitionOverwriteMode", "dynamic"
        )
        with session_settings(df.sparkSession, WRITE_SETTINGS):
            writer.parquet(folder, "overwrite")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where later loads supersede earlier ones."""

    spark: SparkSession
    path: str
    schema: Schema
    keys: tuple[str, ...]
    compact_after: int = COMPACT_AFTER

    def upsert(self, df: DataFrame, load_id: int) -> None:
        """Insert or update rows by key. Rows where ``retired`` is true are tombstones that delete the key."""
        if "retired" not in df.columns:
            df = df.withColumn("retired", F.lit(False))
        self._log.write(
            balanced_by_month(df) if "period" in self.schema else df, load_id
        )

    def exchange(self, old_df: DataFrame, new_df: DataFrame, load_id: int) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the changes."""
        df = union_by_name(
            [
                old_df.withColumn("retired", F.lit(True)),
                new_df.withColumn("retired", F.lit(False)),
            ]
        )
        changes_df = (
            df.repartition(*self.keys)
            .groupBy(*self.schema)
            .agg(F.count("*").alias("sides"), F.max("retired").alias("retired"))
            .filter(F.col("sides") == 1)
        )
        self.upsert(first_per_key(changes_df, self.keys, ["retired"]), load_id)

    def read(
        self,
        periods: Iterable[str] | None = None,
        before: int | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to ``periods`` or loads earlier than ``before``.

        ``only`` contains a subset of the key columns and filters rows by semi join before the deduplication shuffle.
        """
        versions_df = self._log.read(periods, before)
        if only is not None:
            versions_df = semi_join(versions_df, only, only.columns)
        return self._current(versions_df).select(*self.schema)

    @property
    def _log(self) -> LoadLog:
        schema = {**self.schema, "retired": "boolean"}
        return LoadLog(self.spark, self.path, schema, self.compact_after, self._current)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.keys, [F.desc("load")]).filter(
            ~F.col("retired")
        )
