"""File-based tables, each defined by a path and a schema and accessed through Spark.

Writers select only the declared columns, so extra columns can't leak into published files.
"""

import dataclasses
import posixpath
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Container, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.months import ALL_MONTHS, Months
from chatledger.schemas import Schema, to_ddl, without_period
from chatledger.session import WRITE_SETTINGS, session_settings
from chatledger.sources import files

# Use RFC 4180 quoting and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n"}
_CSV_READ_OPTIONS = {
    "mode": "FAILFAST",
    "multiLine": True,
    "enforceSchema": False,
    # Defaults to U+0000, which would cause that character to be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    # Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
    # if nullValue is a sentinel that never occurs in the data.
    "nullValue": uuid.uuid4().hex,
}
# _SEAL is the commit marker for a fully written staging table; _STAMP stores a table's input fingerprint.
_SEAL, _STAMP = "_SEALED", "_BUILT"


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items()]
    return spark.range(1).select(*columns).filter(F.lit(False))


@dataclass(frozen=True)
class Table(ABC):
    """Base class for tables stored as a folder of files with a declared schema."""

    spark: SparkSession
    path: str
    schema: Schema

    def exists(self) -> bool:
        """Return whether the table or a committed staging copy of it exists."""
        return files.exists(self.spark, self.path) or bool(self._sealed_drafts())

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current contents.

        Data is staged first, so a failed write leaves the table intact. The staging table is moved into place
        if the table is new. Otherwise it is committed and copied over, and ``read`` uses it until the copy completes.
        """
        with self.draft() as staging_table:
            staging_table._overwrite(df)
            if not self.exists():
                files.rename(self.spark, staging_table.path, self.path)
                return
            self.stamp(None)
            stale_folders = self._sealed_drafts()
            files.touch(
                self.spark, files.join(posixpath.dirname(staging_table.path), _SEAL)
            )
            self._overwrite(staging_table.read())
            for folder in stale_folders:
                self.at(folder)._overwrite(empty_dataframe(self.spark, self.schema))

    def refresh(self, df: DataFrame, months: Container[str] = ()) -> None:
        """Write the output of a run over ``months``. Unpartitioned tables are fully overwritten."""
        self.replace(df)

    def origin(self) -> str | None:
        """Return the recorded input fingerprint, or None if it is unset or was cleared by a later write."""
        return files.read_small_file(self.spark, files.join(self.path, _STAMP)) or None

    def stamp(self, fingerprint: str | None) -> None:
        """Record the fingerprint of the inputs the table was built from, or clear it if None."""
        if fingerprint != self.origin():
            files.write_bytes(
                self.spark, files.join(self.path, _STAMP), (fingerprint or "").encode()
            )

    def at(self, path: str) -> Self:
        """Return a copy of this table definition that points to ``path``."""
        return dataclasses.replace(self, path=path)

    @contextmanager
    def draft(self) -> Iterator[Self]:
        """Yield an unwritten staging table of the same type in a temporary, hidden sibling folder."""
        parent, name = posixpath.split(self.path)
        prefix = f".{name}.draft-{time.time_ns()}"
        with files.temporary_folder(
            self.spark, parent or ".", prefix, keep_if=_SEAL
        ) as folder:
            yield self.at(files.join(folder, "rows"))

    @abstractmethod
    def _overwrite(self, df: DataFrame) -> None:
        """Overwrite the table in place."""

    def _sealed_drafts(self) -> list[str]:
        parent, name = posixpath.split(self.path)
        markers = files.glob_paths(
            self.spark, files.join(parent or ".", f".{name}.draft-*", _SEAL)
        )
        return [posixpath.dirname(marker) for marker in markers]

    def _current_path(self) -> str:
        staging_folders = self._sealed_drafts()
        return files.join(staging_folders[-1], "rows") if staging_folders else self.path


@dataclass(frozen=True)
class ParquetTable(Table):
    """An unpartitioned Parquet table."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(self._current_path())

    def _overwrite(self, df: DataFrame) -> None:
        with session_settings(df.sparkSession, WRITE_SETTINGS):
            df.select(*self.schema).write.mode("overwrite").parquet(self.path)


@dataclass(frozen=True)
class MonthlyTable(Table):
    """A Parquet table partitioned by ``period``.

    ``private`` columns are written when present in the input, and are only readable through ``with_private``.
    """

    private: Schema = field(default_factory=dict)

    def read(self, months: Months = ALL_MONTHS) -> DataFrame:
        """Read the given months, pruning all other partitions."""
        df = self.spark.read.schema(to_ddl(self.schema)).parquet(self.path)
        return df.filter(months.has_period(F.col("period"))).select(*self.schema)

    def with_private(self) -> Self:
        """Return this table with its private columns included in the schema, for jobs that rewrite it."""
        return dataclasses.replace(
            self, schema={**self.schema, **self.private}, private={}
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. Spark stages the partitions itself, so no copy is needed."""
        if self.exists():
            self.refresh(df, ALL_MONTHS)
        else:
            super().replace(df)

    def refresh(self, df: DataFrame, months: Container[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate the other partitions in ``months``."""
        # Track one file per partition: if it still exists after the write, the partition wasn't overwritten.
        old_files = {
            period: self._any_file(period)
            for period in self.periods()
            if period in months
        }
        self._overwrite(df)
        for period, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self.month(period)._overwrite(empty_dataframe(self.spark, self.schema))

    def adopt(self, staging_table: Self, months: Container[str] = ()) -> None:
        """Apply ``refresh`` from a staging table, moving new partitions into place instead of copying them."""
        if not self.exists():
            files.rename(self.spark, staging_table.path, self.path)
            return
        self.stamp(None)
        existing_periods = self.periods()
        for period in set(staging_table.periods()) - set(existing_periods):
            files.rename(
                self.spark, staging_table.month(period).path, self.month(period).path
            )
        periods_to_refresh = [period for period in existing_periods if period in months]
        if periods_to_refresh or staging_table.periods():
            self.refresh(
                self.at(staging_table.path).with_private().read(), periods_to_refresh
            )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._write(df, "append")

    def periods(self) -> list[str]:
        """List the table's ``period`` partition values."""
        return files.list_partition_values(self.spark, self.path, "period")

    def month(self, period: str) -> ParquetTable:
        """Return a single partition as a standalone table."""
        path = files.join(self.path, f"period={period}")
        return ParquetTable(self.spark, path, without_period(self.schema))

    def _any_file(self, period: str) -> str | None:
        return next(
            files.glob_paths(
                self.spark, files.join(self.month(period).path, "*.parquet")
            ),
            None,
        )

    def _overwrite(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        self.stamp(None)
        columns = [*self.schema, *(name for name in self.private if name in df.columns)]
        writer = df.select(*columns).write.option("partitionOverwriteMode", "dynamic")
        with session_settings(df.sparkSession, WRITE_SETTINGS):
            writer.parquet(self.path, mode, partitionBy="period")


def balanced_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by ``period`` for writing, so small months produce one file and large ones span many tasks."""
    return df.hint("rebalance", "period")


@dataclass(frozen=True)
class CsvTable(Table):
    """A CSV table with headers. The output of each write is globally sorted by ``order``."""

    order: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema))
        return reader.options(**_CSV_OPTIONS, **_CSV_READ_OPTIONS).csv(
            self._current_path()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self.stamp(None)
        self._write(df, "append")

    def copy_to_file(self, path: str) -> "CsvTable":
        """Export the table to a single CSV file. This runs in one task, so use it only for small summaries."""
        target_table = CsvTable(self.spark, path, self.schema)
        with target_table.draft() as staging_table:
            staging_table._overwrite(
                self.read()
                .repartition(1)
                .sortWithinPartitions(*self.order or self.schema)
            )
            [part_file] = files.glob_paths(
                self.spark, files.join(staging_table.path, "part-*")
            )
            files.put_file(self.spark, part_file, path)
        return target_table

    def _overwrite(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        df = df.select(*self.schema)
        if self.order:
            df = df.orderBy(*self.order)
        df.write.options(**_CSV_WRITE_OPTIONS).csv(self.path, mode)


@dataclass(frozen=True)
class MonthlyCsvTable(CsvTable):
    """Monthly summaries stored as one CSV file per ``period``, so each month can be overwritten independently."""

    def refresh(self, df: DataFrame, months: Container[str] = ()) -> None:
        """Overwrite the months present in ``df``, and truncate the other stored months in ``months``."""
        if not self.exists():
            self.replace(df)
            return
        if self._sealed_drafts() or not self._periods():
            # Split an externally written table into monthly files, or complete an interrupted overwrite.
            self.replace(self.read())
        self.stamp(None)
        written_periods = self._put_months(df)
        for period in self._periods():
            if period in months and period not in written_periods:
                files.write_bytes(
                    self.spark,
                    self._file(period),
                    (",".join(self.schema) + "\n").encode(),
                )

    def _overwrite(self, df: DataFrame) -> None:
        if files.exists(self.spark, self.path):
            self._write(empty_dataframe(self.spark, self.schema), "overwrite")
        self._put_months(df)

    def _put_months(self, df: DataFrame) -> list[str]:
        # Set an explicit partition count so AQE doesn't coalesce these small writes into one task.
        num_partitions = self.spark.sparkContext.defaultParallelism
        partitioned_df = df.select(
            *self.schema, F.col("period").alias("month")
        ).repartition(num_partitions, "month")
        writer = partitioned_df.sortWithinPartitions(
            "month", *self.order
        ).write.partitionBy("month")
        files.make_folder(self.spark, self.path)
        with self.draft() as staging_table:
            writer.options(**_CSV_WRITE_OPTIONS, maxRecordsPerFile=0).csv(
                staging_table.path
            )
            part_files = files.glob_paths(
                self.spark, files.join(staging_table.path, "month=*", "part-*")
            )
            files_by_period = {
                part_file.split("/")[-2].removeprefix("month="): part_file
                for part_file in part_files
            }
            for period, part_file in files_by_period.items():
                files.put_file(self.spark, part_file, self._file(period))
        return list(files_by_period)

    def _periods(self) -> list[str]:
        return [
            path[-11:-4] for path in files.glob_paths(self.spark, self._file("????-??"))
        ]

    def _file(self, period: str) -> str:
        return files.join(self.path, f"part-{period}.csv")


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores each version in its own folder and reads the latest committed one.

    This makes overwrites atomic, even on object stores.
    """

    table: Table

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        version = self._newest()
        return (
            self._at(version).read()
            if version
            else empty_dataframe(self.table.spark, self.table.schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Write and commit a new version. DataFrames read from earlier versions remain valid."""
        snapshot = self._at(self._newest() + 1)
        snapshot.replace(df)
        files.touch(snapshot.spark, files.join(snapshot.path, "_FINISHED"))

    def _newest(self) -> int:
        markers = files.glob_paths(
            self.table.spark, files.join(self.table.path, "v*", "_FINISHED")
        )
        return max((int(marker.split("/")[-2][1:]) for marker in markers), default=0)

    def _at(self, version: int) -> Table:
        return self.table.at(files.join(self.table.path, f"v{version:06d}"))
