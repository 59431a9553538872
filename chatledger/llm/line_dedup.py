"""Incremental line deduplication across documents, using only DataFrame operations.

Previously seen lines are stored as levelled sorted runs of 128-bit hashes. All runs share the same
bucketing, so a batch's hashes are sort-merge anti-joined against each run without shuffling it.
Only compaction rewrites historical data.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
"""

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.llm.frames import (
    restore_columns,
    stash_columns,
    get_shuffle_partitions,
    sanitize_text,
)
from chatledger.operators.joins import lookup_join, union_by_name
from chatledger.sources import files
from chatledger.workspace import IntermediateTables, materialize

_HASH_COLUMNS = ["high", "low"]
# Ids may not be unique, so rows are keyed by id and text hash.
_ROW_KEY = ["owner", "version"]
_MAX_ID = 2**63 - 1


@dataclass(frozen=True, order=True)
class Run:
    """A sorted run of the hashes first seen in batches ``first`` to ``last``."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        """The name of the run's folder."""
        return f"run-{self.first}-{self.last}-{self.level}"

    def covers(self, other: "Run") -> bool:
        """Return whether ``other`` was compacted into this run."""
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


@dataclass(frozen=True)
class LineIndex:
    """Index of line hashes from all processed batches, persisted in a folder across sessions.

    Every ``fanout`` runs at one level are compacted into one at the next, so each batch is joined
    against a logarithmic number of runs. A folder must always be opened with the same ``buckets``
    and ``min_chars``.
    """

    spark: SparkSession
    folder: str
    buckets: int
    fanout: int = 4
    min_chars: int = 10

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("Compaction needs a fanout of two or more.")
        if set(files.list_partition_values(self.spark, self.folder, "buckets")) - {
            str(self.buckets)
        }:
            raise ValueError(
                f"{self.folder} was written with another number of buckets."
            )

    def deduplicate(
        self, batch_id: int, docs: DataFrame, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Deduplicate one batch as ``dedup_lines`` does, also dropping lines seen in earlier batches.

        Batch ids must increase. The latest batch may be retried, for example after a crash.
        """
        duplicates = self.add(batch_id, _hash_lines(docs, id, text, self.min_chars))
        return _remove_lines(docs, _group_duplicates_by_row(duplicates), id, text)

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Write a batch's new hashes as a run, and return the lines already seen in an earlier document."""
        if any(
            run.last > batch_id or run.level and run.last == batch_id
            for run in self.runs()
        ):
            raise ValueError(
                f"Batch {batch_id} is older than the latest one in {self.folder}."
            )
        new_hashes = (
            lines.groupBy(*_HASH_COLUMNS)
            .agg(F.min("owner").alias("owner"))
            .repartition(self.buckets, *_HASH_COLUMNS)
        )
        for run in self._compact(before=batch_id):
            new_hashes = new_hashes.join(
                self.read(run).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        batch_run = Run(batch_id, batch_id, 0)
        self._write(batch_run, new_hashes)
        # Including the owner in the join key avoids skew from lines that occur in many documents.
        return lookup_join(
            lines, self.read(batch_run), [*_HASH_COLUMNS, "owner"], "left_anti"
        )

    def runs(self) -> list[Run]:
        """Return the committed runs not superseded by compaction, oldest first."""
        committed = self._finished()
        return [
            run
            for run in committed
            if not any(other.covers(run) for other in committed)
        ]

    def superseded(self) -> list[str]:
        """Return the folders that later batches won't read. The caller is responsible for deleting them."""
        active_runs = self.runs()
        return [
            self._path(run.name) for run in self._finished() if run not in active_runs
        ]

    def read(self, run: Run) -> DataFrame:
        """Read a run as a bucketed table of hashes, each with the id of the first document containing it."""
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (high BIGINT, low BIGINT, owner BIGINT) USING parquet"
                f" CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self.buckets} BUCKETS"
                " LOCATION {path}",
                path=next(files.glob_paths(self.spark, self._path(run.name))),
            )
            return self.spark.table(table)

    def _compact(self, before: int) -> list[Run]:
        """Compact full levels among the runs of earlier batches, and return the resulting runs."""
        runs = [run for run in self.runs() if run.last < before]
        while len(runs) >= self.fanout and runs[-self.fanout].level == runs[-1].level:
            input_runs = runs[-self.fanout :]
            merged = Run(
                input_runs[0].first, input_runs[-1].last, input_runs[0].level + 1
            )
            self._write(
                merged,
                union_by_name(map(self.read, input_runs)).repartition(
                    self.buckets, *_HASH_COLUMNS
                ),
            )
            runs[-self.fanout :] = [merged]
        return runs

    def _write(self, run: Run, rows: DataFrame) -> None:
        files.make_folder(self.spark, self._path(run.name))
        path = next(files.glob_paths(self.spark, self._path(run.name)))
        writer = (
            rows.write.mode("overwrite")
            .bucketBy(self.buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=path)

    def _finished(self) -> list[Run]:
        success_markers = files.glob_paths(self.spark, self._path("run-*/_SUCCESS"))
        return sorted(
            Run(*map(int, marker.split("/")[-2].split("-")[1:]))
            for marker in success_markers
        )

    def _path(self, name: str) -> str:
        return files.join(self.folder, f"buckets={self.buckets}", name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, and drop the table on exit without deleting its files.

        Spark needs a catalog entry to pick up bucketing metadata.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def dedup_lines(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    min_chars: int = 10,
    batches: int = 3,
    fanout: int = 2,
) -> DataFrame:
    """Drop lines whose key has at least ``min_chars`` characters and occurs in a document with a smaller id.

    The input is split into ``batches`` ranges of integer ids and processed through a temporary
    ``LineIndex``; the result doesn't depend on the batch count. The text is replaced by its remaining
    lines, and ``n_lines`` (before dropping) and ``n_dropped`` are added or replaced.

    Returns one row per input row. A null or empty text counts as one empty line and is returned
    empty. Duplicates within a document are kept. Rows that share an id count as one document, as do
    rows with a null id, which are ordered last.
    """
    with IntermediateTables(docs.sparkSession) as tables:
        lines = tables.store(_hash_lines(docs, id, text, min_chars))
        index = LineIndex(
            docs.sparkSession,
            tables.folder(),
            get_shuffle_partitions(docs),
            fanout,
            min_chars,
        )
        doc_id = F.col("owner")
        quantiles = [i / batches for i in range(batches)]
        lower_bounds = sorted(
            set(lines.agg(F.percentile_approx(doc_id, quantiles, 100)).first()[0] or [])
        )
        bound_filters = [
            F.lit(True),
            *[doc_id >= bound for bound in lower_bounds[1:]],
            F.lit(False),
        ]
        duplicates = [
            index.add(batch_id, lines.filter(current_filter & ~next_filter))
            for batch_id, (current_filter, next_filter) in enumerate(
                pairwise(bound_filters)
            )
        ]
        return _remove_lines(
            docs,
            materialize(_group_duplicates_by_row(union_by_name(duplicates))),
            id,
            text,
        )


def _row_columns(id: str, text: str) -> dict[str, Column]:
    return {
        "owner": F.coalesce(F.col(id).cast("long"), F.lit(_MAX_ID)),
        "version": F.xxhash64(sanitize_text(text)),
        "text": sanitize_text(text),
    }


def _hash_lines(docs: DataFrame, id: str, text: str, min_chars: int) -> DataFrame:
    lines = stash_columns(docs, **_row_columns(id, text)).select(
        *_ROW_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    line, num_chars = F.col("line"), F.col("chars")
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    key = F.when(F.octet_length(line) == num_chars, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        lines.withColumn("line", F.btrim(line, F.lit(string.whitespace)))
        .withColumn("chars", F.length(line))
        .filter(num_chars >= min_chars)
        .withColumn("key", key)
        .select(
            *_ROW_KEY,
            "number",
            F.xxhash64("key").alias("high"),
            F.xxhash64("chars", "key").alias("low"),
        )
    )


def _group_duplicates_by_row(duplicates: DataFrame) -> DataFrame:
    return duplicates.groupBy(*_ROW_KEY).agg(F.collect_set("number").alias("dropped"))


def _remove_lines(
    docs: DataFrame, duplicates_by_row: DataFrame, id: str, text: str
) -> DataFrame:
    rows = lookup_join(
        stash_columns(docs, **_row_columns(id, text)), duplicates_by_row, _ROW_KEY
    )
    lines = F.col("lines")
    dropped_indices = F.col("dropped")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
    )
    deduped_text = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
    results = {
        text: F.when(dropped_indices.isNull(), F.col("text")).otherwise(deduped_text),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_indices), F.lit(0)).cast("long"),
    }
    return restore_columns(
        rows.withColumn("lines", F.split("text", "\n")), docs, results
    )
