"""Scratch space on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chatledger.session import session_settings
from chatledger.sources import files

# Shuffle files are no longer needed once the result is materialized.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return files.make_temp_folder(
        spark, _get_scratch_root(spark), f"chatledger-{label}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, "step"))


class IntermediateTables(ExitStack):
    """Context manager that stores a computation's intermediate tables and deletes them on exit.

    A DataFrame returned from the ``with`` block must not depend on them, so ``materialize`` it first.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark
        self._removers: dict[DataFrame, ExitStack] = {}

    def folder(self) -> str:
        """Create a scratch directory that is deleted on exit."""
        return self.enter_context(self._temporary_folder())

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame to a scratch table that is deleted on exit."""
        cleanup_stack = self.enter_context(ExitStack())
        table = _write_and_read_back(
            rows, cleanup_stack.enter_context(self._temporary_folder())
        )
        self._removers[table] = cleanup_stack
        return table

    def store_with(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize a DataFrame and compute aggregate metrics over it in the same job."""
        observation = Observation()
        table = self.store(
            rows.observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            )
        )
        return table, observation.get

    def release(self, *tables: DataFrame) -> None:
        """Delete intermediate tables early, once their downstream tables are written."""
        for table in tables:
            self._removers.pop(table).close()

    def _temporary_folder(self):
        return files.temporary_folder(
            self._spark, _get_scratch_root(self._spark), "chatledger-step"
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame on the executors and unpersist it on exit.

    Unlike ``materialize``, this leaves no files behind, which suits long-running streams. The
    lineage is preserved, so partitions lost with an executor are recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with session_settings(spark, _FREE_SHUFFLES):
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that the whole cluster shares."
        )
    return tempfile.gettempdir()
