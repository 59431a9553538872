"""Helpers for SparkSession creation, temporary config overrides and concurrent writes."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark's default Parquet timestamp, INT96, has no min/max statistics and no time zone.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession that defaults to UTC. The library also works with any existing session."""
    options = {
        "spark.sql.session.timeZone": "UTC",
        # Jobs run many short, similar queries, so a larger codegen cache avoids recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the call site of a column expression takes longer than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **WRITE_SETTINGS,
        **(settings or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [
        key for key, value in settings.items() if original_values[key] != value
    ]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])


def write_concurrently(
    spark: SparkSession, write_fns: Iterable[Callable[[], object]]
) -> list:
    """Run independent writes concurrently, so small writes can use cores left idle by large ones.

    Waits for all writes to finish, then returns their results in order or raises the first failure.
    """
    inherit_properties = inheritable_thread_target(spark)
    # Apply the settings around the whole pool so one thread can't reset them while another is writing.
    with session_settings(spark, WRITE_SETTINGS), ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_properties(write_fn)) for write_fn in write_fns]
    return [future.result() for future in futures]
