"""Helpers for running vectorised code on size-limited batches inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatledger.sources import files
from chatledger.workspace import create_scratch_dir

# Vectorised code allocates several per-word arrays, so keep slices small. This also improves CPU cache locality.
SLICE_BYTES = 1 << 20

BatchFunction = Callable[[pa.RecordBatch], Iterable[Mapping[str, object]]]

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per SparkContext, so they don't need it installed."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        # If the package isn't a directory, it was submitted as an archive and the executors already have it.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = files.join(create_scratch_dir(spark, "code"), f"{package_dir.name}.zip")
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(next(files.glob_paths(spark, path)))
        _shipped_contexts.add(sc)


def slice_by_budget(sizes: np.ndarray, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a sequence into slices whose total size is within one item of ``budget``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // budget)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points, len(sizes)])
        if end > start
    )


def slice_texts(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch non-null texts or token lists into slices of about ``budget`` total length, keeping each item whole."""
    length_fn = pc.list_value_length if texts.type.num_fields else pc.binary_length
    return slice_by_budget(length_fn(texts).to_numpy(), budget)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    budget: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a non-null text column and any additional columns.

    The function is broadcast along with the model it is bound to, so each worker loads the model once.
    """
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def compute_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in _release_memory_per_batch(batches):
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_texts(columns[0], budget):
                yield broadcast_func.value(*[column[row_slice] for column in columns])

    return F.arrow_udf(compute_slices, return_type)


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func``, which yields dicts of columns, to each batch. Batches are sliced by ``text`` size if present."""

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = (
                slice_texts(batch["text"])
                if "text" in batch.schema.names
                else [slice(None)]
            )
            yield from (batch[row_slice] for row_slice in slices)

    return _map_in_arrow(df, slice_batches, func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Like ``map_batches``, but each batch contains complete groups sorted by their integer keys.

    Unlike ``applyInArrow``, this processes many small groups per call. The caller must limit the group size.
    """

    def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = group_bounds(batch, keys)[-2]
            if last_group_start:
                yield batch[:last_group_start]
            pending = [batch[last_group_start:]]
        yield from pending

    return _map_in_arrow(
        df.repartition(*keys).sortWithinPartitions(*keys),
        rebatch_by_group,
        func,
        schema,
    )


def iter_groups(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Iterate over the groups in a batch from ``map_groups``."""
    return (batch[start:end] for start, end in pairwise(group_bounds(batch, keys)))


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal integer keys, followed by the final end offset."""
    return run_bounds(*[batch[key].to_numpy() for key in keys])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def _release_memory_per_batch(batches: Iterator) -> Iterator:
    """Release unused memory after each batch. Workers are reused across tasks, and Arrow's pool would retain it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, func: BatchFunction, schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(_release_memory_per_batch(batches)):
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(compute_batches, schema)
