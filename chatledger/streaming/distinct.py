"""Streaming deduplication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, however late its duplicates arrive. Only the keys are stored as state.

    Streaming deduplication shuffles all rows of a key to one task, without the partial aggregation
    used in batch queries. To limit skew from hot keys, each Arrow batch is deduplicated before the
    shuffle. Only the key columns are sent from the JVM to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(key_array: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(key_array).append_column(
            "_row", [np.arange(len(key_array))]
        )
        first_rows = indexed_keys.group_by(
            indexed_keys.column_names[:-1], use_threads=False
        ).aggregate([("_row", "min")])
        return pa.array(
            np.bincount(first_rows["_row_min"].to_numpy(), minlength=len(key_array)) > 0
        )

    return df.filter(
        is_first_occurrence.asNondeterministic()(F.struct(*keys))
    ).dropDuplicates(list(keys))
