"""Read raw tables exported from the collector's database."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.schemas import RAW_TABLES, Schema, to_ddl
from chatledger.sources import files
from chatledger.sources.documents import parse_documents

# Maps each declared type to the stored types that Spark can convert to it losslessly on read.
_COMPATIBLE_TYPES = {
    "timestamp": {"timestamp_ntz"},
    "double": {"float"},
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
}
# SQL expressions that derive columns from file name and content, for tables with one text file per row.
_TEXT_FILE_PROJECTIONS = {
    "exchange_rates": ["_metadata.file_name AS currency", "double(value) AS rate"],
    "channel_pages": [
        "bigint(substring_index(_metadata.file_name, '.', 1)) AS fetchId",
        "int(NULL) AS pageOffset",
        "value AS body",
    ],
}


class SchemaError(ValueError):
    """Raised when a table doesn't match its declared schema."""


@dataclass(frozen=True)
class Export:
    """A folder of raw tables, each stored as ``<name>.parquet`` or ``<name>.jsonl``.

    Two small tables may also be folders of text files: ``exchange_rates/<currency>`` contains
    the rate, and ``channel_pages/<fetchId>.json`` contains the response.

    Document IDs increase with insertion time, so ``before_id`` (exclusive) gives a point-in-time view
    and ``from_id`` (inclusive) gives an incremental read.
    """

    spark: SparkSession
    folder: str
    from_id: str | None = None
    before_id: str | None = None

    def path(self, name: str) -> str:
        """Resolve a table name to its path."""
        for suffix in (
            ".parquet",
            ".jsonl",
            *([""] if name in _TEXT_FILE_PROJECTIONS else []),
        ):
            path = files.join(self.folder, name + suffix)
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"{self.folder} has neither {name}.parquet nor {name}.jsonl."
        )

    def describe(self, name: str) -> str:
        """Return a fingerprint that changes when the table's files or the selected ID range change."""
        path = self.path(name)
        return f"{path} ({files.describe(self.spark, path)}) from {self.from_id} before {self.before_id}"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, raising ``SchemaError`` on a Parquet schema mismatch.

        JSON Lines tables also include ``line`` and the other columns added by ``parse_documents``.
        """
        path, schema = self.path(name), RAW_TABLES[name]
        if path.endswith(".parquet"):
            # Validate first: a missing column would read as null and cause every row to be silently rejected.
            require_columns(self.spark.read.parquet(path), schema, name)
            df = self.spark.read.schema(to_ddl(schema)).parquet(path)
        elif path.endswith(".jsonl"):
            lines_df = self.spark.read.text(path).toDF("line")
            df = parse_documents(lines_df, schema)
        else:
            df = self.spark.read.text(path, wholetext=True).selectExpr(
                *_TEXT_FILE_PROJECTIONS[name]
            )
        if self.from_id and "_id" in schema:
            df = df.filter(F.col("_id") >= self.from_id)
        if self.before_id and "_id" in schema:
            df = df.filter(F.col("_id") < self.before_id)
        return df


def require_columns(df: DataFrame, schema: Schema, name: str) -> None:
    """Raise a ``SchemaError`` listing any declared columns that are missing or have an incompatible type."""
    actual_types = dict(df.dtypes)
    errors = []
    for column, dtype in schema.items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif actual_types[column] != dtype and actual_types[
            column
        ] not in _COMPATIBLE_TYPES.get(dtype, ()):
            errors.append(f"column {column} is {actual_types[column]}, not {dtype}")
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}.")
