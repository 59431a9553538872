"""Builders for small test tables. All names, ids and messages in the tests are synthetic."""

import itertools
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatledger.schemas import RAW_TABLES, Schema, to_ddl

NOON = "2022-03-10 12:00:00"

_serial = itertools.count()


def at(timestamp: str = NOON, ms: int = 0) -> datetime:
    """Parse an ISO timestamp as UTC and add ``ms`` milliseconds."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC) + timedelta(
        milliseconds=ms
    )


def chat(**fields) -> dict:
    """Build a valid raw chat with a unique id."""
    return _build_document(
        {"id": f"c{next(_serial)}", "authorChannelId": "u1", "message": "hi", **fields}
    )


def superchat(**fields) -> dict:
    """Build a valid raw superchat, worth 500 yen by default."""
    payment_defaults = {
        "purchaseAmount": 500.0,
        "currency": "JPY",
        "color": "green",
        "significance": 3,
    }
    return chat(**{**payment_defaults, **fields})


def ban(viewer_id: str | None, **fields) -> dict:
    """Build a raw ban event."""
    return _build_document({"channelId": viewer_id, **fields})


def deletion(target: str | None, **fields) -> dict:
    """Build a raw moderator deletion event."""
    return _build_document({"targetId": target, "retracted": False, **fields})


def create_df(spark: SparkSession, schema: Schema | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_export(export_dir: Path, **tables: list) -> str:
    """Write every raw table to ``export_dir`` as Parquet. Unspecified tables are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            export_dir / f"{name}.parquet",
        )
    return str(export_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the Spark part files in a directory. Every write uses new file names."""
    return set(Path(directory).rglob("part-*"))


def _build_document(fields: dict) -> dict:
    origin = {"originVideoId": "v1", "originChannelId": "A"}
    return {
        "_id": f"6229e840{next(_serial):016x}",
        "timestamp": at(),
        **origin,
        **fields,
    }


def _to_arrow_table(schema: Schema | str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
