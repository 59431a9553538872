"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from chatledger.queries.extraction import EVENTS_SQL


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a query that can reference the chats, superchats, payments, bans and deletions CTEs."""
    return run_sql(f"WITH {EVENTS_SQL} FROM ({sql})", data_dir).to_pandas()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the query result have the same schema and rows, ignoring row order."""
    actual = _normalize_table(result_df.toArrow())
    expected = _normalize_table(run_sql(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    if actual.equals(expected):
        return
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row}\nis not\n{expected_row}"


def _normalize_table(table: pa.Table) -> pa.Table:
    column_types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    sort_columns = sorted(
        column_types, key=lambda name: pa.types.is_float64(column_types[name])
    )
    return table.cast(pa.schema(column_types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
