"""Read and write the flat layout used to distribute editions: one ``<table>_yyyy-MM.parquet`` per month."""

import re
from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.schemas import Schema, to_ddl, without_period
from chatledger.sources import files
from chatledger.sources.tables import MonthlyTable, ParquetTable, empty_dataframe

_MONTH_IN_PATH = r".*_(\d{4}-\d\d)\.parquet"


def write_monthly_files(
    rows: DataFrame, folder: str, table: str, months: Container[str] = ()
) -> None:
    """Write each month in ``rows`` to its own path in one pass, and truncate other stored months in ``months``."""
    spark = rows.sparkSession
    schema = dict(rows.dtypes)

    def get_target_table(period: str) -> ParquetTable:
        return ParquetTable(
            spark,
            files.join(folder, f"{table}_{period}.parquet"),
            without_period(schema),
        )

    existing_periods = list_stored_months(spark, folder, table)
    with files.temporary_folder(spark, folder, ".incoming") as staging_folder:
        staging_table = MonthlyTable(spark, staging_folder, schema)
        staging_table.append(rows)
        written_periods = staging_table.periods()
        for period in written_periods:
            if period in existing_periods:
                get_target_table(period).replace(staging_table.month(period).read())
            else:
                files.rename(
                    spark,
                    staging_table.month(period).path,
                    get_target_table(period).path,
                )
    for period in existing_periods:
        if period in months and period not in written_periods:
            get_target_table(period).replace(empty_dataframe(spark, schema))


def list_stored_months(spark: SparkSession, folder: str, table: str) -> list[str]:
    """List the months for which the table has a file in ``folder``."""
    paths = files.glob_paths(spark, files.join(folder, f"{table}_*.parquet"))
    return [
        match[1]
        for path in paths
        if (match := re.search(rf"/{table}_(\d{{4}}-\d\d)\.parquet$", path))
    ]


def read_months(
    spark: SparkSession, folder: str, table: str, months: Container[str], schema: Schema
) -> DataFrame:
    """Read the given months of a table without opening any other files."""
    periods = [
        period
        for period in list_stored_months(spark, folder, table)
        if period in months
    ]
    return _union_files(
        spark,
        [files.join(folder, f"{table}_{period}.parquet") for period in periods],
        schema,
    )


def read_monthly_files(
    spark: SparkSession, folder: str, pattern: str, schema: Schema
) -> DataFrame:
    """Union the files matching a glob by column name, deriving ``period`` from each file name."""
    return _union_files(
        spark, list(files.glob_paths(spark, files.join(folder, pattern))), schema
    )


def _union_files(spark: SparkSession, paths: list[str], schema: Schema) -> DataFrame:
    if not paths:
        return empty_dataframe(spark, schema)
    df = spark.read.schema(to_ddl(without_period(schema))).parquet(*paths)
    period = F.regexp_extract("_metadata.file_path", _MONTH_IN_PATH, 1)
    return df.withColumn("period", period).select(*schema)
