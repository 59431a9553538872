"""Validating a written dataset, comparing it with the previous release, and packaging it for distribution."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions.times import to_period_or_undated
from chatledger.months import ALL_MONTHS, Months
from chatledger.operators.joins import union_by_name
from chatledger.plans.quality import reconcile_chat_counts
from chatledger.session import write_concurrently
from chatledger.sources import files
from chatledger.sources.editions import (
    Edition,
    Folders,
    open_editions,
    quarantine_table,
)
from chatledger.sources.export import Export
from chatledger.sources.monthly_files import write_monthly_files
from chatledger.sources.tables import MonthlyTable, Table
from chatledger.workspace import materialize


class ReleaseError(RuntimeError):
    """Raised when a written dataset fails release validation."""


def reconcile(
    export: Export,
    folders: Folders,
    months: Months = ALL_MONTHS,
    linkable: bool = False,
) -> DataFrame:
    """Reconcile raw chat counts with the written tables for the selected months, and return the results.

    Raises ``ReleaseError`` if a month doesn't reconcile or a public table's columns differ from its schema.
    """
    editions = open_editions(export.spark, folders, linkable)
    for table in editions["standard"].values():
        if table.exists() and not table.read().isEmpty():
            _require_exact_columns(table)
    rejected = quarantine_table(export.spark, folders.quarantine, "raw_chats").read()
    datasets = [
        export.read("raw_chats").withColumn(
            "period", to_period_or_undated("timestamp")
        ),
        rejected.withColumn("period", to_period_or_undated("timestamp")),
        editions["complete"]["chats"].read(),
        editions["standard"]["chats"].read(),
        editions["elements"]["chat_stats"].read(),
    ]
    in_months = months.has_period(F.col("period"))
    reconciliation = materialize(
        reconcile_chat_counts(*(df.filter(in_months) for df in datasets))
    )
    mismatches = reconciliation.filter(~F.col("balanced")).select("period").collect()
    if mismatches:
        periods = ", ".join(sorted(row.period for row in mismatches))
        raise ReleaseError(f"Chats are unaccounted for in {periods}.")
    return reconciliation


def package(edition: Edition, folder: str) -> DataFrame:
    """Copy event tables into the flat download layout, and return row and channel counts per output.

    Monthly tables become ``<table>_yyyy-MM.parquet`` so that users can download a single month. Private
    columns are excluded. Rerunning overwrites the outputs and empties those of months that no longer exist.
    """
    spark, writes = edition["chats"].spark, []
    for name, table in edition.items():
        if isinstance(table, MonthlyTable):
            writes.append(
                partial(write_monthly_files, table.read(), folder, name, ALL_MONTHS)
            )
        else:
            target = table.at(files.join(folder, f"{name}.parquet"))
            writes.append(partial(target.replace, table.read()))
    write_concurrently(spark, writes)
    output_paths = files.glob_paths(spark, files.join(folder, "*.parquet"))
    packaged = spark.read.schema("channelId string").parquet(*output_paths)
    return packaged.groupBy(source_folder_name().alias("fileName")).agg(
        F.count("*").alias("rowCount"), F.count_distinct("channelId").alias("channels")
    )


def source_folder_name() -> Column:
    """Return the name of the parent folder of each row's source file."""
    # Avoid a regex: this runs for every row, so it would cost more than writing the package.
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)


def package_elements(elements: Edition, folder: str) -> Edition:
    """Export the channel index and the statistics tables to one plain, sorted CSV file each."""
    writes = [
        partial(table.copy_to_file, files.join(folder, f"{name}.csv"))
        for name, table in elements.items()
    ]
    return dict(zip(elements, write_concurrently(elements["channels"].spark, writes)))


def compare_releases(old: Edition, new: Edition) -> DataFrame:
    """Count the total, added and removed rows of two editions per table and month ('all' for log tables).

    Full rows are compared as multisets, so ``changed`` identifies exactly what to download again. Both
    releases are unioned into one aggregation, which partially aggregates duplicate rows before the shuffle.
    """

    def count_row_occurrences(name: str) -> DataFrame:
        versions = {False: old[name], True: new[name]}
        df = union_by_name(
            table.read().withColumn("isNew", F.lit(is_new))
            for is_new, table in versions.items()
        )
        row_counts = df.groupBy(*new[name].schema).agg(
            F.count_if(~F.col("isNew")).alias("old"), F.count_if("isNew").alias("new")
        )
        period = F.col("period") if "period" in new[name].schema else F.lit("all")
        return row_counts.select(
            F.lit(name).alias("tableName"), period.alias("period"), "old", "new"
        )

    count_diff = F.col("new") - F.col("old")
    return (
        union_by_name(map(count_row_occurrences, new))
        .groupBy("tableName", "period")
        .agg(
            F.sum("old").alias("oldRows"),
            F.sum("new").alias("newRows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("added"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("removed"),
            F.bool_or(count_diff != 0).alias("changed"),
        )
    )


def _require_exact_columns(table: Table) -> None:
    # Infer the schema from the files, since the declared schema would hide extra columns.
    actual_columns = (
        table.spark.read.option("mergeSchema", True).parquet(table.path).columns
    )
    if set(actual_columns) != set(table.schema):
        raise ReleaseError(
            f"{table.path} has the columns {actual_columns}, not {list(table.schema)}."
        )
