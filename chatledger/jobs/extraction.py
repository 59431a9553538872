"""Extract raw events into the stored Complete tables."""

import dataclasses
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.functions.times import UNDATED
from chatledger.months import Months
from chatledger.plans.normalize import (
    COLLECTIONS,
    COVERAGE,
    Coverage,
    ValidationResult,
    extraction_period,
)
from chatledger.plans.quality import rejected_documents
from chatledger.session import write_concurrently
from chatledger.sources import files
from chatledger.sources.editions import Edition, complete_edition, quarantine_table
from chatledger.sources.export import Export
from chatledger.sources.tables import MonthlyTable, Table

# Temporary table partition that holds rejected rows until they are quarantined.
_REJECTED = "rejected"


def extract(
    export: Export,
    output_path: str,
    quarantine_path: str,
    collections: Iterable[str] = tuple(COLLECTIONS),
    months: Months | None = None,
    coverage: Coverage = COVERAGE,
) -> Edition:
    """Normalize collections, writing valid rows to ``output_path`` and rejected rows to ``quarantine_path``.

    Chats and superchats overwrite the monthly partitions present in the input. If ``months`` is given, exactly
    those are overwritten, even if they have no input rows. Moderation logs have undated entries and are fully
    overwritten. Events aren't shuffled: exports are in arrival order, so each task writes to only a few partitions.
    """
    edition = complete_edition(export.spark, output_path)
    writes = []
    for name in collections:
        spec = COLLECTIONS[name]
        raw_df = export.read(spec.raw_table)
        table = edition[spec.table]
        if months and isinstance(table, MonthlyTable):
            raw_df = select_months(raw_df, months)
        rejects = quarantine_table(export.spark, quarantine_path, spec.raw_table)
        writes.append(
            partial(
                store_screened,
                spec.for_storing(raw_df, coverage),
                table,
                rejects,
                months,
            )
        )
    write_concurrently(export.spark, writes)
    return edition


def extract_recent(
    export: Export,
    output_path: str,
    quarantine_path: str,
    as_of: date,
    months_back: int = 1,
    skip_unfinished: bool = True,
    coverage: Coverage = COVERAGE,
) -> Edition:
    """Re-extract recent months (by default, the previous month) to pick up late-arriving events."""
    months = Months.recent(as_of, months_back, skip_unfinished)
    return extract(
        export, output_path, quarantine_path, months=months, coverage=coverage
    )


def validate(
    export: Export, quarantine_path: str, coverage: Coverage = COVERAGE
) -> DataFrame:
    """Dry-run the extraction: quarantine and return the rejected records without writing anything else."""
    tables, writes = {}, []
    for name, spec in COLLECTIONS.items():
        rejected_df = spec.normalize(export.read(spec.raw_table), coverage).rejected
        tables[name] = quarantine_table(export.spark, quarantine_path, spec.raw_table)
        writes.append(partial(tables[name].replace, rejected_df))
    write_concurrently(export.spark, writes)
    return rejected_documents({name: table.read() for name, table in tables.items()})


def select_months(raw_df: DataFrame, months: Months) -> DataFrame:
    """Filter raw rows to the given months, keeping malformed JSON lines since they could belong to any month."""
    timestamp = F.col("timestamp")
    # The range predicate can be pushed down so the scan skips other months; the period predicate is exact.
    in_range = months.has_instant(timestamp) | (
        timestamp.isNull() & months.spans_document(F.col("_id"))
    )
    in_months = in_range & months.has_period(extraction_period())
    return raw_df.filter(
        in_months | (extraction_period() == UNDATED)
        if "line" in raw_df.columns
        else in_months
    )


def store_screened(
    screened: ValidationResult, table: Table, rejects: Table, months: Months | None
) -> None:
    """Overwrite ``months`` (if None, the months of the timestamped rows) in a table and its quarantine table.

    For monthly tables, the input is scanned once: a single write partitions it into months and rejected rows.
    """
    if not isinstance(table, MonthlyTable):
        write_concurrently(
            table.spark,
            [partial(t.replace, df) for t, df in zip((table, rejects), screened)],
        )
        return
    spark, rejected = table.spark, F.col("_rejected")
    classified = screened.classified().withColumns(
        {
            "period": F.when(rejected.isNull(), F.col("period")).otherwise(_REJECTED),
            "_rejected": F.when(
                rejected.isNotNull(),
                F.struct(*[rejected[n].alias(n) for n in rejects.schema]),
            ),
        }
    )
    with table.draft() as temp_table, table.draft() as temp_rejects:
        dataclasses.replace(
            temp_table, private={**temp_table.private, "_rejected": "struct"}
        ).append(classified)
        files.make_folder(spark, temp_table.month(_REJECTED).path)
        files.rename(spark, temp_table.month(_REJECTED).path, temp_rejects.path)
        rejected_df = (
            spark.read.schema(classified.select(rejected).schema)
            .parquet(temp_rejects.path)
            .select("_rejected.*")
        )
        target_months = months or set(temp_table.periods())
        if not months and (table.exists() or rejects.exists()):
            timestamped_df = rejected_df.filter(F.col("timestamp").isNotNull())
            target_months |= {
                row.period
                for row in timestamped_df.select("period").distinct().collect()
            }
        _quarantine_rejects(rejected_df, rejects, target_months)
        table.adopt(temp_table, target_months)


def _quarantine_rejects(
    rejected_df: DataFrame, rejects: Table, target_months: Months | set[str]
) -> None:
    """Overwrite the target months in the quarantine. Undated rejects in other partitions are appended if new."""
    if not (isinstance(rejects, MonthlyTable) and rejects.exists()):
        rejects.replace(rejected_df)
        return
    periods = [row.period for row in rejected_df.select("period").distinct().collect()]
    existing_df = rejects.read().filter(
        F.col("period").isin(
            [period for period in periods if period not in target_months]
        )
    )
    rejects.refresh(
        rejected_df.union(existing_df.exceptAll(rejected_df)), target_months
    )
