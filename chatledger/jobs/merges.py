"""Idempotent merges of secondary sources into stored tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger import schemas
from chatledger.jobs.extraction import store_screened
from chatledger.months import ALL_MONTHS
from chatledger.operators.joins import (
    split_by_key_bitmap,
    union_by_name,
    semi_join,
    anti_join,
)
from chatledger.operators.ranking import first_per_key
from chatledger.plans import directory, normalize
from chatledger.plans.normalize import COVERAGE, Coverage
from chatledger.session import write_concurrently
from chatledger.sources.editions import quarantine_table
from chatledger.sources.tables import MonthlyTable, VersionedTable, balanced_by_month
from chatledger.workspace import IntermediateTables, materialize


def ingest_chat_dump(
    dump: DataFrame, path: str, quarantine_dir: str, coverage: Coverage = COVERAGE
) -> MonthlyTable:
    """Load a JSON chat dump into its own monthly table and quarantine invalid lines."""
    spark = dump.sparkSession
    table = MonthlyTable(spark, path, {"lineId": "bigint", **schemas.CHATS})
    quarantine = quarantine_table(spark, quarantine_dir, "chat_dump")
    store_screened(
        normalize.normalize_chat_dump(dump, coverage), table, quarantine, ALL_MONTHS
    )
    return table


def merge_chat_dump(
    table: MonthlyTable,
    dump: DataFrame,
    quarantine_dir: str,
    coverage: Coverage = COVERAGE,
) -> DataFrame:
    """Deduplicate the extracted chats by id and insert missing chats from a second collector's dump.

    Keeps each chat's first stored document, falling back to its first line in the dump. Returns the inserted rows.
    """
    target = table.with_private()
    quarantine = quarantine_table(table.spark, quarantine_dir, "chat_dump")
    with IntermediateTables(table.spark) as intermediates:
        parsed = intermediates.store(
            normalize.normalize_chat_dump(dump, coverage).classified()
        )
        is_valid = F.col("_rejected").isNull()
        write_rejected = partial(
            quarantine.replace, parsed.filter(~is_valid).select("_rejected.*")
        )
        write_concurrently(
            table.spark, [partial(_deduplicate_table, target), write_rejected]
        )
        incoming = parsed.filter(is_valid).withColumn("_id", F.lit(None).cast("string"))
        return _insert_missing(target, incoming, first_by="lineId").select(
            *table.schema
        )


def read_chats_with_source(table: MonthlyTable) -> DataFrame:
    """Read the stored chats with a ``source`` column: 'dump' for rows inserted by a merge, otherwise 'store'."""
    source = F.when(F.col("lineId").isNull(), "store").otherwise("dump")
    return table.with_private().read().select(*table.schema, source.alias("source"))


def merge_legacy_superchats(
    table: MonthlyTable,
    legacy: DataFrame,
    quarantine_dir: str,
    coverage: Coverage = COVERAGE,
) -> DataFrame:
    """Insert legacy-format payments whose ids are not yet in the table, and return the inserted rows."""
    valid, rejected = normalize.normalize_legacy_superchats(legacy, coverage)
    quarantine_table(table.spark, quarantine_dir, "legacy_superchats").replace(rejected)
    return _insert_missing(table, valid, first_by="_id")


def ingest_channel_pages(pages: DataFrame, quarantine_dir: str) -> DataFrame:
    """Build the channel index from crawled pages and quarantine pages that cannot be parsed."""
    index, rejected = directory.build_index_from_pages(pages)
    quarantine_table(pages.sparkSession, quarantine_dir, "channel_pages").replace(
        rejected
    )
    return index


def refresh_channel_index(index: VersionedTable, crawled: DataFrame) -> DataFrame:
    """Atomically replace the stored channel index with a newer crawl, and return the diff."""
    previous = index.read()
    index.replace(crawled)
    return directory.diff_channel_indexes(previous, index.read())


def _insert_missing(
    table: MonthlyTable, incoming: DataFrame, first_by: str
) -> DataFrame:
    # Semi-join the large table to the incoming ids first, so Spark can broadcast them when they are small.
    existing = semi_join(table.read(), incoming, ["id"])
    missing = first_per_key(anti_join(incoming, existing, ["id"]), ["id"], [first_by])
    inserted = materialize(missing.select(*table.schema))
    table.append(balanced_by_month(inserted))
    return inserted


def _deduplicate_table(table: MonthlyTable) -> None:
    """Keep the first document per id, rewriting only the monthly partitions that contain duplicates.

    Only candidate duplicates are shuffled. All other rows are copied directly to the new files.
    """
    stored = table.read()
    with IntermediateTables(table.spark) as intermediates:
        duplicate_ids = intermediates.store(
            stored.groupBy("id").count().filter(F.col("count") > 1)
        )
        candidates, unique_rows = split_by_key_bitmap(stored, duplicate_ids, ["id"])
        affected = (
            semi_join(candidates, duplicate_ids, ["id"]).select("period").distinct()
        )
        periods = [row.period for row in affected.collect()]
        if periods:
            is_affected = F.col("period").isin(periods)
            deduplicated = first_per_key(
                candidates.filter(is_affected), ["id"], ["_id"]
            )
            table.refresh(
                union_by_name(
                    [unique_rows.filter(is_affected), balanced_by_month(deduplicated)]
                ),
                periods,
            )
