"""Table definitions for each dataset edition, keyed by table name."""

from dataclasses import dataclass, fields, replace

from pyspark.sql import SparkSession

from chatledger import schemas
from chatledger.schemas import Schema
from chatledger.sources import files
from chatledger.sources.tables import (
    CsvTable,
    MonthlyCsvTable,
    MonthlyTable,
    ParquetTable,
    Table,
    VersionedTable,
)

Edition = dict[str, Table]


@dataclass(frozen=True)
class Folders:
    """Output folders for a dataset, kept separate because they need different access permissions."""

    staging: str
    complete: str
    standard: str
    elements: str
    quarantine: str
    reports: str
    live: str
    private: str

    @classmethod
    def under(cls, root: str) -> "Folders":
        """Return a layout with every folder directly under ``root``."""
        return cls(*(files.join(root, field.name) for field in fields(cls)))


def complete_edition(spark: SparkSession, folder: str) -> Edition:
    """Return the private event tables. Staging folders use the same layout."""
    tables = _event_tables(spark, folder, schemas.CHATS, schemas.SUPERCHATS)
    return tables | {"chats": replace(tables["chats"], private=schemas.CHAT_LINEAGE)}


def standard_edition(
    spark: SparkSession, folder: str, linkable: bool = False
) -> Edition:
    """Return the public event tables. If ``linkable`` is true, chats include hashed IDs."""
    chats_schema = schemas.LINKABLE_CHATS if linkable else schemas.STANDARD_CHATS
    return _event_tables(spark, folder, chats_schema, schemas.STANDARD_SUPERCHATS)


def elements_edition(spark: SparkSession, folder: str) -> Edition:
    """Return the channel index and the monthly chat and superchat statistics tables."""
    table_specs = {
        "channels": (CsvTable, schemas.CHANNELS, ("channelId",)),
        "chat_stats": (MonthlyCsvTable, schemas.CHAT_STATS, ("period", "channelId")),
        "superchat_stats": (
            MonthlyCsvTable,
            schemas.SUPERCHAT_STATS,
            ("period", "channelId"),
        ),
    }
    return {
        name: table_cls(spark, files.join(folder, f"{name}.csv"), schema, sort_columns)
        for name, (table_cls, schema, sort_columns) in table_specs.items()
    }


def open_editions(
    spark: SparkSession, folders: Folders, linkable: bool = False
) -> dict[str, Edition]:
    """Return all three editions, keyed by name."""
    return {
        "complete": complete_edition(spark, folders.complete),
        "standard": standard_edition(spark, folders.standard, linkable),
        "elements": elements_edition(spark, folders.elements),
    }


def channel_history(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the working copy of the channel index, which retains a snapshot per crawl."""
    path = files.join(folder, "channel_history")
    return VersionedTable(CsvTable(spark, path, schemas.CHANNELS, ("channelId",)))


def quarantine_table(spark: SparkSession, folder: str, raw_table: str) -> Table:
    """Return the table that stores a raw table's rejected rows, with their original fields and a reason.

    It is partitioned by month if the raw table is extracted by month. Documents read from JSON
    also retain their source ``line``.
    """
    path = files.join(folder, raw_table)
    schema = {**schemas.RAW_TABLES[raw_table], "reason": "string"}
    if "_id" in schema:
        schema["line"] = "string"
    if raw_table in ("raw_chats", "raw_superchats"):
        return MonthlyTable(spark, path, {**schema, "period": "string"})
    return ParquetTable(spark, path, schema)


def _event_tables(
    spark: SparkSession, folder: str, chats_schema: Schema, superchats_schema: Schema
) -> Edition:
    table_specs = {
        "chats": (MonthlyTable, chats_schema),
        "superchats": (MonthlyTable, superchats_schema),
        "ban_events": (ParquetTable, schemas.BANS),
        "deletion_events": (ParquetTable, schemas.DELETIONS),
    }
    return {
        name: table_cls(spark, files.join(folder, f"{name}.parquet"), schema)
        for name, (table_cls, schema) in table_specs.items()
    }
