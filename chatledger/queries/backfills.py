"""Backfill queries for a second collector's chat dump and legacy-format superchats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.money import CURRENCY_SYMBOLS, TIERS
from chatledger.functions.text import runs_are_valid
from chatledger.jobs import extraction, merges
from chatledger.plans.normalize import decode_legacy_fields
from chatledger.queries.defaults import create_scratch_dataset
from chatledger.queries.extraction import (
    CHAT_COLUMNS_SQL,
    EVENT_TIME_SQL,
    EXTRACT_SUPERCHATS_SQL,
    USABLE_CHAT_SQL,
    USABLE_PAYMENT_SQL,
)
from chatledger.sources import files
from chatledger.sources.export import Export
from chatledger.sources.reports import report_findings


def ingest_chat_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a JSON chat dump using the Complete edition schema and quarantine invalid lines."""
    dump = Export(spark, data_dir).read("chat_dump")
    folders = create_scratch_dataset(spark)
    path = files.join(folders.complete, "dump_chats.parquet")
    return merges.ingest_chat_dump(dump, path, folders.quarantine).read()


def _json_fields_sql(json_type: str, *keys: str) -> str:
    return ", ".join(
        f"if(json_type(doc, '{key}') = '{json_type}', doc ->> '{key}', NULL)::{json_type} AS {key}"
        for key in keys
    )


INGEST_CHAT_DUMP_SQL = f"""
    WITH documents AS (
        SELECT lineId, try_cast(doc ->> '$.timestamp."$date"' AS TIMESTAMPTZ) AS timestamp,
               {_json_fields_sql("VARCHAR", "id", "authorName", "authorChannelId", "message")},
               {_json_fields_sql("VARCHAR", "membership", "originVideoId", "originChannelId")},
               {_json_fields_sql("BOOLEAN", "isModerator", "isVerified", "isOwner")},
               json_type(doc, 'membership') <> 'VARCHAR' AS unreadable
        FROM (SELECT lineId, if(json_valid(line), line, NULL) AS doc FROM chat_dump))
    SELECT * EXCLUDE (unreadable)
             REPLACE (if(unreadable AND membership <> 'unknown', NULL, membership) AS membership)
    FROM (SELECT lineId, {CHAT_COLUMNS_SQL}, unreadable FROM documents WHERE {USABLE_CHAT_SQL})
"""


def merge_dump_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dump into the chats table, deduplicate by ID and tag each row with its source."""
    export = Export(spark, data_dir)
    folders = create_scratch_dataset(spark)
    table = extraction.extract(export, folders.complete, folders.quarantine, ["chats"])[
        "chats"
    ]
    merges.merge_chat_dump(table, export.read("chat_dump"), folders.quarantine)
    return merges.read_chats_with_source(table)


MERGE_DUMP_CHATS_SQL = f"""
    SELECT * EXCLUDE (_id, lineId) FROM (
        SELECT {CHAT_COLUMNS_SQL}, 'store' AS source, _id FROM raw_chats WHERE {USABLE_CHAT_SQL}
        UNION ALL BY NAME SELECT *, 'dump' AS source FROM ({INGEST_CHAT_DUMP_SQL}))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id NULLS LAST, lineId) = 1
"""


def flatten_message_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each legacy message's array of text and emoji runs into plain text."""
    legacy = Export(spark, data_dir).read("legacy_superchats")
    return _distinct_per_document(
        legacy, body=decode_legacy_fields()["body"], valid=runs_are_valid("runs")
    )


FLATTEN_MESSAGE_RUNS_SQL = """
    SELECT DISTINCT _id AS documentId,
           if(list_count(pieces) = len(pieces), coalesce(array_to_string(pieces, ''), ''), NULL) AS body,
           coalesce(list_count(pieces) = len(pieces), true) AS valid
    FROM (SELECT _id, [CASE WHEN run.text IS NOT NULL THEN run.text
                            WHEN run.emoji.isCustomEmoji IS NOT NULL THEN chr(65533)
                            ELSE run.emoji.emojiId END FOR run IN runs] AS pieces
          FROM legacy_superchats)
"""


def normalize_currency_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each legacy superchat's currency symbol to a three-letter currency code."""
    legacy = Export(spark, data_dir).read("legacy_superchats")
    return _distinct_per_document(
        legacy,
        rawCurrency=F.col("currency"),
        currency=decode_legacy_fields()["currency"],
    )


NORMALIZE_CURRENCY_SYMBOLS_SQL = f"""
    SELECT DISTINCT _id AS documentId, l.currency AS rawCurrency, coalesce(code, l.currency) AS currency
    FROM legacy_superchats l
    LEFT JOIN (VALUES {", ".join(map(str, CURRENCY_SYMBOLS.items()))}) s(symbol, code)
           ON l.currency = symbol
"""


def decode_superchat_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each legacy superchat's header colour to its tier and report unknown colour codes."""
    legacy = Export(spark, data_dir).read("legacy_superchats")
    decoded = decode_legacy_fields()
    unknown_colors = (
        legacy.filter(decoded["significance"].isNull())
        .groupBy("headerBackgroundColor")
        .agg(F.count_distinct("_id").alias("documents"))
    )
    report_findings(
        unknown_colors, create_scratch_dataset(spark).reports, "unknown_header_colors"
    )
    return _distinct_per_document(
        legacy, color=decoded["color"], significance=decoded["significance"]
    )


TIERS_SQL = f"""
    FROM (VALUES {", ".join(str(tuple(tier)) for tier in TIERS)}) t({", ".join(TIERS[0]._fields)})
"""
DECODE_SUPERCHAT_TIERS_SQL = f"""
    SELECT DISTINCT _id AS documentId, color, significance::TINYINT AS significance
    FROM legacy_superchats LEFT JOIN ({TIERS_SQL}) ON headerBackgroundColor = header_code
"""


def merge_legacy_superchats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert legacy superchats missing from the superchats table and return the inserted rows."""
    export = Export(spark, data_dir)
    folders = create_scratch_dataset(spark)
    tables = extraction.extract(
        export, folders.complete, folders.quarantine, ["superchats"]
    )
    legacy = export.read("legacy_superchats")
    return merges.merge_legacy_superchats(
        tables["superchats"], legacy, folders.quarantine
    )


MERGE_LEGACY_SUPERCHATS_SQL = f"""
    SELECT {EVENT_TIME_SQL} AS timestamp, id, authorName, authorChannelId, nullif(body, '') AS body,
           try_cast(purchaseAmount AS FLOAT) AS amount, codes.currency, color, significance,
           originVideoId AS videoId, originChannelId AS channelId,
           strftime({EVENT_TIME_SQL}, '%Y-%m') AS period
    FROM (SELECT *, _id AS documentId FROM legacy_superchats WHERE {USABLE_PAYMENT_SQL})
    JOIN ({FLATTEN_MESSAGE_RUNS_SQL}) USING (documentId)
    JOIN ({NORMALIZE_CURRENCY_SYMBOLS_SQL}) codes USING (documentId)
    JOIN ({DECODE_SUPERCHAT_TIERS_SQL}) USING (documentId)
    WHERE valid AND color IS NOT NULL AND id NOT IN (SELECT id FROM ({EXTRACT_SUPERCHATS_SQL}))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id) = 1
"""


def _distinct_per_document(legacy: DataFrame, **columns: Column) -> DataFrame:
    # Rows with the same _id are exact duplicates, so distinct() leaves one row per document.
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return legacy.select(F.col("_id").alias("documentId"), *aliased_columns).distinct()
