"""Queries that extract raw events into the Complete edition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.jobs import extraction, publication
from chatledger.plans.normalize import COLLECTIONS
from chatledger.queries.defaults import AS_OF, FIRST_LATE_ID, create_scratch_dataset
from chatledger.sources.export import Export
from chatledger.workspace import materialize


def extract_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid chats partitioned by month, scrubbing custom emoji and masking membership outages."""
    return _extract(spark, data_dir, "chats")


SCRUBBED_MESSAGE_SQL = (
    r"regexp_replace(message, '\x{FFF9}[^\n]+?\x{FFFB}', chr(65533), 'g')"
)
EVENT_TIME_SQL = "date_trunc('millisecond', timestamp AT TIME ZONE 'UTC')"
IDENTIFIED_SQL = """
    timestamp IS NOT NULL AND id IS NOT NULL AND authorChannelId IS NOT NULL
    AND originVideoId IS NOT NULL AND originChannelId IS NOT NULL
"""
USABLE_CHAT_SQL = f"""
    {IDENTIFIED_SQL} AND message IS NOT NULL
    AND timestamp >= TIMESTAMPTZ '2021-01-15 05:15:33.293+00'
"""
CHAT_COLUMNS_SQL = f"""
    {EVENT_TIME_SQL} AS timestamp, id, authorName, authorChannelId, {SCRUBBED_MESSAGE_SQL} AS body,
    CASE WHEN timestamp < TIMESTAMPTZ '2021-03-13 21:23:14+00'
           OR timestamp >= TIMESTAMPTZ '2022-01-20 23:47:21.029+00'
          AND timestamp < TIMESTAMPTZ '2022-01-22 06:07:07.305+00' THEN 'unknown'
         ELSE coalesce(membership, 'non-member') END AS membership,
    isModerator, isVerified, isOwner, originVideoId AS videoId, originChannelId AS channelId,
    strftime({EVENT_TIME_SQL}, '%Y-%m') AS period
"""
EXTRACT_CHATS_SQL = f"SELECT {CHAT_COLUMNS_SQL} FROM raw_chats WHERE {USABLE_CHAT_SQL}"


def extract_superchats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid superchats partitioned by month, starting from their first month of coverage."""
    return _extract(spark, data_dir, "superchats")


USABLE_PAYMENT_SQL = f"""
    {IDENTIFIED_SQL} AND currency IS NOT NULL AND isfinite(try_cast(purchaseAmount AS FLOAT))
    AND timestamp >= TIMESTAMPTZ '2021-03-01 00:00:00+00'
"""
EXTRACT_SUPERCHATS_SQL = f"""
    SELECT {EVENT_TIME_SQL} AS timestamp, id, authorName, authorChannelId,
           nullif({SCRUBBED_MESSAGE_SQL}, '') AS body, try_cast(purchaseAmount AS FLOAT) AS amount,
           currency, color, try_cast(significance AS TINYINT) AS significance,
           originVideoId AS videoId, originChannelId AS channelId,
           strftime({EVENT_TIME_SQL}, '%Y-%m') AS period
    FROM raw_superchats WHERE {USABLE_PAYMENT_SQL}
"""


def extract_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ban events, with the banned viewer's ID as ``authorChannelId``."""
    return _extract(spark, data_dir, "bans")


EXTRACT_BANS_SQL = f"""
    SELECT {EVENT_TIME_SQL} AS timestamp, b.channelId AS authorChannelId,
           originVideoId AS videoId, originChannelId AS channelId
    FROM raw_bans b
    WHERE b.channelId IS NOT NULL AND originVideoId IS NOT NULL AND originChannelId IS NOT NULL
"""


def extract_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deletion events, with the deleted chat's ID as ``id``."""
    return _extract(spark, data_dir, "deletions")


EXTRACT_DELETIONS_SQL = f"""
    SELECT {EVENT_TIME_SQL} AS timestamp, targetId AS id, retracted,
           originVideoId AS videoId, originChannelId AS channelId
    FROM raw_deletions
    WHERE targetId IS NOT NULL AND originVideoId IS NOT NULL AND originChannelId IS NOT NULL
"""

# CTEs shared by most of the other reference queries.
EVENTS_SQL = f"""
    chats AS ({EXTRACT_CHATS_SQL}),
    superchats AS ({EXTRACT_SUPERCHATS_SQL}),
    bans AS ({EXTRACT_BANS_SQL}),
    deletions AS ({EXTRACT_DELETIONS_SQL}),
    payments AS (
        SELECT s.*, rate, try_cast(round_even(amount::DOUBLE * rate, 0) AS BIGINT) AS amountJPY
        FROM superchats s LEFT JOIN exchange_rates USING (currency))
"""


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail validation and return each rejected document with its reason."""
    return extraction.validate(
        Export(spark, data_dir), create_scratch_dataset(spark).quarantine
    )


REJECTED_EVENTS_SQL = f"""
    SELECT collection, _id AS documentId, reason, count(*) AS copies FROM (
        SELECT 'chats' AS collection, _id,
               CASE WHEN NOT ({IDENTIFIED_SQL}) THEN 'missing_field'
                    WHEN message IS NULL THEN 'no_message' ELSE 'before_coverage' END AS reason
        FROM raw_chats WHERE ({USABLE_CHAT_SQL}) IS NOT TRUE
        UNION ALL
        SELECT 'superchats', _id,
               CASE WHEN NOT ({IDENTIFIED_SQL}) OR currency IS NULL OR purchaseAmount IS NULL
                    THEN 'missing_field'
                    WHEN isfinite(try_cast(purchaseAmount AS FLOAT)) THEN 'before_coverage'
                    ELSE 'bad_amount' END
        FROM raw_superchats WHERE ({USABLE_PAYMENT_SQL}) IS NOT TRUE
        UNION ALL
        SELECT 'bans', _id, 'missing_field' FROM raw_bans
        WHERE channelId IS NULL OR originVideoId IS NULL OR originChannelId IS NULL
        UNION ALL
        SELECT 'deletions', _id, 'missing_field' FROM raw_deletions
        WHERE targetId IS NULL OR originVideoId IS NULL OR originChannelId IS NULL)
    GROUP BY ALL
"""


def monthly_extraction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last full month into previously loaded tables and count rows before and after."""
    folders = create_scratch_dataset(spark)
    output_dirs = folders.complete, folders.quarantine
    tables = extraction.extract(
        Export(spark, data_dir, before_id=FIRST_LATE_ID), *output_dirs
    )

    def get_row_counts(column_name: str) -> DataFrame:
        manifest = publication.build_manifest({"complete": tables})
        return manifest.select(
            "tableName", "period", F.col("rowCount").alias(column_name)
        )

    counts_before = materialize(get_row_counts("rowsBefore"))
    extraction.extract_recent(
        Export(spark, data_dir), *output_dirs, AS_OF, 1, skip_unfinished=True
    )
    return counts_before.join(
        get_row_counts("rowsAfter"), ["tableName", "period"], "full"
    ).fillna(0)


STORED_ROWS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT 'chats' AS tableName, period, channelId FROM chats
    UNION ALL SELECT 'superchats', period, channelId FROM superchats
    UNION ALL SELECT 'ban_events', 'all', channelId FROM bans
    UNION ALL SELECT 'deletion_events', 'all', channelId FROM deletions
"""


def exclude_late_arrivals(sql: str) -> str:
    """Wrap a SQL statement so it reads only documents stored before ``FIRST_LATE_ID``."""
    filtered_ctes = ", ".join(
        f"{collection.raw_table} AS (FROM {collection.raw_table} WHERE _id < '{FIRST_LATE_ID}')"
        for collection in COLLECTIONS.values()
    )
    return f"WITH {filtered_ctes} FROM ({sql})"


MONTHLY_EXTRACTION_RUN_SQL = f"""
    SELECT tableName, period, count(*) FILTER (early) AS rowsBefore,
           count(*) FILTER (early <> (period IN ('2022-06', 'all'))) AS rowsAfter
    FROM (SELECT *, true AS early FROM ({exclude_late_arrivals(STORED_ROWS_SQL)})
          UNION ALL SELECT *, false FROM ({STORED_ROWS_SQL}))
    GROUP BY ALL HAVING rowsBefore + rowsAfter > 0
"""


def _extract(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    folders = create_scratch_dataset(spark)
    export = Export(spark, data_dir)
    tables = extraction.extract(
        export, folders.complete, folders.quarantine, [collection]
    )
    return tables[COLLECTIONS[collection].table].read()
