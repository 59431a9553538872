"""Data quality queries for the collected events."""

from pyspark.sql import DataFrame, SparkSession

from chatledger.events import Events
from chatledger.plans import quality
from chatledger.plans.normalize import normalize_chat_dump
from chatledger.queries.backfills import INGEST_CHAT_DUMP_SQL, TIERS_SQL
from chatledger.queries.extraction import EVENT_TIME_SQL, EVENTS_SQL
from chatledger.sources.export import Export

_DOCUMENTS_SQL = f"""
    SELECT collection, _id, {EVENT_TIME_SQL} AS happened FROM (
        SELECT 'chats' AS collection, _id, timestamp FROM raw_chats
        UNION ALL SELECT 'superchats', _id, timestamp FROM raw_superchats
        UNION ALL SELECT 'bans', _id, timestamp FROM raw_bans
        UNION ALL SELECT 'deletions', _id, timestamp FROM raw_deletions)
"""


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and distinct documents per collection and month."""
    return quality.event_counts(Events(spark, data_dir).raws)


EVENT_COUNTS_SQL = f"""
    SELECT collection, coalesce(strftime(happened, '%Y-%m'), 'none') AS period,
           count(*) AS rowCount, count(DISTINCT _id) AS documents
    FROM ({_DOCUMENTS_SQL}) GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per collection and month to identify months that need re-extraction."""
    return quality.late_arrivals(Events(spark, data_dir).raws)


LATE_ARRIVAL_REPORT_SQL = f"""
    SELECT collection, strftime(happened, '%Y-%m') AS period, count(*) AS rowCount,
           count(*) FILTER (date_diff('second', happened, stored) > 3600) AS overOneHour,
           count(*) FILTER (date_diff('month', happened, stored) > 0) AS afterMonthEnd,
           max(date_diff('second', happened, stored)) AS maxLagSeconds
    FROM (SELECT *, epoch_ms(try_cast('0x' || _id[:8] AS BIGINT) * 1000) AS stored
          FROM ({_DOCUMENTS_SQL})
          WHERE happened IS NOT NULL AND regexp_matches(_id, '^[0-9a-fA-F]{{8}}'))
    GROUP BY ALL
"""


def detect_membership_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect time ranges in which the collector likely failed to capture membership badges."""
    return quality.membership_outages(Export(spark, data_dir).read("raw_chats"))


DETECT_MEMBERSHIP_OUTAGES_SQL = f"""
    WITH timed AS (
        SELECT *, date_trunc('hour', {EVENT_TIME_SQL}) AS hourStart
        FROM raw_chats WHERE timestamp IS NOT NULL),
    hourly AS (SELECT hourStart, 20 * count(membership) < count(*) AS blank FROM timed GROUP BY ALL),
    runs AS (
        SELECT *, row_number() OVER (ORDER BY hourStart)
                  - row_number() OVER (PARTITION BY blank ORDER BY hourStart) AS run
        FROM hourly)
    SELECT min(hourStart) AS firstHour, max(hourStart) AS lastHour,
           count(DISTINCT authorChannelId) AS viewers, count(DISTINCT hourStart) AS hours,
           count(*) AS chats, count(membership) AS badges
    FROM timed JOIN runs USING (hourStart) WHERE blank GROUP BY run HAVING viewers >= 10
"""


def collector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each month's chats that was collected, using the second collector's dump."""
    events = Events(spark, data_dir)
    dump_chats = normalize_chat_dump(events.export.read("chat_dump")).accepted
    return quality.collector_coverage(events.chats, dump_chats)


COLLECTOR_COVERAGE_SQL = f"""
    WITH {EVENTS_SQL}, dumped AS ({INGEST_CHAT_DUMP_SQL}),
    known AS (
        SELECT min(period) AS period, id IN (SELECT id FROM chats) AS inStore,
               id IN (SELECT id FROM dumped) AS inDump
        FROM (SELECT id, period FROM chats UNION SELECT id, period FROM dumped) GROUP BY id)
    SELECT period, count(*) FILTER (inStore) AS storeChats, count(*) FILTER (inDump) AS dumpChats,
           count(*) FILTER (inStore AND inDump) AS commonChats,
           (storeChats + 1) * (dumpChats + 1) / (commonChats + 1) - 1 AS estimatedChats,
           storeChats / estimatedChats AS coverage
    FROM known GROUP BY period
"""


def exchange_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exchange rates that are missing or put most payments far outside their tier's price range."""
    return quality.exchange_rate_audit(Events(spark, data_dir).payments)


EXCHANGE_RATE_AUDIT_SQL = f"""
    WITH {EVENTS_SQL},
    tiers AS (
        SELECT *, lead(lowest_yen, 1, 50000) OVER (ORDER BY significance) AS highest_yen
        FROM ({TIERS_SQL}))
    SELECT currency, rate, count(*) AS superChats,
           count(*) FILTER (amountJPY < lowest_yen / 4) AS tooLow,
           count(*) FILTER (amountJPY > highest_yen * 4) AS tooHigh,
           CASE WHEN rate IS NULL THEN 'missing' WHEN tooLow > superChats / 2 THEN 'too_low'
                WHEN tooHigh > superChats / 2 THEN 'too_high' ELSE 'plausible' END AS verdict
    FROM payments JOIN tiers USING (significance) GROUP BY currency, rate
"""
