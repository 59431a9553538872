"""Superchat (paid message) and revenue queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger import schemas
from chatledger.events import Events
from chatledger.jobs.publication import report_missing_rates
from chatledger.plans import revenue, statistics
from chatledger.plans.standard import PrivacyConfig, standard_superchats
from chatledger.queries.backfills import TIERS_SQL
from chatledger.queries.channels import BUILD_CHANNEL_INDEX_SQL
from chatledger.queries.defaults import TEST_SALT, create_scratch_dataset
from chatledger.queries.editions import PUBLISH_STANDARD_SUPERCHATS_SQL
from chatledger.queries.extraction import EVENTS_SQL
from chatledger.queries.statistics import SUPERCHAT_STATS_SQL
from chatledger.sources.monthly_files import read_monthly_files, write_monthly_files
from chatledger.sources.reports import report_findings


def superchat_yen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert superchat amounts to yen and report currencies with no exchange rate."""
    payments = Events(spark, data_dir).payments
    report_missing_rates(payments, create_scratch_dataset(spark).reports)
    id_cols = ["timestamp", "id", "authorChannelId", "videoId", "channelId", "period"]
    return payments.select(*id_cols, "amount", "currency", "rate", "amountJPY")


SUPERCHAT_YEN_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT timestamp, id, authorChannelId, videoId, channelId, period, amount, currency, rate,
           amountJPY
    FROM payments
"""


def superchat_yen_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert superchat amounts to yen using the rate as of the payment date, and report missing rates."""
    events = Events(spark, data_dir)
    payments = revenue.with_yen_at_date(
        events.superchats, events.export.read("dated_exchange_rates")
    )
    report_missing_rates(payments, create_scratch_dataset(spark).reports)
    id_cols = ["timestamp", "id", "authorChannelId", "videoId", "channelId", "period"]
    return payments.select(
        *id_cols, "amount", "currency", "validFrom", "rate", "amountJPY"
    )


SUPERCHAT_YEN_AT_DATE_SQL = f"""
    WITH {EVENTS_SQL},
    quotes AS (
        SELECT currency, validFrom, arg_max(rate, rateId) AS rate FROM dated_exchange_rates
        WHERE validFrom IS NOT NULL AND rate IS NOT NULL GROUP BY ALL)
    SELECT timestamp, id, authorChannelId, videoId, channelId, period, amount, s.currency, validFrom, rate,
           try_cast(round_even(amount::DOUBLE * rate, 0) AS BIGINT) AS amountJPY
    FROM superchats s ASOF LEFT JOIN quotes q ON s.currency = q.currency AND timestamp::DATE >= validFrom
"""


def superchat_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly superchat files by glob, add body length and impact, and report tiers with no impact value."""
    folders = create_scratch_dataset(spark)
    superchats = Events(spark, data_dir).superchats
    write_monthly_files(superchats, folders.complete, "superchats")
    loaded = read_monthly_files(
        spark, folders.complete, "superchats_*.parquet", schemas.SUPERCHATS
    )
    enriched = revenue.with_impact(loaded)
    missing_impact = enriched.filter(F.col("impact").isNull()).select(
        "period", "id", "significance"
    )
    report_findings(missing_impact, folders.reports, "superchats_without_impact")
    return enriched


SUPERCHAT_IMPACT_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT s.*, coalesce(length(body), 0)::INT AS bodylength, impact::TINYINT AS impact
    FROM superchats s LEFT JOIN ({TIERS_SQL}) USING (significance)
"""


def ordered_superchats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to public superchats, ordered by timestamp."""
    public_superchats = standard_superchats(
        Events(spark, data_dir).superchats, PrivacyConfig(TEST_SALT)
    )
    return revenue.with_time_position(public_superchats)


ORDERED_SUPERCHATS_SQL = f"""
    SELECT row_number() OVER (
               ORDER BY timestamp, channelId, videoId, authorChannelId, currency, amount) AS position,
           timestamp, channelId, videoId, authorChannelId, currency, amount
    FROM ({PUBLISH_STANDARD_SUPERCHATS_SQL})
"""


def superchat_tier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find superchats whose tier is unknown or whose colour, yen amount or length violates the tier's rules."""
    return revenue.find_tier_violations(Events(spark, data_dir).superchats)


SUPERCHAT_TIER_AUDIT_SQL = f"""
    WITH {EVENTS_SQL},
    tiers AS (SELECT *, lead(lowest_yen) OVER (ORDER BY significance) AS next_yen FROM ({TIERS_SQL}))
    SELECT id, 'tier' AS rule FROM superchats ANTI JOIN tiers USING (significance)
    UNION SELECT id, 'color' FROM superchats s JOIN tiers t USING (significance)
          WHERE s.color IS DISTINCT FROM t.color
    UNION SELECT id, 'amount' FROM superchats JOIN tiers USING (significance)
          WHERE currency = 'JPY' AND (amount < lowest_yen OR amount >= next_yen OR amount > 50000)
    UNION SELECT id, 'length' FROM superchats JOIN tiers USING (significance)
          WHERE length(body) > longest_message
"""


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each channel's revenue by currency, as a proxy for supporter location."""
    return revenue.revenue_by_currency(Events(spark, data_dir).payments)


REVENUE_BY_CURRENCY_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT *, totalSC / nullif(sum(totalSC) OVER (PARTITION BY channelId), 0) AS share
    FROM (SELECT channelId, currency, count(*) AS superChats,
                 count(DISTINCT authorChannelId) AS payers, sum(amountJPY)::BIGINT AS totalSC
          FROM payments GROUP BY ALL)
"""


def revenue_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each channel's revenue by the payer's membership level as of the payment time."""
    events = Events(spark, data_dir)
    return revenue.revenue_by_membership(events.payments, events.chats)


REVENUE_BY_MEMBERSHIP_SQL = f"""
    WITH {EVENTS_SQL},
    badges AS (
        SELECT authorChannelId, channelId, timestamp,
               first(membership ORDER BY id DESC, membership DESC) AS badge
        FROM chats WHERE membership <> 'unknown' GROUP BY ALL)
    SELECT channelId, coalesce(badge, 'unknown') AS membership, count(*) AS superChats,
           count(DISTINCT authorChannelId) AS payers, coalesce(sum(amountJPY), 0)::BIGINT AS totalSC
    FROM payments ASOF LEFT JOIN badges USING (authorChannelId, channelId, timestamp) GROUP BY ALL
"""


def monthly_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by monthly revenue, with month-over-month growth and running totals."""
    events = Events(spark, data_dir)
    return revenue.monthly_ranking(
        statistics.superchat_stats(events.payments), events.channels
    )


MONTHLY_REVENUE_RANKING_SQL = f"""
    WITH stats AS (SELECT *, strptime(period, '%Y-%m') AS start FROM ({SUPERCHAT_STATS_SQL}))
    SELECT s.channelId, s.period, englishName, s.totalSC,
           rank() OVER (PARTITION BY s.period ORDER BY s.totalSC DESC)::INT AS rank,
           coalesce(p.totalSC, 0) AS previousSC,
           (s.totalSC - p.totalSC) / nullif(p.totalSC, 0) AS growth,
           sum(s.totalSC) OVER (PARTITION BY s.channelId ORDER BY s.period)::BIGINT AS cumulativeSC
    FROM stats s
    LEFT JOIN stats p ON p.channelId = s.channelId AND p.start + INTERVAL 1 MONTH = s.start
    LEFT JOIN ({BUILD_CHANNEL_INDEX_SQL}) c ON c.channelId = s.channelId
"""


def top_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's ten highest-paying viewers."""
    return revenue.top_supporters(Events(spark, data_dir).payments)


TOP_SUPPORTERS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT channelId,
           row_number() OVER (
               PARTITION BY channelId ORDER BY totalSC DESC, authorChannelId)::INT AS rank,
           authorChannelId, totalSC, superChats
    FROM (SELECT channelId, authorChannelId, sum(amountJPY)::BIGINT AS totalSC, count(*) AS superChats
          FROM payments WHERE amountJPY IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 10
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's revenue concentration: the Gini coefficient and the top payer decile's share."""
    return revenue.revenue_concentration(Events(spark, data_dir).payments)


REVENUE_CONCENTRATION_SQL = f"""
    WITH {EVENTS_SQL},
    spends AS (
        SELECT channelId, sum(amountJPY) AS x, count(*) OVER (PARTITION BY channelId) AS n,
               row_number() OVER (PARTITION BY channelId ORDER BY sum(amountJPY)) AS i
        FROM payments WHERE amountJPY > 0 GROUP BY channelId, authorChannelId)
    SELECT channelId, n AS payers, sum(x)::BIGINT AS totalSC,
           sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini,
           sum(x) FILTER (i > n - (n + 9) // 10) / sum(x) AS topTenthShare
    FROM spends GROUP BY channelId, n
"""
