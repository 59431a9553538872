"""Data quality reports for the collected data.

``raw_tables`` maps the name of each collection to its raw table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions.money import MAX_AMOUNT_YEN, get_tier_field
from chatledger.functions.times import (
    HOUR,
    to_period,
    to_period_or_undated,
    object_id_to_timestamp,
    truncate_timestamp,
)
from chatledger.operators.joins import lookup_join, union_by_name
from chatledger.workspace import materialize


def event_counts(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct documents per collection and month, including invalid ones."""
    return (
        _union_collections(raw_tables, "_id", "timestamp")
        .groupBy("collection", to_period_or_undated("timestamp").alias("period"))
        .agg(F.count("*").alias("rowCount"), F.count_distinct("_id").alias("documents"))
    )


def late_arrivals(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the lag between event time and ingestion time per collection and month.

    Rows counted in ``afterMonthEnd`` would be missing from an extraction run at month end.
    """
    lag_seconds = F.unix_seconds("storedAt") - F.unix_seconds("timestamp")
    return (
        _union_collections(raw_tables, "_id", "timestamp")
        .withColumns(
            {
                "storedAt": object_id_to_timestamp(F.col("_id")),
                "period": to_period("timestamp"),
            }
        )
        .dropna(subset=["storedAt", "timestamp"])
        .groupBy("collection", "period")
        .agg(
            F.count("*").alias("rowCount"),
            F.count_if(lag_seconds > 3600).alias("overOneHour"),
            F.count_if(to_period("storedAt") > F.col("period")).alias("afterMonthEnd"),
            F.max(lag_seconds).alias("maxLagSeconds"),
        )
    )


def rejected_documents(rejected_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows per collection, document and rejection reason."""
    return (
        _union_collections(rejected_tables, "_id", "reason")
        .groupBy("collection", F.col("_id").alias("documentId"), "reason")
        .agg(F.count("*").alias("copies"))
    )


def membership_outages(
    raw_chats: DataFrame, min_badge_percent: int = 5, min_viewers: int = 10
) -> DataFrame:
    """Find consecutive hours in which less than ``min_badge_percent`` of chats had a membership badge.

    Hours without chats don't end an outage. Outages with fewer than ``min_viewers`` are dropped as noise.
    """
    chats = raw_chats.filter(F.col("timestamp").isNotNull()).withColumn(
        "hour", truncate_timestamp("timestamp", HOUR)
    )
    is_outage = F.col("badges") * 100 < F.col("chats") * min_badge_percent
    # The unpartitioned window is safe: it has one row per hour, so at most 8,784 per year of history.
    outage_hours = materialize(
        chats.groupBy("hour")
        .agg(F.count("*").alias("chats"), F.count("membership").alias("badges"))
        .withColumn("run", F.count_if(~is_outage).over(Window.orderBy("hour")))
        .filter(is_outage)
    )
    viewer_counts = (
        lookup_join(chats, outage_hours, ["hour"], "inner")
        .groupBy("run")
        .agg(F.count_distinct("authorChannelId").alias("viewers"))
        .filter(F.col("viewers") >= min_viewers)
    )
    outages = outage_hours.groupBy("run").agg(
        F.min("hour").alias("firstHour"),
        F.max("hour").alias("lastHour"),
        F.count("*").alias("hours"),
        F.sum("chats").alias("chats"),
        F.sum("badges").alias("badges"),
    )
    return outages.join(viewer_counts, "run").select(
        "firstHour", "lastHour", "viewers", "hours", "chats", "badges"
    )


def collector_coverage(store_chats: DataFrame, dump_chats: DataFrame) -> DataFrame:
    """Estimate each month's true chat count from the overlap between two independent collectors.

    Uses Chapman's capture-recapture estimator; ``coverage`` is the first collector's share of the estimate.
    Each chat is assigned to the earliest month in which either collector has it.
    """
    store_count = F.col("storeChats")
    dump_count = F.col("dumpChats")
    common_count = F.col("commonChats")
    return (
        _union_collections(
            {"store": store_chats, "dump": dump_chats}, "id", "timestamp"
        )
        .groupBy("id")
        .agg(
            F.min("timestamp").alias("timestamp"),
            F.max(F.col("collection") == "store").alias("inStore"),
            F.max(F.col("collection") == "dump").alias("inDump"),
        )
        .groupBy(to_period("timestamp").alias("period"))
        .agg(
            F.count_if("inStore").alias("storeChats"),
            F.count_if("inDump").alias("dumpChats"),
            F.count_if(F.col("inStore") & F.col("inDump")).alias("commonChats"),
        )
        .withColumn(
            "estimatedChats",
            (store_count + 1.0) * (dump_count + 1) / (common_count + 1) - 1,
        )
        .withColumn("coverage", store_count / F.col("estimatedChats"))
    )


def exchange_rate_audit(payments: DataFrame, tolerance: float = 4.0) -> DataFrame:
    """Validate each currency's exchange rate against the yen price ranges of its payments' tiers.

    A payment is ``tooLow`` or ``tooHigh`` if it is outside its tier's range by more than a factor of
    ``tolerance``, which allows for regional pricing. The ``verdict`` is decided by majority.
    """
    significance = F.col("significance").cast("int")
    amount_yen = F.col("amountJPY")
    lower_bound = get_tier_field(significance, "lowest_yen")
    upper_bound = F.coalesce(
        get_tier_field(significance + 1, "lowest_yen"), F.lit(MAX_AMOUNT_YEN)
    )
    verdict = (
        F.when(F.col("rate").isNull(), "missing")
        .when(F.col("tooLow") * 2 > F.col("superChats"), "too_low")
        .when(F.col("tooHigh") * 2 > F.col("superChats"), "too_high")
        .otherwise("plausible")
    )
    return (
        payments.filter(lower_bound.isNotNull())
        .groupBy("currency", "rate")
        .agg(
            F.count("*").alias("superChats"),
            F.count_if(amount_yen < lower_bound / tolerance).alias("tooLow"),
            F.count_if(amount_yen > upper_bound * tolerance).alias("tooHigh"),
        )
        .withColumn("verdict", verdict)
    )


def reconcile_chat_counts(
    raw: DataFrame,
    rejected: DataFrame,
    complete: DataFrame,
    standard: DataFrame,
    stats: DataFrame,
) -> DataFrame:
    """Reconcile each ``period``'s raw chat count with the quarantine, both editions and the statistics."""

    def count_by_period(chats: DataFrame, prefix: str) -> DataFrame:
        return chats.groupBy("period").agg(
            F.count("*").alias(f"{prefix}Rows"),
            F.count_distinct("authorChannelId").alias(f"{prefix}Viewers"),
        )

    period_counts = [
        count_by_period(raw, "raw"),
        count_by_period(rejected, "rejected"),
        count_by_period(complete, "complete"),
        count_by_period(standard, "standard"),
        stats.select("period", F.col("chats").alias("statsChats")),
    ]
    row_count_columns = [
        "rawRows",
        "rejectedRows",
        "completeRows",
        "standardRows",
        "statsChats",
    ]
    metrics = [*row_count_columns, "completeViewers", "standardViewers"]
    accepted_count = F.col("completeRows")
    is_balanced = (
        (accepted_count == F.col("rawRows") - F.col("rejectedRows"))
        & (accepted_count == F.col("standardRows"))
        & (accepted_count == F.col("statsChats"))
        & (F.col("completeViewers") == F.col("standardViewers"))
    )
    return (
        union_by_name(period_counts)
        .groupBy("period")
        .agg(*[F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in metrics])
        .withColumn("balanced", is_balanced)
    )


def _union_collections(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    return union_by_name(
        df.select(F.lit(name).alias("collection"), *columns)
        for name, df in tables.items()
    )
