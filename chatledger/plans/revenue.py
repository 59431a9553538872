"""Yen conversion and revenue breakdowns for paid messages.

``payments`` always means Complete superchats with the two columns that ``with_yen`` adds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions import money
from chatledger.functions.membership import UNKNOWN, is_membership_known
from chatledger.functions.text import body_length
from chatledger.functions.times import to_month_index, utc_date
from chatledger.operators.joins import lookup_join
from chatledger.operators.ranking import (
    first_per_key,
    top_k,
    rank_distinct_values,
    with_global_row_number,
)
from chatledger.operators.timeline import as_of_join


def with_yen(
    superchats: DataFrame, rates: DataFrame, require_rates: bool = False
) -> DataFrame:
    """Add ``rate`` and ``amountJPY``, which are null for a currency that has no rate.

    With ``require_rates``, a missing rate fails the query instead. Conflicting rates always fail it.
    """
    currency, rate = F.col("currency"), F.col("rate")
    conflict_check = F.when(
        F.min(rate) < F.max(rate),
        _raise_currency_error("Several exchange rates for ", currency),
    )
    unique_rates = rates.groupBy(currency).agg(
        conflict_check.otherwise(F.min(rate)).alias("rate")
    )
    with_rates = lookup_join(superchats, unique_rates, ["currency"])
    if require_rates:
        with_rates = with_rates.withColumn(
            "rate",
            F.coalesce(rate, _raise_currency_error("No exchange rate for ", currency)),
        )
    return with_rates.withColumn("amountJPY", money.to_yen(F.col("amount"), rate))


def with_yen_at_date(superchats: DataFrame, dated_rates: DataFrame) -> DataFrame:
    """Add the ``validFrom`` and ``rate`` effective on each payment's UTC date, and its ``amountJPY``.

    A rate is valid until the next one for its currency; a correction with a higher ``rateId`` supersedes
    it. Incomplete rates are ignored, and payments before the first rate get nulls. Rates are exploded
    to one row per day, so payments need only two equi-joins with lookup tables bounded by the date range.
    """
    valid_rates = dated_rates.filter(
        "currency IS NOT NULL AND validFrom IS NOT NULL AND rate IS NOT NULL"
    )
    next_valid_from = F.lead("validFrom").over(
        Window.partitionBy("currency").orderBy("validFrom")
    )
    daily_rates = (
        first_per_key(valid_rates, ["currency", "validFrom"], [F.desc("rateId")])
        .withColumn("validTo", F.coalesce(F.date_sub(next_valid_from, 1), "validFrom"))
        .select(
            "currency",
            F.explode(
                F.sequence(F.unix_date("validFrom"), F.unix_date("validTo"))
            ).alias("day"),
            "validFrom",
            "rate",
        )
    )
    latest_rate_dates = valid_rates.groupBy("currency").agg(
        F.max("validFrom").alias("day")
    )
    lookup_day = F.unix_date(F.least(utc_date("timestamp"), "day"))
    with_lookup_day = lookup_join(
        superchats, latest_rate_dates, ["currency"]
    ).withColumn("day", lookup_day)
    with_rates = lookup_join(with_lookup_day, daily_rates, ["currency", "day"]).drop(
        "day"
    )
    return with_rates.withColumn(
        "amountJPY", money.to_yen(F.col("amount"), F.col("rate"))
    )


def unrated_currencies(payments: DataFrame) -> DataFrame:
    """Count, per currency, the payments excluded from revenue because of a missing exchange rate."""
    without_rate = payments.filter(F.col("rate").isNull())
    return without_rate.groupBy("currency").agg(F.count("*").alias("superChats"))


def with_impact(superchats: DataFrame) -> DataFrame:
    """Add the message's ``bodylength`` and the ``impact`` weight of the tier, null if it has none."""
    impact = money.get_tier_field(F.col("significance"), "impact").cast("tinyint")
    return superchats.withColumns({"bodylength": body_length("body"), "impact": impact})


def with_time_position(superchats: DataFrame) -> DataFrame:
    """Select the core payment columns and add ``position``, a global row number in time order."""
    sort_columns = [
        "timestamp",
        "channelId",
        "videoId",
        "authorChannelId",
        "currency",
        "amount",
    ]
    return with_global_row_number(superchats.select(*sort_columns), sort_columns)


def find_tier_violations(superchats: DataFrame) -> DataFrame:
    """Validate payments against the tier table, returning one row per ``id`` and violated ``rule``."""
    significance = F.col("significance").cast("int")
    amount = F.col("amount")
    expected_color = money.get_tier_field(significance, "color")
    is_out_of_range = (
        (amount < money.get_tier_field(significance, "lowest_yen"))
        | (amount >= money.get_tier_field(significance + 1, "lowest_yen"))
        | (amount > money.MAX_AMOUNT_YEN)
    )
    violation_checks = {
        "color": ~expected_color.eqNullSafe(F.col("color")),
        "amount": (F.col("currency") == "JPY") & is_out_of_range,
        "length": body_length("body")
        > money.get_tier_field(significance, "longest_message"),
    }
    violated_rules = F.array_compact(
        F.array(*[F.when(check, rule) for rule, check in violation_checks.items()])
    )
    reported_rules = F.when(expected_color.isNull(), F.lit(["tier"])).otherwise(
        violated_rules
    )
    return superchats.select("id", F.explode(reported_rules).alias("rule")).distinct()


def revenue_by_currency(payments: DataFrame) -> DataFrame:
    """Aggregate payments, payers, revenue and ``share`` of channel revenue per channel and currency."""
    channel_total = F.sum("totalSC").over(Window.partitionBy("channelId"))
    return _revenue_by(payments, "currency").withColumn(
        "share", F.try_divide("totalSC", channel_total)
    )


def revenue_by_membership(payments: DataFrame, chats: DataFrame) -> DataFrame:
    """Aggregate each channel's revenue by the badge on the payer's latest chat there as of the payment."""
    with_membership = as_of_join(
        payments,
        chats.filter(is_membership_known(F.col("membership"))),
        ["authorChannelId", "channelId"],
        state=F.struct("id", "membership"),
        name="latestChat",
    ).withColumn("membership", F.coalesce("latestChat.membership", F.lit(UNKNOWN)))
    return _revenue_by(with_membership, "membership").fillna({"totalSC": 0})


def monthly_ranking(superchat_stats: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute each channel's monthly revenue ``rank``, month-over-month growth and running total.

    The windows run over the statistics, which have one row per channel and month.
    """
    total = F.col("totalSC")
    previous_total = F.col("previousSC")
    channel_window = Window.partitionBy("channelId").orderBy(to_month_index("period"))
    return (
        superchat_stats.join(channels, "channelId", "left")
        .select("channelId", "period", "englishName", total)
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("period").orderBy(total.desc()))
        )
        .withColumn(
            "previousSC",
            F.coalesce(
                F.sum(total).over(channel_window.rangeBetween(-1, -1)), F.lit(0)
            ),
        )
        .withColumn("growth", F.try_divide(total - previous_total, previous_total))
        .withColumn("cumulativeSC", F.sum(total).over(channel_window))
    )


def top_supporters(payments: DataFrame, limit: int = 10) -> DataFrame:
    """Return each channel's top ``limit`` viewers by total spend."""
    supporter_totals = _spend_per_supporter(
        payments.filter(F.col("amountJPY").isNotNull())
    )
    ranked = top_k(
        supporter_totals, ["channelId"], [F.desc("totalSC"), "authorChannelId"], limit
    )
    return ranked.select(
        "channelId", "rank", "authorChannelId", "totalSC", "superChats"
    )


def revenue_concentration(payments: DataFrame) -> DataFrame:
    """Compute each channel's Gini coefficient of payer spend and the top decile's share of revenue."""
    ranked_spends = rank_distinct_values(
        _spend_per_supporter(payments.filter(F.col("amountJPY") > 0)),
        ["channelId"],
        "totalSC",
    )
    spend, num_tied, num_below, group_size = map(
        F.col, ["totalSC", "copies", "below", "size"]
    )
    # Sum of the Gini weights 2i - n - 1 over the tied ranks, num_below + 1 to num_below + num_tied.
    weight = num_tied.cast("double") * (2 * num_below + num_tied - group_size)
    num_in_top_decile = F.least(
        num_tied,
        F.greatest(
            num_below + num_tied - group_size + F.ceil(group_size / 10), F.lit(0)
        ),
    )
    num_payers = F.sum(num_tied)
    total = F.sum(spend * num_tied)
    return ranked_spends.groupBy("channelId").agg(
        num_payers.alias("payers"),
        total.alias("totalSC"),
        (F.sum(weight * spend) / (num_payers.cast("double") * total)).alias("gini"),
        (F.sum(num_in_top_decile * spend) / total).alias("topTenthShare"),
    )


def _spend_per_supporter(payments: DataFrame) -> DataFrame:
    return payments.groupBy("channelId", "authorChannelId").agg(
        F.sum("amountJPY").alias("totalSC"), F.count("*").alias("superChats")
    )


def _revenue_by(payments: DataFrame, column: str) -> DataFrame:
    return payments.groupBy("channelId", column).agg(
        F.count("*").alias("superChats"),
        F.count_distinct("authorChannelId").alias("payers"),
        F.sum("amountJPY").alias("totalSC"),
    )


def _raise_currency_error(message: str, currency: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), currency))
