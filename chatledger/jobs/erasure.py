"""Apply viewer erasure requests to the stored editions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.functions.privacy import pseudonymize_id, secret
from chatledger.functions.times import to_period_or_undated
from chatledger.jobs.publication import consistent_privacy
from chatledger.operators.joins import (
    flag_matching_keys,
    union_by_name,
    semi_join,
    anti_join,
)
from chatledger.plans import revenue, statistics
from chatledger.plans.standard import PrivacyConfig
from chatledger.session import write_concurrently
from chatledger.sources.editions import Edition, Folders, open_editions
from chatledger.sources.tables import MonthlyTable, Table, balanced_by_month
from chatledger.workspace import IntermediateTables, materialize

PERSONAL_TABLES = ("chats", "superchats", "ban_events")
_VIEWER_KEY = ["authorChannelId"]


def erase_viewers(
    folders: Folders,
    requests: DataFrame,
    rates: DataFrame,
    privacy: PrivacyConfig,
    count_all: bool = False,
) -> DataFrame:
    """Delete the chats, payments and bans of each requested ``authorChannelId`` and recompute the statistics.

    Only partitions containing those viewers are rewritten. The Complete edition is updated last because it
    determines which statistics are affected, so an interrupted run can be completed by rerunning it. The export,
    staging folder and quarantine are not editions and are left unchanged.

    Returns one row per ``affected`` ``edition``, ``tableName`` and ``period`` ('all' for a log), with counts of
    erased ``rows`` and ``viewers``. With ``count_all``, the same pass instead reports pre-erasure totals
    for every partition, affected or not.
    """
    spark = requests.sparkSession
    editions = open_editions(spark, folders, privacy.linkable)
    complete = editions["complete"]
    standard = editions["standard"]
    with consistent_privacy(
        spark, folders, privacy, rewrites_all=False
    ), IntermediateTables(spark) as temp_tables:
        viewers = temp_tables.store(requests.select(*_VIEWER_KEY).dropna().distinct())
        pseudonyms = temp_tables.store(
            viewers.select(
                pseudonymize_id(*_VIEWER_KEY, secret(spark, privacy.salt))
            ).toDF(*_VIEWER_KEY)
        )
        report = materialize(
            _search_editions(
                editions, {"complete": viewers, "standard": pseudonyms}, count_all
            )
        )
        affected = _get_affected_months(report)
        downstream_writes = [
            *_plan_stats_refreshes(
                complete, editions["elements"], affected["complete"], viewers, rates
            ),
            *_plan_deletes(standard, affected["standard"], pseudonyms),
        ]
        write_concurrently(spark, downstream_writes)
        write_concurrently(
            spark, _plan_deletes(complete, affected["complete"], viewers)
        )
    return report


def _search_editions(
    editions: dict[str, Edition], viewer_ids: dict[str, DataFrame], count_all: bool
) -> DataFrame:
    """Search each edition separately, since a viewer may appear in a given month in only one of them."""

    def read_viewer_keys(edition: str, name: str) -> DataFrame:
        table = editions[edition][name]
        period = F.col("period") if "period" in table.schema else F.lit("all")
        return table.read().select(
            F.lit(name).alias("tableName"), period.alias("period"), *_VIEWER_KEY
        )

    def summarize_edition(edition: str) -> DataFrame:
        df = union_by_name(read_viewer_keys(edition, name) for name in PERSONAL_TABLES)
        if not count_all:
            df = semi_join(df, viewer_ids[edition], _VIEWER_KEY)
        # Pre-aggregate to one row per table, month and viewer so that very active viewers don't skew the join.
        viewer_counts = df.groupBy("tableName", "period", *_VIEWER_KEY).count()
        return (
            flag_matching_keys(
                viewer_counts, viewer_ids[edition], _VIEWER_KEY, "wanted"
            )
            .groupBy("tableName", "period")
            .agg(
                F.bool_or("wanted").alias("affected"),
                F.sum("count").alias("rows"),
                F.count("*").alias("viewers"),
            )
            .select(F.lit(edition).alias("edition"), "*")
        )

    return union_by_name(map(summarize_edition, viewer_ids))


def _get_affected_months(report: DataFrame) -> dict[str, dict[str, set[str]]]:
    affected = {
        edition: {name: set() for name in PERSONAL_TABLES}
        for edition in ("complete", "standard")
    }
    for row in report.filter("affected").collect():
        affected[row.edition][row.tableName].add(row.period)
    return affected


def _plan_deletes(
    edition: Edition, affected: dict[str, set[str]], viewers: DataFrame
) -> list[partial]:
    def delete_viewer_rows(table: Table, periods: set[str]) -> None:
        if isinstance(table, MonthlyTable):
            table.refresh(
                balanced_by_month(
                    _exclude_viewers(table.with_private(), viewers, periods)
                ),
                periods,
            )
        else:
            table.replace(_exclude_viewers(table, viewers, periods))

    return [
        partial(delete_viewer_rows, edition[name], periods)
        for name, periods in affected.items()
        if periods
    ]


def _plan_stats_refreshes(
    complete: Edition,
    elements: Edition,
    affected: dict[str, set[str]],
    viewers: DataFrame,
    rates: DataFrame,
) -> list[partial]:
    def get_published_months(name: str) -> set[str]:
        return _collect_months(elements[name].read().select("period"))

    erased_bans = semi_join(complete["ban_events"].read(), viewers, _VIEWER_KEY)
    ban_months = (
        _collect_months(erased_bans.select(to_period_or_undated("timestamp")))
        if affected["ban_events"]
        else set()
    )
    chat_months = (affected["chats"] | ban_months) & get_published_months("chat_stats")
    chats, bans = (
        _exclude_viewers(complete[name], viewers, chat_months)
        for name in ("chats", "ban_events")
    )
    chat_stats = statistics.chat_stats(chats, bans, complete["deletion_events"].read())
    payment_months = affected["superchats"] & get_published_months("superchat_stats")
    payments = revenue.with_yen(
        _exclude_viewers(complete["superchats"], viewers, payment_months), rates
    )
    updates = [
        ("chat_stats", chat_stats, chat_months),
        ("superchat_stats", statistics.superchat_stats(payments), payment_months),
    ]
    return [
        partial(elements[name].refresh, stats, periods)
        for name, stats, periods in updates
        if periods
    ]


def _exclude_viewers(table: Table, viewers: DataFrame, periods: set[str]) -> DataFrame:
    """Read the given months of a table, or an entire unpartitioned log, excluding the viewers' rows."""
    df = table.read()
    if "period" in table.schema:
        df = df.filter(F.col("period").isin(periods))
    return anti_join(df, viewers, _VIEWER_KEY)


def _collect_months(months_df: DataFrame) -> set[str]:
    return {month for (month,) in months_df.distinct().collect()}
