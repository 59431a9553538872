"""Publishing extracted tables to the three editions."""

from collections.abc import Container, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.events import Events
from chatledger.months import ALL_MONTHS, Months
from chatledger.operators.joins import union_by_name
from chatledger.plans import revenue, statistics
from chatledger.plans.standard import STANDARD_TRANSFORMS, PrivacyConfig
from chatledger.session import write_concurrently
from chatledger.sources import files
from chatledger.sources.editions import (
    Edition,
    Folders,
    elements_edition,
    open_editions,
    standard_edition,
)
from chatledger.sources.monthly_files import (
    read_months,
    list_stored_months,
    write_monthly_files,
)
from chatledger.sources.reports import report_findings
from chatledger.sources.tables import MonthlyTable, Table
from chatledger.workspace import IntermediateTables

EVENT_TABLES_BY_MONTH = ("chats", "superchats")


class PrivacyError(RuntimeError):
    """Raised when a run would give one viewer different pseudonyms within the Standard edition."""


@contextmanager
def consistent_privacy(
    spark: SparkSession, folders: Folders, privacy: PrivacyConfig, rewrites_all: bool
) -> Iterator[None]:
    """Guard writes to the Standard edition and record the privacy fingerprint in the private folder.

    Raises ``PrivacyError`` if the settings differ from the previous run, unless ``rewrites_all`` is set.
    """
    fingerprint_path = files.join(folders.private, "standard_privacy")
    if files.read_small_file(spark, fingerprint_path) not in (
        None,
        privacy.fingerprint,
    ):
        if not rewrites_all:
            raise PrivacyError(
                f"{folders.standard} was written with other privacy settings; build all of it anew."
            )
        files.write_bytes(spark, fingerprint_path, b"changing")
        yield
        files.write_bytes(spark, fingerprint_path, privacy.fingerprint.encode())
    else:
        files.write_bytes(spark, fingerprint_path, privacy.fingerprint.encode())
        yield


def publish_standard(
    name: str,
    rows: DataFrame,
    folder: str,
    privacy: PrivacyConfig,
    months: Container[str] = (),
) -> Table:
    """Write the public version of the Complete table ``name`` to the Standard edition in ``folder``."""
    table = standard_edition(rows.sparkSession, folder, privacy.linkable)[name]
    table.refresh(STANDARD_TRANSFORMS[name](rows, privacy), months)
    return table


def publish_channels(channels: DataFrame, elements: str) -> Table:
    """Overwrite the channel index of the Elements edition."""
    table = elements_edition(channels.sparkSession, elements)["channels"]
    table.replace(channels)
    return table


def publish_chat_stats(
    chats: DataFrame,
    bans: DataFrame,
    deletions: DataFrame,
    elements: str,
    months: Months = ALL_MONTHS,
    append_only: bool = False,
) -> Table:
    """Write chat statistics for the selected months to the Elements edition.

    Overwrites the whole table by default. With ``append_only``, overwrites only the months that have chats
    in this run and leaves the files of all other months untouched.
    """
    table = elements_edition(chats.sparkSession, elements)["chat_stats"]
    in_months = months.has_instant(F.col("timestamp"))
    stats = statistics.chat_stats(
        chats.filter(months.has_period(F.col("period"))),
        bans.filter(in_months),
        deletions.filter(in_months),
    )
    write = table.refresh if append_only else table.replace
    write(stats)
    return table


def publish_superchat_stats(
    payments: DataFrame,
    elements: str,
    reports: str,
    months: Months = ALL_MONTHS,
    append_only: bool = False,
) -> Table:
    """Like ``publish_chat_stats``, for payments. Currencies with no exchange rate are written to ``reports``."""
    spark = payments.sparkSession
    table = elements_edition(spark, elements)["superchat_stats"]
    with IntermediateTables(spark) as intermediates:
        totals = intermediates.store(
            statistics.aggregate_payments(
                payments.filter(months.has_period(F.col("period")))
            )
        )
        writes = [
            partial(
                table.refresh if append_only else table.replace,
                statistics.stats_from_payment_aggregates(totals),
            ),
            partial(
                report_findings,
                statistics.missing_rates_from_aggregates(totals),
                reports,
                "unrated_currencies",
            ),
        ]
        write_concurrently(spark, writes)
    return table


def publish_statistics(
    events: Events,
    folders: Folders,
    months: Months = ALL_MONTHS,
    append_only: bool = False,
) -> Edition:
    """Write both statistics tables directly from an export, and return the Elements edition."""
    spark = events.export.spark
    common_args = (months, append_only)
    events = events.during(months)
    chat_events = events.chats, events.bans, events.deletions
    writes = [
        partial(publish_chat_stats, *chat_events, folders.elements, *common_args),
        partial(
            publish_superchat_stats,
            events.payments,
            folders.elements,
            folders.reports,
            *common_args,
        ),
    ]
    write_concurrently(spark, writes)
    return elements_edition(spark, folders.elements)


def report_missing_rates(payments: DataFrame, reports: str) -> int:
    """Report currencies with no exchange rate, whose payments are excluded from all revenue figures."""
    return report_findings(
        revenue.unrated_currencies(payments), reports, "unrated_currencies"
    )


def publish_editions(
    staging: Edition,
    rates: DataFrame,
    folders: Folders,
    privacy: PrivacyConfig,
    months: Months = ALL_MONTHS,
    append_only: bool = False,
) -> DataFrame:
    """Publish the selected months of the staging tables to every edition, and return the manifest.

    Event table partitions that are not selected or not staged are left untouched. The two log tables are
    always published in full. Statistics are computed from the selected months of the Complete edition.
    Raises ``PrivacyError`` if the untouched months were published with different privacy settings.
    """
    spark = rates.sparkSession
    editions = open_editions(spark, folders, privacy.linkable)
    complete = editions["complete"]
    writes = []
    rewrites_all = True
    for name, table in staging.items():
        df, staged_periods = table.read(), []
        if isinstance(table, MonthlyTable):
            staged_periods = [period for period in table.periods() if period in months]
            df = (
                table.with_private().read().filter(F.col("period").isin(staged_periods))
            )
            rewrites_all &= set(editions["standard"][name].periods()) <= set(
                staged_periods
            )
        writes.append(partial(complete[name].refresh, df, staged_periods))
        writes.append(
            partial(
                publish_standard, name, df, folders.standard, privacy, staged_periods
            )
        )
    with consistent_privacy(spark, folders, privacy, rewrites_all):
        write_concurrently(spark, writes)
    _write_stats(
        {name: table.read() for name, table in complete.items()},
        rates,
        folders,
        months,
        append_only,
    )
    return build_manifest(
        editions, by_month={*EVENT_TABLES_BY_MONTH, "chat_stats", "superchat_stats"}
    )


def publish_monthly_files(
    staging_dir: str,
    rates: DataFrame,
    folders: Folders,
    privacy: PrivacyConfig,
    months: Months = ALL_MONTHS,
    append_only: bool = False,
) -> None:
    """Like ``publish_editions``, for a staging folder and editions that use the flat download layout.

    Each row's month comes from its file name, and both editions preserve the file names.
    """
    spark = rates.sparkSession
    editions = open_editions(spark, folders, privacy.linkable)
    events, writes, rewrites_all = {}, [], True
    for name, table in editions["complete"].items():
        if isinstance(table, MonthlyTable):
            staged_periods = [
                period
                for period in list_stored_months(spark, staging_dir, name)
                if period in months
            ]
            events[name] = df = read_months(
                spark, staging_dir, name, staged_periods, table.schema
            )
            public_df = STANDARD_TRANSFORMS[name](df, privacy)
            writes.append(
                partial(write_monthly_files, df, folders.complete, name, staged_periods)
            )
            writes.append(
                partial(
                    write_monthly_files,
                    public_df,
                    folders.standard,
                    name,
                    staged_periods,
                )
            )
            rewrites_all &= set(
                list_stored_months(spark, folders.standard, name)
            ) <= set(staged_periods)
        else:
            events[name] = df = table.at(
                files.join(staging_dir, f"{name}.parquet")
            ).read()
            writes.append(partial(table.replace, df))
            writes.append(
                partial(publish_standard, name, df, folders.standard, privacy)
            )
    with consistent_privacy(spark, folders, privacy, rewrites_all):
        write_concurrently(
            spark,
            [
                *writes,
                partial(_write_stats, events, rates, folders, months, append_only),
            ],
        )


def build_manifest(
    editions: Mapping[str, Edition], by_month: Container[str] = EVENT_TABLES_BY_MONTH
) -> DataFrame:
    """Count the rows and distinct channels in each existing table, either per month or under period 'all'."""
    combined = union_by_name(
        table.read().select(
            F.lit(edition).alias("edition"),
            F.lit(name).alias("tableName"),
            (F.col("period") if name in by_month else F.lit("all")).alias("period"),
            "channelId",
        )
        for edition, tables in editions.items()
        for name, table in tables.items()
        if table.exists()
    )
    return combined.groupBy("edition", "tableName", "period").agg(
        F.count("*").alias("rowCount"), F.count_distinct("channelId").alias("channels")
    )


def _write_stats(
    events: Mapping[str, DataFrame],
    rates: DataFrame,
    folders: Folders,
    months: Months,
    append_only: bool,
) -> None:
    chat_events = [events[name] for name in ("chats", "ban_events", "deletion_events")]
    payments = revenue.with_yen(events["superchats"], rates)
    writes = [
        partial(
            publish_chat_stats, *chat_events, folders.elements, months, append_only
        ),
        partial(
            publish_superchat_stats,
            payments,
            folders.elements,
            folders.reports,
            months,
            append_only,
        ),
    ]
    write_concurrently(rates.sparkSession, writes)
