"""Command-line interface for the batch jobs, streaming jobs and predefined queries."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from chatledger.jobs import (
    analysis,
    build,
    erasure,
    extraction,
    merges,
    publication,
    release,
)
from chatledger.months import Months
from chatledger.plans import directory
from chatledger.plans.roster import STANDOUT_CHATTERS, Agency
from chatledger.plans.standard import TIME_UNITS, PrivacyConfig
from chatledger.queries.catalog import all_queries
from chatledger.session import create_session
from chatledger.sources import files
from chatledger.sources.editions import (
    Folders,
    channel_history,
    complete_edition,
    elements_edition,
    open_editions,
    standard_edition,
)
from chatledger.sources.export import Export
from chatledger.streaming.activity import LiveChatRate, LiveMemberships, LiveSessions
from chatledger.streaming.inbox import Inbox
from chatledger.streaming.ingest import ingest_and_publish
from chatledger.streaming.moderation import LiveDeletedChats, LiveFloodAlerts
from chatledger.streaming.runner import Runner, await_all
from chatledger.streaming.statistics import LiveChatStats, LiveSuperchatStats

# Read the salt from the environment, since CLI arguments are visible in process lists and shell history.
SALT_VARIABLE = "CHATLEDGER_SALT"

_LIVE_TABLES = {
    "chat_stats": LiveChatStats,
    "superchat_stats": LiveSuperchatStats,
    "chat_rate": LiveChatRate,
    "memberships": LiveMemberships,
    "sessions": LiveSessions,
    "deleted_chats": LiveDeletedChats,
    "flood_alerts": LiveFloodAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chatledger").setLevel(logging.INFO)
    spark = create_session(f"chatledger {options.command}")
    options.run(spark, options).show(options.show, truncate=40)


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the three editions from the full history, resuming any interrupted run."""
    export = Export(spark, options.export)
    privacy = _privacy_from_options(options)
    return build.build_dataset(
        export, options.dataset, privacy, complete_only=options.complete_only
    )


def _channels(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh and publish the channel index."""
    export = Export(spark, options.export)
    folders = options.dataset
    if options.from_pages:
        channels = merges.ingest_channel_pages(
            export.read("channel_pages"), folders.quarantine
        )
    else:
        channels = directory.build_channel_index(export.read("raw_channels"))
    history = channel_history(spark, folders.staging)
    changes = merges.refresh_channel_index(history, channels)
    publication.publish_channels(history.read(), folders.elements)
    return changes.groupBy("change").count()


def _extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract recent months and both moderation logs into the staging folder."""
    staging = extraction.extract_recent(
        Export(spark, options.export),
        options.dataset.staging,
        options.dataset.quarantine,
        options.as_of,
        options.months_back,
        options.skip_unfinished,
    )
    return publication.build_manifest({"staging": staging})


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish staged months to the three editions."""
    return publication.publish_editions(
        complete_edition(spark, options.dataset.staging),
        Export(spark, options.export).read("exchange_rates"),
        options.dataset,
        _privacy_from_options(options),
        options.months,
        options.append_only,
    )


def _publish_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish staged files such as chats_2022-06.parquet under the same names, with their statistics."""
    rates = Export(spark, options.export).read("exchange_rates")
    folders = options.dataset
    scope = options.months, options.append_only
    publication.publish_monthly_files(
        options.staging, rates, folders, _privacy_from_options(options), *scope
    )
    return publication.build_manifest(
        {"elements": elements_edition(spark, folders.elements)}
    )


def _erase(spark: SparkSession, options: Namespace) -> DataFrame:
    """Remove the viewers in the export's erasure_requests from the three editions."""
    export = Export(spark, options.export)
    privacy = _privacy_from_options(options)
    erasure.erase_viewers(
        options.dataset,
        export.read("erasure_requests"),
        export.read("exchange_rates"),
        privacy,
    )
    return publication.build_manifest(
        open_editions(spark, options.dataset, privacy.linkable)
    )


def _diff(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the months in which two stored Standard editions differ."""
    old, new = (
        standard_edition(spark, folder, options.linkable)
        for folder in (options.old, options.new)
    )
    return (
        release.compare_releases(old, new)
        .filter("changed")
        .orderBy("tableName", "period")
    )


def _analyze(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write an agency's panel, talent rollup, population points and trend from an Elements folder."""
    speakers = {language: tuple(names) for language, *names in options.speakers}
    agency = Agency(options.agency, options.male_group_prefix, speakers)
    excluded = spark.createDataFrame(
        [(channel,) for channel in options.exclude], "channelId string"
    )
    scope = options.month, options.standout
    return analysis.analyze_elements(
        options.elements, options.output, excluded, agency, *scope
    )["rollup"]


def _reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile raw chats against a stored dataset; fail if any month's counts don't match."""
    return release.reconcile(
        Export(spark, options.export), options.dataset, options.months, options.linkable
    )


def _package(spark: SparkSession, options: Namespace) -> DataFrame:
    """Package an edition for distribution: one named output per month, or three plain CSV files."""
    edition = open_editions(spark, options.dataset, options.linkable)[options.edition]
    if options.edition == "elements":
        return publication.build_manifest(
            {"elements": release.package_elements(edition, options.download)}
        )
    return release.package(edition, options.download)


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stream incoming chats and paid messages into the Complete and Standard editions."""
    inbox = Inbox(spark, options.inbox)
    folders = options.dataset
    privacy = _privacy_from_options(options)
    runner = Runner(
        files.join(folders.live, "progress"), options.interval, options.state_partitions
    )
    collections = ("chats", "superchats")
    with publication.consistent_privacy(spark, folders, privacy, rewrites_all=False):
        await_all(
            chain(
                *(
                    ingest_and_publish(inbox, runner, folders, name, privacy)
                    for name in collections
                )
            )
        )
    return publication.build_manifest(open_editions(spark, folders, privacy.linkable))


def _live(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the streaming job that updates a live table."""
    table = _LIVE_TABLES[options.table](
        spark, files.join(options.dataset.live, options.table)
    )
    runner = Runner(
        files.join(options.dataset.live, "progress"),
        options.interval,
        options.state_partitions,
    )
    await_all(table.start(Inbox(spark, options.inbox), runner))
    return table.read()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query."""
    result = all_queries()[options.name](spark, options.export)
    if not options.save:
        return result
    result.write.parquet(options.save)
    return spark.read.parquet(options.save)


def _privacy_from_options(options: Namespace) -> PrivacyConfig:
    salt = os.environ.get(SALT_VARIABLE)
    if not salt:
        raise SystemExit(f"Set {SALT_VARIABLE} to the secret salt for pseudonyms.")
    return PrivacyConfig(salt, options.linkable, options.time_unit)


def _build_parser() -> ArgumentParser:
    flag = {"action": "store_true"}
    arg_specs = {
        "export": {"help": "folder of raw tables"},
        "dataset": {"type": Folders.under, "help": "folder that holds the editions"},
        "inbox": {
            "help": "folder with one subfolder of arriving Parquet files per raw table"
        },
        "table": {"choices": _LIVE_TABLES},
        "download": {"help": "folder for the named outputs"},
        "staging": {"help": "folder of flat monthly files and the two logs"},
        "old": {"help": "folder of the earlier Standard edition"},
        "new": {"help": "folder of the later Standard edition"},
        "elements": {
            "help": "folder with channels.csv, chat_stats.csv and superchat_stats.csv"
        },
        "output": {"help": "folder for the resulting tables"},
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": datetime.now(UTC).date(),
            "help": "or today",
        },
        "--months-back": {
            "type": int,
            "default": 0,
            "help": "negative for all history",
        },
        "--skip-unfinished": {**flag, "help": "leave out the month of --as-of"},
        "--months": {"type": Months, "default": "*", "help": "a glob such as '2022-*'"},
        "--append-only": {**flag, "help": "keep the statistics of other months"},
        "--complete-only": {**flag, "help": "stop before writing anything public"},
        "--from-pages": {**flag, "help": "read channel_pages instead of raw_channels"},
        "--linkable": {
            **flag,
            "help": "public chats and deletions carry hashed chat ids",
        },
        "--time-unit": {
            "choices": TIME_UNITS,
            "default": "millisecond",
            "help": "of public timestamps",
        },
        "--interval": {
            "help": "such as '1 minute', to keep running instead of stopping when caught up"
        },
        "--state-partitions": {
            "type": int,
            "help": "fixed by the first start; default: shuffle partitions",
        },
        "--edition": {
            "choices": ("standard", "complete", "elements"),
            "default": "standard",
        },
        "--agency": {"required": True, "help": "the affiliation to study"},
        "--month": {
            "required": True,
            "help": "of the population points, such as 2022-06",
        },
        "--male-group-prefix": {
            "help": "how the names of the agency's male groups start"
        },
        "--speakers": {
            "nargs": "+",
            "action": "append",
            "default": [],
            "help": "a language, then talents",
        },
        "--exclude": {
            "nargs": "+",
            "default": [],
            "metavar": "CHANNEL",
            "help": "left out of the roster",
        },
        "--standout": {
            "type": int,
            "default": STANDOUT_CHATTERS,
            "help": "chatters that mark a channel",
        },
        "--save": {
            "metavar": "FOLDER",
            "help": "write the whole result to this new folder as Parquet",
        },
        "--show": {
            "type": int,
            "default": 20,
            "metavar": "ROWS",
            "help": "how much of the result to print",
        },
    }
    commands = {
        "build": (_build, "export dataset --complete-only --linkable --time-unit"),
        "channels": (_channels, "export dataset --from-pages"),
        "extract": (_extract, "export dataset --as-of --months-back --skip-unfinished"),
        "publish": (
            _publish,
            "export dataset --months --append-only --linkable --time-unit",
        ),
        "publish-files": (
            _publish_files,
            "export staging dataset --months --append-only --linkable --time-unit",
        ),
        "erase": (_erase, "export dataset --linkable --time-unit"),
        "diff": (_diff, "old new --linkable"),
        "analyze": (
            _analyze,
            "elements output --agency --month --male-group-prefix --speakers --exclude --standout",
        ),
        "reconcile": (_reconcile, "export dataset --months --linkable"),
        "package": (_package, "dataset download --edition --linkable"),
        "ingest": (
            _ingest,
            "inbox dataset --interval --state-partitions --linkable --time-unit",
        ),
        "live": (_live, "inbox dataset table --interval --state-partitions"),
        "query": (_query, "export name --save"),
    }
    parser = ArgumentParser(prog="chatledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in [*arg_names.split(), "--show"]:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
