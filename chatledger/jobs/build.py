"""Resumable full build of the dataset."""

import hashlib
import logging
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from chatledger.jobs import publication
from chatledger.jobs.extraction import store_screened
from chatledger.months import ALL_MONTHS
from chatledger.plans import directory, revenue
from chatledger.plans.normalize import COLLECTIONS, COVERAGE, Collection, Coverage
from chatledger.plans.standard import STANDARD_TRANSFORMS, PrivacyConfig
from chatledger.session import write_concurrently
from chatledger.sources.editions import (
    Edition,
    Folders,
    open_editions,
    quarantine_table,
)
from chatledger.sources.export import Export
from chatledger.sources.tables import Table

logger = logging.getLogger(__name__)


class _BuildStep(NamedTuple):
    """A step's output tables, write function and lineage (the inputs and settings the output depends on)."""

    tables: list[Table]
    write: Callable[[], object]
    origins: list[str]

    def run(self) -> None:
        fingerprint = hashlib.sha256("\n".join(self.origins).encode()).hexdigest()
        if all(table.origin() == fingerprint for table in self.tables):
            logger.info("Already built: %s", self.tables[0].path)
            return
        self.write()
        for table in self.tables:
            table.stamp(fingerprint)
        logger.info("Built: %s", self.tables[0].path)


def build_dataset(
    export: Export,
    folders: Folders,
    privacy: PrivacyConfig,
    coverage: Coverage = COVERAGE,
    complete_only: bool = False,
) -> DataFrame:
    """Build the three editions from the full history and return their manifest.

    Each completed table records a fingerprint of its inputs. Later runs skip tables whose fingerprint
    still matches, so an interrupted build resumes and a new export or salt rebuilds only the affected tables.
    ``complete_only`` ends the run before any public edition is written.
    """
    editions = open_editions(export.spark, folders, privacy.linkable)
    lineage = {
        spec.table: f"{export.describe(spec.raw_table)} {coverage}"
        for spec in COLLECTIONS.values()
    }
    private_steps = _complete_steps(
        export, editions["complete"], folders.quarantine, coverage, lineage
    )
    write_concurrently(export.spark, [step.run for step in private_steps])
    if complete_only:
        return publication.build_manifest({"complete": editions["complete"]})

    complete_dfs = {name: table.read() for name, table in editions["complete"].items()}
    public_steps = [
        *_standard_steps(complete_dfs, editions["standard"], privacy, lineage),
        *_elements_steps(export, complete_dfs, editions["elements"], folders, lineage),
    ]
    with publication.consistent_privacy(
        export.spark, folders, privacy, rewrites_all=True
    ):
        write_concurrently(export.spark, [step.run for step in public_steps])
    return publication.build_manifest(editions)


def _complete_steps(
    export: Export,
    complete: Edition,
    quarantine_path: str,
    coverage: Coverage,
    lineage: dict[str, str],
) -> Iterator[_BuildStep]:
    def write_collection(spec: Collection, *tables: Table) -> None:
        store_screened(
            spec.for_storing(export.read(spec.raw_table), coverage), *tables, ALL_MONTHS
        )

    for spec in COLLECTIONS.values():
        tables = [
            complete[spec.table],
            quarantine_table(export.spark, quarantine_path, spec.raw_table),
        ]
        yield _BuildStep(
            tables, partial(write_collection, spec, *tables), [lineage[spec.table]]
        )


def _standard_steps(
    complete_dfs: dict[str, DataFrame],
    standard: Edition,
    privacy: PrivacyConfig,
    lineage: dict[str, str],
) -> Iterator[_BuildStep]:
    for name, df in complete_dfs.items():
        write = partial(standard[name].replace, STANDARD_TRANSFORMS[name](df, privacy))
        yield _BuildStep([standard[name]], write, [lineage[name], privacy.fingerprint])


def _elements_steps(
    export: Export,
    complete_dfs: dict[str, DataFrame],
    elements: Edition,
    folders: Folders,
    lineage: dict[str, str],
) -> Iterator[_BuildStep]:
    sources = ["chats", "ban_events", "deletion_events"]
    write = partial(
        publication.publish_chat_stats,
        *(complete_dfs[name] for name in sources),
        folders.elements,
    )
    yield _BuildStep(
        [elements["chat_stats"]], write, [lineage[name] for name in sources]
    )

    payments = revenue.with_yen(
        complete_dfs["superchats"], export.read("exchange_rates")
    )
    write = partial(
        publication.publish_superchat_stats, payments, folders.elements, folders.reports
    )
    payment_lineage = [lineage["superchats"], export.describe("exchange_rates")]
    yield _BuildStep([elements["superchat_stats"]], write, payment_lineage)

    write = partial(
        elements["channels"].replace,
        directory.build_channel_index(export.read("raw_channels")),
    )
    yield _BuildStep([elements["channels"]], write, [export.describe("raw_channels")])
