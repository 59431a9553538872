"""Streaming ingestion of events into the monthly tables."""

from pyspark.sql.streaming import StreamingQuery

from chatledger.plans.normalize import COLLECTIONS
from chatledger.plans.standard import STANDARD_TRANSFORMS, PrivacyConfig
from chatledger.sources.editions import (
    Folders,
    complete_edition,
    quarantine_table,
    standard_edition,
)
from chatledger.streaming.distinct import deduplicate_stream
from chatledger.streaming.inbox import Inbox
from chatledger.streaming.runner import Runner


def ingest(
    inbox: Inbox,
    runner: Runner,
    folders: Folders,
    collection: str,
    unique_ids: bool = False,
) -> list[StreamingQuery]:
    """Append 'chats' or 'superchats' to their Complete table, and quarantine the rejected rows.

    If ``unique_ids`` is set, deduplicate by id and keep the first valid row.
    """
    spec = COLLECTIONS[collection]
    accepted, rejected = inbox.events(collection)
    if unique_ids:
        accepted = deduplicate_stream(accepted, ["id"])
    complete_table = complete_edition(inbox.spark, folders.complete)[spec.table]
    rejected_table = quarantine_table(inbox.spark, folders.quarantine, spec.raw_table)
    return [
        runner.append(f"complete_{collection}", accepted, complete_table),
        runner.append(f"rejected_{collection}", rejected, rejected_table),
    ]


def ingest_and_publish(
    inbox: Inbox,
    runner: Runner,
    folders: Folders,
    collection: str,
    privacy: PrivacyConfig,
) -> list[StreamingQuery]:
    """Run ``ingest`` and also append the public version of each accepted row to the Standard table."""
    table_name = COLLECTIONS[collection].table
    public_df = STANDARD_TRANSFORMS[table_name](
        inbox.events(collection).accepted, privacy
    )
    standard_table = standard_edition(inbox.spark, folders.standard, privacy.linkable)[
        table_name
    ]
    return [
        *ingest(inbox, runner, folders, collection),
        runner.append(f"standard_{collection}", public_df, standard_table),
    ]
